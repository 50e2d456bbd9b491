"""Customer analytics: the 360 view, lifetime value, cohorts, activity, geography, RFM,
snapshot histories and CRM consistency checks.

Every query takes ``(spark, root)`` where ``root`` is the folder of raw tables, and returns
a lazy DataFrame. Aggregations per customer use map-side partial aggregation, so even a
customer holding a large share of all lines is pre-reduced in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeclean.functions import months_between_months, year_month
from lakeclean.operators.history import latest_per_key, validity_history
from lakeclean.operators.ranking import top_k_with_ties, value_order_counts
from lakeclean.plans.feeds import typed_customer_master
from lakeclean.plans.model import REFERENCE_DATE, UNKNOWN, SalesModel
from lakeclean.plans.sql_common import as_date, as_long, as_money, txt, with_views

MONEY = "decimal(28,2)"


def customer_360(spark: SparkSession, root: str) -> DataFrame:
    """One row per master customer with demographics and standardised location."""
    return SalesModel(spark, root).customer_360


def lifetime_value(lines: DataFrame) -> DataFrame:
    """Orders, lines, revenue, first/last order date and mean order value per customer."""
    return (lines.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("amount").cast(MONEY).alias("revenue"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"))
        .withColumn("avg_order_value", (F.col("revenue") / F.col("orders")).cast("double")))


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    return lifetime_value(SalesModel(spark, root).lines)


def customer_months(lines: DataFrame, month: str = "month") -> DataFrame:
    """Distinct (customer, order month) pairs with each customer's first month as ``first``.

    The first month is a window per customer over these pairs; a customer has at most one
    row per calendar month, so even the largest account's window stays a few dozen rows,
    and the lines are read once.
    """
    months = lines.select("customer_id", F.trunc("order_date", "month").alias(month)).distinct()
    return months.withColumn("first", F.min(month).over(Window.partitionBy("customer_id")))


def monthly_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Customers grouped by first order month and how many order in each later month."""
    months = customer_months(SalesModel(spark, root).lines)
    active = (months.withColumn("months_since", months_between_months("month", "first"))
              .groupBy(F.col("first").alias("cohort_month"), "months_since")
              .agg(F.count(F.lit(1)).alias("active")))
    # Every customer is active in their first month, so that count is the cohort's size.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("cohort_month"))
    return (active.withColumn("cohort_size", size)
            .select(year_month("cohort_month").alias("cohort"), "months_since", "cohort_size", "active",
                    (F.col("active") / F.col("cohort_size")).cast("double").alias("retention")))


def monthly_active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Per month: distinct buying customers, first-time customers and returning customers."""
    months = customer_months(SalesModel(spark, root).lines)
    return (months.groupBy(year_month("month").alias("order_month")).agg(
                F.count(F.lit(1)).alias("active"),
                F.count(F.when(F.col("month") == F.col("first"), 1)).alias("new"))
            .withColumn("returning", F.col("active") - F.col("new")))


def revenue_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, orders and buying customers per standardised country and region.

    Lines are summed per customer and order first, so the lookup and the two distinct counts
    handle orders instead of lines.
    """
    model = SalesModel(spark, root)
    orders = model.lines.groupBy("customer_id", "order_id").agg(F.sum("amount").alias("amount"))
    return (orders.join(model.customer_location, "customer_id", "left")
            .groupBy(F.coalesce("country", F.lit(UNKNOWN)).alias("country"), F.coalesce("region", F.lit(UNKNOWN)).alias("region"))
            .agg(F.count_distinct("customer_id").alias("customers"),
                 F.count_distinct("order_id").alias("orders"),
                 F.sum("amount").cast(MONEY).alias("revenue")))


# Age bands as (upper bound exclusive, label); NULL age is "unknown".
AGE_BANDS = [(25, "under 25"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (65, "55-64")]


def age_band(age) -> F.Column:
    expr = F.when(age.isNull(), F.lit("unknown"))
    for bound, label in AGE_BANDS:
        expr = expr.when(age < bound, F.lit(label))
    return expr.otherwise(F.lit("65 and over"))


def age_band_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and customers per age band and gender at the reference date."""
    model = SalesModel(spark, root)
    c360 = model.customer_360.select("customer_id", "age_years", "gender")
    # One row per customer meets the master record, however many lines the customer has.
    bought = (model.lines.groupBy("customer_id").agg(F.sum("amount").alias("amount")).join(c360, "customer_id", "left")
              .withColumn("gender", F.coalesce("gender", F.lit("Unknown")))
              .withColumn("age_band", age_band(F.col("age_years"))))
    return bought.groupBy("age_band", "gender").agg(
        F.count("customer_id").alias("customers"), F.sum("amount").cast(MONEY).alias("revenue"))


def segment_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Yearly revenue per customer segment and its share of the year's revenue."""
    model = SalesModel(spark, root)
    seg = model.customers.select("customer_id", "segment")
    per = (model.lines.join(seg, "customer_id", "left")
           .withColumn("segment", F.coalesce("segment", F.lit(UNKNOWN)))
           .groupBy(F.year("order_date").alias("year"), "segment")
           .agg(F.sum("amount").cast(MONEY).alias("revenue")))
    total = F.sum("revenue").over(Window.partitionBy("year"))
    return per.withColumn("share", F.col("revenue").cast("double") / total.cast("double"))


def _score(counts: DataFrame, value: str, worse_is: str, out: str) -> DataFrame:
    """1 + floor(5 * (#strictly worse) / N), capped at 5, per distinct value."""
    worse = (F.col("n_less") if worse_is == "smaller"
             else F.col("n_total") - F.col("n_less") - F.col("n_equal"))
    score = F.least(F.lit(5), F.lit(1) + F.floor(F.lit(5) * worse / F.col("n_total")))
    return counts.select(value, score.cast("int").alias(out))


def customer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary scores (1-5) per buying customer at the reference date.

    Scores need each value's position among all customers; ``value_order_counts`` gets it
    from per-range ordering instead of one global window. The per-customer base is
    checkpointed to the shared checkpoint folder because three rankings and the final join
    all read it.
    """
    clv = lifetime_value(SalesModel(spark, root).lines)
    base = clv.select("customer_id", F.datediff(F.lit(REFERENCE_DATE), "last_order").cast("int").alias("recency_days"),
                      "orders", "revenue").checkpoint()
    r = _score(value_order_counts(base, "recency_days"), "recency_days", "larger", "r_score")
    f = _score(value_order_counts(base, "orders"), "orders", "smaller", "f_score")
    m = _score(value_order_counts(base, "revenue"), "revenue", "smaller", "m_score")
    return (base.join(r, "recency_days", "left").join(f, "orders", "left").join(m, "revenue", "left")
            .select("customer_id", "recency_days", "orders", "revenue", "r_score", "f_score", "m_score",
                    F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                             F.col("m_score").cast("string")).alias("rfm")))


def history_scd2(raw_master: DataFrame) -> DataFrame:
    """Validity history of customer snapshots: one row per customer and snapshot date."""
    typed = typed_customer_master(raw_master).where(
        F.col("customer_id").isNotNull() & F.col("updated_date").isNotNull())
    one = latest_per_key(typed, ["customer_id", "updated_date"],
                         [F.col("account_balance").desc_nulls_last(), F.col("customer_name").asc_nulls_last(),
                          F.col("segment").asc_nulls_last()])
    hist = validity_history(one.withColumnRenamed("updated_date", "valid_from"), ["customer_id"], "valid_from")
    return hist.select("customer_id", "customer_name", "segment", "account_balance", "valid_from", "valid_to",
                       "is_current")


def customer_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    return history_scd2(SalesModel(spark, root).raw("customer_master"))


def customer_balance_changes(spark: SparkSession, root: str) -> DataFrame:
    """Balance change between each customer's consecutive snapshots."""
    hist = history_scd2(SalesModel(spark, root).raw("customer_master"))
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    prev = (hist.withColumn("prev_balance", F.lag("account_balance").over(w))
            .withColumn("prev_segment", F.lag("segment").over(w))
            .withColumn("_has_prev", F.lag("valid_from").over(w).isNotNull()))
    return prev.where("_has_prev").select(
        "customer_id", "valid_from", "prev_balance", "account_balance",
        (F.col("account_balance") - F.col("prev_balance")).cast("decimal(19,2)").alias("change"),
        (F.upper("segment") != F.upper("prev_segment")).alias("segment_changed"))


def top_customers_per_country(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` customers with the highest revenue per country, ties kept."""
    model = SalesModel(spark, root)
    bought = model.lines.groupBy("customer_id").agg(F.sum("amount").cast(MONEY).alias("revenue"))
    per = (bought.join(model.customer_location.select("customer_id", "country"), "customer_id", "left")
           .withColumn("country", F.coalesce("country", F.lit(UNKNOWN))))
    return top_k_with_ties(per, ["country"], [F.col("revenue").desc()], k).select(
        "country", "customer_id", "revenue", F.col("rank").cast("int"))


# Lowest number of yearly orders of each loyalty band.
ORDER_BANDS = (1, 2, 5, 10)


def order_band(orders: F.Column, lowest: tuple[int, ...] = ORDER_BANDS) -> F.Column:
    """Band of a number of orders, such as ``1``, ``2-4`` or ``10+``."""
    label = F.lit(f"{lowest[-1]}+")
    for low, above in reversed(list(zip(lowest, lowest[1:]))):
        label = F.when(orders < above, F.lit(str(low) if above == low + 1 else f"{low}-{above - 1}")).otherwise(label)
    return label


def customer_order_frequency_bands(spark: SparkSession, root: str, lowest: tuple[int, ...] = ORDER_BANDS) -> DataFrame:
    """Customers per year, segment and band of yearly orders, to size loyalty tiers.

    Lines shrink to one row per customer, year and order, and then to one per customer and
    year, before the segment is joined.
    """
    model = SalesModel(spark, root)
    per_year = (model.lines.select("customer_id", F.year("order_date").alias("year"), "order_id").distinct()
                .groupBy("customer_id", "year").agg(F.count("order_id").alias("orders")))
    return (per_year.where(F.col("orders") >= lowest[0])
            .join(model.customers.select("customer_id", "segment"), "customer_id", "left")
            .groupBy("year", F.coalesce("segment", F.lit(UNKNOWN)).alias("segment"), order_band(F.col("orders"), lowest).alias("band"))
            .agg(F.count(F.lit(1)).alias("customers")))


def customers_without_orders(spark: SparkSession, root: str) -> DataFrame:
    """Master customers whose id appears in no current sales line."""
    model = SalesModel(spark, root)
    buyers = model.lines.select("customer_id").distinct()
    return (model.customers.join(buyers, "customer_id", "left_anti")
            .select("customer_id", "customer_name", "segment", "updated_date"))


def reorder_interval(spark: SparkSession, root: str) -> DataFrame:
    """Per repeat customer: number, mean and maximum of gaps between consecutive order days.

    Lines are first reduced to distinct (customer, day) pairs, so a customer's window holds
    at most one row per calendar day however many lines they have.
    """
    days = SalesModel(spark, root).lines.select("customer_id", "order_date").distinct()
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = days.withColumn("gap", F.datediff("order_date", F.lag("order_date").over(w))).where(F.col("gap").isNotNull())
    return gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("gaps"), F.avg("gap").cast("double").alias("mean_gap"),
        F.max("gap").cast("int").alias("max_gap"))


def crm_feed_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Customers present in at least one CRM feed and missing from at least one other."""
    model = SalesModel(spark, root)
    ids = (model.customers.select("customer_id", F.lit(1).alias("m"), F.lit(0).alias("d"), F.lit(0).alias("l"))
           .unionByName(model.demographics.select("customer_id", F.lit(0).alias("m"), F.lit(1).alias("d"), F.lit(0).alias("l")))
           .unionByName(model.locations.select("customer_id", F.lit(0).alias("m"), F.lit(0).alias("d"), F.lit(1).alias("l")))
           .where(F.col("customer_id").isNotNull()))
    flags = ids.groupBy("customer_id").agg(
        (F.max("m") == 1).alias("in_master"), (F.max("d") == 1).alias("in_demographics"),
        (F.max("l") == 1).alias("in_locations"))
    return flags.where(~(F.col("in_master") & F.col("in_demographics") & F.col("in_locations")))


# ---- reference SQL (DuckDB), used by the tests -------------------------------------------

CUSTOMER_360_SQL = with_views("SELECT * FROM customer_360")

CUSTOMER_LIFETIME_VALUE_SQL = with_views("""
SELECT customer_id, count(DISTINCT order_id) AS orders, count(*) AS lines, sum(amount)::DECIMAL(28,2) AS revenue,
       min(order_date) AS first_order, max(order_date) AS last_order,
       (sum(amount) / count(DISTINCT order_id))::DOUBLE AS avg_order_value
FROM lines GROUP BY customer_id""")

MONTHLY_COHORT_RETENTION_SQL = with_views("""
SELECT strftime(f.cohort_month, '%Y-%m') AS cohort,
       ((year(m.month) - year(f.cohort_month)) * 12 + month(m.month) - month(f.cohort_month))::INTEGER AS months_since,
       sz.cohort_size, count(*) AS active, (count(*) / sz.cohort_size)::DOUBLE AS retention
FROM (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month FROM lines) m
JOIN (SELECT customer_id, min(date_trunc('month', order_date)::DATE) AS cohort_month FROM lines GROUP BY 1) f
  USING (customer_id)
JOIN (SELECT cohort_month, count(*) AS cohort_size FROM
        (SELECT customer_id, min(date_trunc('month', order_date)::DATE) AS cohort_month FROM lines GROUP BY 1)
      GROUP BY 1) sz USING (cohort_month)
GROUP BY 1, 2, 3""")

MONTHLY_ACTIVE_CUSTOMERS_SQL = with_views("""
SELECT order_month, count(*) AS active, count(CASE WHEN order_month = first_month THEN 1 END) AS new,
       count(*) - count(CASE WHEN order_month = first_month THEN 1 END) AS returning
FROM (SELECT DISTINCT customer_id, strftime(order_date, '%Y-%m') AS order_month FROM lines) m
JOIN (SELECT customer_id, min(strftime(order_date, '%Y-%m')) AS first_month FROM lines GROUP BY 1) f
USING (customer_id) GROUP BY 1""")

REVENUE_BY_COUNTRY_SQL = with_views("""
SELECT coalesce(l.country, 'UNKNOWN') AS country, coalesce(l.region, 'UNKNOWN') AS region,
       count(DISTINCT s.customer_id) AS customers, count(DISTINCT s.order_id) AS orders,
       sum(s.amount)::DECIMAL(28,2) AS revenue
FROM lines s LEFT JOIN customer_location l USING (customer_id) GROUP BY 1, 2""")

AGE_BAND_REVENUE_SQL = with_views("""
SELECT CASE WHEN c.age_years IS NULL THEN 'unknown' WHEN c.age_years < 25 THEN 'under 25'
            WHEN c.age_years < 35 THEN '25-34' WHEN c.age_years < 45 THEN '35-44' WHEN c.age_years < 55 THEN '45-54'
            WHEN c.age_years < 65 THEN '55-64' ELSE '65 and over' END AS age_band,
       coalesce(c.gender, 'Unknown') AS gender, count(DISTINCT s.customer_id) AS customers,
       sum(s.amount)::DECIMAL(28,2) AS revenue
FROM lines s LEFT JOIN customer_360 c USING (customer_id) GROUP BY 1, 2""")

SEGMENT_REVENUE_SHARE_SQL = with_views("""
SELECT year, segment, revenue, (revenue / sum(revenue) OVER (PARTITION BY year))::DOUBLE AS share FROM (
  SELECT year(s.order_date)::INTEGER AS year, coalesce(c.segment, 'UNKNOWN') AS segment,
         sum(s.amount)::DECIMAL(28,2) AS revenue
  FROM lines s LEFT JOIN customers c USING (customer_id) GROUP BY 1, 2)""")

CUSTOMER_RFM_SCORES_SQL = with_views("""
SELECT customer_id, recency_days, orders, revenue, r_score, f_score, m_score,
       r_score::VARCHAR || f_score::VARCHAR || m_score::VARCHAR AS rfm FROM (
  SELECT *, least(5, 1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / n))::INTEGER AS r_score,
            least(5, 1 + floor(5 * (rank() OVER (ORDER BY orders) - 1) / n))::INTEGER AS f_score,
            least(5, 1 + floor(5 * (rank() OVER (ORDER BY revenue) - 1) / n))::INTEGER AS m_score
  FROM (SELECT customer_id, (DATE '2025-01-01' - max(order_date))::INTEGER AS recency_days,
               count(DISTINCT order_id) AS orders, sum(amount)::DECIMAL(28,2) AS revenue,
               count(*) OVER () AS n
        FROM lines GROUP BY customer_id))""")

_SNAPSHOTS = f"""
snap AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, updated_date ORDER BY account_balance DESC NULLS LAST,
                                 customer_name NULLS LAST, segment NULLS LAST) AS rn
    FROM (SELECT {as_long('customer_id')} AS customer_id, {txt('customer_name')} AS customer_name,
                 upper({txt('segment')}) AS segment, {as_money('account_balance')} AS account_balance,
                 {as_date('updated_date')} AS updated_date FROM crm_customer_master)
    WHERE customer_id IS NOT NULL AND updated_date IS NOT NULL) WHERE rn = 1),
hist AS (
  SELECT customer_id, customer_name, segment, account_balance, updated_date AS valid_from,
         (lead(updated_date) OVER w - INTERVAL 1 DAY)::DATE AS valid_to, lead(updated_date) OVER w IS NULL AS is_current,
         lag(account_balance) OVER w AS prev_balance, lag(segment) OVER w AS prev_segment,
         lag(updated_date) OVER w AS prev_from
  FROM snap WINDOW w AS (PARTITION BY customer_id ORDER BY updated_date))"""

CUSTOMER_HISTORY_SCD2_SQL = f"""WITH {_SNAPSHOTS}
SELECT customer_id, customer_name, segment, account_balance, valid_from, valid_to, is_current FROM hist"""

CUSTOMER_BALANCE_CHANGES_SQL = f"""WITH {_SNAPSHOTS}
SELECT customer_id, valid_from, prev_balance, account_balance, (account_balance - prev_balance)::DECIMAL(19,2) AS change,
       upper(segment) <> upper(prev_segment) AS segment_changed
FROM hist WHERE prev_from IS NOT NULL"""

TOP_CUSTOMERS_PER_COUNTRY_SQL = with_views("""
SELECT country, customer_id, revenue, rank::INTEGER AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY country ORDER BY revenue DESC) AS rank FROM (
    SELECT coalesce(l.country, 'UNKNOWN') AS country, s.customer_id, sum(s.amount)::DECIMAL(28,2) AS revenue
    FROM lines s LEFT JOIN customer_location l USING (customer_id) GROUP BY 1, 2)) WHERE rank <= 5""")

CUSTOMERS_WITHOUT_ORDERS_SQL = with_views("""
SELECT customer_id, customer_name, segment, updated_date FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM lines l WHERE l.customer_id = c.customer_id)""")

REORDER_INTERVAL_SQL = with_views("""
SELECT customer_id, count(*) AS gaps, avg(gap)::DOUBLE AS mean_gap, max(gap)::INTEGER AS max_gap FROM (
  SELECT customer_id, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
  FROM (SELECT DISTINCT customer_id, order_date FROM lines)) WHERE gap IS NOT NULL GROUP BY 1""")

CRM_FEED_RECONCILIATION_SQL = with_views("""
SELECT customer_id, bool_or(src = 'm') AS in_master, bool_or(src = 'd') AS in_demographics,
       bool_or(src = 'l') AS in_locations FROM (
  SELECT customer_id, 'm' AS src FROM customers UNION ALL SELECT customer_id, 'd' FROM demographics
  UNION ALL SELECT customer_id, 'l' FROM locations) WHERE customer_id IS NOT NULL
GROUP BY 1 HAVING NOT (bool_or(src = 'm') AND bool_or(src = 'd') AND bool_or(src = 'l'))""")
