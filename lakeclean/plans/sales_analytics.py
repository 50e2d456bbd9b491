"""Sales analytics over the current order lines: category and channel rollups, orders,
growth, lead times, running totals, approximate dashboards and price checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeclean.functions import year_month
from lakeclean.operators.ranking import top_k_with_ties
from lakeclean.operators.stats import lower_median
from lakeclean.plans.model import UNKNOWN, SalesModel
from lakeclean.plans.sql_common import with_views
from lakeclean.session import reuse

MONEY = "decimal(28,2)"


def sales_by_category_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly lines, orders, units and revenue per product category."""
    lines = SalesModel(spark, root).lines_with_category()
    return lines.groupBy(year_month("order_date").alias("order_month"), "category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("amount").cast(MONEY).alias("revenue"))


def top_products_per_category(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` best-selling product numbers by revenue per category, ties kept."""
    lines = SalesModel(spark, root).lines_with_category()
    per = lines.groupBy("category", "product_number").agg(F.sum("amount").cast(MONEY).alias("revenue"))
    return top_k_with_ties(per, ["category"], [F.col("revenue").desc()], k).select(
        "category", "product_number", "revenue", F.col("rank").cast("int"))


def totals_per_order(lines: DataFrame) -> DataFrame:
    """One row per order: smallest customer and date among its lines, line count, units, amount."""
    return lines.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("order_date").alias("order_date"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("amount").cast(MONEY).alias("amount"))


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    return totals_per_order(SalesModel(spark, root).lines)


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How many orders have each number of lines, and their mean amount."""
    orders = totals_per_order(SalesModel(spark, root).lines)
    return orders.groupBy(F.col("lines").alias("basket_size")).agg(
        F.count(F.lit(1)).alias("orders"), (F.sum("amount").cast("double") / F.count("amount")).alias("avg_amount"))


def channel_mix_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly orders and revenue per channel with the channel's share of the month."""
    lines = SalesModel(spark, root).lines.withColumn("channel", F.coalesce("channel", F.lit("unknown")))
    per = lines.groupBy(year_month("order_date").alias("order_month"), "channel").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("amount").cast(MONEY).alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy("order_month"))
    return per.withColumn("share", F.when(total != 0, F.col("revenue").cast("double") / total.cast("double")))


def sales_rollup_year_region_category(spark: SparkSession, root: str) -> DataFrame:
    """Revenue rolled up over year, customer region and category, with subtotals.

    Lines are summed per customer before the region is looked up, and per region before the
    subtotals, so neither step handles a large account or a line more than once.
    """
    model = SalesModel(spark, root)
    region = (model.locations.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.min("region").alias("region")))
    sums = [F.sum("lines").alias("lines"), F.sum("revenue").cast(MONEY).alias("revenue")]
    bought = (model.lines_with_category().groupBy("customer_id", F.year("order_date").alias("year"), "category")
              .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").cast(MONEY).alias("revenue")))
    cells = (bought.join(region, "customer_id", "left")
             .groupBy("year", F.coalesce("region", F.lit(UNKNOWN)).alias("region"), "category").agg(*sums))
    out = cells.rollup("year", "region", "category").agg(
        *sums, F.grouping_id("year", "region", "category").alias("_gid"))
    # grouping_id bits are set for rolled-up columns; rollup only drops trailing columns,
    # so the number of set bits is the number of rolled-up columns.
    level = (F.col("_gid").bitwiseAND(1) + F.shiftright(F.col("_gid"), 1).bitwiseAND(1)
             + F.shiftright(F.col("_gid"), 2).bitwiseAND(1)).cast("int")
    return out.select(F.col("year").cast("int"), "region", "category", level.alias("level"), "lines", "revenue")


def yoy_category_growth(spark: SparkSession, root: str) -> DataFrame:
    """Yearly revenue per category with the previous year's revenue and growth rate."""
    lines = SalesModel(spark, root).lines_with_category()
    per = lines.groupBy("category", F.year("order_date").alias("year")).agg(
        F.sum("amount").cast(MONEY).alias("revenue"))
    prev = per.select("category", (F.col("year") + 1).alias("year"), F.col("revenue").alias("prev_revenue"))
    growth = F.when(F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
                    (F.col("revenue") - F.col("prev_revenue")).cast("double") / F.col("prev_revenue").cast("double"))
    return (per.join(prev, ["category", "year"], "left")
            .select("category", F.col("year").cast("int"), "revenue", "prev_revenue", growth.alias("growth")))


def shipping_lead_time(spark: SparkSession, root: str) -> DataFrame:
    """Days from order to shipment per channel: lines, mean, lower median and maximum."""
    lines = (SalesModel(spark, root).lines.where(F.col("ship_date").isNotNull())
             .select(F.coalesce("channel", F.lit("unknown")).alias("channel"),
                     F.datediff("ship_date", "order_date").alias("lead")))
    # Everything comes from one (channel, lead days, lines) histogram, so the lines are read
    # once; the histogram has a row per channel and distinct lead time.
    hist = lines.groupBy("channel", "lead").agg(F.count(F.lit(1)).alias("_n"))
    by_channel = Window.partitionBy("channel")
    running = Window.partitionBy("channel").orderBy("lead").rowsBetween(Window.unboundedPreceding, 0)
    cum = (hist.withColumn("_cum", F.sum("_n").over(running))
               .withColumn("_tot", F.sum("_n").over(by_channel))
               .withColumn("_sum", F.sum(F.col("lead") * F.col("_n")).over(by_channel))
               .withColumn("_max", F.max("lead").over(by_channel)))
    return (cum.where(F.col("_cum") * 2 >= F.col("_tot"))
               .groupBy("channel").agg(
                   F.first("_tot").cast("bigint").alias("lines"),
                   (F.first("_sum") / F.first("_tot")).cast("double").alias("mean_days"),
                   F.min("lead").cast("int").alias("median_days"),
                   F.first("_max").cast("int").alias("max_days")))


def daily_revenue_running_total(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue with month-to-date and trailing seven-day totals.

    Month-to-date is a running sum partitioned by month. The trailing total spreads each
    day's revenue onto itself and the six following days and sums per target day, so no
    window has to span the whole calendar.
    """
    lines = SalesModel(spark, root).lines
    daily = reuse(lines.groupBy("order_date").agg(F.sum("amount").cast(MONEY).alias("revenue")))
    mtd = Window.partitionBy(F.trunc("order_date", "month")).orderBy("order_date").rowsBetween(
        Window.unboundedPreceding, 0)
    spread = (daily.select(F.explode(F.sequence(F.col("order_date"), F.date_add("order_date", 6))).alias("order_date"),
                           "revenue")
              .groupBy("order_date").agg(F.sum("revenue").cast(MONEY).alias("trailing_7d")))
    return (daily.withColumn("month_to_date", F.sum("revenue").over(mtd).cast(MONEY))
            .join(spread, "order_date", "left")
            .select("order_date", "revenue", "month_to_date", "trailing_7d"))


def approx_customers_by_category_month(spark: SparkSession, root: str, lg_k: int = 16) -> DataFrame:
    """Approximate distinct buying customers per category and month.

    Each group keeps a mergeable HLL sketch (a fixed few kilobytes), so partial sketches
    are combined map-side and a hot group never materialises its customer set.
    """
    lines = SalesModel(spark, root).lines_with_category()
    return lines.groupBy(year_month("order_date").alias("order_month"), "category").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).alias("customers"))


def approx_amount_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 95th percentile of line amounts per category."""
    lines = SalesModel(spark, root).lines_with_category()
    q = F.percentile_approx("amount", [0.25, 0.5, 0.75, 0.95], accuracy)
    out = lines.groupBy("category").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
    return out.select("category", "lines", *[F.col("_q")[i].cast("decimal(18,2)").alias(n)
                                              for i, n in enumerate(["p25", "p50", "p75", "p95"])])


def heavy_hitter_products(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all current lines, with their line counts.

    Counting per product is a partially aggregated group-by (one row per product and task
    before the shuffle), so the counts are exact at no extra cost. The total is the sum of
    the counts, so the lines are read once.
    """
    lines = SalesModel(spark, root).lines
    per = reuse(lines.groupBy("product_number").agg(F.count(F.lit(1)).alias("est_lines")))
    total = per.select(F.sum("est_lines")).scalar()
    return per.where(F.col("est_lines") >= total * F.lit(share))


def price_outlier_lines(spark: SparkSession, root: str, factor: int = 3) -> DataFrame:
    """Lines whose unit price is over ``factor`` times, or under 1/``factor`` of, the
    product's lower-median price."""
    lines = SalesModel(spark, root).lines.where(F.col("unit_price") > 0)
    typical = lower_median(lines, ["product_number"], "unit_price", "typical_price")
    joined = lines.join(typical, "product_number")
    return joined.where((F.col("unit_price") > F.col("typical_price") * F.lit(factor))
                        | (F.col("unit_price") * F.lit(factor) < F.col("typical_price"))).select(
        "order_id", "line_number", "product_number", "unit_price",
        F.col("typical_price").cast("decimal(18,2)"),
        (F.col("unit_price") / F.col("typical_price")).cast("double").alias("ratio"))


def unit_price_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Valid lines whose amount exceeds quantity times unit price by more than a cent."""
    clean = SalesModel(spark, root).clean_sales.where(F.col("unit_price").isNotNull())
    list_amount = (F.col("quantity") * F.col("unit_price")).cast(MONEY)
    return (clean.withColumn("list_amount", list_amount)
            .where(F.col("amount") > F.col("list_amount") + F.lit(0.01).cast("decimal(3,2)"))
            .select("order_id", "line_number", "source_file", "quantity", "unit_price", "amount", "list_amount",
                    (F.col("amount") - F.col("list_amount")).cast(MONEY).alias("excess")))


# ---- reference SQL (DuckDB), used by the tests -------------------------------------------

SALES_BY_CATEGORY_MONTH_SQL = with_views("""
SELECT strftime(order_date, '%Y-%m') AS order_month, category, count(*) AS lines, count(DISTINCT order_id) AS orders,
       sum(quantity)::BIGINT AS quantity, sum(amount)::DECIMAL(28,2) AS revenue
FROM lines_cat GROUP BY 1, 2""")

TOP_PRODUCTS_PER_CATEGORY_SQL = with_views("""
SELECT category, product_number, revenue, rank::INTEGER AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS rank FROM (
    SELECT category, product_number, sum(amount)::DECIMAL(28,2) AS revenue FROM lines_cat GROUP BY 1, 2))
WHERE rank <= 10""")

ORDER_TOTALS_SQL = with_views("""
SELECT order_id, min(customer_id) AS customer_id, min(order_date) AS order_date, count(*) AS lines,
       sum(quantity)::BIGINT AS quantity, sum(amount)::DECIMAL(28,2) AS amount
FROM lines GROUP BY order_id""")

BASKET_SIZE_DISTRIBUTION_SQL = with_views("""
SELECT lines AS basket_size, count(*) AS orders, avg(amount)::DOUBLE AS avg_amount FROM (
  SELECT order_id, count(*) AS lines, sum(amount) AS amount FROM lines GROUP BY order_id) GROUP BY 1""")

CHANNEL_MIX_BY_MONTH_SQL = with_views("""
SELECT order_month, channel, orders, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY order_month) <> 0
            THEN (revenue / sum(revenue) OVER (PARTITION BY order_month))::DOUBLE END AS share FROM (
  SELECT strftime(order_date, '%Y-%m') AS order_month, coalesce(channel, 'unknown') AS channel,
         count(DISTINCT order_id) AS orders, sum(amount)::DECIMAL(28,2) AS revenue FROM lines GROUP BY 1, 2)""")

SALES_ROLLUP_YEAR_REGION_CATEGORY_SQL = with_views("""
SELECT year(order_date)::INTEGER AS year, coalesce(r.region, 'UNKNOWN') AS region, category,
       (grouping(year(order_date)) + grouping(coalesce(r.region, 'UNKNOWN')) + grouping(category))::INTEGER AS level,
       count(*) AS lines, sum(amount)::DECIMAL(28,2) AS revenue
FROM lines_cat l LEFT JOIN (SELECT customer_id, min(region) AS region FROM locations WHERE customer_id IS NOT NULL
                            GROUP BY 1) r USING (customer_id)
GROUP BY ROLLUP (year(order_date), coalesce(r.region, 'UNKNOWN'), category)""")

YOY_CATEGORY_GROWTH_SQL = with_views("""
SELECT a.category, a.year, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue IS NOT NULL AND b.revenue <> 0 THEN ((a.revenue - b.revenue) / b.revenue)::DOUBLE END AS growth
FROM (SELECT category, year(order_date)::INTEGER AS year, sum(amount)::DECIMAL(28,2) AS revenue FROM lines_cat GROUP BY 1, 2) a
LEFT JOIN (SELECT category, year(order_date)::INTEGER AS year, sum(amount)::DECIMAL(28,2) AS revenue
           FROM lines_cat GROUP BY 1, 2) b ON a.category = b.category AND b.year = a.year - 1""")

SHIPPING_LEAD_TIME_SQL = with_views("""
SELECT coalesce(channel, 'unknown') AS channel, count(*) AS lines, avg(ship_date - order_date)::DOUBLE AS mean_days,
       quantile_disc(ship_date - order_date, 0.5)::INTEGER AS median_days, max(ship_date - order_date)::INTEGER AS max_days
FROM lines WHERE ship_date IS NOT NULL GROUP BY 1""")

DAILY_REVENUE_RUNNING_TOTAL_SQL = with_views("""
SELECT order_date, revenue,
       sum(revenue) OVER (PARTITION BY date_trunc('month', order_date) ORDER BY order_date)::DECIMAL(28,2) AS month_to_date,
       sum(revenue) OVER (ORDER BY order_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)::DECIMAL(28,2)
         AS trailing_7d
FROM (SELECT order_date, sum(amount)::DECIMAL(28,2) AS revenue FROM lines GROUP BY 1)""")

HEAVY_HITTER_PRODUCTS_SQL = with_views("""
SELECT product_number, count(*) AS est_lines FROM lines GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM lines)""")

PRICE_OUTLIER_LINES_SQL = with_views("""
SELECT l.order_id, l.line_number, l.product_number, l.unit_price, t.typical_price,
       (l.unit_price / t.typical_price)::DOUBLE AS ratio
FROM lines l JOIN (SELECT product_number, quantile_disc(unit_price, 0.5) AS typical_price FROM lines
                   WHERE unit_price > 0 GROUP BY 1) t USING (product_number)
WHERE l.unit_price > 0 AND (l.unit_price > 3 * t.typical_price OR l.unit_price < t.typical_price / 3)""")

UNIT_PRICE_MISMATCH_SQL = with_views("""
SELECT order_id, line_number, source_file, quantity, unit_price, amount, (quantity * unit_price)::DECIMAL(28,2) AS list_amount,
       (amount - quantity * unit_price)::DECIMAL(28,2) AS excess
FROM clean_sales WHERE unit_price IS NOT NULL AND amount > quantity * unit_price + 0.01""")
