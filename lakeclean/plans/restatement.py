"""How far a month's revenue moved after the month was closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeclean.functions import year_month
from lakeclean.plans import sales
from lakeclean.plans.model import SalesModel
from lakeclean.plans.sql_common import with_views

CLOSES_AFTER_DAYS = 7


def closing_seconds(order_date: Column) -> Column:
    """Epoch seconds of 00:00 UTC on the eighth of the month after a date's."""
    return (F.unix_date(F.last_day(order_date)) + 1 + CLOSES_AFTER_DAYS).cast("bigint") * 86400


def restated_months(clean: DataFrame) -> DataFrame:
    """Lines and revenue per order month, now and as known when the month closed.

    ``clean`` holds all valid copies of the order lines. A copy was a line's current one at its month's
    close if it had landed by then and the next better copy had not. So one ordered list of
    the distinct copies of a line, gathered by one group-by, gives the state at every close: no month
    needs a pass of its own. A line that moved to another month counts as removed from the one and
    added to the other.
    """
    copy = F.struct(sales.copy_rank().alias("rank"), closing_seconds(F.col("order_date")).alias("closes"),
                    year_month("order_date").alias("month"), "amount")
    copies = clean.groupBy(*sales.LINE_KEY).agg(F.array_sort(F.collect_set(copy)).alias("copies"))

    def landed(one: Column) -> Column:
        return F.unix_micros(one["rank"]["landed_at"])

    def current_at_close(one: Column, at: Column) -> Column:
        closes = one["closes"] * 1_000_000
        later = F.get("copies", at + 1)
        return (landed(one) < closes) & (later.isNull() | (landed(later) >= closes))

    now = F.element_at("copies", -1)
    closed = F.transform(F.filter("copies", current_at_close),
                         lambda c: F.struct(c["month"].alias("month"), c["amount"].alias("closed"), F.when(c["month"] == now["month"], now["amount"]).alias("now")))
    unseen = F.when(~F.exists(closed, lambda c: c["month"] == now["month"]), F.array(
        F.struct(now["month"].alias("month"), F.lit(None).cast("decimal(18,2)").alias("closed"), now["amount"].alias("now"))))
    states = copies.select(F.explode(F.concat(closed, F.coalesce(unseen, F.array()))).alias("s")).select("s.*")

    def revenue(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(28,2)")

    return states.groupBy(F.col("month").alias("order_month")).agg(
        F.count("closed").alias("lines_at_close"), F.count("now").alias("lines_now"),
        revenue("closed").alias("revenue_at_close"), revenue("now").alias("revenue_now"),
        (revenue("now") - revenue("closed")).cast("decimal(28,2)").alias("restated"),
        F.count_if(F.col("closed").isNull()).alias("added_lines"), F.count_if(F.col("now").isNull()).alias("removed_lines"),
        F.count_if(F.col("closed") != F.col("now")).alias("changed_lines"))


def month_close_restatement(spark: SparkSession, root: str) -> DataFrame:
    return restated_months(SalesModel(spark, root).clean_sales)


# ---- reference SQL (DuckDB), used by the tests -------------------------------------------

MONTH_CLOSE_RESTATEMENT_SQL = with_views("""
SELECT strftime(coalesce(n.m, c.m), '%Y-%m') AS order_month, count(c.amount) AS lines_at_close, count(n.amount) AS lines_now,
       coalesce(sum(c.amount), 0)::DECIMAL(28,2) AS revenue_at_close, coalesce(sum(n.amount), 0)::DECIMAL(28,2) AS revenue_now,
       (coalesce(sum(n.amount), 0) - coalesce(sum(c.amount), 0))::DECIMAL(28,2) AS restated,
       count(*) FILTER (c.amount IS NULL) AS added_lines, count(*) FILTER (n.amount IS NULL) AS removed_lines,
       count(*) FILTER (c.amount <> n.amount) AS changed_lines
FROM now n FULL JOIN at_close c ON n.m = c.m AND n.order_id IS NOT DISTINCT FROM c.order_id AND n.line_number IS NOT DISTINCT FROM c.line_number
GROUP BY 1""", more="""
months AS (SELECT DISTINCT date_trunc('month', order_date) AS m FROM clean_sales),
at_close AS (
  SELECT m, order_id, line_number, amount FROM (
    SELECT months.m, c.*, row_number() OVER (PARTITION BY months.m, order_id, line_number ORDER BY landed_at DESC, source_file DESC) AS rn
    FROM months JOIN clean_sales c ON epoch(c.landed_at) < epoch(months.m + INTERVAL 1 MONTH + INTERVAL 7 DAY))
  WHERE rn = 1 AND date_trunc('month', order_date) = m),
now AS (SELECT date_trunc('month', order_date) AS m, order_id, line_number, amount FROM lines)""")
