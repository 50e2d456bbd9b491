"""Data-quality reports over the raw feeds: rejects, duplicates, missing extracts, late
lines, unknown references and column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeclean.functions import clean_text, parse_date, utc_date, utc_midnight_seconds, year_month
from lakeclean.operators.compare import table_diff
from lakeclean.plans import sales
from lakeclean.plans.model import SalesModel
from lakeclean.plans.sql_common import WS, txt, with_views
from lakeclean.plans.sales import RAW_COLUMNS
from lakeclean.session import work_path
from lakeclean.sources.files import write_table
from lakeclean.sources.tables import FEED_TABLES, read_table

MONEY = "decimal(28,2)"
# Name of a daily sales extract: erp/sales_transactions_<shop>_<yyyyMMdd>.csv
SALES_EXTRACT_PATTERN = r"^erp/sales_transactions_([^/]*)_([0-9]{8})\.csv$"


def reject_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Validation failures per rule and order month (NULL month when the date is unparseable)."""
    rej = SalesModel(spark, root).rejects
    return (rej.select(year_month(parse_date("order_date")).alias("order_month"),
                       F.explode("reject_reasons").alias("rule"))
            .groupBy("order_month", "rule").agg(F.count(F.lit(1)).alias("failures")))


def file_reject_rates(spark: SparkSession, root: str, threshold: float = 0.05) -> DataFrame:
    """Per extract file: lines, rejects, reject rate and whether it exceeds ``threshold``."""
    tagged = SalesModel(spark, root).tagged_sales
    per = tagged.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(~F.col("passed"), 1)).alias("rejected"))
    rate = (F.col("rejected") / F.col("lines")).cast("double")
    return per.withColumn("reject_rate", rate).withColumn("flagged", F.col("reject_rate") > F.lit(threshold))


def shop_of(path_col) -> F.Column:
    """Text between the second-last and last underscore of a file name."""
    name = F.element_at(F.split(path_col, "/"), -1)
    parts = F.split(name, "_")
    return F.when(F.size(parts) >= 3, F.element_at(parts, -2))


def shop_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines, valid lines and valid amount per shop and landing day (UTC)."""
    tagged = SalesModel(spark, root).tagged_sales
    valid = F.col("passed")
    return tagged.groupBy(shop_of(F.col("source_file")).alias("shop"), utc_date("landed_at").alias("landing_day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(valid, 1)).alias("valid_lines"),
        F.sum(F.when(valid, F.col("amount"))).cast(MONEY).alias("valid_amount"))


def late_lines(clean: DataFrame, grace_days: int = 7) -> DataFrame:
    """Clean lines landing on or after order date + ``grace_days`` + 1 at 00:00 UTC."""
    cutoff = utc_midnight_seconds(F.date_add("order_date", grace_days + 1))
    return clean.where(F.unix_seconds("landed_at") >= cutoff).select(
        "order_id", "line_number", "order_date", "source_file", "landed_at",
        F.datediff(utc_date("landed_at"), "order_date").cast("int").alias("delay_days"))


def late_sales_lines(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Clean sales lines that landed more than seven days after their order date.

    They are written to the folder ``quarantine`` (by default a new one under the shared
    checkpoint folder) and read back from there.
    """
    late = late_lines(SalesModel(spark, root).clean_sales)
    path = quarantine or work_path(spark, "late-sales-lines")
    write_table(late, path)
    return spark.read.schema(late.schema).parquet(path)


def sample_rejects_per_rule(spark: SparkSession, root: str, seed: int = 42, per_rule: int = 100) -> DataFrame:
    """A uniform sample without replacement of up to ``per_rule`` rejected lines per rule.

    Each (rule, row) gets a pseudo-random key from a seeded hash of its content and, for rows
    that repeat, of its number among the repeats, so every row is drawn on its own and the
    sample depends on the seed only, not on partitioning. Taking the
    smallest keys per rule is a ``row_number() <= n`` filter, planned as a per-partition
    limit before the shuffle.
    """
    rej = SalesModel(spark, root).rejects
    cols = ["order_id", "line_number", "customer_id", "order_date", "ship_date", "quantity", "amount", "source_file"]
    repeat = F.row_number().over(Window.partitionBy(*RAW_COLUMNS).orderBy(F.lit(0)))
    exploded = (rej.select("reject_reasons", *RAW_COLUMNS).withColumn("_repeat", repeat)
                .select(F.explode("reject_reasons").alias("rule"), "_repeat", *RAW_COLUMNS))
    key = F.xxhash64(F.lit(seed), "rule", "_repeat", *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in RAW_COLUMNS])
    w = Window.partitionBy("rule").orderBy("_key")
    return (exploded.withColumn("_key", key).withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= per_rule).select("rule", *cols))


def sales_unknown_products(spark: SparkSession, root: str) -> DataFrame:
    """Product numbers in valid lines that match no product version."""
    model = SalesModel(spark, root)
    known = model.products.select("product_number").where(F.col("product_number").isNotNull()).distinct()
    # Summed first: a product sold very often then meets the product list as one row.
    sold = model.clean_sales.groupBy("product_number").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").cast(MONEY).alias("amount"),
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"))
    return sold.join(known, "product_number", "left_anti")


def sales_unknown_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids in valid lines with no row in the cleaned customer master."""
    model = SalesModel(spark, root)
    # Summed by order and then by customer before the join, so a very large account is one row.
    orders = model.clean_sales.groupBy("customer_id", "order_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("amount"))
    bought = orders.groupBy("customer_id").agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("orders"), F.sum("amount").cast(MONEY).alias("amount"))
    return bought.join(model.customers.select("customer_id"), "customer_id", "left_anti")


CHANGE_COLUMNS = ["customer_id", "product_number", "order_date", "ship_date", "quantity", "unit_price", "amount",
                  "channel"]
# Parts in which the lines of one split of the sales table are gathered, so that a part is sorted in memory.
PARTS_PER_SPLIT = 8


def duplicate_sales_report(spark: SparkSession, root: str) -> DataFrame:
    """Per extract file: lines, exact repeats, keys resent from earlier files and changed ones.

    Rows are gathered by order line once, in more parts the larger the table is, and all steps
    up to the counts per file stay within these parts: equal rows are counted, then folded to one
    row per (key, file) with the sorted set of their contents and to one per (key, landing time)
    that lists its files; ``lag`` over a key's few landing times gives the contents of the latest
    earlier landing. Rows without a key are spread by their content, as only repeats matter there.
    """
    raw = read_table(spark, root, FEED_TABLES["sales_transactions"])
    line = ["_oid", "_ln", "_spread"]
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), PARTS_PER_SPLIT * raw.rdd.getNumPartitions())
    has_key = F.col("_oid").isNotNull() & F.col("_ln").isNotNull()
    rows = (raw.select(*RAW_COLUMNS, clean_text("order_id").alias("_oid"), clean_text("line_number").alias("_ln"))
            .withColumn("_spread", F.when(~has_key, F.xxhash64(*RAW_COLUMNS))).repartition(parts, *line))
    per_key_file = (rows.groupBy(*line, *RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
                    .groupBy(*line, "source_file").agg(
                        F.sum("_n").alias("lines"), F.sum(F.col("_n") - 1).alias("exact_repeats"), F.min("landed_at").alias("landed_at"),
                        F.array_sort(F.collect_set(F.struct(*CHANGE_COLUMNS))).alias("_rows")))
    per_landing = per_key_file.groupBy(*line, "landed_at").agg(
        F.collect_list(F.struct("source_file", "lines", "exact_repeats", "_rows")).alias("_files"))
    w = Window.partitionBy(*line).orderBy("landed_at")
    landing_rows = F.array_sort(F.array_distinct(F.flatten("_files._rows")))
    resent = has_key & F.col("source_file").isNotNull() & F.col("_prev_rows").isNotNull()
    return (per_landing.select(*line, "_files", F.lag(landing_rows).over(w).alias("_prev_rows"))
            .select("_oid", "_ln", F.inline("_files"), "_prev_rows")
            .groupBy("source_file").agg(
                F.sum("lines").alias("lines"), F.sum("exact_repeats").alias("exact_repeats"),
                F.count(F.when(resent, 1)).alias("resent"),
                F.count(F.when(resent & ~F.col("_rows").eqNullSafe(F.col("_prev_rows")), 1)).alias("changed")))


def missing_extract_days(spark: SparkSession, root: str) -> DataFrame:
    """Per shop: first and last extract day, days with files and days without one."""
    files = SalesModel(spark, root).landing_files
    m = files.select(shop_of(F.col("path")).alias("shop"),
                     F.try_to_date(F.nullif(F.regexp_extract("path", SALES_EXTRACT_PATTERN, 2), F.lit("")),
                                   "yyyyMMdd").alias("day"),
                     F.col("path").rlike(SALES_EXTRACT_PATTERN).alias("_ok"))
    days = m.where("_ok").where(F.col("day").isNotNull()).select("shop", "day").distinct()
    return (days.groupBy("shop").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                                     F.count(F.lit(1)).cast("int").alias("days_with_files"))
            .withColumn("missing_days",
                        (F.datediff("last_day", "first_day") + 1 - F.col("days_with_files")).cast("int")))


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs, blanks and distinct trimmed values for every column of one table.

    Rows, NULLs and blanks of all columns come from one plain aggregate. Only the distinct
    counts need (column, value) pairs, in a group-by that is partially aggregated.
    """
    trimmed = {c: F.nullif(F.btrim(F.col(c).cast("string"), F.lit(" \t\r\n")), F.lit("")) for c in df.columns}
    totals = df.agg(F.count(F.lit(1)).alias("rows"), *[
        F.struct(F.lit(c).alias("column_name"), F.count(F.when(F.col(c).isNull(), 1)).alias("nulls"),
                 F.count(F.when(F.col(c).isNotNull() & t.isNull(), 1)).alias("blanks")).alias(f"_{i}")
        for i, (c, t) in enumerate(trimmed.items())])
    counts = totals.select("rows", F.inline(F.array(*[f"_{i}" for i in range(len(trimmed))])))
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), t.alias("t")) for c, t in trimmed.items()])
    distinct = (df.select(F.inline(pairs)).where(F.col("t").isNotNull()).distinct()
                .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values")))
    return (counts.join(distinct, "column_name", "left")
            .select(F.lit(table_name).alias("table_name"), "column_name", "rows", "nulls", "blanks",
                    F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values")))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile every column of the six raw feeds."""
    model = SalesModel(spark, root)
    out = None
    for feed, table in FEED_TABLES.items():
        p = profile_table(model.raw(feed), table)
        out = p if out is None else out.unionByName(p)
    return out


def landing_decisions(files: DataFrame, systems=("erp", "crm")) -> DataFrame:
    """Why each landing path is or is not ingested into bronze (first matching reason wins)."""
    segs = F.split("path", "/")
    first = F.element_at(segs, 1)
    name = F.element_at(segs, -1)
    decision = (F.when(~first.isin(*systems), F.lit("unknown_system"))
                .when(F.size(segs) > 2, F.lit("subfolder"))
                .when(~name.endswith(F.lit(".csv")), F.lit("not_csv"))
                .otherwise(F.lit("ingested")))
    return files.select("path", decision.alias("decision"),
                        F.when(decision == "ingested", F.concat(first, F.lit("/"), first, F.lit("_"), name))
                        .alias("bronze_path"), "size_bytes")


def landing_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every landing file with the ingestion decision and its bronze path."""
    return landing_decisions(SalesModel(spark, root).landing_files)


def follow_up_rejects(tagged: DataFrame) -> DataFrame:
    """What became of every order line that was rejected at least once.

    ``tagged`` holds all landed rows as ``sales.tag_sales`` returns them. Rows belong to one line if their raw order id and
    line number are equal once trimmed, blank as NULL; NULL equals NULL. ``repaired_at`` is when the first valid copy
    landed after the first rejected one; ``missing`` tells that no valid copy ever did. Valid copies are
    reduced to their distinct landing times first, so a key with very many rows stays small.
    """
    keyed = tagged.select(clean_text("raw_order_id").alias("order_id"), clean_text("raw_line_number").alias("line_number"), "landed_at", "passed", "reject_reasons")
    keys = ["order_id", "line_number"]
    failed = [F.max(F.array_contains("reject_reasons", rule)).alias(rule) for rule in sales.RULE_NAMES]
    rejected = keyed.where(~F.col("passed")).groupBy(*keys).agg(F.count("*").alias("rejected_rows"), F.min("landed_at").alias("first_rejected_at"), *failed)
    reasons = F.filter(F.array(*[F.when(F.col(rule), F.lit(rule)) for rule in sales.RULE_NAMES]), lambda r: r.isNotNull())
    valid = keyed.where("passed").select(*[F.col(k).alias(f"valid_{k}") for k in keys], F.col("landed_at").alias("valid_at")).distinct()
    same = [F.col(k).eqNullSafe(F.col(f"valid_{k}")) for k in keys]
    found = (valid.join(rejected.select(*keys, "first_rejected_at"), same).groupBy(*[f"valid_{k}" for k in keys])
             .agg(F.min(F.when(F.col("valid_at") > F.col("first_rejected_at"), F.col("valid_at"))).alias("repaired_at"), F.lit(True).alias("found")))
    return rejected.join(found, same, "left").select(*keys, "rejected_rows", reasons.alias("reject_reasons"), "first_rejected_at", "repaired_at",
                                                      F.col("found").isNull().alias("missing"))


def sales_reject_followup(spark: SparkSession, root: str) -> DataFrame:
    return follow_up_rejects(SalesModel(spark, root).tagged_sales)


def silver_table_diff(spark: SparkSession, root: str) -> DataFrame:
    """What the merged sales lines hold otherwise than the valid copies landed before July 2024."""
    model = SalesModel(spark, root)
    before = model.clean_sales.where(F.unix_seconds("landed_at") < utc_midnight_seconds(F.lit("2024-07-01").cast("date")))
    return table_diff(before, model.lines.select(*sales.CLEAN_COLUMNS))


# ---- reference SQL (DuckDB), used by the tests -------------------------------------------

REJECT_REASON_COUNTS_SQL = with_views("""
SELECT strftime(order_date, '%Y-%m') AS order_month, rule, count(*) AS failures
FROM (SELECT order_date, unnest(reject_reasons) AS rule FROM sales_tagged WHERE len(reject_reasons) > 0) GROUP BY 1, 2""")

FILE_REJECT_RATES_SQL = with_views("""
SELECT source_file, min(landed_at) AS landed_at, count(*) AS lines,
       count(CASE WHEN len(reject_reasons) > 0 THEN 1 END) AS rejected,
       (count(CASE WHEN len(reject_reasons) > 0 THEN 1 END) / count(*))::DOUBLE AS reject_rate,
       count(CASE WHEN len(reject_reasons) > 0 THEN 1 END) / count(*) > 0.05 AS flagged
FROM sales_tagged GROUP BY 1""")

SHOP_DAILY_VOLUME_SQL = with_views("""
SELECT CASE WHEN len(string_split(string_split(source_file, '/')[-1], '_')) >= 3
            THEN string_split(string_split(source_file, '/')[-1], '_')[-2] END AS shop,
       (landed_at AT TIME ZONE 'UTC')::DATE AS landing_day, count(*) AS lines,
       count(CASE WHEN len(reject_reasons) = 0 THEN 1 END) AS valid_lines,
       sum(CASE WHEN len(reject_reasons) = 0 THEN amount END)::DECIMAL(28,2) AS valid_amount
FROM sales_tagged GROUP BY 1, 2""")

LATE_SALES_LINES_SQL = with_views("""
SELECT order_id, line_number, order_date, source_file, landed_at,
       ((landed_at AT TIME ZONE 'UTC')::DATE - order_date)::INTEGER AS delay_days
FROM clean_sales WHERE (landed_at AT TIME ZONE 'UTC') >= (order_date + INTERVAL 8 DAY)""")

SALES_UNKNOWN_PRODUCTS_SQL = with_views("""
SELECT product_number, count(*) AS lines, sum(amount)::DECIMAL(28,2) AS amount, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date
FROM clean_sales s WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_number = s.product_number)
GROUP BY 1""")

SALES_UNKNOWN_CUSTOMERS_SQL = with_views("""
SELECT customer_id, count(*) AS lines, count(DISTINCT order_id) AS orders, sum(amount)::DECIMAL(28,2) AS amount
FROM clean_sales s WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = s.customer_id) GROUP BY 1""")

DUPLICATE_SALES_REPORT_SQL = f"""
WITH keyed AS (
  SELECT {txt('order_id')} AS oid, {txt('line_number')} AS ln, source_file, landed_at,
         {{'c': customer_id, 'p': product_number, 'o': order_date, 's': ship_date, 'q': quantity, 'u': unit_price,
          'a': amount, 'ch': channel}} AS row
  FROM erp_sales_transactions WHERE {txt('order_id')} IS NOT NULL AND {txt('line_number')} IS NOT NULL),
kf AS (SELECT oid, ln, source_file, min(landed_at) AS landed_at, list_sort(list_distinct(list(row))) AS rows
       FROM keyed GROUP BY 1, 2, 3),
kl AS (SELECT oid, ln, landed_at, list_sort(list_distinct(flatten(list(rows)))) AS lrows FROM kf GROUP BY 1, 2, 3),
prev AS (SELECT oid, ln, landed_at, lag(lrows) OVER (PARTITION BY oid, ln ORDER BY landed_at) AS prows FROM kl),
flags AS (SELECT kf.source_file, count(*) AS resent, count(CASE WHEN kf.rows IS DISTINCT FROM prev.prows THEN 1 END) AS changed
          FROM kf JOIN prev USING (oid, ln, landed_at) WHERE prev.prows IS NOT NULL GROUP BY 1),
ex AS (SELECT source_file, sum(n - 1) AS exact_repeats FROM (
         SELECT source_file, count(*) AS n FROM erp_sales_transactions
         GROUP BY order_id, line_number, customer_id, product_number, order_date, ship_date, quantity, unit_price,
                  amount, channel, source_file, landed_at) GROUP BY 1)
SELECT f.source_file, f.lines, coalesce(ex.exact_repeats, 0)::BIGINT AS exact_repeats,
       coalesce(flags.resent, 0)::BIGINT AS resent, coalesce(flags.changed, 0)::BIGINT AS changed
FROM (SELECT source_file, count(*) AS lines FROM erp_sales_transactions GROUP BY 1) f
LEFT JOIN ex USING (source_file) LEFT JOIN flags USING (source_file)"""

MISSING_EXTRACT_DAYS_SQL = """
SELECT shop, min(day) AS first_day, max(day) AS last_day, count(*)::INTEGER AS days_with_files,
       ((max(day) - min(day)) + 1 - count(*))::INTEGER AS missing_days
FROM (SELECT DISTINCT regexp_extract(path, '^erp/sales_transactions_([^/]*)_([0-9]{8})\\.csv$', 1) AS shop,
             try_strptime(regexp_extract(path, '^erp/sales_transactions_([^/]*)_([0-9]{8})\\.csv$', 2), '%Y%m%d')::DATE AS day
      FROM landing_files WHERE regexp_matches(path, '^erp/sales_transactions_([^/]*)_([0-9]{8})\\.csv$'))
WHERE day IS NOT NULL GROUP BY 1"""


def _profile_sql(table: str, columns: list[str]) -> str:
    parts = []
    for c in columns:
        v = f"CAST({c} AS VARCHAR)"
        t = f"nullif(trim({v}, {WS}), '')"
        parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                     f"count(*) - count({c}) AS nulls, count(CASE WHEN {c} IS NOT NULL AND {t} IS NULL THEN 1 END) AS blanks, "
                     f"count(DISTINCT {t}) AS distinct_values FROM {table}")
    return "\nUNION ALL\n".join(parts)


# Column names of the six raw feeds, as stored.
FEED_COLUMNS = {
    "crm_customer_master": ["customer_id", "customer_name", "segment", "account_balance", "updated_date"],
    "crm_customer_demographics": ["customer_id", "birth_date", "gender"],
    "crm_customer_locations": ["customer_id", "country", "region"],
    "erp_product_master": ["prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt"],
    "erp_product_categories": ["ID", "CAT", "SUBCAT", "MAINTENANCE"],
    "erp_sales_transactions": ["order_id", "line_number", "customer_id", "product_number", "order_date", "ship_date",
                               "quantity", "unit_price", "amount", "channel", "source_file", "landed_at"],
}

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(t, cols) for t, cols in FEED_COLUMNS.items())

LANDING_FILE_AUDIT_SQL = """
SELECT path, decision, CASE WHEN decision = 'ingested' THEN seg[1] || '/' || seg[1] || '_' || seg[-1] END AS bronze_path,
       size_bytes FROM (
  SELECT path, size_bytes, string_split(path, '/') AS seg,
         CASE WHEN string_split(path, '/')[1] NOT IN ('erp', 'crm') THEN 'unknown_system'
              WHEN len(string_split(path, '/')) > 2 THEN 'subfolder'
              WHEN NOT ends_with(string_split(path, '/')[-1], '.csv') THEN 'not_csv' ELSE 'ingested' END AS decision
  FROM landing_files)"""


SALES_REJECT_FOLLOWUP_SQL = with_views(f"""
SELECT k.order_id, k.line_number, k.rejected_rows, list_filter(k.rules, lambda x: x IS NOT NULL) AS reject_reasons, k.first_rejected_at,
       min(CASE WHEN c.landed_at > k.first_rejected_at THEN c.landed_at END) AS repaired_at, count(c.landed_at) = 0 AS missing
FROM rejected k LEFT JOIN keyed c ON len(c.reject_reasons) = 0 AND c.o IS NOT DISTINCT FROM k.order_id AND c.l IS NOT DISTINCT FROM k.line_number
GROUP BY ALL""", more=f"""
keyed AS (SELECT {txt('raw_order_id')} AS o, {txt('raw_line_number')} AS l, landed_at, reject_reasons FROM sales_tagged),
rejected AS (SELECT o AS order_id, l AS line_number, count(*) AS rejected_rows, min(landed_at) AS first_rejected_at,
  [{', '.join(f"CASE WHEN bool_or(list_contains(reject_reasons, '{rule}')) THEN '{rule}' END" for rule in sales.RULE_NAMES)}] AS rules
  FROM keyed WHERE len(reject_reasons) > 0 GROUP BY 1, 2)""")

SILVER_TABLE_DIFF_SQL = with_views("""
SELECT * FROM (
  SELECT order_id, line_number, customer_id, product_number, order_date, ship_date, quantity, unit_price, amount, channel, source_file, landed_at,
         count(*) FILTER (side = 0) AS copies_before, count(*) FILTER (side = 1) AS copies_after
  FROM (SELECT *, 0 AS side FROM clean_sales WHERE epoch(landed_at) < epoch(TIMESTAMP '2024-07-01')
        UNION ALL BY NAME SELECT * EXCLUDE (versions), 1 AS side FROM lines) GROUP BY ALL)
WHERE copies_before <> copies_after""")
