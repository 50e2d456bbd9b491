"""Incremental maintenance of current tables: merging sales extracts and customer snapshot
batches, with one row per business key and the latest valid version winning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeclean.functions import run_stamp, year_month
from lakeclean.operators.merge import upsert_parquet, upsert_partitioned_parquet
from lakeclean.plans import feeds, sales
from lakeclean.plans.model import SalesModel
from lakeclean.session import work_path

CURRENT_SALES_COLUMNS = sales.CLEAN_COLUMNS + ["versions"]


def merge_sales_rows(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """One row per order line from stored and incoming rows: the copy ranked highest by
    ``sales.copy_rank`` (a stored row wins a full tie, so replaying a batch changes nothing)
    with the sorted distinct landing times of all of the line's copies.

    It is one group-by on the line key whose pick and landing sets are both partially
    aggregated before the shuffle, so a line with very many copies costs one row per task.
    """
    rows = batch.withColumn("_stored", F.lit(0))
    if stored is not None:
        rows = stored.withColumn("_stored", F.lit(1)).unionByName(rows)
    rest = [c for c in rows.columns if c not in sales.LINE_KEY and c not in ("landings", "_stored")]
    best = rows.groupBy(*sales.LINE_KEY).agg(
        F.max(F.struct(sales.copy_rank().alias("rank"), F.col("_stored"),
                       F.struct(*rest).alias("row"))).alias("_best"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("landings")))).alias("landings"))
    return best.select(*sales.LINE_KEY, *[F.col(f"_best.row.{c}").alias(c) for c in rest], "landings")


def merge_sales_batch(spark: SparkSession, clean_batch: DataFrame, table_path: str) -> DataFrame:
    """Merge clean sales rows into the current-lines table at ``table_path``.

    The stored table keeps, per order line, the winning copy and the sorted set of distinct
    landing times seen (``landings``), so ``versions`` stays exact however batches are cut
    and when a batch is applied again. It is partitioned by ``order_month``; a batch rewrites
    only the months it touches (late extracts reach back a few months, not the whole history).
    """
    batch = clean_batch.select(*sales.CLEAN_COLUMNS, F.array("landed_at").alias("landings"),
                               year_month("order_date").alias("order_month"))
    return upsert_partitioned_parquet(spark, batch, table_path, sales.LINE_KEY, "order_month", merge_sales_rows)


def current_sales_view(table: DataFrame) -> DataFrame:
    return table.select(*sales.CLEAN_COLUMNS, F.size("landings").cast("int").alias("versions"))


def upsert_sales_lines(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Merge the landed extracts into the current sales table, one landing year per batch; return the table."""
    table_path = table_path or work_path(spark, "silver-sales-current")
    clean = SalesModel(spark, root).clean_sales.withColumn("landing_year", F.year("landed_at"))
    # Written once by year, so that each batch reads its own lines and does not parse the whole table again.
    clean.write.partitionBy("landing_year").parquet(by_year := work_path(spark, "sales-by-year"))
    landed = spark.read.schema(clean.schema).parquet(by_year)
    years = [r[0] for r in landed.select("landing_year").distinct().orderBy("landing_year").collect()]
    if not years:
        return landed.select(*sales.CLEAN_COLUMNS, F.lit(0).alias("versions"))
    out = None
    for year in years:
        out = merge_sales_batch(spark, landed.where(F.col("landing_year").eqNullSafe(F.lit(year))), table_path)
    return current_sales_view(out)


def merge_customer_batch(spark: SparkSession, typed_batch: DataFrame, table_path: str,
                         run_ts: dt.datetime | None = None) -> DataFrame:
    """Merge typed customer snapshots into the current customer table.

    A snapshot replaces the stored row only if it ranks above it (later date, then larger
    balance, then smaller name); rows without an id are dropped.
    """
    batch = (typed_batch.where(F.col("customer_id").isNotNull()).select(*feeds.CUSTOMER_COLUMNS)
             .withColumn("data_create_date", run_stamp(run_ts)))
    return upsert_parquet(spark, batch, table_path, ["customer_id"], feeds.snapshot_order())


def upsert_customer_master(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Apply customer snapshots in batches by snapshot year (undated first); return the current customer table."""
    table_path = table_path or work_path(spark, "silver-customers-current")
    typed = feeds.typed_customer_master(SalesModel(spark, root).raw("customer_master"))
    years = [r[0] for r in typed.select(F.year("updated_date").alias("y")).distinct().collect()]
    years = sorted(years, key=lambda y: (y is not None, y or 0))
    batches = [typed.where(F.year("updated_date").eqNullSafe(F.lit(y))) for y in years] or [typed]
    out = None
    for batch in batches:
        out = merge_customer_batch(spark, batch, table_path)
    return out.select(*feeds.CUSTOMER_COLUMNS, "data_create_date")
