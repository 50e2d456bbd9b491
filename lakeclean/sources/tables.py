"""Readers for the raw feed tables kept as Parquet (one ``<name>.parquet`` per feed)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The six raw feeds plus the alias reference table, by their table names.
FEED_TABLES = {
    "customer_master": "crm_customer_master",
    "customer_demographics": "crm_customer_demographics",
    "customer_locations": "crm_customer_locations",
    "product_master": "erp_product_master",
    "product_categories": "erp_product_categories",
    "sales_transactions": "erp_sales_transactions",
}
COUNTRY_ALIASES = "country_aliases"
LANDING_FILES = "landing_files"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Spread a table read in fewer splits than the cluster has cores.

    Parquet splits at row groups, so a large file written as one row group is scanned (and
    every per-row parse after it runs) in a single task. Such an input is redistributed
    round-robin. Only inputs of fewer than 32 splits are, a few gigabytes at most; any
    larger table is returned unchanged and costs no shuffle, however many cores there are.
    """
    cores = min(32, df.sparkSession.sparkContext.defaultParallelism)
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
