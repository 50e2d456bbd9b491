"""The cleaned views every analytical query starts from, built lazily from the raw tables.

``SalesModel`` is a thin holder of DataFrames: nothing is computed until a query runs an
action, and each property composes the feed cleaning rules once so all queries agree on
them (one definition of a current sales line, of a product's category, of a customer's
country).
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeclean.operators.joins import as_of_lookup, broadcast_if_small, validity_segments
from lakeclean.plans import feeds, sales
from lakeclean.sources.tables import COUNTRY_ALIASES, FEED_TABLES, LANDING_FILES, ensure_parallelism, read_table

UNMATCHED = "Unmatched"
UNKNOWN = "UNKNOWN"
REFERENCE_DATE = dt.date(2025, 1, 1)


class SalesModel:
    """Lazily built clean views over one folder of raw tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def raw(self, feed: str) -> DataFrame:
        df = read_table(self.spark, self.root, FEED_TABLES.get(feed, feed))
        # The sales feed is the one large table; the others are small reference feeds.
        return ensure_parallelism(df) if feed == "sales_transactions" else df

    @cached_property
    def aliases(self) -> DataFrame:
        return read_table(self.spark, self.root, COUNTRY_ALIASES)

    @cached_property
    def landing_files(self) -> DataFrame:
        return read_table(self.spark, self.root, LANDING_FILES)

    # ---- clean feeds -------------------------------------------------------------------
    @cached_property
    def products(self) -> DataFrame:
        return feeds.clean_product_master(self.raw("product_master"))

    @cached_property
    def categories(self) -> DataFrame:
        return feeds.clean_product_categories(self.raw("product_categories"))

    @cached_property
    def customers(self) -> DataFrame:
        return feeds.clean_customer_master(self.raw("customer_master"))

    @cached_property
    def demographics(self) -> DataFrame:
        return feeds.clean_customer_demographics(self.raw("customer_demographics"))

    @cached_property
    def locations(self) -> DataFrame:
        return feeds.clean_customer_locations(self.raw("customer_locations"), self.aliases)

    @cached_property
    def tagged_sales(self) -> DataFrame:
        return sales.tag_sales(self.raw("sales_transactions"))

    @cached_property
    def clean_sales(self) -> DataFrame:
        return sales.clean_rows(self.tagged_sales)

    @cached_property
    def rejects(self) -> DataFrame:
        return sales.reject_rows(self.tagged_sales)

    @cached_property
    def lines(self) -> DataFrame:
        """Current order lines: one per (order_id, line_number), latest clean copy."""
        return sales.current_lines(self.clean_sales)

    # ---- shared lookups ----------------------------------------------------------------
    @cached_property
    def small_categories(self) -> DataFrame:
        """Clean categories, broadcast when their checked size allows."""
        return broadcast_if_small(self.categories)

    @cached_property
    def product_category(self) -> DataFrame:
        """Per product number: the smallest category id among its versions and its category
        name (``Unmatched`` when the id has no category)."""
        per_number = (self.products.where(F.col("product_number").isNotNull())
                      .groupBy("product_number").agg(F.min("category_id").alias("category_id")))
        cats = self.small_categories.select("category_id", "category")
        return (per_number.join(cats, "category_id", "left")
                .select("product_number", "category_id",
                        F.coalesce("category", F.lit(UNMATCHED)).alias("category")))

    def lines_with_category(self, lines: DataFrame | None = None) -> DataFrame:
        """Lines with the category of their product number (``Unmatched`` if unknown)."""
        lines = self.lines if lines is None else lines
        pc = broadcast_if_small(self.product_category.select("product_number", "category"))
        return (lines.join(pc, "product_number", "left")
                .withColumn("category", F.coalesce("category", F.lit(UNMATCHED))))

    @cached_property
    def customer_location(self) -> DataFrame:
        """One location per customer: non-NULL country first, then smallest country and region."""
        w = Window.partitionBy("customer_id").orderBy(F.col("country").asc_nulls_last(),
                                                       F.col("region").asc_nulls_last())
        return (self.locations.where(F.col("customer_id").isNotNull())
                .withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
                .select("customer_id", "country", "region"))

    @cached_property
    def customer_demographic(self) -> DataFrame:
        """One demographic row per customer: non-NULL birth date first, smallest date, gender."""
        w = Window.partitionBy("customer_id").orderBy(F.col("birth_date").asc_nulls_last(),
                                                       F.col("gender").asc_nulls_last())
        return (self.demographics.where(F.col("customer_id").isNotNull())
                .withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
                .select("customer_id", "birth_date", "gender"))

    @cached_property
    def customer_360(self) -> DataFrame:
        """Current master record with one demographic and one location row per customer."""
        age = (F.year(F.lit(REFERENCE_DATE)) - F.year("birth_date")
               - F.when((F.month(F.lit(REFERENCE_DATE)) < F.month("birth_date"))
                        | ((F.month(F.lit(REFERENCE_DATE)) == F.month("birth_date"))
                           & (F.dayofmonth(F.lit(REFERENCE_DATE)) < F.dayofmonth("birth_date"))), 1)
               .otherwise(0))
        return (self.customers.join(self.customer_demographic, "customer_id", "left")
                .join(self.customer_location, "customer_id", "left")
                .select("customer_id", "customer_name", "segment", "account_balance", "birth_date",
                        F.when(F.col("birth_date").isNotNull(), age).cast("int").alias("age_years"),
                        F.coalesce("gender", F.lit("Unknown")).alias("gender"), "country", "region"))

    @cached_property
    def product_segments(self) -> DataFrame:
        """Disjoint validity segments per product number, each won by one version."""
        versions = self.products.where(F.col("product_number").isNotNull()).select(
            "product_number", "start_date", "end_date", "product_id", "category_id", "cost")
        return validity_segments(versions, "product_number", "start_date", "end_date",
                                 ["start_date", "product_id"]).select(
            "product_number", "seg_start", "seg_end", "product_id", "category_id", "cost")

    @cached_property
    def lines_with_version(self) -> DataFrame:
        """Current lines with the product version valid on their order date and the margin."""
        joined = as_of_lookup(self.lines, self.product_segments, "product_number", "order_date")
        margin = (F.col("amount") - F.col("quantity") * F.col("cost")).cast("decimal(28,2)")
        return joined.withColumn("margin", F.when(F.col("cost").isNotNull(), margin))
