"""One surviving record for customers that registered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeclean.plans.mining import customer_duplicate_clusters
from lakeclean.plans.model import SalesModel
from lakeclean.session import work_path
from lakeclean.sources.files import write_table


def surviving_ids(customers: DataFrame, clusters: DataFrame) -> DataFrame:
    """``customer_id`` and ``surviving_id`` of every customer: the smallest id of its cluster, or its own."""
    members = clusters.select("customer_id", "cluster_id")
    least = members.groupBy("cluster_id").agg(F.min("customer_id").alias("surviving_id"))
    return (customers.select("customer_id").join(members.join(least, "cluster_id").drop("cluster_id"), "customer_id", "left")
            .select("customer_id", F.coalesce("surviving_id", "customer_id").alias("surviving_id")))


def merge_customers(customers: DataFrame, redirects: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per surviving customer, with the values, balances and sales of all ids that it stands for.

    Name and segment each come from the member with the latest snapshot that has one (NULL dates are
    oldest, ties go to the smallest id). Lines are summed per customer and order before they are
    redirected, so a customer with a tenth of all lines is spread over tasks.
    """
    def latest(column: str):
        row = F.struct("updated_date", (-F.col("customer_id")).alias("minus_id"), F.col(column).alias("value"))
        return F.max(F.when(F.col(column).isNotNull(), row))["value"].alias(column)

    records = customers.join(redirects, "customer_id").groupBy("surviving_id").agg(
        F.array_sort(F.collect_list("customer_id")).alias("member_ids"), latest("customer_name"), latest("segment"),
        F.sum("account_balance").cast("decimal(28,2)").alias("account_balance"))
    orders = lines.groupBy("customer_id", "order_id").agg(F.sum("amount").alias("amount"), F.max("order_date").alias("order_date"))
    sold = (orders.join(redirects, "customer_id").groupBy("surviving_id", "order_id").agg(F.sum("amount").alias("amount"), F.max("order_date").alias("order_date"))
            .groupBy("surviving_id").agg(F.count("*").alias("orders"), F.sum("amount").alias("revenue"), F.max("order_date").alias("last_order")))
    return records.join(sold, "surviving_id", "left").select(
        F.col("surviving_id").alias("customer_id"), "member_ids", "customer_name", "segment", "account_balance",
        F.coalesce("orders", F.lit(0)).alias("orders"), F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue"), "last_order")


def merged_customer_master(spark: SparkSession, root: str, redirects_path: str | None = None) -> DataFrame:
    """Merge duplicate registrations, and write a table from every old id to the surviving one.

    That table, ``customer_id`` and ``surviving_id``, replaces the one at ``redirects_path`` (by default a new one
    under the shared checkpoint folder), so that other tables can follow old ids.
    """
    model = SalesModel(spark, root)
    redirects = surviving_ids(model.customers, customer_duplicate_clusters(spark, root))
    path = redirects_path or work_path(spark, "customer-redirects")
    write_table(redirects, path)
    return merge_customers(model.customers, spark.read.schema(redirects.schema).parquet(path), model.lines)
