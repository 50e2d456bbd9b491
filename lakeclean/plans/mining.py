"""Pattern mining and entity resolution: frequent product sets and pairs, and clusters of
customer records that probably denote the same party."""

from __future__ import annotations

import math
import unicodedata

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakeclean.operators.graph import connected_components, star_edges
from lakeclean.operators.joins import broadcast_if_small
from lakeclean.plans.model import SalesModel
from lakeclean.plans.sql_common import with_views
from lakeclean.session import reuse, written


def baskets(lines: DataFrame) -> DataFrame:
    """One row per order with the set of distinct product numbers on it."""
    return lines.groupBy("order_id").agg(F.array_distinct(F.collect_list("product_number")).alias("items"))


def _fp_model(orders: DataFrame, min_count: int, n_orders: int):
    # FPGrowth keeps sets with ceil(minSupport * N) orders or more; half an order below the
    # threshold keeps floating point error from lifting that ceiling by one.
    support = (min_count - 0.5) / n_orders
    return FPGrowth(itemsCol="items", minSupport=support, minConfidence=0.0).fit(orders)


def frequent_itemsets(spark: SparkSession, root: str, min_share: float = 0.001, min_orders: int = 20) -> DataFrame:
    """Every product set present in at least max(``min_orders``, ceil(``min_share`` * N)) orders.

    Spark ML's parallel FP-growth mines conditional trees per item group on the executors,
    so no candidate pairs are enumerated per order.
    """
    orders = baskets(SalesModel(spark, root).lines).checkpoint()
    n = orders.count()
    threshold = max(min_orders, math.ceil(min_share * n))
    if n < threshold:
        return spark.createDataFrame([], "items array<string>, size int, orders bigint")
    model = _fp_model(orders, threshold, n)
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"),
                                     F.col("freq").cast("bigint").alias("orders"))


def pair_counts(lines: DataFrame, min_orders: int) -> tuple[DataFrame, int]:
    """Ordered pairs of products in at least ``min_orders`` orders together, and the number of all orders.

    Columns: ``product_a``, ``product_b``, ``pair_orders``, ``orders_a``, ``orders_b``. Products in fewer orders
    have no such pair, so they go first. Pairs are formed by a join on the order, which Spark can
    spread over tasks where one order is very large, and are added up before they are shuffled.
    """
    items = reuse(lines.select("order_id", "product_number").distinct())
    counted = items.groupBy("product_number").agg(F.count("*").alias("orders")).where(F.col("product_number").isNotNull() & (F.col("orders") >= min_orders))
    counted = broadcast_if_small(reuse(counted))
    often = items.join(counted.select("product_number"), "product_number")
    same = F.col("a.order_id").eqNullSafe(F.col("b.order_id")) & (F.col("a.product_number") < F.col("b.product_number"))
    pairs = reuse(often.alias("a").join(often.alias("b"), same).groupBy(F.col("a.product_number").alias("one"), F.col("b.product_number").alias("other"))
                  .agg(F.count("*").alias("pair_orders")).where(F.col("pair_orders") >= min_orders))
    both = pairs.unionByName(pairs.select(F.col("other").alias("one"), F.col("one").alias("other"), "pair_orders"))
    for side, product, orders in (("one", "product_a", "orders_a"), ("other", "product_b", "orders_b")):
        both = both.join(counted.select(F.col("product_number").alias(side), F.col("orders").alias(orders)), side).withColumnRenamed(side, product)
    return both, items.select("order_id").distinct().count()


def frequent_product_pairs(spark: SparkSession, root: str, min_orders: int = 20) -> DataFrame:
    """Ordered product pairs bought together in at least ``min_orders`` orders, with support,
    confidence and lift."""
    pairs, n = pair_counts(SalesModel(spark, root).lines, min_orders)
    confidence = F.col("pair_orders") / F.col("orders_a")
    return pairs.select("product_a", "product_b", "pair_orders", (F.col("pair_orders") / F.lit(n)).alias("support"),
                        confidence.alias("confidence"), (confidence / (F.col("orders_b") / F.lit(n))).alias("lift"))


def recommend(lines: DataFrame, pairs: DataFrame, k: int = 10) -> DataFrame:
    """Up to ``k`` products for each customer that they have not bought, by the greatest confidence of a pair with one they have.

    Only pairs with a product that the customer has bought give candidates, so their number depends on the
    purchases, not on the size of the range. They are added up per customer and product, and ranked
    behind a limit in each task; an account with a tenth of all lines has at most one candidate per product.
    Confidences are compared as decimals of 25 places, which tell apart any two fractions of counts below
    10^12.
    """
    bought = reuse(lines.where(F.col("customer_id").isNotNull() & F.col("product_number").isNotNull()).select("customer_id", "product_number").distinct())
    share = F.col("pair_orders").cast("decimal(25,12)") / F.col("orders_a").cast("decimal(13,0)")
    rules = broadcast_if_small(reuse(pairs.select("product_a", "product_b", share.alias("share"), (F.col("pair_orders") / F.col("orders_a")).alias("score"))))
    found = (bought.join(rules, F.col("product_number") == F.col("product_a")).groupBy("customer_id", "product_b")
             .agg(F.min(F.struct((-F.col("share")).alias("minus_share"), "product_a", "score")).alias("best")))
    new = found.join(bought.withColumnRenamed("product_number", "product_b"), ["customer_id", "product_b"], "left_anti")
    order = Window.partitionBy("customer_id").orderBy("best.minus_share", "product_b")
    return (new.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("customer_id", "rank", F.col("product_b").alias("product_number"), "best.score", F.col("best.product_a").alias("because_of")))


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten products at most for every customer, from the pairs that at least 20 orders hold."""
    lines = written(SalesModel(spark, root).lines.select("order_id", "customer_id", "product_number"), "sold-products")
    return recommend(lines, pair_counts(lines, 20)[0])


@F.pandas_udf(StringType())
def normalise_name(names: pd.Series) -> pd.Series:
    """NFKC-normalised, lower-cased name with inner whitespace runs collapsed."""
    def one(s):
        if s is None:
            return None
        return " ".join(unicodedata.normalize("NFKC", s).lower().split())
    return names.map(one)


def customer_duplicate_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Groups of customer ids linked by equal normalised name and equal birth date or country.

    Each (name, birth date) and (name, country) group contributes star edges to its
    smallest id, and connected components follow chains of such links.
    """
    c360 = SalesModel(spark, root).customer_360.select(
        "customer_id", normalise_name("customer_name").alias("norm_name"), "birth_date", "country")
    named = c360.where(F.col("norm_name").isNotNull()).withColumnRenamed("customer_id", "id")
    by_birth = star_edges(named.where(F.col("birth_date").isNotNull()), ["norm_name", "birth_date"])
    by_country = star_edges(named.where(F.col("country").isNotNull()), ["norm_name", "country"])
    comps = connected_components(by_birth.unionByName(by_country))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select(F.col("id").alias("customer_id"),
                                                F.col("component").alias("cluster_id"), "cluster_size")


# ---- reference SQL (DuckDB), used by the tests -------------------------------------------

FREQUENT_PRODUCT_PAIRS_SQL = with_views("""
SELECT a.product_number AS product_a, b.product_number AS product_b, count(*) AS pair_orders,
       (count(*) / n.n)::DOUBLE AS support, (count(*) / ca.c)::DOUBLE AS confidence,
       ((count(*) / ca.c) / (cb.c / n.n))::DOUBLE AS lift
FROM (SELECT DISTINCT order_id, product_number FROM lines WHERE product_number IS NOT NULL) a
JOIN (SELECT DISTINCT order_id, product_number FROM lines WHERE product_number IS NOT NULL) b
  ON a.order_id = b.order_id AND a.product_number <> b.product_number
JOIN (SELECT product_number, count(DISTINCT order_id) AS c FROM lines GROUP BY 1) ca ON ca.product_number = a.product_number
JOIN (SELECT product_number, count(DISTINCT order_id) AS c FROM lines GROUP BY 1) cb ON cb.product_number = b.product_number
CROSS JOIN (SELECT count(DISTINCT order_id) AS n FROM lines) n
GROUP BY a.product_number, b.product_number, n.n, ca.c, cb.c HAVING count(*) >= 20""")


PRODUCT_RECOMMENDATIONS_SQL = with_views("""
SELECT customer_id, rank::INTEGER AS rank, b AS product_number, score, a AS because_of FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, b) AS rank FROM (
    SELECT t.customer_id, p.b, p.a, p.score, row_number() OVER (PARTITION BY t.customer_id, p.b ORDER BY p.score DESC, p.a) AS rn
    FROM bought t JOIN pairs p ON t.product_number = p.a
    WHERE NOT EXISTS (SELECT 1 FROM bought o WHERE o.customer_id = t.customer_id AND o.product_number = p.b)) WHERE rn = 1) WHERE rank <= 10""", more="""
items AS (SELECT DISTINCT order_id, product_number FROM lines WHERE product_number IS NOT NULL),
bought AS (SELECT DISTINCT customer_id, product_number FROM lines WHERE product_number IS NOT NULL),
totals AS (SELECT product_number, count(*) AS c FROM items GROUP BY 1),
pairs AS (SELECT a.product_number AS a, b.product_number AS b, count(*) / any_value(t.c) AS score
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_number <> b.product_number JOIN totals t ON t.product_number = a.product_number
  GROUP BY 1, 2 HAVING count(*) >= 20)""")
