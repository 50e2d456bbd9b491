"""Reusable operators checked against brute-force computations on small inputs."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from lakeclean.operators.graph import connected_components, star_edges
from lakeclean.operators.joins import as_of_lookup, broadcast_if_small, find_orphans, validity_segments
from lakeclean.operators.ranking import top_k_with_ties, value_order_counts
from lakeclean.operators.stats import lower_median


def test_value_order_counts_matches_brute_force(spark):
    rnd = random.Random(3)
    values = [rnd.randint(0, 40) for _ in range(500)] + [None, None]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = {r.v: (r.n_equal, r.n_less, r.n_total) for r in value_order_counts(df, "v", buckets=7).collect()}
    present = [v for v in values if v is not None]
    for v in set(present):
        assert got[v] == (present.count(v), sum(1 for x in present if x < v), len(present))


def test_lower_median(spark):
    rows = [("a", 1), ("a", 2), ("a", 3), ("a", 4), ("b", 5), ("b", 5), ("b", 9), ("c", 7), ("c", None)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = {r.g: r.median for r in lower_median(df, ["g"], "v").collect()}
    assert got == {"a": 2, "b": 5, "c": 7}


def test_top_k_with_ties_keeps_boundary_ties(spark):
    df = spark.createDataFrame([("x", 10), ("x", 9), ("x", 9), ("x", 1), ("y", 3)], "g string, v int")
    got = sorted((r.g, r.v, r.rank) for r in top_k_with_ties(df, ["g"], [F.col("v").desc()], 2).collect())
    assert got == [("x", 9, 2), ("x", 9, 2), ("x", 10, 1), ("y", 3, 1)]


def test_connected_components_follow_chains(spark):
    edges = [(1, 2), (2, 3), (10, 11), (4, 3), (20, 21), (21, 22), (22, 20)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.id: r.component for r in connected_components(df).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 10: 10, 11: 10, 20: 20, 21: 20, 22: 20}


def test_star_edges_link_groups_without_all_pairs(spark):
    members = spark.createDataFrame([(i, "n") for i in range(1, 6)] + [(9, "m")], "id long, name string")
    edges = star_edges(members, ["name"]).collect()
    assert sorted((e.src, e.dst) for e in edges) == [(2, 1), (3, 1), (4, 1), (5, 1)]


def test_find_orphans_ignores_null_keys(spark):
    child = spark.createDataFrame([(1, "A"), (2, "B"), (3, None)], "id int, k string")
    parent = spark.createDataFrame([("A",)], "k string")
    assert [r.id for r in find_orphans(child, parent, ["k"]).collect()] == [2]


def test_broadcast_if_small_checks_estimated_size(spark):
    small = spark.range(10)
    assert "broadcast" in broadcast_if_small(small, 10_000)._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" not in broadcast_if_small(small, 5)._jdf.queryExecution().logical().toString().lower()


def test_broadcast_needs_the_measured_size_under_the_limit(spark, tmp_dir):
    from lakeclean.operators.joins import estimated_bytes, measured_bytes

    # Few rows of long, repetitive text: the compressed file is small, the rows are not.
    path = f"{tmp_dir}/wide"
    spark.createDataFrame([(i, "x" * 10_000, [1, 2]) for i in range(3)] + [(3, None, None)],
                          "id long, t string, a array<int>").write.parquet(path)
    wide = spark.read.parquet(path)
    assert estimated_bytes(wide) < 10_000
    assert measured_bytes(wide) >= 30_000
    assert "broadcast" not in broadcast_if_small(wide, 10_000)._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" in broadcast_if_small(wide, 100_000)._jdf.queryExecution().logical().toString().lower()


def test_as_of_lookup_matches_brute_force(spark):
    D = dt.date
    versions = [("P", D(2020, 1, 1), D(2020, 12, 31), 1), ("P", D(2020, 6, 1), None, 2), ("P", D(2021, 3, 1), D(2021, 2, 1), 3),
                ("Q", D(2020, 1, 1), D(2020, 1, 31), 4), ("Q", None, None, 5)]
    facts = [("P", D(2019, 12, 31)), ("P", D(2020, 3, 1)), ("P", D(2020, 7, 1)), ("P", D(2021, 6, 1)),
             ("Q", D(2020, 1, 31)), ("Q", D(2020, 2, 1)), ("R", D(2020, 1, 1))]
    vdf = spark.createDataFrame(versions, "k string, s date, e date, id int")
    fdf = spark.createDataFrame(facts, "k string, d date")
    segs = validity_segments(vdf, "k", "s", "e", ["s", "id"]).select("k", "seg_start", "seg_end", "id")
    got = {(r.k, r.d): r.id for r in as_of_lookup(fdf, segs, "k", "d").collect()}

    def brute(k, d):
        valid = [(s, i) for kk, s, e, i in versions if kk == k and s is not None and s <= d and (e is None or e >= d)]
        return max(valid)[1] if valid else None

    assert got == {(k, d): brute(k, d) for k, d in facts}


def test_attach_categories_keeps_every_product_row(spark):
    from lakeclean.operators.joins import attach_categories

    products = spark.createDataFrame([(1, "AC_BR"), (2, "CO_PE"), (3, None), (4, "AC_BR")],
                                     "product_id int, category_id string")
    cats = spark.createDataFrame([("AC_BR", "Accessories", True), ("WS_SK", "Clothing", False)],
                                 "category_id string, category string, needs_maintenance boolean")
    got = sorted(tuple(r) for r in attach_categories(products, cats)
                 .select("product_id", "category", "needs_maintenance").collect())
    assert got == [(1, "Accessories", True), (2, None, None), (3, None, None), (4, "Accessories", True)]
