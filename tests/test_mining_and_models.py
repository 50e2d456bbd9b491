"""Pattern mining, clustering, models and approximate queries checked by brute force,
held-out accuracy or their error bounds."""

from __future__ import annotations

import itertools
import math
import unicodedata
from collections import Counter

from pyspark.sql import functions as F

from lakeclean.plans import mining, quality, sales_analytics
from lakeclean.plans.model import SalesModel


def test_frequent_itemsets_match_brute_force(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    baskets = [set(r.items) for r in mining.baskets(SalesModel(spark, root).lines).collect()]
    n = len(baskets)
    threshold = max(20, math.ceil(0.001 * n))
    counts = Counter()
    for b in baskets:
        for size in range(1, 4):
            for combo in itertools.combinations(sorted(b), size):
                counts[combo] += 1
    expected = {k: v for k, v in counts.items() if v >= threshold}
    got = {tuple(r.items): r.orders for r in mining.frequent_itemsets(spark, root).collect()}
    assert max(len(k) for k in got) <= 3
    assert got == expected


def test_customer_duplicate_clusters_match_brute_force(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rows = SalesModel(spark, root).customer_360.select("customer_id", "customer_name", "birth_date", "country").collect()

    def norm(s):
        return None if s is None else " ".join(unicodedata.normalize("NFKC", s).lower().split())

    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in itertools.combinations(rows, 2):
        na, nb = norm(a.customer_name), norm(b.customer_name)
        if na is not None and na == nb and ((a.birth_date is not None and a.birth_date == b.birth_date)
                                            or (a.country is not None and a.country == b.country)):
            ra, rb = find(a.customer_id), find(b.customer_id)
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    expected = {x: (min(g), len(g)) for g in groups.values() if len(g) > 1 for x in g}
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in mining.customer_duplicate_clusters(spark, root).collect()}
    assert got == expected


def test_approximate_distinct_customers_within_bounds(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    lines = SalesModel(spark, root).lines_with_category()
    exact = {(r.m, r.category): r.n for r in lines.groupBy(F.date_format("order_date", "yyyy-MM").alias("m"), "category")
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    approx = {(r.order_month, r.category): r.customers
              for r in sales_analytics.approx_customers_by_category_month(spark, root).collect()}
    assert set(exact) == set(approx)
    for k, n in exact.items():
        assert approx[k] == n if n <= 100 else abs(approx[k] - n) <= 0.05 * n


def test_approximate_quantiles_within_rank_bounds(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    amounts = {}
    for r in SalesModel(spark, root).lines_with_category().select("category", "amount").collect():
        amounts.setdefault(r.category, []).append(r.amount)
    for r in sales_analytics.approx_amount_quantiles(spark, root).collect():
        vals = sorted(amounts[r.category])
        n = len(vals)
        assert r.lines == n
        for q, v in zip([0.25, 0.5, 0.75, 0.95], [r.p25, r.p50, r.p75, r.p95]):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n


def test_reject_sample_laws(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rejects = SalesModel(spark, root).rejects
    failures = Counter(reason for r in rejects.select("reject_reasons").collect() for reason in r.reject_reasons)
    a = quality.sample_rejects_per_rule(spark, root, seed=5)
    per_rule = Counter(r.rule for r in a.collect())
    assert per_rule == {k: min(100, v) for k, v in failures.items()}
    again = quality.sample_rejects_per_rule(spark, root, seed=5)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, again.collect()))
    cols = ["order_id", "line_number", "customer_id", "order_date", "ship_date", "quantity", "amount", "source_file"]
    exploded = rejects.select(F.explode("reject_reasons").alias("rule"), *cols)
    assert a.exceptAll(exploded).count() == 0
