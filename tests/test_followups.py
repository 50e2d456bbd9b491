"""Restated months, rejected lines, merged customers, recommendations and table differences on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from lakeclean.operators.compare import table_diff
from lakeclean.plans import sales
from lakeclean.plans.merged_customers import merge_customers, merged_customer_master, surviving_ids
from lakeclean.plans.mining import recommend
from lakeclean.plans.model import SalesModel
from lakeclean.plans.quality import follow_up_rejects
from lakeclean.plans.restatement import restated_months

RAW = ", ".join(f"{c} {'timestamp' if c == 'landed_at' else 'string'}" for c in sales.RAW_COLUMNS)


def landed(spark, rows):
    """Raw rows from (order, line, customer, order date, amount, landing time)."""
    return spark.createDataFrame([(o, n, c, "P", d, None, "1", "1", a, "web", f"erp/{t:%m%d}.csv", t) for o, n, c, d, a, t in rows], RAW)


def at(month: int, day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, month, day, hour, tzinfo=dt.timezone.utc)


def test_each_month_is_compared_with_its_own_close(spark):
    rows = [("1", "1", "7", "2024-01-31", "10", at(2, 1)), ("1", "1", "7", "2024-01-31", "12", at(2, 8)),  # corrected at the close
            ("2", "1", "7", "2024-01-05", "5", at(2, 7, 23)), ("2", "1", "7", "2024-02-05", "5", at(2, 20)),  # moved to February
            ("3", "1", "7", "2024-01-09", "3", at(3, 1)),  # late
            ("4", "1", "7", "2024-01-09", "1", at(1, 9)), ("4", "1", "7", "2024-01-09", "1", at(1, 9))]  # sent twice
    found = {r.order_month: tuple(r)[1:] for r in restated_months(sales.clean_sales_transactions(landed(spark, rows))).collect()}
    assert found == {"2024-01": (3, 3, Decimal(16), Decimal(16), Decimal(0), 1, 1, 1), "2024-02": (1, 1, Decimal(5), Decimal(5), Decimal(0), 0, 0, 0)}


def test_rejected_lines_are_followed_up_by_trimmed_key(spark):
    good, bad = ("7", "2024-01-01", "1"), (None, "2024-01-01", "x")
    rows = [(" 1", "1", *bad, at(1, 2)), ("1 ", "1", *good, at(1, 2)), ("1", "1", *good, at(1, 4)), ("1", "1", None, "0", "1", at(1, 3)),
            ("2", "1", *good, at(1, 1)), ("2", "1", *bad, at(1, 2)), ("3", " ", *bad, at(1, 5)), ("3", None, *bad, at(1, 6)), ("9", "9", *good, at(1, 1))]
    found = {(r.order_id, r.line_number): tuple(r)[2:] for r in follow_up_rejects(sales.tag_sales(landed(spark, rows))).collect()}

    def day(n: int) -> dt.datetime:
        return dt.datetime(2024, 1, n)

    assert found == {("1", "1"): (2, ["missing_customer", "bad_order_date", "bad_amount"], day(2), day(4), False),
                     ("2", "1"): (1, ["missing_customer", "bad_amount"], day(2), None, False),
                     ("3", None): (2, ["missing_customer", "bad_amount"], day(5), None, True)}


def test_merged_customers_take_the_latest_known_values(spark):
    day = dt.date(2024, 1, 1)
    customers = spark.createDataFrame([(5, "New", None, Decimal("2.50"), day), (3, "Old", "CLUB", None, None), (4, None, "RETAIL", Decimal(-1), day), (9, None, None, None, None)],
                                      "customer_id long, customer_name string, segment string, account_balance decimal(18,2), updated_date date")
    clusters = spark.createDataFrame([(3, 3, 3), (4, 3, 3), (5, 3, 3)], "customer_id long, cluster_id long, cluster_size long")
    lines = spark.createDataFrame([(3, 1, Decimal(10), day), (5, 1, Decimal(1), day), (5, 2, Decimal(4), dt.date(2024, 2, 1)), (77, 3, Decimal(99), day)],
                                  "customer_id long, order_id long, amount decimal(18,2), order_date date")
    redirects = surviving_ids(customers, clusters)
    assert sorted(tuple(r) for r in redirects.collect()) == [(3, 3), (4, 3), (5, 3), (9, 9)]
    assert sorted(tuple(r) for r in merge_customers(customers, redirects, lines).collect()) == [
        (3, [3, 4, 5], "New", "RETAIL", Decimal("1.50"), 2, Decimal(15), dt.date(2024, 2, 1)), (9, [9], None, None, None, 0, Decimal(0), None)]


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_merged_customers_hold_every_id_and_all_their_revenue(spark, data_dir, tmp_dir, scale):
    root = f"{data_dir}/{scale}"
    rows = merged_customer_master(spark, root, f"{tmp_dir}/redirects").collect()
    model = SalesModel(spark, root)
    ids = sorted(r.customer_id for r in model.customers.select("customer_id").collect())
    assert sorted(i for r in rows for i in r.member_ids) == ids and len(rows) < len(ids)
    known = model.lines.join(model.customers.select("customer_id"), "customer_id", "left_semi")
    assert sum(r.revenue for r in rows) == known.agg({"amount": "sum"}).first()[0]
    redirects = {r.customer_id: r.surviving_id for r in spark.read.parquet(f"{tmp_dir}/redirects").collect()}
    assert redirects == {i: r.customer_id for r in rows for i in r.member_ids}


def test_recommendations_name_the_most_confident_purchase(spark):
    lines = spark.createDataFrame([(1, "a"), (1, "b"), (1, "b"), (2, "a"), (3, "d"), (None, "a"), (4, None)], "customer_id long, product_number string")
    # 333333333/999999999 and 1/3 are equal; 1000000/3000001 is less by a hair.
    pairs = spark.createDataFrame([("a", "b", 9, 10), ("b", "c", 1, 3), ("a", "c", 333333333, 999999999), ("a", "d", 1000000, 3000001), ("d", "a", 1, 2)],
                                  "product_a string, product_b string, pair_orders long, orders_a long")
    found = sorted((r.customer_id, r["rank"], r.product_number, r.because_of) for r in recommend(lines, pairs, 2).collect())
    assert found == [(1, 1, "c", "a"), (1, 2, "d", "a"), (2, 1, "b", "a"), (2, 2, "c", "a"), (3, 1, "a", "d")]


def test_table_differences_count_repeats_and_nulls(spark):
    schema = "k int, v string"
    a = spark.createDataFrame([(1, "x"), (1, "x"), (None, None), (2, "Y")], schema)
    b = spark.createDataFrame([("x", 1), (None, None), ("y", 2)], "v string, k int")
    want = {(1, "x"): (2, 1), (2, "Y"): (1, 0), (2, "y"): (0, 1)}
    assert {(r.k, r.v): (r.copies_before, r.copies_after) for r in table_diff(a, b).collect()} == want
    assert {(r.k, r.v): (r.copies_after, r.copies_before) for r in table_diff(b, a).collect()} == want
    assert table_diff(a, a).isEmpty()
    with pytest.raises(ValueError, match="v"):
        table_diff(a, b.drop("v"))
