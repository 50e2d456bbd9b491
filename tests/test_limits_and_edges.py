"""Edge cases that must not lose or repeat rows: long chains, emptied partitions, tiny and odd inputs.

All rows are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lakeclean.operators.graph import connected_components
from lakeclean.operators.merge import upsert_partitioned_parquet
from lakeclean.plans import merges
from lakeclean.plans.customers import order_band
from lakeclean.plans.mining import frequent_itemsets, frequent_product_pairs
from lakeclean.plans.quality import duplicate_sales_report
from lakeclean.plans.sales import RAW_COLUMNS
from lakeclean.sources.files import write_table


def test_long_chains_form_one_component(spark):
    chain = [(i, i + 1) for i in range(300)] + [(1000, 1001), (1001, 1000), (5, 5), (None, 7)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(chain, "src long, dst long")).collect()}
    assert found == {i: 0 for i in range(301)} | {1000: 1000, 1001: 1000}


def test_an_emptied_partition_leaves_others_untouched(spark, tmp_dir):
    path = os.path.join(tmp_dir, "t")
    schema = "k int, v int, month string"

    def latest(stored, batch):
        return batch if stored is None else stored.join(batch, "k", "left_anti").unionByName(batch)

    upsert_partitioned_parquet(spark, spark.createDataFrame([(1, 1, "a"), (2, 1, "b"), (3, 1, "c")], schema), path, ["k"], "month", latest)
    before = {f: os.stat(f"{path}/month=b/{f}").st_mtime_ns for f in os.listdir(f"{path}/month=b")}
    out = upsert_partitioned_parquet(spark, spark.createDataFrame([(1, 2, "c")], schema), path, ["k"], "month", latest)
    assert sorted(tuple(r) for r in out.select("k", "v", "month").collect()) == [(1, 2, "c"), (2, 1, "b"), (3, 1, "c")]
    assert before == {f: os.stat(f"{path}/month=b/{f}").st_mtime_ns for f in os.listdir(f"{path}/month=b")}


def test_a_rerun_leaves_no_old_partition_in_a_dynamic_session(spark, tmp_dir):
    path, old = os.path.join(tmp_dir, "t"), spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for months in ("ab", "b"):
            write_table(spark.createDataFrame([(1, m) for m in months], "v int, month string"), path, partition_by=["month"])
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", old)
    assert [r.month for r in spark.read.parquet(path).collect()] == ["b"]


def sales_row(**changed) -> dict:
    row = dict.fromkeys(RAW_COLUMNS, "x") | {
        "order_id": "1", "line_number": "1", "customer_id": "7", "order_date": "2024-01-01", "ship_date": "2024-01-02", "quantity": "1",
        "unit_price": "1.00", "amount": "1.00", "landed_at": "2024-01-03T00:00:00Z"}
    return row | changed


def write_sales(folder: str, rows: list[dict]) -> None:
    os.makedirs(folder)
    with open(f"{folder}/part.csv", "w") as file:
        file.write(",".join(RAW_COLUMNS) + "\n")
        file.writelines(",".join('"' + r[c].replace('"', '""') + '"' for c in RAW_COLUMNS) + "\n" for r in rows)


def test_few_orders_have_no_frequent_products(spark, tmp_dir):
    rows = spark.createDataFrame([sales_row(order_id=str(i), product_number="P") for i in range(5)])
    rows.select([F.col(c).cast("timestamp") if c == "landed_at" else F.col(c) for c in RAW_COLUMNS]).write.parquet(f"{tmp_dir}/erp_sales_transactions.parquet")
    assert frequent_itemsets(spark, tmp_dir).count() == 0
    assert frequent_product_pairs(spark, tmp_dir).count() == 0


def test_order_bands(spark):
    rows = spark.createDataFrame([(n,) for n in (1, 2, 4, 5, 9, 10, 400)], "n int").select(order_band(F.col("n")).alias("b")).collect()
    assert [r.b for r in rows] == ["1", "2-4", "2-4", "5-9", "5-9", "10+", "10+"]


@pytest.fixture()
def without_sales(spark, data_dir, tmp_dir) -> str:
    """The smallest tables, with an empty sales table."""
    source, sales = f"{data_dir}/sf0.001", "erp_sales_transactions.parquet"
    for name in os.listdir(source):
        if name != sales:
            os.symlink(f"{source}/{name}", f"{tmp_dir}/{name}")
    spark.read.parquet(f"{source}/{sales}").limit(0).write.parquet(f"{tmp_dir}/{sales}")
    return tmp_dir


@pytest.mark.parametrize("query", [merges.upsert_sales_lines])
def test_no_sales_give_no_rows(spark, data_dir, without_sales, query):
    empty = query(spark, without_sales)
    assert empty.collect() == []
    assert [(f.name, f.dataType) for f in empty.schema] == [(f.name, f.dataType) for f in query(spark, f"{data_dir}/sf0.001").schema]


def test_resent_lines_are_found_with_one_exchange_of_the_rows(spark, tmp_dir):
    def row(order: str | None, file: str, day: int, amount: str = "5.00") -> tuple:
        return order, "1", "7", "P-1", "2024-01-01", None, "1", "5.00", amount, "web", file, f"2024-01-0{day} 00:00:00"

    rows = [row("1", "a", 1), row(" 1", "a", 1), row("1", "a", 1), row(None, "a", 1), row(None, "a", 1),
            row("1", "b", 2), row(None, "b", 2), row("2", "b", 2), row("1", "c", 3, "6.00"), row("2", "c", 3)]
    (spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS)).withColumn("landed_at", F.col("landed_at").cast("timestamp"))
     .write.parquet(f"{tmp_dir}/erp_sales_transactions.parquet"))
    report = duplicate_sales_report(spark, tmp_dir)
    assert sorted(map(tuple, report.collect())) == [("a", 5, 2, 0, 0), ("b", 3, 0, 1, 0), ("c", 2, 0, 2, 1)]
    plan = report._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Exchange hashpartitioning") == 2  # by order line, and the counts by file


def test_sales_batches_do_not_read_the_whole_table_again(spark, tmp_dir, monkeypatch):
    rows = spark.createDataFrame([sales_row(landed_at=f"{year}-01-03T00:00:00Z", amount=f"{year}.00") for year in (2022, 2023, 2024)])
    root = os.path.join(tmp_dir, "raw")
    rows.select([F.col(c).cast("timestamp") if c == "landed_at" else F.col(c) for c in RAW_COLUMNS]).write.parquet(f"{root}/erp_sales_transactions.parquet")
    merge, files = merges.merge_sales_batch, []

    def merged(spark, batch, path):
        files.append(set(batch.inputFiles()))
        return merge(spark, batch, path)

    monkeypatch.setattr(merges, "merge_sales_batch", merged)
    assert [(int(r["amount"]), r["versions"]) for r in merges.upsert_sales_lines(spark, root).collect()] == [(2024, 3)]
    assert len(files) == 3 and not any(root in name for names in files for name in names)
