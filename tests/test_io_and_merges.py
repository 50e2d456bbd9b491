"""Readers, writers, partition overwrite, merges and JDBC round trips."""

from __future__ import annotations

import datetime as dt
import os
import re
import time

import pytest
from pyspark.sql import functions as F

from lakeclean.functions import add_technical_columns
from lakeclean.plans import feeds, merges
from lakeclean.plans.model import SalesModel
from lakeclean.session import written
from lakeclean.sources.files import overwrite_partitions, partition_stats, read_csv, read_parquet, write_reject, write_table


def test_csv_reader_keeps_text_and_pads_short_rows(spark, tmp_dir):
    path = os.path.join(tmp_dir, "f.csv")
    with open(path, "w") as f:
        f.write('a,b,c\n1, x ,""\n2,y\n3,z,w,extra')  # no final newline
    rows = read_csv(spark, path).orderBy("a").collect()
    assert [tuple(r) for r in rows] == [("1", " x ", ""), ("2", "y", None), ("3", "z", "w")]


def test_add_technical_columns_replaces_existing(spark):
    df = spark.createDataFrame([(1, "old")], "id int, data_create_date string")
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    out = add_technical_columns(df, ts)
    assert out.columns == ["id", "data_create_date"]
    assert out.first()[1] == dt.datetime(2024, 1, 1)


def test_reject_table_is_replaced_even_when_empty(spark, tmp_dir):
    path = os.path.join(tmp_dir, "reject")
    write_reject(spark.createDataFrame([(1,)], "x int"), path)
    write_reject(spark.createDataFrame([], "x int"), path)
    assert read_parquet(spark, path).count() == 0


def test_overwrite_partitions_leaves_other_partitions(spark, tmp_dir):
    path = os.path.join(tmp_dir, "t")
    write_table(spark.createDataFrame([("a", 1), ("b", 2)], "p string, v int"), path, partition_by=["p"])
    overwrite_partitions(spark.createDataFrame([("a", 10)], "p string, v int"), path, ["p"])
    overwrite_partitions(spark.createDataFrame([], "p string, v int"), path, ["p"])
    assert sorted(tuple(r) for r in read_parquet(spark, path).select("p", "v").collect()) == [("a", 10), ("b", 2)]


def test_sales_merge_is_order_and_replay_independent(spark, data_dir, tmp_dir):
    model = SalesModel(spark, f"{data_dir}/sf0.001")
    clean = model.clean_sales
    files = [r[0] for r in clean.select("source_file", "landed_at").distinct().orderBy("landed_at", "source_file").collect()]
    cut = len(files) // 2
    a, b = os.path.join(tmp_dir, "a"), os.path.join(tmp_dir, "b")
    merges.merge_sales_batch(spark, clean.where(F.col("source_file").isin(*files[:cut])), a)
    merges.merge_sales_batch(spark, clean.where(F.col("source_file").isin(*files[cut:])), a)
    merges.merge_sales_batch(spark, clean.where(F.col("source_file").isin(*files[cut:])), a)
    merges.merge_sales_batch(spark, clean, b)
    got_a = merges.current_sales_view(read_parquet(spark, a))
    got_b = merges.current_sales_view(read_parquet(spark, b))
    assert got_a.exceptAll(got_b).count() == 0 and got_b.exceptAll(got_a).count() == 0
    assert got_a.exceptAll(model.lines).count() == 0 and model.lines.exceptAll(got_a).count() == 0


def test_customer_upsert_equals_latest_snapshots(spark, data_dir, tmp_dir):
    model = SalesModel(spark, f"{data_dir}/sf0.001")
    out = merges.upsert_customer_master(spark, f"{data_dir}/sf0.001", os.path.join(tmp_dir, "c")).drop("data_create_date")
    assert out.exceptAll(model.customers).count() == 0 and model.customers.exceptAll(out).count() == 0


def _parts(path):
    return {d: sorted(os.listdir(os.path.join(path, d))) for d in os.listdir(path) if d.startswith("m=")}


def test_partitioned_upsert_rewrites_only_touched_partitions(spark, tmp_dir):
    from lakeclean.operators.merge import merge_latest, upsert_partitioned_parquet

    path = os.path.join(tmp_dir, "cur")
    schema = "k string, v int, m string"
    order = [F.col("v").desc()]

    def merge(rows):
        return upsert_partitioned_parquet(spark, spark.createDataFrame(rows, schema), path, ["k"], "m",
                                          lambda stored, batch: merge_latest(stored, batch, ["k"], order))

    def rows():
        return sorted(tuple(r) for r in read_parquet(spark, path).select("k", "v", "m").collect())

    merge([("k1", 1, "A"), ("k2", 1, "B"), ("k3", 1, "C"), ("k4", 1, None)])
    before = _parts(path)
    merge([("k1", 2, "A"), ("k1", 0, "A")])
    after = _parts(path)
    assert after["m=B"] == before["m=B"] and after["m=C"] == before["m=C"] and after["m=A"] != before["m=A"]
    assert rows() == [("k1", 2, "A"), ("k2", 1, "B"), ("k3", 1, "C"), ("k4", 1, None)]
    # k2 moves to another month and leaves B empty; the stale copy must not survive.
    merge([("k2", 5, "C")])
    assert rows() == [("k1", 2, "A"), ("k2", 5, "C"), ("k3", 1, "C"), ("k4", 1, None)]
    # A lower-ranked copy changes nothing; the NULL partition is kept throughout.
    merge([("k3", 0, "C")])
    assert rows() == [("k1", 2, "A"), ("k2", 5, "C"), ("k3", 1, "C"), ("k4", 1, None)]


def test_partition_stats_measure_the_stored_files(spark, tmp_path):
    path = tmp_path / "sales"
    rows = spark.createDataFrame([(i, "2024-01" if i % 3 else "2024-02") for i in range(30)], "id int, month string")
    write_table(rows.repartition(2), str(path), partition_by=["month"])
    found = {r["month"]: (r["files"], r["rows"], r["bytes"]) for r in partition_stats(spark, str(path), "month").collect()}
    stored = {m: list((path / f"month={m}").glob("*.parquet")) for m in ("2024-01", "2024-02")}
    assert found == {m: (len(f), n, sum(x.stat().st_size for x in f)) for (m, f), n in zip(stored.items(), (20, 10), strict=True)}


def test_a_customer_batch_applied_twice_changes_nothing(spark, data_dir, tmp_dir):
    path = os.path.join(tmp_dir, "customers")
    typed = feeds.typed_customer_master(spark.read.parquet(f"{data_dir}/sf0.001/crm_customer_master.parquet"))
    once = sorted(merges.merge_customer_batch(spark, typed, path).drop("data_create_date").collect(), key=str)
    assert once == sorted(merges.merge_customer_batch(spark, typed, path).drop("data_create_date").collect(), key=str)


def test_many_files_are_listed_by_few_tasks(spark, tmp_dir):
    paths = [f"{tmp_dir}/{i}.csv" for i in range(300)]
    for path in paths:
        with open(path, "w") as out:
            out.write("a\n1\n")
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before, context = spark.conf.get(name), spark.sparkContext
    context.setJobGroup("listing", "")
    read_csv(spark, paths)
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(s.numTasks for s in stages) <= 4 * context.defaultParallelism
    assert spark.conf.get(name) == before


def test_written_intermediates_leave_no_shuffle_files(spark):
    def shuffled() -> set[str]:
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return set(re.findall(r"shuffle_\d+", files.mkString("\n")))

    before = shuffled()
    counts = written(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    end = time.monotonic() + 10  # files are freed in the background
    while shuffled() - before and time.monotonic() < end:
        time.sleep(0.1)
    assert not shuffled() - before
    assert counts.count() == 7
