"""Stored tables keep every row when a change is interrupted at any point."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeclean.operators.compaction import compact
from lakeclean.operators.merge import merge_latest, upsert_parquet, upsert_partitioned_parquet
from lakeclean.sources import changes
from lakeclean.sources.changes import read_stored

SCHEMA = "k int, v string, m string"


def contents(df) -> Counter:
    return Counter(tuple(r) for r in df.select("k", "v", "m").collect())


def small_files(spark, path: str) -> Counter:
    """Months of six, three and one file, with repeated rows, NULLs and month names that look like numbers."""
    rows = [(i % 7, None if i % 5 == 0 else "x" * (i % 3), m) for m, n in (("01", 60), ("2024-02", 30), ("2024-03", 10)) for i in range(n)]
    for at in range(0, 60, 10):
        batch = [r for m in ("01", "2024-02", "2024-03") for r in [x for x in rows if x[2] == m][at:at + 10]]
        spark.createDataFrame(batch, SCHEMA).coalesce(1).write.mode("append").partitionBy("m").parquet(path)
    return Counter(rows)


def names(path) -> dict:
    return {d.name: sorted(f.name for f in d.glob("*.parquet")) for d in path.glob("m=*")}


def stored(spark, path: str):
    return read_stored(spark, path).withColumn("m", F.regexp_extract("_metadata.file_path", "m=([^/]+)/", 1))


def test_small_files_are_packed_and_rows_kept(spark, tmp_path):
    rows = small_files(spark, str(tmp_path))
    before = names(tmp_path)
    found = {r.folder: (r.files_before, r.files_after) for r in compact(spark, str(tmp_path), "m").collect()}
    assert found == {"m=01": (6, 1), "m=2024-02": (3, 1), "m=2024-03": (1, 1)}
    assert contents(stored(spark, str(tmp_path))) == rows
    after = names(tmp_path)
    assert after["m=2024-03"] == before["m=2024-03"]
    compact(spark, str(tmp_path), "m")
    assert names(tmp_path) == after


def test_files_that_shrink_are_packed_further_and_large_ones_stay(spark, tmp_path):
    rows = small_files(spark, str(tmp_path))
    target = 2 * max(f.stat().st_size for f in tmp_path.glob("m=*/*.parquet")) + 2  # two old files fill a new one, but shrink
    spark.range(20_000).select(F.col("id").cast("int").alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("v"), F.lit("01").alias("m")).coalesce(1).write.mode("append").partitionBy("m").parquet(str(tmp_path))
    large = max(tmp_path.glob("m=01/*.parquet"), key=lambda f: f.stat().st_size)
    compact(spark, str(tmp_path), "m", target)
    assert large.exists()
    assert all(sum(2 * f.stat().st_size < target for f in d.glob("*.parquet")) <= 1 for d in tmp_path.glob("m=*"))
    assert contents(stored(spark, str(tmp_path)).where("length(coalesce(v, '')) < 64")) == rows


def interrupt_at(monkeypatch, step: int) -> None:
    """Let the given move of a change fail, as if the job had died there."""
    move, left = changes.Folder.move, [step]

    def dying(self, source, target):
        if left[0] == 0:
            raise KeyboardInterrupt
        left[0] -= 1
        move(self, source, target)
    monkeypatch.setattr(changes.Folder, "move", dying)


@pytest.mark.parametrize("step", [0, 1, 4, 9, 11, 12])
def test_interrupted_packing_loses_and_doubles_no_row(spark, tmp_path, monkeypatch, step):
    rows = small_files(spark, str(tmp_path))
    with monkeypatch.context() as patch:
        interrupt_at(patch, step)
        with pytest.raises(KeyboardInterrupt):
            compact(spark, str(tmp_path), "m")
    assert contents(stored(spark, str(tmp_path))) == rows
    compact(spark, str(tmp_path), "m")
    assert {d: len(f) for d, f in names(tmp_path).items()} == {"m=01": 1, "m=2024-02": 1, "m=2024-03": 1}
    assert contents(stored(spark, str(tmp_path))) == rows


@pytest.mark.parametrize("step", [0, 1, 2, 3])
@pytest.mark.parametrize("partitioned", [False, True])
def test_interrupted_upserts_leave_the_old_or_the_new_rows(spark, tmp_path, monkeypatch, step, partitioned):
    order = [F.desc("v")]

    def merge(rows):
        batch = spark.createDataFrame(rows, SCHEMA).coalesce(1)
        if partitioned:
            return upsert_partitioned_parquet(spark, batch, str(tmp_path), ["k"], "m", lambda old, new: merge_latest(old, new, ["k"], order).coalesce(1))
        return upsert_parquet(spark, batch, str(tmp_path), ["k"], order)

    merge([(1, "a", "A"), (2, "a", "B"), (3, "a", "C")])
    old, new = Counter([(1, "a", "A"), (2, "a", "B"), (3, "a", "C")]), Counter([(1, "b", "A"), (2, "b", "A"), (3, "a", "C")])
    with monkeypatch.context() as patch:
        interrupt_at(patch, step)
        with pytest.raises(KeyboardInterrupt):
            merge([(1, "b", "A"), (2, "b", "A")])
    assert contents(read_stored(spark, str(tmp_path))) == (new if step else old)
    assert contents(merge([(1, "b", "A"), (2, "b", "A")])) == new
