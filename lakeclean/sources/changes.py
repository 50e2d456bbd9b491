"""Changes to stored tables that survive a crash: files are replaced as a whole or not at all.

Spark cannot overwrite files that it is reading, and a job that dies while it overwrites a
table leaves a part of it. Here new files are first written into a hidden folder inside the table,
which readers skip. Then the list of moves is stored in one step, and only then are old
files moved out and new ones in. If the job dies before the list is stored, the table is as it
was. If it dies later, ``settle`` carries the moves through; every move can be repeated
without harm. ``read_stored`` does so before it reads, and each new change before it starts.

The table must lie on a file system that renames in one step, such as HDFS, and be changed by one
job at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

CHANGES, BATCHES = "_changes", "_batches"
_MOVES, _DONE = "moves", "moves-done"


class Folder:
    """Files below a path of any Hadoop file system, by relative names."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self.path, self._new, self._text = path.rstrip("/"), jvm.org.apache.hadoop.fs.Path, jvm.org.apache.commons.io.IOUtils
        self._fs = self._new(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._new(f"{self.path}/{name}" if name else self.path)

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """What lies directly in a folder; nothing if there is none."""
        return sorted(f.getPath().getName() for f in self._fs.listStatus(self._at(name))) if self.exists(name) else []

    def move(self, source: str, target: str) -> None:
        self._fs.mkdirs(self._at(target).getParent())
        if not self._fs.rename(self._at(source), self._at(target)):
            raise OSError(f"cannot move {source} to {target} in {self.path}")

    def write(self, name: str, text: str) -> None:
        """Create a file in one step."""
        self._fs.mkdirs(self._at(name).getParent())
        out = self._fs.create(self._at(f"{name}.part"))
        out.write(bytearray(text.encode()))
        out.close()
        self.move(f"{name}.part", name)

    def read(self, name: str) -> str:
        source = self._fs.open(self._at(name))
        text = self._text.toString(source, "UTF-8")
        source.close()
        return text

    def remove(self, name: str) -> None:
        self._fs.delete(self._at(name), True)


def _carry_out(table: Folder, change: str) -> None:
    """Move old files out and new ones in; what has been moved already is left as it is."""
    for line in table.read(f"{change}/{_MOVES}").splitlines():
        way, name = line.split(" ", 1)
        if way == "out" and table.exists(name) and not table.exists(f"{change}/old/{name}"):
            table.move(name, f"{change}/old/{name}")
        elif way == "in" and table.exists(f"{change}/new/{name}"):
            table.move(f"{change}/new/{name}", name)
    table.move(f"{change}/{_MOVES}", f"{change}/{_DONE}")


def settle(spark: SparkSession, path: str) -> None:
    """Carry through every change that was decided on but interrupted.

    What such a change has replaced stays in the table's hidden folder, for someone to delete.
    """
    table = Folder(spark, path)
    for change in table.names(CHANGES):
        if table.exists(f"{CHANGES}/{change}/{_MOVES}"):
            _carry_out(table, f"{CHANGES}/{change}")


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored table after settling interrupted changes."""
    settle(spark, path)
    return spark.read.parquet(path)


class Change:
    """One change to the table at ``path``: write new files below ``new``, then ``apply``."""

    def __init__(self, spark: SparkSession, path: str):
        settle(spark, path)
        self.table, self.name = Folder(spark, path), f"{CHANGES}/{uuid.uuid4().hex}"
        self.new = f"{self.table.path}/{self.name}/new"

    def written(self, partitioned: bool = False) -> list[str]:
        """Names of the new data files or, for a partitioned table, of the new partition folders."""
        return [n for n in self.table.names(f"{self.name}/new") if ("=" in n if partitioned else n.endswith(".parquet"))]

    def apply(self, removed: Iterable[str], added: Iterable[str]) -> None:
        """Replace files or partition folders, named relative to the table, and clean up."""
        self.table.write(f"{self.name}/{_MOVES}", "\n".join([*(f"out {n}" for n in removed), *(f"in {n}" for n in added)]))
        _carry_out(self.table, self.name)
        self.table.remove(self.name)


def append_once(batch: DataFrame, path: str, partition: str, name: str) -> None:
    """Add the rows of a batch to a table partitioned by ``partition``, unless the batch ``name`` has been added before.

    A marker of the batch arrives together with its files, so a job that dies and repeats its last
    batch adds it exactly once, even if the files have been packed in between.
    """
    change = Change(batch.sparkSession, path)
    marker = f"{BATCHES}/{name}"
    if change.table.exists(marker):
        return
    batch.write.partitionBy(partition).parquet(change.new)
    change.table.write(f"{change.name}/new/{marker}", "")
    files = [f"{folder}/{f}" for folder in change.written(partitioned=True)
             for f in change.table.names(f"{change.name}/new/{folder}") if f.endswith(".parquet")]
    change.apply([], [*files, marker])
