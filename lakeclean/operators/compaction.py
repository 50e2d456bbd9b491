"""Packing the many small files of a partitioned table into few large ones, in place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakeclean.sources.changes import Change
from lakeclean.sources.files import overwrite_partitions

TARGET_BYTES = 128 * 1024 * 1024


def data_files(spark: SparkSession, path: str) -> DataFrame:
    """Every data file, listed without reading it: ``folder`` of its partition, ``file``, ``bytes`` and ``location``."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
            .select(F.regexp_extract("path", r"/([^/]+=[^/]*)/[^/]+$", 1).alias("folder"), F.regexp_extract("path", r"/([^/]+)$", 1).alias("file"),
                    F.col("length").alias("bytes"), F.col("_metadata.file_path").alias("location")))


def _small(files: DataFrame, target_bytes: int) -> dict[str, int]:
    """How many files of ``target_bytes`` the small files of each partition fill, where there are several."""
    small = files.where(F.col("bytes") * 2 < target_bytes).groupBy("folder").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes"))
    return {r.folder: max(1, r.bytes // target_bytes) for r in small.where("n > 1").collect()}


def _write_packed(spark: SparkSession, path: str, target: str, partition: str, files: DataFrame, outputs: dict[str, int], target_bytes: int) -> None:
    """Write the small files of each named partition as ``outputs`` files below ``target``.

    Whole files are dealt to the new ones, in the order of their names, so that each new file is
    written by one task and a repeated task writes the same rows.
    """
    first = [sum(list(outputs.values())[:i]) for i in range(len(outputs))]
    plan = spark.createDataFrame([(f, n, at) for (f, n), at in zip(outputs.items(), first, strict=True)], "folder string, outputs long, first long")
    folder = Window.partitionBy("folder")
    before = F.sum("bytes").over(folder.orderBy("file")) - F.col("bytes")
    dealt = (files.where(F.col("bytes") * 2 < target_bytes).join(F.broadcast(plan), "folder")  # one row per partition
             .select("location", (F.col("first") + F.floor(before * F.col("outputs") / F.sum("bytes").over(folder))).cast("int").alias("_file")))
    # Files may differ in columns, and a partition value is the text of its folder, never a number.
    schema = spark.read.option("mergeSchema", True).parquet(path).schema
    schema = StructType([StructField(f.name, StringType()) if f.name == partition else f for f in schema])
    # The conditions on partition and file size keep all other files from being opened.
    rows = spark.read.schema(schema).parquet(path).where(F.col("_metadata.file_size") * 2 < target_bytes).withColumn("location", F.col("_metadata.file_path"))
    packed = rows.join(dealt, "location").repartitionById(sum(outputs.values()), "_file").drop("location", "_file")
    overwrite_partitions(packed, target, [partition])


def compact(spark: SparkSession, path: str, partition: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Pack the small files of each partition; return ``folder``, ``files_before`` and ``files_after``.

    Afterwards a partition has at most one file of less than half of ``target_bytes``. Partitions with
    no more than one such file are left alone, as are all larger files. Every row stays as it is, repeats
    and NULLs included; the order of rows may change. If the job dies, the table is as before or,
    once it is read by ``read_stored`` or changed again, as after.
    """
    change = Change(spark, path)
    files = data_files(spark, path).checkpoint()
    packed = outputs = _small(files, target_bytes)
    while outputs:
        _write_packed(spark, path, change.new, partition, files, outputs, target_bytes)
        # Packed files are often smaller than their parts were; such partitions are written again as fewer files.
        left = _small(data_files(spark, change.new), target_bytes)
        outputs = {f: max(1, min(n - 1, left[f])) for f, n in outputs.items() if f in left}
    if packed:
        old = files.where((F.col("bytes") * 2 < target_bytes) & F.col("folder").isin(list(packed)))
        change.apply(*([f"{r.folder}/{r.file}" for r in found.select("folder", "file").toLocalIterator()]
                       for found in (old, data_files(spark, change.new))))
    counts = [found.groupBy("folder").agg(F.count("*").alias(name)) for found, name in ((files, "files_before"), (data_files(spark, path), "files_after"))]
    return counts[0].join(counts[1], "folder")
