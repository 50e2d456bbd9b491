"""File readers and writers for the bronze, silver and reject zones.

Bronze feeds are CSV with a header, read without type inference so every column is
nullable text. Silver and reject tables are Parquet, replaced on each run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeclean.session import few_listing_tasks

# Spark's CSV reader turns a field equal to ``nullValue`` into NULL. Its default, the empty
# string, also swallows quoted empty fields; a NUL character as the marker keeps them as ''.
NULL_MARKER = "\u0000"


def read_csv(spark: SparkSession, path: str | Sequence[str], header: bool = True, infer_schema: bool = False, sep: str = ",",
             mode: str = "PERMISSIVE", multi_line: bool = False, schema=None) -> DataFrame:
    """Read CSV as the bronze zone stores it: header-driven names, text columns.

    Empty unquoted fields become NULL, quoted empty fields stay empty text, and leading and
    trailing spaces are kept. ``mode`` is
    Spark's parse mode: ``PERMISSIVE`` pads short rows and drops extra fields,
    ``FAILFAST`` stops on a ragged row. ``multi_line`` allows quoted line breaks inside
    values (such files are read whole by one task each).
    """
    reader = (spark.read.option("header", header).option("inferSchema", infer_schema).option("sep", sep)
              .option("mode", mode).option("multiLine", multi_line).option("escape", '"').option("enforceSchema", False).option("nullValue", NULL_MARKER)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if schema is not None:
        reader = reader.schema(schema)
    with few_listing_tasks(spark):
        return reader.csv(path if isinstance(path, str) else list(path))


def read_copies(spark: SparkSession, paths: Sequence[str], modified: str | None = None) -> DataFrame:
    """Read CSV files of one header, large ones in many tasks.

    Only a file with a line break inside quotes has to be read whole by one task. It is known
    by a line with an odd number of quotes, which a first pass over the lines looks for.
    ``modified`` names a column that gets each file's modification time.
    """
    with few_listing_tasks(spark):
        lines = spark.read.text(list(paths))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    broken = {r["name"] for r in lines.where(quotes % 2 == 1).select(F.col("_metadata.file_name").alias("name")).distinct().collect()}
    frames = []
    for whole in (False, True):
        part = [p for p in paths if (p.rsplit("/", 1)[-1] in broken) == whole]
        if part:
            rows = read_csv(spark, part, multi_line=whole)
            frames.append(rows if modified is None else rows.withColumn(modified, F.col("_metadata.file_modification_time")))
    return frames[0] if len(frames) == 1 else frames[0].unionByName(frames[1])


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files at ``path``, large ones in many tasks.

    A first pass over the lines looks for files with a line break inside a value. Only these
    are read whole, by one task each.
    """
    with few_listing_tasks(spark):
        lines = spark.read.option("lineSep", "\n").text(path)
    file, quotes = F.col("_metadata.file_path"), F.length("value") - F.length(F.replace("value", F.lit('"')))
    inside = (quotes % 2 == 1) | F.col("value").rlike(r"\r(?s:.)")
    broken = [r["file"] for r in lines.where(inside).select(file.alias("file")).distinct().collect()]
    if not broken:
        return read_csv(spark, path)
    # Spark opens only the files that the condition names.
    return read_csv(spark, path).where(~file.isin(broken)).unionByName(read_csv(spark, path, multi_line=True).where(file.isin(broken)))


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write CSV with a header, keeping surrounding whitespace (Spark trims it by default)."""
    (df.write.mode(mode).option("header", True).option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .csv(path))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet",
                partition_by: Sequence[str] | None = None) -> None:
    """Write a silver table; by default the old contents are replaced."""
    # Static: a rerun with fewer partitions leaves no old one behind, whatever the session's default.
    writer = df.write.mode(mode).format(fmt).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_reject(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet") -> None:
    """Write the reject table. An empty frame still replaces the table, so stale rejects go."""
    write_table(df, path, mode=mode, fmt=fmt)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet") -> None:
    """Replace only the partitions present in ``df``; all other partitions stay untouched.

    Dynamic overwrite is set on this write alone, so the session default is not changed.
    An empty ``df`` deletes nothing.
    """
    (df.write.mode("overwrite").format(fmt).option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).save(path))


def partition_stats(spark: SparkSession, path: str, partition: str) -> DataFrame:
    """Data files, rows and bytes of each partition of a stored Parquet table that holds rows.

    Files are measured as listed, without reading their content; marker, checksum and hidden
    files do not count. Rows are counted per file first, from file footers and paths alone.
    """
    def value(file: str):
        return F.regexp_extract(file, f"/{partition}=([^/]+)/", 1).alias(partition)

    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(path)
              .groupBy(value("path")).agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")))
    rows = (spark.read.parquet(path).groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("rows"))
            .groupBy(value("file")).agg(F.sum("rows").alias("rows")))
    return rows.join(listed, partition).select(partition, "files", "rows", "bytes")
