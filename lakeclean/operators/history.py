"""Per-key history operators: newest row per key, validity repair and validity histories.

All of them window by a business key, never globally, so the work spreads over as many
tasks as there are keys and each window holds only one key's handful of versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order_by``; the ordering should break every tie.

    ``row_number() == 1`` lets Spark plan a per-partition group limit ahead of the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def repair_validity(df: DataFrame, keys: Sequence[str], start: str = "start_date", end: str = "end_date",
                    raw_end: str = "_raw_end", tie: str | None = None) -> DataFrame:
    """Rebuild validity ranges of a version history.

    Per key, versions with a start date are ordered by start; the first matching case wins:

    * ``source``  – the parsed end is on or after the start and before the next start: kept;
    * ``derived`` – a later version exists: end = next start minus one day;
    * ``open``    – the raw end text is blank: end NULL, the version is current;
    * ``unknown`` – anything else, and every row without a start: end NULL.

    ``is_current`` is true only for ``open``; ``lead`` alone would call every latest version
    current, including retired ones whose end date is lost.
    """
    order = [F.col(start).asc()] + ([F.col(tie).asc()] if tie else [])
    w = Window.partitionBy(*keys, F.col(start).isNull()).orderBy(*order)
    nxt = F.when(F.col(start).isNotNull(), F.lead(start).over(w))
    end_ok = (F.col(end).isNotNull() & (F.col(end) >= F.col(start))
              & (F.col("_next_start").isNull() | (F.col(end) < F.col("_next_start"))))
    status = (F.when(F.col(start).isNull(), F.lit("unknown"))
              .when(end_ok, F.lit("source"))
              .when(F.col("_next_start").isNotNull(), F.lit("derived"))
              .when(F.col(raw_end).isNull(), F.lit("open"))
              .otherwise(F.lit("unknown")))
    out = (df.withColumn("_next_start", nxt)
             .withColumn("end_status", status)
             .withColumn(end, F.when(F.col("end_status") == "source", F.col(end))
                                .when(F.col("end_status") == "derived", F.date_sub(F.col("_next_start"), 1)))
             .withColumn("is_current", F.col("end_status") == "open")
             .drop("_next_start"))
    return out


def validity_history(df: DataFrame, keys: Sequence[str], valid_from: str) -> DataFrame:
    """Add ``valid_to`` (next ``valid_from`` minus a day, NULL for the latest) and ``is_current``.

    Expects one row per key and ``valid_from``; ranges then never overlap and leave no gap.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(valid_from).asc())
    nxt = F.lead(valid_from).over(w)
    return (df.withColumn("_next", nxt)
              .withColumn("valid_to", F.date_sub(F.col("_next"), 1))
              .withColumn("is_current", F.col("_next").isNull())
              .drop("_next"))
