"""Audit and key-structure columns shared by the cleaning jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeclean.functions.parse import clean_text

AUDIT_COLUMN = "data_create_date"


def run_stamp(run_ts: dt.datetime | None = None) -> Column:
    """One load instant as a timestamp literal.

    A literal (rather than ``current_timestamp()``, which is fixed per query) lets several
    outputs of one run — silver and reject tables — carry the very same stamp.
    """
    if run_ts is None:
        run_ts = dt.datetime.now(dt.timezone.utc)
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=dt.timezone.utc)
    return F.lit(run_ts).cast("timestamp")


def add_technical_columns(df: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Add (or replace) the load time as ``data_create_date``."""
    return df.withColumn(AUDIT_COLUMN, run_stamp(run_ts))


def split_product_key(df: DataFrame, key: str = "product_key") -> DataFrame:
    """Add ``category_id`` (characters 1-5, ``-`` as ``_``) and ``product_number`` (7 onward)."""
    k = clean_text(key)
    return df.withColumn("category_id", F.nullif(F.translate(F.substring(k, 1, 5), "-", "_"), F.lit(""))) \
             .withColumn("product_number", F.nullif(F.substring(k, 7, 1 << 30), F.lit("")))
