"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 1_000_000


def fold(id_column: str, folds: int):
    """Fold number of a document: CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def stratified(df: DataFrame, label: str, id_column: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, or all where there are fewer.

    Rows are chosen by a hash of their id, so the same table always gives the same sample.
    Rows without a label are left out.
    """
    counts = {r[0]: r[1] for r in df.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    chosen = F.lit(False)
    place = F.pmod(F.xxhash64(F.col(id_column), F.lit("sample")), F.lit(_STEPS))
    for value, n in counts.items():
        chosen = chosen | ((F.col(label) == F.lit(value)) & (place < F.lit(int(_STEPS * min(1.0, per_label / n)) + 1)))
    return df.where(chosen)
