"""DataFrame-level cleaning steps: the column functions applied to named columns.

Each returns a new DataFrame with the named columns replaced in place (same names, same
positions) and every other column untouched, so the steps compose with
``DataFrame.transform``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeclean.functions.parse import clean_text, parse_date, parse_decimal, parse_int, parse_long


def _replace(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    missing = [c for c in exprs if c not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    return df.select(*[exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns])


def normalize_strings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip surrounding whitespace (tabs and carriage returns included); blanks become NULL."""
    return _replace(df, {c: clean_text(c) for c in columns})


def parse_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each column's leading ``yyyy-M-d`` as a date; unparseable text becomes NULL."""
    return _replace(df, {c: parse_date(c) for c in columns})


def _typed(column: str, type_name: str) -> Column:
    t = type_name.strip().lower()
    if t in ("bigint", "long"):
        return parse_long(column)
    if t in ("int", "integer"):
        return parse_int(column)
    if t == "date":
        return parse_date(column)
    if t.startswith("decimal"):
        inside = t[len("decimal"):].strip("() ")
        precision, scale = (int(x) for x in inside.split(",")) if inside else (18, 2)
        return parse_decimal(column, precision, scale)
    return clean_text(column).try_cast(t)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Type text columns by name (``{"prd_id": "bigint", "prd_cost": "decimal(18,2)"}``).

    Values are trimmed first; a value that does not have the type's shape becomes NULL
    instead of failing the query, whatever the session's ANSI setting.
    """
    return _replace(df, {c: _typed(c, t) for c, t in types.items()})
