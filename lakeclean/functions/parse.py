"""Column expressions that turn raw feed text into typed values.

Every raw feed column is nullable text. These helpers never raise on bad input (the session
may run in ANSI mode): anything that does not match the accepted shape becomes NULL.
All of them are built-in expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a value: space, tab, CR, LF, form feed, vertical tab.
WHITESPACE = " \t\r\n\f\u000b"

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# A leading year-month-day with one or two digit month and day, not followed by a digit.
LEADING_DATE_PATTERN = r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})(?![0-9])"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Strip surrounding whitespace (tabs and carriage returns included); blank becomes NULL."""
    return F.nullif(F.btrim(_col(c), F.lit(WHITESPACE)), F.lit(""))


def parse_long(c: Column | str) -> Column:
    """Optional sign and digits as a 64-bit integer; anything else (or overflow) is NULL."""
    t = clean_text(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def parse_int(c: Column | str) -> Column:
    """Optional sign and digits as a 32-bit integer; ``2.0``, ``two`` and overflow are NULL."""
    t = clean_text(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def parse_decimal(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Sign, digits and optional fraction (no thousands separators), rounded half-up.

    Only one digit beyond ``scale`` decides half-up rounding, so the fraction is cut to
    ``scale + 1`` digits before the exact decimal cast; this avoids double rounding.
    """
    t = clean_text(c)
    head = F.regexp_extract(t, r"^([+-]?[0-9]+(\.[0-9]{0,%d})?)" % (scale + 1), 1)
    exact = head.try_cast(f"decimal(38,{scale + 1})")
    return F.when(t.rlike(DECIMAL_PATTERN), F.round(exact, scale).try_cast(f"decimal({precision},{scale})"))


def parse_date(c: Column | str) -> Column:
    """The leading ``yyyy-M-d`` of the trimmed text if it is a real calendar date, else NULL.

    ``2021-7-4``, ``2021-07-04 10:00`` parse; ``2021-02-30``, ``0``, ``20210704``,
    ``04/07/2021`` and ``2021-07-041`` do not.
    """
    t = clean_text(c)
    head = F.nullif(F.regexp_extract(t, LEADING_DATE_PATTERN, 1), F.lit(""))
    return F.try_to_date(head, "yyyy-M-d")


def decode_codes(c: Column | str, mapping: dict[str, object], default: object = None) -> Column:
    """Map trimmed, upper-cased codes to values; unknown codes and NULL give ``default``."""
    key = F.upper(clean_text(c))
    expr = None
    for code, value in mapping.items():
        cond = key == F.lit(code.upper())
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def utc_midnight_seconds(d: Column | str) -> Column:
    """Epoch seconds of 00:00 UTC on a date, whatever the session time zone."""
    return F.unix_date(_col(d)).cast("bigint") * F.lit(86400)


def year_month(d: Column | str) -> Column:
    """``yyyy-MM`` text of a date (NULL stays NULL)."""
    return F.date_format(_col(d), "yyyy-MM")


def months_between_months(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar months from the month of ``earlier`` to the month of ``later``."""
    lat, ear = _col(later), _col(earlier)
    return ((F.year(lat) - F.year(ear)) * 12 + F.month(lat) - F.month(ear)).cast("int")
