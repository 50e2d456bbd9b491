"""Column expressions for cleaning raw feed text."""

from lakeclean.functions.parse import (
    WHITESPACE,
    clean_text,
    decode_codes,
    months_between_months,
    parse_date,
    parse_decimal,
    parse_int,
    parse_long,
    utc_date,
    utc_midnight_seconds,
    year_month,
)
from lakeclean.functions.frames import cast_columns, normalize_strings, parse_dates
from lakeclean.functions.technical import AUDIT_COLUMN, add_technical_columns, run_stamp, split_product_key

__all__ = [
    "AUDIT_COLUMN", "WHITESPACE", "add_technical_columns", "cast_columns", "clean_text", "decode_codes",
    "months_between_months", "normalize_strings", "parse_date", "parse_dates", "parse_decimal", "parse_int", "parse_long", "run_stamp",
    "split_product_key", "utc_date", "utc_midnight_seconds", "year_month",
]
