"""Parsing and decoding expressions on hand-written edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from lakeclean.functions import (
    clean_text, decode_codes, parse_date, parse_decimal, parse_int, parse_long, utc_date, year_month)


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_text_strips_tabs_and_carriage_returns(spark):
    assert one_col(spark, [" a ", "\tb\r\n", "   ", "", None, "x  y"], clean_text) == ["a", "b", None, None, None, "x  y"]


def test_parse_int_accepts_only_sign_and_digits(spark):
    assert one_col(spark, [" 12 ", "12.5", "x", "2.0", "-3", "+4", "99999999999"], parse_int) == \
        [12, None, None, None, -3, 4, None]


def test_parse_long_handles_64_bit_ids(spark):
    assert one_col(spark, ["5000000001", " 7 ", "1,000", None], parse_long) == [5000000001, 7, None, None]


def test_parse_decimal_rounds_half_up_and_rejects_commas(spark):
    got = one_col(spark, ["1.005", "-1.005", " 10 ", "1,234.50", "n/a", "2.004999", "12."], parse_decimal)
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("10.00"), None, None, Decimal("2.00"), None]


def test_parse_date_takes_leading_real_dates_only(spark):
    got = one_col(spark, ["2011-7-1", "2011-07-01 junk", "2011-02-30", "0", "2011-07-011", "20110701",
                          "01/07/2011", " 2024-02-29 "], parse_date)
    assert got == [dt.date(2011, 7, 1), dt.date(2011, 7, 1), None, None, None, None, None, dt.date(2024, 2, 29)]


def test_decode_codes_ignores_case_and_padding(spark):
    lines = {"M": "Mountain", "R": "Road"}
    assert one_col(spark, ["m ", " R", "X", None], lambda c: decode_codes(c, lines, "Unknown")) == \
        ["Mountain", "Road", "Unknown", "Unknown"]


def test_utc_date_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert df.select(utc_date("t")).first()[0] == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_year_month(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 9),), (None,)], "d date")
    assert [r[0] for r in df.select(year_month("d")).collect()] == ["2024-03", None]


def test_frame_steps_replace_columns_in_place(spark):
    import pytest

    from lakeclean.functions import cast_columns, normalize_strings, parse_dates

    df = spark.createDataFrame([(" 7 ", "\t2021-7-4 ", " x ", "1.005", "2.5"),
                                ("seven", "2021-02-30", "\r\n", None, "n/a")],
                               "id string, d string, s string, cost string, ratio string")
    norm = normalize_strings(df, ["s"])
    assert norm.columns == df.columns
    assert [r.s for r in norm.collect()] == ["x", None]
    assert [r.id for r in norm.collect()] == [" 7 ", "seven"]
    assert [r.d for r in parse_dates(df, ["d"]).collect()] == [dt.date(2021, 7, 4), None]
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    try:
        typed = cast_columns(df, {"id": "bigint", "d": "date", "cost": "decimal(18,2)", "ratio": "double"})
        assert typed.columns == df.columns
        assert [tuple(r) for r in typed.select("id", "d", "cost", "ratio").collect()] == [
            (7, dt.date(2021, 7, 4), Decimal("1.01"), 2.5), (None, None, None, None)]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    with pytest.raises(ValueError):
        normalize_strings(df, ["nope"])
