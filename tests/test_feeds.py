"""Feed cleaning rules on small hand-made inputs (the values are invented for the tests)."""

from __future__ import annotations

import datetime as dt

from lakeclean.plans import feeds

D = dt.date


def products(spark, rows):
    cols = "prd_id string, prd_key string, prd_nm string, prd_cost string, prd_line string, prd_start_dt string, prd_end_dt string"
    return feeds.clean_product_master(spark.createDataFrame(rows, cols))


def test_validity_cases_and_current_flag(spark):
    out = products(spark, [
        ("1", "AB-CD-P1", "Bike", "10", "M ", "2020-01-01", "2020-06-30"),   # valid end, before next start
        ("2", "AB-CD-P1", "Bike", "12", "M ", "2020-07-01", "2020-12-31"),   # end overlaps next start
        ("3", "AB-CD-P1", "Bike", "n/a", "M ", "2020-09-01", "31/12/2021"),  # unparseable end on last version
        ("4", "AB-CD-P2", "Lock", "5", "s", "2021-1-5", None),                 # open
        ("5", "AB-CD-P3", "Pump", " 7 ", "", "bad", None),                    # no start
    ]).orderBy("product_id").collect()
    status = {r.product_id: (r.end_status, r.end_date, r.is_current) for r in out}
    assert status[1] == ("source", D(2020, 6, 30), False)
    assert status[2] == ("derived", D(2020, 8, 31), False)
    assert status[3] == ("unknown", None, False)
    assert status[4] == ("open", None, True)
    assert status[5] == ("unknown", None, False)
    p2 = [r for r in out if r.product_id == 4][0]
    assert (p2.category_id, p2.product_number, p2.product_line) == ("AB_CD", "P2", "Other")
    assert [r.cost for r in out if r.product_id == 3][0] is None


def test_same_key_and_start_keeps_highest_id_under_any_partitioning(spark):
    rows = [("10", "AB-CD-P1", "Bike", "10", "M", "2020-01-01", None),
            ("11", "AB-CD-P1", "Bike", "11", "M", "2020-01-01", None),
            ("11", "AB-CD-P1", "Bike", "11", "M", "2020-01-01", None)]
    cols = "prd_id string, prd_key string, prd_nm string, prd_cost string, prd_line string, prd_start_dt string, prd_end_dt string"
    for n in (1, 3):
        out = feeds.clean_product_master(spark.createDataFrame(rows, cols).repartition(n)).collect()
        assert [r.product_id for r in out] == [11]


def test_categories_one_row_per_id(spark):
    df = spark.createDataFrame([(" AB_CD", "Bikes ", "Road", "yes "), ("AB_CD", "Bikes", "Road", "No"),
                                ("EF_GH", "Gear", None, "N/A"), (None, "X", "Y", "Yes")],
                               "ID string, CAT string, SUBCAT string, MAINTENANCE string")
    out = {r.category_id: r for r in feeds.clean_product_categories(df).collect()}
    assert set(out) == {"AB_CD", "EF_GH"}
    assert out["AB_CD"].needs_maintenance is False  # smallest raw flag "No" < "yes "
    assert out["EF_GH"].needs_maintenance is None


def test_customer_master_latest_snapshot(spark):
    df = spark.createDataFrame([
        ("1", " Ann ", "retail", "10.00", "2021-01-01"),
        ("1", "Ann", "RETAIL", "1,000.00", "2022-01-01"),
        ("1", "Ann", "Club", "5.00", "2022-1-1"),
        (None, "Nobody", "Club", "1", "2022-01-01"),
        ("x", "Bad id", "Club", "1", "2022-01-01"),
    ], "customer_id string, customer_name string, segment string, account_balance string, updated_date string")
    out = feeds.clean_customer_master(df).collect()
    assert len(out) == 1
    assert (out[0].customer_name, out[0].segment, str(out[0].account_balance)) == ("Ann", "CLUB", "5.00")


def test_demographics_nulls_impossible_birth_dates(spark):
    df = spark.createDataFrame([("1", "2999-01-01", " Female "), ("1", "2999-01-01", " Female "),
                                ("2", "unknown", "x"), ("3", "1980-2-3", "MALE"), ("4", "2025-01-02", None)],
                               "customer_id string, birth_date string, gender string")
    out = sorted(feeds.clean_customer_demographics(df).collect())
    assert [(r.customer_id, r.birth_date, r.gender) for r in out] == [
        (1, None, "Female"), (2, None, "Unknown"), (3, D(1980, 2, 3), "Male"), (4, None, "Unknown")]


def test_locations_case_and_whitespace_do_not_change_output(spark):
    aliases = spark.createDataFrame([("DE", "GERMANY"), ("U.S.", "UNITED STATES")], "alias string, country string")
    a = spark.createDataFrame([("1", "de", "Europe"), ("2", "U.S.", "north america"), ("3", " ", None),
                               ("4", "Atlantis", "x")], "customer_id string, country string, region string")
    b = spark.createDataFrame([("1", "\tDE ", " EUROPE"), ("2", "u.s.", "NORTH AMERICA "), ("3", None, ""),
                               ("4", " atlantis", "X")], "customer_id string, country string, region string")
    got_a = sorted(feeds.clean_customer_locations(a, aliases).collect())
    got_b = sorted(feeds.clean_customer_locations(b, aliases).collect())
    assert got_a == got_b
    assert [(r.country, r.region) for r in got_a] == [("GERMANY", "EUROPE"), ("UNITED STATES", "NORTH AMERICA"),
                                                      (None, None), ("ATLANTIS", "X")]
