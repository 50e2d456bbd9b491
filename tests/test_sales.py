"""Sales validation: rules, reasons and the clean/reject split."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakeclean.plans import sales
from lakeclean.plans.model import SalesModel

COLS = ("order_id string, line_number string, customer_id string, product_number string, order_date string, "
        "ship_date string, quantity string, unit_price string, amount string, channel string, source_file string, "
        "landed_at timestamp")


def test_reasons_in_rule_order(spark):
    import datetime as dt
    t = dt.datetime(2024, 1, 2, 1, 0)
    df = spark.createDataFrame([
        ("1", "1", "7", "P-1 ", "2024-01-01", "2024-01-03", "2", "1.00", "2.00", " Web", "f.csv", t),
        ("1", "2", None, "P-1", "0", None, "two", None, "n/a", None, "f.csv", t),
        ("1", "3", "7", "P-1", "2024-01-05", "2024-01-01", "-1", "1.00", "1,000.00", "", "f.csv", t),
    ], COLS)
    tagged = sales.tag_sales(df)
    reasons = {r.raw_line_number: r.reject_reasons for r in tagged.collect()}
    assert reasons == {"1": [], "2": ["missing_customer", "bad_order_date", "bad_quantity", "bad_amount"],
                       "3": ["ship_before_order", "bad_quantity", "bad_amount"]}
    clean = sales.clean_rows(tagged).collect()
    assert len(clean) == 1 and clean[0].channel == "web" and clean[0].product_number == "P-1"
    rej = sales.reject_rows(tagged).collect()
    assert sorted(r.line_number for r in rej) == ["2", "3"] and rej[0].channel in (None, "")


def test_clean_plus_reject_is_the_input(spark, data_dir):
    model = SalesModel(spark, f"{data_dir}/sf0.01")
    raw_n = model.raw("sales_transactions").count()
    assert model.clean_sales.count() + model.rejects.count() == raw_n
    assert model.rejects.where(F.size("reject_reasons") == 0).count() == 0


def test_current_lines_one_per_key_latest_copy(spark, data_dir):
    model = SalesModel(spark, f"{data_dir}/sf0.01")
    lines = model.lines
    assert lines.count() == lines.select("order_id", "line_number").distinct().count()
    latest = model.clean_sales.groupBy("order_id", "line_number").agg(F.max("landed_at").alias("m"))
    assert lines.join(latest, ["order_id", "line_number"]).where(F.col("landed_at") != F.col("m")).count() == 0
