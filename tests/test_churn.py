"""Churn chances look at nothing later than their date, and are better than one share for all."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakeclean.plans import churn
from lakeclean.plans.model import SalesModel


def rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def test_later_rows_change_nothing_and_chances_beat_the_overall_share(spark, data_dir):
    model = SalesModel(spark, f"{data_dir}/sf0.01")
    clean = model.clean_sales.checkpoint()
    found = rows(churn.predict_churn(clean))
    assert found == rows(churn.predict_churn(clean.where(churn.landed_before(churn.AS_OF))))
    horizon = F.datediff("order_date", F.lit(churn.AS_OF))
    back = {r.customer_id for r in model.lines.where((horizon >= 0) & (horizon < churn.HORIZON_DAYS)).select("customer_id").distinct().collect()}
    away = [float(customer not in back) for customer, _ in found]
    share = sum(away) / len(away)
    assert len(found) >= 500 and all(0 <= p <= 1 for _, p in found)
    assert sum((p - y) ** 2 for (_, p), y in zip(found, away, strict=True)) / len(away) < 0.95 * share * (1 - share)


def test_history_knows_only_what_had_landed(spark):
    def line(customer: int, ordered: str, landed: str) -> tuple:
        return customer, dt.date.fromisoformat(ordered), dt.datetime.fromisoformat(landed + "T00:00:00+00:00")

    lines = spark.createDataFrame([line(1, "2024-01-01", "2024-01-02"), line(1, "2024-03-30", "2024-05-01"), line(2, "2024-03-01", "2024-03-02"),
                                   line(2, "2024-06-29", "2024-07-01"), line(3, "2024-04-02", "2024-04-03")], "customer_id long, order_date date, landed_at timestamp")
    found = churn.order_history(lines, [dt.date(2024, 4, 1)]).select("customer_id", "churned", F.round(F.expm1("log_recency")), F.round(F.expm1("log_days")))
    assert rows(found) == [(1, 1.0, 91.0, 1.0), (2, 0.0, 31.0, 1.0)]


def test_too_little_history_gives_one_share(spark, data_dir):
    clean = SalesModel(spark, f"{data_dir}/sf0.001").clean_sales
    assert churn.predict_churn(clean.limit(0)).count() == 0
    first = clean.agg(F.min("order_date")).first()[0]
    found = churn.predict_churn(clean, first + dt.timedelta(days=30)).collect()
    assert found and {r.churn_probability for r in found} == {0.5}
