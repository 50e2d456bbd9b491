"""How likely each customer is to stay away for the next 90 days."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeclean.functions import utc_midnight_seconds
from lakeclean.plans.model import SalesModel
from lakeclean.plans.sales import current_lines
from lakeclean.session import reuse

AS_OF, HORIZON_DAYS = dt.date(2024, 10, 1), 90
# Days before a cut in which a customer's order days are counted.
SPANS = [30, 90, 180, 365]
FEATURES = ["log_recency", "log_tenure", "log_days", "log_expected", *[f"log_days_{n}" for n in SPANS]]


def landed_before(day: dt.date):
    return F.unix_seconds("landed_at") < utc_midnight_seconds(F.lit(day))


def order_history(lines: DataFrame, cuts: list[dt.date]) -> DataFrame:
    """What was known of each customer at the beginning of each of several days, and whether they then stayed away.

    One group-by serves all ``cuts``. Features count the days with orders before the cut that had also landed by then;
    ``churned`` is 1 if no order is dated within the 90 days from the cut on. Customers without an earlier order
    have no row.
    """
    days = lines.groupBy("customer_id", "order_date").agg(F.min("landed_at").alias("landed_at"))
    cut = F.explode(F.array(*[F.lit(c) for c in cuts])).alias("cut")
    ahead = F.datediff("order_date", "cut")
    known = (ahead < 0) & (F.unix_seconds("landed_at") < utc_midnight_seconds("cut"))
    history = days.select("*", cut).groupBy("customer_id", "cut").agg(
        F.max(F.when(known, ahead)).alias("last"), F.min(F.when(known, ahead)).alias("first"), F.count_if(known).alias("days"),
        *[F.count_if(known & (ahead >= -n)).alias(f"days_{n}") for n in SPANS],
        F.min(F.when((ahead >= 0) & (ahead < HORIZON_DAYS), 0.0).otherwise(1.0)).alias("churned")).where("days > 0")
    tenure = -F.col("first")
    return history.select("customer_id", "cut", "churned", F.log1p(-F.col("last")).alias("log_recency"), F.log1p(tenure).alias("log_tenure"), F.log1p("days").alias("log_days"),
                          F.log1p(F.col("days") * HORIZON_DAYS / (tenure + HORIZON_DAYS)).alias("log_expected"), *[F.log1p(f"days_{n}").alias(f"log_days_{n}") for n in SPANS])


def predict_churn(clean: DataFrame, as_of: dt.date = AS_OF, trained_on: int = 1) -> DataFrame:
    """``customer_id`` and ``churn_probability``: the chance of no order within 90 days from ``as_of`` on.

    ``clean`` holds all valid copies of order lines; those landed on ``as_of`` or later are not looked at. A logistic
    regression learns from the ``trained_on`` periods of 90 days before ``as_of``, each described by what
    was known when it began, so its chances are calibrated on the most recent behaviour; they are rounded to six places, below which sums may differ from run to run. Where all known
    customers behaved alike, or none is known from before those periods, the share of stayers-away (one half if there is none) is the answer.
    """
    lines = current_lines(clean.where(landed_before(as_of))).where(F.col("order_date") < F.lit(as_of))
    cuts = [as_of - dt.timedelta(days=HORIZON_DAYS * i) for i in range(trained_on + 1)]
    rows = reuse(order_history(lines, cuts))
    train, asked = rows.where(F.col("cut") < F.lit(as_of)), rows.where(F.col("cut") == F.lit(as_of))
    share, kinds = train.agg(F.avg("churned"), F.count_distinct("churned")).first()
    if kinds < 2:
        return asked.select("customer_id", F.lit(0.5 if share is None else share).alias("churn_probability"))
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features", withMean=True),
                             LogisticRegression(labelCol="churned", regParam=0.001, maxIter=100)]).fit(train)
    return model.transform(asked).select("customer_id", F.round(vector_to_array("probability")[1], 6).alias("churn_probability"))


def customer_churn_risk(spark: SparkSession, root: str) -> DataFrame:
    return predict_churn(SalesModel(spark, root).clean_sales)
