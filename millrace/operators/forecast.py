"""A learned daily revenue forecast to replace the alert's fixed expectation.

Each local date's recurring revenue is predicted from earlier days only: the
mean of the previous 28 days, the value a week before, the weekday and whether
the date is a billing-retry day (the 1st, 11th and 21st, when charges cluster).
A linear model with Huber loss is fitted on the earlier dates and scored on the
later, held-out ones; the loss keeps rare very large charges from dragging the
fit.  The series has one row per day, so the window and the fit are small
whatever the number of charges; the heavy part, the daily aggregate, is the
same distributed aggregate as the alert's.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators import revenue as rev

RETRY_DAYS = (1, 11, 21)
FEATURES = ["level28", "lag7", "retry_day", "first_of_month"] + [f"dow_{d}" for d in range(2, 8)]


def daily_series(charges: DataFrame, zone: str = rev.ZONE, types=rev.RECURRING_TYPES) -> DataFrame:
    """One row per local date from the first to the last, days without charges as 0."""
    daily = rev.daily_revenue(charges, zone, types)
    span = daily.agg(F.min("revenue_date").alias("lo"), F.max("revenue_date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("revenue_date"))
    return (days.join(daily, "revenue_date", "left")
            .select("revenue_date", F.coalesce(F.col("total_revenue"), F.lit(0)).cast("double").alias("revenue"),
                    F.coalesce(F.col("orders"), F.lit(0)).alias("orders")))


def with_features(series: DataFrame) -> DataFrame:
    w = Window.orderBy("revenue_date")
    past28 = w.rowsBetween(-28, -1)
    out = (series
           .withColumn("level28", F.avg("revenue").over(past28))
           .withColumn("lag7", F.lag("revenue", 7).over(w))
           .withColumn("retry_day", F.dayofmonth("revenue_date").isin(*RETRY_DAYS).cast("double"))
           .withColumn("first_of_month", (F.dayofmonth("revenue_date") == 1).cast("double")))
    for d in range(2, 8):
        out = out.withColumn(f"dow_{d}", (F.dayofweek("revenue_date") == d).cast("double"))
    return out


def revenue_forecast(charges: DataFrame, holdout_share: float = 0.2, zone: str = rev.ZONE,
                     types=rev.RECURRING_TYPES) -> DataFrame:
    """Actual, predicted and fixed-rule expected revenue per date, with the holdout flag.

    Dates start a week into the history.  With fewer than ten such dates there is
    nothing to fit, and all dates come with a null prediction.
    """
    expected = F.when(F.col("orders") >= rev.HIGH_VOLUME_COUNT, F.lit(rev.HIGH_EXPECTED)) \
        .otherwise(F.lit(rev.LOW_EXPECTED)).cast("bigint")
    days = with_features(daily_series(charges, zone, types)).checkpoint()
    feats = days.where(F.col("level28").isNotNull() & F.col("lag7").isNotNull())
    dates = feats.select("revenue_date").orderBy("revenue_date")
    n = feats.count()
    if n < 10:
        return days.select("revenue_date", "revenue", F.lit(None).cast("double").alias("predicted"),
                           expected.alias("expected"), F.lit(False).alias("holdout"))
    split = dates.offset(int(n * (1 - holdout_share))).first()[0]
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(feats)
    assembled = assembled.withColumn("holdout", F.col("revenue_date") >= F.lit(split))
    model = LinearRegression(featuresCol="features", labelCol="revenue", loss="huber",
                             regParam=0.01, maxIter=200).fit(assembled.where(~F.col("holdout")))
    scored = model.transform(assembled)
    return scored.select("revenue_date", "revenue", F.col("prediction").alias("predicted"),
                         expected.alias("expected"), "holdout")


def holdout_errors(forecast: DataFrame) -> DataFrame:
    """Mean absolute error on held-out dates: model, fixed expectation and last week's value."""
    w = Window.orderBy("revenue_date")
    f = forecast.withColumn("_lag7", F.lag("revenue", 7).over(w)).where(F.col("holdout"))
    return f.agg(F.avg(F.abs(F.col("revenue") - F.col("predicted"))).alias("model_mae"),
                 F.avg(F.abs(F.col("revenue") - F.col("expected"))).alias("fixed_rule_mae"),
                 F.avg(F.abs(F.col("revenue") - F.col("_lag7"))).alias("last_week_mae"),
                 F.count(F.lit(1)).alias("days"))
