"""Forecasts of each product category's completed revenue, with a backtest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import utc_date

#: Weeks of history that a forecast learns from.
WEEKS = 13

#: Weight of the plain daily mean against a weekday's own mean, in weeks.
STEADINESS = 20

#: Days that are forecast, and days before them that are forecast again as a test.
HORIZON = 30


def daily_category_revenue(silver: DataFrame, last_day: Column) -> DataFrame:
    """product_category, day and revenue up to ``last_day``, one row per category and day with rows."""
    dated = silver.where(F.col("total_amount").isNotNull()).select(
        "product_category", utc_date(F.col("created_at")).alias("day"), "revenue")
    return (dated.where(F.col("product_category").isNotNull() & F.col("day").isNotNull() & (F.col("day") <= last_day))
            .groupBy("product_category", "day").agg(F.sum("revenue").cast("double").alias("revenue")))


def _weekday_means(daily: DataFrame, until: Column) -> DataFrame:
    """Expected revenue per category and weekday, learned from the weeks that end before ``until``.

    A weekday's mean is drawn towards the mean of all days, since few weeks are known.
    Days without rows count as 0.
    """
    known = daily.where((F.col("day") < until) & (F.col("day") >= F.date_sub(until, 7 * WEEKS)))
    sums = known.groupBy("product_category").agg(
        F.sum("revenue").alias("all"),
        *[F.sum(F.when(F.weekday("day") == k, F.col("revenue")).otherwise(0)).alias(f"day{k}") for k in range(7)])
    level = F.col("all") / (7 * WEEKS)
    means = [F.struct(F.lit(k).alias("weekday"),
                      F.greatest(F.lit(0.0), (F.col(f"day{k}") + STEADINESS * level) / (WEEKS + STEADINESS)).alias("mean"))
             for k in range(7)]
    return sums.select("product_category", F.inline(F.array(*means)))


def forecast_category_revenue(daily: DataFrame, last_day: Column) -> DataFrame:
    """Actual and forecast revenue for every category of ``daily``, from 29 days before ``last_day`` to 30 after it.

    The days up to ``last_day`` are a backtest: their forecast knows only the days before
    all of them. Later days learn from everything up to ``last_day``.
    """
    split = F.date_sub(last_day, HORIZON - 1)
    days = daily.select("product_category").distinct().select("product_category", F.explode(
        F.sequence(split, F.date_add(last_day, HORIZON))).alias("day"))
    learned = (_weekday_means(daily, split).withColumn("tested", F.lit(True))
               .unionByName(_weekday_means(daily, F.date_add(last_day, 1)).withColumn("tested", F.lit(False))))
    tested = F.col("day") <= last_day
    return (days.withColumns({"weekday": F.weekday("day"), "tested": tested})
            .join(learned, ["product_category", "weekday", "tested"], "left")
            .join(daily, ["product_category", "day"], "left")
            .select("product_category", "day", F.when(tested, F.coalesce("revenue", F.lit(0.0))).alias("actual_revenue"),
                    F.coalesce("mean", F.lit(0.0)).alias("forecast_revenue")))
