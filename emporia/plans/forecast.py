"""Weekly demand per product category, forecast from sales history.

Most categories sell a handful of lines a week, too few to show a trend of their own.  They grow with
the marketplace, so the trend is a line fitted to all weekly lines of the last year, and each category
gets its share of that year's sales.  The work per category is one aggregate, however many there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.plans import links

#: Mondays between which sales are learned from; forecasts start at the second one.
FIRST_WEEK, FORECAST_FROM = dt.date(2022, 1, 3), dt.date(2024, 5, 6)
WEEKS_AHEAD = 8
#: Weeks that trend and shares are taken from.
TREND_WEEKS = 52


def forecast(weekly: DataFrame, start: dt.date, weeks: int = WEEKS_AHEAD, trend_weeks: int = TREND_WEEKS) -> DataFrame:
    """(category_english, week_start, predicted) for each category in ``weekly`` and each of the ``weeks`` from ``start``.

    ``weekly`` holds (category_english, week_start, lines) of earlier weeks.  Weeks without a row had no lines.
    """
    age = F.datediff(F.lit(start), "week_start") / 7
    recent = weekly.withColumn("age", age).where(F.col("age") <= trend_weeks)
    # sums over all weeks, also those without lines: ages 1 to trend_weeks, with a mean of (trend_weeks + 1) / 2
    total, by_age = recent.agg(F.coalesce(F.sum("lines"), F.lit(0)), F.coalesce(F.sum(F.col("lines") * F.col("age")), F.lit(0.0))).first()
    mean_age = (trend_weeks + 1) / 2
    decline = (by_age - mean_age * total) / (trend_weeks * (trend_weeks**2 - 1) / 12)
    share = F.coalesce(F.sum(F.when(age <= trend_weeks, F.col("lines"))), F.lit(0)) / max(total, 1)
    ahead = F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("ahead")
    level = F.lit(total / trend_weeks) + F.lit(float(decline)) * (-F.col("ahead") - mean_age)
    return weekly.groupBy("category_english").agg(share.alias("share")).select("*", ahead).select(
        "category_english", F.date_add(F.lit(start), F.col("ahead") * 7).alias("week_start"), (F.col("share") * F.greatest(level, F.lit(0.0))).alias("predicted")
    )


def weekly_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """(category_english, week_start, actual, predicted): lines forecast for eight weeks, beside those sold."""
    sold = links.with_category(links.lines(spark, root).join(links.order_days(spark, root), "order_id"), spark, root)
    weekly = sold.groupBy("category_english", F.date_trunc("week", "day").cast("date").alias("week_start")).agg(F.count(F.lit(1)).alias("lines"))
    past = weekly.where(F.col("week_start").between(F.lit(FIRST_WEEK), F.lit(FORECAST_FROM - dt.timedelta(days=7))))
    return (
        forecast(past, FORECAST_FROM)
        .join(weekly, ["category_english", "week_start"], "left")
        .select("category_english", "week_start", F.coalesce("lines", F.lit(0)).alias("actual"), "predicted")
    )
