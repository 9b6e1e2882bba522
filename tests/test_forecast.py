"""Forecasts follow a trend exactly and beat the mean of the past on held-out weeks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from emporia.plans import forecast, links
from tests.frames import data_dir


def test_a_linear_trend_is_continued_and_shared_out(spark):
    start = dt.date(2024, 1, 1)
    rows = [(c, start - dt.timedelta(days=7 * age), n * (60 - age)) for age in range(1, 53) for c, n in (("a", 3), ("b", 1))]
    rows.append(("old", start - dt.timedelta(days=7 * 80), 5))
    weekly = spark.createDataFrame(rows, "category_english string, week_start date, lines long")
    got = {(r.category_english, (r.week_start - start).days // 7): r.predicted for r in forecast.forecast(weekly, start, 3).collect()}
    assert got == pytest.approx({(c, w): n * (60 + w) for c, n in (("a", 3), ("b", 1), ("old", 0)) for w in range(3)})
    assert forecast.forecast(weekly.limit(0), start).count() == 0


@pytest.mark.parametrize("scale, bar", [("sf0.01", 0.95), ("sf0.1", 0.8)])
def test_forecasts_beat_the_mean_of_the_past(spark, scale, bar):
    root = data_dir(scale)
    rows = forecast.weekly_demand_forecast(spark, root)
    sold = links.with_category(links.lines(spark, root).join(links.order_days(spark, root), "order_id"), spark, root)
    past = sold.where((F.col("day") >= F.lit(forecast.FIRST_WEEK)) & (F.col("day") < F.lit(forecast.FORECAST_FROM)))
    means = past.groupBy("category_english").agg((F.count(F.lit(1)) / 122).alias("mean"))
    assert rows.count() == 8 * means.count()
    error = lambda guess: F.sqrt(F.avg((F.col("actual") - F.col(guess)) ** 2))
    mine, mean = rows.join(means, "category_english").agg(error("predicted"), error("mean")).first()
    assert mine < bar * mean
