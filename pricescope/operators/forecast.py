"""Forecasts of daily units, made from days up to a cutoff only.

A product's level is the mean of its daily units, days without sales included,
in which a day counts half as much as one two weeks later.  Weekdays scale it
by their share in the last half year, drawn towards 1 so that a few busy days
of a rarely sold product do not decide.  All of it is one aggregation per
product over the daily table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricescope.functions import day_ordinal
from pricescope.operators.sales import daily_totals

HORIZON_DAYS = 28
HALF_LIFE_DAYS = 14
WEEKDAY_DAYS = 182
#: Days at the plain level that are added to each weekday's own.
WEEKDAY_PRIOR_DAYS = 13


def default_cutoff(order_lines: DataFrame, horizon: int = HORIZON_DAYS) -> dt.date | None:
    """The day ``horizon`` days before the latest order day; None without any."""
    return daily_totals(order_lines).agg(F.date_sub(F.max("date_order"), horizon)).first()[0]


def demand_forecast(order_lines: DataFrame, cutoff: dt.date, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Units of each of the ``horizon`` days after ``cutoff``, beside the forecast, for every product sold by then.

    Days without sales have 0 units.  Lines of later days change no forecast."""
    daily = daily_totals(order_lines).select("prod_id", "date_order", F.coalesce("qty_order", F.lit(0.0)).alias("qty"))
    age = F.datediff(F.lit(cutoff), "date_order")
    ratio = 0.5 ** (1 / HALF_LIFE_DAYS)
    recent = F.when(age < WEEKDAY_DAYS, F.col("qty")).otherwise(0.0)
    weekdays = [F.sum(F.when(day_ordinal("date_order") == day, recent).otherwise(0.0)) for day in range(1, 8)]
    known = daily.where(F.col("date_order") <= F.lit(cutoff)).groupBy("prod_id").agg(
        (F.max(age) + 1).alias("days"), F.sum(F.col("qty") * F.pow(F.lit(ratio), age)).alias("weighted"),
        F.sum(recent).alias("recent"), F.array(*weekdays).alias("by_weekday"))
    level = F.greatest(F.lit(0.0), F.col("weighted") * (1 - ratio) / (1 - F.pow(F.lit(ratio), F.col("days"))))
    usual = F.col("recent") / F.least("days", F.lit(WEEKDAY_DAYS))
    weeks = F.least("days", F.lit(WEEKDAY_DAYS)) / 7
    own = F.when(usual > 0, F.greatest(F.lit(0.0), F.col("by_weekday")[day_ordinal("date_order") - 1]) / usual).otherwise(weeks)
    days = F.explode(F.sequence(F.date_add(F.lit(cutoff), 1), F.date_add(F.lit(cutoff), horizon)))
    forecast = (known.select("*", days.alias("date_order"))
                .select("prod_id", "date_order", (level * (own + WEEKDAY_PRIOR_DAYS) / (weeks + WEEKDAY_PRIOR_DAYS)).alias("forecast_qty")))
    later = daily.where((F.col("date_order") > F.lit(cutoff)) & (F.col("date_order") <= F.date_add(F.lit(cutoff), horizon)))
    return forecast.join(later, ["prod_id", "date_order"], "left").select(
        "prod_id", "date_order", F.coalesce("qty", F.lit(0.0)).alias("actual_qty"), "forecast_qty")
