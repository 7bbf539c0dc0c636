"""Forecasts of the next day from a series' recent level and daily pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["pollutant", "station_code"]
HISTORY_DAYS = 60
PATTERN_DAYS = 7.0      # how fast a day loses weight in the pattern
LEVEL_HOURS = 6.0       # how fast an hour loses weight in the present level
FADE_HOURS = 12.0       # how fast the present level gives way to the usual one


def _hours_between(start, end):
    return F.timestamp_diff("HOUR", start, end)


def next_day(hourly: DataFrame, series: list[str] = SERIES) -> DataFrame:
    """(``series``, ts, forecast) for the 24 hours after each series' last one.

    ``hourly`` has one mean per series and hour, with any gaps. The pattern is a
    mean per hour of day over the last 60 days, recent days counting more. The
    last hours' distance from it shifts the first hours ahead. An hour of day
    without any value takes the series' mean. Forecasts are never negative; means
    that aren't finite numbers are left out, and a series that has no others gets zeros.
    """
    whole = Window.partitionBy(*series)
    recent = hourly.select(*series, "hour_ts", F.when(F.abs("mean") < float("inf"), F.col("mean")).alias("mean")) \
        .withColumn("last", F.max("hour_ts").over(whole)).withColumn("age", _hours_between("hour_ts", "last")) \
        .where(F.col("age") < 24 * HISTORY_DAYS)
    same_hour = Window.partitionBy(*series, "hour")
    weight = F.when(F.col("mean").isNotNull(), F.exp(-F.col("age") / (24 * PATTERN_DAYS)))
    usual = recent.withColumns({"hour": F.hour("hour_ts"), "weight": weight}) \
        .withColumn("usual", F.try_divide(F.sum(F.col("weight") * F.col("mean")).over(same_hour), F.sum("weight").over(same_hour)))
    near = F.when(F.col("mean").isNotNull(), F.exp(-F.col("age") / LEVEL_HOURS))
    level = usual.groupBy(*series, "last").agg(
        F.map_from_entries(F.collect_set(F.when(F.col("usual").isNotNull(), F.struct("hour", "usual")))).alias("pattern"),
        F.try_divide(F.sum(F.col("weight") * F.col("mean")), F.sum("weight")).alias("average"),
        F.try_divide(F.sum(near * (F.col("mean") - F.col("usual"))), F.sum(near)).alias("shift"))
    ahead = level.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(24)))) \
        .withColumn("ts", F.col("last") + F.make_dt_interval(hours=F.col("ahead")))
    value = F.coalesce(F.col("pattern")[F.hour("ts")], "average") + F.col("shift") * F.exp(-F.col("ahead") / FADE_HOURS)
    return ahead.select(*series, "ts", F.greatest(F.coalesce(value, F.lit(0.0)), F.lit(0.0)).alias("forecast"))


def next_day_error(hourly: DataFrame, days: int = 7) -> DataFrame:
    """Per pollutant the mean absolute error of :func:`next_day` on each series' last ``days`` days.

    Each day is forecast from what came before it. Beside it stands the error of
    repeating the value 24 hours earlier, over the same hours.
    """
    dated = hourly.select(*SERIES, "hour_ts", "mean").withColumn("end", F.max("hour_ts").over(Window.partitionBy(*SERIES)))
    back = _hours_between("hour_ts", "end")
    days_back = F.explode(F.sequence(F.lit(1), F.lit(days)))
    history = dated.where(back < 24 * (HISTORY_DAYS + days)).withColumn("fold", days_back).where(back >= 24 * F.col("fold"))
    guesses = next_day(history, [*SERIES, "fold"])
    before = hourly.select(*SERIES, (F.col("hour_ts") + F.expr("INTERVAL 24 HOURS")).alias("ts"), F.col("mean").alias("repeated"))
    actual = hourly.select(*SERIES, F.col("hour_ts").alias("ts"), F.col("mean").alias("actual"))
    # A fold whose day before is missing forecasts an earlier day, so an hour may come from several.
    compared = guesses.groupBy(*SERIES, "ts").agg(F.min_by("forecast", "fold").alias("forecast")) \
        .join(actual, [*SERIES, "ts"]).join(before, [*SERIES, "ts"])
    return compared.groupBy("pollutant").agg(
        F.count(F.lit(1)).alias("n_hours"), F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("error"),
        F.avg(F.abs(F.col("repeated") - F.col("actual"))).alias("error_of_repeating"))
