"""Hourly horizons of job lists.

A job row becomes one row per horizon hour through ``explode(sequence(...))``
on naive timestamps, so the expansion runs on executors and never meets a
daylight-saving gap. A reversed range yields no rows instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.functions.calendar import ceil_hour, day_of_week, floor_hour, format_timestamp

_ONE_HOUR = "INTERVAL 1 HOUR"


def _hours(start: Column, end: Column) -> Column:
    return F.when(start <= end, F.sequence(start, end, F.expr(_ONE_HOUR))).otherwise(
        F.array().cast("array<timestamp_ntz>")
    )


def hourly_grid(jobs: DataFrame, start: str = "start_ts", end: str = "end_ts", keep: list[str] | None = None) -> DataFrame:
    """``start + k hours`` for k >= 0 while not after ``end``; the start's minutes are kept."""
    keep = keep or ["station_code"]
    return jobs.select(*keep, F.explode(_hours(F.col(start), F.col(end))).alias("ts"))


def hourly_grid_aligned(jobs: DataFrame, start: str = "start_ts", end: str = "end_ts",
                        keep: list[str] | None = None) -> DataFrame:
    """Whole hours from ``start`` floored to ``end`` ceiled, inclusive."""
    keep = keep or ["station_code"]
    return jobs.select(*keep, F.explode(_hours(floor_hour(start), ceil_hour(end))).alias("ts"))


def with_key_text(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Add ``ts_text``, the ``YYYY-MM-DD HH:MM:SS`` key used in published series."""
    return df.withColumn("ts_text", format_timestamp(ts))


def horizon_hour_count(start: str = "start_ts", end: str = "end_ts") -> Column:
    """Number of rows :func:`hourly_grid` yields for a job, without expanding it."""
    return F.when(
        F.col(start) <= F.col(end), F.expr(f"timestampdiff(HOUR, {start}, {end})") + F.lit(1)
    ).otherwise(F.lit(0)).cast("long")


def calendar_columns(ts: str = "ts") -> list[Column]:
    """``hour``, ``day_of_week`` (Monday 0) and ``month`` of ``ts``."""
    return [F.hour(ts).alias("hour"), day_of_week(ts).alias("day_of_week"), F.month(ts).alias("month")]
