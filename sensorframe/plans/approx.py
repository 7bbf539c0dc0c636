"""Approximate distribution summaries that stay cheap at any scale.

``percentile_approx`` keeps a bounded quantile sketch per group and merges
sketches map-side, so a group holding a third of all rows costs no more
memory than a small one; ``approx_count_distinct`` does the same with a
HyperLogLog++ sketch. With accuracy 1,000 the rank error of a percentile is at
most n / 1,000, well inside a 1% budget.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.functions.calendar import floor_hour
from sensorframe.plans.inputs import Inputs

PERCENTILE_ACCURACY = 1000
DISTINCT_RSD = 0.01


def percentiles(valid: DataFrame, keys: list[str], quantiles: dict[str, float]) -> DataFrame:
    """Exact counts and approximate quantiles of ``value`` per group of ``keys``."""
    qs = list(quantiles.values())
    grouped = valid.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("value", qs, PERCENTILE_ACCURACY).alias("q")
    )
    return grouped.select(*keys, "n", *[F.col("q")[i].alias(name) for i, name in enumerate(quantiles)])


def approx_hourly_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile per pollutant and hour of day."""
    valid = Inputs(spark, data_dir).valid_long.withColumn("hour", F.hour("ts"))
    return percentiles(valid, ["pollutant", "hour"], {"p50": 0.5, "p95": 0.95})


def approx_station_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentiles per pollutant and station."""
    valid = Inputs(spark, data_dir).valid_long
    return percentiles(valid, ["pollutant", "station_code"], {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def approx_reporting_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows and approximate distinct reporting hours per station."""
    clean = Inputs(spark, data_dir).readings_of(["station_code", "ts"])
    grouped = clean.groupBy("station_code").agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct(floor_hour("ts"), DISTINCT_RSD).alias("hours")
    )
    return grouped.select("station_code", "n_rows", F.least(F.col("hours"), F.col("n_rows")).alias("hours"))
