"""Readings taken while the pollutant's instrument reported normal status.

A reading counts for pollutant P when the log holds a status-0 record for P's
item code at the same station and the exact same time. The join is an inner
equi-join, not a semi-join: a reading matched by k normal records counts k
times, which is what the questions' statistics are defined on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.functions.calendar import calendar_day, floor_hour, season
from sensorframe.operators.lookups import READING_POLLUTANTS, value_of


def valid_readings_long(readings: DataFrame, normal_log: DataFrame, codes: DataFrame) -> DataFrame:
    """One row per (reading, matching normal log record) and pollutant with a present value.

    ``readings`` are clean readings, ``normal_log`` is
    :func:`sensorframe.operators.cleaning.normal_log_rows` and ``codes`` is
    :func:`sensorframe.operators.lookups.reading_pollutant_codes`, at most six
    rows and therefore broadcast. The wide reading row is shuffled once on
    (station_code, ts); the pollutant value is picked after the join instead of
    unpivoting the readings sixfold before it.
    """
    ok = normal_log.join(F.broadcast(codes), "item_code").select("station_code", "ts", "pollutant")
    return valid_from_labelled(readings, ok)


def valid_from_labelled(readings: DataFrame, normal: DataFrame) -> DataFrame:
    """Valid readings from normal log rows already labelled ``(station_code, ts, pollutant)``."""
    wide = readings.select("record_id", "station_code", "ts", *[c for _, c in READING_POLLUTANTS])
    joined = wide.join(normal.select("station_code", "ts", "pollutant"), ["station_code", "ts"])
    return joined.select("record_id", "station_code", "ts", "pollutant", value_of("pollutant").alias("value")).where(
        F.col("value").isNotNull()
    )


def valid_with_arrival(readings: DataFrame, normal: DataFrame) -> DataFrame:
    """Valid readings with ``known_at``, when both the reading and its matching log record had been received.

    ``normal`` are labelled normal log rows ``(station_code, ts, pollutant, received_at)``.
    """
    wide = readings.select("record_id", "station_code", "ts", "received_at", *[c for _, c in READING_POLLUTANTS])
    joined = wide.join(normal.withColumnRenamed("received_at", "logged_at"), ["station_code", "ts"])
    return joined.select("record_id", "station_code", "ts", "pollutant", value_of("pollutant").alias("value"),
                         F.greatest("received_at", "logged_at").alias("known_at")).where(F.col("value").isNotNull())


def readings_long(readings: DataFrame) -> DataFrame:
    """Long form of clean readings: one row per reading and present pollutant value, no status filter."""
    stacked = readings.select(
        "record_id",
        "station_code",
        "ts",
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("pollutant"), F.col(col).alias("value")) for name, col in READING_POLLUTANTS])
        ).alias("kv"),
    )
    return stacked.select("record_id", "station_code", "ts", "kv.pollutant", "kv.value").where(F.col("value").isNotNull())


def calendar_features(readings: DataFrame) -> DataFrame:
    """Calendar attributes of every reading: hour, weekday (Monday 0), month, season, day, hour bucket."""
    return readings.select(
        "record_id",
        "ts",
        F.hour("ts").alias("hour"),
        F.weekday("ts").alias("day_of_week"),
        F.month("ts").alias("month"),
        season(F.month("ts")).alias("season"),
        calendar_day("ts").alias("day"),
        floor_hour("ts").alias("hour_ts"),
    )


BANDS = ["Good", "Normal", "Bad", "Very bad"]


def band_of(value: str = "value", good: str = "good", normal: str = "normal", bad: str = "bad"):
    """Quality band of a value against inclusive upper limits; negatives are Good."""
    v = F.col(value)
    return (
        F.when(v <= F.col(good), F.lit("Good"))
        .when(v <= F.col(normal), F.lit("Normal"))
        .when(v <= F.col(bad), F.lit("Bad"))
        .otherwise(F.lit("Very bad"))
    )


def band_labels(valid: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Valid readings of pollutants with limits, labelled with their quality band."""
    limits = thresholds.select(F.col("item_name").alias("pollutant"), "good", "normal", "bad")
    joined = valid.join(F.broadcast(limits), "pollutant")
    return joined.select("record_id", "station_code", "ts", "pollutant", "value", band_of().alias("band"))
