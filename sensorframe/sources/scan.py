"""Typed views of the raw tables with canonical column names.

``scan_*`` functions keep every input row (copies included) and only parse:
cleaning decisions live in :mod:`sensorframe.operators.cleaning`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.functions.parsing import parse_code, parse_number, parse_timestamp

# Reading columns of the six pollutants, in export order.
POLLUTANT_COLUMNS = ["so2", "no2", "o3", "co", "pm10", "pm25"]

_READING_KNOWN = {"record_id", "measurement_date", "station_code", "address", "latitude", "longitude",
                  "received_at", *POLLUTANT_COLUMNS}


def scan_readings(raw: DataFrame) -> DataFrame:
    """Parse the reading export: ``ts``, ``station_code`` and the six values become typed.

    Columns beyond the known export columns pass through unchanged after the
    canonical ones, so they still take part in full-row comparisons. Time and
    station, on which rows are filtered, come out of a one-row ``inline`` (see
    :func:`scan_instrument_log`).
    """
    extra = [c for c in raw.columns if c not in _READING_KNOWN]
    place = F.struct(parse_timestamp("measurement_date").alias("ts"), parse_code("station_code").alias("station_code"))
    return raw.select(
        F.col("record_id"),
        F.inline(F.array(place)),
        F.col("address"),
        F.col("latitude"),
        F.col("longitude"),
        *[parse_number(c).alias(c) for c in POLLUTANT_COLUMNS],
        F.col("received_at"),
        *[F.col(c) for c in extra],
    )


_LOG_KNOWN = {"record_id", "measurement_date", "station_code", "item_code", "instrument_status", "remarks",
              "received_at"}


def scan_instrument_log(raw: DataFrame) -> DataFrame:
    """Parse the instrument log: time, station, item and status become typed; padding is ignored.

    Columns beyond the known log columns pass through after the canonical ones.
    The parsed fields come out of a one-row ``inline``: Spark moves later filters
    below a plain projection and would parse every text again for each of them.
    """
    extra = [c for c in raw.columns if c not in _LOG_KNOWN]
    parsed = F.struct(
        parse_timestamp("measurement_date").alias("ts"),
        parse_code("station_code").alias("station_code"),
        parse_code("item_code").alias("item_code"),
        parse_code("instrument_status").alias("status"),
    )
    return raw.select(
        F.col("record_id"),
        F.inline(F.array(parsed)),
        F.col("remarks"),
        F.col("received_at"),
        *[F.col(c) for c in extra],
    )


def scan_pollutants(raw: DataFrame) -> DataFrame:
    """The pollutant dimension with column names trimmed; values are left as they are."""
    trimmed = raw.toDF(*[c.strip() for c in raw.columns])
    return trimmed.select("line_no", "item_name", "item_code", "unit", "good", "normal", "bad")


def scan_jobs(raw: DataFrame) -> DataFrame:
    """A job list (forecast or anomaly) with an ``int`` station code."""
    return raw.select(
        F.col("station_code").cast("int").alias("station_code"),
        F.col("pollutant"),
        F.col("start_ts"),
        F.col("end_ts"),
    )
