"""Builders of small raw tables for tests, with the declared raw schemas."""

from __future__ import annotations

import datetime as dt

from sensorframe.sources.tables import INSTRUMENT_LOG, POLLUTANTS, READINGS

T0 = dt.datetime(2023, 1, 1)


def readings(spark, rows: list[dict]):
    """Raw readings; missing fields are NULL, ``received_at`` defaults to a fixed time."""
    names = READINGS.schema.fieldNames()
    data = [tuple(r.get(n, T0 if n == "received_at" else None) for n in names) for r in rows]
    return spark.createDataFrame(data, READINGS.schema)


def log(spark, rows: list[dict]):
    names = INSTRUMENT_LOG.schema.fieldNames()
    data = [tuple(r.get(n, T0 if n == "received_at" else None) for n in names) for r in rows]
    return spark.createDataFrame(data, INSTRUMENT_LOG.schema)


# A dimension like the published one: codes 10-60, PM2.5 repeated with other limits.
DIMENSION = [
    (1, "SO2", 10, "ppm", 0.01, 0.03, 0.1),
    (2, "NO2", 20, "ppm", 0.02, 0.05, 0.15),
    (3, "O3", 30, "ppm", 0.02, 0.06, 0.12),
    (4, "CO", 40, "ppm", 1.0, 5.0, 12.0),
    (5, "PM10", 50, None, 35.0, 75.0, 140.0),
    (6, "PM2.5", 60, None, 15.0, 35.0, 75.0),
    (7, "NH3", 70, "ppm", 0.1, 0.3, 0.6),
    (8, "PM2.5", 60, "ug/m3", 10.0, 25.0, 50.0),
]


def pollutants(spark, rows=None):
    return spark.createDataFrame(rows or DIMENSION, POLLUTANTS.schema)


def write_tables(spark, folder: str, readings_df=None, log_df=None, pollutants_df=None, jobs=None, anomaly_jobs=None):
    """Write raw test tables as ``<folder>/<name>.parquet`` folders."""
    from sensorframe.sources.tables import ANOMALY_JOBS, FORECAST_JOBS

    for name, df in [("readings", readings_df), ("instrument_log", log_df), ("pollutants", pollutants_df)]:
        if df is not None:
            df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    for table, rows in [(FORECAST_JOBS, jobs), (ANOMALY_JOBS, anomaly_jobs)]:
        if rows is not None:
            spark.createDataFrame(rows, table.schema).write.mode("overwrite").parquet(f"{folder}/{table.name}.parquet")
