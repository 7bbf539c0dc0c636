"""Keeping the clean tables current from daily deliveries.

The initial table holds the rows received before a cut-off; every later
calendar day of ``received_at`` is one delivery. Deliveries only ever insert
keys the table lacks, so the final table equals cleaning the whole input at
once, and re-merging a delivery is a no-op.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.functions.calendar import floor_hour
from sensorframe.operators import cleaning, lookups
from sensorframe.plans.inputs import Inputs
from sensorframe.session import run_dir
from sensorframe.sinks import keyed_table
from sensorframe.sources.scan import scan_instrument_log, scan_readings

CUTOFF = dt.datetime(2023, 1, 1)


def delivery_id(cutoff: dt.datetime) -> F.Column:
    """Delivery number of a row: 0 before ``cutoff``, else 1 + days since the cut-off day."""
    days = F.datediff(F.col("received_at").cast("date"), F.lit(cutoff.date()))
    return F.when(F.col("received_at") < F.lit(cutoff), F.lit(0)).otherwise(days + F.lit(1))


def load_readings(spark: SparkSession, inputs: Inputs, table: str, cutoff: dt.datetime = CUTOFF) -> None:
    """Initial load and all daily deliveries of clean readings into ``table``."""
    raw = inputs.raw_readings.withColumn(keyed_table.DELIVERY, delivery_id(cutoff))
    initial = cleaning.clean_readings(scan_readings(raw.where(F.col(keyed_table.DELIVERY) == 0).drop(keyed_table.DELIVERY)))
    keyed_table.merge_delivery(spark, table, initial, ["record_id"], 0, identical_copies=True)
    parsed = scan_readings(raw.where(F.col(keyed_table.DELIVERY) > 0))
    valid = cleaning.drop_incomplete(parsed, ["ts", "station_code"])
    keyed_table.merge_backlog(spark, table, valid, ["record_id"])


def _keyed_rows(scanned: DataFrame) -> DataFrame:
    """Fixed-width key and value columns of valid log rows; labels are added after merging."""
    valid = cleaning.drop_incomplete(scanned, ["ts", "station_code", "item_code", "status"])
    extra = [keyed_table.DELIVERY] if keyed_table.DELIVERY in scanned.columns else []
    return valid.select("ts", "station_code", "item_code", "record_id", "status", *extra)


def load_keyed_log(spark: SparkSession, inputs: Inputs, table: str, cutoff: dt.datetime = CUTOFF) -> None:
    """Initial load and all daily deliveries of the keyed log into ``table``."""
    names = lookups.names_by_code(inputs.pollutants)
    raw = inputs.raw_log.withColumn(keyed_table.DELIVERY, delivery_id(cutoff))
    scanned = scan_instrument_log(raw)
    rows = _keyed_rows(scanned)

    def label(new: DataFrame) -> DataFrame:
        return new.join(F.broadcast(names), "item_code", "left").select(
            *new.columns[:5], "pollutant", floor_hour("ts").alias("hour_ts"), *new.columns[5:]
        )

    initial = rows.where(F.col(keyed_table.DELIVERY) == 0).drop(keyed_table.DELIVERY)
    keyed_table.merge_delivery(spark, table, initial, cleaning.KEY, 0, finish=label)
    keyed_table.merge_backlog(spark, table, rows.where(F.col(keyed_table.DELIVERY) > 0), cleaning.KEY, finish=label)


def upsert_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean readings table built by an initial load and insert-only daily merges."""
    table = run_dir(spark, "clean-readings")
    load_readings(spark, Inputs(spark, data_dir), table)
    return keyed_table.table_rows(spark, table)


def upsert_instrument_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed log table built by an initial load and insert-only daily merges."""
    table = run_dir(spark, "keyed-log")
    load_keyed_log(spark, Inputs(spark, data_dir), table)
    return keyed_table.table_rows(spark, table)
