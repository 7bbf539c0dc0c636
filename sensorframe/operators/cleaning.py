"""Cleaning of parsed readings and instrument logs, with quarantine reports.

Copies of a record repeat its ``record_id`` with all other values. Removing
rows equal in every column uses all columns as the keys of a hash aggregate
with no aggregate functions, which combines map-side; keeping "one row per
``record_id``" instead would need ``first()`` over text columns, which Spark
can only evaluate by sorting. Row filters run before the deduplication: a
copy passes or fails exactly like its original, so filtering first never
changes the result and shrinks the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.functions.calendar import floor_hour
from sensorframe.functions.parsing import parse_code, parse_timestamp
from sensorframe.sources.scan import POLLUTANT_COLUMNS

KEY = ["ts", "station_code", "item_code"]


def drop_incomplete(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL."""
    return df.dropna(subset=cols)


def dedup_records(df: DataFrame) -> DataFrame:
    """Remove exact copies: rows equal in every column (NULL equals NULL) count once."""
    return df.dropDuplicates()


def clustered(df: DataFrame, keys: list[str], tasks: int | None = None) -> DataFrame:
    """Rows hash-partitioned on ``keys``, over ``tasks`` partitions or as many as Spark chooses."""
    return df.repartition(tasks, *keys) if tasks else df.repartition(*keys)


def dedup_records_clustered(df: DataFrame, keys: list[str], tasks: int | None = None) -> DataFrame:
    """Keep one row per ``record_id``, with the rows hash-partitioned on ``keys``.

    Copies share every value, so deduplicating on ``keys`` plus ``record_id``
    equals deduplicating on ``record_id``; the aggregate reuses the
    partitioning on ``keys``, and so does a following join or aggregate on
    them. Each side of a join then crosses the network once instead of twice.
    """
    return clustered(df, keys, tasks).dropDuplicates([*keys, "record_id"])


def clean_projection(scanned: DataFrame, required: list[str], cols: list[str], cluster_on: list[str] | None = None,
                     tasks: int | None = None) -> DataFrame:
    """Clean rows restricted to ``record_id`` and ``cols``, without reading other columns.

    Rows sharing a ``record_id`` are copies, so deduplicating the projection
    keeps exactly one row per surviving record - the same rows as cleaning the
    full table and then selecting - while long text columns are neither read
    nor shuffled. With ``cluster_on``, columns among ``cols``, the result is
    hash-partitioned on them.
    """
    keep = ["record_id"] + [c for c in cols if c != "record_id"]
    rows = drop_incomplete(scanned, required).select(*keep)
    return (clustered(rows, cluster_on, tasks) if cluster_on else rows).dropDuplicates()


def clean_readings(scanned: DataFrame) -> DataFrame:
    """Readings with a valid time and station, exact copies removed; missing values kept."""
    return dedup_records(drop_incomplete(scanned, ["ts", "station_code"]))


def clean_readings_complete(clean: DataFrame) -> DataFrame:
    """Clean readings in which all six pollutant values are present (a -1 counts as present)."""
    return drop_incomplete(clean, POLLUTANT_COLUMNS)


def clean_instrument_log(scanned: DataFrame) -> DataFrame:
    """Log rows with time, station and status, exact copies removed; conflicts kept."""
    return dedup_records(drop_incomplete(scanned, ["ts", "station_code", "status"]))


def normal_log_rows(scanned: DataFrame, cluster_on: list[str] | None = None) -> DataFrame:
    """Clean log rows in status 0 with an item code, as ``(station_code, ts, item_code)``.

    Equal to ``clean_instrument_log(scanned).where(status == 0)`` restricted to
    rows with an item code, but filters before deduplicating so the shuffle only
    carries normal rows. Distinct records for one key stay distinct rows.
    With ``cluster_on`` the result is hash-partitioned on those columns (see
    :func:`dedup_records_clustered`).
    """
    ok = scanned.where(
        F.col("ts").isNotNull()
        & F.col("station_code").isNotNull()
        & F.col("item_code").isNotNull()
        & (F.col("status") == 0)
    )
    rows = ok.select("record_id", "station_code", "ts", "item_code")
    deduped = dedup_records_clustered(rows, cluster_on) if cluster_on else dedup_records(rows)
    return deduped.drop("record_id")


def normal_pollutant_rows(scanned: DataFrame, codes: DataFrame, cluster_on: list[str], *more: str,
                          tasks: int | None = None) -> DataFrame:
    """Normal log rows of the pollutants in ``codes``, as ``(station_code, ts, pollutant)`` and the columns in ``more``.

    The broadcast code lookup runs before deduplication, so only rows of the
    wanted items are shuffled. Deduplication keys include the pollutant, so a
    code shared by two names still yields a row for each.
    """
    ok = scanned.where(
        F.col("ts").isNotNull()
        & F.col("station_code").isNotNull()
        & F.col("item_code").isNotNull()
        & (F.col("status") == 0)
    ).select("record_id", "station_code", "ts", "item_code", *more)
    labelled = ok.join(F.broadcast(codes), "item_code").drop("item_code")
    return clustered(labelled, cluster_on, tasks).dropDuplicates([*cluster_on, "pollutant", "record_id"]).drop("record_id")


def readings_clustered(scanned: DataFrame, keys: list[str], tasks: int | None = None) -> DataFrame:
    """Clean readings hash-partitioned on ``keys``; the same rows as :func:`clean_readings`."""
    return dedup_records_clustered(drop_incomplete(scanned, ["ts", "station_code"]), keys, tasks)


def keep_first_per_key(valid: DataFrame) -> DataFrame:
    """One row per (ts, station_code, item_code): the smallest ``record_id`` (file order).

    ``min(record_id)`` and ``min_by(status, record_id)`` keep fixed-width
    buffers, so Spark runs them as a hash aggregate that combines map-side; a
    ``min`` over a struct would fall back to sorting every key group.
    """
    return valid.groupBy(*KEY).agg(
        F.min("record_id").alias("record_id"), F.min_by("status", "record_id").alias("status")
    )


def clean_instrument_keyed(scanned: DataFrame, names: DataFrame, cluster_on: list[str] | None = None,
                           tasks: int | None = None) -> DataFrame:
    """The keyed log: first record per key on the unfloored time, labelled with its pollutant.

    ``names`` is :func:`sensorframe.operators.lookups.names_by_code` of the
    dimension; an unknown code keeps its row with a NULL pollutant. With
    ``cluster_on``, columns of the key, the result is hash-partitioned on them.
    """
    valid = drop_incomplete(scanned, ["ts", "station_code", "item_code", "status"])
    kept = keep_first_per_key(clustered(valid, cluster_on, tasks) if cluster_on else valid)
    labelled = kept.join(F.broadcast(names), "item_code", "left")
    return labelled.select(
        "ts", "station_code", "item_code", "record_id", "status", "pollutant",
        floor_hour("ts").alias("hour_ts"),
    )


def _reject_rows(grouped: DataFrame, checks: list[tuple[str, str]], keep: list[str]) -> DataFrame:
    """Explode per-record groups into one quarantine row per dropped raw row.

    ``grouped`` has one row per ``record_id`` with ``copies`` (its raw row count)
    and the parsed fields named in ``checks``. The first check whose column is
    NULL names the reason of the first row; every further row is a ``copy``.
    """
    first_reason = None
    for column, reason in checks:
        cond = F.col(column).isNull()
        first_reason = F.when(cond, F.lit(reason)) if first_reason is None else first_reason.when(cond, F.lit(reason))
    reasons = F.concat(
        F.when(first_reason.isNotNull(), F.array(first_reason)).otherwise(F.array().cast("array<string>")),
        F.array_repeat(F.lit("copy"), (F.col("copies") - 1).cast("int")),
    )
    return grouped.select("record_id", F.explode(reasons).alias("reason"), *keep)


def readings_rejects(raw: DataFrame) -> DataFrame:
    """Raw reading rows that :func:`clean_readings` drops, with the reason and original text."""
    grouped = (
        raw.select(
            "record_id",
            parse_timestamp("measurement_date").alias("ts"),
            parse_code("station_code").alias("station_code"),
            F.col("measurement_date").alias("raw_date"),
            F.col("station_code").alias("raw_station"),
        )
        .groupBy("record_id", "ts", "station_code", "raw_date", "raw_station")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where((F.col("copies") > 1) | F.col("ts").isNull() | F.col("station_code").isNull())
    )
    return _reject_rows(grouped, [("ts", "bad_date"), ("station_code", "bad_station")], ["raw_date", "raw_station"])


def instrument_log_rejects(raw: DataFrame) -> DataFrame:
    """Raw log rows that :func:`clean_instrument_log` drops, with the reason and raw status."""
    grouped = (
        raw.select(
            "record_id",
            parse_timestamp("measurement_date").alias("ts"),
            parse_code("station_code").alias("station_code"),
            parse_code("instrument_status").alias("status"),
            F.col("instrument_status").alias("raw_status"),
        )
        .groupBy("record_id", "ts", "station_code", "status", "raw_status")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(
            (F.col("copies") > 1) | F.col("ts").isNull() | F.col("station_code").isNull() | F.col("status").isNull()
        )
    )
    return _reject_rows(
        grouped, [("ts", "bad_date"), ("station_code", "bad_station"), ("status", "bad_status")], ["raw_status"]
    )


def instrument_key_conflicts(scanned: DataFrame) -> DataFrame:
    """Keys of the log with more than one distinct status, and the status keep-first retains."""
    valid = drop_incomplete(scanned, ["ts", "station_code", "item_code", "status"])
    grouped = valid.groupBy(*KEY).agg(
        F.size(F.collect_set("record_id")).cast("long").alias("n_records"),
        F.array_sort(F.collect_set("status")).alias("statuses"),
        F.min_by("status", "record_id").alias("kept_status"),
    )
    return grouped.where(F.size("statuses") >= 2).select(*KEY, "n_records", "statuses", "kept_status")
