"""Streaming ingestion of the reading export and the instrument log.

Sources are Parquet folders (or files) read as streams with the declared raw
schemas, oldest file first. Each job checkpoints its progress in a folder of
its own under the shared folder; after a stop, a restart resumes from the last
committed micro-batch.

Exactly-once output without a transactional table format: every micro-batch
``b`` writes partition ``delivery=b`` of its output tables and skips a
partition that is already committed, so a batch replayed after a failure
writes nothing twice. Deduplication against earlier batches reads the tables
themselves, so copies of a record that arrive batches apart still count once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sensorframe.functions.calendar import floor_hour
from sensorframe.operators import cleaning, lookups
from sensorframe.operators.cleaning import KEY
from sensorframe.session import run_dir
from sensorframe.sinks import keyed_table
from sensorframe.sources.scan import scan_instrument_log, scan_pollutants, scan_readings
from sensorframe.sources.tables import INSTRUMENT_LOG, POLLUTANTS, READINGS, read_table, table_path


def stream_path(path: str) -> str:
    """``path`` as a glob matching only itself.

    A file stream source treats a plain path as the base of partition
    discovery, which must be a folder; a glob lets the same table be a single
    Parquet file or a folder of files.
    """
    return f"{path[:-1]}[{path[-1]}]"


def raw_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A raw table read as a stream with its declared schema, oldest file first.

    Column names are matched without outer white space; a missing column fails,
    where a stream would read nulls.
    """
    stored = {c.strip(): c for c in spark.read.parquet(path).columns}
    missing = [c for c in schema.names if c not in stored]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    reader = spark.readStream.schema(StructType([StructField(stored[f.name], f.dataType) for f in schema]))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(stream_path(path)).toDF(*schema.names)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


@dataclass
class ReadingTables:
    """Folders of the streamed clean readings and their quarantine."""

    clean: str
    rejects: str


def ingest_readings_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: ReadingTables) -> None:
    """Clean one micro-batch of raw readings into the clean table and the quarantine.

    A record already stored by an earlier batch - in either table - makes
    every row of it a copy; otherwise its first row is clean or rejected for
    its date or station and further rows are copies.
    """
    done_clean = batch_id in keyed_table.committed_deliveries(spark, out.clean)
    done_rejects = batch_id in keyed_table.committed_deliveries(spark, out.rejects)
    if done_clean and done_rejects:
        return
    scanned = scan_readings(
        batch.withColumns({"raw_date": F.col("measurement_date"), "raw_station": F.col("station_code")})
    )
    # Copies share every column: grouping on all of them counts copies with a
    # hash aggregate (first() over text columns would sort).
    grouped = scanned.groupBy(*scanned.columns).agg(F.count(F.lit(1)).alias("copies"))
    seen = None
    for table in (out.clean, out.rejects):
        earlier = keyed_table.rows_before(spark, table, batch_id)
        if earlier is not None:
            ids = earlier.select("record_id") if table == out.clean else earlier.where(F.col("reason") != "copy").select("record_id")
            seen = ids if seen is None else seen.unionByName(ids)
    if seen is not None:
        grouped = grouped.join(seen.distinct().withColumn("seen", F.lit(True)), "record_id", "left")
    else:
        grouped = grouped.withColumn("seen", F.lit(False))
    grouped = grouped.withColumn("seen", F.coalesce(F.col("seen"), F.lit(False))).persist()
    valid = F.col("ts").isNotNull() & F.col("station_code").isNotNull()
    clean_cols = [c for c in scan_readings(batch).columns]
    if not done_clean:
        keyed_table.write_partition(grouped.where(~F.col("seen") & valid).select(*clean_cols), out.clean, batch_id)
    if not done_rejects:
        first_reason = (
            F.when(F.col("seen"), F.lit("copy"))
            .when(F.col("ts").isNull(), F.lit("bad_date"))
            .when(F.col("station_code").isNull(), F.lit("bad_station"))
        )
        reasons = F.concat(
            F.when(first_reason.isNotNull(), F.array(first_reason)).otherwise(F.array().cast("array<string>")),
            F.array_repeat(F.lit("copy"), (F.col("copies") - 1).cast("int")),
        )
        rejects = grouped.select("record_id", F.explode(reasons).alias("reason"), "raw_date", "raw_station")
        keyed_table.write_partition(rejects, out.rejects, batch_id)
    grouped.unpersist()


def stream_clean_readings_into(spark: SparkSession, source: str, out: ReadingTables, checkpoint: str,
                               max_files: int | None = None) -> None:
    """Run the readings stream over everything available, then stop."""
    stream = raw_stream(spark, source, READINGS.schema, max_files)
    query = (
        stream.writeStream.foreachBatch(lambda df, b: ingest_readings_batch(spark, df, b, out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


def stream_clean_readings(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """The clean readings table as built by the readings stream.

    A later call with the same ``base`` folder goes on where this one stopped.
    """
    base = base or run_dir(spark, "stream-clean-readings")
    out = ReadingTables(f"{base}/clean", f"{base}/rejects")
    stream_clean_readings_into(spark, table_path(data_dir, READINGS), out, f"{base}/_checkpoint")
    return keyed_table.table_rows(spark, out.clean)


def label_keyed(rows: DataFrame, names: DataFrame) -> DataFrame:
    """Add the pollutant name and clock hour to merged keyed-log rows."""
    return rows.join(F.broadcast(names), "item_code", "left").select(
        "ts", "station_code", "item_code", "record_id", "status", "pollutant", floor_hour("ts").alias("hour_ts")
    )


def ingest_keyed_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table: str, names: DataFrame) -> None:
    """Insert the batch's first record of every key the keyed table does not hold yet.

    Only fixed-width columns go through the keep-first merge (a hash
    aggregate); the pollutant label and hour are functions of the key and
    are added to the inserted rows.
    """
    valid = cleaning.drop_incomplete(scan_instrument_log(batch), ["ts", "station_code", "item_code", "status"])
    rows = valid.select("ts", "station_code", "item_code", "record_id", "status")
    keyed_table.merge_delivery(spark, table, rows, KEY, batch_id, finish=lambda new: label_keyed(new, names))


def stream_instrument_keyed(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """The keyed log as built by the instrument log stream.

    A later call with the same ``base`` folder goes on where this one stopped.
    """
    base = base or run_dir(spark, "stream-keyed-log")
    table = f"{base}/keyed"
    names = lookups.names_by_code(scan_pollutants(read_table(spark, data_dir, POLLUTANTS))).persist()
    stream = raw_stream(spark, table_path(data_dir, INSTRUMENT_LOG), INSTRUMENT_LOG.schema)
    query = (
        stream.writeStream.foreachBatch(lambda df, b: ingest_keyed_batch(spark, df, b, table, names))
        .option("checkpointLocation", f"{base}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return keyed_table.table_rows(spark, table)


def stream_status_counts_by_station(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Running log rows per station and status, with copies counted once across batches.

    Deduplication and counting are Spark's own stateful operators; the state
    lives in the checkpoint, and each micro-batch writes the full, small count
    table as partition ``delivery=<batch>``. The newest partition is current.
    A later call with the same ``base`` folder goes on where this one stopped.
    """
    base = base or run_dir(spark, "stream-status-counts")
    table = f"{base}/counts"
    parsed = scan_instrument_log(raw_stream(spark, table_path(data_dir, INSTRUMENT_LOG), INSTRUMENT_LOG.schema))
    clean = cleaning.drop_incomplete(parsed, ["ts", "station_code", "status"]).dropDuplicates(["record_id"])
    counts = clean.groupBy("station_code", "status").agg(F.count(F.lit(1)).alias("n"))

    def write(df: DataFrame, batch_id: int) -> None:
        if batch_id not in keyed_table.committed_deliveries(spark, table):
            keyed_table.write_partition(df, table, batch_id)

    query = (
        counts.writeStream.outputMode("complete").foreachBatch(write)
        .option("checkpointLocation", f"{base}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return latest_snapshot(spark, table)


def latest_snapshot(spark: SparkSession, table: str) -> DataFrame:
    """The newest committed partition of a snapshot table."""
    done = keyed_table.committed_deliveries(spark, table)
    return keyed_table.read_partition(spark, table, max(done))
