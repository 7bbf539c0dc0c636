"""Statistics over the join of two streams, kept current micro-batch by micro-batch.

Readings and log records may arrive in either order and arbitrarily late, so
matches are maintained with the delta rule of an equi-join: the new matches
of batch ``b`` are (new readings x all log rows up to ``b``) plus (earlier
readings x new log rows). Both sides are insert-only tables deduplicated by
record, so copies never match twice. Each batch writes the aggregate delta it
produced as partition ``delivery=b``; the current statistic is the sum of the
committed deltas, a small grouped aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.functions.calendar import floor_hour
from sensorframe.operators import lookups
from sensorframe.operators.valid import BANDS, band_of, valid_readings_long
from sensorframe.session import run_dir
from sensorframe.sinks import keyed_table
from sensorframe.sources.scan import POLLUTANT_COLUMNS, scan_instrument_log, scan_pollutants, scan_readings
from sensorframe.sources.tables import INSTRUMENT_LOG, POLLUTANTS, READINGS, read_table, table_path
from sensorframe.streaming.ingest import raw_stream, run_to_end

_COMMON = ["kind", "record_id", "ts", "station_code", "received_at", "item_code", "status", *POLLUTANT_COLUMNS]


def tagged_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and log records parsed and unioned into one stream with a ``kind`` tag."""
    r = scan_readings(raw_stream(spark, table_path(data_dir, READINGS), READINGS.schema)).select(
        F.lit("r").alias("kind"), "record_id", "ts", "station_code", "received_at",
        F.lit(None).cast("int").alias("item_code"), F.lit(None).cast("int").alias("status"), *POLLUTANT_COLUMNS,
    )
    log = scan_instrument_log(raw_stream(spark, table_path(data_dir, INSTRUMENT_LOG), INSTRUMENT_LOG.schema)).select(
        F.lit("l").alias("kind"), "record_id", "ts", "station_code", "received_at", "item_code", "status",
        *[F.lit(None).cast("double").alias(c) for c in POLLUTANT_COLUMNS],
    )
    return r.unionByName(log)


class JoinedState:
    """Insert-only tables of both sides and the table of aggregate deltas."""

    def __init__(self, base: str):
        self.readings = f"{base}/readings"
        self.log = f"{base}/normal_log"
        self.deltas = f"{base}/deltas"
        self.means = f"{base}/means"


def new_matches(spark: SparkSession, batch: DataFrame, b: int, state: JoinedState, codes: DataFrame,
                keep=None) -> DataFrame | None:
    """Store the batch's new records and return the valid readings they add (delta rule)."""
    r = batch.where((F.col("kind") == "r") & F.col("ts").isNotNull() & F.col("station_code").isNotNull())
    log = batch.where(
        (F.col("kind") == "l") & F.col("ts").isNotNull() & F.col("station_code").isNotNull()
        & F.col("item_code").isNotNull() & (F.col("status") == 0)
    )
    if keep is not None:
        r, log = r.where(keep), log.where(keep)
    r = r.select("record_id", "ts", "station_code", *POLLUTANT_COLUMNS)
    log = log.select("record_id", "ts", "station_code", "item_code")
    keyed_table.merge_delivery(spark, state.readings, r, ["record_id"], b, identical_copies=True)
    keyed_table.merge_delivery(spark, state.log, log, ["record_id"], b, identical_copies=True)
    new_r = keyed_table.read_partition(spark, state.readings, b)
    new_l = keyed_table.read_partition(spark, state.log, b).drop("record_id")
    # Matches share their time, so only the months of the new rows are read.
    all_l = keyed_table.rows_before(spark, state.log, b, inclusive=True, months=keyed_table.months_in(new_r)).drop("record_id")
    parts = [valid_readings_long(new_r, all_l, codes)]
    old_r = keyed_table.rows_before(spark, state.readings, b, months=keyed_table.months_in(new_l))
    if old_r is not None:
        parts.append(valid_readings_long(old_r, new_l, codes))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _run(spark: SparkSession, data_dir: str, base: str, handle) -> None:
    query = (
        tagged_streams(spark, data_dir).writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{base}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


def stream_pm25_band_counts(spark: SparkSession, data_dir: str, pollutant: str = "PM2.5", base: str | None = None) -> DataFrame:
    """Quality-band counts of valid PM2.5 readings, updated as both streams arrive.

    A later call with the same ``base`` folder goes on where this one stopped.
    """
    base = base or run_dir(spark, "stream-band-counts")
    state = JoinedState(base)
    dim = scan_pollutants(read_table(spark, data_dir, POLLUTANTS))
    codes = lookups.reading_pollutant_codes(dim, [pollutant]).persist()
    limits = lookups.pollutant_thresholds(dim).where(F.col("item_name") == pollutant).select(
        F.col("item_name").alias("pollutant"), "good", "normal", "bad"
    ).persist()

    def handle(batch: DataFrame, b: int) -> None:
        if b in keyed_table.committed_deliveries(spark, state.deltas):
            return
        matches = new_matches(spark, batch, b, state, codes)
        banded = matches.join(F.broadcast(limits), "pollutant").select(band_of().alias("band"))
        keyed_table.write_partition(banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")), state.deltas, b)

    _run(spark, data_dir, base, handle)
    totals = keyed_table.table_rows(spark, state.deltas).groupBy("band").agg(F.sum("n").alias("n"))
    bands = spark.createDataFrame([(x,) for x in BANDS], "band string")
    return bands.join(F.broadcast(totals), "band", "left").select(
        "band", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


LATENESS = dt.timedelta(hours=48)


def stream_hourly_station_means(spark: SparkSession, data_dir: str, lateness: dt.timedelta = LATENESS,
                                base: str | None = None) -> DataFrame:
    """Hourly station means of valid readings from both streams, ignoring records received too late.

    A record is late when it arrives more than ``lateness`` after its own
    measurement time; late readings and late log records never enter the
    state, so a reading whose only normal log record is late does not count.
    The result is the table that the stream keeps under ``base``; a later call
    with the same folder goes on where this one stopped.
    """
    state = run_hourly_station_means(spark, data_dir, base or run_dir(spark, "stream-hourly-means"), lateness)
    return spark.read.parquet(state.means).drop(keyed_table.MONTH)


def run_hourly_station_means(spark: SparkSession, data_dir: str, base: str,
                             lateness: dt.timedelta = LATENESS) -> JoinedState:
    """Run the hourly-means streams over everything available into the tables under ``base``.

    Every batch works out the months it brought matches for anew, from the sums of
    all batches so far, and replaces them in the table of means. Hours that were
    there before are corrected that way, in whatever order records arrive; a batch
    that is repeated after a stop replaces the same months by the same rows.
    """
    state = JoinedState(base)
    dim = scan_pollutants(read_table(spark, data_dir, POLLUTANTS))
    codes = lookups.reading_pollutant_codes(dim).persist()
    seconds = int(lateness.total_seconds())
    on_time = F.col("received_at") <= F.col("ts") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))

    def handle(batch: DataFrame, b: int) -> None:
        if b not in keyed_table.committed_deliveries(spark, state.deltas):
            matches = new_matches(spark, batch, b, state, codes, keep=on_time)
            delta = matches.groupBy("pollutant", "station_code", floor_hour("ts").alias("hour_ts")).agg(
                F.sum("value").alias("total"), F.count(F.lit(1)).alias("n")
            )
            keyed_table.write_partition(delta, state.deltas, b)
        months = keyed_table.months_in(keyed_table.read_partition(spark, state.deltas, b))
        sums = keyed_table.rows_before(spark, state.deltas, b, inclusive=True, months=months)
        keyed_table.replace_months(hourly_means_of(sums), state.means)

    _run(spark, data_dir, base, handle)
    return state


def hourly_means_of(deltas: DataFrame) -> DataFrame:
    """Means and counts per (pollutant, station, hour) from summed deltas."""
    return deltas.groupBy("pollutant", "station_code", "hour_ts").agg(
        (F.sum("total") / F.sum("n")).alias("mean"), F.sum("n").alias("n")
    )

