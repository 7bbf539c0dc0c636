"""The raw tables of one data folder and the cleaned frames derived from them.

``Inputs`` builds every derived frame lazily and once per instance, so a job
that needs the clean readings in three places plans them from one definition.
Nothing is computed until an action runs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.operators import cleaning, lookups
from sensorframe.operators.valid import band_labels, valid_from_labelled, valid_with_arrival
from sensorframe.sources import exports, scan
from sensorframe.sources.scan import POLLUTANT_COLUMNS
from sensorframe.sources.tables import (
    ANOMALY_JOBS,
    FORECAST_JOBS,
    INSTRUMENT_LOG,
    POLLUTANTS,
    READINGS,
    files_state,
    read_table,
)


class Inputs:
    """Lazily read and cleaned inputs of ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    # Raw tables, read with declared schemas.
    @cached_property
    def raw_readings(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, READINGS)

    @cached_property
    def raw_log(self) -> DataFrame:
        """The raw log; when it lies in few large files, dealt out so that all cores share the parsing.

        A file may be a single row group, which one task must read.
        """
        raw = read_table(self.spark, self.data_dir, INSTRUMENT_LOG)
        files = files_state(self.spark, self.data_dir, INSTRUMENT_LOG)
        tasks = 1 + sum(length for _, length, _ in files) // 4_000_000
        few = len(files) < min(tasks, self.spark.sparkContext.defaultParallelism)
        return raw.repartition(tasks, "record_id") if few else raw

    @cached_property
    def pollutants(self) -> DataFrame:
        return scan.scan_pollutants(read_table(self.spark, self.data_dir, POLLUTANTS))

    @cached_property
    def forecast_jobs(self) -> DataFrame:
        return scan.scan_jobs(read_table(self.spark, self.data_dir, FORECAST_JOBS))

    @cached_property
    def anomaly_jobs(self) -> DataFrame:
        return scan.scan_jobs(read_table(self.spark, self.data_dir, ANOMALY_JOBS))

    # Parsed and cleaned facts.
    @cached_property
    def readings(self) -> DataFrame:
        return scan.scan_readings(self.raw_readings)

    @cached_property
    def log(self) -> DataFrame:
        return scan.scan_instrument_log(self.raw_log)

    @cached_property
    def clean_readings(self) -> DataFrame:
        return cleaning.clean_readings(self.readings)

    @cached_property
    def complete_readings(self) -> DataFrame:
        return cleaning.clean_readings_complete(self.clean_readings)

    # Projected clean views for jobs that need a few columns only.
    def readings_of(self, cols: list[str]) -> DataFrame:
        """Clean readings restricted to ``record_id`` and ``cols``."""
        return cleaning.clean_projection(self.readings, ["ts", "station_code"], cols)

    def complete_of(self, cols: list[str]) -> DataFrame:
        """Complete-case clean readings restricted to ``record_id``, ``cols`` and the six values."""
        values = [c for c in POLLUTANT_COLUMNS if c not in cols]
        return cleaning.drop_incomplete(self.readings_of([*cols, *values]), POLLUTANT_COLUMNS)

    def log_of(self, cols: list[str], where=None) -> DataFrame:
        """Clean log rows restricted to ``record_id`` and ``cols``; ``where`` filters before deduplicating."""
        scanned = self.log if where is None else self.log.where(where)
        return cleaning.clean_projection(scanned, ["ts", "station_code", "status"], cols)

    @cached_property
    def clean_log(self) -> DataFrame:
        return cleaning.clean_instrument_log(self.log)

    @cached_property
    def normal_log(self) -> DataFrame:
        return cleaning.normal_log_rows(self.log)

    @cached_property
    def keyed_log(self) -> DataFrame:
        return cleaning.clean_instrument_keyed(self.log, lookups.names_by_code(self.pollutants))

    # Dimension lookups.
    @cached_property
    def codes(self) -> DataFrame:
        return lookups.pollutant_codes(self.pollutants)

    @cached_property
    def thresholds(self) -> DataFrame:
        return lookups.pollutant_thresholds(self.pollutants)

    def reading_codes(self, names: list[str] | None = None) -> DataFrame:
        return lookups.reading_pollutant_codes(self.pollutants, names)

    # Valid readings: both sides are deduplicated while hash-partitioned on
    # the join key, so each crosses the network once.
    JOIN_KEY = ["station_code", "ts"]

    @cached_property
    def join_tasks(self) -> int | None:
        """One task for every 4 MB of files: more data makes more tasks, not larger ones."""
        size = sum(length for table in (READINGS, INSTRUMENT_LOG)
                   for _, length, _ in files_state(self.spark, self.data_dir, table))
        return 1 + size // 4_000_000

    def valid(self, names: list[str] | None = None) -> DataFrame:
        """Valid readings of the named pollutants (all six by default)."""
        readings = cleaning.readings_clustered(self.readings, self.JOIN_KEY, self.join_tasks)
        normal = cleaning.normal_pollutant_rows(self.log, self.reading_codes(names), self.JOIN_KEY, tasks=self.join_tasks)
        return valid_from_labelled(readings, normal)

    @cached_property
    def valid_long(self) -> DataFrame:
        return self.valid()

    @cached_property
    def valid_with_arrival(self) -> DataFrame:
        """Valid readings of all six pollutants with the time at which they were known to be valid."""
        readings = cleaning.readings_clustered(self.readings, self.JOIN_KEY, self.join_tasks)
        normal = cleaning.normal_pollutant_rows(self.log, self.reading_codes(), self.JOIN_KEY, "received_at",
                                                tasks=self.join_tasks)
        return valid_with_arrival(readings, normal.select("station_code", "ts", "pollutant", "received_at"))

    # Readings and statuses of one station and time lie in the same task, so that they meet without another shuffle.
    def readings_by_time(self, cols: list[str]) -> DataFrame:
        """The rows of :meth:`readings_of`, hash-partitioned on station and time."""
        # With this filter every use has the same plan, so that Spark reads and shuffles the readings once for all of them.
        placed = self.readings.where(F.col("ts").isNotNull() & F.col("station_code").isNotNull())
        return cleaning.clean_projection(placed, self.JOIN_KEY, [*self.JOIN_KEY, *cols], self.JOIN_KEY, self.join_tasks)

    @cached_property
    def keyed_log_by_time(self) -> DataFrame:
        """The rows of :attr:`keyed_log`, hash-partitioned on station and time."""
        return cleaning.clean_instrument_keyed(self.log, lookups.names_by_code(self.pollutants), self.JOIN_KEY, self.join_tasks)

    @cached_property
    def band_labels(self) -> DataFrame:
        return band_labels(self.valid_long, self.thresholds)


class ExportInputs(Inputs):
    """The same inputs read from CSV exports: three files or folders with the published headers.

    Exports have no record identity, so nothing here may depend on the order in
    which records came; jobs that keep the first record of a key need the raw tables.
    """

    def __init__(self, spark: SparkSession, readings: str, instrument_log: str, pollutants: str):
        super().__init__(spark, "")
        self.paths = readings, instrument_log, pollutants

    join_tasks = None        # as many as Spark chooses

    @cached_property
    def raw_readings(self) -> DataFrame:
        return exports.read_readings(self.spark, self.paths[0])

    @cached_property
    def raw_log(self) -> DataFrame:
        return exports.read_instrument_log(self.spark, self.paths[1])

    @cached_property
    def pollutants(self) -> DataFrame:
        return exports.read_pollutants(self.spark, self.paths[2])

    @cached_property
    def readings(self) -> DataFrame:
        return exports.with_record_id(super().readings)

    @cached_property
    def log(self) -> DataFrame:
        return exports.with_record_id(super().log)
