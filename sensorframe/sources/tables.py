"""Declared schemas of the raw tables and a reader that never infers types.

Raw facts arrive as Parquet with text columns, exactly as exported. Reading
with a declared schema keeps the job stable when a file happens to hold only
numbers in a text column, and lets Parquet prune columns and push filters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class RawTable:
    """A raw input: its file stem and the declared schema it is read with."""

    name: str
    schema: T.StructType


READINGS = RawTable(
    "readings",
    T.StructType(
        [
            T.StructField("record_id", T.LongType()),
            T.StructField("measurement_date", T.StringType()),
            T.StructField("station_code", T.StringType()),
            T.StructField("address", T.StringType()),
            T.StructField("latitude", T.DoubleType()),
            T.StructField("longitude", T.DoubleType()),
            T.StructField("so2", T.StringType()),
            T.StructField("no2", T.StringType()),
            T.StructField("o3", T.StringType()),
            T.StructField("co", T.StringType()),
            T.StructField("pm10", T.StringType()),
            T.StructField("pm25", T.StringType()),
            T.StructField("received_at", T.TimestampNTZType()),
        ]
    ),
)

INSTRUMENT_LOG = RawTable(
    "instrument_log",
    T.StructType(
        [
            T.StructField("record_id", T.LongType()),
            T.StructField("measurement_date", T.StringType()),
            T.StructField("station_code", T.StringType()),
            T.StructField("item_code", T.StringType()),
            T.StructField("instrument_status", T.StringType()),
            T.StructField("remarks", T.StringType()),
            T.StructField("received_at", T.TimestampNTZType()),
        ]
    ),
)

POLLUTANTS = RawTable(
    "pollutants",
    T.StructType(
        [
            T.StructField("line_no", T.IntegerType()),
            T.StructField("item_name", T.StringType()),
            T.StructField("item_code", T.IntegerType()),
            T.StructField("unit", T.StringType()),
            T.StructField("good", T.DoubleType()),
            T.StructField("normal", T.DoubleType()),
            T.StructField("bad", T.DoubleType()),
        ]
    ),
)

_JOB_SCHEMA = T.StructType(
    [
        T.StructField("station_code", T.LongType()),
        T.StructField("pollutant", T.StringType()),
        T.StructField("start_ts", T.TimestampNTZType()),
        T.StructField("end_ts", T.TimestampNTZType()),
    ]
)

FORECAST_JOBS = RawTable("forecast_jobs", _JOB_SCHEMA)
ANOMALY_JOBS = RawTable("anomaly_jobs", _JOB_SCHEMA)


def table_path(data_dir: str, table: RawTable) -> str:
    """Location of a table inside a data folder: ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: RawTable) -> DataFrame:
    """Read one raw table of ``data_dir``: its declared columns, then any others.

    Column names are matched without outer white space. A missing or unreadable
    input, or one without a declared column, fails loudly here rather than
    producing an empty answer later.
    """
    raw = spark.read.parquet(table_path(data_dir, table))
    raw = raw.toDF(*[c.strip() for c in raw.columns])
    missing = [c for c in table.schema.names if c not in raw.columns]
    if missing:
        raise ValueError(f"{table.name} has no column {', '.join(missing)}")
    extra = [raw[f"`{c}`"] for c in raw.columns if c not in table.schema.names]
    return raw.select(*[raw[f.name] if raw.schema[f.name].dataType == f.dataType else
                        raw[f.name].cast(f.dataType).alias(f.name) for f in table.schema], *extra)


def files_state(spark: SparkSession, data_dir: str, table: RawTable) -> tuple:
    """Name, size and modification time of every file of a table: changes when the table does."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, table))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
    found = []
    while files.hasNext():
        file = files.next()
        found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return tuple(sorted(found))
