"""The original CSV exports, read under their published headers.

Fields may hold commas, quotes, line breaks and any script, so a file is read as
a whole by one task; large exports should come in many files. Exports lack the
record identity of the raw tables. Rows whose parsed fields are all equal are one
record there, which a hash of those fields stands for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorframe.functions.parsing import parse_code, parse_number
from sensorframe.sources.tables import INSTRUMENT_LOG, POLLUTANTS, READINGS, RawTable

# Published header -> column of the raw tables; other columns keep their names, in small letters where the tables have them.
HEADERS = {
    "Measurement date": "measurement_date",
    "Station code": "station_code",
    "SO2": "so2",
    "NO2": "no2",
    "O3": "o3",
    "CO": "co",
    "PM10": "pm10",
    "PM2.5": "pm25",
    "Item code": "item_code",
    "Instrument status": "instrument_status",
    "Item name": "item_name",
    "Good": "good",
    "Normal": "normal",
    "Bad": "bad",
}

# Columns that an export may lack.
OPTIONAL = {"record_id", "received_at", "address", "latitude", "longitude", "remarks", "unit", "line_no"}


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """All fields of a CSV file or folder as text; an empty field is null.

    Header names lose outer white space. Files of a folder whose headers differ
    from each other fail, as does a missing path.
    """
    reader = spark.read.options(header=True, multiLine=True, quote='"', escape='"', encoding="UTF-8")
    columns = reader.csv(path).columns
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    rows = reader.options(enforceSchema=False).schema(schema).csv(path)
    return rows.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c.lstrip("\ufeff").strip()) for c in columns],
                       F.col("_metadata.file_path").alias("_file"))


def read_export(spark: SparkSession, path: str, table: RawTable) -> DataFrame:
    """An export with the columns of a raw table, then its own others; a missing required column fails."""
    rows = read_csv(spark, path)
    rows = rows.toDF(*[HEADERS.get(c) or (c.lower() if c.lower() in table.schema.names else c) for c in rows.columns])
    missing = [c for c in table.schema.names if c not in rows.columns and c not in OPTIONAL]
    if missing:
        published = {name: header for header, name in HEADERS.items()}
        raise ValueError(f"{path} has no column {', '.join(published.get(c, c) for c in missing)}")
    known = [(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in table.schema]
    return rows.select(*known, *[F.col(f"`{c}`") for c in rows.columns if c not in table.schema.names])


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    return read_export(spark, path, READINGS).drop("_file")


def read_instrument_log(spark: SparkSession, path: str) -> DataFrame:
    return read_export(spark, path, INSTRUMENT_LOG).drop("_file")


def read_pollutants(spark: SparkSession, path: str) -> DataFrame:
    """The pollutant dimension with its lines numbered in file order; it is a handful of lines."""
    text = RawTable(POLLUTANTS.name, T.StructType([T.StructField(c, T.StringType()) for c in POLLUTANTS.schema.names]))
    rows = read_export(spark, path, text).withColumn("_place", F.monotonically_increasing_id())
    return rows.select(F.row_number().over(Window.partitionBy().orderBy("_file", "_place")).alias("line_no"), "item_name",
                       parse_code("item_code").alias("item_code"), "unit",
                       *[parse_number(c).alias(c) for c in ("good", "normal", "bad")])


def with_record_id(scanned: DataFrame) -> DataFrame:
    """Parsed rows, of which those without a ``record_id`` get a hash of all their fields as one.

    Whether a field is null goes into the hash too, which otherwise skips nulls.
    """
    fields = [F.col(f"`{c}`") for c in scanned.columns if c != "record_id"]
    return scanned.withColumn("record_id", F.coalesce("record_id", F.xxhash64(*fields, *[f.isNull() for f in fields])))
