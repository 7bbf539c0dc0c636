"""Lookups on the pollutant dimension.

The dimension is a handful of source lines (it does not grow with the facts),
so every lookup built here is safe to broadcast. Repeated names are resolved
by source line: the code comes from a name's last line and the band limits
from its first line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Pollutant names as spelled in the dimension, paired with their reading column.
READING_POLLUTANTS = [
    ("SO2", "so2"),
    ("NO2", "no2"),
    ("O3", "o3"),
    ("CO", "co"),
    ("PM10", "pm10"),
    ("PM2.5", "pm25"),
]
POLLUTANT_NAMES = [name for name, _ in READING_POLLUTANTS]


def pollutant_codes(pollutants: DataFrame) -> DataFrame:
    """One item code per pollutant name; the name's largest ``line_no`` wins."""
    return pollutants.groupBy("item_name").agg(F.max_by("item_code", "line_no").alias("item_code"))


def pollutant_thresholds(pollutants: DataFrame) -> DataFrame:
    """Band limits per name from the name's smallest ``line_no``."""
    first = pollutants.groupBy("item_name").agg(
        F.min_by(F.struct("good", "normal", "bad"), "line_no").alias("limits")
    )
    return first.select("item_name", "limits.good", "limits.normal", "limits.bad")


def names_by_code(pollutants: DataFrame) -> DataFrame:
    """Invert :func:`pollutant_codes`: one name per code.

    When several names map to one code, the name whose first source line is
    latest is kept, as when a name-to-code dictionary is inverted in insertion
    order.
    """
    per_name = pollutants.groupBy("item_name").agg(
        F.max_by("item_code", "line_no").alias("item_code"),
        F.min("line_no").alias("first_line"),
    )
    return per_name.groupBy("item_code").agg(F.max_by("item_name", "first_line").alias("pollutant"))


def reading_pollutant_codes(pollutants: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Codes of the pollutants that have a reading column, as ``(pollutant, item_code)``.

    ``names`` restricts the result to some pollutants; unknown names simply
    have no row, so their answers fall back to defaults.
    """
    wanted = POLLUTANT_NAMES if names is None else [n for n in names if n in POLLUTANT_NAMES]
    return (
        pollutant_codes(pollutants)
        .where(F.col("item_name").isin(wanted))
        .select(F.col("item_name").alias("pollutant"), "item_code")
    )


def pollutant_frame(spark: SparkSession, names: list[str] | None = None) -> DataFrame:
    """The reading pollutant names as a small frame, used to give every pollutant a row."""
    wanted = POLLUTANT_NAMES if names is None else names
    return spark.createDataFrame([(n,) for n in wanted], "pollutant string")


def value_of(pollutant: str = "pollutant"):
    """The reading value that belongs to a pollutant name column (NULL for other names)."""
    expr = None
    for name, column in READING_POLLUTANTS:
        cond = F.col(pollutant) == F.lit(name)
        expr = F.when(cond, F.col(column)) if expr is None else expr.when(cond, F.col(column))
    return expr
