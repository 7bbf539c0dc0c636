"""Writers of the published JSON shapes.

Series documents map ``target -> station code as text -> timestamp text ->
value``. The scalable form is one JSON line per station
(``{"station_code": ..., "series": {...}}``), written by every task in
parallel. The single ``{"target": {...}}`` document gathers all stations into
one row and one file, so it is meant for small outputs such as a few hundred
jobs; it is never chosen implicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_series_lines(series: DataFrame, path: str) -> None:
    """One JSON object per station row, replacing earlier output at ``path``."""
    series.write.mode("overwrite").json(path)


def target_document(series: DataFrame) -> DataFrame:
    """The whole ``{"target": {station: series}}`` document as one JSON text row (small outputs only)."""
    entries = F.collect_list(F.struct(F.col("station_code").cast("string"), F.col("series")))
    return series.agg(
        F.to_json(F.struct(F.map_from_entries(entries).alias("target"))).alias("document")
    )


def write_target_document(series: DataFrame, path: str) -> None:
    """Write :func:`target_document` as a single text file, replacing earlier output."""
    target_document(series).coalesce(1).write.mode("overwrite").text(path)


def write_text_document(document: DataFrame, path: str) -> None:
    """Write a one-row ``document`` column as a single text file, replacing earlier output."""
    document.coalesce(1).write.mode("overwrite").text(path)
