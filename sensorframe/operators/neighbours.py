"""Nearest stations, and the levels they measure in the same hours.

The nearest stations are found exactly without comparing all pairs. Positions
lie in cubes of a grid around the globe. A station looks at its own cube and the
26 around it, which hold everything nearer than a cube's width. Only stations
that find too few others there look again in a coarser grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorframe.session import checkpointed

# Widths of the grids in earth radii: about 6 km, then four times as much each; the last holds the whole globe.
WIDTHS = [4.0**n / 1024 for n in range(7)]


def station_positions(clean: DataFrame) -> DataFrame:
    """(station_code, latitude, longitude) of each station's latest record that has both."""
    placed = clean.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return placed.groupBy("station_code").agg(
        F.max_by("latitude", "record_id").alias("latitude"), F.max_by("longitude", "record_id").alias("longitude"))


def great_circle(lat1, lon1, lat2, lon2):
    """Angle between two positions in radians, without the last digits, in which equal distances may differ."""
    lat1, lon1, lat2, lon2 = (F.radians(c) for c in (lat1, lon1, lat2, lon2))
    half = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2)
    return F.round(2 * F.asin(F.sqrt(F.least(half, F.lit(1.0)))), 12)


def nearest_stations(positions: DataFrame, k: int = 5) -> DataFrame:
    """(station_code, neighbour) with the ``k`` other stations nearest to each; all, if fewer.

    Distances are great-circle distances; equal ones go to the lower station code.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    points = checkpointed(positions.withColumns(
        {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}))
    # Of stations at one spot only the lowest codes can be anyone's neighbours.
    at_spot = F.row_number().over(Window.partitionBy("latitude", "longitude").orderBy("station_code"))
    eligible = points.withColumn("at_spot", at_spot).where(F.col("at_spot") <= k + 1)
    cube = lambda width, step=0: [(F.floor(F.col(c) / width) + step).alias(f"c{c}") for c in "xyz"]
    open_, found = points, None
    for width in WIDTHS:
        steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
        asking = open_.select("station_code", "latitude", "longitude", *cube(width))
        for c in ("cx", "cy", "cz"):
            asking = asking.withColumn("step", F.explode(steps)).withColumn(c, F.col(c) + F.col("step")).drop("step")
        there = eligible.select(F.col("station_code").alias("neighbour"), F.col("latitude").alias("lat"),
                              F.col("longitude").alias("lon"), *cube(width))
        near = asking.join(there, ["cx", "cy", "cz"]).where("station_code <> neighbour") \
            .select("station_code", F.struct(great_circle(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
                                             .alias("distance"), "neighbour").alias("other"))
        place = F.row_number().over(Window.partitionBy("station_code").orderBy("other"))
        best = near.withColumn("place", place).where(F.col("place") <= k).groupBy("station_code") \
            .agg(F.sort_array(F.collect_list("other")).alias("best"))
        # A chord as long as a cube is wide spans a larger angle; nothing nearer than the width lies outside.
        sure = F.lit(True) if width == WIDTHS[-1] else (F.size("best") == k) & (F.element_at("best", -1)["distance"] < width)
        best = checkpointed(best.where(sure))
        found = best if found is None else found.unionByName(best)
        open_ = checkpointed(open_.join(best, "station_code", "left_anti"))
        if open_.isEmpty():
            break
    return found.select("station_code", F.explode("best").alias("other")).select("station_code", "other.neighbour")


def levels_beside_neighbours(hourly: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Per pollutant, station and month: its level, and that of its neighbours in the same hours.

    ``hourly`` is :func:`sensorframe.operators.stats.hourly_station_means`. The
    neighbours' level of an hour is the median of their means. Own and neighbouring
    means of an hour meet in one aggregate, so no station's history is joined with another's.
    Each neighbour of a station has a column of its own there: collecting lists would sort all rows.
    """
    keys = ["pollutant", "station_code", "hour_ts"]
    placed = neighbours.withColumn("place", F.row_number().over(Window.partitionBy("station_code").orderBy("neighbour")))
    places = range(1, (placed.agg(F.max("place")).first()[0] or 1) + 1)
    own = hourly.select(*keys, F.lit(0).alias("place"), "mean")
    others = hourly.withColumnRenamed("station_code", "neighbour").join(placed, "neighbour").select(*keys, "place", "mean")
    mean_at = lambda place: F.max(F.when(F.col("place") == place, F.col("mean")))
    hours = own.unionByName(others).groupBy(*keys).agg(mean_at(0).alias("own"), *[mean_at(p).alias(f"other{p}") for p in places]) \
        .withColumn("others", F.sort_array(F.array_compact(F.array(*[f"other{p}" for p in places]))))
    middle = (F.get("others", F.floor((F.size("others") - 1) / 2).cast("int")) + F.get("others", F.floor(F.size("others") / 2).cast("int"))) / 2
    kept = hours.where(F.col("own").isNotNull() & (F.size("others") > 0)).withColumn("reference", middle)
    month = F.make_date(F.year("hour_ts"), F.month("hour_ts"), F.lit(1)).alias("month")
    return kept.groupBy("pollutant", "station_code", month).agg(
        F.count(F.lit(1)).alias("n_hours"), F.avg("own").alias("station_mean"), F.avg("reference").alias("neighbour_mean"))
