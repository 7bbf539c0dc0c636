"""Statistics over valid readings and the instrument log.

Every answer that must exist even on empty input ends in a global aggregate,
which always yields one row, or is completed from a small frame of the
expected keys; nothing is collected to the driver.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorframe.functions.calendar import calendar_day, floor_hour, season
from sensorframe.functions.numeric import round_mean_half_even, significant
from sensorframe.operators.lookups import pollutant_frame
from sensorframe.operators.valid import BANDS
from sensorframe.session import checkpointed


def daily_station_means(valid: DataFrame) -> DataFrame:
    """Mean value per (pollutant, station, calendar day); multiplicity kept."""
    return valid.groupBy("pollutant", "station_code", calendar_day("ts").alias("day")).agg(
        F.avg("value").alias("mean"), F.count(F.lit(1)).alias("n")
    )


def mean_of_daily_means(valid: DataFrame, pollutant: str, digits: int = 5) -> DataFrame:
    """Unweighted mean of one pollutant's station-day means, rounded; 0.0 when empty."""
    daily = daily_station_means(valid.where(F.col("pollutant") == pollutant))
    return daily.agg(F.coalesce(round_mean_half_even(F.avg("mean"), digits), F.lit(0.0)).alias("q1"))


def mean_of_daily_means_by_pollutant(spark: SparkSession, valid: DataFrame, digits: int = 5) -> DataFrame:
    """Unweighted mean of station-day means for each of the six pollutants, with day counts."""
    per = daily_station_means(valid).groupBy("pollutant").agg(
        F.avg("mean").alias("value"), F.count(F.lit(1)).alias("n_days")
    )
    return pollutant_frame(spark).join(F.broadcast(per), "pollutant", "left").select(
        "pollutant",
        F.coalesce(round_mean_half_even(F.col("value"), digits), F.lit(0.0)).alias("value"),
        F.coalesce(F.col("n_days"), F.lit(0).cast("long")).alias("n_days"),
    )


def seasonal_means(valid: DataFrame) -> DataFrame:
    """Pooled mean per (pollutant, station, season) over all years, rounded to 5 digits."""
    return valid.groupBy("pollutant", "station_code", season(F.month("ts")).alias("season")).agg(
        round_mean_half_even(F.avg("value"), 5).alias("mean"), F.count(F.lit(1)).alias("n")
    )


def station_seasonal_means(spark: SparkSession, valid: DataFrame, pollutant: str, station: int,
                           column: str = "co_mean") -> DataFrame:
    """Pooled seasonal means of one pollutant at one station; four zero seasons when empty."""
    present = (
        valid.where((F.col("pollutant") == pollutant) & (F.col("station_code") == station))
        .groupBy(season(F.month("ts")).alias("season"))
        .agg(round_mean_half_even(F.avg("value"), 5).alias("mean"))
    )
    seasons = spark.createDataFrame([(s,) for s in ["1", "2", "3", "4"]], "season string")
    # At most four rows on each side: the present seasons decide whether defaults apply.
    merged = seasons.join(F.broadcast(present), "season", "left").withColumn(
        "any_present", F.max(F.col("mean").isNotNull().cast("int")).over(Window.partitionBy())
    )
    return merged.where(F.col("mean").isNotNull() | (F.col("any_present") == 0)).select(
        "season", F.coalesce(F.col("mean"), F.lit(0.0)).alias(column)
    )


def hourly_stddev(valid: DataFrame) -> DataFrame:
    """Sample standard deviation per (pollutant, hour of day); NULL for a one-row hour."""
    return valid.groupBy("pollutant", F.hour("ts").alias("hour")).agg(
        F.stddev_samp("value").alias("sd"), F.count(F.lit(1)).alias("n")
    )


def hourly_means(valid: DataFrame) -> DataFrame:
    """Mean per (pollutant, hour of day); the diurnal profile."""
    return valid.groupBy("pollutant", F.hour("ts").alias("hour")).agg(
        F.avg("value").alias("mean"), F.count(F.lit(1)).alias("n")
    )


def hourly_station_means(valid: DataFrame) -> DataFrame:
    """Mean per (pollutant, station, clock hour)."""
    return valid.groupBy("pollutant", "station_code", floor_hour("ts").alias("hour_ts")).agg(
        F.avg("value").alias("mean"), F.count(F.lit(1)).alias("n")
    )


def largest_hour():
    """The hour with the largest deviation ``sd``, the earliest on a tie."""
    return F.max_by("hour", F.struct(significant(F.col("sd")), -F.col("hour")))


def most_variable_hour(valid: DataFrame, pollutant: str) -> DataFrame:
    """The hour whose values have the largest sample deviation; 0 when no hour has one."""
    sd = hourly_stddev(valid.where(F.col("pollutant") == pollutant)).where(F.col("sd").isNotNull())
    return sd.agg(F.coalesce(largest_hour(), F.lit(0)).alias("hour"))


def most_variable_hour_by_pollutant(spark: SparkSession, valid: DataFrame) -> DataFrame:
    """For each of the six pollutants, the most variable hour and its deviation."""
    sd = hourly_stddev(valid).where(F.col("sd").isNotNull())
    best = sd.groupBy("pollutant").agg(largest_hour().alias("hour"), F.max("sd").alias("sd"))
    return pollutant_frame(spark).join(F.broadcast(best), "pollutant", "left").select(
        "pollutant", F.coalesce(F.col("hour"), F.lit(0)).alias("hour"), "sd"
    )


def status_counts_by_station(log: DataFrame) -> DataFrame:
    """Log rows per (station, status) over all items."""
    return log.groupBy("station_code", "status").agg(F.count(F.lit(1)).alias("n"))


def top_station(log: DataFrame, predicate) -> DataFrame:
    """Station with the most log rows matching ``predicate``, lowest code on a tie.

    One row always: both columns are NULL when no row matches. The per-station
    counts combine map-side, so a station holding a third of the log costs no
    more than any other.
    """
    counts = log.where(predicate).groupBy("station_code").agg(F.count(F.lit(1)).alias("n"))
    best = counts.agg(F.max_by(F.struct("station_code", "n"), F.struct(F.col("n"), -F.col("station_code"))).alias("b"))
    return best.select(F.col("b.station_code").alias("station_code"), F.col("b.n").alias("n"))


def station_fault_counts(log: DataFrame) -> DataFrame:
    """Per station: log rows, abnormal (status 9) rows and not-normal (status not 0) rows."""
    return log.groupBy("station_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("status") == 9).alias("n_abnormal"),
        F.count_if(F.col("status") != 0).alias("n_not_normal"),
    )


def numbered(rows: DataFrame, name: str, *order: Column) -> DataFrame:
    """``rows`` with their place (from 1) in a total order as ``name``.

    Rows are dealt out by ranges of the order and numbered within each; only the
    sizes of the ranges, one number per partition, are added up in one place.
    The dealt rows are checkpointed, so that a repeated task finds the same ranges.
    """
    dealt = checkpointed(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()))
    sizes = dealt.groupBy("range").count().orderBy("range").collect()
    before = accumulate((r["count"] for r in sizes), initial=0)
    starts = rows.sparkSession.createDataFrame([(r["range"], n) for r, n in zip(sizes, before)], "range int, before long")
    place = F.row_number().over(Window.partitionBy("range").orderBy(*order)) + F.col("before")
    return dealt.join(F.broadcast(starts), "range").select(*rows.columns, place.cast("int").alias(name))


def station_fault_ranking(log: DataFrame) -> DataFrame:
    """Per station: rows, abnormal rows, not-normal rows and its place by both fault counts, ties by station."""
    counts = station_fault_counts(log)
    for fault in ("abnormal", "not_normal"):
        counts = numbered(counts, f"rank_{fault}", F.desc(f"n_{fault}"), F.asc("station_code"))
    return counts


def band_counts(valid: DataFrame, thresholds: DataFrame, pollutant: str) -> DataFrame:
    """Four band counts of one pollutant's valid readings in one pass; 0 for empty bands.

    The limits come from :func:`sensorframe.operators.lookups.pollutant_thresholds`;
    a pollutant without limits gets four zero counts.
    """
    limits = thresholds.where(F.col("item_name") == pollutant).select(
        F.col("item_name").alias("pollutant"), "good", "normal", "bad"
    )
    joined = valid.where(F.col("pollutant") == pollutant).join(F.broadcast(limits), "pollutant")
    v = F.col("value")
    counts = joined.agg(
        F.count_if(v <= F.col("good")).alias("Good"),
        F.count_if((v > F.col("good")) & (v <= F.col("normal"))).alias("Normal"),
        F.count_if((v > F.col("normal")) & (v <= F.col("bad"))).alias("Bad"),
        F.count_if(v > F.col("bad")).alias("Very bad"),
    )
    return counts.select(
        F.explode(F.array(*[F.struct(F.lit(b).alias("band"), F.col(f"`{b}`").alias("n")) for b in BANDS])).alias("kv")
    ).select("kv.band", "kv.n")


def band_counts_by_pollutant(labels: DataFrame, eligible: DataFrame) -> DataFrame:
    """Four rows per eligible pollutant with the count of labelled readings in each band."""
    counts = labels.groupBy("pollutant", "band").agg(F.count(F.lit(1)).alias("n"))
    grid = eligible.select("pollutant", F.explode(F.array(*[F.lit(b) for b in BANDS])).alias("band"))
    return grid.join(counts, ["pollutant", "band"], "left").select(
        "pollutant", "band", F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n")
    )


def band_counts_by_station_month(labels: DataFrame) -> DataFrame:
    """Band counts per (pollutant, station, year, month, band); only non-empty groups."""
    return labels.groupBy(
        "pollutant", "station_code", F.year("ts").alias("year"), F.month("ts").alias("month"), "band"
    ).agg(F.count(F.lit(1)).alias("n"))
