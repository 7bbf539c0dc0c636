"""How levels change: over the years, and when late records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.functions.calendar import calendar_day
from sensorframe.functions.numeric import round_half_even


def seasonal_trends(valid: DataFrame) -> DataFrame:
    """Per pollutant and station the median yearly change between monthly means of the same calendar month.

    All pairs of years count, so gaps in the record only cost pairs. Comparing a
    January with Januaries alone removes the season. The pairs of a month are as
    few as the years allow, and are made from one small array per month.
    """
    monthly = valid.groupBy("pollutant", "station_code", F.month("ts").alias("month"), F.year("ts").alias("year")).agg(
        F.avg("value").alias("mean"))
    years = monthly.groupBy("pollutant", "station_code", "month").agg(
        F.sort_array(F.collect_list(F.struct("year", "mean"))).alias("years"))
    pairs = F.flatten(F.transform("years", lambda a: F.transform(
        F.filter("years", lambda b: b["year"] > a["year"]),
        lambda b: F.struct(round_half_even(b["mean"] - a["mean"], 12).alias("change"), (b["year"] - a["year"]).alias("years")))))
    changes = years.select("pollutant", "station_code", F.explode(pairs).alias("pair")).select(
        "pollutant", "station_code", "pair.change", "pair.years")
    return changes.groupBy("pollutant", "station_code").agg(
        F.median(F.col("change") / F.col("years")).alias("slope"), F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("change") > 0).alias("rising"), F.count_if(F.col("change") < 0).alias("falling"))


def daily_mean_revisions(valid: DataFrame, days: int = 2) -> DataFrame:
    """Daily station means that records changed which came too late for their first publication.

    ``valid`` is :func:`sensorframe.operators.valid.valid_with_arrival`. A mean is
    first published ``days`` midnights after its day began, the second by default,
    from what is known by then. Both figures come from one pass over the readings.
    """
    day = calendar_day("ts")
    in_time = F.col("known_at") < F.date_add(day, days).cast("timestamp_ntz")
    both = valid.withColumn("early", F.when(in_time, F.col("value"))).groupBy("pollutant", "station_code", day.alias("day")).agg(
        F.count("early").alias("n_first"), F.avg("early").alias("first_mean"),
        F.count(F.lit(1)).alias("n_final"), F.avg("value").alias("final_mean"))
    return both.where("n_final > n_first")
