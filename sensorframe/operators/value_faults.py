"""Scores of how likely a value is abnormal data, for readings without an instrument record.

What gives a fault away is a value far from the station's usual level: zero, a
fraction or a multiple of it. Values are sorted into steps of their ratio to the
station's median. For each step and pollutant the logged values tell how much more
common it is among abnormal than among normal ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorframe.operators.lookups import READING_POLLUTANTS

NORMAL, ABNORMAL = 0, 9
STEPS_PER_DOUBLING = 2
WIDEST = 12             # steps beyond which ratios are no longer told apart
NOTHING = -99           # the step of values that aren't above zero
LENT = 20               # values lent to each pollutant from all of them
SKETCHES = 16           # tasks that share the readings of one station when its medians are found


def values_with_status(readings: DataFrame, keyed_log: DataFrame, codes: DataFrame) -> DataFrame:
    """Every present value of the pollutants in ``codes`` with its instrument's status, null where none is logged.

    The statuses of a station and time become one row, which meets the whole
    reading: one join on (station_code, ts), without unpivoting the readings before it.
    """
    of = {name: F.when(F.col("pollutant") == name, F.col("status")) for name, _ in READING_POLLUTANTS}
    statuses = keyed_log.select("station_code", "ts", "item_code", "status") \
        .join(F.broadcast(codes.select("pollutant", "item_code")), "item_code") \
        .groupBy("station_code", "ts").agg(*[F.max(of[name]).alias(f"{column}_status") for name, column in READING_POLLUTANTS])
    values = F.array(*[F.struct(F.lit(name).alias("pollutant"), F.col(column).alias("value"), F.col(f"{column}_status").alias("status"))
                       for name, column in READING_POLLUTANTS])
    return readings.join(statuses, ["station_code", "ts"], "left").select("record_id", "station_code", "ts", F.inline(values)) \
        .where(F.col("value").isNotNull()).join(F.broadcast(codes.select("pollutant")), "pollutant")


def usual_values(readings: DataFrame) -> DataFrame:
    """(station_code, pollutant, usual): the median of the values above zero, null without any.

    A station's readings are first dealt out over a few tasks. Else each task would hold some
    of every station, and the sketches to merge would be as many as tasks times stations.
    """
    dealt = readings.repartition("station_code", F.pmod("record_id", F.lit(SKETCHES)))
    medians = dealt.groupBy("station_code").agg(
        *[F.percentile_approx(F.when(F.col(c) > 0, F.col(c)), 0.5, 1_000).alias(c) for _, c in READING_POLLUTANTS])
    return medians.select("station_code", F.inline(F.array(
        *[F.struct(F.lit(name).alias("pollutant"), F.col(c).alias("usual")) for name, c in READING_POLLUTANTS])))


def with_step(values: DataFrame, usual: DataFrame) -> DataFrame:
    """Add ``step``: the ratio of each value to the median of its station and pollutant, in half doublings.

    Zero and negative values are one step of their own. ``usual`` is
    :func:`usual_values`, six rows per station and therefore broadcast.
    """
    ratio = F.round(F.log2(F.col("value") / F.col("usual")) * STEPS_PER_DOUBLING)
    step = F.when(F.col("value") > 0, F.greatest(F.least(ratio, F.lit(WIDEST)), F.lit(-WIDEST)).cast("int")).otherwise(NOTHING)
    return values.join(F.broadcast(usual), ["pollutant", "station_code"], "left").withColumn("step", step).drop("usual")


def counts_by_step(values: DataFrame, *keys: str) -> DataFrame:
    """How many values are abnormal (``bad``) and normal (``good``) per pollutant, step and ``keys``."""
    return values.groupBy("pollutant", "step", *keys).agg(
        F.count_if(F.col("status") == ABNORMAL).alias("bad"), F.count_if(F.col("status") == NORMAL).alias("good"))


def fault_scores(counts: DataFrame, pollutants: DataFrame) -> DataFrame:
    """(pollutant, step, score): the share of abnormal values in a step, were both kinds equally common.

    ``counts`` are :func:`counts_by_step`. Each pollutant's counts are
    joined by a few values spread like those of all pollutants, so rare steps get a
    sensible score, and steps that no normal value was ever in a high one. Without
    any abnormal value all scores are 0.
    """
    steps = F.array(*[F.lit(i) for i in (NOTHING, *range(-WIDEST, WIDEST + 1))])
    grid = pollutants.select("pollutant").distinct().withColumn("step", F.explode(steps)) \
        .join(F.broadcast(counts), ["pollutant", "step"], "left").fillna(0, ["bad", "good"])
    # The grid has 26 rows per pollutant.
    own, alike, all_ = Window.partitionBy("pollutant"), Window.partitionBy("step"), Window.partitionBy()

    def rate(kind: str):
        common = (F.sum(kind).over(alike) + 0.5) / (F.sum(kind).over(all_) + 0.5 * (2 * WIDEST + 2))
        return (F.col(kind) + LENT * common) / (F.sum(kind).over(own) + LENT)

    score = rate("bad") / (rate("bad") + rate("good"))
    return grid.select("pollutant", "step", F.when(F.sum("bad").over(all_) > 0, score).otherwise(0.0).alias("score"))


def ordered_pairs(scored: DataFrame) -> DataFrame:
    """Per pollutant the share of (abnormal, normal) pairs in which the abnormal value has the higher score.

    ``scored`` are :func:`counts_by_step` with a score. Scores have at most 26 values
    per pollutant, so the pairs are counted, not made.
    """
    cells = scored.groupBy("pollutant", "score").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    below = Window.partitionBy("pollutant").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    pairs = cells.withColumn("won", F.col("bad") * F.coalesce(F.sum("good").over(below), F.lit(0)))
    return pairs.groupBy("pollutant").agg(
        F.sum("bad").alias("n_abnormal"), F.sum("good").alias("n_normal"),
        F.try_divide(F.sum("won"), F.sum("bad") * F.sum("good")).alias("ordered_rightly"))
