"""Jobs that watch the network: drifting sensors, trends, revised figures, the next day and unnoticed faults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.operators import changes, daily_pattern, neighbours, stats, value_faults
from sensorframe.operators.classify import holdout_split
from sensorframe.plans.inputs import Inputs
from sensorframe.session import checkpointed
from sensorframe.sources.scan import POLLUTANT_COLUMNS


def neighbour_sensor_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly level of every station and pollutant beside that of its five nearest stations in the same hours."""
    inputs = Inputs(spark, data_dir)
    positions = neighbours.station_positions(inputs.readings_of(["station_code", "latitude", "longitude"]))
    hourly = checkpointed(stats.hourly_station_means(inputs.valid_long))
    return neighbours.levels_beside_neighbours(hourly, neighbours.nearest_stations(positions))


def pollutant_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly change of every pollutant at every station, with the season removed."""
    return changes.seasonal_trends(Inputs(spark, data_dir).valid_long)


def daily_mean_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published daily means that later records changed: the first figure beside the final one."""
    return changes.daily_mean_revisions(Inputs(spark, data_dir).valid_with_arrival)


def next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next 24 hours of every pollutant at every station, from its recent level and daily pattern."""
    return daily_pattern.next_day(stats.hourly_station_means(Inputs(spark, data_dir).valid_long))


def next_day_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pollutant the error of :func:`next_day_forecast` on each series' last week, beside that of repeating the day before."""
    return daily_pattern.next_day_error(checkpointed(stats.hourly_station_means(Inputs(spark, data_dir).valid_long)))


def _stepped_values(inputs: Inputs) -> DataFrame:
    readings = inputs.readings_by_time(POLLUTANT_COLUMNS)
    values = value_faults.values_with_status(readings, inputs.keyed_log_by_time, inputs.reading_codes())
    return value_faults.with_step(values, value_faults.usual_values(readings))


def unlogged_reading_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value without an instrument record, with a score of how likely it is abnormal data."""
    inputs = Inputs(spark, data_dir)
    values = checkpointed(_stepped_values(inputs))
    scores = value_faults.fault_scores(value_faults.counts_by_step(values), inputs.reading_codes())
    return values.where("status IS NULL").join(F.broadcast(scores), ["pollutant", "step"]) \
        .select("record_id", "pollutant", "station_code", "ts", "value", "score")


def reading_fault_score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pollutant how well held-back values of known status are told apart by scores learned from the others.

    Learning and judging need only the counts of each part, at most 26 rows per pollutant; these are kept, not the values.
    """
    inputs = Inputs(spark, data_dir)
    parts = holdout_split(_stepped_values(inputs).where("status IN (0, 9)"), ["record_id", "pollutant"])
    counts = checkpointed(value_faults.counts_by_step(parts, "part").repartition(1))
    scores = value_faults.fault_scores(counts.where("part = 'train'"), inputs.reading_codes())
    return value_faults.ordered_pairs(counts.where("part = 'test'").join(F.broadcast(scores), ["pollutant", "step"]))
