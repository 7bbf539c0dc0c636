"""Instrument anomaly forecast: one calendar forest of status for the whole log.

The forest is trained on the keyed log (first record per time, station and
item) of all stations and items together, with a repeatable 80/20 holdout.
Each anomaly job's horizon hours are scored from their calendar features only,
so a job's station and pollutant never change a prediction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.operators import classify
from sensorframe.operators.classify import ForestSettings
from sensorframe.operators.horizon import calendar_columns, hourly_grid_aligned, with_key_text
from sensorframe.plans.forecast import series_by_station
from sensorframe.operators.risk import status_probabilities
from sensorframe.plans.inputs import Inputs
from sensorframe.sources.tables import INSTRUMENT_LOG, POLLUTANTS, files_state

KEY = ["ts", "station_code", "item_code"]


def training_rows(inputs: Inputs) -> DataFrame:
    keyed = inputs.keyed_log
    return keyed.select("ts", "station_code", "item_code", *calendar_columns("ts"), "status")


def split_rows(inputs: Inputs) -> DataFrame:
    return classify.holdout_split(training_rows(inputs), KEY)


# Fitted forests kept per application, state of the log's files and settings, so
# the scoring jobs of one session share one fit until the log changes.
_FITTED: dict[tuple, tuple] = {}


def fitted_lookup(inputs: Inputs, settings: ForestSettings | None = None):
    """Fit on the training part and return (model, cell prediction table, counted cells of both parts).

    Only bounded tables are checkpointed into the shared folder. The log is read
    once: the counted cells (:func:`sensorframe.operators.classify.counted_cells`,
    with ``part``) also hold what judging the forest needs.
    """
    from sensorframe.session import checkpointed

    settings = settings or ForestSettings()
    key = (inputs.spark.sparkContext.applicationId, files_state(inputs.spark, inputs.data_dir, INSTRUMENT_LOG),
           files_state(inputs.spark, inputs.data_dir, POLLUTANTS), settings.key())
    if key not in _FITTED:
        cells = classify.counted_cells(split_rows(inputs), "part")
        model = classify.fit_on_cells(cells.where(F.col("part") == "train"), settings)
        lookup = checkpointed(classify.cell_predictions(inputs.spark, model))
        _FITTED[key] = (model, lookup, cells)
    return _FITTED[key]


def horizon(inputs: Inputs) -> DataFrame:
    grid = hourly_grid_aligned(inputs.anomaly_jobs)
    return with_key_text(grid).select("station_code", "ts", "ts_text", *calendar_columns("ts"))


# Queries over a data folder.
def status_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar features and status of every keyed log row."""
    return training_rows(Inputs(spark, data_dir))


def status_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train or test part of every classifier row."""
    return split_rows(Inputs(spark, data_dir)).select(*KEY, "part")


def status_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights of the statuses of all classifier rows."""
    return classify.class_weights(training_rows(Inputs(spark, data_dir)))


def status_forest_holdout_predictions(spark: SparkSession, data_dir: str,
                                      settings: ForestSettings | None = None) -> DataFrame:
    """Predicted status of every held-out row from the forest fitted on the rest."""
    inputs = Inputs(spark, data_dir)
    _, lookup, _ = fitted_lookup(inputs, settings)
    test = split_rows(inputs).where(F.col("part") == "test")
    return classify.predict_status(test, lookup).select(*KEY, "status", "predicted")


def status_classifier_metrics(spark: SparkSession, data_dir: str, settings: ForestSettings | None = None) -> DataFrame:
    """Holdout precision, recall, F1 and support per class, with accuracy and averages.

    Held-out rows of one cell and status share their prediction, so their counts are scored.
    """
    _, lookup, cells = fitted_lookup(Inputs(spark, data_dir), settings)
    return classify.classification_metrics(classify.predict_status(cells.where(F.col("part") == "test"), lookup), rows="rows")


def anomaly_horizon_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole hours of every anomaly job with calendar features."""
    return horizon(Inputs(spark, data_dir))


def anomaly_horizon_scores(spark: SparkSession, data_dir: str, settings: ForestSettings | None = None) -> DataFrame:
    """Predicted status of every horizon hour, normal hours included."""
    inputs = Inputs(spark, data_dir)
    _, lookup, _ = fitted_lookup(inputs, settings)
    return horizon_scores(horizon(inputs), lookup)


def horizon_scores(hours: DataFrame, lookup: DataFrame) -> DataFrame:
    return classify.predict_status(hours, lookup).select("station_code", "ts", F.col("predicted").alias("status"))


def anomaly_forecast(spark: SparkSession, data_dir: str, settings: ForestSettings | None = None) -> DataFrame:
    """Horizon hours whose predicted status is not normal."""
    return anomaly_horizon_scores(spark, data_dir, settings).where(F.col("status") != 0)


def anomaly_series_document(spark: SparkSession, data_dir: str, settings: ForestSettings | None = None) -> DataFrame:
    """Non-normal predictions nested per job station; quiet jobs map to an empty object."""
    inputs = Inputs(spark, data_dir)
    _, lookup, _ = fitted_lookup(inputs, settings)
    rows = horizon_scores(horizon(inputs), lookup).where(F.col("status") != 0)
    return series_by_station(rows, inputs.anomaly_jobs, "status")


def write_anomaly_series(spark: SparkSession, data_dir: str, out_path: str, single_document: bool = False,
                         settings: ForestSettings | None = None) -> None:
    """Write the sparse anomaly series: JSON lines per station, or one target document for small job lists."""
    from sensorframe.sinks import documents

    series = anomaly_series_document(spark, data_dir, settings)
    if single_document:
        documents.write_target_document(series, out_path)
    else:
        documents.write_series_lines(series, out_path)


def status_fit_forest(spark: SparkSession, data_dir: str, settings: ForestSettings | None = None) -> DataFrame:
    """Fit the forest, save it under the shared folder and describe it in one row."""
    from sensorframe.session import run_dir

    inputs = Inputs(spark, data_dir)
    model, _, cells = fitted_lookup(inputs, settings)
    path = run_dir(spark, "status-forest")
    model.write().overwrite().save(path)
    forest = model.stages[3]
    labels = [int(x) for x in model.stages[4].getLabels()]
    summary = cells.where(F.col("part") == "train").agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("train_rows"))
    return summary.select(
        F.lit(path).alias("model_path"), F.lit(forest.getNumTrees).alias("num_trees"),
        F.lit(forest.totalNumNodes).cast("long").alias("total_nodes"),
        F.lit(max(t.depth for t in forest.trees)).alias("max_tree_depth"),
        F.array(*[F.lit(x) for x in labels]).alias("classes"), "train_rows",
    )


def score_with_saved_forest(spark: SparkSession, data_dir: str, model_path: str) -> DataFrame:
    """Horizon scores of the anomaly jobs from a forest saved by :func:`status_fit_forest`."""
    from pyspark.ml import PipelineModel

    lookup = classify.cell_predictions(spark, PipelineModel.load(model_path))
    return horizon_scores(horizon(Inputs(spark, data_dir)), lookup)


def instrument_status_risk(spark: SparkSession, data_dir: str, trees: int = 100) -> DataFrame:
    """Probability of every status seen in training for each horizon hour of the anomaly jobs.

    Unlike the forest of :func:`anomaly_forecast`, which gives one status per
    hour, this one resamples single rows per tree and keeps the leaves' shares, so
    hours can be ranked by risk when maintenance is planned.
    """
    from sensorframe.session import checkpointed

    inputs = Inputs(spark, data_dir)
    risk = checkpointed(status_probabilities(split_rows(inputs).where(F.col("part") == "train"), trees))
    # At most 2,016 cells per status.
    return horizon(inputs).join(F.broadcast(risk), classify.FEATURES).select("station_code", "ts", "status", "probability")


def instrument_fault_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive not-normal clock hours per station and item, with their dominant status.

    Hours come from the keyed log (status other than 0). Consecutive hours
    share ``hour index - rank of the hour`` within a (station, item); the window
    runs over the statuses of distinct clock hours, so each partition is bounded
    by the calendar, not by how many records a station sends. The dominant status
    is the most frequent not-normal status of the run's records (lowest code on
    a tie). The log is read once.
    """
    from pyspark.sql import Window

    keyed = Inputs(spark, data_dir).keyed_log.where(F.col("status") != 0)
    per_status = keyed.groupBy("station_code", "item_code", "hour_ts", "status").agg(
        F.count(F.lit(1)).alias("n"), F.max("pollutant").alias("pollutant")
    )
    index = F.expr("timestampdiff(HOUR, TIMESTAMP_NTZ'1970-01-01 00:00:00', hour_ts)")
    order = Window.partitionBy("station_code", "item_code").orderBy("hour_ts")
    by_status = per_status.withColumn("run", index - F.dense_rank().over(order)).groupBy(
        "station_code", "item_code", "run", "status").agg(
        F.sum("n").alias("n"), F.max("pollutant").alias("pollutant"),
        F.min("hour_ts").alias("start_hour"), F.max("hour_ts").alias("end_hour"),
    )
    runs = by_status.groupBy("station_code", "item_code", "run").agg(
        F.max("pollutant").alias("pollutant"), F.min("start_hour").alias("start_hour"),
        F.max("end_hour").alias("end_hour"), F.sum("n").alias("n_records"),
        F.max_by("status", F.struct(F.col("n"), -F.col("status"))).alias("dominant_status"),
    )
    return runs.select(
        "station_code", "item_code", "pollutant", "start_hour", "end_hour",
        (F.expr("timestampdiff(HOUR, start_hour, end_hour)") + 1).alias("hours"), "n_records", "dominant_status",
    )


def item_status_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of not-normal status per station and item over the keyed log."""
    keyed = Inputs(spark, data_dir).keyed_log
    grouped = keyed.groupBy("station_code", "item_code").agg(
        F.max("pollutant").alias("pollutant"), F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status") != 0).alias("n_not_normal"), F.count_if(F.col("status") == 9).alias("n_abnormal"),
    )
    return grouped.select("station_code", "item_code", "pollutant", "n", "n_not_normal", "n_abnormal",
                          (F.col("n_not_normal") / F.col("n")).alias("rate"))

