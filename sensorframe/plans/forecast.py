"""Hourly forecasts: one calendar least-squares model per forecast job.

Each job names a station, a pollutant and a horizon. Its model is fitted on
all complete-case readings of the station (no status filter and no time
cut-off), on hour, day of week (Monday 0) and month. Jobs are rows, so six
jobs and a million jobs run the same plan: readings folded into calendar cells
per station, a join of jobs to those cells, one grouped aggregate of moments,
one join of coefficients to the horizon grid.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorframe.functions.numeric import clip_non_negative, round_half_even
from sensorframe.operators.horizon import calendar_columns, horizon_hour_count, hourly_grid, with_key_text
from sensorframe.operators.lookups import POLLUTANT_NAMES, value_of
from sensorframe.operators.regression import (
    CENTRES,
    FEATURES,
    feature_scaling,
    fit_from_moments,
    fitted_value,
    moment_aggregates,
)
from sensorframe.plans.inputs import Inputs
from sensorframe.sources.scan import POLLUTANT_COLUMNS

FORECAST_DIGITS = 2


def reading_jobs(jobs: DataFrame) -> DataFrame:
    """Station and pollutant of the jobs whose pollutant has a reading column."""
    return jobs.where(F.col("pollutant").isin(POLLUTANT_NAMES)).select("station_code", "pollutant")


def training_set(jobs: DataFrame, complete: DataFrame) -> DataFrame:
    """History rows of every job with a reading pollutant: features and target ``y``.

    The job list joins the readings on the station alone; adaptive execution
    broadcasts it when it is small and splits a hot station's partition when
    it is not.
    """
    history = complete.select("station_code", "record_id", "ts", *POLLUTANT_COLUMNS)
    joined = history.join(reading_jobs(jobs), "station_code")
    return joined.select("station_code", "pollutant", "record_id", "ts", *calendar_columns("ts"),
                         value_of("pollutant").alias("y"))


def calendar_history(complete: DataFrame, *more: Column) -> DataFrame:
    """Readings folded per station and calendar cell: their number ``rows`` and each pollutant's sum.

    A station has at most 2,016 cells (for each value of ``more``), however often it reports.
    """
    keyed = complete.select("station_code", *more, *calendar_columns("ts"), *POLLUTANT_COLUMNS)
    keys = [c for c in keyed.columns if c not in POLLUTANT_COLUMNS]
    return keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), *[F.sum(c).alias(c) for c in POLLUTANT_COLUMNS])


def with_target(cells: DataFrame, jobs: DataFrame) -> DataFrame:
    """The cells of every job with a reading pollutant, whose sum is ``y``."""
    joined = cells.join(reading_jobs(jobs), "station_code")
    return joined.withColumn("y", value_of("pollutant")).drop(*POLLUTANT_COLUMNS)


def job_moments(jobs: DataFrame, complete: DataFrame) -> DataFrame:
    """Moments of features and target per job (a job is identified by its station)."""
    cells = with_target(calendar_history(complete), jobs)
    return cells.groupBy("station_code", "pollutant").agg(*moment_aggregates("y", F.col("rows")))


def models(jobs: DataFrame, complete: DataFrame) -> DataFrame:
    """Fitted coefficients per job with history, in unscaled feature units."""
    return fit_from_moments(job_moments(jobs, complete), ["station_code", "pollutant"])


def score(grid: DataFrame, fitted: DataFrame, digits: int = FORECAST_DIGITS) -> DataFrame:
    """Forecast every grid hour: fitted value clipped at 0 and rounded; 0.0 without a model."""
    feats = grid.select("station_code", "ts", *calendar_columns("ts"))
    joined = feats.join(fitted.drop("pollutant", "n"), "station_code", "left")
    value = round_half_even(clip_non_negative(fitted_value()), digits)
    return joined.select(
        "station_code", "ts",
        F.when(F.col("intercept").isNotNull(), value).otherwise(F.lit(0.0)).alias("forecast"),
    )


def history(inputs: Inputs) -> DataFrame:
    """Complete-case clean readings with the columns the forecast jobs use."""
    return inputs.complete_of(["station_code", "ts"])


def forecast_rows(inputs: Inputs) -> DataFrame:
    jobs = inputs.forecast_jobs
    fitted = models(jobs, history(inputs))
    return score(hourly_grid(jobs), fitted)


# Queries over a data folder.
def forecast_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows, features and target of every forecast job."""
    inputs = Inputs(spark, data_dir)
    return training_set(inputs.forecast_jobs, history(inputs)).drop("pollutant")


def forecast_feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job, the mean and population deviation used to standardise each feature."""
    inputs = Inputs(spark, data_dir)
    return feature_scaling(job_moments(inputs.forecast_jobs, history(inputs)), ["station_code"])


def forecast_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job with history, the fitted model in unscaled units."""
    inputs = Inputs(spark, data_dir)
    fitted = models(inputs.forecast_jobs, history(inputs))
    return fitted.select("station_code", "pollutant", "n", "intercept", *[f"b_{x}" for x in FEATURES])


def forecast_horizon_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each forecast job's horizon hours from its unaligned start, with key text."""
    return with_key_text(hourly_grid(Inputs(spark, data_dir).forecast_jobs))


def hourly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """A forecast for every hour of every forecast job."""
    return forecast_rows(Inputs(spark, data_dir))


def forecast_job_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Horizon size, history size and zero-fallback flag of every forecast job."""
    inputs = Inputs(spark, data_dir)
    jobs = inputs.forecast_jobs
    # Count per station first (combined map-side), then join the small counts.
    counts = history(inputs).groupBy("station_code").agg(F.count(F.lit(1)).alias("history_rows"))
    joined = jobs.join(counts, "station_code", "left")
    known = F.col("pollutant").isin(POLLUTANT_NAMES)
    rows = F.coalesce(F.col("history_rows"), F.lit(0).cast("long"))
    return joined.select(
        "station_code", "pollutant", horizon_hour_count().alias("horizon_hours"), rows.alias("history_rows"),
        known.alias("known_pollutant"), ((~known) | (rows == 0)).alias("fallback"),
    )


def series_by_station(rows: DataFrame, jobs: DataFrame, value: str) -> DataFrame:
    """Nest ``rows`` per job station as a map from key text to ``value``.

    A job without rows keeps its station with an empty map. Each map holds
    one job's horizon, whose size the job itself bounds.
    """
    nested = rows.groupBy("station_code").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct(F.substring(F.col("ts").cast("string"), 1, 19), F.col(value))))).alias("series")
    )
    empty = F.create_map().cast(nested.schema["series"].dataType)
    return jobs.select("station_code").join(nested, "station_code", "left").select(
        "station_code", F.coalesce(F.col("series"), empty).alias("series")
    )


def forecast_series_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecasts nested per station as timestamp text to value."""
    inputs = Inputs(spark, data_dir)
    return series_by_station(forecast_rows(inputs), inputs.forecast_jobs, "forecast")


def forecast_horizon_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job, the error of its hourly forecast against readings taken inside the horizon.

    Forecast hours join complete-case readings of the job's station at the
    same timestamp (several readings in one hour each count); jobs whose
    horizon holds no reading have no row.
    """
    inputs = Inputs(spark, data_dir)
    forecasts = forecast_rows(inputs).join(reading_jobs(inputs.forecast_jobs), "station_code")
    scored = forecasts.join(history(inputs), ["station_code", "ts"]).withColumn("y", value_of("pollutant"))
    err = F.col("forecast") - F.col("y")
    return scored.groupBy("station_code").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg("y").alias("mean_actual"), F.avg("forecast").alias("mean_forecast"),
    )


def write_forecast_series(spark: SparkSession, data_dir: str, out_path: str, single_document: bool = False) -> None:
    """Write the forecast series: JSON lines per station, or one target document for small job lists."""
    from sensorframe.sinks import documents

    series = forecast_series_document(spark, data_dir)
    if single_document:
        documents.write_target_document(series, out_path)
    else:
        documents.write_series_lines(series, out_path)


def forecast_backtest(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """Rolling monthly evaluation over ``year``: refit on earlier history, score the month.

    Readings are folded into calendar cells per month once; running sums over
    each job's months (a window over a few dozen rows per job, never over
    readings) give the moments of all history before each evaluated month.
    """
    inputs = Inputs(spark, data_dir)
    complete, jobs = history(inputs), inputs.forecast_jobs
    bucket = F.make_date(F.year("ts"), F.month("ts"), F.lit(1)).alias("bucket")
    fitted = fit_from_moments(_earlier_moments(with_target(calendar_history(complete, bucket), jobs), year),
                              ["station_code", "month"])
    return _month_errors(complete.where(F.year("ts") == year), fitted.join(reading_jobs(jobs), "station_code"))


def _earlier_moments(cells: DataFrame, year: int) -> DataFrame:
    """Moments of each job's readings before every month of ``year``; months without any have no row."""
    x = {f: F.col(f) - F.lit(CENTRES[f]) for f in FEATURES}
    rows, squares = F.col("rows"), [*[(f, f) for f in FEATURES], *combinations(FEATURES, 2)]
    sums = {"n": rows, "sum_y": F.col("y")} | {f"sum_{f}": rows * x[f] for f in FEATURES} \
        | {f"sum_{i}_{j}": rows * x[i] * x[j] for i, j in squares} | {f"sum_{f}_y": x[f] * F.col("y") for f in FEATURES}
    buckets = cells.groupBy("station_code", "bucket").agg(*[F.sum(v).cast("double").alias(k) for k, v in sums.items()])
    # One probe row per job and month; it sorts before that month's bucket, so
    # its running sum covers exactly the earlier history.
    probes = buckets.select("station_code").distinct().select(
        "station_code", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month")
    ).withColumn("bucket", F.make_date(F.lit(year), F.col("month"), F.lit(1)))
    earlier = Window.partitionBy("station_code").orderBy("bucket", F.col("month").isNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    stacked = buckets.unionByName(probes, allowMissingColumns=True)
    running = stacked.select("station_code", "month", *[F.sum(k).over(earlier).alias(k) for k in sums])
    n = F.col("n")
    mean = {k.removeprefix("sum_"): F.col(k) / n for k in sums}
    return running.where("month IS NOT NULL AND n > 0").select(
        "station_code", "month", n.cast("long").alias("n"), mean["y"].alias("mean_y"),
        *[(mean[f] + F.lit(CENTRES[f])).alias(f"mean_{f}") for f in FEATURES],
        *[(mean[f"{f}_{f}"] - mean[f] * mean[f]).alias(f"var_{f}") for f in FEATURES],
        *[(mean[f"{f}_y"] - mean[f] * mean["y"]).alias(f"cov_{f}_y") for f in FEATURES],
        *[(mean[f"{i}_{j}"] - mean[i] * mean[j]).alias(f"cov_{i}_{j}") for i, j in combinations(FEATURES, 2)],
    )


def _month_errors(readings: DataFrame, fitted: DataFrame) -> DataFrame:
    """Errors per job and month of the models ``fitted`` for that month.

    Each model is evaluated once per hour and weekday. Readings meet these
    values by station, month, weekday and hour, which splits a busy station.
    """
    cells = fitted.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23)))) \
        .withColumn("day_of_week", F.explode(F.sequence(F.lit(0), F.lit(6))))
    forecast = round_half_even(clip_non_negative(fitted_value()), FORECAST_DIGITS)
    cells = cells.select("station_code", "pollutant", *FEATURES, F.col("n").alias("n_train"), forecast.alias("forecast"))
    rows = readings.select("station_code", *calendar_columns("ts"), *POLLUTANT_COLUMNS)
    err = F.col("forecast") - value_of("pollutant")
    return rows.join(cells, ["station_code", *FEATURES]).groupBy("station_code", "month").agg(
        F.first("n_train").alias("n_train"), F.count(F.lit(1)).alias("n_test"),
        F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"),
    )
