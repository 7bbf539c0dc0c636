"""The six air-quality questions, their generalisations and the answers document.

Q1 mean of station daily means of SO2, Q2 seasonal CO means at one station,
Q3 most variable O3 hour, Q4 and Q5 the stations with the most abnormal and
not-normal log rows, Q6 PM2.5 quality-band counts. Q1-Q3 and Q6 only use
readings taken while the pollutant's instrument was normal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.operators import stats
from sensorframe.operators.valid import BANDS, band_of, calendar_features, readings_long
from sensorframe.operators.cleaning import instrument_key_conflicts as _conflicts
from sensorframe.operators.cleaning import instrument_log_rejects as _log_rejects
from sensorframe.operators.cleaning import readings_rejects as _readings_rejects
from sensorframe.plans.inputs import ExportInputs, Inputs
from sensorframe.sources.scan import POLLUTANT_COLUMNS

# Parameters of the published questions.
Q1_POLLUTANT = "SO2"
Q2_POLLUTANT = "CO"
Q2_STATION = 209
Q3_POLLUTANT = "O3"
Q6_POLLUTANT = "PM2.5"


# Sources and cleaning.
def scan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reading export parsed into typed columns, every row kept."""
    return Inputs(spark, data_dir).readings


def scan_instrument_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The instrument log parsed into typed columns, every row kept."""
    return Inputs(spark, data_dir).log


def scan_pollutants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pollutant dimension with trimmed column names and its source line order."""
    return Inputs(spark, data_dir).pollutants


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings for the questions: parsed, deduplicated, valid time and station."""
    return Inputs(spark, data_dir).clean_readings


def clean_readings_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings with all six pollutant values present, for forecasting."""
    return Inputs(spark, data_dir).complete_readings


def clean_instrument_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log for the questions: parsed, deduplicated, valid time, station and status."""
    return Inputs(spark, data_dir).clean_log


def clean_instrument_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """First log record per (time, station, item), labelled with pollutant and hour."""
    return Inputs(spark, data_dir).keyed_log


def instrument_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log keys carrying more than one distinct status."""
    return _conflicts(Inputs(spark, data_dir).log)


def readings_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw reading rows dropped by cleaning, with reasons."""
    return _readings_rejects(Inputs(spark, data_dir).raw_readings)


def instrument_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log rows dropped by cleaning, with reasons."""
    return _log_rejects(Inputs(spark, data_dir).raw_log)


# Lookups and valid readings.
def pollutant_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pollutant name to item code; the last source line wins."""
    return Inputs(spark, data_dir).codes


def pollutant_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pollutant name to band limits; the first source line wins."""
    return Inputs(spark, data_dir).thresholds


def valid_readings_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of all six pollutants taken while the instrument was normal."""
    return Inputs(spark, data_dir).valid_long


def readings_long_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings in long form, no status filter."""
    return readings_long(Inputs(spark, data_dir).readings_of(["station_code", "ts", *POLLUTANT_COLUMNS]))


def calendar_features_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar attributes of every clean reading."""
    return calendar_features(Inputs(spark, data_dir).readings_of(["ts"]))


def band_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings labelled with their quality band."""
    return Inputs(spark, data_dir).band_labels


# The six questions.
def so2_mean_of_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q1: unweighted mean of station daily mean SO2 over valid readings."""
    inputs = Inputs(spark, data_dir)
    return stats.mean_of_daily_means(inputs.valid([Q1_POLLUTANT]), Q1_POLLUTANT)


def co_seasonal_means_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q2: seasonal mean CO at station 209 over valid readings."""
    inputs = Inputs(spark, data_dir)
    return stats.station_seasonal_means(spark, inputs.valid([Q2_POLLUTANT]), Q2_POLLUTANT, Q2_STATION)


def o3_most_variable_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q3: hour of day with the largest sample deviation of valid O3 readings."""
    inputs = Inputs(spark, data_dir)
    return stats.most_variable_hour(inputs.valid([Q3_POLLUTANT]), Q3_POLLUTANT)


def _clean_log_where(inputs: Inputs, predicate) -> DataFrame:
    """Clean log rows matching ``predicate``, filtered before deduplication.

    A copy matches exactly when its original does, so filtering first gives
    the same rows and shuffles only the matching ones.
    """
    return inputs.log_of(["station_code", "status"], where=predicate)


def top_abnormal_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q4: station with the most status-9 log rows."""
    abnormal = F.col("status") == 9
    return stats.top_station(_clean_log_where(Inputs(spark, data_dir), abnormal), abnormal)


def top_not_normal_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q5: station with the most log rows whose status is not 0."""
    not_normal = F.col("status") != 0
    return stats.top_station(_clean_log_where(Inputs(spark, data_dir), not_normal), not_normal)


def pm25_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q6: PM2.5 valid readings in the four quality bands."""
    inputs = Inputs(spark, data_dir)
    return stats.band_counts(inputs.valid([Q6_POLLUTANT]), inputs.thresholds, Q6_POLLUTANT)


# Generalised statistics.
def daily_station_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean per pollutant and station over valid readings."""
    return stats.daily_station_means(Inputs(spark, data_dir).valid_long)


def mean_of_daily_means_by_pollutant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q1 for every pollutant."""
    return stats.mean_of_daily_means_by_pollutant(spark, Inputs(spark, data_dir).valid_long)


def seasonal_means_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q2 for every pollutant and station."""
    return stats.seasonal_means(Inputs(spark, data_dir).valid_long)


def hourly_stddev_by_pollutant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample deviation per pollutant and hour of day."""
    return stats.hourly_stddev(Inputs(spark, data_dir).valid_long)


def most_variable_hour_by_pollutant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q3 for every pollutant."""
    return stats.most_variable_hour_by_pollutant(spark, Inputs(spark, data_dir).valid_long)


def hourly_means_by_pollutant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean per pollutant and hour of day."""
    return stats.hourly_means(Inputs(spark, data_dir).valid_long)


def hourly_station_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean per pollutant, station and clock hour."""
    return stats.hourly_station_means(Inputs(spark, data_dir).valid_long)


def status_counts_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean log rows per station and status."""
    return stats.status_counts_by_station(Inputs(spark, data_dir).log_of(["station_code", "status"]))


def station_fault_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations ranked by abnormal and by not-normal log rows."""
    return stats.station_fault_ranking(Inputs(spark, data_dir).log_of(["station_code", "status"]))


def band_counts_by_pollutant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q6 for every pollutant with a code and limits."""
    inputs = Inputs(spark, data_dir)
    eligible = (
        inputs.reading_codes()
        .join(inputs.thresholds.select(F.col("item_name").alias("pollutant")), "pollutant")
        .select("pollutant")
    )
    return stats.band_counts_by_pollutant(inputs.band_labels, eligible)


def band_counts_by_station_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly band counts per station and pollutant."""
    return stats.band_counts_by_station_month(Inputs(spark, data_dir).band_labels)


def station_month_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of a month's clock hours in which each station delivered at least one clean reading.

    Distinct hours are counted exactly with a two-level aggregate: first per
    (station, hour), which spreads even a hot station over many keys, then
    per (station, month) on at most one row per hour.
    """
    from sensorframe.functions.calendar import floor_hour

    clean = Inputs(spark, data_dir).readings_of(["station_code", "ts"])
    per_hour = clean.groupBy("station_code", floor_hour("ts").alias("hour_ts")).agg(F.count(F.lit(1)).alias("rows"))
    month = F.make_date(F.year("hour_ts"), F.month("hour_ts"), F.lit(1))
    per_month = per_hour.groupBy("station_code", F.year("hour_ts").alias("year"), F.month("hour_ts").alias("month")).agg(
        F.sum("rows").alias("n_rows"), F.count(F.lit(1)).alias("hours_reported"), F.first(month).alias("first_day")
    )
    expected = (F.dayofmonth(F.last_day("first_day")) * 24).cast("long")
    return per_month.select(
        "station_code", "year", "month", "n_rows", "hours_reported", expected.alias("hours_in_month"),
        (F.col("hours_reported") / expected).alias("completeness"),
    )


def exceedance_hours_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clock hours per pollutant, station and month whose valid hourly mean exceeds the bad limit.

    The hourly means are one grouped aggregate; the limits (at most one row per
    pollutant) are broadcast.
    """
    inputs = Inputs(spark, data_dir)
    hourly = stats.hourly_station_means(inputs.valid_long)
    limits = inputs.thresholds.select(F.col("item_name").alias("pollutant"), "bad")
    over = hourly.join(F.broadcast(limits), "pollutant").where(F.col("mean") > F.col("bad"))
    return over.groupBy("pollutant", "station_code", F.year("hour_ts").alias("year"), F.month("hour_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("hours"), F.max("mean").alias("max_mean")
    )


def station_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and day the worst quality band of the pollutants' daily means, and who is in it.

    Only pollutants with limits count. A mean within 1e-9 of a limit equals it,
    so the order in which readings were added up can't change a band.
    """
    inputs = Inputs(spark, data_dir)
    limits = inputs.thresholds.select(F.col("item_name").alias("pollutant"),
                                      *[(F.col(c) + 1e-9).alias(c) for c in ("good", "normal", "bad")])
    level = F.array_position(F.array(*[F.lit(b) for b in BANDS]), band_of("mean")).cast("int")
    days = stats.daily_station_means(inputs.valid_long).join(F.broadcast(limits), "pollutant") \
        .groupBy("station_code", "day").agg(
            F.max(level).alias("worst"), F.collect_list(F.struct(level.alias("level"), "pollutant")).alias("means"))
    worst = F.filter("means", lambda m: m["level"] == F.col("worst"))
    return days.select(
        "station_code", "day", F.element_at(F.array(*[F.lit(b) for b in BANDS]), F.col("worst")).alias("band"),
        F.sort_array(F.transform(worst, lambda m: m["pollutant"])).alias("worst_pollutants"),
        F.size("means").alias("n_pollutants"))


# The combined report.
def air_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q1-Q6 as one record, from the raw tables of a folder."""
    return report_on(Inputs(spark, data_dir))


def export_report(spark: SparkSession, readings: str, instrument_log: str, pollutants: str) -> DataFrame:
    """Q1-Q6 as one record, from the three original CSV exports.

    Without record identities, rows whose parsed fields are all equal count once.
    """
    return report_on(ExportInputs(spark, readings, instrument_log, pollutants))


def report_on(inputs: Inputs) -> DataFrame:
    """Q1-Q6 as one record.

    The valid readings of the four question pollutants are reduced in one
    aggregate pass to the small groups each answer needs (station-days for Q1,
    seasons for Q2, hours for Q3, bands for Q6), and the log to one count row
    per not-normal station for Q4 and Q5 (filtered before deduplication, so
    only not-normal rows are shuffled). Only those grouped tables are checkpointed into
    the shared folder, so every answer reads them without rescanning the facts.
    """
    from sensorframe.session import checkpointed

    valid = inputs.valid([Q1_POLLUTANT, Q2_POLLUTANT, Q3_POLLUTANT, Q6_POLLUTANT])
    groups = checkpointed(question_groups(valid, inputs.thresholds))
    faults = checkpointed(stats.station_fault_counts(_clean_log_where(inputs, F.col("status") != 0)))
    return report_from(inputs.spark, groups, faults)


def question_groups(valid: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Per question, the groups its answer aggregates, with means, deviations and counts."""
    from sensorframe.functions.calendar import calendar_day, season
    from sensorframe.operators.valid import band_of

    limits = thresholds.where(F.col("item_name") == Q6_POLLUTANT).select(
        F.col("item_name").alias("pollutant"), "good", "normal", "bad"
    )
    p = F.col("pollutant")
    wanted = valid.where(
        p.isin(Q1_POLLUTANT, Q3_POLLUTANT, Q6_POLLUTANT) | ((p == Q2_POLLUTANT) & (F.col("station_code") == Q2_STATION))
    ).join(F.broadcast(limits), "pollutant", "left")
    keyed = wanted.select(
        "pollutant", "value",
        F.when(p == Q1_POLLUTANT, F.col("station_code")).alias("station_code"),
        F.when(p == Q1_POLLUTANT, calendar_day("ts")).alias("day"),
        F.when(p == Q2_POLLUTANT, season(F.month("ts"))).alias("season"),
        F.when(p == Q3_POLLUTANT, F.hour("ts")).alias("hour"),
        F.when(p == Q6_POLLUTANT, band_of()).alias("band"),
    ).where((p != Q6_POLLUTANT) | F.col("good").isNotNull())
    return keyed.groupBy("pollutant", "station_code", "day", "season", "hour", "band").agg(
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"), F.count(F.lit(1)).alias("n")
    )


def report_from(spark: SparkSession, groups: DataFrame, faults: DataFrame) -> DataFrame:
    """Assemble the one-row report from :func:`question_groups` and per-station fault counts.

    Each answer is a one-row frame; they are stacked with a union and folded
    into one row by a global aggregate, so no join between them is needed.
    """
    from sensorframe.functions.numeric import round_mean_half_even

    p = F.col("pollutant")
    q1 = groups.where(p == Q1_POLLUTANT).agg(
        F.coalesce(round_mean_half_even(F.avg("mean"), 5), F.lit(0.0)).alias("q1")
    )
    seasons = groups.where(p == Q2_POLLUTANT).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("season", round_mean_half_even(F.col("mean"), 5))))).alias("m")
    )
    zeros = F.create_map(*[x for k in ["1", "2", "3", "4"] for x in (F.lit(k), F.lit(0.0))])
    q2 = seasons.select(F.when(F.cardinality("m") > 0, F.col("m")).otherwise(zeros).alias("q2"))
    q3 = groups.where((p == Q3_POLLUTANT) & F.col("sd").isNotNull()).agg(
        F.coalesce(stats.largest_hour(), F.lit(0)).alias("q3")
    )
    q6 = groups.where(p == Q6_POLLUTANT).agg(F.map_from_entries(F.collect_list(F.struct("band", "n"))).alias("q6"))
    q45 = faults.agg(
        F.max_by("station_code", F.struct(F.col("n_abnormal"), -F.col("station_code"))).alias("q4"),
        F.max_by("station_code", F.struct(F.col("n_not_normal"), -F.col("station_code"))).alias("q5"),
        F.max("n_abnormal").alias("n4"), F.max("n_not_normal").alias("n5"),
    ).select(
        F.when(F.col("n4") > 0, F.col("q4")).alias("q4"), F.when(F.col("n5") > 0, F.col("q5")).alias("q5")
    )
    names = ["q1", "q2", "q3", "q4", "q5", "q6"]
    types = {"q1": "double", "q2": "map<string,double>", "q3": "int", "q4": "int", "q5": "int",
             "q6": "map<string,bigint>"}
    stacked = None
    for part, cols in [(q1, ["q1"]), (q2, ["q2"]), (q3, ["q3"]), (q45, ["q4", "q5"]), (q6, ["q6"])]:
        row = part.select(*[(F.col(n) if n in cols else F.lit(None)).cast(types[n]).alias(n) for n in names])
        stacked = row if stacked is None else stacked.unionByName(row)
    folded = stacked.agg(*[F.first(n, ignorenulls=True).alias(n) for n in names])
    return folded.select(
        "q1", "q2", "q3", "q4", "q5",
        F.map_from_arrays(
            F.array(*[F.lit(b) for b in BANDS]),
            F.array(*[F.coalesce(F.col("q6")[b], F.lit(0).cast("long")) for b in BANDS]),
        ).alias("q6"),
    )


def answers_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report as one JSON document ``{"target": {"Q1": ..., "Q6": ...}}`` with nulls kept."""
    return document_of(air_quality_report(spark, data_dir))


def document_of(report: DataFrame) -> DataFrame:
    """JSON text of a one-row report in the published nested shape."""
    target = F.struct(
        F.col("q1").alias("Q1"), F.col("q2").alias("Q2"), F.col("q3").alias("Q3"),
        F.col("q4").alias("Q4"), F.col("q5").alias("Q5"), F.col("q6").alias("Q6"),
    )
    return report.select(F.to_json(F.struct(target.alias("target")), {"ignoreNullFields": "false"}).alias("document"))


def write_answers(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Answer the questions and write the document as one text file, replacing earlier output."""
    from sensorframe.sinks.documents import write_text_document

    doc = answers_document(spark, data_dir)
    write_text_document(doc, out_path)
    return doc


def write_export_answers(spark: SparkSession, readings: str, instrument_log: str, pollutants: str, out_path: str) -> DataFrame:
    """Answer the questions from CSV exports and write the document, replacing earlier output; returns the report."""
    from sensorframe.session import checkpointed
    from sensorframe.sinks.documents import write_text_document

    report = checkpointed(export_report(spark, readings, instrument_log, pollutants))
    write_text_document(document_of(report), out_path)
    return report
