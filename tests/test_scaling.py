"""Work that must not outgrow the data: texts parsed once, the log read once, join tasks of one size."""

from __future__ import annotations

from sensorframe.functions.parsing import DATETIME_PATTERN
from sensorframe.operators import classify, cleaning, lookups
from sensorframe.plans import anomaly, inputs, monitoring
from sensorframe.sources.scan import scan_instrument_log, scan_readings
from tests import rows as R

D = "2023-01-01 10:00:00"


def plan_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_keyed_log_parses_every_text_once(spark):
    raw = R.log(spark, [{"record_id": 1, "measurement_date": D, "station_code": "209", "item_code": "10",
                         "instrument_status": "0"}])
    keyed = cleaning.clean_instrument_keyed(scan_instrument_log(raw), lookups.names_by_code(R.pollutants(spark)))
    assert plan_of(keyed).count(DATETIME_PATTERN) == 1


def test_fault_score_quality_reads_each_table_once(spark, sf0001, monkeypatch):
    """The values' medians come from readings already shuffled, and only counts are kept."""
    kept = []
    monkeypatch.setattr(monitoring, "checkpointed", lambda df: kept.append(df) or df)
    monitoring.reading_fault_score_quality(spark, sf0001)
    (counts,) = kept
    assert set(counts.columns) == {"pollutant", "step", "part", "bad", "good"}
    counts.collect()
    plan = counts._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("instrument_log.parquet") == plan.count("ReusedExchange") == 1


def test_metrics_do_not_read_the_log_again(spark, sf0001):
    settings = classify.ForestSettings(num_trees=2, max_depth=3)
    assert "measurement_date" not in plan_of(anomaly.status_classifier_metrics(spark, sf0001, settings))


def test_readings_parse_the_time_once(spark):
    raw = R.readings(spark, [{"record_id": 1, "measurement_date": D, "station_code": "209"}])
    assert plan_of(cleaning.clean_readings(scan_readings(raw))).count(DATETIME_PATTERN) == 1


def test_codes_are_read_without_lambdas(spark):
    """A step with a lambda runs without generated code, at half the speed."""
    assert "lambda" not in plan_of(scan_instrument_log(R.log(spark, []))).lower()


def test_texts_are_parsed_without_trimming_them_first(spark):
    """Trimming takes longer than matching a text with its outer blanks."""
    for scanned in (scan_instrument_log(R.log(spark, [])), scan_readings(R.readings(spark, []))):
        assert "trim(" not in plan_of(scanned)


def test_fault_episodes_read_the_log_once(spark, tmp_path):
    hours = [("10", 9), ("10", 9), ("11", 1), ("11", 9), ("13", 2), ("14", 0)]
    log = R.log(spark, [{"record_id": i, "measurement_date": f"2023-01-01 {h}:0{i}:00", "station_code": "209",
                         "item_code": "10", "instrument_status": str(s)} for i, (h, s) in enumerate(hours)])
    R.write_tables(spark, str(tmp_path), log_df=log, pollutants_df=R.pollutants(spark))
    episodes = anomaly.instrument_fault_episodes(spark, str(tmp_path))
    keyed = inputs.Inputs(spark, str(tmp_path)).keyed_log
    assert plan_of(episodes).count(DATETIME_PATTERN) == plan_of(keyed).count(DATETIME_PATTERN)
    got = sorted((r["start_hour"].hour, r["end_hour"].hour, r["hours"], r["n_records"], r["dominant_status"])
                 for r in episodes.collect())
    assert got == [(10, 11, 2, 4, 9), (13, 13, 1, 1, 2)]


def test_valid_readings_get_more_tasks_with_more_data(spark, sf0001, monkeypatch):
    monkeypatch.setattr(inputs, "files_state", lambda *_: (("file", 50_000_000, 0),))
    plan = plan_of(inputs.Inputs(spark, sf0001).valid())
    assert plan.count("RepartitionByExpression [station_code") == 2 and plan.count(", 26") >= 2


def test_a_log_in_one_large_file_is_parsed_by_many_tasks(spark, sf0001, monkeypatch):
    monkeypatch.setattr(inputs, "files_state", lambda *_: (("file", 50_000_000, 0),))
    assert inputs.Inputs(spark, sf0001).log.rdd.getNumPartitions() == 13
    monkeypatch.setattr(inputs, "files_state", lambda *_: (("file", 1_000_000, 0),) * 50)
    assert "Repartition" not in plan_of(inputs.Inputs(spark, sf0001).log)
