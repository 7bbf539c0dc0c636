"""Written documents read back to exactly the values they were written from."""

import json

from sensorframe.plans import forecast, questions


def test_answers_document_round_trip(spark, sf0001, tmp_path):
    out = str(tmp_path / "answers")
    questions.write_answers(spark, sf0001, out)
    questions.write_answers(spark, sf0001, out)  # a rerun replaces the output
    lines = [l for l in spark.read.text(out).collect()]
    assert len(lines) == 1
    doc = json.loads(lines[0].value)["target"]
    row = questions.air_quality_report(spark, sf0001).first()
    assert doc["Q1"] == row.q1 and doc["Q3"] == row.q3 and doc["Q4"] == row.q4 and doc["Q5"] == row.q5
    assert doc["Q2"] == row.q2 and doc["Q6"] == row.q6
    assert set(doc) == {"Q1", "Q2", "Q3", "Q4", "Q5", "Q6"}


def test_forecast_series_round_trip(spark, sf0001, tmp_path):
    series = forecast.forecast_series_document(spark, sf0001)
    lines_path, doc_path = str(tmp_path / "lines"), str(tmp_path / "doc")
    forecast.write_forecast_series(spark, sf0001, lines_path)
    forecast.write_forecast_series(spark, sf0001, doc_path, single_document=True)
    expected = {str(r.station_code): dict(r.series) for r in series.collect()}
    back = {str(r.station_code): {k: v for k, v in r.series.asDict().items() if v is not None}
            for r in spark.read.json(lines_path).collect()}
    assert back == expected
    doc = json.loads(spark.read.text(doc_path).first().value)["target"]
    assert doc == expected
    jobs = [str(r.station_code) for r in forecast.Inputs(spark, sf0001).forecast_jobs.collect()]
    assert sorted(doc) == sorted(jobs)
    hours = forecast.forecast_horizon_hours(spark, sf0001)
    assert sum(len(v) for v in doc.values()) == hours.count()


def test_clean_tables_written(spark, sf0001, tmp_path):
    from sensorframe.plans.tables import write_clean_tables
    from sensorframe.plans import questions

    paths = write_clean_tables(spark, sf0001, str(tmp_path))
    raw = questions.scan_readings(spark, sf0001).count()
    clean = spark.read.parquet(paths["clean_readings"]).count()
    rejects = spark.read.parquet(paths["readings_rejects"]).count()
    assert clean + rejects == raw
    assert spark.read.parquet(paths["clean_instrument_keyed"]).count() == questions.clean_instrument_keyed(spark, sf0001).count()
