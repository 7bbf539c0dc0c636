"""Status probabilities of the resampling forest, and the saved status forest. All log rows are made up."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorframe.operators.horizon import calendar_columns
from sensorframe.operators.risk import best_cut, status_probabilities
from sensorframe.plans import anomaly
from sensorframe.operators.classify import ForestSettings
from tests import rows as made

START = dt.datetime(2023, 1, 1)
SMALL = ForestSettings(num_trees=3, max_depth=6)


def hours(spark, status, days: int = 400):
    """One row per hour; ``status`` gives its status."""
    times = [START + dt.timedelta(hours=h) for h in range(24 * days)]
    table = spark.createDataFrame([(t, status(t)) for t in times], "ts timestamp_ntz, status int")
    return table.select(*calendar_columns("ts"), "status")


def table_of(result) -> dict:
    return {tuple(r)[:4]: r.probability for r in result.collect()}


def test_calibration_at_three_is_seen(spark):
    risk = table_of(status_probabilities(hours(spark, lambda t: 1 if t.hour == 3 else 9 if t.day == 13 else 0), trees=20))
    cells = {key[:3] for key in risk}
    assert len(cells) == 2016 and len(risk) == 3 * 2016
    for cell in cells:
        shares = [risk[*cell, status] for status in (0, 1, 9)]
        assert sum(shares) == pytest.approx(1) and min(shares) >= 0 and max(shares) <= 1
    assert all(risk[3, day, month, 1] > risk[12, day, month, 1] for day in range(7) for month in range(1, 13))


def test_one_status_is_certain(spark):
    assert set(table_of(status_probabilities(hours(spark, lambda t: 4, days=3), trees=5)).values()) == {1.0}


def test_partitioning_changes_nothing(spark):
    train = hours(spark, lambda t: (t.hour * t.day) % 3, days=60)
    risk = table_of(status_probabilities(train, trees=4))
    assert table_of(status_probabilities(train.repartition(7).orderBy(F.rand(1)), trees=4)) == risk
    assert table_of(status_probabilities(train, trees=4, seed=1)) != risk


def test_no_rows_give_no_probabilities(spark):
    assert status_probabilities(hours(spark, lambda t: 0, days=1).limit(0), trees=2).count() == 0


def test_cut_parts_the_classes():
    weights = np.zeros((24, 7, 12, 2))
    weights[2:9, :, :, 0] = weights[9:20, 3, 5, 1] = 1
    assert best_cut(weights, 0) == 9
    assert best_cut(weights[:, :1, :1], 1) is None


@pytest.fixture
def folder(spark, tmp_path) -> str:
    """A log with a calibration at three o'clock, and jobs for a station with and one without a log."""
    log = [{"record_id": h, "measurement_date": str(START + dt.timedelta(hours=h)), "station_code": "101", "item_code": "10",
            "instrument_status": "1" if h % 24 == 3 else "0"} for h in range(24 * 60)]
    night, noon = dt.datetime(2023, 1, 9, 3), dt.datetime(2023, 1, 9, 12)
    made.write_tables(spark, str(tmp_path), log_df=made.log(spark, log), pollutants_df=made.pollutants(spark),
                      anomaly_jobs=[(101, "SO2", night, noon), (5, "CO", noon, noon)])
    return str(tmp_path)


def test_risk_of_job_hours(spark, folder):
    rows = anomaly.instrument_status_risk(spark, folder, trees=10).collect()
    risk = {(r.station_code, r.ts.hour, r.status): r.probability for r in rows}
    assert len(rows) == len(risk) == 22
    assert risk[101, 3, 1] > 0.9 > 0.1 > risk[101, 12, 1] == risk[5, 12, 1]


def test_saved_forest_gives_the_same_scores(spark, folder):
    fitted = anomaly.status_fit_forest(spark, folder, SMALL).first()
    assert (fitted.num_trees, fitted.classes) == (3, [0, 1]) and fitted.max_tree_depth <= 6
    scores = anomaly.anomaly_horizon_scores(spark, folder, SMALL).collect()
    assert sorted(anomaly.score_with_saved_forest(spark, folder, fitted.model_path).collect()) == sorted(scores)
    held_out = anomaly.status_forest_holdout_predictions(spark, folder, SMALL)
    assert held_out.count() + fitted.train_rows == 24 * 60
    metrics = {r.label: r for r in anomaly.status_classifier_metrics(spark, folder, SMALL).collect()}
    right = held_out.where("status = predicted").count() / held_out.count()
    assert metrics["accuracy"].f1 == pytest.approx(right)


def test_forest_is_fitted_again_when_the_log_changes(spark, folder):
    assert [(r.ts.hour, r.status) for r in anomaly.anomaly_forecast(spark, folder, SMALL).collect()] == [(3, 1)]
    quiet = [{"record_id": 1, "measurement_date": str(START), "station_code": "101", "item_code": "10", "instrument_status": "0"}]
    made.write_tables(spark, folder, log_df=made.log(spark, quiet * 3))
    assert anomaly.anomaly_forecast(spark, folder, SMALL).count() == 0


def test_anomaly_document_keeps_quiet_stations(spark, folder, tmp_path):
    anomaly.write_anomaly_series(spark, folder, str(tmp_path / "out"), single_document=True, settings=SMALL)
    (part,) = Path(tmp_path / "out").glob("part-*")
    assert json.loads(part.read_text()) == {"target": {"101": {"2023-01-09 03:00:00": 1}, "5": {}}}
