"""Holdout split, class weights, metrics and the laws of the status forest."""

import datetime as dt

from pyspark.sql import functions as F

from sensorframe.operators import classify
from sensorframe.operators.classify import ForestSettings
from sensorframe.plans import anomaly


def test_class_weights_example(spark):
    df = spark.createDataFrame([(0,)] * 6 + [(9,)] * 2, "status int")
    got = {r.status: round(r.weight, 12) for r in classify.class_weights(df).collect()}
    assert got == {0: round(2 / 3, 12), 9: 2.0}


def test_metrics_example(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (0, 9), (9, 9)], "status int, predicted int")
    got = {r.label: r for r in classify.classification_metrics(df).collect()}
    assert abs(got["0"].f1 - 0.8) < 1e-12 and abs(got["9"].f1 - 2 / 3) < 1e-12
    assert got["accuracy"].f1 == 0.75 and got["accuracy"].support == 4
    assert abs(got["macro avg"].f1 - (0.8 + 2 / 3) / 2) < 1e-12
    assert got["0"].support == 3 and got["9"].support == 1


def test_split_is_repeatable_and_near_twenty_percent(spark):
    df = spark.range(20000).select(F.col("id").cast("int").alias("k"))
    a = classify.holdout_split(df, ["k"])
    b = classify.holdout_split(df.repartition(7).orderBy(F.rand(3)), ["k"])
    share = a.where("part = 'test'").count() / 20000
    assert abs(share - 0.2) < 0.01
    assert a.join(b, "k").where(a.part != b.part).count() == 0


def test_forest_laws_on_planted_fault(spark):
    rows = []
    start = dt.datetime(2023, 1, 2)
    for h in range(24 * 60):
        ts = start + dt.timedelta(hours=h)
        # Made-up log: status 1 every day at 03:00, otherwise normal.
        rows.append((ts.hour, ts.weekday(), ts.month, 1 if ts.hour == 3 else 0))
    train = spark.createDataFrame(rows, "hour int, day_of_week int, month int, status int")
    model = classify.fit_status_forest(train, ForestSettings(num_trees=5, max_depth=10))
    lookup = classify.cell_predictions(spark, model)
    assert lookup.count() == 24 * 7 * 12
    preds = {(r.hour, r.day_of_week, r.month): r.predicted for r in lookup.collect()}
    assert set(preds.values()) <= {0, 1}
    assert all(preds[(3, d, m)] == 1 for d in range(7) for m in (1, 2))
    assert all(preds[(h, d, 1)] == 0 for h in range(24) if h != 3 for d in range(7))


def test_cells_are_sorted_whatever_the_order_of_rows(spark):
    rows = spark.range(3000).selectExpr("int(id % 24) hour", "int(id % 7) day_of_week", "int(id % 12 + 1) month", "int(id % 5) status")
    cells = [tuple(r) for r in classify.counted_cells(rows.repartition(5).orderBy(F.rand(3))).collect()]
    assert cells == sorted(cells) and sum(c[-1] for c in cells) == 3000


def test_anomaly_outputs_follow_the_scores(spark, sf0001):
    settings = ForestSettings(num_trees=10, max_depth=8)
    scores = anomaly.anomaly_horizon_scores(spark, sf0001, settings)
    hours = anomaly.anomaly_horizon_hours(spark, sf0001)
    assert scores.count() == hours.count()
    labels = {r.status for r in anomaly.status_training_set(spark, sf0001).select("status").distinct().collect()}
    assert {r.status for r in scores.select("status").distinct().collect()} <= labels
    feats = scores.join(hours, ["station_code", "ts"]).groupBy("hour", "day_of_week", "month").agg(
        F.countDistinct("status").alias("k"))
    assert feats.where("k > 1").count() == 0
    forecast = anomaly.anomaly_forecast(spark, sf0001, settings)
    assert forecast.count() == scores.where("status <> 0").count()
    docs = {r.station_code: r.series for r in anomaly.anomaly_series_document(spark, sf0001, settings).collect()}
    jobs = [r.station_code for r in anomaly.Inputs(spark, sf0001).anomaly_jobs.collect()]
    assert sorted(docs) == sorted(jobs)
    assert sum(len(s) for s in docs.values()) == forecast.count()
    assert all(v != 0 for s in docs.values() for v in s.values())


def test_fault_episodes_split_on_gaps(spark, tmp_path):
    from tests import rows as R

    def rec(i, when, status):
        return {"record_id": i, "measurement_date": when, "station_code": "7", "item_code": "10", "instrument_status": status}

    # Made-up log: faults at 01:00-02:59 (two records in 02:00), a normal 03:00, a fault at 05:00.
    log = R.log(spark, [
        rec(1, "2023-01-01 01:00", "9"), rec(2, "2023-01-01 02:00", "1"), rec(3, "2023-01-01 02:30", "1"),
        rec(4, "2023-01-01 03:00", "0"), rec(5, "2023-01-01 05:00", "3"), rec(6, "2023-01-01 05:00", "9"),
    ])
    folder = str(tmp_path)
    R.write_tables(spark, folder, R.readings(spark, []), log, R.pollutants(spark))
    got = sorted((r.start_hour.hour, r.end_hour.hour, r.hours, r.n_records, r.dominant_status, r.pollutant)
                 for r in anomaly.instrument_fault_episodes(spark, folder).collect())
    assert got == [(1, 2, 2, 3, 1, "SO2"), (5, 5, 1, 1, 3, "SO2")]


def test_split_shares_on_the_log(spark, sf001):
    rows = anomaly.split_rows(anomaly.Inputs(spark, sf001))
    total = rows.count()
    assert total >= 10000
    assert abs(rows.where("part = 'test'").count() / total - 0.2) <= 0.01
    per = rows.groupBy("status").agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("part") == "test").cast("double")).alias("share"))
    for r in per.collect():
        if r.n >= 1000:
            assert abs(r.share - 0.2) <= 0.05
