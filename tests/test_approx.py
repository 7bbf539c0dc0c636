"""Approximate summaries against exact ranks and exact distinct counts."""

import numpy as np
from pyspark.sql import functions as F

from sensorframe.functions.calendar import floor_hour
from sensorframe.plans import approx, questions


def _rank_ok(values: np.ndarray, returned: float, q: float) -> bool:
    """Some occurrence of the returned value has a 1-based rank r with |r - q n| <= 0.01 n + 1."""
    v = np.sort(values)
    n = len(v)
    lo = np.searchsorted(v, returned, "left") + 1
    hi = np.searchsorted(v, returned, "right")
    if hi < lo:
        return False
    target = q * n
    nearest = min(max(target, lo), hi)
    return abs(nearest - target) <= 0.01 * n + 1


def test_hourly_percentiles_within_rank_bound(spark, sf001):
    valid = questions.valid_readings_long(spark, sf001).select("pollutant", F.hour("ts").alias("hour"), "value")
    groups = {}
    for r in valid.collect():
        groups.setdefault((r.pollutant, r.hour), []).append(r.value)
    rows = approx.approx_hourly_percentiles(spark, sf001).collect()
    assert len(rows) == len(groups)
    for r in rows:
        values = np.array(groups[(r.pollutant, r.hour)])
        assert r.n == len(values)
        assert _rank_ok(values, r.p50, 0.5) and _rank_ok(values, r.p95, 0.95)


def test_station_percentiles_within_rank_bound(spark, sf001):
    valid = questions.valid_readings_long(spark, sf001).select("pollutant", "station_code", "value")
    groups = {}
    for r in valid.collect():
        groups.setdefault((r.pollutant, r.station_code), []).append(r.value)
    for r in approx.approx_station_percentiles(spark, sf001).collect():
        values = np.array(groups[(r.pollutant, r.station_code)])
        assert r.n == len(values)
        assert all(_rank_ok(values, x, q) for x, q in [(r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)])


def test_reporting_hours_within_five_percent(spark, sf001):
    clean = questions.clean_readings(spark, sf001)
    exact = {r.station_code: (r.n_rows, r.hours) for r in clean.groupBy("station_code").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct(floor_hour("ts")).alias("hours")).collect()}
    for r in approx.approx_reporting_hours(spark, sf001).collect():
        n_rows, hours = exact[r.station_code]
        assert r.n_rows == n_rows and r.hours <= n_rows
        assert abs(r.hours - hours) <= 0.05 * hours
