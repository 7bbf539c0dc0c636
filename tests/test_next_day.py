"""Next-day forecasts and fault scores on made-up series and readings with known answers."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from sensorframe.operators.daily_pattern import next_day, next_day_error
from sensorframe.plans import monitoring
from tests import rows as R

END = dt.datetime(2023, 3, 9, 17)
HOURLY = "pollutant string, station_code int, hour_ts timestamp_ntz, mean double"


def series(spark, values: dict[int, dict[int, float]]):
    """``values[station][hours before the end]``"""
    rows = [("CO", station, END - dt.timedelta(hours=back), v) for station, own in values.items() for back, v in own.items()]
    return spark.createDataFrame(rows, HOURLY)


def test_steady_and_repeating_series_go_on(spark):
    rng = random.Random(4)
    daily = [rng.uniform(0.1, 9) for _ in range(24)]
    days = range(60 * 24)
    table = series(spark, {
        1: {h: 0.7 for h in days} | {h: 99.0 for h in range(60 * 24, 70 * 24)},
        2: {h: daily[(END.hour - h) % 24] for h in days},
        3: {h: 0.7 for h in days if rng.random() < 0.05 or h == 0},
        4: {0: 5.0},
        5: {h: -1.0 for h in range(30)},
        6: {0: float("inf"), 1: 2.0},
        7: {0: float("nan")},
    })
    found = next_day(table.repartition(5)).collect()
    assert {(r.station_code, r.ts) for r in found} == {(s, END + dt.timedelta(hours=h)) for s in range(1, 8) for h in range(1, 25)}
    assert len(found) == 7 * 24
    for r in found:
        expected = {1: 0.7, 2: daily[r.ts.hour], 3: 0.7, 4: 5.0, 5: 0.0, 6: 2.0, 7: 0.0}[r.station_code]
        assert r.forecast == pytest.approx(expected, rel=1e-9), r


def test_recent_level_shifts_the_first_hours(spark):
    table = series(spark, {1: {h: 4.0 if h < 6 else 1.0 for h in range(30 * 24)}})
    found = [r.forecast for r in next_day(table).orderBy("ts").collect()]
    assert found[0] > 2 and found[0] > found[11] > found[17]


def test_error_on_held_back_days(spark):
    """A repeated day is forecast without error; so is it by repeating the day before."""
    rng = random.Random(5)
    rising = series(spark, {1: {h: float((END.hour - h) % 24) for h in range(30 * 24)}})
    (row,) = next_day_error(rising).collect()
    assert (row.n_hours, row.error_of_repeating) == (7 * 24, 0.0) and row.error == pytest.approx(0, abs=1e-9)
    noisy = series(spark, {1: {h: 5 + rng.random() for h in range(40 * 24)}})
    (row,) = next_day_error(noisy).collect()
    assert 0 < row.error < row.error_of_repeating


@pytest.fixture(params=[True, False], ids=["faults", "no faults"])
def network(request, spark, tmp_path) -> tuple[str, dict, bool]:
    """Three stations at different levels; a tenth of the values are zeros or multiples, and logged as such or not at all."""
    rng = random.Random(6)
    readings, log, kinds = [], [], {}
    for i in range(6_000):
        station, ts = 1 + i % 3, dt.datetime(2023, 1, 1) + dt.timedelta(hours=i)
        wrong = rng.random() < 0.1
        value = rng.lognormvariate(0, 0.3) * 0.01 * 10**station
        value = rng.choice([0.0, value * rng.uniform(4, 9)]) if wrong else value
        common = {"record_id": i, "measurement_date": str(ts), "station_code": str(station)}
        readings.append({**common, "so2": str(value)})
        if rng.random() < 0.1:
            kinds[i] = wrong
        else:
            log.append({**common, "item_code": "10", "instrument_status": "9" if wrong and request.param else "0"})
    readings += readings[:3] + [{"record_id": -1, "measurement_date": "2023-01-01 00:00", "station_code": "8", "so2": "0"}]
    R.write_tables(spark, str(tmp_path), R.readings(spark, readings), R.log(spark, log), R.pollutants(spark))
    return str(tmp_path), kinds | {-1: True}, request.param


def test_unlogged_faults_score_higher(spark, network):
    folder, kinds, learnable = network
    rows = monitoring.unlogged_reading_faults(spark, folder).collect()
    assert sorted(r.record_id for r in rows) == sorted(kinds)
    assert all(0 <= r.score <= 1 for r in rows)
    if not learnable:
        assert {r.score for r in rows} == {0.0}
        return
    bad, good = ([r.score for r in rows if kinds[r.record_id] == kind] for kind in (True, False))
    assert sum(b > g for b in bad for g in good) > 0.95 * len(bad) * len(good)
    (quality,) = monitoring.reading_fault_score_quality(spark, folder).collect()
    assert quality.pollutant == "SO2" and quality.n_abnormal > 50 and quality.ordered_rightly > 0.95
