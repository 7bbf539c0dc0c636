"""Grouped least squares against NumPy, horizons and the forecast fallback."""

import datetime as dt

import numpy as np

from sensorframe.operators.horizon import horizon_hour_count, hourly_grid, hourly_grid_aligned
from sensorframe.operators.regression import fit_from_moments, moment_aggregates
from sensorframe.plans import forecast

JOB_SCHEMA = "station_code int, pollutant string, start_ts timestamp_ntz, end_ts timestamp_ntz"


def _fit(spark, rows):
    df = spark.createDataFrame(rows, "g int, hour int, day_of_week int, month int, y double")
    return {r.g: r for r in fit_from_moments(df.groupBy("g").agg(*moment_aggregates("y")), ["g"]).collect()}


def _lstsq_predict(x, y, at):
    """Standardise with population deviation (constant columns scale 1), then minimum-norm lstsq."""
    mu, sd = x.mean(0), x.std(0)
    sd = np.where(sd > 0, sd, 1.0)
    z = np.column_stack([np.ones(len(x)), (x - mu) / sd])
    coef, *_ = np.linalg.lstsq(z, y, rcond=None)
    return np.column_stack([np.ones(len(at)), (at - mu) / sd]) @ coef


def test_matches_numpy_lstsq_including_rank_deficient_groups(spark):
    rng = np.random.default_rng(7)
    rows, groups = [], {}
    for g in range(40):
        n = int(rng.integers(1, 30))
        x = np.column_stack([rng.integers(0, 24, n), rng.integers(0, 7, n), rng.integers(1, 13, n)])
        if g % 4 == 1:
            x[:, 2] = 5  # one month of history: month is constant
        if g % 4 == 2:
            x[:, 1] = x[:, 0] % 7  # weekday follows the hour in this made-up history
        y = rng.normal(10, 3, n)
        groups[g] = (x, y)
        rows += [(g, int(a), int(b), int(c), float(v)) for (a, b, c), v in zip(x, y)]
    fitted = _fit(spark, rows)
    at = np.array([[h, d, m] for h in (0, 13, 23) for d in (0, 6) for m in (1, 12)], dtype=float)
    for g, (x, y) in groups.items():
        r = fitted[g]
        ours = r.intercept + at @ np.array([r.b_hour, r.b_day_of_week, r.b_month])
        np.testing.assert_allclose(ours, _lstsq_predict(x.astype(float), y, at), rtol=1e-7, atol=1e-7)


def test_exact_plane_and_single_row(spark):
    rows = [(1, h, d, m, float(1 + 2 * h + 3 * d + 4 * m)) for h, d, m in [(0, 0, 1), (5, 2, 3), (7, 6, 12), (23, 1, 6), (11, 4, 9)]]
    rows.append((2, 4, 4, 4, 7.0))
    fitted = _fit(spark, rows)
    r = fitted[1]
    np.testing.assert_allclose([r.intercept, r.b_hour, r.b_day_of_week, r.b_month], [1, 2, 3, 4], atol=1e-9)
    assert (fitted[2].intercept, fitted[2].b_hour, fitted[2].b_day_of_week, fitted[2].b_month) == (7.0, 0.0, 0.0, 0.0)


def test_horizons(spark):
    jobs = spark.createDataFrame([
        (1, "SO2", dt.datetime(2024, 1, 1, 0, 30), dt.datetime(2024, 1, 1, 2, 10)),
        (2, "SO2", dt.datetime(2024, 2, 10), dt.datetime(2024, 2, 1)),
        (3, "SO2", dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 1)),
    ], JOB_SCHEMA)
    plain = sorted((r.station_code, r.ts.strftime("%H:%M")) for r in hourly_grid(jobs).collect())
    assert plain == [(1, "00:30"), (1, "01:30"), (3, "00:00")]
    aligned = sorted((r.station_code, r.ts.strftime("%H:%M")) for r in hourly_grid_aligned(jobs).collect())
    assert aligned == [(1, "00:00"), (1, "01:00"), (1, "02:00"), (1, "03:00"), (3, "00:00")]
    counts = {r.station_code: r.n for r in jobs.select("station_code", horizon_hour_count().alias("n")).collect()}
    assert counts == {1: 2, 2: 0, 3: 1}


def test_clip_round_and_fallback(spark):
    values = "so2 double, no2 double, o3 double, co double, pm10 double, pm25 double"
    complete = spark.createDataFrame([(5, dt.datetime(2023, 1, 2, h), 10.0 - h, *[1.0] * 5) for h in range(6)],
                                     f"station_code int, ts timestamp_ntz, {values}")
    jobs = spark.createDataFrame([(5, "SO2"), (6, "SO2")], "station_code int, pollutant string")
    grid = spark.createDataFrame([(5, dt.datetime(2023, 1, 2, 23)), (6, dt.datetime(2023, 1, 2, 1))], "station_code int, ts timestamp_ntz")
    got = {r.station_code: r.forecast for r in forecast.score(grid, forecast.models(jobs, complete)).collect()}
    assert got == {5: 0.0, 6: 0.0}


def test_hourly_forecast_equals_models_at_every_hour(spark, sf001):
    models = {r.station_code: r for r in forecast.forecast_models(spark, sf001).collect()}
    rows = forecast.hourly_forecast(spark, sf001).collect()
    jobs = {r.station_code: r for r in forecast.forecast_job_coverage(spark, sf001).collect()}
    assert len(rows) == sum(j.horizon_hours for j in jobs.values())
    for r in rows:
        m = models.get(r.station_code)
        if m is None:
            assert r.forecast == 0.0 and jobs[r.station_code].fallback
            continue
        x = np.array([r.ts.hour, r.ts.weekday(), r.ts.month], dtype=float)
        value = max(m.intercept + x @ np.array([m.b_hour, m.b_day_of_week, m.b_month]), 0.0)
        assert abs(r.forecast - np.round(value, 2)) <= 0.01 + 1e-12


def test_backtest_matches_brute_force_refits(spark, sf001):
    train = forecast.forecast_training_set(spark, sf001).collect()
    by_station = {}
    for r in train:
        by_station.setdefault(r.station_code, []).append(r)
    got = {(r.station_code, r.month): r for r in forecast.forecast_backtest(spark, sf001).collect()}
    expected = {}
    for station, rows in by_station.items():
        for month in range(1, 13):
            start = dt.datetime(2023, month, 1)
            before = [r for r in rows if r.ts < start]
            inside = [r for r in rows if r.ts.year == 2023 and r.ts.month == month]
            if not before or not inside:
                continue
            x = np.array([[r.hour, r.day_of_week, r.month] for r in before], dtype=float)
            y = np.array([r.y for r in before])
            at = np.array([[r.hour, r.day_of_week, r.month] for r in inside], dtype=float)
            pred = np.round(np.clip(_lstsq_predict(x, y, at), 0, None), 2)
            err = pred - np.array([r.y for r in inside])
            expected[(station, month)] = (len(before), len(inside), np.abs(err).mean(), np.sqrt((err ** 2).mean()))
    assert set(got) == set(expected)
    for key, (n_train, n_test, mae, rmse) in expected.items():
        r = got[key]
        assert (r.n_train, r.n_test) == (n_train, n_test)
        assert abs(r.mae - mae) <= 0.01 + 1e-9 and abs(r.rmse - rmse) <= 0.01 + 1e-9
