"""Neighbouring sensors, trends and revised means: against SQL, and on made-up rows with known answers."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from sensorframe.operators.changes import daily_mean_revisions, seasonal_trends
from sensorframe.operators.neighbours import levels_beside_neighbours, nearest_stations
from sensorframe.plans import monitoring, monitoring_sql
from tests.compare import assert_same_rows

PAIRS = [
    (monitoring.neighbour_sensor_check, monitoring_sql.NEIGHBOUR_SENSOR_CHECK_SQL),
    (monitoring.pollutant_trends, monitoring_sql.POLLUTANT_TRENDS_SQL),
    (monitoring.daily_mean_revisions, monitoring_sql.DAILY_MEAN_REVISIONS_SQL),
]
VALID = "pollutant string, station_code int, ts timestamp_ntz, value double"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_query_matches_sql(spark, query, sql, folder):
    from tests.conftest import data_root

    data = f"{data_root()}/{folder}"
    assert assert_same_rows(query(spark, data), data, sql) > 0


def test_nearest_stations_equal_all_pairs(spark):
    """Stations in a town, around the globe and at the poles; forty share one spot."""
    rng = random.Random(7)
    places = [(rng.gauss(37, 0.1), rng.gauss(127, 0.1)) for _ in range(60)]
    places += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(40)] + [(90.0, 0.0), (-90.0, 5.0), (10.0, 180.0), (10.0, -180.0)]
    places += [(5.5, 5.5)] * 40
    stations = list(enumerate(places))
    rng.shuffle(stations)

    def angle(a, b):
        (la, oa), (lb, ob) = ((math.radians(x) for x in p) for p in (a, b))
        h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((ob - oa) / 2) ** 2
        return round(2 * math.asin(min(1, math.sqrt(h))), 11)

    want = {(i, j) for i, p in stations for _, j in sorted((angle(p, o), j) for j, o in stations if j != i)[:5]}
    table = spark.createDataFrame([(i, *p) for i, p in stations], "station_code int, latitude double, longitude double")
    assert {tuple(r) for r in nearest_stations(table).collect()} == want


def test_few_stations_are_all_neighbours(spark):
    table = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 180.0)], "station_code int, latitude double, longitude double")
    assert {tuple(r) for r in nearest_stations(table).collect()} == {(1, 2), (2, 1)}
    assert nearest_stations(table.where("station_code = 1")).count() == 0


def test_reference_is_the_median_of_neighbours_that_report(spark):
    hour = [dt.datetime(2023, 3, 1, h) for h in range(3)]
    hourly = spark.createDataFrame([("CO", 1, hour[0], 9.0), ("CO", 1, hour[1], 5.0), ("CO", 1, hour[2], 7.0), ("CO", 2, hour[0], 1.0),
                                    ("CO", 3, hour[0], 2.0), ("CO", 2, hour[1], 4.0)],
                                   "pollutant string, station_code int, hour_ts timestamp_ntz, mean double")
    found = levels_beside_neighbours(hourly, spark.createDataFrame([(1, 2), (1, 3)], "station_code int, neighbour int")).collect()
    assert [tuple(r) for r in found] == [("CO", 1, dt.date(2023, 3, 1), 2, 7.0, (1.5 + 4.0) / 2)]


def test_levels_of_neighbours_are_not_collected_in_lists(spark):
    """Spark sorts the rows of an aggregate that collects lists for many keys."""
    hourly = spark.createDataFrame([], "pollutant string, station_code int, hour_ts timestamp_ntz, mean double")
    near = spark.createDataFrame([(1, 2), (1, 3)], "station_code int, neighbour int")
    plan = levels_beside_neighbours(hourly, near)._jdf.queryExecution().analyzed().toString()
    assert "collect_list" not in plan


def test_full_years_give_36_pairs(spark):
    """One station repeats its year, one falls by two a year with a gap."""
    months = [(y, m) for y in (2021, 2022, 2023) for m in range(1, 13)]
    rows = [("O3", 1, dt.datetime(y, m, 9), 0.1 * m) for y, m in months] + [("O3", 1, dt.datetime(2021, 1, 9), 0.1)]
    rows += [("O3", 2, dt.datetime(y, m, 9), m - 2.0 * y) for y, m in months if y != 2022 or m > 6]
    rows += [("O3", 3, dt.datetime(2021, 5, 1), 1.0)]
    found = {r.station_code: tuple(r)[2:] for r in seasonal_trends(spark.createDataFrame(rows, VALID)).collect()}
    assert found == {1: (0.0, 36, 0, 0), 2: (-2.0, 24, 0, 24)}


def test_late_records_revise_a_day(spark):
    day = dt.datetime(2023, 3, 1)
    known = lambda hours: day + dt.timedelta(hours=hours)
    rows = [("CO", 1, day, 1.0, known(47.9)), ("CO", 1, day, 4.0, known(48)), ("CO", 2, day, 1.0, known(1)), ("CO", 3, day, 2.0, known(99))]
    found = daily_mean_revisions(spark.createDataFrame(rows, VALID + ", known_at timestamp_ntz")).collect()
    assert sorted(tuple(r)[1:] for r in found) == [(1, day.date(), 1, 1.0, 2, 2.5), (3, day.date(), 0, None, 1, 2.0)]
