"""Valid-reading joins and the question statistics on hand-built rows."""

from pyspark.sql import functions as F

from sensorframe.operators import cleaning, lookups, stats
from sensorframe.operators.valid import valid_readings_long
from sensorframe.plans import questions
from sensorframe.sources.scan import scan_instrument_log, scan_readings
from tests import rows as R


def _valid(spark, readings, log, dim=None):
    dim = dim if dim is not None else R.pollutants(spark)
    r = cleaning.clean_readings(scan_readings(R.readings(spark, readings)))
    normal = cleaning.normal_log_rows(scan_instrument_log(R.log(spark, log)))
    return valid_readings_long(r, normal, lookups.reading_pollutant_codes(dim))


def _ok(rid, date, station="7", item="10", status="0"):
    return {"record_id": rid, "measurement_date": date, "station_code": station, "item_code": item, "instrument_status": status}


def test_inner_join_multiplicity_and_exact_time(spark):
    readings = [
        {"record_id": 1, "measurement_date": "2023-01-01 10:00", "station_code": "7", "so2": "1"},
        {"record_id": 2, "measurement_date": "2023-01-01 11:00", "station_code": "7", "so2": "4"},
        {"record_id": 3, "measurement_date": "2023-01-01 10:15", "station_code": "7", "so2": "100"},
    ]
    log = [_ok(10, "2023-01-01 10:00"), _ok(11, "2023-01-01 10:00"), _ok(12, "2023-01-01 11:00"),
           _ok(13, "2023-01-01 10:00", status="9"), _ok(14, "2023-01-01 10:22")]
    v = _valid(spark, readings, log)
    assert sorted(r.value for r in v.collect()) == [1.0, 1.0, 4.0]
    assert v.agg(F.avg("value")).first()[0] == 2.0


def test_mean_of_daily_means_is_unweighted(spark):
    readings = [
        {"record_id": 1, "measurement_date": "2023-01-01 01:00", "station_code": "7", "so2": "1"},
        {"record_id": 2, "measurement_date": "2023-01-01 02:00", "station_code": "7", "so2": "3"},
        {"record_id": 3, "measurement_date": "2023-01-02 01:00", "station_code": "7", "so2": "8"},
    ]
    log = [_ok(10, "2023-01-01 01:00"), _ok(11, "2023-01-01 02:00"), _ok(12, "2023-01-02 01:00")]
    v = _valid(spark, readings, log)
    assert stats.mean_of_daily_means(v, "SO2").first().q1 == 5.0
    assert stats.mean_of_daily_means(v.limit(0), "SO2").first().q1 == 0.0


def test_seasons_present_or_four_zeros(spark):
    readings = [{"record_id": 1, "measurement_date": "2023-01-05 01:00", "station_code": "209", "co": "0.5"}]
    log = [_ok(10, "2023-01-05 01:00", station="209", item="40")]
    v = _valid(spark, readings, log)
    assert [tuple(r) for r in stats.station_seasonal_means(spark, v, "CO", 209).collect()] == [("1", 0.5)]
    empty = sorted(tuple(r) for r in stats.station_seasonal_means(spark, v, "CO", 1).collect())
    assert empty == [("1", 0.0), ("2", 0.0), ("3", 0.0), ("4", 0.0)]


def test_most_variable_hour_skips_single_rows_and_breaks_ties_early(spark):
    values = [(1, 1.0), (1, 3.0), (2, 5.0), (2, 7.0), (3, 100.0)]
    readings = [{"record_id": i, "measurement_date": f"2023-01-0{i + 1} 0{h}:00", "station_code": "7", "o3": str(x)}
                for i, (h, x) in enumerate(values)]
    log = [_ok(100 + i, f"2023-01-0{i + 1} 0{h}:00", item="30") for i, (h, _) in enumerate(values)]
    v = _valid(spark, readings, log)
    assert stats.most_variable_hour(v, "O3").first().hour == 1
    assert stats.most_variable_hour(v.where("hour(ts) = 3"), "O3").first().hour == 0


def test_top_station_ties_to_lowest_code_and_null_when_empty(spark):
    log = R.log(spark, [_ok(i, "2023-01-01 00:00", station=s, status="9") for i, s in enumerate(["7", "3", "3", "7"])])
    clean = cleaning.clean_instrument_log(scan_instrument_log(log))
    assert tuple(stats.top_station(clean, F.col("status") == 9).first()) == (3, 2)
    assert tuple(stats.top_station(clean, F.col("status") == 1).first()) == (None, None)
    ranks = {r.station_code: (r.rank_abnormal, r.rank_not_normal) for r in stats.station_fault_ranking(clean).collect()}
    assert ranks == {3: (1, 1), 7: (2, 2)}


def test_band_counts_limits_are_inclusive(spark):
    values = [-1, 15, 15.1, 35, 75, 75.1]
    readings = [{"record_id": i, "measurement_date": f"2023-01-01 0{i}:00", "station_code": "7", "pm25": str(x)}
                for i, x in enumerate(values)] + [{"record_id": 9, "measurement_date": "2023-01-01 09:00", "station_code": "7"}]
    log = [_ok(100 + i, f"2023-01-01 0{i}:00", item="60") for i in range(10)]
    v = _valid(spark, readings, log)
    got = {r.band: r.n for r in stats.band_counts(v, lookups.pollutant_thresholds(R.pollutants(spark)), "PM2.5").collect()}
    assert got == {"Good": 2, "Normal": 2, "Bad": 1, "Very bad": 1}
    none = {r.band: r.n for r in stats.band_counts(v, lookups.pollutant_thresholds(R.pollutants(spark)), "XX").collect()}
    assert none == {"Good": 0, "Normal": 0, "Bad": 0, "Very bad": 0}


def test_report_defaults_on_empty_tables(spark, tmp_path):
    folder = str(tmp_path)
    R.write_tables(spark, folder, R.readings(spark, []), R.log(spark, []), R.pollutants(spark))
    row = questions.air_quality_report(spark, folder).first()
    assert row.q1 == 0.0 and row.q3 == 0 and row.q4 is None and row.q5 is None
    assert row.q2 == {"1": 0.0, "2": 0.0, "3": 0.0, "4": 0.0}
    assert row.q6 == {"Good": 0, "Normal": 0, "Bad": 0, "Very bad": 0}
    doc = questions.answers_document(spark, folder).first().document
    assert '"Q4":null' in doc and '"Q5":null' in doc


def test_report_matches_single_questions(spark, sf001):
    row = questions.air_quality_report(spark, sf001).first()
    assert row.q1 == questions.so2_mean_of_daily_means(spark, sf001).first().q1
    assert row.q2 == {r.season: r.co_mean for r in questions.co_seasonal_means_station(spark, sf001).collect()}
    assert row.q3 == questions.o3_most_variable_hour(spark, sf001).first().hour
    assert row.q4 == questions.top_abnormal_station(spark, sf001).first().station_code
    assert row.q6 == {r.band: r.n for r in questions.pm25_band_counts(spark, sf001).collect()}
