"""Cleaning, keep-first, quarantine and lookups on hand-built rows."""

from sensorframe.operators import cleaning, lookups
from sensorframe.sources.scan import scan_instrument_log, scan_readings
from tests import rows as R

D = "2023-01-01 10:00:00"


def test_clean_readings_dedups_drops_and_keeps_missing_values(spark):
    raw = R.readings(spark, [
        {"record_id": 1, "measurement_date": D, "station_code": "209", "so2": "0.1"},
        {"record_id": 1, "measurement_date": D, "station_code": "209", "so2": "0.1"},  # exact copy
        {"record_id": 2, "measurement_date": "2023-02-30 00:00", "station_code": "209"},  # impossible date
        {"record_id": 3, "measurement_date": D, "station_code": "2O9"},  # mistyped station
        {"record_id": 4, "measurement_date": D, "station_code": " 210 ", "pm25": "n/a"},  # missing pm25 kept
        {"record_id": 2, "measurement_date": "2023-02-30 00:00", "station_code": "209"},  # copy of a rejected row
    ])
    clean = cleaning.clean_readings(scan_readings(raw))
    assert sorted(r.record_id for r in clean.collect()) == [1, 4]
    again = cleaning.clean_readings(clean)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, clean.collect()))
    assert cleaning.clean_readings_complete(clean).count() == 0
    rejects = sorted((r.record_id, r.reason) for r in cleaning.readings_rejects(raw).collect())
    assert rejects == [(1, "copy"), (2, "bad_date"), (2, "copy"), (3, "bad_station")]
    assert raw.count() - clean.count() == len(rejects)


def test_log_cleaning_keeps_conflicts_and_keyed_keeps_first(spark):
    raw = R.log(spark, [
        {"record_id": 10, "measurement_date": D, "station_code": "209", "item_code": "10", "instrument_status": "\t9"},
        {"record_id": 11, "measurement_date": D, "station_code": "209", "item_code": "10.0", "instrument_status": " 0"},
        {"record_id": 12, "measurement_date": D, "station_code": "209", "item_code": "99", "instrument_status": "0"},
        {"record_id": 13, "measurement_date": D, "station_code": "209", "item_code": None, "instrument_status": "1"},
        {"record_id": 14, "measurement_date": D, "station_code": "209", "item_code": "20", "instrument_status": "?"},
    ])
    scanned = scan_instrument_log(raw)
    clean = cleaning.clean_instrument_log(scanned)
    assert sorted(r.record_id for r in clean.collect()) == [10, 11, 12, 13]
    names = lookups.names_by_code(R.pollutants(spark))
    keyed = {(r.item_code): (r.record_id, r.status, r.pollutant) for r in cleaning.clean_instrument_keyed(scanned, names).collect()}
    assert keyed == {10: (10, 9, "SO2"), 99: (12, 0, None)}
    conflicts = cleaning.instrument_key_conflicts(scanned).collect()
    assert [(r.item_code, r.n_records, r.statuses, r.kept_status) for r in conflicts] == [(10, 2, [0, 9], 9)]
    rejects = [(r.record_id, r.reason, r.raw_status) for r in cleaning.instrument_log_rejects(raw).collect()]
    assert rejects == [(14, "bad_status", "?")]


def test_pollutant_lookups_resolve_repeated_names_by_line(spark):
    dim = R.pollutants(spark)
    codes = {r.item_name: r.item_code for r in lookups.pollutant_codes(dim).collect()}
    assert codes["PM2.5"] == 60 and len(codes) == 7
    limits = {r.item_name: (r.good, r.normal, r.bad) for r in lookups.pollutant_thresholds(dim).collect()}
    assert limits["PM2.5"] == (15.0, 35.0, 75.0)
    swapped = R.pollutants(spark, [(1, "A", 5, None, 1.0, 2.0, 3.0), (2, "B", 5, None, 1.0, 2.0, 3.0), (3, "A", 5, None, 9.0, 9.0, 9.0)])
    assert {r.item_code: r.pollutant for r in lookups.names_by_code(swapped).collect()} == {5: "B"}
