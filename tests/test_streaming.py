"""Streams and delivery merges: restarts repeat nothing and final tables equal batch cleaning."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from sensorframe.operators import cleaning
from sensorframe.sinks import keyed_table
from sensorframe.sources.scan import scan_readings
from sensorframe.streaming import ingest
from tests import rows as R


def _raw(spark):
    base = dt.datetime(2023, 1, 1)
    rows = []
    for i in range(40):
        rows.append({"record_id": i, "measurement_date": (base + dt.timedelta(hours=i)).strftime("%Y-%m-%d %H:%M:%S"),
                     "station_code": str(200 + i % 3), "so2": str(0.001 * i), "received_at": base + dt.timedelta(hours=i, minutes=5)})
    rows.append(dict(rows[3]))  # exact copy, arrives later
    rows.append({"record_id": 99, "measurement_date": "31/12/2022 24:00", "station_code": "201", "received_at": base})
    rows.append(dict(rows[3]))  # a second copy in another file
    return rows


def test_stream_restart_equals_batch(spark, tmp_path):
    rows = _raw(spark)
    src = str(tmp_path / "readings")
    chunks = [rows[:15], rows[15:30], rows[30:41], rows[41:]]
    out = ingest.ReadingTables(str(tmp_path / "clean"), str(tmp_path / "rejects"))
    ckpt = str(tmp_path / "ckpt")
    for i, chunk in enumerate(chunks[:2]):
        R.readings(spark, chunk).coalesce(1).write.mode("append").parquet(src)
    ingest.stream_clean_readings_into(spark, src, out, ckpt, max_files=1)
    first = keyed_table.committed_deliveries(spark, out.clean)
    for chunk in chunks[2:]:
        R.readings(spark, chunk).coalesce(1).write.mode("append").parquet(src)
    ingest.stream_clean_readings_into(spark, src, out, ckpt, max_files=1)
    assert keyed_table.committed_deliveries(spark, out.clean) > first
    raw = R.readings(spark, rows)
    batch = cleaning.clean_readings(scan_readings(raw))
    streamed = keyed_table.table_rows(spark, out.clean)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
    rejects = sorted((r.record_id, r.reason) for r in keyed_table.table_rows(spark, out.rejects).collect())
    assert rejects == sorted((r.record_id, r.reason) for r in cleaning.readings_rejects(raw).collect())


def test_repeated_delivery_is_a_no_op(spark, tmp_path):
    table = str(tmp_path / "t")
    df = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c")], "record_id long, v string")
    assert keyed_table.merge_delivery(spark, table, df, ["record_id"], 1)
    assert not keyed_table.merge_delivery(spark, table, df, ["record_id"], 1)
    later = spark.createDataFrame([(2, "z"), (3, "d")], "record_id long, v string")
    keyed_table.merge_delivery(spark, table, later, ["record_id"], 2)
    got = sorted(map(tuple, keyed_table.table_rows(spark, table).collect()))
    assert got == [(1, "a"), (2, "b"), (3, "d")]


def test_backlog_equals_one_by_one(spark, tmp_path):
    rows = [(i % 7, f"v{i}", i % 3) for i in range(30)]
    df = spark.createDataFrame(rows, "record_id long, v string, delivery int")
    one = str(tmp_path / "one")
    for d in range(3):
        keyed_table.merge_delivery(spark, one, df.where(F.col("delivery") == d).drop("delivery"), ["record_id"], d, order="v")
    many = str(tmp_path / "many")
    keyed_table.merge_backlog(spark, many, df, ["record_id"], order="v")
    a = sorted(map(tuple, spark.read.parquet(one).collect()))
    b = sorted(map(tuple, spark.read.parquet(many).collect()))
    assert a == b


def _log_rows(base):
    # Made-up log records: key A gets a later correction to status 9 in a later file.
    return [
        {"record_id": 1, "measurement_date": "2023-05-01 10:00:00", "station_code": "7", "item_code": "10",
         "instrument_status": "0", "received_at": base},
        {"record_id": 2, "measurement_date": "2023-05-01 10:00:00", "station_code": "7", "item_code": "20",
         "instrument_status": "1", "received_at": base},
        {"record_id": 3, "measurement_date": "2023-05-01 10:00:00", "station_code": "7", "item_code": "10",
         "instrument_status": "9", "received_at": base + dt.timedelta(days=3)},
        {"record_id": 4, "measurement_date": "2023-05-01 11:00:00", "station_code": "7", "item_code": "10",
         "instrument_status": "0", "received_at": base + dt.timedelta(days=3)},
    ]


def test_keyed_log_never_overwrites_a_stored_key(spark, tmp_path):
    from sensorframe.operators import lookups
    from sensorframe.plans import upsert
    from sensorframe.plans.inputs import Inputs

    base = dt.datetime(2023, 5, 1, 10, 30)
    rows = _log_rows(base)
    folder = str(tmp_path / "data")
    R.write_tables(spark, folder, R.readings(spark, []), R.log(spark, rows), R.pollutants(spark))
    table = str(tmp_path / "keyed")
    upsert.load_keyed_log(spark, Inputs(spark, folder), table, cutoff=base + dt.timedelta(days=1))
    upsert.load_keyed_log(spark, Inputs(spark, folder), table, cutoff=base + dt.timedelta(days=1))
    got = sorted((r.item_code, r.ts.hour, r.record_id, r.status) for r in keyed_table.table_rows(spark, table).collect())
    assert got == [(10, 10, 1, 0), (10, 11, 4, 0), (20, 10, 2, 1)]

    src = str(tmp_path / "log")
    R.log(spark, rows[:2]).coalesce(1).write.parquet(src)
    names = lookups.names_by_code(R.pollutants(spark))
    keyed = str(tmp_path / "streamed")

    def run():
        stream = ingest.raw_stream(spark, src, R.INSTRUMENT_LOG.schema, max_files=1)
        q = (stream.writeStream.foreachBatch(lambda df, b: ingest.ingest_keyed_batch(spark, df, b, keyed, names))
             .option("checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True).start())
        ingest.run_to_end(q)

    run()
    R.log(spark, rows[2:]).coalesce(1).write.mode("append").parquet(src)
    run()
    streamed = sorted((r.item_code, r.ts.hour, r.record_id, r.status) for r in keyed_table.table_rows(spark, keyed).collect())
    assert streamed == got


def test_repeated_backlog_changes_nothing(spark, tmp_path):
    day = dt.datetime(2023, 1, 31)
    rows = [(i % 9, day + dt.timedelta(days=i % 9), i, 1 + i % 3) for i in range(40)]
    df = spark.createDataFrame(rows, "record_id long, ts timestamp_ntz, v int, delivery int")
    table = str(tmp_path / "t")
    keyed_table.merge_backlog(spark, table, df, ["record_id"], order="v")
    first = sorted(keyed_table.table_rows(spark, table).collect())
    assert len(first) == 9 and keyed_table.committed_deliveries(spark, table) == {1, 2, 3}
    for _ in range(2):
        keyed_table.merge_backlog(spark, table, df, ["record_id"], order="v")
        assert not keyed_table.merge_delivery(spark, table, df.where("delivery = 2").drop("delivery"), ["record_id"], 2, order="v")
    assert sorted(keyed_table.table_rows(spark, table).collect()) == first


def test_interrupted_backlog_is_merged_again(spark, tmp_path):
    """A partition without its marker doesn't count, and is replaced."""
    ts = dt.datetime(2023, 1, 31)
    df = spark.createDataFrame([(1, ts, 1), (2, ts, 2), (1, ts, 2)], "record_id long, ts timestamp_ntz, delivery int")
    whole, torn = str(tmp_path / "whole"), str(tmp_path / "torn")
    keyed_table.merge_backlog(spark, whole, df, ["record_id"])
    keyed_table.merge_backlog(spark, torn, df, ["record_id"])
    (tmp_path / "torn" / "delivery=2" / keyed_table.COMMITTED).unlink()
    assert [r.record_id for r in keyed_table.table_rows(spark, torn).collect()] == [1]
    keyed_table.merge_backlog(spark, torn, df, ["record_id"])
    assert sorted(keyed_table.table_rows(spark, torn).collect()) == sorted(keyed_table.table_rows(spark, whole).collect())


def test_merge_reads_only_its_months(spark, tmp_path):
    table = str(tmp_path / "t")
    rows = lambda *months: spark.createDataFrame([(m, dt.datetime(2023, m, 5)) for m in months], "record_id long, ts timestamp_ntz")
    keyed_table.merge_delivery(spark, table, rows(1, 2, 3), ["record_id"], 0)
    held = keyed_table.read_table(spark, table, keyed_table.months_in(rows(3, 4)))
    assert [r.record_id for r in held.collect()] == [3]
    plan = held._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"month#\d+ IN \(202303,202304\)\], PushedFilters: \[\]", plan)       # a filter on folders, not on rows
    keyed_table.merge_delivery(spark, table, rows(3, 4), ["record_id"], 1)
    assert sorted(r.record_id for r in keyed_table.table_rows(spark, table).collect()) == [1, 2, 3, 4]


def test_empty_deliveries_leave_an_empty_table(spark, tmp_path):
    table = str(tmp_path / "t")
    none = spark.createDataFrame([], "record_id long, ts timestamp_ntz")
    keyed_table.merge_delivery(spark, table, none, ["record_id"], 0)
    assert keyed_table.table_rows(spark, table).columns == ["record_id", "ts"]
    assert keyed_table.table_rows(spark, table).count() == keyed_table.read_partition(spark, table, 0).count() == 0


def _hour_rows():
    """Made-up readings and log records of one station: some late, some sent twice, some for hours written before."""
    start = dt.datetime(2023, 1, 30)
    readings, log = [], []
    for i in range(90):
        ts = start + dt.timedelta(minutes=30 * i)
        late = dt.timedelta(hours=49 if i % 11 == 5 else i % 7)
        common = {"record_id": i, "measurement_date": str(ts), "station_code": "7"}
        readings.append({**common, "so2": str(i), "received_at": ts + late})
        log.append({**common, "item_code": "10", "instrument_status": "0", "received_at": ts + dt.timedelta(hours=50 if i % 13 == 2 else 1)})
    return readings + readings[:5], log + log[:5]


def test_streamed_hours_equal_the_batch_result_whatever_the_order(spark, tmp_path):
    """One stream runs ahead, records come in no order, and the job is stopped and started again."""
    import random

    from sensorframe.streaming import joins

    readings, log = _hour_rows()
    random.Random(1).shuffle(readings)
    folder, base = str(tmp_path / "data"), str(tmp_path / "state")
    steps = [(readings[:30], log[:0]), (readings[30:40], log[60:]), (readings[40:], log[:30]), (readings[:0], log[30:60])]
    R.pollutants(spark).write.parquet(f"{folder}/pollutants.parquet")
    for some_readings, some_log in steps:
        R.readings(spark, some_readings).coalesce(1).write.mode("append").parquet(f"{folder}/readings.parquet")
        R.log(spark, some_log).coalesce(1).write.mode("append").parquet(f"{folder}/instrument_log.parquet")
        joins.stream_hourly_station_means(spark, folder, base=base)
    table = joins.stream_hourly_station_means(spark, folder, base=base).collect()
    on_time = {r["record_id"]: r for r in readings if r["received_at"] <= dt.datetime.fromisoformat(r["measurement_date"]) + joins.LATENESS}
    normal = {r["record_id"] for r in log if r["received_at"] <= dt.datetime.fromisoformat(r["measurement_date"]) + joins.LATENESS}
    want: dict = {}
    for i in on_time.keys() & normal:
        hour = dt.datetime.fromisoformat(on_time[i]["measurement_date"]).replace(minute=0)
        want.setdefault(("SO2", 7, hour), []).append(float(i))
    assert {(r.pollutant, r.station_code, r.hour_ts): (r["mean"], r.n) for r in table} == {
        key: (sum(v) / len(v), len(v)) for key, v in want.items()}
    assert len(table) == len(want) > 40


def test_streams_go_on_in_their_folder(spark, tmp_path):
    """Started again after more records, each stream gives what one run over all of them gives."""
    from sensorframe.streaming import joins

    readings, log = _hour_rows()
    parts, whole = str(tmp_path / "parts"), str(tmp_path / "whole")
    R.write_tables(spark, whole, R.readings(spark, readings), R.log(spark, log), R.pollutants(spark))
    streams = [ingest.stream_clean_readings, ingest.stream_instrument_keyed, ingest.stream_status_counts_by_station,
               joins.stream_pm25_band_counts]
    R.pollutants(spark).write.parquet(f"{parts}/pollutants.parquet")
    for half in (slice(0, 50), slice(50, None)):
        R.readings(spark, readings[half]).write.mode("append").parquet(f"{parts}/readings.parquet")
        R.log(spark, log[half]).write.mode("append").parquet(f"{parts}/instrument_log.parquet")
        results = [stream(spark, parts, base=str(tmp_path / stream.__name__)) for stream in streams]
    for stream, result in zip(streams, results, strict=True):
        assert sorted(result.collect(), key=str) == sorted(stream(spark, whole).collect(), key=str), stream.__name__


def test_streams_match_column_names_and_miss_none(spark, tmp_path):
    rows = R.log(spark, _log_rows(dt.datetime(2023, 5, 1)))
    folder = str(tmp_path / "data")
    R.pollutants(spark).write.parquet(f"{folder}/pollutants.parquet")
    rows.withColumnRenamed("station_code", " station_code ").write.parquet(f"{folder}/instrument_log.parquet")
    assert ingest.stream_instrument_keyed(spark, folder).count() == 3
    rows.drop("item_code").write.mode("overwrite").parquet(f"{folder}/instrument_log.parquet")
    with pytest.raises(ValueError, match="item_code"):
        ingest.stream_instrument_keyed(spark, folder)
