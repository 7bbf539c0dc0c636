"""Reading the original CSV exports. All files here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from sensorframe.plans import questions
from sensorframe.plans.questions import export_report, write_export_answers
from sensorframe.sources import exports
from sensorframe.sources.tables import INSTRUMENT_LOG, POLLUTANTS, READINGS, read_table

READINGS_CSV = '''Measurement date, Station code ,Address,SO2,NO2,O3,CO,PM10,PM2.5
2022-01-01 00:00,101,"11, ""Mill"" Road
second floor, 종로구",0.004,,0.02,0.5,30,12
2022-01-01 00:00,101,"11, ""Mill"" Road
second floor, 종로구",0.0040,,0.02,0.5,30,12
2022-01-01 00:00,101,"",0.006,0.01,0.02,0.5,30,80
'''
LOG_CSV = '''Measurement date,Station code,Item code,Instrument status,remarks
2022-01-01 00:00,101,10,0,"replaced
filter, ok"
2022-01-01T00:00:00, 101 ,10.0, 0 ,"replaced
filter, ok"
2022-01-01 00:00,101,60,0,
2022-01-01 00:00,101,30,9,
'''
POLLUTANTS_CSV = '''Item name,Item code,unit,Good,Normal,Bad
SO2,99,ppm,0.01,0.03,0.1
PM2.5,60,"a,b",15,35,75
SO2,10,ppm,1,2,3
PM2.5,60,,10,25,50
'''


@pytest.fixture
def files(tmp_path) -> list[str]:
    paths = [tmp_path / name for name in ("readings.csv", "log.csv", "pollutants.csv")]
    for path, text in zip(paths, (READINGS_CSV, LOG_CSV, POLLUTANTS_CSV), strict=True):
        path.write_text(text, encoding="utf-8")
    return [str(path) for path in paths]


def test_fields_keep_their_place(spark, files):
    rows = exports.read_readings(spark, files[0]).collect()
    assert [r.station_code for r in rows] == ["101"] * 3
    assert [r.address for r in rows] == ['11, "Mill" Road\nsecond floor, 종로구'] * 2 + [None]
    assert [r.pm25 for r in rows] == ["12", "12", "80"]
    assert [r.no2 for r in rows] == [None, None, "0.01"]


def test_equal_parsed_rows_count_once(spark, files):
    """The first two readings and the first two log lines differ in writing only."""
    report = export_report(spark, *files).first()
    assert report.q1 == 0.005
    assert report.q6 == {"Good": 1, "Normal": 0, "Bad": 0, "Very bad": 1}
    assert (report.q4, report.q5) == (101, 101)


def test_dimension_keeps_its_line_order(spark, files):
    lines = exports.read_pollutants(spark, files[2]).orderBy("line_no").collect()
    assert [(r.line_no, r.item_name, r.item_code, r.unit, r.good) for r in lines] == [
        (1, "SO2", 99, "ppm", 0.01), (2, "PM2.5", 60, "a,b", 15.0), (3, "SO2", 10, "ppm", 1.0), (4, "PM2.5", 60, None, 10.0)]


def test_missing_files_and_columns_fail(spark, files, tmp_path):
    with pytest.raises(AnalysisException):
        export_report(spark, files[0], str(tmp_path / "none.csv"), files[2])
    with pytest.raises(ValueError, match="Instrument status"):
        export_report(spark, files[0], files[2], files[2]).collect()


def test_files_with_other_headers_fail(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Station code,SO2\n1,2\n")
    (tmp_path / "b.csv").write_text("SO2,Station code\n2,1\n")
    with pytest.raises(Exception, match="header"):
        exports.read_csv(spark, str(tmp_path)).collect()


def test_answers_are_replaced(spark, files, tmp_path):
    for _ in range(2):
        write_export_answers(spark, *files, str(tmp_path / "answers"))
    (part,) = Path(tmp_path / "answers").glob("part-*")
    assert json.loads(part.read_text())["target"]["Q1"] == 0.005


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exports_with_identities_give_the_same_answers(spark, tmp_path, folder):
    from tests.conftest import data_root

    data = f"{data_root()}/{folder}"
    published = {name: header for header, name in exports.HEADERS.items()}
    paths = []
    for table in (READINGS, INSTRUMENT_LOG, POLLUTANTS):
        rows = read_table(spark, data, table)
        if table is POLLUTANTS:
            rows = rows.orderBy("line_no").coalesce(1)
        paths.append(str(tmp_path / table.name))
        rows.toDF(*[published.get(c, c) for c in rows.columns]).write.options(header=True, escape='"').csv(paths[-1])
    assert export_report(spark, *paths).collect() == questions.air_quality_report(spark, data).collect()
    assert exports.read_readings(spark, paths[0]).schema["received_at"].dataType == READINGS.schema["received_at"].dataType
    latest = exports.read_readings(spark, paths[0]).agg({"received_at": "max"}).first()[0]
    assert isinstance(latest, dt.datetime)
