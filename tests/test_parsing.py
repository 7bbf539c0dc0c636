"""Parsing of raw text: numbers, codes and naive timestamps."""

import datetime as dt

from pyspark.sql import functions as F

from sensorframe.functions import ceil_hour, floor_hour, format_timestamp, parse_code, parse_number, parse_timestamp
from sensorframe.functions.numeric import round_half_even


def _one(spark, expr, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"s {typ}")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_numbers(spark):
    got = _one(spark, parse_number, [" 5 ", "1e3", "209.0", "-1", "\t0.5", "1d", "NaN", "abc", "", "--", "n/a", "<LOD", None,
                                     "5\n", "Infinity", "+.5", "1.e5"])
    assert got == [5.0, 1000.0, 209.0, -1.0, 0.5, None, None, None, None, None, None, None, None, None, None, 0.5, 100000.0]


def test_codes(spark):
    got = _one(spark, parse_code, [" 209 ", "30.0", "2O9", "\t0", "  9  ", "?", "null", "1.5", "", "99999999999"])
    assert got == [209, 30, None, 0, 9, None, None, None, None, None]


def test_timestamps(spark):
    got = _one(spark, parse_timestamp, [
        "2023-01-01 10:15:30", "2023-01-01 10:15", "2023-01-01T10:15:30", " 2023-01-01 10:15 ",
        "2023-02-30 00:00:00", "0000-00-00 00:00:00", "31/12/2022 24:00", "", None, "2023-01-01 10:15:30.5",
        "2023-01-01 10:15\n", "2023-1-01 10:15",
    ])
    assert got == [
        dt.datetime(2023, 1, 1, 10, 15, 30), dt.datetime(2023, 1, 1, 10, 15), dt.datetime(2023, 1, 1, 10, 15, 30),
        dt.datetime(2023, 1, 1, 10, 15), None, None, None, None, None, None, None, None,
    ]


def test_only_outer_spaces_and_tabs_are_skipped(spark):
    for parse, text in ((parse_number, "2.5"), (parse_code, "30.0"), (parse_code, "209"), (parse_timestamp, "2023-01-01 10:15")):
        padded = [" \t " + text + "\t \t", text + "\x0b", "\r" + text, "\u00a0" + text, text + "\x00", text[0] + " " + text[1:]]
        plain, *found = _one(spark, parse, [text, *padded])
        assert plain is not None and found == [plain, None, None, None, None, None]


def test_hours_ignore_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2023-03-12 02:30",)], "s string").select(parse_timestamp("s").alias("t"))
        row = df.select(floor_hour("t"), ceil_hour("t"), format_timestamp("t"), F.weekday("t")).first()
        assert row[0] == dt.datetime(2023, 3, 12, 2, 0)
        assert row[1] == dt.datetime(2023, 3, 12, 3, 0)
        assert row[2] == "2023-03-12 02:30:00"
        assert row[3] == 6
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_round_half_even_like_numpy(spark):
    got = _one(spark, lambda c: round_half_even(c, 2), [0.125, 0.005, 0.015], "double")
    assert got == [0.12, 0.0, 0.02]
