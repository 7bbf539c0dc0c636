"""Answers on unusual but legal input: huge and long values, ties, changed and odd files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sensorframe.functions.numeric import round_mean_half_even
from sensorframe.operators import stats
from sensorframe.sources.tables import POLLUTANTS, files_state, read_table

SCHEMA = "pollutant string, station_code int, ts timestamp_ntz, value double"


def valid(spark, values):
    """Readings (hour, value) of one station on one day."""
    return spark.createDataFrame([("O3", 1, dt.datetime(2023, 1, 1, h, m), v) for m, (h, v) in enumerate(values)], SCHEMA)


def test_means_of_huge_and_long_values(spark):
    rows = valid(spark, [(1, 1e12), (1, 3e12)])
    assert stats.mean_of_daily_means(rows, "O3").first()[0] == 2e12
    assert stats.mean_of_daily_means(valid(spark, [(1, 0.123456789012)]), "O3").first()[0] == 0.12346


def test_mean_on_a_tie_rounds_to_even(spark):
    means = spark.createDataFrame([(0.000005,), (0.000015,), (0.1 + 0.2 - 0.299995,), (0.000025,)], "m double")
    assert [r[0] for r in means.select(round_mean_half_even(F.col("m"), 5)).collect()] == [0.0, 0.00002, 0.0, 0.00002]


def test_equal_deviations_go_to_the_earliest_hour(spark):
    values = [0.1, 0.7, 0.35, 0.9, 0.2, 0.05]
    for order in (values, values[::-1], sorted(values)):
        rows = valid(spark, [(1, v) for v in order] + [(2, v) for v in values])
        assert stats.most_variable_hour(rows.coalesce(1), "O3").first()[0] == 1


def test_column_names_extra_and_missing_columns(spark, tmp_path):
    rows = spark.createDataFrame([(1, "CO", 5, "ppm", 1.0, 2.0, 3.0, "x")],
                                 "line_no int, ` item_name ` string, item_code int, unit string, good double, "
                                 "normal double, `bad ` double, `a.b` string")
    rows.write.parquet(f"{tmp_path}/pollutants.parquet")
    got = read_table(spark, str(tmp_path), POLLUTANTS)
    assert got.columns == [*POLLUTANTS.schema.names, "a.b"] and got.first()["item_name"] == "CO"
    before = files_state(spark, str(tmp_path), POLLUTANTS)
    rows.drop("good").write.mode("overwrite").parquet(f"{tmp_path}/pollutants.parquet")
    assert files_state(spark, str(tmp_path), POLLUTANTS) != before
    with pytest.raises(ValueError, match="good"):
        read_table(spark, str(tmp_path), POLLUTANTS)
