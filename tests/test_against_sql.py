"""Every query that DuckDB SQL can state, compared with it on the sf0.01 tables."""

import pytest

from sensorframe.plans import anomaly, forecast, forecast_sql, questions, questions_sql, upsert
from sensorframe.streaming import ingest, joins
from tests.compare import assert_same_rows

q, s, f, fs = questions, questions_sql, forecast, forecast_sql

PAIRS = [
    (q.scan_readings, s.SCAN_READINGS_SQL),
    (q.scan_instrument_log, s.SCAN_INSTRUMENT_LOG_SQL),
    (q.scan_pollutants, s.SCAN_POLLUTANTS_SQL),
    (q.clean_readings, s.CLEAN_READINGS_SQL),
    (q.clean_readings_complete, s.CLEAN_READINGS_COMPLETE_SQL),
    (q.clean_instrument_log, s.CLEAN_INSTRUMENT_LOG_SQL),
    (q.clean_instrument_keyed, s.CLEAN_INSTRUMENT_KEYED_SQL),
    (q.instrument_key_conflicts, s.INSTRUMENT_KEY_CONFLICTS_SQL),
    (q.readings_rejects, s.READINGS_REJECTS_SQL),
    (q.instrument_log_rejects, s.INSTRUMENT_LOG_REJECTS_SQL),
    (q.pollutant_codes, s.POLLUTANT_CODES_SQL),
    (q.pollutant_thresholds, s.POLLUTANT_THRESHOLDS_SQL),
    (q.valid_readings_long, s.VALID_READINGS_LONG_SQL),
    (q.readings_long_table, s.READINGS_LONG_SQL),
    (q.calendar_features_readings, s.CALENDAR_FEATURES_READINGS_SQL),
    (q.band_labels, s.BAND_LABELS_SQL),
    (q.so2_mean_of_daily_means, s.SO2_MEAN_OF_DAILY_MEANS_SQL),
    (q.co_seasonal_means_station, s.CO_SEASONAL_MEANS_STATION_SQL),
    (q.o3_most_variable_hour, s.O3_MOST_VARIABLE_HOUR_SQL),
    (q.top_abnormal_station, s.TOP_ABNORMAL_STATION_SQL),
    (q.top_not_normal_station, s.TOP_NOT_NORMAL_STATION_SQL),
    (q.pm25_band_counts, s.PM25_BAND_COUNTS_SQL),
    (q.daily_station_means, s.DAILY_STATION_MEANS_SQL),
    (q.mean_of_daily_means_by_pollutant, s.MEAN_OF_DAILY_MEANS_BY_POLLUTANT_SQL),
    (q.seasonal_means_by_station, s.SEASONAL_MEANS_BY_STATION_SQL),
    (q.hourly_stddev_by_pollutant, s.HOURLY_STDDEV_BY_POLLUTANT_SQL),
    (q.most_variable_hour_by_pollutant, s.MOST_VARIABLE_HOUR_BY_POLLUTANT_SQL),
    (q.hourly_means_by_pollutant, s.HOURLY_MEANS_BY_POLLUTANT_SQL),
    (q.hourly_station_means, s.HOURLY_STATION_MEANS_SQL),
    (q.status_counts_by_station, s.STATUS_COUNTS_BY_STATION_SQL),
    (q.station_fault_ranking, s.STATION_FAULT_RANKING_SQL),
    (q.band_counts_by_pollutant, s.BAND_COUNTS_BY_POLLUTANT_SQL),
    (q.band_counts_by_station_month, s.BAND_COUNTS_BY_STATION_MONTH_SQL),
    (q.station_month_completeness, s.STATION_MONTH_COMPLETENESS_SQL),
    (q.exceedance_hours_by_station, s.EXCEEDANCE_HOURS_BY_STATION_SQL),
    (q.station_daily_quality, s.STATION_DAILY_QUALITY_SQL),
    (f.forecast_training_set, fs.FORECAST_TRAINING_SET_SQL),
    (f.forecast_feature_scaling, fs.FORECAST_FEATURE_SCALING_SQL),
    (f.forecast_models, fs.FORECAST_MODELS_SQL),
    (f.hourly_forecast, fs.HOURLY_FORECAST_SQL),
    (f.forecast_horizon_error, fs.FORECAST_HORIZON_ERROR_SQL),
    (f.forecast_horizon_hours, fs.FORECAST_HORIZON_HOURS_SQL),
    (f.forecast_job_coverage, fs.FORECAST_JOB_COVERAGE_SQL),
    (anomaly.status_training_set, fs.STATUS_TRAINING_SET_SQL),
    (anomaly.status_holdout_split, fs.STATUS_HOLDOUT_SPLIT_SQL),
    (anomaly.status_class_weights, fs.STATUS_CLASS_WEIGHTS_SQL),
    (anomaly.anomaly_horizon_hours, fs.ANOMALY_HORIZON_HOURS_SQL),
    (anomaly.item_status_rates, fs.ITEM_STATUS_RATES_SQL),
    (anomaly.instrument_fault_episodes, fs.INSTRUMENT_FAULT_EPISODES_SQL),
    (upsert.upsert_clean_readings, s.CLEAN_READINGS_SQL),
    (upsert.upsert_instrument_keyed, s.CLEAN_INSTRUMENT_KEYED_SQL),
    (ingest.stream_clean_readings, s.CLEAN_READINGS_SQL),
    (ingest.stream_instrument_keyed, s.CLEAN_INSTRUMENT_KEYED_SQL),
    (ingest.stream_status_counts_by_station, s.STATUS_COUNTS_BY_STATION_SQL),
    (joins.stream_pm25_band_counts, s.PM25_BAND_COUNTS_SQL),
    (joins.stream_hourly_station_means, s.STREAM_HOURLY_STATION_MEANS_SQL),
]


@pytest.mark.parametrize("query,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_query_matches_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", PAIRS[:36], ids=[p[0].__name__ for p in PAIRS[:36]])
def test_query_matches_sql_on_odd_rows(spark, query, sql):
    from tests.conftest import data_root

    odd = data_root().rstrip("/") + "/odd"
    assert_same_rows(query(spark, odd), odd, sql)
