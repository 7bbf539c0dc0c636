"""DuckDB SQL stating what the forecast-input and classifier-input jobs return.

Same conventions as :mod:`sensorframe.plans.questions_sql`: single statements
over the raw tables registered under their own names.
"""

from __future__ import annotations

from sensorframe.plans.questions_sql import CLEAN_INSTRUMENT_KEYED_SQL, CLEAN_READINGS_COMPLETE_SQL

_NAMES = {"SO2": "so2", "NO2": "no2", "O3": "o3", "CO": "co", "PM10": "pm10", "PM2.5": "pm25"}
_Y = "CASE j.pollutant " + " ".join(f"WHEN '{n}' THEN r.{c}" for n, c in _NAMES.items()) + " END"
_KNOWN = ", ".join(f"'{n}'" for n in _NAMES)


def _calendar(ts: str) -> str:
    return (f"CAST(hour({ts}) AS INTEGER) AS hour, CAST(isodow({ts}) - 1 AS INTEGER) AS day_of_week, "
            f"CAST(month({ts}) AS INTEGER) AS month")


FORECAST_TRAINING_SET_SQL = f"""
SELECT CAST(j.station_code AS INTEGER) AS station_code, r.record_id, r.ts, {_calendar('r.ts')}, {_Y} AS y
FROM forecast_jobs j JOIN ({CLEAN_READINGS_COMPLETE_SQL}) r ON r.station_code = j.station_code
WHERE j.pollutant IN ({_KNOWN})
"""

FORECAST_FEATURE_SCALING_SQL = f"""
SELECT station_code, count(*) AS n,
       avg(hour) AS mean_hour, CASE WHEN stddev_pop(hour) > 0 THEN stddev_pop(hour) ELSE 1.0 END AS scale_hour,
       avg(day_of_week) AS mean_day_of_week,
       CASE WHEN stddev_pop(day_of_week) > 0 THEN stddev_pop(day_of_week) ELSE 1.0 END AS scale_day_of_week,
       avg(month) AS mean_month, CASE WHEN stddev_pop(month) > 0 THEN stddev_pop(month) ELSE 1.0 END AS scale_month
FROM ({FORECAST_TRAINING_SET_SQL}) GROUP BY station_code
"""


def _hours(start: str, end: str) -> str:
    return f"unnest(CASE WHEN {start} <= {end} THEN generate_series({start}, {end}, INTERVAL 1 HOUR) ELSE [] END)"


FORECAST_HORIZON_HOURS_SQL = f"""
SELECT station_code, ts, strftime(ts, '%Y-%m-%d %H:%M:%S') AS ts_text FROM (
  SELECT CAST(station_code AS INTEGER) AS station_code, {_hours('start_ts', 'end_ts')} AS ts FROM forecast_jobs)
"""

FORECAST_JOB_COVERAGE_SQL = f"""
SELECT CAST(j.station_code AS INTEGER) AS station_code, j.pollutant,
       coalesce(h.n, 0) AS horizon_hours, coalesce(r.n, 0) AS history_rows,
       j.pollutant IN ({_KNOWN}) AS known_pollutant,
       (j.pollutant NOT IN ({_KNOWN})) OR coalesce(r.n, 0) = 0 AS fallback
FROM forecast_jobs j
LEFT JOIN (SELECT station_code, count(*) AS n FROM ({FORECAST_HORIZON_HOURS_SQL}) GROUP BY 1) h
  ON h.station_code = j.station_code
LEFT JOIN (SELECT station_code, count(*) AS n FROM ({CLEAN_READINGS_COMPLETE_SQL}) GROUP BY 1) r
  ON r.station_code = j.station_code
"""

STATUS_TRAINING_SET_SQL = f"""
SELECT ts, station_code, item_code, {_calendar('ts')}, status FROM ({CLEAN_INSTRUMENT_KEYED_SQL})
"""

# The holdout hash: first 8 hex digits of md5('42|ts|station|item') against 20% of 2^32.
STATUS_HOLDOUT_SPLIT_SQL = f"""
SELECT ts, station_code, item_code,
       CASE WHEN CAST(('0x' || substr(md5('42|' || CAST(ts AS VARCHAR) || '|' || CAST(station_code AS VARCHAR)
                 || '|' || CAST(item_code AS VARCHAR)), 1, 8)) AS BIGINT) < 858993459 THEN 'test' ELSE 'train' END AS part
FROM ({STATUS_TRAINING_SET_SQL})
"""

STATUS_CLASS_WEIGHTS_SQL = f"""
SELECT status, n, sum(n) OVER () / (count(*) OVER () * n) AS weight FROM (
  SELECT status, count(*) AS n FROM ({STATUS_TRAINING_SET_SQL}) GROUP BY status)
"""

ANOMALY_HORIZON_HOURS_SQL = f"""
SELECT station_code, ts, strftime(ts, '%Y-%m-%d %H:%M:%S') AS ts_text, {_calendar('ts')} FROM (
  SELECT CAST(station_code AS INTEGER) AS station_code,
         {_hours("date_trunc('hour', start_ts)",
                 "CASE WHEN date_trunc('hour', end_ts) = end_ts THEN end_ts ELSE date_trunc('hour', end_ts) + INTERVAL 1 HOUR END")} AS ts
  FROM anomaly_jobs)
"""

ITEM_STATUS_RATES_SQL = f"""
SELECT station_code, item_code, max(pollutant) AS pollutant, count(*) AS n,
       count(*) FILTER (WHERE status <> 0) AS n_not_normal, count(*) FILTER (WHERE status = 9) AS n_abnormal,
       (count(*) FILTER (WHERE status <> 0)) / count(*) AS rate
FROM ({CLEAN_INSTRUMENT_KEYED_SQL}) GROUP BY station_code, item_code
"""


def _model_sql() -> str:
    """Per-job coefficients of the minimum-norm standardised fit, written with DuckDB aggregates.

    Same closed form as :mod:`sensorframe.operators.regression`: correlation
    matrix R (zero rows for constant features), b = cov(x, y) / sd(x), and
    the Cayley-Hamilton pseudo-inverse by rank.
    """
    xs = ["hour", "day_of_week", "month"]
    pairs = [(0, 1), (0, 2), (1, 2)]
    moments = ", ".join(
        [f"avg({x}) AS mean{i}, var_pop({x}) AS var{i}, covar_pop({x}, y) AS cy{i}" for i, x in enumerate(xs)]
        + [f"covar_pop({xs[i]}, {xs[j]}) AS c{i}{j}" for i, j in pairs]
    )
    sd = ", ".join(f"sqrt(greatest(var{i}, 0)) AS sd{i}" for i in range(3))
    diag = [f"CASE WHEN sd{i} > 0 THEN 1.0 ELSE 0.0 END AS r{i}{i}" for i in range(3)]
    off = [f"CASE WHEN sd{i} > 0 AND sd{j} > 0 THEN c{i}{j} / (sd{i} * sd{j}) ELSE 0.0 END AS r{i}{j}" for i, j in pairs]
    bs = [f"CASE WHEN sd{i} > 0 THEN cy{i} / sd{i} ELSE 0.0 END AS b{i}" for i in range(3)]

    def r(i, j):
        return f"r{min(i, j)}{max(i, j)}"

    rb = ", ".join(f"({' + '.join(f'{r(i, k)} * b{k}' for k in range(3))}) AS rb{i}" for i in range(3))
    rrb = ", ".join(f"({' + '.join(f'{r(i, k)} * rb{k}' for k in range(3))}) AS rrb{i}" for i in range(3))
    e1 = "r00 + r11 + r22"
    e2 = "(r00 * r11 - r01 * r01) + (r00 * r22 - r02 * r02) + (r11 * r22 - r12 * r12)"
    e3 = ("r00 * (r11 * r22 - r12 * r12) - r01 * (r01 * r22 - r12 * r02) + r02 * (r01 * r12 - r11 * r02)")
    w = ", ".join(
        f"CASE WHEN e3 > 1e-12 THEN (rrb{i} - e1 * rb{i} + e2 * b{i}) / e3 WHEN e2 > 1e-12 THEN (e1 * b{i} - rb{i}) / e2 "
        f"WHEN e1 > 1e-12 THEN b{i} / e1 ELSE 0.0 END AS w{i}"
        for i in range(3)
    )
    coef = ", ".join(f"CASE WHEN sd{i} > 0 THEN w{i} / sd{i} ELSE 0.0 END AS b_{x}" for i, x in enumerate(xs))
    intercept = "mean_y - (" + " + ".join(f"b_{x} * mean{i}" for i, x in enumerate(xs)) + ")"
    training = FORECAST_TRAINING_SET_SQL.replace(
        "SELECT CAST(j.station_code AS INTEGER) AS station_code,", "SELECT CAST(j.station_code AS INTEGER) AS station_code, j.pollutant,"
    )
    return f"""
SELECT station_code, pollutant, n, {intercept} AS intercept, b_hour, b_day_of_week, b_month FROM (
 SELECT *, {coef} FROM (
  SELECT *, {w} FROM (
   SELECT *, {e1} AS e1, {e2} AS e2, {e3} AS e3 FROM (
    SELECT *, {rrb} FROM (
     SELECT *, {rb} FROM (
      SELECT station_code, pollutant, n, mean_y, mean0, mean1, mean2, sd0, sd1, sd2, {', '.join(diag + off + bs)} FROM (
       SELECT *, {sd} FROM (
        SELECT station_code, pollutant, count(*) AS n, avg(y) AS mean_y, {moments}
        FROM ({training}) GROUP BY station_code, pollutant))))))))
"""


FORECAST_MODELS_SQL = _model_sql()

HOURLY_FORECAST_SQL = f"""
SELECT h.station_code, h.ts,
       CASE WHEN m.intercept IS NULL THEN 0.0 ELSE
         round_even(greatest(m.intercept + m.b_hour * hour(h.ts) + m.b_day_of_week * (isodow(h.ts) - 1)
                             + m.b_month * month(h.ts), 0.0) * 100, 0) / 100 END AS forecast
FROM ({FORECAST_HORIZON_HOURS_SQL}) h LEFT JOIN ({FORECAST_MODELS_SQL}) m ON h.station_code = m.station_code
"""

_ACTUAL = f"""
SELECT CAST(j.station_code AS INTEGER) AS station_code, r.ts, {_Y} AS y
FROM forecast_jobs j JOIN ({CLEAN_READINGS_COMPLETE_SQL}) r ON r.station_code = j.station_code
WHERE j.pollutant IN ({_KNOWN})
"""

FORECAST_HORIZON_ERROR_SQL = f"""
SELECT f.station_code, count(*) AS n, avg(abs(f.forecast - a.y)) AS mae, sqrt(avg((f.forecast - a.y) ^ 2)) AS rmse,
       avg(a.y) AS mean_actual, avg(f.forecast) AS mean_forecast
FROM ({HOURLY_FORECAST_SQL}) f JOIN ({_ACTUAL}) a ON f.station_code = a.station_code AND f.ts = a.ts
GROUP BY f.station_code
"""

INSTRUMENT_FAULT_EPISODES_SQL = f"""
WITH bad AS (
  SELECT station_code, item_code, hour_ts, status, pollutant FROM ({CLEAN_INSTRUMENT_KEYED_SQL}) WHERE status <> 0),
hours AS (
  SELECT station_code, item_code, hour_ts, max(pollutant) AS pollutant FROM bad GROUP BY 1, 2, 3),
islands AS (
  SELECT *, date_diff('hour', TIMESTAMP '1970-01-01 00:00:00', hour_ts)
            - row_number() OVER (PARTITION BY station_code, item_code ORDER BY hour_ts) AS run FROM hours),
runs AS (
  SELECT station_code, item_code, run, max(pollutant) AS pollutant, min(hour_ts) AS start_hour,
         max(hour_ts) AS end_hour, count(*) AS hours FROM islands GROUP BY 1, 2, 3),
counts AS (
  SELECT b.station_code, b.item_code, i.run, b.status, count(*) AS n
  FROM bad b JOIN islands i ON b.station_code = i.station_code AND b.item_code = i.item_code AND b.hour_ts = i.hour_ts
  GROUP BY 1, 2, 3, 4),
dominant AS (
  SELECT station_code, item_code, run, sum(n) AS n_records,
         arg_max(status, n * 1000 - status) AS dominant_status FROM counts GROUP BY 1, 2, 3)
SELECT r.station_code, r.item_code, r.pollutant, r.start_hour, r.end_hour, r.hours, d.n_records, d.dominant_status
FROM runs r JOIN dominant d ON r.station_code = d.station_code AND r.item_code = d.item_code AND r.run = d.run
"""
