"""DuckDB SQL stating what the cleaning, lookup and question jobs return.

Each constant is a single statement over the raw tables registered as views
under their own names (``readings``, ``instrument_log``, ``pollutants``). The
statements follow the definitions literally - full-row ``DISTINCT`` for
copies, ``row_number`` for keep-first - so they check the Spark plans, which
take cheaper but equivalent routes.
"""

from __future__ import annotations

_BLANKS = "' ' || chr(9)"
_NUMERAL = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"
_DATETIME = "'[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?'"


def _number(col: str) -> str:
    t = f"trim({col}, {_BLANKS})"
    return f"(CASE WHEN regexp_full_match({t}, {_NUMERAL}) THEN CAST({t} AS DOUBLE) END)"


def _code(col: str) -> str:
    n = _number(col)
    return f"(CASE WHEN {n} = floor({n}) AND abs({n}) <= 2147483647 THEN CAST({n} AS INTEGER) END)"


def _timestamp(col: str) -> str:
    t = f"trim({col}, {_BLANKS})"
    return (
        f"(CASE WHEN regexp_full_match({t}, {_DATETIME}) THEN "
        f"try_strptime(replace({t}, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) END)"
    )


_VALUES = ["so2", "no2", "o3", "co", "pm10", "pm25"]
_NAMES = {"so2": "SO2", "no2": "NO2", "o3": "O3", "co": "CO", "pm10": "PM10", "pm25": "PM2.5"}

SCAN_READINGS_SQL = f"""
SELECT record_id, {_timestamp('measurement_date')} AS ts, {_code('station_code')} AS station_code,
       address, latitude, longitude,
       {', '.join(f"{_number(c)} AS {c}" for c in _VALUES)},
       received_at
FROM readings
"""

SCAN_INSTRUMENT_LOG_SQL = f"""
SELECT record_id, {_timestamp('measurement_date')} AS ts, {_code('station_code')} AS station_code,
       {_code('item_code')} AS item_code, {_code('instrument_status')} AS status, remarks, received_at
FROM instrument_log
"""

SCAN_POLLUTANTS_SQL = "SELECT line_no, item_name, item_code, unit, good, normal, bad FROM pollutants"

CLEAN_READINGS_SQL = f"""
SELECT DISTINCT * FROM ({SCAN_READINGS_SQL}) s WHERE ts IS NOT NULL AND station_code IS NOT NULL
"""

CLEAN_READINGS_COMPLETE_SQL = f"""
SELECT * FROM ({CLEAN_READINGS_SQL}) c WHERE {' AND '.join(f'{c} IS NOT NULL' for c in _VALUES)}
"""

CLEAN_INSTRUMENT_LOG_SQL = f"""
SELECT DISTINCT * FROM ({SCAN_INSTRUMENT_LOG_SQL}) s
WHERE ts IS NOT NULL AND station_code IS NOT NULL AND status IS NOT NULL
"""

POLLUTANT_CODES_SQL = """
SELECT item_name, arg_max(item_code, line_no) AS item_code FROM pollutants GROUP BY item_name
"""

POLLUTANT_THRESHOLDS_SQL = """
SELECT item_name, arg_min(good, line_no) AS good, arg_min(normal, line_no) AS normal,
       arg_min(bad, line_no) AS bad
FROM pollutants GROUP BY item_name
"""

_NAMES_BY_CODE = """
SELECT item_code, arg_max(item_name, first_line) AS pollutant FROM (
  SELECT item_name, arg_max(item_code, line_no) AS item_code, min(line_no) AS first_line
  FROM pollutants GROUP BY item_name) GROUP BY item_code
"""

CLEAN_INSTRUMENT_KEYED_SQL = f"""
SELECT k.ts, k.station_code, k.item_code, k.record_id, k.status, n.pollutant,
       date_trunc('hour', k.ts) AS hour_ts
FROM (
  SELECT *, row_number() OVER (PARTITION BY ts, station_code, item_code ORDER BY record_id) AS rn
  FROM ({SCAN_INSTRUMENT_LOG_SQL}) s
  WHERE ts IS NOT NULL AND station_code IS NOT NULL AND item_code IS NOT NULL AND status IS NOT NULL
) k LEFT JOIN ({_NAMES_BY_CODE}) n ON k.item_code = n.item_code
WHERE k.rn = 1
"""

INSTRUMENT_KEY_CONFLICTS_SQL = f"""
SELECT ts, station_code, item_code, count(DISTINCT record_id) AS n_records,
       list_sort(list_distinct(list(status))) AS statuses,
       arg_min(status, record_id) AS kept_status
FROM ({SCAN_INSTRUMENT_LOG_SQL}) s
WHERE ts IS NOT NULL AND station_code IS NOT NULL AND item_code IS NOT NULL AND status IS NOT NULL
GROUP BY ts, station_code, item_code
HAVING count(DISTINCT status) >= 2
"""

READINGS_REJECTS_SQL = """
SELECT record_id,
       CASE WHEN rn > 1 THEN 'copy' WHEN ts IS NULL THEN 'bad_date' ELSE 'bad_station' END AS reason,
       raw_date, raw_station
FROM (
  SELECT record_id, measurement_date AS raw_date, station_code AS raw_station, {ts} AS ts, {st} AS station_code,
         row_number() OVER (PARTITION BY record_id, measurement_date, station_code, address, latitude, longitude,
                            so2, no2, o3, co, pm10, pm25, received_at) AS rn
  FROM readings)
WHERE rn > 1 OR ts IS NULL OR station_code IS NULL
""".format(ts=_timestamp("measurement_date"), st=_code("station_code"))

INSTRUMENT_LOG_REJECTS_SQL = """
SELECT record_id,
       CASE WHEN rn > 1 THEN 'copy' WHEN ts IS NULL THEN 'bad_date'
            WHEN station_code IS NULL THEN 'bad_station' ELSE 'bad_status' END AS reason,
       raw_status
FROM (
  SELECT record_id, instrument_status AS raw_status, {ts} AS ts, {st} AS station_code, {ss} AS status,
         row_number() OVER (PARTITION BY record_id, measurement_date, station_code, item_code,
                            instrument_status, remarks, received_at) AS rn
  FROM instrument_log)
WHERE rn > 1 OR ts IS NULL OR station_code IS NULL OR status IS NULL
""".format(ts=_timestamp("measurement_date"), st=_code("station_code"), ss=_code("instrument_status"))

_VALUE_CASE = "CASE p.pollutant " + " ".join(f"WHEN '{_NAMES[c]}' THEN r.{c}" for c in _VALUES) + " END"

VALID_READINGS_LONG_SQL = f"""
SELECT r.record_id, r.station_code, r.ts, p.pollutant, {_VALUE_CASE} AS value
FROM ({CLEAN_READINGS_SQL}) r
JOIN ({CLEAN_INSTRUMENT_LOG_SQL}) l ON r.station_code = l.station_code AND r.ts = l.ts AND l.status = 0
JOIN (SELECT item_name AS pollutant, item_code FROM ({POLLUTANT_CODES_SQL})
      WHERE item_name IN ({', '.join(repr(v) for v in _NAMES.values())})) p ON l.item_code = p.item_code
WHERE {_VALUE_CASE} IS NOT NULL
"""

READINGS_LONG_SQL = f"""
SELECT record_id, station_code, ts, pollutant, value FROM (
  {' UNION ALL '.join(f"SELECT record_id, station_code, ts, '{_NAMES[c]}' AS pollutant, {c} AS value FROM ({CLEAN_READINGS_SQL})" for c in _VALUES)}
) WHERE value IS NOT NULL
"""


def _season(ts: str) -> str:
    return (f"CASE WHEN month({ts}) IN (12, 1, 2) THEN '1' WHEN month({ts}) IN (3, 4, 5) THEN '2' "
            f"WHEN month({ts}) IN (6, 7, 8) THEN '3' ELSE '4' END")


CALENDAR_FEATURES_READINGS_SQL = f"""
SELECT record_id, ts, CAST(hour(ts) AS INTEGER) AS hour, CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week,
       CAST(month(ts) AS INTEGER) AS month, {_season('ts')} AS season, CAST(ts AS DATE) AS day,
       date_trunc('hour', ts) AS hour_ts
FROM ({CLEAN_READINGS_SQL})
"""

_V = f"({VALID_READINGS_LONG_SQL})"


def _round(expr: str, digits: int) -> str:
    return f"(round_even(({expr}) * 1e{digits}, 0) / 1e{digits})"


def _exact_mean_rounded(col: str, digits: int) -> str:
    """Mean of ``col`` rounded half to even, in integer arithmetic on exact decimal sums."""
    total = f"CAST(sum(CAST({col} AS DECIMAL(20,10))) * 10000000000 AS HUGEINT)"
    den = f"(count({col}) * CAST(10 ** (10 - {digits}) AS HUGEINT))"
    q = f"fdiv({total}, {den})"
    r = f"({total} - {q} * {den})"
    k = f"(CASE WHEN 2 * {r} > {den} THEN {q} + 1 WHEN 2 * {r} < {den} THEN {q} ELSE {q} + ({q} % 2) END)"
    return f"(CAST({k} AS DOUBLE) / 1e{digits})"


SO2_MEAN_OF_DAILY_MEANS_SQL = f"""
SELECT coalesce({_round('avg(m)', 5)}, 0.0) AS q1 FROM (
  SELECT avg(value) AS m FROM {_V} WHERE pollutant = 'SO2' GROUP BY station_code, CAST(ts AS DATE))
"""

CO_SEASONAL_MEANS_STATION_SQL = f"""
WITH present AS (
  SELECT {_season('ts')} AS season, {_exact_mean_rounded('value', 5)} AS co_mean
  FROM {_V} WHERE pollutant = 'CO' AND station_code = 209 GROUP BY 1)
SELECT season, co_mean FROM present
UNION ALL
SELECT s AS season, 0.0 AS co_mean FROM (VALUES ('1'), ('2'), ('3'), ('4')) t(s)
WHERE NOT EXISTS (SELECT 1 FROM present)
"""

O3_MOST_VARIABLE_HOUR_SQL = f"""
SELECT coalesce((SELECT h FROM (
  SELECT CAST(hour(ts) AS INTEGER) AS h, stddev_samp(value) AS sd FROM {_V} WHERE pollutant = 'O3' GROUP BY 1)
  WHERE sd IS NOT NULL ORDER BY sd DESC, h LIMIT 1), 0) AS hour
"""


def _top_station(where: str) -> str:
    return f"""
SELECT b.station_code, b.n FROM (SELECT 1 AS one) o LEFT JOIN (
  SELECT station_code, count(*) AS n FROM ({CLEAN_INSTRUMENT_LOG_SQL}) WHERE {where}
  GROUP BY station_code ORDER BY n DESC, station_code LIMIT 1) b ON true
"""


TOP_ABNORMAL_STATION_SQL = _top_station("status = 9")
TOP_NOT_NORMAL_STATION_SQL = _top_station("status <> 0")

_BAND_CASE = ("CASE WHEN value <= good THEN 'Good' WHEN value <= normal THEN 'Normal' "
              "WHEN value <= bad THEN 'Bad' ELSE 'Very bad' END")

BAND_LABELS_SQL = f"""
SELECT v.record_id, v.station_code, v.ts, v.pollutant, v.value,
       {_BAND_CASE.replace('value', 'v.value')} AS band
FROM {_V} v JOIN ({POLLUTANT_THRESHOLDS_SQL}) t ON v.pollutant = t.item_name
"""

_BANDS_VALUES = "(VALUES ('Good'), ('Normal'), ('Bad'), ('Very bad')) b(band)"

PM25_BAND_COUNTS_SQL = f"""
SELECT b.band, coalesce(c.n, 0) AS n FROM {_BANDS_VALUES}
LEFT JOIN (SELECT band, count(*) AS n FROM ({BAND_LABELS_SQL}) WHERE pollutant = 'PM2.5' GROUP BY band) c
ON b.band = c.band
"""

DAILY_STATION_MEANS_SQL = f"""
SELECT pollutant, station_code, CAST(ts AS DATE) AS day, avg(value) AS mean, count(*) AS n
FROM {_V} GROUP BY 1, 2, 3
"""

_SIX = "(VALUES " + ", ".join(f"('{n}')" for n in _NAMES.values()) + ") six(pollutant)"

MEAN_OF_DAILY_MEANS_BY_POLLUTANT_SQL = f"""
SELECT six.pollutant, coalesce({_round('d.value', 5)}, 0.0) AS value, coalesce(d.n_days, 0) AS n_days
FROM {_SIX} LEFT JOIN (
  SELECT pollutant, avg(mean) AS value, count(*) AS n_days FROM ({DAILY_STATION_MEANS_SQL}) GROUP BY 1
) d ON six.pollutant = d.pollutant
"""

SEASONAL_MEANS_BY_STATION_SQL = f"""
SELECT pollutant, station_code, {_season('ts')} AS season, {_exact_mean_rounded('value', 5)} AS mean, count(*) AS n
FROM {_V} GROUP BY 1, 2, 3
"""

HOURLY_STDDEV_BY_POLLUTANT_SQL = f"""
SELECT pollutant, CAST(hour(ts) AS INTEGER) AS hour, stddev_samp(value) AS sd, count(*) AS n
FROM {_V} GROUP BY 1, 2
"""

HOURLY_MEANS_BY_POLLUTANT_SQL = f"""
SELECT pollutant, CAST(hour(ts) AS INTEGER) AS hour, avg(value) AS mean, count(*) AS n
FROM {_V} GROUP BY 1, 2
"""

HOURLY_STATION_MEANS_SQL = f"""
SELECT pollutant, station_code, date_trunc('hour', ts) AS hour_ts, avg(value) AS mean, count(*) AS n
FROM {_V} GROUP BY 1, 2, 3
"""

MOST_VARIABLE_HOUR_BY_POLLUTANT_SQL = f"""
SELECT six.pollutant, coalesce(b.hour, 0) AS hour, b.sd FROM {_SIX} LEFT JOIN (
  SELECT pollutant, hour, sd FROM (
    SELECT pollutant, hour, sd, row_number() OVER (PARTITION BY pollutant ORDER BY sd DESC, hour) AS rn
    FROM ({HOURLY_STDDEV_BY_POLLUTANT_SQL}) WHERE sd IS NOT NULL) WHERE rn = 1
) b ON six.pollutant = b.pollutant
"""

STATUS_COUNTS_BY_STATION_SQL = f"""
SELECT station_code, status, count(*) AS n FROM ({CLEAN_INSTRUMENT_LOG_SQL}) GROUP BY 1, 2
"""

STATION_FAULT_RANKING_SQL = f"""
SELECT station_code, n_rows, n_abnormal, n_not_normal,
       CAST(row_number() OVER (ORDER BY n_abnormal DESC, station_code) AS INTEGER) AS rank_abnormal,
       CAST(row_number() OVER (ORDER BY n_not_normal DESC, station_code) AS INTEGER) AS rank_not_normal
FROM (SELECT station_code, count(*) AS n_rows, count(*) FILTER (WHERE status = 9) AS n_abnormal,
             count(*) FILTER (WHERE status <> 0) AS n_not_normal
      FROM ({CLEAN_INSTRUMENT_LOG_SQL}) GROUP BY 1)
"""

BAND_COUNTS_BY_POLLUTANT_SQL = f"""
SELECT e.pollutant, b.band, coalesce(c.n, 0) AS n
FROM (SELECT c.item_name AS pollutant FROM ({POLLUTANT_CODES_SQL}) c JOIN ({POLLUTANT_THRESHOLDS_SQL}) t
      ON c.item_name = t.item_name WHERE c.item_name IN ({', '.join(repr(v) for v in _NAMES.values())})) e
CROSS JOIN {_BANDS_VALUES}
LEFT JOIN (SELECT pollutant, band, count(*) AS n FROM ({BAND_LABELS_SQL}) GROUP BY 1, 2) c
ON c.pollutant = e.pollutant AND c.band = b.band
"""

BAND_COUNTS_BY_STATION_MONTH_SQL = f"""
SELECT pollutant, station_code, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       band, count(*) AS n
FROM ({BAND_LABELS_SQL}) GROUP BY 1, 2, 3, 4, 5
"""

_ON_TIME = "received_at <= ts + INTERVAL 48 HOUR"

STREAM_HOURLY_STATION_MEANS_SQL = f"""
SELECT pollutant, station_code, date_trunc('hour', ts) AS hour_ts, avg(value) AS mean, count(*) AS n FROM (
  SELECT r.record_id, r.station_code, r.ts, p.pollutant, {_VALUE_CASE} AS value
  FROM (SELECT * FROM ({CLEAN_READINGS_SQL}) WHERE {_ON_TIME}) r
  JOIN (SELECT * FROM ({CLEAN_INSTRUMENT_LOG_SQL}) WHERE {_ON_TIME}) l
    ON r.station_code = l.station_code AND r.ts = l.ts AND l.status = 0
  JOIN (SELECT item_name AS pollutant, item_code FROM ({POLLUTANT_CODES_SQL})
        WHERE item_name IN ({', '.join(repr(v) for v in _NAMES.values())})) p ON l.item_code = p.item_code
  WHERE {_VALUE_CASE} IS NOT NULL)
GROUP BY 1, 2, 3
"""

STATION_MONTH_COMPLETENESS_SQL = f"""
SELECT station_code, CAST(year(h) AS INTEGER) AS year, CAST(month(h) AS INTEGER) AS month, sum(rows) AS n_rows,
       count(*) AS hours_reported, CAST(day(last_day(min(h))) * 24 AS BIGINT) AS hours_in_month,
       count(*) / (day(last_day(min(h))) * 24) AS completeness
FROM (SELECT station_code, date_trunc('hour', ts) AS h, count(*) AS rows FROM ({CLEAN_READINGS_SQL}) GROUP BY 1, 2)
GROUP BY 1, 2, 3
"""

EXCEEDANCE_HOURS_BY_STATION_SQL = f"""
SELECT h.pollutant, h.station_code, CAST(year(h.hour_ts) AS INTEGER) AS year, CAST(month(h.hour_ts) AS INTEGER) AS month,
       count(*) AS hours, max(h.mean) AS max_mean
FROM ({HOURLY_STATION_MEANS_SQL}) h JOIN ({POLLUTANT_THRESHOLDS_SQL}) t ON h.pollutant = t.item_name
WHERE h.mean > t.bad
GROUP BY 1, 2, 3, 4
"""

STATION_DAILY_QUALITY_SQL = f"""
WITH levels AS (
  SELECT d.station_code, d.day, d.pollutant, CASE WHEN d.mean <= t.good + 1e-9 THEN 1
    WHEN d.mean <= t.normal + 1e-9 THEN 2 WHEN d.mean <= t.bad + 1e-9 THEN 3 ELSE 4 END AS level
  FROM ({DAILY_STATION_MEANS_SQL}) d JOIN ({POLLUTANT_THRESHOLDS_SQL}) t ON t.item_name = d.pollutant
), worst AS (SELECT *, max(level) OVER (PARTITION BY station_code, day) AS top FROM levels)
SELECT station_code, day, ['Good', 'Normal', 'Bad', 'Very bad'][any_value(top)] AS band,
  list(pollutant ORDER BY pollutant) FILTER (level = top) AS worst_pollutants,
  CAST(count(*) AS INTEGER) AS n_pollutants
FROM worst GROUP BY 1, 2
"""
