"""DuckDB SQL stating what the monitoring jobs return, over the raw tables."""

from __future__ import annotations

from sensorframe.plans import questions_sql as q

NEIGHBOUR_SENSOR_CHECK_SQL = f"""
WITH positions AS (
  SELECT station_code, arg_max(latitude, record_id) AS lat, arg_max(longitude, record_id) AS lon
  FROM ({q.CLEAN_READINGS_SQL}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1),
distances AS (
  SELECT a.station_code, b.station_code AS neighbour, round(2 * asin(sqrt(
    pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
    )), 12) AS distance
  FROM positions a JOIN positions b ON a.station_code <> b.station_code),
neighbours AS (
  SELECT station_code, neighbour FROM distances
  QUALIFY row_number() OVER (PARTITION BY station_code ORDER BY distance, neighbour) <= 5),
hourly AS MATERIALIZED ({q.HOURLY_STATION_MEANS_SQL}),
reference AS (
  SELECT n.station_code, h.pollutant, h.hour_ts, median(h.mean) AS mean
  FROM neighbours n JOIN hourly h ON h.station_code = n.neighbour GROUP BY 1, 2, 3)
SELECT h.pollutant, h.station_code, CAST(date_trunc('month', h.hour_ts) AS DATE) AS month, count(*) AS n_hours,
       avg(h.mean) AS station_mean, avg(r.mean) AS neighbour_mean
FROM hourly h JOIN reference r USING (pollutant, station_code, hour_ts) GROUP BY 1, 2, 3
"""

POLLUTANT_TRENDS_SQL = f"""
WITH monthly AS (
  SELECT pollutant, station_code, year(ts) AS y, month(ts) AS m, avg(value) AS mean
  FROM ({q.VALID_READINGS_LONG_SQL}) GROUP BY ALL),
pairs AS (
  SELECT a.pollutant, a.station_code, round_even((b.mean - a.mean) * 1e12, 0) / 1e12 AS change, b.y - a.y AS years
  FROM monthly a JOIN monthly b ON a.pollutant = b.pollutant AND a.station_code = b.station_code AND a.m = b.m AND a.y < b.y)
SELECT pollutant, station_code, median(change / years) AS slope, count(*) AS pairs,
       count(*) FILTER (change > 0) AS rising, count(*) FILTER (change < 0) AS falling
FROM pairs GROUP BY 1, 2
"""

# The first state is the valid readings of what both tables held in time; "early" rows are counted by record.
DAILY_MEAN_REVISIONS_SQL = f"""
WITH early AS (
  SELECT pollutant, station_code, CAST(ts AS DATE) AS day, count(*) AS n, avg(value) AS mean FROM (
    SELECT r.station_code, r.ts, p.pollutant, {q._VALUE_CASE} AS value
    FROM ({q.CLEAN_READINGS_SQL}) r
    JOIN ({q.CLEAN_INSTRUMENT_LOG_SQL}) l ON r.station_code = l.station_code AND r.ts = l.ts AND l.status = 0
    JOIN (SELECT item_name AS pollutant, item_code FROM ({q.POLLUTANT_CODES_SQL})) p ON l.item_code = p.item_code
    WHERE r.received_at < CAST(r.ts AS DATE) + INTERVAL 2 DAY AND l.received_at < CAST(r.ts AS DATE) + INTERVAL 2 DAY)
  WHERE value IS NOT NULL GROUP BY ALL)
SELECT pollutant, station_code, day, coalesce(e.n, 0) AS n_first, e.mean AS first_mean, f.n AS n_final, f.mean AS final_mean
FROM ({q.DAILY_STATION_MEANS_SQL}) f LEFT JOIN early e USING (pollutant, station_code, day)
WHERE f.n > coalesce(e.n, 0)
"""
