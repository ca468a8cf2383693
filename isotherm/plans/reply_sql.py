"""DuckDB SQL stating what the reply jobs return, over the same tables
registered as views under their names. Used to test the Spark jobs."""

_OBSERVATION_ENTRIES = """
WITH replies AS (
    SELECT * FROM observation_responses
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY requested_at) = 1
), usable AS (
    SELECT * FROM replies
    WHERE status = 200 AND coalesce(json_valid(body), false)
      AND json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY'
), entries AS (
    SELECT response_id, station_id, requested_at,
           unnest(from_json(json_extract(body, '$.results'),
                  '[{"date": "VARCHAR", "datatype": "VARCHAR", "value": "DOUBLE"}]')) AS e
    FROM usable
)
SELECT response_id, station_id, e.date AS date, e.datatype AS datatype, e.value AS value, requested_at
FROM entries
"""

_STATION_ENTRIES = """
WITH replies AS (
    SELECT * FROM station_responses
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY requested_at) = 1
), usable AS (
    SELECT * FROM replies
    WHERE status = 200 AND coalesce(json_valid(body), false)
      AND json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY'
), entries AS (
    SELECT response_id, requested_at,
           unnest(from_json(json_extract(body, '$.results'),
                  '[{"id": "VARCHAR", "name": "VARCHAR", "latitude": "DOUBLE",
                     "longitude": "DOUBLE", "elevation": "DOUBLE"}]')) AS e
    FROM usable
)
SELECT response_id, requested_at, e.id AS station_id, e.name AS station_name,
       e.latitude AS latitude, e.longitude AS longitude, e.elevation AS elevation
FROM entries
"""

_CATALOG = f"""
SELECT station_id, station_name, latitude, longitude, elevation
FROM ({_STATION_ENTRIES})
WHERE station_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY requested_at DESC, response_id DESC) = 1
"""

_LATEST_VALUES = f"""
SELECT station_id, date, datatype, value
FROM ({_OBSERVATION_ENTRIES})
WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, date, datatype
                           ORDER BY requested_at DESC, response_id DESC) = 1
"""

LOAD_OBSERVATIONS_SQL = _OBSERVATION_ENTRIES

LOAD_STATIONS_SQL = _STATION_ENTRIES

FIRST_25_STATIONS_SQL = f"SELECT * FROM ({_CATALOG}) ORDER BY station_id LIMIT 25"

OBSERVATIONS_CAPPED_AT_1000_SQL = f"""
SELECT station_id, date, datatype, value FROM ({_OBSERVATION_ENTRIES})
QUALIFY row_number() OVER (PARTITION BY station_id
                           ORDER BY date NULLS FIRST, datatype NULLS FIRST, value NULLS FIRST) <= 1000
"""

RECENT_30_DAYS_TO_2024_03_05_SQL = f"""
SELECT response_id, station_id, date, datatype, value FROM ({_OBSERVATION_ENTRIES})
WHERE try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE
      BETWEEN DATE '2024-03-05' - INTERVAL 30 DAY AND DATE '2024-03-05'
"""

TEMPERATURES_2024_02_10_TO_29_SQL = f"""
SELECT response_id, station_id, date, datatype, value FROM ({_OBSERVATION_ENTRIES})
WHERE try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE BETWEEN DATE '2024-02-10' AND DATE '2024-02-29'
  AND datatype IN ('TMAX', 'TMIN')
"""

REPLY_OUTCOMES_SQL = """
WITH s AS (
    SELECT * FROM station_responses
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY requested_at) = 1
), o AS (
    SELECT * FROM observation_responses
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY requested_at) = 1
), tagged AS (
    SELECT 'station' AS source, status, body FROM s
    UNION ALL
    SELECT 'observation' AS source, status, body FROM o
), judged AS (
    SELECT source, status,
           CASE WHEN status <> 200 THEN 'error'
                WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'unreadable'
                WHEN coalesce(json_type(body, '$.results') = 'ARRAY'
                              AND json_array_length(body, '$.results') > 0, false) THEN 'ok'
                ELSE 'empty' END AS outcome
    FROM tagged
)
SELECT source, status, outcome, count(*) AS reply_count FROM judged GROUP BY ALL
"""

VALUE_REVISIONS_SQL = f"""
WITH e AS (SELECT * FROM ({_OBSERVATION_ENTRIES}) WHERE value IS NOT NULL),
firsts AS (
    SELECT station_id, date, datatype, value AS first_value FROM e
    QUALIFY row_number() OVER (PARTITION BY station_id, date, datatype
                               ORDER BY requested_at, response_id) = 1
), lasts AS (
    SELECT station_id, date, datatype, value AS last_value FROM e
    QUALIFY row_number() OVER (PARTITION BY station_id, date, datatype
                               ORDER BY requested_at DESC, response_id DESC) = 1
), counts AS (
    SELECT station_id, date, datatype, count(DISTINCT value) AS value_count FROM e GROUP BY ALL
)
SELECT station_id, date, datatype, first_value, last_value, value_count
FROM counts JOIN firsts USING (station_id, date, datatype) JOIN lasts USING (station_id, date, datatype)
WHERE value_count >= 2
"""

DAILY_RANGE_SQL = f"""
WITH l AS ({_LATEST_VALUES})
SELECT station_id, date, tmax, tmin, tmax - tmin AS range FROM (
    SELECT station_id, date,
           max(value) FILTER (WHERE datatype = 'TMAX') AS tmax,
           max(value) FILTER (WHERE datatype = 'TMIN') AS tmin
    FROM l GROUP BY ALL)
WHERE tmax IS NOT NULL AND tmin IS NOT NULL
"""

REGIONAL_DAILY_MEANS_SQL = f"""
WITH l AS ({_LATEST_VALUES}),
c AS (
    SELECT station_id,
           CAST(trunc(latitude / 5) AS INTEGER) * 5 AS lat_grid,
           CAST(trunc(longitude / 5) AS INTEGER) * 5 AS long_grid
    FROM ({_CATALOG})
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
)
SELECT lat_grid, long_grid, date,
       avg(value) FILTER (WHERE datatype = 'TMAX') AS mean_tmax,
       avg(value) FILTER (WHERE datatype = 'TMIN') AS mean_tmin,
       count(DISTINCT station_id) AS stations
FROM l JOIN c USING (station_id)
WHERE datatype IN ('TMAX', 'TMIN')
GROUP BY ALL
"""

MISSING_STATION_DAYS_SQL = f"""
WITH replies AS (
    SELECT * FROM observation_responses
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY requested_at) = 1
), spans AS (
    SELECT station_id, min(TRY_CAST(start_date AS DATE)) AS lo, max(TRY_CAST(end_date AS DATE)) AS hi
    FROM replies WHERE status = 200 GROUP BY station_id
), expected_all AS (
    SELECT DISTINCT s.station_id, CAST(d.day AS DATE) AS day, t.datatype
    FROM spans s, generate_series(s.lo, s.hi, INTERVAL 1 DAY) AS d(day), (VALUES ('TMAX'), ('TMIN')) AS t(datatype)
), present AS (
    SELECT DISTINCT station_id, try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE AS day, datatype
    FROM ({_OBSERVATION_ENTRIES}) WHERE value IS NOT NULL
)
SELECT station_id, day, datatype FROM expected_all
EXCEPT
SELECT station_id, day, datatype FROM present
"""
