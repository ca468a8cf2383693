"""DuckDB SQL stating what topic jobs return, over the same tables
registered as views under their names. Used to test the Spark jobs."""

from isotherm.plans.reply_sql import LOAD_STATIONS_SQL

PARTITION_OFFSET_SUMMARY_SQL = """
WITH per_offset AS (
    SELECT "partition", "offset", count(*) AS stored,
           max(CASE WHEN "value" IS NULL THEN 1 ELSE 0 END) AS null_payload,
           min("timestamp") AS first_ts, max("timestamp") AS last_ts
    FROM reading_messages GROUP BY "partition", "offset"
)
SELECT "partition", count(*) AS message_count, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       sum(stored) - count(*) AS repeated_rows,
       min(first_ts) AS first_arrival, max(last_ts) AS last_arrival,
       sum(null_payload) AS null_payloads
FROM per_offset GROUP BY "partition"
"""

# One decoded reading per message: fields of the wrong JSON type are null,
# payloads that are not one JSON object give all-null fields, and the event
# time is the ISO-8601 observation date (no zone meaning UTC).
_READINGS = r"""
WITH msgs AS (
    SELECT * FROM reading_messages
    QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "timestamp") = 1
), txt AS (
    SELECT "partition", "offset", "timestamp" AS arrived_at, TRY(decode("value")) AS raw FROM msgs
), valid AS (
    SELECT *, CASE WHEN coalesce(json_valid(raw), false) THEN raw END AS v FROM txt
), obj AS (
    SELECT *, coalesce(json_type(v) = 'OBJECT', false) AS is_object,
           CASE WHEN json_type(v) = 'OBJECT' THEN v END AS t
    FROM valid
), fields AS (
    SELECT "partition", "offset", arrived_at, is_object,
        CASE WHEN is_object AND json_type(t, '$.station_id') = 'VARCHAR'
             THEN json_extract_string(t, '$.station_id') END AS station_id,
        CASE WHEN is_object AND json_type(t, '$.station_name') = 'VARCHAR'
             THEN json_extract_string(t, '$.station_name') END AS station_name,
        CASE WHEN is_object AND json_type(t, '$.station_location.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             THEN CAST(json_extract(t, '$.station_location.latitude') AS DOUBLE) END AS latitude,
        CASE WHEN is_object AND json_type(t, '$.station_location.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             THEN CAST(json_extract(t, '$.station_location.longitude') AS DOUBLE) END AS longitude,
        CASE WHEN is_object AND json_type(t, '$.date') = 'VARCHAR'
             THEN json_extract_string(t, '$.date') END AS date,
        CASE WHEN is_object AND json_type(t, '$.type') = 'VARCHAR'
             THEN json_extract_string(t, '$.type') END AS type,
        CASE WHEN is_object AND json_type(t, '$.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             THEN CAST(json_extract(t, '$.value') AS DOUBLE) END AS value
    FROM obj
)
SELECT *,
    CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}')
             THEN TRY_CAST(date || 'T00:00:00Z' AS TIMESTAMPTZ)
         WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
             THEN TRY_CAST(date AS TIMESTAMPTZ)
         WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
             THEN TRY_CAST(date || 'Z' AS TIMESTAMPTZ)
    END AS event_time
FROM fields
"""


def _window(seconds: int) -> str:
    return (
        f"to_timestamp(floor(epoch_us(event_time) / {seconds * 1_000_000}) * {seconds}) AS window_start, "
        f"to_timestamp(floor(epoch_us(event_time) / {seconds * 1_000_000}) * {seconds} + {seconds}) AS window_end"
    )


def _station_windows(seconds: int) -> str:
    return f"""
SELECT {_window(seconds)}, station_id, station_name,
       avg(value) AS avg_temp, max(value) AS max_temp, min(value) AS min_temp, count(*) AS reading_count
FROM ({_READINGS}) WHERE event_time IS NOT NULL
GROUP BY ALL
"""


STATION_5_MINUTE_STATS_SQL = _station_windows(300)

STATION_HOURLY_STATS_SQL = _station_windows(3600)

STATION_5_MINUTE_STATS_BY_TYPE_SQL = f"""
SELECT {_window(300)}, station_id, station_name,
       avg(value) AS avg_temp, max(value) AS max_temp, min(value) AS min_temp, count(*) AS reading_count, type
FROM ({_READINGS}) WHERE event_time IS NOT NULL
GROUP BY ALL
"""


def _cell(col: str, floor: bool) -> str:
    snap = "floor" if floor else "trunc"
    return f"CASE WHEN NOT isnan({col}) THEN CAST({snap}({col} / 5) AS INTEGER) * 5 END"


def _regional(floor: bool) -> str:
    return f"""
SELECT {_window(300)}, {_cell('latitude', floor)} AS lat_grid, {_cell('longitude', floor)} AS long_grid,
       avg(value) AS region_avg_temp, count(*) AS station_count
FROM ({_READINGS}) WHERE event_time IS NOT NULL
GROUP BY ALL
"""


CELL_5_MINUTE_STATS_SQL = _regional(floor=False)

CELL_5_MINUTE_STATS_BY_TYPE_SQL = f"""
SELECT {_window(300)}, {_cell('latitude', False)} AS lat_grid, {_cell('longitude', False)} AS long_grid,
       avg(value) AS region_avg_temp, count(*) AS station_count, type
FROM ({_READINGS}) WHERE event_time IS NOT NULL
GROUP BY ALL
"""

FLOOR_CELL_5_MINUTE_STATS_SQL = _regional(floor=True)

DAILY_STATION_EXTREMES_SQL = f"""
SELECT station_id, CAST(to_timestamp(floor(epoch(event_time) / 86400) * 86400) AS DATE) AS day,
       max(value) AS day_max, min(value) AS day_min, count(*) AS reading_count,
       min(event_time) AS first_reading, max(event_time) AS last_reading
FROM ({_READINGS})
WHERE station_id IS NOT NULL AND event_time IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
GROUP BY ALL
"""

ARRIVAL_DELAY_BY_HOUR_SQL = f"""
WITH d AS (
    SELECT station_id, event_time, (epoch_us(arrived_at) - epoch_us(event_time)) / 1e6 AS delay
    FROM ({_READINGS}) WHERE station_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT station_id, to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS hour_start,
       count(*) AS reading_count, avg(delay) AS avg_delay_seconds, max(delay) AS max_delay_seconds,
       count(*) FILTER (WHERE delay > 60) AS over_minute
FROM d GROUP BY ALL
"""

EVENT_TIMES_SQL = f"""
SELECT "partition", "offset", date, event_time FROM ({_READINGS})
"""

CELL_5_MINUTE_STATIONS_SQL = f"""
SELECT {_window(300)}, {_cell('latitude', False)} AS lat_grid, {_cell('longitude', False)} AS long_grid,
       avg(value) AS region_avg_temp, count(*) AS reading_count, count(DISTINCT station_id) AS distinct_stations
FROM ({_READINGS}) WHERE event_time IS NOT NULL
GROUP BY ALL
"""

STATION_5_MINUTE_STATS_IN_UNITS_SQL = f"""
SELECT window_start, window_end, station_id, station_name,
       avg_temp / 10 AS avg_c, max_temp / 10 AS max_c, min_temp / 10 AS min_c,
       avg_temp / 10 * 9 / 5 + 32 AS avg_f, max_temp / 10 * 9 / 5 + 32 AS max_f, min_temp / 10 * 9 / 5 + 32 AS min_f,
       reading_count
FROM ({STATION_5_MINUTE_STATS_SQL})
"""

_PLAUSIBLE = "value IS NOT NULL AND NOT isnan(value) AND value BETWEEN -900 AND 600"

TEN_HOTTEST_STATIONS_DAILY_SQL = f"""
WITH daily AS (
    SELECT CAST(to_timestamp(floor(epoch(event_time) / 86400) * 86400) AS DATE) AS day, station_id,
           max(value) AS day_max
    FROM ({_READINGS})
    WHERE station_id IS NOT NULL AND event_time IS NOT NULL AND {_PLAUSIBLE}
    GROUP BY ALL
)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY day_max DESC, station_id) AS INTEGER) AS rank,
       station_id, day_max
FROM daily
QUALIFY rank <= 10
"""

BASELINE_ANOMALIES_OVER_50_SQL = f"""
WITH r AS (
    SELECT "partition", "offset", station_id, event_time, value,
           10 * (25 - abs(latitude) / 3
                 + 5 * sin((floor((epoch(event_time) % 86400) / 3600) - 4) * pi() / 12)) AS expected
    FROM ({_READINGS})
    WHERE station_id IS NOT NULL AND event_time IS NOT NULL AND {_PLAUSIBLE} AND latitude IS NOT NULL
)
SELECT "partition", "offset", station_id, event_time, value, expected, value - expected AS anomaly
FROM r WHERE abs(value - expected) > 50
"""

STATION_DAY_COVERAGE_SQL = f"""
SELECT station_id, CAST(to_timestamp(floor(epoch(event_time) / 86400) * 86400) AS DATE) AS day,
       count(*) AS reading_count, count(DISTINCT floor(epoch(event_time) / 60)) AS active_minutes,
       count(DISTINCT floor(epoch(event_time) / 60)) / 1440.0 AS coverage
FROM ({_READINGS}) WHERE station_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
"""

RENAMED_STATIONS_SQL = f"""
SELECT station_id, list_sort(list(DISTINCT station_name)) AS names,
       count(DISTINCT station_name) AS name_count, count(*) AS message_count
FROM ({_READINGS}) WHERE station_id IS NOT NULL AND station_name IS NOT NULL
GROUP BY station_id HAVING count(DISTINCT station_name) >= 2
"""

REPORTING_SESSIONS_30_MINUTES_SQL = f"""
WITH r AS (
    SELECT station_id, event_time FROM ({_READINGS})
    WHERE station_id IS NOT NULL AND event_time IS NOT NULL
), flagged AS (
    SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                     OR event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session
    FROM r WINDOW w AS (PARTITION BY station_id ORDER BY event_time)
), numbered AS (
    SELECT *, sum(new_session) OVER (PARTITION BY station_id ORDER BY event_time
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
    FROM flagged
)
SELECT station_id, min(event_time) AS session_start, max(event_time) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS reading_count
FROM numbered GROUP BY station_id, session
"""

LATE_ROWS_PER_STATION_SQL = f"""
WITH r AS (
    SELECT station_id, event_time,
           max(event_time) OVER (ORDER BY arrived_at, "partition", "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 MINUTE AS wm
    FROM ({_READINGS}) WHERE event_time IS NOT NULL
), judged AS (
    SELECT *, coalesce(to_timestamp(floor(epoch_us(event_time) / 300000000) * 300 + 300) <= wm, false) AS late
    FROM r
)
SELECT station_id, count(*) AS reading_count, count(*) FILTER (WHERE late) AS late_count,
       max((epoch_us(wm) - epoch_us(event_time)) / 1e6) FILTER (WHERE late) AS max_lateness_seconds
FROM judged GROUP BY station_id
"""

FIRST_COPY_5_MINUTE_STATS_SQL = f"""
WITH firsts AS (
    SELECT * FROM ({_READINGS}) WHERE event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, event_time, type
                               ORDER BY arrived_at, "partition", "offset") = 1
)
SELECT {_window(300)}, station_id, station_name,
       avg(value) AS avg_temp, max(value) AS max_temp, min(value) AS min_temp, count(*) AS reading_count
FROM firsts GROUP BY ALL
"""


_NUMBER = "('DOUBLE', 'BIGINT', 'UBIGINT')"


def _wrong(path: str, types: str) -> str:
    return f"(json_type(t, '{path}') IS NOT NULL AND json_type(t, '{path}') <> 'NULL' AND json_type(t, '{path}') NOT IN {types})"


DECODED_READINGS_SQL = f"""
WITH r AS ({_READINGS}),
raw AS (
    SELECT "partition", "offset", t,
           CASE WHEN t IS NOT NULL AND json_type(t, '$.station_location.elevation') IN {_NUMBER}
                THEN CAST(json_extract(t, '$.station_location.elevation') AS DOUBLE) END AS elevation,
           CASE WHEN t IS NOT NULL AND json_type(t, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(t, '$.timestamp') AS BIGINT) END AS sent_at,
           t IS NULL
             OR {_wrong('$.station_id', "('VARCHAR')")} OR {_wrong('$.station_name', "('VARCHAR')")}
             OR {_wrong('$.date', "('VARCHAR')")} OR {_wrong('$.type', "('VARCHAR')")}
             OR {_wrong('$.value', _NUMBER)} OR {_wrong('$.timestamp', "('BIGINT', 'UBIGINT')")}
             OR (json_type(t, '$.timestamp') = 'UBIGINT'
                 AND TRY_CAST(json_extract(t, '$.timestamp') AS BIGINT) IS NULL)
             OR {_wrong('$.station_location', "('OBJECT')")}
             OR {_wrong('$.station_location.latitude', _NUMBER)}
             OR {_wrong('$.station_location.longitude', _NUMBER)}
             OR {_wrong('$.station_location.elevation', _NUMBER)} AS is_corrupt
    FROM (
        SELECT "partition", "offset",
               CASE WHEN coalesce(json_valid(v), false) AND json_type(v) = 'OBJECT' THEN v END AS t
        FROM (
            SELECT "partition", "offset",
                   CASE WHEN coalesce(json_valid(TRY(decode("value"))), false) THEN TRY(decode("value")) END AS v
            FROM reading_messages
            QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "timestamp") = 1
        )
    )
)
SELECT r."partition", r."offset", r.station_id, r.station_name, r.latitude, r.longitude, raw.elevation,
       r.date, r.type, r.value, raw.sent_at, raw.is_corrupt
FROM r JOIN raw USING ("partition", "offset")
"""



def _one_decimal(x: str) -> str:
    text = f"printf('%.1f', round({x}, 1))"
    return f"CASE WHEN {x} < 0 AND NOT starts_with({text}, '-') THEN '-' || {text} ELSE {text} END"


MONITOR_VIEW_SQL = f"""
WITH d AS (SELECT *, value / 10 AS celsius, value / 10 * 9 / 5 + 32 AS fahrenheit FROM ({_READINGS}))
SELECT "partition", "offset", station_name, latitude, longitude, date, celsius, fahrenheit, type,
       CASE WHEN celsius IS NOT NULL AND fahrenheit IS NOT NULL
            THEN {_one_decimal('celsius')} || '°C / ' || {_one_decimal('fahrenheit')} || '°F' END AS temperature_label,
       CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL
            THEN CAST(latitude AS VARCHAR) || ', ' || CAST(longitude AS VARCHAR) END AS location_label
FROM d
"""


STORED_MESSAGES_SQL = """
SELECT topic, "partition", "offset", "timestamp", "timestampType", "key", "value" FROM reading_messages
QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "timestamp") = 1
"""

HEAT_ALERTS_OVER_600_SQL = f"""
SELECT "partition", "offset", station_id, station_name, event_time, value, value / 10 AS celsius
FROM ({_READINGS}) WHERE value IS NOT NULL AND NOT isnan(value) AND value > 600
"""


LANDED_READINGS_SQL = f"""
WITH d AS ({DECODED_READINGS_SQL}),
r AS (SELECT "partition", "offset", is_object, event_time FROM ({_READINGS}))
SELECT d."partition", d."offset", d.station_id, d.station_name, d.latitude, d.longitude, d.elevation,
       d.date, d.type, d.value, d.sent_at, r.event_time,
       CAST(to_timestamp(floor(epoch(r.event_time) / 86400) * 86400) AS DATE) AS day
FROM d JOIN r USING ("partition", "offset")
WHERE r.is_object
"""

CELL_ZONE_AND_GLOBE_TOTALS_SQL = f"""
WITH r AS (
    SELECT *, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day,
           {_cell('latitude', False)} AS lat_grid, {_cell('longitude', False)} AS long_grid
    FROM ({_READINGS})
    WHERE station_id IS NOT NULL AND event_time IS NOT NULL AND value BETWEEN -900 AND 600
)
SELECT day, CASE WHEN grouping(lat_grid) = 1 THEN 'globe' WHEN grouping(long_grid) = 1 THEN 'zone' ELSE 'cell' END
           AS level,
       lat_grid, long_grid, count(*) AS reading_count, count(DISTINCT station_id) AS station_count,
       avg(value) AS avg_temp, max(value) AS max_temp, min(value) AS min_temp
FROM r GROUP BY GROUPING SETS ((day, lat_grid, long_grid), (day, lat_grid), (day))
"""

READINGS_AS_OF_CATALOG_SQL = f"""
WITH listings AS (
    SELECT * FROM ({LOAD_STATIONS_SQL}) WHERE station_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, requested_at ORDER BY response_id DESC) = 1
)
SELECT r."partition", r."offset", r.station_id, r.event_time, r.type, r.value, l.requested_at AS listed_at,
       l.station_name, l.latitude, l.longitude, l.elevation
FROM ({_READINGS}) r LEFT JOIN listings l ON l.station_id = r.station_id AND l.requested_at <= r.event_time
QUALIFY row_number() OVER (PARTITION BY r."partition", r."offset" ORDER BY l.requested_at DESC NULLS LAST) = 1
"""

WINDOWS_WITH_LATE_READINGS_SQL = f"""
WITH r AS (
    SELECT *, max(event_time) OVER (ORDER BY arrived_at, "partition", "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 MINUTE AS wm
    FROM ({_READINGS}) WHERE event_time IS NOT NULL
), judged AS (
    SELECT *, coalesce(to_timestamp(floor(epoch_us(event_time) / 300000000) * 300 + 300) <= wm, false) AS late
    FROM r
)
SELECT {_window(300)}, station_id, station_name,
       count(*) FILTER (WHERE late) AS late_count, count(*) FILTER (WHERE NOT late) AS streamed_count,
       avg(value) FILTER (WHERE NOT late) AS streamed_avg,
       avg(value) AS avg_temp, max(value) AS max_temp, min(value) AS min_temp, count(*) AS reading_count
FROM judged GROUP BY ALL HAVING count(*) FILTER (WHERE late) > 0
"""

_LIVE = f"""
SELECT station_id, event_time, value FROM ({_READINGS})
WHERE station_id IS NOT NULL AND arrived_at <= event_time + INTERVAL 24 HOUR
"""

OUTAGES_OVER_10_MINUTES_SQL = f"""
WITH live AS ({_LIVE}), silences AS (
    SELECT station_id, event_time AS silent_since,
           lead(event_time) OVER (PARTITION BY station_id ORDER BY event_time) AS resumed_at
    FROM live
)
SELECT *, epoch_us(resumed_at - silent_since) / 1e6 AS silent_seconds FROM silences
WHERE coalesce(resumed_at, (SELECT max(event_time) - INTERVAL 1 MINUTE FROM live)) > silent_since + INTERVAL 10 MINUTE
"""

HEAT_EPISODE_ALERTS_OVER_250_SQL = f"""
WITH live AS ({_LIVE}), flagged AS (
    SELECT *, coalesce(event_time - lag(event_time) OVER w > INTERVAL 1 HOUR, true) AS fresh
    FROM live WHERE value > 250 AND value <= 600 WINDOW w AS (PARTITION BY station_id ORDER BY event_time)
), numbered AS (
    SELECT *, count(*) FILTER (WHERE fresh) OVER (PARTITION BY station_id ORDER BY event_time) AS episode
    FROM flagged
), episodes AS (
    SELECT station_id, min(event_time) AS first_hot, max(event_time) + INTERVAL 1 HOUR AS over, max(value) AS peak
    FROM numbered GROUP BY station_id, episode
)
SELECT station_id, 'start' AS alert, first_hot AS at, NULL::DOUBLE AS peak FROM episodes
UNION ALL
SELECT station_id, 'end', over, peak FROM episodes
WHERE over <= (SELECT max(event_time) - INTERVAL 1 MINUTE FROM live)
"""
