"""DuckDB SQL stating what the climate jobs return, over the same tables
registered as views under their names. Used to test the Spark jobs."""

from isotherm.plans.reply_sql import LOAD_OBSERVATIONS_SQL, LOAD_STATIONS_SQL, MISSING_STATION_DAYS_SQL
from isotherm.plans.topic_sql import DECODED_READINGS_SQL

_DAILY = f"""
SELECT station_id, try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE AS day, datatype, value
FROM ({LOAD_OBSERVATIONS_SQL})
WHERE value IS NOT NULL AND day IS NOT NULL AND datatype IN ('TMAX', 'TMIN')
QUALIFY row_number() OVER (PARTITION BY station_id, day, datatype
                           ORDER BY requested_at DESC, response_id DESC, value DESC) = 1
"""

MONTHLY_SUMMARY_BASE_18_SQL = f"""
WITH days AS (
    SELECT station_id, day,
           max(value / 10) FILTER (WHERE datatype = 'TMAX') AS tmax,
           max(value / 10) FILTER (WHERE datatype = 'TMIN') AS tmin
    FROM ({_DAILY}) GROUP BY ALL
)
SELECT station_id, date_trunc('month', day)::DATE AS month,
       count(tmax) AS tmax_days, count(tmin) AS tmin_days,
       avg(tmax) AS mean_tmax, avg(tmin) AS mean_tmin, avg((tmax + tmin) / 2) AS mean_temp,
       max(tmax) AS highest, min(tmin) AS lowest,
       sum(CASE WHEN tmax + tmin < 36 THEN 18 - (tmax + tmin) / 2 WHEN tmax + tmin >= 36 THEN 0 END)
           AS heating_degree_days,
       sum(CASE WHEN tmax + tmin > 36 THEN (tmax + tmin) / 2 - 18 WHEN tmax + tmin <= 36 THEN 0 END)
           AS cooling_degree_days
FROM days GROUP BY ALL
"""

HEAT_WAVES_OVER_250_SQL = f"""
WITH hot AS (
    SELECT station_id, day, value,
           coalesce(day - lag(day) OVER (PARTITION BY station_id ORDER BY day) <> 1, true) AS fresh
    FROM ({_DAILY}) WHERE datatype = 'TMAX' AND value > 250
), runs AS (
    SELECT *, count(*) FILTER (WHERE fresh) OVER (PARTITION BY station_id ORDER BY day) AS run FROM hot
)
SELECT station_id, min(day) AS start_day, max(day) AS end_day, count(*) AS day_count, max(value) AS peak,
       first(day ORDER BY value DESC, day) AS peak_day, avg(value) AS mean_tmax
FROM runs GROUP BY station_id, run HAVING count(*) >= 3
"""

_PLACES = f"""
SELECT * FROM ({LOAD_STATIONS_SQL}) WHERE station_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY requested_at DESC, response_id DESC) = 1
"""

GLOBAL_ANOMALY_SQL = f"""
WITH places AS ({_PLACES}), anomalies AS (
    SELECT *, value - avg(value) OVER (PARTITION BY station_id, datatype) AS anomaly FROM ({_DAILY})
), cells AS (
    SELECT day, datatype, floor(latitude / 5) * 5 AS lat, floor(longitude / 5) * 5 AS long,
           avg(anomaly) AS anomaly, count(*) AS stations
    FROM anomalies JOIN places USING (station_id)
    WHERE latitude >= -90 AND latitude < 90 AND longitude >= -180 AND longitude < 180
    GROUP BY ALL
)
SELECT day, datatype, sum(anomaly * cos(radians(lat + 2.5))) / sum(cos(radians(lat + 2.5))) AS anomaly,
       count(*) AS cell_count, sum(stations)::BIGINT AS station_count
FROM cells GROUP BY ALL
"""

RECONCILED_OBSERVATIONS_SQL = f"""
WITH source AS (
    SELECT station_id, date, datatype, value AS source_value FROM ({LOAD_OBSERVATIONS_SQL})
    WHERE value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, date, datatype
                               ORDER BY requested_at DESC, response_id DESC, value DESC) = 1
), arrivals AS (
    SELECT DISTINCT "partition", "offset", "timestamp" AS arrived_at FROM reading_messages
), sent AS (
    SELECT station_id, date, type AS datatype, count(*) AS message_count,
           last(value ORDER BY arrived_at, "partition", "offset") AS topic_value
    FROM ({DECODED_READINGS_SQL}) JOIN arrivals USING ("partition", "offset")
    WHERE value IS NOT NULL AND NOT isnan(value)
    GROUP BY ALL
)
SELECT station_id, date, datatype, source_value, topic_value, coalesce(message_count, 0) AS message_count,
       CASE WHEN message_count IS NULL THEN 'missing' WHEN topic_value = source_value THEN 'ok'
            ELSE 'outdated' END AS status
FROM source LEFT JOIN sent USING (station_id, date, datatype)
"""

GAPS_FILLED_FROM_5_NEAREST_SQL = f"""
WITH places AS (
    SELECT station_id, latitude, longitude FROM ({_PLACES})
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), gaps AS (
    SELECT * FROM ({MISSING_STATION_DAYS_SQL}) LEFT JOIN places USING (station_id)
), reports AS (
    SELECT station_id AS donor, day, datatype, value, latitude AS lat, longitude AS lon
    FROM ({_DAILY}) JOIN places USING (station_id)
), pairs AS (
    SELECT station_id, day, datatype, donor, value,
           2 * 6371 * asin(least(1, sqrt(
               sin(radians(lat - latitude) / 2) ** 2
               + cos(radians(latitude)) * cos(radians(lat)) * sin(radians(lon - longitude) / 2) ** 2))) AS km
    FROM gaps JOIN reports USING (day, datatype) WHERE latitude IS NOT NULL
), donors AS (
    SELECT * FROM pairs
    QUALIFY row_number() OVER (PARTITION BY station_id, day, datatype ORDER BY km, donor) <= 5
), estimates AS (
    SELECT station_id, day, datatype,
           coalesce(avg(value) FILTER (WHERE km = 0),
                    sum(value / km ** 2) FILTER (WHERE km > 0) / sum(1 / km ** 2) FILTER (WHERE km > 0)) AS estimate,
           count(*) AS donor_count, min(km) AS nearest_km
    FROM donors GROUP BY ALL
)
SELECT station_id, day, datatype, estimate, coalesce(donor_count, 0) AS donor_count, nearest_km
FROM gaps LEFT JOIN estimates USING (station_id, day, datatype)
"""

STATION_SHIFTS_OVER_12_SQL = f"""
WITH places AS (
    SELECT station_id, latitude, longitude FROM ({_PLACES})
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), departures AS (
    SELECT station_id, datatype, day, latitude, longitude,
           value - avg(value) OVER (PARTITION BY station_id, datatype) AS departure
    FROM ({_DAILY}) JOIN places USING (station_id)
), series AS (
    SELECT DISTINCT station_id, datatype, latitude, longitude FROM departures
), neighbours AS (
    SELECT a.station_id, datatype, b.station_id AS neighbour
    FROM series a JOIN series b USING (datatype) WHERE a.station_id <> b.station_id
    QUALIFY row_number() OVER (PARTITION BY a.station_id, datatype ORDER BY
        sin(radians(b.latitude - a.latitude) / 2) ** 2 + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * sin(radians(b.longitude - a.longitude) / 2) ** 2, b.station_id) <= 5
), around AS (
    SELECT n.station_id, n.datatype, day, avg(departure) AS expected
    FROM neighbours n JOIN departures d ON d.station_id = neighbour AND d.datatype = n.datatype
    GROUP BY ALL
), differences AS (
    SELECT station_id, datatype, day, departure - expected AS d
    FROM departures JOIN around USING (station_id, datatype, day)
), scaled AS (
    SELECT *, (d - avg(d) OVER s) / nullif(round(stddev_pop(d) OVER s, 9), 0) AS z, count(*) OVER s AS n
    FROM differences WINDOW s AS (PARTITION BY station_id, datatype)
), cuts AS (
    SELECT *, count(*) OVER earlier AS m, avg(z) OVER earlier AS p, avg(z) OVER later AS q,
           avg(d) OVER later - avg(d) OVER earlier AS shift
    FROM scaled WHERE n >= 20 AND z IS NOT NULL
    WINDOW earlier AS (PARTITION BY station_id, datatype ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           later AS (PARTITION BY station_id, datatype ORDER BY day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT station_id, datatype, day AS change_day, shift, m * p ** 2 + (n - m) * q ** 2 AS score, score > 12 AS shifted
FROM cuts WHERE m >= 5 AND n - m >= 5
QUALIFY row_number() OVER (PARTITION BY station_id, datatype ORDER BY round(score, 9) DESC, day) = 1
"""

TEMPERATURE_MAP_1000_KM_SQL = f"""
WITH places AS (
    SELECT station_id, latitude AS lat, longitude AS lon FROM ({_PLACES})
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), points AS (
    SELECT y * 5 - 87.5::DOUBLE AS latitude, x * 5 - 177.5::DOUBLE AS longitude FROM range(36) a(y), range(72) b(x)
), reached AS (
    SELECT station_id, latitude, longitude,
           2 * 6371 * asin(least(1, sqrt(
               sin(radians(latitude - lat) / 2) ** 2
               + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(longitude - lon) / 2) ** 2))) AS km
    FROM places, points
)
SELECT day, datatype, latitude, longitude,
       coalesce(avg(value) FILTER (WHERE km = 0),
                sum(value / km ** 2) FILTER (WHERE km > 0) / sum(1 / km ** 2) FILTER (WHERE km > 0)) AS estimate,
       count(*) AS station_count, min(km) AS nearest_km
FROM ({_DAILY}) JOIN reached USING (station_id) WHERE km <= 1000 GROUP BY ALL
"""
