"""Spark jobs against DuckDB SQL that states the same result."""

import datetime as dt
import math

import duckdb
import pytest

from isotherm.plans import batch, climate, climate_sql, ingest, reply_sql, streams, topic_sql

UTC = dt.timezone.utc
TABLES = ["reading_messages", "station_responses", "observation_responses"]

CASES = [
    (ingest.load_observations, reply_sql.LOAD_OBSERVATIONS_SQL),
    (ingest.load_stations, reply_sql.LOAD_STATIONS_SQL),
    (ingest.first_stations, reply_sql.FIRST_25_STATIONS_SQL),
    (ingest.cap_per_station, reply_sql.OBSERVATIONS_CAPPED_AT_1000_SQL),
    (ingest.recent_observations, reply_sql.RECENT_30_DAYS_TO_2024_03_05_SQL),
    (ingest.filter_observations, reply_sql.TEMPERATURES_2024_02_10_TO_29_SQL),
    (ingest.failed_responses, reply_sql.REPLY_OUTCOMES_SQL),
    (ingest.observation_revisions, reply_sql.VALUE_REVISIONS_SQL),
    (ingest.daily_temperature_range, reply_sql.DAILY_RANGE_SQL),
    (ingest.regional_daily_means, reply_sql.REGIONAL_DAILY_MEANS_SQL),
    (ingest.observation_gaps, reply_sql.MISSING_STATION_DAYS_SQL),
    (climate.monthly_climate_summary, climate_sql.MONTHLY_SUMMARY_BASE_18_SQL),
    (climate.heat_waves, climate_sql.HEAT_WAVES_OVER_250_SQL),
    (climate.global_temperature_anomaly, climate_sql.GLOBAL_ANOMALY_SQL),
    (climate.fill_observation_gaps, climate_sql.GAPS_FILLED_FROM_5_NEAREST_SQL),
    (climate.reconcile_observations, climate_sql.RECONCILED_OBSERVATIONS_SQL),
    (batch.topic_offset_summary, topic_sql.PARTITION_OFFSET_SUMMARY_SQL),
    (batch.station_stats, topic_sql.STATION_5_MINUTE_STATS_SQL),
    (batch.hourly_station_stats, topic_sql.STATION_HOURLY_STATS_SQL),
    (batch.station_stats_by_type, topic_sql.STATION_5_MINUTE_STATS_BY_TYPE_SQL),
    (batch.regional_stats, topic_sql.CELL_5_MINUTE_STATS_SQL),
    (batch.regional_stats_floor, topic_sql.FLOOR_CELL_5_MINUTE_STATS_SQL),
    (batch.regional_stats_by_type, topic_sql.CELL_5_MINUTE_STATS_BY_TYPE_SQL),
    (batch.daily_station_extremes, topic_sql.DAILY_STATION_EXTREMES_SQL),
    (batch.arrival_delay_stats, topic_sql.ARRIVAL_DELAY_BY_HOUR_SQL),
    (batch.with_event_time, topic_sql.EVENT_TIMES_SQL),
    (batch.decode_readings, topic_sql.DECODED_READINGS_SQL),
    (batch.monitor_replay, topic_sql.MONITOR_VIEW_SQL),
    (batch.replay_topic, topic_sql.STORED_MESSAGES_SQL),
    (streams.threshold_alerts, topic_sql.HEAT_ALERTS_OVER_600_SQL),
    (streams.land_readings, topic_sql.LANDED_READINGS_SQL),
    (batch.regional_distinct_stations, topic_sql.CELL_5_MINUTE_STATIONS_SQL),
    (batch.station_stats_in_units, topic_sql.STATION_5_MINUTE_STATS_IN_UNITS_SQL),
    (batch.hottest_stations_daily, topic_sql.TEN_HOTTEST_STATIONS_DAILY_SQL),
    (batch.baseline_anomalies, topic_sql.BASELINE_ANOMALIES_OVER_50_SQL),
    (batch.station_coverage, topic_sql.STATION_DAY_COVERAGE_SQL),
    (batch.station_name_changes, topic_sql.RENAMED_STATIONS_SQL),
    (batch.reporting_sessions, topic_sql.REPORTING_SESSIONS_30_MINUTES_SQL),
    (batch.late_rows_report, topic_sql.LATE_ROWS_PER_STATION_SQL),
    (batch.regional_totals, topic_sql.CELL_ZONE_AND_GLOBE_TOTALS_SQL),
    (batch.readings_as_of_catalog, topic_sql.READINGS_AS_OF_CATALOG_SQL),
    (streams.station_outages, topic_sql.OUTAGES_OVER_10_MINUTES_SQL),
    (streams.heat_episodes, topic_sql.HEAT_EPISODE_ALERTS_OVER_250_SQL),
    (climate.temperature_map, climate_sql.TEMPERATURE_MAP_1000_KM_SQL),
    (climate.station_shifts, climate_sql.STATION_SHIFTS_OVER_12_SQL),
    (streams.repair_late_windows, topic_sql.WINDOWS_WITH_LATE_READINGS_SQL),
    (batch.dedup_station_stats, topic_sql.FIRST_COPY_5_MINUTE_STATS_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime):
        return (v.astimezone(UTC) if v.tzinfo else v.replace(tzinfo=UTC)).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _key(row):
    exact = tuple((x is None, str(x)) for x in row if not isinstance(x, float))
    return exact, tuple(round(x, 6) for x in row if isinstance(x, float))


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder_name, job, sql):
    folder = f"{data_root}/{folder_name}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    want = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)
    got_df = job(spark, folder)
    assert got_df.columns == names
    got = sorted((tuple(_norm(v) for v in r) for r in got_df.collect()), key=_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_same(a, b) for a, b in zip(g, w)), (g, w)
