"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

``batch`` holds jobs over stored tables, ``streams`` the Structured Streaming
jobs, ``ingest`` the jobs over saved API replies, ``climate`` summaries of them, and ``producers`` the
publishing jobs. ``JOBS`` names every job for the command line.
"""

from __future__ import annotations

from isotherm.plans import batch, climate, ingest, producers, streams

JOBS = {
    # Climate
    "monthly_climate_summary": climate.monthly_climate_summary,
    "heat_waves": climate.heat_waves,
    "global_temperature_anomaly": climate.global_temperature_anomaly,
    "reconcile_observations": climate.reconcile_observations,
    "fill_observation_gaps": climate.fill_observation_gaps,
    "climate_zones": climate.climate_zones,
    "station_shifts": climate.station_shifts,
    "temperature_map": climate.temperature_map,
    "forecast_daily_extremes": climate.forecast_daily_extremes,
    # Topic, batch
    "station_stats": batch.station_stats,
    "hourly_station_stats": batch.hourly_station_stats,
    "station_stats_by_type": batch.station_stats_by_type,
    "station_stats_in_units": batch.station_stats_in_units,
    "regional_stats": batch.regional_stats,
    "regional_stats_floor": batch.regional_stats_floor,
    "regional_stats_by_type": batch.regional_stats_by_type,
    "regional_distinct_stations": batch.regional_distinct_stations,
    "daily_station_extremes": batch.daily_station_extremes,
    "decode_readings": batch.decode_readings,
    "with_event_time": batch.with_event_time,
    "encode_readings": batch.encode_readings,
    "replay_topic": batch.replay_topic,
    "monitor_replay": batch.monitor_replay,
    "quality_check": batch.quality_check,
    "delivery_lag_percentiles": batch.delivery_lag_percentiles,
    "cell_percentiles": batch.cell_percentiles,
    "approx_stations_per_cell": batch.approx_stations_per_cell,
    "hottest_stations_daily": batch.hottest_stations_daily,
    "baseline_anomalies": batch.baseline_anomalies,
    "fit_diurnal_cycle": batch.fit_diurnal_cycle,
    "forecast_next_hour": batch.forecast_next_hour,
    "arrival_delay_stats": batch.arrival_delay_stats,
    "station_coverage": batch.station_coverage,
    "station_name_changes": batch.station_name_changes,
    "topic_offset_summary": batch.topic_offset_summary,
    "reporting_sessions": batch.reporting_sessions,
    "dedup_station_stats": batch.dedup_station_stats,
    "late_rows_report": batch.late_rows_report,
    "readings_as_of_catalog": batch.readings_as_of_catalog,
    "regional_totals": batch.regional_totals,
    "rolling_percentiles": batch.rolling_percentiles,
    # Topic, streaming
    "stream_station_stats": streams.stream_station_stats,
    "stream_regional_stats": streams.stream_regional_stats,
    "station_stats_stream_units": streams.station_stats_stream_units,
    "hourly_rollup_stream": streams.hourly_rollup_stream,
    "stream_processor": streams.stream_processor,
    "read_topic_stream": streams.read_topic_stream,
    "tap_parsed_readings": streams.tap_parsed_readings,
    "land_readings": streams.land_readings,
    "threshold_alerts": streams.threshold_alerts,
    "dedup_readings": streams.dedup_readings,
    "latest_reading_per_station": streams.latest_reading_per_station,
    "watermark_progress": streams.watermark_progress,
    "delivery_confirmation": streams.delivery_confirmation,
    "heat_episodes": streams.heat_episodes,
    "station_outages": streams.station_outages,
    "repair_late_windows": streams.repair_late_windows,
    "restart_from_checkpoint": streams.restart_from_checkpoint,
    # API replies
    "load_stations": ingest.load_stations,
    "load_observations": ingest.load_observations,
    "first_stations": ingest.first_stations,
    "cap_per_station": ingest.cap_per_station,
    "filter_observations": ingest.filter_observations,
    "recent_observations": ingest.recent_observations,
    "build_readings": ingest.build_readings,
    "failed_responses": ingest.failed_responses,
    "observation_gaps": ingest.observation_gaps,
    "observation_revisions": ingest.observation_revisions,
    "daily_temperature_range": ingest.daily_temperature_range,
    "regional_daily_means": ingest.regional_daily_means,
    "history_backfill": ingest.history_backfill,
    "upsert_observations": ingest.upsert_observations,
    "upsert_station_catalog": ingest.upsert_station_catalog,
    # Producers
    "station_ticks": producers.station_ticks,
    "generate_readings": producers.generate_readings,
    "synthetic_feed": producers.synthetic_feed,
    "live_ingest": producers.live_ingest,
    "publish_readings": producers.publish_readings,
}
