"""Batch jobs over the stored readings topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.operators import analysis, arrival, diurnal, monitor, quality, replies, summaries, windows
from isotherm.operators import messages as msg
from isotherm.operators.as_of import join_as_of
from isotherm.plans.tables import messages, station_replies
from isotherm.session import run_dir, shared_dir, use_utc


def station_stats(spark: SparkSession, data_dir: str, window: str = "5 minutes") -> DataFrame:
    """Per station and 5-minute window: mean, maximum, minimum and count of
    every stored reading (no watermark, late rows count)."""
    readings = msg.readings(messages(spark, data_dir))
    out = windows.flatten_window(windows.station_stats(readings, window))
    return out.select(*windows.STATION_STATS_COLUMNS)


def hourly_station_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly station statistics: the station job with one-hour windows."""
    return station_stats(spark, data_dir, window="1 hour")


def station_stats_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station window statistics kept apart per temperature type."""
    readings = msg.readings(messages(spark, data_dir))
    out = windows.flatten_window(windows.station_stats(readings, by_type=True))
    return out.select(*windows.STATION_STATS_COLUMNS, "type")


def regional_stats(spark: SparkSession, data_dir: str, mode: str = "trunc") -> DataFrame:
    """Per 5-degree cell and 5-minute window: mean reading and reading count."""
    readings = msg.readings(messages(spark, data_dir))
    out = windows.flatten_window(windows.regional_stats(readings, mode=mode))
    return out.select(*windows.REGIONAL_STATS_COLUMNS)


def regional_stats_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional 5-minute statistics kept apart per temperature type."""
    readings = msg.readings(messages(spark, data_dir))
    out = windows.flatten_window(windows.regional_stats(readings, by_type=True))
    return out.select(*windows.REGIONAL_STATS_COLUMNS, "type")


def regional_stats_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional statistics with cells snapped downward (all 5 degrees wide)."""
    return regional_stats(spark, data_dir, mode="floor")


def regional_distinct_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional statistics that also count distinct reporting stations."""
    readings = msg.readings(messages(spark, data_dir))
    out = windows.flatten_window(windows.regional_stats(readings, distinct_stations=True))
    return out.select(
        "window_start",
        "window_end",
        "lat_grid",
        "long_grid",
        "region_avg_temp",
        "reading_count",
        "distinct_stations",
    )


def station_stats_in_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station 5-minute statistics in °C and °F for display."""
    readings = msg.readings(messages(spark, data_dir))
    return analysis.stats_in_units(windows.flatten_window(windows.station_stats(readings)))


def daily_station_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily maximum and minimum per station from the topic readings."""
    return analysis.daily_extremes(msg.readings(messages(spark, data_dir)))


def decode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed reading columns for every message, with an ``is_corrupt`` flag."""
    decoded = msg.unique_decoded(messages(spark, data_dir))
    return decoded.select("partition", "offset", *msg.FLAT_FIELDS, "is_corrupt")


def with_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's observation date and its parsed event time."""
    return msg.readings(messages(spark, data_dir)).select("partition", "offset", "date", "event_time")


def encode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded readings encoded back into one JSON object each."""
    decoded = msg.unique_decoded(messages(spark, data_dir))
    return msg.encode_readings(decoded.where("is_object")).select("partition", "offset", "json")


def replay_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole topic from its earliest offset, one row per message, as stored."""
    return msg.unique_messages(messages(spark, data_dir))


def monitor_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monitor over a full replay: station, place, time, °C and °F per message."""
    decoded = msg.unique_decoded(messages(spark, data_dir))
    return monitor.monitor_view(decoded)


def quality_report(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Classify every message by its first failed check.

    Returns (clean readings, quarantine, counts per reason). The
    classification is computed once and stored, partitioned by reason, in a
    run folder; the clean and quarantine tables and the counts are read from
    that store, so the topic is decoded only once.
    """
    classified = quality.classify(msg.readings(messages(spark, data_dir)))
    store = f"{run_dir(spark, 'quality')}/classified"
    classified.select(
        "partition", "offset", "reason", *msg.FLAT_FIELDS, "event_time"
    ).write.partitionBy("reason").parquet(store)
    stored = spark.read.parquet(store)
    clean = stored.where(F.col("reason") == "ok").drop("reason")
    quarantine = stored.where(F.col("reason") != "ok")
    return clean, quarantine, quality.reason_counts(stored)


def quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message counts per first failed data-quality check."""
    return quality_report(spark, data_dir)[2]


def delivery_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 95th and 99th percentile of arrival delay per station (exact for small stations, sketched for large ones)."""
    return analysis.delivery_lag_percentiles(msg.readings(messages(spark, data_dir)))


def cell_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 95th percentile of plausible readings per 5-degree cell and hour (exact for small groups, sketched for large ones)."""
    return analysis.cell_percentiles(msg.readings(messages(spark, data_dir)))


def approx_stations_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct stations per cell and day (HyperLogLog++)."""
    return analysis.approx_stations_per_cell(msg.readings(messages(spark, data_dir)))


def hottest_stations_daily(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` hottest stations of each day."""
    return analysis.hottest_stations_daily(msg.readings(messages(spark, data_dir)), k)


def baseline_anomalies(spark: SparkSession, data_dir: str, threshold: float = 50.0) -> DataFrame:
    """Readings far from the latitude and hour-of-day baseline."""
    return diurnal.baseline_anomalies(msg.readings(messages(spark, data_dir)), threshold)


def fit_diurnal_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's daily cycle: mean level, amplitude and peak hour."""
    return diurnal.fit_diurnal_cycle(msg.readings(messages(spark, data_dir)))


def forecast_next_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's mean °C forecast for the hour after its latest reading."""
    return diurnal.forecast_next_hour(msg.readings(messages(spark, data_dir)))


def arrival_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation-to-arrival delay per station and hour."""
    return analysis.arrival_delay_stats(msg.readings(messages(spark, data_dir)))


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and active minutes per station and day."""
    return analysis.station_coverage(msg.readings(messages(spark, data_dir)))


def station_name_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations seen under more than one name."""
    return analysis.station_name_changes(msg.readings(messages(spark, data_dir)))


def topic_offset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: messages, offset range, holes, stored repeats."""
    return analysis.topic_offset_summary(messages(spark, data_dir))


def reporting_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each station's continuous reporting periods."""
    return analysis.reporting_sessions(msg.readings(messages(spark, data_dir)), gap_minutes)


def dedup_station_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station 5-minute statistics over first-arriving copies only."""
    out = windows.flatten_window(arrival.dedup_station_stats(msg.readings(messages(spark, data_dir))))
    return out.select(*windows.STATION_STATS_COLUMNS)


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, readings the one-minute watermark would drop as late."""
    use_utc(spark)
    shared_dir(spark)
    return arrival.late_rows_report(msg.readings(messages(spark, data_dir)))


def regional_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals by grid cell, latitude zone and globe in one table."""
    known = analysis.located(msg.readings(messages(spark, data_dir))).where(analysis.plausible_value())
    return windows.regional_totals(known).select(
        "day", "level", *windows.CELL_KEYS, "reading_count", "station_count", "avg_temp", "max_temp", "min_temp"
    )


def readings_as_of_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with the station name and place that the catalog listed
    at the time of observation."""
    taken = msg.readings(messages(spark, data_dir)).select(
        "partition", "offset", "station_id", "event_time", "type", "value"
    )
    return join_as_of(taken, replies.catalog_history(station_replies(spark, data_dir)))


def rolling_percentiles(
    spark: SparkSession, data_dir: str, days: int = 7, table: str | None = None, since: str | None = None
) -> DataFrame:
    """Temperature percentiles per grid cell over the ``days`` days up to each
    day, from stored daily summaries.

    Name an existing ``table`` and the arrival time ``since`` which messages are
    new to add these alone; older messages are not decoded again.
    """
    table = table or f"{run_dir(spark, 'summaries')}/table"
    taken = messages(spark, data_dir)
    if since is not None:
        taken = taken.where(F.col("timestamp") >= F.lit(since).cast("timestamp"))
    summaries.summarise_days(msg.readings(taken)).write.mode("append").partitionBy("day").parquet(table)
    schema = "lat_grid int, long_grid int, value double, n long, day date"
    return summaries.rolling_percentiles(spark.read.schema(schema).parquet(table), days)
