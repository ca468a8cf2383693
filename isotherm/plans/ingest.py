"""Jobs over the saved replies of the station-catalog and observation requests."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions.times import parse_event_time
from isotherm.operators import replies, upsert, windows
from isotherm.plans.tables import observation_replies, station_replies
from isotherm.session import run_dir


def load_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per station listed in a successful catalog reply."""
    return replies.station_entries(station_replies(spark, data_dir))


def load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per observation in a successful observation reply."""
    return replies.observation_entries(observation_replies(spark, data_dir))


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station catalog: each station from the latest reply listing it."""
    return replies.station_catalog(station_replies(spark, data_dir))


def first_stations(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    """The first ``n`` catalog stations by id, as the producer takes them."""
    return replies.first_stations(catalog(spark, data_dir), n)


def cap_per_station(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """At most ``n`` observations per station, as the request's page limit keeps."""
    obs = load_observations(spark, data_dir)
    return replies.cap_per_station(obs, n).select("station_id", "date", "datatype", "value")


def filter_observations(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-02-10",
    end: str = "2024-02-29",
    types: list[str] | None = None,
    station_ids: list[str] | None = None,
) -> DataFrame:
    """Observations of chosen stations, dates and types, as the request asks."""
    obs = load_observations(spark, data_dir)
    kept = replies.filter_observations(obs, start, end, types, station_ids)
    return kept.select("response_id", "station_id", "date", "datatype", "value")


def recent_observations(spark: SparkSession, data_dir: str, as_of: str = "2024-03-05", days: int = 30) -> DataFrame:
    """Observations of the trailing ``days`` days up to ``as_of``, both ends kept."""
    obs = load_observations(spark, data_dir)
    kept = replies.recent_observations(obs, as_of, days)
    return kept.select("response_id", "station_id", "date", "datatype", "value")


def build_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations joined to the catalog and shaped as topic readings."""
    return replies.build_readings(load_observations(spark, data_dir), catalog(spark, data_dir))


def failed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reply counts per request kind, status and outcome."""
    return replies.failed_responses(station_replies(spark, data_dir), observation_replies(spark, data_dir))


def observation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested station days without a TMAX or TMIN value."""
    return replies.observation_gaps(observation_replies(spark, data_dir))


def observation_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations whose value changed between replies."""
    return replies.observation_revisions(load_observations(spark, data_dir))


def daily_temperature_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """TMAX minus TMIN per station and day, latest revisions."""
    return replies.daily_temperature_range(load_observations(spark, data_dir)).select(
        "station_id", "date", "tmax", "tmin", "range"
    )


def regional_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean TMAX and TMIN per 5-degree cell from the observation history."""
    return replies.regional_daily_means(load_observations(spark, data_dir), catalog(spark, data_dir))


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved daily history run as a batch through the station window statistics.

    A stream with a one-minute watermark would drop weeks-old history; as a
    batch every window counts. Each observation is named from the catalog;
    observations of unknown stations are dropped.
    """
    obs = load_observations(spark, data_dir)
    names = catalog(spark, data_dir).select("station_id", "station_name")
    timed = obs.join(names, "station_id", "inner").withColumn("event_time", parse_event_time("date"))
    out = windows.flatten_window(windows.station_stats(timed))
    return out.select(*windows.STATION_STATS_COLUMNS)


def upsert_observations(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge all observation replies into a stored table, in one pass.

    Name an existing ``table`` to bring it up to date: replies already applied
    to it change nothing.
    """
    table = table or f"{run_dir(spark, 'observations')}/table"
    upsert.merge_observations(spark, table, load_observations(spark, data_dir))
    return upsert.read_table(spark, table).select(*upsert.OBSERVATION_COLUMNS)


def upsert_station_catalog(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Keep a stored station dimension current from repeated catalog fetches.

    ``table`` works as in :func:`upsert_observations`.
    """
    table = table or f"{run_dir(spark, 'catalog')}/table"
    upsert.merge_catalog(spark, table, load_stations(spark, data_dir))
    return upsert.read_table(spark, table).select(*upsert.CATALOG_COLUMNS)
