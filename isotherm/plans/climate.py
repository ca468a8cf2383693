"""Climate jobs over the daily observation history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isotherm.operators import climate, daily_forecast, neighbours, replies, shifts, zones
from isotherm.operators import messages as msg
from isotherm.plans.ingest import catalog, load_observations, observation_gaps
from isotherm.plans.tables import messages
from isotherm.session import shared_dir


def monthly_climate_summary(spark: SparkSession, data_dir: str, base: float = 18.0) -> DataFrame:
    """Monthly means, extremes and degree days of every station, in °C."""
    return climate.monthly_summary(load_observations(spark, data_dir), base)


def heat_waves(spark: SparkSession, data_dir: str, threshold: float = 250.0, min_days: int = 3) -> DataFrame:
    """Runs of ``min_days`` or more days hotter than ``threshold`` tenths of °C."""
    return climate.heat_waves(load_observations(spark, data_dir), threshold, min_days)


def global_temperature_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's temperature anomaly over all regions, weighted by area."""
    return climate.global_anomaly(load_observations(spark, data_dir), catalog(spark, data_dir))


def reconcile_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which fetched observations the topic lacks or holds with an old value."""
    current = replies.latest_values(load_observations(spark, data_dir))
    found = climate.reconcile(current, msg.unique_decoded(messages(spark, data_dir)))
    return found.select(
        "station_id", "date", "datatype", "source_value", "topic_value", "message_count", "status"
    )


def fill_observation_gaps(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """An estimate for every missing TMAX or TMIN, from the ``k`` nearest
    stations that reported it that day."""
    shared_dir(spark)
    # The search reads the values several times; stored, they are parsed once.
    values = climate.daily_values(load_observations(spark, data_dir)).checkpoint()
    return neighbours.fill_gaps(observation_gaps(spark, data_dir), values, catalog(spark, data_dir), k)


def climate_zones(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The stations in ``k`` zones of similar place and temperature."""
    shared_dir(spark)
    values = climate.daily_values(load_observations(spark, data_dir))
    found = zones.climate_zones(zones.station_climates(values, catalog(spark, data_dir)), k)
    return found.select("station_id", "latitude", "longitude", "mean_tmax", "mean_tmin", "zone")


def station_shifts(spark: SparkSession, data_dir: str, limit: float = 12.0) -> DataFrame:
    """Stations whose temperatures shifted lastingly against their neighbours',
    as after a move or a change of instruments."""
    shared_dir(spark)
    values = climate.daily_values(load_observations(spark, data_dir)).checkpoint()
    differences = shifts.neighbour_differences(values, catalog(spark, data_dir))
    # Stored: sums of fractions can differ in the last digit when computed again.
    return shifts.station_shifts(differences, limit).checkpoint()


def temperature_map(spark: SparkSession, data_dir: str, radius_km: float = 1000.0) -> DataFrame:
    """Daily temperatures on a 5-degree grid, from all stations around each point."""
    shared_dir(spark)
    values = climate.daily_values(load_observations(spark, data_dir))
    # Stored: sums of fractions can differ in the last digit when computed again.
    return neighbours.temperature_map(values, catalog(spark, data_dir), radius_km).checkpoint()


def forecast_daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station's maximum and minimum for the coming day, and the same
    forecasts for the last week beside what was observed."""
    shared_dir(spark)
    values = climate.daily_values(load_observations(spark, data_dir)).checkpoint()
    return daily_forecast.forecast_daily_extremes(values)
