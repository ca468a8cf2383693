"""Climate summaries of the daily observations.

Every function takes observation entries (``replies.observation_entries``) and
counts each station, day and type once. Rows per station are bounded by its
days, whatever the number of replies, so windows over one station stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions.geo import grid_cell
from isotherm.functions.temperature import tenths_to_celsius
from isotherm.operators.replies import TEMPERATURE_TYPES, calendar_day


def daily_values(observations: DataFrame, types: list[str] = TEMPERATURE_TYPES) -> DataFrame:
    """(station_id, day, datatype, value): each day's value from the latest
    reply that has one. Rows with an unreadable date are left out."""
    dated = observations.withColumn("day", calendar_day()).where(
        F.col("value").isNotNull() & F.col("day").isNotNull() & F.col("datatype").isin(types)
    )
    latest = F.max(F.struct("requested_at", "response_id", "value"))["value"]
    return dated.groupBy("station_id", "day", "datatype").agg(latest.alias("value"))


def monthly_summary(observations: DataFrame, base: float = 18.0) -> DataFrame:
    """Per station and calendar month: observed days, means and extremes in °C,
    and heating and cooling degree days against ``base`` °C.

    A day's mean is halfway between its TMAX and TMIN. Without a day that has
    both, the mean temperature and the degree days are null.
    """
    of_type = lambda name: F.max(F.when(F.col("datatype") == name, tenths_to_celsius("value")))
    days = (
        daily_values(observations)
        .groupBy("station_id", "day")
        .agg(of_type("TMAX").alias("tmax"), of_type("TMIN").alias("tmin"))
        .withColumn("mean", (F.col("tmax") + F.col("tmin")) / 2)
    )
    above = F.col("mean") - base
    none = F.when(F.col("mean").isNotNull(), 0.0)
    return days.groupBy("station_id", F.trunc("day", "month").alias("month")).agg(
        F.count("tmax").alias("tmax_days"),
        F.count("tmin").alias("tmin_days"),
        F.avg("tmax").alias("mean_tmax"),
        F.avg("tmin").alias("mean_tmin"),
        F.avg("mean").alias("mean_temp"),
        F.max("tmax").alias("highest"),
        F.min("tmin").alias("lowest"),
        F.sum(F.when(above < 0, -above).otherwise(none)).alias("heating_degree_days"),
        F.sum(F.when(above > 0, above).otherwise(none)).alias("cooling_degree_days"),
    )


def heat_waves(observations: DataFrame, threshold: float = 250.0, min_days: int = 3) -> DataFrame:
    """Longest runs of at least ``min_days`` consecutive days whose TMAX lies
    above ``threshold`` tenths of °C. A day without a TMAX ends a run."""
    hot = daily_values(observations, ["TMAX"]).where(F.col("value") > threshold)
    # Consecutive days keep the same distance from their rank.
    rank = F.row_number().over(Window.partitionBy("station_id").orderBy("day"))
    return (
        hot.withColumn("run", F.date_sub("day", rank))
        .groupBy("station_id", "run")
        .agg(
            F.min("day").alias("start_day"),
            F.max("day").alias("end_day"),
            F.count("*").alias("day_count"),
            F.max("value").alias("peak"),
            F.min_by("day", F.struct(-F.col("value"), "day")).alias("peak_day"),
            F.avg("value").alias("mean_tmax"),
        )
        .where(F.col("day_count") >= min_days)
        .drop("run")
    )


def global_anomaly(observations: DataFrame, catalog: DataFrame, size: int = 5) -> DataFrame:
    """Per day and type, how far all regions lie from their stations' own means.

    A station's anomaly is its value minus its mean over all its days. Stations
    average into ``size``-degree cells, and cells into the globe by the cosine
    of their middle latitude, so neither crowded regions nor narrow polar cells
    weigh more than their area. Stations without a place on the globe are left
    out.
    """
    placed = catalog.where(
        (F.col("latitude") >= -90) & (F.col("latitude") < 90)
        & (F.col("longitude") >= -180) & (F.col("longitude") < 180)
    ).select(
        "station_id",
        grid_cell("latitude", size, "floor").alias("lat_grid"),
        grid_cell("longitude", size, "floor").alias("long_grid"),
    )
    own_mean = F.avg("value").over(Window.partitionBy("station_id", "datatype"))
    cells = (
        daily_values(observations)
        .withColumn("anomaly", F.col("value") - own_mean)
        .join(placed, "station_id")
        .groupBy("day", "datatype", "lat_grid", "long_grid")
        .agg(F.avg("anomaly").alias("anomaly"), F.count("*").alias("stations"))
    )
    weight = F.cos(F.radians(F.col("lat_grid") + size / 2))
    return cells.groupBy("day", "datatype").agg(
        (F.sum(F.col("anomaly") * weight) / F.sum(weight)).alias("anomaly"),
        F.count("*").alias("cell_count"),
        F.sum("stations").alias("station_count"),
    )


def reconcile(current: DataFrame, readings: DataFrame) -> DataFrame:
    """Whether each observation of ``current`` (one value per station_id, date
    and datatype) reached the topic, and with its current value.

    ``readings`` are decoded readings, one per message. ``status`` is
    ``missing``, ``outdated`` (the reading that arrived last has another value)
    or ``ok``. Keys match as exact text.
    """
    sent = (
        readings.where(F.col("value").isNotNull() & ~F.isnan("value"))
        .groupBy("station_id", "date", F.col("type").alias("datatype"))
        .agg(
            F.max(F.struct("arrived_at", "partition", "offset", "value"))["value"].alias("topic_value"),
            F.count("*").alias("message_count"),
        )
    )
    status = (
        F.when(F.col("message_count") == 0, "missing")
        .when(F.col("topic_value") == F.col("source_value"), "ok")
        .otherwise("outdated")
    )
    return (
        current.select("station_id", "date", "datatype", F.col("value").alias("source_value"))
        .join(sent, ["station_id", "date", "datatype"], "left")
        .withColumn("message_count", F.coalesce("message_count", F.lit(0).cast("long")))
        .withColumn("status", status)
    )
