"""Joining readings to what was known at their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions.times import utc_hour_start


def _validity(hours: DataFrame, history: DataFrame) -> DataFrame:
    """When each listing was the latest one, cut at the hours in ``hours``.

    Rows per station are its listings and its hours with readings, so one
    station's window stays small however many readings it sent.
    """
    listing = F.struct([c for c in history.columns if c != "station_id"])
    events = history.select("station_id", F.col("listed_at").alias("since"), listing.alias("listing"))
    events = events.unionByName(hours.select("station_id", F.col("hour").alias("since")), allowMissingColumns=True)
    # An hour that starts with a listing comes after it.
    order = Window.partitionBy("station_id").orderBy("since", F.col("listing").isNull())
    return (
        events.withColumn("until", F.lead("since").over(order))
        .withColumn("listing", F.last("listing", ignorenulls=True).over(order))
        .where(F.col("listing").isNotNull() & (F.col("until").isNull() | (F.col("until") > F.col("since"))))
        .select("station_id", utc_hour_start("since").alias("hour"), "since", "until", "listing")
    )


def join_as_of(readings: DataFrame, history: DataFrame) -> DataFrame:
    """``readings`` with the fields of the latest listing of their station at
    or before their event time.

    ``history`` has station_id, ``listed_at`` and any fields, one row per
    station and time. Readings without a station, an event time or an earlier
    listing stay, with nulls. A listing's null field stays null. Both sides meet
    on station and hour: the readings of a busy station spread over its hours,
    and each meets only the listings of its own hour.
    """
    fields = [c for c in history.columns if c != "station_id"]
    readings = readings.withColumn("_hour", utc_hour_start("event_time"))
    hours = readings.where(F.col("station_id").isNotNull() & F.col("_hour").isNotNull()).select(
        "station_id", F.col("_hour").alias("hour")
    )
    valid = _validity(hours.distinct(), history).withColumnsRenamed({"station_id": "_station", "hour": "_valid_hour"})
    matches = (
        (F.col("station_id") == F.col("_station"))
        & (F.col("_hour") == F.col("_valid_hour"))
        & (F.col("event_time") >= F.col("since"))
        & (F.col("until").isNull() | (F.col("event_time") < F.col("until")))
    )
    kept = [c for c in readings.columns if c not in ("_hour", *fields)]
    return readings.join(valid, matches, "left").select(*kept, *[F.col("listing")[c].alias(c) for c in fields])
