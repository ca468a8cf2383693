"""Saved replies of the station-catalog and daily-observation requests.

Replies are unwrapped with explicit schemas into one row per listed station
or observation; failed, empty and unreadable replies give no rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions.geo import grid_cell
from isotherm.operators.messages import is_json_object, one_row_per_key, whole_json
from isotherm.schemas import CATALOG_BODY, CORRUPT_COLUMN, OBSERVATION_BODY, REPLY_SHAPE

OK = 200
TEMPERATURE_TYPES = ["TMAX", "TMIN"]

def unique_replies(replies: DataFrame) -> DataFrame:
    """Rows repeating a ``response_id`` are copies of one reply."""
    return one_row_per_key(replies, ["response_id"])


def station_entries(replies: DataFrame) -> DataFrame:
    """One row per station listed in a successful catalog reply."""
    body = whole_json(F.col("body"), CATALOG_BODY)
    return (
        unique_replies(replies.where(F.col("status") == OK))
        .select("response_id", "requested_at", F.inline(body["results"]))
        .select(
            "response_id",
            "requested_at",
            F.col("id").alias("station_id"),
            F.col("name").alias("station_name"),
            "latitude",
            "longitude",
            "elevation",
        )
    )


def catalog_history(replies: DataFrame) -> DataFrame:
    """What the catalog said of each station at each time it was fetched:
    station_id, ``listed_at`` and the listed fields. Of several listings at one
    time the largest response_id counts, then the later entry."""
    body = whole_json(F.col("body"), CATALOG_BODY)
    fields = [F.col(f"col.{old}").alias(new) for old, new in (
        ("name", "station_name"), ("latitude", "latitude"), ("longitude", "longitude"), ("elevation", "elevation")
    )]
    return (
        unique_replies(replies.where(F.col("status") == OK))
        .select("response_id", "requested_at", F.posexplode(body["results"]))
        .where(F.col("col.id").isNotNull())
        .groupBy(F.col("col.id").alias("station_id"), F.col("requested_at").alias("listed_at"))
        .agg(F.max(F.struct("response_id", "pos", *fields)).alias("_l"))
        .select("station_id", "listed_at", "_l.station_name", "_l.latitude", "_l.longitude", "_l.elevation")
    )


def observation_entries(replies: DataFrame, unique: bool = True) -> DataFrame:
    """One row per observation in a successful observation reply.

    The station comes from the request (the reply row), as the entries'
    own station field is not trusted. The same observation in several
    replies gives one row per reply. Without ``unique`` copies of a reply
    count each, which needs no state in a stream.
    """
    body = whole_json(F.col("body"), OBSERVATION_BODY)
    successful = replies.where(F.col("status") == OK)
    return (
        (unique_replies(successful) if unique else successful)
        .select("response_id", "station_id", "requested_at", F.inline(body["results"]))
        .select("response_id", "station_id", "date", "datatype", "value", "requested_at")
    )


def _latest(*fields: str) -> Column:
    return F.max(F.struct("requested_at", "response_id", *fields))


def station_catalog(replies: DataFrame) -> DataFrame:
    """One entry per station id, from the latest reply listing it.

    A key absent from that entry is null; nothing is carried over from
    older replies. ``max`` over a struct is a mergeable aggregate, so no sort
    is needed.
    """
    fields = ["station_name", "latitude", "longitude", "elevation"]
    latest = (
        station_entries(replies)
        .where(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(_latest(*fields).alias("_e"))
    )
    return latest.select("station_id", *[F.col("_e")[f].alias(f) for f in fields])


def first_stations(catalog: DataFrame, n: int = 25) -> DataFrame:
    """The ``n`` catalog entries with the smallest station ids (a top-n, not a sort)."""
    return catalog.orderBy("station_id").limit(n)


def latest_values(observations: DataFrame, require_value: bool = True) -> DataFrame:
    """Each station, date and type once, from the latest reply holding it."""
    obs = observations.where(F.col("value").isNotNull()) if require_value else observations
    return (
        obs.groupBy("station_id", "date", "datatype")
        .agg(_latest("value").alias("_l"))
        .select(
            "station_id",
            "date",
            "datatype",
            F.col("_l")["value"].alias("value"),
            F.col("_l")["requested_at"].alias("requested_at"),
            F.col("_l")["response_id"].alias("response_id"),
        )
    )


def calendar_day(date: str = "date") -> Column:
    """The calendar day of an observation date (its first ten characters)."""
    return F.try_to_date(F.substring(F.col(date), 1, 10), "yyyy-MM-dd")


def filter_observations(
    observations: DataFrame,
    start: str | dt.date,
    end: str | dt.date,
    types: list[str] | None = None,
    station_ids: list[str] | None = None,
) -> DataFrame:
    """Observations of the chosen stations and types within [start, end]."""
    day = calendar_day()
    cond = day.between(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))
    cond = cond & F.col("datatype").isin(types or TEMPERATURE_TYPES)
    if station_ids is not None:
        cond = cond & F.col("station_id").isin(list(station_ids))
    return observations.where(F.coalesce(cond, F.lit(False)))


def recent_observations(observations: DataFrame, as_of: str | dt.date, days: int = 30) -> DataFrame:
    """Observations whose calendar day lies in [as_of - days, as_of]."""
    end = F.lit(str(as_of)).cast("date")
    day = calendar_day()
    return observations.where(
        F.coalesce(day.between(F.date_sub(end, days), end), F.lit(False))
    )


def cap_per_station(observations: DataFrame, n: int = 1000) -> DataFrame:
    """At most ``n`` observations per station, smallest (date, type, value) first.

    The rank filter lets Spark keep only the first ``n`` per station inside
    each task before the shuffle.
    """
    order = Window.partitionBy("station_id").orderBy(
        F.col("date").asc_nulls_first(),
        F.col("datatype").asc_nulls_first(),
        F.col("value").asc_nulls_first(),
    )
    return (
        observations.withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") <= n)
        .drop("_rank")
    )


def build_readings(observations: DataFrame, catalog: DataFrame, sent_at: Column | None = None) -> DataFrame:
    """Join observations to the catalog and shape them as topic readings.

    An inner equi-join: observations of unknown stations and stations
    without observations give nothing. The join strategy is left to Spark:
    adaptive execution broadcasts the catalog when its measured size is
    small and keeps a shuffle join when it is not, since the catalog grows
    with the data.
    """
    joined = observations.join(catalog, "station_id", "inner")
    return joined.select(
        "station_id",
        "station_name",
        F.struct(
            F.col("latitude").alias("latitude"),
            F.col("longitude").alias("longitude"),
            F.col("elevation").alias("elevation"),
        ).alias("station_location"),
        "date",
        F.col("datatype").alias("type"),
        "value",
        (sent_at if sent_at is not None else F.lit(None)).cast("long").alias("timestamp"),
    )


def reply_outcomes(replies: DataFrame, source: str) -> DataFrame:
    """How each reply fared: ``error``, ``unreadable``, ``empty`` or ``ok``."""
    shape = F.from_json("body", REPLY_SHAPE, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN})
    is_object = is_json_object("body")
    non_empty = F.coalesce(F.json_array_length(shape["results"]) > 0, F.lit(False))
    outcome = (
        F.when(F.col("status") != OK, "error")
        .when(~is_object, "unreadable")
        .when(~non_empty, "empty")
        .otherwise("ok")
    )
    return unique_replies(replies).select(
        F.lit(source).alias("source"), "status", outcome.alias("outcome")
    )


def failed_responses(station_replies: DataFrame, observation_replies: DataFrame) -> DataFrame:
    """Reply counts per request kind, status and outcome."""
    outcomes = reply_outcomes(station_replies, "station").unionByName(
        reply_outcomes(observation_replies, "observation")
    )
    return outcomes.groupBy("source", "status", "outcome").agg(
        F.count(F.lit(1)).alias("reply_count")
    )


def observation_gaps(replies: DataFrame) -> DataFrame:
    """Station days in the requested span without a TMAX or TMIN value.

    The expected (station, day, type) frame is generated per station from
    its own span with ``sequence`` (a generator, not a join), then the
    observations present are removed with an anti-join.
    """
    ok = unique_replies(replies).where(F.col("status") == OK)
    spans = ok.groupBy("station_id").agg(
        F.min(F.try_to_date("start_date", "yyyy-MM-dd")).alias("_from"),
        F.max(F.try_to_date("end_date", "yyyy-MM-dd")).alias("_to"),
    )
    # An unreadable or reversed span expects no days.
    days = F.when(F.col("_to") >= F.col("_from"), F.sequence("_from", "_to"))
    types = F.array(*[F.lit(t) for t in TEMPERATURE_TYPES])
    expected = spans.select("station_id", F.explode(days).alias("day")).select(
        "station_id", "day", F.explode(types).alias("datatype")
    )
    present = (
        observation_entries(replies)
        .where(F.col("value").isNotNull())
        .select("station_id", calendar_day().alias("day"), "datatype")
        .distinct()
    )
    return expected.join(present, ["station_id", "day", "datatype"], "left_anti")


def observation_revisions(observations: DataFrame) -> DataFrame:
    """Observations seen with two or more distinct values across replies."""
    order = F.struct("requested_at", "response_id", "value")
    per_value = (
        observations.where(F.col("value").isNotNull())
        .groupBy("station_id", "date", "datatype", "value")
        .agg(F.min(order).alias("_first"), F.max(order).alias("_last"))
    )
    return (
        per_value.groupBy("station_id", "date", "datatype")
        .agg(
            F.min("_first").alias("_first"),
            F.max("_last").alias("_last"),
            F.count(F.lit(1)).alias("value_count"),
        )
        .where(F.col("value_count") >= 2)
        .select(
            "station_id",
            "date",
            "datatype",
            F.col("_first")["value"].alias("first_value"),
            F.col("_last")["value"].alias("last_value"),
            "value_count",
        )
    )


def daily_temperature_range(observations: DataFrame) -> DataFrame:
    """TMAX minus TMIN per station and date, from each value's latest revision."""
    latest = latest_values(observations).where(F.col("datatype").isin(TEMPERATURE_TYPES))
    return (
        latest.groupBy("station_id", "date")
        .agg(
            F.max(F.when(F.col("datatype") == "TMAX", F.col("value"))).alias("tmax"),
            F.max(F.when(F.col("datatype") == "TMIN", F.col("value"))).alias("tmin"),
        )
        .where(F.col("tmax").isNotNull() & F.col("tmin").isNotNull())
        .withColumn("range", F.col("tmax") - F.col("tmin"))
    )


def regional_daily_means(observations: DataFrame, catalog: DataFrame, size: int = 5) -> DataFrame:
    """Mean TMAX and TMIN per grid cell and date, from latest revisions and
    catalog coordinates."""
    latest = latest_values(observations).where(F.col("datatype").isin(TEMPERATURE_TYPES))
    placed = catalog.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "station_id",
        grid_cell("latitude", size).alias("lat_grid"),
        grid_cell("longitude", size).alias("long_grid"),
    )
    joined = latest.join(placed, "station_id", "inner")
    return joined.groupBy("lat_grid", "long_grid", "date").agg(
        F.avg(F.when(F.col("datatype") == "TMAX", F.col("value"))).alias("mean_tmax"),
        F.avg(F.when(F.col("datatype") == "TMIN", F.col("value"))).alias("mean_tmin"),
        F.count_distinct("station_id").alias("stations"),
    )
