"""Producer jobs: build reading messages and publish them to a topic or folder.

Each job publishes for real (to a folder, or to a broker with
``format="kafka"``), then reads its messages back and decodes them, so the
returned table is what a consumer of the topic would see.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions.times import epoch_seconds, iso_time
from isotherm.operators import messages as msg
from isotherm.operators import replies, synthetic
from isotherm.plans import ingest
from isotherm.plans.tables import messages
from isotherm.session import run_dir, use_utc
from isotherm.sources.topic import header, publish_messages, read_published

SYNTHETIC_START = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


def _now_seconds() -> Column:
    return epoch_seconds(F.current_timestamp())


def _publish(
    payloads: DataFrame,
    target: str,
    format: str,
    options: dict[str, str] | None,
    headers: dict[str, Column] | None = None,
) -> DataFrame:
    """Publish, then read this run's messages back through the decoder that
    consumers use. A header names the run, so a target that already holds
    messages can be published to again."""
    run = uuid.uuid4().hex
    publish_messages(payloads, target, format, options, headers={**(headers or {}), "run": F.lit(run)})
    published = read_published(payloads.sparkSession, target, format, options)
    return msg.decode_readings(published.where(header("run") == run), envelope=("headers",))


def station_ticks(
    spark: SparkSession,
    data_dir: str,
    start: dt.datetime = SYNTHETIC_START,
    end: dt.datetime | None = None,
    step: dt.timedelta = dt.timedelta(minutes=1),
) -> DataFrame:
    """Every catalog station at every tick of [start, end) (default one hour)."""
    end = end or start + dt.timedelta(hours=1)
    stations = ingest.catalog(spark, data_dir).select("station_id")
    return synthetic.station_ticks(stations, start, end, step)


def generate_readings(
    spark: SparkSession,
    data_dir: str,
    start: dt.datetime = SYNTHETIC_START,
    end: dt.datetime | None = None,
    step: dt.timedelta = dt.timedelta(minutes=1),
    seed: int = 7,
) -> DataFrame:
    """A reproducible load-test table: one reading per catalog station per tick."""
    end = end or start + dt.timedelta(days=1)
    return synthetic.generate_readings(ingest.catalog(spark, data_dir), start, end, step, seed)


def synthetic_feed(
    spark: SparkSession,
    data_dir: str,
    start: dt.datetime = SYNTHETIC_START,
    end: dt.datetime | None = None,
    seed: int = 7,
    target: str | None = None,
    format: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """The synthetic producer at scale: readings published as JSON messages."""
    use_utc(spark)
    end = end or start + dt.timedelta(hours=1)
    target = target or f"{run_dir(spark, 'synthetic_feed')}/topic"
    readings = generate_readings(spark, data_dir, start, end, seed=seed)
    record = F.struct(
        "station_id",
        "station_name",
        msg.location_struct().alias("station_location"),
        iso_time("event_time").alias("date"),
        "type",
        "value",
        _now_seconds().alias("timestamp"),
    )
    payloads = readings.select(msg.encode_json(record).alias("json"))
    return _publish(payloads, target, format, options).select(*msg.FLAT_FIELDS)


def live_ingest(
    spark: SparkSession,
    data_dir: str,
    as_of: str = "2024-03-06",
    days: int = 30,
    n_stations: int = 5,
    cap: int = 1000,
    target: str | None = None,
    format: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """The live producer as a batch: the first catalog stations, their recent
    daily observations (latest reply of each), enriched and published."""
    use_utc(spark)
    target = target or f"{run_dir(spark, 'live_ingest')}/topic"
    first = replies.first_stations(ingest.catalog(spark, data_dir), n_stations)
    obs = ingest.load_observations(spark, data_dir)
    chosen = obs.join(first.select("station_id"), "station_id", "left_semi")
    recent = replies.recent_observations(
        chosen.where(F.col("datatype").isin(replies.TEMPERATURE_TYPES)), as_of, days
    )
    latest = replies.latest_values(recent, require_value=False)
    capped = replies.cap_per_station(latest, cap)
    built = replies.build_readings(capped, first, _now_seconds())
    payloads = built.select(msg.encode_json(F.struct(*built.columns)).alias("json"))
    return _publish(payloads, target, format, options).select(*msg.FLAT_FIELDS)


def publish_readings(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    format: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Re-publish every decodable reading as an unkeyed JSON message.

    The source partition and offset travel as message headers, outside the
    payload, so the read-back can be checked against the source.
    """
    target = target or f"{run_dir(spark, 'publish')}/topic"
    decoded = msg.unique_decoded(messages(spark, data_dir)).where("is_object")
    payloads = msg.encode_readings(decoded)
    back = _publish(
        payloads,
        target,
        format,
        options,
        headers={"source_partition": F.col("partition"), "source_offset": F.col("offset")},
    )
    return back.select(
        header("source_partition").cast("int").alias("source_partition"),
        header("source_offset").cast("long").alias("source_offset"),
        *msg.FLAT_FIELDS,
    )
