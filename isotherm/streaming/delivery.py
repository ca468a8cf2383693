"""Confirmation that published observations reached the topic in time."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.times import utc_day
from isotherm.operators.messages import decode_readings
from isotherm.operators.replies import observation_entries
from isotherm.streaming.queries import earlier_batches

PUBLISHED_KEY = ["response_id", "date", "datatype", "value"]
REPORT = """
    response_id long, station_id string, date string, datatype string, value double, requested_day date,
    status string, arrived_at timestamp, partition int, offset long
"""


def deliveries(replies: DataFrame, messages: DataFrame, limit: str = "1 hour") -> DataFrame:
    """Every fetched observation with each message that confirms it.

    Both inputs are streams. A message confirms an observation of equal
    station, date, type and value if it arrived at most ``limit`` before or
    after the fetch, as hosts' clocks differ. Matches come at once; an
    observation without one comes with nulls when the watermarks of both
    inputs have passed its time limit. State is kept for that long only.
    """
    published = (
        observation_entries(replies, unique=False)
        .where(F.col("value").isNotNull())
        .withWatermark("requested_at", "0 seconds")
    )
    arrived = (
        decode_readings(messages)
        .select(
            F.col("station_id").alias("_station"),
            F.col("date").alias("_date"),
            F.col("type").alias("_type"),
            F.col("value").alias("_value"),
            "arrived_at",
            "partition",
            "offset",
        )
        .withWatermark("arrived_at", "0 seconds")
    )
    wait = F.expr(f"INTERVAL {limit}")
    same = (
        (F.col("station_id") == F.col("_station"))
        & (F.col("date") == F.col("_date"))
        & (F.col("datatype") == F.col("_type"))
        & (F.col("value") == F.col("_value"))
        & (F.col("arrived_at") >= F.col("requested_at") - wait)
        & (F.col("arrived_at") <= F.col("requested_at") + wait)
    )
    return published.join(arrived, same, "left_outer").select(
        "station_id", *PUBLISHED_KEY, utc_day("requested_at").alias("requested_day"), "arrived_at", "partition", "offset"
    )


def report_once(path: str) -> Callable[[DataFrame, int], None]:
    """A micro-batch writer that reports each observation of ``deliveries``
    once, with its first match.

    Every batch has a folder of its own, so one repeated after a failure
    replaces itself. What an earlier batch reported is left out; only the days
    that the batch has rows for are compared.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        match = F.when(F.col("arrived_at").isNotNull(), F.struct("arrived_at", "partition", "offset"))
        found = (
            batch.groupBy(*PUBLISHED_KEY, "station_id", "requested_day")
            .agg(F.min(match).alias("first"))
            .withColumn("status", F.when(F.col("first").isNull(), "missing").otherwise("confirmed"))
            .select("*", *[F.col("first")[c].alias(c) for c in ("arrived_at", "partition", "offset")])
            .drop("first")
            .persist()
        )
        fresh = found
        if batch_id:
            old = earlier_batches(found, path, "requested_day", batch_id).alias("old")
            keys = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in (*PUBLISHED_KEY, "requested_day")]
            fresh = found.alias("new").join(old, functools.reduce(Column.__and__, keys), "left_anti")
        fresh.write.mode("overwrite").partitionBy("requested_day").parquet(f"{path}/batch={batch_id}")
        found.unpersist()

    return write
