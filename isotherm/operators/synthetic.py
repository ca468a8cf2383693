"""Synthetic readings: every catalog station at every tick of a time range."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions.synthetic import diurnal_offset, latitude_baseline, noise
from isotherm.functions.temperature import celsius_to_tenths
from isotherm.functions.times import utc_hour

# Ticks are generated in blocks of this many per row, so no single row ever
# expands into an unbounded array.
TICKS_PER_BLOCK = 1440


def _micros(t: dt.datetime) -> int:
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return int(round(t.timestamp() * 1_000_000))


def station_ticks(
    stations: DataFrame,
    start: dt.datetime,
    end: dt.datetime,
    step: dt.timedelta = dt.timedelta(minutes=1),
) -> DataFrame:
    """Every station paired with every tick ``start, start + step, …`` before ``end``.

    Built with generators rather than a join: each station row expands into
    blocks of ticks, the (station, block) rows are spread over the cluster,
    and each then expands into its ticks. Adds ``tick``; keeps the station
    columns.
    """
    step_us = int(step / dt.timedelta(microseconds=1))
    if step_us <= 0:
        raise ValueError("step must be positive")
    start_us, end_us = _micros(start), _micros(end)
    n = max(0, math.ceil((end_us - start_us) / step_us))
    if n == 0:
        return stations.withColumn("tick", F.lit(None).cast("timestamp")).where(F.lit(False))
    blocks = math.ceil(n / TICKS_PER_BLOCK)
    per_block = stations.withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    spread = per_block.repartition("station_id", "_block")
    first = F.col("_block") * F.lit(TICKS_PER_BLOCK)
    last = F.least(first + F.lit(TICKS_PER_BLOCK), F.lit(n)) - F.lit(1)
    ticks = spread.withColumn("_k", F.explode(F.sequence(first, last)))
    tick = F.timestamp_micros(F.lit(start_us) + F.col("_k").cast("long") * F.lit(step_us))
    return ticks.withColumn("tick", tick).drop("_block", "_k")


def generate_readings(
    stations: DataFrame,
    start: dt.datetime,
    end: dt.datetime,
    step: dt.timedelta = dt.timedelta(minutes=1),
    seed: int = 0,
) -> DataFrame:
    """One synthetic TMAX reading per located station per tick.

    ``value = 10 × (25 − |lat|/3 + 5·sin((hour − 4)·π/12) + noise)`` in
    tenths of °C, with noise in [-1, 1) hashed from seed, station and tick,
    so the table does not depend on how the work is split.
    """
    located = stations.where(F.col("latitude").isNotNull())
    ticks = station_ticks(located, start, end, step)
    celsius = (
        latitude_baseline("latitude")
        + diurnal_offset(utc_hour("tick"))
        + noise(seed, F.col("station_id"), F.col("tick"))
    )
    return ticks.select(
        "station_id",
        "station_name",
        "latitude",
        "longitude",
        F.lit(0.0).alias("elevation"),
        F.col("tick").alias("event_time"),
        F.lit("TMAX").alias("type"),
        celsius_to_tenths(celsius).alias("value"),
    )
