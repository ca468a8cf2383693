"""Data-quality checks: every message gets the first check it fails."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.operators.analysis import HIGHEST_TENTHS, LOWEST_TENTHS

KNOWN_TYPES = ["TMAX", "TMIN"]

# Reasons, in the order they are checked.
REASONS = [
    "corrupt",
    "missing_station",
    "bad_time",
    "unknown_type",
    "bad_coordinate",
    "bad_value",
    "ok",
]


def _bad_coordinate() -> Column:
    lat, lon = F.col("latitude"), F.col("longitude")
    bad_lat = lat.isNotNull() & (F.isnan(lat) | ~lat.between(-90.0, 90.0))
    bad_lon = lon.isNotNull() & (F.isnan(lon) | ~lon.between(-180.0, 180.0))
    return bad_lat | bad_lon


def quality_reason() -> Column:
    """The first failed check of a decoded reading with event time, or ``ok``."""
    v = F.col("value")
    return (
        F.when(F.col("is_corrupt"), "corrupt")
        .when(F.coalesce(F.col("station_id").rlike(r"(?U)^\s*$"), F.lit(True)), "missing_station")
        .when(F.col("event_time").isNull(), "bad_time")
        .when(~F.coalesce(F.col("type").isin(KNOWN_TYPES), F.lit(False)), "unknown_type")
        .when(_bad_coordinate(), "bad_coordinate")
        .when(
            v.isNull() | F.isnan(v) | ~v.between(LOWEST_TENTHS, HIGHEST_TENTHS), "bad_value"
        )
        .otherwise("ok")
    )


def classify(readings: DataFrame) -> DataFrame:
    return readings.withColumn("reason", quality_reason())


def reason_counts(classified: DataFrame) -> DataFrame:
    return classified.groupBy("reason").agg(F.count(F.lit(1)).alias("message_count"))
