"""Saved replies of the station-catalog and daily-observation requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isotherm.schemas import OBSERVATION_REPLY, STATION_REPLY

STATION_TABLE = "station_responses"
OBSERVATION_TABLE = "observation_responses"


def read_station_replies(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STATION_REPLY).parquet(path)


def read_observation_replies(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(OBSERVATION_REPLY).parquet(path)


def read_observation_replies_stream(
    spark: SparkSession, folder: str, file_glob: str | None = f"{OBSERVATION_TABLE}.parque[t]"
) -> DataFrame:
    """Saved observation replies as a stream. ``folder`` and ``file_glob`` work
    as in ``topic.read_messages_stream``."""
    reader = spark.readStream.schema(OBSERVATION_REPLY)
    return reader.parquet(f"{folder.rstrip('/')}/{file_glob}" if file_glob else folder)
