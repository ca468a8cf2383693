"""Where a job finds its input tables inside a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isotherm.session import use_utc
from isotherm.sources.replies import (
    OBSERVATION_TABLE,
    STATION_TABLE,
    read_observation_replies,
    read_station_replies,
)
from isotherm.sources.topic import TABLE as MESSAGES_TABLE
from isotherm.sources.topic import read_messages


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_messages(spark, table_path(data_dir, MESSAGES_TABLE))


def station_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_station_replies(spark, table_path(data_dir, STATION_TABLE))


def observation_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_observation_replies(spark, table_path(data_dir, OBSERVATION_TABLE))
