"""A stored table of closed station windows, and its repair after late data.

The table is partitioned by the window's day and by the micro-batch that wrote
it. A repeated batch replaces its own part, and a repair replaces only the
parts that hold a window it changes.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from isotherm.functions.times import utc_day
from isotherm.operators.windows import STATION_STATS_COLUMNS
from isotherm.streaming.queries import in_partitions_of

PARTS = ["day", "batch"]
KEY = ["day", "window_start", "station_id", "station_name"]
#: The batch number of windows that only late readings fell into.
REPAIR = -1


def _write(rows: DataFrame, path: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PARTS).parquet(path)


def store_windows(path: str) -> Callable[[DataFrame, int], None]:
    """A micro-batch writer for the output of ``station_stats_stream``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        _write(batch.withColumns({"day": utc_day("window_start"), "batch": F.lit(batch_id).cast("long")}), path)

    return write


def read_windows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table, empty if no window was stored yet. ``schema`` is that of the
    windows without the table's own partition columns."""
    whole = T.StructType([*schema.fields, T.StructField("day", T.DateType()), T.StructField("batch", T.LongType())])
    try:
        return spark.read.schema(whole).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], whole)


def repair_windows(path: str, complete: DataFrame) -> int:
    """Put complete windows in place of those that miss late readings.

    ``complete`` has the columns of ``windows.STATION_STATS_COLUMNS``. A stored
    window with as many readings as its complete form is left alone, so a second
    repair writes nothing. Returns the number of parts written.
    """
    spark = complete.sparkSession
    complete = complete.select(*STATION_STATS_COLUMNS).withColumn("day", utc_day("window_start"))
    stored = read_windows(spark, path, complete.drop("day").schema).where(in_partitions_of(complete, "day"))
    old, new = stored.alias("old"), complete.alias("new")
    same = functools.reduce(Column.__and__, [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in KEY])
    changed = F.col("new.reading_count").isNotNull() & ~F.col("new.reading_count").eqNullSafe(F.col("old.reading_count"))
    merged = old.join(new, same, "full_outer").select(
        *[F.when(changed, F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in STATION_STATS_COLUMNS],
        F.coalesce("old.day", "new.day").alias("day"),
        F.coalesce("old.batch", F.lit(REPAIR)).alias("batch"),
        changed.alias("changed"),
    )
    affected = merged.where("changed").select(*PARTS).distinct()
    # Written elsewhere first, as the new parts are made from those they replace.
    parts = merged.join(affected, PARTS, "left_semi").drop("changed").checkpoint()
    written = parts.select(*PARTS).distinct().count()
    if written:
        _write(parts, path)
    return written
