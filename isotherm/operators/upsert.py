"""Stored, keyed tables kept current by merging new replies.

A table is a folder of immutable snapshots (``data/version=N``) plus a small
log of committed versions. A merge reads the latest snapshot, folds in the
new rows and commits the next version, so a failed merge never leaves a
half-written table behind. Each key remembers the last reply applied to it
(``applied_at``, ``applied_id``); replies at or before that point are
skipped, which makes re-running a merge on the same replies a no-op.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

OBS_KEY = ["station_id", "date", "datatype"]
OBSERVATION_COLUMNS = OBS_KEY + ["value", "first_seen", "updated_at", "revisions"]
CATALOG_FIELDS = ["station_name", "latitude", "longitude", "elevation"]
CATALOG_COLUMNS = ["station_id"] + CATALOG_FIELDS + ["first_seen", "last_seen", "name_changes"]


def _latest_version(spark: SparkSession, table: str) -> int | None:
    try:
        log = spark.read.schema("version long").parquet(f"{table}/_versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    row = log.agg(F.max("version")).first()
    return None if row is None else row[0]


def _snapshot(spark: SparkSession, table: str) -> tuple[int, DataFrame | None]:
    version = _latest_version(spark, table)
    if version is None:
        return 0, None
    return version, spark.read.parquet(f"{table}/data/version={version}")


def read_table(spark: SparkSession, table: str) -> DataFrame | None:
    """The latest committed snapshot, or None before the first merge."""
    return _snapshot(spark, table)[1]


def _commit(spark: SparkSession, table: str, version: int, snapshot: DataFrame) -> None:
    snapshot.write.mode("overwrite").parquet(f"{table}/data/version={version}")
    spark.createDataFrame([(version,)], "version long").write.mode("append").parquet(f"{table}/_versions")


def _unapplied(rows: DataFrame, state: DataFrame | None, key: list[str]) -> DataFrame:
    """Rows newer than the last reply applied to their key, in which null is a
    value like any other."""
    if state is None:
        return rows
    applied = state.select(*[F.col(c).alias(f"_applied_{c}") for c in key], "applied_at", "applied_id")
    same = [F.col(c).eqNullSafe(F.col(f"_applied_{c}")) for c in key]
    newer = F.struct("requested_at", "response_id") > F.struct("applied_at", "applied_id")
    return (
        rows.join(applied, functools.reduce(Column.__and__, same), "left")
        .where(F.col("applied_at").isNull() | newer)
        .select(rows.columns)
    )


def merge_observations(spark: SparkSession, table: str, observations: DataFrame) -> None:
    """Apply observation entries (with ``requested_at`` and ``response_id``).

    Entries without a value change nothing. A new key is inserted; a known
    key whose value differs is updated and counts one revision; an equal
    value changes nothing.
    """
    version, state = _snapshot(spark, table)
    entries = _unapplied(
        observations.where(F.col("value").isNotNull()).select(*OBS_KEY, "value", "requested_at", "response_id"),
        state,
        OBS_KEY,
    )
    steps = entries.select(
        *OBS_KEY,
        "value",
        F.col("requested_at").alias("_at"),
        F.col("response_id").alias("_id"),
        F.lit(None).cast("timestamp").alias("first_seen"),
        F.lit(None).cast("timestamp").alias("updated_at"),
        F.lit(None).cast("long").alias("revisions"),
    )
    if state is not None:
        seeds = state.select(
            *OBS_KEY,
            "value",
            F.col("applied_at").alias("_at"),
            F.col("applied_id").alias("_id"),
            "first_seen",
            "updated_at",
            "revisions",
        )
        steps = seeds.unionByName(steps)
    order = Window.partitionBy(*OBS_KEY).orderBy("_at", "_id")
    prev = F.lag("value").over(order)
    is_new = F.col("revisions").isNull()
    flagged = steps.withColumn("_inserted", is_new & prev.isNull()).withColumn(
        "_changed", is_new & prev.isNotNull() & (F.col("value") != prev)
    )
    merged = flagged.groupBy(*OBS_KEY).agg(
        F.max(F.struct("_at", "_id", "value")).alias("_last"),
        F.min("first_seen").alias("_seed_first"),
        F.min(F.when(F.col("_inserted"), F.col("_at"))).alias("_inserted_at"),
        F.max("updated_at").alias("_seed_updated"),
        F.max(F.when(F.col("_inserted") | F.col("_changed"), F.col("_at"))).alias("_touched_at"),
        F.sum("revisions").alias("_seed_revisions"),
        F.sum(F.col("_changed").cast("long")).alias("_new_revisions"),
    )
    snapshot = merged.select(
        *OBS_KEY,
        F.col("_last")["value"].alias("value"),
        F.coalesce("_seed_first", "_inserted_at").alias("first_seen"),
        F.greatest("_seed_updated", "_touched_at").alias("updated_at"),
        (F.coalesce("_seed_revisions", F.lit(0)) + F.coalesce("_new_revisions", F.lit(0))).alias("revisions"),
        F.col("_last")["_at"].alias("applied_at"),
        F.col("_last")["_id"].alias("applied_id"),
    )
    _commit(spark, table, version + 1, snapshot)


def merge_catalog(spark: SparkSession, table: str, entries: DataFrame) -> None:
    """Apply catalog listings (``station_entries`` rows).

    Fields come from each station's latest listing (absent keys are null,
    not carried over); ``first_seen``/``last_seen`` span its listings and
    ``name_changes`` counts names that differ from the previous listing.
    """
    version, state = _snapshot(spark, table)
    listings = _unapplied(
        entries.where(F.col("station_id").isNotNull()).select(
            "station_id", *CATALOG_FIELDS, "requested_at", "response_id"
        ),
        state,
        ["station_id"],
    )
    steps = listings.select(
        "station_id",
        *CATALOG_FIELDS,
        F.col("requested_at").alias("_at"),
        F.col("response_id").alias("_id"),
        F.col("requested_at").alias("first_seen"),
        F.col("requested_at").alias("last_seen"),
        F.lit(None).cast("long").alias("name_changes"),
    )
    if state is not None:
        seeds = state.select(
            "station_id",
            *CATALOG_FIELDS,
            F.col("applied_at").alias("_at"),
            F.col("applied_id").alias("_id"),
            "first_seen",
            "last_seen",
            "name_changes",
        )
        steps = seeds.unionByName(steps)
    order = Window.partitionBy("station_id").orderBy("_at", "_id")
    prev_name = F.lag("station_name").over(order)
    has_prev = F.lag("_at").over(order).isNotNull()
    flagged = steps.withColumn(
        "_changed",
        F.col("name_changes").isNull() & has_prev & ~F.col("station_name").eqNullSafe(prev_name),
    )
    merged = flagged.groupBy("station_id").agg(
        F.max(F.struct("_at", "_id", *CATALOG_FIELDS)).alias("_last"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        (F.coalesce(F.sum("name_changes"), F.lit(0)) + F.sum(F.col("_changed").cast("long"))).alias(
            "name_changes"
        ),
    )
    snapshot = merged.select(
        "station_id",
        *[F.col("_last")[f].alias(f) for f in CATALOG_FIELDS],
        "first_seen",
        "last_seen",
        "name_changes",
        F.col("_last")["_at"].alias("applied_at"),
        F.col("_last")["_id"].alias("applied_id"),
    )
    _commit(spark, table, version + 1, snapshot)
