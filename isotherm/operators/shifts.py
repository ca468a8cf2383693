"""Stations that were moved or changed, found by comparison with neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.operators.neighbours import has_place, nearest_stations

SERIES = ["station_id", "datatype"]


def neighbour_pairs(values: DataFrame, catalog: DataFrame, k: int = 5) -> DataFrame:
    """(station_id, datatype, neighbour): the ``k`` nearest other stations with
    any value of the datatype. Only stations with a usable place take part."""
    placed = catalog.where(has_place()).select("station_id", "latitude", "longitude")
    series = values.select(*SERIES).distinct().join(placed, "station_id")
    spot = ["datatype", "latitude", "longitude"]
    # One more than asked for: the station itself is among them.
    found = nearest_stations(series.select(*spot).distinct(), series, k + 1, ["datatype"])
    pairs = series.join(found.withColumnRenamed("station_id", "neighbour"), spot).where("station_id <> neighbour")
    nearest = F.row_number().over(Window.partitionBy(*SERIES).orderBy("km", "neighbour"))
    return pairs.withColumn("_rank", nearest).where(F.col("_rank") <= k).select(*SERIES, "neighbour")


def neighbour_differences(values: DataFrame, catalog: DataFrame, k: int = 5) -> DataFrame:
    """(station_id, datatype, day, difference): how far a station's departure
    from its own mean lies above that of its neighbours on the same day. Days
    without a value of the station or of any neighbour are left out."""
    mean = F.avg("value").over(Window.partitionBy(*SERIES))
    departures = values.select(*SERIES, "day", (F.col("value") - mean).alias("departure"))
    around = (
        neighbour_pairs(values, catalog, k)
        .join(departures.withColumnRenamed("station_id", "neighbour"), ["neighbour", "datatype"])
        .groupBy(*SERIES, "day")
        .agg(F.avg("departure").alias("_around"))
    )
    return departures.join(around, [*SERIES, "day"]).select(
        *SERIES, "day", (F.col("departure") - F.col("_around")).alias("difference")
    )


def station_shifts(
    differences: DataFrame, limit: float = 12.0, min_days: int = 20, min_side: int = 5
) -> DataFrame:
    """The day on which each series of ``differences`` most likely changed level.

    This is the standard normal homogeneity test: with the differences scaled to
    mean 0 and deviation 1, ``score`` is the largest m·p² + k·q² over all cuts
    into m earlier days of mean p and k later ones of mean q, at least
    ``min_side`` each. ``shift`` is the later mean minus the earlier, unscaled,
    and ``shifted`` tells whether the score exceeds ``limit``. Series with fewer
    than ``min_days`` days, or without any variation, have no row.

    A series has one row a day, so a window over it stays small.
    """
    series = Window.partitionBy(*SERIES)
    before = series.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    d = F.col("difference")
    cuts = (
        differences.select(
            *SERIES,
            "day",
            F.count("*").over(series).alias("n"),
            F.avg(d).over(series).alias("mean"),
            F.stddev_pop(d).over(series).alias("deviation"),
            F.count("*").over(before).alias("m"),
            F.avg(d).over(before).alias("earlier"),
        )
        # Equal differences may vary by rounding.
        .where((F.col("n") >= min_days) & (F.col("deviation") > 1e-9))
        .where((F.col("m") >= min_side) & (F.col("n") - F.col("m") >= min_side))
        .withColumn("k", F.col("n") - F.col("m"))
        .withColumn("later", (F.col("mean") * F.col("n") - F.col("earlier") * F.col("m")) / F.col("k"))
    )
    scaled = lambda c: (F.col(c) - F.col("mean")) / F.col("deviation")
    score = F.col("m") * scaled("earlier") ** 2 + F.col("k") * scaled("later") ** 2
    shift = F.col("later") - F.col("earlier")
    # Of cuts that tie but for rounding, the earliest counts.
    best = F.max_by(F.struct("day", shift.alias("shift"), score.alias("score")), F.struct(F.round(score, 9), -F.unix_date("day")))
    return (
        cuts.groupBy(*SERIES)
        .agg(best.alias("best"))
        .select(*SERIES, F.col("best.day").alias("change_day"), "best.shift", "best.score")
        .withColumn("shifted", F.col("score") > limit)
    )
