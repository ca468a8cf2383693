"""Event-time window statistics, shared by batch jobs and streaming queries.

Every aggregate here is mergeable (sum, count, min, max), so Spark runs a
partial aggregate before the shuffle: a hot station or cell is reduced to one
row per task and window before any data moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.geo import grid_cell
from isotherm.functions.times import utc_day

STATION_KEYS = ["station_id", "station_name"]
CELL_KEYS = ["lat_grid", "long_grid"]


def window_aggregates(value: str) -> list[Column]:
    """Mean, maximum and minimum of the non-null values, and the row count."""
    v = F.col(value)
    return [
        F.avg(v).alias("avg_temp"),
        F.max(v).alias("max_temp"),
        F.min(v).alias("min_temp"),
        F.count(F.lit(1)).alias("reading_count"),
    ]


def station_stats(
    readings: DataFrame,
    window: str = "5 minutes",
    by_type: bool = False,
    time_col: Column | str = "event_time",
    value: str = "value",
) -> DataFrame:
    """Average, maximum, minimum and count per station and tumbling window.

    Windows are epoch-aligned and half-open; rows with a null time join no
    window. TMAX and TMIN are pooled unless ``by_type``. Values stay in
    tenths of °C; NaN sorts above every number and makes the mean NaN.
    Works unchanged on a stream with a watermark on ``time_col``.
    """
    keys = STATION_KEYS + (["type"] if by_type else [])
    return readings.groupBy(F.window(time_col, window).alias("window"), *keys).agg(*window_aggregates(value))


def with_cells(readings: DataFrame, size: int = 5, mode: str = "trunc") -> DataFrame:
    """Add ``lat_grid`` and ``long_grid`` for ``size``-degree cells."""
    return readings.withColumn("lat_grid", grid_cell("latitude", size, mode)).withColumn(
        "long_grid", grid_cell("longitude", size, mode)
    )


def regional_stats(
    readings: DataFrame,
    window: str = "5 minutes",
    size: int = 5,
    mode: str = "trunc",
    distinct_stations: bool = False,
    time_col: str = "event_time",
    value: str = "value",
    by_type: bool = False,
) -> DataFrame:
    """Mean reading and reading count per grid cell and tumbling window.

    ``station_count`` counts readings, not stations; the mean weights
    readings. With ``distinct_stations`` the count is named
    ``reading_count`` and ``distinct_stations`` counts distinct non-null
    station ids (batch only: it uses an exact distinct aggregate).
    """
    cells = with_cells(readings, size, mode)
    keys = CELL_KEYS + (["type"] if by_type else [])
    grouped = cells.groupBy(F.window(time_col, window).alias("window"), *keys)
    if distinct_stations:
        return grouped.agg(
            F.avg(value).alias("region_avg_temp"),
            F.count(F.lit(1)).alias("reading_count"),
            F.count_distinct("station_id").alias("distinct_stations"),
        )
    return grouped.agg(
        F.avg(value).alias("region_avg_temp"),
        F.count(F.lit(1)).alias("station_count"),
    )


def rollup_parts(
    readings: DataFrame,
    window: str = "5 minutes",
    time_col: Column | str = "event_time",
    value: str = "value",
) -> DataFrame:
    """Station windows carrying mergeable parts: sum and count of non-null
    values, maximum, minimum and row count, so they can be rolled up."""
    v = F.col(value)
    return readings.groupBy(F.window(time_col, window).alias("window"), *STATION_KEYS).agg(
        F.sum(v).alias("value_sum"),
        F.count(v).alias("value_count"),
        F.max(v).alias("max_temp"),
        F.min(v).alias("min_temp"),
        F.count(F.lit(1)).alias("reading_count"),
    )


def roll_up(parts: DataFrame, window: str = "1 hour") -> DataFrame:
    """Merge station window parts into longer windows (for example hours)."""
    return (
        parts.groupBy(F.window(F.window_time("window"), window).alias("window"), *STATION_KEYS)
        .agg(
            F.sum("value_sum").alias("value_sum"),
            F.sum("value_count").alias("value_count"),
            F.max("max_temp").alias("max_temp"),
            F.min("min_temp").alias("min_temp"),
            F.sum("reading_count").alias("reading_count"),
        )
        .withColumn(
            "avg_temp",
            F.when(F.col("value_count") > 0, F.col("value_sum") / F.col("value_count")),
        )
    )


def flatten_window(df: DataFrame, window_col: str = "window") -> DataFrame:
    """Replace the window struct by leading ``window_start`` and ``window_end``."""
    rest = [c for c in df.columns if c != window_col]
    return df.select(
        F.col(window_col)["start"].alias("window_start"),
        F.col(window_col)["end"].alias("window_end"),
        *rest,
    )


STATION_STATS_COLUMNS = [
    "window_start",
    "window_end",
    "station_id",
    "station_name",
    "avg_temp",
    "max_temp",
    "min_temp",
    "reading_count",
]
REGIONAL_STATS_COLUMNS = [
    "window_start",
    "window_end",
    "lat_grid",
    "long_grid",
    "region_avg_temp",
    "station_count",
]


def regional_totals(readings: DataFrame, size: int = 5) -> DataFrame:
    """Daily totals at three levels: ``cell``, ``zone`` (one latitude) and
    ``globe``, from one pass over the readings.

    ``readings`` need station_id, event_time, coordinates and value. Each row
    counts its readings and distinct stations. Unknown coordinates form groups
    of their own; only ``level`` tells their nulls from those of totals.
    """
    # A station's readings meet before levels are formed, so each of the three
    # passes over the partial results holds a row per station, cell and day.
    per_station = (
        with_cells(readings, size)
        .groupBy(utc_day("event_time").alias("day"), *CELL_KEYS, "station_id")
        .agg(
            F.count("*").alias("n"), F.sum("value").alias("total"), F.max("value").alias("high"), F.min("value").alias("low")
        )
    )
    day, lat, long = F.col("day"), F.col("lat_grid"), F.col("long_grid")
    grouped = per_station.groupingSets([[day, lat, long], [day, lat], [day]], day, lat, long)
    level = F.when(F.grouping("lat_grid") == 1, "globe").when(F.grouping("long_grid") == 1, "zone").otherwise("cell")
    return grouped.agg(
        level.alias("level"),
        F.sum("n").alias("reading_count"),
        F.count_distinct("station_id").alias("station_count"),
        (F.sum("total") / F.sum("n")).alias("avg_temp"),
        F.max("high").alias("max_temp"),
        F.min("low").alias("min_temp"),
    )
