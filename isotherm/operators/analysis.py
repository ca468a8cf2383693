"""Batch analyses over decoded readings (see ``messages.readings``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions.temperature import celsius_to_fahrenheit, tenths_to_celsius
from isotherm.functions.times import utc_day, utc_hour_start
from isotherm.operators.windows import with_cells

# Plausible temperatures, in tenths of °C: anything outside (such as the
# -9999 "missing" sentinel) is not a measurement.
LOWEST_TENTHS = -900.0
HIGHEST_TENTHS = 600.0


def plausible_value(value: Column | str = "value") -> Column:
    """The value is a number within the plausible range (not null, not NaN)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.coalesce(
        v.isNotNull() & ~F.isnan(v) & v.between(LOWEST_TENTHS, HIGHEST_TENTHS), F.lit(False)
    )


def located(readings: DataFrame) -> DataFrame:
    """Readings that name a station and carry an event time."""
    return readings.where(F.col("station_id").isNotNull() & F.col("event_time").isNotNull())


def delay_seconds() -> Column:
    """Arrival time minus event time, in seconds (negative when clocks disagree)."""
    return (F.unix_micros("arrived_at") - F.unix_micros("event_time")) / F.lit(1e6)


def stats_in_units(flat_stats: DataFrame) -> DataFrame:
    """Convert station statistics from tenths of °C to °C and °F."""
    c = {n: tenths_to_celsius(f"{n}_temp") for n in ("avg", "max", "min")}
    return flat_stats.select(
        "window_start",
        "window_end",
        "station_id",
        "station_name",
        c["avg"].alias("avg_c"),
        c["max"].alias("max_c"),
        c["min"].alias("min_c"),
        celsius_to_fahrenheit(c["avg"]).alias("avg_f"),
        celsius_to_fahrenheit(c["max"]).alias("max_f"),
        celsius_to_fahrenheit(c["min"]).alias("min_f"),
        "reading_count",
    )


def daily_extremes(readings: DataFrame) -> DataFrame:
    """Per station and UTC day: largest and smallest value, count, first and last time."""
    valid = located(readings).where(F.col("value").isNotNull() & ~F.isnan("value"))
    return (
        valid.groupBy("station_id", utc_day("event_time").alias("day"))
        .agg(
            F.max("value").alias("day_max"),
            F.min("value").alias("day_min"),
            F.count(F.lit(1)).alias("reading_count"),
            F.min("event_time").alias("first_reading"),
            F.max("event_time").alias("last_reading"),
        )
    )


def nearest_rank_quantiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    fractions: list[float],
    names: list[str],
    accuracy: int = 10000,
) -> DataFrame:
    """Per group: ``reading_count`` and, for each fraction p, a value of the
    group such that the number of values at or below it is nearest to p·n.

    A mergeable sketch proposes a value; a second aggregate counts the values
    at or below it and finds the next lower one, and the nearer of the two is
    returned (the lower one if both are as near). Both passes are summarised
    inside each task before the shuffle. Keys must not be null.
    """
    proposed = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.percentile_approx(value, fractions, accuracy).alias("_p"),
    )
    v, parts = F.col(value), []
    for i in range(len(fractions)):
        guess = F.col("_p")[i]
        parts += [
            F.max(guess).alias(f"_guess{i}"),
            F.count(F.when(v <= guess, 1)).alias(f"_upto{i}"),
            F.count(F.when(v < guess, 1)).alias(f"_below{i}"),
            F.max(F.when(v < guess, v)).alias(f"_lower{i}"),
        ]
    counted = df.join(proposed, keys).groupBy(*keys, "reading_count").agg(*parts)

    def nearest(i: int, p: float) -> F.Column:
        rank = F.col("reading_count") * F.lit(p)
        lower = F.abs(F.col(f"_below{i}") - rank) <= F.abs(F.col(f"_upto{i}") - rank)
        return F.when(lower & F.col(f"_lower{i}").isNotNull(), F.col(f"_lower{i}")).otherwise(
            F.col(f"_guess{i}")
        )

    return counted.select(
        *keys,
        "reading_count",
        *[nearest(i, p).alias(name) for i, (p, name) in enumerate(zip(fractions, names))],
    )


def delivery_lag_percentiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 95th and 99th percentile of arrival delay per station
    (nearest rank; approximate for large stations)."""
    d = located(readings).select("station_id", delay_seconds().alias("delay_seconds"))
    return nearest_rank_quantiles(
        d, ["station_id"], "delay_seconds", [0.5, 0.95, 0.99], ["p50", "p95", "p99"], accuracy
    )


def cell_percentiles(readings: DataFrame, size: int = 5, accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile of plausible readings per cell and hour
    (nearest rank; approximate for large groups)."""
    cells = with_cells(located(readings).where(plausible_value()), size)
    cells = cells.where(F.col("lat_grid").isNotNull() & F.col("long_grid").isNotNull()).select(
        "lat_grid", "long_grid", utc_hour_start("event_time").alias("hour_start"), "value"
    )
    return nearest_rank_quantiles(
        cells, ["lat_grid", "long_grid", "hour_start"], "value", [0.5, 0.95], ["p50", "p95"], accuracy
    )


def approx_stations_per_cell(readings: DataFrame, size: int = 5, rsd: float = 0.01) -> DataFrame:
    """Readings and approximate distinct stations per cell and UTC day (HyperLogLog++)."""
    cells = with_cells(located(readings), size)
    cells = cells.where(F.col("lat_grid").isNotNull() & F.col("long_grid").isNotNull())
    return cells.groupBy("lat_grid", "long_grid", utc_day("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.approx_count_distinct("station_id", rsd).alias("stations"),
    )


def hottest_stations_daily(readings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stations with the highest plausible reading on each UTC day.

    The rank filter lets Spark keep only the top ``k`` per day inside each
    task before the shuffle, so a day with millions of stations never
    gathers in one place.
    """
    daily = (
        located(readings)
        .where(plausible_value())
        .groupBy(utc_day("event_time").alias("day"), "station_id")
        .agg(F.max("value").alias("day_max"))
    )
    order = Window.partitionBy("day").orderBy(F.col("day_max").desc(), F.col("station_id").asc())
    return (
        daily.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("day", F.col("rank").cast("int").alias("rank"), "station_id", "day_max")
    )


def arrival_delay_stats(readings: DataFrame, threshold_seconds: float = 60.0) -> DataFrame:
    """Delay from observation to arrival per station and hour of event time."""
    d = located(readings).withColumn("delay", delay_seconds())
    return d.groupBy("station_id", utc_hour_start("event_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.avg("delay").alias("avg_delay_seconds"),
        F.max("delay").alias("max_delay_seconds"),
        F.count(F.when(F.col("delay") > threshold_seconds, 1)).alias("over_minute"),
    )


def station_coverage(readings: DataFrame) -> DataFrame:
    """Readings and distinct active minutes per station and UTC day.

    Counted in two aggregation steps (minute, then day) so that both are
    partial aggregates and a hot station never sits in one task.
    """
    minutes = (
        located(readings)
        .withColumn("day", utc_day("event_time"))
        .withColumn("minute", F.floor(F.unix_seconds("event_time") / 60))
        .groupBy("station_id", "day", "minute")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        minutes.groupBy("station_id", "day")
        .agg(F.sum("n").alias("reading_count"), F.count(F.lit(1)).alias("active_minutes"))
        .withColumn("coverage", F.col("active_minutes") / F.lit(1440.0))
    )


def station_name_changes(readings: DataFrame) -> DataFrame:
    """Stations whose id appears with two or more names (exact text)."""
    pairs = (
        readings.where(F.col("station_id").isNotNull() & F.col("station_name").isNotNull())
        .groupBy("station_id", "station_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        pairs.groupBy("station_id")
        .agg(
            F.sort_array(F.collect_list("station_name")).alias("names"),
            F.count(F.lit(1)).alias("name_count"),
            F.sum("n").alias("message_count"),
        )
        .where(F.col("name_count") >= 2)
    )


def topic_offset_summary(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, offset range, holes, stored repeats, arrivals."""
    per_offset = messages.groupBy("partition", "offset").agg(
        F.count(F.lit(1)).alias("stored"),
        F.max(F.col("value").isNull().cast("int")).alias("null_payload"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    return (
        per_offset.groupBy("partition")
        .agg(
            F.count(F.lit(1)).alias("message_count"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.sum("stored").alias("_stored"),
            F.min("first_ts").alias("first_arrival"),
            F.max("last_ts").alias("last_arrival"),
            F.sum("null_payload").cast("long").alias("null_payloads"),
        )
        .select(
            "partition",
            "message_count",
            "min_offset",
            "max_offset",
            (F.col("max_offset") - F.col("min_offset") + 1 - F.col("message_count")).alias(
                "missing_offsets"
            ),
            (F.col("_stored") - F.col("message_count")).alias("repeated_rows"),
            "first_arrival",
            "last_arrival",
            "null_payloads",
        )
    )


def reporting_sessions(readings: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Continuous reporting periods per station, split by silences over ``gap``.

    Readings are first summarised into gap-wide buckets per station (min,
    max, count): two readings in one bucket are less than a gap apart, so no
    split falls inside a bucket. Only the bucket summaries, bounded by the
    time span rather than the data volume, are then ordered per station.
    """
    gap = gap_minutes * 60
    buckets = (
        located(readings)
        .withColumn("_bucket", F.floor(F.unix_micros("event_time") / F.lit(gap * 1_000_000)))
        .groupBy("station_id", "_bucket")
        .agg(
            F.min("event_time").alias("_first"),
            F.max("event_time").alias("_last"),
            F.count(F.lit(1)).alias("_n"),
        )
    )
    by_station = Window.partitionBy("station_id").orderBy("_bucket")
    prev_last = F.lag("_last").over(by_station)
    starts = buckets.withColumn(
        "_new",
        F.when(
            prev_last.isNull()
            | ((F.unix_micros("_first") - F.unix_micros(prev_last)) > F.lit(gap * 1_000_000)),
            1,
        ).otherwise(0),
    )
    numbered = starts.withColumn(
        "_session", F.sum("_new").over(by_station.rowsBetween(Window.unboundedPreceding, 0))
    )
    return (
        numbered.groupBy("station_id", "_session")
        .agg(
            F.min("_first").alias("session_start"),
            F.max("_last").alias("_end"),
            F.sum("_n").alias("reading_count"),
        )
        .select(
            "station_id",
            "session_start",
            (F.col("_end") + F.make_dt_interval(secs=F.lit(gap))).alias("session_end"),
            "reading_count",
        )
    )
