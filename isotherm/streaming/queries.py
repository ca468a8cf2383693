"""Streaming forms of the jobs. Each builder takes the topic as a streaming
DataFrame (see ``sources.topic.read_messages_stream``) and returns the
streaming result; ``runner.start`` attaches a sink and a checkpoint."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from isotherm.functions.times import utc_day
from isotherm.operators import messages as msg
from isotherm.operators import windows
from isotherm.schemas import MESSAGE_KEY

MAX_PARTITIONS = 1000


def timed_readings(messages: DataFrame, watermark: str = "1 minute") -> DataFrame:
    """Decoded readings with an event-time watermark.

    Rows without an event time join no window and are left out.
    """
    r = msg.with_event_time(msg.decode_readings(messages)).where(F.col("event_time").isNotNull())
    return r.withWatermark("event_time", watermark)


def once_per_message(timed: DataFrame, window: str, keys: list[str]) -> DataFrame:
    """One row per window, group key and message: stored copies collapse.

    Keyed by the window, so a row is judged late by its window's end, like
    the window statistics themselves: a late row whose window is still open
    counts, and each message's state ends with its window.
    """
    return timed.groupBy(F.window("event_time", window).alias("window"), *keys, *MESSAGE_KEY).agg(
        F.max("value").alias("value")
    )


def _rewindow(window: str) -> Column:
    """The same window again, from the event time of a window column."""
    return F.window(F.window_time("window"), window).alias("window")


def station_stats_stream(messages: DataFrame, window: str = "5 minutes", watermark: str = "1 minute") -> DataFrame:
    """The station job: windows emitted once, when the watermark closes them."""
    once = once_per_message(timed_readings(messages, watermark), window, windows.STATION_KEYS)
    out = windows.station_stats(once, window, time_col=F.window_time("window"))
    return windows.flatten_window(out).select(*windows.STATION_STATS_COLUMNS)


def regional_stats_stream(messages: DataFrame, window: str = "5 minutes", watermark: str = "1 minute") -> DataFrame:
    """The regional job over 5-degree cells, emitted as windows close."""
    cells = windows.with_cells(timed_readings(messages, watermark))
    once = once_per_message(cells, window, windows.CELL_KEYS)
    out = once.groupBy(_rewindow(window), *windows.CELL_KEYS).agg(
        F.avg("value").alias("region_avg_temp"),
        F.count(F.lit(1)).alias("station_count"),
    )
    return windows.flatten_window(out).select(*windows.REGIONAL_STATS_COLUMNS)


def hourly_rollup_stream(messages: DataFrame, watermark: str = "1 minute") -> DataFrame:
    """Closed 5-minute station windows chained into hourly windows.

    Messages collapse per 5-minute window, the station windows carry
    mergeable parts, and the hourly aggregate merges them. Each hour is
    appended once, when the watermark closes it.
    """
    once = once_per_message(timed_readings(messages, watermark), "5 minutes", windows.STATION_KEYS)
    parts = windows.rollup_parts(once, "5 minutes", time_col=F.window_time("window"))
    hours = windows.roll_up(parts, "1 hour")
    return windows.flatten_window(hours).select(*windows.STATION_STATS_COLUMNS)


# The taps, the landed table and the alerts keep no state and no watermark, so
# no message is ever too late for them. Copies of a message are told by its key
# (``MESSAGE_KEY``), which every row carries, and collapse where rows are stored
# or read: see ``store_once`` and ``plans.streams.run_to_table``.


def raw_tap(messages: DataFrame) -> DataFrame:
    """Each stored message's envelope with its payload as text."""
    return messages.select(
        "topic", "partition", "offset", "timestamp", F.col("value").cast("string").alias("value_text")
    )


def parsed_tap(messages: DataFrame) -> DataFrame:
    """Every decoded reading, in the reading's nested shape, with the day on
    which its message arrived."""
    decoded = msg.decode_readings(messages)
    return decoded.select(
        *MESSAGE_KEY,
        utc_day("arrived_at").alias("arrival_day"),
        "station_id",
        "station_name",
        "station_location",
        "date",
        "type",
        "value",
        F.col("sent_at").alias("timestamp"),
    )


def landed_readings(messages: DataFrame) -> DataFrame:
    """Decoded readings of every JSON-object payload, with event time and day."""
    decoded = msg.with_event_time(msg.decode_readings(messages))
    return decoded.where("is_object").select(
        *MESSAGE_KEY,
        *msg.FLAT_FIELDS,
        "event_time",
        utc_day("event_time").alias("day"),
    )


def in_partitions_of(batch: DataFrame, column: str) -> Column:
    """A filter that lets Spark read only the partitions that ``batch`` has
    rows for. A batch with more than MAX_PARTITIONS of them reads all."""
    found = [r[0] for r in batch.select(column).distinct().limit(MAX_PARTITIONS + 1).collect()]
    if len(found) > MAX_PARTITIONS:
        return F.lit(True)
    known = [v for v in found if v is not None]
    return F.col(column).isin(known) | (F.col(column).isNull() if None in found else F.lit(False))


def earlier_batches(batch: DataFrame, path: str, partition_by: str, batch_id: int) -> DataFrame:
    """What earlier batches stored in the partitions that ``batch`` has rows for."""
    schema = T.StructType([*batch.schema.fields, T.StructField("batch", T.LongType())])
    stored = batch.sparkSession.read.schema(schema).parquet(path)
    return stored.where(F.col("batch") < batch_id).where(in_partitions_of(batch, partition_by))


def store_once(path: str, partition_by: str) -> Callable[[DataFrame, int], None]:
    """A micro-batch writer that stores each message once, however late a copy
    of it arrives.

    Every batch has a folder of its own, so one that is repeated after a
    failure replaces itself. Of a batch only messages that no earlier batch
    stored are written. Copies lie in the same partition, so only the
    partitions that the batch has rows for are read and compared.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        fresh = msg.one_row_per_key(batch, MESSAGE_KEY)
        if batch_id:
            stored = earlier_batches(batch, path, partition_by, batch_id)
            same = F.lit(True)
            for key in (*MESSAGE_KEY, partition_by):
                same &= F.col(f"new.{key}").eqNullSafe(F.col(f"old.{key}"))
            fresh = fresh.alias("new").join(stored.alias("old"), same, "left_anti")
        fresh.write.mode("overwrite").partitionBy(partition_by).parquet(f"{path}/batch={batch_id}")
        batch.unpersist()

    return write


def latest_reading_updates(messages: DataFrame) -> DataFrame:
    """Per station, its most recent valid reading so far (update mode).

    Ties in event time go to the later arrival. The state is one row per
    station, and each micro-batch emits only the stations it changed.
    Stored copies of a message need no special care: a maximum ignores them.
    """
    decoded = msg.with_event_time(msg.decode_readings(messages))
    v = F.col("value")
    valid = decoded.where(
        F.col("station_id").isNotNull() & F.col("event_time").isNotNull() & v.isNotNull() & ~F.isnan(v)
    )
    latest = F.max(
        F.struct("event_time", "arrived_at", "partition", "offset", "station_name", "type", "value")
    ).alias("_l")
    return valid.groupBy("station_id").agg(latest).select(
        "station_id",
        F.col("_l")["station_name"].alias("station_name"),
        F.col("_l")["event_time"].alias("event_time"),
        F.col("_l")["type"].alias("type"),
        F.col("_l")["value"].alias("value"),
        F.col("_l")["arrived_at"].alias("arrived_at"),
    )
