"""Streaming jobs over the stored topic, run as catch-up (available-now) runs.

Each job reads the topic folder as a stream, writes its output to a durable
Parquet sink with its own checkpoint under the session's shared folder, and
returns the output read back as a table.
"""

from __future__ import annotations

import uuid
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from isotherm.operators import analysis, arrival
from isotherm.operators import messages as msg
from isotherm.plans.tables import messages as stored_messages
from isotherm.schemas import MESSAGE_KEY
from isotherm.session import run_dir, use_utc
from isotherm.sources.topic import arrival_cuts, deliver, read_messages_stream
from isotherm.sources.replies import read_observation_replies_stream
from isotherm.streaming import delivery, episodes, outages
from isotherm.streaming import queries as sq
from isotherm.streaming.runner import await_all, start
from isotherm.streaming.window_table import repair_windows, store_windows


def _read_sink(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame:
    """A sink read back as a table; empty when the run had no input and so
    never made the folder."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _name(job: str) -> str:
    return f"{job}_{uuid.uuid4().hex[:8]}"


def _feed(
    spark: SparkSession,
    data_dir: str,
    format: str = "parquet",
    options: dict[str, str] | None = None,
    start: str | None = None,
) -> DataFrame:
    """The topic as a stream, decoded by the tasks that read it."""
    use_utc(spark)
    return read_messages_stream(spark, data_dir, format, options, start=start)


def run_to_table(
    spark: SparkSession,
    job: str,
    result: DataFrame,
    mode: str = "append",
    base: str | None = None,
    unique: bool = False,
) -> DataFrame:
    """Run one streaming result to a Parquet sink and read the sink back.

    With ``unique``, rows with the same message key are read as one.
    """
    base = base or run_dir(spark, job)
    q = start(
        result,
        _name(job),
        checkpoint=f"{base}/checkpoint",
        output=f"{base}/output",
        mode=mode,
    )
    await_all(spark, [q])
    rows = _read_sink(spark, result.schema, f"{base}/output")
    return msg.one_row_per_key(rows, MESSAGE_KEY) if unique else rows


def stream_station_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station 5-minute windows, appended once each as the 1-minute watermark closes them."""
    return run_to_table(spark, "station_stats", sq.station_stats_stream(_feed(spark, data_dir)))


def station_stats_stream_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station 5-minute windows in °C and °F, appended as the watermark closes
    them, for a live display."""
    result = analysis.stats_in_units(sq.station_stats_stream(_feed(spark, data_dir)))
    return run_to_table(spark, "station_stats_units", result)


def stream_regional_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional 5-minute windows over 5-degree cells, appended as they close."""
    return run_to_table(spark, "regional_stats", sq.regional_stats_stream(_feed(spark, data_dir)))


def hourly_rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed 5-minute station windows rolled up into closed hours."""
    return run_to_table(spark, "hourly_rollup", sq.hourly_rollup_stream(_feed(spark, data_dir)))


def stream_processor(
    spark: SparkSession,
    data_dir: str,
    raw_tap: bool = True,
    parsed_tap: bool = False,
    format: str = "parquet",
    options: dict[str, str] | None = None,
    start_at: str | None = None,
    live: bool = False,
    base: str | None = None,
) -> DataFrame:
    """The processor: one topic stream fanned out to independent outputs.

    Station and regional windows plus the raw message tap and, on request,
    the parsed reading tap, which stores each message once, each with its own
    sink and checkpoint under ``base``. No output waits for another; if any fails, the others are
    stopped and the error is raised. Returns the station output.

    By default the run ends when it has caught up. With ``live`` it goes on
    with new messages until its queries are stopped. ``format``, ``options``
    and ``start_at`` name another source, such as a broker, and where to begin
    (see :func:`read_messages_stream`).
    """
    base = base or run_dir(spark, "processor")
    src = _feed(spark, data_dir, format, options, start_at)
    outputs = {
        "station": sq.station_stats_stream(src),
        "regional": sq.regional_stats_stream(src),
    }
    if raw_tap:
        outputs["raw_tap"] = sq.raw_tap(src)
    started = [
        start(
            df,
            _name(name),
            checkpoint=f"{base}/{name}/checkpoint",
            output=f"{base}/{name}/output",
            available_now=not live,
        )
        for name, df in outputs.items()
    ]
    if parsed_tap:
        started.append(
            start(
                sq.parsed_tap(src),
                _name("parsed_tap"),
                checkpoint=f"{base}/parsed_tap/checkpoint",
                foreach_batch=sq.store_once(f"{base}/parsed_tap/output", "arrival_day"),
                available_now=not live,
            )
        )
    await_all(spark, started)
    return _read_sink(spark, outputs["station"].schema, f"{base}/station/output")


def read_topic_stream(
    spark: SparkSession,
    data_dir: str,
    start: str | None = None,
    format: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """The raw envelope tap: every message with its payload as text.

    ``start`` is where a broker's topic is read from, ``"latest"`` by default;
    stored messages are read from the earliest.
    """
    feed = _feed(spark, data_dir, format, options, start)
    return run_to_table(spark, "raw_tap", sq.raw_tap(feed), unique=True)


def tap_parsed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed tap: every decoded reading in its nested shape."""
    taken = run_to_table(spark, "parsed_tap", sq.parsed_tap(_feed(spark, data_dir)), unique=True)
    return taken.drop(*MESSAGE_KEY, "arrival_day")


def land_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded readings stored as a table partitioned by event day."""
    result = sq.landed_readings(_feed(spark, data_dir))
    base = run_dir(spark, "landed")
    table = f"{base}/output"
    q = start(
        result, _name("landed"), checkpoint=f"{base}/checkpoint", foreach_batch=sq.store_once(table, "day")
    )
    await_all(spark, [q])
    return _read_sink(spark, result.schema, table).select(*result.columns).drop("topic")


def threshold_alerts(spark: SparkSession, data_dir: str, high: float = 600.0) -> DataFrame:
    """An alert row for every reading above ``high`` tenths of °C."""
    alerts = sq.threshold_alerts(_feed(spark, data_dir), high)
    return run_to_table(spark, "alerts", alerts, unique=True).drop("topic")


def run_changelog(
    spark: SparkSession, job: str, updates: DataFrame, key: list[str], base: str | None = None
) -> DataFrame:
    """Run an update-mode query into a change log and return its current view.

    Each micro-batch's changed rows go to their own folder of the log
    (rewriting a batch on retry is idempotent); the view keeps, per key,
    the row from the latest batch.
    """
    base = base or run_dir(spark, job)
    log = f"{base}/changes"

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log}/batch={batch_id}")

    q = start(updates, _name(job), checkpoint=f"{base}/checkpoint", mode="update", foreach_batch=write_changes)
    await_all(spark, [q])
    schema = T.StructType(updates.schema.fields + [T.StructField("batch", T.LongType())])
    changes = _read_sink(spark, schema, log)
    cols = [c for c in updates.columns if c not in key]
    latest = changes.groupBy(*key).agg(F.max(F.struct("batch", *cols)).alias("_l"))
    view = latest.select(*key, *[F.col("_l")[c].alias(c) for c in cols])
    return view.select(*updates.columns)


def dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first-arriving copy of each station, event time and type."""
    updates = sq.first_copy_updates(_feed(spark, data_dir))
    return run_changelog(spark, "dedup", updates, ["station_id", "event_time", "type"])


def latest_reading_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's most recent valid reading, kept current as readings arrive."""
    updates = sq.latest_reading_updates(_feed(spark, data_dir))
    return run_changelog(spark, "latest", updates, ["station_id"])


def _station_run(spark: SparkSession, base: str) -> tuple[StreamingQuery, DataFrame]:
    """One catch-up run of the station stream over the feed folder of ``base``,
    resumed from its checkpoint there. Returns the ended query and its output."""
    result = sq.station_stats_stream(read_messages_stream(spark, f"{base}/feed", file_glob=None))
    q = start(result, _name("station_run"), checkpoint=f"{base}/checkpoint", output=f"{base}/output")
    await_all(spark, [q])
    return q, _read_sink(spark, result.schema, f"{base}/output")


def watermark_progress(spark: SparkSession, data_dir: str, slices: int = 8) -> DataFrame:
    """Per micro-batch of the station stream: watermark, input rows and rows
    dropped as late. The topic arrives in up to ``slices`` stretches of arrival
    time, each taken by a run of its own that resumes from the last one's
    checkpoint, as a scheduled job would meet a live topic."""
    base = run_dir(spark, "watermark_progress")
    stored = stored_messages(spark, data_dir)
    cuts = arrival_cuts(stored, slices)
    batches = {}
    for since, until in pairwise([None, *cuts, None]):
        deliver(stored, f"{base}/feed", since, until)
        q, _ = _station_run(spark, base)
        for p in q.recentProgress:
            ops = p.stateOperators
            batches[int(p.batchId)] = (
                int(p.batchId),
                p.eventTime.get("watermark"),
                int(p.numInputRows),
                int(sum(s.numRowsDroppedByWatermark for s in ops)),
                int(sum(s.numRowsTotal for s in ops)),
            )
    schema = "batch_id long, watermark string, input_rows long, rows_dropped_by_watermark long, state_rows long"
    progress = spark.createDataFrame(list(batches.values()), schema)
    return progress.withColumn("watermark", F.to_timestamp("watermark"))


def restart_from_checkpoint(spark: SparkSession, data_dir: str, cut: datetime | None = None) -> DataFrame:
    """Stop the station stream part-way and resume it from its checkpoint.

    The first run takes the messages that arrived before ``cut`` (by default
    halfway between the first and the last arrival), the second run, on the
    same checkpoint and sink, the rest. Together they give what one run gives
    that meets the same two parts in turn: windows left open by the first run
    go on in the second, closed ones are neither lost nor repeated, and
    readings that arrive after their window closed are late.
    """
    base = run_dir(spark, "restart")
    stored = stored_messages(spark, data_dir)
    if cut is None:
        first, last = F.unix_micros(F.min("timestamp")), F.unix_micros(F.max("timestamp"))
        halfway = stored.agg(F.ceil((first + last) / 2).alias("micros")).first()["micros"]
        cut = F.timestamp_micros(F.lit(halfway).cast("long"))
    deliver(stored, f"{base}/feed", until=cut)
    _station_run(spark, base)
    deliver(stored, f"{base}/feed", since=cut)
    return _station_run(spark, base)[1]


def _stream_window_table(spark: SparkSession, data_dir: str, table: str, slices: int) -> None:
    """Fill ``table`` with closed station windows from the live stream. The
    topic arrives in ``slices`` stretches, so late readings find their window
    closed, as on a live topic."""
    base = run_dir(spark, "window_table")
    stored = stored_messages(spark, data_dir)
    for since, until in pairwise([None, *arrival_cuts(stored, slices), None]):
        deliver(stored, f"{base}/feed", since, until)
        result = sq.station_stats_stream(read_messages_stream(spark, f"{base}/feed", file_glob=None))
        q = start(
            result, _name("window_table"), checkpoint=f"{base}/checkpoint", foreach_batch=store_windows(table)
        )
        await_all(spark, [q])


def repair_late_windows(
    spark: SparkSession, data_dir: str, table: str | None = None, slices: int = 2
) -> DataFrame:
    """The station windows that lost readings to the watermark, made complete
    in the stored table of streamed windows.

    Without an existing ``table`` the station stream fills a new one first.
    Returns a row per repaired window: what the stream had and what is right.
    Repairing again changes nothing.
    """
    if table is None:
        table = f"{run_dir(spark, 'windows')}/table"
        _stream_window_table(spark, data_dir, table, slices)
    late = arrival.windows_with_late_rows(msg.readings(stored_messages(spark, data_dir))).checkpoint()
    repair_windows(table, late)
    return late


def heat_episodes(
    spark: SparkSession, data_dir: str, high: float = 250.0, quiet_minutes: int = 60, base: str | None = None
) -> DataFrame:
    """An alert when a heat episode starts at a station, and one when it is over.

    With ``base`` a later run goes on from that folder's checkpoint and takes
    new files only; the result holds the alerts of all runs.
    """
    alerts = episodes.heat_episodes(_feed(spark, data_dir), high, quiet_minutes)
    return run_to_table(spark, "heat_episodes", alerts, base=base)


def station_outages(
    spark: SparkSession, data_dir: str, gap_minutes: int = 10, base: str | None = None
) -> DataFrame:
    """Every silence of a station on the live feed; those that last have no end.

    With ``base`` a later run goes on from that folder's checkpoint and takes
    new files only; the result is the state after all runs.
    """
    changes = outages.outage_changes(_feed(spark, data_dir), gap_minutes)
    found = run_changelog(spark, "station_outages", changes, outages.OUTAGE_KEY, base)
    seconds = (F.unix_micros("resumed_at") - F.unix_micros("silent_since")) / 1e6
    return found.where("stands").drop("stands").withColumn("silent_seconds", seconds)


def delivery_confirmation(
    spark: SparkSession,
    data_dir: str,
    limit: str = "1 hour",
    base: str | None = None,
) -> DataFrame:
    """Whether each fetched observation reached the topic within ``limit``.

    An observation is reported once: ``confirmed`` with its first message, or
    ``missing`` when both inputs have moved past its limit. With ``base`` a
    later run goes on from that folder's checkpoint and takes new files only.
    """
    use_utc(spark)
    base = base or run_dir(spark, "delivery")
    replies = read_observation_replies_stream(spark, data_dir)
    found = delivery.deliveries(replies, read_messages_stream(spark, data_dir), limit)
    q = start(
        found,
        _name("delivery"),
        checkpoint=f"{base}/checkpoint",
        foreach_batch=delivery.report_once(f"{base}/output"),
    )
    await_all(spark, [q])
    report = _read_sink(spark, T.StructType.fromDDL(delivery.REPORT), f"{base}/output")
    return report.drop("requested_day").select(
        "response_id", "station_id", "date", "datatype", "value", "status", "arrived_at", "partition", "offset"
    )
