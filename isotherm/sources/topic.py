"""The readings topic: read it as a table or a stream, and publish to it.

A stored topic is a Parquet table in the shape of Spark's Kafka source
(topic, partition, offset, timestamp, timestampType, key, value). The same
functions accept ``format="kafka"`` with the usual Kafka options for a live
broker; then the Kafka connector must be on the classpath.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.schemas import ENVELOPE, PUBLISHED

TABLE = "reading_messages"


def read_messages(
    spark: SparkSession,
    path: str,
    format: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """All stored messages, from the earliest offset, as a batch table.

    For ``format="kafka"`` pass ``subscribe`` and ``kafka.bootstrap.servers``;
    the read starts at the earliest offset unless ``options`` say otherwise.
    """
    if format == "kafka":
        opts = {"startingOffsets": "earliest", **(options or {})}
        return spark.read.format("kafka").options(**opts).load()
    return spark.read.schema(ENVELOPE).options(**(options or {})).format(format).load(path)


def read_messages_stream(
    spark: SparkSession,
    folder: str | None,
    format: str = "parquet",
    options: dict[str, str] | None = None,
    file_glob: str | None = f"{TABLE}.parque[t]",
    start: str | None = None,
) -> DataFrame:
    """The topic as a stream.

    With ``format="kafka"``, ``start`` is the ``startingOffsets`` value,
    ``"latest"`` by default: messages stored before the query first started
    are skipped, and from then on the checkpoint decides where to resume.
    Kafka's ``minPartitions`` option splits offset ranges over more tasks
    when the topic has fewer partitions than the cluster has cores.

    With a file format, what matches ``file_glob`` in ``folder`` holds the
    messages: a file, or a folder of part files. (A pattern finds both, a
    plain path to a single file does not work for streams.) With
    ``file_glob=None`` that is ``folder`` itself. Files added later are picked
    up by the next micro-batch. A folder is always read from its first file.
    """
    opts = dict(options or {})
    if format == "kafka":
        opts.setdefault("startingOffsets", start or "latest")
        return spark.readStream.format("kafka").options(**opts).load()
    if start not in (None, "earliest"):
        raise ValueError("a folder of stored messages is always read from its first file")
    reader = spark.readStream.schema(ENVELOPE).format(format).options(**opts)
    return reader.load(f"{folder.rstrip('/')}/{file_glob}" if file_glob else folder)


def arrival_cuts(messages: DataFrame, slices: int) -> list[Column]:
    """Arrival times that cut the topic into at most ``slices`` stretches of
    about equal length. Messages that arrived together are never parted."""
    if slices < 2:
        return []
    shares = [i / slices for i in range(1, slices)]
    arrival = F.percentile_approx(F.unix_micros("timestamp"), shares, 100 * slices)
    found = messages.agg(arrival.alias("cuts")).first()["cuts"]
    return [F.timestamp_micros(F.lit(micros)) for micros in sorted(set(found or []))]


def deliver(
    messages: DataFrame,
    folder: str,
    since: datetime | Column | None = None,
    until: datetime | Column | None = None,
) -> None:
    """Append the messages that arrived from ``since`` on and before ``until``
    to a feed folder, as a topic sees new messages arrive.

    Every task writes its own file. A stream over ``folder`` takes them all at
    its next micro-batch, unless its options limit the files for one.
    """
    if since is not None:
        messages = messages.where(F.col("timestamp") >= F.lit(since))
    if until is not None:
        messages = messages.where(F.col("timestamp") < F.lit(until))
    messages.write.mode("append").parquet(folder)


def _headers(carry: dict[str, Column]) -> Column:
    return F.array(
        *[
            F.struct(F.lit(name).alias("key"), c.cast("string").cast("binary").alias("value"))
            for name, c in carry.items()
        ]
    )


def publish_messages(
    payloads: DataFrame,
    target: str,
    format: str = "parquet",
    options: dict[str, str] | None = None,
    payload_col: str = "json",
    headers: dict[str, Column] | None = None,
) -> None:
    """Publish one unkeyed UTF-8 message per row of ``payload_col``.

    ``headers`` are carried beside the payload (Kafka headers), never inside
    it. With ``format="kafka"`` the rows go to a broker (``options`` hold
    ``topic`` and ``kafka.bootstrap.servers``); otherwise they are appended to
    the folder ``target``. A rejected write raises: nothing is skipped.
    """
    out = payloads.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col(payload_col), "UTF-8").alias("value"),
        (_headers(headers) if headers else F.lit(None).cast(PUBLISHED["headers"].dataType)).alias(
            "headers"
        ),
    )
    if format == "kafka":
        out.write.format("kafka").options(**(options or {})).save()
        return
    out.write.mode("append").format(format).options(**(options or {})).save(target)


def read_published(
    spark: SparkSession,
    target: str,
    format: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read back messages written by :func:`publish_messages` with the same
    ``target``, ``format`` and ``options``."""
    opts = dict(options or {})
    if format == "kafka":
        opts |= {"subscribe": opts.pop("topic"), "startingOffsets": "earliest", "includeHeaders": "true"}
        return spark.read.format("kafka").options(**opts).load().select(*PUBLISHED.names)
    return spark.read.schema(PUBLISHED).format(format).options(**opts).load(target)


def header(name: str) -> Column:
    """The text of one header of a published message, null where it has none."""
    return F.get(F.filter(F.col("headers"), lambda h: h["key"] == F.lit(name)), F.lit(0))["value"].cast(
        "string"
    )
