"""Starting, waiting on and collecting streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def start(
    df: DataFrame,
    name: str,
    checkpoint: str,
    output: str | None = None,
    mode: str = "append",
    format: str = "parquet",
    partition_by: list[str] | None = None,
    foreach_batch: Callable[[DataFrame, int], None] | None = None,
    available_now: bool = True,
    options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start one query with its own checkpoint.

    ``available_now`` processes everything available and then stops (a
    scheduled catch-up run); otherwise the query runs until stopped.
    """
    w = df.writeStream.queryName(name).outputMode(mode).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    if foreach_batch is not None:
        return w.foreachBatch(foreach_batch).start()
    w = w.format(format).options(**(options or {}))
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.start(output) if output is not None else w.start()


def await_all(spark: SparkSession, queries: Iterable[StreamingQuery], poll_seconds: float = 0.5) -> None:
    """Wait for every query to stop. As soon as one fails, stop the others
    and raise its error: no output keeps running beside a failed one."""
    pending = list(queries)
    try:
        while True:
            for q in pending:
                if not q.isActive and q.exception() is not None:
                    raise q.exception()
            active = [q for q in pending if q.isActive]
            if not active:
                return
            active[0].awaitTermination(poll_seconds)
    except BaseException:
        for q in pending:
            if q.isActive:
                q.stop()
        raise
