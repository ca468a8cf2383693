"""Runs of live readings: times of one station that lie close together."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_live(max_delay: str = "24 hours") -> Column:
    """Whether a decoded reading names its station and time and arrived at most
    ``max_delay`` after it; re-sent history did not."""
    in_time = F.col("arrived_at") <= F.col("event_time") + F.expr(f"INTERVAL {max_delay}")
    return F.col("station_id").isNotNull() & F.coalesce(in_time, F.lit(False))


def merge_runs(gap: int, starts: np.ndarray, ends: np.ndarray, *peaks: np.ndarray) -> list[np.ndarray]:
    """Join runs that lie at most ``gap`` apart. Returns the arrays in order of
    time; a joined run has the largest of each of ``peaks``."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    first = np.flatnonzero(np.append(True, starts[1:] - ends[:-1] > gap))
    return [starts[first], *(np.maximum.reduceat(v, first) for v in (ends, *(p[order] for p in peaks)))]
