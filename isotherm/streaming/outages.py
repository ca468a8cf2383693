"""Stations that fall silent on the live topic, and those that report again."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from isotherm.operators import messages as msg
from isotherm.streaming.runs import is_live, merge_runs

OUTAGE_KEY = ["station_id", "silent_since"]
MINUTE = 60_000_000
#: Readings may come a day late, but an alarm waits only a minute for them.
LATEST, ALARM_DELAY = 1440 * MINUTE, MINUTE


def _runs(gap: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The runs (station_id, first, last) within each batch of readings."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame = frame.sort_values(["station_id", "micros"])
            fresh = (frame["station_id"] != frame["station_id"].shift()) | (frame["micros"].diff() > gap)
            runs = frame.groupby(fresh.cumsum())
            yield runs.agg(station_id=("station_id", "first"), first=("micros", "min"), last=("micros", "max"))

    return run


def _outages(starts: np.ndarray, ends: np.ndarray, silent: bool) -> dict[int, int | None]:
    """When each silence began and ended; the present one has no end."""
    found = dict(zip(ends[:-1].tolist(), starts[1:].tolist(), strict=True))
    return found | ({int(ends[-1]): None} if silent else {})


def _changes(gap: int) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    def run(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held = state.get if state.exists else ([], [], False)
        starts, ends = (np.array(v, np.int64) for v in held[:2])
        before = _outages(starts, ends, held[2]) if len(ends) else {}
        for frame in frames:
            if len(frame):
                runs = zip((starts, ends), (frame["first"], frame["last"]), strict=True)
                starts, ends = merge_runs(gap, *map(np.concatenate, runs))
        watermark = state.getCurrentWatermarkMs() * 1000
        alarm_at = int(ends[-1]) + gap + ALARM_DELAY - LATEST
        silent = watermark > alarm_at
        after = _outages(starts, ends, silent)
        out = [(*key, since, until, True) for since, until in after.items() if before.get(since, 0) != until]
        out += [(*key, since, None, False) for since in before if since not in after]
        # No reading can fall before the last run that ended by the watermark.
        kept = max(int(np.searchsorted(ends, watermark, "right")) - 1, 0)
        state.update((starts[kept:].tolist(), ends[kept:].tolist(), silent))
        if not silent:
            state.setTimeoutTimestamp(alarm_at // 1000)
        frame = pd.DataFrame(out, columns=["station_id", "silent_since", "resumed_at", "stands"])
        yield frame.astype({"silent_since": "int64", "resumed_at": "Int64", "stands": "bool"})

    return run


def outage_changes(messages: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """What changes about each station's outages, by ``OUTAGE_KEY`` (update mode).

    An outage is a silence of more than ``gap_minutes`` between live readings.
    It is reported once the watermark, a minute behind the latest reading of any
    station, is that far past the station's last one; ``resumed_at`` follows when
    the station reports again. A reading that comes up to a day late corrects the
    outage it falls into; one that proves to be none comes again with ``stands``
    false.

    Readings are joined to runs before they are shuffled, and a station's state
    is its runs of the last day, so neither grows with how often a station sends.
    """
    gap = gap_minutes * MINUTE
    live = msg.with_event_time(msg.decode_readings(messages)).where(is_live())
    runs = (
        live.select("station_id", F.unix_micros("event_time").alias("micros"))
        .mapInPandas(_runs(gap), "station_id string, first long, last long")
        .withColumn("last_at", F.timestamp_micros("last"))
        .withWatermark("last_at", f"{LATEST // MINUTE} minutes")
    )
    changes = runs.groupBy("station_id").applyInPandasWithState(
        _changes(gap),
        "station_id string, silent_since long, resumed_at long, stands boolean",
        "starts array<long>, ends array<long>, silent boolean",
        "update",
        GroupStateTimeout.EventTimeTimeout,
    )
    return changes.withColumns({c: F.timestamp_micros(c) for c in ("silent_since", "resumed_at")})
