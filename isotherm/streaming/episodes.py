"""Heat episodes on the live topic: one alert when one starts, one when it ends."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from isotherm.operators import messages as msg
from isotherm.streaming.runs import is_live, merge_runs

HIGHEST_PLAUSIBLE = 600.0
_ALERTS = "station_id string, alert string, at long, peak double"
_STATE = "starts array<long>, ends array<long>, peaks array<double>, announced boolean"


def _alerts(quiet: int) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    def run(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held = state.get if state.exists else ([], [], [], False)
        starts, ends, peaks = (np.array(v, t) for v, t in zip(held[:3], ("i8", "i8", "f8"), strict=True))
        announced = held[3]
        for frame in frames:
            if len(frame):
                times, values = frame["micros"].to_numpy(), frame["value"].to_numpy()
                if announced:
                    times = np.maximum(times, starts[0])
                runs = zip((starts, ends, peaks), (times, times, values), strict=True)
                starts, ends, peaks = merge_runs(quiet, *map(np.concatenate, runs))
        watermark = state.getCurrentWatermarkMs() * 1000
        out, over = [], 0
        # The next episode is announced when the one before can't grow into it.
        while over < len(starts):
            if not announced:
                out.append((*key, "start", starts[over], None))
            announced = bool(ends[over] + quiet > watermark)
            if announced:
                break
            out.append((*key, "end", ends[over] + quiet, peaks[over]))
            over += 1
        if over < len(starts):
            state.update((starts[over:].tolist(), ends[over:].tolist(), peaks[over:].tolist(), announced))
            # Spark calls again when the watermark has passed this time.
            state.setTimeoutTimestamp(int(-(-(ends[over] + quiet) // 1000)) - 1)
        elif state.exists:
            state.remove()
        yield pd.DataFrame(out, columns=["station_id", "alert", "at", "peak"]).astype({"peak": "float64"})

    return run


def heat_episodes(
    messages: DataFrame, high: float = 250.0, quiet_minutes: int = 60, watermark: str = "1 minute"
) -> DataFrame:
    """The alerts (station_id, alert, at, peak) of each station's heat episodes.

    An episode is a run of live readings above ``high`` tenths of °C, at most
    ``quiet_minutes`` apart. Its ``start`` is sent at once. Its ``end``, with the
    highest value, follows when the watermark is ``quiet_minutes`` past its last
    hot reading. Values over 60 °C are faults and count as no heat.

    A station's state is its unfinished runs, not its readings, and a task takes
    these in batches, so memory stays small however many a station sends.
    ``quiet_minutes`` must not be shorter than the ``watermark`` delay: then a
    reading in time can only lengthen an episode that was already announced.
    """
    readings = msg.with_event_time(msg.decode_readings(messages)).where(is_live())
    hot = (F.col("value") > high) & (F.col("value") <= HIGHEST_PLAUSIBLE)
    # All readings move the watermark. A filter that reads the event time stays
    # behind it, where one on the value alone would be moved before it.
    timed = readings.select("station_id", "event_time", "value").withWatermark("event_time", watermark)
    heat = timed.where(F.when(hot, F.unix_micros("event_time")).isNotNull())
    found = (
        heat.select("station_id", "event_time", F.unix_micros("event_time").alias("micros"), "value")
        .groupBy("station_id")
        .applyInPandasWithState(
            _alerts(quiet_minutes * 60_000_000), _ALERTS, _STATE, "append", GroupStateTimeout.EventTimeTimeout
        )
    )
    return found.withColumn("at", F.timestamp_micros("at"))
