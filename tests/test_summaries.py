"""Percentiles from stored summaries against all values."""

import bisect
import datetime as dt
import random

import brute
import pytest
from isotherm.plans import batch

SHARES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
CELL = "latitude double, longitude double, station_id string, event_time timestamp, value double"


def _check(rows, values, days=7):
    """``values``: lists by cell and day."""
    assert {(r.lat_grid, r.long_grid, r.end_day) for r in rows} == set(values) and len(rows) == len(values)
    for r in rows:
        cell = (r.lat_grid, r.long_grid)
        own = sorted(v for k in range(days) for v in values.get((*cell, r.end_day - dt.timedelta(k)), []))
        n = len(own)
        assert r.reading_count == n
        for name, p in SHARES.items():
            off = lambda q: abs(bisect.bisect_right(own, q) - p * n)
            assert r[name] in own
            assert off(r[name]) <= max(0.01 * n, min(map(off, set(own)))) + 1e-9


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stored_topic(spark, data_root, name):
    folder, values = f"{data_root}/{name}", {}
    for r in brute.readings(brute.rows(f"{folder}/reading_messages.parquet")):
        v, lat, long = r["value"], r["latitude"], r["longitude"]
        if None in (r["station_id"], r["event_time"], v, lat, long) or not -900 <= v <= 600:
            continue
        cell = (int(lat / 5) * 5, int(long / 5) * 5, r["event_time"].date())
        values.setdefault(cell, []).append(v)
    _check(batch.rolling_percentiles(spark, folder).collect(), values)
