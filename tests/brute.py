"""A plain-Python model of the reading rules, used to check the Spark jobs
on small tables. It is deliberately naive: one message at a time."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq

UTC = dt.timezone.utc
ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})(T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?$")


def rows(path):
    return pq.read_table(path).to_pylist()


def unique_messages(messages):
    seen, out = set(), []
    for m in messages:
        k = (m["topic"], m["partition"], m["offset"])
        if k not in seen:
            seen.add(k)
            out.append(m)
    return out


def _num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def decode(value):
    """Fields of one payload and whether it is corrupt / an object."""
    empty = dict.fromkeys(
        ["station_id", "station_name", "latitude", "longitude", "elevation", "date", "type", "value", "sent_at"]
    )
    empty["location"] = None
    if value is None:
        return empty, True, False
    try:
        text = value.decode("utf-8")
        obj = json.loads(text)
    except Exception:
        return empty, True, False
    if not isinstance(obj, dict):
        return empty, True, False
    out, bad = dict(empty), False
    for f in ("station_id", "station_name", "date", "type"):
        v = obj.get(f)
        if v is None or isinstance(v, str):
            out[f] = v
        else:
            bad = True
    v = obj.get("value")
    if v is None or _num(v):
        out["value"] = None if v is None else float(v)
    else:
        bad = True
    t = obj.get("timestamp")
    if t is None or (isinstance(t, int) and not isinstance(t, bool) and -(2**63) <= t < 2**63):
        out["sent_at"] = t
    else:
        bad = True
    loc = obj.get("station_location")
    if isinstance(loc, dict):
        sub = {}
        for f in ("latitude", "longitude", "elevation"):
            x = loc.get(f)
            if x is None or _num(x):
                sub[f] = None if x is None else float(x)
            else:
                bad = True
                sub = None
                break
        if sub is not None:
            out.update(sub)
            out["location"] = sub
    elif loc is not None:
        bad = True
    return out, bad, True


def event_time(date):
    if not isinstance(date, str):
        return None
    m = ISO.match(date)
    if not m:
        return None
    text = date if m.group(2) else date + "T00:00:00"
    if text.endswith("Z"):
        text = text[:-1] + "+00:00"
    try:
        t = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=UTC)
    return t.astimezone(UTC)


def readings(messages):
    out = []
    for m in unique_messages(messages):
        fields, bad, is_obj = decode(m["value"])
        r = dict(fields)
        r.update(
            partition=m["partition"],
            offset=m["offset"],
            arrived_at=m["timestamp"].astimezone(UTC),
            is_corrupt=bad,
            is_object=is_obj,
            event_time=event_time(fields["date"]),
        )
        out.append(r)
    return out


def window_start(t, seconds):
    epoch = int(t.timestamp() // seconds * seconds)
    return dt.datetime.fromtimestamp(epoch, UTC)


def trunc_cell(x, size=5):
    if x is None or math.isnan(x) or math.isinf(x):
        return None
    return int(x / size) * size


def floor_cell(x, size=5):
    if x is None or math.isnan(x) or math.isinf(x):
        return None
    return math.floor(x / size) * size


def stats(values):
    vals = [v for v in values if v is not None]
    if not vals:
        return None, None, None
    nan = any(math.isnan(v) for v in vals)
    nums = [v for v in vals if not math.isnan(v)]
    avg = float("nan") if nan else sum(vals) / len(vals)
    mx = float("nan") if nan else max(nums)
    mn = min(nums) if nums else float("nan")
    return avg, mx, mn


def group(rows_, key):
    out = {}
    for r in rows_:
        out.setdefault(key(r), []).append(r)
    return out


def station_stats(rs, seconds=300, by_type=False):
    timed = [r for r in rs if r["event_time"] is not None]

    def key(r):
        base = (window_start(r["event_time"], seconds), r["station_id"], r["station_name"])
        return base + ((r["type"],) if by_type else ())

    out = {}
    for k, g in group(timed, key).items():
        avg, mx, mn = stats([r["value"] for r in g])
        out[k] = (avg, mx, mn, len(g))
    return out


def regional_stats(rs, cell=trunc_cell, seconds=300):
    timed = [r for r in rs if r["event_time"] is not None]

    def key(r):
        return (window_start(r["event_time"], seconds), cell(r["latitude"]), cell(r["longitude"]))

    out = {}
    for k, g in group(timed, key).items():
        avg, _, _ = stats([r["value"] for r in g])
        out[k] = (avg, len(g), len({r["station_id"] for r in g if r["station_id"] is not None}))
    return out


def plausible(v):
    return v is not None and not math.isnan(v) and -900 <= v <= 600


def close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b
