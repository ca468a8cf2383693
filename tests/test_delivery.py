"""Delivery confirmation against plain Python, in one run and in several."""

import datetime as dt
import json

import brute
import pytest
from pyspark.sql import functions as F

from isotherm.plans import streams

UTC = dt.timezone.utc
HOUR = dt.timedelta(hours=1)


def _model(folder):
    messages = brute.readings(brute.rows(f"{folder}/reading_messages.parquet"))
    by_key = {}
    for m in messages:
        by_key.setdefault((m["station_id"], m["date"], m["type"], m["value"]), []).append(
            (m["arrived_at"], m["partition"], m["offset"])
        )
    replies = brute.rows(f"{folder}/observation_responses.parquet")
    now = min(max(m["arrived_at"] for m in messages), max(r["requested_at"].astimezone(UTC) for r in replies if r["status"] == 200))
    out = {}
    for r in replies:
        if r["status"] != 200:
            continue
        try:
            entries = json.loads(r["body"])["results"]
        except (ValueError, KeyError, TypeError):
            continue
        at = r["requested_at"].astimezone(UTC)
        for e in entries:
            if e.get("value") is None:
                continue
            key = (r["station_id"], e.get("date"), e.get("datatype"), float(e["value"]))
            found = [] if None in key else [m for m in by_key.get(key, []) if abs(m[0] - at) <= HOUR]
            name = (r["response_id"], *key[1:])
            if found:
                out[name] = ("confirmed", *min(found))
            elif now > at + HOUR:
                out[name] = ("missing", None, None, None)
    return out


def _report(df):
    rows = df.collect()
    found = {
        (r.response_id, r.date, r.datatype, r.value): (
            r.status, r.arrived_at and r.arrived_at.astimezone(UTC), r.partition, r.offset
        )
        for r in rows
    }
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_each_observation_is_reported_once(spark, data_root, name):
    want = _model(f"{data_root}/{name}")
    assert {v[0] for v in want.values()} == {"confirmed", "missing"}
    assert _report(streams.delivery_confirmation(spark, f"{data_root}/{name}")) == want


def test_a_restart_neither_repeats_nor_loses_a_report(spark, small_dir, tmp_path):
    messages = spark.read.parquet(f"{small_dir}/reading_messages.parquet")
    replies = spark.read.parquet(f"{small_dir}/observation_responses.parquet")
    times = sorted(r[0] for r in replies.select(F.date_trunc("day", "requested_at")).distinct().collect())
    cuts = [None, times[1], times[2], None]
    sizes = []
    for since, until in zip(cuts[:-1], cuts[1:]):
        for df, column, name in ((messages, "timestamp", "reading_messages"), (replies, "requested_at", "observation_responses")):
            part = df.where(F.lit(True) if since is None else F.col(column) >= since)
            part = part.where(F.lit(True) if until is None else F.col(column) < until)
            part.write.mode("append").parquet(f"{tmp_path}/in/{name}.parquet")
        got = _report(streams.delivery_confirmation(spark, f"{tmp_path}/in", base=f"{tmp_path}/run"))
        sizes.append(len(got))
    assert got == _model(small_dir)
    assert 0 < sizes[0] < sizes[1] <= sizes[2]
