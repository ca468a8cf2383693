"""Heat episodes and outages over several runs, and shifted stations. All readings and
stations here are made up for the tests."""

import datetime as dt
import json
import random

import numpy as np
import pytest

from isotherm.operators.shifts import neighbour_pairs, neighbour_differences, station_shifts
from isotherm.plans import streams
from isotherm.streaming.runs import merge_runs

UTC = dt.timezone.utc
NOON = dt.datetime(2024, 7, 1, 12, tzinfo=UTC)


def _at(minute):
    return NOON + dt.timedelta(minutes=minute)


def _send(spark, folder, offset, readings):
    """Append readings (station, minute, value[, delay in minutes]) to a topic."""
    rows = []
    for n, (station, minute, value, *delay) in enumerate(readings):
        body = {"station_id": station, "date": _at(minute).isoformat(), "type": "TMAX", "value": value}
        arrived = _at(minute + (delay[0] if delay else 0))
        rows.append(("t", 0, offset + n, arrived, None, bytearray(json.dumps(body).encode())))
    schema = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"
    spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{folder}/reading_messages.parquet")


def _alerts(df):
    rows = df.collect()
    found = {(r.station_id, r.alert, round((r["at"].astimezone(UTC) - NOON).total_seconds() / 60), r.peak) for r in rows}
    assert len(found) == len(rows)
    return found


def test_an_episode_alerts_once_at_each_end_over_several_runs(spark, tmp_path):
    topic, base = f"{tmp_path}/topic", f"{tmp_path}/run"
    runs = [
        # Too hot to be true, re-sent history and a null are no heat.
        ([("A", 0, 300.0), ("A", 5, 601.0), ("B", 5, 250.0), ("C", -3000, 400.0, 3000), ("C", 5, None)],
         {("A", "start", 0, None)}),
        # Still the same episode, an hour after its last reading at the most.
        ([("A", 60, 310.0), ("A", 61, 100.0)], set()),
        # Only cooler readings of another station move the time on.
        ([("B", 119, 10.0)], set()),
        ([("B", 121, 10.0)], {("A", "end", 120, 310.0)}),
        # Two episodes of one station arrive together.
        ([("A", 130, 260.0), ("A", 200, 270.0)], {("A", "start", 130, None), ("A", "end", 190, 260.0), ("A", "start", 200, None)}),
        ([("B", 1000, 10.0)], {("A", "end", 260, 270.0)}),
    ]
    want, offset = set(), 0
    for readings, fresh in runs:
        _send(spark, topic, offset, readings)
        offset += len(readings)
        want |= fresh
        assert _alerts(streams.heat_episodes(spark, topic, base=base)) == want


def test_outages_open_close_and_are_corrected_over_several_runs(spark, tmp_path):
    topic, base = f"{tmp_path}/topic", f"{tmp_path}/run"
    minute = lambda t: t and round((t.astimezone(UTC) - NOON).total_seconds() / 60)
    runs = [
        ([("A", 0, 1.0), ("A", 10, 1.0), ("B", 21, 1.0)], {}),
        ([("B", 22, None)], {("A", 10): None}),
        ([("A", 50, 1.0), ("B", 50, 1.0)], {("A", 10): 50, ("B", 22): 50}),
        # Late readings: one splits an outage, one ends another. History is none.
        ([("A", 25, 1.0, 26), ("B", 32, 1.0, 19), ("B", 41, 1.0, 10), ("B", -3000, 1.0, 3051)], {("A", 10): 25, ("A", 25): 50}),
        ([("C", 2000, 1.0)], {("A", 10): 25, ("A", 25): 50, ("A", 50): None, ("B", 50): None}),
    ]
    offset = 0
    for readings, want in runs:
        _send(spark, topic, offset, readings)
        offset += len(readings)
        rows = streams.station_outages(spark, topic, base=base).collect()
        assert {(r.station_id, minute(r.silent_since)): minute(r.resumed_at) for r in rows} == want
        assert len(rows) == len(want)


def test_runs_merge_in_any_order():
    pick = random.Random(3)
    times = np.array([pick.randrange(3000) for _ in range(200)])
    values = np.array([float(pick.randrange(100)) for _ in times])
    held = merge_runs(20, times[:90], times[:90], values[:90])
    got = merge_runs(20, *(np.concatenate(x) for x in zip(held, (times[90:], times[90:], values[90:]))))
    want = []
    for t, v in sorted(zip(times.tolist(), values.tolist())):
        if want and t - want[-1][1] <= 20:
            want[-1] = (want[-1][0], t, max(want[-1][2], v))
        else:
            want.append((t, t, v))
    assert list(zip(*(x.tolist() for x in got))) == want


@pytest.fixture(scope="module")
def moved(spark):
    """Forty days of thirty stations under one weather; S07 was moved on day 25."""
    pick, first = random.Random(5), dt.date(2024, 1, 1)
    weather = [pick.gauss(100, 40) for _ in range(40)]
    values = [
        (f"S{s:02}", first + dt.timedelta(days=d), "TMAX", weather[d] + s + pick.gauss(0, 3) + (25 if s == 7 and d >= 25 else 0))
        for s in range(30)
        for d in range(40)
    ]
    values += [("short", first + dt.timedelta(days=d), "TMAX", float(d)) for d in range(19)]
    values += [("lost", first + dt.timedelta(days=d), "TMAX", float(d)) for d in range(40)]
    places = [(f"S{s:02}", 40.0 + s // 6, 10.0 + s % 6) for s in range(30)]
    places += [("short", 70.0, 100.0), ("lost", 95.0, 0.0), ("silent", 41.0, 11.0)]
    return (
        spark.createDataFrame(values, "station_id string, day date, datatype string, value double"),
        spark.createDataFrame(places, "station_id string, latitude double, longitude double"),
    )


def test_only_the_moved_station_has_shifted(moved):
    found = {r.station_id: r for r in station_shifts(neighbour_differences(*moved)).collect()}
    assert set(found) == {f"S{s:02}" for s in range(30)}
    assert found["S07"].change_day == dt.date(2024, 1, 26)
    assert found["S07"].shift == pytest.approx(25, abs=4)
    assert max(found, key=lambda s: found[s].score) == "S07" and found["S07"].shifted


def test_stations_are_no_neighbours_of_themselves(moved):
    pairs = [(r.station_id, r.neighbour) for r in neighbour_pairs(*moved).collect()]
    assert len(pairs) == len(set(pairs)) == 31 * 5
    assert not any(a == b or b in ("lost", "silent") for a, b in pairs)


def test_a_series_without_variation_has_no_row(spark):
    rows = [("A", "TMAX", dt.date(2024, 1, 1) + dt.timedelta(days=d), 0.1 + 0.2) for d in range(30)]
    flat = spark.createDataFrame(rows, "station_id string, datatype string, day date, difference double")
    assert station_shifts(flat).count() == 0
    assert station_shifts(flat.limit(0)).count() == 0
