"""Repair of stored windows after late data, and the as-of join on made-up
listings."""

import datetime as dt
import os

from isotherm.operators.as_of import join_as_of
from isotherm.operators.replies import catalog_history
from isotherm.operators.windows import STATION_STATS_COLUMNS
from isotherm.plans import batch, streams
from isotherm.streaming.window_table import read_windows
import brute

UTC = dt.timezone.utc


def _files(path):
    return sorted(os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet"))


def test_a_repaired_table_holds_every_closed_window_whole(spark, small_dir, tmp_path):
    table = f"{tmp_path}/table"
    streams._stream_window_table(spark, small_dir, table, slices=4)
    complete = batch.station_stats(spark, small_dir)
    readings = brute.readings(brute.rows(f"{small_dir}/reading_messages.parquet"))
    closed = max(r["event_time"] for r in readings if r["event_time"]) - dt.timedelta(minutes=1)
    want = {tuple(r)[:4]: tuple(r)[4:] for r in complete.where(complete.window_end <= closed).collect()}

    def stored():
        rows = read_windows(spark, table, complete.schema).select(*STATION_STATS_COLUMNS).collect()
        found = {tuple(r)[:4]: tuple(r)[4:] for r in rows}
        assert len(found) == len(rows)
        return found

    before = stored()
    assert any(before.get(k, (None,) * 4)[3] != v[3] for k, v in want.items())
    report = streams.repair_late_windows(spark, small_dir, table).collect()
    assert all(r.streamed_count + r.late_count == r.reading_count for r in report)
    after = stored()
    assert set(after) == set(want)
    assert all(brute.close(a, b) for k in want for a, b in zip(after[k], want[k], strict=True))
    files = _files(table)
    streams.repair_late_windows(spark, small_dir, table)
    assert _files(table) == files


def _at(hour, minute=0, day=4):
    return dt.datetime(2024, 3, day, hour, minute, tzinfo=UTC)


def test_readings_take_the_listing_of_their_time(spark):
    history = spark.createDataFrame(
        [("A", _at(1), "first", 1.0), ("A", _at(3), "third", None), ("A", _at(3, 30), "late third", 3.0), ("B", _at(9), "b", 0.0)],
        "station_id string, listed_at timestamp, station_name string, latitude double",
    )
    cases = {
        ("A", _at(0, 59)): None, ("A", _at(1)): "first", ("A", _at(2, 59)): "first", ("A", _at(3)): "third",
        ("A", _at(3, 29)): "third", ("A", _at(3, 30)): "late third", ("A", _at(5, 0, day=9)): "late third",
        ("B", _at(8, 59)): None, ("B", _at(9, 1)): "b", ("C", _at(9)): None, (None, _at(9)): None, ("A", None): None,
    }
    # ``station_name`` of the reading gives way to the listed one; repeats stay.
    rows = [(s, t, "own") for s, t in cases] * 2
    readings = spark.createDataFrame(rows, "station_id string, event_time timestamp, station_name string")
    got = join_as_of(readings, history).collect()
    assert len(got) == len(rows)
    for r in got:
        time = r.event_time and r.event_time.astimezone(UTC)
        assert r.station_name == cases[r.station_id, time]
        assert r.latitude == {"first": 1.0, "late third": 3.0, "b": 0.0}.get(r.station_name)


def test_of_listings_at_one_time_the_last_counts(spark):
    entry = '{"id": "A", "name": "%s"}'
    body = '{"results": [%s, %s]}' % (entry % "one", entry % "two")
    rows = [(1, _at(1), 1, 25, 200, body), (1, _at(1), 1, 25, 200, body), (2, _at(1), 1, 25, 500, "{}")]
    schema = "response_id long, requested_at timestamp, page_offset int, page_limit int, status int, body string"
    (row,) = catalog_history(spark.createDataFrame(rows, schema)).collect()
    assert (row.station_id, row.station_name, row.latitude) == ("A", "two", None)
