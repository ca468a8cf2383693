"""Streaming jobs: run to completion over a stored topic and compared with
the batch jobs cut at the final watermark, plus a hand-built late-row case."""

import datetime as dt
import json
import math
import tempfile
from itertools import pairwise

import pytest

import brute
from isotherm.plans import batch, streams
from isotherm.sources.topic import read_messages_stream
from isotherm.streaming import queries as sq
from isotherm.streaming.runner import await_all, start

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def model(folder):
    return brute.readings(brute.rows(f"{folder}/reading_messages.parquet"))


def _utc(t):
    return None if t is None else t.replace(tzinfo=UTC) if t.tzinfo is None else t.astimezone(UTC)


def _final_watermark(model):
    return max(r["event_time"] for r in model if r["event_time"] is not None) - dt.timedelta(minutes=1)


def _station_key(r):
    return (_utc(r.window_start), r.station_id, r.station_name)


def _cell_key(r):
    return (_utc(r.window_start), r.lat_grid, r.long_grid)


def _rows(df, key):
    return {key(r): r for r in df.collect()}


def _same_stats(a, b):
    return all(brute.close(a[f], b[f]) for f in ("avg_temp", "max_temp", "min_temp", "reading_count"))


def test_station_stream_equals_batch_cut_at_watermark(spark, folder, model):
    wm = _final_watermark(model)
    key = _station_key
    want = {k: r for k, r in _rows(batch.station_stats(spark, folder), key).items() if _utc(r.window_end) <= wm}
    got = _rows(streams.stream_station_stats(spark, folder), key)
    assert set(got) == set(want)
    assert all(_same_stats(got[k], want[k]) for k in want)
    processor = _rows(streams.stream_processor(spark, folder), key)
    assert set(processor) == set(want)


def test_restart_goes_on_where_the_first_run_stopped(spark, folder, model):
    minute, five = dt.timedelta(minutes=1), dt.timedelta(minutes=5)
    arrivals = [r["arrived_at"] for r in model]
    halfway = min(arrivals) + (max(arrivals) - min(arrivals)) / 2
    timed = [r for r in model if r["event_time"] is not None]
    early = [r for r in timed if r["arrived_at"] < halfway]
    closed = max(r["event_time"] for r in early) - minute
    late = [r for r in timed if r["arrived_at"] >= halfway
            and brute.window_start(r["event_time"], 300) + five <= closed]
    assert early and late and len(early) + len(late) < len(timed)
    taken = brute.station_stats([r for r in timed if not any(r is x for x in late)])
    want = {k: v for k, v in taken.items() if k[0] + five <= _final_watermark(model)}
    rows = streams.restart_from_checkpoint(spark, folder).collect()
    assert len(rows) == len(want)
    for r in rows:
        expected = want[_station_key(r)]
        got = (r.avg_temp, r.max_temp, r.min_temp, r.reading_count)
        assert all(brute.close(a, b) for a, b in zip(got, expected, strict=True))


def test_progress_covers_every_batch(spark, folder):
    # The session keeps five reports a run; a longer history must still be whole.
    setting = "spark.sql.streaming.numRecentProgressUpdates"
    spark.conf.set(setting, "5")
    try:
        progress = streams.watermark_progress(spark, folder, slices=4).collect()
    finally:
        spark.conf.unset(setting)
    assert sum(r.input_rows for r in progress) == len(brute.rows(f"{folder}/reading_messages.parquet"))
    assert len(progress) > 5
    assert sorted(r.batch_id for r in progress) == list(range(len(progress)))
    assert sum(r.input_rows > 0 for r in progress) == 4


def test_regional_stream_and_hourly_rollup(spark, folder, model):
    wm = _final_watermark(model)
    rkey = _cell_key
    want = {k: r for k, r in _rows(batch.regional_stats(spark, folder), rkey).items() if _utc(r.window_end) <= wm}
    got = _rows(streams.stream_regional_stats(spark, folder), rkey)
    assert set(got) == set(want)
    skey = _station_key
    hours = {k: r for k, r in _rows(batch.hourly_station_stats(spark, folder), skey).items() if _utc(r.window_end) <= wm}
    rolled = _rows(streams.hourly_rollup_stream(spark, folder), skey)
    assert set(rolled) == set(hours)
    assert all(_same_stats(rolled[k], hours[k]) for k in hours)


def test_dedup_and_latest_match_model(spark, folder, model):
    firsts = {}
    for r in sorted((r for r in model if r["event_time"] is not None),
                    key=lambda r: (r["arrived_at"], r["partition"], r["offset"])):
        firsts.setdefault((r["station_id"], r["event_time"], r["type"]), r)
    got = {(r.station_id, _utc(r.event_time), r.type): (r.partition, r.offset)
           for r in streams.dedup_readings(spark, folder).collect()}
    assert got == {k: (r["partition"], r["offset"]) for k, r in firsts.items()}
    latest = {}
    for r in model:
        if r["station_id"] is None or r["event_time"] is None or r["value"] is None or math.isnan(r["value"]):
            continue
        order = (r["event_time"], r["arrived_at"], r["partition"], r["offset"])
        if r["station_id"] not in latest or latest[r["station_id"]][0] < order:
            latest[r["station_id"]] = (order, r)
    got = {r.station_id: (_utc(r.event_time), r.value) for r in streams.latest_reading_per_station(spark, folder).collect()}
    assert got == {k: (r["event_time"], r["value"]) for k, (_, r) in latest.items()}


def test_taps_landing_and_alerts(spark, folder, model):
    assert streams.read_topic_stream(spark, folder).count() == len(model)
    assert streams.tap_parsed_readings(spark, folder).count() == len(model)
    landed = streams.land_readings(spark, folder)
    assert landed.count() == sum(1 for r in model if r["is_object"])
    alerts = {(r.partition, r.offset) for r in streams.threshold_alerts(spark, folder, high=250.0).collect()}
    assert alerts == {(r["partition"], r["offset"]) for r in model
                      if r["value"] is not None and not math.isnan(r["value"]) and r["value"] > 250.0}


def _message(offset, minute, second, value):
    # Made-up readings for one station, written in the topic's message shape.
    date = f"2024-01-01T00:{minute:02d}:{second:02d}"
    payload = {"station_id": "S1", "station_name": "One", "station_location":
               {"latitude": 1.0, "longitude": 2.0, "elevation": None},
               "date": date, "type": "TMAX", "value": value, "timestamp": 0}
    arrived = dt.datetime(2024, 1, 1, 0, 20, tzinfo=UTC) + dt.timedelta(seconds=offset)
    return ("t", 0, offset, arrived, 0, None, json.dumps(payload).encode())


def test_windows_close_and_late_rows_drop(spark):
    from isotherm.schemas import ENVELOPE
    feed = tempfile.mkdtemp(prefix="isotherm-feed-") + "/feed"
    batches = [
        [(0, 0, 100), (4, 59, 200)],
        [(5, 0, 300), (6, 0, 400)],
        [(2, 0, 600)],
        [(3, 0, 900)],
        [(11, 0, 500)],
    ]
    offset = 0
    for rows in batches:
        msgs = []
        for minute, second, value in rows:
            msgs.append(_message(offset, minute, second, value))
            offset += 1
        spark.createDataFrame(msgs, ENVELOPE).coalesce(1).write.mode("append").parquet(feed)
    src = read_messages_stream(spark, feed, file_glob=None, options={"maxFilesPerTrigger": "1"})
    result = sq.station_stats_stream(src)
    out = tempfile.mkdtemp(prefix="isotherm-out-")
    q = start(result, "late_rows_case", checkpoint=f"{out}/ckpt", output=f"{out}/data")
    await_all(spark, [q])
    rows = sorted(spark.read.schema(result.schema).parquet(f"{out}/data").collect(), key=lambda r: r.window_start)
    got = [(r.window_start.minute, r.avg_temp, r.max_temp, r.min_temp, r.reading_count) for r in rows]
    assert got == [(0, 300.0, 600.0, 100.0, 3), (5, 350.0, 400.0, 300.0, 2)]


def test_one_failing_output_stops_the_others(spark, folder):
    from isotherm.session import run_dir
    from isotherm.streaming.runner import await_all, start

    base = run_dir(spark, "fail_together")
    src = read_messages_stream(spark, folder)

    def refuse(batch, batch_id):
        raise RuntimeError("sink refused the batch")

    healthy = start(sq.raw_tap(src), "healthy_tap", checkpoint=f"{base}/a", output=f"{base}/a_out",
                    available_now=False)
    failing = start(sq.raw_tap(src), "failing_tap", checkpoint=f"{base}/b", foreach_batch=refuse,
                    available_now=False)
    with pytest.raises(Exception, match="sink refused"):
        await_all(spark, [healthy, failing])
    assert not healthy.isActive and not failing.isActive


def test_each_window_is_emitted_once_across_micro_batches(spark, folder, model):
    from isotherm.plans.tables import messages as stored
    from isotherm.session import run_dir
    from isotherm.sources.topic import arrival_cuts, deliver

    base = run_dir(spark, "multi_batch")
    messages = stored(spark, folder)
    for since, until in pairwise([None, *arrival_cuts(messages, 8), None]):
        deliver(messages, f"{base}/feed", since, until)
    wm = _final_watermark(model)
    builders = {
        "station": (sq.station_stats_stream, _station_key),
        "regional": (sq.regional_stats_stream, _cell_key),
        "hourly": (sq.hourly_rollup_stream, _station_key),
    }
    for name, (build, key) in builders.items():
        src = read_messages_stream(spark, f"{base}/feed", file_glob=None, options={"maxFilesPerTrigger": "1"})
        result = build(src)
        q = start(result, f"multi_{name}", checkpoint=f"{base}/{name}/ckpt", output=f"{base}/{name}/out")
        await_all(spark, [q])
        rows = spark.read.schema(result.schema).parquet(f"{base}/{name}/out").collect()
        keys = [key(r) for r in rows]
        assert rows and len(keys) == len(set(keys)), name
        assert all(_utc(r.window_end) <= wm for r in rows), name


def test_empty_topic_gives_empty_results(spark):
    from isotherm.plans import batch, streams
    from isotherm.schemas import ENVELOPE

    folder = tempfile.mkdtemp(prefix="isotherm-empty-")
    spark.createDataFrame([], ENVELOPE).coalesce(1).write.parquet(f"{folder}/reading_messages.parquet")
    for job in (streams.stream_station_stats, streams.dedup_readings, streams.latest_reading_per_station,
                batch.station_stats, batch.late_rows_report, batch.reporting_sessions):
        assert job(spark, folder).count() == 0, job.__name__


def test_landing_survives_a_restart(spark, folder, model):
    from isotherm.plans.tables import messages as stored
    from isotherm.session import run_dir
    from isotherm.sources.topic import arrival_cuts, deliver

    base = run_dir(spark, "land_restart")
    messages = stored(spark, folder)
    for since, until in pairwise([None, *arrival_cuts(messages, 2), None]):
        deliver(messages, f"{base}/feed", since, until)
        result = sq.landed_readings(read_messages_stream(spark, f"{base}/feed", file_glob=None))
        q = start(result, "land_restart", checkpoint=f"{base}/ckpt", foreach_batch=sq.store_once(f"{base}/out", "day"))
        await_all(spark, [q])
    rows = spark.read.schema(result.schema).parquet(f"{base}/out").select("partition", "offset").collect()
    keys = [(r.partition, r.offset) for r in rows]
    assert len(keys) == len(set(keys)) == sum(1 for r in model if r["is_object"])


def test_stream_in_units_matches_batch(spark, folder, model):
    from isotherm.plans import batch, streams

    wm = _final_watermark(model)
    want = {_station_key(r): r for r in batch.station_stats_in_units(spark, folder).collect() if _utc(r.window_end) <= wm}
    got = {_station_key(r): r for r in streams.station_stats_stream_units(spark, folder).collect()}
    assert set(got) == set(want)
    for k, r in want.items():
        assert brute.close(got[k].avg_f, r.avg_f) and brute.close(got[k].min_c, r.min_c)
        assert got[k].reading_count == r.reading_count


STREAM_JOBS = [
    "stream_station_stats",
    "stream_regional_stats",
    "station_stats_stream_units",
    "hourly_rollup_stream",
    "stream_processor",
    "read_topic_stream",
    "tap_parsed_readings",
    "land_readings",
    "threshold_alerts",
    "dedup_readings",
    "latest_reading_per_station",
]


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_a_topic_of_part_files_gives_the_same_rows(spark, folder, tmp_path, name):
    from isotherm.plans import streams
    from isotherm.plans.tables import messages as stored

    parts = f"{tmp_path}/reading_messages.parquet"
    stored(spark, folder).repartition(3).write.parquet(parts)
    job = getattr(streams, name)
    # The small topic has no reading above the default alert threshold.
    options = {"high": 100.0} if name == "threshold_alerts" else {}
    one, many = job(spark, folder, **options), job(spark, str(tmp_path), **options)
    assert one.count() == many.count() > 0
    assert one.columns == many.columns


def test_late_messages_and_late_copies_are_stored_once(spark, tmp_path):
    from isotherm.schemas import ENVELOPE

    feed = f"{tmp_path}/feed"
    late = _message(1, 0, 0, 900)
    hours_behind = (*late[:3], late[3] - dt.timedelta(hours=4), *late[4:])
    for rows in ([_message(0, 30, 0, 700)], [hours_behind], [_message(2, 31, 0, 800), _message(0, 30, 0, 700)]):
        spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("append").parquet(feed)
    options = {"maxFilesPerTrigger": "1"}
    result = sq.landed_readings(read_messages_stream(spark, feed, file_glob=None, options=options))
    for _ in range(2):  # the second run finds nothing new
        q = start(
            result, "late_copies", checkpoint=f"{tmp_path}/c", foreach_batch=sq.store_once(f"{tmp_path}/t", "day")
        )
        await_all(spark, [q])
    rows = spark.read.schema(result.schema).parquet(f"{tmp_path}/t").collect()
    assert sorted(r.offset for r in rows) == [0, 1, 2]


def test_live_processor_takes_new_files_until_stopped(spark, tmp_path):
    import os
    import threading
    import time

    stored = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/reading_messages.parquet")
    topic, tap = f"{tmp_path}/reading_messages.parquet", f"{tmp_path}/run/raw_tap/output"
    halves = [stored.where(f"offset % 2 = {k}") for k in (0, 1)]
    halves[0].write.parquet(topic)
    run = threading.Thread(
        target=streams.stream_processor,
        args=(spark, str(tmp_path)),
        kwargs={"live": True, "base": f"{tmp_path}/run"},
    )

    def wait_for(n):
        end = time.monotonic() + 90
        while time.monotonic() < end and run.is_alive():
            if os.path.isdir(f"{tap}/_spark_metadata") and spark.read.schema("offset long").parquet(tap).count() >= n:
                return True
            time.sleep(1)
        return False

    run.start()
    try:
        assert wait_for(halves[0].count())
        halves[1].write.mode("append").parquet(topic)
        assert wait_for(stored.count())
    finally:
        for query in spark.streams.active:
            query.stop()
        run.join(60)
    assert not run.is_alive()


def test_parsed_tap_of_the_processor_holds_each_message_once(spark, folder, model, tmp_path):
    streams.stream_processor(spark, folder, raw_tap=False, parsed_tap=True, base=str(tmp_path))
    stored = spark.read.parquet(f"{tmp_path}/parsed_tap/output")
    assert stored.count() == stored.select("topic", "partition", "offset").distinct().count() == len(model)


def test_a_batch_reads_only_the_days_it_has_rows_for(spark, tmp_path):
    days = [dt.date(2024, 3, 4), dt.date(2024, 3, 5), None]
    rows = [("t", 0, k, day) for k, day in enumerate(days)]
    schema = "topic string, partition int, offset long, day date"
    store = sq.store_once(str(tmp_path), "day")
    store(spark.createDataFrame(rows, schema), 0)
    # A copy of each stored message, and one new message without a day.
    later = spark.createDataFrame([rows[1], rows[2], ("t", 0, 9, None)], schema)
    seen = sq.earlier_batches(later, str(tmp_path), "day", 1)
    assert {r.offset for r in seen.collect()} == {1, 2}
    assert "PartitionFilters: []" not in seen._jdf.queryExecution().executedPlan().toString()
    assert sum(f.count("day=") for f in seen.inputFiles()) == 3
    store(later, 1)
    assert sorted(r.offset for r in spark.read.parquet(str(tmp_path)).collect()) == [0, 1, 2, 9]
