"""Batch jobs over the stored topic, checked against the plain-Python model."""

import datetime as dt
import math
from decimal import ROUND_HALF_UP, Decimal

import pytest

import brute
from isotherm.plans import batch

UTC = dt.timezone.utc


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_root):
    folder = f"{data_root}/{request.param}"
    messages = brute.rows(f"{folder}/reading_messages.parquet")
    return folder, brute.readings(messages), messages


def _utc(t):
    return None if t is None else t.replace(tzinfo=UTC) if t.tzinfo is None else t.astimezone(UTC)


def test_decode_readings_matches_model(spark, case):
    folder, model, _ = case
    got = {(r.partition, r.offset): r for r in batch.decode_readings(spark, folder).collect()}
    assert len(got) == len(model)
    for m in model:
        g = got[(m["partition"], m["offset"])]
        for f in ("station_id", "station_name", "latitude", "longitude", "elevation", "date", "type", "value", "sent_at"):
            assert brute.close(g[f], m[f]), (f, g, m)
        assert g.is_corrupt == m["is_corrupt"], (g, m)


def test_event_time_matches_model(spark, case):
    folder, model, _ = case
    got = {(r.partition, r.offset): _utc(r.event_time) for r in batch.with_event_time(spark, folder).collect()}
    for m in model:
        assert got[(m["partition"], m["offset"])] == m["event_time"], m["date"]


@pytest.mark.parametrize("job,seconds,by_type", [
    (batch.station_stats, 300, False),
    (batch.hourly_station_stats, 3600, False),
    (batch.station_stats_by_type, 300, True),
])
def test_station_stats_match_model(spark, case, job, seconds, by_type):
    folder, model, _ = case
    want = brute.station_stats(model, seconds, by_type)
    rows = job(spark, folder).collect()
    assert len(rows) == len(want)
    for r in rows:
        k = (_utc(r.window_start), r.station_id, r.station_name) + ((r.type,) if by_type else ())
        avg, mx, mn, n = want[k]
        assert r.window_end - r.window_start == dt.timedelta(seconds=seconds)
        assert brute.close(r.avg_temp, avg) and brute.close(r.max_temp, mx) and brute.close(r.min_temp, mn)
        assert r.reading_count == n


@pytest.mark.parametrize("job,cell", [
    (batch.regional_stats, brute.trunc_cell),
    (batch.regional_stats_floor, brute.floor_cell),
])
def test_regional_stats_match_model(spark, case, job, cell):
    folder, model, _ = case
    want = brute.regional_stats(model, cell)
    rows = job(spark, folder).collect()
    assert len(rows) == len(want)
    for r in rows:
        avg, n, _ = want[(_utc(r.window_start), r.lat_grid, r.long_grid)]
        assert brute.close(r.region_avg_temp, avg) and r.station_count == n


def test_regional_distinct_stations(spark, case):
    folder, model, _ = case
    want = brute.regional_stats(model)
    for r in batch.regional_distinct_stations(spark, folder).collect():
        avg, n, d = want[(_utc(r.window_start), r.lat_grid, r.long_grid)]
        assert r.reading_count == n and r.distinct_stations == d


def test_daily_extremes_and_hottest(spark, case):
    folder, model, _ = case
    valid = [r for r in model if r["station_id"] is not None and r["event_time"] is not None
             and r["value"] is not None and not math.isnan(r["value"])]
    by_day = brute.group(valid, lambda r: (r["station_id"], r["event_time"].date()))
    got = {(r.station_id, r.day): r for r in batch.daily_station_extremes(spark, folder).collect()}
    assert set(got) == set(by_day)
    for k, g in by_day.items():
        assert got[k].day_max == max(r["value"] for r in g)
        assert got[k].reading_count == len(g)
        assert _utc(got[k].first_reading) == min(r["event_time"] for r in g)
    plaus = [r for r in valid if brute.plausible(r["value"])]
    maxes = {}
    for r in plaus:
        k = (r["event_time"].date(), r["station_id"])
        maxes[k] = max(maxes.get(k, -1e18), r["value"])
    hot = batch.hottest_stations_daily(spark, folder).collect()
    for day in {d for d, _ in maxes}:
        ranked = sorted(((-v, s) for (d, s), v in maxes.items() if d == day))[:10]
        mine = sorted((r for r in hot if r.day == day), key=lambda r: r.rank)
        assert [(r.station_id, r.day_max) for r in mine] == [(s, -v) for v, s in ranked]


def test_late_rows_report_matches_scan(spark, case):
    folder, model, _ = case
    timed = sorted((r for r in model if r["event_time"] is not None),
                   key=lambda r: (r["arrived_at"], r["partition"], r["offset"]))
    seen, want = None, {}
    for r in timed:
        wm = None if seen is None else seen - dt.timedelta(minutes=1)
        end = brute.window_start(r["event_time"], 300) + dt.timedelta(minutes=5)
        late = wm is not None and end <= wm
        c = want.setdefault(r["station_id"], [0, 0, None])
        c[0] += 1
        if late:
            c[1] += 1
            lateness = (wm - r["event_time"]).total_seconds()
            c[2] = lateness if c[2] is None else max(c[2], lateness)
        seen = r["event_time"] if seen is None else max(seen, r["event_time"])
    got = {r.station_id: r for r in batch.late_rows_report(spark, folder).collect()}
    assert set(got) == set(want)
    for k, (n, late, mx) in want.items():
        assert got[k].reading_count == n and got[k].late_count == late
        assert brute.close(got[k].max_lateness_seconds, mx, 1e-6)


def test_reporting_sessions_match_scan(spark, case):
    folder, model, _ = case
    want = set()
    for sid, g in brute.group([r for r in model if r["station_id"] is not None and r["event_time"] is not None],
                             lambda r: r["station_id"]).items():
        times = sorted(r["event_time"] for r in g)
        start, last, n = times[0], times[0], 0
        for t in times:
            if t - last > dt.timedelta(minutes=30):
                want.add((sid, start, last + dt.timedelta(minutes=30), n))
                start, n = t, 0
            last, n = t, n + 1
        want.add((sid, start, last + dt.timedelta(minutes=30), n))
    got = {(r.station_id, _utc(r.session_start), _utc(r.session_end), r.reading_count)
           for r in batch.reporting_sessions(spark, folder).collect()}
    assert got == want


def test_first_arrival_dedup(spark, case):
    folder, model, _ = case
    firsts = {}
    for r in sorted((r for r in model if r["event_time"] is not None),
                    key=lambda r: (r["arrived_at"], r["partition"], r["offset"])):
        firsts.setdefault((r["station_id"], r["event_time"], r["type"]), r)
    want = brute.station_stats(list(firsts.values()))
    rows = batch.dedup_station_stats(spark, folder).collect()
    assert len(rows) == len(want)
    for r in rows:
        avg, mx, mn, n = want[(_utc(r.window_start), r.station_id, r.station_name)]
        assert r.reading_count == n and brute.close(r.avg_temp, avg)


def test_quality_counts(spark, case):
    folder, model, _ = case
    got = {r.reason: r.message_count for r in batch.quality_check(spark, folder).collect()}
    assert sum(got.values()) == len(model)
    assert got.get("corrupt", 0) == sum(1 for r in model if r["is_corrupt"])


def test_topic_offset_summary(spark, case):
    folder, _, messages = case
    got = {r.partition: r for r in batch.topic_offset_summary(spark, folder).collect()}
    for p, g in brute.group(messages, lambda m: m["partition"]).items():
        offsets = {m["offset"] for m in g}
        assert got[p].message_count == len(offsets)
        assert got[p].repeated_rows == len(g) - len(offsets)
        assert got[p].missing_offsets == max(offsets) - min(offsets) + 1 - len(offsets)


def test_station_coverage_and_names(spark, case):
    folder, model, _ = case
    located = [r for r in model if r["station_id"] is not None and r["event_time"] is not None]
    got = {(r.station_id, r.day): r for r in batch.station_coverage(spark, folder).collect()}
    for (sid, day), g in brute.group(located, lambda r: (r["station_id"], r["event_time"].date())).items():
        minutes = {r["event_time"].replace(second=0, microsecond=0) for r in g}
        assert got[(sid, day)].reading_count == len(g)
        assert got[(sid, day)].active_minutes == len(minutes)
    names = brute.group([r for r in model if r["station_id"] and r["station_name"] is not None],
                        lambda r: r["station_id"])
    want = {s: sorted({r["station_name"] for r in g}) for s, g in names.items()}
    got_names = {r.station_id: list(r.names) for r in batch.station_name_changes(spark, folder).collect()}
    assert got_names == {s: n for s, n in want.items() if len(n) > 1}


def test_monitor_labels(spark, case):
    folder, model, _ = case
    got = {(r.partition, r.offset): r for r in batch.monitor_replay(spark, folder).collect()}
    for m in model:
        g = got[(m["partition"], m["offset"])]
        if m["value"] is None:
            assert g.celsius is None and g.temperature_label is None
        elif not math.isnan(m["value"]):
            c = m["value"] / 10
            assert brute.close(g.fahrenheit, c * 9 / 5 + 32)
        if m["latitude"] is not None and m["longitude"] is not None:
            assert g.location_label == f"{m['latitude']!r}, {m['longitude']!r}"
        if m["value"] is not None and not math.isnan(m["value"]):
            c = m["value"] / 10
            f = c * 9 / 5 + 32

            def one(x):
                return str(Decimal(repr(x)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))

            assert g.temperature_label == f"{one(c)}°C / {one(f)}°F", (g, m["value"])


def test_encode_round_trip(spark, case):
    folder, model, _ = case
    from pyspark.sql import functions as F
    from isotherm.operators import messages as msg
    encoded = batch.encode_readings(spark, folder)
    back = msg.decode_readings(encoded.withColumn("value", F.encode("json", "UTF-8")), envelope=("partition", "offset"))
    got = {(r.partition, r.offset): r for r in back.collect()}
    objects = [m for m in model if m["is_object"]]
    assert len(got) == len(objects)
    for m in objects:
        g = got[(m["partition"], m["offset"])]
        for f in ("station_id", "station_name", "latitude", "longitude", "elevation", "date", "type", "value", "sent_at"):
            assert brute.close(g[f], m[f]), (f, g, m)


def test_quality_reasons_match_model(spark, case):
    folder, model, _ = case

    def reason(r):
        if r["is_corrupt"]:
            return "corrupt"
        if r["station_id"] is None or not r["station_id"].strip():
            return "missing_station"
        if r["event_time"] is None:
            return "bad_time"
        if r["type"] not in ("TMAX", "TMIN"):
            return "unknown_type"
        lat, lon = r["latitude"], r["longitude"]
        if (lat is not None and (math.isnan(lat) or not -90 <= lat <= 90)) or (
                lon is not None and (math.isnan(lon) or not -180 <= lon <= 180)):
            return "bad_coordinate"
        if not brute.plausible(r["value"]):
            return "bad_value"
        return "ok"

    want = {}
    for r in model:
        want[reason(r)] = want.get(reason(r), 0) + 1
    got = {r.reason: r.message_count for r in batch.quality_check(spark, folder).collect()}
    assert got == want


def test_fit_diurnal_cycle_matches_least_squares(spark, case):
    import numpy as np
    folder, model, _ = case
    pts = brute.group([r for r in model if r["station_id"] is not None and r["event_time"] is not None
                       and brute.plausible(r["value"])], lambda r: r["station_id"])
    got = {r.station_id: r for r in batch.fit_diurnal_cycle(spark, folder).collect()}
    for sid, g in pts.items():
        h = np.array([(r["event_time"].timestamp() % 86400) / 3600 for r in g])
        x = 2 * np.pi * h / 24
        a = np.column_stack([np.ones_like(x), np.sin(x), np.cos(x)])
        y = np.array([r["value"] / 10 for r in g])
        if np.linalg.matrix_rank(a) < 3:
            assert sid not in got
            continue
        coef = np.linalg.lstsq(a, y, rcond=None)[0]
        assert math.isclose(got[sid].mean_c, coef[0], rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(got[sid].amplitude_c, math.hypot(coef[1], coef[2]), rel_tol=1e-6, abs_tol=1e-6)
        assert got[sid].reading_count == len(g)


def test_publish_round_trip(spark, case):
    from isotherm.plans import producers
    folder, model, _ = case
    got = {(r.source_partition, r.source_offset): r for r in producers.publish_readings(spark, folder).collect()}
    objects = [m for m in model if m["is_object"]]
    assert len(got) == len(objects)
    for m in objects:
        g = got[(m["partition"], m["offset"])]
        for f in ("station_id", "station_name", "latitude", "longitude", "elevation", "date", "type", "value", "sent_at"):
            assert brute.close(g[f], m[f]), (f, g, m)


def _rank_ok(values, q, p):
    # Within 1% of n in rank, or as near as any value of a small group can be.
    n = len(values)

    def miss(v):
        return abs(sum(1 for x in values if x <= v) - p * n)

    best = min(miss(v) for v in values)
    return q in values and miss(q) <= max(0.01 * n, best) + 1e-9


def test_percentiles_within_rank_error(spark, case):
    folder, model, _ = case
    located = [r for r in model if r["station_id"] is not None and r["event_time"] is not None]
    delays = brute.group(located, lambda r: r["station_id"])
    for r in batch.delivery_lag_percentiles(spark, folder).collect():
        vals = [(g["arrived_at"] - g["event_time"]).total_seconds() for g in delays[r.station_id]]
        assert r.reading_count == len(vals)
        for q, p in ((r.p50, 0.5), (r.p95, 0.95), (r.p99, 0.99)):
            assert any(math.isclose(q, v, abs_tol=1e-6) for v in vals)
            assert _rank_ok([round(v, 6) for v in vals], round(q, 6), p)
    cells = brute.group(
        [r for r in located if brute.plausible(r["value"]) and brute.trunc_cell(r["latitude"]) is not None
         and brute.trunc_cell(r["longitude"]) is not None],
        lambda r: (brute.trunc_cell(r["latitude"]), brute.trunc_cell(r["longitude"]),
                   brute.window_start(r["event_time"], 3600)))
    got = batch.cell_percentiles(spark, folder).collect()
    assert len(got) == len(cells)
    for r in got:
        vals = [g["value"] for g in cells[(r.lat_grid, r.long_grid, _utc(r.hour_start))]]
        assert r.reading_count == len(vals) and _rank_ok(vals, r.p50, 0.5) and _rank_ok(vals, r.p95, 0.95)


def test_approx_stations_within_error(spark, case):
    folder, model, _ = case
    groups = brute.group(
        [r for r in model if r["station_id"] is not None and r["event_time"] is not None
         and brute.trunc_cell(r["latitude"]) is not None and brute.trunc_cell(r["longitude"]) is not None],
        lambda r: (brute.trunc_cell(r["latitude"]), brute.trunc_cell(r["longitude"]), r["event_time"].date()))
    got = {(r.lat_grid, r.long_grid, r.day): r for r in batch.approx_stations_per_cell(spark, folder).collect()}
    assert set(got) == set(groups)
    for k, g in groups.items():
        exact = len({r["station_id"] for r in g})
        assert got[k].reading_count == len(g)
        assert abs(got[k].stations - exact) <= (1 if exact < 20 else 0.05 * exact)


def test_forecast_is_persistence_plus_fitted_cycle(spark, case):
    import numpy as np
    folder, model, _ = case
    pts = brute.group([r for r in model if r["station_id"] is not None and r["event_time"] is not None
                       and brute.plausible(r["value"])], lambda r: r["station_id"])
    got = {r.station_id: r for r in batch.forecast_next_hour(spark, folder).collect()}
    assert set(got) == set(pts)
    for sid, g in pts.items():
        last = max(brute.window_start(r["event_time"], 3600) for r in g)
        hour = [r["value"] / 10 for r in g if brute.window_start(r["event_time"], 3600) == last]
        mean = sum(hour) / len(hour)
        h = np.array([(r["event_time"].timestamp() % 86400) / 3600 for r in g])
        a = np.column_stack([np.ones_like(h), np.sin(2 * np.pi * h / 24), np.cos(2 * np.pi * h / 24)])
        y = np.array([r["value"] / 10 for r in g])
        mid = (last.timestamp() % 86400) / 3600 + 0.5
        if np.linalg.matrix_rank(a) == 3:
            _, b, c = np.linalg.lstsq(a, y, rcond=None)[0]

            def cycle(x):
                return b * math.sin(2 * math.pi * x / 24) + c * math.cos(2 * math.pi * x / 24)

            want = mean + cycle(mid + 1) - cycle(mid)
        else:
            want = mean
        assert _utc(got[sid].last_hour_start) == last
        assert math.isclose(got[sid].forecast_c, want, rel_tol=1e-6, abs_tol=1e-6), sid


def test_fit_of_level_and_of_close_readings(spark):
    import datetime as dt

    from isotherm.operators.diurnal import fit_diurnal_cycle

    day = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    rows = [("level", day + dt.timedelta(hours=h), 123) for h in range(24)]
    rows += [("close", day + dt.timedelta(minutes=10 * k), v) for k, v in enumerate((100, 103, 101))]
    rows += [("two times", day + dt.timedelta(seconds=k % 2), 100 + k) for k in range(9)]
    readings = spark.createDataFrame(rows, "station_id string, event_time timestamp, value long")
    readings = readings.selectExpr("*", "1D latitude", "2D longitude", "3D elevation", "'TMAX' type")
    got = {r.station_id: r for r in fit_diurnal_cycle(readings).collect()}
    assert set(got) == {"level", "close"}
    assert got["level"].amplitude_c == 0 and got["level"].peak_hour is None
