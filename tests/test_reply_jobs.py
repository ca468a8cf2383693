"""Jobs over saved API replies, checked against a plain-Python model."""

import datetime as dt
import json

import pytest

import brute
from isotherm.plans import ingest, producers

UTC = dt.timezone.utc


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _unique(rows):
    seen, out = set(), []
    for r in rows:
        if r["response_id"] not in seen:
            seen.add(r["response_id"])
            out.append(r)
    return out


def _results(body):
    try:
        obj = json.loads(body)
    except Exception:
        return []
    if not isinstance(obj, dict) or not isinstance(obj.get("results"), list):
        return []
    return obj["results"]


def _catalog(folder):
    latest = {}
    for r in _unique(brute.rows(f"{folder}/station_responses.parquet")):
        if r["status"] != 200:
            continue
        for e in _results(r["body"]):
            order = (r["requested_at"], r["response_id"])
            if e.get("id") is not None and (e["id"] not in latest or latest[e["id"]][0] < order):
                latest[e["id"]] = (order, e)
    return {k: e for k, (_, e) in latest.items()}


def _observations(folder):
    out = []
    for r in _unique(brute.rows(f"{folder}/observation_responses.parquet")):
        if r["status"] != 200:
            continue
        for e in _results(r["body"]):
            v = e.get("value")
            out.append(dict(response_id=r["response_id"], station_id=r["station_id"], date=e.get("date"),
                            datatype=e.get("datatype"), value=None if v is None else float(v),
                            requested_at=r["requested_at"]))
    return out


def test_load_stations_and_catalog(spark, folder):
    want = _catalog(folder)
    got = {r.station_id: r for r in ingest.catalog(spark, folder).collect()}
    assert set(got) == set(want)
    for k, e in want.items():
        assert got[k].station_name == e.get("name")
        assert got[k].latitude == e.get("latitude") and got[k].elevation == e.get("elevation")
    first = [r.station_id for r in ingest.first_stations(spark, folder, 5).collect()]
    assert sorted(first) == sorted(want)[:5]


def test_load_observations(spark, folder):
    want = sorted((o["response_id"], o["date"], o["datatype"], o["value"]) for o in _observations(folder))
    got = sorted((r.response_id, r.date, r.datatype, r.value) for r in ingest.load_observations(spark, folder).collect())
    assert got == want


def test_latest_revisions_and_range(spark, folder):
    latest = {}
    for o in _observations(folder):
        if o["value"] is None:
            continue
        k = (o["station_id"], o["date"], o["datatype"])
        order = (o["requested_at"], o["response_id"])
        if k not in latest or latest[k][0] < order:
            latest[k] = (order, o["value"])
    want = {}
    for (s, d, t), (_, v) in latest.items():
        want.setdefault((s, d), {})[t] = v
    want = {k: v["TMAX"] - v["TMIN"] for k, v in want.items() if "TMAX" in v and "TMIN" in v}
    got = {(r.station_id, r.date): r.range for r in ingest.daily_temperature_range(spark, folder).collect()}
    assert got == want


def test_revisions_audit(spark, folder):
    per = {}
    for o in _observations(folder):
        if o["value"] is not None:
            per.setdefault((o["station_id"], o["date"], o["datatype"]), []).append(o)
    want = {}
    for k, g in per.items():
        if len({o["value"] for o in g}) >= 2:
            first = min(g, key=lambda o: (o["requested_at"], o["response_id"]))
            last = max(g, key=lambda o: (o["requested_at"], o["response_id"]))
            want[k] = (first["value"], last["value"], len({o["value"] for o in g}))
    got = {(r.station_id, r.date, r.datatype): (r.first_value, r.last_value, r.value_count)
           for r in ingest.observation_revisions(spark, folder).collect()}
    assert got == want


def test_cap_filter_recent(spark, folder):
    obs = _observations(folder)
    capped = ingest.cap_per_station(spark, folder, n=7).collect()
    for sid in {o["station_id"] for o in obs}:
        mine = sorted(((r.date, r.datatype, r.value) for r in capped if r.station_id == sid),
                      key=lambda x: (x[0], x[1], (x[2] is not None, x[2] or 0)))
        theirs = sorted(((o["date"], o["datatype"], o["value"]) for o in obs if o["station_id"] == sid),
                        key=lambda x: (x[0], x[1], (x[2] is not None, x[2] or 0)))[:7]
        assert mine == theirs
    recent = ingest.recent_observations(spark, folder, as_of="2024-03-05", days=30).count()
    lo, hi = "2024-02-04", "2024-03-05"
    assert recent == sum(1 for o in obs if o["date"] and lo <= o["date"][:10] <= hi)


def test_observation_gaps(spark, folder):
    ok = [r for r in _unique(brute.rows(f"{folder}/observation_responses.parquet")) if r["status"] == 200]
    present = {(o["station_id"], o["date"][:10], o["datatype"]) for o in _observations(folder)
               if o["value"] is not None and o["date"]}
    want = set()
    for sid in {r["station_id"] for r in ok}:
        lo = min(dt.date.fromisoformat(r["start_date"]) for r in ok if r["station_id"] == sid)
        hi = max(dt.date.fromisoformat(r["end_date"]) for r in ok if r["station_id"] == sid)
        d = lo
        while d <= hi:
            for t in ("TMAX", "TMIN"):
                if (sid, d.isoformat(), t) not in present:
                    want.add((sid, d, t))
            d += dt.timedelta(days=1)
    got = {(r.station_id, r.day, r.datatype) for r in ingest.observation_gaps(spark, folder).collect()}
    assert got == want


def test_upserts_are_idempotent(spark, folder):
    table = ingest.upsert_observations(spark, folder).collect()
    latest = {}
    for o in sorted(_observations(folder), key=lambda o: (o["requested_at"], o["response_id"])):
        if o["value"] is None:
            continue
        k = (o["station_id"], o["date"], o["datatype"])
        if k not in latest:
            latest[k] = [o["value"], o["requested_at"], o["requested_at"], 0]
        elif latest[k][0] != o["value"]:
            latest[k][0], latest[k][2], latest[k][3] = o["value"], o["requested_at"], latest[k][3] + 1
    got = {(r.station_id, r.date, r.datatype): [r.value, r.first_seen, r.updated_at, r.revisions] for r in table}

    def norm(v):
        return [v[0], v[1].replace(tzinfo=None) if v[1].tzinfo is None else v[1].astimezone(UTC).replace(tzinfo=None),
                v[2].replace(tzinfo=None) if v[2].tzinfo is None else v[2].astimezone(UTC).replace(tzinfo=None), v[3]]

    assert {k: norm(v) for k, v in got.items()} == {k: norm(v) for k, v in latest.items()}
    catalog = {r.station_id: r for r in ingest.upsert_station_catalog(spark, folder).collect()}
    assert set(catalog) == set(_catalog(folder))


def test_synthetic_law_and_ticks(spark, folder):
    import math
    rows = producers.synthetic_feed(spark, folder).collect()
    for r in rows:
        hour = int(r.date[11:13])
        base = 25 - abs(r.latitude) / 3 + 5 * math.sin((hour - 4) * math.pi / 12)
        assert abs(r.value / 10 - base) <= 1 + 1e-9
        assert r.type == "TMAX" and r.elevation == 0.0 and len(r.date) == 26
    located = {k for k, e in _catalog(folder).items() if e.get("latitude") is not None}
    assert len(rows) == 60 * len(located)
    again = producers.synthetic_feed(spark, folder).collect()
    assert sorted((r.station_id, r.date, r.value) for r in rows) == sorted((r.station_id, r.date, r.value) for r in again)
    ticks = producers.station_ticks(spark, folder).collect()
    assert len(ticks) == 60 * len(_catalog(folder))


def test_failed_responses(spark, folder):
    want = {}
    for table, source in (("station_responses", "station"), ("observation_responses", "observation")):
        for r in _unique(brute.rows(f"{folder}/{table}.parquet")):
            if r["status"] != 200:
                outcome = "error"
            else:
                try:
                    obj = json.loads(r["body"]) if r["body"] else None
                except Exception:
                    obj = None
                if not isinstance(obj, dict):
                    outcome = "unreadable"
                elif not (isinstance(obj.get("results"), list) and obj["results"]):
                    outcome = "empty"
                else:
                    outcome = "ok"
            k = (source, r["status"], outcome)
            want[k] = want.get(k, 0) + 1
    got = {(r.source, r.status, r.outcome): r.reply_count for r in ingest.failed_responses(spark, folder).collect()}
    assert got == want


def test_catalog_upsert_fields(spark, folder):
    listings = []
    for r in _unique(brute.rows(f"{folder}/station_responses.parquet")):
        if r["status"] == 200:
            for e in _results(r["body"]):
                if e.get("id") is not None:
                    listings.append(((r["requested_at"], r["response_id"]), e))
    want = {}
    for order, e in sorted(listings, key=lambda x: x[0]):
        w = want.get(e["id"])
        if w is None:
            want[e["id"]] = {"name": e.get("name"), "first": order[0], "last": order[0], "changes": 0, "lat": e.get("latitude")}
        else:
            w["changes"] += int(w["name"] != e.get("name"))
            w.update(name=e.get("name"), last=order[0], lat=e.get("latitude"))
    got = {r.station_id: r for r in ingest.upsert_station_catalog(spark, folder).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert (g.station_name, g.name_changes, g.latitude) == (w["name"], w["changes"], w["lat"])
        assert g.first_seen.replace(tzinfo=None) == w["first"].astimezone(UTC).replace(tzinfo=None)


def test_history_backfill(spark, folder):
    names = {k: e.get("name") for k, e in _catalog(folder).items()}
    rows = []
    for o in _observations(folder):
        if o["station_id"] in names:
            rows.append(dict(station_id=o["station_id"], station_name=names[o["station_id"]],
                             value=o["value"], type=o["datatype"], event_time=brute.event_time(o["date"])))
    want = brute.station_stats(rows)
    got = ingest.history_backfill(spark, folder).collect()
    assert len(got) == len(want)
    for r in got:
        avg, mx, mn, n = want[(r.window_start.replace(tzinfo=UTC), r.station_id, r.station_name)]
        assert r.reading_count == n and brute.close(r.avg_temp, avg) and brute.close(r.max_temp, mx)


def test_build_readings_and_live_ingest(spark, folder):
    catalog = _catalog(folder)
    obs = _observations(folder)
    built = ingest.build_readings(spark, folder).collect()
    assert len(built) == sum(1 for o in obs if o["station_id"] in catalog)
    for r in built:
        e = catalog[r.station_id]
        assert r.station_name == e.get("name") and r.station_location.latitude == e.get("latitude")

    first = sorted(catalog)[:5]
    lo, hi = "2024-02-05", "2024-03-06"
    latest = {}
    for o in obs:
        if o["station_id"] in first and o["datatype"] in ("TMAX", "TMIN") and o["date"] and lo <= o["date"][:10] <= hi:
            k = (o["station_id"], o["date"], o["datatype"])
            order = (o["requested_at"], o["response_id"])
            if k not in latest or latest[k][0] < order:
                latest[k] = (order, o["value"])
    want = sorted((s, d, t, v) for (s, d, t), (_, v) in latest.items())
    rows = producers.live_ingest(spark, folder).collect()
    got = sorted((r.station_id, r.date, r.type, r.value) for r in rows)
    assert got == want
    for r in rows:
        assert r.station_name == catalog[r.station_id].get("name") and r.sent_at is not None


def test_gaps_with_odd_request_dates(spark):
    from isotherm.operators import replies
    from isotherm.schemas import OBSERVATION_REPLY

    at = dt.datetime(2024, 3, 1, tzinfo=UTC)
    body = '{"results": [{"date": "2024-02-01T00:00:00", "datatype": "TMAX", "value": 10}]}'
    # Made-up replies: a readable one, an unreadable request date, a reversed span.
    rows = [
        (1, "A", "2024-02-01", "2024-02-02", at, 200, body),
        (2, "B", "garbage", "2024-02-02", at, 200, "{}"),
        (3, "C", "2024-02-05", "2024-02-01", at, 200, "{}"),
        (4, "D", "2024-02-01", "2024-02-01", at, 503, "<html>busy</html>"),
    ]
    got = {(r.station_id, r.day.isoformat(), r.datatype)
           for r in replies.observation_gaps(spark.createDataFrame(rows, OBSERVATION_REPLY)).collect()}
    # B's span has no readable start and C's ends before it starts: no days.
    assert got == {("A", "2024-02-01", "TMIN"), ("A", "2024-02-02", "TMAX"), ("A", "2024-02-02", "TMIN")}


def test_merging_by_day_or_again_gives_the_same_table(spark, folder, tmp_path):
    from pyspark.sql import functions as F

    from isotherm.operators import upsert

    whole = ingest.upsert_observations(spark, folder, f"{tmp_path}/whole").collect()
    again = ingest.upsert_observations(spark, folder, f"{tmp_path}/whole").collect()
    assert sorted(again, key=str) == sorted(whole, key=str)
    observations = ingest.load_observations(spark, folder)
    day = F.to_date("requested_at")
    middle = sorted(r[0] for r in observations.select(day).distinct().collect() if r[0])[1]
    for part in (observations.where(day < middle), observations.where(day >= middle)):
        upsert.merge_observations(spark, f"{tmp_path}/parts", part)
    parts = upsert.read_table(spark, f"{tmp_path}/parts").select(*upsert.OBSERVATION_COLUMNS).collect()
    assert sorted(parts, key=str) == sorted(whole, key=str)


def test_each_run_reads_back_its_own_messages(spark, folder, tmp_path):
    runs = [
        producers.live_ingest(spark, folder, target=f"{tmp_path}/topic", format="orc").drop("sent_at").collect()
        for _ in range(2)
    ]
    assert runs[0] and sorted(runs[0], key=str) == sorted(runs[1], key=str)


def test_an_observation_without_a_date_is_merged_once(spark, tmp_path):
    from isotherm.operators import upsert

    at = dt.datetime(2024, 3, 4, tzinfo=UTC)
    schema = "station_id string, date string, datatype string, value double, requested_at timestamp, response_id long"
    rows = spark.createDataFrame([("A", None, "TMAX", 1.0, at, 1), ("A", None, "TMAX", 2.0, at, 2)], schema)
    for _ in range(2):
        upsert.merge_observations(spark, str(tmp_path), rows)
        (row,) = upsert.read_table(spark, str(tmp_path)).collect()
        assert (row.value, row.revisions) == (2.0, 1)
