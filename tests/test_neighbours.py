"""Nearest stations, gap filling and climate zones against plain Python.
All stations and values here are made up."""

import datetime as dt
import math
import random

import pytest

from isotherm.operators.neighbours import fill_gaps, nearest_stations
from isotherm.operators.zones import climate_zones, station_climates

DAY = dt.date(2024, 3, 4)


def _km(a, b):
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    square = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(square)))


def _globe(n, seed):
    """Places everywhere, some at the poles and the date line, many in one town
    and several at one spot."""
    pick = random.Random(seed)
    out = [(90.0, 0.0), (90.0, 120.0), (-90.0, 5.0), (0.0, 180.0), (0.0, -180.0), (1.0, 179.9), (1.0, -179.9)]
    out += [(math.degrees(math.asin(pick.uniform(-1, 1))), pick.uniform(-180, 180)) for _ in range(n)]
    out += [(48.1 + pick.gauss(0, 0.02), 11.5 + pick.gauss(0, 0.02)) for _ in range(n)]
    return out + [(10.0, 10.0)] * 9


@pytest.mark.parametrize("n,k", [(80, 5), (80, 1), (0, 20)])
def test_nearest_stations_equal_brute_force(spark, n, k):
    places, stations = _globe(n, 1), _globe(n, 2)
    names = [f"S{i:03}" for i in range(len(stations))]
    queries = spark.createDataFrame([("a", *p) for p in set(places)], "type string, latitude double, longitude double")
    rows = [("a", *p, s) for p, s in zip(stations, names)] + [("b", 10.0, 10.0, "other")]
    held = spark.createDataFrame(rows, "type string, latitude double, longitude double, station_id string")
    got = {}
    for r in nearest_stations(queries, held, k, ["type"]).collect():
        got.setdefault((r.latitude, r.longitude), []).append((r.km, r.station_id))
    assert set(got) == set(places)
    for place, found in got.items():
        want = sorted((_km(place, s), name) for s, name in zip(stations, names))[:k]
        assert [km for km, _ in sorted(found)] == pytest.approx([km for km, _ in want], abs=1e-6)
        assert len({name for _, name in found}) == len(found) == min(k, len(stations))


def test_no_task_of_a_search_holds_all_stations(spark):
    rows = [("a", *p, f"S{i:03}") for i, p in enumerate(_globe(80, 2))]
    held = spark.createDataFrame(rows, "type string, latitude double, longitude double, station_id string")
    found = nearest_stations(held.select("type", "latitude", "longitude").distinct(), held, 5, ["type"])
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    sends_stations = [line for line in plan.splitlines() if "BroadcastHashJoin" in line and "_cube" in line]
    assert "SortMergeJoin" in plan and not sends_stations


def test_gaps_without_donors_or_place_have_no_estimate(spark):
    gaps = spark.createDataFrame(
        [("A", DAY, "TMAX"), ("A", DAY, "TMIN"), ("nowhere", DAY, "TMAX"), (None, DAY, "TMAX"), ("twin", DAY, "TMAX")],
        "station_id string, day date, datatype string",
    )
    values = spark.createDataFrame(
        [("B", DAY, "TMAX", 100.0), ("C", DAY, "TMAX", 200.0), ("lost", DAY, "TMAX", 900.0)],
        "station_id string, day date, datatype string, value double",
    )
    catalog = spark.createDataFrame(
        [("A", 0.0, 0.0), ("B", 0.0, 1.0), ("C", 0.0, -2.0), ("twin", 0.0, 1.0), ("nowhere", 91.0, 0.0), ("lost", None, 1.0)],
        "station_id string, latitude double, longitude double",
    )
    got = {(r.station_id, r.datatype): r for r in fill_gaps(gaps, values, catalog).collect()}
    assert got["A", "TMAX"].estimate == pytest.approx((100 + 200 / 4) / (1 + 1 / 4))
    assert (got["A", "TMAX"].donor_count, got["twin", "TMAX"].donor_count) == (2, 2)
    assert (got["twin", "TMAX"].estimate, got["twin", "TMAX"].nearest_km) == (100.0, 0.0)
    for key in [("A", "TMIN"), ("nowhere", "TMAX"), (None, "TMAX")]:
        assert (got[key].estimate, got[key].donor_count, got[key].nearest_km) == (None, 0, None)


def _features(rows):
    columns = []
    for r in rows:
        p, q = math.radians(r.latitude), math.radians(r.longitude)
        columns.append((math.cos(p) * math.cos(q), math.cos(p) * math.sin(q), math.sin(p), r.mean_tmax, r.mean_tmin))
    scaled = []
    for values in zip(*columns):
        mean = sum(values) / len(values)
        spread = math.sqrt(sum((v - mean) ** 2 for v in values) / len(values))
        scaled.append([0.0 if max(values) == min(values) else (v - mean) / spread for v in values])
    return list(zip(*scaled))


def check_zones(rows, k):
    """No empty zone, and 99% of the stations nearest to their own centre."""
    features = _features(rows)
    zones = [r.zone for r in rows]
    assert set(zones) == set(range(min(k, len(set(features)))))
    members = {z: [f for f, own in zip(features, zones) if own == z] for z in set(zones)}
    centres = {z: [sum(v) / len(v) for v in zip(*m)] for z, m in members.items()}
    off = [
        math.dist(f, centres[z]) > min(math.dist(f, c) for c in centres.values()) + 1e-9
        for f, z in zip(features, zones)
    ]
    assert sum(off) <= 0.01 * len(rows)


@pytest.mark.parametrize("stations,k", [(300, 5), (300, 12), (7, 5), (5, 5), (3, 5), (1, 5), (0, 5)])
def test_zones(spark, stations, k):
    pick = random.Random(stations)
    rows = []
    for n in range(stations):
        lat = pick.choice([-30.0, 5.0, 60.0]) + pick.gauss(0, 4)
        # Every station has a twin, so there are twice as many rows as places.
        rows += [(f"{n}{twin}", lat, pick.random() * 0 + 10.0 * (n % 7), 30 - abs(lat) / 3, 20 - abs(lat) / 2) for twin in "ab"]
    schema = "station_id string, latitude double, longitude double, mean_tmax double, mean_tmin double"
    got = climate_zones(spark.createDataFrame(rows, schema), k).collect()
    assert len(got) == len(rows)
    if rows:
        check_zones(got, k)


def test_zones_of_the_stored_stations(spark, data_root):
    from isotherm.plans import climate

    for name in ("sf0.01", "odd"):
        rows = climate.climate_zones(spark, f"{data_root}/{name}").collect()
        assert rows and len({r.station_id for r in rows}) == len(rows)
        check_zones(rows, 5)


def test_only_stations_with_both_means_and_a_place_count(spark):
    values = spark.createDataFrame(
        [("A", "TMAX", 200.0), ("A", "TMAX", 100.0), ("A", "TMIN", 10.0), ("B", "TMAX", 1.0), ("C", "TMAX", 1.0), ("C", "TMIN", 1.0)],
        "station_id string, datatype string, value double",
    )
    catalog = spark.createDataFrame([("A", 1.0, 2.0), ("B", 1.0, 2.0), ("C", 1.0, None)], "station_id string, latitude double, longitude double")
    (row,) = station_climates(values, catalog).collect()
    assert (row.station_id, row.mean_tmax, row.mean_tmin) == ("A", 15.0, 1.0)
