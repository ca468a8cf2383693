"""Forecasts of daily extremes and the temperature map. Stations and values
here are made up, but for those of the stored tables."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from isotherm.operators.daily_forecast import forecast_daily_extremes
from isotherm.operators.neighbours import temperature_map
from isotherm.plans import climate

FIRST = dt.date(2024, 1, 1)
SCHEMA = "station_id string, datatype string, day date, value double"


def _forecasts(df):
    return {(r.station_id, r.datatype, r.day): r for r in df.collect()}


def _errors(found):
    known = [r for r in found.values() if r.actual is not None]
    return [sum(abs(r[c] - r.actual) for r in known) / len(known) for c in ("forecast", "naive")]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_forecasts_beat_the_latest_value_on_stored_observations(spark, data_root, name):
    ours, naive = _errors(_forecasts(climate.forecast_daily_extremes(spark, f"{data_root}/{name}")))
    assert ours <= 0.85 * naive


def _weather(lasting, stations=30):
    """Forty days of stations where each day keeps a share of the last."""
    pick, rows = random.Random(4), []
    for s in range(stations):
        at = 0.0
        for d in range(40):
            at = lasting * at + pick.gauss(0, 30)
            rows.append((f"S{s}", "TMAX", FIRST + dt.timedelta(days=d), 100.0 + s + at))
    return rows


@pytest.mark.parametrize("lasting,share", [(0.0, 0.85), (0.9, 1.0)])
def test_the_share_that_lasts_is_learnt(spark, lasting, share):
    ours, naive = _errors(_forecasts(forecast_daily_extremes(spark.createDataFrame(_weather(lasting, 300), SCHEMA))))
    assert ours <= share * naive


def test_a_forecast_rests_on_earlier_days_only(spark):
    rows = [r for r in _weather(0.5) if r[0] != "S1" or r[2].day % 9]
    rows.append(("new", "TMIN", FIRST + dt.timedelta(days=38), 5.0))
    changed = FIRST + dt.timedelta(days=36)
    values = spark.createDataFrame(rows, SCHEMA)
    was = _forecasts(forecast_daily_extremes(values))
    other = values.withColumn("value", F.when(F.col("day") >= changed, -F.col("value")).otherwise(F.col("value")))
    now = _forecasts(forecast_daily_extremes(other))
    assert set(was) == set(now) and len(was) == 30 * 8 + 2
    for key, row in was.items():
        assert row.forecast is not None and row.naive is not None
        assert (row.forecast == now[key].forecast) == (key[2] <= changed)
    assert forecast_daily_extremes(values.limit(0)).count() == 0


def test_the_map_reaches_over_the_poles_and_the_date_line(spark):
    places = {"north": (89.9, 10.0), "line": (0.0, 179.9), "on": (2.5, 2.5), "by": (2.5, 3.5), "south": (-90.0, 0.0)}
    catalog = [(k, *p) for k, p in places.items()] + [("lost", None, 0.0), ("far", 91.0, 0.0)]
    catalog = spark.createDataFrame(catalog, "station_id string, latitude double, longitude double")
    values = spark.createDataFrame(
        [(k, "TMAX", FIRST, 10.0 * n) for n, k in enumerate([*places, "lost", "far"])], SCHEMA
    )

    def km(a, b):
        (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
        square = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
        return 2 * 6371 * math.asin(min(1, math.sqrt(square)))

    for radius in (1.0, 1000.0, 25000.0):
        got = {(r.latitude, r.longitude): r for r in temperature_map(values, catalog, radius).collect()}
        want = {}
        for point in ((y * 5 - 87.5, x * 5 - 177.5) for y in range(36) for x in range(72)):
            near = [(km(p, point), 10.0 * n) for n, p in enumerate(places.values()) if km(p, point) <= radius]
            if near:
                at = [v for d, v in near if d == 0]
                total = sum(1 / d**2 for d, _ in near if d) or 1
                want[point] = (sum(at) / len(at) if at else sum(v / d**2 for d, v in near) / total, len(near), min(near)[0])
        assert set(got) == set(want)
        for point, row in want.items():
            assert (got[point].estimate, got[point].station_count, got[point].nearest_km) == pytest.approx(row)
