"""Properties that hold for any input."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from isotherm.operators import messages as msg
from isotherm.operators import synthetic
from isotherm.plans import batch, ingest
from isotherm.schemas import LOCATION

FLAT = ["station_id", "station_name", "latitude", "longitude", "elevation", "date", "type", "value", "sent_at"]

texts = st.one_of(st.none(), st.text(max_size=12))
numbers = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False, width=64))
locations = st.one_of(st.none(), st.tuples(numbers, numbers, numbers))
readings = st.tuples(texts, texts, locations, texts, texts, numbers,
                     st.one_of(st.none(), st.integers(-(2**63), 2**63 - 1)))

SCHEMA = (
    "station_id string, station_name string, station_location "
    + LOCATION.simpleString()
    + ", date string, type string, value double, sent_at bigint"
)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a):
        return math.isnan(b)
    return a == b


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(readings, min_size=1, max_size=40))
def test_encode_then_decode_is_identity(spark, rows):
    # Made-up readings: any text, any number, missing fields.
    df = spark.createDataFrame(rows, SCHEMA)
    encoded = msg.encode_readings(df).select(F.encode("json", "UTF-8").alias("value"))
    back = msg.decode_readings(encoded.select(F.lit(0).alias("partition"), "value"), envelope=("partition",))
    original = df.select(
        "station_id", "station_name",
        F.col("station_location.latitude").alias("latitude"),
        F.col("station_location.longitude").alias("longitude"),
        F.col("station_location.elevation").alias("elevation"),
        "date", "type", "value", "sent_at",
    ).collect()
    decoded = back.collect()
    assert not any(r.is_corrupt for r in decoded)
    assert sorted(map(repr, (tuple(r[f] for f in FLAT) for r in decoded))) == sorted(
        map(repr, (tuple(r[f] for f in FLAT) for r in original))
    )


def test_statistics_are_consistent(spark, small_dir):
    stations = batch.station_stats(spark, small_dir)
    cells = batch.regional_stats(spark, small_dir)
    for r in stations.collect():
        if None not in (r.min_temp, r.avg_temp, r.max_temp) and not math.isnan(r.avg_temp):
            assert r.min_temp <= r.avg_temp + 1e-9 and r.avg_temp <= r.max_temp + 1e-9
    total_a = stations.agg(F.sum("reading_count")).first()[0]
    total_b = cells.agg(F.sum("station_count")).first()[0]
    assert total_a == total_b


def test_generated_readings_do_not_depend_on_partitioning(spark, small_dir):
    start = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(hours=3)
    catalog = ingest.catalog(spark, small_dir)
    one = synthetic.generate_readings(catalog.coalesce(1), start, end, seed=3)
    many = synthetic.generate_readings(catalog.repartition(7), start, end, seed=3)
    a = sorted((r.station_id, r.event_time, r.value) for r in one.collect())
    b = sorted((r.station_id, r.event_time, r.value) for r in many.collect())
    assert a == b and len(a) == 180 * catalog.where("latitude IS NOT NULL").count()
    other = synthetic.generate_readings(catalog, start, end, seed=4).collect()
    assert sorted((r.station_id, r.event_time, r.value) for r in other) != a


def test_quantiles_of_large_and_small_groups(spark):
    from isotherm.operators.analysis import nearest_rank_quantiles

    # Made-up values: one group large enough for the sketch, one small, both with ties.
    big = spark.range(5000).select(F.lit("big").alias("g"), (F.col("id") % 1700).cast("double").alias("v"))
    small = spark.createDataFrame([("small", float(x)) for x in (1, 5, 5, 5, 5, 9)], "g string, v double")
    got = {r.g: r for r in nearest_rank_quantiles(big.unionByName(small), ["g"], "v", [0.5, 0.95], ["p50", "p95"]).collect()}
    values = {"big": [float(i % 1700) for i in range(5000)], "small": [1.0, 5.0, 5.0, 5.0, 5.0, 9.0]}
    for g, vals in values.items():
        n = len(vals)
        for q, p in ((got[g].p50, 0.5), (got[g].p95, 0.95)):
            best = min(abs(sum(1 for x in vals if x <= v) - p * n) for v in vals)
            miss = abs(sum(1 for x in vals if x <= q) - p * n)
            assert q in vals and miss <= max(0.01 * n, best) + 1e-9, (g, p, q)
    assert got["small"].p50 == 1.0 and got["big"].reading_count == 5000


def test_tick_frames(spark):
    stations = spark.createDataFrame([("A",), ("B",)], "station_id string")
    start = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    odd = synthetic.station_ticks(stations, start, start + dt.timedelta(seconds=90))
    assert sorted((r.station_id, r.tick.minute) for r in odd.collect()) == [("A", 0), ("A", 1), ("B", 0), ("B", 1)]
    assert synthetic.station_ticks(stations, start, start).count() == 0
    assert synthetic.station_ticks(stations, start, start - dt.timedelta(hours=1)).count() == 0
    # More ticks than one generator block holds.
    long = synthetic.station_ticks(stations, start, start + dt.timedelta(days=3))
    assert long.count() == 2 * 3 * 1440 and long.select("tick").distinct().count() == 3 * 1440
