"""Column functions on small hand-built rows, including odd ones."""

import datetime as dt
import math

from pyspark.sql import functions as F

from isotherm.functions import (
    parse_event_time,
    utc_day,
    utc_hour,
)
from isotherm.operators import messages as msg
from isotherm.schemas import ENVELOPE

UTC = dt.timezone.utc


def test_event_time_forms(spark):
    cases = {
        "2024-01-01": dt.datetime(2024, 1, 1, tzinfo=UTC),
        "2024-01-01T00:00:00": dt.datetime(2024, 1, 1, tzinfo=UTC),
        "2024-01-01T01:02:03.456789": dt.datetime(2024, 1, 1, 1, 2, 3, 456789, tzinfo=UTC),
        "2024-01-01T01:02:03.4": dt.datetime(2024, 1, 1, 1, 2, 3, 400000, tzinfo=UTC),
        "2024-01-01T01:00:00+02:00": dt.datetime(2023, 12, 31, 23, tzinfo=UTC),
        "2024-01-01T01:00:00Z": dt.datetime(2024, 1, 1, 1, tzinfo=UTC),
        "x": None,
        "": None,
        "03/04/2024 10:15": None,
        "2024-02-30T00:00:00": None,
        "2024-01-01 01:00:00": None,
        "2024-01-01T01:02:03.1234567": None,
        None: None,
    }
    # Whatever the session zone, a zone-less time is UTC.
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(k,) for k in cases], "d string")
        got = df.select("d", F.unix_micros(parse_event_time("d")).alias("us")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for r in got:
        want = cases[r.d]
        assert r.us == (None if want is None else int(want.timestamp() * 1_000_000)), r.d


def test_calendar_helpers_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 4, 23, 30, tzinfo=UTC),)], "t timestamp")
        r = df.select(utc_day("t").alias("d"), utc_hour("t").alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert r.d == dt.date(2024, 3, 4) and r.h == 23


def test_wire_formats_are_utc(spark):
    from isotherm.functions import iso_date, iso_time

    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 4, 23, 30, 1, 5, tzinfo=UTC),)], "t timestamp")
        r = df.select(iso_time("t").alias("a"), iso_date("t").alias("b")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (r.a, r.b) == ("2024-03-04T23:30:01.000005", "2024-03-04")


def _env(offset, payload):
    return ("t", 0, offset, dt.datetime(2024, 1, 1, tzinfo=UTC), 0, None, payload)


def test_decode_edge_cases(spark):
    # Made-up payloads covering each way a message can be malformed.
    payloads = [
        b'{"station_id": "a", "value": 7, "extra": 1}',
        b'{}',
        b'{"station_id": "a", "value": "7"}',
        b'{"station_id": "a", "value": NaN}',
        b'{"station_id": "a", "timestamp": 1.5}',
        b'{"station_id": "a", "station_location": {"latitude": 1.0, "longi',
        b'[{"station_id": "a"}]',
        b'heartbeat',
        b'',
        None,
        b'\xff\xfe\x00bad',
        b'{"station_name": "F\\u00c9\\u00d1KEL  CITY "}',
        b'{\n  "station_id": "b",\n  "value": 3.5\n}',
        b'{"station_id": 5, "value": "NaN", "station_location": {"latitude": "Infinity", "longitude": 2.0}}',
        b'{"station_id": "5", "type": true, "value": NaN, "date": "2024-01-01"}',
        b'{"station_id": "S\xff1", "value": 1.0}',
    ]
    df = spark.createDataFrame([_env(i, p) for i, p in enumerate(payloads)], ENVELOPE)
    rows = sorted(msg.decode_readings(df).collect(), key=lambda r: r.offset)
    assert rows[0].station_id == "a" and rows[0].value == 7.0 and not rows[0].is_corrupt
    assert rows[1].station_id is None and not rows[1].is_corrupt and rows[1].is_object
    assert rows[2].station_id == "a" and rows[2].value is None and rows[2].is_corrupt
    assert math.isnan(rows[3].value) and not rows[3].is_corrupt
    assert rows[4].sent_at is None and rows[4].is_corrupt and rows[4].station_id == "a"
    for r in rows[5:11]:
        assert r.is_corrupt and not r.is_object and r.station_id is None and r.latitude is None
    assert rows[11].station_name == "FÉÑKEL  CITY "
    assert rows[12].station_id == "b" and rows[12].value == 3.5
    assert rows[13].is_corrupt and rows[13].is_object
    assert rows[13].station_id is None and rows[13].value is None
    assert rows[13].latitude is None and rows[13].longitude == 2.0
    assert rows[13].station_location.latitude is None and rows[13].station_location.longitude == 2.0
    assert rows[14].is_corrupt and rows[14].station_id == "5" and rows[14].type is None
    assert math.isnan(rows[14].value) and rows[14].date == "2024-01-01"
    assert rows[15].is_corrupt and not rows[15].is_object and rows[15].station_id is None


def test_blank_station_ids_are_missing(spark):
    from isotherm.operators import quality

    ids = [None, "", "  ", "\u00a0\u2003", "\t", "S1", " S2 "]
    df = spark.createDataFrame([(i,) for i in ids], "station_id string").select(
        "station_id",
        F.lit(False).alias("is_corrupt"),
        F.lit(None).cast("timestamp").alias("event_time"),
        F.lit("TMAX").alias("type"),
        F.lit(None).cast("double").alias("latitude"),
        F.lit(None).cast("double").alias("longitude"),
        F.lit(None).cast("double").alias("value"),
    )
    got = [r.reason for r in quality.classify(df).collect()]
    assert got == ["missing_station"] * 5 + ["bad_time"] * 2


def test_a_line_end_after_a_time_is_no_time(spark):
    texts = ["2024-03-04T10:00:00", "2024-03-04T10:00:00\n", "2024-03-04\n", "2024-03-04T10:00:00Z\n"]
    df = spark.createDataFrame([(t,) for t in texts], "date string")
    assert [r.t is None for r in df.select(parse_event_time("date").alias("t")).collect()] == [False, True, True, True]
