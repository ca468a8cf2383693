"""Topic messages: one row per message, decoding, event time, encoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isotherm.functions.times import parse_event_time
from isotherm.schemas import CORRUPT_COLUMN, LOCATION, MESSAGE_KEY, READING_WITH_CORRUPT

FLAT_FIELDS = [
    "station_id",
    "station_name",
    "latitude",
    "longitude",
    "elevation",
    "date",
    "type",
    "value",
    "sent_at",
]

_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "allowSingleQuotes": "false",
}


def whole_json(text: Column, schema: T.StructType) -> Column:
    """``text`` parsed as one JSON object, or null if it is anything else.

    Spark's parser stops at the end of the first object. The text is therefore
    parsed inside another object, whose last field is reached only if the text
    is complete and nothing follows it. A field that ``schema`` names
    ``_corrupt_record`` is set when a field has the wrong type.
    """
    fields = [f for f in schema.fields if f.name != CORRUPT_COLUMN]
    outer = T.StructType(
        [
            T.StructField("r", T.StructType(fields)),
            T.StructField("end_of_payload", T.IntegerType()),
            T.StructField(CORRUPT_COLUMN, T.StringType()),
        ]
    )
    wrapped = F.concat(F.lit('{"r":'), text, F.lit(',"end_of_payload":1}'))
    parsed = F.from_json(wrapped, outer, _JSON_OPTIONS)
    columns = [parsed["r"][f.name].alias(f.name) for f in fields]
    if len(fields) < len(schema.fields):
        columns.append(parsed[CORRUPT_COLUMN].alias(CORRUPT_COLUMN))
    return F.when(parsed["r"].isNotNull() & parsed["end_of_payload"].isNotNull(), F.struct(*columns))


def one_row_per_key(df: DataFrame, key: list[str]) -> DataFrame:
    """Keep one row per key when rows sharing a key are copies.

    Written as the aggregate Spark would plan for ``dropDuplicates`` (keys
    plus ``first`` of the rest, combined map-side), but spelled out: in
    Spark 4.1 a ``dropDuplicates`` on a subset of columns makes later set
    operations such as ``exceptAll`` fail to resolve the other columns.
    """
    rest = [c for c in df.columns if c not in key]
    return df.groupBy(*key).agg(*[F.first(c).alias(c) for c in rest]).select(*df.columns)


def unique_messages(messages: DataFrame) -> DataFrame:
    """One row per message: rows repeating topic, partition and offset are copies."""
    return one_row_per_key(messages, MESSAGE_KEY)


def payload_struct(value: Column | str = "value") -> Column:
    """The payload parsed with the declared reading schema (no inference).

    Wrong-typed fields are null and recorded in ``_corrupt_record``; a payload
    that is not exactly one JSON object gives a null struct.
    """
    v = F.col(value) if isinstance(value, str) else value
    return whole_json(v.cast("string"), READING_WITH_CORRUPT)


_OBJECT_PROBE = T.StructType(
    [T.StructField("_probe", T.StringType()), T.StructField(CORRUPT_COLUMN, T.StringType())]
)


def is_json_object(text: Column | str) -> Column:
    """True when the text is exactly one well-formed JSON object.

    Bare NaN and Infinity are accepted, as in the readings themselves.
    """
    t = F.col(text) if isinstance(text, str) else text
    probe = whole_json(t.cast("string"), _OBJECT_PROBE)
    return probe.isNotNull() & F.coalesce(probe[CORRUPT_COLUMN].isNull(), F.lit(False))


def json_type(text: Column, *path: str) -> Column:
    """The JSON type of a field, such as ``STRING``; null where it can't be told."""
    schema = "variant"
    for name in reversed(path):
        schema = f"struct<{name}:{schema}>"
    found = F.from_json(text, schema)
    for name in path:
        found = found[name]
    return F.schema_of_variant(found)


def decode_readings(messages: DataFrame, envelope: tuple[str, ...] = ("topic", "partition", "offset", "timestamp")) -> DataFrame:
    """Typed reading columns for every message, flagging bad payloads.

    Keeps the requested envelope columns (the envelope ``timestamp`` is
    renamed ``arrived_at``), the nested ``station_location``, the flat
    reading fields (``sent_at`` is the payload's send time) and
    ``is_corrupt``: the payload is null, blank, not UTF-8, not one JSON
    object, or has a field of the wrong type. Missing or null fields alone are not corrupt.
    ``is_object`` tells whether the payload was a JSON object at all.
    """
    # Bytes that are not valid UTF-8 are not a reading: they decode to nothing.
    parsed = messages.select(
        *envelope, F.try_validate_utf8(F.col("value").cast("string")).alias("_text")
    ).withColumn("_p", payload_struct("_text"))
    p = F.col("_p")
    # A clean parse proves an object; only flagged payloads need a second
    # look to tell a wrong-typed field from text that is not an object.
    parsed = parsed.withColumn(
        "is_object",
        F.when(p.isNull(), F.lit(False))
        .when(p[CORRUPT_COLUMN].isNull(), F.lit(True))
        .otherwise(is_json_object("_text")),
    )
    obj = F.col("is_object")
    text = F.col("_text")

    # Spark's parser is lenient in two ways the reading schema is not: it
    # reads a quoted "NaN" or "Infinity" as a number and turns any other value
    # into text. Both are rare, so the field's JSON type is looked up only
    # when a decoded value could have come from such a token.
    def number_ok(c, *path):
        special = F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
        return F.when(special, F.coalesce(json_type(text, *path) != "STRING", F.lit(True)))

    def text_ok(c, name):
        suspect = c.rlike(r"^([{\[\"-]|[0-9.eE+-]+$|true$|false$|NaN$|[+]?INF|[+]?Infinity$)")
        return F.when(suspect, F.coalesce(json_type(text, name) == "STRING", F.lit(False)))

    loc = p["station_location"]
    checks = {
        "station_id": text_ok(p["station_id"], "station_id"),
        "station_name": text_ok(p["station_name"], "station_name"),
        "date": text_ok(p["date"], "date"),
        "type": text_ok(p["type"], "type"),
        "value": number_ok(p["value"], "value"),
        "latitude": number_ok(loc["latitude"], "station_location", "latitude"),
        "longitude": number_ok(loc["longitude"], "station_location", "longitude"),
        "elevation": number_ok(loc["elevation"], "station_location", "elevation"),
    }
    parsed = parsed.select(
        "*", *[F.coalesce(ok, F.lit(True)).alias(f"_ok_{name}") for name, ok in checks.items()]
    ).drop("_text")
    loose = " AND ".join(f"_ok_{name}" for name in checks)

    def field(c, name=None):
        # A payload that is not one JSON object keeps no field, even when
        # the parser salvaged some before failing (say, a cut-off payload);
        # a field of the wrong JSON type is null.
        keep = obj if name is None else obj & F.col(f"_ok_{name}")
        return F.when(keep, c)

    location = F.when(
        obj & loc.isNotNull(),
        F.struct(
            F.when(F.col("_ok_latitude"), loc["latitude"]).alias("latitude"),
            F.when(F.col("_ok_longitude"), loc["longitude"]).alias("longitude"),
            F.when(F.col("_ok_elevation"), loc["elevation"]).alias("elevation"),
        ),
    )
    cols = [F.col(c).alias("arrived_at") if c == "timestamp" else F.col(c) for c in envelope]
    return parsed.select(
        *cols,
        field(p["station_id"], "station_id").alias("station_id"),
        field(p["station_name"], "station_name").alias("station_name"),
        location.alias("station_location"),
        field(loc["latitude"], "latitude").alias("latitude"),
        field(loc["longitude"], "longitude").alias("longitude"),
        field(loc["elevation"], "elevation").alias("elevation"),
        field(p["date"], "date").alias("date"),
        field(p["type"], "type").alias("type"),
        field(p["value"], "value").alias("value"),
        field(p["timestamp"]).alias("sent_at"),
        (~obj | p.isNull() | p[CORRUPT_COLUMN].isNotNull() | ~F.expr(loose)).alias("is_corrupt"),
        "is_object",
    )


def with_event_time(readings: DataFrame, date_col: str = "date") -> DataFrame:
    """Add ``event_time``, parsed from the observation date, never the send time."""
    return readings.withColumn("event_time", parse_event_time(date_col))


def readings(messages: DataFrame) -> DataFrame:
    """Decoded readings with event time, one row per message.

    Catalyst prunes the columns and JSON fields a job does not use, so only
    the typed columns it needs are parsed and shuffled.
    """
    return unique_messages(with_event_time(decode_readings(messages)))


def unique_decoded(messages: DataFrame) -> DataFrame:
    """Decoded messages (no event time), one row per message."""
    return unique_messages(decode_readings(messages))


def location_struct(
    latitude: str = "latitude", longitude: str = "longitude", elevation: str = "elevation"
) -> Column:
    return F.struct(
        F.col(latitude).cast("double").alias("latitude"),
        F.col(longitude).cast("double").alias("longitude"),
        F.col(elevation).cast("double").alias("elevation"),
    )


def reading_struct(
    location: Column | None = None,
    sent_at: str = "sent_at",
) -> Column:
    """The nested reading record the topic carries, from flat or nested columns."""
    loc = location if location is not None else F.col("station_location")
    return F.struct(
        F.col("station_id").cast("string").alias("station_id"),
        F.col("station_name").cast("string").alias("station_name"),
        loc.cast(LOCATION).alias("station_location"),
        F.col("date").cast("string").alias("date"),
        F.col("type").cast("string").alias("type"),
        F.col("value").cast("double").alias("value"),
        F.col(sent_at).cast("long").alias("timestamp"),
    )


_NUMBER_FIELDS = ["value", "latitude", "longitude", "elevation"]


def encode_json(record: Column) -> Column:
    """One JSON object per record, null fields written out rather than omitted.

    Spark writes NaN and infinities as strings; readings carry them as bare
    tokens (``"value": NaN``), so those are unquoted again. Only records that
    hold such a number are rewritten.
    """
    text = F.to_json(record, {"ignoreNullFields": "false"})
    names = "|".join(_NUMBER_FIELDS)
    bare = F.regexp_replace(text, rf'"({names})":"(NaN|Infinity|-Infinity)"', "\"$1\":$2")
    return F.when(text.contains(':"NaN"') | text.contains('Infinity"'), bare).otherwise(text)


def encode_readings(decoded: DataFrame) -> DataFrame:
    """Encode decoded readings (with ``station_location``) as JSON text.

    Keeps every other column; adds ``json``. Decoding ``json`` with the
    reading schema gives back exactly the decoded fields.
    """
    return decoded.withColumn("json", encode_json(reading_struct()))
