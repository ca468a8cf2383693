"""Explicit schemas for every input: nothing is inferred at read time."""

from pyspark.sql import types as T

LOCATION = T.StructType(
    [
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation", T.DoubleType()),
    ]
)

# One reading as it travels on the topic. Temperatures are tenths of °C,
# ``date`` is the observation (event) time and ``timestamp`` the send time in
# epoch seconds, widened to 64 bits so that it survives 2038.
READING = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("station_location", LOCATION),
        T.StructField("date", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

CORRUPT_COLUMN = "_corrupt_record"

READING_WITH_CORRUPT = T.StructType(
    READING.fields + [T.StructField(CORRUPT_COLUMN, T.StringType())]
)

# A stored topic message, in the shape Spark's Kafka source produces.
ENVELOPE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

MESSAGE_KEY = ["topic", "partition", "offset"]

# Saved replies of the station-catalog request.
STATION_REPLY = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("page_offset", T.IntegerType()),
        T.StructField("page_limit", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# Saved replies of the daily-observation request.
OBSERVATION_REPLY = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# The fields of a catalog reply body that the jobs use.
CATALOG_BODY = T.StructType(
    [
        T.StructField(
            "results",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.StringType()),
                        T.StructField("name", T.StringType()),
                        T.StructField("latitude", T.DoubleType()),
                        T.StructField("longitude", T.DoubleType()),
                        T.StructField("elevation", T.DoubleType()),
                    ]
                )
            ),
        )
    ]
)

# The fields of an observation reply body that the jobs use.
OBSERVATION_BODY = T.StructType(
    [
        T.StructField(
            "results",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("date", T.StringType()),
                        T.StructField("datatype", T.StringType()),
                        T.StructField("value", T.DoubleType()),
                    ]
                )
            ),
        )
    ]
)

# Used to tell whether a reply body is one JSON object and whether it holds a
# results array, without caring about the entries.
REPLY_SHAPE = T.StructType(
    [
        T.StructField("results", T.StringType()),
        T.StructField(CORRUPT_COLUMN, T.StringType()),
    ]
)

# Kafka-shaped message written by the publishers: unkeyed, with optional
# headers that carry nothing of the reading itself.
PUBLISHED = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField(
            "headers",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("key", T.StringType()),
                        T.StructField("value", T.BinaryType()),
                    ]
                )
            ),
        ),
    ]
)
