"""The monitor view: each message with its temperature in °C and °F."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions.temperature import (
    celsius_to_fahrenheit,
    location_label,
    temperature_label,
    tenths_to_celsius,
)


def monitor_view(decoded: DataFrame) -> DataFrame:
    """One display row per decoded message; bad payloads give null fields."""
    c = tenths_to_celsius("value")
    f = celsius_to_fahrenheit(c)
    return decoded.select(
        "partition",
        "offset",
        "station_name",
        "latitude",
        "longitude",
        "date",
        c.alias("celsius"),
        f.alias("fahrenheit"),
        "type",
        temperature_label(c, f).alias("temperature_label"),
        location_label("latitude", "longitude").alias("location_label"),
    )
