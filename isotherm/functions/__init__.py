"""Column functions: each returns a Spark ``Column`` built from built-ins."""
from isotherm.functions.synthetic import diurnal_offset, latitude_baseline, noise
from isotherm.functions.times import (
    epoch_seconds,
    fractional_utc_hour,
    iso_date,
    iso_time,
    parse_event_time,
    utc_day,
    utc_hour,
    utc_hour_start,
)

__all__ = [
    "diurnal_offset",
    "epoch_seconds",
    "fractional_utc_hour",
    "iso_date",
    "iso_time",
    "latitude_baseline",
    "noise",
    "parse_event_time",
    "utc_day",
    "utc_hour",
    "utc_hour_start",
]
