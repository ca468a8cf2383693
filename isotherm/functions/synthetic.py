"""The model behind synthetic readings: latitude baseline, daily cycle, noise."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Baseline: 25 °C at the equator, one degree less for every 3° of latitude.
EQUATOR_CELSIUS = 25.0
DEGREES_PER_CELSIUS = 3.0
# Daily cycle: a sine of the whole hour, ±5 °C, zero at 04:00 (so it peaks
# at 10:00 and is lowest at 22:00).
CYCLE_AMPLITUDE = 5.0
CYCLE_ZERO_HOUR = 4

_MANTISSA = (1 << 53) - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latitude_baseline(latitude: Column | str) -> Column:
    """Baseline °C for a latitude."""
    return F.lit(EQUATOR_CELSIUS) - F.abs(_col(latitude)) / F.lit(DEGREES_PER_CELSIUS)


def diurnal_offset(hour: Column | str, zero_hour: int = CYCLE_ZERO_HOUR) -> Column:
    """°C added for the whole hour of day."""
    return (
        F.sin((_col(hour) - F.lit(zero_hour)) * F.lit(math.pi) / F.lit(12.0))
        * F.lit(CYCLE_AMPLITUDE)
    )


def noise(seed: int, station_id: Column | str, tick: Column | str) -> Column:
    """Uniform-looking noise in [-1, 1) from a hash of seed, station and time.

    It depends on nothing else, so the same arguments give the same value
    however the rows are partitioned.
    """
    h = F.xxhash64(F.lit(int(seed)), _col(station_id), F.unix_micros(_col(tick)))
    unit = h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / F.lit(float(1 << 53))
    return unit * F.lit(2.0) - F.lit(1.0)
