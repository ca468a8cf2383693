"""Event-time parsing and UTC calendar helpers.

All helpers work on epoch arithmetic, so they give UTC results whatever the
session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 forms accepted as observation time: a date, or a date-time with an
# optional fraction of up to six digits and an optional Z or ±hh:mm offset.
# ``\z`` is the very end: ``$`` would let a line end follow.
ISO_DATE = r"^\d{4}-\d{2}-\d{2}\z"
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
ISO_ZONE = r"(Z|[+-]\d{2}:\d{2})\z"

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(date: Column | str) -> Column:
    """Observation time as a timestamp; null for anything but ISO-8601.

    A date alone means midnight; a date-time without a zone is UTC. The text
    gets an explicit zone before the cast, so the session zone never applies.
    """
    d = _col(date)
    with_zone = (
        F.when(d.rlike(ISO_DATE), F.concat(d, F.lit("T00:00:00Z")))
        .when(d.rlike(ISO_DATE_TIME) & d.rlike(ISO_ZONE), d)
        .when(d.rlike(ISO_DATE_TIME), F.concat(d, F.lit("Z")))
    )
    return with_zone.try_cast("timestamp")


def epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds of a timestamp, as a bigint."""
    return F.unix_seconds(_col(ts))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    secs = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(secs / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The whole UTC hour of day, 0 to 23."""
    secs = F.unix_seconds(_col(ts))
    return F.floor(F.pmod(secs, F.lit(SECONDS_PER_DAY)) / F.lit(3600)).cast("int")


def fractional_utc_hour(ts: Column | str) -> Column:
    """The UTC hour of day with its fraction, in [0, 24)."""
    micros = F.unix_micros(_col(ts))
    return F.pmod(micros, F.lit(SECONDS_PER_DAY * MICROS_PER_SECOND)) / F.lit(
        3600.0 * MICROS_PER_SECOND
    )


def utc_hour_start(ts: Column | str) -> Column:
    """The epoch-aligned hour that holds the timestamp."""
    secs = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def _utc_wall_clock(ts: Column | str) -> Column:
    # The UTC wall-clock time as a zone-less timestamp, whatever the
    # session zone: formatting it then involves no zone at all.
    local = _col(ts).cast("timestamp_ntz")
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), local)


def iso_time(ts: Column | str) -> Column:
    """Wire form of an observation time: zone-less ISO-8601 in UTC, six fraction digits."""
    return F.date_format(_utc_wall_clock(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def iso_date(ts: Column | str) -> Column:
    """Wire form of a request date in UTC: ``yyyy-MM-dd``."""
    return F.date_format(_utc_wall_clock(ts), "yyyy-MM-dd")
