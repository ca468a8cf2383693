"""The daily temperature cycle: baseline anomalies, per-station fits, forecasts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions.synthetic import diurnal_offset, latitude_baseline
from isotherm.functions.temperature import celsius_to_tenths
from isotherm.functions.times import fractional_utc_hour, utc_hour, utc_hour_start
from isotherm.operators.analysis import located, plausible_value

# Relative size below which the normal equations count as singular: above the
# rounding error of two distinct times, below three times a second apart.
SINGULAR_TOLERANCE = 1e-11


def baseline_anomalies(readings: DataFrame, threshold: float = 50.0) -> DataFrame:
    """Readings farther than ``threshold`` tenths from the latitude/hour baseline."""
    valid = located(readings).where(plausible_value() & F.col("latitude").isNotNull())
    expected = celsius_to_tenths(
        latitude_baseline("latitude") + diurnal_offset(utc_hour("event_time"))
    )
    return (
        valid.withColumn("expected", expected)
        .withColumn("anomaly", F.col("value") - F.col("expected"))
        .where(F.abs("anomaly") > threshold)
        .select("partition", "offset", "station_id", "event_time", "value", "expected", "anomaly")
    )


def fit_diurnal_cycle(readings: DataFrame) -> DataFrame:
    """Least-squares fit of ``value/10 = a + b·sin x + c·cos x`` per station.

    ``x = 2π·h/24`` with ``h`` the fractional UTC hour. The fit needs only the
    variances and covariances per station, gathered by one mergeable
    aggregate, and the 2×2 normal equations are solved as column expressions.
    Stations without a unique fit get no row. Equal readings have no cycle:
    amplitude 0 and no peak hour.
    """
    x = fractional_utc_hour("event_time") * F.lit(2.0 * math.pi / 24.0)
    pts = (
        located(readings)
        .where(plausible_value())
        .select("station_id", F.sin(x).alias("s"), F.cos(x).alias("c"), (F.col("value") / 10.0).alias("y"))
    )
    moments = pts.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(v).alias(f"mean_{v}") for v in "scy"],
        F.var_pop("s").alias("ss"),
        F.var_pop("c").alias("cc"),
        F.covar_pop("s", "c").alias("sc"),
        F.covar_pop("s", "y").alias("sy"),
        F.covar_pop("c", "y").alias("cy"),
        (F.min("y") == F.max("y")).alias("level"),
    )
    ss, cc, sc, sy, cy = (F.col(m) for m in ("ss", "cc", "sc", "sy", "cy"))
    det = ss * cc - sc * sc
    b = F.when(F.col("level"), 0.0).otherwise((sy * cc - cy * sc) / det)
    c = F.when(F.col("level"), 0.0).otherwise((cy * ss - sy * sc) / det)
    fitted = (
        moments.where(det > F.lit(SINGULAR_TOLERANCE) * (ss + cc) * (ss + cc))
        .withColumns({"b": b, "c": c})
        .select(
            "station_id",
            (F.col("mean_y") - F.col("b") * F.col("mean_s") - F.col("c") * F.col("mean_c")).alias("a"),
            "b",
            "c",
            F.col("n").alias("reading_count"),
        )
    )
    amplitude = F.sqrt(F.col("b") * F.col("b") + F.col("c") * F.col("c"))
    # a + b·sin x + c·cos x peaks where x = atan2(b, c).
    peak = F.pmod(F.atan2("b", "c") * F.lit(24.0 / (2.0 * math.pi)), F.lit(24.0))
    return fitted.select(
        "station_id",
        F.col("a").alias("mean_c"),
        amplitude.alias("amplitude_c"),
        F.when(amplitude > 0, peak).alias("peak_hour"),
        "reading_count",
    )


def forecast_next_hour(readings: DataFrame) -> DataFrame:
    """Forecast each station's mean °C for the hour after its latest reading.

    Persistence corrected by the station's fitted daily cycle: the mean of
    the latest hour with readings, plus the change the fitted cycle expects
    from the middle of that hour to the middle of the next. Stations without
    a fit keep the persistence forecast.
    """
    valid = located(readings).where(plausible_value())
    hourly = valid.groupBy("station_id", utc_hour_start("event_time").alias("hour_start")).agg(
        F.avg(F.col("value") / 10.0).alias("hour_mean_c"), F.count(F.lit(1)).alias("hour_readings")
    )
    latest = hourly.groupBy("station_id").agg(
        F.max(F.struct("hour_start", "hour_mean_c", "hour_readings")).alias("_l")
    )
    fit = fit_diurnal_cycle(readings)
    # Refit coefficients from mean, amplitude and peak: b = A·sin φ, c = A·cos φ.
    phi = F.col("peak_hour") * F.lit(2.0 * math.pi / 24.0)

    def cycle(hour_col):
        x = hour_col * F.lit(2.0 * math.pi / 24.0)
        return F.coalesce(F.col("amplitude_c") * F.cos(x - phi), F.lit(0.0))

    last_mid = (F.unix_seconds(F.col("_l")["hour_start"]) % 86400) / 3600.0 + 0.5
    next_mid = last_mid + 1.0
    return (
        latest.join(fit.select("station_id", "amplitude_c", "peak_hour"), "station_id", "left")
        .select(
            "station_id",
            F.col("_l")["hour_start"].alias("last_hour_start"),
            F.col("_l")["hour_mean_c"].alias("last_hour_mean_c"),
            F.col("_l")["hour_readings"].alias("last_hour_readings"),
            (F.col("_l")["hour_start"] + F.expr("INTERVAL 1 HOUR")).alias("forecast_hour_start"),
            (F.col("_l")["hour_mean_c"] + cycle(next_mid) - cycle(last_mid)).alias("forecast_c"),
            F.when(F.col("amplitude_c").isNotNull(), "cycle").otherwise("persistence").alias("method"),
        )
    )
