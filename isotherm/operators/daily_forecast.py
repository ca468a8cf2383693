"""Forecasts of the coming day's maximum and minimum temperature."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["station_id", "datatype"]


def forecast_daily_extremes(values: DataFrame, tested_days: int = 7, level_days: int = 20) -> DataFrame:
    """Forecasts for the last ``tested_days`` with values and for the day after.

    ``values`` has station_id, datatype, day and value, each day once. A
    forecast starts from the station's level, its mean over the ``level_days``
    before, and keeps a share of how far its latest value lay from that. The
    share is how much of such a departure usually lasted until the next value,
    learnt by least squares from all stations' earlier days. So a forecast rests
    on nothing from its own day or later.

    Returns day, station_id, datatype, forecast, ``actual`` (null if none) and
    ``naive``, the latest value, as the forecast to beat. A series without a
    value before a day has no row for it.
    """
    series = values.groupBy(*SERIES).agg(F.min("day").alias("_first"))
    last = values.agg(F.max("day").alias("_last"))
    # ``last`` is a single row.
    targets = F.expr(f"sequence(date_sub(_last, {tested_days - 1}), date_add(_last, 1))")
    wanted = F.broadcast(last.where("_last is not null").select(F.explode(targets).alias("day")))
    asked = series.join(wanted, F.col("day") > F.col("_first")).select(*SERIES, "day", F.lit(True).alias("_asked"))
    rows = values.join(asked, [*SERIES, "day"], "full").withColumn("_at", F.unix_date("day"))
    before = Window.partitionBy(*SERIES).orderBy("_at")
    known = rows.select(
        *SERIES,
        "day",
        "_asked",
        F.col("value").alias("actual"),
        F.last("value", ignorenulls=True).over(before.rowsBetween(Window.unboundedPreceding, -1)).alias("naive"),
        F.avg("value").over(before.rangeBetween(-level_days, -1)).alias("_level"),
    ).withColumn("_level", F.coalesce("_level", "naive"))
    departure = F.col("naive") - F.col("_level")
    # One row a day, whatever the number of stations.
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    lasting = (
        known.groupBy("day")
        .agg(
            F.sum(departure * (F.col("actual") - F.col("_level"))).alias("_kept"),
            F.sum(F.when(F.col("actual").isNotNull(), departure * departure)).alias("_all"),
        )
        .select("day", F.try_divide(F.sum("_kept").over(earlier), F.sum("_all").over(earlier)).alias("_share"))
        # Rounded, as sums of fractions differ in the last digits from run to run.
        .withColumn("_share", F.round(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce("_share", F.lit(0.0)))), 6))
    )
    return (
        known.where("_asked")
        .join(lasting, "day")
        .select("day", *SERIES, (F.col("_level") + F.col("_share") * departure).alias("forecast"), "actual", "naive")
    )
