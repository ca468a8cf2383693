"""Nearest stations on the globe, and estimates from them.

Places are points of the unit sphere, and space around it is cut into cubes of
12 sizes, each half as wide as the one before. A cube and the 26 around it hold
everything within one cube's width of any point in it, at the poles and the
date line as anywhere else, so a search is an equality join on cubes. Each
search takes the smallest cubes that are sure to hold enough stations: few
candidates where stations are dense, the whole globe where they are rare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_KM = 6371.0
LEVELS = 12


def has_place(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Whether coordinates lie on the globe; false for null and NaN."""
    fits = F.col(latitude).between(-90, 90) & F.col(longitude).between(-180, 180)
    return F.coalesce(fits, F.lit(False))


def unit_vector(latitude: str = "latitude", longitude: str = "longitude") -> list[Column]:
    """A place as three coordinates on the unit sphere."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]


def great_circle_km(lat_a: str, lon_a: str, lat_b: str | Column, lon_b: str | Column) -> Column:
    """Distance on the sphere, exactly 0 between equal coordinates."""
    lat_b, lon_b = (F.col(c) if isinstance(c, str) else c for c in (lat_b, lon_b))
    half_lat = F.radians(lat_b - F.col(lat_a)) / 2
    half_lon = F.radians(lon_b - F.col(lon_a)) / 2
    square = F.sin(half_lat) ** 2 + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.sin(half_lon) ** 2
    return 2 * EARTH_KM * F.asin(F.least(F.sqrt(square), F.lit(1.0)))


def _with_cube(df: DataFrame) -> DataFrame:
    """Add the place's smallest cube as ``_x``, ``_y``, ``_z``."""
    last = (1 << LEVELS) - 1
    at = [F.least(F.floor((v + 1) * (1 << (LEVELS - 1))), F.lit(last)) for v in unit_vector()]
    return df.withColumns({n: F.greatest(v, F.lit(0)).cast("long") for n, v in zip(("_x", "_y", "_z"), at, strict=True)})


def _in_cubes(df: DataFrame) -> DataFrame:
    """Every row once per level, with the name of its cube there."""
    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("_level")
    at = ", ".join(f"shiftright({c}, {LEVELS} - _level)" for c in ("_x", "_y", "_z"))
    return _with_cube(df).select("*", levels).withColumn("_cube", F.expr(f"struct({at})")).drop("_x", "_y", "_z")


def _searched_cubes(places: DataFrame) -> DataFrame:
    """The cube of ``_level`` that holds each place, and the 26 around it."""
    step = F.explode(F.sequence(F.lit(0), F.lit(26))).alias("_step")
    return places.select("*", step).selectExpr(
        "* except (_x, _y, _z, _step)",
        f"""struct(
            shiftright(_x, {LEVELS} - _level) + _step % 3 - 1,
            shiftright(_y, {LEVELS} - _level) + _step div 3 % 3 - 1,
            shiftright(_z, {LEVELS} - _level) + _step div 9 - 1
        ) AS _cube""",
    )


def nearest_stations(places: DataFrame, stations: DataFrame, k: int, by: list[str]) -> DataFrame:
    """The ``k`` stations nearest to each place, among those equal in ``by``.

    ``places`` has the columns ``by``, ``latitude`` and ``longitude``, each
    combination once. ``stations`` has these, ``station_id`` and any others,
    which the result carries. Both need usable coordinates (``has_place``).
    Returns a row per place and station found, with the distance ``km``; of
    equally near ones the smaller ``station_id`` comes first. A place gets fewer
    than ``k`` where there are fewer, and none where there are none.
    """
    spot = [*by, "latitude", "longitude"]
    # Beyond k stations at one spot the others can never be among the nearest.
    at_spot = F.row_number().over(Window.partitionBy(*spot).orderBy("station_id"))
    held = _in_cubes(stations.withColumn("_n", at_spot).where(F.col("_n") <= k).drop("_n"))
    # Spark takes the rows of all levels for few and would send them to every task,
    # hence the merge joins.
    enough = held.groupBy(*by, "_level", "_cube").count().where(F.col("count") >= k).drop("count").hint("merge")
    # The smallest own cube with k stations is at most 0.87 widths of the next
    # larger one across, so those around that one hold the k nearest.
    levels = _in_cubes(places).join(enough, [*by, "_level", "_cube"]).groupBy(*spot).agg(F.max("_level").alias("_own"))
    searched = _searched_cubes(
        _with_cube(places)
        .join(levels, spot, "left")
        .withColumn("_level", F.greatest(F.coalesce("_own", F.lit(0)) - 1, F.lit(0)))
        .drop("_own")
    )
    # A cube's stations lie in one row, so a place takes the k nearest of each cube
    # and never sorts all that are in reach.
    carried = ["station_id", *(c for c in stations.columns if c not in [*spot, "station_id"])]
    cubes = held.groupBy(*by, "_level", "_cube").agg(
        F.collect_list(F.struct("latitude", "longitude", *carried)).alias("_stations")
    )
    reach = 2 * EARTH_KM * F.asin(F.lit(0.87) / F.pow(F.lit(2.0), F.col("_level")))
    with_km = F.transform(
        "_stations",
        lambda s: F.struct(
            great_circle_km("latitude", "longitude", s["latitude"], s["longitude"]).alias("km"),
            *[s[c].alias(c) for c in carried],
        ),
    )
    in_reach = F.filter(with_km, lambda s: (F.col("_level") == 0) | (s["km"] <= reach))
    # Dealt by number, as a place is small but its search is not.
    n = int(places.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = (
        searched.repartition(n, *by, "_level", "_cube")
        .join(cubes.hint("merge"), [*by, "_level", "_cube"])
        .select(*spot, F.inline(F.slice(F.array_sort(in_reach), 1, k)))
    )
    nearest = F.row_number().over(Window.partitionBy(*spot).orderBy("km", "station_id"))
    return found.withColumn("_rank", nearest).where(F.col("_rank") <= k).select(*spot, "km", *carried)


def fill_gaps(gaps: DataFrame, values: DataFrame, catalog: DataFrame, k: int = 5) -> DataFrame:
    """Estimate each missing daily value from the stations around it.

    ``gaps`` has station_id, day and datatype; ``values`` these and ``value``.
    The estimate is the mean of the ``k`` nearest stations with a value for the
    same day and datatype, weighted by 1/distance². Stations at the very place
    count alone, and equally. ``donor_count`` tells how many were found; it is
    0, and the rest null, where there are none or the station has no usable
    place in ``catalog``.
    """
    by = ["day", "datatype"]
    placed = catalog.where(has_place()).select("station_id", "latitude", "longitude")
    gaps = gaps.join(placed, "station_id", "left")
    spots = gaps.where(F.col("latitude").isNotNull()).select(*by, "latitude", "longitude").distinct()
    donors = nearest_stations(spots, values.join(placed, "station_id"), k, by)
    weight = F.when(F.col("km") > 0, 1 / (F.col("km") * F.col("km")))
    estimates = donors.groupBy(*by, "latitude", "longitude").agg(
        F.coalesce(
            F.avg(F.when(F.col("km") == 0, F.col("value"))), F.sum(F.col("value") * weight) / F.sum(weight)
        ).alias("estimate"),
        F.count("*").alias("donor_count"),
        F.min("km").alias("nearest_km"),
    )
    return gaps.join(estimates, [*by, "latitude", "longitude"], "left").select(
        "station_id", *by, "estimate", F.coalesce("donor_count", F.lit(0)).cast("long").alias("donor_count"), "nearest_km"
    )


def temperature_map(
    values: DataFrame, catalog: DataFrame, radius_km: float = 1000.0, cell: int = 5
) -> DataFrame:
    """Daily estimates at the middles of ``cell``-degree cells.

    An estimate is the mean of all stations at most ``radius_km`` away, weighted
    by 1/distance²; stations at the very point count alone, and equally. It lies
    between the smallest and the largest value used. Points without a station in
    reach have no row.

    Which points a station reaches is worked out once, not for every day: the
    rows of points within ``radius_km`` to its north and south, all around the
    globe, and then those near enough.
    """
    span = F.degrees(F.lit(radius_km / EARTH_KM)) + 1e-6
    row_at = lambda latitude: (latitude + 90) / cell - 0.5
    rows = F.sequence(
        F.greatest(F.ceil(row_at(F.col("_latitude") - span)), F.lit(0)).cast("int"),
        F.least(F.floor(row_at(F.col("_latitude") + span)), F.lit(180 // cell - 1)).cast("int"),
    )
    columns = F.sequence(F.lit(0), F.lit(360 // cell - 1))
    # Without this filter a row range may run backwards.
    any_row = row_at(F.col("_latitude") + span) >= F.greatest(F.ceil(row_at(F.col("_latitude") - span)), F.lit(0))
    reached = (
        catalog.where(has_place())
        .select("station_id", F.col("latitude").alias("_latitude"), F.col("longitude").alias("_longitude"))
        .where(any_row)
        .select("*", F.explode(rows).alias("_row"))
        .select("*", F.explode(columns).alias("_column"))
        .withColumn("latitude", (F.col("_row") + 0.5) * cell - 90)
        .withColumn("longitude", (F.col("_column") + 0.5) * cell - 180)
        .withColumn("km", great_circle_km("_latitude", "_longitude", "latitude", "longitude"))
        .where(F.col("km") <= radius_km)
        .select("station_id", "latitude", "longitude", "km")
    )
    weight = F.when(F.col("km") > 0, 1 / (F.col("km") * F.col("km")))
    weighted = F.sum(F.col("value") * weight) / F.sum(weight)
    between = F.greatest(F.min("value"), F.least(F.max("value"), weighted))
    return (
        values.join(reached, "station_id")
        .groupBy("day", "datatype", "latitude", "longitude")
        .agg(
            F.coalesce(F.avg(F.when(F.col("km") == 0, F.col("value"))), between).alias("estimate"),
            F.count("*").alias("station_count"),
            F.min("km").alias("nearest_km"),
        )
    )
