"""Climate zones: stations grouped by where they lie and how warm they are."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.temperature import tenths_to_celsius
from isotherm.operators.neighbours import has_place, unit_vector

#: Share of stations that may still lie nearer to another zone's centre.
UNSETTLED = 0.005


def station_climates(values: DataFrame, catalog: DataFrame) -> DataFrame:
    """(station_id, latitude, longitude, mean_tmax, mean_tmin) of the stations
    with a usable place and both means, in °C."""
    mean = lambda name: F.avg(F.when(F.col("datatype") == name, tenths_to_celsius("value")))
    means = values.groupBy("station_id").agg(mean("TMAX").alias("mean_tmax"), mean("TMIN").alias("mean_tmin"))
    both = F.col("mean_tmax").isNotNull() & F.col("mean_tmin").isNotNull()
    return means.where(both).join(
        catalog.where(has_place()).select("station_id", "latitude", "longitude"), "station_id"
    )


def _scaled(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns``, each with mean 0 and standard deviation 1, or 0 where
    all rows are equal."""
    df = df.withColumns(columns)
    parts = [f(c).alias(f"{f.__name__}_{c}") for c in columns for f in (F.avg, F.stddev_pop, F.min, F.max)]
    row = df.agg(*parts).first()
    scaled = {}
    for c in columns:
        mean, deviation = row[f"avg_{c}"], row[f"stddev_pop_{c}"]
        constant = row[f"min_{c}"] == row[f"max_{c}"] or not deviation
        scaled[c] = F.lit(0.0) if constant else (F.col(c) - mean) / deviation
    return df.withColumns(scaled)


def _distance(features: list[str], centre: tuple[float, ...]) -> Column:
    """Squared distance to a centre."""
    return sum(((F.col(c) - F.lit(float(x))) ** 2 for c, x in zip(features, centre, strict=True)), F.lit(0.0))


def _assigned(df: DataFrame, features: list[str], centres: list[tuple[float, ...]]) -> DataFrame:
    """``zone``: the nearest centre's number; ``_off``: the distance to it."""
    ranked = [F.struct(_distance(features, c).alias("off"), F.lit(k).alias("zone")) for k, c in enumerate(centres)]
    nearest = F.array_min(F.array(*ranked))
    return df.withColumn("_near", nearest).withColumns({"zone": F.col("_near.zone"), "_off": F.col("_near.off")}).drop("_near")


def climate_zones(stations: DataFrame, k: int = 5, seed: int = 1) -> DataFrame:
    """``stations`` (see ``station_climates``) with ``zone``, 0 to ``k`` - 1.

    K-means over the place on the unit sphere and both means, each scaled
    alike. Its zones are then settled: members move to the nearest centre and
    centres to their members' mean, until at least 99.5% of the stations stay,
    and an empty zone restarts at the station that fits its own zone worst. So
    every zone has members. With fewer than ``k`` different stations there are
    as many zones as these. Only the centres, ``k`` rows, pass through the
    driver.
    """
    features = ["_px", "_py", "_pz", "_tmax", "_tmin"]
    columns = dict(zip(features, [*unit_vector(), F.col("mean_tmax"), F.col("mean_tmin")], strict=True))
    known = stations.columns
    stations = _scaled(stations.checkpoint(), columns).checkpoint()
    different = [tuple(r) for r in stations.select(features).distinct().limit(k + 1).collect()]
    if len(different) <= k:
        return _assigned(stations, features, different or [(0.0,) * 5]).select(*known, "zone")
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(stations)
    found = KMeans(k=k, seed=seed, maxIter=50, tol=1e-6).fit(vectors).clusterCenters()
    centres = [tuple(map(float, c)) for c in found]
    while True:
        zoned = _assigned(stations, features, centres)
        members = zoned.groupBy("zone").agg(*[F.avg(c) for c in features]).collect()
        means = {r[0]: tuple(r[1:]) for r in members}
        if len(means) == k:
            moved = _assigned(zoned.withColumnRenamed("zone", "_was"), features, [means[z] for z in range(k)])
            share = moved.agg(F.avg((F.col("zone") != F.col("_was")).cast("double"))).first()[0]
            if share <= UNSETTLED:
                return zoned.select(*known, "zone")
            centres = [means[z] for z in range(k)]
        else:
            worst = zoned.orderBy(F.desc("_off"), *features).select(features).first()
            centres = [*means.values(), tuple(worst)]
            centres += [centres[0]] * (k - len(centres))
