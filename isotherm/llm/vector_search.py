"""Approximate nearest neighbours by cosine, scanning few dimensions.

Vectors are scaled to length 1 and turned by a random rotation, which spreads
their differences evenly over all dimensions. They lie in lists around
centres; a query scans the lists of its nearest centres, some dimensions at a
time. After each block of columns a hypothesis test on the partial distance
abandons candidates that are unlikely to come close enough. What is left is
measured exactly, in double precision on the original vectors.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm.tables import stored

FIRST_ROWS = 64


@dataclass(frozen=True)
class VectorIndex:
    """The rotation and the centres (rows of length 1, already rotated)."""

    rotation: np.ndarray
    centres: np.ndarray


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def fit_index(vectors: DataFrame, sample_rows: int = 20_000, lists: int = 256, rounds: int = 8) -> VectorIndex:
    """Fit centres to a sample of about ``sample_rows`` of ``vectors`` (vec_id,
    vector), chosen by a hash of vec_id. The sample alone comes to the driver."""
    total = vectors.count()
    share = int((1 << 30) * min(1.0, sample_rows / max(total, 1)))
    sample = vectors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < share)
    rows = [r["vector"] for r in sample.select("vector").collect()]
    if not rows:
        rows = [r["vector"] for r in vectors.select("vector").limit(1).collect()]
    if not rows:
        return VectorIndex(np.eye(1), np.ones((1, 1)))
    data = _unit(np.array(rows, np.float64))
    random = np.random.default_rng(7)
    rotation = np.linalg.qr(random.normal(size=(data.shape[1],) * 2))[0]
    data = np.unique(data @ rotation, axis=0)
    centres = data[random.permutation(len(data))[:lists]]
    for _ in range(rounds):
        nearest = (data @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, data)
        moved = np.sqrt((sums * sums).sum(1)) > 1e-9
        centres = np.where(moved[:, None], sums / np.maximum(np.linalg.norm(sums, axis=1), 1e-9)[:, None], centres)
    return VectorIndex(rotation, centres)


def _assign(index, lists: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Each vector's ``lists`` nearest lists, nearest first."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rotation, centres = index.value.rotation, index.value.centres
        for frame in frames:
            if len(frame):
                unit = _unit(np.stack(frame["vector"]).astype(np.float64)) @ rotation
                nearest = np.argsort(-(unit @ centres.T), axis=1, kind="stable")[:, :lists]
                yield frame.assign(lists=list(nearest.astype(np.int32)))

    return run


def scan_list(
    queries: np.ndarray, rows: np.ndarray, k: int, block: int = 16, strictness: float = 2.1
) -> Iterator[np.ndarray]:
    """For each query the rows that may be among its ``k`` nearest.

    Both are rotated unit vectors. The first rows are measured in full to set
    the bound; it tightens with every chunk that follows.
    """
    dims = rows.shape[1]
    columns = [np.ascontiguousarray(rows[:, c : c + block]) for c in range(0, dims, block)]
    for query in queries:
        parts = [query[c : c + block] for c in range(0, dims, block)]
        kept, distances, bound = [], np.zeros(0), np.inf
        first, size = 0, max(FIRST_ROWS, k + 1)
        while first < len(rows):
            live = np.arange(first, min(first + size, len(rows)))
            partial, seen = np.zeros(len(live)), 0
            for column, part in zip(columns, parts, strict=True):
                differ = column[live] - part
                partial += (differ * differ).sum(1)
                seen += len(part)
                # Scaled up, the partial distance estimates the whole one; it
                # strays by a share that shrinks with the root of what is seen.
                slack = (1 + strictness / np.sqrt(seen)) ** 2 if seen < dims else 1
                near = partial * dims / seen <= bound * slack + 1e-6
                live, partial = live[near], partial[near]
            kept.append(live)
            distances = np.append(distances, partial)
            if len(distances) >= k:
                distances = np.partition(distances, k - 1)[:k]
                bound = distances[k - 1]
            first, size = first + size, size * 4
        yield np.concatenate(kept) if kept else np.zeros(0, np.int64)


def _cosines(query: np.ndarray, rows: np.ndarray) -> np.ndarray:
    dots = (rows * query).sum(1)
    return dots / (np.sqrt((rows * rows).sum(1)) * np.sqrt((query * query).sum()))


def _search(index, k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def run(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(rows):
            rows = rows.sort_values("vec_id", kind="stable")
            names = rows["vec_id"].to_numpy()
            exact = np.stack(rows["vector"]).astype(np.float64)
            # Repeated rows lie together here; they must not crowd out others.
            fresh = np.append(True, (names[1:] != names[:-1]) | (exact[1:] != exact[:-1]).any(1))
            names, exact = names[fresh], exact[fresh]
            asked = np.stack(queries["vector"]).astype(np.float64)
            rotation = index.value.rotation
            # One more than asked for: the query itself may be in the list.
            near = scan_list(_unit(asked) @ rotation, _unit(exact) @ rotation, k + 1)
            for name, query, live in zip(queries["query_id"], asked, near, strict=True):
                live = live[names[live] != name]
                scores = _cosines(query, exact[live])
                best = np.lexsort((names[live], -scores))[:k]
                found.extend(zip(itertools.repeat(name), names[live][best], scores[best]))
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    return run


def usable_vectors(table: DataFrame, vector: str = "embedding") -> DataFrame:
    """(vec_id, vector) of rows whose vector is usable: not null, zero or
    empty, and without null or non-finite components."""
    values = F.col(vector).cast("array<double>")
    bad = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return table.select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("vector")).filter(
        F.col("vec_id").isNotNull() & values.isNotNull() & ~bad & F.exists(values, lambda x: x != 0)
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    index: VectorIndex,
    k: int = 5,
    probes: int = 128,
    chunk_rows: int = 8192,
) -> DataFrame:
    """Each query's ``k`` nearest ``vectors``: query_id, rank, vec_id, score.

    Both tables have (vec_id, vector), as ``usable_vectors`` gives them; a row
    is no neighbour of a query with its own id. Nearest is the largest cosine;
    equal ones go by vec_id. No query gets a vec_id twice, whatever rows repeat;
    an id with several vectors counts by its nearest. Empty tables give an
    empty result. A query scans its ``probes`` nearest lists, and
    further ones until they hold over ``k`` vectors, so it finds fewer than
    ``k`` only if there are fewer. Half of the lists is what vectors without
    clusters need for a recall over 0.9; clustered ones do with far less. Long
    lists, and many queries to one list, are split into chunks of about
    ``chunk_rows`` that are scanned apart.
    """
    spark = vectors.sparkSession
    sent = spark.sparkContext.broadcast(index)
    n_lists = len(index.centres)
    rows = stored(
        vectors.mapInPandas(_assign(sent, 1), "vec_id long, vector array<double>, lists array<int>"), "lists"
    ).select("vec_id", "vector", F.col("lists")[0].alias("list"))
    asked = stored(
        queries.mapInPandas(_assign(sent, n_lists), "vec_id long, vector array<double>, lists array<int>"),
        "queries",
    )
    sizes = np.zeros(n_lists, np.int64)
    for r in rows.groupBy("list").count().collect():
        sizes[r["list"]] = r["count"]
    size = F.array(*[F.lit(int(s)) for s in sizes])
    # Lists are taken in order until there were enough of them and of vectors.
    taken = F.aggregate(
        "lists",
        F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("rows")),
        lambda a, x: F.when((a["n"] >= probes) & (a["rows"] > k), a).otherwise(
            F.struct((a["n"] + 1).alias("n"), (a["rows"] + F.get(size, x)).alias("rows"))
        ),
        lambda a: a["n"],
    )
    probed = asked.select(
        F.col("vec_id").alias("query_id"), "vector", F.explode(F.slice("lists", F.lit(1), taken)).alias("list")
    )
    load = np.ones(n_lists, np.int64)
    for r in probed.groupBy("list").count().collect():
        load[r["list"]] = -(-r["count"] // chunk_rows)
    chunks = F.array(*[F.lit(int(max(1, -(-s // chunk_rows)))) for s in sizes])
    turns = F.array(*[F.lit(int(t)) for t in load])
    every = lambda many: F.explode(F.sequence(F.lit(0), F.get(many, F.col("list")) - 1))
    own = lambda many, name: F.pmod(F.xxhash64(name), F.get(many, F.col("list"))).cast("int")
    rows = rows.withColumn("chunk", own(chunks, "vec_id")).withColumn("turn", every(turns))
    probed = probed.withColumn("turn", own(turns, "query_id")).withColumn("chunk", every(chunks))
    keys = ("list", "chunk", "turn")
    found = (
        probed.groupBy(*keys)
        .cogroup(rows.groupBy(*keys))
        .applyInPandas(_search(sent, k), "query_id long, vec_id long, score double")
    )
    best = F.slice(
        F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, k
    )
    return (
        found.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .groupBy("query_id")
        .agg(best.alias("best"))
        .select("query_id", F.posexplode("best").alias("at", "near"))
        .select("query_id", (F.col("at") + 1).alias("rank"), "near.vec_id", (-F.col("near.far")).alias("score"))
    )
