"""The tree of conversation beginnings.

Conversations that start alike share nodes: a node of depth d stands for one
sequence of first d turns, its members are the conversations that begin with
it. Shared nodes show what training could compute once.

Spark deals the conversations out by range, so equal beginnings lie next to
each other. Each task turns blocks of them into a matrix of turn ids, sorts its
rows and finds where each column or one before it changes: there a node starts.
Every figure of a node is then a sum over its rows. Nodes that reach into
another block come out in parts and are put together at the end; there are no
more of them than turns in the first and last conversation of each block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.llm.tables import shuffle_partitions, stored
from isotherm.session import shared_dir

BLOCK_CELLS = 2_000_000
#: Conversation ids in one piece of a long list, which keeps rows small.
PIECE = 2000
WORDS = r"[^\x20\x09-\x0D]+"
NO_ENDS = hashlib.sha256(b"").hexdigest()
_NODE = {
    "conv_id": pa.int64(),
    "depth": pa.int64(),
    "parent_conv_id": pa.int64(),
    "n_convs": pa.int64(),
    "n_children": pa.int64(),
    "n_leaves": pa.int64(),
    "saved_tokens": pa.int64(),
    "ends_sha256": pa.string(),
    "key": pa.binary(),
    "parent_key": pa.binary(),
    "ends": pa.binary(),
}
_DDL = ", ".join(
    f"{name} {({pa.int64(): 'long', pa.string(): 'string'}).get(kind, 'binary')}" for name, kind in _NODE.items()
)


def _ids_text(conversations: np.ndarray) -> bytes:
    return ",".join(map(str, conversations.tolist())).encode()


def _path_keys(turns: np.ndarray) -> list[bytes]:
    """A name for each beginning of a conversation, the empty one first."""
    keys = [b"\0" * 16]
    for turn in turns.astype("<i8"):
        keys.append(hashlib.blake2b(keys[-1] + turn.tobytes(), digest_size=16).digest())
    return keys


class _Block:
    """Some neighbouring conversations as padded matrices.

    ``before`` and ``after`` tell how many turns the first row shares with the
    conversation before the block and the last row with the one after it, -1
    where there is none.
    """

    def __init__(self, conversations, lengths, turns, words, before: int, after: int):
        n, depth = len(lengths), int(lengths.max(initial=0))
        real = np.arange(depth) < lengths[:, None]
        matrix, tokens = np.full((n, depth), -1, np.int64), np.zeros((n, depth + 1), np.int64)
        matrix[real], tokens[:, 1:][real] = turns, words
        order = np.lexsort((conversations, *matrix.T[::-1]))
        self.matrix, self.real, self.lengths = matrix[order], real[order], lengths[order]
        self.conversations, self.tokens = conversations[order], tokens[order].cumsum(1)
        self.before, self.after, self.depth = before, after, depth
        #: Rows and columns at which a beginning differs from the row above.
        self.starts = np.ones((n, depth), bool)
        self.starts[1:] = np.logical_or.accumulate(self.matrix[1:] != self.matrix[:-1], axis=1)

    def nodes(self, piece: int) -> Iterator[dict[str, list]]:
        """Columns of all nodes of each depth, and of parted nodes the ids that
        end there, ``piece`` of them in a row."""
        rows = np.arange(len(self.lengths))
        shared = np.minimum(self.depth - self.starts.sum(1), self.lengths)
        shared[0] = max(self.before, 0)
        new = self.starts & self.real
        new[0, : max(self.before, 0)] = False
        following = np.append(shared[1:], self.after)
        # A conversation that the next one goes on from, or repeats, is no leaf.
        leaves = (following < self.lengths).astype(np.int64)
        first_keys, last_keys = _path_keys(self.matrix[0][self.real[0]]), _path_keys(self.matrix[-1][self.real[-1]])
        parents = None
        for depth in range(self.depth + 1):
            at = np.flatnonzero(self.starts[:, depth - 1]) if depth else np.zeros(1, np.int64)
            saved = np.where(
                shared >= depth, self.tokens[rows, shared] - (self.tokens[:, depth - 1] if depth else 0), 0
            )
            children = new[:, depth].astype(np.int64) if depth < self.depth else np.zeros(len(rows), np.int64)
            sums = [np.add.reduceat(x, at) for x in (children, leaves, saved, (self.lengths == depth).astype(np.int64))]
            counts = np.diff(np.append(at, len(rows)))
            least = np.minimum.reduceat(self.conversations, at)
            names: list[bytes | None] = [None] * len(at)
            if depth <= self.after:
                names[-1] = last_keys[depth]
            if depth <= self.before:
                names[0] = first_keys[depth]
            above = np.searchsorted(parents[0], at, "right") - 1 if depth else np.zeros(len(at), np.int64)
            exists = np.flatnonzero(self.lengths[at] >= depth)
            out = {name: [] for name in _NODE}
            for k in exists.tolist():
                ends = self.conversations[at[k] : at[k] + sums[3][k]]
                whole = names[k] is None
                parent_key = parents[2][above[k]] if depth else None
                parent = int(parents[1][above[k]]) if depth and parent_key is None else None
                digest = None
                if whole:
                    digest = hashlib.sha256(_ids_text(ends)).hexdigest() if len(ends) else NO_ENDS
                row = (int(least[k]), depth, parent, int(counts[k]), *(int(x[k]) for x in sums[:3]), digest)
                for name, value in zip(_NODE, (*row, names[k], parent_key, None), strict=True):
                    out[name].append(value)
                for a in range(0, 0 if whole else len(ends), piece):
                    for name in _NODE:
                        out[name].append(None)
                    out["conv_id"][-1], out["key"][-1] = int(ends[a]), names[k]
                    out["ends"][-1] = _ids_text(ends[a : a + piece])
            yield out
            parents = (at, least, names)


def _common(a: np.ndarray, b: np.ndarray) -> int:
    n = min(len(a), len(b))
    return int(np.append(a[:n] != b[:n], True).argmax())


def _shard_nodes(edges, block_cells: int, piece: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Nodes of one range of conversations, block by block."""

    def blocks(batches: Iterator[pa.RecordBatch]):
        """Columns of consecutive rows with at most ``block_cells`` cells, or one row."""
        for batch in batches:
            turns, words = batch.column(1), batch.column(2)
            lengths = np.diff(turns.offsets.to_numpy())
            firsts, a = np.append(0, np.cumsum(lengths)), 0
            flat = [x.flatten().to_numpy(zero_copy_only=False) for x in (turns, words)]
            names = batch.column(0).to_numpy(zero_copy_only=False)
            while a < len(batch):
                cells = np.maximum.accumulate(lengths[a:] + 1) * np.arange(1, len(batch) - a + 1)
                b = a + max(int(np.searchsorted(cells, block_cells, "right")), 1)
                part = slice(firsts[a], firsts[b])
                yield batch.column(3)[a].as_py(), names[a:b], lengths[a:b], flat[0][part], flat[1][part]
                a = b

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last, before = None, None, -1

        def done(after: int) -> Iterator[pa.RecordBatch]:
            for columns in _Block(*held, before, after).nodes(piece):
                yield pa.record_batch([pa.array(columns[n], t) for n, t in _NODE.items()], names=list(_NODE))

        for shard, *block in blocks(batches):
            _, lengths, turns, _ = block
            if held is None:
                before = edges.value[shard][0]
            else:
                shared = _common(last, turns[: lengths[0]])
                yield from done(shared)
                before = shared
            held, last = block, turns[len(turns) - lengths[-1] :]
        if held is not None:
            yield from done(edges.value[shard][1])

    return run


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each key's pieces, which arrive in order; one is held at a time."""
    key, state, found = None, None, []
    for batch in batches:
        for name, piece in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if name == key:
                state.update(b"," + piece)
            else:
                if key is not None:
                    found.append((key, state.hexdigest()))
                key, state = name, hashlib.sha256(piece)
    if key is not None:
        found.append((key, state.hexdigest()))
        columns = zip(*found, strict=True)
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.string()), strict=True)], names=["key", "ends_sha256"])


def _shared_turns(a: str, b: str):
    """How many first elements two arrays share; -1 if one is null."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.coalesce(F.when(differs == 0, F.size(a)).otherwise(differs - 1).cast("int"), F.lit(-1))


def conversation_trie(
    turns: DataFrame, conversations: DataFrame | None = None, block_cells: int = BLOCK_CELLS, piece: int = PIECE
) -> DataFrame:
    """A row per node of the tree of conversation beginnings.

    ``turns`` has conv_id, turn, role and text; null roles and texts count as
    empty, a null turn comes first, and turns of equal number are ordered by a
    hash of what they say. Repeated rows are turns of their own.
    ``conversations`` (conv_id) may add conversations without a turn. Other
    columns are ignored, as are rows without a conv_id; no rows give no nodes.

    Returns ``conv_id`` (the least member), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in the
    subtree), ``saved_tokens`` (words that members beyond the first repeat,
    summed over the subtree) and ``ends_sha256`` (of the ids of the
    conversations that end here, ascending, joined by commas).

    Roles and texts are compared by 63-bit hashes. One conversation must fit
    into a row, at 16 bytes a turn. ``block_cells`` and ``piece`` bound what a
    task holds at once and change no result.
    """
    spark = turns.sparkSession
    shared_dir(spark)
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    turn = F.struct(
        F.col("turn"),
        F.shiftrightunsigned(F.xxhash64(*said), 1).alias("id"),
        F.regexp_count(said[1], F.lit(WORDS)).cast("long").alias("words"),
    )
    rows = (
        turns.filter("conv_id is not null")
        .select(F.col("conv_id").cast("long"), turn.alias("turn"))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    )
    if conversations is not None:
        known = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
        rows = known.join(rows, "conv_id", "full_outer")
    none = F.array().cast("array<long>")
    shards = (
        rows.select("conv_id", *[F.coalesce(f"turns.{c}", none).alias(c) for c in ("id", "words")])
        .repartitionByRange(shuffle_partitions(spark), "id", "conv_id")
        .sortWithinPartitions("id", "conv_id")
        .withColumn("shard", F.spark_partition_id())
        .checkpoint()
    )
    # One row per shard: what its ends share with the neighbouring shards.
    order = Window.orderBy("shard")
    edges = (
        shards.groupBy("shard")
        .agg(F.min("id").alias("first"), F.max("id").alias("last"))
        .select("*", F.lag("last").over(order).alias("prior"), F.lead("first").over(order).alias("next"))
        .select("shard", _shared_turns("first", "prior").alias("before"), _shared_turns("last", "next").alias("after"))
        .collect()
    )
    sent = spark.sparkContext.broadcast({r["shard"]: (r["before"], r["after"]) for r in edges})
    found = stored(shards.select("conv_id", "id", "words", "shard").mapInArrow(_shard_nodes(sent, block_cells, piece), _DDL), "trie")
    pieces = found.filter("ends is not null").select("key", "ends", "conv_id")
    digests = (
        pieces.repartition("key").sortWithinPartitions("key", "conv_id").select("key", "ends")
        .mapInArrow(_digests, "key binary, ends_sha256 string")
    )
    nodes = found.filter("ends is null").drop("ends")
    parted = nodes.filter("key is not null").groupBy("key").agg(
        F.min("conv_id").alias("conv_id"),
        F.first("depth").alias("depth"),
        F.first("parent_key").alias("parent_key"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
    )
    joined = parted.join(digests, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS)))
    parents = parted.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent"))
    whole = nodes.filter("key is null").drop("key")
    return (
        whole.unionByName(joined.drop("key"), allowMissingColumns=True)
        .join(parents, "parent_key", "left")
        .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_parent"))
        .select([c for c in _NODE if c not in ("key", "parent_key", "ends")])
    )
