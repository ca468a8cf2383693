"""Packing documents into training sequences of one length.

A document longer than a window is cut into full windows first. The rests are
packed best-fit decreasing: the longest first, each into the open window that
it leaves the least room in. A tree over remaining capacities finds that
window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm.bpe import bounded, encoder
from isotherm.llm.tables import bound_batches

POOL = 20_000
ROWS = 1_000
PIECES = (
    "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"
)


class OpenWindows:
    """Open windows by remaining capacity, as a tree of counts."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _count(self, capacity: int, change: int) -> None:
        node = capacity + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def add(self, window: int, capacity: int) -> None:
        if capacity:
            self.windows[capacity].append(window)
            self._count(capacity, 1)

    def tightest(self, length: int) -> tuple[int, int] | None:
        """Take out the window with the least capacity of at least ``length``."""
        node = length + self.leaves
        while not self.counts[node]:
            while node & 1:  # a right child: nothing further right below its parent
                node >>= 1
            if not node:
                return None
            node += 1
            if node & (node - 1) == 0:
                return None
        while node < self.leaves:
            node *= 2
            node += not self.counts[node]
        capacity = node - self.leaves
        self._count(capacity, -1)
        return self.windows[capacity].pop(), capacity


def best_fit(lengths: list[int], window: int) -> list[tuple[int, int]]:
    """(window, offset) for each length of 1 to ``window``."""
    placed = [(0, 0)] * len(lengths)
    open_, n = OpenWindows(window), 0
    for k in sorted(range(len(lengths)), key=lambda k: (-lengths[k], k)):
        found = open_.tightest(lengths[k])
        if found is None:
            found, n = (n, window), n + 1
        at, capacity = found
        placed[k] = (at, window - capacity)
        open_.add(at, capacity - lengths[k])
    return placed


def _pack(
    vocabulary: Broadcast, window: int, end_id: int, pool: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end = np.array([end_id], "<u4").tobytes()

    def rows(pieces: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3]
        columns = zip(*pieces, strict=True)
        return pa.record_batch(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
            names=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary.value)
        sequence = 0
        rests: list[tuple] = []

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            placed = best_fit([len(r[2]) // 4 for r in rests], window)
            done = [(*r, sequence + at, offset) for r, (at, offset) in zip(rests, placed, strict=True)]
            sequence += 1 + max((at for at, _ in placed), default=-1)
            rests.clear()
            for first in range(0, len(done), ROWS):
                yield rows(done[first : first + ROWS])

        for batch in batches:
            names, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            if len(batch):
                sequence = max(sequence, batch.column(2)[0].as_py() << 40)
            for part in bounded(texts, 1_000_000):
                full = []
                for name, ids in zip(names[part], bpe.encode(texts[part]), strict=True):
                    ids += end
                    n = len(ids) // 4
                    for start in range(0, n, window):
                        piece = (name, start, ids[4 * start : 4 * (start + window)], n)
                        if n - start >= window:
                            full.append((*piece, sequence, 0))
                            sequence += 1
                        else:
                            rests.append(piece)
                if full:
                    yield rows(full)
                if len(rests) >= pool:
                    yield from packed()
        yield from packed()

    return run


def pack_documents(
    docs: DataFrame, vocabulary: Broadcast, window: int = 1024, end_id: int = 0, pool: int = POOL
) -> DataFrame:
    """Every document's token ids, cut into pieces and placed in sequences.

    Returns a row per piece: doc_id, ``start`` (ids of the document before
    it), ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` there. ``end_id`` closes each document, so
    an empty or null text has one id. Sequences fill without gaps from 0 and
    hold at most ``window`` ids.

    Each task packs what it reads, up to ``pool`` rests at a time, which
    bounds its memory: nothing is shuffled, and only the last windows of a
    pool stay partly empty. Repeated rows are packed like any other.
    """
    bound_batches(docs.sparkSession)
    # The partition comes from Spark as a column: a task's own number changes
    # when the result becomes part of a larger query.
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.spark_partition_id())
    return docs.mapInArrow(_pack(vocabulary, window, end_id, pool), PIECES)
