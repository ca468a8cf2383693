"""Files of token ids in compressed blocks that can be read from any place.

A file holds the ids of consecutive documents. Ids are stored in blocks of
1,024 by patched frame of reference: each block subtracts its least id and
packs the rest at a width that fits most of them; ids that need more bits keep
their high bits in a list of exceptions.

Layout (little-endian)::

    blocks      least id u32 | width u8 | exceptions u16 | packed bits
                | exception places u16 ... | exception high bits u32 ...
    block index start of each block u64 ...
    documents   doc_id i64 ... | first id of each u64 ...
    trailer     ids u64 | blocks u64 | documents u64 | magic 8 bytes
"""

from __future__ import annotations

import itertools
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.llm.bpe import bounded, encoder
from isotherm.llm.tables import shuffle_partitions, stored
from isotherm.session import run_dir

BLOCK = 1024
_LANES = BLOCK // 64
_MAGIC = b"PFORIDS1"
_HEAD = np.dtype([("least", "<u4"), ("width", "u1"), ("exceptions", "<u2")])
_TRAILER = np.dtype([("ids", "<u8"), ("blocks", "<u8"), ("documents", "<u8"), ("magic", "S8")])
NO_ID = np.iinfo(np.int64).min


def _pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Blocks of values below 2**width as ``width`` words for each lane."""
    lanes = values.astype("<u8").reshape(-1, 64, _LANES)
    out = np.zeros((len(lanes), width, _LANES), "<u8")
    for k in range(64 if width else 0):
        word, shift = divmod(k * width, 64)
        out[:, word] |= lanes[:, k] << np.uint64(shift)
        if shift + width > 64:
            out[:, word + 1] |= lanes[:, k] >> np.uint64(64 - shift)
    return out


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    words = packed.reshape(len(packed), width, _LANES)
    out = np.zeros((len(words), 64, _LANES), "<u8")
    for k in range(64 if width else 0):
        word, shift = divmod(k * width, 64)
        out[:, k] = words[:, word] >> np.uint64(shift)
        if shift + width > 64:
            out[:, k] |= words[:, word + 1] << np.uint64(64 - shift)
    return out.reshape(-1, BLOCK) & np.uint64((1 << width) - 1)


def pack_blocks(ids: np.ndarray, fit: float = 0.95) -> list[bytes]:
    """Whole blocks of ids (a multiple of BLOCK) as they are stored.

    The width of a block fits the share ``fit`` of its ids.
    """
    blocks = ids.astype(np.int64).reshape(-1, BLOCK)
    least = blocks.min(1)
    rest = blocks - least[:, None]
    place = min(int(fit * BLOCK), BLOCK - 1)
    typical = np.partition(rest, place, axis=1)[:, place]
    widths = np.frexp(typical.astype(np.float64))[1]
    out = [b""] * len(blocks)
    for width in np.unique(widths).tolist():
        chosen = np.flatnonzero(widths == width)
        values = rest[chosen]
        packed = _pack_bits(values & ((1 << width) - 1), width)
        high = values >> width
        for k, bits, above in zip(chosen.tolist(), packed, high, strict=True):
            places = np.flatnonzero(above)
            head = np.array([(least[k], width, len(places))], _HEAD)
            out[k] = b"".join(
                (head.tobytes(), bits.tobytes(), places.astype("<u2").tobytes(), above[places].astype("<u4").tobytes())
            )
    return out


def unpack_blocks(data: bytes, starts: np.ndarray) -> np.ndarray:
    """Ids of the blocks of ``data`` that begin at ``starts``."""
    out = np.empty((len(starts), BLOCK), np.int64)
    heads = [np.frombuffer(data, _HEAD, 1, int(s))[0] for s in starts]
    widths = np.array([h["width"] for h in heads], np.int64)
    for width in np.unique(widths).tolist():
        chosen = np.flatnonzero(widths == width)
        bits = [np.frombuffer(data, "<u8", width * _LANES, int(starts[k]) + _HEAD.itemsize) for k in chosen]
        out[chosen] = _unpack_bits(np.stack(bits), width)
    for k, head in enumerate(heads):
        if n := int(head["exceptions"]):
            at = int(starts[k]) + _HEAD.itemsize + 8 * _LANES * int(head["width"])
            places = np.frombuffer(data, "<u2", n, at)
            high = np.frombuffer(data, "<u4", n, at + 2 * n)
            out[k, places] |= high.astype(np.int64) << int(head["width"])
        out[k] += int(head["least"])
    return out.ravel()


class TokenWriter:
    """Writes one file, document by document, holding less than a few blocks."""

    def __init__(self, uri: str):
        system, path = fs.FileSystem.from_uri(uri)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self._out = system.open_output_stream(path)
        self._open = np.zeros(0, "<u4")
        self._at = self.ids = 0
        self._blocks: list[int] = []
        self._names: list[int] = []
        self._firsts: list[int] = []

    def add(self, names: list[int | None], texts: list[bytes]) -> None:
        for name, ids in zip(names, texts, strict=True):
            self._names.append(NO_ID if name is None else name)
            self._firsts.append(self.ids)
            self.ids += len(ids) // 4
        ids = np.concatenate([self._open, np.frombuffer(b"".join(texts), "<u4")])
        whole = len(ids) - len(ids) % BLOCK
        self._write(ids[:whole])
        self._open = ids[whole:].copy()

    def _write(self, ids: np.ndarray) -> None:
        for block in pack_blocks(ids) if len(ids) else ():
            self._blocks.append(self._at)
            self._at += len(block)
            self._out.write(block)

    def close(self) -> None:
        if len(self._open):
            self._write(np.pad(self._open, (0, BLOCK - len(self._open)), mode="edge"))
        self._out.write(np.array(self._blocks, "<u8").tobytes())
        self._out.write(np.array(self._names, "<i8").tobytes())
        self._out.write(np.array(self._firsts, "<u8").tobytes())
        trailer = (self.ids, len(self._blocks), len(self._names), _MAGIC)
        self._out.write(np.array([trailer], _TRAILER).tobytes())
        self._out.close()


class TokenFile:
    """Reads a file's index, and of its ids only the blocks that are asked for."""

    def __init__(self, uri: str):
        system, path = fs.FileSystem.from_uri(uri)
        self._file = system.open_input_file(path)
        size = self._file.size()
        trailer = np.frombuffer(self._file.read_at(_TRAILER.itemsize, size - _TRAILER.itemsize), _TRAILER)[0]
        if trailer["magic"] != _MAGIC:
            raise ValueError(f"not a file of token ids: {uri}")
        self.ids, blocks, documents = (int(trailer[k]) for k in ("ids", "blocks", "documents"))
        length = 8 * blocks + 16 * documents
        begin = size - _TRAILER.itemsize - length
        index = np.frombuffer(self._file.read_at(length, begin), "<i8")
        self._blocks = np.append(index[:blocks], begin)
        self.names = index[blocks : blocks + documents]
        self.firsts = np.append(index[blocks + documents :], self.ids)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` up to ``stop`` of the file."""
        if stop <= start:
            return np.zeros(0, "<u4")
        first, last = start // BLOCK, -(-stop // BLOCK)
        begin = int(self._blocks[first])
        data = self._file.read_at(int(self._blocks[last]) - begin, begin)
        ids = unpack_blocks(data, self._blocks[first:last] - begin)
        return ids[start - first * BLOCK : stop - first * BLOCK].astype("<u4")

    def documents(self, ids: int = 2_000_000) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """(doc_id, first id, ids) of all documents, reading about ``ids`` at once."""
        k = 0
        while k < len(self.names):
            stop = int(np.searchsorted(self.firsts, self.firsts[k] + ids, "right")) - 1
            stop = min(max(stop, k + 1), len(self.names))
            base = int(self.firsts[k])
            data = self.read(base, int(self.firsts[stop]))
            for j in range(k, stop):
                a, b = int(self.firsts[j]), int(self.firsts[j + 1])
                name = int(self.names[j])
                yield None if name == NO_ID else name, a, data[a - base : b - base]
            k = stop


def _write_files(
    vocabulary: Broadcast, folder: str, end_id: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if len(b))
        first = next(batches, None)
        if first is None:
            return
        bpe = encoder(vocabulary.value)
        # A repeated attempt writes a file of its own; only the file of the
        # attempt that succeeds is listed.
        uri = f"{folder}/{uuid.uuid4().hex}.ids"
        writer = TokenWriter(uri)
        for batch in itertools.chain([first], batches):
            names, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for part in bounded(texts):
                writer.add(names[part], [ids + end for ids in bpe.encode(texts[part])])
        writer.close()
        yield pa.record_batch(
            [pa.array([uri]), first.column(0)[:1], pa.array([writer.ids])], names=["file", "first", "ids"]
        )

    return run


def write_token_files(
    docs: DataFrame, vocabulary: Broadcast, folder: str | None = None, end_id: int = 0
) -> DataFrame:
    """Write the ids of all documents in ascending doc_id order.

    Returns the list of files in that order: ``file``, ``ids`` in it and
    ``start``, the ids in the files before it. ``end_id`` closes every
    document; a null text has only that. Rows without doc_id come first. Each
    task writes one file of a range of ids to ``folder`` (by default a new one
    in the cluster's shared folder), through Arrow's file systems.
    """
    spark = docs.sparkSession
    folder = folder or run_dir(spark, "token-files")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange(shuffle_partitions(spark), "doc_id")
        .sortWithinPartitions("doc_id")
    )
    files = stored(
        ordered.mapInArrow(_write_files(vocabulary, folder, end_id), "file string, first long, ids long"),
        "token-file-list",
    )
    # One row for each file, so a single ordered pass over them is small.
    before = Window.orderBy(F.col("first").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0))).select("file", "start", "ids")


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri, base in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            documents = TokenFile(uri).documents()
            while some := list(itertools.islice(documents, 2000)):
                names, firsts, ids = zip(*some, strict=True)
                yield pa.record_batch(
                    [
                        pa.array(names, pa.int64()),
                        pa.array([base + first for first in firsts], pa.int64()),
                        pa.array([len(i) for i in ids], pa.int64()),
                        pa.array([zlib.crc32(i.tobytes()) for i in ids], pa.int64()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )


def read_token_index(files: DataFrame) -> DataFrame:
    """Read listed files back: each document's place, length and checksum."""
    n = max(1, min(files.count(), 10 * shuffle_partitions(files.sparkSession)))
    return (
        files.select("file", "start")
        .repartition(n)
        .mapInArrow(_read_files, "doc_id long, start long, n_tokens long, ids_crc32 long")
    )
