"""Token ids of texts as table columns."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm.bpe import bounded, encoder


def read_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The vocabulary file at ``path``, sent once to every executor.

    By default ``byte_bpe_50k.json`` in the folder that the environment
    variable TOKENIZER_DIR names. A vocabulary has a few megabytes.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def _encode(vocabulary: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary.value)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in bounded(texts):
                ids = pa.array(bpe.encode(texts[part]), pa.binary())
                yield pa.record_batch([batch.column(0)[part], ids], names=["doc_id", "ids"])

    return run


def _decode(vocabulary: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary.value)
        for batch in batches:
            ids = batch.column(1).to_pylist()
            for part in bounded(ids):
                texts = pa.array([bpe.decode(x or b"") for x in ids[part]], pa.string())
                yield pa.record_batch([*batch[part].columns, texts], names=["doc_id", "ids", "text"])

    return run


def _round_trip(vocabulary: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary.value)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in bounded(texts, 1_000_000):
                ids = bpe.encode(texts[part])
                back = pa.array(map(bpe.decode, ids), pa.string())
                yield pa.record_batch(
                    [batch.column(0)[part], pa.array(ids, pa.binary()), back], names=["doc_id", "ids", "text"]
                )

    return run


def encode_texts(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """(doc_id, ids) of every row: ids as little-endian unsigned 32-bit
    integers in one binary value. A null text has none; other columns than
    ``doc_id`` and ``text`` are ignored. Repeated rows are encoded each, and an
    empty table gives an empty result."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(_encode(vocabulary), "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """``encoded`` (doc_id, ids) with the text that the ids stand for."""
    return encoded.select("doc_id", "ids").mapInArrow(
        _decode(vocabulary), "doc_id long, ids binary, text string"
    )


def encode_and_decode(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """``decode_ids(encode_texts(docs))`` with one worker for both steps, which
    needs one encoder in memory instead of two."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(_round_trip(vocabulary), "doc_id long, ids binary, text string")
