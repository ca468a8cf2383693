"""A text quality classifier over learnt subword vectors.

Every word has the features of its own hash and of its character n-grams, its
ends included, and one more where it repeats the word before it; each feature
has a vector. The vectors of a text are averaged
and a softmax layer turns the average into the probability of good quality.
Vectors and layer are learnt together by stochastic gradient descent.

Words with signs stuck to them, shouting or odd separators share n-grams, so
the model judges words that it has never met.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm.words import mix, text_slices, word_hashes, word_limits

FEATURES = 1 << 16
DIMENSIONS = 16
ORDERS = (2, 3, 4)
SAMPLE = 6000
BLOCK_FEATURES = 500_000
_FACTOR = np.uint32(0x9E3779B1)
_START, _END = 2, 3
#: The feature of a word that repeats the one before it.
AGAIN = FEATURES


@dataclass(frozen=True)
class QualityModel:
    vectors: np.ndarray
    layer: np.ndarray
    bias: np.ndarray


def _word_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, names: np.ndarray):
    """(features, owning word) of words given by their first and last bytes."""
    lengths = ends - starts + 3
    firsts = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(starts)), lengths)
    codes = np.zeros(int(lengths.sum()), np.uint32)
    inner = np.ones(len(codes), bool)
    inner[firsts] = inner[firsts + lengths - 1] = False
    codes[firsts], codes[firsts + lengths - 1] = _START, _END
    codes[inner] = data[np.repeat(starts - firsts - 1, lengths - 2) + np.flatnonzero(inner)]
    columns, owners = [(names % np.uint64(FEATURES)).astype(np.uint32)], [np.arange(len(starts))]
    grams = np.zeros(len(codes), np.uint32)
    for order in range(1, max(ORDERS) + 1):
        n = max(len(codes) - order + 1, 0)
        grams = (grams[:n] * _FACTOR + codes[order - 1 : order - 1 + n] + np.uint32(order)) * _FACTOR
        if order in ORDERS:
            inside = owner[:n] == owner[order - 1 :]
            columns.append((grams ^ (grams >> np.uint32(15)))[inside] % np.uint32(FEATURES))
            owners.append(owner[:n][inside])
    return np.concatenate(columns), np.concatenate(owners)


def _blocks(data: np.ndarray, limits: np.ndarray):
    """The different words of some texts, in blocks of bounded size, and where
    they occur: (features, owners, number of words) ..., then each occurrence's
    word and each text's first occurrence."""
    hashes, firsts = word_hashes(data, limits, fold=False)
    starts, ends = word_limits(data, limits)
    names, where, word = np.unique(hashes, return_index=True, return_inverse=True)
    starts, ends = starts[where], ends[where]
    size = np.cumsum((ends - starts + 3) * len(ORDERS))
    cuts = np.searchsorted(size, np.arange(0, size[-1] if len(size) else 0, BLOCK_FEATURES))
    cuts = np.unique(np.append(cuts, len(names)))
    words = [
        (*_word_features(data, starts[a:b], ends[a:b], mix(names[a:b])), b - a)
        for a, b in zip(cuts[:-1], cuts[1:], strict=True)
    ]
    return words, word, firsts


def _repeats(word: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """How many words of each text repeat the one before."""
    again = np.zeros(len(word))
    again[1:] = word[1:] == word[:-1]
    again[firsts[:-1][firsts[:-1] < len(word)]] = 0
    return _sums(again, firsts)


def _sums(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive ``firsts``; 0 for empty stretches."""
    total = np.zeros((len(values) + 1, *values.shape[1:]))
    np.cumsum(values, axis=0, out=total[1:])
    return total[firsts[1:]] - total[firsts[:-1]]


def text_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean vector of each text's features; 0 for a text without words."""
    out = np.zeros((len(texts), vectors.shape[1]))
    for row, data, limits in text_slices(texts):
        if not len(data):
            continue
        blocks, word, firsts = _blocks(data, limits)
        if not len(word):
            continue
        sums, counts = [], []
        for features, owner, n in blocks:
            order = np.argsort(owner, kind="stable")
            edges = np.searchsorted(owner[order], np.arange(n))
            sums.append(np.add.reduceat(vectors[features[order]], edges, axis=0))
            counts.append(np.bincount(owner, minlength=n))
        again = _repeats(word, firsts)
        total = _sums(np.concatenate(sums)[word], firsts) + again[:, None] * vectors[AGAIN]
        n = _sums(np.concatenate(counts)[word].astype(float), firsts) + again
        out[row : row + len(n)] = total / np.maximum(n, 1)[:, None]
    return out


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's different features and their counts."""
    for batch in batches:
        features, counts = [b""] * len(batch), [b""] * len(batch)
        for row, data, limits in text_slices(batch.column(0)):
            for k, (a, b) in enumerate(zip(limits[:-1], limits[1:], strict=True)):
                if a == b:
                    continue
                blocks, word, firsts = _blocks(data[a:b], np.array([0, b - a]))
                times = np.bincount(word) if len(word) else np.zeros(0, np.int64)
                total, at = np.zeros(FEATURES + 1), 0
                for columns, owner, n in blocks:
                    total += np.bincount(columns, times[at : at + n][owner], FEATURES + 1)
                    at += n
                total[AGAIN] = _repeats(word, firsts)[0]
                found = np.flatnonzero(total)
                features[row + k] = found.astype("<u4").tobytes()
                counts[row + k] = total[found].astype("<f4").tobytes()
        yield pa.record_batch(
            [pa.array(features, pa.binary()), pa.array(counts, pa.binary()), batch.column(1)],
            names=["features", "counts", "label"],
        )


def _descend(bags: list[tuple[np.ndarray, np.ndarray, int]], epochs: int, rate: float, seed: int) -> QualityModel:
    """Stochastic gradient descent, one text at a time."""
    draw = np.random.default_rng(seed)
    vectors = draw.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (FEATURES + 1, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    steps, done = epochs * len(bags), 0
    for _ in range(epochs):
        for k in draw.permutation(len(bags)):
            features, shares, label = bags[k]
            step = rate * (1 - done / steps)
            done += 1
            mean = shares @ vectors[features]
            scores = layer @ mean + bias
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[label] -= 1
            pull = error @ layer
            layer -= step * np.outer(error, mean)
            bias -= 0.1 * step * error
            # A text's features move together, each by its share.
            vectors[features] -= (step * shares)[:, None] * pull
    return QualityModel(vectors, layer, bias)


def train_quality_model(
    labelled: DataFrame, sample: int = SAMPLE, epochs: int = 8, rate: float = 1.0, seed: int = 7
) -> QualityModel:
    """Fit the model to ``labelled`` (text, label), where label 1 is good.

    Learns from at most ``sample`` different whole texts, chosen by a hash of
    the text; rows without a label are left out, and of a text with both labels
    the larger counts. Tasks turn the texts into features, so the size of what
    the driver gets is bounded by ``sample`` times the number of features.
    Without rows every text scores 0.5.
    """
    texts = (
        labelled.filter("label is not null")
        .select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.col("label").cast("int"))
        .groupBy(F.xxhash64("text").alias("name"))
        .agg(F.first("text").alias("text"), F.max("label").alias("label"))
        .orderBy("name")
        .limit(sample)
    )
    rows = texts.select("text", "label").repartition(8).mapInArrow(_bags, "features binary, counts binary, label int")
    bags = []
    for features, counts, label in sorted(map(tuple, rows.collect())):
        shares = np.frombuffer(counts, "<f4")
        bags.append((np.frombuffer(features, "<u4"), shares / max(shares.sum(), 1), int(label > 0)))
    return _descend(bags, epochs, rate, seed)


def _score(model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = model.value
        for batch in batches:
            scores = text_vectors(batch.column(0), fitted.vectors) @ fitted.layer.T + fitted.bias
            good = 1 / (1 + np.exp(scores[:, 0] - scores[:, 1]))
            yield pa.record_batch([*batch.columns[1:], pa.array(good)], names=[*batch.schema.names[1:], "score"])

    return run


def score_quality(docs: DataFrame, model: QualityModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row with ``score``, the probability that
    its text is good.

    Only ``text`` is looked at, the whole of it. A text without words, or a
    null one, gets what the model has learnt of such texts. Equal texts score
    alike. ``keep`` must not hold a column ``score``.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col("text").cast("string").alias("_text"), *keep)
    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema.fields[1:])
    return rows.mapInArrow(_score(sent), f"{kept}score double")
