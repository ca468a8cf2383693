"""Language identification by multinomial naive Bayes over character n-grams.

Texts are folded to lower-case letters, everything else to single spaces
between them counting as one character. The 1-, 2- and 3-grams are hashed into
a fixed number of columns, so the model is one matrix of log-probabilities
(languages x columns) that fits every executor.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm.tables import bound_batches

COLUMNS = 1 << 15
ORDERS = (1, 2, 3)
UNKNOWN = "und"
SLICE_CHARS = 1_000_000
_FACTOR = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray


@functools.cache
def _folding() -> np.ndarray:
    """Each code point's lower-case letter, or a space if it is no letter."""
    out = np.full(sys.maxunicode + 1, 32, np.uint32)
    for k in range(sys.maxunicode + 1):
        if (c := chr(k)).isalpha():
            out[k] = ord(c.lower()[0])
    return out


def _features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(columns of all n-grams, each text's first one, whether it has a letter)."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = _folding()[codes]
    owner = np.repeat(np.arange(len(texts)), lengths)
    # A run of non-letters counts once.
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 32) | (codes[:-1] != 32) | (owner[1:] != owner[:-1])
    codes, owner = codes[keep], owner[keep]
    lettered = np.bincount(owner[codes != 32], minlength=len(texts)) > 0
    columns, owners, grams = [], [], np.zeros(len(codes), np.uint32)
    for order in range(1, max(ORDERS) + 1):
        n = max(len(codes) - order + 1, 0)
        grams = (grams[:n] * _FACTOR + codes[order - 1 : order - 1 + n] + np.uint32(order)) * _FACTOR
        if order in ORDERS:
            inside = owner[:n] == owner[order - 1 :]
            columns.append((grams ^ (grams >> np.uint32(15)))[inside] % np.uint32(COLUMNS))
            owners.append(owner[:n][inside])
    columns, owners = np.concatenate(columns), np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return columns[order], np.searchsorted(owners[order], np.arange(len(texts) + 1)), lettered


def _slices(texts: list[str]) -> Iterator[tuple[int, int]]:
    first = held = 0
    for k, text in enumerate(texts):
        held += len(text)
        if held >= SLICE_CHARS:
            yield first, k + 1
            first, held = k + 1, 0
    if first < len(texts):
        yield first, len(texts)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = np.array(batch.column(0).to_pylist(), object)
        texts = batch.column(1).to_pylist()
        for a, b in _slices(texts):
            columns, firsts, _ = _features(texts[a:b])
            owner = np.repeat(languages[a:b], np.diff(firsts))
            for language in set(languages[a:b]):
                found = np.bincount(columns[owner == language], minlength=COLUMNS)
                counts[language] = counts.get(language, 0) + found
    if counts:
        yield pa.record_batch(
            [pa.array(list(counts)), pa.array([c.astype("<i8").tobytes() for c in counts.values()])],
            names=["lang", "counts"],
        )


def train_language_model(
    labelled: DataFrame, texts_per_language: int = 4000, smoothing: float = 0.5
) -> LanguageModel:
    """Fit the model to ``labelled`` (lang, text); rows with a null are left out.

    Counts come from a sample of about ``texts_per_language`` different whole
    texts of each language, chosen by a hash of the text, and the priors from
    all rows. Copies of a text count once in the sample. Without a labelled row
    the model knows no language.
    """
    labelled = labelled.filter("lang is not null and text is not null").select(
        "lang", "text", F.xxhash64("text").alias("text_hash")
    )
    sizes = (
        labelled.groupBy("lang", "text_hash")
        .count()
        .groupBy("lang")
        .agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_texts"))
        .collect()
    )
    totals = {r["lang"]: r["n_rows"] for r in sizes}
    languages = sorted(totals)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((0, COLUMNS), np.float32))
    scale = 1 << 30
    share = F.create_map(
        *[
            F.lit(x)
            for lang, n in ((r["lang"], r["n_texts"]) for r in sizes)
            for x in (lang, int(scale * min(1.0, texts_per_language / n)))
        ]
    )
    chosen = (
        labelled.filter(F.pmod("text_hash", F.lit(scale)) < share[F.col("lang")])
        .groupBy("lang", "text_hash")
        .agg(F.first("text").alias("text"))
        .select("lang", "text")
    )
    counts = np.zeros((len(languages), COLUMNS))
    for row in chosen.repartition(8).mapInArrow(_count, "lang string, counts binary").collect():
        counts[languages.index(row["lang"])] += np.frombuffer(row["counts"], "<i8")
    counts += smoothing
    weights = np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32)
    prior = np.log(np.array([totals[lang] for lang in languages]) / sum(totals.values()))
    return LanguageModel(languages, prior, weights)


def _predict(model, max_surprise: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, prior, weights = (
            model.value.languages,
            model.value.prior,
            model.value.weights,
        )
        usual = (np.exp(weights, dtype=np.float64) * weights).sum(1)
        for batch in batches:
            texts = [t or "" for t in batch.column(0).to_pylist()]
            names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            for a, b in _slices(texts) if languages else ():
                columns, firsts, lettered = _features(texts[a:b])
                rows = np.flatnonzero(lettered)
                if not len(rows):
                    continue
                # Texts without a letter still have spaces, which stay with them.
                used = np.flatnonzero(np.diff(firsts) > 0)
                sums = np.stack(
                    [np.add.reduceat(w[columns], firsts[used], dtype=np.float64) for w in weights], axis=1
                )
                sums = sums[np.searchsorted(used, rows)]
                means = sums / np.diff(firsts)[rows, None]
                sums += prior
                best = sums.argmax(1)
                sums = np.exp(sums - sums.max(1, keepdims=True))
                near = usual[best] - means[np.arange(len(rows)), best] <= max_surprise
                scores[a + rows[near]] = 1 / sums[near].sum(1)
                for row, k in zip(rows[near], best[near], strict=True):
                    names[a + row] = languages[k]
            yield pa.record_batch(
                [*batch.columns[1:], pa.array(names), pa.array(scores)],
                names=[*batch.schema.names[1:], "lang_pred", "score"],
            )

    return run


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: list[str], max_surprise: float = np.inf
) -> DataFrame:
    """The columns ``keep`` of every row with ``lang_pred`` and ``score``.

    Only ``text`` is looked at, the whole of it. ``score`` is the posterior
    probability of the language, 0 to 1; of equal languages the first by name
    wins. A text that is null or has no letter gives ``und`` and 0, and so does
    every text if the model knows no language.

    The score compares the learnt languages alone. A text in none of them is
    told by its n-grams: if their mean log-probability lies more than
    ``max_surprise`` below what is usual in its language, it gives ``und`` too.
    """
    bound_batches(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col("text").cast("string").alias("_text"), *keep)
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[1:])
    return rows.mapInArrow(_predict(sent, max_surprise), f"{kept}, lang_pred string, score double")
