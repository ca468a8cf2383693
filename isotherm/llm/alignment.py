"""Alignment of two tokenizers' tokens over the same texts.

Byte-level BPE (A) and a SentencePiece model (B) cut a text at different
places. Where both end a token, the tokens since the last such place form a
group; two tokens are linked if their bytes overlap. How often an id of A is
linked with an id of B over all texts tells which tokens stand for each other.

Equal texts are brought together first, and each is tokenised and aligned once;
pair counts weigh it by its number of copies. Both tokenizers start anew at a
space that follows a visible character, so a text is put together from the
alignments of such stretches, and common ones are remembered.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm.llm.bpe import bounded, byte_letters
from isotherm.llm.tables import stored

#: Id pairs whose counts every task holds; rarer ones are joined.
COMMON_PAIRS = 500_000
KNOWN_STRETCHES = 300_000
LONG_STRETCH = 64
CHUNK = 5000
_BREAK = re.compile(r"(?<=\S)(?= )")
_UNEVEN = re.compile(r"\s ")
_TOTALS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


class Aligner:
    """Both tokenizers, given by their files' contents."""

    def __init__(self, bpe: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_str(bpe)
        self.a.encode_special_tokens = True
        self.a.no_padding()
        self.a.no_truncation()
        self.b = SentencePieceProcessor(model_proto=pieces)
        letters = byte_letters()
        plain = lambda token: bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        size = max(self.a.get_vocab().values()) + 1
        self.a_bytes = [plain(self.a.id_to_token(k) or "") for k in range(size)]
        piece = self.b.id_to_piece
        self.b_bytes = [
            bytes([int(piece(k)[1:-1], 16)]) if self.b.is_byte(k) else piece(k).replace("▁", " ").encode()
            for k in range(self.b.piece_size())
        ]
        if len(self.a_bytes) * len(self.b_bytes) >= 1 << 32:
            raise ValueError("a pair of token ids must fit into 32 bits")
        self._a_lengths, self._b_lengths = (np.array([len(x) for x in v]) for v in (self.a_bytes, self.b_bytes))
        self._space = [self.b.piece_to_id("▁")]
        self._texts = [f"{k}{sign}" for k in range(len(self.a_bytes)) for sign in ",|"]
        self._texts += [f"{k}{sign}" for k in range(len(self.b_bytes)) for sign in ",;"]
        self._text_lengths = np.array(list(map(len, self._texts)))
        self._known: dict[str, tuple | None] = {}

    def _tokens(self, chunks: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Both tokenizers' ids of chunks that begin with a space."""
        # The model puts a space before a text, but not before an empty one.
        b = [ids or self._space for ids in self.b.encode([c[1:] for c in chunks], num_threads=1)]
        return [e.ids for e in self.a.encode_batch_fast(chunks, add_special_tokens=False)], b

    def _learn(self, new: list[str], characters: int = CHUNK) -> None:
        """Align stretches, each of which begins with a space. They are
        tokenised in chunks of several; one that ends in white space ends its
        chunk, as its tokens could depend on what follows."""
        chunks, held = [[]], 0
        for stretch in new:
            chunks[-1].append(stretch)
            held += len(stretch)
            if held >= characters or stretch[-1].isspace():
                chunks.append([])
                held = 0
        chunks = [c for c in chunks if c]
        texts = ["".join(c) for c in chunks]
        good, again, ids = [], [], ([], [])
        for chunk, text, *tokens in zip(chunks, texts, *self._tokens(texts), strict=True):
            data = text.encode()
            if all(data == b"".join(map(v.__getitem__, t)) for v, t in zip((self.a_bytes, self.b_bytes), tokens, strict=True)):
                good += chunk
                for own, found in zip(ids, tokens, strict=True):
                    own.extend(found)
            elif len(chunk) > 1:
                again += chunk
            else:
                self._known[chunk[0]] = None
        if good:
            limits = np.cumsum([len(s.encode()) for s in good])
            self._remember(good, limits, *map(np.array, ids))
        if again:
            self._learn(again, 0)

    def _remember(self, stretches: list[str], limits: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
        """Cut the tokens of stretches that lie one after the other, and end at
        the bytes ``limits``, into groups and links."""
        a_ends, b_ends = self._a_lengths[a].cumsum(), self._b_lengths[b].cumsum()
        ends = np.sort(np.concatenate([a_ends, b_ends]))
        ends = ends[np.append(True, ends[1:] != ends[:-1])]
        of_a, of_b = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        links = (a[of_a] * len(self.b_bytes) + b[of_b]).astype("<u4").tobytes()
        both = ends[(a_ends[of_a] == ends) & (b_ends[of_b] == ends)]
        # Every id as text, with the sign that follows it in its group.
        a_last, b_last = np.isin(a_ends, both), np.isin(b_ends, both)
        words = np.concatenate([2 * a + a_last, 2 * (b + len(self.a_bytes)) + b_last])
        group = np.concatenate([2 * np.searchsorted(both, a_ends), 2 * np.searchsorted(both, b_ends) + 1])
        words = words[np.argsort(group, kind="stable")]
        text = "".join(map(self._texts.__getitem__, words.tolist()))
        # A stretch ends a group, and the sign after it is left out.
        text_ends = np.append(0, self._text_lengths[words].cumsum())
        counts = [np.append(0, np.searchsorted(e, limits, "right")) for e in (a_ends, b_ends, both, ends)]
        cuts = text_ends[counts[0] + counts[1]].tolist()
        link_cuts = (4 * counts[3]).tolist()
        numbers = zip(*(np.diff(c).tolist() for c in counts[:3]), strict=True)
        for stretch, (i, j), (k, l), n in zip(stretches, pairwise(cuts), pairwise(link_cuts), numbers, strict=True):
            self._known[stretch] = (text[i : j - 1], links[k:l], *n)

    def align(self, texts: list[str]) -> list[tuple[str, bytes, int, int, int] | None]:
        """Per text: groups as text, linked id pairs, and the numbers of A's
        tokens, B's tokens and groups. None where the tokens of A or B do not
        give back a space and the text."""
        stretches = []
        for text in texts:
            text = " " + text
            if _UNEVEN.search(text):
                stretches.append(_BREAK.split(text))
            else:
                stretches.append([" " + s for s in text[1:].split(" ")])
        new = list(set().union(*stretches) - self._known.keys())
        if new:
            self._learn(new)
        out = []
        for own in stretches:
            found = list(map(self._known.__getitem__, own))
            if None in found:
                out.append(None)
                continue
            groups, links, *numbers = zip(*found, strict=True)
            out.append((";".join(groups), b"".join(links), *map(sum, numbers)))
        if len(self._known) > KNOWN_STRETCHES:
            self._known = {}
        else:
            for stretch in new:
                if len(stretch) > LONG_STRETCH:
                    del self._known[stretch]
        return out


@functools.lru_cache(maxsize=1)
def _aligner(bpe: str, pieces: bytes) -> Aligner:
    """The aligner of this process, kept between tasks."""
    return Aligner(bpe, pieces)


def read_tokenizers(spark: SparkSession, folder: str | None = None):
    """Both tokenizer files, ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` of
    ``folder`` (by default the one that TOKENIZER_DIR names), for every task."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        bpe = file.read()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        return spark.sparkContext.broadcast((bpe, file.read()))


def _aligned(tokenizers) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = ["key", "copies", "n_a", "n_b", "n_groups", "groups_sha256", "links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*tokenizers.value)
        for batch in batches:
            texts = batch.column(2).to_pylist()
            for part in bounded(texts, 1_000_000):
                rows = [
                    (0, 0, 0, "", b"") if r is None else (*r[2:], hashlib.sha256(r[0].encode()).hexdigest(), r[1])
                    for r in aligner.align(texts[part])
                ]
                kinds = [*[pa.int64()] * 3, pa.string(), pa.binary()]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.record_batch([batch.column(0)[part], batch.column(1)[part], *columns], names=names)

    return run


def _summed(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(pairs, kind="stable")
    pairs, counts = pairs[order], counts[order]
    firsts = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
    return pairs[firsts], np.add.reduceat(counts, firsts)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of linked id pairs, summed over as many texts as memory allows."""
    held, n = [], 0

    def total() -> pa.RecordBatch:
        pairs, counts = _summed(*map(np.concatenate, zip(*held, strict=True)))
        return pa.record_batch([pa.array(pairs), pa.array(counts)], names=["pair", "n"])

    for batch in batches:
        links, copies = batch.column(0).to_pylist(), batch.column(1).to_numpy(zero_copy_only=False)
        for part in bounded(links, 4_000_000):
            pairs = np.frombuffer(b"".join(links[part]), "<u4").astype(np.int64)
            if len(pairs):
                held.append(_summed(pairs, np.repeat(copies[part], [len(x) // 4 for x in links[part]])))
                n += len(held[-1][0])
            if n > 2_000_000:
                yield total()
                held, n = [], 0
    if held:
        yield total()


def _weighed(common) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``n_best`` and ``count_sum`` over the common pairs, and the others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = common.value
        for batch in batches:
            links = batch.column(1).to_pylist()
            for part in bounded(links, 4_000_000):
                lengths = np.array([len(x) // 4 for x in links[part]])
                firsts = np.append(0, lengths.cumsum())
                pair = np.frombuffer(b"".join(links[part]), "<u4").astype(np.int64)
                at = np.minimum(np.searchsorted(pairs, pair), max(len(pairs) - 1, 0))
                known = pairs[at] == pair if len(pairs) else np.zeros(len(pair), bool)
                sums = []
                for values in (best, counts):
                    total = np.append(0, np.cumsum(np.where(known, values[at] if len(pairs) else 0, 0), dtype=np.int64))
                    sums.append(total[firsts[1:]] - total[firsts[:-1]])
                rare = np.append(0, np.cumsum(~known))[firsts].astype(np.int32)
                others = pa.ListArray.from_arrays(pa.array(rare), pa.array(pair[~known]))
                yield pa.record_batch([batch.column(0)[part], *map(pa.array, sums), others], names=["key", "n_best", "count_sum", "rare"])

    return run


def align_tokenizers(docs: DataFrame, tokenizers, keep: list[str], common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """The columns ``keep`` of every row with the alignment of its ``text``.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and
    links; ``n_best`` the links whose id pair is the most frequent one of its B
    id over all rows, ties included; ``count_sum`` adds up the pair counts of
    all links. ``groups_sha256`` is the hash of the groups as text: ids joined
    by commas, A's and B's by ``|``, groups by ``;``. Null and empty texts, and
    those that a tokenizer does not give back byte by byte, have zeros and an
    empty hash. Repeated rows count each. ``keep`` must not name a column of
    the result.

    Every task holds the counts of the ``common_pairs`` most frequent pairs;
    links of other pairs are joined with their counts, which changes no result.
    """
    spark = docs.sparkSession
    text = F.col("text").cast("string")
    key = F.unhex(F.md5(text.cast("binary")))
    texts = docs.select(text.alias("text")).filter("text != ''").groupBy("text").agg(F.count("*").alias("copies"))
    aligned = stored(
        texts.select(key.alias("key"), "copies", "text").mapInArrow(
            _aligned(tokenizers),
            "key binary, copies long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary",
        ),
        "aligned",
        "zstd",
    )
    n_pieces = len(_aligner(*tokenizers.value).b_bytes)
    counts = aligned.select("links", "copies").mapInArrow(_count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    highest = F.max("n").over(Window.partitionBy(F.col("pair") % n_pieces))
    pairs = stored(counts.select("pair", "n", (F.col("n") == highest).cast("long").alias("best")), "pairs")
    table = pairs.orderBy(F.desc("n"), "pair").limit(common_pairs).toArrow().sort_by("pair")
    common = spark.sparkContext.broadcast(tuple(table[c].to_numpy() for c in ("pair", "n", "best")))
    weighed = stored(
        aligned.select("key", "links").mapInArrow(_weighed(common), "key binary, n_best long, count_sum long, rare array<long>"),
        "weighed",
    )
    sums = weighed.select("key", "n_best", "count_sum")
    if table.num_rows == common_pairs:
        rare = weighed.select("key", F.explode("rare").alias("pair")).join(pairs, "pair")
        sums = sums.union(rare.select("key", "best", "n")).groupBy("key").agg(
            F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")
        )
    measures = aligned.select(
        "key", "n_a", "n_b", "n_groups", (F.octet_length("links") / 4).cast("long").alias("n_links"), "groups_sha256"
    ).join(sums, "key")
    rows = docs.select(*keep, key.alias("_key")).join(measures.withColumnRenamed("key", "_key"), "_key", "left")
    zero = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in _TOTALS]
    return rows.select(*keep, *zero, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
