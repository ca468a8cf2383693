"""Byte-level BPE: encoding by speculation and verification, and decoding.

A word is first cut greedily into the longest tokens that fit. A sequence of
tokens is what the merges would give exactly when every two neighbours are
compatible: merging their joined bytes keeps the boundary between them. All
neighbours of many words are checked at once; only words that fail are merged
step by step.

The encoder reads the vocabulary files of the ``tokenizers`` library (JSON)
and gives the ids that library gives.
"""

from __future__ import annotations

import functools
import heapq
import json
from collections.abc import Iterable, Iterator

import numpy as np
import regex

#: How a text is split into words before merging, as byte-level BPE defines it.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: Memory for remembered pieces, counting PIECE_COST for each beside its text
#: and ids. Pieces over LONG_WORD characters are not remembered.
KNOWN_BYTES = 80_000_000
PIECE_COST = 200
LONG_WORD = 64
#: Marks a text's first piece, which no space precedes. Pieces of a text hold a
#: line end only as their first character, so none looks like it.
START = "\n\n"
_NEVER = np.iinfo(np.int64).max


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain}
    letters.update({chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)})
    return letters


class Lookup:
    """A fixed map from non-negative integers to integers for whole arrays."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        size = 1 << max(4 * len(keys), 4).bit_length()
        self._shift = np.uint64(64 - size.bit_length() + 1)
        self._last = size - 1
        self._keys = np.full(size, -1, np.int64)
        self._values = np.full(size, -1, np.int64)
        at, waiting = self._slots(keys), np.arange(len(keys))
        while len(waiting):
            slots = at[waiting]
            free = self._keys[slots] < 0
            self._keys[slots[free]] = keys[waiting[free]]
            placed = self._keys[slots] == keys[waiting]
            self._values[slots[placed]] = values[waiting[placed]]
            waiting = waiting[~placed]
            at[waiting] = (at[waiting] + 1) & self._last

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        spread = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (spread >> self._shift).astype(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, -1 where there is none."""
        at = self._slots(keys)
        found = self._keys[at]
        out = np.where(found == keys, self._values[at], -1)
        open_ = np.flatnonzero((found != keys) & (found >= 0))
        while len(open_):
            at[open_] = (at[open_] + 1) & self._last
            found = self._keys[at[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self._values[at[open_[hit]]]
            open_ = open_[~hit & (found >= 0)]
        return out


class BytePairEncoder:
    """Encoder and decoder for one vocabulary, given as the file's text."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        self._check(spec)
        letters = byte_letters()
        self.ids = {
            bytes(letters[c] for c in token): k for token, k in spec["model"]["vocab"].items()
        }
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = sorted(map(regex.escape, self.special), key=len, reverse=True)
        self._specials = regex.compile("(" + "|".join(names) + ")") if names else None
        self.size = max([*self.ids.values(), *self.special.values()], default=-1) + 1
        self.bytes = [b""] * self.size
        for token, k in [*self.ids.items(), *((t.encode(), k) for t, k in self.special.items())]:
            self.bytes[k] = token
        self._index_merges(spec["model"]["merges"], letters)
        self._index_prefixes()
        self._singles = np.array([self.ids[bytes([b])] for b in range(256)], np.int64)
        # An empty piece tells of further white space there.
        self._known: dict[str, bytes | None] = {"": None}
        self._known_bytes = 0

    @staticmethod
    def _check(spec: dict) -> None:
        split, model = spec["pre_tokenizer"], spec["model"]
        plain = (
            spec["normalizer"] is None
            and split["type"] == "ByteLevel"
            and split.get("use_regex", True)
            and not split["add_prefix_space"]
            and model["type"] == "BPE"
            and not model.get("ignore_merges")
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"])
        )
        if not plain:
            raise ValueError("only plain byte-level BPE vocabularies are supported")

    def _index_merges(self, merges: list, letters: dict[str, int]) -> None:
        """Merge order by pair, and how each token is made (-1: a single byte)."""
        self.rank = np.full(self.size, -1, np.int64)
        self.left = np.full(self.size, -1, np.int64)
        self.right = np.full(self.size, -1, np.int64)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for order, merge in enumerate(merges):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            a, b = (bytes(letters[c] for c in part) for part in (a, b))
            pair, made = (self.ids[a], self.ids[b]), self.ids[a + b]
            self.merges[pair] = (order, made)
            if self.rank[made] < 0:
                self.rank[made], self.left[made], self.right[made] = order, *pair
        pairs = np.array([a * self.size + b for a, b in self.merges], np.int64)
        ranks = np.array([rank for rank, _ in self.merges.values()], np.int64)
        self._made = np.full(len(merges), -1, np.int64)
        self._made[ranks] = [made for _, made in self.merges.values()]
        self._ranks = Lookup(pairs, ranks)

    def _index_prefixes(self) -> None:
        """A tree of the tokens that merging their own bytes gives back."""
        made = np.flatnonzero(self.rank >= 0)
        whole = np.ones(self.size, bool)
        whole[made] = self.compatible(self.left[made], self.right[made], self.rank[made])
        for token in made[np.argsort(self.rank[made])]:
            whole[token] &= whole[self.left[token]] and whole[self.right[token]]
        steps: dict[int, int] = {}
        ends = {}
        for token, k in self.ids.items():
            if whole[k]:
                node = 0
                for byte in token:
                    node = steps.setdefault(node << 8 | byte, len(steps) + 1)
                ends[node] = k
        self._steps = Lookup(np.array(list(steps), np.int64), np.array(list(steps.values()), np.int64))
        self._ends = np.full(len(steps) + 1, -1, np.int64)
        self._ends[list(ends)] = list(ends.values())

    def compatible(
        self, first: np.ndarray, second: np.ndarray, before: np.ndarray | int = _NEVER
    ) -> np.ndarray:
        """Whether merging never crosses the boundary between two tokens.

        Undoes the merges of both tokens along the boundary, latest first. At
        every moment the two pieces that touch there must not be a pair that
        merges before either of them grows. ``before`` limits the check to
        earlier merges.
        """
        a, b = first.astype(np.int64), second.astype(np.int64)
        a_until = np.broadcast_to(np.asarray(before, np.int64), a.shape).copy()
        b_until = a_until.copy()
        good = np.ones(len(a), bool)
        live = np.arange(len(a))
        while len(live):
            x, y = a[live], b[live]
            rank = self._rank_of(x, y)
            # Of equal merges the leftmost goes first: the one inside the first token.
            crosses = (rank < a_until[live]) & (rank <= b_until[live])
            good[live[crosses]] = False
            undo_a = self.rank[x] > self.rank[y]
            undo_b = ~undo_a & (self.rank[y] >= 0)
            a_until[live[undo_a]] = self.rank[x[undo_a]]
            a[live[undo_a]] = self.right[x[undo_a]]
            b_until[live[undo_b]] = self.rank[y[undo_b]]
            b[live[undo_b]] = self.left[y[undo_b]]
            live = live[(undo_a | undo_b) & ~crosses]
        return good

    def _rank_of(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        rank = self._ranks.get(first * self.size + second)
        return np.where(rank < 0, _NEVER, rank)

    def _guess(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Longest matching tokens of every word, each at its first byte (else
        -1). All words walk the tree of tokens together, byte by byte."""
        out = np.full(len(data), -1, np.int64)
        token_start, at, ends = starts.copy(), starts.copy(), ends
        node = np.zeros(len(at), np.int64)
        match, match_end = node.copy(), at.copy()
        while len(at):
            inside = at < ends
            byte = data[np.minimum(at, len(data) - 1)]
            step = np.where(inside, self._steps.get(node << 8 | byte), -1)
            on = step >= 0
            at = at + on
            node = np.where(on, step, 0)
            found = on & (self._ends[node] >= 0)
            match = np.where(found, self._ends[node], match)
            match_end = np.where(found, at, match_end)
            out[token_start[~on]] = match[~on]
            at = np.where(on, at, match_end)
            token_start = np.where(on, token_start, match_end)
            live = on | (at < ends)
            if not live.all():
                token_start, at, ends, node, match, match_end = (
                    x[live] for x in (token_start, at, ends, node, match, match_end)
                )
        return out

    def _guess_long(self, word: np.ndarray) -> np.ndarray:
        """Longest matching tokens of one long word, each at its first byte
        (else -1). The longest token from every byte is found at once; those
        that follow one another from the start are taken."""
        best, ends = np.full(len(word), -1, np.int64), np.arange(len(word))
        at, start = np.arange(len(word)), np.arange(len(word))
        node = np.zeros(len(word), np.int64)
        while len(at):
            node = self._steps.get(node << 8 | word[at])
            on = node >= 0
            at, start, node = at[on] + 1, start[on], node[on]
            found = self._ends[node] >= 0
            best[start[found]] = self._ends[node[found]]
            ends[start[found]] = at[found]
            inside = at < len(word)
            at, start, node = at[inside], start[inside], node[inside]
        taken, k, after = [], 0, ends.tolist()
        while k < len(after):
            taken.append(k)
            k = after[k]
        out = np.full(len(word), -1, np.int64)
        out[taken] = best[taken]
        return out

    def _merge_together(self, tokens: np.ndarray) -> np.ndarray:
        """Rows of byte tokens (padded with -1) after all merges; what a merge
        takes up becomes -1. Each round makes every row's next merge."""
        rows, width = tokens.shape
        out = np.full_like(tokens, -1)
        tokens = np.hstack([tokens, np.full((rows, 1), -1)])
        after = np.broadcast_to(np.arange(1, width + 2), tokens.shape).copy()
        prior = after - 2
        rank = np.full(tokens.shape, _NEVER)
        rank[:, :-1] = self._rank_of(tokens[:, :-1].ravel(), tokens[:, 1:].ravel()).reshape(rows, -1)
        rank[:, :-1][tokens[:, 1:] < 0] = _NEVER
        row_of = np.arange(rows)
        while len(tokens):
            all_rows = np.arange(len(tokens))
            k = rank.argmin(1)
            least = rank[all_rows, k]
            done = least == _NEVER
            if done.any():
                out[row_of[done]] = tokens[done, :-1]
                keep = ~done
                tokens, after, prior, rank = (x[keep] for x in (tokens, after, prior, rank))
                row_of, k, least = row_of[keep], k[keep], least[keep]
                all_rows = np.arange(len(tokens))
            gone = after[all_rows, k]
            then = after[all_rows, gone]
            tokens[all_rows, k] = self._made[least]
            tokens[all_rows, gone] = -1
            rank[all_rows, gone] = _NEVER
            after[all_rows, k] = then
            then = np.minimum(then, width)
            prior[all_rows, then] = k
            for left, right in ((k, then), (prior[all_rows, k], k)):
                x, y = tokens[all_rows, np.maximum(left, 0)], tokens[all_rows, right]
                fits = (left >= 0) & (y >= 0)
                new = np.where(fits, self._rank_of(np.where(fits, x, 0), np.where(fits, y, 0)), _NEVER)
                there = left >= 0
                rank[all_rows[there], left[there]] = new[there]
        return out

    def merge(self, word: bytes) -> list[int]:
        """The tokens of a word by its merges, lowest rank and leftmost first."""
        tokens = [self.ids[word[k : k + 1]] for k in range(len(word))]
        after = list(range(1, len(tokens) + 1))
        prior = list(range(-1, len(tokens) - 1))
        waiting = [
            (*self.merges[pair], k, pair)
            for k, pair in enumerate(zip(tokens, tokens[1:], strict=False))
            if pair in self.merges
        ]
        waiting = [(rank, k, made, pair) for rank, made, k, pair in waiting]
        heapq.heapify(waiting)
        while waiting:
            _, k, made, pair = heapq.heappop(waiting)
            n = after[k]
            if n >= len(tokens) or (tokens[k], tokens[n]) != pair:
                continue
            tokens[k], tokens[n] = made, -1
            after[k] = after[n]
            if after[k] < len(tokens):
                prior[after[k]] = k
            for left in (prior[k], k):
                right = after[left] if left >= 0 else len(tokens)
                if left >= 0 and right < len(tokens):
                    pair = (tokens[left], tokens[right])
                    if pair in self.merges:
                        rank, joined = self.merges[pair]
                        heapq.heappush(waiting, (rank, left, joined, pair))
        return [t for t in tokens if t >= 0]

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all words in a row, and each word's first place there.

        Words whose guess fails are merged exactly, those of over ``LONG_WORD``
        bytes one by one.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        limits = np.append(0, np.cumsum(lengths))
        data = np.frombuffer(b"".join(words), np.uint8)
        short = np.flatnonzero((lengths <= LONG_WORD) & (lengths > 0))
        placed = self._guess(data, limits[short], limits[short + 1]) if len(short) else np.full(len(data), -1)
        long = np.flatnonzero(lengths > LONG_WORD)
        for k in long:
            placed[limits[k] : limits[k + 1]] = self._guess_long(data[limits[k] : limits[k + 1]])
        at = np.flatnonzero(placed >= 0)
        owner = np.searchsorted(limits, at, "right") - 1
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, which = np.unique(placed[at[inner]] * self.size + placed[at[inner + 1]], return_inverse=True)
        wrong = ~self.compatible(pairs // self.size, pairs % self.size)[which]
        failed = np.unique(owner[inner[wrong]])
        for width in (8, 16, 32, LONG_WORD):
            some = failed[(lengths[failed] <= width) & (lengths[failed] > width // 2 * (width > 8))]
            if len(some):
                places = limits[some][:, None] + np.arange(width)
                real = np.arange(width) < lengths[some][:, None]
                single = np.where(real, self._singles[data[np.where(real, places, 0)]], -1)
                placed[places[real]] = self._merge_together(single)[real]
        for k in failed[lengths[failed] > LONG_WORD]:
            ids = self.merge(words[k])
            placed[limits[k] : limits[k + 1]] = -1
            placed[limits[k] : limits[k] + len(ids)] = ids
        taken = placed >= 0
        return placed[taken], np.append(0, np.cumsum(taken))[limits]

    def _learn(self, new: Iterable[str]) -> None:
        """Remember the ids of new pieces; None where a piece ends in white
        space, as its last word then depends on what follows."""
        keys, words, counts = [], [], [0]
        for piece in new:
            if piece[-1:].isspace() and piece != START:
                self._known[piece] = None
                continue
            keys.append(piece)
            if piece.isalpha():
                words.append(" " + piece)
            elif piece[0] == "\n":
                words.extend(WORDS.findall(piece.removeprefix(START)))
            else:
                words.extend(WORDS.findall(" " + piece))
            counts.append(len(words))
        ids, limits = self.encode_words([w.encode() for w in words])
        ids, limits = ids.astype("<u4").tobytes(), (4 * limits[counts]).tolist()
        self._known.update((k, ids[a:b]) for k, a, b in zip(keys, limits, limits[1:], strict=False))
        self._known_bytes += len(ids) + sum(map(len, keys))

    def _exactly(self, text: str) -> bytes:
        """Any text without special tokens, split into words as a whole."""
        words = WORDS.findall(text)
        distinct = list(set(words))
        ids, limits = self.encode_words([w.encode() for w in distinct])
        ids, limits = ids.astype("<u4").tobytes(), (4 * limits).tolist()
        known = {w: ids[a:b] for w, a, b in zip(distinct, limits, limits[1:], strict=False)}
        return b"".join(map(known.__getitem__, words))

    def _encode_plain(self, texts: list[str]) -> list[bytes]:
        """Texts are cut before single spaces and line ends. Where no other
        white space is next to it, such a place always starts a word, so the
        pieces can be encoded, and remembered, on their own."""
        if self._known_bytes + PIECE_COST * len(self._known) > KNOWN_BYTES:
            self._known, self._known_bytes = {"": None}, 0
        pieces = [text.replace("\n", " \n").split(" ") for text in texts]
        for own in pieces:
            own[0] = START + own[0]
        new = set().union(*pieces) - self._known.keys()
        self._learn(new)
        find, out = self._known.__getitem__, []
        for text, own in zip(texts, pieces, strict=True):
            ids = list(map(find, own))
            try:
                out.append(b"".join(ids))
            except TypeError:  # a piece is None
                out.append(self._exactly(text))
        for piece in new:
            if len(piece) > LONG_WORD and (ids := self._known.pop(piece)) is not None:
                self._known_bytes -= len(piece) + len(ids)
        return out

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers.

        A null text counts as empty. Names of special tokens inside a text
        give their ids, as the library does.
        """
        texts = [text or "" for text in texts]
        if self._specials is None:
            return self._encode_plain(texts)
        named = {k: self._specials.split(t) for k, t in enumerate(texts) if self._specials.search(t)}
        out = self._encode_plain(["" if k in named else t for k, t in enumerate(texts)])
        for k, parts in named.items():
            parts[::2] = self._encode_plain(parts[::2])
            parts[1::2] = [np.array([self.special[p]], "<u4").tobytes() for p in parts[1::2]]
            out[k] = b"".join(parts)
        return out

    def decode(self, ids: bytes) -> str:
        """The text of ids as ``encode`` gives them; bytes that are not UTF-8
        become replacement characters."""
        tokens = np.frombuffer(ids, "<u4").tolist()
        return b"".join(map(self.bytes.__getitem__, tokens)).decode("utf-8", "replace")


@functools.lru_cache(maxsize=1)
def encoder(vocabulary: str) -> BytePairEncoder:
    """The encoder of this process, kept between tasks with its known words."""
    return BytePairEncoder(vocabulary)


def bounded(texts: list[str | bytes | None], characters: int = 4_000_000) -> Iterator[slice]:
    """Consecutive slices of about this many characters; no text is cut."""
    first = held = 0
    for k, text in enumerate(texts):
        held += len(text or "")
        if held >= characters:
            yield slice(first, k + 1)
            first, held = k + 1, 0
    if first < len(texts):
        yield slice(first, len(texts))
