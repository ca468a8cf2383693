"""Search for sets that overlap enough, over inverted lists held in memory."""

from __future__ import annotations

import numpy as np


CELLS = 250_000


def parities(elements: np.ndarray) -> np.ndarray:
    """A short sketch of a set of hashes, as bytes: whether the number of
    elements dealt to each bit is odd.

    There are 64 bits or the next power of two from the set's size on. Two
    sketches of one length differ in at most as many bits as their sets do in
    elements, and the halves of a longer one, combined by XOR, are the sketch of
    half the length.
    """
    n = max(64, 1 << (len(elements) - 1).bit_length()) if len(elements) else 64
    at = ((elements >> np.uint64(8)) & np.uint64(n - 1)).astype(np.int64)
    return np.packbits((np.bincount(at, minlength=n) & 1).astype(np.uint8), bitorder="little")


def may_link(sketches: list[bytes], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which sets may have a Jaccard similarity of ``percent``/100 with another.

    ``sketches`` are :func:`parities`, in ascending order of ``sizes``. Sets of
    sizes a and b that link differ in at most (100 - p)/(100 + p) (a + b)
    elements, so none that does is ruled out. ``percent`` is above 50: linked
    sets then have sketches of one length, or one twice as long as the other.
    """
    found = np.zeros(len(sizes), bool)
    lengths = np.array([len(s) for s in sketches])
    for length in np.unique(lengths):
        start, own, end = np.searchsorted(lengths, [length, length + 1, 2 * length + 1])
        words = np.frombuffer(b"".join(sketches[start:own]), np.uint64).reshape(own - start, -1)
        if end > own:
            double = np.frombuffer(b"".join(sketches[own:end]), np.uint64).reshape(end - own, 2, -1)
            words = np.concatenate([words, double[:, 0] ^ double[:, 1]])
        words, size, near = np.ascontiguousarray(words.T), sizes[start:end], found[start:end]
        first = 0
        while first < own - start:
            last = min(own - start, first + max(1, CELLS // words[:, first:].size))
            reach = int(np.searchsorted(size, 100 * size[last - 1] // percent, "right"))
            if not near[first:reach].all():
                differing = np.bitwise_count(words[:, first:last, None] ^ words[:, None, first:reach]).sum(0, np.int64)
                fits = (100 + percent) * differing <= (100 - percent) * (size[first:last, None] + size[first:reach])
                fits[np.arange(last - first), np.arange(last - first)] = False
                near[first:last] |= fits.any(1)
                near[first:reach] |= fits.any(0)
            first = last
    return found


def required_overlap(size: int, other: np.ndarray | int, percent: int):
    """Least intersection of sets of these sizes whose Jaccard similarity is
    ``percent``/100 or more: I >= p (a + b) / (100 + p)."""
    return -(-(percent * (size + other)) // (100 + percent))


class InvertedLists:
    """For each element, the ascending list of the sets that hold it."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], np.int64)
        values = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
        owners = np.repeat(np.arange(len(sets), dtype=np.int32), self.sizes)
        order = np.argsort(values, kind="stable")
        new = np.ones(len(values), bool)
        new[1:] = values[order][1:] != values[order][:-1]
        self.owners = owners[order]
        self.starts = np.append(np.flatnonzero(new), len(values))
        term = np.empty(len(values), np.int64)
        term[order] = np.cumsum(new) - 1
        self.terms = np.split(term, np.cumsum(self.sizes)[:-1]) if sets else []
        self.lengths = np.diff(self.starts)

    def _members(self, terms: np.ndarray) -> np.ndarray:
        """The lists of ``terms``, one after the other."""
        lengths = self.lengths[terms]
        skip = np.repeat(self.starts[terms] - np.cumsum(lengths) + lengths, lengths)
        return self.owners[skip + np.arange(len(skip))]

    def search(self, query: int, percent: int, wanted: np.ndarray) -> np.ndarray:
        """Sets with ``wanted`` that reach the required overlap with set
        ``query``.

        A match occurs in at least T of the query's lists. All but the T - 1
        longest lists are merged first, and whatever matches must turn up
        there; the long lists are then searched for those candidates alone by
        bisection, or merged too where that reads less.
        """
        size = int(self.sizes[query])
        terms = self.terms[query]
        terms = terms[np.argsort(self.lengths[terms], kind="stable")]
        least = -(-percent * size // 100)
        short, long = terms[: size - least + 1], terms[size - least + 1 :]
        found, counts = np.unique(self._members(short), return_counts=True)
        fits = wanted[found] & (found != query)
        fits &= 100 * self.sizes[found] >= percent * size
        fits &= percent * self.sizes[found] <= 100 * size
        found, counts = found[fits], counts[fits]
        if not len(found):
            return found
        if len(found) * len(long) * 8 < self.lengths[long].sum():
            for term in long:
                entries = self.owners[self.starts[term] : self.starts[term + 1]]
                at = np.minimum(np.searchsorted(entries, found), len(entries) - 1)
                counts = counts + (entries[at] == found)
        else:
            counts = counts + np.bincount(self._members(long), minlength=len(self.sizes))[found]
        return found[counts >= required_overlap(size, self.sizes[found], percent)]


def link_sets(
    sets: list[np.ndarray], percent: int, queries: np.ndarray, parts: np.ndarray
) -> np.ndarray:
    """Parts after joining those that a link connects.

    ``parts`` gives each set's part, as the index of one of its sets. Only the
    sets marked in ``queries`` are searched with, against all sets of other
    parts; a link inside a part would change nothing and is not looked for. Of
    two queries the later one searches for the earlier.
    """
    lists = InvertedLists(sets)
    parts = parts.copy()
    for query in np.flatnonzero(queries):
        wanted = parts != parts[query]
        wanted[query:] &= ~queries[query:]
        if not wanted.any():
            continue
        matches = lists.search(query, percent, wanted)
        if len(matches):
            joined = np.unique(np.append(parts[matches], parts[query]))
            parts[np.isin(parts, joined)] = joined[0]
    return parts
