"""Self-join of texts by the Jaccard similarity of their word n-grams.

Two texts link when the sets of their word n-grams have a Jaccard similarity
of at least ``percent``/100, computed exactly. The join returns each text's
component under these links, which no cap, sample or cut-off limits:

1. Texts with equal sets form one class; from here on a class counts once.
2. Each class's set is dealt into so many parts (by hash) that two similar
   sets must agree on a whole part. Classes that agree on a part meet in a
   group, so a line that many texts share does not bring them together unless
   the rest of a part agrees too.
3. Short sketches of the sets tell which of a group are too unlike all others
   in it to link with any (``overlap.may_link``). These leave the group, so that
   only the sets of the rest are sent to the search.
4. Groups that overlap are joined if they fit one block. Inside each a search
   over inverted lists finds the sets that reach the required overlap
   (``overlap.InvertedLists``).
5. Links form components; every text gets the component of its class.

Large groups are split into blocks that share a few pivot sets. What the
pivots leave apart from a group's main component is split into blocks as well,
and each of these is searched for in every other block of the group, two blocks
at a time. So nothing is lost and no search holds a whole group.

N-grams are compared by 48 bits of a hash. Two different ones within a pair of
texts share them with a chance of 1 in 2.8e14 for each pair of n-grams, which
could move a similarity by one n-gram.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.llm.components import components
from isotherm.llm.overlap import link_sets, may_link, parities
from isotherm.llm.tables import bound_batches, restored, set_apart, shuffle_partitions, stored
from isotherm.llm.words import mix, shingle_sets

BLOCK_SETS = 4096
BLOCK_SHINGLES = 4_000_000
PIVOTS = 32
UNIT_KEYS = 2_000_000
BUCKETS_PER_PARTITION = 4
NAME_BYTES = 5
SKETCHED_SETS = 1 << 15
MARKS = 1 << 26
MARK_CHUNK = 8 * 4096
_BAND_GROWTH = 1.6
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _set_name(shingles: np.ndarray) -> np.uint64:
    total = mix(shingles ^ _SPREAD).sum(dtype=np.uint64)
    return mix(np.array([total + np.uint64(len(shingles))], np.uint64))[0]


def _band_limits() -> np.ndarray:
    limits = [1]
    while limits[-1] < 2**40:
        limits.append(max(limits[-1] + 1, int(limits[-1] * _BAND_GROWTH)))
    return np.array(limits)


BANDS = _band_limits()
LEAST_PERCENT = 70


@functools.cache
def _parts_of_band(band: int, percent: int) -> tuple[int, int]:
    """(number of parts, most parts in which linked sets differ) of a band.

    There are as many parts as it takes for the smallest set that meets others
    in this band to fill more of them than can differ: m shingles fill about
    n (1 - exp(-m/n)) of n parts.
    """
    differing = int(2 * (BANDS[band + 1] - 1) * (100 - percent) // (100 + percent))
    smallest = -(-percent * int(BANDS[band]) // 100)
    wanted = min(differing + math.sqrt(differing) / 2, (differing + smallest) / 2)
    n_parts = differing + 1
    while differing and n_parts * -math.expm1(-smallest / n_parts) < wanted:
        n_parts += 1 + n_parts // 50
    return n_parts, differing


def part_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the parts on which a similar set must agree at least once.

    Sets that link differ in at most (100 - p)/(100 + p) of their summed
    sizes, so with more parts than that one part is equal in both. Sizes fall
    into bands with one number of parts each; a set that can link into the
    next band also gives that band's parts. Empty parts give no key. A set
    with more empty parts than there are to spare is dealt again by another
    hash, until few enough are empty; its partner either does the same or
    has enough full parts already.
    """
    size = len(shingles)
    band = int(np.searchsorted(BANDS, size, "right")) - 1
    keys = []
    for b in (band, band + 1):
        if b > band and 100 * size < percent * BANDS[b]:
            break
        n_parts, differing = _parts_of_band(b, percent)
        for deal in itertools.count():
            hashes = mix(shingles + np.uint64(1_000_003 * deal + b))
            parts = ((hashes >> np.uint64(32)) * np.uint64(n_parts)) >> np.uint64(32)
            sums = np.zeros(n_parts, np.uint64)
            np.add.at(sums, parts.astype(np.int64), hashes * _SPREAD)
            full = np.flatnonzero(sums)
            tagged = full.astype(np.uint64) + np.uint64((b * 64 + deal % 64 + 1) << 40)
            keys.append(mix(sums[full] ^ mix(tagged)))
            if len(full) > differing:
                break
    return np.concatenate(keys)


def _describe(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.zeros(len(batch), np.int64)
            names = np.zeros(len(batch), np.uint64)
            sketches = [b""] * len(batch)
            for row, shingles in shingle_sets(batch.column(1), width):
                sizes[row] = len(shingles)
                names[row] = _set_name(shingles) if len(shingles) else 0
                sketches[row] = parities(shingles).tobytes()
            named = pa.array(names.view(np.int64), mask=sizes == 0)
            yield pa.record_batch(
                [batch.column(0), batch.column(2), pa.array(sizes), named, pa.array(sketches, pa.binary())],
                names=["doc_id", "text_hash", "n_shingles", "node", "sketch"],
            )

    return run


def _short(names: np.ndarray) -> np.ndarray:
    """Set names cut to NAME_BYTES. Sets that share a short name are only
    compared more often than needed, as every match is searched for exactly."""
    return names & np.int64((1 << (8 * NAME_BYTES)) - 1)


def _packed_names(names: np.ndarray) -> bytes:
    return names.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :NAME_BYTES].tobytes()


def _unpacked_names(names: bytes) -> np.ndarray:
    out = np.zeros((len(names) // NAME_BYTES, 8), np.uint8)
    out[:, :NAME_BYTES] = np.frombuffer(names, np.uint8).reshape(-1, NAME_BYTES)
    return out.view("<i8").ravel()


def _meetings(
    width: int, percent: int, buckets: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Part keys packed by bucket.

    Within its bucket 32 bits of a key tell it apart. Of the sets that share a
    key in one unit of work only the least goes on as their leader, so a key
    never has more entries than there are units; the others are told to follow
    it (``members``). Those of one unit go to one bucket, drawn by task and
    unit, whatever texts the unit holds.
    """

    def packed(found: list[np.ndarray], names: list[int], unit: int) -> Iterator[pa.RecordBatch]:
        # Sets stand by ascending name, so a stable sort keeps that order within a key.
        lengths = np.array([len(k) for k in found])
        names, place = np.unique(np.array(names, np.int64), return_inverse=True)
        order = np.argsort(place, kind="stable")
        nodes = np.repeat(place[order].astype(np.int32), lengths[order])
        keys = np.concatenate([found[k] for k in order])
        found.clear()
        bucket = keys >> np.uint64(40)
        bucket *= np.uint64(buckets)
        bucket >>= np.uint64(24)
        bucket <<= np.uint64(32)
        keys &= np.uint64(0xFFFFFFFF)
        keys |= bucket
        del bucket
        order = np.argsort(keys, kind="stable")
        keys, nodes = keys[order], nodes[order]
        del order
        fresh = np.ones(len(keys), bool)
        fresh[1:] = (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])
        if not fresh.all():
            keys, nodes = keys[fresh], nodes[fresh]
        fresh[1 : len(keys)] = keys[1:] != keys[:-1]
        starts = np.flatnonzero(fresh[: len(keys)])
        lengths = np.diff(np.append(starts, len(keys)))
        several = lengths > 1
        shared = np.repeat(several, lengths)
        followed = np.repeat(nodes[starts[several]], lengths[several])
        members = keys[shared].tobytes(), _packed_names(names[followed]), _packed_names(names[nodes[shared]])
        keys, nodes = keys[starts], nodes[starts]
        # The keys are sorted, so each bucket is one run of them.
        cuts = np.searchsorted(keys, np.arange(buckets + 1, dtype=np.uint64) << np.uint64(32))
        rows = [
            (b, keys[x:y].astype("<u4").tobytes(), _packed_names(names[nodes[x:y]]), b"")
            for b, (x, y) in enumerate(itertools.pairwise(cuts))
            if y > x
        ]
        if several.any():
            rows.append((int(mix(np.array([unit], np.uint64))[0] % np.uint64(buckets)), *members))
        columns = list(zip(*rows, strict=True))
        yield pa.record_batch(
            [pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])],
            names=["bucket", "keys", "leaders", "members"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, names, held, unit = [], [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            for _, shingles in shingle_sets(batch.column(0), width):
                if not len(shingles):
                    continue
                found = part_keys(shingles, percent)
                keys.append(found)
                names.append(_short(_set_name(shingles).view(np.int64)))
                held += len(found)
                if held >= UNIT_KEYS:
                    yield from packed(keys, names, unit)
                    keys, names, held, unit = [], [], 0, unit + 1
        if held:
            yield from packed(keys, names, unit)

    return run


def _leaders(table: pa.Table) -> pa.Table:
    """Of one bucket: the keys that several leaders share, each with its least
    leader, and the members as they came (``leader`` says whom they follow)."""
    keys, leaders = [], []
    out_keys, out_groups, out_nodes, out_member = [], [], [], []
    columns = (table[c].to_pylist() for c in ("bucket", "keys", "leaders", "members"))
    for bucket, k, g, m in zip(*columns, strict=True):
        g = _unpacked_names(g)
        if m:
            out_keys.append(np.frombuffer(k, np.uint64))
            out_groups.append(g)
            out_nodes.append(_unpacked_names(m))
            out_member.append(np.ones(len(g), bool))
        else:
            keys.append(np.frombuffer(k, "<u4").astype(np.uint64) | np.uint64(bucket << 32))
            leaders.append(g)
    if keys:
        k, g = np.concatenate(keys), np.concatenate(leaders)
        order = np.lexsort((g, k))
        k, g = k[order], g[order]
        starts = np.flatnonzero(np.append(True, k[1:] != k[:-1]))
        lengths = np.diff(np.append(starts, len(k)))
        least, most = np.repeat(g[starts], lengths), np.repeat(g[starts + lengths - 1], lengths)
        shared = least != most
        out_keys.append(k[shared])
        out_groups.append(least[shared])
        out_nodes.append(g[shared])
        out_member.append(np.zeros(int(shared.sum()), bool))
    return pa.table(
        {
            "key": _signed(np.concatenate(out_keys)),
            "leader": pa.array(np.concatenate(out_groups)),
            "name": pa.array(np.concatenate(out_nodes)),
            "follows": pa.array(np.concatenate(out_member)),
        }
    )


def _likely_members(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Members of each group that may link with another one in it.

    Rows are (leader, name, node, doc_id, n_shingles, sketch), those of a leader
    together and by ascending size. A group of more than SKETCHED_SETS stays
    whole, which leaves more to the search.
    """

    def chosen(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, group in itertools.groupby(rows, key=lambda r: r[0]):
            head = list(itertools.islice(group, SKETCHED_SETS + 1))
            if len(head) > SKETCHED_SETS:
                yield from itertools.chain(head, group)
            elif len(head) > 1:
                likely = may_link([r[5] for r in head], np.array([r[4] for r in head], np.int64), percent)
                yield from itertools.compress(head, likely)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chosen(
            row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True)
        )
        while part := list(itertools.islice(rows, 10_000)):
            columns = list(zip(*part, strict=True))[:5]
            yield pa.record_batch(
                [pa.array(c, pa.int64()) for c in columns], names=["leader", "name", "node", "doc_id", "n_shingles"]
            )

    return run


def _merged_groups(members: DataFrame, block_sets: int, block_shingles: int) -> DataFrame:
    """``members`` with groups joined to those they overlap with most, so that
    fewer sets are searched, and shipped, several times.

    ``members`` has leader, name, node, doc_id and n_shingles. Each set names
    the least group that holds it, and a group joins the one that most of its
    n-grams name. Joined groups that would not fit one block stay apart.
    """
    least = members.groupBy("name").agg(F.min("leader").alias("joined"))
    votes = members.join(least, "name").groupBy("leader", "joined").agg(F.sum("n_shingles").alias("n"))
    choice = votes.groupBy("leader").agg(F.max_by("joined", F.struct("n", "joined")).alias("joined"))
    found = members.join(choice, "leader").drop("name")
    once = found.drop("leader").distinct()
    fits = (F.count("*") <= block_sets) & (F.sum("n_shingles") <= block_shingles)
    sizes = once.groupBy("joined").agg(fits.alias("fits"))
    columns = ["leader", "node", "doc_id", "n_shingles"]
    small = once.join(sizes.filter("fits"), "joined").withColumnRenamed("joined", "leader")
    # Groups that stay apart keep their names, which may be those of joined ones.
    apart = found.join(sizes.filter("not fits"), "joined").withColumn("leader", -1 - F.col("leader"))
    return small.select(columns).union(apart.select(columns))


def _mark() -> Column:
    """The place of a row's doc_id in a table of MARKS bits."""
    return F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(MARKS))


def _mark_chunks(doc_ids: DataFrame) -> DataFrame:
    """A table of MARKS bits in which each doc_id is marked, in chunks of
    MARK_CHUNK. Its size is fixed, so it can go to every task whatever the
    number of rows."""
    return doc_ids.groupBy(F.floor(_mark() / MARK_CHUNK).alias("chunk")).agg(
        F.bitmap_construct_agg(_mark() % MARK_CHUNK).alias("bits")
    )


def _marks(doc_ids: DataFrame) -> np.ndarray:
    """The table of ``_mark_chunks`` as one array of bytes."""
    table = np.zeros((MARKS // MARK_CHUNK, MARK_CHUNK // 8), np.uint8)
    for row in _mark_chunks(doc_ids).collect():
        table[row["chunk"]] = np.frombuffer(row["bits"], np.uint8)
    return table.ravel()


def _marked_sets(
    width: int, marks
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The sets of marked rows, each n-gram in the low 48 bits of its hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = marks.value
        for batch in batches:
            mark = batch.column(2).to_numpy(zero_copy_only=False)
            chosen = np.flatnonzero(table[mark >> 3] >> (mark & 7).astype(np.uint8) & 1)
            names, sets = [], []
            for _, shingles in shingle_sets(batch.column(1).take(pa.array(chosen)), width):
                names.append(int(_set_name(shingles).view(np.int64)) if len(shingles) else None)
                sets.append(shingles.view(np.uint8).reshape(-1, 8)[:, :6].tobytes())
            yield pa.record_batch(
                [batch.column(0).take(pa.array(chosen)), pa.array(names, pa.int64()), pa.array(sets, pa.binary())],
                names=["doc_id", "node", "shingles"],
            )

    return run


def _unpacked(shingles: bytes) -> np.ndarray:
    out = np.zeros((len(shingles) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(shingles, np.uint8).reshape(-1, 6)
    return out.view(np.uint64).ravel()


def _search_blocks(
    percent: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links inside each (leader, block), rows of which arrive together."""

    def linked(rows: list[tuple]) -> list[tuple[int, int]]:
        nodes = np.array([r[2] for r in rows], np.int64)
        known = np.array([r[3] if r[3] is not None else r[2] for r in rows], np.int64)
        _, first, part = np.unique(known, return_index=True, return_inverse=True)
        before = first[part]
        after = link_sets(
            [_unpacked(r[5]) for r in rows],
            percent,
            np.array([r[4] for r in rows], bool),
            before,
        )
        moved = np.flatnonzero(after != before)
        return list(zip(nodes[moved].tolist(), nodes[after[moved]].tolist(), strict=True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True)
        )
        links: list[tuple[int, int]] = []
        for _, group in itertools.groupby(rows, key=lambda r: r[:2]):
            group = list(group)
            if len(group) > 1:
                links.extend(linked(group))
            if len(links) > 100_000:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*links, strict=True)], names=["a", "b"])
                links = []
        if links:
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*links, strict=True)], names=["a", "b"])

    return run


def _links(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Search every block of ``placed`` (leader, block, node, doc_id, part,
    query)."""
    n = shuffle_partitions(placed.sparkSession)
    rows = placed.join(sets, ["node", "doc_id"]).select("leader", "block", "node", "part", "query", "shingles")
    return (
        rows.repartition(n, "leader", "block")
        .sortWithinPartitions("leader", "block", "node")
        .mapInArrow(_search_blocks(percent), "a long, b long")
    )


def _n_blocks(chosen: Column, block_sets: int, block_shingles: int) -> Column:
    """Blocks that the chosen sets of a group fill."""
    sets, shingles = F.count(F.when(chosen, 1)), F.sum(F.when(chosen, F.col("n_shingles")).otherwise(0))
    return F.ceil(F.greatest(sets / block_sets, shingles / block_shingles))


def _pairs_of_blocks(large: DataFrame, block_sets: int, block_shingles: int) -> DataFrame:
    """Blocks in which every set apart from its group's main part meets all
    other sets of the group.

    ``large`` has leader, node, doc_id, n_shingles and part. With A blocks of
    sets apart and M of the main part, each of the A is searched for in the M
    and in those of the A before it. Groups with nothing apart have no blocks.
    """
    main = (
        large.groupBy("leader", "part")
        .count()
        .groupBy("leader")
        .agg(F.max(F.struct("count", "part"))["part"].alias("main"))
    )
    sided = large.join(main, "leader").withColumn("apart", F.col("part") != F.col("main"))
    sizes = sided.groupBy("leader").agg(
        _n_blocks(F.col("apart"), block_sets, block_shingles).alias("n_apart"),
        _n_blocks(~F.col("apart"), block_sets, block_shingles).alias("n_main"),
    )
    own = F.pmod(F.xxhash64("node"), F.when(F.col("apart"), F.col("n_apart")).otherwise(F.col("n_main")))
    sided = sided.join(sizes.filter("n_apart > 0"), "leader").withColumn("own", own)
    # Block q * (n_main + n_apart) + t searches for the q-th block apart in the
    # t-th of all, those of the main part first.
    places = F.expr(
        """
        CASE WHEN NOT apart THEN
            transform(sequence(0L, n_apart - 1), q -> struct(q * (n_main + n_apart) + own AS block, false AS query))
        ELSE concat(
            transform(
                sequence(0L, n_main + own - 1),
                t -> struct(own * (n_main + n_apart) + t AS block, true AS query)
            ),
            transform(
                filter(sequence(0L, n_apart - 1), q -> q > own),
                q -> struct(q * (n_main + n_apart) + n_main + own AS block, false AS query)
            )
        ) END
        """
    )
    return sided.select("leader", F.inline(places), "node", "doc_id", "part")


def jaccard_components(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    block_sets: int = BLOCK_SETS,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs``.

    ``docs`` has ``doc_id`` (an integer) and ``text``; other columns are
    ignored. ``component_id`` is the least doc_id that links reach. A text
    without words, or a null text, has size 0 and is its own component. A text
    with fewer than ``width`` words has its word sequence as its one n-gram.
    Words are compared with A-Z lower-cased. Every row is a text of its own;
    those that repeat a doc_id share its name. Rows without a doc_id come back
    with a null one, are no links between others and name no component. An
    empty table gives an empty result.

    A group of similar texts is searched in blocks of about ``block_sets``
    texts or ``block_shingles`` n-grams, which bounds a task's memory and does
    not change the result. ``percent`` is at least 70: below that, similar sets
    need not agree on any part.
    """
    found = _text_components(docs, width, percent, block_sets, block_shingles)
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_component(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of every component of ``jaccard_components``: that
    with the least doc_id.

    Different texts under one doc_id are told apart. Rows without a doc_id all
    stay; of rows without words that repeat doc_id and text, one does.
    """
    found = _text_components(docs, width, percent, BLOCK_SETS, BLOCK_SHINGLES).filter("doc_id is not null")
    found = stored(found.select("doc_id", "text_hash", "component"), "components")
    least = (
        found.filter("component is not null")
        .groupBy("component")
        .agg(F.min(F.struct("doc_id", "text_hash")).alias("least"))
        .select("least.*")
        .union(found.filter("component is null").select("doc_id", "text_hash").distinct())
    )
    # Most texts are the only row of their key and stay. They are told by a table
    # of marks and never shuffled; only the others are compared by key.
    single = found.groupBy("doc_id", "text_hash").agg((F.count("*") == 1).alias("single")).filter("single")
    stays = single.join(least, ["doc_id", "text_hash"], "left_semi")
    doubtful = stored(_mark_chunks(found.join(stays, ["doc_id", "text_hash"], "left_anti")), "marks")
    hashed = set_apart(docs, ["doc_id", F.xxhash64(F.col("text").cast("string")).alias("text_hash")])
    byte = F.expr("substring(bits, cast(place div 8 as int) + 1, 1)")
    marked = F.getbit(F.conv(F.hex(byte), 16, 10).cast("long"), (F.col("place") % 8).cast("int")) == 1
    told = (
        hashed.withColumns({"chunk": F.floor(_mark() / MARK_CHUNK), "place": _mark() % MARK_CHUNK})
        .join(F.broadcast(doubtful), "chunk", "left")
        .withColumn("doubtful", F.col("doc_id").isNotNull() & F.coalesce(marked, F.lit(False)))
        .drop("chunk", "place", "bits")
    )
    kept = told.filter("doubtful").join(least, ["doc_id", "text_hash"], "left_semi")
    kept = kept.dropDuplicates(["doc_id", "text_hash"])
    return restored(told.filter("not doubtful"), docs.columns).union(restored(kept, docs.columns))


def _text_components(
    docs: DataFrame, width: int, percent: int, block_sets: int, block_shingles: int
) -> DataFrame:
    """(doc_id, text_hash, n_shingles, component, component_id) of every row.
    ``component`` tells components apart even if they share a doc_id; both are
    null for a text without words."""
    if not LEAST_PERCENT <= percent <= 100:
        raise ValueError(f"percent must lie between {LEAST_PERCENT} and 100")
    spark = docs.sparkSession
    bound_batches(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = stored(
        docs.select("*", F.xxhash64("text")).mapInArrow(
            _describe(width), "doc_id long, text_hash long, n_shingles long, node long, sketch binary"
        ),
        "sets",
    )
    buckets = BUCKETS_PER_PARTITION * shuffle_partitions(spark)
    meetings = stored(
        docs.select("text")
        .mapInArrow(
            _meetings(width, percent, buckets),
            "bucket int, keys binary, leaders binary, members binary",
        )
        .groupBy("bucket")
        .applyInArrow(_leaders, "key long, leader long, name long, follows boolean"),
        "meetings",
    )
    across = meetings.filter("not follows")
    least = across.select("key", F.col("leader").alias("first")).distinct()
    members = (
        meetings.filter("follows")
        .join(least, "key", "left")
        .select(F.coalesce("first", "leader").alias("leader"), "name")
        .union(across.select("leader", "name"))
        .distinct()
    )
    classes = described.filter("node is not null and doc_id is not null").groupBy("node").agg(
        F.min(F.struct("doc_id", "n_shingles")).alias("least"), F.first("sketch").alias("sketch")
    )
    name = F.col("node").bitwiseAND(F.lit((1 << (8 * NAME_BYTES)) - 1))
    members = stored(
        members.join(classes.withColumn("name", name), "name")
        .select("leader", "name", "node", "least.doc_id", "least.n_shingles", "sketch")
        .repartition(shuffle_partitions(spark), "leader")
        .sortWithinPartitions("leader", "n_shingles")
        .mapInArrow(_likely_members(percent), "leader long, name long, node long, doc_id long, n_shingles long"),
        "members",
    )
    members = stored(_merged_groups(members, block_sets, block_shingles), "groups")
    marks = spark.sparkContext.broadcast(_marks(members))
    # Not stored, as the sets take as much room as the texts. Only groups of
    # several blocks need them a second time.
    sets = docs.select("doc_id", "text", _mark()).mapInArrow(
        _marked_sets(width, marks), "doc_id long, node long, shingles binary"
    )
    blocks = members.groupBy("leader").agg(
        F.count("*").alias("n"),
        F.ceil(
            F.greatest(F.count("*") / block_sets, F.sum("n_shingles") / block_shingles)
        ).alias("n_blocks"),
    )
    placed = members.join(blocks, "leader").withColumn("own", F.pmod(F.xxhash64("node"), "n_blocks"))
    pivot = F.pmod(F.xxhash64("node", F.lit(1)), F.col("n")) < PIVOTS
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)
    first = placed.select(
        "leader",
        F.explode(F.when(pivot, everywhere).otherwise(F.array("own"))).alias("block"),
        "node",
        "doc_id",
        F.lit(None).cast("long").alias("part"),
        F.lit(True).alias("query"),
    )
    links = stored(_links(first, sets, percent), "links")
    parts = components(links)
    large = placed.filter("n_blocks > 1")
    if not large.isEmpty():
        large = stored(
            large.join(parts, "node", "left").withColumn(
                "part", F.coalesce("component", "node")
            ),
            "large",
        )
        second = _pairs_of_blocks(large, block_sets, block_shingles)
        parts = components(links.union(_links(second, sets, percent)).union(large.select("node", "part")))
    classes = classes.select("node", F.col("least.doc_id").alias("first_doc")).join(parts, "node", "left")
    named = classes.withColumn("component", F.coalesce("component", "node"))
    least_doc = named.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = named.join(least_doc, "component").select("node", "component", "component_id")
    return described.join(named, "node", "left").select(
        "doc_id", "text_hash", "n_shingles", "component", "component_id"
    )
