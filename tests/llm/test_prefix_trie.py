"""The conversation tree against a plain-Python one. All chat turns here are
made up for the tests."""

import hashlib
import random
import re

import pytest

from isotherm.llm.prefix_trie import conversation_trie

TURNS = "conv_id long, turn int, role string, text string, depth string"


def brute(conversations):
    """``conversations``: turns as (role, text) by id."""
    members, ends = {}, {}
    for c, turns in conversations.items():
        ends.setdefault(tuple(turns), []).append(c)
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = []
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        words = lambda n: len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) if n else 0
        digest = hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()
        out.append((
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
            sum(len(n) == len(node) + 1 for n in below), len(leaves),
            sum((len(members[n]) - 1) * words(n) for n in below), digest,
        ))
    return sorted(out, key=str)


def _random(n, seed):
    pick = random.Random(seed)
    said = ["hello there", "", "a b  c", "ünï\n code", "ok"]
    return {
        c: [(pick.choice(["user", "assistant", ""]), pick.choice(said[: 2 + c % 4])) for _ in range(pick.choice([0, 1, 2, 2, 3, 6]))]
        for c in range(n)
    }


@pytest.mark.parametrize("cells,piece", [(2_000_000, 2000), (40, 3), (1, 1)])
def test_tree_equals_brute_force(spark, cells, piece):
    conversations = _random(300, cells)
    # Many conversations with the same turns, more than one block holds.
    conversations |= {c: [("user", "same"), ("assistant", "again and again")] for c in range(1000, 1200)}
    rows = [(c, k, r, t, "x") for c, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = conversation_trie(spark.createDataFrame(rows, TURNS), ids, cells, piece).collect()
    assert sorted(map(tuple, got), key=str) == brute(conversations)


def test_odd_turns(spark):
    rows = [(5, None, None, "first", "x"), (5, 0, "user", None, "x"), (3, 0, "", "first", "x"), (None, 0, "a", "b", "x")]
    rows += [(3, 1, "user", "", "x"), (9, 0, "", "word " * 100_000, "x")]
    got = conversation_trie(spark.createDataFrame(rows, TURNS)).collect()
    want = {3: [("", "first"), ("user", "")], 5: [("", "first"), ("user", "")], 9: [("", "word " * 100_000)]}
    assert sorted(map(tuple, got), key=str) == brute(want)
    long = [(1, k, "user", str(k % 7), "x") for k in range(3000)] + [(2, k, "user", str(k % 7), "x") for k in range(2999)]
    deep = conversation_trie(spark.createDataFrame(long, TURNS)).collect()
    assert len(deep) == 3001 and max(r.saved_tokens for r in deep) == 2999


def test_no_turns_give_no_nodes(spark):
    empty = spark.createDataFrame([], TURNS)
    assert conversation_trie(empty).collect() == []
    (root,) = conversation_trie(empty, spark.createDataFrame([(4,), (2,)], "conv_id long")).collect()
    assert tuple(root)[:7] == (2, 0, None, 2, 0, 1, 0)
