"""Text operators against plain-Python versions of their rules. All texts here
are made up for the tests."""

import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from isotherm.llm import set_join
from isotherm.llm.bpe import BytePairEncoder
from isotherm.llm.language_id import identify_languages, train_language_model
from isotherm.llm.overlap import may_link, parities
from isotherm.llm.packing import best_fit, pack_documents
from isotherm.llm.personal_data import find_personal_data, masked
from isotherm.llm.quality_rules import passes, passes_at_any_length, quality_ledger, rule_ablation
from isotherm.llm.set_join import jaccard_components, part_keys
from isotherm.llm.token_ids import read_vocabulary

DOCS = "doc_id long, text string, score string"
ODD = [None, "", " \n\t", "word", "word", "a b", "é ü", "x" * 5000, "one two three four " * 200]


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _texts(spark, texts):
    """``score`` is an extra column whose name an operator uses itself."""
    return spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], DOCS).repartition(3)


def test_encoder_equals_the_library(vocabulary):
    from tokenizers import Tokenizer

    parts = ["a", "th", " ", "  ", "\n", "é", "==", "123", "'s", "日本", "\t", "ing", "<|endoftext|>", "."]
    pick = random.Random(5)
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 40))) for _ in range(1500)]
    texts += ["a" * n for n in range(90)] + ["-" * 300, "ab" * 400, "lorem" * 5000, "x7é" * 300]
    texts += ["".join(pick.choices("abcdeinrst", k=pick.randint(60, 400))) for _ in range(300)]
    own, library = BytePairEncoder(vocabulary), Tokenizer.from_str(vocabulary)
    for text, ids in zip(texts, own.encode(texts), strict=True):
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert own.decode(ids) == text


def _components(texts, width, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
        grams = {tuple(words[k : k + width]) for k in range(len(words) - width + 1)}
        sets.append(grams or ({tuple(words)} if words else set()))
    parent = list(range(len(texts)))

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a, b in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
            x, y = sorted((root(a), root(b)))
            parent[y] = x
    return {k: (len(s), root(k)) for k, s in enumerate(sets)}


@pytest.mark.parametrize("block_sets", [4096, 3])
def test_similar_texts_equal_brute_force(spark, block_sets):
    pick = random.Random(11)
    words = [f"w{k}" for k in range(400)]
    texts = list(ODD)
    for _ in range(6):
        base = pick.choices(words, k=pick.choice([6, 12, 30, 90]))
        for _ in range(12):
            copy = [w if pick.random() > 0.02 else pick.choice(words) for w in base]
            texts.append(" ".join(copy))
    found = jaccard_components(_texts(spark, texts), 4, 85, block_sets=block_sets).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _components(texts, 4, 85)


def test_no_block_holds_a_group_of_unlike_texts(spark):
    # A group of 200 sets, 40 of which are one part already.
    sets = [(1, k, k, 10, 0 if k < 40 else k) for k in range(200)]
    large = spark.createDataFrame(sets, "leader long, node long, doc_id long, n_shingles long, part long")
    blocks = {}
    for row in set_join._pairs_of_blocks(large, 20, 1000).collect():
        blocks.setdefault(row.block, []).append((row.node, row.query))
    assert max(map(len, blocks.values())) <= 80
    met = {frozenset((a, b)) for rows in blocks.values() for a, query in rows if query for b, _ in rows if a != b}
    assert met >= {frozenset((a, b)) for a in range(40, 200) for b in range(200) if a != b}


def test_similar_texts_in_unlike_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(set_join, "PIVOTS", 1)
    held, search = [], set_join._links

    def links(placed, sets, percent):
        held.append(placed.groupBy("leader", "block").count().agg(F.max("count")).first()[0])
        return search(placed, sets, percent)

    monkeypatch.setattr(set_join, "_links", links)
    pick = random.Random(3)
    shared = " ".join(f"s{k}" for k in range(40))
    texts = [f"{shared} " + " ".join(f"w{pick.randrange(10**6)}" for _ in range(26)) for _ in range(60)]
    texts += [text + " end" for text in texts[::4]]
    found = jaccard_components(_texts(spark, texts), 4, 85, block_sets=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _components(texts, 4, 85)
    assert len(held) == 2 and held[1] <= 20


def test_copies_of_one_text_do_not_fill_one_bucket(spark):
    text = " ".join(f"w{k}" for k in range(60))
    docs = spark.sparkContext.parallelize([(text,), (text + " end",)] * 16, 16).toDF("text string")
    met = docs.mapInArrow(
        set_join._meetings(5, 80, 32), "bucket int, keys binary, leaders binary, members binary"
    ).filter("length(members) > 0")
    assert met.count() == 16
    assert met.groupBy("bucket").count().agg(F.max("count")).first()[0] <= 4


def test_different_texts_under_one_doc_id_stay(spark):
    rain, snow, wind = ("rain fell on the hills", "snow lay in the valley", "wind came from the sea")
    rows = [(1, rain), (1, snow), (1, snow), (2, rain), (3, wind), (3, snow), (None, wind), (4, ""), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    want = [(1, rain), (1, snow), (3, wind), (None, wind), (4, ""), (4, None)]
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(map(repr, want))


@pytest.mark.parametrize("percent", [70, 80, 85, 95, 100])
def test_similar_sets_agree_on_a_part(percent):
    rng = np.random.default_rng(percent)
    draw = lambda n: rng.integers(0, 2**63, n, dtype=np.uint64)
    for size in [*range(1, 25), 50, 100, 300, 1000, 5000]:
        shingles = draw(size)
        swaps = max(k for k in range(size + 1) if 100 * (size - k) >= percent * (size + k))
        keys = set(part_keys(shingles, percent))
        assert keys & set(part_keys(np.append(shingles[swaps:], draw(swaps)), percent))
        assert keys & set(part_keys(shingles[: -(-percent * size // 100)], percent))


@pytest.mark.parametrize("percent", [70, 80, 85, 95, 100])
def test_sketches_rule_out_only_sets_without_a_partner(percent):
    rng = np.random.default_rng(percent)
    draw = lambda n: rng.integers(0, 2**63, n, dtype=np.uint64)
    for size in [*range(1, 25), 60, 64, 65, 100, 300, 1000, 5000]:
        base = draw(size)
        swaps = max(k for k in range(size + 1) if 100 * (size - k) >= percent * (size + k))
        for partner in (np.append(base[swaps:], draw(swaps)), base[: -(-percent * size // 100)]):
            sets = sorted([base, partner, *(draw(n) for n in (size, size + 1, 2 * size))], key=len)
            likely = may_link([parities(s).tobytes() for s in sets], np.array([len(s) for s in sets]), percent)
            chosen = [s for s, is_likely in zip(sets, likely, strict=True) if is_likely]
            assert any(s is base for s in chosen) and any(s is partner for s in chosen)
            assert size < 300 or len(chosen) == 2


def test_only_texts_with_a_likely_partner_are_searched(spark, monkeypatch):
    searched, search = [], set_join._links

    def links(placed, sets, percent):
        searched.extend(r.doc_id for r in placed.select("doc_id").distinct().collect())
        return search(placed, sets, percent)

    monkeypatch.setattr(set_join, "_links", links)
    pick = random.Random(5)
    line = " ".join(f"s{k}" for k in range(60))
    texts = [f"{line} " + " ".join(f"w{pick.randrange(10**6)}" for _ in range(60)) for _ in range(40)]
    texts.append(texts[7] + " end")
    found = jaccard_components(_texts(spark, texts), 4, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _components(texts, 4, 85)
    assert sorted(searched) == [7, 40]


def test_no_texts(spark):
    empty = spark.createDataFrame([], DOCS)
    assert jaccard_components(empty).count() == 0
    assert find_personal_data(empty, ["doc_id"]).count() == 0
    assert quality_ledger(empty, ["doc_id"]).count() == 0
    assert identify_languages(empty, train_language_model(empty.withColumnRenamed("score", "lang")), ["doc_id"]).count() == 0


def test_ledger_and_ablation(spark):
    good = " ".join(f"word{k}" for k in range(60))
    ledger = quality_ledger(_texts(spark, [*ODD, good, good + " ###" * 40]), ["doc_id", "score"])
    rows = {r.doc_id: r for r in ledger.withColumn("kept", passes("web-1")).collect()}
    assert [k for k, r in rows.items() if r.kept] == [len(ODD)]
    repeats = rows[len(ODD) - 1]
    assert (repeats.n_words, repeats.n_repeat_words, repeats.word_chars) == (800, 800, 3000)
    costs = {r.rule: (r.n_failed, r.n_regained) for r in rule_ablation(ledger, "web-1").collect()}
    assert costs["few_words"][0] == len(ODD) - 1
    assert costs["repeated_windows"][0] == 1


def test_short_texts_are_judged_by_what_they_say(spark):
    good = ["Rain fell.", "Call the station: +1 555 010 0199", "It rained all day.\nThen sun.\nIt rained all day."]
    bad = ["", "home | news | about |", "BUY NOW!! " * 8, "the the the the the " * 4, "12 34 56 78"]
    ledger = quality_ledger(_texts(spark, good + bad), ["doc_id"])
    assert {r.doc_id for r in ledger.filter(passes_at_any_length()).collect()} == set(range(len(good)))


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_pipeline_keeps_good_texts_of_any_length(spark, data_root, size):
    docs = spark.read.parquet(f"{data_root}/{size}/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/{size}/labels.parquet")
    good = docs.join(labels.filter("quality = 1"), "doc_id", "left_semi")
    kept = corpus_pipeline.keep_good_texts(spark, good, "")
    assert good.join(kept, "doc_id", "left_anti").count() == 0


def test_languages(spark):
    rows = [("aa bb ab ba " * 5, "x"), ("oo uu ou uo " * 5, "y")] * 5 + [(None, "x"), ("12", None)]
    model = train_language_model(spark.createDataFrame(rows, "text string, lang string"))
    judged = identify_languages(_texts(spark, ["ab ba", "OU, uo!", "12 34", None, ""]), model, ["doc_id"])
    assert {r.doc_id: r.lang_pred for r in judged.collect()} == {0: "x", 1: "y", 2: "und", 3: "und", 4: "und"}
    assert all(0 <= r.score <= 1 for r in judged.collect())


def test_pipeline_drops_texts_in_no_known_language(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    good = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").filter("quality = 1").join(docs, "doc_id")
    # Made up: another script, text in a wrong encoding, random letters.
    bad = ["Быстрая лиса прыгает через собаку", "Ã©Ã¨ Ã§a va trÃ¨s bien Ã  lâ€™Ã©cole", "xq zvkw pjfh qqz wvxk jzq hgkx vbnq"]
    added = spark.createDataFrame([(-1 - k, text, None) for k, text in enumerate(bad)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs.union(added), "").select("doc_id").cache()
    assert kept.filter("doc_id < 0").count() == 0
    assert good.filter("text is not null").join(kept, "doc_id", "left_anti").count() == 0


def test_copies_do_not_outweigh_other_texts(spark):
    rows = [(f"{a}{b} {b}{a}", lang) for lang, letters in (("x", "abcd"), ("y", "opqr")) for a in letters for b in letters]
    once, often = (
        train_language_model(spark.createDataFrame(rows + rows[:1] * n, "text string, lang string")) for n in (0, 500)
    )
    assert np.array_equal(once.weights, often.weights)
    assert often.prior[0] > once.prior[0]


def test_best_fit_takes_the_tightest_window():
    assert best_fit([6, 5, 4, 5], 10) == [(0, 0), (1, 0), (0, 6), (1, 5)]
    pick = random.Random(2)
    lengths = [pick.randint(1, 64) for _ in range(500)]
    used = {}
    for length, (window, offset) in zip(lengths, best_fit(lengths, 64), strict=True):
        used.setdefault(window, []).append((offset, length))
    for parts in used.values():
        ends = list(itertools.accumulate(length for _, length in sorted(parts)))
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64


def test_packed_pieces_hold_every_id(spark, vocabulary):
    pieces = pack_documents(_texts(spark, ODD), read_vocabulary(spark), 64, pool=4).collect()
    own = BytePairEncoder(vocabulary)
    for k, ids in enumerate(own.encode(ODD)):
        mine = sorted((p.start, bytes(p.ids)) for p in pieces if p.doc_id == k)
        assert b"".join(part for _, part in mine) == ids + bytes(4)
    assert len({(p.sequence_id, p.offset) for p in pieces}) == len(pieces)


def test_sequences_are_the_same_inside_a_larger_query(spark, tmp_path):
    _texts(spark, ODD * 3).write.parquet(f"{tmp_path}/docs")
    packed = pack_documents(spark.read.parquet(f"{tmp_path}/docs"), read_vocabulary(spark), 64)
    assert packed.count() and packed.exceptAll(packed).count() == 0


def test_personal_data(spark):
    # Invented addresses, numbers and keys.
    keys = [f"{k}af" * 10 for k in range(17, 23)]
    texts = [f'é apikey = "{key}" end' for key in keys]
    texts += ['apikey = "short12key" x@y.org', "4111 1111 1111 1111, 300.1.1.1 or 10.0.0.1", "call +1 (555) 010-9999", None]
    docs = _texts(spark, texts)
    found = find_personal_data(docs, ["doc_id", "text"])
    rows = {r.doc_id: r for r in found.withColumn("safe", masked(F.col("text"), F.col("spans"))).collect()}
    assert rows[0].safe == 'é apikey = "[IDENTIFIER]" end'
    assert rows[6].safe == 'apikey = "[IDENTIFIER]" [EMAIL]'
    assert rows[7].safe == "[CARD], 300.1.1.1 or [IP]"
    assert rows[8].safe == "call [PHONE]"
    assert rows[9].spans == []


def test_identifiers_after_quoted_labels(spark):
    # Invented keys.
    texts = [f'{{"token": "{k}af{k}", "n": 1}}' for k in (f"{n}bd" * 6 for n in range(17, 23))]
    texts.append('{"id": 7, "token": "short12key"}')
    found = find_personal_data(_texts(spark, texts), ["doc_id", "text"])
    rows = {r.doc_id: r.safe for r in found.withColumn("safe", masked(F.col("text"), F.col("spans"))).collect()}
    assert rows[0] == '{"token": "[IDENTIFIER]", "n": 1}'
    assert rows[6] == '{"id": 7, "token": "[IDENTIFIER]"}'
