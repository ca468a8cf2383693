"""Callers' columns and repeated rows. All texts here are made up."""

import numpy as np
import pytest

import corpus_pipeline
from isotherm.llm.vector_search import fit_index, nearest_neighbours, usable_vectors

CLASHES = ["score", "lang_pred", "n_words", "failures", "text_hash", "spans", "row", "component"]


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1], ids=[n for n, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_give_callers_columns_back(spark, name, stage):
    words = "the river was calm and people walked along its green banks while talking about weather".split()
    rng = np.random.default_rng(4)
    rows = [(k, " ".join(rng.permutation(words * 5)) + ".", "en", *(f"{c} {k}" for c in CLASHES)) for k in range(40)]
    schema = "doc_id long, text string, lang string, " + ", ".join(f"{c} string" for c in CLASHES)
    docs = spark.createDataFrame(rows, schema)
    kept = stage(spark, docs, "")
    assert kept.columns == docs.columns
    found = kept.collect()
    assert found
    for r in found:
        assert [r[c] for c in CLASHES] == [f"{c} {r.doc_id}" for c in CLASHES]
    assert stage(spark, docs.limit(0), "").collect() == []


def test_repeated_vectors_give_no_doubles(spark):
    draw = np.random.default_rng(2)
    rows = [(k, draw.normal(size=16).tolist()) for k in range(300)]
    table = spark.createDataFrame(rows + rows[:150] * 3, "vec_id long, embedding array<double>")
    vectors = usable_vectors(table)
    found = nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), fit_index(vectors), k=5).collect()
    exact = np.array([v for _, v in rows])
    unit = exact / np.linalg.norm(exact, axis=1)[:, None]
    hits = 0
    for query in range(0, 300, 50):
        mine = [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query]
        assert len(mine) == len(set(mine)) == 5
        order = np.argsort(-(unit @ unit[query]))
        hits += len(set(mine) & set(order[order != query][:5].tolist()))
    assert hits >= 27
    none = vectors.limit(0)
    assert nearest_neighbours(none, none, fit_index(none)).collect() == []
