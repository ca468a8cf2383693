"""The quality classifier on made-up and stored texts."""

import numpy as np
import pyarrow as pa

from isotherm.llm.queries import quality_scores
from isotherm.llm.quality_model import DIMENSIONS, FEATURES, _bags, score_quality, text_vectors, train_quality_model

ODD = [None, "", " \n", "word", "word word", "é日本 ü", "x" * 300_000, "one two three. " * 5000]


def test_vectors_are_the_mean_over_all_features():
    texts = pa.array(ODD, pa.string())
    vectors = np.random.default_rng(1).normal(size=(FEATURES + 1, DIMENSIONS))
    (bags,) = _bags(iter([pa.record_batch([texts, pa.array([1] * len(ODD), pa.int32())], names=["text", "label"])]))
    got = text_vectors(texts, vectors)
    for k, (features, counts) in enumerate(zip(bags.column(0).to_pylist(), bags.column(1).to_pylist())):
        shares = np.frombuffer(counts, "<f4")
        want = shares @ vectors[np.frombuffer(features, "<u4")] / max(shares.sum(), 1)
        assert np.allclose(got[k], want, atol=1e-6)


def test_texts_of_unseen_words_are_judged_by_their_parts(spark):
    good = [(f"the m{k}ing of a s{k}ness was here", 1) for k in range(200)]
    bad = [(f"b{k}### the{k}&&& o{k}$$$ of{k}%%%", 0) for k in range(100)]
    labelled = spark.createDataFrame([*good, *bad, (None, None), ("no label", None)], "text string, label int")
    model = train_quality_model(labelled)
    texts = [*ODD, "a new thing was here", "new### words&&&"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, label string")
    scores = {r.doc_id: r.score for r in score_quality(docs, model, ["doc_id", "label"]).collect()}
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    assert scores[0] == scores[1] == scores[2]
    assert scores[len(ODD)] > 0.7 and scores[len(ODD) + 1] < 0.3


def test_without_labels_all_score_alike(spark):
    model = train_quality_model(spark.createDataFrame([], "text string, label int"))
    docs = spark.createDataFrame([(t,) for t in ODD], "text string")
    assert {r.score for r in score_quality(docs, model, []).collect()} == {0.5}
    assert score_quality(docs.limit(0), model, ["text"]).collect() == []


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter("quality is not null")
    rows = quality_scores(spark, folder).join(labels, "doc_id").filter("held_out").collect()
    good, bad = ([r.predicted for r in rows if r.quality == q] for q in (1, 0))
    assert len(good) > 40 and sum(good) / len(good) > 0.97 and sum(bad) / len(bad) < 0.3
