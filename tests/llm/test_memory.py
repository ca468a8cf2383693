"""How much of a table a Python worker holds at once. All texts are made up."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from isotherm.llm import set_join
from isotherm.llm.quality_rules import quality_ledger


def test_long_texts_reach_python_in_small_batches(spark):
    docs = spark.range(40, numPartitions=1).select("id", F.repeat(F.lit("word "), 200_000).alias("text"))
    quality_ledger(docs, ["id"])

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes])], names=["n"])

    held = [r.n for r in docs.mapInArrow(sizes, "n long").collect()]
    assert sum(held) >= 40_000_000
    assert max(held) < 8_000_000


def test_parts_of_many_texts_are_grouped_in_little_memory(monkeypatch):
    monkeypatch.setattr(set_join, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    rng = np.random.default_rng(5)
    texts = [" ".join(map(str, rng.integers(0, 10**6, 1000))) for _ in range(2500)]
    batches = [pa.record_batch([pa.array(texts[k : k + 100])], names=["text"]) for k in range(0, 2500, 100)]
    tracemalloc.start()
    try:
        entries = sum(
            len(keys) // 4
            for batch in set_join._meetings(5, 80, 8)(iter(batches))
            for keys, members in zip(batch["keys"].to_pylist(), batch["members"].to_pylist(), strict=True)
            if not members
        )
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert entries > 500_000
    assert peak < 70_000_000
