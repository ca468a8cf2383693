"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; every stage
but the last returns the columns of ``docs``. ``run`` stores each stage's
result and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm.language_id import UNKNOWN, identify_languages, train_language_model
from isotherm.llm.packing import pack_documents
from isotherm.llm.personal_data import find_personal_data, masked
from isotherm.llm.quality_rules import passes_at_any_length, quality_ledger
from isotherm.llm.set_join import one_of_each_component
from isotherm.llm.tables import read_table, restored, set_apart, stored
from isotherm.llm.token_ids import read_vocabulary


#: How much less likely a text's n-grams may be than usual in its language, in
#: natural logarithms. Labelled good texts stay below 3, garbled ones exceed 3.5.
MAX_SURPRISE = 3.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without a letter, those that no language claims with a
    probability of one half, and those whose n-grams are foreign to all."""
    model = train_language_model(docs)
    rows = set_apart(docs, ["text"])
    judged = identify_languages(rows, model, rows.columns[1:], MAX_SURPRISE)
    kept = judged.filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= 0.5))
    return restored(kept, docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that fail a quality rule; being short is no fault."""
    rows = set_apart(docs, ["text"])
    return restored(quality_ledger(rows, rows.columns[1:]).filter(passes_at_any_length()), docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of texts that are at least 80% alike in 5-word n-grams, directly or
    through others, keep the one with the least doc_id. Rows without a doc_id
    stay, and so do different texts that share one."""
    return one_of_each_component(docs, width=5, percent=80)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    rows = set_apart(docs, ["text"])
    found = find_personal_data(rows, rows.columns)
    found = found.withColumn("text", masked(F.col("text"), F.col("spans")))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return restored(found, docs.columns, changed)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in sequences of 1,024."""
    return pack_documents(docs, read_vocabulary(spark), 1024)


STAGES = [
    ("languages", keep_known_languages),
    ("quality", keep_good_texts),
    ("near duplicates", keep_one_of_similar),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``, the last one's result."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
