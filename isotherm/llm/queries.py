"""Runnable jobs of this package, each taking (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm.alignment import align_tokenizers, read_tokenizers
from isotherm.llm.language_id import identify_languages, train_language_model
from isotherm.llm.packing import pack_documents
from isotherm.llm.personal_data import IDENTIFIER, KINDS, find_personal_data, spans_text
from isotherm.llm.quality_model import SAMPLE, score_quality, train_quality_model
from isotherm.llm.quality_rules import passes, quality_ledger
from isotherm.llm.set_join import jaccard_components
from isotherm.llm.tables import read_table
from isotherm.llm.token_ids import encode_and_decode, read_vocabulary
from isotherm.llm.token_store import read_token_index, write_token_files
from isotherm.llm.url_rules import ALLOW, BLOCK, judge_urls
from isotherm.llm.vector_search import fit_index, nearest_neighbours, usable_vectors
from isotherm.llm.web_archive import read_archives, write_archives


def similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose sets of 4-word shingles are at least 85% alike, as
    components: doc_id, n_shingles, component_id."""
    return jaccard_components(read_table(spark, data_dir, "documents"), width=4, percent=85)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token count, and digests of its ids and of the text
    that they decode to."""
    docs = read_table(spark, data_dir, "documents")
    return encode_and_decode(docs, read_vocabulary(spark)).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1,024 ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), read_vocabulary(spark), 1024)
    return pieces.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' ids to token files and report what reading them
    back gives: place, length and checksum of each document."""
    files = write_token_files(read_table(spark, data_dir, "documents"), read_vocabulary(spark))
    return read_token_index(files)


def _held_out() -> Column:
    """One document in five, by its id; models learn from the others."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learnt from the labels of
    four fifths of the documents; ``held_out`` marks the others."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", _held_out())
    labels = read_table(spark, data_dir, "labels").filter(~_held_out()).filter("quality is not null")
    # A bounded choice, so the texts need no shuffle to meet their labels.
    chosen = labels.select("doc_id", F.col("quality").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id")
    model = train_quality_model(docs.join(F.broadcast(chosen.limit(SAMPLE)), "doc_id"))
    scored = score_quality(docs, model, ["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from four fifths of them.

    ``held_out`` marks the fifth whose labels the model has not seen.
    """
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", _held_out())
    model = train_language_model(docs.filter("not held_out"))
    return identify_languages(docs, model, ["doc_id", "held_out"])


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measurements, failed rules and verdict."""
    ledger = quality_ledger(read_table(spark, data_dir, "documents"), ["doc_id"])
    return ledger.withColumns({"base_failed": ~passes("base-1"), "kept": passes("base-1") & passes("web-1")})


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector."""
    vectors = usable_vectors(read_table(spark, data_dir, "embeddings"))
    return nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), fit_index(vectors), k=5)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and report the records read back."""
    records = read_archives(write_archives(read_table(spark, data_dir, "pages")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


#: Verdicts by host and beginning of the path.
SITE_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each page, judged by its URL alone."""
    return judge_urls(read_table(spark, data_dir, "pages"), SITE_RULES)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much personal data each document holds, and where."""
    found = find_personal_data(read_table(spark, data_dir, "documents"), ["doc_id"])
    number = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")
    shaped = F.filter("spans", lambda x: x["kind"] != IDENTIFIER)
    return found.select(
        "doc_id",
        *[number(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(spans_text(shaped), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"),
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document."""
    return align_tokenizers(read_table(spark, data_dir, "documents"), read_tokenizers(spark), ["doc_id"])
