"""Judging URLs by curated rules, and by rules mined from labelled URLs.

Curated rules name a host and the beginning of a path. URLs that none of them
fits are judged by association rules: FP-growth finds combinations of URL
tokens that come with one verdict in labelled URLs, and those with enough
support and confidence are looked up by their tokens.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: str) -> Column:
    """What follows the first ``://``, A-Z lower-cased; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: str) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def curated_rule(rules: dict[str, str], host: str = "host", path: str = "path") -> Column:
    """The longest fitting rule, or null.

    ``rules`` gives a verdict for each ``host/path``; a rule fits its host and
    all subdomains where the path starts with the rule's.
    """
    fitting = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, begin = rule.partition("/")
        fits = (F.col(host) == name) | F.col(host).endswith(f".{name}")
        fitting = F.when(fits & F.col(path).startswith(f"/{begin}"), F.lit(rule)).otherwise(fitting)
    return fitting


def url_tokens(host: str = "host", path: str = "path") -> Column:
    """The distinct labels of a host and words of a path, numbers as ``0``."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    words = F.split(F.regexp_replace(path, "[0-9]+", "0"), r"[^\p{L}0-9]+")
    words = F.transform(words, lambda x: F.concat(F.lit("path:"), x))
    return F.array_distinct(F.filter(F.concat(labels, words), lambda x: ~x.endswith(":")))


def inseparable_tokens(labelled: DataFrame, least: int) -> dict[str, str]:
    """Each token of at least ``least`` rows of ``labelled`` (tokens, verdict),
    with one name for all tokens that occur in just the same rows.

    Tokens are compared by how many rows they have and by the sum of these rows'
    hashes. The result has at most as many tokens as ``least`` rows hold.
    """
    row = F.xxhash64("tokens", "verdict").cast("decimal(20,0)")
    found = (
        labelled.select(F.explode("tokens").alias("token"), row.alias("row"))
        .groupBy("token")
        .agg(F.count("*").alias("rows"), F.sum("row").alias("which"))
        .filter(F.col("rows") >= least)
        .groupBy("rows", "which")
        .agg(F.collect_list("token").alias("tokens"))
        .select("tokens")
        .collect()
    )
    return {token: min(r["tokens"]) for r in found for token in r["tokens"]}


def _renamed(names) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Items for mining: the names of a row's tokens, each once, and its verdict."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = names.value
        for batch in batches:
            rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
            items = [[*{known[t] for t in tokens if t in known}, f"verdict:{verdict}"] for tokens, verdict in rows]
            yield pa.record_batch([pa.array(items, pa.list_(pa.string()))], names=["items"])

    return run


@dataclass(frozen=True)
class MinedRules:
    """Rules (names, verdict, confidence), surest first, and the name by which
    they call each token: tokens that always came together share one."""

    rules: list[tuple[frozenset[str], str, float]]
    names: dict[str, str]


def mine_rules(
    labelled: DataFrame, min_support: float = 0.005, min_confidence: float = 0.9, max_tokens: int = 3
) -> MinedRules:
    """Association rules of ``labelled`` (tokens, verdict).

    Tokens that always come together are mined as one: apart, every combination
    of them would be frequent. With t tokens to a URL at most t/``min_support``
    are frequent, so what comes to the driver has a bound that does not depend on
    the number of URLs. A rule is left out if one with fewer of its tokens gives
    the same verdict as surely. Rows with a null are ignored; without any row
    there are no rules.
    """
    labelled = labelled.filter("tokens is not null and verdict is not null").select("tokens", "verdict")
    total = labelled.count()
    if not total:
        return MinedRules([], {})
    names = inseparable_tokens(labelled, math.ceil(min_support * total))
    sent = labelled.sparkSession.sparkContext.broadcast(names)
    items = labelled.mapInArrow(_renamed(sent), "items array<string>")
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    found = (
        model.associationRules.filter(F.col("consequent")[0].startswith("verdict:"))
        .filter(F.size("antecedent") <= max_tokens)
        .select("antecedent", F.col("consequent")[0].alias("verdict"), "confidence")
        .collect()
    )
    rules: list[tuple[frozenset[str], str, float]] = []
    for row in sorted(found, key=lambda r: (len(r["antecedent"]), sorted(r["antecedent"]))):
        tokens, outcome = frozenset(row["antecedent"]), row["verdict"].removeprefix("verdict:")
        if not any(t <= tokens and v == outcome and c >= row["confidence"] for t, v, c in rules):
            rules.append((tokens, outcome, row["confidence"]))
    return MinedRules(sorted(rules, key=lambda r: (-r[2], len(r[0]), sorted(r[0]))), names)


def _match(mined, default: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules, names = mined.value.rules, mined.value.names
        by_token: dict[str, list[int]] = {}
        for k, (tokens, _, _) in enumerate(rules):
            by_token.setdefault(min(tokens), []).append(k)
        for batch in batches:
            verdicts, reasons = [], []
            for tokens in batch.column(0).to_pylist():
                tokens = {names[t] for t in tokens or () if t in names}
                fitting = (k for t in tokens for k in by_token.get(t, ()) if rules[k][0] <= tokens)
                best = min(fitting, default=None)
                verdicts.append(default if best is None else rules[best][1])
                reasons.append(None if best is None else " ".join(sorted(rules[best][0])))
            yield pa.record_batch(
                [*batch.columns[1:], pa.array(verdicts, pa.string()), pa.array(reasons, pa.string())],
                names=[*batch.schema.names[1:], "mined_verdict", "mined_rule"],
            )

    return run


def judge_urls(pages: DataFrame, rules: dict[str, str], default: str = ALLOW) -> DataFrame:
    """page_id, host, path, rule, verdict and mined_rule of every row of
    ``pages`` (page_id, url).

    ``rule`` is the curated rule that decides, else null. The URLs that
    curated rules decide are the labels that further rules are mined from;
    these judge the rest by the surest rule whose tokens a URL has, and a URL
    without one gets ``default``. A null URL has an empty host and path.
    """
    split = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
    split = split.withColumn("rule", curated_rule(rules))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    known = split.withColumn("verdict", F.when(F.col("rule").isNotNull(), verdicts[F.col("rule")]))
    mined = mine_rules(known.filter("rule is not null").select(url_tokens().alias("tokens"), "verdict"))
    sent = pages.sparkSession.sparkContext.broadcast(mined)
    rows = known.select(url_tokens().alias("_tokens"), "*")
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[1:])
    return rows.mapInArrow(_match(sent, default), f"{kept}, mined_verdict string, mined_rule string").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", "mined_verdict").alias("verdict"),
        F.when(F.col("rule").isNull(), F.col("mined_rule")).alias("mined_rule"),
    )
