"""Quality rules as a ledger of failure bits.

Every text is measured once, and every rule is judged once. The ledger keeps
the measurements and one bit for each failed rule. A policy is a named set of
rules, so trying another policy, or asking what a rule costs, needs the bits
alone and not the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.llm.tables import bound_batches
from isotherm.llm.words import mix, text_slices, word_hashes

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_letters",
    "n_capitals",
)

#: Rule names with the condition under which a text fails; the position is the bit.
RULES = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 40 * n_lines",
    "capitals": "100 * n_capitals > 50 * n_letters",
    "long_words": "word_chars > 15 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "few_letters": "100 * n_letters < 50 * word_chars",
}

BASE = ("few_words", "repeated_windows")

#: Policies by version; a version's rules never change.
POLICIES = {
    "base-1": BASE,
    "web-1": tuple(RULES),
    "short-1": ("symbols", "repeated_lines", "capitals", "long_words", "short_words"),
}

_SPACES = " \t\n\v\f\r"
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CAPITALS = (np.arange(256) >= 65) & (np.arange(256) <= 90)
#: First bytes of ASCII letters and of characters beyond ASCII.
_LETTERS = _CAPITALS | ((np.arange(256) >= 97) & (np.arange(256) <= 122)) | (np.arange(256) >= 192)
_WORD_CHARS = (np.arange(256) & 192 != 128) & ~np.isin(np.arange(256), np.frombuffer(_SPACES.encode(), np.uint8))


def _repeated(words: np.ndarray) -> int:
    """Words in 3-word windows that occur twice or more; each counts once."""
    if len(words) < 4:
        return 0
    windows = mix(words[:-2] * np.uint64(3) ^ mix(words[1:-1] * np.uint64(5) ^ mix(words[2:])))
    ordered = np.sort(windows)
    same = ordered[1:] == ordered[:-1]
    if not same.any():
        return 0
    again = np.unique(ordered[1:][same])
    at = np.minimum(np.searchsorted(again, windows), len(again) - 1)
    repeats = again[at] == windows
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k : k + len(repeats)] |= repeats
    return int(covered.sum())


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = np.zeros((len(MEASURES), len(batch)), np.int64)
        for first, data, limits in text_slices(batch.column(0)):
            rows = slice(first, first + len(limits) - 1)
            if not len(data):
                continue
            words, firsts = word_hashes(data, limits, fold=False)
            out[0, rows] = np.diff(firsts)
            for k, table in ((1, _WORD_CHARS), (2, _SYMBOLS), (6, _LETTERS), (7, _CAPITALS)):
                out[k, rows] = np.diff(np.append(0, np.cumsum(table[data]))[limits])
            out[5, rows] = [_repeated(words[a:b]) for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
        for row, text in enumerate(batch.column(0).to_pylist()):
            if text:
                lines = [line for line in text.split("\n") if line.strip(_SPACES)]
                out[3, row], out[4, row] = len(lines), len(lines) - len(set(lines))
        yield pa.record_batch(
            [*batch.columns[1:], *(pa.array(values) for values in out)],
            names=[*batch.schema.names[1:], *MEASURES],
        )


def rule_mask(rules: tuple[str, ...]) -> int:
    return sum(1 << list(RULES).index(rule) for rule in rules)


def quality_ledger(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row, its measurements and ``failures``,
    with the bit of every failed rule set.

    Words are runs of characters other than ASCII white space. A null text is
    measured as an empty one. Whole texts count, and rows are independent, so
    repeated ones get equal entries.
    """
    rows = docs.select(F.col("text").cast("string").alias("_text"), *keep)
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[1:]]
    bound_batches(docs.sparkSession)
    measured = rows.mapInArrow(_measure, ", ".join([*kept, *(f"{m} long" for m in MEASURES)]))
    failures = F.lit(0).cast("long")
    for bit, condition in enumerate(RULES.values()):
        failures = failures.bitwiseOR(F.when(F.expr(condition), 1 << bit).otherwise(0))
    return measured.withColumn("failures", failures)


def passes(policy: str, failures: str = "failures") -> Column:
    """Whether a ledger entry fails none of a policy's rules."""
    return F.col(failures).bitwiseAND(F.lit(rule_mask(POLICIES[policy]))) == 0


def passes_at_any_length() -> Column:
    """Whether a text is good whatever its length, by its ledger entry.

    Texts of 50 words and more must pass ``web-1``. In shorter ones a single
    repeated sentence or phone number makes up most of the text, so they fail
    only if nearly all words repeat or hardly any character is a letter, or by
    a rule of ``short-1``. A text without words fails.
    """
    varied = F.expr("100 * n_repeat_words < 90 * n_words AND 100 * n_letters >= 25 * word_chars")
    return F.when(F.expr(RULES["few_words"]), passes("short-1") & varied).otherwise(passes("web-1"))


def rule_ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: ``n_failed`` texts fail it, and
    ``n_regained`` would be kept without it.

    Entries are first counted by their bits, of which there are few.
    """
    mask = rule_mask(POLICIES[policy])
    counts = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("bits")).count()
    rules = F.array(
        *[F.struct(F.lit(r).alias("rule"), F.lit(rule_mask((r,))).alias("bit")) for r in POLICIES[policy]]
    )
    return (
        counts.select("bits", "count", F.inline(rules))
        .groupBy("rule")
        .agg(
            F.sum(F.when(F.expr("bits & bit != 0"), F.col("count")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.expr("bits = bit"), F.col("count")).otherwise(0)).alias("n_regained"),
        )
    )
