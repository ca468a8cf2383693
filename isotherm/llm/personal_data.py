"""Personal data in texts: known shapes, and identifiers found by context.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
their shape. Other identifiers (keys, tokens, account numbers) have no shape
of their own, but a label often stands before them, as in ``token = "..."`` or ``"token": "..."``.
Such labels are learnt from the corpus itself: identifiers that can be told by
their shape are the seeds, the labels before them are patterns, and patterns
and instances score each other in turns. Whatever follows a label with a high
score is an identifier too.

Everything is a Spark expression or join; no Python runs on the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.llm.tables import stored

KINDS = ("email", "ip", "card", "phone")
IDENTIFIER = "identifier"

#: The kinds' shapes. Repeats are possessive and e-mail addresses begin where a
#: run of their characters does, so that long runs are read only once.
SHAPES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    IDENTIFIER: r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{8,}+",
}
#: What a text must hold for a kind to be looked for at all.
HINTS = {"email": "@", "phone": "+"}
_PART = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
_LABEL = r"""(\p{L}[\p{L}0-9_]*["']?\s*[:=#]\s*["']?)$"""
_LABEL_CHARS = 48
_SPAN = "struct<kind:string,start:int,end:int>"
_FOUND = "array<struct<start:int,end:int,value:string,before:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    doubled = F.transform(
        F.split(F.reverse(digits), ""),
        lambda x, k: F.when(k % 2 == 0, x.cast("int")).otherwise(
            (2 * x.cast("int") / 10).cast("int") + 2 * x.cast("int") % 10
        ),
    )
    return F.aggregate(doubled, F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0))) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    if kind == "card":
        digits = _digits(value)
        return F.when(F.length(digits).between(13, 19), luhn(digits)).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _matches(text: Column, kind: str) -> Column:
    """The matches of a kind's shape, leftmost first and without overlap."""
    found = F.regexp_extract_all(text, F.lit(SHAPES[kind]), F.lit(0))
    hint = text.contains(HINTS[kind]) if kind in HINTS else text.rlike("[0-9]")
    return F.when(hint, found)


def _placed(text: Column, found: Column, kind: str) -> Column:
    """Matches with their places in code points, and what stands before them.

    Splitting at the same pattern gives the text between the matches; the
    lengths of both add up to the places.
    """
    pairs = F.arrays_zip(F.split(text, SHAPES[kind], -1).alias("gap"), found.alias("value"))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(_FOUND).alias("spans"))

    def step(a: Column, x: Column) -> Column:
        start = a["at"] + F.length(x["gap"])
        end = start + F.length(x["value"])
        before = F.substring(x["gap"], -_LABEL_CHARS, _LABEL_CHARS) if kind == IDENTIFIER else F.lit("")
        span = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"), before.alias("before"))
        return F.struct(end.alias("at"), F.concat(a["spans"], F.array(span)).alias("spans"))

    spans = F.aggregate(
        F.filter(pairs, lambda x: x["value"].isNotNull()), begin, step, lambda a: a["spans"]
    )
    return F.when(F.size(found) > 0, spans).otherwise(F.array().cast(_FOUND))


def _valid_spans(kind: str) -> Column:
    return F.transform(
        F.filter(kind, lambda x: _valid(kind, x["value"])),
        lambda x: F.struct(F.lit(kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end")),
    )


def _is_seed(value: Column) -> Column:
    """Identifiers that their shape alone gives away: long hexadecimal keys
    with letters and digits, and payment cards."""
    key = value.rlike("^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]{32,}$")
    return key | F.when(value.rlike("^[0-9]{13,19}$"), luhn(value)).otherwise(F.lit(False))


def trusted_labels(
    instances: DataFrame, rounds: int = 3, min_score: float = 0.6, min_instances: int = 3
) -> DataFrame:
    """(label) of the labels that identifiers follow.

    ``instances`` has a row per place: ``label``, ``instance`` and ``seed``. A
    label's score is the mean score of its distinct instances, damped by one
    that scores 0; an instance scores as its best label, seeds always 1. Sums
    are combined before the shuffle, so a frequent label is not gathered.
    """
    edges = stored(
        instances.groupBy("label", "instance").agg(F.max(F.col("seed").cast("double")).alias("seed")), "label-graph"
    )
    scores = edges.groupBy("instance").agg(F.max("seed").alias("score"))
    for turn in range(rounds):
        labels = edges.join(scores, "instance").groupBy("label").agg(
            (F.sum("score") / (F.count("*") + 1)).alias("trust"), F.count("*").alias("n")
        )
        if turn + 1 < rounds:
            scores = stored(
                edges.join(labels, "label")
                .groupBy("instance")
                .agg(F.max(F.greatest("seed", "trust")).alias("score")),
                "instance-scores",
            )
    return labels.filter((F.col("trust") >= min_score) & (F.col("n") >= min_instances)).select("label")


def find_personal_data(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row and ``spans``: kind, start and end of
    all personal data in its ``text``, in code points with the end exclusive.

    Spans go by kind (email, ip, card, phone, identifier), then by place. Each
    kind is matched leftmost first without overlap within the kind; matches
    with a number out of range, a wrong length or a wrong check digit are
    dropped. Identifiers don't overlap other kinds. A null or empty text has
    none. Rows are independent, but labels are learnt from all of them.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    wanted = [F.col(c).alias(f"keep_{k}") for k, c in enumerate(keep)]
    rows = docs.select(text.alias("text"), *wanted)
    kinds = (*KINDS, IDENTIFIER)
    matched = rows.select("*", *[_matches(F.col("text"), kind).alias(kind) for kind in kinds])
    placed = matched.select(
        *[f"keep_{k}" for k in range(len(keep))],
        *[_placed(F.col("text"), F.col(kind), kind).alias(kind) for kind in kinds],
    )
    base = F.concat(*map(_valid_spans, KINDS))
    label = lambda x: F.lower(F.regexp_extract(x["before"], _LABEL, 1))
    labelled = F.filter(
        F.transform(
            IDENTIFIER,
            lambda x: F.struct(
                label(x).alias("label"),
                F.xxhash64(x["value"]).alias("instance"),
                _is_seed(x["value"]).alias("seed"),
                x["start"].alias("start"),
                x["end"].alias("end"),
            ),
        ),
        lambda x: x["label"] != "",
    )
    found = stored(
        placed.select(
            *[f"keep_{k}" for k in range(len(keep))],
            F.monotonically_increasing_id().alias("row"),
            base.alias("base"),
            labelled.alias("labelled"),
        ),
        "personal-data",
    )
    places = found.filter(F.size("labelled") > 0).select("row", "base", F.inline("labelled"))
    trusted = trusted_labels(places.select("label", "instance", "seed"))
    free = ~F.exists("base", lambda x: (x["start"] < F.col("end")) & (F.col("start") < x["end"]))
    more = (
        places.filter(free)
        .join(trusted, "label")
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct(F.lit(IDENTIFIER).alias("kind"), "start", "end"))).alias("more"))
    )
    spans = F.concat("base", F.coalesce("more", F.array().cast(f"array<{_SPAN}>")))
    return found.join(more, "row", "left").select(
        *[F.col(f"keep_{k}").alias(c) for k, c in enumerate(keep)], spans.alias("spans")
    )


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind, such as ``[EMAIL]``.

    Spans that overlap are replaced as one, under the first one's kind.
    """
    ordered = F.array_sort(F.transform(spans, lambda x: F.struct(x["start"], x["end"], x["kind"])))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(a: Column, x: Column) -> Column:
        before = F.substring(text, a["at"] + 1, x["start"] - a["at"])
        tag = F.concat(F.lit("["), F.upper(x["kind"]), F.lit("]"))
        return F.struct(
            F.greatest(a["at"], x["end"]).alias("at"),
            F.when(x["start"] >= a["at"], F.concat(a["parts"], F.array(before, tag)))
            .otherwise(a["parts"])
            .alias("parts"),
        )

    rest = lambda a: F.concat(
        F.array_join(a["parts"], ""), F.substring(text, a["at"] + 1, F.length(text))
    )
    return F.when(F.size(spans) > 0, F.aggregate(ordered, begin, step, rest)).otherwise(text)
