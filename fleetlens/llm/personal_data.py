"""Personal data in texts, found by rules and by a classifier trained without labels.

Four kinds follow fixed rules: e-mail addresses, IP addresses, payment cards and
phone numbers. Other long numbers and keys are only candidates. Three labelers
vote on every span: its shape, a list of known beginnings, and the words before
it. Expectation-maximisation estimates from the votes alone how far each labeler
can be trusted, and a classifier trained on the outcome picks the candidates
that are personal data too. Texts are only touched by Spark's own functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.frames import documents, saved

#: Kinds found by rule, in the order in which equal starts are listed, then the candidates' kinds.
BASE = ("email", "ip", "card", "phone")
CANDIDATES = ("number", "key")

LOCAL_PART = "[A-Za-z0-9._%+-]"
PATTERNS = {
    # A run of address characters is tried once, from its start or from the last match's end.
    "email": rf"(?:\G|(?<!{LOCAL_PART})){LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "number": r"(?<![0-9A-Za-z.])[0-9](?:[\x20-]?[0-9]){6,18}+(?![0-9A-Za-z])",
    "key": r"(?<![0-9A-Za-z])(?=[0-9]*+[A-Za-z])(?=[A-Za-z]*+[0-9])[0-9A-Za-z]{16,}+",
}
SPAN = "array<struct<kind: string, start: long, end: long, value: string, before: string>>"
CONTEXT_CHARS = 24
RUN = 128
CONTEXT_WORDS = r"(?i)(token|password|secret|key|login|mail|phone|tel|call|fax|card|account|iban|\bip\b|host|server)"
CARD_BEGINNINGS = r"^(4|5[1-5]|2[2-7]|3[47]|6011|65)"
EM_STEPS = 50
FIT_STEPS = 400


def spans(text: Column, kind: str) -> Column:
    """All matches of a kind's pattern with their places, counted in code points from 0.

    Splitting at the pattern gives the text between the matches; running lengths
    of both give the places. Appending to a list copies it, so places are first
    counted within runs of ``RUN`` matches, which are then moved to where they begin.
    """
    found, gaps = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0)), F.split(text, PATTERNS[kind], -1)
    empty = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPAN).alias("spans"))

    def placed(start: Column, span: Column, length: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + length).alias("end"),
                        span["value"].alias("value"), span["before"].alias("before"))

    def step(done: Column, pair: Column) -> Column:
        start, length = done["at"] + F.length(pair["gap"]), F.length(pair["match"])
        span = {"value": pair["match"], "before": F.substring(pair["gap"], -CONTEXT_CHARS, CONTEXT_CHARS)}
        return F.struct((start + length).alias("at"), F.concat(done["spans"], F.array(placed(start, span, length))).alias("spans"))

    pairs = F.arrays_zip(F.slice(gaps, F.lit(1), F.size(found)).alias("gap"), found.alias("match"))

    def in_runs(pairs: Column) -> Column:
        last = F.floor((F.greatest(F.size(pairs), F.lit(1)) - 1) / RUN).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.aggregate(F.slice(pairs, i * RUN + 1, F.lit(RUN)), empty, step))

    def joined(runs: Column) -> Column:
        first = F.array(F.lit(0).cast("long"))
        starts = F.aggregate(runs, first, lambda known, run: F.concat(known, F.array(F.element_at(known, -1) + run["at"])))
        return F.flatten(F.zip_with(runs, F.slice(starts, F.lit(1), F.size(runs)), lambda run, start: F.transform(
            run["spans"], lambda s: placed(s["start"] + start, s, s["end"] - s["start"]))))

    # A list of one binds its element, so that matches and runs are found once.
    once = lambda value, use: F.transform(F.array(value), use)[0]
    trigger = text.contains("@") if kind == "email" else text.contains("+") if kind == "phone" else text.rlike("[0-9]")
    return F.when(trigger, once(pairs, lambda p: once(in_runs(p), joined))).otherwise(F.array().cast(SPAN))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Check digit of card numbers: every second digit from the right counts double, less 9 if over 9."""
    def weight(at: Column) -> Column:
        digit = F.substring(number, -at, F.lit(1)).cast("int")
        double = digit * 2
        return F.when(at % 2 == 1, digit).otherwise(double - F.when(double > 9, 9).otherwise(0))

    total = F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), lambda sum_, at: sum_ + weight(at))
    return total % 10 == 0


def valid(span: Column) -> Column:
    """Whether a match of a base pattern keeps to its kind's rule."""
    number, kind = digits(span["value"]), span["kind"]
    small = F.forall(F.split(span["value"], r"\."), lambda part: F.length(F.regexp_replace(part, "^0+", "")) < 4)
    byte = F.forall(F.split(span["value"], r"\."), lambda part: F.right(part, F.lit(3)).cast("int") <= 255)
    return (F.when(kind == "email", True)
            .when(kind == "ip", small & byte)
            .when(kind == "card", F.length(number).between(12, 19) & passes_luhn(F.right(number, F.lit(19))))
            .otherwise(F.length(number).between(9, 15)))


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id, base, other``: spans found by rule, and the candidates that overlap none of them."""
    text = F.coalesce("text", F.lit(""))
    base = F.filter(F.concat(*(spans(text, k) for k in BASE)), valid)
    found = docs.select("doc_id", base.alias("base"), F.concat(*(spans(text, k) for k in CANDIDATES)).alias("other"))
    apart = lambda own: ~F.exists("base", lambda b: (b["start"] < own["end"]) & (own["start"] < b["end"]))
    return found.withColumn("other", F.filter("other", apart))


def votes(span: Column) -> list[Column]:
    """1 for, -1 against and 0 for no opinion, by shape, known beginnings and the words before."""
    kind, value = span["kind"], span["value"]
    number = digits(value)
    shape = (F.when(kind == "key", F.when(value.rlike("^([0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64})$"), 1).otherwise(-1))
             .when(kind == "number", F.when(F.length(number) >= 12, 1).otherwise(-1)).otherwise(1))
    listed = (F.when(kind.isin("card", "number"), F.when(number.rlike(CARD_BEGINNINGS), 1).otherwise(-1))
              .when(kind == "ip", F.when(value.rlike(r"^(0|127|255)\."), -1).otherwise(1)).otherwise(0))
    return [shape, listed, F.when(span["before"].rlike(CONTEXT_WORDS), 1).otherwise(0)]


def label_model(counts: dict[tuple[int, ...], int]) -> dict[tuple[int, ...], float]:
    """Probability that spans with each combination of votes are personal data.

    A combination starts with 1 for spans found by rule, which are certain, then
    has the three votes. Every labeler has its own chance of being right about
    personal and about other spans. These chances are estimated in turns with the
    probabilities, which begin at the majority's opinion. No opinion is no
    evidence, and neither outcome is likelier beforehand.
    """
    belief = {v: 1.0 if v[0] else 1 / (1 + math.exp(-1.5 * sum(v[1:]))) for v in counts}
    for _ in range(EM_STEPS):
        weight = {c: {v: n * (belief[v] if c else 1 - belief[v]) for v, n in counts.items()} for c in (0, 1)}
        chance = {}
        for c in (0, 1):
            for k in (1, 2, 3):
                cast = {vote: 1 + sum(w for v, w in weight[c].items() if v[k] == vote) for vote in (-1, 1)}
                chance |= {(c, k, vote): n / sum(cast.values()) for vote, n in cast.items()}
        for v in counts:
            if not v[0]:
                odds = sum(math.log(chance[1, k, v[k]] / chance[0, k, v[k]]) for k in (1, 2, 3) if v[k])
                belief[v] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return belief


def span_classifier(counts: dict[tuple[int, ...], int], belief: dict[tuple[int, ...], float]) -> list[float]:
    """Logistic weights of the three votes and a constant, trained on the estimated probabilities."""
    weights, total = [0.0] * 4, sum(counts.values()) or 1
    for _ in range(FIT_STEPS):
        slope = [0.0] * 4
        for v, n in counts.items():
            inputs = (*v[1:], 1)
            error = belief[v] - 1 / (1 + math.exp(-sum(w * x for w, x in zip(weights, inputs, strict=True))))
            slope = [s + n / total * error * x for s, x in zip(slope, inputs, strict=True)]
        weights = [w + s - 1e-4 * w for w, s in zip(weights, slope, strict=True)]
    return weights


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, base, added``: per row the spans found by rule and those the classifier adds.

    Spans are structs of ``kind, start, end, value, before``, with places in code
    points, ends exclusive. A null or empty text has none. Rows are independent,
    repeated ones included, and other columns are ignored.
    """
    found = saved(candidates(docs), "personal-data")
    by_rule = F.col("span.kind").isin(*BASE).cast("int")
    voted = found.select(F.explode(F.concat("base", "other")).alias("span")).select(
        F.array(by_rule, *votes(F.col("span"))).alias("votes"))
    # One row for each combination of votes, 54 at most, reaches the model.
    counts = {tuple(r.votes): r["count"] for r in voted.groupBy("votes").count().collect()}
    weights = span_classifier(counts, label_model(counts))

    def accepted(own: Column) -> Column:
        return sum((v * w for v, w in zip(votes(own), weights[:3], strict=True)), F.lit(weights[3])) > 0

    return found.select("doc_id", "base", F.filter("other", accepted).alias("added"))


def listing(found: Column) -> Column:
    """``kind:start:end`` of spans by start, then kind as listed, joined by commas."""
    rank = lambda s: F.array_position(F.array(*map(F.lit, BASE + CANDIDATES)), s["kind"])
    ordered = F.array_sort(F.transform(found, lambda s: F.struct(s["start"], rank(s).alias("rank"), s["end"], s["kind"])))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the number of spans of each base kind, their digest, and the list of all spans."""
    found = personal_data(documents(spark, data_dir))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, BASE), F.sha2(listing(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        listing(F.concat("base", "added")).alias("spans"))
