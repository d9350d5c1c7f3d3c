"""Personal data in texts, found by labelers that vote and a classifier trained on their weighted votes.

Candidate spans come from one pattern a kind.  Three labelers vote on each of them: the strict form of
its kind, a gazetteer (known domain endings, card issuers, dialling codes, key names) and the words around it.  Expectation-maximisation
over the counts of vote patterns estimates how far each labeler can be relied on, without hand-made labels; its
posteriors train a logistic classifier.  Spans in the strict form of e-mail addresses, IP addresses, payment cards and
international phone numbers are always kept; the classifier decides on the others.

Everything that touches texts is built-in Spark SQL.  Only the vote patterns' counts (under a hundred rows) reach the
driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds whose strict form is always kept.
STRICT_KINDS = ("email", "ip", "card", "phone")
#: Kinds that only the classifier accepts: phone numbers without a country code, credentials.
LOOSE_KINDS = ("local_phone", "secret")
LABELERS = ("form", "gazetteer", "context")
EM_ROUNDS = 30

_LOCAL = r"A-Za-z0-9._%+-"
# The look-behinds only keep a search from starting again at every character of a long run; \G continues
# right after the match before.  Possessive repeats need no stack, whatever the length of a text.
_PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "local_phone": r"(?<![0-9+(.-])(?<![0-9]\x20)(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])",
    "secret": r"(?:\b(?i:password|passwd|secret|token|api_key)\x20?[=:]\x20?\"?[A-Za-z0-9]{12,}+\"?)|\bAKIA[0-9A-Z]{16}\b",
}
#: A cheap test that a text may hold the kind at all.
_HINTS = {"email": "@", "phone": "+"}
_ENDINGS = r"(?i)\.(com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$"
_NEAR = {
    "email": r"(?i)(mail|contact|write|from|to)\W*$",
    "ip": r"(?i)(ip|address|host|server|client)\W*$",
    "card": r"(?i)(card|visa|mastercard|credit|account|pay)\W*$",
    "phone": r"(?i)(phone|tel|call|mobile|fax)\W*$",
    "local_phone": r"(?i)(phone|tel|call|mobile|fax)\W*$",
    "secret": r"(?i)(login|user|credentials|key|auth)\W*$",
}
_AGAINST = r"(?i)(version|release|section|chapter|isbn|licen[cs]e|no\.)\W*$"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether a number passes the check sum of payment cards."""
    digits = F.split(F.reverse(_digits(value)), "")
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def _small_parts(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda p: (F.length(F.ltrim(p, F.lit("0"))) <= 3) & (F.right(p, F.lit(3)).cast("int") <= 255))


_FORM: dict[str, Callable[[Column], Column]] = {
    "email": lambda v: F.lit(True),
    "ip": _small_parts,
    "card": _luhn,
    "phone": lambda v: F.length(_digits(v)).between(8, 15),
    "local_phone": lambda v: v.rlike(r"^\("),
    "secret": lambda v: v.rlike("[0-9]") & v.rlike("[A-Za-z]{1}"),
}
_GAZETTEER: dict[str, Callable[[Column], Column]] = {
    "email": lambda v: v.rlike(_ENDINGS),
    "ip": lambda v: ~v.rlike(r"^0|\.0\.0$"),
    "card": lambda v: v.rlike(r"^(4|5[1-5]|2[2-7]|3[47]|6)"),
    "phone": lambda v: v.rlike(r"^\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])"),
    "local_phone": lambda v: _digits(v).rlike("^[2-9][0-9]{2}[2-9]"),
    "secret": lambda v: v.rlike("^(AKIA|password|token|api_key)"),
}


def _vote(holds: Column) -> Column:
    return F.when(holds, 1).otherwise(-1)


def _spans(text: Column, kind: str) -> Column:
    """Matches of one kind: ``kind, start, end`` in code points, the ``strict`` flag and the labelers' votes."""
    pattern = _PATTERNS[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    pairs = F.zip_with(between, found, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start: int, value: string, before: string>>)").alias("out"))

    def step(done: Column, pair: Column) -> Column:
        at = done["at"] + F.length(pair["gap"])
        own = F.struct(at.alias("start"), pair["value"].alias("value"), F.right(pair["gap"], F.lit(24)).alias("before"))
        return F.struct((at + F.length(pair["value"])).alias("at"), F.concat(done["out"], F.array(own)).alias("out"))

    def judged(m: Column) -> Column:
        context = F.when(m["before"].rlike(_NEAR[kind]), 1).when(m["before"].rlike(_AGAINST), -1).otherwise(0)
        form = _FORM[kind](m["value"])
        return F.struct(
            F.lit(kind).alias("kind"),
            m["start"].alias("start"),
            (m["start"] + F.length(m["value"])).alias("end"),
            (form if kind in STRICT_KINDS else F.lit(False)).alias("strict"),
            F.struct(_vote(form).alias("form"), _vote(_GAZETTEER[kind](m["value"])).alias("gazetteer"), context.alias("context")).alias("votes"),
        )

    spans = F.transform(F.aggregate(pairs, start, step, lambda done: done["out"]), judged)
    likely = F.contains(text, F.lit(_HINTS[kind])) if kind in _HINTS else text.rlike(pattern)
    return F.when(likely, spans).otherwise(F.expr("cast(array() as array<struct<kind: string, start: int, end: int, strict: boolean, votes: struct<form: int, gazetteer: int, context: int>>>)"))


def with_candidates(docs: DataFrame) -> DataFrame:
    """``docs`` with ``candidates``: the spans that labelers vote on, by kind and start.

    Null and empty texts have none.  A column of ``docs`` named ``candidates`` is replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.withColumn("candidates", F.concat(*(_spans(text, kind) for kind in STRICT_KINDS + LOOSE_KINDS)))


@dataclass
class SpanModel:
    """Weights of the span classifier, with the labelers' estimated reliabilities."""

    weights: dict[str, float]
    bias: float
    reliability: dict[str, float]

    def accepts(self, span: Column) -> Column:
        total = F.lit(self.bias)
        for name in LABELERS:
            total = total + span["votes"][name] * self.weights[name]
        return span["strict"] | (total > 0)


def _reliabilities(patterns: list[tuple[tuple[int, ...], int]]) -> tuple[list[float], list[float]]:
    """Expectation-maximisation: each labeler's accuracy when it votes, and each pattern's posterior."""
    accuracy, share, posterior = [0.8] * len(LABELERS), 0.8, []
    for _ in range(EM_ROUNDS):
        posterior = []
        for votes, _ in patterns:
            odds = math.log(share / (1 - share)) + sum(v * math.log(a / (1 - a)) for v, a in zip(votes, accuracy))
            posterior.append(1 / (1 + math.exp(-odds)))
        total = sum(n for _, n in patterns)
        share = min(max(sum(p * n for p, (_, n) in zip(posterior, patterns)) / total, 0.01), 0.99)
        for k in range(len(LABELERS)):
            cast = [(v[k], n, p) for p, (v, n) in zip(posterior, patterns) if v[k]]
            right = sum(n * (p if v > 0 else 1 - p) for v, n, p in cast)
            accuracy[k] = min(max((right + 4) / (sum(n for _, n, _ in cast) + 5), 0.55), 0.99)
    return accuracy, posterior


def fit_spans(found: DataFrame) -> SpanModel:
    """Estimate the labelers and train the classifier on all candidates of a table from :func:`with_candidates`.

    With no candidates, a plain majority of the votes decides.
    """
    votes = found.select(F.explode("candidates").alias("span")).select("span.votes.*").groupBy(*LABELERS).count()
    patterns = [(tuple(r[name] for name in LABELERS), r["count"]) for r in votes.orderBy(*LABELERS).collect()]
    if not patterns:
        return SpanModel(dict.fromkeys(LABELERS, 1.0), 0.0, {})
    accuracy, posterior = _reliabilities(patterns)
    rows = ", ".join(f"({', '.join(map(str, v))}, {label}, {n * (p if label else 1 - p) + 1e-6:.9f}D)" for (v, n), p in zip(patterns, posterior) for label in (0, 1))
    weighted = found.sparkSession.sql(f"SELECT * FROM VALUES {rows} AS t({', '.join(LABELERS)}, label, weight)")
    assembled = VectorAssembler(inputCols=list(LABELERS), outputCol="features").transform(weighted)
    fitted = LogisticRegression(weightCol="weight", regParam=0.001, maxIter=50, standardization=False).fit(assembled)
    return SpanModel(dict(zip(LABELERS, map(float, fitted.coefficients))), float(fitted.intercept), dict(zip(LABELERS, accuracy)))


def personal_spans(model: SpanModel, candidates: str = "candidates") -> Column:
    """The accepted spans; one that overlaps a strict span is left out."""
    spans = F.col(candidates)
    strict = F.filter(spans, lambda s: s["strict"])
    free = lambda s: ~F.exists(strict, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    return F.filter(spans, lambda s: s["strict"] | (model.accepts(s) & free(s)))


def mask_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind in angle brackets.

    ``n_chars``, if there is such a column, is counted anew for changed texts.  Other rows stay as they are.
    """
    spans = F.array_sort(personal_spans(model), lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(b["end"] - a["end"]))
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("out"))

    def step(done: Column, s: Column) -> Column:
        piece = F.concat(F.substring(F.col("text"), done["at"] + 1, s["start"] - done["at"]), F.lit("<"), s["kind"], F.lit(">"))
        return F.when(s["start"] < done["at"], F.struct(F.greatest(done["at"], s["end"]).alias("at"), done["out"].alias("out"))).otherwise(F.struct(s["end"].alias("at"), F.concat(done["out"], F.array(piece)).alias("out")))

    masked = F.aggregate(F.col("spans"), start, step, lambda done: F.concat(F.array_join(done["out"], ""), F.substring(F.col("text"), done["at"] + 1, F.length("text"))))
    hit = F.size("spans") > 0
    cleaned = with_candidates(docs).withColumn("spans", spans).withColumn("text", F.when(hit, masked).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(hit, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return cleaned.select(*docs.columns)
