"""Personal data in text: patterns propose spans, checks confirm them, nearby words adjust the score.

Four kinds are always reported when their pattern and check agree: e-mail addresses, IP addresses
(parts up to 255), payment cards (16 to 19 digits, Luhn) and international phone numbers (8 to 15
digits). Bank account numbers are added when their mod-97 check holds, and phone numbers without a
country code when words nearby speak of a phone. Everything is built from column functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.sources.tables import read_table

CONTEXT_CHARS = 40
MIN_SCORE = 0.6
CONTEXT_SCORE = 0.3
SPANS = "array<struct<kind string, start int, end int, score double>>"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a valid last check digit."""
    signs = F.reverse(F.split(number, ""))

    def weigh(sign: Column, i: Column) -> Column:
        doubled = sign.cast("int") * (i % 2 + 1)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.transform(signs, weigh), F.lit(0), lambda total, x: total + x) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Whether an account number leaves 1 when its first four signs go last and letters count from 10."""
    plain = F.regexp_replace(account, " ", "")
    signs = F.split(F.concat(plain.substr(F.lit(5), F.length(plain)), plain.substr(1, 4)), "")

    def carry(rest: Column, sign: Column) -> Column:
        return F.when(sign.rlike("[0-9]"), (rest * 10 + sign.cast("int")) % 97).otherwise((rest * 100 + F.ascii(sign) - 55) % 97)

    return F.aggregate(signs, F.lit(0), carry) == 1


class Kind(NamedTuple):
    """How one kind is found: what every match contains, its pattern, check, score and context."""

    name: str
    hint: str
    pattern: str
    check: object
    score: float
    context: str
    always: bool


# Possessive repeats and look-behinds keep the patterns linear on very long runs; they match the
# same spans as the plain forms would.
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
KINDS = [
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda v: F.lit(True), 0.9, "mail|contact|kontakt|correo|courriel", True),
    Kind("ip", ".", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda v: v.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"), 0.6, r"\bip\b|host|server|address|adresse", True),
    Kind("card", "", r"[0-9](?:[ -]?[0-9])++",
         lambda v: F.length(digits(v)).between(16, 19) & passes_luhn(digits(v)), 0.8, "card|visa|karte|carte|tarjeta", True),
    Kind("phone", "+", r"\+[0-9][ ().0-9-]+[0-9]",
         lambda v: F.length(digits(v)).between(8, 15), 0.7, "phone|tel|call|mobil|fax", True),
    Kind("account", "", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         passes_mod97, 0.7, "iban|account|konto|compte|cuenta", False),
    Kind("local_phone", "", r"(?<![0-9+().-])(?<![0-9] )\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
         lambda v: F.lit(True), 0.4, "phone|tel|call|mobil|fax", False),
]
BASE_KINDS = [kind for kind in KINDS if kind.always]


def _located(text: Column, kind: Kind, found: Column) -> Column:
    """Spans of the matches ``found`` of a kind that pass its check and reach the least score."""
    gaps = F.split(text, kind.pattern, -1)
    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<value string, start int, end int>>").alias("spans"))

    def walk(done: Column, pair: Column) -> Column:
        begin = done.at + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        span = F.struct(pair["value"].alias("value"), begin.alias("start"), end.alias("end"))
        # Checked here, so that a text full of numbers doesn't carry a growing list of them along.
        return F.struct(end.alias("at"), F.when(kind.check(pair["value"]), F.concat(done.spans, F.array(span))).otherwise(done.spans).alias("spans"))

    def scored(span: Column) -> Column:
        before = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
        near = F.substring(text, before + 1, span["end"] - before + CONTEXT_CHARS)
        score = F.lit(kind.score) + F.when(near.rlike(f"(?i){kind.context}"), CONTEXT_SCORE).otherwise(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
                        F.least(score, F.lit(1.0)).alias("score"))

    spans = F.aggregate(pairs, start, walk, lambda done: done.spans)
    return F.filter(F.transform(spans, scored), lambda s: F.lit(kind.always) | (s["score"] >= MIN_SCORE))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``found``: spans (kind, start, end, score) in code points, end exclusive, by kind and start.

    Null texts are empty and have no spans. Added kinds never overlap an always reported one. All
    columns of ``docs`` stay; one named ``found`` is replaced.
    """
    text, none = F.coalesce("text", F.lit("")), F.array().cast("array<string>")
    values = docs.withColumns({f"_{k.name}": F.when(text.contains(k.hint), F.regexp_extract_all(text, F.lit(k.pattern), 0))
                               .otherwise(none) for k in KINDS})
    spans = values.withColumns({f"_{k.name}": F.when(F.size(f"_{k.name}") > 0, _located(text, k, F.col(f"_{k.name}")))
                                .otherwise(F.array().cast(SPANS)) for k in KINDS})
    spans = spans.withColumn("_always", F.concat(*(f"_{k.name}" for k in BASE_KINDS)))
    more = F.filter(F.concat(*(f"_{k.name}" for k in KINDS if not k.always)), lambda s: ~F.exists(
        "_always", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return spans.withColumn("found", F.concat("_always", more)).drop("_always", *(f"_{k.name}" for k in KINDS))


def redact(found: DataFrame) -> DataFrame:
    """Replace every found span in ``text`` by its kind in brackets; overlapping spans become one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def walk(done: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), done.at + 1, span["start"] - done.at)
        text = F.concat(done["text"], gap, F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(F.greatest(done.at, span["end"]).alias("at"),
                        F.when(span["start"] >= done.at, text).otherwise(done["text"]).alias("text"))

    spans = F.array_sort(F.transform("found", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    clean = F.aggregate(spans, start, walk, lambda done: F.concat(done["text"], F.substring(F.col("text"), done.at + 1, F.length("text"))))
    return found.withColumn("text", F.when(F.size("found") > 0, clean).otherwise(F.col("text")))


def _of_kinds(*names: str) -> Column:
    return F.filter("found", lambda s: s["kind"].isin(*names))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    names = [k.name for k in BASE_KINDS]
    return found.select("doc_id", *(F.size(_of_kinds(name)).cast("long").alias(f"n_{name}") for name in names),
                        F.sha2(_listed(_of_kinds(*names)).cast("binary"), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
