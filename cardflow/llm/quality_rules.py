"""Quality rules whose thresholds follow the data of each language and source.

Four measures of every text are summed up in mergeable quantile sketches per language and source.
Each group's upper limit lies well above its own quantiles, so an ordinary text passes whatever is
usual in its group. It is blended with the limit of all groups' merged sketch, which counts less the
more texts a group has. Texts are then joined with the limits of their group. Everything is built from column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm.tables import stage
from cardflow.sources.tables import read_table

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# The limits of all texts together count as much as this many texts of a group.
GENERAL_TEXTS = 200
# Rates per word that a text is judged by, with the least distance of a limit from the median.
RATES = {"symbol_rate": 0.10, "line_rate": 0.05, "repeat_rate": 0.20, "length_rate": 4.0}
SPREAD = 4.0


def text_measures(text: Column) -> dict[str, Column]:
    """Words, their characters, symbols, repeated lines and words in repeated windows of a text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "_words": F.array_remove(F.split(text, BLANKS), ""),
        "n_symbols": F.length(text).cast("long") - F.length(F.regexp_replace(text, SYMBOLS, "")),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
    }


def _windows(words: str) -> Column:
    """Hash and position of every window of WINDOW_WORDS words, by hash."""
    last = F.size(words) - WINDOW_WORDS
    hashed = F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(
        F.xxhash64(F.slice(words, i + 1, WINDOW_WORDS)).alias("h"), i.alias("i")))
    return F.when(last >= 0, F.sort_array(hashed)).otherwise(F.array().cast("array<struct<h bigint, i int>>"))


def _repeated(windows: str) -> Column:
    """Positions of the windows whose hash occurs at least twice, in order."""
    beside = F.transform(windows, lambda x, k: F.when(
        (F.get(windows, k - 1)["h"] == x["h"]) | (F.get(windows, k + 1)["h"] == x["h"]), x["i"]))
    return F.sort_array(F.filter(beside, lambda i: i.isNotNull()))


def _covered(starts: str) -> Column:
    """Words that lie in at least one of the windows at ``starts``."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.aggregate(starts, start, lambda done, i: F.struct(
        (done.n + i + WINDOW_WORDS - F.greatest(done.end, i)).alias("n"), (i + WINDOW_WORDS).alias("end")), lambda done: done.n)


def measured(docs: DataFrame) -> DataFrame:
    """Each document's measures: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    rows = docs.select("doc_id", "lang", "source", *(c.alias(name) for name, c in text_measures(F.col("text")).items()))
    # Columns of their own, because a lambda would compute such an array again for each element.
    rows = rows.withColumn("_windows", _windows("_words")).withColumn("_repeated", _repeated("_windows"))
    return rows.select("doc_id", "lang", "source", F.size("_words").cast("long").alias("n_words"),
                       F.length(F.array_join("_words", "")).cast("long").alias("word_chars"), "n_symbols", "n_dup_lines",
                       _covered("_repeated").cast("long").alias("n_repeat_words"))


def _limits(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """Upper limit of each rate: the median plus SPREAD times the way to the upper quartile."""
    at = {name: [F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.5, 0.75)] for name in RATES}
    return sketches.where("n > 0").select(*keys, "n", *(
        (middle + F.greatest(SPREAD * (upper - middle), F.lit(RATES[name]))).alias(f"{name}_limit")
        for name, (middle, upper) in at.items()))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Measure every document (doc_id, text, lang, source) and decide whether it is kept.

    ``base_failed`` holds for texts under MIN_WORDS words or with more than MAX_REPEAT_PERCENT of
    their words in repeated windows; those, and texts over a limit of their group, are not kept.
    Null texts have no words; null languages and sources form groups of their own.
    """
    rows = stage(measured(docs), "text_measures")
    words = F.greatest("n_words", F.lit(1))
    rated = (rows.withColumn("symbol_rate", F.col("n_symbols") / words).withColumn("line_rate", F.col("n_dup_lines") / words)
             .withColumn("repeat_rate", F.col("n_repeat_words") / words).withColumn("length_rate", F.col("word_chars") / words)
             .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))))
    groups = stage(rated.where("n_words > 0").groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(name).alias(name) for name in RATES)), "rate_sketches")
    general = _limits(groups.agg(F.sum("n").alias("n"), *(F.kll_merge_agg_double(name).alias(name) for name in RATES)), []).first()
    own = _limits(groups, ["lang", "source"]).toDF("_lang", "_source", "_n", *(f"{name}_limit" for name in RATES))
    judged = rated.join(own, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
    passes = F.lit(True)
    for name in RATES:
        own_part = F.col("_n") / (F.col("_n") + GENERAL_TEXTS)
        limit = own_part * F.col(f"{name}_limit") + (1 - own_part) * F.lit(general and general[f"{name}_limit"])
        passes &= F.coalesce(F.col(name) <= limit, F.lit(True))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & passes).alias("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge_quality(read_table(spark, tables_dir, "documents"))
