"""Personal data, quality rules and the quality model."""

from __future__ import annotations

import collections
import re

from pyspark.sql import functions as F

from cardflow.llm import personal_data, quality_model, quality_rules

from .conftest import invented_words

# Invented addresses and numbers; the card and account numbers are public test values.
TEXTS = [None, "", "a@b.c_d@e.f x@y", "+1 (555) 123-4567 call 555-123-4567", "1.2.3.4.5.6.7.8 0001.2.3.255 256.1.1.1",
         "é4111111111111111 4111 1111 1111 1112", "GB82 WEST 1234 5698 7654 32", "1" * 30000, "a" * 30000 + "@b.c", "5" * 16]


def test_personal_data_spans(make_docs):
    rows = personal_data.find_personal_data(make_docs(TEXTS)).collect()
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.found] for r in rows}
    assert found == {
        0: [], 1: [], 2: [("email", 0, 5), ("email", 5, 11)], 3: [("phone", 0, 17), ("local_phone", 23, 35)],
        4: [("ip", 0, 7), ("ip", 8, 15), ("ip", 16, 28)], 5: [], 6: [("account", 0, 27)], 7: [], 8: [("email", 0, 30004)], 9: []}


def test_many_numbers_in_one_text(make_docs):
    # Made-up numbers; every tenth is a phone number.
    parts = [f"+1555{i:07d}" if i % 10 == 0 else f"{i:05d}" for i in range(20000)]
    row = personal_data.redact(personal_data.find_personal_data(make_docs([",".join(parts)]))).first()
    assert [s.start for s in row.found][:3] == [0, 67, 134] and len(row.found) == 2000
    assert row.text == ",".join("[PHONE]" if i % 10 == 0 else p for i, p in enumerate(parts))


def test_redaction(make_docs):
    rows = personal_data.redact(personal_data.find_personal_data(make_docs(["ü a@b.c, 4111111111111111.", "clean", None]))).collect()
    assert [r.text for r in rows] == ["ü [EMAIL], [CARD].", "clean", None]


def measures(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = collections.Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_quality_measures_and_verdicts(make_docs):
    texts = [None, "", " \n", "a b c d e a b c d e a b", "x\nx\n\n y\nx", "w " * 3000, *(invented_words(i, 100) for i in range(40)),
             " ".join(f"{w}***" for w in invented_words(99, 100).split())]
    rows = {r.doc_id: r for r in quality_rules.judge_quality(make_docs(texts)).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures(text or "")
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert r.kept == (6 <= i < len(texts) - 1)


def test_verdicts_change_gradually_with_group_size(spark):
    # Texts of long invented words are usual in their own group and unlike all others.
    def kept(size):
        texts = [(i, invented_words(i, 30), "a", "common") for i in range(800)]
        texts += [(1000 + i, " ".join((w * 9)[:12 + i * 37 % 50] for w in invented_words(i, 30).split()), "b", "long") for i in range(size)]
        docs = spark.createDataFrame(texts, "doc_id long, text string, lang string, source string")
        return quality_rules.judge_quality(docs).where("doc_id >= 1000 and kept").count() / size

    shares = [kept(size) for size in (190, 199, 200, 210)]
    assert max(shares) - min(shares) < 0.05


def test_quality_model_on_held_out_texts(make_docs):
    # Invented texts: even numbers are plain, odd ones carry signs after each word.
    texts = [invented_words(i, 60) if i % 2 == 0 else " ".join(f"{w}!!" for w in invented_words(i, 60).split()) for i in range(300)]
    docs = make_docs([*texts, None, "", "word " * 50000])
    labels = docs.where("doc_id < 300").select("doc_id", ((F.col("doc_id") + 1) % 2).cast("int").alias("quality"))
    scores = quality_model.score_texts(docs, quality_model.trained_on_table(docs, labels)).join(labels, "doc_id", "left")
    rows = scores.withColumn("held", quality_model.held_out()).collect()
    assert len(rows) == 303 and all(0 <= r.score <= 1 for r in rows)
    assert all((r.score >= 0.5) == (r.quality == 1) for r in rows if r.held and r.quality is not None)


def test_empty_tables(make_docs):
    nothing = make_docs(["x"]).limit(0)
    labels = nothing.select("doc_id", F.lit(1).alias("quality"))
    assert personal_data.find_personal_data(nothing).count() == 0
    assert quality_rules.judge_quality(nothing).count() == 0
    assert quality_model.score_texts(nothing, quality_model.trained_on_table(nothing, labels)).count() == 0
