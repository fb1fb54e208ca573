"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import collections
import math
import random
import re

import pytest

from cardflow.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(texts, items, results):
    counted = {i: collections.Counter(terms_of(t)) for i, t in enumerate(texts)}
    counted = {i: c for i, c in counted.items() if c}
    n_docs, length = len(counted), sum(c.total() for c in counted.values())
    held = collections.Counter(t for c in counted.values() for t in c)
    for item, text in items.items():
        scores = []
        for doc, counts in counted.items():
            m = 100 - 50 + (50 * counts.total() * n_docs) // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * m))
                        for t in set(terms_of(text)) if counts[t])
            if score:
                scores.append((-score, doc))
        yield from ((item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:results], 1))


@pytest.mark.parametrize("block", [7, 2048])
def test_search_equals_brute_force(spark, make_docs, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", block)
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", 13)
    monkeypatch.setattr(lexical_search, "FIRST_SHARE", 3)
    rng = random.Random(block)
    # Made-up words, the first ones in almost every text.
    words = [f"Wörd{i}" for i in range(90)]
    texts = [", ".join(rng.choice(words[:rng.choice([5, 90])]) for _ in range(rng.randrange(1, 60))) for _ in range(400)]
    texts += [None, "", "-- !", "ÉÀ éà Straße STRASSE", "wörd1 " * 30000] + texts[:40]
    items = {i: " ".join(rng.sample(words, rng.randrange(1, 30))) for i in range(40)} | {90: "", 91: "unheard", 92: "éà ÉÀ strasse", 93: None}
    found = lexical_search.search_documents(make_docs(texts).repartition(3), spark.createDataFrame(list(items.items()), "item_id long, text string"), 10)
    assert sorted(tuple(r) for r in found.collect()) == sorted(brute_force(texts, items, 10))


def test_empty_tables(spark, make_docs):
    items = spark.createDataFrame([(1, "a b"), (1, "a c")], "item_id long, text string")
    assert lexical_search.search_documents(make_docs(["a"]).limit(0), items).count() == 0
    assert lexical_search.search_documents(make_docs(["a"]), items.limit(0)).count() == 0
    assert [r.doc_id for r in lexical_search.search_documents(make_docs(["c x", "d", "e"]), items).collect()] == [0]
