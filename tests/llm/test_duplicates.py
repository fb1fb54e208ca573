"""Near duplicates and shared passages against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from cardflow.llm import components, near_duplicates, repeats

from .conftest import invented_words

WORD = re.compile(r"[^ \t-\r]+")


def shingles(text):
    found = WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def groups(texts):
    sets, top = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = max(top[i], top[j]), min(top[i], top[j])
                top = [new if t == old else t for t in top]
    return [(len(s), t) for s, t in zip(sets, top)]


def edited(text, seed, edits):
    words, pick = text.split(), random.Random(seed)
    for k in range(edits):
        words[pick.randrange(len(words))] = f"edit{seed}n{k}"
    return " ".join(words)


def test_near_duplicates_match_brute_force(make_docs):
    base = invented_words(1, 200)
    texts = [None, "", "  \n", "one two", "ONE two", "one two three", base, base, base.upper(), invented_words(2, 3000)]
    texts += [edited(base, seed, seed % 9) for seed in range(60)]
    rows = near_duplicates.near_duplicate_groups(make_docs(texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == dict(enumerate(groups(texts)))
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_near_duplicates_of_nothing_and_of_repeated_rows(make_docs):
    docs = make_docs([invented_words(1, 30)])
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0
    assert [r.component_id for r in near_duplicates.near_duplicate_groups(docs.union(docs)).collect()] == [0, 0]


def test_many_short_texts_are_compared_in_small_tiles(spark, monkeypatch):
    # Texts i and i + 1500 are equal, and all share one bucket.
    sets = spark.createDataFrame([(i, bytearray(np.arange(4, dtype=np.uint64) + np.uint64(i % 1500 * 4))) for i in range(3000)],
                                 "doc_id long, shingles binary")
    buckets = sets.selectExpr("1L as key", "doc_id", "doc_id as component", "4L as n_shingles")
    links = near_duplicates._compare_tiles(buckets, sets).collect()
    assert sorted((r.a, r.b) for r in links) == [(i + 1500, i) for i in range(1500)]
    monkeypatch.setattr(near_duplicates, "_tile_links", lambda tile: pa.table({"a": [tile.num_rows], "b": [0]}))
    assert max(r.a for r in near_duplicates._compare_tiles(buckets, sets).collect()) < 2500


def test_components_of_chains_stars_and_self_links(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 150)] + [(7, 7)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 10 for i in range(11, 41)}, **{i: 100 for i in range(101, 150)}}


def shared_words(texts):
    words, owners = [WORD.findall(t or "") for t in texts], {}
    for i, w in enumerate(words):
        for k in range(len(w) - 49):
            owners.setdefault(tuple(w[k:k + 50]), set()).add(i)
    return {i: found for i, w in enumerate(words)
            if (found := {k + d for k in range(len(w) - 49) if len(owners[tuple(w[k:k + 50])]) > 1 for d in range(50)})}


def test_shared_passages_match_brute_force(make_docs):
    passage, short = invented_words(5, 60), invented_words(6, 49)
    texts = [None, "", invented_words(10, 80), *(f"{invented_words(s, 30 + s)}\n{passage} {invented_words(s + 50, 40)}" for s in range(20, 26)),
             f"{invented_words(30, 50)} {short}", f"{short} {invented_words(31, 50)}", *["same " * 300] * 2, invented_words(40, 70), invented_words(40, 70)]
    covered = {}
    for r in repeats.repeated_passages(make_docs(texts)).collect():
        covered.setdefault(r.doc_id, set()).update(range(r.start, r.end))
    assert covered == shared_words(texts)


def test_cutting_leaves_each_passage_once(make_docs):
    passage = invented_words(5, 60)
    texts = [f"é  first {passage} end.", f"second\t{passage}\n ü end", "clean  text ", None, passage]
    docs = make_docs(texts)
    left = repeats.without_repeats(docs)
    assert left.columns == docs.columns
    assert {r.doc_id: r.text for r in left.collect()} == {0: texts[0], 1: "second\tü end", 2: texts[2], 3: None}
    assert repeats.repeated_passages(docs.limit(0)).count() == 0


def test_passages_between_better_neighbours_are_found(make_docs):
    # The first two texts share 60 words; others share more words with the first one, on one side each.
    words = invented_words(7, 200).split()
    texts = [" ".join(words), " ".join(["a"] * 3 + words[60:120] + ["b"] * 3)]
    texts += [f"c{i} " + " ".join(words[start:start + 49]) + f" d{i}" for i, start in enumerate(range(30, 120, 5))]
    texts += [f"e{i} " + " ".join(words[start:start + 52]) + f" f{i}" for i, start in enumerate(range(0, 140, 3))]
    covered = {}
    for r in repeats.repeated_passages(make_docs(texts)).collect():
        covered.setdefault(r.doc_id, set()).update(range(r.start, r.end))
    assert covered == shared_words(texts)


def test_passages_among_repeating_words(make_docs):
    # Made-up texts of few words and of a common line, so the same words precede and follow many anchors.
    rng, line = random.Random(8), invented_words(3, 11)
    texts = []
    for i in range(60):
        parts = [[rng.choice("ab")] * rng.randrange(1, 60) + ["c"] * rng.randrange(3) for _ in range(6)]
        texts.append(" ".join(sum(parts, [])) + f" own{i} " + f"{line}\n" * rng.randrange(12) + invented_words(i + 10, 20))
    covered = {}
    for r in repeats.repeated_passages(make_docs(texts)).collect():
        covered.setdefault(r.doc_id, set()).update(range(r.start, r.end))
    assert covered == shared_words(texts)
