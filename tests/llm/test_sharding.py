"""Shards against a search over every possible capacity."""

from __future__ import annotations

import collections
import random
import zlib

import pytest
from pyspark.sql import functions as F

from cardflow.llm import sharding


def shards_needed(sizes, capacity):
    count, free = 1, capacity
    for size in sizes:
        if size > free:
            count, free = count + 1, capacity
        free -= size
    return count


def check(rows, texts, shards):
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    of_text, load, slots = {}, collections.Counter(), collections.defaultdict(list)
    for r in rows:
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(text) + 8, zlib.crc32(text), "bytes", None)
        assert of_text.setdefault(text, r.shard) == r.shard and 0 <= r.shard < shards
        load[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return max(load.values(), default=0)


@pytest.mark.parametrize("case", ["many", "few", "hot", "odd"])
def test_largest_shard_is_as_small_as_can_be(spark, make_docs, monkeypatch, case):
    # Few bits a step, so that small tables are divided several times.
    monkeypatch.setattr(sharding, "FIRST_BITS", 2)
    monkeypatch.setattr(sharding, "STEP_BITS", 2)
    monkeypatch.setattr(sharding, "NUMBERED_ROWS", 50)
    rng = random.Random(5)
    texts = {"many": [f"{i} " + "x" * rng.randrange(200) for i in range(700)], "few": ["a", "b", "b"],
             "hot": ["copy"] * 400 + [f"é{i}" for i in range(300)], "odd": [None, "", "", "y" * 5000, " ", "é" * 9]}[case]
    docs, shards = make_docs(texts), 5
    largest = check(sharding.shard_documents(docs, shards).collect(), texts, shards)
    sizes = collections.Counter()
    for r in docs.select(F.xxhash64(F.coalesce("text", F.lit(""))).alias("key"), "text").collect():
        sizes[r.key] += len((r.text or "").encode()) + 8
    ordered = [sizes[k] for k in sorted(sizes)]
    best = next(c for c in range(max(ordered), sum(ordered) + 1) if shards_needed(ordered, c) <= shards)
    assert largest <= best


def test_empty_table(make_docs):
    assert sharding.shard_documents(make_docs(["x"]).limit(0)).count() == 0
