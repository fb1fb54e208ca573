"""Encoding, section counts and packing against the tokenizer libraries."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cardflow.llm import byte_bpe, packing, token_counts, tokenizer

TEXTS = [None, "", " ", "Hello world, it's 2024!\n\nñandú  über　東京", "<|endoftext|> is plain text", "a" * 700, "=" * 3000,
         "\n" * 40000 + "end", "word " * 5000, "long text. " * 200_000, "\U0001f600 \x00\x1c tab\t"]


@pytest.fixture(scope="module")
def ids():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_encode_and_decode(make_docs, ids):
    docs = make_docs(TEXTS)
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(docs)).collect()
    assert sorted(rows) == sorted(byte_bpe.round_trip(docs).collect())
    assert {r.doc_id: r.ids for r in rows} == dict(enumerate(ids))
    assert {r.doc_id: bytes(r.decoded).decode() for r in rows} == {i: t or "" for i, t in enumerate(TEXTS)}


def test_characters_of_every_kind_split_alike():
    # Made up: every character up to U+FFFF in a random order, once more with one beyond it.
    random = np.random.default_rng(7)
    characters = [chr(c) for c in range(0x10000) if not 0xD800 <= c < 0xE000]
    text = "".join(random.permutation(characters + list(" \n's'll'RE'd\t") * 2000))
    assert [*tokenizer.split_text(text + "x"), " \U0001f600"] == tokenizer.split_text(text + "x \U0001f600")


def test_many_long_pieces(make_docs):
    random = np.random.default_rng(8)
    texts = [" ".join("".join(random.choice(list("acgt"), n)) for n in random.integers(200, 1100, 60)) for _ in range(4)]
    coder = tokenizer.encoding(tokenizer.rank_file())
    assert {r.doc_id: r.ids for r in byte_bpe.encode_texts(make_docs(texts)).collect()} == {
        i: coder.encode_ordinary(text) for i, text in enumerate(texts)}


def test_sections_add_up(make_docs, ids):
    rows = token_counts.section_token_counts(make_docs(TEXTS)).collect()
    for i, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.section)
        assert sum(r.n_tokens for r in own) == len(ids[i])
        assert "".join((text or "")[r.start:r.end] for r in own) == (text or "")


def test_packing_fills_without_gaps(make_docs, ids):
    placed, pieces = {}, {}
    for r in packing.pack_documents(make_docs(TEXTS), with_ids=True).collect():
        placed.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, r.ids))
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
    for parts in placed.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE_TOKENS
    assert {d: [i for *_, part in sorted(p) for i in part] for d, p in pieces.items()} == {d: [*i, 0] for d, i in enumerate(ids)}


def test_best_fit_takes_the_tightest_place_and_closes_the_fullest():
    bins = packing.OpenSequences(10, 2)
    assert [bins.place(n) for n in (6, 7, 3, 5, 5, 4)] == [(0, 0), (1, 0), (1, 7), (2, 0), (2, 5), (0, 6)]
    bins = packing.OpenSequences(10, 2)
    assert [bins.place(n) for n in (6, 7, 8, 3, 4)] == [(0, 0), (1, 0), (2, 0), (0, 6), (3, 0)]


def test_packing_leaves_little_room(spark):
    random = np.random.default_rng(4)
    for lengths in ([1500, 548] * 3000, random.integers(1, packing.SEQUENCE_TOKENS + 1, 6000).tolist()):
        pieces = spark.createDataFrame([(i, 0, n) for i, n in enumerate(lengths)], "doc_id long, piece int, length long")
        used = packing.pack_pieces(pieces).select("sequence_id").distinct().count()
        assert used <= 1.01 * sum(lengths) / packing.SEQUENCE_TOKENS


def test_empty_tables(make_docs):
    nothing = make_docs(["x"]).limit(0)
    assert byte_bpe.decode_ids(byte_bpe.encode_texts(nothing)).count() == 0
    assert token_counts.section_token_counts(nothing).count() == 0
    assert packing.pack_documents(nothing).count() == 0
