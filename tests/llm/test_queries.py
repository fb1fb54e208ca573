"""The queries over whole tables, digests included, and the pipeline's stages, on a small made-up table."""

from __future__ import annotations

import hashlib
import os

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cardflow.llm import byte_bpe, packing, personal_data

from .conftest import TEXT_SCHEMA, invented_words

PASSAGE = invented_words(5, 60)
# Invented personal data; the card number is a public test value.
TEXTS = [None, "", "mail a@b.co or +1 555 123 4567", "ñ 4111 1111 1111 1111 at 10.0.0.1", invented_words(1, 90), invented_words(1, 90),
         f"{invented_words(2, 30)} {PASSAGE} {invented_words(3, 30)}", f"{invented_words(4, 30)} {PASSAGE} me@example.com"]
SPANS = {2: "email:5:11,phone:15:30", 3: "ip:25:33,card:2:21"}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    rows = [(i, t, "en", "a", 1, 2, 3) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, TEXT_SCHEMA).selectExpr("*", "length(text)::long AS n_chars").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(8)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_personal_data_digests(spark, tables):
    rows = {r.doc_id: r for r in personal_data.personal_data_spans(spark, tables).collect()}
    assert {i: rows[i].base_sha256 for i in range(4)} == {i: sha(SPANS.get(i, "")) for i in range(4)}
    assert (rows[2].n_email, rows[2].n_phone, rows[3].n_card, rows[3].n_ip, rows[7].n_email) == (1, 1, 1, 1, 1)


def test_encoding_and_packing_digests(spark, tables):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    got = {r.doc_id: tuple(r)[1:] for r in byte_bpe.encoded_document_digests(spark, tables).collect()}
    assert got == {i: (len(own), sha(" ".join(map(str, own))), sha(TEXTS[i] or "")) for i, own in enumerate(ids)}
    assert {r.doc_id: r.length for r in packing.packed_documents(spark, tables).collect()} == {i: len(own) + 1 for i, own in enumerate(ids)}


def test_pipeline_stages(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    steps = dict(corpus_pipeline.STAGES)

    def texts(name):
        kept = steps[name](spark, docs, tables)
        assert kept.columns == docs.columns
        return {r.doc_id: r.text for r in kept.collect()}

    assert texts("quality_model") == dict(enumerate(TEXTS))
    assert texts("near_duplicates") == {i: t for i, t in enumerate(TEXTS) if i != 5}
    cut = texts("repeated_passages")
    assert cut[6] == TEXTS[6] and PASSAGE not in cut[7] and 5 not in cut
    assert texts("personal_data")[7] == TEXTS[7].replace("me@example.com", "[EMAIL]")
    assert sum(len(r.ids) for r in steps["packing"](spark, docs, tables).collect()) == packing.packed_documents(spark, tables).agg({"length": "sum"}).first()[0]
