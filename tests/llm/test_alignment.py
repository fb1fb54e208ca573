"""Token alignment against a plain version that compares all tokens of a text."""

from __future__ import annotations

import collections
import hashlib
import os

import sentencepiece
from tokenizers import Tokenizer

from cardflow.llm import alignment
from cardflow.llm.tokenizer import rank_file

# Made-up texts: changed by a tokenizer (U+2581), control strings, odd white space, long runs, repeated rows.
TEXTS = [None, "", " ", "the cat sat", "The cat sat on 12345 mats.", "the cat sat", "a▁b", "</s> <s> <0x41> <|endoftext|>", "ñandú  über　東京\n\n\tx",
         "\U0001f600\U0001f680", "=" * 900 + "-" * 77, "abc" * 400, "  two  spaces  ", "the dog sat " * 300, "\r\n \x00 nul"]


def plain_groups(text, ranks, pieces):
    if not text:
        return []
    tokenizer, model = ranks
    a = [(i, alignment.rank_bytes(rank_file())[i].as_py()) for i in tokenizer.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, pieces[i].as_py()) for i in model.encode(text)]
    if not b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
        return []
    groups, i, j = [], 0, 0
    while i < len(a):
        left, right, size_a, size_b = [a[i][0]], [b[j][0]], len(a[i][1]), len(b[j][1])
        i, j = i + 1, j + 1
        while size_a != size_b:
            if size_a < size_b:
                left.append(a[i][0])
                size_a, i = size_a + len(a[i][1]), i + 1
            else:
                right.append(b[j][0])
                size_b, j = size_b + len(b[j][1]), j + 1
        groups.append((left, right))
    return groups


def test_alignment_equals_plain_walk(make_docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=alignment.piece_model())
    pieces = alignment.piece_bytes(alignment.piece_model())
    groups = [plain_groups(t, (tokenizer, model), pieces) for t in TEXTS]
    links = [[(a, b) for left, right in g for a in left for b in right] for g in groups]
    documents = collections.Counter(pair for own in links for pair in set(own))
    most = collections.defaultdict(int)
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    want = {}
    for i, (g, own) in enumerate(zip(groups, links, strict=True)):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        want[i] = (i, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(own),
                   sum(documents[p] == most[p[0]] for p in own), sum(documents[p] for p in own),
                   hashlib.sha256(written.encode()).hexdigest() if g else "")
    assert sum(bool(g) for g in groups) >= 11 and not groups[6]
    got = {r.doc_id: tuple(r) for r in alignment.align_tokens(make_docs(TEXTS).repartition(3)).collect()}
    assert got == want


def test_empty_table(make_docs):
    assert alignment.align_tokens(make_docs(["x"]).limit(0)).count() == 0
    assert [tuple(r) for r in alignment.align_tokens(make_docs([None])).collect()] == [(0, 0, 0, 0, 0, 0, 0, "")]
