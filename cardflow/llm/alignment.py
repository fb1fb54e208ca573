"""Align the tokens of two tokenizers over the same text, and count which tokens go together.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, a group ends; tokens
of one group are linked. The work on tokens is columnar: token lists are flattened with the row they
came from, running sums of byte lengths give every token's end, and a hash join on (row, end) finds
the ends that both tokenizers share.

How many documents hold a linked pair of ids is counted in two steps. Each slice of texts adds up its
own pairs; Spark merges these partial counts and sends every slice back the counts of its pairs. So a
pair that most documents hold travels once a slice, not once a document.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm.tables import slices, stage
from cardflow.llm.tokenizer import encode, rank_file, token_ranks
from cardflow.sources.tables import read_table

# What is written before an id: nothing at the text's start, else by what begins there.
SEPARATORS = ["", ",", ";", "|"]
# Ids of both tokenizers are smaller.
VOCABULARY = 1 << 16
_COUNTS = "doc_id long, n_a long, n_b long, n_groups long, n_links long"
# A slice has a row for each text, with the places of its pairs in the slice's list and their links,
# and a row for the list itself (listed), with the pairs and the number of texts that hold each.
_SLICED = f"slice long, listed boolean, {_COUNTS}, groups_sha256 string, pairs array<long>, numbers array<int>"


def piece_model(tokenizer_dir: str | None = None) -> str:
    """Path of the 32k-piece model; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@functools.cache
def _pieces(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


@functools.cache
def rank_bytes(path: str) -> pa.Array:
    """Bytes of each token of a rank file, by id."""
    return pa.array([token for token, _ in sorted(token_ranks(path).items(), key=lambda item: item[1])], pa.binary())


@functools.cache
def piece_bytes(path: str) -> pa.Array:
    """Bytes of each piece of a model, by id: a single byte, or text with U+2581 for a space."""
    model = _pieces(path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return pa.array([bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
                     for i, p in enumerate(pieces)], pa.binary())


@functools.cache
def _written_ids(size: int) -> pa.Array:
    """Every id in decimal after each of the separators."""
    return pa.array([f"{mark}{i}" for mark in SEPARATORS for i in range(size)])


class Tokens:
    """Tokens of several texts, flattened: id, row of their text, and end in bytes from the text's start."""

    def __init__(self, ids: list, vocabulary: pa.Array) -> None:
        self.first = np.concatenate([[0], np.cumsum([len(i) for i in ids], dtype=np.int64)])
        flat = np.concatenate([np.empty(0, np.int32), *(np.asarray(i, np.int32) for i in ids)])
        nested = pa.ListArray.from_arrays(pa.array(self.first, pa.int32()), pa.array(flat))
        self.id = pc.list_flatten(nested)
        self.row = pc.list_parent_indices(nested).to_numpy().astype(np.int32)
        sizes = pc.binary_length(vocabulary).take(self.id).to_numpy()
        self.total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])  # running sum over all texts
        self.end = (self.total[1:] - self.total[self.first[self.row]]).astype(np.int32)

    def count(self) -> np.ndarray:
        return np.diff(self.first)

    def ends(self) -> pa.Table:
        return pa.table({"row": self.row, "end": self.end})

    def spell(self, vocabulary: pa.Array) -> list[memoryview]:
        """The bytes of every text's tokens, joined."""
        data = memoryview(vocabulary.take(self.id).buffers()[2] or b"").cast("B")
        bounds = self.total[self.first]
        return [data[i:j] for i, j in zip(bounds[:-1], bounds[1:], strict=True)]


def shared_ends(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Row and running byte position of every end that tokens of both sides have, in order."""
    both = a.ends().join(b.ends(), ["row", "end"], join_type="inner", use_threads=False)
    row = both["row"].to_numpy()
    position = both["end"].to_numpy() + a.total[a.first[row]]
    order = np.argsort(position)
    return row[order], position[order]


def written_groups(a: Tokens, b: Tokens, group_a: np.ndarray, group_b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray,
                   bounds: np.ndarray) -> tuple[memoryview, np.ndarray]:
    """Text 'a1,a2|b1;a3|b2' of all groups, and its byte bounds by row."""
    before_a = np.concatenate([[0], np.cumsum(in_a)])
    before_b = np.concatenate([[0], np.cumsum(in_b)])
    # Place of each token when the two sides of every group follow one another.
    at_a = np.arange(len(group_a)) + before_b[group_a]
    at_b = np.arange(len(group_b)) + before_a[group_b + 1]
    size = len(at_a) + len(at_b)
    ids = np.empty(size, np.int32)
    ids[at_a], ids[at_b] = a.id.to_numpy(), b.id.to_numpy()
    mark = np.ones(size, np.int32)
    mark[before_a[:-1] + before_b[:-1]] = 2
    mark[before_a[1:] + before_b[:-1]] = 3
    starts = (a.first + b.first)[:-1]
    mark[starts[starts < (a.first + b.first)[1:]]] = 0
    text = _written_ids(VOCABULARY).take(pa.array(mark * VOCABULARY + ids))
    return memoryview(text.buffers()[2] or b""), np.frombuffer(text.buffers()[1], np.int32)[bounds]


def linked_pairs(a: Tokens, b: Tokens, group_a: np.ndarray, group_b: np.ndarray, group_row: np.ndarray) -> pa.Table:
    """Links of every row and pair of ids. Equal ids of a group are counted before they are paired."""
    def side(tokens: Tokens, group: np.ndarray, name: str) -> pa.Table:
        ids = pa.table({"group": group.astype(np.int32), name: tokens.id})
        return ids.group_by(["group", name], use_threads=False).aggregate([([], "count_all")]).rename_columns(["group", name, f"n_{name}"])

    pairs = side(a, group_a, "a").join(side(b, group_b, "b"), "group", join_type="inner", use_threads=False)
    key = (pairs["a"].to_numpy().astype(np.int64) << 32) | pairs["b"].to_numpy()
    links = pa.table({"row": group_row[pairs["group"].to_numpy()], "pair": key, "links": pc.multiply(pairs["n_a"], pairs["n_b"])})
    return links.group_by(["row", "pair"], use_threads=False).aggregate([("links", "sum")])


def _align(ranks: str, model: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def tokens(texts: list[str | None]) -> tuple[Tokens, Tokens]:
        words = [rank_bytes(ranks), piece_bytes(model)]
        ids = [[encode(ranks, f" {t}") if t else () for t in texts], _pieces(model).encode([t or "" for t in texts], num_threads=1)]
        sides = [Tokens(*side) for side in zip(ids, words, strict=True)]
        spelled = zip(*(side.spell(known) for side, known in zip(sides, words, strict=True)), strict=True)
        changed = [i for i, (t, (a, b)) in enumerate(zip(texts, spelled, strict=True)) if not a == b == (f" {t}" if t else "").encode()]
        if changed:
            for i in changed:
                ids[0][i] = ids[1][i] = ()
            sides = [Tokens(*side) for side in zip(ids, words, strict=True)]
        return sides[0], sides[1]

    def align(batch: pa.RecordBatch, number: int) -> pa.RecordBatch:
        a, b = tokens(batch.column("text").to_pylist())
        rows = batch.num_rows
        group_row, group_end = shared_ends(a, b)
        group_a = np.searchsorted(group_end, a.total[1:])
        group_b = np.searchsorted(group_end, b.total[1:])
        in_a, in_b = (np.bincount(g, minlength=len(group_end)) for g in (group_a, group_b))
        n_links = np.concatenate([[0], np.cumsum(in_a * in_b)])
        groups = np.searchsorted(group_row, np.arange(rows + 1))
        text, bounds = written_groups(a, b, group_a, group_b, in_a, in_b, a.first + b.first)
        digests = [hashlib.sha256(text[i:j]).hexdigest() if j > i else "" for i, j in zip(bounds[:-1], bounds[1:], strict=True)]

        pairs = linked_pairs(a, b, group_a, group_b, group_row)
        listed, place, held = np.unique(pairs["pair"].to_numpy(), return_inverse=True, return_counts=True)
        order = np.argsort(pairs["row"].to_numpy(), kind="stable")
        lists = np.append(np.searchsorted(pairs["row"].to_numpy()[order], np.arange(rows + 1)), len(order) + len(listed))
        places = np.concatenate([place[order], listed]).astype(np.int64)
        numbers = np.concatenate([pairs["links_sum"].to_numpy()[order], held]).astype(np.int32)

        def column(values: np.ndarray) -> pa.Array:
            return pa.array(np.append(values, 0).astype(np.int64))

        return pa.RecordBatch.from_arrays(
            [pa.array([number] * (rows + 1)), pa.array([False] * rows + [True]),
             pa.concat_arrays([batch.column("doc_id"), pa.nulls(1, pa.int64())]),
             column(a.count()), column(b.count()), column(np.diff(groups)), column(np.diff(n_links[groups])),
             pa.array([*digests, ""]),
             pa.ListArray.from_arrays(pa.array(lists, pa.int32()), pa.array(places)),
             pa.ListArray.from_arrays(pa.array(lists, pa.int32()), pa.array(numbers))],
            names=["slice", "listed", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "numbers"])

    def align_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(slices(batches), first):
            yield align(batch, number)
            # Arrow keeps freed memory for itself otherwise, and workers share an executor's.
            pa.default_memory_pool().release_unused()
    return align_all


def _rate(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """Add the counts of a slice's pairs to its texts: n_best and count_sum."""
    order = np.argsort(counts["place"].to_numpy())
    count, best = counts["documents"].to_numpy()[order], counts["is_best"].to_numpy()[order]
    texts = texts.combine_chunks()
    lists = texts["pairs"].combine_chunks()
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), dtype=np.int64)])
    place, links = pc.list_flatten(lists).to_numpy(), pc.list_flatten(texts["numbers"].combine_chunks()).to_numpy().astype(np.int64)
    sums = [np.concatenate([[0], np.cumsum(v, dtype=np.int64)]) for v in (links * best[place], links * count[place])]
    kept = texts.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
    for name, total in zip(("n_best", "count_sum"), sums, strict=True):
        kept = kept.append_column(name, pa.array(np.diff(total[bounds])))
    return kept.append_column("groups_sha256", texts["groups_sha256"])


def align_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the byte-level BPE (A) and the piece BPE (B) over each text, led by a space.

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links (pairs of tokens that share a group), n_best (links
    whose pair is held by as many documents as any pair of the same A id), count_sum (documents that hold the
    pair, summed over links) and groups_sha256 (digest of all groups, written as 'a1,a2|b1;a3|b2').

    Texts that are null, empty, or that a tokenizer changes have no tokens: zeros and ''. Repeated rows count
    as documents of their own. An empty table gives an empty result; other columns are ignored.
    """
    sliced = stage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                   .mapInArrow(_align(rank_file(tokenizer_dir), piece_model(tokenizer_dir)), _SLICED), "aligned_texts")
    listed = (sliced.where("listed").select("slice", F.posexplode(F.arrays_zip("pairs", "numbers")).alias("place", "held"))
              .select("slice", "place", F.col("held.pairs").alias("pair"), F.col("held.numbers").alias("n")))
    counts = stage(listed.groupBy("pair").agg(F.sum("n").alias("documents")), "pair_counts")
    highest = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("documents").alias("most"))
    rated = (counts.join(highest, F.shiftright("pair", 32) == F.col("a"))
             .select("pair", "documents", (F.col("documents") == F.col("most")).cast("int").alias("is_best")))
    of_slice = listed.join(rated, "pair").select(F.col("slice").alias("owner"), "place", "documents", "is_best")
    return (sliced.where("NOT listed").groupBy("slice").cogroup(of_slice.groupBy("owner"))
            .applyInArrow(_rate, f"{_COUNTS}, n_best long, count_sum long, groups_sha256 string"))


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aligned tokens of every document."""
    return align_tokens(read_table(spark, tables_dir, "documents"))
