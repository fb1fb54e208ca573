"""Byte-level BPE encoding and decoding as SQL over token-position rows.

Each task keeps an embedded DuckDB database in memory with the merge table. The distinct pieces
of its texts become rows of adjacent token pairs; a recursive query joins them with the merge
table and contracts each piece's leftmost pair of lowest rank until no pair can merge. Decoding
joins token ids with their bytes and puts them together by an ordered aggregation.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable, Iterator

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from cardflow.llm.tables import slices
from cardflow.llm.tokenizer import encoding, rank_file, split_text, token_ranks
from cardflow.sources.tables import read_table

PIECES_PER_QUERY = 20_000
# A piece of n bytes makes up to n * n rows: n steps over n pairs.
ROWS_PER_QUERY = 1_000_000
TOKENS_PER_QUERY = 500_000
# Longer pieces (nearly always runs of one sign) would take seconds each and are encoded by the tokenizer library.
MAX_PIECE_BYTES = 1000
# Pieces remembered by a Python worker; beyond this it starts afresh, which costs time but no memory.
REMEMBERED_PIECES = 400_000
HELD_SLICES = 16

# Input pairs: piece, pos and next_pos (of the left and right token), left_id, right_id.
MERGE_PIECES_SQL = """
WITH RECURSIVE state(piece, pos, next_pos, left_id, right_id, step) AS (
    SELECT piece, pos, next_pos, left_id, right_id, 0 FROM pairs
    UNION ALL
    (WITH lowest AS (
        SELECT s.piece, min((m.merged_id::BIGINT << 32) + (s.pos << 16) + s.next_pos) AS packed
        FROM state s JOIN merges m ON m.pair = (s.left_id::BIGINT << 16) + s.right_id
        GROUP BY s.piece
    ), chosen AS (
        SELECT piece, (packed >> 32)::INT AS merged_id, ((packed >> 16) & 65535)::INT AS pos,
               (packed & 65535)::INT AS next_pos
        FROM lowest
    )
    SELECT s.piece, CASE WHEN s.pos = c.next_pos THEN c.pos ELSE s.pos END, s.next_pos,
           CASE WHEN s.pos = c.next_pos THEN c.merged_id ELSE s.left_id END,
           CASE WHEN s.next_pos = c.pos THEN c.merged_id ELSE s.right_id END, s.step + 1
    FROM state s JOIN chosen c ON s.piece = c.piece
    WHERE s.pos <> c.pos)
), final AS (SELECT piece, max(step) AS step FROM state GROUP BY piece)
SELECT piece, list(left_id ORDER BY pos) || [arg_max(right_id, pos)] AS ids
FROM state JOIN final USING (piece, step) GROUP BY piece ORDER BY piece
"""

# Input tokens: text, pos, id. The database has one thread, so the aggregation takes the rows in their order.
DECODE_SQL = """
SELECT text, unhex(string_agg(hex, '')) AS bytes
FROM (SELECT text, hex FROM tokens JOIN vocabulary USING (id) ORDER BY text, pos) GROUP BY text ORDER BY text
"""


def _database(name: str, table: pa.Table) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
    con.register("source", table)
    con.execute(f"CREATE TABLE {name} AS SELECT * FROM source")
    con.unregister("source")
    return con


@functools.cache
def merge_database(path: str) -> duckdb.DuckDBPyConnection:
    """An in-memory database with the merge table of a rank file."""
    ranks = token_ranks(path)
    merges = [((left << 16) + right, rank) for token, rank in ranks.items() for i in range(1, len(token))
              if (left := ranks.get(token[:i])) is not None and (right := ranks.get(token[i:])) is not None]
    pairs, merged = np.array(merges, np.int64).T
    return _database("merges", pa.table({"pair": pairs, "merged_id": merged.astype(np.int32)}))


@functools.cache
def vocabulary_database(path: str) -> duckdb.DuckDBPyConnection:
    """An in-memory database with the bytes of each token of a rank file."""
    ranks = token_ranks(path)
    return _database("vocabulary", pa.table({"id": pa.array(ranks.values(), pa.int32()), "hex": [t.hex() for t in ranks]}))


def _query(con: duckdb.DuckDBPyConnection, name: str, rows: pa.Table, sql: str) -> pa.Table:
    con.register(name, rows)
    try:
        return con.sql(sql).to_arrow_table()
    finally:
        con.unregister(name)


def merge_pieces(path: str, pieces: list[bytes]) -> list[np.ndarray]:
    """Token ids of pieces of at least two bytes, none of which is itself a token."""
    ranks = token_ranks(path)
    single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
    lengths = np.array([len(p) for p in pieces])
    ids = single[np.frombuffer(b"".join(pieces), np.uint8)]
    piece = np.repeat(np.arange(len(pieces), dtype=np.int32), lengths)
    pos = (np.arange(len(ids)) - np.repeat(np.cumsum(lengths) - lengths, lengths)).astype(np.int32)
    left = np.flatnonzero(piece[1:] == piece[:-1])
    merged = _query(merge_database(path), "pairs", pa.table({
        "piece": piece[left], "pos": pos[left], "next_pos": pos[left + 1],
        "left_id": ids[left], "right_id": ids[left + 1]}), MERGE_PIECES_SQL).column("ids").combine_chunks()
    return np.split(merged.values.to_numpy().astype("<i4"), merged.offsets.to_numpy()[1:-1])


class Pieces(dict):
    """Numbers of the pieces met so far, by piece; a new one gets the next number and waits to be encoded."""

    def __init__(self, path: str) -> None:
        super().__init__()
        self.path = path
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.waiting: list[str] = []
        # The token ids of piece i are ids[bounds[i]:bounds[i + 1]].
        self.ids, self.bounds = np.empty(0, np.int32), np.zeros(1, np.int64)

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        self.waiting.append(piece)
        return number

    def encode_waiting(self) -> None:
        ranks = token_ranks(self.path)
        found, left = [b""] * len(self.waiting), []
        for i, piece in enumerate(self.waiting):
            raw = piece.encode()
            if raw in ranks:
                found[i] = ranks[raw].to_bytes(4, "little")
            elif len(raw) > MAX_PIECE_BYTES:
                found[i] = np.array(encoding(self.path)._encode_single_piece(raw), "<i4").tobytes()
            else:
                left.append((i, raw))
        query = np.cumsum([len(raw) ** 2 for _, raw in left]) // ROWS_PER_QUERY
        bounds = [0, *np.flatnonzero(np.diff(query)) + 1, len(left)] if left else []
        for part in (left[begin:end] for begin, end in itertools.pairwise(bounds)):
            for (i, _), ids in zip(part, merge_pieces(self.path, [raw for _, raw in part]), strict=True):
                found[i] = ids.tobytes()
        ends = self.bounds[-1] + np.cumsum([len(ids) // 4 for ids in found], dtype=np.int64)
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(found), "<i4")])
        self.bounds = np.concatenate([self.bounds, ends])
        self.waiting = []

    def ids_of(self, texts: list[np.ndarray]) -> pa.ListArray:
        """Token ids of texts given as the numbers of their pieces."""
        numbers = np.concatenate(texts)
        first, lengths = self.bounds[numbers], self.bounds[numbers + 1] - self.bounds[numbers]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(first - ends[:-1], lengths) + np.arange(ends[-1])]
        offsets = ends[np.concatenate([[0], np.cumsum([len(t) for t in texts])])]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))


@functools.cache
def known_pieces(path: str) -> Pieces:
    """Shared by the tasks that a Python worker runs one after another."""
    return Pieces(path)


def _encode(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held = known_pieces(path), []

        def release() -> Iterator[pa.RecordBatch]:
            known.encode_waiting()
            for doc_ids, texts in held:
                yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), known.ids_of(texts)], names=["doc_id", "ids"])
            held.clear()
            if len(known) > REMEMBERED_PIECES:
                known.forget()

        # Slices wait, as piece numbers, until their new pieces fill a query.
        for batch in slices(batches):
            held.append((batch.column("doc_id").to_pylist(),
                         [np.fromiter(map(known.__getitem__, split_text(text.as_py() or "")), np.int32) for text in batch.column("text")]))
            if len(known.waiting) >= PIECES_PER_QUERY or len(held) == HELD_SLICES:
                yield from release()
        yield from release()
    return encode


def encode_texts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every whole text: doc_id, ids array<int>.

    Null and empty texts have no ids. Strings that look like special tokens are ordinary text.
    Repeated rows are encoded each; other columns of ``docs`` are ignored.
    """
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(_encode(rank_file(tokenizer_dir)), "doc_id long, ids array<int>"))


def _decode(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("ids").fill_null([])
            ids = column.flatten()
            text = np.repeat(np.arange(batch.num_rows, dtype=np.int32), column.value_lengths().to_numpy(zero_copy_only=False))
            parts: list[list[bytes]] = [[] for _ in range(batch.num_rows)]
            # A text that runs over the end of a query goes on in the next one.
            for at in range(0, len(ids), TOKENS_PER_QUERY):
                span = slice(at, at + TOKENS_PER_QUERY)
                found = _query(vocabulary_database(path), "tokens", pa.table({
                    "text": text[span], "pos": np.arange(len(text[span]), dtype=np.int32), "id": ids[span]}), DECODE_SQL)
                for row, raw in zip(found.column("text").to_pylist(), found.column("bytes").to_pylist(), strict=True):
                    parts[row].append(raw)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(map(b"".join, parts), pa.binary())], names=[*batch.schema.names, "decoded"])
    return decode


def decode_ids(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes that the token ids in ``ids`` stand for; null ids are empty."""
    return encoded.mapInArrow(_decode(rank_file(tokenizer_dir)), StructType([*encoded.schema, StructField("decoded", BinaryType())]))


def round_trip(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``decode_ids(encode_texts(docs))`` in one pass over the texts, which needs half the Python workers."""
    path = rank_file(tokenizer_dir)
    encode, decode = _encode(path), _decode(path)
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(lambda batches: decode(encode(batches)), "doc_id long, ids array<int>, decoded binary"))


def encoded_document_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    return round_trip(read_table(spark, tables_dir, "documents")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
