"""Pack tokenised documents into training sequences of a fixed length.

Documents are tokenised whole, each closed by an end token, and only those longer than a sequence
are cut. Pieces are dealt to packers; each places its own one after another by best fit: a bitset marks
which amounts of free space exist, and a piece goes where the least space remains. A fixed number of
sequences is open at a time, and the fullest closes first. Pieces arrive in small groups of mixed lengths,
the long ones of a group first, so that short pieces keep filling what long ones leave. Only lengths are
packed; token ids are attached to the result.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cardflow.llm.tables import slices, stage
from cardflow.llm.tokenizer import encode, rank_file
from cardflow.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_TOKEN = 0
# Sequence ids of one packer start at its number times this.
PACKER_IDS = 1 << 40
PIECES_PER_PACKER = 100_000
OPEN_SEQUENCES = 2048
# Pieces of a group, about; most of its long pieces can then stay open until short ones fill them.
GROUP_PIECES = 2048


def cut(length: int, size: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: whole if it fits, else full pieces after a shorter first one."""
    first = length % size or size
    return [(0, min(first, length))] + [(at, size) for at in range(first, length, size)]


class OpenSequences:
    """Places pieces by best fit among a bounded number of open sequences."""

    def __init__(self, size: int, most_open: int, first_id: int = 0) -> None:
        self.size, self.most_open, self.next_id = size, most_open, first_id
        self.free = 0  # bit f is set if a sequence with f free tokens is open
        self.by_free: dict[int, list[int]] = {}
        self.open = 0

    def _take(self, free: int) -> int:
        same = self.by_free[free]
        sequence = same.pop()
        if not same:
            self.free ^= 1 << free
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that a piece goes to and its offset there."""
        fitting = self.free >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.open == self.most_open:
                self._take((self.free & -self.free).bit_length() - 1)
            sequence, free = self.next_id, self.size
            self.next_id += 1
        left = free - length
        if left:
            self.by_free.setdefault(left, []).append(sequence)
            self.free |= 1 << left
            self.open += 1
        return sequence, self.size - free


def _tokenise(path: str, size: int, with_ids: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.append(encode(path, text.as_py() or ""), np.uint32(END_TOKEN)).astype("<u4")
                for number, (start, length) in enumerate(cut(len(ids), size)):
                    part = ids[start:start + length]
                    rows.append((doc_id, number, start, length, zlib.crc32(part), part if with_ids else None))
            columns = list(zip(*rows, strict=True))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()] + [pa.list_(pa.int32())] * with_ids
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=False)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids)
    return pieces


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None, size: int = SEQUENCE_TOKENS,
                 with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``size`` tokens of each document (doc_id, text; null text is empty)."""
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(_tokenise(rank_file(tokenizer_dir), size, with_ids), schema))


def _pack(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, current = None, None
        for batch in batches:
            placed = []
            for number, length in zip(batch.column("packer").to_pylist(), batch.column("length").to_pylist(), strict=True):
                if number != current:
                    packer, current = OpenSequences(size, OPEN_SEQUENCES, number * PACKER_IDS), number
                placed.append(packer.place(length))
            kept = batch.drop_columns(["packer"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array([p[0] for p in placed], pa.int64()), pa.array([p[1] for p in placed], pa.int64())],
                names=[*kept.schema.names, "sequence_id", "offset"])
    return place


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece (doc_id, piece, length, any other columns) its sequence_id and offset.

    The number of packers follows the number of pieces, so each packs about as many at any scale.
    Equal rows are separate pieces; an empty table gives an empty result.
    """
    count = pieces.count()
    packers = count // PIECES_PER_PACKER + 1
    groups = count // packers // GROUP_PIECES + 1
    mixed = F.xxhash64("doc_id", "piece")
    dealt = pieces.withColumn("packer", F.pmod(mixed, F.lit(packers)).cast("int"))
    group = F.pmod(F.shiftright(mixed, 32), F.lit(groups))
    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return (dealt.repartitionById(packers, "packer").sortWithinPartitions("packer", group, F.desc("length"), "doc_id", "piece")
            .mapInArrow(_pack(size), schema))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False) -> DataFrame:
    """Tokenise and pack whole documents; one row per piece, with its token ids if asked for.

    Null and empty texts are a single end token. Other columns of ``docs`` are ignored.
    """
    pieces = token_pieces(docs, tokenizer_dir, with_ids=with_ids)
    if not with_ids:
        return pack_pieces(stage(pieces, "token_pieces"))
    # Repeated rows are alike in all columns, so each piece gets a number of its own to find its ids by.
    pieces = stage(pieces.withColumn("number", F.monotonically_increasing_id()), "token_pieces")
    return pack_pieces(pieces.drop("ids")).join(pieces.select("number", "ids"), "number").drop("number")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
