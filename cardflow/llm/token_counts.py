"""Token counts of document sections, from one encoding of each whole document.

A document is encoded once; the byte length of each token gives its span. Sections are the
document's lines, each with its closing line feed. Token spans are joined to sections by
position, and a token that crosses a boundary counts for the section holding its first byte.
Section counts therefore always add up to the document's count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm.tables import slices
from cardflow.llm.tokenizer import encode, rank_file, token_lengths
from cardflow.sources.tables import read_table


def section_ends(data: np.ndarray) -> np.ndarray:
    """Byte ends of the lines of a text; an empty text is one empty section."""
    ends = np.flatnonzero(data == 10) + 1
    return ends if len(ends) and ends[-1] == len(data) else np.append(ends, len(data))


def _attribute(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = token_lengths(path)
        for batch in slices(batches):
            parts = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                data = np.frombuffer(text.encode(), np.uint8)
                ends = section_ends(data)
                starts = np.concatenate([[0], ends[:-1]])
                token_ends = np.cumsum(lengths[encode(path, text)])
                token_starts = np.concatenate([[0], token_ends[:-1]])[:len(token_ends)]
                owned = np.searchsorted(token_starts, np.append(starts, len(data)))
                crossing = np.isin(ends[:-1], token_ends, invert=True)
                chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                parts.append((np.arange(len(ends)), chars[starts], chars[ends], np.diff(owned), np.append(crossing, False)))
            rows = np.repeat(np.arange(batch.num_rows), [len(p[0]) for p in parts])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows))] + [pa.array(np.concatenate(c)) for c in zip(*parts, strict=True)],
                names=["doc_id", "section", "start", "end", "n_tokens", "crossed"])
    return count


def section_token_counts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per document and section: doc_id, section (from 0), start and end in code points,
    n_tokens, and crossed (a token runs over the section's end, counted here or before).

    Null and empty texts have one empty section without tokens. Repeated rows each give their own
    sections; other columns of ``docs`` are ignored.
    """
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(_attribute(rank_file(tokenizer_dir)),
                        "doc_id long, section long, start long, end long, n_tokens long, crossed boolean"))


def document_section_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    return section_token_counts(read_table(spark, tables_dir, "documents"))
