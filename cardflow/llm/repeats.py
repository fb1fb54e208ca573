"""Passages that several documents share, found with a sparse suffix array.

Only the suffixes that start at content-selected positions are kept: the minimisers of 16-word
windows, of which any 50 words in a row hold at least one, the same one wherever they occur.
Suffixes whose first words occur in several documents are sorted; neighbours from different
documents are compared and the match is extended right and left, word by word. They are sorted by
the words that follow and again by the words that precede, because the longest match may lie on
either side; where different neighbours share different parts, the passages are compared by hash.
Matches of at least 50 words count. Documents with equal words are handled as one and reported as copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm.tables import slices, stage, text_bytes
from cardflow.llm.words import EXACT, Words, find_words, mix, window_hashes
from cardflow.sources.tables import read_table

MIN_WORDS = 50
ANCHOR_WORDS = 16
WINDOW = MIN_WORDS - ANCHOR_WORDS + 1
# Words kept on each side of an anchor; with its own words that is a whole passage either way.
REACH = MIN_WORDS - ANCHOR_WORDS
SUFFIX = "key long, right_words binary, left_words binary, doc_id long, pos int"


def anchors(hashes: np.ndarray) -> np.ndarray:
    """Positions of the minimisers of one text's word windows; none below MIN_WORDS words."""
    if len(hashes) < MIN_WORDS:
        return np.empty(0, np.int64)
    windows = window_hashes(hashes, ANCHOR_WORDS)
    chosen = np.arange(len(windows) - WINDOW + 1) + np.lib.stride_tricks.sliding_window_view(windows, WINDOW).argmin(axis=1)
    return np.unique(chosen)


def anchor_keys(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hash of the words of each anchor."""
    return window_hashes(hashes, ANCHOR_WORDS)[at].view(np.int64) if len(at) else np.empty(0, np.int64)


def _texts(batch: pa.RecordBatch) -> Words:
    return find_words(*text_bytes(batch.column("text")), fold_case=False)


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = _texts(batch)
        keys, marks = [], []
        for a, b in zip(found.first[:-1], found.first[1:], strict=True):
            own = found.hash[a:b]
            keys.append(np.unique(anchor_keys(own, anchors(own))))
            marks.append(int(mix(own + np.arange(b - a, dtype=np.uint64) * np.uint64(EXACT[0] | np.uint64(1))).sum(dtype=np.uint64).view(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(found.first), pa.int32()), pa.array(marks, pa.int64()),
             pa.array(keys, pa.list_(pa.int64()))], names=["doc_id", "n_words", "words_hash", "keys"])


def _runs(positions: list[int]) -> list[tuple[int, int]]:
    """First and last of positions so close together that matches around them leave no gap."""
    ends = [i for i in range(1, len(positions)) if positions[i] - positions[i - 1] > MIN_WORDS]
    return [(positions[i], positions[j - 1]) for i, j in zip([0, *ends], [*ends, len(positions)], strict=True)]


def _suffix_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words after and before each anchor with one of the text's ``wanted`` keys; beyond the text come zeros.

    Repeated words or lines give anchors with the same words on both sides. They share a row, that of the
    first, with the runs of their positions.
    """
    schema = pa.schema([("key", pa.int64()), ("right_words", pa.binary()), ("left_words", pa.binary()), ("doc_id", pa.int64()), ("pos", pa.int32()),
                        ("runs", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))])
    for batch in slices(batches):
        found = _texts(batch)
        codes = (found.hash >> np.uint64(32)).astype(">u4") | 1
        parts = []
        for row, wanted in enumerate(batch.column("wanted")):
            span = slice(found.first[row], found.first[row + 1])
            at = anchors(found.hash[span])
            keys = anchor_keys(found.hash[span], at)
            hit = np.isin(keys, wanted.values.to_numpy())
            own = np.concatenate([np.zeros(REACH, ">u4"), codes[span], np.zeros(REACH, ">u4")])
            same: dict[tuple, list[int]] = {}
            for key, pos in zip(keys[hit].tolist(), at[hit].tolist(), strict=True):
                after = pos + REACH + ANCHOR_WORDS
                same.setdefault((key, own[after:after + REACH].tobytes(), own[pos:pos + REACH][::-1].tobytes()), []).append(pos)
            doc_id = batch.column("doc_id")[row].as_py()
            parts += [(*words, doc_id, positions[0], _runs(positions)) for words, positions in same.items()]
        columns = zip(*parts, strict=True) if parts else [[]] * len(schema)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _common(words: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of leading words that rows ``a`` and ``b`` share."""
    differ = (words[a] != words[b]) | (words[a] == 0)
    return np.where(differ.any(axis=1), differ.argmax(axis=1), REACH)


def _word_codes(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), ">u4").reshape(-1, REACH)


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words that each suffix shares, before and after its anchor, with its neighbours from other documents.

    The suffixes at the task's two ends come out too (left is null), to be compared across tasks.
    """
    held, begun = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch]).combine_chunks()
        key, doc = table["key"].to_numpy(), table["doc_id"].to_numpy()
        place = np.arange(len(doc))
        # Within a run of one document's suffixes, the neighbours are those before and after the run.
        begins = np.concatenate([[True], (doc[1:] != doc[:-1]) | (key[1:] != key[:-1])])
        before = np.maximum.accumulate(np.where(begins, place, 0)) - 1
        closes = np.concatenate([begins[1:], [True]])
        after = np.minimum.accumulate(np.where(closes, place, len(doc))[::-1])[::-1] + 1
        a = np.concatenate([place[before >= 0], place[after < len(doc)]])
        b = np.concatenate([before[before >= 0], after[after < len(doc)]])
        same = (key[a] == key[b]) & (doc[a] != doc[b])
        a, b = a[same], b[same]
        yield _reaches(table.select(["key", "doc_id", "pos"]).take(pa.array(a)),
                       _common(_word_codes(table["left_words"]), a, b), _common(_word_codes(table["right_words"]), a, b))
        if not begun and after[0] < len(doc):
            begun = True
            yield from _edges(table.slice(0, int(after[0]) + 1))
        held = table.slice(max(0, int(before[-1])))
    if held is not None:
        yield from _edges(held)


def _reaches(suffixes: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    none = pa.nulls(len(suffixes), pa.binary())
    key, doc, pos = (suffixes[c].combine_chunks() for c in ("key", "doc_id", "pos"))
    return pa.RecordBatch.from_arrays([key, none, none, doc, pos, pa.array(left, pa.int32()), pa.array(right, pa.int32())],
                                      names=["key", "right_words", "left_words", "doc_id", "pos", "left", "right"])


def _edges(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    none = pa.nulls(len(rows), pa.int32())
    return iter(rows.append_column("left", none).append_column("right", none).combine_chunks().to_batches())


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash and start of each MIN_WORDS words around an anchor that its neighbours do not rule out."""
    for batch in batches:
        table = pa.Table.from_batches([batch])
        key, left, right = (table[c].to_numpy() for c in ("key", "left", "right"))
        sides = []
        for column in ("left_words", "right_words"):
            codes = _word_codes(table[column]).astype(np.uint64)
            hashes = np.zeros((len(key), REACH + 1), np.uint64)
            for k in range(REACH):
                hashes[:, k + 1] = mix(hashes[:, k] + codes[:, k])
            sides.append(hashes)
        for n in range(REACH + 1):
            at = np.flatnonzero((n <= left) & (REACH - n <= right))
            window = mix(mix(sides[0][at, n] + np.uint64(n)) + sides[1][at, REACH - n] + key[at].view(np.uint64))
            rows = table.select(["doc_id", "pos", "open"]).take(pa.array(at)).combine_chunks()
            yield pa.RecordBatch.from_arrays(
                [pa.array(window.view(np.int64)), *(rows[c].combine_chunks() for c in ("doc_id", "pos")),
                 pa.array(np.full(len(at), n), pa.int32()), rows["open"].combine_chunks()],
                names=["passage", "doc_id", "pos", "before", "open"])


def merged_spans(spans: DataFrame) -> DataFrame:
    """Join overlapping or touching spans (start, end) of each doc_id."""
    start = F.array().cast("array<struct<start int, end int>>")

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        grown = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(last.start.alias("start"), F.greatest(last.end, span.end).alias("end"))))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1)).end >= span.start), grown).otherwise(F.concat(done, F.array(span)))

    return (spans.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
            .select("doc_id", F.explode(F.aggregate("spans", start, add)).alias("s")).select("doc_id", "s.start", "s.end"))


def _neighbour_reaches(suffixes: DataFrame, words: str) -> DataFrame:
    """Shared words (key, doc_id, pos, left, right) among suffixes sorted by the words on one side of their anchors."""
    order, schema = ["key", words, "doc_id", "pos"], f"{SUFFIX}, left int, right int"
    compared = stage(suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
                     .mapInArrow(_compare_neighbours, schema), "reaches")
    # The few suffixes at the ends of each task are left to compare with those of the next task.
    edges = compared.where("left is null").drop("left", "right").distinct().coalesce(1).sortWithinPartitions(*order)
    across = edges.mapInArrow(_compare_neighbours, schema)
    return compared.unionByName(across).where("left is not null").select("key", "doc_id", "pos", "left", "right")


def _matches(suffixes: DataFrame) -> DataFrame:
    """Stretches around the anchors of ``suffixes`` that other documents share: doc_id, pos of the anchor,
    and the words ``before`` it and from it on (``after``).

    Sorted neighbours share the most words on the side they are sorted by, so they tell how far any
    match can reach on either side. Where one neighbour reaches as far on both, it has the whole match.
    Otherwise several documents may each share a part, and the passages in question are compared by hash.
    """
    compared = _neighbour_reaches(suffixes, "right_words").union(_neighbour_reaches(suffixes, "left_words"))
    best = compared.groupBy("key", "doc_id", "pos").agg(
        F.max("left").alias("left"), F.max("right").alias("right"), F.max(F.col("left") + F.col("right")).alias("both"),
        F.collect_set(F.when(F.col("left") + F.col("right") >= REACH, F.struct("left", "right"))).alias("found"))
    best = stage(best.where(F.col("left") + F.col("right") >= REACH).withColumn("open", F.expr("both < left + right")), "best")
    direct = best.select("doc_id", "pos", F.explode("found").alias("m")).select(
        "doc_id", "pos", F.col("m.left").alias("before"), (F.col("m.right") + ANCHOR_WORDS).alias("after"))
    asked = best.join(best.where("open").select("key").distinct(), "key", "left_semi").select("doc_id", "pos", "left", "right", "open")
    windows = stage(suffixes.join(asked, ["doc_id", "pos"])
                    .mapInArrow(_window_rows, "passage long, doc_id long, pos int, before int, open boolean"), "windows")
    shared = windows.groupBy("passage").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.max("open").alias("asked"))
    settled = (windows.where("open").join(shared.where("low <> high and asked").select("passage"), "passage", "left_semi")
               .select("doc_id", "pos", "before", (MIN_WORDS - F.col("before")).alias("after")))
    return direct.union(settled).distinct()


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Word spans of ``docs`` (doc_id, text) that also occur in another document.

    Returns doc_id, start and end (in words, end exclusive) of each stretch covered by matches of
    at least MIN_WORDS words, and copy_of: the smallest doc_id with exactly the same words if
    there are several. Documents without such a passage have no row, nor do null, empty and short
    texts. A passage repeated only within one document does not count.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = stage(docs.mapInArrow(_anchor_rows, "doc_id long, n_words int, words_hash long, keys array<long>")
                 .where(f"n_words >= {MIN_WORDS}"), "anchors")
    same = ["words_hash", "n_words"]
    copies = rows.groupBy(*same).agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    first = copies.select(F.col("first_id").alias("doc_id")).distinct()
    hits = rows.join(first, "doc_id").select("doc_id", F.explode("keys").alias("key"))
    shared = hits.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low <> high").select("key")
    wanted = hits.join(shared, "key").groupBy("doc_id").agg(F.collect_set("key").alias("wanted"))
    suffixes = stage(docs.join(wanted, "doc_id").mapInArrow(_suffix_rows, f"{SUFFIX}, runs array<struct<first int, last int>>"), "suffixes")
    matched = _matches(suffixes.drop("runs")).join(suffixes.select("doc_id", "pos", "runs"), ["doc_id", "pos"])
    found = matched.select("doc_id", "before", "after", F.explode("runs").alias("run")).select(
        "doc_id", (F.col("run.first") - F.col("before")).alias("start"), (F.col("run.last") + F.col("after")).alias("end"))
    whole = (rows.select("doc_id", *same).join(copies.where("first_id <> last_id"), same)
             .select("doc_id", F.lit(0).alias("start"), F.col("n_words").alias("end"), F.col("first_id").alias("copy_of")))
    partly = merged_spans(found).join(whole.select("doc_id").distinct(), "doc_id", "left_anti")
    return partly.withColumn("copy_of", F.lit(None).cast("long")).unionByName(whole.distinct())


def _passage_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash and position of every MIN_WORDS words in a row within a text's spans."""
    for batch in slices(batches):
        found = _texts(batch)
        for row, spans in enumerate(batch.column("spans").to_pylist()):
            passages = window_hashes(found.hash[found.first[row]:found.first[row + 1]], MIN_WORDS).view(np.int64)
            at = np.concatenate([np.arange(s["start"], s["end"] - MIN_WORDS + 1) for s in spans])
            yield pa.RecordBatch.from_arrays(
                [pa.array(passages[at]), pa.array(np.full(len(at), batch.column("doc_id")[row].as_py())), pa.array(at, pa.int32())],
                names=["passage", "doc_id", "start"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the words in ``cuts`` from each text, and rows that have no words left by it."""
    for batch in slices(batches):
        found, keep, texts = _texts(batch), [], []
        for row, cuts in enumerate(batch.column("cuts").to_pylist()):
            text = batch.column("text")[row].as_py()
            if cuts:
                a, b = found.first[row], found.first[row + 1]
                data = text.encode()
                base = int(text_bytes(batch.column("text").slice(0, row + 1))[1][-1]) - len(data)
                begins = np.append(found.start[a:b] - base, len(data))
                parts, at = [], 0
                for c in cuts:
                    parts.append(data[at:begins[c["start"]]])
                    at = begins[c["end"]]
                text = b"".join([*parts, data[at:]]).decode()
            keep.append(not cuts or bool(text.strip(" \t\n\v\f\r")))
            texts.append(text)
        done = batch.drop_columns(["cuts"])
        yield done.set_column(done.schema.get_field_index("text"), "text", pa.array(texts, pa.string())).filter(pa.array(keep))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Cut every shared passage of ``docs`` (doc_id, text) except in the smallest doc_id that has it.

    All columns stay. Documents left without words are dropped; the others keep their text as is.
    """
    spans = repeated_passages(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    passages = stage(docs.select("doc_id", "text").join(spans, "doc_id")
                     .mapInArrow(_passage_rows, "passage long, doc_id long, start int"), "passages")
    # Written first, so that the join reads plain tables on both sides and Spark can split a very common passage.
    first = stage(passages.groupBy("passage").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
                  .where("first_id <> last_id").drop("last_id"), "first_passages")
    later = (passages.join(first, "passage").where("doc_id <> first_id")
             .select("doc_id", "start", (F.col("start") + MIN_WORDS).alias("end")))
    cuts = merged_spans(later).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts"))
    return docs.join(cuts, "doc_id", "left").select(*docs.columns, "cuts").mapInArrow(_cut, docs.schema)


def shared_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of every document that another document repeats."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))
