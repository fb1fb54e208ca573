"""Source-file jobs: typing cells, JSON encoding and its round trip, profile, resumable replay."""

from __future__ import annotations

import json
import os
import re

import pytest

from cardflow.operators import cleanup
from cardflow.plans import replay
from cardflow.schemas import FIELD_NAMES, WIRE_FIELDS
from cardflow.session import work_dir
from tests.conftest import data_root, read_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(data_root(), request.param)


def _int(cell):
    if cell is None:
        return None
    s = cell.strip()
    if re.fullmatch(r"[+-]?\d+", s) and -2**31 <= int(s) < 2**31:
        return int(s)
    return None


def _num(cell):
    if cell is None:
        return None
    s = cell.strip()
    return float(s) if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", s) else None


def expected_typed(row):
    out, bad = {}, []
    for wire, name, kind in WIRE_FIELDS:
        cell = row[name]
        kind = kind.simpleString()
        value = _int(cell) if kind == "int" else _num(cell) if kind == "double" else cell
        if cell is not None and value is None:
            bad.append(wire)
        out[name] = value
    return out, bad


def test_scan_types_cells(spark, tables):
    want = {r["row_no"]: expected_typed(r) for r in read_rows(tables, "source_txn_csv")}
    for r in replay.scan_transactions_csv(spark, tables).collect():
        fields, bad = want[r.row_no]
        assert {n: r[n] for n in FIELD_NAMES} == fields, r.row_no
        assert list(r.bad_fields) == bad


def test_encode_round_trip(spark, tables):
    typed = {r["row_no"]: expected_typed(r)[0] for r in read_rows(tables, "source_txn_csv")}
    encoded = replay.encode_json(spark, tables)
    for r in encoded.collect():
        doc = json.loads(r.value)
        assert list(doc) == [w for w, _, _ in WIRE_FIELDS]
        assert "\\u" not in r.value or all(ord(c) < 128 for c in json.loads(r.value).get("Merchant Name") or "")
    # Parsing the encoded messages gives the typed rows back.
    as_messages = encoded.selectExpr("row_no as offset", "0 as partition", "encode(value, 'UTF-8') as value",
                                     "timestamp'2026-03-01 00:00:00' as timestamp")
    for r in cleanup.parsed_messages(as_messages).collect():
        assert r.reason is None
        assert {n: r[n] for n in FIELD_NAMES} == typed[r.src_offset]


def test_profile(spark, tables):
    rows = read_rows(tables, "source_txn_csv")
    got = {r.column_name: r for r in replay.source_column_profile(spark, tables).collect()}
    assert [got[w].position for w, _, _ in WIRE_FIELDS] == list(range(1, 16))
    for wire, name, _ in WIRE_FIELDS:
        cells = [r[name] for r in rows]
        bad = sum(1 for r in rows if wire in expected_typed(r)[1])
        assert (got[wire].cells, got[wire].nulls, got[wire].bad, got[wire].distinct_values) == (
            len(cells), sum(c is None for c in cells), bad, len({c for c in cells if c is not None}))


def test_replay_resumes_after_bookmark(spark, tables):
    marks = read_rows(tables, "replay_marks")
    mark = max(marks, key=lambda m: (m["saved_at"], m["last_row"]))["last_row"]
    want = sorted(r["row_no"] for r in read_rows(tables, "source_txn_csv") if r["row_no"] > mark)
    got = sorted(r.row_no for r in replay.source_replay_to_topic(spark, tables).collect())
    assert got == want


def test_replay_saves_bookmark_after_write(spark, tables):
    work = work_dir(spark, "test_replay")
    cells = spark.read.parquet(os.path.join(tables, "source_txn_csv.parquet"))
    marks = spark.read.parquet(os.path.join(tables, "replay_marks.parquet"))
    sent = replay.replay(spark, cells, marks, f"{work}/topic", f"{work}/marks", "source")
    saved = spark.read.parquet(f"{work}/marks").collect()
    assert [m.last_row for m in saved] == [max(r.row_no for r in sent.collect())]
    again = replay.replay(spark, cells, spark.read.parquet(f"{work}/marks"), f"{work}/topic2",
                          f"{work}/marks2", "source")
    assert again.count() == 0
