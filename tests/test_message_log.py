"""Message-log health reports against brute-force Python over the same rows."""

from __future__ import annotations

import collections
import datetime as dt
import hashlib
import os

import pytest

from cardflow.operators import ordered
from cardflow.plans import message_log
from tests.conftest import data_root, read_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(data_root(), request.param)


def _day(ts):
    return ts.astimezone(dt.timezone.utc).date()


def test_offset_gaps(spark, tables):
    by_part = collections.defaultdict(set)
    for m in read_rows(tables, "txn_messages"):
        by_part[m["partition"]].add(m["offset"])
    want = set()
    for p, offs in by_part.items():
        ordered_offs = sorted(offs)
        for a, b in zip(ordered_offs, ordered_offs[1:]):
            if b > a + 1:
                want.add((p, a + 1, b - 1, b - a - 1))
    got = {tuple(r) for r in message_log.topic_offset_gaps(spark, tables).collect()}
    assert got == want


def test_offset_gaps_across_small_blocks(spark):
    rows = [(0, o) for o in [3, 4, 9, 10, 11, 30, 31, 64, 65, 200]] + [(1, o) for o in [0, 1, 2]]
    df = spark.createDataFrame(rows, "partition int, offset bigint")
    got = {tuple(r) for r in ordered.missing_runs(df, "partition", "offset", block=8).collect()}
    assert got == {(0, 5, 8), (0, 12, 29), (0, 32, 63), (0, 66, 199)}


def test_late_messages(spark, tables):
    by_part = collections.defaultdict(list)
    for m in read_rows(tables, "txn_messages"):
        by_part[m["partition"]].append(m)
    want = {}
    for p, msgs in by_part.items():
        msgs.sort(key=lambda m: m["offset"])
        top = None
        for m in msgs:
            if top is not None and top > m["timestamp"]:
                lag = (top - m["timestamp"]) // dt.timedelta(microseconds=1)
                want[(p, m["offset"])] = (_day(m["timestamp"]), lag, _day(m["timestamp"]) != _day(top))
            top = m["timestamp"] if top is None else max(top, m["timestamp"])
    got = {(r.src_partition, r.src_offset): (r.ingest_date, r.lag_micros, r.late_across_midnight)
           for r in message_log.late_message_report(spark, tables).collect()}
    assert got == want


def test_late_rows_across_small_blocks(spark):
    ts = [5, 1, 7, 2, 9, 9, 3, 10, 4]
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(0, i, base + dt.timedelta(seconds=t)) for i, t in enumerate(ts)]
    df = spark.createDataFrame(rows, "partition int, offset bigint, timestamp timestamp")
    got = {r.offset: (r.prior_max - r.timestamp).total_seconds()
           for r in ordered.late_rows(df, "partition", "offset", "timestamp", block=2).collect()}
    assert got == {1: 4.0, 3: 5.0, 6: 6.0, 8: 6.0}


def test_replayed_messages(spark, tables):
    groups = collections.defaultdict(list)
    for m in read_rows(tables, "txn_messages"):
        if m["value"] is not None:
            groups[hashlib.sha256(m["value"]).hexdigest()].append(m)
    want = {}
    for members in groups.values():
        if len(members) >= 2:
            first = min(members, key=lambda m: (m["partition"], m["offset"]))
            days = [_day(m["timestamp"]) for m in members]
            want[(first["partition"], first["offset"])] = (len(members), min(days), max(days))
    got = {(r.first_partition, r.first_offset): (r.copies, r.first_ingest_date, r.last_ingest_date)
           for r in message_log.replayed_message_report(spark, tables).collect()}
    assert got == want
