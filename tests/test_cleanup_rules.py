"""The Spark clean-up chain against the plain-Python model of its rules, message by message."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cardflow.config import RunSettings
from cardflow.functions import jsonwire
from cardflow.operators import cleanup, validate
from cardflow.plans import dashboards, inputs
from tests import rules_model as model
from tests.conftest import SPAN, data_root, read_rows

SETTINGS = RunSettings(first_day=SPAN[0], last_day=SPAN[1])


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    tables = os.path.join(data_root(), request.param)
    rates = model.daily_rates(read_rows(tables, "rate_docs"), *SPAN)
    expected = model.outcomes(read_rows(tables, "txn_messages"), rates)
    return tables, expected


def test_parse_reasons_match(spark, case):
    tables, expected = case
    got = {(r.src_partition, r.src_offset): r.reason for r in
           cleanup.parsed_messages(inputs.messages(spark, tables)).select(
               "src_partition", "src_offset", "reason").collect()}
    want = {(e["src_partition"], e["src_offset"]): e["reason"] for e in expected}
    assert got == want


def test_landing_rows_match(spark, case):
    tables, expected = case
    got = {(r["src_partition"], r["src_offset"]): r.asDict() for r in
           inputs.clean_transactions(spark, tables, SETTINGS).collect()}
    want = {(e["src_partition"], e["src_offset"]): e for e in expected
            if e["outcome"] in ("rejected", "accepted")}
    assert set(got) == set(want)
    for key, w in want.items():
        g = got[key]
        for col, value in w["row"].items():
            assert g[col] == value, (key, col, g[col], value)
        assert g["ingest_date"] == w["ingest_date"]


def test_validation_matches(spark, case):
    tables, expected = case
    got = {(r.src_partition, r.src_offset): list(r.reasons) for r in
           validate.validate_rows(inputs.clean_transactions(spark, tables, SETTINGS)).collect()}
    want = {(e["src_partition"], e["src_offset"]): e["reasons"] for e in expected if "reasons" in e}
    assert got == want


def test_audit_matches(spark, case):
    tables, expected = case
    counts = collections.defaultdict(collections.Counter)
    for e in expected:
        c = counts[e["ingest_date"]]
        c["received"] += 1
        c[e["outcome"]] += 1
        if e["outcome"] == "accepted" and e["rate_source"] == "fallback":
            c["accepted_fallback"] += 1
    got = {r.ingest_date: r for r in dashboards.run_audit(spark, tables, SETTINGS).collect()}
    assert set(got) == set(counts)
    for day, c in counts.items():
        r = got[day]
        for col in ("received", "malformed", "filtered", "rejected", "accepted", "accepted_fallback"):
            assert getattr(r, col) == c[col], (day, col)
        assert r.malformed + r.filtered + r.rejected + r.accepted == r.received


def test_daily_spend_matches(spark, case):
    tables, expected = case
    want = collections.defaultdict(lambda: [0, 0, 0])
    for e in expected:
        if e["outcome"] == "accepted":
            row = e["row"]
            acc = want[(row["txn_date"], row["user_id"])]
            acc[0] += 1
            acc[1] += row["amount_usd"]
            acc[2] += row["amount_vnd"]
    got = {(r.txn_date, r.user_id): [r.txn_count, r.total_usd, r.total_vnd]
           for r in dashboards.daily_spend_report(spark, tables, SETTINGS).collect()}
    assert got == dict(want)


def test_fraud_rows_never_land(spark, case):
    tables, _ = case
    rows = inputs.clean_transactions(spark, tables, SETTINGS)
    assert rows.filter(F.col("is_fraud") != "No").count() == 0


# Made-up payloads covering each way a message can be malformed, or only look malformed.
EDGE_DOCUMENTS = [
    b'{"User": 1, "Time": true}', b'{"User": 1, "Time": "true"}', b'{"Merchant Name": {"a": 1}}',
    b'{"Errors?": [1]}', b'{"Zip": "NaN"}', b'{"Zip": NaN}', b'{"User": 1} trailing', b' {"User": 1} \n',
    b'{"Merchant State": NaN, "Errors?": "\\\\NaN\\"\\""}', b'null', b'{}', b'{"Time": "{x"}', b'{"User": "7"}',
    b'{"MCC": 5411.0}', b'{"User": 99999999999}', b'{"User": 1, "Card": 3', b'plain text', b'[1, 2]',
    b'{"Merchant Name": 3505782631026713625, "Amount": "$1,234.50"}', b'\xff\xfe{"User": 1}', None,
    b'{"Card": -5, "MCC": null, "Is Fraud?": "No "}',
]


def test_edge_documents(spark):
    rows = [(0, i, d, dt.datetime(2026, 3, 1)) for i, d in enumerate(EDGE_DOCUMENTS)]
    df = spark.createDataFrame(rows, "partition int, offset bigint, value binary, timestamp timestamp")
    got = {r.src_offset: r for r in cleanup.parsed_messages(df).collect()}
    for i, doc in enumerate(EDGE_DOCUMENTS):
        reason, fields = model.parse(doc)
        assert got[i].reason == reason, (doc, got[i].reason, reason)
        if fields is not None:
            for name, value in fields.items():
                g = got[i][name]
                assert g == value or (g != g and value != value), (doc, name, g, value)


def test_one_document_per_message(spark):
    # Made-up payloads: text after the first object, and odd values inside an extra key.
    reasons = {b'{"User": 1}{"User": 2}': "syntax", b'{"User": 1} }': "syntax", b"{'User': 1}": "syntax",
               b'{"User": 1}, {"User": 2}': "syntax", b'{"User": 1}] {}': "syntax",
               b'{"User": 1, "extra": {"Time": true}}': None, b'{"Zip": NaN, "extra": {"Time": [1]}}': None,
               b'{"Zip": NaN, "Time": false}': "type", b'{"Time": "}"}': None}
    rows = [(0, i, d, dt.datetime(2026, 3, 1)) for i, d in enumerate(reasons)]
    df = spark.createDataFrame(rows, "partition int, offset bigint, value binary, timestamp timestamp")
    got = {bytes(r.value): r.reason for r in cleanup.parsed_messages(df).collect()}
    assert got == reasons


def test_bare_nan_of_text_fields_only(spark):
    # Made-up texts in the old producer's spelling.
    gap = " \t\n" * 500
    texts = {'{"Errors?": NaN, "Zip": NaN}': '{"Errors?": null, "Zip": NaN}', '{"MCC":NaN,"Merchant State":NaN}': '{"MCC":NaN,"Merchant State":null}',
             f'{{"Time"{gap}:{gap}NaN{gap}}}': f'{{"Time"{gap}:{gap}null{gap}}}', '{"Amount": NaNs, "Time": "NaN"}': '{"Amount": NaNs, "Time": "NaN"}'}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", jsonwire.prepare_text(F.col("t"))).collect()
    assert {r[0]: r[1] for r in rows} == texts
