"""Rate documents, the daily rate table and its coverage report, against the Python model."""

from __future__ import annotations

import collections
import datetime as dt
import os
from decimal import Decimal

import pytest

from cardflow.config import RunSettings
from cardflow.plans import inputs, steps
from cardflow.sources.rates import extract_rates, stored
from tests import rules_model as model
from tests.conftest import SPAN, data_root, read_rows

SETTINGS = RunSettings(first_day=SPAN[0], last_day=SPAN[1])


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(data_root(), request.param)


def test_extract_rates(spark, tables):
    docs = read_rows(tables, "rate_docs")
    want = collections.Counter((d["rate_date"], model.rate_of_doc(d["doc"])) for d in docs)
    got = collections.Counter((r.rate_date, r.vnd) for r in steps.extract_rates(spark, tables).collect())
    assert got == want


def test_rate_table(spark, tables):
    want = model.daily_rates(read_rows(tables, "rate_docs"), *SPAN)
    got = {r.rate_date: (r.rate, r.source) for r in steps.rate_table_refresh(spark, tables, SETTINGS).collect()}
    assert got == want


def test_rate_coverage(spark, tables):
    docs = read_rows(tables, "rate_docs")
    got = {r.rate_date: r for r in steps.rate_coverage_report(spark, tables, SETTINGS).collect()}
    assert len(got) == 30
    for day, r in got.items():
        mine = [d for d in docs if d["rate_date"] == day]
        usable = [model.rate_of_doc(d["doc"]) for d in mine if model.rate_of_doc(d["doc"]) is not None]
        assert (r.documents, r.usable, r.distinct_rates) == (len(mine), len(usable), len(set(usable)))
        assert r.rate_source == ("document" if usable else "fallback")


def test_rate_document_edge_cases(spark):
    # Made-up rate-service responses covering each way a response can be unusable.
    docs = [
        '{"conversion_rates": {"VND": 25432.5, "USD": 1}}',
        '{"conversion_rates": {"VND": "25000"}}',
        '{"result": "error", "error-type": "quota-reached"}',
        '{"conversion_rates": {"USD": 1}}',
        '{"conversion_rates": {"VND": 25432.1234565}}',
        '{"conversion_rates": {"VND": 25',
        '{"conversion_rates": {"VND": 25000}} {"conversion_rates": {}}',
    ]
    rows = [(dt.date(2026, 3, 1), dt.datetime(2026, 3, 1, i), d) for i, d in enumerate(docs)]
    df = spark.createDataFrame(rows, "rate_date date, fetched_at timestamp, doc string")
    got = [r.vnd for r in extract_rates(df).orderBy("fetched_at").collect()]
    assert got == [Decimal("25432.500000"), None, None, None, Decimal("25432.123457"), None, None]


def test_stream_triggers_do_not_work_out_the_rates(spark, small_dir):
    rates = inputs.daily_rates(spark, small_dir)
    kept = stored(rates)
    assert sorted(kept.collect()) == sorted(rates.collect())
    assert "from_json" not in kept._jdf.queryExecution().optimizedPlan().toString()
