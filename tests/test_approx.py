"""Sketch-based reports stay within their stated error of the exact answer."""

from __future__ import annotations

import collections
import math
import os

import pytest

from cardflow.config import RunSettings
from cardflow.plans import dashboards, inputs
from tests.conftest import SPAN, data_root

SETTINGS = RunSettings(first_day=SPAN[0], last_day=SPAN[1])


@pytest.fixture(scope="module", params=["sf0.1", "odd"])
def accepted(spark, request):
    tables = os.path.join(data_root(), request.param)
    rows = inputs.accepted_transactions(spark, tables, SETTINGS).select(
        "ingest_date", "user_id", "card", "amount_usd").collect()
    return tables, rows


def test_distinct_estimates_within_five_percent(spark, accepted):
    tables, rows = accepted
    cards, users = collections.defaultdict(set), collections.defaultdict(set)
    for r in rows:
        cards[r.ingest_date].add((r.user_id, r.card))
        users[r.ingest_date].add(r.user_id)
    got = {r.ingest_date: r for r in dashboards.approx_distinct_cards_daily(spark, tables, SETTINGS).collect()}
    assert set(got) == set(cards)
    for day in cards:
        assert abs(got[day].cards_estimate - len(cards[day])) <= 0.05 * len(cards[day])
        assert abs(got[day].users_estimate - len(users[day])) <= 0.05 * len(users[day])


def test_quantiles_within_one_percent_of_rank(spark, accepted):
    tables, rows = accepted
    by_day = collections.defaultdict(list)
    for r in rows:
        by_day[r.ingest_date].append(r.amount_usd)
    got = {r.ingest_date: r for r in dashboards.approx_amount_quantiles(spark, tables, SETTINGS).collect()}
    assert set(got) == set(by_day)
    for day, values in by_day.items():
        values.sort()
        n = len(values)
        assert got[day].n == n
        for q, value in ((0.5, got[day].median_usd), (0.95, got[day].p95_usd)):
            target = math.ceil(q * n)
            lo, hi = max(1, math.floor(target - 0.01 * n)), min(n, math.ceil(target + 0.01 * n))
            assert value in values[lo - 1:hi], (day, q)
