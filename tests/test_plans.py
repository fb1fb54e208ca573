"""Physical plans: filters reach the scan, day reads prune partitions, no Python runs per row,
the rate table is broadcast, and the payload parse is not repeated inside filters."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cardflow.config import RunSettings
from cardflow.plans import accounts, ingest, inputs
from cardflow.session import work_dir
from tests.conftest import SPAN

SETTINGS = RunSettings(first_day=SPAN[0], last_day=SPAN[1])


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(mid_dir):
    return mid_dir


def test_day_reads_prune_partitions(spark, tables):
    work = work_dir(spark, "plan_landing")
    ingest.land(inputs.clean_transactions(spark, tables, SETTINGS), f"{work}/landing", mode="overwrite")
    day = ingest.read_landing(spark, f"{work}/landing").filter(F.col("ingest_date") == F.lit(SPAN[0]))
    plan = plan_of(day)
    assert "PartitionFilters: [isnotnull(ingest_date" in plan


def test_cleanup_has_no_python_and_broadcasts_rates(spark, tables):
    plan = plan_of(inputs.accepted_transactions(spark, tables, SETTINGS))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    assert "Generate explode" in plan


def test_payload_parse_is_not_copied_into_filters(spark, tables):
    plan = inputs.accepted_transactions(spark, tables, SETTINGS)._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert not any("from_json" in line for line in filters)


def test_message_checks_are_compiled(spark, tables):
    # What a generator computes itself is interpreted for every message.
    plan = inputs.accepted_transactions(spark, tables, SETTINGS)._jdf.queryExecution().optimizedPlan().toString()
    generators = [line for line in plan.splitlines() if "Generate explode" in line]
    assert generators
    assert not any("from_json" in line or "CASE WHEN" in line for line in generators)


def test_messages_of_a_case_file_are_parsed_once(spark, small_dir):
    def parses(df):
        return "from_json" in df._jdf.queryExecution().optimizedPlan().toString()

    assert parses(inputs.clean_transactions(spark, small_dir))
    assert not parses(accounts.fraud_case_file(spark, small_dir))
