"""Results that are kept up to date: repeats and failures change nothing, and readers see whole states."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter

from cardflow.operators import cleanup, offset_runs
from cardflow.plans import ingest
from cardflow.schemas import WAREHOUSE_SCHEMA
from cardflow.session import work_dir
from cardflow.sources import warehouse as wh

DAY = dt.date(2026, 3, 4)


def txn(i, offset=None, user=7, day=DAY, usd="2.00", vnd="46000.00"):
    """A made-up warehouse row."""
    return (i, user, 0, 2019, 5, 3, dt.date(2019, 5, 3), "06:21:00", Decimal(usd), Decimal(vnd), "Chip", f"m{offset}", "X", "", 0.0, 5411, "No", "No",
            0, i if offset is None else offset, day)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("block", [4, 1000])
def test_runs_of_offsets(spark, block):
    rng = random.Random(block)
    held = [(p, o) for p in range(2) for o in range(60) if rng.random() < 0.7]
    schema = "src_partition int, src_offset long"
    runs = offset_runs.runs_of(spark.createDataFrame(held + held[:9], schema), block)
    want = []
    for p, o in held:
        if want and want[-1][0] == p and want[-1][2] == o - 1:
            want[-1][2] = o
        else:
            want.append([p, o, o])
    assert rows_of(runs) == [tuple(w) for w in want]
    every = [(p, o) for p in range(3) for o in range(61)]
    assert rows_of(offset_runs.outside_runs(spark.createDataFrame(every, schema), runs, block)) == sorted(set(every) - set(held))


def test_days_of_a_table_are_replaced_in_one_write(spark, monkeypatch):
    path, later = work_dir(spark, "test_one_write"), DAY + dt.timedelta(days=1)
    wh.write_warehouse(spark.createDataFrame([txn(1), txn(2, user=8), txn(3, user=8, day=later)], WAREHOUSE_SCHEMA), path)
    written, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, target, *a, **k: (written.append(target), write(self, target, *a, **k)))
    ingest.replace_days(spark.read.parquet(path).where("user_id = 8"), path, [DAY, later])
    assert written == [path]
    assert rows_of(wh.read_warehouse(spark, path).select("transaction_id")) == [(2,), (3,)]


def test_replaced_day_without_rows_is_empty(spark):
    path = work_dir(spark, "test_replace")
    other = DAY + dt.timedelta(days=1)
    rows = spark.createDataFrame([txn(1), txn(2, day=other)], WAREHOUSE_SCHEMA)
    rows.write.partitionBy("ingest_date").parquet(path)
    ingest.replace_days(rows.where("transaction_id = 9"), path, [DAY])
    assert [r.transaction_id for r in spark.read.parquet(path).collect()] == [2]


def test_numbers_in_text_fields_keep_their_digits(spark):
    texts = ["1.50", "1E2", "-0.10", "12", '"1.50"', '"x"', "-4241608055689776683", "null", "NaN"]
    rows = [(None, f'{{"Amount": {t}, "User": 1}}'.encode(), "t", 0, i, dt.datetime(2026, 3, 4), 0) for i, t in enumerate(texts)]
    log = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    got = [r.amount for r in cleanup.parsed_messages(log).orderBy("src_offset").collect()]
    assert got == [json.loads(t) if t[0] == '"' else None if t[0] in "nN" else t for t in texts]
