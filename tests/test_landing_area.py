"""Landing, archiving and loading CSV parts: every text survives, repeats add nothing, failures stay whole."""

from __future__ import annotations

import collections
import datetime as dt
import json
import os

import pytest

from cardflow.operators import cleanup
from cardflow.schemas import LANDED_CSV_HEADER, WAREHOUSE_COLUMNS, WIRE_KEYS
from cardflow.session import work_dir
from cardflow.sources import landing_area
from cardflow.sources.messages import read_message_stream
from cardflow.streaming import jobs

# Made-up merchant names with everything that CSV readers stumble over.
NAMES = ["", " a ", 'say "hi"', '"', "a,b", "one\ntwo", "\n", "x\r\ny", "cr\rcr", "tab\t", "ñ 東京", "\\", "\\N", "ends\\", 'q",\n"r\\"', "\\\n", "#"]
DAY = dt.datetime(2026, 3, 4, 12, tzinfo=dt.timezone.utc)
COLUMNS = [c for c in WAREHOUSE_COLUMNS if c not in ("transaction_id", "src_partition", "src_offset")]


def message(i, name):
    fields = [7, i, 2019, 5, 3, "06:21", "$12345678.90", "Chip Transaction", name, "X", None, 12345678.0, 5411, None, "No"]
    return json.dumps(dict(zip(WIRE_KEYS, fields, strict=True))).encode()


@pytest.fixture
def log(spark):
    """Made-up messages of three days, a malformed one and one the warehouse refuses among them."""
    values = [message(i, n) for i, n in enumerate(NAMES)] + [b"{", message(99, None), message(0, NAMES[0])]
    rows = [(None, v, "t", 0, i, DAY + dt.timedelta(days=i % 3), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")


def multiset(df):
    return collections.Counter(tuple(r) for r in df.select(*COLUMNS).collect())


def test_landing_a_commit_again_changes_nothing(spark, log):
    root = work_dir(spark, "test_commit")
    rates = spark.createDataFrame([], "rate_date date, rate decimal(14,6), source string")
    rows = jobs.landed_csv_columns(cleanup.clean_transactions(log, rates))
    landing_area.land_parts(rows, root, "1")
    before = {(r.folder, r.path_suffix) for r in landing_area.landed_files(spark, root).collect()}
    landing_area.land_parts(rows, root, "1")
    after = [(r.folder, r.path_suffix) for r in landing_area.landed_files(spark, root).collect()]
    assert len({folder for folder, _ in before}) == 3 and sorted(before) == sorted(after)


def part(day, name, rows):
    """A landed part, as a row of a listing."""
    text = "\n".join([",".join(LANDED_CSV_HEADER), *rows, ""]).encode()
    return f"transactions_{day:%d%m%Y}/transactions_csv", name, "FILE", int(day.timestamp() * 1000), len(text), text


def line(i, name):
    """A landed line with its merchant name in quotes, the way the stream escapes it."""
    quoted = name.replace("\\", "\\\\").replace('"', '\\"')
    return f'7,{i},2019,05,03,06:21:00,$1.50,Chip,"{quoted}",X,"",1.2345678E7,5411,No,No,34500.00,03/05/2019'


def listing_of(spark, parts):
    return spark.createDataFrame(parts, "folder string, path_suffix string, type string, modification_time long, length long, content binary")
