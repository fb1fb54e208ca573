"""Warehouse jobs: duplicates, repair, marks, exclusion, dense identities, repeatable loads."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pytest

from cardflow.config import RunSettings
from cardflow.operators.ordered import dense_numbering
from tests.conftest import SPAN, data_root

SETTINGS = RunSettings(first_day=SPAN[0], last_day=SPAN[1])


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(data_root(), request.param)


def test_numbering_ignores_partitioning(spark):
    rows = [(p, o) for p in range(3) for o in range(0, 400, 3)]
    df = spark.createDataFrame(rows, "src_partition int, src_offset bigint")
    want = {k: 100 + i for i, k in enumerate(sorted(rows))}
    for parts in (1, 7):
        got = {(r.src_partition, r.src_offset): r.n for r in
               dense_numbering(df.repartition(parts), ["src_partition", "src_offset"], start=100,
                               block=16, name="n").collect()}
        assert got == want
