"""Lookups in clustered tables against a plain filter, and the files they open."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardflow.session import work_dir
from cardflow.sources import clustered

SCHEMA = "user_id int, txn_date date, is_fraud string, amount int"
FILES = 32


@pytest.fixture(scope="module")
def table(spark):
    day = dt.date(2019, 1, 1)
    # Made up: user 7 has a third of all rows; some users and dates are missing; one row comes twice.
    rows = [(7 if i % 3 == 0 else i * 31 % 500, day + dt.timedelta(days=i * 17 % 700), "No", i) for i in range(12_000)]
    rows += [(None, day, "No", -1), (3, None, None, -2), (3, day, "No", -3), (3, day, "No", -3)]
    df = spark.createDataFrame(rows, SCHEMA)
    path = work_dir(spark, "clustered_test")
    clustered.write_clustered(df, path, ["user_id", "txn_date"], FILES, bounded=["is_fraud"])
    return df, path


@pytest.mark.parametrize("ranges", [
    {"user_id": (3, 3)}, {"user_id": (7, 7)}, {"txn_date": (dt.date(2019, 5, 1), dt.date(2019, 5, 9))},
    {"user_id": (7, 7), "txn_date": (dt.date(2019, 5, 1), dt.date(2019, 5, 9))}, {"user_id": (900, 999)}, {"is_fraud": ("Yes", "Yes")}])
def test_lookup_equals_a_filter(spark, table, ranges):
    df, path = table
    for column, (low, high) in ranges.items():
        df = df.where(F.col(column).between(F.lit(low), F.lit(high)))
    assert sorted(map(str, clustered.look_up(spark, path, **ranges).collect())) == sorted(map(str, df.collect()))


def test_each_column_alone_skips_most_files(spark, table):
    _, path = table
    assert len(clustered.matching_files(spark, path, user_id=(250, 250))) <= FILES // 2
    assert len(clustered.matching_files(spark, path, txn_date=(dt.date(2019, 5, 1), dt.date(2019, 5, 1)))) <= FILES // 2
    assert clustered.matching_files(spark, path, is_fraud=("Yes", "Yes")) == []


def test_empty_table(spark):
    path = work_dir(spark, "clustered_test")
    clustered.write_clustered(spark.createDataFrame([], SCHEMA), path, ["user_id", "txn_date"], 4)
    assert clustered.look_up(spark, path, user_id=(1, 1)).count() == 0
