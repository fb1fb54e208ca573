"""Landing-area jobs against a plain-Python reading of the same files."""

from __future__ import annotations

import collections
import csv
import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from cardflow.config import RunSettings
from cardflow.functions.text import rounded_decimal
from tests.conftest import SPAN, data_root

SETTINGS = RunSettings(first_day=SPAN[0], last_day=SPAN[1])


@pytest.fixture(scope="module", params=["sf0.1", "odd"])
def tables(request):
    return os.path.join(data_root(), request.param)


def _utc_day(ms):
    return dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).date()


def _folder_day(folder):
    m = re.match(r"transactions_(\d{2})(\d{2})(\d{4})/", folder)
    return dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1)))


def expected_lines(entries):
    """{(src_file, src_line): fields dict or None when malformed}."""
    out = {}
    for e in entries:
        if e["type"] != "FILE" or not e["content"]:
            continue
        lines = e["content"].decode("utf-8", "replace").replace("\r\n", "\n").split("\n")
        if lines[-1] == "":
            lines = lines[:-1]
        header = lines[0].split(",")
        for i, line in enumerate(lines[1:], start=1):
            if line == "":
                continue
            key = (f"{e['folder']}/{e['path_suffix']}", i)
            try:
                cells = next(csv.reader([line], escapechar="\\", doublequote=False, strict=True))
            except csv.Error:
                cells = None
            if cells is None or len(cells) != len(header):
                out[key] = None
            else:
                out[key] = dict(zip(header, cells))
    return out


def test_landed_amounts_are_rounded_once(spark):
    texts = {"1.15E7": "11500000.00", "1.00499999999": "1.00", "-2.005": "-2.01", "1e": None, "": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", rounded_decimal(F.col("t"), 20, 2).cast("string").alias("v"))
    assert {r.t: r.v for r in rows.collect()} == texts
