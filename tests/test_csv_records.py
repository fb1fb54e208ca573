"""CSV records read back as written, however the file is divided."""

from __future__ import annotations

import csv
import random

import pytest

from cardflow.schemas import FIELD_NAMES, WIRE_KEYS
from cardflow.sources import source_file

# Made-up cells with everything that CSV readers stumble over.
CELLS = ["", "a", " lead", "trail ", "5411.0", 'say "hi"', '"', '""', "a,b", ",", "one\ntwo", "\n", "\n\n", "x\r\ny", "cr\rcr", "tab\t", "ñ 東京",
         "\\", "\\N", '\\NaN""', "#", "'", "ends\\", 'q",\n"r']


@pytest.fixture
def written(tmp_path):
    def write(rows, terminator="\n", header=WIRE_KEYS):
        path = tmp_path / "file.csv"
        with open(path, "w", newline="", encoding="utf-8") as out:
            writer = csv.writer(out, lineterminator=terminator)
            writer.writerow(header)
            writer.writerows(rows)
        return str(path)
    return write


@pytest.mark.parametrize("split", [40, 997, 1 << 27])
@pytest.mark.parametrize("terminator", ["\n", "\r\n"])
def test_source_file_survives_any_split(spark, written, split, terminator):
    rng = random.Random(split)
    rows = [["7", *(rng.choice(CELLS) for _ in FIELD_NAMES[1:])] for _ in range(120)]
    path = written(rows, terminator)
    saved = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(split))
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        got = sorted(tuple(r) for r in source_file.import_file(spark, path).collect())
    finally:
        for key, value in saved.items():
            spark.conf.set(key, value)
    assert got == [(i, *(c or None for c in row)) for i, row in enumerate(rows, 1)]


def test_header_only_file(spark, written):
    assert source_file.import_file(spark, written([])).count() == 0
