"""Named input tables stored as Parquet under one folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TXN_MESSAGES = "txn_messages"
WAREHOUSE_TXN = "warehouse_txn"
LANDING_FILES = "landing_files"
SOURCE_TXN_CSV = "source_txn_csv"
RATE_DOCS = "rate_docs"
REPLAY_MARKS = "replay_marks"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))
