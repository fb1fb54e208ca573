"""Prepare a document table for training: filter, deduplicate, redact and pack.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame that is written as Parquet and
read again as the next stage's documents, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm import near_duplicates, packing, personal_data, quality_model, repeats
from cardflow.llm.tables import stage
from cardflow.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality model, learned from the labels table, rejects."""
    return quality_model.good_texts(docs, quality_model.trained_on_table(docs, read_table(spark, tables_dir, "labels")))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates."""
    dropped = near_duplicates.near_duplicate_groups(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave each passage that documents share in only one of them."""
    return _with_length(repeats.without_repeats(docs))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _with_length(personal_data.redact(personal_data.find_personal_data(docs))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document's pieces and their places in the training sequences."""
    return packing.pack_documents(docs, with_ids=True)


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("quality_model", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, tables_dir), f"corpus_{name}")
    return docs
