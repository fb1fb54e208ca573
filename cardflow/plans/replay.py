"""Jobs over the source file: scan, encode, profile, publish, and resumable replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.schemas import WIRE_FIELDS
from cardflow.session import work_dir
from cardflow.sources import messages as msg
from cardflow.sources import source_file
from cardflow.sources.tables import REPLAY_MARKS, SOURCE_TXN_CSV, read_table


def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SOURCE_TXN_CSV)


def scan_transactions_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return source_file.scan(_cells(spark, tables_dir))


def encode_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return source_file.encode(source_file.scan(_cells(spark, tables_dir)))


def source_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return source_file.column_profile(_cells(spark, tables_dir))


def publish(rows: DataFrame, path: str, topic: str = msg.DEFAULT_TOPIC) -> None:
    """Write encoded rows (row_no, value) as unkeyed messages, in row_no order."""
    ordered = rows.repartitionByRange("row_no").sortWithinPartitions("row_no")
    msg.write_message_files(msg.as_messages(ordered, topic), path)


def publish_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source row published as one message; the messages read back."""
    target = work_dir(spark, "published_messages")
    publish(source_file.encode(source_file.scan(_cells(spark, tables_dir))), target)
    return spark.read.parquet(target).select("key", "value", "topic")


def replay(spark: SparkSession, cells: DataFrame, marks: DataFrame, topic_path: str, marks_path: str,
           source_name: str) -> DataFrame:
    """Publish the rows after the current bookmark, then save the new bookmark.

    The bookmark is written only after the messages are written, so a failure in between
    resends rows rather than losing them. Returns the rows sent (row_no, value).
    """
    pending = cells.filter(F.col("row_no") > F.lit(source_file.bookmark(marks)))
    encoded = source_file.encode(source_file.scan(pending))
    encoded.write.mode("overwrite").parquet(f"{topic_path}_staged")
    sent = spark.read.schema(encoded.schema).parquet(f"{topic_path}_staged")
    publish(sent, topic_path)
    new_mark = sent.agg(F.max("row_no").alias("last_row")).filter(F.col("last_row").isNotNull())
    (new_mark.select(F.current_timestamp().alias("saved_at"), F.lit(source_name).alias("source_name"),
                     "last_row").write.mode("append").parquet(marks_path))
    return sent


def source_replay_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the source file after the saved bookmark; the rows sent."""
    work = work_dir(spark, "source_replay")
    return replay(spark, _cells(spark, tables_dir), read_table(spark, tables_dir, REPLAY_MARKS),
                  f"{work}/topic", f"{work}/marks", "source_txn_csv")


# Oracle SQL (DuckDB) for the source-file scan and profile, as test oracles.
def _typed_cell_sql(name: str, kind: str) -> str:
    trimmed = f"regexp_replace({name}, '^\\s+|\\s+$', '', 'g')"
    if kind == "int":
        return f"CASE WHEN regexp_full_match({trimmed}, '[+-]?[0-9]+') THEN TRY_CAST({trimmed} AS INTEGER) END"
    if kind == "double":
        return (f"CASE WHEN regexp_full_match({trimmed}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
                f"THEN TRY_CAST({trimmed} AS DOUBLE) END")
    return name


def _source_sql() -> tuple[str, str]:
    kinds = [(w, n, t.simpleString()) for w, n, t in WIRE_FIELDS]
    typed = ", ".join(f"{_typed_cell_sql(n, k)} AS {n}" for _, n, k in kinds)
    bad = ", ".join(f"CASE WHEN {n} IS NOT NULL AND {_typed_cell_sql(n, k)} IS NULL THEN '{w}' END"
                    for w, n, k in kinds if k != "string")
    scan = (f"SELECT row_no, {typed}, list_filter([{bad}], lambda x: x IS NOT NULL) AS bad_fields "
            "FROM source_txn_csv")
    profile = " UNION ALL ".join(
        f"SELECT '{w}' AS column_name, CAST({i} AS INTEGER) AS position, count(*) AS cells, "
        f"count(*) FILTER (WHERE {n} IS NULL) AS nulls, "
        f"count(*) FILTER (WHERE {n} IS NOT NULL AND {_typed_cell_sql(n, k)} IS NULL) AS bad, "
        f"count(DISTINCT {n}) AS distinct_values FROM source_txn_csv"
        for i, (w, n, k) in enumerate(kinds, start=1))
    return scan, profile


SCAN_TRANSACTIONS_CSV_SQL, SOURCE_COLUMN_PROFILE_SQL = _source_sql()
