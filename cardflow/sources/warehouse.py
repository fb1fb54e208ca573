"""The warehouse table as Parquet files, plus the same table over JDBC.

Layout: partitioned by ``ingest_date``; inside each partition, rows sorted by
(txn_date, user_id), so Parquet min/max statistics let a read by date range and user skip
row groups and files, the way the database's (Date, UserID) index serves lookups.
"""

from __future__ import annotations

import base64
import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.schemas import WAREHOUSE_COLUMNS, WAREHOUSE_SCHEMA
from cardflow.sources.files import Store

# Property of a published table that says which location holds which days.
_PLACES = "cardflow.places"


def conform(df: DataFrame) -> DataFrame:
    """The warehouse columns, in table order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in WAREHOUSE_SCHEMA.fields])


def read_warehouse(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(WAREHOUSE_SCHEMA).parquet(path).select(*WAREHOUSE_COLUMNS)


def sorted_layout(df: DataFrame) -> DataFrame:
    # Range partitioning keeps each file to a narrow (txn_date, user_id) span inside one day, so
    # file and row-group statistics skip well, and it splits a large day over many tasks.
    return (conform(df).repartitionByRange("ingest_date", "txn_date", "user_id")
            .sortWithinPartitions("ingest_date", "txn_date", "user_id"))


def write_warehouse(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write rows in the sorted, day-partitioned layout (``append`` or ``overwrite``)."""
    (sorted_layout(df).write.mode(mode).partitionBy("ingest_date")
     .option("partitionOverwriteMode", "static").parquet(path))


def draft_days(df: DataFrame, path: str) -> str:
    """Write rows in the table's layout aside, inside the table's folder but hidden from readers; returns where."""
    draft = f"{path}/_drafts/{uuid.uuid4().hex}"
    sorted_layout(df).write.partitionBy("ingest_date").parquet(draft)
    return draft


def append_day(spark: SparkSession, draft: str, path: str, day: dt.date) -> None:
    """Append a day of ``draft_days`` by giving its files their place in the table, so no row is copied."""
    store, folder = Store(spark, path), f"ingest_date={day}"
    for name in store.files(f"{draft}/{folder}"):
        store.place(f"{draft}/{folder}/{name}", f"{path}/{folder}/{name}")


def append_laid_out(df: DataFrame, path: str) -> None:
    """Append rows that are already in the sorted layout, copying them without a shuffle."""
    conform(df).write.mode("append").partitionBy("ingest_date").parquet(path)


def _publish(spark: SparkSession, name: str, base: str, replaced: dict[str, list[str]]) -> None:
    columns, days = ", ".join(WAREHOUSE_COLUMNS), ", ".join(f"DATE '{d}'" for moved in replaced.values() for d in moved)
    parts = [f"SELECT {columns} FROM parquet.`{base}`" + (f" WHERE ingest_date NOT IN ({days})" if days else "")]
    for location, moved in replaced.items():
        listed = ", ".join(f"DATE '{d}'" for d in moved)
        parts.append(f"SELECT {columns} FROM parquet.`{location}` WHERE ingest_date IN ({listed})")
    places = base64.b64encode(json.dumps([base, replaced]).encode()).decode()
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('{_PLACES}' = '{places}') AS {' UNION ALL '.join(parts)}")


def publish_table(spark: SparkSession, name: str, location: str) -> None:
    """Point catalog name ``name`` at the complete table written at ``location``.

    The name is a view over the location, replaced in one catalog update, so a reader
    resolving it sees either the previous files or the new ones, never a mix; the previous
    files stay in place for readers that already planned against them.
    """
    _publish(spark, name, location, {})


def publish_days(spark: SparkSession, name: str, location: str, days: list[dt.date]) -> None:
    """Let readers of the published table ``name`` take ``days`` from ``location``, and all other days as before.

    Like ``publish_table``, this is one catalog update, however many days change.
    """
    places = spark.sql(f"SHOW TBLPROPERTIES {name} ('{_PLACES}')").first()["value"]
    base, replaced = json.loads(base64.b64decode(places))
    moved = [str(d) for d in days]
    left = {place: [d for d in old if d not in moved] for place, old in replaced.items()}
    _publish(spark, name, base, {place: old for place, old in left.items() if old} | {location: moved})


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None, num_partitions: int = 8) -> DataFrame:
    """The database table, read by ``num_partitions`` tasks that each take a range of identities."""
    whole = spark.read.jdbc(url, table, properties=properties or {})
    first, last = whole.agg(F.min("transaction_id"), F.max("transaction_id")).first()
    if first is None:
        return conform(whole)
    return conform(spark.read.jdbc(url, table, "transaction_id", first, last + 1, num_partitions, properties=properties or {}))


def append_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 10_000,
                num_partitions: int = 8, properties: dict | None = None) -> None:
    """Append rows over JDBC with batched inserts, at most ``num_partitions`` connections."""
    (conform(df).coalesce(num_partitions).write
     .option("batchsize", str(batch_size))
     .option("isolationLevel", "READ_COMMITTED")
     .jdbc(url, table, mode="append", properties=properties or {}))
