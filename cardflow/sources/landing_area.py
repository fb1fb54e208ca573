"""The landing area on disk: daily folders of CSV parts, filled by commits, and daily archives.

A commit writes its parts aside, moves them into the days' folders and then records their names. Readers
take recorded parts only, so a commit that fails half way adds nothing, and one that is repeated after it
succeeded adds nothing either.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.schemas import FIELD_NAMES, LANDED_CSV_HEADER
from cardflow.sources import csv_records, landing
from cardflow.sources.files import Store

_COMMITS = "commits"
_DAY = "ingest_date"
ARCHIVE_COLUMNS = [*FIELD_NAMES, "amount_vnd", "date"]


def _day_of(folder: str) -> dt.date:
    """The day of a partition folder that Spark wrote."""
    return dt.date.fromisoformat(folder.removeprefix(f"{_DAY}="))


def land_parts(rows: DataFrame, root: str, commit: str) -> None:
    """Add ``rows`` (the 17 landed columns and ingest_date) to the days' folders under ``root``, all or none.

    ``commit`` names this set of rows: landing it again changes nothing.
    """
    store = Store(rows.sparkSession, root)
    record = f"{root}/{_COMMITS}/{commit}"
    if store.exists(record):
        return
    attempt = f"{commit}-{uuid.uuid4().hex[:8]}"
    draft = f"{root}/_drafts/{attempt}"
    (rows.write.partitionBy(_DAY).option("header", "true")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(draft))
    landed = []
    for folder in store.folders(draft):
        day = f"transactions_{_day_of(folder):%d%m%Y}{landing.FOLDER_SUFFIX}"
        for i, part in enumerate(store.files(f"{draft}/{folder}")):
            landed.append(f"{day}/part-{attempt}-{i:05d}.csv")
            store.place(f"{draft}/{folder}/{part}", f"{root}/{landed[-1]}")
    store.write_text(record, "\n".join(landed))


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    """A listing of the parts that commits have recorded, with their bytes."""
    names = spark.read.text(f"{root}/{_COMMITS}").where("value <> ''")
    folder, name = F.regexp_extract("value", r"^(.*)/([^/]*)$", 1), F.regexp_extract("value", r"([^/]*)$", 1)
    recorded = names.select(folder.alias("folder"), name.alias("path_suffix"))
    return landing.list_directory(spark, root).join(recorded, ["folder", "path_suffix"], "left_semi")


def archive_name(day: dt.date) -> str:
    return f"trans_{day:%d%m%Y}.csv"


def draft_archives(lines: DataFrame, draft: str) -> None:
    """Write the well-formed ``lines`` (the landed columns and ingest_date) aside under ``draft``, by day.

    Several tasks write a day where files can be joined without copying them; elsewhere one task writes
    each day's file.
    """
    rows = lines.select(*LANDED_CSV_HEADER, _DAY)
    joins = Store(rows.sparkSession, draft).can_join(draft)
    rows = rows.hint("rebalance", _DAY) if joins else rows.repartition(_DAY)
    rows.write.partitionBy(_DAY).option("header", str(not joins).lower()).options(**csv_records.WRITE_OPTIONS).csv(draft)


def publish_archive(spark: SparkSession, draft: str, archives: str, day: dt.date) -> None:
    """Put a day's drafted archive in place of the older one, in one step. Without lines it has a header only."""
    store = Store(spark, archives)
    folder = f"{draft}/{_DAY}={day}"
    parts = [f"{folder}/{name}" for name in store.files(folder)]
    target = f"{archives}/{archive_name(day)}"
    header = ",".join(LANDED_CSV_HEADER) + "\n"
    if not parts:
        store.write_text(target, header)
        return
    if store.can_join(folder):
        store.write_text(f"{folder}/header.csv", header)
        store.join(f"{folder}/header.csv", parts)
        parts = [f"{folder}/header.csv"]
    store.move(parts[0], target)


def read_archives(spark: SparkSession, archives: str) -> DataFrame:
    """All archived lines: archive_date and the 17 landed fields as text."""
    lines = csv_records.read_cells(spark, archives, LANDED_CSV_HEADER, ARCHIVE_COLUMNS)
    day = F.to_date(F.regexp_extract("file", r"trans_([0-9]{8})\.csv$", 1), "ddMMyyyy")
    return lines.select(day.alias("archive_date"), *ARCHIVE_COLUMNS)
