"""Running statistics of a stream: a snapshot and later changes together equal the batch result."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardflow.session import work_dir
from cardflow.streaming import jobs

KEYS = ["user_id"]
SCHEMA = "user_id int, amount long"


def spend(rows):
    return rows.groupBy("user_id").agg(F.count("*").alias("n"), F.sum("amount").alias("total"))


def arrive(spark, work, part):
    """Let made-up rows arrive as one more file; user 0 is in each, and one user is null."""
    rows = [(0, part), (part % 3, 10 * part), (None, 1), (100 + part, None)]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/in")


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_snapshots_and_changes_equal_the_batch_result(spark):
    work = work_dir(spark, "test_running")
    arrive(spark, work, 0)
    statistic = spend(spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{work}/in"))
    log = jobs.changelog(statistic, f"{work}/log")
    assert jobs.latest(log, KEYS).collect() == []

    def run():
        jobs.run_to_end(lambda: jobs.start_changelog(statistic, KEYS, f"{work}/log", f"{work}/checkpoint", merge_after=2))
        assert rows_of(jobs.latest(log, KEYS)) == rows_of(spend(spark.read.schema(SCHEMA).parquet(f"{work}/in")))

    run()
    for part in range(1, 5):
        arrive(spark, work, part)
    run()  # goes on from its checkpoint
    assert log.seen() == 5 and len(log.chain()) <= 2
    before = rows_of(log.read())
    log.add(log.read(), 4, 5)  # a trigger that is repeated after its changes were stored
    assert rows_of(log.read()) == before


def test_changes_stored_during_a_merge_are_kept(spark):
    log = jobs.changelog(spend(spark.createDataFrame([], SCHEMA)), work_dir(spark, "test_merge"))

    def change(batch, user):
        log.add(spark.createDataFrame([(user, batch, batch, batch)], log.schema), batch, batch + 1)

    change(0, 1)
    change(1, 1)

    def combine(changes):
        change(2, 2)
        return jobs._newest(changes, KEYS)

    log.merge(combine)
    assert log.chain() == [(0, 2), (2, 3)]
    assert rows_of(jobs.latest(log, KEYS)) == [(1, 1, 1), (2, 2, 2)]
