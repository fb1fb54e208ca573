"""A result kept up to date by increments, each covering a range of numbers that only grow.

For results that follow the warehouse table these are its identities: loads number new rows upwards, so the
identity also tells what a stored result has seen. For streams they are the batches. Every increment
is a folder named by the range it covers ('first-last'); it gets the name in one step, when it is complete.
A reader follows the chain of ranges from 0. An update that failed left no name, and is simply repeated;
one that is repeated after it succeeded finds nothing left to add. A merged increment that starts at 0
takes the place of all it covers, without touching them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.sources.files import Store


class Increments:
    """Increments under ``root``, with rows of ``schema``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType) -> None:
        self.spark, self.root, self.schema, self._store = spark, root, schema, Store(spark, root)

    def chain(self) -> list[tuple[int, int]]:
        """The ranges a reader takes: from each end on, the one that reaches furthest."""
        reach: dict[int, int] = {}
        for name in self._store.folders(self.root):
            first, last = map(int, name.split("-"))
            reach[first] = max(last, reach.get(first, 0))
        out, at = [], 0
        while at in reach:
            out.append((at, reach[at]))
            at = reach[at]
        return out

    def seen(self) -> int:
        """The largest number that the increments cover; 0 if there are none."""
        return max((last for _, last in self.chain()), default=0)

    def read(self, chain: list[tuple[int, int]] | None = None) -> DataFrame:
        """The rows of all increments in the chain, by default as it is now."""
        paths = [f"{self.root}/{first}-{last}" for first, last in (self.chain() if chain is None else chain)]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def _add(self, rows: DataFrame, first: int, last: int) -> None:
        draft = f"{self.root}/_{uuid.uuid4().hex}"
        rows.write.parquet(draft)
        self._store.move(draft, f"{self.root}/{first}-{last}")

    def add(self, rows: DataFrame, first: int, last: int) -> None:
        """Add an increment from ``first`` to ``last``, unless a run before a restart already did."""
        if self.seen() < last:
            self._add(rows, first, last)

    def follow(self, table: DataFrame, summarise: Callable[[DataFrame], DataFrame]) -> int:
        """Add an increment for the rows that ``table`` gained since; returns the largest identity seen."""
        seen = self.seen()
        # Loads write files of their own, so the filter skips the older ones by their statistics.
        gained = table.filter(F.col("transaction_id") > seen)
        last = gained.agg(F.max("transaction_id")).first()[0]
        if last is None:
            return seen
        self._add(summarise(gained.filter(F.col("transaction_id") <= last)), seen, last)
        return last

    def merge(self, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Write one increment in place of the whole chain. Those that others add meanwhile follow it."""
        chain = self.chain()
        if len(chain) > 1:
            self._add(combine(self.read(chain)), 0, chain[-1][1])
