"""Run settings of the shipped jobs.

The daily jobs cover one span of processing days. Jobs that take ``(spark, tables_dir)``
use these values unless a caller passes others.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class RunSettings:
    first_day: dt.date = dt.date(2026, 3, 1)
    last_day: dt.date = dt.date(2026, 3, 30)
    zone: str = "UTC"
    # Files a compaction writes per processing day at most.
    files_per_day: int = 4
    # Files each stream trigger writes per processing day at most; without it, one per input split.
    files_per_trigger: int | None = None

    def days(self) -> list[dt.date]:
        n = (self.last_day - self.first_day).days + 1
        return [self.first_day + dt.timedelta(days=i) for i in range(n)]


DEFAULT_SETTINGS = RunSettings()
