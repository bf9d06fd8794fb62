"""Timestamp lookups against a small sorted list, such as run times or report dates."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import get, when

from chronomart.functions.arrays import search_sorted
from chronomart.functions.time import as_utc, timestamp_array_lit
from chronomart.spec import RUN_TS


class Calendar:
    """Sorted timestamps embedded in the query plan as an array literal, so per-row lookups need no join."""

    def __init__(self, times: Iterable[datetime]):
        self.times = sorted({as_utc(time) for time in times})
        self._array = timestamp_array_lit(self.times)

    @classmethod
    def of_runs(cls, extracts: DataFrame) -> Calendar:
        """Build a calendar from the distinct run timestamps. Only one row per run is collected to the driver."""
        return cls(row[0] for row in extracts.select(RUN_TS).distinct().collect())

    def before(self, time: Column) -> Column:
        return get(self._array, self._count(time, inclusive=False) - 1)

    def at_or_before(self, time: Column) -> Column:
        return get(self._array, self._count(time, inclusive=True) - 1)

    def at_or_after(self, time: Column) -> Column:
        return when(
            time.isNotNull(), get(self._array, self._count(time, inclusive=False))
        )

    def after(self, time: Column) -> Column:
        return when(
            time.isNotNull(), get(self._array, self._count(time, inclusive=True))
        )

    def first(self) -> Column:
        return get(self._array, 0)

    def between(self, start: Column, end: Column) -> Column:
        """Return an array of the timestamps in [`start`, `end`). A null `end` means no upper bound."""
        return F.filter(
            self._array, lambda time: (start <= time) & (end.isNull() | (time < end))
        )

    def _count(self, time: Column, inclusive: bool) -> Column:
        return search_sorted(self._array, time, len(self.times), inclusive)
