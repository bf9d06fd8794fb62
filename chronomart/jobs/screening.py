"""Validation of business keys in pending extracts before anything is published."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, count, count_if, lit, when

from chronomart.functions.comparison import all_not_null
from chronomart.functions.time import as_utc, timestamp_lit, timestamp_array_lit
from chronomart.operators.calendar import Calendar
from chronomart.operators.joins import lookup_join, hint_sort_merge
from chronomart.operators.rows import deduplicate_rows, get_latest_rows
from chronomart.operators.schemas import align_column_case
from chronomart.sources.scratch import materialize
from chronomart.sources.tables import Table
from chronomart.spec import ROW_ID, RUN_TS


class ValidatedRun(NamedTuple):
    """An extract's run timestamp and the results of its not-null and uniqueness checks."""

    run_ts: datetime
    source_rows: int = 0
    accepted_rows: int = 0
    null_key_rows: int = 0
    repeated_keys: int = 0

    @property
    def rejected_rows(self) -> int:
        return self.source_rows - self.accepted_rows


class ExtractValidator:
    """Validates business keys and splits extracts into accepted and rejected rows.

    All pending extracts are validated in one pass and partitioned by run, so each run reads only its own rows.
    `run_times` selects the runs and defaults to all that have rows; a selected run without rows is an empty
    extract. Runs at or before `after` are skipped and reported by `earlier_runs`.

    Set `last_wins` to False for live tables, whose rows have no ingestion order. A key with conflicting rows is
    then marked as disputed: all of its rows are rejected and its history is left unchanged.
    """

    def __init__(
        self,
        extracts: DataFrame,
        keys: Sequence[str],
        run_times: Iterable[datetime] | None = None,
        after: datetime | None = None,
        last_wins: bool = True,
    ):
        self.keys = list(keys)
        self._named = None if run_times is None else list(map(as_utc, run_times))
        self._offered = extracts
        self._after = after
        self._last_wins = last_wins
        selected_times = [ts for ts in self._named or () if after is None or ts > after]
        if run_times is not None:
            extracts = extracts.filter(
                array_contains(timestamp_array_lit(selected_times), col(RUN_TS))
            )
        elif after is not None:
            extracts = extracts.filter(col(RUN_TS) > timestamp_lit(after))
        self._extracts = extracts = align_column_case(extracts, keys)
        has_conflict = lit(False) if last_wins else F.min(ROW_ID) != F.max(ROW_ID)
        latest_rows = get_latest_rows(
            extracts,
            [*keys, RUN_TS],
            [ROW_ID],
            _rows=count("*"),
            _disputed=has_conflict,
        )
        self._winners = materialize(latest_rows, partition_by=RUN_TS)
        runs_by_ts = {ts: ValidatedRun(ts) for ts in selected_times} | {
            run.run_ts: run for run in self._count_runs()
        }
        self.runs: list[ValidatedRun] = sorted(runs_by_ts.values())

    def earlier_runs(self) -> list[datetime]:
        """Return the timestamps of the runs skipped for being at or before `after`."""
        if self._after is None:
            return []
        run_times = (
            Calendar.of_runs(self._offered).times
            if self._named is None
            else self._named
        )
        return [ts for ts in run_times if ts <= self._after]

    def accepted(self, run: ValidatedRun) -> DataFrame:
        """Return the run's valid rows, deduplicated to the last ingested row per key."""
        return self._keyed(run).filter(~col("_disputed")).drop("_rows", "_disputed")

    def disputed_keys(self, run: ValidatedRun) -> DataFrame | None:
        """Return the keys with conflicting rows in the run, or None if conflicts are not possible."""
        if self._last_wins or not run.repeated_keys:
            return None
        return self._keyed(run).filter("_disputed").select(self.keys)

    def rejected(self) -> DataFrame:
        """Return the distinct rejected rows, each with a `reason` and the number of copies dropped (`dropped_rows`).

        The reason is 'null_key', 'conflict' (differs from another row of a disputed key), 'superseded' (a later
        row has the same key), or 'copy' (an exact duplicate of the accepted row).
        """
        has_key = all_not_null(self.keys)
        join_keys = [RUN_TS, *self.keys]
        invalid_keys = self._winners.filter(~has_key | (col("_rows") > 1))
        invalid_keys = invalid_keys.select(
            *join_keys, col(ROW_ID).alias("_kept"), "_disputed"
        )
        rows = deduplicate_rows(
            lookup_join(
                self._extracts, hint_sort_merge(invalid_keys), join_keys, "inner"
            ),
            dropped_rows=count("*"),
        )
        is_accepted = has_key & ~col("_disputed") & (col(ROW_ID) == col("_kept"))
        reason = (
            when(~has_key, "null_key")
            .when(col("_disputed"), "conflict")
            .when(is_accepted, "copy")
        )
        rejection_columns = {
            "reason": reason.otherwise("superseded"),
            "dropped_rows": col("dropped_rows") - is_accepted.cast("int"),
        }
        return (
            rows.withColumns(rejection_columns)
            .filter(col("dropped_rows") > 0)
            .drop("_kept", "_disputed")
        )

    def quarantine(self, table: Table) -> None:
        """Append the rejected rows to `table`, skipping runs already quarantined by an earlier attempt."""
        revision = table.latest()
        watermark = revision.progress_time("last_run")
        if any(
            run.rejected_rows
            for run in self.runs
            if watermark is None or run.run_ts > watermark
        ):
            rows = (
                self.rejected()
                if watermark is None
                else self.rejected().filter(col(RUN_TS) > timestamp_lit(watermark))
            )
            revision.append(rows).publish(last_run=self.runs[-1].run_ts.isoformat())

    def _keyed(self, run: ValidatedRun) -> DataFrame:
        return self._winners.filter(
            (col(RUN_TS) == timestamp_lit(run.run_ts)) & all_not_null(self.keys)
        )

    def _count_runs(self) -> list[ValidatedRun]:
        has_key = all_not_null(self.keys)
        row_count = col("_rows")
        counts = self._winners.groupBy(RUN_TS).agg(
            F.sum(row_count).alias("source_rows"),
            count_if(has_key & ~col("_disputed")).alias("accepted_rows"),
            F.sum(when(has_key, 0).otherwise(row_count)).alias("null_key_rows"),
            count_if(has_key & (row_count > 1)).alias("repeated_keys"),
        )
        return [ValidatedRun(**row.asDict()) for row in counts.collect()]
