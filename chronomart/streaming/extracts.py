"""Streaming ingestion of full extracts as their files arrive."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, translate

from chronomart.functions.time import format_timestamp
from chronomart.jobs.dimension import StoredDimension
from chronomart.jobs.history import Stage, StoredHistory, drop_row_id
from chronomart.jobs.partitions import touching
from chronomart.sources.tables import TablePartition, Table
from chronomart.spec import ROW_ID, RUN_TS
from chronomart.streaming.job import StreamJob

# The control total that the loader writes on every row: the number of distinct `row_id`s in the extract.
EXTRACT_ROWS = "extract_rows"


@dataclass(frozen=True)
class DimensionLoader(StreamJob):
    """Applies incoming extracts to a history table, oldest first, and keeps its dimension in sync.

    An extract may span many files and batches, and a partial one would look like a mass delete. Rows are therefore
    buffered in `inbox` until their extract's control total is reached and no older extract is incomplete.
    Rows already ingested are skipped by run and `row_id`, so it is safe to redeliver files or use a new checkpoint.
    An extract that is older than the history is reported to `on_late` and stays in the inbox for `fit_late`.
    """

    inbox: Table
    history: StoredHistory
    dimension: StoredDimension
    quarantine: Table
    stage: Stage = drop_row_id
    on_late: Callable[[list[datetime]], object] | None = None

    def apply(self, batch_df: DataFrame) -> None:
        inbox, partition_by = self.inbox.latest(), {
            "run": translate(format_timestamp(col(RUN_TS)), "-: .", "")
        }
        batch_df, partition_filter, _ = touching(batch_df, partition_by)
        new_df = batch_df.join(
            inbox.read_or_empty(batch_df, partition_filter),
            [RUN_TS, ROW_ID],
            "left_anti",
        )
        inbox = inbox.append(new_df.select(batch_df.columns), partition_by).publish()

        last_run = self.history.last_run or datetime.min
        self.history.note_late(
            (
                run_ts
                for run_ts in map(_parse_partition_run_ts, inbox.parts)
                if run_ts <= last_run
            ),
            self.on_late,
        )
        pending_df = inbox.read(lambda part: _parse_partition_run_ts(part) > last_run)
        is_complete = count_distinct(ROW_ID) >= F.max(EXTRACT_ROWS)
        runs = pending_df.groupBy(RUN_TS).agg(is_complete.alias("whole")).collect()
        ready_runs = [
            run[RUN_TS] for run in takewhile(lambda run: run["whole"], sorted(runs))
        ]
        if ready_runs:
            self.history.catch_up(
                pending_df.drop(EXTRACT_ROWS), self.stage, self.quarantine, ready_runs
            )
        if self.history.exists:
            self.dimension.follow(self.history.table.latest())
        elif not self.dimension.exists:
            self.dimension.build(
                self.history.read_or_empty(pending_df.drop(EXTRACT_ROWS), self.stage)
            )

    def read(self) -> DataFrame:
        return self.dimension.read()


def _parse_partition_run_ts(part: TablePartition) -> datetime:
    """Parse the run timestamp from an inbox partition's digits-only `run` value."""
    return datetime.strptime(part.value("run"), "%Y%m%d%H%M%S%f")
