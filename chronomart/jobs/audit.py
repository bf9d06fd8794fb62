"""Audit logging for pipeline runs."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from chronomart.functions.time import timestamp_lit, get_run_timestamp
from chronomart.sources.local import local_rows
from chronomart.sources.scratch import observe
from chronomart.sources.tables import Table

PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"
DONE = "done"

STEP_COLUMNS = """
    entity string, run_ts timestamp_ntz, step string, status string, row_count bigint, counts map<string,bigint>
"""


class StepResult(NamedTuple):
    """The outcome of a single step in an entity's run."""

    entity: str
    run_ts: datetime
    step: str
    status: str
    row_count: int | None = None
    counts: Mapping[str, int] | None = None


class RunLog:
    """An append-only log of step results that also tracks each entity's last finished run."""

    def __init__(self, table: Table):
        self.table = table
        self._one_at_a_time = Lock()

    def read(self) -> DataFrame:
        return self.table.latest().read_or_empty(self._rows([]))

    def last_finished(self, entity: str) -> datetime | None:
        return self.table.latest().progress_time(entity)

    def record(self, steps: Sequence[StepResult], finished: bool = True) -> None:
        progress = (
            {step.entity: step.run_ts.isoformat() for step in steps} if finished else {}
        )
        with self._one_at_a_time:
            self.table.latest().append(self._rows(steps)).publish(**progress)

    def record_late(self, entity: str, run_times: Sequence[datetime]) -> None:
        """Log late-arriving extracts that were skipped because newer ones had already been applied."""
        self.record(
            [
                StepResult(entity, run_ts, "late_extract", SKIPPED)
                for run_ts in run_times
            ],
            finished=False,
        )

    def _rows(self, steps: Sequence[StepResult]) -> DataFrame:
        return with_recorded_at(
            local_rows(self.table.spark, steps, STEP_COLUMNS)
        ).coalesce(1)


class RuleReport(NamedTuple):
    outcomes: DataFrame
    passed: bool


def record_rule_outcomes(table: Table, outcomes: DataFrame) -> RuleReport:
    """Append the result of `evaluate_rules` to an audit table and report whether every rule passed."""
    observed_df, observation = observe(
        with_recorded_at(outcomes), failed=count_if(~col("passed"))
    )
    published = table.latest().append(observed_df).publish()
    return RuleReport(
        published.read(lambda part: part.revision == published.number),
        not observation.get["failed"],
    )


def with_recorded_at(df: DataFrame) -> DataFrame:
    return df.withColumn("recorded_at", timestamp_lit(get_run_timestamp()))
