"""A persisted SCD Type 2 history table, updated incrementally one run at a time."""

import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from functools import partial
from typing import Any, NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from chronomart.functions.time import as_utc, get_run_timestamp
from chronomart.functions.validity import is_open
from chronomart.jobs.partitions import (
    NULL_PARTITION,
    cluster_by_partition,
    key_bucket,
    key_range,
    touching,
)
from chronomart.jobs.screening import ValidatedRun, ExtractValidator
from chronomart.operators.backfill import backfill
from chronomart.operators.calendar import Calendar
from chronomart.operators.checks import check_primary_key, require_empty
from chronomart.operators.joins import lookup_join, hint_sort_merge
from chronomart.operators.keys import max_key_or_zero
from chronomart.operators.merge import (
    get_pending_closes,
    get_pending_inserts,
    near_inserts,
)
from chronomart.operators.rows import exclude_rows
from chronomart.operators.schemas import conform_to_schema
from chronomart.operators.snapshot import (
    ENDS_AT,
    UnsoundTimes,
    end_versions,
    align_extract_column_case,
    get_max_surrogate_key,
    build_new_versions,
    find_outdated_versions,
    validate_version_times,
    find_new_or_changed_rows,
)
from chronomart.operators.staging import accepted_rows
from chronomart.session import run_concurrently
from chronomart.sources.scratch import materialize, observe, short_lived_scratch
from chronomart.sources.tables import (
    TablePartition,
    PartitionFilter,
    Partitioning,
    Revision,
    Table,
)
from chronomart.spec import CHANGE_TYPE, DELETE, ROW_ID, RUN_TS, UPDATE, HistorySpec

OPEN, CLOSED = "open", "closed"
CLOSE_TYPE_BY_METRIC = {"changed": UPDATE, "deleted": DELETE}

# Possible run outcomes.
APPLIED = "applied"
REFUSED = "refused"
LATE = "late"
WITHDRAWN = "withdrawn"

Stage = Callable[[DataFrame], DataFrame]

logger = logging.getLogger(__name__)


def holds_open(part: TablePartition) -> bool:
    return part.value("state") == OPEN


def drop_row_id(rows: DataFrame) -> DataFrame:
    """Drop the row ID and leave the source columns unchanged. This is the default staging transform."""
    return rows.drop(ROW_ID)


def with_run_outcome(
    history: Revision, run_times: Iterable[datetime], outcome: str
) -> dict[str, str]:
    """Return the history's `runs` metadata with `outcome` set for each of `run_times`."""
    return {
        **history.progress.get("runs", {}),
        **{ts.isoformat(): outcome for ts in run_times},
    }


class RunChangeCounts(NamedTuple):
    """Counts of the versions a run opened, closed due to an update, and closed due to a delete."""

    opened: int = 0
    changed: int = 0
    deleted: int = 0

    @classmethod
    def of(cls, history: Revision) -> Self:
        """Return the change counts for the last run of a published history."""
        return cls(**history.progress.get("changes", {}))

    @property
    def added(self) -> int:
        """The number of keys that are new or reappeared after a delete."""
        return self.opened - self.changed


class StoredHistory:
    """An SCD Type 2 table with open versions partitioned by key and stored separately from closed versions.

    A run reads only the open versions. It appends the versions it opens and closes, and overwrites only the
    partitions that held the newly closed ones. Run timestamps and the maximum key are published with the rows.
    """

    def __init__(self, table: Table, spec: HistorySpec):
        self.table = table
        self.spec = spec

    def read(self) -> DataFrame:
        return self.table.read()

    @property
    def exists(self) -> bool:
        return self.table.latest().exists

    @property
    def last_run(self) -> datetime | None:
        return self.table.latest().progress_time("last_run")

    @property
    def runs(self) -> dict[datetime, str]:
        """The outcome of every submitted run, oldest first: 'applied', 'refused', 'late' or 'withdrawn'."""
        outcomes = self.table.latest().progress.get("runs", {})
        return dict(
            sorted(
                (datetime.fromisoformat(ts), outcome)
                for ts, outcome in outcomes.items()
            )
        )

    def adopt(self, versions: DataFrame) -> None:
        """Initialize the table from an external history. Do nothing if the table already exists."""
        if not self.exists:
            self.replace(versions)

    def replace(
        self,
        versions: DataFrame,
        retired: DataFrame | None = None,
        just_numbered: bool = False,
        **progress: Any,
    ) -> DataFrame:
        """Overwrite the full history as the baseline for later runs, and return the published rows.

        Surrogate keys from the replaced history and from `retired` versions are never reused. Closed versions
        are written without a shuffle, as are versions whose surrogate keys were just assigned (`just_numbered`).
        """
        revision, partitioning = self._layout(self.table.latest())
        if not (just_numbered and self.spec.surrogate_key):
            versions = cluster_by_partition(
                versions.filter(is_open()), partitioning
            ).unionByName(versions.filter(~is_open()))
        versions, observation = observe(versions, last_key=self._greatest_key())
        draft = revision.replace(versions, partitioning)
        max_keys = [observation.get["last_key"], revision.progress.get("last_key", 0)]
        if retired is not None:
            max_keys.append(get_max_surrogate_key(retired, self.spec))
        return draft.publish(
            last_key=max(max_keys), rewritten_in=draft.number, **progress
        ).read()

    def add(self, versions: DataFrame) -> None:
        """Append versions outside of a run, such as placeholders. They must already have keys and timestamps."""
        draft, _ = self._write(*self._layout(self.table.latest()), versions)
        draft.publish(back_dated_in=draft.number)

    def merge(self, changes: DataFrame) -> DataFrame:
        """Merge a staged change set with the same semantics as `apply_changes`, and return the history."""
        (revision, partitioning), spec = self._layout(self.table.latest()), self.spec
        changes = conform_to_schema(changes, revision.schema)
        find_outdated = partial(
            touching,
            get_pending_closes(revision.read(holds_open), changes, spec),
            partitioning,
        )
        find_recent = partial(near_inserts, revision.read(), changes, spec)
        with short_lived_scratch(self.table.spark):
            (outdated, partition_filter, _), recent_versions = run_concurrently(
                self.table.spark, [find_outdated, find_recent]
            )
            draft, _ = self._write(
                revision,
                partitioning,
                get_pending_inserts(recent_versions, changes, spec),
                outdated,
                partition_filter,
            )
        return draft.publish(back_dated_in=draft.number).read()

    def apply(
        self, extract: DataFrame, run_ts: datetime | None = None
    ) -> RunChangeCounts:
        """Merge one full extract taken at `run_ts` (default: now). Reapplying the last run is a no-op.

        The extract is materialized first, so a live source cannot change between key validation and the merge.
        A null or duplicate key raises `CheckFailed`, and a column that cannot be safely cast to its stored type
        raises `TypeChanged`. Nothing is published in either case. Column names are matched case-insensitively.
        """
        with short_lived_scratch(self.table.spark):
            extract = materialize(extract)
            require_empty(
                check_primary_key(extract, self.spec.keys), "the extract's business key"
            )
            return RunChangeCounts.of(
                self.draft(extract, as_utc(run_ts or get_run_timestamp())).publish()
            )

    def draft(
        self,
        extract: DataFrame,
        run_ts: datetime,
        preserved_keys: DataFrame | None = None,
    ) -> Revision:
        """Apply a validated extract and return a draft revision for the caller to publish.

        Keys in `preserved_keys` are left unchanged even though they are missing from the extract.
        """
        revision, spec = self.table.latest(), self.spec
        last_run = revision.progress_time("last_run")
        if run_ts == last_run:
            return revision
        if last_run and run_ts < last_run:
            raise ValueError(
                f"the run of {run_ts} is older than the last one, of {last_run}; see fit_late"
            )

        spec.require_free_names(extract.columns)
        extract = conform_to_schema(
            align_extract_column_case(extract, spec), revision.schema
        )
        if revision.exists:
            draft, change_counts = self._compare(
                revision, extract, run_ts, preserved_keys
            )
        else:
            draft, change_counts = self._write(
                *self._layout(revision), build_new_versions(extract, spec, run_ts)
            )
        return draft.with_progress(
            first_run=revision.progress.get("first_run", run_ts.isoformat()),
            last_run=run_ts.isoformat(),
            runs=with_run_outcome(revision, [run_ts], APPLIED),
            changes=change_counts,
        )

    def catch_up(
        self,
        extracts: DataFrame,
        stage: Stage = drop_row_id,
        quarantine: Table | None = None,
        run_times: Iterable[datetime] | None = None,
        source_keys: Sequence[str] | None = None,
        on_late: Callable[[list[datetime]], object] | None = None,
    ) -> DataFrame:
        """Apply the extracts newer than the last run, oldest first, and return the history.

        `extracts` must have `run_ts` and `row_id` columns. The last row per run and key is kept; duplicates and
        rows with a null key go to `quarantine`. `run_times` is passed to `ExtractValidator`. Set `source_keys` to
        the extracts' key columns if `stage` changes the key. See `note_late` for late-arriving extracts.
        """
        with short_lived_scratch(self.table.spark):
            validator = ExtractValidator(
                extracts, source_keys or self.spec.keys, run_times, self.last_run
            )
            self.note_late(validator.earlier_runs(), on_late)
            self.work_off(validator, stage, quarantine)
        return self.read_or_empty(extracts, stage)

    def note_late(
        self,
        earlier_runs: Iterable[datetime],
        on_late: Callable[[list[datetime]], object] | None = None,
    ) -> None:
        """Mark any `earlier_runs` without a recorded outcome as 'late'. Use `fit_late` to apply them."""
        late_runs = sorted(set(earlier_runs) - self.runs.keys())
        if late_runs:
            logger.warning(
                "%s skips the late extracts of %s",
                self.table.path,
                ", ".join(map(str, late_runs)),
            )
            if on_late:
                on_late(late_runs)
            revision = self.table.latest()
            revision.publish(runs=with_run_outcome(revision, late_runs, LATE))

    def work_off(
        self,
        validator: ExtractValidator,
        stage: Stage = drop_row_id,
        quarantine: Table | None = None,
        should_apply: Callable[[ValidatedRun, DataFrame], bool] | None = None,
        after_run: Callable[[ValidatedRun, Revision], object] | None = None,
        on_unsound_times: Callable[[ValidatedRun, DataFrame], object] | None = None,
    ) -> None:
        """Apply and publish the validated runs in order, skipping those that `should_apply` rejects.

        `after_run` receives each run and its published revision. It executes while the next run is being drafted,
        but must succeed before that run is published. A run that fails timestamp validation stops the job unless
        `on_unsound_times` is set. If it is, it receives the violations, the run is refused, and later runs continue.
        """

        def draft_run(run: ValidatedRun) -> Revision:
            staged = stage(validator.accepted(run)).drop(RUN_TS)
            try:
                if not should_apply or should_apply(run, staged):
                    return self.draft(staged, run.run_ts, validator.disputed_keys(run))
            except UnsoundTimes as error:
                if not on_unsound_times:
                    raise
                on_unsound_times(run, error.faults)
            revision = self.table.latest()
            return revision.with_progress(
                runs=with_run_outcome(revision, [run.run_ts], REFUSED)
            )

        pending_tasks = (
            [partial(validator.quarantine, quarantine)] if quarantine else []
        )
        for run in validator.runs:
            draft, *_ = run_concurrently(
                self.table.spark, [partial(draft_run, run), *pending_tasks]
            )
            published = draft.publish()
            pending_tasks = [partial(after_run, run, published)] if after_run else []
        for task in pending_tasks:
            task()

    def backfill(
        self,
        extracts: DataFrame,
        stage: Stage = drop_row_id,
        source_keys: Sequence[str] | None = None,
    ) -> DataFrame:
        """Load extracts like `catch_up`, but build a new history from all of them in one pass where possible."""
        if self.exists or self.spec.changed or self.spec.check_times:
            return self.catch_up(extracts, stage, source_keys=source_keys)
        run_calendar = Calendar.of_runs(extracts)
        staged = align_extract_column_case(
            stage(accepted_rows(extracts, source_keys or self.spec.keys)), self.spec
        )
        versions = backfill(staged, self.spec, run_calendar)
        if not run_calendar.times:
            return versions
        first_run = run_calendar.times[0].isoformat()
        last_run = run_calendar.times[-1].isoformat()
        outcomes = with_run_outcome(self.table.latest(), run_calendar.times, APPLIED)
        return self.replace(
            versions,
            just_numbered=True,
            first_run=first_run,
            last_run=last_run,
            runs=outcomes,
        )

    def read_or_empty(self, extracts: DataFrame, stage: Stage) -> DataFrame:
        """Return the history or, if none exists, an empty one with a schema derived from the staged extracts."""
        revision = self.table.latest()
        if revision.exists:
            return revision.read()
        return build_new_versions(
            stage(extracts.limit(0)).drop(RUN_TS), self.spec, get_run_timestamp()
        )

    def _compare(
        self,
        revision: Revision,
        extract: DataFrame,
        run_ts: datetime,
        preserved_keys: DataFrame | None,
    ) -> tuple[Revision, dict[str, int]]:
        """Detect and validate a run's changes before writing them. Return the draft and the change counts."""
        (revision, partitioning), spec, open_versions = (
            self._layout(revision),
            self.spec,
            revision.read(holds_open),
        )

        def find_outdated() -> tuple[DataFrame, PartitionFilter, dict[str, int]]:
            outdated = find_outdated_versions(open_versions, extract, spec, run_ts)
            if preserved_keys is not None:
                outdated = lookup_join(
                    outdated, hint_sort_merge(preserved_keys), spec.keys, "left_anti"
                )
            count_exprs = {
                metric: count_if(col(CHANGE_TYPE) == change_type)
                for metric, change_type in CLOSE_TYPE_BY_METRIC.items()
            }
            return touching(outdated, partitioning, **count_exprs)

        def build_inserts() -> DataFrame:
            new_or_changed = find_new_or_changed_rows(
                open_versions, extract, spec, run_ts
            )
            return build_new_versions(
                new_or_changed, spec, run_ts, revision.progress["last_key"]
            )

        (outdated, partition_filter, close_counts), inserts = run_concurrently(
            self.table.spark, [find_outdated, build_inserts]
        )
        if spec.check_times:
            validate_version_times(revision.read(), outdated, inserts, spec)
        draft, insert_counts = self._write(
            revision,
            partitioning,
            inserts,
            outdated.drop(CHANGE_TYPE),
            partition_filter,
        )
        return draft, {**close_counts, **insert_counts}

    def _write(
        self,
        revision: Revision,
        partitioning: Partitioning,
        inserts: DataFrame,
        outdated: DataFrame | None = None,
        partition_filter: PartitionFilter = lambda _: False,
    ) -> tuple[Revision, dict[str, int]]:
        """In a single write, add `inserts` and close `outdated` versions in partitions matching `partition_filter`."""
        rows = revision.read_or_empty(inserts, partition_filter)
        if any(map(partition_filter, revision.parts)):
            closed_versions = end_versions(outdated, self.spec, col(ENDS_AT)).drop(
                ENDS_AT
            )
            rows = cluster_by_partition(
                exclude_rows(rows, outdated), partitioning
            ).unionByName(closed_versions, allowMissingColumns=True)
        # Rows with new surrogate keys are already clustered by key range, so they need no shuffle.
        inserts = (
            inserts
            if self.spec.surrogate_key
            else cluster_by_partition(inserts, partitioning)
        )
        rows = rows.unionByName(
            inserts.withColumn("_added", lit(True)), allowMissingColumns=True
        )
        rows, observation = observe(
            rows, opened=count("_added"), last_key=self._greatest_key()
        )
        draft = revision.replace(
            rows.select(self.spec.history_columns(rows.drop("_added").columns)),
            partitioning,
            partition_filter,
        )
        last_key = max(
            observation.get["last_key"], revision.progress.get("last_key", 0)
        )
        return draft.with_progress(last_key=last_key), {
            "opened": observation.get["opened"]
        }

    def _layout(self, revision: Revision) -> tuple[Revision, Partitioning]:
        surrogate_key = self.spec.surrogate_key
        revision, key_partition = (
            key_range(revision, surrogate_key)
            if surrogate_key
            else key_bucket(revision, self.spec.keys)
        )
        state = when(is_open(), OPEN).otherwise(CLOSED)
        return revision, {
            "state": state,
            "keys": when(is_open(), key_partition).otherwise(NULL_PARTITION),
        }

    def _greatest_key(self) -> Column:
        return max_key_or_zero(self.spec.surrogate_key or lit(0))
