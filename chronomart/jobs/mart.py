"""Data mart orchestration: stage, validate, snapshot, refresh the dimension and log, for each entity and run."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from chronomart.functions.time import get_run_timestamp
from chronomart.jobs.audit import (
    DONE,
    FAILED,
    PASSED,
    SKIPPED,
    RuleReport,
    RunLog,
    StepResult,
)
from chronomart.jobs.dimension import DimensionStats, StoredDimension
from chronomart.jobs.history import RunChangeCounts, StoredHistory, holds_open
from chronomart.jobs.screening import ValidatedRun, ExtractValidator
from chronomart.operators.checks import NOT_NULL, PRIMARY_KEY, UNIQUE, CheckFailed, Rule
from chronomart.operators.extracts import compute_key_turnover
from chronomart.operators.staging import to_extract, stage
from chronomart.session import run_concurrently
from chronomart.sources.declared import Source
from chronomart.sources.local import local_rows
from chronomart.sources.scratch import short_lived_scratch
from chronomart.sources.tables import Revision, Table
from chronomart.sources.warehouse import Warehouse
from chronomart.spec import ROW_ID, RUN_TS, HistorySpec

BAD_KEY_POLICIES = ("quarantine", "skip", "fail")
SUMMARY_COUNTS = (
    "source_rows",
    "rejected_rows",
    "added",
    "changed",
    "deleted",
    *DimensionStats._fields,
)


@dataclass(frozen=True)
class Entity:
    """A business entity whose history is tracked in the mart.

    Attributes:
        source: Either landed extracts with `row_id` and `run_ts` columns, or a live table without them.
        names: Text columns that are upper-cased during staging.
        attributes: Additional columns, passed through unchanged. The row hash covers both these and `names`.
        descriptions: Column comments for the catalog.
        history_name: The history table name. Defaults to `<name>_history`.
    """

    name: str
    source: Source
    spec: HistorySpec
    names: Sequence[str]
    attributes: Sequence[str] = ()
    descriptions: Mapping[str, str] | None = None
    history_name: str | None = None

    @property
    def is_live(self) -> bool:
        return RUN_TS not in self.source.schema.names

    @property
    def staging_model(self) -> str:
        return f"stg_{self.name}"

    @property
    def history_table(self) -> str:
        return self.history_name or f"{self.name}_history"

    @property
    def dimension_table(self) -> str:
        return f"dim_{self.name}"

    @property
    def key_tests(self) -> list[Rule]:
        """Staged business keys are unique and not null, and the surrogate key is the dimension's primary key."""
        keys = list(self.spec.keys)
        surrogate_keys = self.spec.key_column
        staging_rules = (
            Rule("_".join([*keys, kind]), kind, self.staging_model, keys)
            for kind in (UNIQUE, NOT_NULL)
        )
        return [
            *staging_rules,
            *(
                Rule(f"{key}_pk", PRIMARY_KEY, self.dimension_table, [key])
                for key in surrogate_keys
            ),
        ]

    @property
    def columns(self) -> list[str]:
        return [*self.spec.keys, *self.names, *self.attributes]

    def extracts(
        self,
        spark: SparkSession,
        location: str,
        run_times: Sequence[datetime] | None = None,
    ) -> DataFrame:
        """Read the source rows with their `run_ts`. A live table yields one extract, at the given run time or now."""
        if not self.is_live:
            return self.source.read(spark, location, [ROW_ID, RUN_TS, *self.columns])
        if run_times is not None and len(run_times) != 1:
            raise ValueError(
                f"{self.source.name} is a live table, so it can serve only one run"
            )
        return to_extract(
            self.source.read(spark, location, self.columns),
            (run_times or [get_run_timestamp()])[0],
        )

    def fingerprint(self, rows: DataFrame) -> DataFrame:
        return stage(rows, upper=self.names, hashed=self.columns)

    def stage(self, rows: DataFrame) -> DataFrame:
        """Normalize and hash extract rows for the history table, dropping the row ID."""
        return self.fingerprint(rows).drop(ROW_ID)


@dataclass(frozen=True)
class Schemas:
    """The schema name for each kind of table. None selects the warehouse's default schema."""

    sources: str | None = "source"
    snapshots: str | None = "snapshots"
    dimensions: str | None = "sales"
    quarantine: str | None = "quarantine"
    audit: str | None = "audit"
    models: str | None = "models"


@dataclass(frozen=True)
class RunPolicy:
    """Data quality settings that determine which extracts a build applies.

    Attributes:
        bad_keys: How to handle null or duplicate keys: 'quarantine' the rows, 'skip' the extract and continue
            with the next, or 'fail' the build.
        max_missing_share: If set, an extract missing more than this fraction of the open keys is skipped,
            because it is probably truncated.
    """

    bad_keys: str = "quarantine"
    max_missing_share: float | None = None

    def __post_init__(self) -> None:
        if self.bad_keys not in BAD_KEY_POLICIES:
            raise ValueError(f"bad_keys must be one of {', '.join(BAD_KEY_POLICIES)}")


@dataclass(frozen=True)
class Mart:
    """Entry point for accessing and building a data mart's tables in a warehouse."""

    warehouse: Warehouse
    schemas: Schemas = Schemas()

    def history(self, entity: Entity) -> StoredHistory:
        return self.named_history(entity.history_table, entity.spec)

    def named_history(self, name: str, spec: HistorySpec) -> StoredHistory:
        return StoredHistory(self.snapshot_table(name), spec)

    def dimension(self, entity: Entity) -> StoredDimension:
        return StoredDimension(
            self.published_table(entity.dimension_table), entity.spec
        )

    def key_map(self, entity: Entity) -> Table:
        """For facts: the surrogate keys that maintenance has removed, each with the `kept_key` to use instead."""
        return self.snapshot_table(f"{entity.name}_key_map")

    def source_table(self, name: str) -> Table:
        return self.warehouse.table(name, self.schemas.sources)

    def snapshot_table(self, name: str) -> Table:
        return self.warehouse.table(name, self.schemas.snapshots)

    def published_table(self, name: str) -> Table:
        return self.warehouse.table(name, self.schemas.dimensions)

    def quarantine_table(self, name: str) -> Table:
        return self.warehouse.table(name, self.schemas.quarantine)

    def audit_table(self, name: str) -> Table:
        return self.warehouse.table(name, self.schemas.audit)

    def model_folder(self, name: str) -> str:
        return self.warehouse.path(name, self.schemas.models)

    @property
    def run_log(self) -> RunLog:
        return RunLog(self.audit_table("run_steps"))

    def snapshot(
        self,
        entity: Entity,
        extracts: DataFrame,
        run_times: Sequence[datetime] | None = None,
    ) -> DataFrame:
        """Apply pending extracts to one entity's history and return it, without refreshing the dimension."""
        quarantine = self.quarantine_table(entity.source.name)
        on_late = partial(self.run_log.record_late, entity.name)
        return self.history(entity).catch_up(
            extracts, entity.stage, quarantine, run_times, on_late=on_late
        )

    def build(
        self,
        source: str,
        entities: Sequence[Entity],
        run_times: Sequence[datetime] | None = None,
        policy: RunPolicy | None = None,
        dimensions: bool = True,
        now: datetime | None = None,
    ) -> DataFrame:
        """Process the pending runs, oldest first, and return the `summary`.

        `source` is the location of the entities' source tables. `run_times` selects the runs and defaults to all
        that have rows; a selected run without rows is an empty extract. Entities are loaded concurrently. A run
        is complete once it is in the run log, so an interrupted build resumes where it left off.

        Without `run_times`, all live tables share one run timestamp, `now`. It defaults to the current time,
        advanced if necessary to be later than their last build.
        """
        run_log = self.run_log
        last_finished_times = filter(
            None,
            (
                run_log.last_finished(entity.name)
                for entity in entities
                if entity.is_live
            ),
        )
        now = now or max(
            [
                get_run_timestamp(),
                *(ts + datetime.resolution for ts in last_finished_times),
            ]
        )
        loads = [
            _EntityLoad(self, run_log, entity, policy or RunPolicy(), dimensions)
            for entity in entities
        ]
        with short_lived_scratch(self.warehouse.spark):
            run_concurrently(
                self.warehouse.spark,
                [partial(load.run, source, run_times, now) for load in loads],
            )
        return self.summary()

    def expose(self, entity: Entity) -> tuple[str, str]:
        """Register the entity's history and dimension in the catalog and return their names. Both track each publish."""
        history_name = self.warehouse.expose(
            entity.history_table, self.schemas.snapshots, entity.descriptions
        )
        return history_name, self.warehouse.expose(
            entity.dimension_table, self.schemas.dimensions, entity.descriptions
        )

    def test_outcomes(self, entities: Sequence[Entity]) -> RuleReport:
        """Return the results of the entities' `key_tests` for every logged run, and whether all passed."""
        tests = [
            (
                entity.name,
                f"test_{rule.kind}",
                rule.table,
                rule.kind,
                ", ".join(rule.columns),
            )
            for entity in entities
            for rule in entity.key_tests
        ]
        schema = (
            "entity string, step string, model string, test string, column_name string"
        )
        logged_tests = self.run_log.read().join(
            local_rows(self.warehouse.spark, tests, schema), ["entity", "step"]
        )
        outcomes = logged_tests.select(
            *("entity", RUN_TS, "model", "test", "column_name"),
            col("row_count").alias("rows_tested"),
            col("counts")["failures"].alias("failures"),
            (col("status") == PASSED).alias("passed"),
        )
        return RuleReport(outcomes, outcomes.filter("NOT passed").isEmpty())

    def summary(self) -> DataFrame:
        """Return one row per entity and logged run, with input counts, change counts and the resulting dimension size."""
        count_exprs = (
            F.max(col("counts")[name]).alias(name) for name in SUMMARY_COUNTS
        )
        return self.run_log.read().groupBy("entity", RUN_TS).agg(*count_exprs)


@dataclass(frozen=True)
class _EntityLoad:
    """The task that loads a single entity during a build."""

    mart: Mart
    log: RunLog
    entity: Entity
    policy: RunPolicy
    with_dimension: bool

    def run(
        self, source: str, run_times: Sequence[datetime] | None, now: datetime
    ) -> None:
        entity, mart = self.entity, self.mart
        if entity.is_live and run_times is None:
            run_times = [now]
        extracts = entity.extracts(mart.warehouse.spark, source, run_times)
        validator = ExtractValidator(
            extracts,
            entity.spec.keys,
            run_times,
            self._resume_after(),
            not entity.is_live,
        )
        mart.history(entity).note_late(
            validator.earlier_runs(), partial(self.log.record_late, entity.name)
        )
        quarantine = (
            mart.quarantine_table(entity.source.name)
            if self.policy.bad_keys == "quarantine"
            else None
        )
        try:
            mart.history(entity).work_off(
                validator, entity.stage, quarantine, self._admits, self._finish
            )
        except Exception:
            last_finished_ts = self.log.last_finished(entity.name) or datetime.min
            failed_ts = next(
                run.run_ts for run in validator.runs if run.run_ts > last_finished_ts
            )
            self.log.record(
                [StepResult(entity.name, failed_ts, "run", FAILED)], finished=False
            )
            raise
        if self.with_dimension and not mart.dimension(entity).exists:
            # Create the dimension even before the first run, so that facts can reference the unknown member.
            mart.dimension(entity).build(
                mart.history(entity).read_or_empty(extracts, entity.stage)
            )

    def _resume_after(self) -> datetime | None:
        """Return the watermark to resume after. The last applied run is retried unless logged; earlier runs are not."""
        last_finished_ts = self.log.last_finished(self.entity.name)
        last_applied_ts = self.mart.history(self.entity).last_run
        return max(
            filter(
                None,
                [
                    last_finished_ts,
                    last_applied_ts and last_applied_ts - datetime.resolution,
                ],
            ),
            default=None,
        )

    def _admits(self, run: ValidatedRun, staged: DataFrame) -> bool:
        if run.rejected_rows and self.policy.bad_keys == "fail":
            raise CheckFailed(
                f"the {self.entity.name} extract has null or repeated keys: {run}"
            )
        if run.rejected_rows and self.policy.bad_keys == "skip":
            return False
        revision = self.mart.history(self.entity).table.latest()
        if self.policy.max_missing_share is None or not revision.exists:
            return True
        turnover = compute_key_turnover(
            revision.read(holds_open), staged, self.entity.spec.keys
        )
        return turnover.is_plausible(self.policy.max_missing_share)

    def _finish(self, run: ValidatedRun, history: Revision) -> None:
        """Sync the dimension with the history and log the run's steps."""
        make_step = partial(StepResult, self.entity.name, run.run_ts)
        failures = {NOT_NULL: run.null_key_rows, UNIQUE: run.repeated_keys}
        was_applied = history.progress_time("last_run") == run.run_ts
        steps = [
            make_step(
                "stage",
                DONE,
                run.source_rows,
                {"source_rows": run.source_rows, "rejected_rows": run.rejected_rows},
            ),
            *(
                make_step(
                    f"test_{test}",
                    FAILED if count else PASSED,
                    run.source_rows,
                    {"failures": count},
                )
                for test, count in failures.items()
            ),
            make_step(
                "gate", PASSED if was_applied else SKIPPED, run.accepted_rows, failures
            ),
        ]
        if was_applied:
            change_counts = RunChangeCounts.of(history)
            steps.append(make_step("quarantine", DONE, run.rejected_rows))
            steps.append(
                make_step(
                    "snapshot",
                    DONE,
                    sum(change_counts),
                    {**change_counts._asdict(), "added": change_counts.added},
                )
            )
        if was_applied and self.with_dimension:
            stats = self.mart.dimension(self.entity).follow(history)
            steps.append(
                make_step("dimension", DONE, stats.dimension_rows, stats._asdict())
            )
            steps.append(
                make_step(
                    f"test_{PRIMARY_KEY}", PASSED, stats.dimension_rows, {"failures": 0}
                )
            )
        self.log.record(steps)
