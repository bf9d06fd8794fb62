"""A stored fact table whose rows reference the dimension versions valid at their event time."""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from chronomart.functions.comparison import any_of, is_distinct_from
from chronomart.jobs.partitions import (
    NULL_PARTITION,
    key_bucket,
    month,
    overwrite_partitions,
    build_partition_filter,
    touching,
)
from chronomart.operators.checks import check_foreign_key, require_empty
from chronomart.operators.dimension import UNKNOWN_KEY
from chronomart.operators.joins import lookup_join
from chronomart.operators.point_in_time import SINCE, VersionKeys
from chronomart.operators.rows import between, union_tagged, upsert
from chronomart.operators.schemas import conform_to_schema, add_missing_columns
from chronomart.session import run_concurrently
from chronomart.sources.scratch import materialize_with_metrics, short_lived_scratch
from chronomart.sources.tables import PartitionFilter, Partitioning, Revision, Table


def old_key(dimension: VersionKeys) -> str:
    """Return the name of the column that holds a rekeyed fact's previous surrogate key."""
    return f"old_{dimension.name}"


class _DimensionChanges(NamedTuple):
    """The `ids` and earliest month changed in a dimension since the facts were keyed. If unknown, all are assumed."""

    dimension: VersionKeys
    ids: DataFrame | None = None
    first_month: str = ""


@dataclass(frozen=True)
class FactTable:
    """A fact table with primary key `keys`, partitioned by the month of the event time column `time`.

    Facts retain their business keys, and the validity intervals used for key lookups are stored alongside them.
    When a history changes, only facts with the changed ids, from the time of the change onward, are rekeyed.
    """

    table: Table
    keys: Sequence[str]
    time: str

    def read(self) -> DataFrame:
        return self.table.read()

    def load_all(
        self, batches: Iterable[DataFrame], dimensions: Collection[VersionKeys]
    ) -> DataFrame:
        """`rekey` the stored facts, upsert the batches in order, check the written foreign keys, and return the table.

        Facts are deduplicated by key, so reloading a batch is idempotent.
        """
        initial_revision = self.table.latest()
        if initial_revision.exists:
            self.rekey(dimensions)
        else:
            self._publish(
                initial_revision,
                [_DimensionChanges(dimension) for dimension in dimensions],
            )
        for batch in batches:
            with short_lived_scratch(self.table.spark):
                self._upsert(batch, dimensions)
        self.require_known_keys(
            dimensions, lambda part: part.revision > initial_revision.number
        )
        return self.read()

    def require_known_keys(
        self,
        dimensions: Collection[VersionKeys],
        partition_filter: PartitionFilter | None = None,
    ) -> None:
        """Raise `CheckFailed` unless every surrogate key is a stored version's or the unknown member's."""
        facts = self.table.latest().read(partition_filter)

        def find_orphan_keys(key: str, history: DataFrame) -> DataFrame:
            orphans = check_foreign_key(
                facts.filter(col(key) != UNKNOWN_KEY), [key], history, [key]
            )
            return orphans.withColumnRenamed(key, "key")

        violations = union_tagged(
            "column",
            {dim.name: find_orphan_keys(dim.name, dim.history) for dim in dimensions},
        )
        require_empty(violations, f"a foreign key of {self.table.path}")

    def rekey(self, dimensions: Collection[VersionKeys]) -> DataFrame:
        """Update stale surrogate keys in one pass, and return the corrected facts with their `old_key` columns."""
        revision = self.table.latest()
        diffs = run_concurrently(
            self.table.spark,
            [partial(self._drift, revision, dim) for dim in dimensions],
        )
        changes = [diff for diff in diffs if diff.first_month != NULL_PARTITION]
        facts = self._suspects(revision, changes)
        for dimension in dimensions:
            facts = add_missing_columns(
                facts, dimension.intervals.select(dimension.name).schema
            )
            facts = facts.withColumn(old_key(dimension), col(dimension.name))
        if not changes:
            return facts

        for change in changes:
            facts = change.dimension.attach(facts, self.time)
        key_changed = any_of(
            is_distinct_from(dimension.name, old_key(dimension))
            for dimension in dimensions
        )
        corrections, partition_filter, _ = touching(
            facts.filter(key_changed), self._by_month
        )
        if any(map(partition_filter, revision.parts)):
            corrected = upsert(
                revision.read(partition_filter),
                corrections.drop(*map(old_key, dimensions)),
                self.keys,
            )
            revision = overwrite_partitions(
                revision, corrected, self._by_month, partition_filter
            )
        self._publish(revision, changes)
        return corrections

    @property
    def _by_month(self) -> Partitioning:
        return {"month": month(self.time)}

    def _upsert(self, batch: DataFrame, dimensions: Collection[VersionKeys]) -> None:
        revision = self.table.latest()
        facts = batch.dropDuplicates(list(self.keys))
        first_key = self.keys[0]
        for dimension in dimensions:
            facts = dimension.attach(facts, self.time)
        facts, bounds = materialize_with_metrics(
            conform_to_schema(facts, revision.schema),
            low=F.min(first_key),
            high=F.max(first_key),
        )

        # Overwrite only the monthly partitions that already contain one of these facts; append to the rest.
        existing_in_range = revision.read_or_empty(facts).filter(
            between(first_key, **bounds)
        )
        partition_filter = build_partition_filter(
            existing_in_range.join(facts, list(self.keys), "left_semi"), self._by_month
        )
        merged = upsert(
            revision.read_or_empty(facts, partition_filter), facts, self.keys
        )
        # This batch has no surrogate keys for other dimensions, so their next `rekey` must scan all facts.
        keyed_with = {
            dimension.name: revision.progress["keyed_with"][dimension.name]
            for dimension in dimensions
        }
        overwrite_partitions(
            revision, merged, self._by_month, partition_filter
        ).publish(keyed_with=keyed_with)

    def _drift(self, revision: Revision, dimension: VersionKeys) -> _DimensionChanges:
        stored_intervals = self._intervals(dimension).latest()
        if (
            revision.progress.get("keyed_with", {}).get(dimension.name)
            != stored_intervals.number
        ):
            return _DimensionChanges(dimension)
        changed_ids, metrics = materialize_with_metrics(
            dimension.changed_from(stored_intervals.read()), first=month(F.min(SINCE))
        )
        return _DimensionChanges(dimension, changed_ids, metrics["first"])

    def _suspects(
        self, revision: Revision, changes: Sequence[_DimensionChanges]
    ) -> DataFrame:
        """Return the facts whose surrogate keys may be stale."""
        if any(change.ids is None for change in changes):
            return revision.read()
        first_month = min(
            (change.first_month for change in changes), default=NULL_PARTITION
        )
        facts = revision.read(
            lambda part: first_month <= part.value("month") < NULL_PARTITION
        )
        for dimension, changed_ids, _ in changes:
            facts = lookup_join(
                facts,
                changed_ids.withColumnRenamed(SINCE, SINCE + dimension.name),
                dimension.keys,
            )
        may_be_stale = any_of(
            col(self.time) >= col(SINCE + change.dimension.name) for change in changes
        )
        return facts.filter(may_be_stale).select(revision.schema.names)

    def _publish(
        self, revision: Revision, changes: Sequence[_DimensionChanges]
    ) -> None:
        """Sync the stored intervals. They take effect only once the facts are published with their revision numbers."""

        def write_intervals(
            dimension: VersionKeys, changed_ids: DataFrame | None
        ) -> tuple[str, int]:
            stored_intervals, bucket = key_bucket(
                self._intervals(dimension).latest(), dimension.keys
            )
            intervals = dimension.intervals
            partition_filter = None
            if changed_ids is not None:
                partition_filter = build_partition_filter(
                    changed_ids, {"bucket": bucket}
                )
                unchanged = lookup_join(
                    stored_intervals.read(partition_filter),
                    changed_ids,
                    dimension.keys,
                    "left_anti",
                )
                intervals = unchanged.unionByName(
                    lookup_join(intervals, changed_ids, dimension.keys, "left_semi")
                )
            return (
                dimension.name,
                overwrite_partitions(
                    stored_intervals, intervals, {"bucket": bucket}, partition_filter
                )
                .publish()
                .number,
            )

        interval_revisions = run_concurrently(
            self.table.spark,
            [
                partial(write_intervals, change.dimension, change.ids)
                for change in changes
            ],
        )
        revision.publish(
            keyed_with={
                **revision.progress.get("keyed_with", {}),
                **dict(interval_revisions),
            }
        )

    def _intervals(self, dimension: VersionKeys) -> Table:
        return Table(self.table.spark, f"{self.table.path}_{dimension.name}_intervals")
