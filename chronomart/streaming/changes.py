"""Streaming CDC jobs that maintain a source's current state, SCD Type 2 history and change sessions."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, to_date

from chronomart.functions.comparison import all_not_null
from chronomart.functions.time import interval_lit
from chronomart.functions.validity import is_open
from chronomart.jobs.history import Stage
from chronomart.jobs.partitions import (
    key_bucket,
    month,
    overwrite_partitions,
    build_partition_filter,
    touching,
)
from chronomart.operators.changelog import (
    ChangeLog,
    history_from_changes,
    get_latest_changes,
    replay_changes,
)
from chronomart.operators.intervals import merge_overlapping
from chronomart.operators.joins import lookup_join
from chronomart.operators.ordering import apply_in_key_order
from chronomart.operators.restatement import ACTION, VANISHED, restate
from chronomart.operators.snapshot import get_max_surrogate_key
from chronomart.sources.scratch import materialize, materialize_with_metrics
from chronomart.sources.tables import PartitionFilter, Partitioning, Revision, Table
from chronomart.spec import VALID_FROM, VALID_TO, HistorySpec
from chronomart.streaming.job import Ledger, StreamJob

COMMIT_DATE = "commit_date"


@dataclass(frozen=True)
class SourceMirror(StreamJob):
    """Maintains the latest change per key in a current-state table that a `Source` can read.

    Each key's latest delete is stored as a tombstone in `deletes`, so an older change cannot reinsert the key.
    A batch reads and overwrites only the buckets that contain its keys.
    """

    table: Table
    deletes: Table
    log: ChangeLog

    def apply(self, batch_df: DataFrame) -> None:
        log = self.log
        changes = materialize(get_latest_changes(batch_df.drop(log.arrival), log))
        deletes = self._keep_last(
            self.deletes, changes.filter(log.is_delete()), log.is_delete()
        )
        bucket_deletes_df = deletes.read(
            build_partition_filter(
                changes, {"bucket": key_bucket(deletes, log.keys)[1]}
            )
        )
        tombstones_df = bucket_deletes_df.join(changes, list(log.keys), "left_semi")
        self._keep_last(
            self.table, changes.unionByName(tombstones_df), ~log.is_delete()
        )

    def read(self) -> DataFrame:
        log, mirror_df = self.log, self.table.read()
        return mirror_df.select(
            *log.keys, log.position, *log.value_columns(mirror_df), log.time
        )

    def _keep_last(
        self, table: Table, changes: DataFrame, keep_condition: Column
    ) -> Revision:
        """Upsert `changes` and publish, keeping each key's latest change only if it matches `keep_condition`."""
        keys = list(self.log.keys)
        revision, bucket = key_bucket(table.latest(), keys)
        changes, partition_filter, metrics = touching(
            changes, {"bucket": bucket}, count=count("*")
        )
        if revision.exists and not metrics["count"]:
            return revision
        existing_df = revision.read_or_empty(changes, partition_filter)
        latest_df = get_latest_changes(
            changes.unionByName(existing_df.join(changes, keys, "left_semi")), self.log
        )
        merged_df = latest_df.filter(keep_condition).unionByName(
            existing_df.join(changes, keys, "left_anti")
        )
        return overwrite_partitions(
            revision, merged_df, {"bucket": bucket}, partition_filter
        ).publish()


@dataclass(frozen=True)
class ChangeHistory(StreamJob):
    """Maintains an SCD Type 2 history that does not depend on the order in which changes arrive.

    A late change can split a version or turn a no-op update into a real change. Each key in a batch is therefore
    replayed from the ledger, starting with the version in effect before its earliest new change. Retained
    versions keep their surrogate keys. Rows with a null business key go to `quarantine`.

    The table stores the raw tracked values for comparison with later changes; `read` applies `stage`.
    """

    table: Table
    ledger: Ledger
    quarantine: Table
    log: ChangeLog
    spec: HistorySpec
    stage: Stage | None = None

    def apply(self, batch_df: DataFrame) -> None:
        # Spark supports Parquet predicate pushdown on dates, but not on TIMESTAMP_NTZ columns.
        dated_df = batch_df.withColumn(COMMIT_DATE, to_date(self.log.time))
        self.ledger.deliver(
            dated_df, {self.table: self._merge, self.quarantine: self._set_aside}
        )

    def read(self) -> DataFrame:
        history_df = self.stage(self.table.read()) if self.stage else self.table.read()
        return history_df.select(self.spec.history_columns(history_df.columns))

    def _set_aside(self, revision: Revision, incoming_df: DataFrame) -> Revision:
        null_key_df = incoming_df.filter(~all_not_null(self.log.keys)).drop(COMMIT_DATE)
        return (
            revision
            if revision.exists and null_key_df.isEmpty()
            else revision.append(null_key_df)
        )

    def _merge(self, revision: Revision, incoming_df: DataFrame) -> Revision:
        log, spec = self.log, self.spec
        source_columns = [
            *log.keys,
            *spec.compared_columns(log.value_columns(incoming_df.drop(COMMIT_DATE))),
        ]
        changes = incoming_df.filter(all_not_null(log.keys)).select(
            *source_columns, log.position, log.op, log.time
        )
        revision, partition_by = _partition_by_bucket_and_end_month(revision, log.keys)
        if not revision.exists:
            return self._write(
                revision,
                history_from_changes(changes, log, spec).drop(log.position),
                partition_by,
            )

        cutoffs_df, metrics = materialize_with_metrics(
            changes.groupBy(*log.keys).agg(F.min(log.time).alias("_since")),
            date=F.min(to_date("_since")),
        )
        min_date = metrics["date"] or date.max
        partition_filter = _build_partition_filter(cutoffs_df, partition_by)
        existing_df = revision.read(partition_filter)
        is_affected = is_open() | (col(VALID_TO) >= col("_since"))
        affected_df = lookup_join(
            existing_df, cutoffs_df, log.keys, "inner", is_affected
        )
        restated_df = restate(
            affected_df,
            self._replay(affected_df, cutoffs_df, min_date),
            spec,
            revision.progress["last_key"],
        )
        versions_df = lookup_join(
            existing_df, cutoffs_df, log.keys, "left_anti", is_affected
        ).unionByName(restated_df.filter(col(ACTION) != VANISHED).drop(ACTION))
        return self._write(revision, versions_df, partition_by, partition_filter)

    def _replay(
        self, affected_df: DataFrame, cutoffs_df: DataFrame, min_date: date
    ) -> DataFrame:
        """Rebuild the affected versions, given the time of each key's earliest new change in `cutoffs_df`."""
        log = self.log
        source_columns = self.spec.source_columns(affected_df.drop("_since").columns)
        baseline_df = affected_df.filter(col(VALID_FROM) < col("_since")).withColumn(
            log.time, col(VALID_FROM)
        )
        ledger_df = self.ledger.table.read().filter(col(COMMIT_DATE) >= min_date)
        replay_df = lookup_join(
            ledger_df, cutoffs_df, log.keys, "left_semi", col(log.time) >= col("_since")
        )
        events_df = replay_df.unionByName(baseline_df, allowMissingColumns=True)
        events_df = materialize(
            events_df.select(*source_columns, log.position, log.op, log.time)
        )
        return replay_changes(events_df, log, log.value_columns(events_df)).drop(
            log.position
        )

    def _write(
        self,
        revision: Revision,
        df: DataFrame,
        partition_by: Partitioning,
        partition_filter: PartitionFilter | None = None,
    ) -> Revision:
        draft = overwrite_partitions(revision, df, partition_by, partition_filter)
        max_key = get_max_surrogate_key(
            draft.read(lambda part: part.revision == draft.number), self.spec
        )
        return draft.with_progress(
            last_key=max(max_key, revision.progress.get("last_key", 0))
        )


@dataclass(frozen=True)
class ChangeSessionizer(StreamJob):
    """Groups each key's changes into sessions in which consecutive changes are at most `gap` apart.

    A session records its start and end times, a `changes` count, and the op and `columns` of its last change.
    Sessions are merged as intervals, so a late change can combine two without rereading their changes.
    """

    table: Table
    ledger: Ledger
    log: ChangeLog
    columns: Sequence[str]
    gap: timedelta = timedelta(minutes=10)

    def apply(self, batch_df: DataFrame) -> None:
        log = self.log
        valid_df = batch_df.filter(all_not_null(log.keys))
        changes = valid_df.select(
            log.position, *log.keys, log.op, log.time, *self.columns
        )
        self.ledger.deliver(changes, {self.table: self._merge})

    def read(self) -> DataFrame:
        time_columns = col(VALID_FROM).alias("started_at"), col(VALID_TO).alias(
            "ended_at"
        )
        last_change_columns = (
            col("last")[name].alias(f"last_{name}")
            for name in (self.log.op, *self.columns)
        )
        return self.table.read().select(
            *self.log.keys, *time_columns, "changes", *last_change_columns
        )

    def _merge(self, revision: Revision, incoming_df: DataFrame) -> Revision:
        log = self.log
        new_sessions_df = incoming_df.select(
            *log.keys,
            col(log.time).alias(VALID_FROM),
            col(log.time).alias(VALID_TO),
            lit(1).alias("changes"),
            struct(log.time, log.position, log.op, *self.columns).alias("last"),
        )
        revision, partition_by = _partition_by_bucket_and_end_month(revision, log.keys)
        cutoffs_df = materialize(
            incoming_df.groupBy(*log.keys).agg(
                (F.min(log.time) - interval_lit(self.gap)).alias("_since")
            )
        )
        partition_filter = _build_partition_filter(cutoffs_df, partition_by)
        is_affected = col(VALID_TO) >= col("_since")
        existing_df = revision.read_or_empty(new_sessions_df, partition_filter)
        intervals_df = lookup_join(
            existing_df, cutoffs_df, log.keys, "left_semi", is_affected
        ).unionByName(new_sessions_df)
        merge_sessions = partial(
            merge_overlapping,
            gap=self.gap,
            changes=F.sum("changes"),
            last=F.max("last"),
        )
        sessions_df = apply_in_key_order(
            intervals_df, log.keys, [VALID_FROM], merge_sessions
        )
        return overwrite_partitions(
            revision,
            sessions_df.unionByName(
                lookup_join(existing_df, cutoffs_df, log.keys, "left_anti", is_affected)
            ),
            partition_by,
            partition_filter,
        )


def _partition_by_bucket_and_end_month(
    revision: Revision, keys: Sequence[str]
) -> tuple[Revision, Partitioning]:
    """Partition intervals by key bucket and end month. Open intervals sort after every month."""
    revision, bucket = key_bucket(revision, keys)
    return revision, {"bucket": bucket, "month": month(VALID_TO)}


def _build_partition_filter(
    cutoffs_df: DataFrame, partition_by: Partitioning
) -> PartitionFilter:
    """Build a filter for partitions that may contain an interval ending at or after its key's `_since` cutoff."""
    min_month_by_bucket = dict(
        cutoffs_df.groupBy(partition_by["bucket"]).agg(month(F.min("_since"))).collect()
    )
    return (
        lambda part: (bucket := part.value("bucket")) in min_month_by_bucket
        and part.value("month") >= min_month_by_bucket[bucket]
    )
