"""Shared support for streaming jobs: micro-batch execution and exactly-once processing."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from chronomart.operators.rows import get_new_key_rows
from chronomart.session import run_concurrently
from chronomart.settings import DELIVERIES_PER_FOLDER
from chronomart.sources.scratch import short_lived_scratch
from chronomart.sources.tables import TablePartition, Revision, Table

# The ledger revision in which a row was first recorded.
DELIVERY = "ledger_delivery"

# Merges new rows into a table and returns the draft revision.
Merge = Callable[[Revision, DataFrame], Revision]


class StreamJob(ABC):
    """Base class for jobs that merge each micro-batch into stored tables."""

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Merge one micro-batch. Must be idempotent, because Spark may replay a batch after a restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's latest published result."""

    def start(
        self, stream_df: DataFrame, checkpoint_dir: str, interval: str = "1 minute"
    ) -> StreamingQuery:
        """Start the query with one micro-batch per `interval`. `checkpoint_dir` must be on shared, durable storage."""
        return self._start(stream_df, checkpoint_dir, processingTime=interval)

    def drain(self, stream_df: DataFrame, checkpoint_dir: str) -> None:
        """Resume from `checkpoint_dir`, process all available data, and stop."""
        self._start(stream_df, checkpoint_dir, availableNow=True).awaitTermination()

    def _start(
        self, stream_df: DataFrame, checkpoint_dir: str, **trigger: str | bool
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, _: int) -> None:
            with short_lived_scratch(stream_df.sparkSession):
                self.apply(batch_df)

        writer = stream_df.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", checkpoint_dir
        )
        return writer.trigger(**trigger).start()


@dataclass(frozen=True)
class Ledger:
    """A persistent log of all rows received from a stream, deduplicated on `id_column`.

    This replaces a streaming `dropDuplicates`, whose state could never be evicted here and whose
    shuffle would send all duplicates of a row to one task.
    """

    table: Table
    id_column: str

    def deliver(self, batch_df: DataFrame, targets: Mapping[Table, Merge]) -> None:
        """Append the batch's new rows, then merge into each target the rows that it has not yet processed.

        A replayed batch adds no rows, and each target commits its last processed ledger revision atomically with
        its data, so no row is lost or merged twice if the job stops at any point.
        """
        ledger = self._record(batch_df)

        def update_target(target: Revision, merge: Merge) -> None:
            last_processed = target.progress.get("ledger_revision", 0)
            pending_df = ledger.read(
                lambda part: part.revision > last_processed
            ).filter(col(DELIVERY) > last_processed)
            merge(target, pending_df.drop(DELIVERY)).publish(
                ledger_revision=ledger.number
            )

        run_concurrently(
            self.table.spark,
            [
                partial(update_target, target.latest(), merge)
                for target, merge in targets.items()
            ],
        )

    def _record(self, batch_df: DataFrame) -> Revision:
        """Append new rows, periodically compacting the batches since the last compaction into one directory."""
        revision = self.table.latest()
        keys = [self.id_column]
        next_number = revision.number + 1
        compaction_interval = DELIVERIES_PER_FOLDER.get(self.table.spark)
        new_df = (
            get_new_key_rows(batch_df, revision.read(), keys)
            if revision.exists
            else batch_df.dropDuplicates(keys)
        )
        new_df = new_df.withColumn(DELIVERY, lit(next_number).cast("bigint"))
        if next_number % compaction_interval:
            return revision.append(new_df).publish()

        def needs_compaction(part: TablePartition) -> bool:
            return part.revision > next_number - compaction_interval

        compacted_df = (
            revision.read_or_empty(new_df, needs_compaction)
            .unionByName(new_df)
            .repartitionByRange(self.id_column)
        )
        return revision.replace(compacted_df, only=needs_compaction).publish()
