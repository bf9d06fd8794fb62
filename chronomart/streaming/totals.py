"""Streaming aggregations that count each distinct row exactly once, however late it arrives."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, window

from chronomart.functions.comparison import all_not_null
from chronomart.functions.money import TOTAL_TYPE, total
from chronomart.functions.time import micros_between, trunc_to_month
from chronomart.jobs.partitions import month, overwrite_partitions, touching
from chronomart.operators.changelog import ChangeLog
from chronomart.operators.point_in_time import VersionKeys
from chronomart.sources.tables import Revision, Table
from chronomart.streaming.job import Ledger, StreamJob

Aggregate = Callable[[str], Column]


@dataclass(frozen=True)
class ChangeMonitor(StreamJob):
    """Counts total, null-key and late changes per commit hour and operation."""

    table: Table
    ledger: Ledger
    log: ChangeLog
    late_after: timedelta = timedelta(hours=1)

    def apply(self, batch_df: DataFrame) -> None:
        log = self.log
        changes = batch_df.select(
            log.position, *log.keys, log.op, log.time, log.arrival
        )
        self.ledger.deliver(changes, {self.table: self._merge})

    def read(self) -> DataFrame:
        return self.table.read()

    def _merge(self, revision: Revision, incoming_df: DataFrame) -> Revision:
        log = self.log
        delay_micros = micros_between(col(log.time), col(log.arrival))
        measures_df = incoming_df.select(
            window(log.time, "1 hour")["start"].alias("hour_start"),
            log.op,
            lit(1).alias("changes"),
            (~all_not_null(log.keys)).cast("int").alias("null_ids"),
            (delay_micros > self.late_after // timedelta(microseconds=1))
            .cast("int")
            .alias("late_changes"),
            delay_micros.alias("max_delay_micros"),
        )
        aggregates = {
            "changes": F.sum,
            "null_ids": F.sum,
            "late_changes": F.sum,
            "max_delay_micros": F.max,
        }
        return _merge_totals(revision, measures_df, ["hour_start", log.op], aggregates)


@dataclass(frozen=True)
class TotalsByVersion(StreamJob):
    """Joins facts to the dimension version valid at their `time`, and sums `amount` per month and version."""

    table: Table
    ledger: Ledger
    dimension: VersionKeys
    time: str
    amount: str

    def apply(self, batch_df: DataFrame) -> None:
        facts_df = batch_df.select(
            self.ledger.id_column, *self.dimension.keys, self.time, self.amount
        )
        self.ledger.deliver(facts_df, {self.table: self._merge})

    def read(self) -> DataFrame:
        return self.table.read()

    def _merge(self, revision: Revision, incoming_df: DataFrame) -> Revision:
        measures_df = self.dimension.attach(incoming_df, self.time).select(
            trunc_to_month(self.time).alias("month"),
            self.dimension.name,
            lit(1).alias("line_count"),
            col(self.amount).cast(TOTAL_TYPE),
        )
        aggregates = {"line_count": F.sum, self.amount: total}
        return _merge_totals(
            revision, measures_df, ["month", self.dimension.name], aggregates
        )


def _merge_totals(
    revision: Revision,
    measures_df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Aggregate],
) -> Revision:
    """Merge new measures into the stored totals, partitioned by month. The first of `keys` is the time column."""

    def aggregate_by_keys(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(agg_func(name).alias(name) for name, agg_func in aggregates.items())
        )

    partition_by = {"month": month(keys[0])}
    increments_df, partition_filter, _ = touching(
        aggregate_by_keys(measures_df), partition_by
    )
    return overwrite_partitions(
        revision,
        aggregate_by_keys(
            revision.read_or_empty(increments_df, partition_filter).unionByName(
                increments_df
            )
        ),
        partition_by,
        partition_filter,
    )
