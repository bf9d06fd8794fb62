"""Published dimensions: an initial full build followed by incremental refreshes."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    raise_error,
    when,
)

from chronomart.functions.time import format_timestamp, as_utc, get_run_timestamp
from chronomart.functions.validity import nullable_inclusive_end
from chronomart.jobs.partitions import (
    key_range,
    overwrite_partitions,
    upsert_partitions,
)
from chronomart.operators.checks import CheckFailed
from chronomart.operators.dimension import (
    UNKNOWN_KEY,
    build_dimension,
    dimension_rows,
    is_after_watermark,
    max_event_time,
)
from chronomart.sources.tables import TablePartition, Partitioning, Revision, Table
from chronomart.spec import HistorySpec


class DimensionStats(NamedTuple):
    """A published dimension in numbers. The row counts include the unknown member."""

    dimension_rows: int
    current_rows: int
    max_key: int


@dataclass(frozen=True)
class StoredDimension:
    """A dimension in ranges of its surrogate key. A refresh overwrites only the ranges that it touches.

    What is written must pass a primary-key test before it is published.

    `exclude` and `overrides` are those of `build_dimension`, and `count_unknown` that of `latest_event`.
    """

    table: Table
    spec: HistorySpec
    exclude: Sequence[str] = ()
    overrides: Mapping[str, Any] | None = None
    count_unknown: bool = False

    def read(self) -> DataFrame:
        return self.table.read()

    @property
    def exists(self) -> bool:
        return self.table.latest().exists

    @property
    def size(self) -> DimensionStats:
        row_counts, current_counts, max_keys, _ = zip(
            *self.table.latest().progress["ranges"].values(), strict=True
        )
        return DimensionStats(sum(row_counts), sum(current_counts), max(max_keys))

    def build(
        self, history: DataFrame, built_at: datetime | None = None, **progress: Any
    ) -> DataFrame:
        """Rebuild the dimension in full and return the published rows.

        The unknown member is valid from `built_at`, which defaults to its existing start, or to now on the first build.
        """
        revision, partitioning = self._layout()
        built_at = as_utc(
            built_at or revision.progress_time("built_at") or get_run_timestamp()
        )
        dimension_df = build_dimension(
            history, self.spec, built_at, self.exclude, self.overrides
        )
        progress = {"history_revision": 0, "built_at": built_at.isoformat(), **progress}
        return self._publish(
            overwrite_partitions(revision, dimension_df, partitioning).with_progress(
                ranges={}
            ),
            partitioning,
            progress,
        ).read()

    def refresh(
        self, history: DataFrame, use_watermark: bool = True, **progress: Any
    ) -> datetime | None:
        """Upsert the versions opened or closed after the dimension's high watermark, and return that watermark."""
        revision, partitioning = self._layout()
        if not revision.exists:
            raise FileNotFoundError(
                f"the dimension at {self.table.path} has not been built yet"
            )
        watermark = _get_stored_watermark(revision) if use_watermark else None
        has_reserved_key = col(self.spec.surrogate_key) == UNKNOWN_KEY
        reserved_key_error = raise_error(
            f"the history holds key {UNKNOWN_KEY}, which is kept for the unknown member"
        )
        changed = history.filter(
            when(has_reserved_key, reserved_key_error).otherwise(
                is_after_watermark(watermark)
            )
        )
        updates = dimension_rows(changed, self.spec, self.exclude)
        self._publish(
            upsert_partitions(revision, updates, self.spec.key_column, partitioning),
            partitioning,
            progress,
        )
        return watermark

    def follow(self, history: Revision) -> DimensionStats:
        """Sync the dimension with a published history revision, however many runs behind it is.

        The first call does a full build, with the unknown member valid from the history's first run. A history
        rewrite also triggers a full build. Other calls read only the history partitions written since the last sync.
        """
        revision = self.table.latest()
        last_synced_revision = revision.progress.get("history_revision", 0)
        progress = {
            "history_revision": history.number,
            "history_run": history.progress.get("last_run"),
        }

        def is_new(partition: TablePartition) -> bool:
            return partition.revision > last_synced_revision

        if not last_synced_revision or last_synced_revision < history.progress.get(
            "rewritten_in", 0
        ):
            self.build(history.read(), history.progress_time("first_run"), **progress)
        elif any(map(is_new, history.parts)):
            self.refresh(
                history.read(is_new),
                self._mark_can_be_trusted(revision, history),
                **progress,
            )
        return self.size

    def _mark_can_be_trusted(self, revision: Revision, history: Revision) -> bool:
        """False if any versions were not dated by run timestamp, or the watermark is ahead of the last synced run."""
        last_run = revision.progress_time("history_run")
        watermark = _get_stored_watermark(revision)
        if (
            self.spec.version_time
            or last_run is None
            or (watermark and watermark > last_run)
        ):
            return False
        return (
            history.progress.get("back_dated_in", 0)
            <= revision.progress["history_revision"]
        )

    def _layout(self) -> tuple[Revision, Partitioning]:
        revision, range_expr = key_range(self.table.latest(), self.spec.surrogate_key)
        return revision, {"keys": range_expr}

    def _publish(
        self, draft: Revision, partitioning: Partitioning, progress: Mapping[str, Any]
    ) -> Revision:
        """Check the primary key and collect stats and watermarks in one pass over the new partitions, then publish."""
        key = self.spec.surrogate_key
        range_stats = dict(draft.progress["ranges"])
        if draft.is_draft:
            stat_exprs = (
                count("*"),
                count_if(nullable_inclusive_end().isNull()),
                F.max(key),
            )
            watermark = format_timestamp(max_event_time(self.spec, self.count_unknown))
            grouped = draft.read(lambda part: part.revision == draft.number).groupBy(
                partitioning["keys"]
            )
            for name, distinct_keys, *stats in grouped.agg(
                count_distinct(key), *stat_exprs, watermark
            ).collect():
                if invalid_count := stats[0] - distinct_keys:
                    raise CheckFailed(
                        f"{key} is no primary key of {self.table.path}: {invalid_count} rows repeat or lack it"
                    )
                range_stats[name] = stats
            progress = {**progress, "ranges": range_stats}
        return draft.publish(**progress)


def _get_stored_watermark(revision: Revision) -> datetime | None:
    watermarks = [
        datetime.fromisoformat(ts)
        for *_, ts in revision.progress["ranges"].values()
        if ts
    ]
    return max(watermarks, default=None)
