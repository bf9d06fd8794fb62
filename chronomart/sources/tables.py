"""Versioned Parquet tables, with a manifest that lists the directories of each revision.

Spark cannot overwrite a directory that it is reading. Every write therefore goes to a new directory, partitioned
as the job chooses, and is committed by a small numbered manifest that lists the current directories:

    <table>/data/<revision>-<random>/    immutable data files written by Spark
    <table>/published/<revision>.json    manifest: schema, partitions and the writing job's progress

Readers use the highest-numbered manifest, so they always see a consistent snapshot and never read the output
of a job that stopped before publishing.
"""

from __future__ import annotations

import bisect
import dataclasses
import json
import uuid
from collections.abc import Callable, Mapping
from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from chronomart.operators.schemas import conform_to_schema
from chronomart.sources.files import Folder
from chronomart.sources.local import local_rows
from chronomart.sources.views import View

# Prevents name collisions between partition columns and data columns.
PARTITION_PREFIX = "filed_by_"


class ConcurrentWriteError(RuntimeError):
    """Another job published the table after this one read it. The job is safe to retry."""


class TablePartition(NamedTuple):
    """A partition directory and the revision that wrote it."""

    folder: str
    revision: int

    def value(self, name: str) -> str:
        """Parse the value of a partition column from the directory path."""
        return self.folder.partition(f"/{PARTITION_PREFIX}{name}=")[2].partition("/")[0]


PartitionFilter = Callable[[TablePartition], bool]

# Partition expressions by name. Their values must be short, non-null and valid in a directory name.
Partitioning = Mapping[str, Column]


@dataclasses.dataclass(frozen=True)
class Revision:
    """A table snapshot. Writes return a draft of the next revision, visible to readers only after `publish`."""

    table: Table
    number: int = 0
    schema: StructType | None = None
    parts: tuple[TablePartition, ...] = ()
    progress: Mapping[str, Any] = dataclasses.field(default_factory=dict)
    is_draft: bool = False

    @property
    def exists(self) -> bool:
        return self.schema is not None

    def progress_time(self, name: str) -> datetime | None:
        """Parse an ISO timestamp from the progress metadata, or return None if it is not set."""
        return (
            datetime.fromisoformat(self.progress[name])
            if self.progress.get(name)
            else None
        )

    def read(self, only: PartitionFilter | None = None) -> DataFrame:
        """Read all partitions, or those matching `only`. Columns added after a partition was written are null."""
        if not self.exists:
            raise FileNotFoundError(f"no table has been published at {self.table.path}")
        paths = [
            f"{self.table.path}/{part.folder}" for part in filter(only, self.parts)
        ]
        spark = self.table.spark
        return (
            spark.read.schema(self.schema).parquet(*paths)
            if paths
            else local_rows(spark, [], self.schema)
        )

    def read_or_empty(
        self, template_df: DataFrame, only: PartitionFilter | None = None
    ) -> DataFrame:
        """Like `read`, but return an empty DataFrame with the schema of `template_df` before the first write."""
        return (
            self.read(only)
            if self.exists
            else local_rows(self.table.spark, [], template_df.schema)
        )

    def replace(
        self,
        rows: DataFrame,
        partition_by: Partitioning | None = None,
        only: PartitionFilter | None = None,
    ) -> Revision:
        """Write `rows` to a draft, replacing all partitions or those matching `only`.

        If any partitions are retained, `rows` must have all their columns and compatible types (see
        `conform_to_schema`), or nothing is written.
        """
        retained_parts = tuple(part for part in self.parts if only and not only(part))
        if retained_parts:
            rows = conform_to_schema(rows, self.schema)
            missing_columns = [
                name for name in self.schema.names if name not in rows.columns
            ]
            if missing_columns:
                raise ValueError(
                    f"rows for {self.table.path} lack its columns {', '.join(missing_columns)}"
                )
        draft = self.with_progress()
        partition_columns = {
            PARTITION_PREFIX + name: value
            for name, value in (partition_by or {}).items()
        }
        folders = [f"data/{draft.number:010d}-{uuid.uuid4().hex}"]
        rows.withColumns(partition_columns).write.parquet(
            f"{self.table.path}/{folders[0]}", partitionBy=list(partition_columns)
        )
        for _ in partition_columns:
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in self.table.folder.children(folder)
            ]
        new_parts = tuple(TablePartition(folder, draft.number) for folder in folders)
        # Evolve the schema only once a file contains the new column; otherwise the catalog view could not resolve it.
        schema = (
            self.schema
            if retained_parts and not new_parts
            else rows.schema.toNullable()
        )
        return dataclasses.replace(
            draft, schema=schema, parts=retained_parts + new_parts
        )

    def append(
        self, rows: DataFrame, partition_by: Partitioning | None = None
    ) -> Revision:
        return self.replace(rows, partition_by, only=lambda _: False)

    def with_progress(self, **progress: Any) -> Revision:
        """Return a draft with updated progress metadata: JSON values that are committed atomically with the data."""
        number = self.number if self.is_draft else self.number + 1
        return dataclasses.replace(
            self, number=number, progress={**self.progress, **progress}, is_draft=True
        )

    def publish(self, **progress: Any) -> Revision:
        """Commit this draft and update the table's catalog view, if it has one. No-op if nothing has changed."""
        if not self.is_draft and not progress:
            return self
        published = dataclasses.replace(self.with_progress(**progress), is_draft=False)
        schema = self.schema.jsonValue() if self.exists else None
        manifest = {
            "schema": schema,
            "parts": self.parts,
            "progress": published.progress,
        }
        try:
            self.table.folder.create_text(
                _get_pointer_path(published.number), json.dumps(manifest)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"revision {published.number} of {self.table.path} exists already"
            ) from error
        if self.exists and "view" in published.progress:
            folders = [part.folder for part in self.parts]
            View(*published.progress["view"]).point_at(
                self.table.spark, self.table.path, folders, self.schema
            )
        return published


class Table:
    """A versioned table. Its write methods publish immediately; start from `latest()` to validate a draft first."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.folder = Folder(spark, path)

    def latest(self) -> Revision:
        """Return the latest published revision, or an empty revision 0 if there is none."""
        number = self._last_number()
        if not number:
            return Revision(self)
        manifest = json.loads(self.folder.read_text(_get_pointer_path(number)))
        schema = manifest["schema"] and StructType.fromJson(manifest["schema"])
        return Revision(
            self,
            number,
            schema,
            tuple(TablePartition(*part) for part in manifest["parts"]),
            manifest["progress"],
        )

    def read(self) -> DataFrame:
        return self.latest().read()

    def write(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table and return the rows read back from storage."""
        return self.latest().replace(rows).publish().read()

    def append(self, rows: DataFrame) -> None:
        self.latest().append(rows).publish()

    def _last_number(self) -> int:
        """Find the latest revision number. Numbers are contiguous, so a binary search avoids listing every manifest."""

        def is_unpublished(number: int) -> bool:
            return not self.folder.has(_get_pointer_path(number))

        upper_bound = 1
        while not is_unpublished(upper_bound):
            upper_bound *= 2
        return bisect.bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_unpublished
        )


def _get_pointer_path(number: int) -> str:
    return f"published/{number:010d}.json"
