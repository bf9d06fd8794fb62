"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

They are written as Parquet and not cached, so they survive the loss of any executor, cut the lineage of
iterative jobs, and give the optimizer their true size.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from chronomart.sources.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_scratch_folder: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch folder."""
    return f"{_scoped_scratch_folder.get() or _get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate results to a temporary subfolder, and delete it on success.

    Use when the block stores or collects its result. Files are kept on failure, since the error may refer to them.
    """
    shared_folder = Folder(spark, _get_shared_folder(spark))
    subfolder = f"batch-{uuid.uuid4().hex}"
    token = _scoped_scratch_folder.set(f"{shared_folder.path}/{subfolder}")
    try:
        yield
    finally:
        _scoped_scratch_folder.reset(token)
    shared_folder.remove(subfolder)


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write `rows` to the scratch folder as Parquet and return a DataFrame that reads them back."""
    path = new_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path, partitionBy=partition_by)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return materialized_df.select(rows.columns) if partition_by else materialized_df


def materialize_with_metrics(
    rows: DataFrame, partition_by: str | None = None, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and return the result with aggregate metrics collected during the write."""
    observed_df, observation = observe(rows, **aggregates)
    return materialize(observed_df, partition_by), observation.get


class IterationState:
    """Checkpointed state of an iterative job.

    Each write deletes the previous iteration's output, except for finalized rows, which accumulate in `settled`.
    """

    def __init__(self, spark: SparkSession):
        self.settled: list[DataFrame] = []
        self._folder = Folder(spark, new_scratch_path(spark, "passes"))
        self._written, self._superseded = 0, None

    def write(
        self, rows: DataFrame, settled: Column | None = None, **aggregates: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Checkpoint an iteration and return the rows not yet `settled`, plus `count` and `aggregates` over all rows."""
        self._written += 1
        subfolder = str(self._written)
        partition_cols = {} if settled is None else {"is_settled": settled}
        observed_df, observation = observe(
            rows.withColumns(partition_cols), count=count("*"), **aggregates
        )
        observed_df.write.parquet(
            f"{self._folder.path}/{subfolder}", partitionBy=list(partition_cols)
        )
        if self._superseded:
            self._folder.remove(self._superseded)
        self._superseded = (
            f"{subfolder}/is_settled=false" if partition_cols else subfolder
        )
        materialized_df = rows.sparkSession.read.schema(observed_df.schema).parquet(
            f"{self._folder.path}/{subfolder}"
        )
        if partition_cols:
            self.settled.append(materialized_df.filter("is_settled").drop("is_settled"))
            materialized_df = materialized_df.filter("NOT is_settled").drop(
                "is_settled"
            )
        return materialized_df, observation.get


def observe(rows: DataFrame, **aggregates: Column) -> tuple[DataFrame, Observation]:
    """Attach an Observation that computes `aggregates` during the next action on the returned DataFrame."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        ),
        observation,
    )


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="chronomart-")
