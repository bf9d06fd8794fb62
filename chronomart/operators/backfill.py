"""Backfill a history table from archived extracts in a single pass."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lag, lead, struct, when

from chronomart.functions.comparison import is_distinct_from
from chronomart.functions.time import timestamp_lit
from chronomart.operators.calendar import Calendar
from chronomart.operators.keys import assign_surrogate_keys
from chronomart.operators.snapshot import (
    has_changed,
    with_version_metadata,
    get_version_start,
)
from chronomart.spec import RUN_TS, VALID_FROM, VALID_TO, HistorySpec


def backfill(extracts: DataFrame, spec: HistorySpec, runs: Calendar) -> DataFrame:
    """Build the same history, including surrogate keys, as calling `snapshot` once per run, but in a single pass.

    `extracts` has one row per `run_ts` and key, so a key's window never has more rows than there are `runs`.
    A run in `runs` with no rows is treated as an empty extract.
    """
    if spec.changed:
        raise ValueError(
            "a custom change rule depends on the open version, so it must be applied run by run"
        )
    spec.require_free_names(extracts.columns)
    key_window = Window.partitionBy(*spec.keys).orderBy(RUN_TS)
    run_ts = col(RUN_TS)
    next_run = runs.after(run_ts) if spec.close_missing else timestamp_lit(None)

    # `_gone` is the deletion timestamp, set on a key's last row before a run it is missing from.
    df = extracts.withColumns(
        {VALID_FROM: get_version_start(spec, run_ts), "_gone": next_run}
    )
    df = df.withColumn(
        "_gone",
        when(is_distinct_from("_gone", lead(RUN_TS).over(key_window)), col("_gone")),
    )
    df = df.withColumn(
        "_appears", lag(isnotnull("_gone"), default=True).over(key_window)
    )

    if spec.version_time:
        # The open version is the one with the latest start time since the key was last inserted.
        df = df.withColumn(
            "_since", F.max(when(col("_appears"), run_ts)).over(key_window)
        )
        new_version = struct("_since", VALID_FROM)
        old_version = F.max(new_version).over(
            key_window.rowsBetween(Window.unboundedPreceding, -1)
        )
    else:
        new_version = struct(
            VALID_FROM, *spec.compared_columns(extracts.drop(RUN_TS).columns)
        )
        old_version = lag(new_version).over(key_window)
    changed = has_changed(spec, col("_old"), new_version, extracts.drop(RUN_TS).schema)
    df = df.withColumn("_old", old_version).withColumn(
        "_opens", col("_appears") | changed
    )

    opens_version = col("_opens")
    next_event_ts = lead(
        when(opens_version, col(VALID_FROM)).otherwise(col("_gone"))
    ).over(key_window)
    versions = (
        df.filter(opens_version | isnotnull("_gone"))
        .withColumn(VALID_TO, coalesce("_gone", next_event_ts))
        .filter(opens_version)
        .select(*extracts.columns, VALID_FROM, VALID_TO)
    )
    if spec.surrogate_key:
        versions = assign_surrogate_keys(
            versions, [RUN_TS, *spec.keys], spec.surrogate_key
        )
    return with_version_metadata(
        versions.drop(RUN_TS), spec, col(VALID_FROM), col(VALID_TO)
    )
