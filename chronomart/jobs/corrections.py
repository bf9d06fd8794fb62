"""Retroactive corrections to a stored history, with surrogate key changes recorded for fact tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chronomart.functions.time import as_utc
from chronomart.jobs.history import APPLIED, WITHDRAWN, StoredHistory, with_run_outcome
from chronomart.jobs.partitions import upsert_into
from chronomart.operators.dimension import UNKNOWN_KEY
from chronomart.operators.joins import lookup_join
from chronomart.operators.maintenance import KEPT_KEY, compact, plan_retraction
from chronomart.operators.restatement import ACTION, VANISHED, backfill_late_extract
from chronomart.operators.schemas import conform_to_schema
from chronomart.sources.scratch import materialize
from chronomart.sources.tables import Table
from chronomart.spec import VALID_FROM, VALID_TO, HistorySpec


def fit_late(
    history: StoredHistory,
    extract: DataFrame,
    run_ts: datetime,
    next_run_ts: datetime | None,
    removed_keys: Table,
) -> DataFrame:
    """Backfill a validated, late-arriving extract into the history. See `backfill_late_extract`.

    The keys of removed versions are upserted into `removed_keys` first, so that facts can be rekeyed.
    Returns the corrected versions with their `action`.
    """
    revision = history.table.latest()
    spec = history.spec
    run_ts = as_utc(run_ts)
    extract = conform_to_schema(extract, revision.schema)
    restated = backfill_late_extract(
        revision.read(),
        extract,
        spec,
        run_ts,
        next_run_ts,
        revision.progress["last_key"],
    )
    is_removed = col(ACTION) == VANISHED
    upsert_into(
        removed_keys,
        restated.filter(is_removed).select(*spec.key_column, *spec.keys, VALID_FROM),
        spec.key_column,
    )
    last_run = max(run_ts, revision.progress_time("last_run") or run_ts).isoformat()
    runs = with_run_outcome(revision, [run_ts], APPLIED)
    history.replace(
        restated.filter(~is_removed).drop(ACTION), last_run=last_run, runs=runs
    )
    return restated.filter(~is_removed)


def retract_run(history: StoredHistory, run_ts: datetime, key_map: Table) -> DataFrame:
    """Retract an applied run (see `plan_retraction`) and return `resolve_surviving_keys` for all versions.

    Requires only the history and its recorded run times. Removed surrogate keys are written to `key_map` first
    and are never reused. Retracting a run is idempotent.
    """
    revision, spec, runs, run_ts = (
        history.table.latest(),
        history.spec,
        history.runs,
        as_utc(run_ts),
    )
    if runs.get(run_ts) == WITHDRAWN:
        return resolve_surviving_keys(
            revision.read().withColumn(KEPT_KEY, col(spec.surrogate_key)),
            revision.read(),
            spec,
        )
    if runs.get(run_ts) != APPLIED:
        raise ValueError(f"no run of {run_ts} was applied to {history.table.path}")
    next_run_ts = min(
        (ts for ts, outcome in runs.items() if outcome == APPLIED and ts > run_ts),
        default=None,
    )
    plan = materialize(plan_retraction(revision.read(), spec, run_ts, next_run_ts))
    update_key_redirects(key_map, plan, spec)

    # Shuffle only the few version chains that the retraction merges.
    redirects = plan.filter(
        (col(KEPT_KEY) != col(spec.surrogate_key)) & (col(KEPT_KEY) != UNKNOWN_KEY)
    )
    merged_keys = materialize(redirects.select(KEPT_KEY).distinct())
    remaining = plan.filter(col(KEPT_KEY) != UNKNOWN_KEY)
    unmerged = remaining.join(merged_keys, KEPT_KEY, "left_anti").drop(KEPT_KEY)
    corrected = unmerged.unionByName(
        compact(remaining.join(merged_keys, KEPT_KEY, "left_semi"), spec)
    )
    return resolve_surviving_keys(
        plan,
        history.replace(
            corrected, runs=with_run_outcome(revision, [run_ts], WITHDRAWN)
        ),
        spec,
    )


def update_key_redirects(key_map: Table, plan: DataFrame, spec: HistorySpec) -> None:
    """Upsert a redirect for facts into `key_map` for each version in `plan` whose `kept_key` differs from its key.

    Existing redirects that point to one of these keys are updated too, so a single lookup always yields a valid key.
    """
    key = spec.surrogate_key
    redirects = plan.filter(col(key) != col(KEPT_KEY)).select(key, *spec.keys, KEPT_KEY)
    new_targets = redirects.select(key, KEPT_KEY).toDF(KEPT_KEY, "_onward")
    chained_redirects = lookup_join(
        key_map.latest().read_or_empty(redirects), new_targets, [KEPT_KEY], "inner"
    )
    upsert_into(
        key_map,
        redirects.union(chained_redirects.select(key, *spec.keys, "_onward")),
        [key],
    )


def resolve_surviving_keys(
    plan: DataFrame, corrected: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Map each version in `plan` to its `kept_key` and that key's validity interval in the `corrected` history."""
    intervals = corrected.select(
        col(spec.surrogate_key).alias(KEPT_KEY), VALID_FROM, VALID_TO
    )
    return lookup_join(
        plan.select(spec.surrogate_key, *spec.keys, KEPT_KEY), intervals, [KEPT_KEY]
    )
