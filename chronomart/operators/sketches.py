"""Approximate aggregations using bounded-size sketches that are built per partition and then merged."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    map_from_arrays,
    percentile_approx,
    theta_difference,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from chronomart.functions.comparison import all_not_null
from chronomart.functions.time import elapsed, trunc_to_month
from chronomart.spec import RUN_TS, VALID_FROM, VALID_TO

# Base-2 logarithms of the sketch sizes. The standard errors are 0.8% and 0.55%.
HLL_SIZE, THETA_SIZE = 14, 15

# At this size, the frequent-items sketch's count error is below 0.05% of the total row count.
TRACKED_VALUES = 10_000

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

MONTH = "month"


def build_monthly_sketches(
    df: DataFrame, time_column: str, column_groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build one HLL sketch per `month` and named column group, skipping value combinations that contain a null."""
    sketches = [
        hll_sketch_agg(_hash_columns(columns, columns), HLL_SIZE).alias(name)
        for name, columns in column_groups.items()
    ]
    return df.groupBy(trunc_to_month(time_column).alias(MONTH)).agg(*sketches)


def estimate_distinct_between(
    sketches: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Return one row of estimated distinct counts over an inclusive range of months."""
    return sketches.filter(col(MONTH).between(first_month, last_month)).agg(
        *_distinct_count_estimates(sketches)
    )


def estimate_distinct_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per `period`: each month (e.g. '2023-07'), each year (e.g. '2023'), and 'all'."""
    periods = explode(array(date_format(MONTH, "yyyy-MM"), date_format(MONTH, "yyyy")))
    by_period = (
        sketches.filter(isnotnull(MONTH))
        .withColumn("period", periods)
        .groupBy("period")
    )
    estimates = _distinct_count_estimates(sketches)
    return by_period.agg(*estimates).unionByName(
        sketches.agg(lit("all").alias("period"), *estimates)
    )


def build_run_state_sketches(
    extracts: DataFrame, keys: Sequence[str], tracked_columns: Sequence[str]
) -> DataFrame:
    """Build a Theta `sketch` of each run's states: the distinct combinations of non-null key and tracked values."""
    sketch = theta_sketch_agg(
        _hash_columns([*keys, *tracked_columns], keys), THETA_SIZE
    )
    return extracts.groupBy(RUN_TS).agg(sketch.alias("sketch"))


def estimate_change_volumes(sketches: DataFrame) -> DataFrame:
    """Estimate the number of `states` per run, and how many were `opened` and `closed` since the previous run."""
    # Apply the window to the run timestamps only, then join the sketches back in.
    run_pairs = sketches.select(
        RUN_TS, lag(RUN_TS).over(Window.orderBy(RUN_TS)).alias("earlier_ts")
    )
    previous_sketches = sketches.select(
        col(RUN_TS).alias("earlier_ts"), col("sketch").alias("earlier")
    )
    state_count = theta_sketch_estimate("sketch")
    return (
        sketches.join(run_pairs, RUN_TS)
        .join(previous_sketches, "earlier_ts", "left")
        .select(
            RUN_TS,
            state_count.alias("states"),
            coalesce(
                theta_sketch_estimate(theta_difference("sketch", "earlier")),
                state_count,
            ).alias("opened"),
            zeroifnull(
                theta_sketch_estimate(theta_difference("earlier", "sketch"))
            ).alias("closed"),
        )
    )


def find_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return each non-null `value` whose approximate count, `estimated_rows`, is at least `min_share` of `total_rows`."""
    max_items = int(1 / min_share) + 1
    top_k = call_function(
        "approx_top_k", col(column), lit(max_items), lit(max(max_items, TRACKED_VALUES))
    )
    return (
        df.filter(isnotnull(column))
        .agg(top_k.alias("top"), count("*").alias("total_rows"))
        .select(inline("top").alias("value", "estimated_rows"), "total_rows")
        .filter(col("estimated_rows") >= min_share * col("total_rows"))
    )


def estimate_lifetime_percentiles(
    history: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate lifetime percentiles of closed versions per `start_year`, in whole seconds, with a `versions` count."""
    lifetime = elapsed(col(VALID_FROM), col(VALID_TO), timedelta(seconds=1))
    estimates = percentile_approx(
        lifetime, [percentile / 100 for percentile in percentiles], PERCENTILE_ACCURACY
    )
    by_percentile = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        history.filter(col(VALID_TO) > col(VALID_FROM))
        .groupBy(year(VALID_FROM).alias("start_year"))
        .agg(count("*").alias("versions"), estimates.alias("estimates"))
        .select(
            "start_year",
            "versions",
            explode(by_percentile).alias("percentile", "lifetime_seconds"),
        )
        .select("start_year", "percentile", "versions", "lifetime_seconds")
    )


def _hash_columns(columns: Sequence[str], required_columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of `columns`, or null if any required column is null. Null positions affect the hash."""
    return when(
        all_not_null(required_columns), xxhash64(*columns, *map(isnull, columns))
    )


def _distinct_count_estimates(sketches: DataFrame) -> list[Column]:
    sketch_columns = sketches.drop(MONTH).columns
    return [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in sketch_columns
    ]
