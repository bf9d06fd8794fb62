"""Estimate the expected number of new versions per day and flag days with anomalously high volume."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    median,
    sequence,
    shiftright,
    sort_array,
    sqrt,
    to_date,
    weekday,
    when,
    zeroifnull,
)

from chronomart.spec import VALID_FROM

# The expected volume is the median for the same weekday over this many preceding weeks.
LOOKBACK_WEEKS = 9

# The upper limit is this many robust standard deviations above the expected volume, and at least 50% above it.
MAX_DEVIATIONS = 6
MIN_HEADROOM = 0.5

# Converts the median absolute deviation (MAD) of a normal distribution to its standard deviation.
MAD_SCALE_FACTOR = 1.4826


def detect_volume_anomalies(
    history: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return one row per `run_date` in the period with `opened`, `expected`, `upper_limit` and `is_anomaly`.

    The baseline uses only earlier days, and medians make it robust to past bulk updates. Its error is assumed
    to scale with the square root of the volume, by a factor estimated from the days before the period.

    After the first aggregation there is one row per calendar day, so the windows stay small.
    """
    day = col("run_date")
    opened = col("opened")
    expected = col("expected")
    volumes = history.groupBy(to_date(VALID_FROM).alias("run_date")).agg(
        count("*").alias("opened")
    )
    date_range = volumes.agg(
        sequence(least(F.min(day), lit(first_day)), lit(last_day)).alias("days")
    )
    daily = (
        date_range.select(explode("days").alias("run_date"))
        .join(volumes, "run_date", "left")
        .fillna(0)
    )

    weekday_window = (
        Window.partitionBy(weekday(day)).orderBy(day).rowsBetween(-LOOKBACK_WEEKS, -1)
    )
    predicted = daily.withColumn(
        "recent", sort_array(collect_list(opened).over(weekday_window))
    ).withColumn("expected", zeroifnull(_median(col("recent"))))

    error_scale = sqrt(expected + 1)
    past_error = when(day < lit(first_day), F.abs(opened - expected) / error_scale)
    robust_stddev = greatest(
        MAD_SCALE_FACTOR * median(past_error).over(Window.partitionBy()), lit(1.0)
    )
    upper_limit = expected + greatest(
        MAX_DEVIATIONS * robust_stddev * error_scale, MIN_HEADROOM * expected
    )
    return (
        predicted.withColumn("upper_limit", upper_limit)
        .filter(day >= lit(first_day))
        .select(
            day,
            opened,
            expected,
            "upper_limit",
            (opened > col("upper_limit")).alias("is_anomaly"),
        )
    )


def _median(sorted_values: Column) -> Column:
    size = F.size(sorted_values)
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2
