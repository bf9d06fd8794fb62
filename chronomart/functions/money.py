"""Exact sums of monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

TOTAL_TYPE = "decimal(22,2)"


def total(amount: Column | str) -> Column:
    """Aggregate: return the exact sum of the non-null amounts, or 0 if there are none."""
    return zeroifnull(F.sum(amount)).cast(TOTAL_TYPE)
