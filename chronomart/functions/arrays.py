"""Array search and similarity expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_size,
    array_union,
    lit,
    try_divide,
    try_element_at,
    when,
)


def search_sorted(
    sorted_array: Column, value: Column, max_size: int, inclusive: bool = True
) -> Column:
    """Count the elements of an ascending array that are <= `value`, or < `value` if not `inclusive`.

    Uses binary search, so the cost per row is O(log `max_size`). Returns 0 if the array or the value
    is null.
    """

    def search_step(position: Column, step: Column) -> Column:
        element = try_element_at(sorted_array, position + step)
        return when(
            element <= value if inclusive else element < value, position + step
        ).otherwise(position)

    steps = [1 << bit for bit in reversed(range(max(max_size, 1).bit_length()))]
    return aggregate(lit(steps), lit(0), search_step)


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two arrays of distinct elements, or null if both are empty."""
    return try_divide(
        array_size(array_intersect(left, right)), array_size(array_union(left, right))
    )
