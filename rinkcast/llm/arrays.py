"""Array expressions missing from Spark, composed from its built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of `values`; `combine` must be associative.

    Each pass doubles the offset, taking O(n log n) steps versus O(n^2) for appending to an array.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda value, index: F.when(index < offset, value).otherwise(
                combine(F.get(acc, index - offset), value)
            ),
        )

    def scan(elements: Column) -> Column:
        last_step = F.log2(F.greatest(F.size(elements), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), elements, scan_step)

    return let(values, scan)
