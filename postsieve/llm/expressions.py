"""Column expression helpers for potentially very large arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    call_function,
    get,
    lit,
    log2,
    sequence,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is used per array element."""
    return get(transform(array(value), lambda bound: body(bound)), 0)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a cumulative sum.

    Each pass doubles the stride (Hillis and Steele, 1986). This avoids appending one element at a
    time, which would copy the array on every append.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(
                combine(get(acc, i - stride), x)
            ),
        )

    def scan(elements: Column) -> Column:
        exponents = sequence(lit(0), log2(array_size(elements) + 1).cast("int"))
        return aggregate(exponents, elements, scan_step)

    return let(values, scan)
