"""Column expressions for row-level text and array processing."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def find_matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping regex matches, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    Spark re-evaluates an expression at every reference, which inside an array function means once
    per element. Binding it keeps the cost linear in the length of the text.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def positions(count: Column) -> Column:
    """Return the indices from 0 to ``count - 1``, or an empty array if the count is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def array_sum(values: Column, data_type: str = "long") -> Column:
    """Sum the elements of an array."""
    return F.aggregate(
        values, F.lit(0).cast(data_type), lambda total, value: total + value
    )


def all_finite(values: Column) -> Column:
    """Check that an array is non-null and contains only finite numbers."""
    is_finite = F.forall(
        values, lambda value: F.abs(value.cast("double")) < float("inf")
    )
    return is_finite.eqNullSafe(True)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero, without casting to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Divide two columns, returning 0 if the divisor is zero or either operand is null."""
    return F.zeroifnull(F.try_divide(dividend, divisor))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum or maximum.

    The stride doubles in each pass. Appending to an array instead would copy it for every element.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc,
            lambda value, i: F.when(i < stride, value).otherwise(
                combine(acc[i - stride], value)
            ),
        )

    def scan(array: Column) -> Column:
        n_levels = F.ceil(F.log2(F.size(array) + 1)).cast("int")
        return F.aggregate(positions(n_levels), array, scan_step)

    return let(values, scan)
