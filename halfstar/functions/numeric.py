"""Error measures, shrinkage and other arithmetic on columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TIE_DECIMALS = 9


def rmse(prediction: Column | str = "prediction") -> Column:
    """Root mean squared error against ``rating``, over the rows that have a prediction."""
    error = F.col("rating") - (
        F.col(prediction) if isinstance(prediction, str) else prediction
    )
    return F.sqrt(F.avg(error * error))


def regularized_mean(value: Column | str, penalty: float) -> Column:
    """A group's mean as if it had ``penalty`` more rows at zero, which calms small groups."""
    return F.sum(value) / (F.count("*") + penalty)


def round_for_sorting(value: Column | str) -> Column:
    """A value for sorting, without the last digits that depend on the order of summation."""
    return F.round(value, TIE_DECIMALS)


def constant(value: float | None) -> Column:
    """A double literal that keeps its type when the value is undefined."""
    return F.lit(value).cast("double")


def rounded_quotient(dividend: Column, divisor: Column) -> Column:
    """Divide whole numbers of any size exactly and round, halves to even. Null for divisor 0."""
    divisor = F.nullif(divisor, F.lit(0))
    quotient = F.call_function("div", dividend, divisor)
    excess = 2 * (dividend % divisor) - divisor
    return quotient + ((excess > 0) | ((excess == 0) & (quotient % 2 == 1))).cast(
        "long"
    )


def dot(left: str, right: str, length: int) -> Column:
    """Dot product of two array columns, written out so that it stays in generated code."""
    return F.expr(
        " + ".join(f"double({left}[{k}]) * {right}[{k}]" for k in range(length))
    )


def vector_sum(name: str, length: int, weight: str = "1") -> Column:
    """A group's sum of an array column, element by element, each row times a SQL ``weight``."""
    sums = (f"sum(({weight}) * double({name}[{k}]))" for k in range(length))
    return F.expr(f"array({', '.join(sums)})")
