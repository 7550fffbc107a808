"""Exact arithmetic on counters."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.columns import ColumnOrName, as_column

EXACT_DECIMAL_TYPE = "decimal(23,0)"


def integer_divide(dividend: ColumnOrName, divisor: ColumnOrName | int) -> Column:
    """Divide integers, truncating toward zero."""
    return F.call_function("div", as_column(dividend), F.lit(as_column(divisor)))


def safe_divide(
    dividend: ColumnOrName, divisor: ColumnOrName | int, result_type: str
) -> Column:
    """Divide as decimals, rounding half away from zero. Return null on division by zero or overflow."""
    quotient = F.try_divide(
        as_column(dividend).cast(EXACT_DECIMAL_TYPE),
        F.lit(as_column(divisor)).cast(EXACT_DECIMAL_TYPE),
    )
    return quotient.try_cast(result_type)


def multiply_as_decimal(value: ColumnOrName, factor: int) -> Column:
    """Multiply a counter by a small factor, casting to decimal to avoid overflow."""
    return as_column(value).cast(EXACT_DECIMAL_TYPE) * factor


def list_sum(values: ColumnOrName) -> Column:
    """Sum an array's non-null values, returning null if there are none."""
    return F.aggregate(
        values, F.lit(None).cast("bigint"), lambda acc, x: F.coalesce(acc + x, acc, x)
    )


def null_to_zero(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))
