"""Ratios and conditional aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playledger.functions.columns import ColumnOrName, column

MONEY_TOTAL_TYPE = "decimal(22,2)"


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is zero or null."""
    return F.try_divide(column(numerator).cast("double"), denominator)


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int, precision: int = 22
) -> Column:
    """Divide counts or monetary amounts, rounding half away from zero. Return null for a zero denominator.

    Uses decimal division because floating-point error can round a tie the wrong way: 57 / 800 must
    give 0.0713. A quotient that overflows the result type also returns null, so that a single
    outlier cannot fail the whole table build.
    """
    quotient = F.try_divide(
        column(numerator).cast(MONEY_TOTAL_TYPE),
        column(denominator).cast(MONEY_TOTAL_TYPE),
    )
    return quotient.try_cast(f"decimal({precision},{scale})")


def zero_if_null(value: ColumnOrName) -> Column:
    return F.zeroifnull(value)


def total(amount: ColumnOrName) -> Column:
    """Sum monetary amounts or minutes; null if there are no values. Re-aggregating preserves the type."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def sum_where(amount: ColumnOrName, condition: Column) -> Column:
    """Sum ``amount`` over the rows matching ``condition``, returning 0 if there are none."""
    return zero_if_null(total(F.when(condition, column(amount))))
