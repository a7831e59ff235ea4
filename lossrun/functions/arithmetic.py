"""Safe division and related arithmetic and aggregate expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    exp,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from lossrun.functions import ColumnOrName, column
from lossrun.schemas import MONEY_TOTAL


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null for a null operand or a zero denominator."""
    return try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int
) -> Column:
    """Divide two counts as decimals, round half up to ``scale`` places, and cast to double."""
    count_type = "decimal(18,0)"
    quotient = try_divide(
        column(numerator).cast(count_type), column(denominator).cast(count_type)
    )
    return F.round(quotient, scale).cast("double")


def growth_rate(current: ColumnOrName, prior: ColumnOrName) -> Column:
    """Return the relative change from ``prior``, treating a null ``current`` as 0."""
    return ratio(or_zero(current), prior) - 1


def clip(
    value: Column, lowest: float | None = None, highest: float | None = None
) -> Column:
    """Clamp ``value`` to the bounds. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value.isNotNull(), least(greatest(value, lit(lowest)), lit(highest)))


def sigmoid(value: Column) -> Column:
    """Apply the logistic function."""
    return 1 / (1 + exp(-value))


def cast_money_total(value: ColumnOrName) -> Column:
    """Cast ``value`` to the type used for all published monetary totals."""
    return column(value).cast(MONEY_TOTAL.simpleString())


def mean(value: ColumnOrName) -> Column:
    """Compute the mean as a double, using an exact sum so row order doesn't affect the result."""
    return ratio(F.sum(value), count(value))


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over rows matching ``condition``; null if there are no non-null values."""
    return F.sum(when(condition, column(value)))
