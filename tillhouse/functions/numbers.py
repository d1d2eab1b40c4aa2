"""Column expressions for rounding, ratios and flags."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# In a mean of doubles, digits beyond this many decimal places are treated as floating-point error.
_TRUSTED_DECIMALS = 10


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since NaN propagates through means and sorts above every number."""
    return F.when(~F.isnan(value), value)


def is_set(flag: Column) -> Column:
    """Return whether a flag is true or non-zero.

    Null is treated as false so that a missing value is not counted as a purchase.
    """
    return F.coalesce(flag.cast("boolean"), F.lit(False))


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded ratio as a double, or null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def round_even(value: Column, decimals: int) -> Column:
    """Round a double by scaling it, rounding half to even, and scaling it back."""
    scale = float(10**decimals)
    return F.rint(value * scale) / scale


def round_half_up(value: Column, decimals: int) -> Column:
    """Round a double half away from zero, correcting for floating-point error first.

    A mean of exactly 12.35 may be computed as 12.349999999999998, depending on row order. Both
    values round to 12.4.
    """
    return F.round(F.round(value, _TRUSTED_DECIMALS), decimals)


def percent(count: Column, total: Column) -> Column:
    """Return `count` as a percentage of `total`, rounded half to even to two decimal places.

    The result is 0 if `total` is zero or either input is null.
    """
    percentage = F.try_divide(
        count.cast("decimal(18,0)") * 100, total.cast("decimal(18,0)")
    )
    return F.zeroifnull(F.bround(percentage, 2).cast("double"))
