"""Exact division and rounding. Division by zero returns null."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reserve five of the 38 digits of precision so Spark never reduces the scale while rounding a ratio.
_RATIO_OPERAND_TYPE = "decimal(33,12)"


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the quotient truncated toward zero, as a bigint."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend, F.when(divisor != 0, divisor))


def to_wide_decimal(value: Column) -> Column:
    """Cast an integer to a 38-digit decimal to avoid overflow when summing products of row counts."""
    return value.cast("decimal(38,0)")


def to_exact_decimal(measure: Column) -> Column:
    """Cast a double to the decimal matching its string representation, to 20 decimal places.

    Returns null for values of 10^17 or more, where a double has no fractional part.
    """
    return measure.try_cast("decimal(37,20)")


def split_measure(measure: Column) -> tuple[Column, Column]:
    """Split a non-negative double of any magnitude into its integer and fractional parts.

    The integer part is a double, and the fractional part is a decimal computed with :func:`to_exact_decimal`. Both can
    be summed exactly as long as the total stays within the exact integer range of a double.
    """
    fraction = F.when(
        measure % 1 != 0,
        to_exact_decimal(measure) - F.floor(measure).cast("decimal(17,0)"),
    )
    return measure - measure % 1, coalesce_zero(fraction).cast("decimal(20,20)")


def rounded_ratio(dividend: Column, divisor: Column, places: int) -> Column:
    """Divide two non-negative integers or decimals, returning a double rounded half up to ``places`` (at most 3).

    Rounding uses a single integer division, so ties are unaffected by floating-point error or double rounding.
    """
    dividend = dividend.cast(_RATIO_OPERAND_TYPE)
    divisor = divisor.cast(_RATIO_OPERAND_TYPE)
    scale = 10**places
    return int_div(dividend * (2 * scale) + divisor, divisor * 2) / scale


def rounded_mean(
    integer_sum: Column, fraction_sum: Column, count: Column, places: int
) -> Column:
    """Compute the mean of ``count`` values from the sums of their :func:`split_measure` parts, rounded half up once."""
    scale = 10**places
    half_units = integer_sum.cast("bigint") * (2 * scale) + int_div(
        fraction_sum, _rounding_offset(places)
    )
    exact_mean = int_div(half_units + count, 2 * count) / scale
    approx_mean = F.try_divide(integer_sum, count)
    return F.when(
        (integer_sum * scale < 2.0**61) & (approx_mean * scale < 2.0**53), exact_mean
    ).otherwise(F.round(approx_mean, places))


def rounded_measure_ratio(dividend: Column, divisor: Column, places: int) -> Column:
    """Divide two doubles as their :func:`to_exact_decimal` values, rounding half up once.

    The divisor must have at most 12 decimal places. Slower decimal arithmetic is used only where floating-point error
    could change the last digit.
    """
    scale = 10**places
    quotient = F.try_divide(dividend, divisor)
    scaled = quotient * scale
    half_units = int_div(
        to_exact_decimal(dividend),
        divisor.cast(_RATIO_OPERAND_TYPE) * _rounding_offset(places),
    )
    return (
        F.when(
            (F.abs(scaled - F.rint(scaled)) < 0.499) & (scaled < 1e9),
            F.rint(scaled) / scale,
        )
        .when(
            (scaled < 2.0**53) & to_exact_decimal(dividend).isNotNull(),
            int_div(half_units + 1, 2) / scale,
        )
        .otherwise(F.round(quotient, places))
    )


def _rounding_offset(places: int) -> Column:
    return F.lit(Decimal(5).scaleb(-places - 1))


def percent(part: Column, whole: Column, places: int = 1) -> Column:
    """Return ``part`` as a percentage of ``whole``, rounded half up."""
    return rounded_ratio(part * 100, whole, places)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return coalesce_zero(F.sum(value))
