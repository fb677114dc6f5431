"""Rounding and currency helpers that are independent of floating-point error and row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    concat,
    count,
    format_number,
    greatest,
    least,
    lit,
    rint,
    try_divide,
    when,
)


def exact(value: Column, places: int) -> Column:
    """Cast a rounded double to the exact decimal it represents, with scale ``places``."""
    return value.cast(f"decimal(22,{places})")


def rounded_fraction(numerator: Column, denominator: Column, places: int = 4) -> Column:
    """Divide two non-negative integers and round half up. Return null if the denominator is 0.

    Floating-point division would round some ties, such as 57/800, in the wrong direction.
    """
    num = numerator.cast("decimal(26,0)")
    denom = denominator.cast("decimal(26,0)")
    scaled = call_function(
        "div", num * (2 * 10**places) + denom, when(denom != 0, denom * 2)
    )
    return scaled / 10**places


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(part * 100.0, total)


def dollar_sum(dollars: Column) -> Column:
    """Aggregate dollar amounts into an exact sum at cent precision. Return 0 if there are no values."""
    return coalesce(F.sum(exact(dollars, 2)).cast("double"), lit(0.0))


def mean_to_cents(value: Column) -> Column:
    """Aggregate non-negative values, taken to six decimal places, into an exact mean rounded half up to two.

    Hundredths and remainders are summed separately as longs. A single long would overflow on a hot key, and a decimal
    sum is several times slower. Only values near the midpoint between two millionths need a decimal cast.
    """
    scaled = value * 1e6
    rounded = rint(scaled)
    millionths = when(F.abs(scaled - rounded) < 0.49, rounded.cast("long")).otherwise(
        (exact(value, 6) * 1_000_000).cast("long")
    )
    hundredths = F.sum(call_function("div", millionths, lit(10_000)))
    total = hundredths.cast("decimal(20,0)") * 10_000 + F.sum(millionths % 10_000)
    return rounded_fraction(
        total, count(value).cast("decimal(19,0)") * 1_000_000, places=2
    )


def array_sum(values: Column) -> Column:
    """Sum an array of doubles."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the given bounds. NaN becomes ``high`` and null becomes ``low``."""
    return least(greatest(value, lit(low)), lit(high))


def format_dollars(dollars: Column) -> Column:
    """Format an amount as whole dollars, such as ``$1,234``."""
    return concat(lit("$"), format_number(F.round(exact(dollars, 2), 0), 0))


def format_percent(rate: Column) -> Column:
    """Format a rate as a percentage, such as ``20.0%``."""
    return concat(F.round(exact(rate, 4) * 100, 1).cast("string"), lit("%"))


def ratio_text(ratio: Column) -> Column:
    """Format a ratio with two decimal places, such as ``0.80``."""
    return F.round(exact(ratio, 4), 2).cast("string")
