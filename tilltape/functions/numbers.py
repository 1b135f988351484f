"""Numeric expressions that handle null and non-finite values safely."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, pmod, rint, signum, when

from tilltape.functions import as_column


def is_finite(number: Column | str) -> Column:
    """Check whether a number is finite, returning null for null. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) < math.inf


def finite_or_null(number: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(number), as_column(number))


def finite_or_zero(number: Column | str) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return finite_or_null(number).otherwise(0.0)


def zero_if_null(number: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))


def floor_div(number: Column | str, divisor: int) -> Column:
    """Perform exact integer division, rounding down for negative numbers too."""
    number = as_column(number)
    return call_function("div", number - pmod(number, lit(divisor)), lit(divisor))


def round_to_cent(price: Column | str) -> Column:
    """Round a double's exact binary value to the nearest cent, using half-even rounding.

    ``bround`` uses the shortest decimal representation, so it treats 2.675 as a tie although the
    double is slightly smaller. Here, the sign of the rounding error in ``price * 100`` breaks apparent
    ties. That error is computed exactly by splitting the price into high and low parts (Dekker, 1971).
    """
    price = as_column(price)
    cents = price * 100.0
    scaled = price * float(2**27 + 1)
    high_part = scaled - (scaled - price)
    error = (high_part * 100.0 - cents) + (price - high_part) * 100.0
    is_apparent_tie = F.abs(cents - rint(cents)) == 0.5
    rounded_cents = rint(
        when(is_apparent_tie, cents + signum(error) * 0.5).otherwise(cents)
    )
    # Beyond 2**53 cents, adjacent doubles are more than a cent apart.
    return when(F.abs(cents) < float(2**53), rounded_cents / 100.0).otherwise(price)
