"""Arithmetic that treats NaN and infinity as missing and never divides by zero."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits beyond this decimal place are floating-point noise that depends on summation order.
_SUM_DECIMALS = 8


def finite(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(col_name) < math.inf, F.col(col_name))


def finite_sum(col_name: str) -> Column:
    """Sum the finite values, returning null if there are none."""
    return F.sum(finite(col_name))


def finite_sum_or_zero(col_name: str) -> Column:
    """Sum the finite values, returning 0 if there are none."""
    return F.coalesce(finite_sum(col_name), F.lit(0.0))


def round_sum(total: Column) -> Column:
    """Round off floating-point noise so that equal totals compare equal and offsetting values sum to 0."""
    return F.round(total, _SUM_DECIMALS)


def round_to_cents(total: Column) -> Column:
    """Round a dollar total to the nearest cent, with ties rounded away from zero."""
    return F.round(round_sum(total), 2)


def per_unit(amount: Column, units: Column) -> Column:
    """Return ``amount / units`` if ``units`` is positive, otherwise null."""
    return F.when(units > 0, F.try_divide(amount, units))


def relative_change(current: Column, previous: Column) -> Column:
    """Return the fractional change from ``previous`` to ``current``, or null if ``previous`` is null or 0."""
    return F.try_divide(current, previous) - 1
