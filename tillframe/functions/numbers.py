"""Numeric expressions for finite-value checks, exact monetary sums and evenly spaced ranges."""

import sys
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillframe.functions.columns import ColumnOrName, all_of, as_column

# Scaled value of one cent in monetary sums. A power of two loses no precision, and a value below
# 0.01 cannot make a finite amount overflow.
_CENT_SCALE = 2.0**-7


def is_finite(value: ColumnOrName) -> Column:
    """Return false for NaN and infinities, null for null. Supports Parquet predicate pushdown."""
    # Spark orders NaN above every number, so the upper bound excludes it.
    return as_column(value).between(-sys.float_info.max, sys.float_info.max)


def all_finite(columns: Iterable[ColumnOrName]) -> Column:
    """Return a predicate that is true when all of the columns are finite."""
    return all_of(is_finite(column) for column in columns)


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def add_present(left: Column, right: Column) -> Column:
    """Add two columns, ignoring nulls like SQL's ``sum``. Return null if both are null."""
    return F.coalesce(left + right, left, right)


def cents(amount: ColumnOrName) -> Column:
    """Convert an amount to scaled whole cents for summing, or null if it is not finite.

    Convert sums back with :func:`from_cents`. Doubles add integers exactly, in any order, up to
    2**53, beyond which a double result cannot represent cents anyway. Unlike longs they do not
    overflow on extreme amounts, and they are several times faster than decimals.
    """
    amount = as_column(amount)
    rounded = F.when(F.abs(amount) < 2.0**53, F.rint(amount * 100) * _CENT_SCALE)
    return rounded.otherwise(finite(amount) * (100 * _CENT_SCALE))


def from_cents(total: ColumnOrName) -> Column:
    """Convert a sum of :func:`cents` values back to a monetary amount."""
    return as_column(total) / (100 * _CENT_SCALE)


def money_sum(amount: ColumnOrName) -> Column:
    """Sum a group's finite amounts exactly to the cent, or return null if there are none."""
    return from_cents(F.sum(cents(amount)))


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return F.try_divide(100.0 * as_column(part), as_column(total))


def explode_steps(step_count: int) -> Column:
    """Explode each row into ``step_count`` rows with a zero-based step index."""
    return F.explode(F.sequence(F.lit(0), F.lit(step_count - 1)))


def value_at_step(
    low: Column, high: Column, step_index: ColumnOrName, step_count: int
) -> Column:
    """Return the value at ``step_index`` on a uniform grid from ``low`` to ``high`` inclusive."""
    return low + as_column(step_index) * (high - low) / max(step_count - 1, 1)


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp ``value`` to the range from ``low`` to ``high``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def has_variation(value: ColumnOrName) -> Column:
    """Check whether a group's values differ. Avoids variance, which rounding can make nonzero."""
    return F.min(value) < F.max(value)
