"""Numeric helpers with NumPy-compatible semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, digits: int) -> Column:
    """Round half to even at ``digits`` decimals the NumPy way: ``rint(x * 10^d) / 10^d``.

    Spark's ``round`` rounds half up and ``bround`` rounds the exact decimal
    value; this form matches ``numpy.round`` on binary doubles.
    """
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def clip_non_negative(c: Column) -> Column:
    """Raise negative values to 0.0 and keep NULL as NULL (``greatest`` would not)."""
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def round_mean_half_even(mean: Column, digits: int) -> Column:
    """Round a mean half to even at ``digits`` decimals, however its sum was put together.

    A sum of doubles depends on the order of its parts in the last bits, which
    could move a mean on a rounding tie to either side; those bits go first.
    """
    scale = float(10**digits)
    return F.rint(F.bround(mean * F.lit(scale), 6)) / F.lit(scale)


def significant(c: Column, digits: int = 12) -> Column:
    """A double cut to ``digits`` significant digits, so that equal statistics compare equal."""
    return F.format_string(f"%.{digits - 1}e", c).cast("double")
