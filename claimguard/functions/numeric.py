"""Arithmetic that stays defined under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def ratio_or_null(num: Column | str, den: Column | str) -> Column:
    """num / den as double; null when den is 0 or either side is null."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def ratio_or_zero(num: Column | str, den: Column | str) -> Column:
    """num / den as double; 0.0 when den is 0 (a missing input stays missing)."""
    n, d = _c(num).cast("double"), _c(den).cast("double")
    return F.when(d == 0, F.lit(0.0)).otherwise(F.try_divide(n, d))


def zero_if_undefined(num: Column | str, den: Column | str) -> Column:
    """num / den, or 0.0 when the division is undefined (metric convention)."""
    return F.coalesce(ratio_or_null(num, den), F.lit(0.0))


def sum_or_zero(col: Column | str) -> Column:
    """Sum that is 0 instead of null when the group has no value."""
    return F.coalesce(F.sum(_c(col)), F.lit(0))
