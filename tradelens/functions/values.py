"""Null- and NaN-aware value expressions shared by the aggregations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def zero_if_missing(total: Column) -> Column:
    """A total that is NULL (nothing to add) or NaN (a NaN was added) becomes 0.

    This is what filling the outer-joined totals with 0 does; `coalesce`
    alone would leave NaN in place.
    """
    return F.coalesce(F.nanvl(total, F.lit(0.0)), F.lit(0.0))


def is_number(value: Column) -> Column:
    """Neither NULL nor NaN."""
    return value.isNotNull() & ~F.isnan(value)


def is_finite(value: Column) -> Column:
    return is_number(value) & (F.abs(value) != F.lit(float("inf")))


def any_null(*cols: str | Column) -> Column:
    exprs = [F.col(c) if isinstance(c, str) else c for c in cols]
    return reduce(lambda a, b: a | b, [e.isNull() for e in exprs])


def all_not_null(*cols: str | Column) -> Column:
    exprs = [F.col(c) if isinstance(c, str) else c for c in cols]
    return reduce(lambda a, b: a & b, [e.isNotNull() for e in exprs])


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    return F.when(denominator != 0, numerator / denominator)


def relative_difference(a: Column, b: Column, tolerance: float = 1e-9) -> Column:
    """True when |a - b| exceeds `tolerance` times the larger magnitude. An
    infinity equals itself and differs from all else."""
    largest = F.greatest(F.abs(a), F.abs(b))
    return (a != b) & ((largest == float("inf")) | (F.abs(a - b) > F.lit(tolerance) * largest))
