"""Reusable column expressions.

These stay on Spark's built-in functions so they compile into whole-stage
code and never cross into Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_values(c: str | Column, values: Iterable) -> Column:
    """Membership test that is false, never NULL, on a NULL input."""
    values = list(values)
    if not values:
        return F.lit(False)
    return F.coalesce(col_(c).isin(values), F.lit(False))


def not_in_values(c: str | Column, values: Iterable) -> Column:
    """Negated membership; a NULL input counts as not being in the list."""
    return ~in_values(c, values)


def has_text(c: str | Column, needle: str) -> Column:
    """Case-sensitive substring test; a NULL text contains nothing."""
    return F.coalesce(col_(c).contains(needle), F.lit(False))


def pad_left(c: str | Column, width: int, pad: str = "0") -> Column:
    """Left-pad to ``width`` without ever truncating a longer value."""
    c = col_(c)
    return F.lpad(c, F.greatest(F.length(c), F.lit(width)), pad)


def sorted_set(arr: str | Column) -> Column:
    """Array as a set: NULLs removed, duplicates removed, sorted by code point."""
    return F.array_sort(F.array_distinct(F.filter(col_(arr), lambda x: x.isNotNull())))


def empty_strings() -> Column:
    return F.array().cast("array<string>")


def clamp(c: str | Column, lo: float, hi: float) -> Column:
    """Move a value into [lo, hi]; NULL stays NULL."""
    c = col_(c)
    return F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def period_start_secs(period: str | Column) -> Column:
    """Game seconds at which a period starts: 12-minute quarters, then
    5-minute overtimes.  Period 5 starts at 2880 and period 6 at 3180."""
    p = col_(period)
    return F.when(p >= 6, F.lit(2880) + (p - 5) * 300).otherwise((p - 1) * 720)


def period_length_secs(period: str | Column) -> Column:
    p = col_(period)
    return F.when(p >= 5, F.lit(300)).otherwise(F.lit(720))


def minute_bucket(t: str | Column) -> Column:
    """Stint minute of ``t`` seconds since the stint began, in the feed's
    irregular buckets: minute 1 holds 0..60, minute k holds 60(k-1)+1..60k up
    to 1200; seconds 1201..1220 have no bucket; 1221..1460 fall in minutes
    21..24 shifted by 20 seconds; anything later or negative has none."""
    t = col_(t)
    regular = F.greatest(F.lit(1), F.ceil(t / F.lit(60.0)))
    shifted = F.ceil((t - 20) / F.lit(60.0))
    return (F.when((t >= 0) & (t <= 1200), regular)
            .when((t >= 1221) & (t <= 1460), shifted)
            .cast("int"))


def minute_bucket_uniform(t: str | Column) -> Column:
    """Even 60-second stint minutes with no gaps; NULL for negative ``t``."""
    t = col_(t)
    return F.when(t >= 0, F.greatest(F.lit(1), F.ceil(t / F.lit(60.0)))).cast("int")
