"""Numeric standardisation: money, ranges, flags and rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.text import col_of


def round2(c: Column | str) -> Column:
    """Round half away from zero to 2 places (as a double)."""
    return F.round(col_of(c).cast("double"), 2)


def to_money(c: Column | str) -> Column:
    """decimal(10,2) of an already rounded value; NULL when it does not fit."""
    return col_of(c).try_cast("decimal(10,2)")


def null_outside(c: Column | str, lo: int, hi: int, to: str = "int") -> Column:
    """The value when it lies in [lo, hi], else NULL."""
    c = col_of(c)
    return F.when(c.between(lo, hi), c.cast(to))


def flag_to_bool(c: Column | str) -> Column:
    """Trimmed, upper-cased Y is true, N is false, anything else NULL."""
    t = F.upper(F.trim(col_of(c)))
    return F.when(t == "Y", F.lit(True)).when(t == "N", F.lit(False))


def rate_per(n: Column | str, base: Column | str, per: int = 100000, places: int = 3) -> Column:
    """``n * per / base`` rounded half up; NULL unless the base is positive."""
    n, base = col_of(n), col_of(base)
    return F.when(base > 0, F.round(n.cast("double") * per / base.cast("double"), places))


def pct(part: Column | str, whole: Column | str, places: int) -> Column:
    """100 * part / whole rounded half up; NULL when whole is 0 or NULL."""
    part, whole = col_of(part), col_of(whole)
    return F.round(F.try_divide(part.cast("double") * 100.0, whole.cast("double")), places)
