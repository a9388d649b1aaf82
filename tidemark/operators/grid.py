"""Spines and dense grids: days, months, and entity-by-day tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def day_spine(spark: SparkSession, start: dt.date, end: dt.date, name: str = "fecha") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    if end < start:
        raise ValueError(f"empty day range {start}..{end}")
    days = (end - start).days + 1
    return spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias(name))


def month_spine(spark: SparkSession, start: dt.date, end: dt.date, name: str = "source_period") -> DataFrame:
    """First days of every month from ``start``'s to ``end``'s, both included."""
    first, last = start.replace(day=1), end.replace(day=1)
    if last < first:
        raise ValueError(f"empty month range {start}..{end}")
    months = (last.year - first.year) * 12 + last.month - first.month + 1
    return spark.range(months).select(F.add_months(F.lit(first), F.col("id").cast("int")).alias(name))


def spine_between(bounds: DataFrame, lo: Column | str, hi: Column | str, name: str, step: str | None = None) -> DataFrame:
    """Every value from ``lo`` to ``hi`` of a one-row ``bounds`` frame (days, or
    months with ``step='1 month'``). NULL bounds give no rows."""
    lo_c = F.col(lo) if isinstance(lo, str) else lo
    hi_c = F.col(hi) if isinstance(hi, str) else hi
    seq = F.sequence(lo_c, hi_c) if step is None else F.sequence(lo_c, hi_c, F.expr(f"INTERVAL {step}"))
    return bounds.where(lo_c.isNotNull() & hi_c.isNotNull() & (lo_c <= hi_c)).select(F.explode(seq).alias(name))


def densify(axes: Sequence[DataFrame], values: DataFrame, keys: Sequence[str], fill: dict) -> DataFrame:
    """Full grid of ``axes`` (cross product), left-joined to ``values`` on
    ``keys``, with missing cells filled. The grid is the output grain, so its
    size is that of the result, not of the input data."""
    grid = axes[0]
    for axis in axes[1:]:
        grid = grid.crossJoin(axis)
    return grid.join(values, list(keys), "left").fillna(fill)
