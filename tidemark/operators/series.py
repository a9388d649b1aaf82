"""Time-series features per entity over a dense, gap-free daily grid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def lag_columns(value: str, entity: str, order: str, ks: Sequence[int], prefix: str) -> list[Column]:
    """Value k rows earlier per entity; NULL before the first row."""
    w = Window.partitionBy(entity).orderBy(order)
    return [F.lag(value, k).over(w).alias(f"{prefix}{k}") for k in ks]


def trailing_mean_columns(value: str, entity: str, order: str, ks: Sequence[int], names: Sequence[str],
                          places: int = 3) -> list[Column]:
    """Mean of the previous k rows, excluding the current one, rounded; NULL
    until k earlier rows exist."""
    out = []
    for k, name in zip(ks, names):
        w = Window.partitionBy(entity).orderBy(order).rowsBetween(-k, -1)
        out.append(F.when(F.count(value).over(w) == k, F.round(F.avg(value).over(w), places)).alias(name))
    return out


def lead_columns(value: str, entity: str, order: str, hs: Sequence[int], prefix: str) -> list[Column]:
    """Value h rows later per entity; NULL past the last row."""
    w = Window.partitionBy(entity).orderBy(order)
    return [F.lead(value, h).over(w).alias(f"{prefix}{h}") for h in hs]
