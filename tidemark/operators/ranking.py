"""Per-group winners: commonest labels, latest rows and top-n lists.

Each operator aggregates before it ranks, so a window only ever sees one row
per distinct value, never the raw rows of a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def canonical_label(df: DataFrame, keys: Sequence[str], label: str, out: str | None = None) -> DataFrame:
    """Most frequent ``label`` per key; ties go to the smallest label by code
    point. NULL counts as a spelling and can win, but loses ties."""
    out = out or label
    counts = df.groupBy(*keys, label).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy(F.desc("_n"), F.col(label).asc_nulls_last())
    return (
        counts.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select(*keys, F.col(label).alias(out))
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row per key under ``order`` (e.g. newest load first)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def top_n(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank: str = "rank") -> DataFrame:
    """Rows ranked 1..n per key (a unique, 1-based rank)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= n)
