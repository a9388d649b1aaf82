"""Profiling reports over raw and cleaned tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.numbers import pct


def null_profile(df: DataFrame, columns: dict[str, str], places: int = 3) -> DataFrame:
    """One row: per output name, % of rows where the source column is NULL."""
    total = F.count(F.lit(1))
    return df.agg(*[pct(F.count_if(F.col(src).isNull()), total, places).alias(name) for name, src in columns.items()])


def repeat_profile(df: DataFrame, columns: Sequence[str], places: int = 1) -> DataFrame:
    """Rows, rows minus distinct tuples (NULL equals NULL) and that share."""
    counts = df.agg(F.count(F.lit(1)).alias("filas"),
                    F.count_distinct(F.struct(*columns)).alias("_distinct"))
    return counts.select(
        "filas",
        (F.col("filas") - F.col("_distinct")).alias("filas_repetidas"),
        pct(F.col("filas") - F.col("_distinct"), F.col("filas"), places).alias("pct_repetidas"),
    )


def share_by(df: DataFrame, key: str, count_name: str, shares: dict[str, DataFrame], places: int = 3) -> DataFrame:
    """Count per ``key`` plus, per name in ``shares``, its % of that frame's rows."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    out = counts
    for name, whole in shares.items():
        total = whole.agg(F.count(F.lit(1)).alias(f"_total_{name}"))
        out = out.crossJoin(total).withColumn(name, pct(F.col(count_name), F.col(f"_total_{name}"), places)).drop(
            f"_total_{name}")
    return out


def label_variants(df: DataFrame, key: str, label: str, sep: str = " | ") -> DataFrame:
    """Keys written with more than one distinct non-NULL label, with the labels
    sorted by code point and joined."""
    distinct = df.where(F.col(label).isNotNull()).select(key, label).distinct()
    return (
        distinct.groupBy(key)
        .agg(F.count(F.lit(1)).alias("variantes"), F.array_join(F.sort_array(F.collect_list(label)), sep).alias("nombres"))
        .where(F.col("variantes") > 1)
    )


def value_counts(df: DataFrame, col: str, out: str) -> DataFrame:
    """Row count per value (NULL is a group of its own)."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(out))
