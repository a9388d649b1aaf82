"""Ordered validation rules and the quarantine split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_failing(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule whose predicate is true, else NULL.

    A NULL predicate never rejects: it falls through to the next rule.
    """
    if not rules:
        return F.lit(None).cast("string")
    expr = None
    for name, predicate in rules:
        expr = F.when(predicate, F.lit(name)) if expr is None else expr.when(predicate, F.lit(name))
    return expr


def split_by_reason(df: DataFrame, reason: str = "rejection_reason") -> tuple[DataFrame, DataFrame]:
    """(valid, rejected): every input row lands in exactly one of them."""
    return df.where(F.col(reason).isNull()), df.where(F.col(reason).isNotNull())
