"""Declared data tests, evaluated as Spark jobs.

A test names a table, a kind (``not_null``, ``unique``, ``accepted_values``,
``accepted_range``, ``expression_is_true``, ``relationships``), a column and a
severity. ``run_tests`` returns one row per test with the number of failing
rows; all row-level tests of a table are fused into a single aggregate pass.
``gate`` stops a build when a test of severity ``error`` fails and lets
warnings through.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOG = logging.getLogger(__name__)

#: So many repeated hashes are looked up one by one; with more, a unique test groups all values.
MOST_LOOKED_UP = 10_000

RESULT_SCHEMA = "table_name string, test_name string, column_name string, severity string, failures bigint"


class CheckFailed(RuntimeError):
    """A test of severity ``error`` found failing rows."""

    def __init__(self, failures: list[dict]):
        self.failures = failures
        names = ", ".join(f"{f['table_name']}.{f['column_name']} {f['test_name']} ({f['failures']})" for f in failures)
        super().__init__(f"data tests failed: {names}")


@dataclass(frozen=True)
class Test:
    table: str
    kind: str
    column: str
    fails: Column | None = None          # row-level tests: predicate of a failing row
    parent: DataFrame | None = field(default=None, compare=False)
    parent_column: str | None = None
    severity: str = "error"


def not_null(table: str, column: str, severity: str = "error") -> Test:
    return Test(table, "not_null", column, F.col(column).isNull(), severity=severity)


def accepted_values(table: str, column: str, values: Sequence, severity: str = "error") -> Test:
    c = F.col(column)
    return Test(table, "accepted_values", column, c.isNotNull() & ~c.isin(list(values)), severity=severity)


def accepted_range(table: str, column: str, lo=None, hi=None, severity: str = "error") -> Test:
    c = F.col(column)
    outside = F.lit(False)
    if lo is not None:
        outside = outside | (c < F.lit(lo))
    if hi is not None:
        outside = outside | (c > F.lit(hi))
    return Test(table, "accepted_range", column, c.isNotNull() & F.coalesce(outside, F.lit(False)), severity=severity)


def expression_is_true(table: str, column: str, expr: Column, severity: str = "error") -> Test:
    """Rows where ``expr`` is false (a NULL result does not fail)."""
    return Test(table, "expression_is_true", column, F.coalesce(~expr, F.lit(False)), severity=severity)


def unique(table: str, column: str, severity: str = "error") -> Test:
    return Test(table, "unique", column, severity=severity)


def relationships(table: str, column: str, parent: DataFrame, parent_column: str, severity: str = "error") -> Test:
    return Test(table, "relationships", column, parent=parent, parent_column=parent_column, severity=severity)


def _result_columns(t: Test, failures: Column) -> tuple[Column, ...]:
    return F.lit(t.table).alias("table_name"), F.lit(t.kind).alias("test_name"), F.lit(t.column).alias(
        "column_name"), F.lit(t.severity).alias("severity"), failures.cast("bigint").alias("failures")


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """The values of ``column`` that occur more than once, with their ``count``.

    Hashes are counted first, as they are shorter than most keys. Where few of
    them repeat, only the rows that have them are grouped by their values.
    """
    known, hashed = df.where(F.col(column).isNotNull()).select(column), F.xxhash64(column)
    repeated = known.groupBy(hashed.alias("_hash")).count().where("count > 1").select("_hash").limit(MOST_LOOKED_UP + 1).collect()
    if len(repeated) <= MOST_LOOKED_UP:
        hashes = df.sparkSession.createDataFrame(repeated, "_hash long")
        known = known.join(F.broadcast(hashes), hashed == F.col("_hash"), "left_semi")
    return known.groupBy(column).count().where("count > 1")


def run_tests(df: DataFrame, tests: Sequence[Test]) -> DataFrame:
    """One result row per test over ``df``."""
    parts: list[DataFrame] = []
    row_tests = [t for t in tests if t.fails is not None]
    if row_tests:
        counts = df.agg(*[F.count_if(t.fails).alias(f"_t{i}") for i, t in enumerate(row_tests)])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(t.table).alias("table_name"), F.lit(t.kind).alias("test_name"),
                     F.lit(t.column).alias("column_name"), F.lit(t.severity).alias("severity"),
                     F.col(f"_t{i}").cast("bigint").alias("failures"))
            for i, t in enumerate(row_tests)
        ])).alias("r")).select("r.*")
        parts.append(stacked)
    for t in tests:
        if t.kind == "unique":
            parts.append(repeated_values(df, t.column).agg(F.count(F.lit(1)).alias("failures")).select(*_result_columns(t, F.col("failures"))))
        elif t.kind == "relationships":
            keys = t.parent.select(F.col(t.parent_column).alias("_parent_key")).distinct()
            orphans = df.where(F.col(t.column).isNotNull()).join(
                keys, F.col(t.column) == F.col("_parent_key"), "left_anti")
            parts.append(orphans.agg(F.count(F.lit(1)).alias("failures")).select(*_result_columns(t, F.col("failures"))))
    return reduce(DataFrame.unionByName, parts)


def report(warnings: list[dict]) -> list[dict]:
    """Log failing warnings and return them."""
    for w in warnings:
        LOG.warning("%s.%s fails %s in %s rows", w["table_name"], w["column_name"], w["test_name"], w["failures"])
    return warnings


def gate(results: DataFrame) -> list[dict]:
    """Collect the (small) result table; raise if an error-severity test failed.

    Returns the failing warnings so a caller can report them.
    """
    rows = [r.asDict() for r in results.where("failures > 0").collect()]
    errors = [r for r in rows if r["severity"] == "error"]
    if errors:
        raise CheckFailed(errors)
    return rows
