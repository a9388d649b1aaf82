"""Collapsing identical rows into counts and expanding them back.

A group of identical rows can be a large share of a table. Counting copies
with a map-side partial aggregate moves one row per group and task through the
shuffle instead of every copy, and ``expand_copies`` recreates the rows
without ever holding a large group in one array or one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1 << 16

#: Share of the rows in which frequent rows are looked for, and how many of them are told apart.
LOOKED_AT = 0.01
MOST_FREQUENT = 10_000


def split_frequent(df: DataFrame, copies: int) -> tuple[DataFrame, DataFrame]:
    """(rows that occur about ``copies`` times or more, all other rows); each row is in exactly one.

    Frequent rows are found in a sample. Which part a row falls in decides how it
    is best moved, never what becomes of it.
    """
    row = F.xxhash64(*df.columns)
    often = (df.sample(LOOKED_AT, seed=1).groupBy(row.alias("_row")).count().where(F.col("count") >= max(2, copies * LOOKED_AT))
             .orderBy(F.desc("count"), "_row").limit(MOST_FREQUENT).select("_row").collect())
    known = F.broadcast(df.sparkSession.createDataFrame(often, "_row long"))
    return df.join(known, row == F.col("_row"), "left_semi"), df.join(known, row == F.col("_row"), "left_anti")


def expand_copies(df: DataFrame, count_col: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """One output row per unit of ``count_col`` (rows with 0 vanish).

    Counts up to ``chunk`` expand in place. Larger counts are first cut into
    chunks that are spread over tasks, so each task expands at most ``chunk``
    rows per input row.
    """
    cols = [c for c in df.columns if c != count_col]
    n = F.col(count_col)
    small = (
        df.where((n > 0) & (n <= chunk))
        .withColumn("_i", F.explode(F.sequence(F.lit(1), n.cast("int"))))
        .select(*cols)
    )
    big = df.where(n > chunk)
    chunks = big.withColumn("_chunk", F.explode(F.sequence(F.lit(0), ((n - 1) / chunk).cast("long"))))
    spread = chunks.repartition("_chunk", *cols[:2]) if cols else chunks.repartition("_chunk")
    large = (
        spread.withColumn("_m", F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk))
        .withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_m").cast("int"))))
        .select(*cols)
    )
    return small.unionByName(large)
