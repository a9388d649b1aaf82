"""Rows dealt to tasks by period, so that equal rows meet and periods stay together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that one task takes, about 100 MB of trips in memory.
SLOT_ROWS = 250_000


def into_slots(df: DataFrame, counted: DataFrame, counted_period: str, period: str, keys: Sequence[str],
               slot_rows: int = SLOT_ROWS) -> DataFrame:
    """``df`` dealt to tasks by ``_slot``: rows equal in ``period`` and ``keys`` (hashed as ``_hash``) share one.

    The periods follow each other on a line as long as the rows of ``counted``,
    and each row has its place within its period by its hash. Slots are equal
    pieces of that line: a large period takes several, small ones share one.
    The driver holds one number per period.
    """
    sizes = counted.groupBy(counted_period).count().collect()
    places, total = [], 0
    for month, rows in sorted(sizes, key=lambda r: (r[0] is not None, r[0])):
        places.append((month, total, rows))
        total += rows
    lines = df.sparkSession.createDataFrame(places, "_period date, _start long, _rows long")
    share = F.shiftrightunsigned("_hash", 11) / F.lit(float(1 << 53))
    within = F.least(F.floor(share * F.col("_rows")), F.col("_rows") - 1)
    hashed = df.withColumn("_hash", F.xxhash64(*keys))
    placed = hashed.join(F.broadcast(lines), F.col(period).eqNullSafe(F.col("_period"))).withColumn(
        "_slot", F.floor((F.col("_start") + within) / slot_rows).cast("int"))
    return placed.drop("_period", "_start", "_rows").repartitionById(max(1, -(-total // slot_rows)), F.col("_slot"))
