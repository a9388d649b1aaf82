"""Period bookkeeping: ranges, changed months, gaps and reconciliation."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.grid import spine_between

# Mark used when a target table is still empty: every period counts as new.
EMPTY_TARGET_MARK = dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc)


def parse_month(text: str) -> dt.date:
    """'YYYY-MM' to the first day of that month."""
    year, month = text.split("-")[:2]
    return dt.date(int(year), int(month), 1)


def month_list(start: str | dt.date, end: str | dt.date) -> list[dt.date]:
    """Inclusive list of month starts; an empty range is an error."""
    first = parse_month(start) if isinstance(start, str) else start.replace(day=1)
    last = parse_month(end) if isinstance(end, str) else end.replace(day=1)
    if last < first:
        raise ValueError(f"empty month range {first:%Y-%m}..{last:%Y-%m}")
    out, cur = [], first
    while cur <= last:
        out.append(cur)
        cur = dt.date(cur.year + (cur.month == 12), cur.month % 12 + 1, 1)
    return out


def previous_month(run_date: dt.date) -> dt.date:
    first = run_date.replace(day=1)
    return (first - dt.timedelta(days=1)).replace(day=1)


def changed_periods(df: DataFrame, period: str, ts: str, mark) -> DataFrame:
    """Periods whose newest ``ts`` is strictly later than ``mark``, with that time."""
    return (
        df.groupBy(period).agg(F.max(ts).alias("latest_loaded_at"))
        .where(F.col("latest_loaded_at") > F.lit(mark))
    )


def missing_periods(df: DataFrame, period: str, out: str = "missing_period") -> DataFrame:
    """Month starts between the least and greatest ``period`` with no row. No
    cap on the span; empty input gives no rows."""
    present = df.select(F.col(period).alias(out)).distinct()
    bounds = df.agg(F.min(period).alias("lo"), F.max(period).alias("hi"))
    months = spine_between(bounds, "lo", "hi", out, step="1 month")
    return months.join(present, out, "left_anti")


def count_by(df: DataFrame, key: str, out: str, as_name: str | None = None) -> DataFrame:
    return df.groupBy(F.col(key).alias(as_name or key)).agg(F.count(F.lit(1)).alias(out))


def reconcile(key: str, bronze: DataFrame, silver: DataFrame, rejected: DataFrame,
              names: Sequence[str] = ("bronze_rows", "silver_rows", "rejected_rows"),
              keys: Sequence[str] | None = None) -> DataFrame:
    """Periods where bronze rows differ from silver + rejected rows, over the
    union of periods in the three (a missing count is 0)."""
    keys = keys or (key, key, key)
    counts = [count_by(d, k, n, key) for d, k, n in zip((bronze, silver, rejected), keys, names)]
    joined = counts[0].join(counts[1], key, "full").join(counts[2], key, "full").fillna(0, list(names))
    b, s, r = names
    return joined.where(F.col(b) != F.col(s) + F.col(r)).select(key, *names)
