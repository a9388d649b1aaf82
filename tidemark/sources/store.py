"""Table store: partitioned Parquet tables with period replacement.

Tables live below one root folder. ``replace_periods`` is the idempotent sink of
monthly data: every listed period is replaced whole (dynamic partition
overwrite), including periods that came out empty, and periods not listed are
left as they are. Writers validate before writing and write audit rows last,
so a crashed load is simply retried; readers are not isolated from a write in
progress, and one writer per table is assumed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Halves the size of hashed keys, which other codecs leave as they are.
CODEC = "zstd"

JOURNAL_SCHEMA = "place string, periods array<date>, done boolean"


class Store:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        jvm = self.spark._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = hpath.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return bool(fs.exists(hpath))

    def read(self, name: str, columns: Sequence[str] | None = None, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read.option("mergeSchema", "false")
        if schema is None and self.exists(f"_schemas/{name}"):
            schema = T.StructType.fromJson(json.loads(self.spark.read.parquet(self.path(f"_schemas/{name}")).first()[0]))
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(self.path(name))
        return df.select(*columns) if columns else df

    def read_or_empty(self, name: str, schema: T.StructType) -> DataFrame:
        if self.exists(name):
            return self.read(name, schema.fieldNames(), schema)
        return self.spark.createDataFrame([], schema)

    def overwrite(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        writer = df.write.mode("overwrite").option("compression", CODEC)
        if partition_by:
            writer = writer.option("partitionOverwriteMode", "static").partitionBy(partition_by)
        writer.parquet(self.path(name))

    def append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path(name))

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` once and read it back, cutting its lineage."""
        self.overwrite(name, df)
        return self.read(name, df.columns)

    def replace_periods(self, name: str, df: DataFrame, period: str, periods: Iterable | None = None,
                        cluster_by: Sequence[str] = (), gathered: bool = False) -> list:
        """Replace each period present in ``df`` and each listed period whole.

        Listed periods without rows in ``df`` are emptied. ``cluster_by`` sorts
        rows within each written file, so Parquet row-group statistics let
        later filters on those columns (e.g. a date key) skip row groups.
        ``gathered`` rows already lie period by period and are written where they are.
        Returns the periods written (the listed ones, or those present when
        none are listed).
        """
        listed = sorted(set(periods)) if periods is not None else None
        present = sorted(r[0] for r in df.select(period).distinct().collect())
        # Gathers each month in few files; adaptive execution splits large months.
        if not gathered:
            df = df.hint("rebalance", period)
        if cluster_by:
            df = df.sortWithinPartitions(period, *cluster_by)
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", CODEC)
         .partitionBy(period).parquet(self.path(name)))
        if not present:
            # A partitioned table without rows has no file that tells its columns.
            told = self.spark.createDataFrame([(df.schema.json(),)], "schema string")
            told.write.mode("overwrite").parquet(self.path(f"_schemas/{name}"))
        if listed is None:
            return present
        emptied = [p for p in listed if p not in set(present)]
        if emptied and self.exists(name):
            empty = self.spark.createDataFrame([], df.drop(period).schema)
            for p in emptied:
                empty.write.mode("overwrite").parquet(f"{self.path(name)}/{period}={p}")
        return sorted(set(listed) | set(present))


def merge_files(store: Store, name: str, new_rows: DataFrame, file_col: str, period_col: str,
                files: Sequence[str], gathered: bool = False) -> list:
    """Replace the rows of ``files`` in table ``name`` by ``new_rows``.

    Rows of other files are kept. Only the months touched by these files are
    rewritten: their new content (kept rows plus new rows) is staged first, so
    a month is never read and overwritten by the same job. A journal tells which
    staged content is being moved in: if a run dies halfway, the next one first
    completes that move, so no row of another file is lost. ``gathered`` tells that
    the rows already lie period by period.
    """
    finish_interrupted(store, name, period_col)
    files = list(files)
    touched_new = [r[0] for r in new_rows.select(period_col).distinct().collect()]
    if store.exists(name):
        current = store.read(name, new_rows.columns, new_rows.schema)
        touched_old = [r[0] for r in current.where(F.col(file_col).isin(files)).select(period_col)
                       .distinct().collect()]
        periods = sorted(set(touched_new) | set(touched_old))
        kept = current.where(F.col(period_col).isin(periods) & ~F.col(file_col).isin(files))
        content = kept.unionByName(new_rows)
    else:
        periods = sorted(set(touched_new))
        content = new_rows
    place = f"_staging/{name}-{uuid.uuid4().hex}"
    staged = store.stage(place, content)
    _note(store, name, place, periods, False)
    replace = partial(store.replace_periods, gathered=True) if gathered else store.replace_periods
    written = replace(name, staged, period_col, periods)
    _note(store, name, place, periods, True)
    return written


def _note(store: Store, name: str, place: str, periods: list, done: bool) -> None:
    row = store.spark.sparkContext.parallelize([(place, periods, done)], 1)
    store.append(f"_journal/{name}", store.spark.createDataFrame(row, JOURNAL_SCHEMA))


def finish_interrupted(store: Store, name: str, period_col: str) -> list:
    """Complete replacements of months that an earlier run began; returns their months."""
    journal = store.read_or_empty(f"_journal/{name}", store.spark.createDataFrame([], JOURNAL_SCHEMA).schema)
    begun = journal.groupBy("place").agg(F.bool_or("done").alias("done"), F.first("periods").alias("periods")).where("not done").collect()
    for row in begun:
        store.replace_periods(name, store.read(row["place"]), period_col, row["periods"])
        _note(store, name, row["place"], row["periods"], True)
    return sorted({p for row in begun for p in row["periods"]})
