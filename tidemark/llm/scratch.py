"""Intermediate tables of one run, in the folder the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import new_run_folder

#: Texts may be long, so Python workers take fewer rows at a time than usual.
ROWS_PER_BATCH = 2000


class Scratch:
    """Writes a frame once and reads it back.

    This cuts the lineage: a lost executor costs a re-read of the shared
    folder, not a recomputation. Each run has a folder of its own.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
        self.folder = new_run_folder(spark, job)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")


def if_small(keys: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """``keys``, a stored table of a few numbers a row, marked for broadcast if it has at most ``max_rows``.

    Joins with texts then leave the texts where they are. A larger table is
    returned as it is and joins by a shuffle.
    """
    return F.broadcast(keys) if keys.count() <= max_rows else keys
