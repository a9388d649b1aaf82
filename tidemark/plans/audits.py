"""Load history: every recorded load of every file, and the one that counts.

A file may be loaded several times; the latest successful load (ties: the
larger count) is the one the stored rows should reflect. The history shows
each load with that flag and, for the current one, whether the stored rows
agree with the count the load recorded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import base_name
from tidemark.session import prepare
from tidemark.sources.tables import TableFolder


def load_history(log: DataFrame, stored: DataFrame, count_col: str) -> DataFrame:
    """``log`` has one row per load (source_file, source_period, ingestion_id,
    loaded_at, status, ``count_col``); ``stored`` is (source_file, stored_rows)."""
    order = Window.partitionBy("source_file").orderBy(
        F.desc(F.col("status") == "LOADED"), F.desc("loaded_at"), F.desc(count_col))
    ranked = log.withColumn("is_current", (F.row_number().over(order) == 1) & (F.col("status") == "LOADED"))
    out = ranked.join(stored, "source_file", "left").withColumn(
        "stored_rows", F.when(F.col("is_current"), F.coalesce("stored_rows", F.lit(0)).cast("bigint")))
    return out.select(
        "source_period", "source_file", "ingestion_id", "loaded_at", "status",
        F.col(count_col).alias("recorded_rows"), "is_current", "stored_rows",
        F.when(F.col("is_current"), F.col(count_col) == F.col("stored_rows")).alias("matches"))


def incident_load_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableFolder(prepare(spark), tables_dir)
    stored = t.read("incident_bronze").groupBy(F.col("_source_file").alias("source_file")).agg(
        F.count(F.lit(1)).alias("stored_rows"))
    return load_history(t.read("incident_load_log"), stored, "rows_in_file")


def trip_load_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableFolder(prepare(spark), tables_dir)
    stored = t.read("trip_records").groupBy(base_name("_source_file").alias("source_file")).agg(
        F.count(F.lit(1)).alias("stored_rows"))
    return load_history(t.read("trip_load_log"), stored, "rows_loaded")
