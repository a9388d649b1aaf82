"""Planning and loading monthly trip files into the raw table.

``load_plan`` decides per month whether the published file must be loaded,
is unchanged since its last successful load (same non-empty version tag), or
is not published. ``TripFileLoader`` reads the files to load with the declared
columns, stamps lineage, replaces each file's rows in the raw table (stored by
month) and appends one ``LOADED`` audit row per file after its rows are written.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.grid import month_spine
from tidemark.operators.periods import month_list
from tidemark.session import prepare
from tidemark.sources.parquet_files import read_declared
from tidemark.sources.store import Store, merge_files
from tidemark.sources.tables import TableFolder
from tidemark.plans.trips import LINEAGE_COLUMNS, SOURCE_COLUMNS

RAW = "trip_records"
LOAD_LOG = "trip_load_log"

# Declared raw columns with their types; files are cast to these on read.
DECLARED = T.StructType([
    T.StructField("VendorID", T.LongType()), T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()), T.StructField("passenger_count", T.LongType()),
    T.StructField("trip_distance", T.DoubleType()), T.StructField("RatecodeID", T.LongType()),
    T.StructField("store_and_fwd_flag", T.StringType()), T.StructField("PULocationID", T.LongType()),
    T.StructField("DOLocationID", T.LongType()), T.StructField("payment_type", T.LongType()),
    *[T.StructField(c, T.DoubleType()) for c in [
        "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
        "congestion_surcharge", "airport_fee", "cbd_congestion_fee"]],
    T.StructField("request_source", T.StringType()),
])
# Accepted spellings of declared columns besides their own name.
VARIANTS = {"airport_fee": ["Airport_fee"]}


class NothingPublished(RuntimeError):
    pass


def load_plan(publications: DataFrame, log: DataFrame, start: str, end: str, force: bool = False) -> DataFrame:
    """Per month of the range: ``loaded``, ``skipped_unchanged`` or ``not_published``."""
    months = month_list(start, end)
    spine = month_spine(publications.sparkSession, months[0], months[-1])
    pubs = publications.join(spine, "source_period", "left_semi")
    if not pubs.take(1):
        raise NothingPublished(f"no trip file is published for {start}..{end}")
    loaded = log.where(F.col("status") == "LOADED")
    latest = loaded.groupBy("source_file").agg(F.max("loaded_at").alias("loaded_at"))
    at_latest = loaded.join(latest, ["source_file", "loaded_at"]).select("source_file", F.col("etag").alias("_etag"))
    compared = pubs.join(at_latest, "source_file", "left").groupBy("source_period", "source_file", "etag").agg(
        F.count("_etag").alias("_loads"), F.bool_and(F.col("_etag") == F.col("etag")).alias("_same"))
    unchanged = (F.col("etag").isNotNull() & (F.col("etag") != "") & (F.col("_loads") > 0)
                 & F.coalesce(F.col("_same"), F.lit(False)))
    status = F.lit("loaded") if force else F.when(unchanged, "skipped_unchanged").otherwise("loaded")
    published = compared.select("source_period", "source_file", status.alias("status"))
    missing = spine.join(pubs, "source_period", "left_anti").select(
        "source_period", F.lit(None).cast("string").alias("source_file"), F.lit("not_published").alias("status"))
    return published.unionByName(missing)


def period_of_file(name: str) -> Column:
    """First day of the month in a file's name."""
    return F.to_date(F.regexp_extract(name, r"([0-9]{4}-[0-9]{2})", 1), "yyyy-MM")


class TripFileLoader:
    def __init__(self, spark: SparkSession, store: Store, stage_prefix: str = "stage/cab/",
                 run_at: dt.datetime | None = None):
        self.spark = prepare(spark)
        self.store = store
        self.stage_prefix = stage_prefix
        self.run_at = run_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)

    def load(self, files: Mapping[str, str], versions: DataFrame | None = None) -> list[str]:
        """Load ``files`` (base name -> path); ``versions`` (source_file, etag)
        records each file's version in the audit."""
        names = sorted(files)
        if not names:
            return []
        rows = read_declared(self.spark, {n: files[n] for n in names}, DECLARED, VARIANTS, "_file_name")
        ids = self.spark.createDataFrame([(n, str(uuid.uuid4())) for n in names],
                                         "_file_name string, _ingestion_id string")
        stamped = rows.join(F.broadcast(ids), "_file_name").select(
            *SOURCE_COLUMNS,
            F.concat(F.lit(self.stage_prefix), F.col("_file_name")).alias("_source_file"),
            period_of_file("_file_name").alias("_source_period"),
            F.lit(self.run_at).alias("_loaded_at"), "_ingestion_id")
        stamped = stamped.select(*SOURCE_COLUMNS, *LINEAGE_COLUMNS)
        merge_files(self.store, RAW, stamped, "_source_file", "_source_period",
                    [self.stage_prefix + n for n in names], gathered=True)
        audit = self.raw().where(F.col("_source_file").isin([self.stage_prefix + n for n in names])).groupBy(
            F.substring_index("_source_file", "/", -1).alias("source_file"),
            F.col("_source_period").alias("source_period"), F.col("_ingestion_id").alias("ingestion_id")).agg(
            F.count(F.lit(1)).cast("bigint").alias("rows_loaded"))
        if versions is not None:
            audit = audit.join(versions.select("source_file", "etag"), "source_file", "left")
        else:
            audit = audit.withColumn("etag", F.lit(None).cast("string"))
        self.store.overwrite(f"{LOAD_LOG}/batch={uuid.uuid4().hex}", audit.select(
            "source_file", "source_period", "etag", "rows_loaded", "ingestion_id",
            F.lit(self.run_at).alias("loaded_at"), F.lit("LOADED").alias("status")))
        return names

    def load_changed(self, files: Mapping[str, str], versions: DataFrame) -> list[str]:
        """Load those of ``files`` that this store lacks or has in another version.

        A file without a version tag is always loaded. Of several tags the greatest counts.
        """
        versions = versions.groupBy("source_file").agg(F.max("etag").alias("etag"))
        log = self.store.read(LOAD_LOG) if self.store.exists(LOAD_LOG) else self.spark.createDataFrame(
            [], "source_file string, etag string, loaded_at timestamp")
        held = log.groupBy("source_file").agg(F.max_by(F.struct("etag"), "loaded_at")["etag"].alias("held"))
        offered = self.spark.createDataFrame([(n,) for n in files], "source_file string").join(versions, "source_file", "left")
        same = F.coalesce((F.col("etag") != "") & (F.col("etag") == F.col("held")), F.lit(False))
        changed = {r["source_file"] for r in offered.join(held, "source_file", "left").where(~same).select("source_file").collect()}
        return self.load({n: p for n, p in files.items() if n in changed}, versions)

    def raw(self) -> DataFrame:
        schema = T.StructType([*DECLARED.fields, T.StructField("_source_file", T.StringType()),
                               T.StructField("_source_period", T.DateType()),
                               T.StructField("_loaded_at", T.TimestampType()),
                               T.StructField("_ingestion_id", T.StringType())])
        return self.store.read(RAW, [*SOURCE_COLUMNS, *LINEAGE_COLUMNS], schema)


def files_to_load(plan: DataFrame, available: Mapping[str, str]) -> dict[str, str]:
    """The subset of ``available`` files the plan marks ``loaded``."""
    chosen = {r["source_file"] for r in plan.where(F.col("status") == "loaded").select("source_file").collect()}
    return {n: p for n, p in available.items() if n in chosen}


def trip_load_plan_job(spark: SparkSession, tables_dir: str, start: str = "2025-01", end: str = "2026-08",
                       force: bool = False) -> DataFrame:
    t = TableFolder(prepare(spark), tables_dir)
    return load_plan(t.read("trip_publications"), t.read("trip_load_log"), start, end, force)
