"""Trip jobs: read the input tables, build, write and return a table.

``TripBuild`` runs the trip transform once: raw rows are classified once and
written as distinct trips, silver and quarantine are written partitioned by
month from that table, and the fact and dimensions follow. Each ``*_job`` function
is an entry point taking a session and the folder holding the input tables.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import base_name
from tidemark.operators import checks as ck
from tidemark.operators.periods import changed_periods, reconcile
from tidemark.operators.profile import share_by
from tidemark.operators.ranking import latest_per_key, top_n
from tidemark.plans import incremental
from tidemark.plans import trips as tr
from tidemark.session import new_run_folder, prepare
from tidemark.sources.store import Store
from tidemark.sources.tables import TableFolder


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


class TripBuild:
    """One run of the trip transform over ``raw``."""

    def __init__(self, spark: SparkSession, tables_dir: str, raw: DataFrame | None = None,
                 store: Store | None = None, run_at: dt.datetime | None = None,
                 limits: tr.TripLimits = tr.TripLimits()):
        self.spark = prepare(spark)
        self.tables = TableFolder(spark, tables_dir)
        self.store = store or Store(spark, new_run_folder(spark, "trips"))
        self.run_at = run_at or utc_now()
        self.limits = limits
        self._raw = raw
        self._code_dims: dict[str, DataFrame] = {}
        #: Failing checks that did not stop the run.
        self.warnings: list[dict] = []

    @cached_property
    def raw(self) -> DataFrame:
        return self._raw if self._raw is not None else self.tables.read("trip_records")

    @cached_property
    def codes(self) -> DataFrame:
        return self.tables.read("trip_codes")

    @cached_property
    def zones(self) -> DataFrame:
        return self.tables.read("taxi_zones")

    @cached_property
    def bronze(self) -> DataFrame:
        return tr.bronze_view(self.raw)

    @cached_property
    def bronze_versions(self) -> incremental.Versions:
        return incremental.raw_versions(self.bronze)

    def _write(self, name: str, df: DataFrame) -> DataFrame:
        return self.store.stage(name, df)

    @cached_property
    def outcomes(self) -> DataFrame:
        return self._write("trip_outcomes", tr.outcomes(self.bronze, self.codes, self.zones, self.limits))

    @property
    def classified(self) -> DataFrame:
        return tr.classified(self.outcomes)

    @cached_property
    def refreshed_periods(self) -> list | None:
        """On a store that already holds silver, refresh only the months
        loaded since its newest processed load (None on a fresh store)."""
        return incremental.refresh_trip_rows(self) if self.store.exists("silver_trips") else None

    def _stored(self, name: str, columns: list[str]) -> DataFrame:
        return self.store.read(name, columns)

    @cached_property
    def silver(self) -> DataFrame:
        if self.refreshed_periods is not None and self.store.exists("silver_trips"):
            return self._stored("silver_trips", tr.SILVER_COLUMNS)
        return incremental.write_all(self, "silver_trips", tr.silver(self.outcomes, self.run_at), None, gathered=True)

    @cached_property
    def quarantine(self) -> DataFrame:
        if self.refreshed_periods is not None and self.store.exists("rejected_trips"):
            return self._stored("rejected_trips", tr.QUARANTINE_COLUMNS)
        return incremental.write_all(self, "rejected_trips", tr.quarantine(self.outcomes, self.run_at), None)

    @cached_property
    def fact(self) -> DataFrame:
        self.silver
        if self.store.exists("fact_trips"):
            incremental.refresh_trip_fact(self)
            return self._stored("fact_trips", tr.FACT_COLUMNS)
        return incremental.write_all(self, "fact_trips", tr.fact(self.silver, self.run_at), "silver_trips", ["pickup_date_key"],
                                     gathered=True)

    @cached_property
    def dates(self) -> DataFrame:
        return self._write("dim_date", tr.dim_date(self.spark, self.limits.calendar_start, self.limits.calendar_end))

    @cached_property
    def hours(self) -> DataFrame:
        return self._write("dim_hour", tr.dim_hour(self.spark))

    @cached_property
    def locations(self) -> DataFrame:
        return self._write("dim_location", tr.dim_location(self.zones))

    @cached_property
    def code_dims(self) -> DataFrame:
        return self._write("dim_trip_codes", tr.dim_trip_codes(self.codes))

    def code_dim(self, code_set: str) -> DataFrame:
        """The dimension of one code set (``vendor``, ``payment_type``, ``rate_code``), a table of its own."""
        if code_set not in self._code_dims:
            self._code_dims[code_set] = self._write(f"dim_{code_set}", tr.dim_trip_codes(tr.codes_of(self.codes, code_set)))
        return self._code_dims[code_set]

    @cached_property
    def wide(self) -> DataFrame:
        """Every trip of the fact with its dimensions' names and flags, partitioned by month."""
        wide = tr.wide_trips(self.fact, self.dates, self.hours, self.locations,
                             *[self.code_dim(c) for c in ("vendor", "payment_type", "rate_code")])
        self.store.replace_periods("trips_wide", wide, "source_period", gathered=True)
        return self._stored("trips_wide", tr.WIDE_COLUMNS)

    # checks --------------------------------------------------------------------
    def silver_tests(self) -> DataFrame:
        s = self.silver
        not_null_cols = ["trip_key", "vendor_id", "pickup_datetime", "dropoff_datetime", "trip_duration_minutes",
                         "trip_distance_miles", "rate_code_id", "payment_type_id", "pickup_location_id",
                         "dropoff_location_id", "fare_amount", "total_amount", "source_period"]
        # The rules let NULL measures through (a NULL comparison never rejects);
        # the not-null tests on those measures report them as warnings.
        measured = {"fare_amount", "total_amount", "trip_distance_miles"}
        silver_results = ck.run_tests(s, [
            *[ck.not_null("silver_trips", c, "warn" if c in measured else "error") for c in not_null_cols],
            ck.unique("silver_trips", "trip_key"),
            ck.relationships("silver_trips", "vendor_id", tr.codes_of(self.codes, "vendor"), "code"),
            ck.relationships("silver_trips", "pickup_location_id", self.zones, "LocationID"),
            ck.relationships("silver_trips", "dropoff_location_id", self.zones, "LocationID"),
            ck.accepted_values("silver_trips", "passenger_count", [1, 2, 3, 4, 5, 6]),
            ck.accepted_values("silver_trips", "rate_code_id", [1, 2, 3, 4, 5, 6, 99]),
            ck.accepted_values("silver_trips", "payment_type_id", [0, 1, 2, 3, 4, 5, 6]),
            ck.accepted_range("silver_trips", "trip_duration_minutes", 0, self.limits.max_hours * 60),
            ck.accepted_range("silver_trips", "trip_distance_miles", 0, self.limits.max_miles),
            ck.accepted_range("silver_trips", "fare_amount", 0, None),
            ck.accepted_range("silver_trips", "total_amount", 0, self.limits.max_total),
            ck.expression_is_true("silver_trips", "dropoff_datetime",
                                  F.col("dropoff_datetime") >= F.col("pickup_datetime")),
        ])
        rejected_results = ck.run_tests(self.quarantine, [
            ck.not_null("rejected_trips", "rejection_reason"),
            ck.accepted_values("rejected_trips", "rejection_reason", tr.REJECTION_REASONS),
        ])
        return silver_results.unionByName(rejected_results)

    def fact_relationships(self) -> DataFrame:
        rels = [
            ("pickup_date_key", "dim_date", self.dates, "date_key"),
            ("dropoff_date_key", "dim_date", self.dates, "date_key"),
            ("pickup_hour_key", "dim_hour", self.hours, "hour_key"),
            ("pickup_location_id", "dim_location", self.locations, "location_id"),
            ("dropoff_location_id", "dim_location", self.locations, "location_id"),
            ("vendor_id", "dim_trip_codes", self.code_dim("vendor"), "code"),
            ("payment_type_id", "dim_trip_codes", self.code_dim("payment_type"), "code"),
            ("rate_code_id", "dim_trip_codes", self.code_dim("rate_code"), "code"),
        ]
        out = None
        for col, parent_name, parent, key in rels:
            res = ck.run_tests(self.fact, [ck.relationships("fact_trips", col, parent, key)]).select(
                F.lit(col).alias("fact_column"), F.lit(parent_name).alias("parent_table"),
                F.col("failures").alias("orphans"))
            out = res if out is None else out.unionByName(res)
        return out

    def assertion_tests(self) -> DataFrame:
        rows = [
            ("silver_trips", "reconcile_with_bronze", "source_period",
             reconcile("source_period", self.bronze, self.silver, self.quarantine,
                       keys=("_source_period", "source_period", "source_period"))),
            ("fact_trips", "matches_silver", "trip_key", fact_matches_silver(self)),
            ("fact_trips", "dropoff_after_pickup", "dropoff_datetime",
             self.fact.where(F.col("dropoff_datetime") < F.col("pickup_datetime"))),
        ]
        parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
            F.lit(t).alias("table_name"), F.lit(n).alias("test_name"), F.lit(c).alias("column_name"),
            F.lit("error").alias("severity"), "failures") for t, n, c, df in rows]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def gold_tests(self) -> DataFrame:
        rel = self.fact_relationships().select(
            F.lit("fact_trips").alias("table_name"), F.lit("relationships").alias("test_name"),
            F.col("fact_column").alias("column_name"), F.lit("error").alias("severity"),
            F.col("orphans").alias("failures"))
        # NULL measures pass the rules, and a month may have been loaded twice: both are reported, neither stops a run.
        uniq = ck.run_tests(self.fact, [
            ck.unique("fact_trips", "trip_key"), ck.not_null("fact_trips", "trip_key"),
            *[ck.not_null("fact_trips", c, "warn") for c in ("fare_amount", "total_amount", "trip_distance_miles")]])
        reloaded = files_loaded_again(self.raw).agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
            F.lit("trip_records").alias("table_name"), F.lit("loaded_once").alias("test_name"),
            F.lit("_source_file").alias("column_name"), F.lit("warn").alias("severity"), "failures")
        dims = ck.run_tests(self.dates, [ck.unique("dim_date", "date_key")]).unionByName(
            ck.run_tests(self.locations, [ck.unique("dim_location", "location_id")]))
        return rel.unionByName(uniq).unionByName(reloaded).unionByName(dims).unionByName(self.assertion_tests())

    def table_counts(self) -> DataFrame:
        tables = [("silver_trips", self.silver), ("rejected_trips", self.quarantine), ("fact_trips", self.fact),
                  ("dim_date", self.dates), ("dim_hour", self.hours), ("dim_location", self.locations),
                  ("dim_vendor", self.code_dim("vendor")), ("dim_payment_type", self.code_dim("payment_type")),
                  ("dim_rate_code", self.code_dim("rate_code"))]
        out = None
        for name, df in tables:
            one = df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count")
            out = one if out is None else out.unionByName(one)
        return out

    def run(self) -> DataFrame:
        """Silver, checks, gold, checks. An error stops the run; warnings are logged and kept in ``warnings``."""
        self.warnings = ck.report(ck.gate(self.silver_tests()))
        self.fact, self.dates, self.hours, self.locations
        self.warnings += ck.report(ck.gate(self.gold_tests()))
        return self.table_counts()


def fact_matches_silver(b: TripBuild) -> DataFrame:
    s = b.silver.agg(F.count(F.lit(1)).alias("silver_rows"))
    f = b.fact.agg(F.count(F.lit(1)).alias("fact_rows"))
    return s.crossJoin(f).where(F.col("silver_rows") != F.col("fact_rows"))


# ------------------------------------------------------------------ entry points

def trip_bronze_view_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TripBuild(spark, tables_dir).bronze


def trip_classify_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TripBuild(spark, tables_dir).classified


def trip_silver_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TripBuild(spark, tables_dir).silver


def trip_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TripBuild(spark, tables_dir).quarantine


def trip_fact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TripBuild(spark, tables_dir).fact


def dim_location_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TripBuild(spark, tables_dir).locations


def dim_trip_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TripBuild(spark, tables_dir).code_dims


def trip_elt_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TripBuild(spark, tables_dir).run()


def trip_reconcile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = TripBuild(spark, tables_dir)
    return reconcile("source_period", b.bronze, b.silver, b.quarantine,
                     keys=("_source_period", "source_period", "source_period"))


def trip_fact_matches_silver_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_matches_silver(TripBuild(spark, tables_dir))


def trip_silver_column_checks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TripBuild(spark, tables_dir).silver_tests().select("table_name", "test_name", "column_name", "failures")


def trip_fact_relationships_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TripBuild(spark, tables_dir).fact_relationships()


def trip_rejection_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = TripBuild(spark, tables_dir)
    return share_by(b.quarantine, "rejection_reason", "rows", {"pct_of_rejected": b.quarantine, "pct_of_raw": b.raw})


def trip_changed_periods_job(spark: SparkSession, tables_dir: str,
                             mark: dt.datetime = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    raw = TableFolder(prepare(spark), tables_dir).read("trip_records")
    return changed_periods(raw, "_source_period", "_loaded_at", mark).withColumnRenamed(
        "_source_period", "source_period")


def trip_load_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = TableFolder(prepare(spark), tables_dir).read("trip_records")
    return raw.agg(F.count(F.lit(1)).alias("total_rows"),
                   F.count_distinct(base_name("_source_file")).alias("distinct_files"))


def files_loaded_again(raw: DataFrame) -> DataFrame:
    """Files whose rows come from more than one load."""
    return raw.groupBy(base_name("_source_file").alias("source_file")).agg(
        F.count_distinct("_ingestion_id").alias("ingestion_count")).where(F.col("ingestion_count") > 1)


def trip_file_loaded_once_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files_loaded_again(TableFolder(prepare(spark), tables_dir).read("trip_records"))


def trip_audit_matches_raw_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableFolder(prepare(spark), tables_dir)
    log = t.read("trip_load_log").where(F.col("status") == "LOADED")
    latest = latest_per_key(log, ["source_file"], [F.desc("loaded_at"), F.desc("rows_loaded")])
    counts = t.read("trip_records").groupBy(base_name("_source_file").alias("source_file")).agg(
        F.count(F.lit(1)).alias("raw_rows"))
    return latest.join(counts, "source_file", "left").fillna(0, ["raw_rows"]).where(
        F.col("rows_loaded") != F.col("raw_rows")).select("source_file", "rows_loaded", "raw_rows")


def trip_monthly_kpis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.monthly_kpis(TripBuild(spark, tables_dir).fact)


def trip_daily_calendar_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = TripBuild(spark, tables_dir)
    return tr.daily_calendar(b.fact, b.dates)


def trip_hour_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = TripBuild(spark, tables_dir)
    return tr.hour_profile(b.fact, b.hours)


def trip_wide_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TripBuild(spark, tables_dir).wide


def trip_zone_hour_demand_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = TripBuild(spark, tables_dir)
    return tr.zone_hour_demand(b.fact, b.locations, b.hours)


def trip_borough_flows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = TripBuild(spark, tables_dir)
    return tr.borough_flows(b.fact, b.locations)


def top_pickup_zones_monthly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = TripBuild(spark, tables_dir).fact
    counts = f.groupBy("source_period", "pickup_location_id").agg(F.count(F.lit(1)).alias("trips"))
    return top_n(counts, ["source_period"], [F.desc("trips"), F.asc("pickup_location_id")], 10).select(
        "source_period", "rank", "pickup_location_id", "trips")


def trip_tip_share_by_payment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = TripBuild(spark, tables_dir)
    return tr.tip_share_by_payment(b.fact, b.codes)


def trip_fare_quantiles_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greenwald-Khanna sketches per month (rank error 1/10000 of n), merged
    across tasks, so no month is ever sorted as a whole."""
    s = TripBuild(spark, tables_dir).silver
    q = F.percentile_approx(F.col("fare_amount").cast("double"), [0.5, 0.9, 0.99], 10000)
    return s.groupBy("source_period").agg(q.alias("_q")).select(
        "source_period", F.col("_q")[0].alias("fare_p50"), F.col("_q")[1].alias("fare_p90"),
        F.col("_q")[2].alias("fare_p99"))


def trip_distinct_keys_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = TripBuild(spark, tables_dir).classified
    return c.groupBy("source_period").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("trip_key", 0.01).cast("double").alias("approx_distinct_keys"))
