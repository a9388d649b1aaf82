"""Incident jobs: read the input tables, build, write and return a table.

``IncidentBuild`` runs the transform of one run over a bronze table: every
table it builds is written once below the run's folder (silver, quarantine and
fact partitioned by month) and read back, so later steps start from storage
rather than from a recomputed lineage. Each ``*_job`` function is an entry
point taking a session and the folder holding the input tables.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import month_start
from tidemark.operators import checks as ck
from tidemark.operators.periods import missing_periods, reconcile
from tidemark.operators.profile import label_variants, null_profile, repeat_profile, share_by, value_counts
from tidemark.operators.ranking import top_n
from tidemark.plans import incidents as inc
from tidemark.plans import incremental
from tidemark.session import at_once, new_run_folder, prepare
from tidemark.sources.store import Store
from tidemark.sources.tables import TableFolder


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


class PanelValidationFailed(RuntimeError):
    pass


class IncidentBuild:
    """One run of the incident transform over ``bronze``."""

    def __init__(self, spark: SparkSession, tables_dir: str, bronze: DataFrame | None = None,
                 store: Store | None = None, run_at: dt.datetime | None = None):
        self.spark = prepare(spark)
        self.tables = TableFolder(spark, tables_dir)
        self.store = store or Store(spark, new_run_folder(spark, "incidents"))
        self.run_at = run_at or utc_now()
        self._bronze = bronze
        #: Failing checks that did not stop the run.
        self.warnings: list[dict] = []

    # inputs -----------------------------------------------------------------
    @cached_property
    def bronze(self) -> DataFrame:
        return self._bronze if self._bronze is not None else self.tables.read("incident_bronze")

    @cached_property
    def services(self) -> DataFrame:
        return self.tables.read("emergency_services")

    @cached_property
    def population(self) -> DataFrame:
        return self.tables.read("canton_population")

    @cached_property
    def holidays(self) -> DataFrame:
        return self.tables.read("public_holidays")

    # helpers ------------------------------------------------------------------
    @cached_property
    def bronze_versions(self) -> incremental.Versions:
        return incremental.raw_versions(self.bronze)

    def _write(self, name: str, df: DataFrame) -> DataFrame:
        return self.store.stage(name, df)

    # silver ---------------------------------------------------------------------
    @cached_property
    def classified(self) -> DataFrame:
        """Classified once; silver and quarantine are both read from here."""
        return self._write("classified", inc.classify(self.bronze, self.services))

    @cached_property
    def refreshed_periods(self) -> list | None:
        """On a store that already holds silver, refresh only the months
        loaded since its newest processed load (None on a fresh store)."""
        return incremental.refresh_incident_rows(self) if self.store.exists("silver_emergencias") else None

    def _stored(self, name: str, columns: list[str]) -> DataFrame:
        return self.store.read(name, columns)

    @cached_property
    def silver(self) -> DataFrame:
        if self.refreshed_periods is not None and self.store.exists("silver_emergencias"):
            return self._stored("silver_emergencias", inc.SILVER_COLUMNS)
        return incremental.write_all(self, "silver_emergencias", inc.silver(self.classified, self.run_at), None)

    @cached_property
    def quarantine(self) -> DataFrame:
        if self.refreshed_periods is not None and self.store.exists("emergencias_rechazadas"):
            return self._stored("emergencias_rechazadas", inc.QUARANTINE_COLUMNS)
        return incremental.write_all(self, "emergencias_rechazadas", inc.quarantine(self.classified, self.run_at), None)

    @cached_property
    def coverage(self) -> DataFrame:
        return self._write("cobertura_mensual", inc.monthly_coverage(self.silver, self.services))

    # gold -------------------------------------------------------------------------
    @cached_property
    def calendar(self) -> DataFrame:
        return self._write("dim_fecha", inc.holiday_calendar(self.spark, self.holidays, self.coverage))

    @cached_property
    def cantons(self) -> DataFrame:
        return self._write("dim_canton", inc.dim_canton(self.silver, self.population))

    @cached_property
    def parishes(self) -> DataFrame:
        return self._write("dim_parroquia", inc.dim_parish(self.silver, self.cantons))

    @cached_property
    def service_dim(self) -> DataFrame:
        return self._write("dim_servicio", inc.dim_service(self.services))

    @cached_property
    def incident_types(self) -> DataFrame:
        return self._write("dim_tipo_emergencia", inc.dim_incident_type(self.silver, self.services))

    @cached_property
    def fact(self) -> DataFrame:
        self.silver
        if self.store.exists("fct_emergencias"):
            incremental.refresh_incident_fact(self)
            return self._stored("fct_emergencias", inc.FACT_COLUMNS)
        return incremental.write_all(self, "fct_emergencias", inc.fact(self.silver, self.run_at), "silver_emergencias", ["fecha_key"])

    @cached_property
    def slugs(self) -> list[tuple[int, str]]:
        return inc.service_slugs(self.services)

    def build_panel(self) -> DataFrame:
        return inc.daily_panel(self.fact, self.calendar, self.cantons, self.slugs, self.run_at)

    def _stage_panel(self, panel: DataFrame) -> DataFrame:
        return self._write("obt_canton_dia_staging", panel)

    @cached_property
    def staged_panel(self) -> DataFrame:
        """This run's panel, written but not published."""
        return self._stage_panel(self.build_panel())

    @cached_property
    def panel_validation(self) -> DataFrame:
        """The checks of this run's panel, which is published or stops the run."""
        results = self._offer(self.staged_panel)
        failed = results.where(~F.col("ok")).count()
        if failed:
            raise PanelValidationFailed(f"{failed} panel checks failed; the published panel was kept")
        return results.drop("published")

    def offer_panel(self, panel: DataFrame) -> DataFrame:
        """Check ``panel`` against this run's fact and cantons, log the results, and publish it only if all passed."""
        return self._offer(self._stage_panel(panel))

    def _offer(self, staged: DataFrame) -> DataFrame:
        checks = inc.validate_panel(staged, self.fact, self.cantons, self.run_at)
        good = checks.agg(F.bool_and("ok").alias("published"))
        results = self._write(f"validation_results_{self.run_at:%Y%m%dT%H%M%S%f}", checks.crossJoin(good))
        self.store.append("obt_validaciones", results)
        if results.where("not published").isEmpty():
            self.store.overwrite("obt_canton_dia", staged)
        return results

    def validation_history(self) -> DataFrame:
        """Every logged panel check of this store, with ``run_no`` from 1 in order of time."""
        log = self.store.read("obt_validaciones")
        runs = log.select("run_at").distinct().withColumn("run_no", F.row_number().over(Window.orderBy("run_at")))
        return log.join(runs, "run_at").select("run_no", "check_name", "esperado", "obtenido", "ok", "published", "run_at")

    @cached_property
    def panel(self) -> DataFrame:
        self.panel_validation
        return self.store.read("obt_canton_dia", self.staged_panel.columns)

    # checks -----------------------------------------------------------------------
    def star_tests(self) -> DataFrame:
        s, q, c, f = self.silver, self.quarantine, self.coverage, self.fact
        parts = [
            ck.run_tests(s, [
                ck.unique("silver_emergencias", "emergencia_key"),
                *[ck.not_null("silver_emergencias", col) for col in
                  ["emergencia_key", "fecha", "parroquia_codigo", "canton_codigo", "servicio_id", "subtipo",
                   "source_period"]],
                ck.expression_is_true("silver_emergencias", "parroquia_codigo",
                                      F.col("parroquia_codigo").rlike("^[0-9]{6}$")),
                ck.relationships("silver_emergencias", "servicio_id", self.services, "servicio_id"),
            ]),
            ck.run_tests(q, [
                ck.not_null("emergencias_rechazadas", "rejection_reason"),
                ck.accepted_values("emergencias_rechazadas", "rejection_reason", inc.REJECTION_REASONS),
            ]),
            ck.run_tests(c, [
                ck.unique("cobertura_mensual", "source_period"),
                ck.not_null("cobertura_mensual", "source_period"),
                ck.not_null("cobertura_mensual", "cobertura_sospechosa"),
            ]),
            ck.run_tests(f, [
                ck.unique("fct_emergencias", "emergencia_key"),
                ck.not_null("fct_emergencias", "emergencia_key"),
                *[ck.not_null("fct_emergencias", col) for col in
                  ["fecha_key", "parroquia_codigo", "canton_codigo", "servicio_id", "tipo_emergencia_key",
                   "cantidad"]],
                ck.relationships("fct_emergencias", "fecha_key", self.calendar, "fecha_key"),
                ck.relationships("fct_emergencias", "parroquia_codigo", self.parishes, "parroquia_codigo"),
                ck.relationships("fct_emergencias", "canton_codigo", self.cantons, "canton_codigo"),
                ck.relationships("fct_emergencias", "servicio_id", self.service_dim, "servicio_id"),
                ck.relationships("fct_emergencias", "tipo_emergencia_key", self.incident_types,
                                 "tipo_emergencia_key"),
                ck.accepted_values("fct_emergencias", "cantidad", [1]),
            ]),
            ck.run_tests(self.calendar, [
                ck.unique("dim_fecha", "fecha_key"), ck.not_null("dim_fecha", "fecha_key"),
                ck.unique("dim_fecha", "fecha"), ck.not_null("dim_fecha", "fecha"),
            ]),
            ck.run_tests(self.cantons, [
                ck.unique("dim_canton", "canton_codigo"), ck.not_null("dim_canton", "canton_codigo"),
                ck.expression_is_true("dim_canton", "canton_codigo", F.col("canton_codigo").rlike("^[0-9]{4}$")),
                ck.not_null("dim_canton", "canton_nombre"),
            ]),
            ck.run_tests(self.parishes, [
                ck.unique("dim_parroquia", "parroquia_codigo"), ck.not_null("dim_parroquia", "parroquia_codigo"),
                ck.not_null("dim_parroquia", "canton_codigo"),
                ck.relationships("dim_parroquia", "canton_codigo", self.cantons, "canton_codigo"),
            ]),
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def assertion_tests(self) -> DataFrame:
        """Hand-written assertions as (table, test, column, severity, failures)."""
        rows = [
            ("silver_emergencias", "reconcile_with_bronze", "source_period", "error",
             reconcile("source_period", self.bronze, self.silver, self.quarantine,
                       keys=("_source_period", "source_period", "source_period"))),
            ("fct_emergencias", "matches_silver", "emergencia_key", "error", fact_matches_silver(self)),
            ("fct_emergencias", "no_missing_months", "source_period", "warn", missing_periods(self.fact, "source_period")),
            ("fct_emergencias", "date_within_period", "fecha", "error", date_outside_period(self.fact)),
            ("fct_emergencias", "parish_in_canton", "parroquia_codigo", "error", parish_canton_mismatch(self.fact)),
            ("dim_canton", "has_population", "canton_codigo", "warn", cantons_without_population(self.cantons)),
        ]
        parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
            F.lit(t).alias("table_name"), F.lit(n).alias("test_name"), F.lit(c).alias("column_name"),
            F.lit(sev).alias("severity"), "failures") for t, n, c, sev, df in rows]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def table_counts(self) -> DataFrame:
        tables = [
            ("silver_emergencias", self.silver), ("emergencias_rechazadas", self.quarantine),
            ("cobertura_mensual", self.coverage), ("dim_fecha", self.calendar), ("dim_canton", self.cantons),
            ("dim_parroquia", self.parishes), ("dim_servicio", self.service_dim),
            ("dim_tipo_emergencia", self.incident_types), ("fct_emergencias", self.fact),
            ("obt_canton_dia", self.panel),
        ]
        parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count") for name, df in tables]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def _pass_gate(self) -> None:
        self.warnings = ck.report(ck.gate(self.star_tests().unionByName(self.assertion_tests())))

    def run(self) -> DataFrame:
        """Whole transform with checks. An error stops the run; warnings are logged and kept in ``warnings``."""
        self.silver, self.quarantine
        at_once(self.spark, lambda: self.calendar, lambda: self.parishes, lambda: self.service_dim, lambda: self.incident_types, lambda: self.fact)
        # The panel is published only after the gate.
        at_once(self.spark, self._pass_gate, lambda: self.staged_panel)
        self.panel
        return self.table_counts()


# ------------------------------------------------------------------ check queries

def fact_matches_silver(b: IncidentBuild) -> DataFrame:
    s = b.silver.agg(F.count(F.lit(1)).alias("silver_rows"))
    f = b.fact.agg(F.count(F.lit(1)).alias("fact_rows"))
    return s.crossJoin(f).where(F.col("silver_rows") != F.col("fact_rows"))


def date_outside_period(fact_df: DataFrame) -> DataFrame:
    return fact_df.where(month_start("fecha") != F.col("source_period")).select(
        "emergencia_key", "fecha", "source_period")


def parish_canton_mismatch(fact_df: DataFrame) -> DataFrame:
    return fact_df.where(F.substring("parroquia_codigo", 1, 4) != F.col("canton_codigo")).select(
        "emergencia_key", "parroquia_codigo", "canton_codigo")


def cantons_without_population(cantons: DataFrame) -> DataFrame:
    return cantons.where(F.col("tiene_emergencias") & F.col("poblacion_2025").isNull()
                         & ~F.col("es_zona_no_delimitada")).select("canton_codigo", "canton_nombre")


# ------------------------------------------------------------------ entry points

def incident_classify_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return IncidentBuild(spark, tables_dir).classified


def incident_silver_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return IncidentBuild(spark, tables_dir).silver


def incident_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return IncidentBuild(spark, tables_dir).quarantine


def incident_monthly_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return IncidentBuild(spark, tables_dir).coverage


def holiday_calendar_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return IncidentBuild(spark, tables_dir).calendar


def dim_canton_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return IncidentBuild(spark, tables_dir).cantons


def dim_parish_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return IncidentBuild(spark, tables_dir).parishes


def dim_service_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return IncidentBuild(spark, tables_dir).service_dim


def dim_incident_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return IncidentBuild(spark, tables_dir).incident_types


def incident_fact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return IncidentBuild(spark, tables_dir).fact


def canton_daily_panel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return IncidentBuild(spark, tables_dir).panel


def panel_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return IncidentBuild(spark, tables_dir).panel_validation


def incident_elt_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return IncidentBuild(spark, tables_dir).run()


def incident_reconcile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = IncidentBuild(spark, tables_dir)
    return reconcile("source_period", b.bronze, b.silver, b.quarantine,
                     keys=("_source_period", "source_period", "source_period"))


def incident_fact_matches_silver_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_matches_silver(IncidentBuild(spark, tables_dir))


def incident_missing_months_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_periods(IncidentBuild(spark, tables_dir).fact, "source_period")


def incident_date_outside_period_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return date_outside_period(IncidentBuild(spark, tables_dir).fact)


def parish_canton_consistency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parish_canton_mismatch(IncidentBuild(spark, tables_dir).fact)


def cantons_without_population_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cantons_without_population(IncidentBuild(spark, tables_dir).cantons)


def incident_star_checks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return IncidentBuild(spark, tables_dir).star_tests().select("table_name", "test_name", "column_name", "failures")


def layer_volumes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = IncidentBuild(spark, tables_dir)
    counts = [(n, d) for n, d in [("bronze_rows", b.bronze), ("silver_rows", b.silver),
                                  ("rejected_rows", b.quarantine), ("fact_rows", b.fact), ("panel_rows", b.panel)]]
    out = None
    for name, df in counts:
        one = df.agg(F.count(F.lit(1)).cast("bigint").alias(name))
        out = one if out is None else out.crossJoin(one)
    return out


def incident_rejection_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = IncidentBuild(spark, tables_dir)
    return share_by(b.quarantine, "rejection_reason", "filas", {"pct_bronze": b.bronze})


def incident_null_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    bronze = TableFolder(prepare(spark), tables_dir).read("incident_bronze")
    return null_profile(bronze, {
        "pct_fecha_nula": "fecha", "pct_provincia_nula": "provincia", "pct_canton_nulo": "canton",
        "pct_parroquia_nula": "cod_parroquia", "pct_servicio_nulo": "servicio", "pct_subtipo_nulo": "subtipo"})


def incident_repeat_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    bronze = TableFolder(prepare(spark), tables_dir).read("incident_bronze")
    return repeat_profile(bronze, [*inc.RAW_FIELDS, "_source_period"])


def incident_repeat_share_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: exact rows and a HyperLogLog++ estimate of distinct tuples
    (relative standard error 1 %), which needs no shuffle of the tuples."""
    bronze = TableFolder(prepare(spark), tables_dir).read("incident_bronze")
    per = bronze.groupBy(F.col("_source_period").alias("source_period")).agg(
        F.count(F.lit(1)).alias("filas"),
        F.approx_count_distinct(F.struct(*inc.RAW_FIELDS), 0.01).cast("double").alias("approx_distinct"))
    return per.withColumn("approx_pct_repetidas",
                          100.0 * (F.col("filas") - F.col("approx_distinct")) / F.col("filas"))


def encoding_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    bronze = TableFolder(prepare(spark), tables_dir).read("incident_bronze")
    return bronze.groupBy(F.col("_source_encoding").alias("source_encoding")).agg(
        F.count_distinct("_source_period").alias("meses"))


def name_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_variants(IncidentBuild(spark, tables_dir).silver, "canton_codigo", "canton_nombre")


def unmapped_services_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = IncidentBuild(spark, tables_dir).silver
    return value_counts(s.where(F.col("servicio_id") == inc.UNCLASSIFIED_SERVICE), "servicio_original", "filas")


def canton_name_match_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = IncidentBuild(spark, tables_dir)
    return inc.canton_name_match(b.cantons, b.population)


def incident_monthly_by_province_service_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = IncidentBuild(spark, tables_dir)
    return inc.monthly_by_province_service(b.fact, b.cantons)


def canton_yearly_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = IncidentBuild(spark, tables_dir)
    return inc.canton_yearly_rate(b.fact, b.cantons)


def holiday_effect_by_service_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = IncidentBuild(spark, tables_dir)
    return inc.holiday_effect_by_service(b.fact, b.holidays, b.services)


def incident_subtype_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inc.subtype_drift(IncidentBuild(spark, tables_dir).silver)


def top_subtypes_per_canton_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = IncidentBuild(spark, tables_dir).silver
    counts = s.groupBy("canton_codigo", "servicio_id", "subtipo").agg(F.count(F.lit(1)).alias("eventos"))
    ranked = top_n(counts, ["canton_codigo"], [F.desc("eventos"), F.asc("subtipo"), F.asc("servicio_id")], 3)
    return ranked.select("canton_codigo", "rank", "servicio_id", "subtipo", "eventos")
