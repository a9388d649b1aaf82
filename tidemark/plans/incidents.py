"""Emergency-incident tables, built as DataFrame transformations.

Bronze holds the seven CSV fields as text plus lineage. ``classify`` types and
standardises every row and names the first rule it breaks; silver keeps the
valid events and the quarantine the rest, so both come from one classified
frame. Repeated rows are separate calls and are never de-duplicated.

Gold is a factless fact (one row per event) with calendar, canton, parish,
service and incident-type dimensions, and the canton-by-day panel with
volumes, calendar and population attributes, lags, trailing means and leads.

Scale: classification is narrow (the service catalogue is broadcast). Every
aggregate runs with a map-side partial step, so a canton holding a large share
of the rows never sends its raw rows to one task; windows run only over
aggregated tables (spellings per code, months per service, days per canton).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.codes import prefix, repair_code
from tidemark.functions.dates import date_key, day_name_es, iso_weekday, month_name_es, parse_day_first_or_iso
from tidemark.functions.keys import composite_key
from tidemark.functions.numbers import rate_per
from tidemark.functions.text import default_if_blank, label_matches, normalize_text
from tidemark.operators.grid import day_spine, densify, spine_between
from tidemark.operators.ranking import canonical_label
from tidemark.operators.rules import first_failing
from tidemark.operators.series import lag_columns, lead_columns, trailing_mean_columns

RAW_FIELDS = ["fecha", "provincia", "canton", "cod_parroquia", "parroquia", "servicio", "subtipo"]

SILVER_COLUMNS = [
    "emergencia_key", "fecha", "provincia_codigo", "provincia_nombre", "canton_codigo", "canton_nombre",
    "parroquia_codigo", "parroquia_nombre", "servicio_id", "servicio_original", "subtipo", "source_file",
    "source_period", "source_row_number", "source_encoding", "bronze_loaded_at", "silver_processed_at",
]
QUARANTINE_COLUMNS = [
    "emergencia_key", "rejection_reason", "fecha", "parroquia_codigo", "provincia_nombre", "canton_nombre",
    "servicio_original", "subtipo", "source_file", "source_period", "source_row_number", "bronze_loaded_at",
    "silver_processed_at",
]
FACT_COLUMNS = [
    "emergencia_key", "fecha_key", "parroquia_codigo", "canton_codigo", "servicio_id", "tipo_emergencia_key",
    "fecha", "source_period", "source_row_number", "cantidad", "silver_processed_at", "gold_processed_at",
]
REJECTION_REASONS = ["fecha_invalida", "fecha_fuera_de_periodo", "ubicacion_faltante"]
UNSPECIFIED_SUBTYPE = "NO ESPECIFICADO"
UNCLASSIFIED_SERVICE = 0
CABECERA = "CABECERA CANTONAL"
UNDELIMITED_PREFIX = "90"


@dataclass(frozen=True)
class CoverageRules:
    """A month is suspicious when its total is under ``total_ratio`` of the
    median month, or a service whose median is at least ``min_service_median``
    is under ``service_ratio`` of its median."""
    total_ratio: float = 0.8
    service_ratio: float = 0.3
    min_service_median: float = 1000


@dataclass(frozen=True)
class PanelSpec:
    lags: tuple[int, ...] = (1, 7, 14, 28)
    means: tuple[int, ...] = (7, 28)
    leads: tuple[int, ...] = (3, 7)
    population_years: tuple[int, ...] = (2022, 2023, 2024, 2025, 2026)


CALENDAR_START = dt.date(2023, 1, 1)
CALENDAR_END = dt.date(2026, 12, 31)


# --------------------------------------------------------------------------- silver

def classify(bronze: DataFrame, services: DataFrame) -> DataFrame:
    """Every bronze row typed, standardised and keyed, with its rejection reason."""
    code = repair_code("cod_parroquia")
    std = bronze.select(
        composite_key("_source_file", "_source_row_number").alias("emergencia_key"),
        parse_day_first_or_iso("fecha").alias("fecha"),
        prefix(code, 2).alias("provincia_codigo"),
        normalize_text("provincia").alias("provincia_nombre"),
        prefix(code, 4).alias("canton_codigo"),
        normalize_text("canton").alias("canton_nombre"),
        code.alias("parroquia_codigo"),
        normalize_text("parroquia").alias("parroquia_nombre"),
        normalize_text("servicio").alias("_servicio_clave"),
        F.trim("servicio").alias("servicio_original"),
        F.coalesce(normalize_text("subtipo"), F.lit(UNSPECIFIED_SUBTYPE)).alias("subtipo"),
        F.col("_source_file").alias("source_file"),
        F.col("_source_period").alias("source_period"),
        F.col("_source_row_number").alias("source_row_number"),
        F.col("_source_encoding").alias("source_encoding"),
        F.col("_loaded_at").alias("bronze_loaded_at"),
    )
    catalogue = services.select(F.col("servicio_clave").alias("_clave"),
                                            F.col("servicio_id").alias("_sid")).dropDuplicates(["_clave"])
    typed = std.join(catalogue, std["_servicio_clave"] == catalogue["_clave"], "left")
    reason = first_failing([
        ("fecha_invalida", F.col("fecha").isNull()),
        ("fecha_fuera_de_periodo", F.trunc("fecha", "MM") != F.col("source_period")),
        ("ubicacion_faltante", F.length("parroquia_codigo") != 6),
    ])
    return typed.select(
        "emergencia_key", "fecha", "provincia_codigo", "provincia_nombre", "canton_codigo", "canton_nombre",
        "parroquia_codigo", "parroquia_nombre",
        F.coalesce(F.col("_sid"), F.lit(UNCLASSIFIED_SERVICE)).cast("int").alias("servicio_id"),
        "servicio_original", "subtipo", "source_file", "source_period", "source_row_number", "source_encoding",
        "bronze_loaded_at", reason.alias("rejection_reason"),
    )


def silver(classified: DataFrame, processed_at: dt.datetime) -> DataFrame:
    return classified.where(F.col("rejection_reason").isNull()).withColumn(
        "silver_processed_at", F.lit(processed_at)).select(*SILVER_COLUMNS)


def quarantine(classified: DataFrame, processed_at: dt.datetime) -> DataFrame:
    return classified.where(F.col("rejection_reason").isNotNull()).withColumn(
        "silver_processed_at", F.lit(processed_at)).select(*QUARANTINE_COLUMNS)


# --------------------------------------------------------------------------- coverage

def monthly_coverage(silver_df: DataFrame, services: DataFrame, rules: CoverageRules = CoverageRules()) -> DataFrame:
    """Per month present: total, ratio to the median month, the least ratio of
    a major service to its median, the services under threshold and the flag."""
    counts = silver_df.groupBy("source_period", "servicio_id").agg(F.count(F.lit(1)).alias("n"))
    months = silver_df.select("source_period").distinct()
    catalogue = services.select("servicio_id", "servicio_nombre")
    grid = months.crossJoin(catalogue).join(counts, ["source_period", "servicio_id"], "left").fillna(
        0, ["n"])
    by_service = Window.partitionBy("servicio_id")
    grid = grid.withColumn("service_median", F.median("n").over(by_service))
    totals = grid.groupBy("source_period").agg(F.sum("n").alias("total_emergencias"))
    median_total = totals.agg(F.median("total_emergencias").alias("median_total"))
    major = grid.where(F.col("service_median") >= rules.min_service_median).withColumn(
        "service_ratio", F.col("n") / F.col("service_median"))
    per_month = major.groupBy("source_period").agg(
        F.min("service_ratio").alias("_ratio_min"),
        F.array_join(F.sort_array(F.collect_list(
            F.when(F.col("service_ratio") < rules.service_ratio, F.col("servicio_nombre")))), ", ").alias("_low"),
    )
    out = totals.crossJoin(median_total).join(per_month, "source_period", "left")
    ratio_total = F.col("total_emergencias") / F.col("median_total")
    suspicious = F.coalesce((ratio_total < rules.total_ratio) | (F.col("_ratio_min") < rules.service_ratio),
                            F.lit(False))
    return out.select(
        "source_period",
        F.col("total_emergencias").cast("bigint").alias("total_emergencias"),
        F.round(ratio_total, 3).alias("ratio_total"),
        F.round("_ratio_min", 3).alias("ratio_min_servicio"),
        F.nullif(F.col("_low"), F.lit("")).alias("servicios_bajo_umbral"),
        suspicious.alias("cobertura_sospechosa"),
    )


# --------------------------------------------------------------------------- calendar

def holiday_calendar(spark: SparkSession, holidays: DataFrame, coverage: DataFrame,
                     start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day with holiday names, eve/day-after flags and the month's
    coverage flag (false when the month has no coverage row)."""
    days = day_spine(spark, start, end)
    names = holidays.groupBy("fecha").agg(
        F.array_join(F.sort_array(F.collect_list("nombre_feriado")), " / ").alias("nombre_feriado"))
    holiday_days = names.select("fecha")
    eves = holiday_days.select(F.date_sub("fecha", 1).alias("fecha"), F.lit(True).alias("_eve"))
    afters = holiday_days.select(F.date_add("fecha", 1).alias("fecha"), F.lit(True).alias("_after"))
    flags = coverage.select(F.col("source_period").alias("inicio_mes"),
                            F.col("cobertura_sospechosa").alias("_suspicious"))
    cal = (
        days.join(names, "fecha", "left").join(eves, "fecha", "left").join(afters, "fecha", "left")
        .withColumn("inicio_mes", F.trunc("fecha", "MM"))
        .join(flags, "inicio_mes", "left")
    )
    dow = iso_weekday("fecha")
    return cal.select(
        date_key("fecha").alias("fecha_key"),
        "fecha",
        F.year("fecha").alias("anio"),
        F.quarter("fecha").alias("trimestre"),
        F.month("fecha").alias("mes"),
        month_name_es("fecha").alias("nombre_mes"),
        "inicio_mes",
        F.dayofmonth("fecha").alias("dia_mes"),
        dow.alias("dia_semana"),
        day_name_es("fecha").alias("nombre_dia"),
        F.weekofyear("fecha").alias("semana_iso"),
        dow.isin(6, 7).alias("es_fin_de_semana"),
        F.col("nombre_feriado").isNotNull().alias("es_feriado"),
        "nombre_feriado",
        (F.coalesce(F.col("_eve"), F.lit(False)) & (F.col("fecha") < F.lit(end))).alias("es_vispera_feriado"),
        (F.coalesce(F.col("_after"), F.lit(False)) & (F.col("fecha") > F.lit(start))).alias("es_post_feriado"),
        F.coalesce(F.col("_suspicious"), F.lit(False)).alias("mes_cobertura_sospechosa"),
    )


# --------------------------------------------------------------------------- dimensions

def dim_canton(silver_df: DataFrame, population: DataFrame, spec: PanelSpec = PanelSpec()) -> DataFrame:
    """Observed and census cantons with their commonest name, province and
    yearly population columns."""
    observed = silver_df.select("canton_codigo").distinct().withColumn("tiene_emergencias", F.lit(True))
    census = population.groupBy("canton_codigo").agg(
        F.max("canton_nombre_inec").alias("canton_nombre_inec"),
        *[F.max(F.when(F.col("anio") == y, F.col("poblacion"))).cast("int").alias(f"poblacion_{y}")
          for y in spec.population_years],
    )
    codes = observed.select("canton_codigo").unionByName(census.select("canton_codigo")).distinct()
    names = canonical_label(silver_df, ["canton_codigo"], "canton_nombre", "_observed_name")
    provinces = canonical_label(silver_df, ["provincia_codigo"], "provincia_nombre")
    out = (
        codes.join(observed, "canton_codigo", "left").join(names, "canton_codigo", "left")
        .join(census, "canton_codigo", "left")
        .withColumn("provincia_codigo", prefix("canton_codigo", 2))
        .join(provinces, "provincia_codigo", "left")
    )
    return out.select(
        "canton_codigo",
        F.coalesce(F.col("_observed_name"), normalize_text("canton_nombre_inec")).alias("canton_nombre"),
        "canton_nombre_inec",
        "provincia_codigo",
        "provincia_nombre",
        F.col("canton_codigo").startswith(UNDELIMITED_PREFIX).alias("es_zona_no_delimitada"),
        F.coalesce(F.col("tiene_emergencias"), F.lit(False)).alias("tiene_emergencias"),
        *[f"poblacion_{y}" for y in spec.population_years],
    )


def dim_parish(silver_df: DataFrame, cantons: DataFrame) -> DataFrame:
    names = canonical_label(silver_df, ["parroquia_codigo"], "parroquia_nombre")
    parents = cantons.select("canton_codigo", "canton_nombre", F.col("provincia_nombre").alias("_prov_name"))
    out = names.withColumn("canton_codigo", prefix("parroquia_codigo", 4)).withColumn(
        "provincia_codigo", prefix("parroquia_codigo", 2)).join(parents, "canton_codigo", "left")
    return out.select(
        "parroquia_codigo", "parroquia_nombre", "canton_codigo", "canton_nombre", "provincia_codigo",
        F.col("_prov_name").alias("provincia_nombre"),
        F.col("parroquia_nombre").contains(CABECERA).alias("es_cabecera_cantonal"),
    )


def dim_service(services: DataFrame) -> DataFrame:
    return services.select("servicio_id", "servicio_nombre", "servicio_slug")


def incident_type_key(service_id: Column | str, subtype: Column | str) -> Column:
    return composite_key(service_id, subtype)


def dim_incident_type(silver_df: DataFrame, services: DataFrame) -> DataFrame:
    pairs = silver_df.select("servicio_id", "subtipo").distinct()
    names = services.select("servicio_id", "servicio_nombre")
    return pairs.join(names, "servicio_id", "left").select(
        incident_type_key("servicio_id", "subtipo").alias("tipo_emergencia_key"), "servicio_id",
        "servicio_nombre", "subtipo")


def fact(silver_df: DataFrame, processed_at: dt.datetime) -> DataFrame:
    """One row per silver event; keys are computed, so no join can drop or
    duplicate an event."""
    return silver_df.select(
        "emergencia_key",
        date_key("fecha").alias("fecha_key"),
        "parroquia_codigo", "canton_codigo", "servicio_id",
        incident_type_key("servicio_id", "subtipo").alias("tipo_emergencia_key"),
        "fecha", "source_period", "source_row_number",
        F.lit(1).cast("int").alias("cantidad"),
        "silver_processed_at",
        F.lit(processed_at).alias("gold_processed_at"),
    )


# --------------------------------------------------------------------------- panel

def service_slugs(services: DataFrame) -> list[tuple[int, str]]:
    """(id, slug) of the catalogue in id order. The catalogue is a fixed code
    list, so bringing it to the driver to name the pivot columns is bounded."""
    return [(r["servicio_id"], r["servicio_slug"]) for r in
            services.select("servicio_id", "servicio_slug").orderBy("servicio_id").collect()]


def panel_columns(slugs: list[tuple[int, str]], spec: PanelSpec = PanelSpec()) -> list[str]:
    return [
        "canton_codigo", "fecha", "fecha_key", "canton_nombre", "provincia_codigo", "provincia_nombre",
        *[f"n_{s}" for _, s in slugs], "n_emergencias", "anio", "mes", "dia_semana", "nombre_dia", "semana_iso",
        "es_fin_de_semana", "es_feriado", "nombre_feriado", "es_vispera_feriado", "es_post_feriado",
        "mes_cobertura_sospechosa", "es_zona_no_delimitada", "poblacion", "tasa_100k",
        *[f"n_lag_{k}" for k in spec.lags], *[f"n_media_{k}d" for k in spec.means],
        *[f"n_t_mas_{h}" for h in spec.leads], "obt_construida_en",
    ]


def daily_panel(fact_df: DataFrame, calendar: DataFrame, cantons: DataFrame, slugs: list[tuple[int, str]],
                built_at: dt.datetime, spec: PanelSpec = PanelSpec()) -> DataFrame:
    """Dense canton x day table from the least to the greatest event date.

    Events are counted per canton, day and service first (one partial
    aggregate with a sum per catalogue id), and only then joined to the grid
    of cantons x days, whose size is that of the output.
    """
    # One conditional sum per catalogue service: a single partial + final
    # aggregate, where a pivot would add a second aggregation and shuffle.
    volumes = fact_df.groupBy("canton_codigo", "fecha").agg(*[
        F.sum(F.when(F.col("servicio_id") == i, F.col("cantidad")).otherwise(0)).alias(f"n_{slug}")
        for i, slug in slugs])
    n_cols = [f"n_{s}" for _, s in slugs]
    bounds = fact_df.agg(F.min("fecha").alias("lo"), F.max("fecha").alias("hi"))
    days = spine_between(bounds, "lo", "hi", "fecha")
    dense = densify([cantons.select("canton_codigo"), days], volumes, ["canton_codigo", "fecha"],
                    {c: 0 for c in n_cols})
    for c in n_cols:
        dense = dense.withColumn(c, F.col(c).cast("bigint"))
    dense = dense.withColumn("n_emergencias", sum((F.col(c) for c in n_cols[1:]), F.col(n_cols[0])).cast("bigint"))
    cal_cols = ["fecha", "anio", "mes", "dia_semana", "nombre_dia", "semana_iso", "es_fin_de_semana", "es_feriado",
                "nombre_feriado", "es_vispera_feriado", "es_post_feriado", "mes_cobertura_sospechosa"]
    attrs = cantons.select("canton_codigo", "canton_nombre", "provincia_codigo", "provincia_nombre",
                           "es_zona_no_delimitada")
    joined = dense.join(calendar.select(*cal_cols), "fecha", "left").join(attrs, "canton_codigo", "left")
    joined = joined.withColumn("anio_poblacion", F.year("fecha")).join(
        yearly_population(cantons, spec.population_years, "anio_poblacion"), ["canton_codigo", "anio_poblacion"], "left")
    features = (
        lag_columns("n_emergencias", "canton_codigo", "fecha", spec.lags, "n_lag_")
        + trailing_mean_columns("n_emergencias", "canton_codigo", "fecha", spec.means,
                                [f"n_media_{k}d" for k in spec.means])
        + lead_columns("n_emergencias", "canton_codigo", "fecha", spec.leads, "n_t_mas_")
    )
    out = joined.select(
        "*",
        date_key("fecha").alias("fecha_key"),
        rate_per("n_emergencias", "poblacion").alias("tasa_100k"),
        *features,
        F.lit(built_at).alias("obt_construida_en"),
    )
    return out.select(*panel_columns(slugs, spec))


VALIDATION_COLUMNS = ["check_name", "esperado", "obtenido", "ok", "run_at"]


def validate_panel(panel: DataFrame, fact_df: DataFrame, cantons: DataFrame, run_at: dt.datetime) -> DataFrame:
    """Four (check, expected, actual, ok) rows, computed in fused aggregates."""
    p = panel.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("canton_codigo", "fecha_key")).alias("keys"),
        F.sum("n_emergencias").alias("volume"),
        F.count_if(F.col("canton_codigo").isNull() | F.col("fecha_key").isNull()).alias("null_keys"),
    )
    f = fact_df.agg(F.sum("cantidad").alias("fact_volume"), F.min("fecha").alias("lo"), F.max("fecha").alias("hi"))
    c = cantons.agg(F.count(F.lit(1)).alias("cantons"))
    row = p.crossJoin(f).crossJoin(c).withColumn(
        "days", F.coalesce(F.datediff("hi", "lo") + 1, F.lit(0)).cast("bigint"))
    checks = F.array(
        F.struct(F.lit("filas = cantones x dias").alias("check_name"),
                 (F.col("cantons") * F.col("days")).cast("bigint").alias("esperado"),
                 F.col("rows").cast("bigint").alias("obtenido")),
        F.struct(F.lit("llave canton-dia unica").alias("check_name"), F.col("rows").cast("bigint").alias("esperado"),
                 F.col("keys").cast("bigint").alias("obtenido")),
        F.struct(F.lit("suma n_emergencias = filas de fct_emergencias").alias("check_name"),
                 F.coalesce(F.col("fact_volume"), F.lit(0)).cast("bigint").alias("esperado"),
                 F.coalesce(F.col("volume"), F.lit(0)).cast("bigint").alias("obtenido")),
        F.struct(F.lit("llaves sin nulos").alias("check_name"), F.lit(0).cast("bigint").alias("esperado"),
                 F.col("null_keys").cast("bigint").alias("obtenido")),
    )
    return row.select(F.explode(checks).alias("c")).select(
        "c.check_name", "c.esperado", "c.obtenido", (F.col("c.esperado") == F.col("c.obtenido")).alias("ok"),
        F.lit(run_at).alias("run_at"))


# --------------------------------------------------------------------------- analyses

def canton_name_match(cantons: DataFrame, population: DataFrame) -> DataFrame:
    census_codes = population.select("canton_codigo").distinct()
    both = cantons.where("tiene_emergencias").join(census_codes, "canton_codigo", "left_semi")
    return both.select("canton_codigo", "canton_nombre", "canton_nombre_inec",
                       F.coalesce(label_matches("canton_nombre", "canton_nombre_inec"), F.lit(False)).alias("matches"))


def monthly_by_province_service(fact_df: DataFrame, cantons: DataFrame) -> DataFrame:
    counts = fact_df.groupBy("source_period", prefix("canton_codigo", 2).alias("provincia_codigo"),
                             "servicio_id").agg(F.sum("cantidad").cast("bigint").alias("eventos"))
    names = cantons.where(F.col("provincia_nombre").isNotNull()).groupBy("provincia_codigo").agg(
        F.max("provincia_nombre").alias("provincia_nombre"))
    return counts.join(names, "provincia_codigo", "left").select(
        "source_period", "provincia_codigo", "provincia_nombre", "servicio_id", "eventos")


def canton_yearly_rate(fact_df: DataFrame, cantons: DataFrame, spec: PanelSpec = PanelSpec()) -> DataFrame:
    counts = fact_df.groupBy("canton_codigo", F.year("fecha").cast("int").alias("anio")).agg(
        F.count(F.lit(1)).alias("eventos"))
    joined = counts.join(yearly_population(cantons, spec.population_years, "anio"), ["canton_codigo", "anio"], "left")
    return joined.select("canton_codigo", "anio", "eventos", "poblacion", rate_per("eventos", F.col("poblacion")).alias("tasa_100k"))


def yearly_population(cantons: DataFrame, years: Sequence[int], year_col: str) -> DataFrame:
    """One row per canton and census year with its ``poblacion``."""
    census = F.array(*[F.struct(F.lit(y).alias(year_col), F.col(f"poblacion_{y}").cast("int").alias("poblacion")) for y in years])
    return cantons.select("canton_codigo", F.inline(census))


def holiday_effect_by_service(fact_df: DataFrame, holidays: DataFrame, services: DataFrame) -> DataFrame:
    """Mean national daily events on holidays vs other days, per service, over
    every day from the least to the greatest event date (empty days are 0)."""
    bounds = fact_df.agg(F.min("fecha").alias("lo"), F.max("fecha").alias("hi"))
    days = spine_between(bounds, "lo", "hi", "fecha")
    flagged = days.join(holidays.select("fecha").distinct().withColumn("_hol", F.lit(True)), "fecha", "left") \
        .select("fecha", F.coalesce("_hol", F.lit(False)).alias("es_feriado"))
    day_counts = flagged.agg(F.count_if("es_feriado").alias("dias_feriado"),
                             F.count_if(~F.col("es_feriado")).alias("dias_normales"))
    daily = fact_df.groupBy("fecha", "servicio_id").agg(F.sum("cantidad").alias("n"))
    totals = daily.join(flagged, "fecha", "inner").groupBy("servicio_id").agg(
        F.sum(F.when(F.col("es_feriado"), F.col("n")).otherwise(0)).alias("_hol_n"),
        F.sum(F.when(~F.col("es_feriado"), F.col("n")).otherwise(0)).alias("_norm_n"))
    out = services.select("servicio_id").crossJoin(day_counts).join(totals, "servicio_id", "left").fillna(
        0, ["_hol_n", "_norm_n"])
    mean_hol = F.when(F.col("dias_feriado") > 0, F.col("_hol_n") / F.col("dias_feriado"))
    mean_norm = F.when(F.col("dias_normales") > 0, F.col("_norm_n") / F.col("dias_normales"))
    return out.select(
        F.col("servicio_id").cast("int").alias("servicio_id"), F.col("dias_feriado").cast("bigint"),
        mean_hol.cast("double").alias("mean_feriado"), mean_norm.cast("double").alias("mean_normal"),
        F.when(mean_norm != 0, mean_hol / mean_norm).cast("double").alias("ratio"))


def subtype_drift(silver_df: DataFrame) -> DataFrame:
    """Per month with events: subtypes in use, new ones, those gone since the month before, and the new ones' share of events.

    A subtype is new in the first month that has it, so one that returns after a pause is not.
    """
    used = silver_df.groupBy("source_period", "subtipo").agg(F.count(F.lit(1)).alias("n"))
    since = used.groupBy("subtipo").agg(F.min("source_period").alias("since"))
    fresh = F.col("since") == F.col("source_period")
    months = used.join(since, "subtipo").groupBy("source_period").agg(
        F.count(F.lit(1)).alias("subtipos"), F.count_if(fresh).alias("nuevos"),
        F.round(100.0 * F.sum(F.when(fresh, F.col("n")).otherwise(0)) / F.sum("n"), 3).alias("pct_eventos_nuevos"))
    following = months.select("source_period", F.lead("source_period").over(Window.orderBy("source_period")).alias("next"))
    due = used.join(following, "source_period").select(F.col("next").alias("source_period"), "subtipo")
    gone = due.join(used, ["source_period", "subtipo"], "left_anti").groupBy("source_period").agg(F.count(F.lit(1)).alias("desaparecidos"))
    return months.join(gone, "source_period", "left").fillna(0, ["desaparecidos"]).select(
        "source_period", "subtipos", "nuevos", "desaparecidos", "pct_eventos_nuevos")


def republication_impact(loaded: DataFrame, waiting: DataFrame) -> DataFrame:
    """Valid events per file, canton and service in the ``loaded`` version and the ``waiting`` one (both classified)."""
    keys = ["source_file", "canton_codigo", "servicio_id"]
    sides = [df.where("rejection_reason is null").groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
             for df, name in ((loaded, "eventos_antes"), (waiting, "eventos_despues"))]
    both = sides[0].join(sides[1], keys, "full").fillna(0, ["eventos_antes", "eventos_despues"])
    return both.select(*keys, "eventos_antes", "eventos_despues", (F.col("eventos_despues") - F.col("eventos_antes")).alias("diferencia"))


def population_long(wide: DataFrame, keys: list[str], year_columns: dict[int, str], sex_col: str = "sexo") -> DataFrame:
    """Per-sex rows with one column per year -> one row per key and year with
    the sexes summed; (key, year) pairs with no value at all are dropped."""
    stacked = wide.unpivot(keys + [sex_col], list(year_columns.values()), "_year_col", "_value")
    years = F.create_map(*[x for y, c in year_columns.items() for x in (F.lit(c), F.lit(y))])
    return (
        stacked.withColumn("anio", years[F.col("_year_col")].cast("int"))
        .groupBy(*keys, "anio").agg(F.sum("_value").cast("bigint").alias("poblacion"))
        .where(F.col("poblacion").isNotNull())
    )
