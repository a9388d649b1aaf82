"""Incident classification and coverage on hand-made rows (made up for the test)."""

import datetime as dt

import pytest

from tidemark.plans import incidents as inc

P = dt.date(2024, 2, 1)
LOADED = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
FIELDS = ["fecha", "provincia", "canton", "cod_parroquia", "parroquia", "servicio", "subtipo"]
SCHEMA = ", ".join(f"{f} string" for f in FIELDS) + (", _source_file string, _source_url string, _source_period date, "
                                                     "_source_row_number bigint, _source_encoding string, "
                                                     "_loaded_at timestamp, _ingestion_id string")
BASE = dict(fecha="1/2/2024", provincia="P", canton="C", cod_parroquia="010150", parroquia="X",
            servicio="Atención Sanitaria", subtipo="S")


@pytest.fixture(scope="module")
def services(spark):
    return spark.createDataFrame(
        [(0, "Sin Clasificar", "SIN CLASIFICAR", "sin_clasificar"), (3, "Atención Sanitaria", "ATENCION SANITARIA",
                                                                     "atencion_sanitaria")],
        "servicio_id int, servicio_nombre string, servicio_clave string, servicio_slug string")


def classify(spark, services, changes):
    rows = [tuple({**BASE, **c}[f] for f in FIELDS) + ("f.csv", "u", P, i + 1, "utf-8-sig", LOADED, "i")
            for i, c in enumerate(changes)]
    return inc.classify(spark.createDataFrame(rows, SCHEMA), services).orderBy("source_row_number").collect()


@pytest.mark.parametrize("text, expected", [
    ("1/2/2024", dt.date(2024, 2, 1)), ("01/02/2024", dt.date(2024, 2, 1)), (" 2024-02-01 ", dt.date(2024, 2, 1)),
    ("31/2/2024", None), ("1/2/24", None), ("2024-2-1", None), (None, None), ("", None),
])
def test_dates(spark, services, text, expected):
    [row] = classify(spark, services, [{"fecha": text}])
    assert row["fecha"] == expected
    assert row["rejection_reason"] == (None if expected else "fecha_invalida")


def test_date_in_previous_month(spark, services):
    [row] = classify(spark, services, [{"fecha": "2/1/2024"}])
    assert row["rejection_reason"] == "fecha_fuera_de_periodo"


@pytest.mark.parametrize("code, parish, canton, reason", [
    ("10150", "010150", "0101", None), ("01-01-50", "010150", "0101", None), ("900151", "900151", "9001", None),
    (None, "", "", "ubicacion_faltante"), ("1234", "1234", "1234", "ubicacion_faltante"),
    ("1234567", "1234567", "1234", "ubicacion_faltante"),
])
def test_codes(spark, services, code, parish, canton, reason):
    [row] = classify(spark, services, [{"cod_parroquia": code}])
    assert (row["parroquia_codigo"], row["canton_codigo"], row["rejection_reason"]) == (parish, canton, reason)


def test_names_and_services(spark, services):
    rows = classify(spark, services, [
        {"servicio": " gestión   sanitaria ", "provincia": " cañar ", "subtipo": "  "},
        {"servicio": " atención   sanitaria "}, {"servicio": "Otro"}, {"servicio": None}])
    assert rows[0]["provincia_nombre"] == "CAÑAR" and rows[0]["subtipo"] == "NO ESPECIFICADO"
    assert [r["servicio_id"] for r in rows] == [0, 3, 0, 0]
    assert rows[1]["servicio_original"] == "atención   sanitaria"


def test_identical_lines_are_two_events(spark, services):
    rows = classify(spark, services, [{}, {}])
    assert all(r["rejection_reason"] is None for r in rows)
    assert rows[0]["emergencia_key"] != rows[1]["emergencia_key"]


def coverage(spark, counts, min_median=1000):
    """counts: {(month, service_id): n} expanded into silver-like rows."""
    rows = [(m, s) for (m, s), n in counts.items() for _ in range(n)]
    silver = spark.createDataFrame(rows, "source_period date, servicio_id int")
    services = spark.createDataFrame([(1, "A"), (2, "B")], "servicio_id int, servicio_nombre string")
    out = inc.monthly_coverage(silver, services, inc.CoverageRules(min_service_median=min_median))
    return {r["source_period"]: r for r in out.collect()}


def test_coverage_flags_a_service_drop(spark):
    m1, m2, m3 = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)
    out = coverage(spark, {(m1, 1): 2000, (m2, 1): 2000, (m3, 1): 2000, (m1, 2): 1000, (m3, 2): 1000})
    assert out[m2]["ratio_total"] == 0.667 and out[m2]["ratio_min_servicio"] == 0.0
    assert out[m2]["servicios_bajo_umbral"] == "B" and out[m2]["cobertura_sospechosa"] is True
    assert out[m1]["ratio_total"] == 1.0 and out[m1]["cobertura_sospechosa"] is False


def test_coverage_undecided_is_false(spark):
    m1, m2, m3 = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)
    out = coverage(spark, {(m1, 1): 100, (m2, 1): 80, (m3, 1): 100})
    assert out[m2]["ratio_total"] == 0.8 and out[m2]["ratio_min_servicio"] is None
    assert out[m2]["cobertura_sospechosa"] is False
