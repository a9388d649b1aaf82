"""Jobs without expected SQL, checked against brute-force answers at sf0.01."""

import csv
import io

import pytest
from pyspark.sql import functions as F

from tidemark.plans import incident_jobs as ij
from tidemark.plans import trip_jobs as tj
from tidemark.plans.forecast import demand_forecast_job, forecast_accuracy
from tidemark.sources.tables import TableFolder

FIELDS = ["fecha", "provincia", "canton", "cod_parroquia", "parroquia", "servicio", "subtipo"]


def python_parse(lines_rows):
    """Decode each file as a whole and parse it with the csv module."""
    by_file = {}
    for r in lines_rows:
        by_file.setdefault(r["source_file"], []).append((r["line_number"], bytes(r["line"])))
    out = {}
    for name, lines in by_file.items():
        data = b"\n".join(b for _, b in sorted(lines))
        try:
            text, enc = data.decode("utf-8-sig"), "utf-8-sig"
        except UnicodeDecodeError:
            undefined = any(b in data for b in (b"\x81", b"\x8d", b"\x8f", b"\x90", b"\x9d"))
            enc = "latin-1" if undefined else "cp1252"
            text = data.decode(enc)
        kept = [ln for ln in text.split("\n")[1:] if ln.strip(" \t\r\n\x0b\x0c") != ""]
        rows = []
        for i, ln in enumerate(kept, 1):
            fields = next(csv.reader(io.StringIO(ln), delimiter=";", quotechar='"'))
            fields = (fields + [None] * 7)[:7]
            rows.append(tuple(f if f != "" else None for f in fields) + (name, i, enc))
        out[name] = rows
    return out


def test_fare_quantiles_within_rank_error(spark, sf001):
    silver = tj.trip_silver_job(spark, sf001)
    approx = {r["source_period"]: r for r in tj.trip_fare_quantiles_approx_job(spark, sf001).collect()}
    fares = {}
    for r in silver.select("source_period", F.col("fare_amount").cast("double").alias("f")).collect():
        fares.setdefault(r["source_period"], []).append(r["f"])
    for period, values in fares.items():
        values = sorted(v for v in values if v is not None)
        n = len(values)
        for q, col in ((0.5, "fare_p50"), (0.9, "fare_p90"), (0.99, "fare_p99")):
            lo = max(1, int((q - 0.01) * n // 1)) if (q - 0.01) * n >= 1 else 1
            hi = min(n, -int(-(q * n + 0.01 * n) // 1))
            assert values[lo - 1] <= approx[period][col] <= values[hi - 1]


def test_distinct_estimates_within_six_percent(spark, sf001):
    classified = tj.trip_classify_job(spark, sf001)
    exact = {r[0]: r[1] for r in classified.groupBy("source_period").agg(F.count_distinct("trip_key")).collect()}
    for r in tj.trip_distinct_keys_approx_job(spark, sf001).collect():
        assert abs(r["approx_distinct_keys"] - exact[r["source_period"]]) <= 0.06 * exact[r["source_period"]]
    bronze = TableFolder(spark, sf001).read("incident_bronze")
    exact = {r[0]: r[1] for r in bronze.groupBy("_source_period").agg(
        F.count_distinct(F.struct(*FIELDS))).collect()}
    for r in ij.incident_repeat_share_approx_job(spark, sf001).collect():
        assert abs(r["approx_distinct"] - exact[r["source_period"]]) <= 0.06 * exact[r["source_period"]]


def test_forecast_scores_later_days(spark, sf001):
    scored = demand_forecast_job(spark, sf001)
    assert scored.where(F.col("fecha") <= "2025-06-30").count() == 0
    acc = {r["horizon"]: r for r in forecast_accuracy(scored).collect()}
    for h in (3, 7):
        assert acc[h]["days"] > 0 and 0.0 <= acc[h]["accuracy"] <= 1.0
        assert acc[h]["accuracy"] >= min(acc[h]["positive_rate"], 1 - acc[h]["positive_rate"])
