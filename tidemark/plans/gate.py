"""The build gate: every declared check of both builds, with its severity.

A build is stopped (``CheckFailed``) as soon as a check of severity ``error``
has failing rows; warnings are returned with the rest of the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import checks as ck
from tidemark.plans.incident_jobs import IncidentBuild
from tidemark.plans.trip_jobs import TripBuild
from tidemark.session import new_run_folder
from tidemark.sources.store import Store


def declared_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    incidents = IncidentBuild(spark, tables_dir)
    trips = TripBuild(spark, tables_dir)
    parts = [
        incidents.star_tests().withColumn("build", F.lit("incidents")),
        incidents.assertion_tests().withColumn("build", F.lit("incidents")),
        trips.silver_tests().withColumn("build", F.lit("trips")),
        trips.gold_tests().withColumn("build", F.lit("trips")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("build", "table_name", "test_name", "column_name", "severity", "failures",
                      (F.col("failures") == 0).alias("passed"))


def build_check_gate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate all checks once (written, so the gate and the caller read the
    same numbers), stop on an error, and return every result."""
    results = Store(spark, new_run_folder(spark, "check-gate")).stage("results", declared_checks(spark, tables_dir))
    ck.gate(results)
    return results
