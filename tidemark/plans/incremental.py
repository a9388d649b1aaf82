"""Incremental refresh: recompute only the months whose source changed.

A ledger in the store records, for every table and month, which version of its
source the table took last and which version of its own it then became. The
version of a raw month follows from the loads it holds; that of a silver month
is new with each replacement. A month is due when its source's version differs
from the one last taken. That covers new and republished files, months that
lost all their rows (which are then emptied), and runs that stopped between two
tables: a table's entry is written after its rows, so the next run completes it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.plans import incidents as inc
from tidemark.plans import trips as tr

LEDGER = "taken_versions"
LEDGER_SCHEMA = "target string, source_period date, source_version string, own_version string, run_at timestamp, entry bigint"

#: Versions by month. The driver holds one short text per month, however large the months are.
Versions = dict[dt.date, str]


def ledger(build) -> DataFrame:
    """Every replacement of a month in a table of the build's store."""
    return build.store.read_or_empty(LEDGER, build.spark.createDataFrame([], LEDGER_SCHEMA).schema)


def raw_versions(rows: DataFrame) -> Versions:
    """The version of each raw month: a digest of its loads, each with its file and number of rows."""
    loads = rows.groupBy("_source_period", "_source_file", "_ingestion_id", "_loaded_at").agg(F.count(F.lit(1)).alias("n"))
    load = F.to_json(F.struct("_source_file", "_ingestion_id", F.unix_micros("_loaded_at").alias("at"), "n"))
    months = loads.groupBy("_source_period").agg(F.md5(F.array_join(F.sort_array(F.collect_list(load)), "\n")).alias("version"))
    return {r["_source_period"]: r["version"] for r in months.collect() if r["_source_period"] is not None}


def _latest(build, target: str, column: str) -> Versions:
    entries = ledger(build).where(F.col("target") == target)
    newest = entries.groupBy("source_period").agg(F.max_by(column, "entry").alias("version"))
    return {r["source_period"]: r["version"] for r in newest.collect()}


def source_versions(build, source: str | None) -> Versions:
    """Versions of the months of a stored table, or of ``build.bronze``."""
    return _latest(build, source, "own_version") if source else build.bronze_versions


def due_periods(build, target: str, source: Versions) -> list[dt.date]:
    """Months of ``source`` that ``target`` has not taken as they are now, those gone from it included."""
    taken = _latest(build, target, "source_version")
    return sorted(p for p in source.keys() | taken.keys() if p not in taken or source.get(p) != taken[p])


def record_taken(build, target: str, source: Versions, periods: Sequence[dt.date]) -> None:
    """Note that ``target`` now holds ``periods`` as they are in ``source``."""
    if periods:
        entry = (ledger(build).agg(F.max("entry")).first()[0] or 0) + 1
        rows = [(target, p, source.get(p), uuid.uuid4().hex, build.run_at, entry) for p in periods]
        build.store.append(LEDGER, build.spark.createDataFrame(build.spark.sparkContext.parallelize(rows, 1), LEDGER_SCHEMA))


def write_all(build, target: str, rows: DataFrame, source: str | None, cluster_by: Sequence[str] = (),
              gathered: bool = False) -> DataFrame:
    """Write a table that has taken nothing yet, with every month of its source."""
    versions = source_versions(build, source)
    build.store.replace_periods(target, rows, "source_period", versions, cluster_by, gathered)
    record_taken(build, target, versions, sorted(versions))
    return build.store.read(target, rows.columns, rows.schema)


def _refresh_rows(build, valid: str, rejected: str, classify, silver, quarantine, gathered: bool = False) -> list[dt.date]:
    """Refresh the tables of valid and rejected rows; returns the months of either.

    ``gathered`` tells that ``classify`` leaves the rows month by month.
    """
    source = source_versions(build, None)
    due = {name: due_periods(build, name, source) for name in (valid, rejected)}
    periods = sorted({p for months in due.values() for p in months})
    if not periods:
        return []
    classified = build.store.stage(f"classified_{build.run_at:%Y%m%dT%H%M%S%f}",
                                   classify(build.bronze.where(F.col("_source_period").isin(periods))))
    for name, rows in ((valid, silver(classified, build.run_at)), (rejected, quarantine(classified, build.run_at))):
        if due[name]:
            build.store.replace_periods(name, rows.where(F.col("source_period").isin(due[name])), "source_period", due[name],
                                        gathered=gathered and name == valid)
            record_taken(build, name, source, due[name])
    return periods


def _refresh_fact(build, fact: str, silver: str, columns: list[str], plans, cluster_by: list[str]) -> list[dt.date]:
    """Refresh the fact from the silver months replaced since it last took them."""
    source = source_versions(build, silver)
    periods = due_periods(build, fact, source)
    if periods:
        rows = build.store.read(silver, columns).where(F.col("source_period").isin(periods))
        build.store.replace_periods(fact, plans.fact(rows, build.run_at), "source_period", periods, cluster_by, gathered=True)
        record_taken(build, fact, source, periods)
    return periods


def refresh_incident_rows(build) -> list[dt.date]:
    return _refresh_rows(build, "silver_emergencias", "emergencias_rechazadas", lambda rows: inc.classify(rows, build.services), inc.silver, inc.quarantine)


def refresh_incident_fact(build) -> list[dt.date]:
    return _refresh_fact(build, "fct_emergencias", "silver_emergencias", inc.SILVER_COLUMNS, inc, ["fecha_key"])


def refresh_trip_rows(build) -> list[dt.date]:
    return _refresh_rows(build, "silver_trips", "rejected_trips",
                         lambda rows: tr.outcomes(rows, build.codes, build.zones, build.limits), tr.silver, tr.quarantine, gathered=True)


def refresh_trip_fact(build) -> list[dt.date]:
    return _refresh_fact(build, "fact_trips", "silver_trips", tr.SILVER_COLUMNS, tr, ["pickup_date_key"])


def refresh_incidents(build) -> list[dt.date]:
    """Refresh silver, quarantine and fact of ``build.store`` from ``build.bronze``."""
    return sorted(set(refresh_incident_rows(build)) | set(refresh_incident_fact(build)))


def refresh_trips(build) -> list[dt.date]:
    """Refresh silver, quarantine and fact of ``build.store`` from ``build.bronze``."""
    return sorted(set(refresh_trip_rows(build)) | set(refresh_trip_fact(build)))


def refresh_report(build, tables: Sequence[str]) -> DataFrame:
    """Rows of each month of ``build.bronze`` in each of ``tables``, and whether this build's run replaced the month."""
    months = build.bronze.select(F.col("_source_period").alias("source_period")).distinct()
    names = F.explode(F.array(*[F.lit(t) for t in tables])).alias("table_name")
    counts = None
    for table in tables:
        rows = build.store.read(table, ["source_period"]).groupBy("source_period").agg(F.count(F.lit(1)).alias("row_count"))
        rows = rows.withColumn("table_name", F.lit(table))
        counts = rows if counts is None else counts.unionByName(rows)
    written = ledger(build).where(F.col("run_at") == F.lit(build.run_at)).select(
        F.col("target").alias("table_name"), "source_period", F.lit(True).alias("rewritten")).distinct()
    keys = ["table_name", "source_period"]
    return months.select(names, "source_period").join(counts, keys, "left").join(written, keys, "left").select(
        *keys, F.coalesce("row_count", F.lit(0)).alias("row_count"), F.coalesce("rewritten", F.lit(False)).alias("rewritten"))
