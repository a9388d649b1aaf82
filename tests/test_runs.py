"""Run-level behaviour: failures that must stop a run, and re-runs that must write nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tidemark.plans.incident_jobs import IncidentBuild
from tidemark.plans.incremental import refresh_incidents
from tidemark.plans.trip_loads import NothingPublished, trip_load_plan_job
from tidemark.session import new_run_folder
from tidemark.sources.store import Store
from tidemark.sources.tables import TableFolder


def test_plan_fails_when_nothing_is_published(spark, sf001):
    with pytest.raises(NothingPublished):
        trip_load_plan_job(spark, sf001, start="2030-01", end="2030-03")


def test_plan_forced_loads_every_published_file(spark, sf001):
    plan = trip_load_plan_job(spark, sf001, force=True)
    assert plan.where("status = 'skipped_unchanged'").count() == 0
    assert plan.where("status = 'loaded'").count() == plan.where("source_file IS NOT NULL").count()


def test_refresh_touches_only_new_months_and_then_nothing(spark, sf001):
    bronze = TableFolder(spark, sf001).read("incident_bronze")
    mark = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    store = Store(spark, new_run_folder(spark, "refresh-test"))
    early = IncidentBuild(spark, sf001, bronze=bronze.where(F.col("_loaded_at") <= F.lit(mark)), store=store,
                          run_at=dt.datetime(2025, 6, 1, 1, tzinfo=dt.timezone.utc))
    early.silver, early.quarantine, early.fact
    old_stamps = {r[0] for r in store.read("silver_emergencias").select("source_period").where(
        F.col("silver_processed_at") == F.lit(early.run_at)).distinct().collect()}
    refreshed = refresh_incidents(IncidentBuild(spark, sf001, bronze=bronze, store=store))
    expected = {r[0] for r in bronze.groupBy("_source_period").agg(F.max("_loaded_at").alias("m")).where(
        F.col("m") > F.lit(mark)).collect()}
    assert set(refreshed) == expected and expected
    kept = {r[0] for r in store.read("silver_emergencias").where(
        F.col("silver_processed_at") == F.lit(early.run_at)).select("source_period").distinct().collect()}
    assert kept == old_stamps - expected
    assert refresh_incidents(IncidentBuild(spark, sf001, bronze=bronze, store=store)) == []


def test_second_run_on_a_store_rewrites_no_month(spark, sf001):
    store = Store(spark, new_run_folder(spark, "rerun-test"))
    first = IncidentBuild(spark, sf001, store=store, run_at=dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc))
    first.run()
    assert first.refreshed_periods is None
    second = IncidentBuild(spark, sf001, store=store, run_at=dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc))
    counts = {r["table_name"]: r["row_count"] for r in second.run().collect()}
    assert second.refreshed_periods == []
    stamps = {r[0] for r in store.read("silver_emergencias").select("silver_processed_at").distinct().collect()}
    assert [s.replace(tzinfo=None) for s in stamps] == [dt.datetime(2026, 1, 1)]
    assert counts["silver_emergencias"] == first.silver.count()


def test_a_crash_before_the_fact_is_made_good(spark, sf001, monkeypatch):
    from tidemark.plans import incremental

    bronze = TableFolder(spark, sf001).read("incident_bronze")
    mark = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    store = Store(spark, new_run_folder(spark, "crash-test"))
    early = IncidentBuild(spark, sf001, bronze=bronze.where(F.col("_loaded_at") <= F.lit(mark)), store=store)
    early.silver, early.quarantine, early.fact
    with monkeypatch.context() as broken:
        broken.setattr(incremental.inc, "fact", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh_incidents(IncidentBuild(spark, sf001, bronze=bronze, store=store))
    assert store.read("fct_emergencias").count() < store.read("silver_emergencias").count()
    refresh_incidents(IncidentBuild(spark, sf001, bronze=bronze, store=store))
    assert store.read("fct_emergencias").count() == store.read("silver_emergencias").count()


def test_a_table_without_rows_can_be_read_back(spark):
    store = Store(spark, new_run_folder(spark, "empty-test"))
    empty = spark.createDataFrame([], "month date, n int")
    store.replace_periods("nothing", empty, "month")
    assert store.read("nothing").count() == 0 and set(store.read("nothing").columns) == {"month", "n"}


def test_a_small_month_is_written_as_one_file(spark):
    store = Store(spark, new_run_folder(spark, "files-test"))
    rows = spark.range(0, 1000, 1, 8).selectExpr("add_months(date'2025-01-01', cast(id % 3 as int)) AS month", "id")
    store.replace_periods("spread", rows, "month", cluster_by=["id"])
    written = store.read("spread")
    assert written.count() == 1000
    assert written.select("month", F.input_file_name()).distinct().count() == 3
