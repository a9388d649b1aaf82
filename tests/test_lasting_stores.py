"""Runs on a store that lasts: emptied months, interrupted moves, unchanged and refused files, planted faults. All rows are made up or cut for the tests."""

import datetime as dt
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tidemark.operators.periods import reconcile
from tidemark.plans import incident_jobs
from tidemark.plans.incident_jobs import IncidentBuild
from tidemark.plans.incremental import refresh_incidents
from tidemark.plans.trip_jobs import fact_matches_silver
from tidemark.plans.trip_loads import DECLARED, LOAD_LOG, TripFileLoader
from tidemark.session import new_run_folder
from tidemark.sources import store as st
from tidemark.sources.catalogues import read_catalogue, write_catalogue
from tidemark.sources.tables import TableFolder

JAN, FEB = dt.date(2025, 1, 1), dt.date(2025, 2, 1)


@pytest.fixture
def store(spark):
    return st.Store(spark, new_run_folder(spark, "store-test"))


def test_a_month_emptied_at_the_source_is_emptied_downstream(spark, data_root, store):
    folder = str(data_root / "sf0.001")
    bronze = TableFolder(spark, folder).read("incident_bronze")
    refresh_incidents(IncidentBuild(spark, folder, bronze=bronze, store=store))
    assert not store.read("fct_emergencias").where(F.col("source_period") == F.lit(JAN)).isEmpty()
    rest = bronze.where(F.col("_source_period") != F.lit(JAN))
    assert refresh_incidents(IncidentBuild(spark, folder, bronze=rest, store=store)) == [JAN]
    for table in ("silver_emergencias", "emergencias_rechazadas", "fct_emergencias"):
        assert store.read(table).where(F.col("source_period") == F.lit(JAN)).isEmpty()
    assert refresh_incidents(IncidentBuild(spark, folder, bronze=rest, store=store)) == []


def test_an_interrupted_move_loses_no_row_of_another_file(spark, store, monkeypatch):
    def rows(*values):
        return spark.createDataFrame(values, "file string, month date, n int")

    st.merge_files(store, "t", rows(("a", JAN, 1), ("c", FEB, 3)), "file", "month", ["a", "c"])
    whole = st.Store.replace_periods

    def dies_halfway(self, name, df, period, periods=None, cluster_by=()):
        whole(self, name, df.where("false"), period, periods)
        raise InterruptedError

    with monkeypatch.context() as broken:
        broken.setattr(st.Store, "replace_periods", dies_halfway)
        with pytest.raises(InterruptedError):
            st.merge_files(store, "t", rows(("b", JAN, 2)), "file", "month", ["b"])
    assert store.read("t").where("file = 'a'").isEmpty()
    st.merge_files(store, "t", rows(("b", JAN, 4)), "file", "month", ["b"])
    assert {(r["file"], r["n"]) for r in store.read("t").collect()} == {("a", 1), ("b", 4), ("c", 3)}


def test_only_new_and_changed_files_are_loaded(spark, store):
    files = {f"trips_2025-0{k}.parquet": f"{store.root}/in/{k}" for k in (1, 2, 3)}
    for path in files.values():
        spark.createDataFrame([(1,)], "VendorID long").write.parquet(path)
    assert DECLARED["VendorID"]

    def load(*tags):
        versions = spark.createDataFrame(list(zip(files, tags)), "source_file string, etag string")
        return [int(n[12:13]) for n in TripFileLoader(spark, store).load_changed(files, versions)]

    assert load("x", None, "") == [1, 2, 3]
    assert load("x", None, "") == [2, 3]
    assert load("y", "z", "w") == [1, 2, 3]
    assert load("y", "z", "w") == []
    assert store.read(LOAD_LOG).count() == 8


def test_catalogue_values_come_back_unchanged(spark, store):
    schema = "code string, name string, n int, day date"
    rows = [("007", " outer ", 1, JAN), (None, None, None, None), ("", "N/A", -1, FEB), ('say "hi"', "a,b;c", 0, None), ("ñ\nline", "\\", 5, JAN)]
    write_catalogue(spark.createDataFrame(rows, schema).coalesce(1), store.path("c.csv"))
    got = read_catalogue(spark, store.path("c.csv"), schema).collect()
    assert sorted(map(str, got)) == sorted(map(str, spark.createDataFrame(rows, schema).collect()))
    with pytest.raises(ValueError):
        write_catalogue(spark.createDataFrame([("\\N",)], "code string"), store.path("d.csv"))


def test_assertions_find_planted_faults(spark):
    two, three = spark.range(2), spark.range(3)
    for compare in (fact_matches_silver, incident_jobs.fact_matches_silver):
        assert compare(SimpleNamespace(silver=three, fact=two)).count() == 1
        assert compare(SimpleNamespace(silver=two, fact=two)).count() == 0
    fact = spark.createDataFrame([("k1", "010150", "0101", JAN, JAN), ("k2", "020150", "0101", FEB, JAN)],
                                 "emergencia_key string, parroquia_codigo string, canton_codigo string, fecha date, source_period date")
    assert [r[0] for r in incident_jobs.date_outside_period(fact).collect()] == ["k2"]
    assert [r[0] for r in incident_jobs.parish_canton_mismatch(fact).collect()] == ["k2"]
    months = [spark.createDataFrame([(m,) for m in ms], "month date") for ms in ([JAN, JAN, FEB], [JAN, FEB], [FEB])]
    assert [tuple(r) for r in reconcile("month", *months).orderBy("month").collect()] == [(JAN, 2, 1, 0), (FEB, 1, 1, 1)]
