"""Physical plans: no Python evaluation, partial aggregation before shuffles, pruned period reads."""

import datetime as dt
import threading

import pytest
from pyspark.sql import functions as F

from tidemark.plans import incidents as inc
from tidemark.plans import trips as tr
from tidemark.plans.incident_jobs import IncidentBuild
from tidemark.plans.trip_jobs import TripBuild
from tidemark.session import at_once

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_classifications_run_in_the_jvm(spark, sf001):
    t = TripBuild(spark, sf001)
    i = IncidentBuild(spark, sf001)
    for df in (tr.outcomes(t.bronze, t.codes, t.zones), inc.classify(i.bronze, i.services)):
        text = plan(df)
        assert not any(node in text for node in PYTHON_NODES)


def test_trip_copies_are_counted_before_the_shuffle(spark, sf001):
    t = TripBuild(spark, sf001)
    text = plan(tr.outcomes(t.bronze, t.codes, t.zones))
    assert "partial_count" in text and "SortAggregate" not in text


def test_panel_counts_events_with_partial_aggregates(spark, sf001):
    b = IncidentBuild(spark, sf001)
    text = plan(b.build_panel())
    assert "partial_sum" in text and not any(node in text for node in PYTHON_NODES)


def test_period_reads_prune_partitions(spark, sf001):
    b = TripBuild(spark, sf001)
    b.silver
    df = b.store.read("silver_trips").where(F.col("source_period") == F.lit(dt.date(2025, 3, 1)))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(source_period" in text and "2025-03-01" in text
    assert {r[0] for r in df.select("source_period").distinct().collect()} == {dt.date(2025, 3, 1)}


def test_independent_steps_overlap_and_errors_wait_for_the_others(spark):
    both, ended = threading.Barrier(2, timeout=30), []

    def fails():
        both.wait()
        raise ValueError("made up for the test")

    def counts():
        both.wait()
        ended.append(spark.range(5).count())

    with pytest.raises(ValueError):
        at_once(spark, fails, counts)
    assert ended == [5]
