"""Trip jobs against answers worked out in pandas from the raw tables."""

import numpy as np
import pandas as pd
import pytest

from tidemark.plans import trip_jobs


@pytest.fixture(scope="module")
def classified(spark, sf001):
    return trip_jobs.trip_classify_job(spark, sf001).toPandas()


def first_broken_rule(raw):
    pickup, dropoff = pd.to_datetime(raw.tpep_pickup_datetime), pd.to_datetime(raw.tpep_dropoff_datetime)
    minutes = (dropoff - pickup).dt.total_seconds() / 60
    month = pd.to_datetime(raw._source_period).dt.to_period("M")
    rules = {
        "missing_timestamp": pickup.isna() | dropoff.isna(),
        "pickup_outside_file_period": pickup.dt.to_period("M") != month,
        "negative_duration": minutes < 0,
        "duration_too_long": minutes > 1440,
        "invalid_distance": (raw.trip_distance.round(2) < 0) | (raw.trip_distance.round(2) > 500),
        "negative_amount": (raw.fare_amount.round(2) < 0) | (raw.total_amount.round(2) < 0),
        "amount_outlier": raw.total_amount.round(2) > 1000,
    }
    return pd.Series(np.select(list(rules.values()), list(rules), "none"), raw.index)


def test_rows_break_the_rules_they_should(spark, sf001, classified):
    raw = spark.read.parquet(f"{sf001}/trip_records.parquet").toPandas()
    expected = first_broken_rule(raw).value_counts()
    got = classified.rejection_reason.fillna("none").replace("duplicate", "none").value_counts()
    assert got.to_dict() == expected.to_dict()


def test_one_row_of_each_group_of_copies_is_no_duplicate(classified):
    groups = classified.groupby(["source_period", "trip_key"]).rejection_reason
    spare = groups.apply(lambda r: (r != "duplicate").sum() if (r.isna() | (r == "duplicate")).all() else 1)
    assert (spare == 1).all()


def test_monthly_means_are_exact(spark, sf001, classified):
    valid = classified[classified.rejection_reason.isna()]
    got = trip_jobs.trip_monthly_kpis_job(spark, sf001).toPandas().set_index("source_period")
    for month, trips in valid.groupby("source_period"):
        distances = trips.trip_distance_miles.dropna()
        assert got.loc[month, "trips"] == len(trips)
        assert got.loc[month, "avg_distance_miles"] == pytest.approx(float(distances.sum()) / len(distances), rel=1e-12)
