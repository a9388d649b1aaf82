"""Trip classification on small hand-made rows (made up for the test)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.plans import trips as tr
from tidemark.plans.trip_loads import DECLARED

P = dt.date(2025, 1, 1)
LOADED = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
BASE = dict(VendorID=1, tpep_pickup_datetime=dt.datetime(2025, 1, 10, 8, 0), tpep_dropoff_datetime=dt.datetime(2025, 1, 10, 8, 30),
            passenger_count=1, trip_distance=3.0, RatecodeID=1, store_and_fwd_flag="N", PULocationID=10,
            DOLocationID=11, payment_type=1, fare_amount=15.0, extra=0.0, mta_tax=0.5, tip_amount=1.0,
            tolls_amount=0.0, improvement_surcharge=1.0, total_amount=20.0, congestion_surcharge=2.5,
            airport_fee=0.0, cbd_congestion_fee=None, request_source=None)


@pytest.fixture(scope="module")
def catalogues(spark):
    codes = spark.createDataFrame(
        [("vendor", c, "v") for c in (-1, 1, 2)] + [("rate_code", c, "r") for c in (1, 2, 99)]
        + [("payment_type", c, "p") for c in (0, 1, 2, 5)], "code_set string, code int, name string")
    zones = spark.createDataFrame([(i, "B", f"Z{i}", "S") for i in (10, 11, 264, 265)],
                                  "LocationID int, Borough string, Zone string, service_zone string")
    return codes, zones


def classify(spark, catalogues, rows):
    full = []
    for i, r in enumerate(rows):
        row = {**BASE, **r}
        full.append(tuple(row[f.name] for f in DECLARED.fields) + (
            r.get("_file", "stage/cab/cab_trips_2025-01.parquet"), r.get("_period", P), r.get("_loaded", LOADED),
            "ing-1"))
    schema = DECLARED.simpleString()[7:-1] + ",_source_file string,_source_period date,_loaded_at timestamp,_ingestion_id string"
    raw = spark.createDataFrame(full, schema)
    codes, zones = catalogues
    return tr.classified(tr.outcomes(tr.bronze_view(raw), codes, zones)).collect()


@pytest.mark.parametrize("change, reason", [
    ({}, None),
    ({"tpep_dropoff_datetime": None}, "missing_timestamp"),
    ({"tpep_pickup_datetime": dt.datetime(2024, 12, 31, 23, 50), "fare_amount": -5.0}, "pickup_outside_file_period"),
    ({"tpep_pickup_datetime": dt.datetime(2025, 1, 31, 23, 50), "tpep_dropoff_datetime": dt.datetime(2025, 2, 1, 0, 10)}, None),
    ({"tpep_dropoff_datetime": dt.datetime(2025, 1, 10, 7, 59, 59)}, "negative_duration"),
    ({"tpep_dropoff_datetime": dt.datetime(2025, 1, 10, 8, 0)}, None),
    ({"tpep_dropoff_datetime": dt.datetime(2025, 1, 11, 8, 0)}, None),
    ({"tpep_dropoff_datetime": dt.datetime(2025, 1, 11, 8, 0, 1)}, "duration_too_long"),
    ({"trip_distance": 0.0}, None),
    ({"trip_distance": 500.004}, None),
    ({"trip_distance": 500.01}, "invalid_distance"),
    ({"trip_distance": -0.01}, "invalid_distance"),
    ({"fare_amount": -0.004}, None),
    ({"fare_amount": -0.01}, "negative_amount"),
    ({"total_amount": 1000.0}, None),
    ({"total_amount": 1000.01}, "amount_outlier"),
    ({"total_amount": None}, None),
])
def test_first_failing_rule(spark, catalogues, change, reason):
    [row] = classify(spark, catalogues, [change])
    assert row["rejection_reason"] == reason


def test_standardised_values(spark, catalogues):
    [row] = classify(spark, catalogues, [{"VendorID": 3, "RatecodeID": None, "payment_type": 9, "PULocationID": 999,
                                          "store_and_fwd_flag": " y ", "airport_fee": None, "request_source": "  "}])
    assert (row["vendor_id"], row["rate_code_id"], row["payment_type_id"], row["pickup_location_id"]) == (-1, 99, 5, 264)
    assert row["is_store_and_forward"] is True
    assert str(row["airport_fee_amount"]) == "0.00" and row["request_source"] == "NOT_REPORTED"
    assert str(row["trip_duration_minutes"]) == "30.00" and row["source_file"] == "cab_trips_2025-01.parquet"
    [odd] = classify(spark, catalogues, [{"store_and_fwd_flag": "?", "passenger_count": 7}])
    assert odd["is_store_and_forward"] is None and odd["passenger_count"] is None


def test_copies_keep_one_newest_row(spark, catalogues):
    older = LOADED - dt.timedelta(days=3)
    rows = classify(spark, catalogues, [{}, {}, {}, {"_loaded": older}])
    reasons = sorted((r["rejection_reason"] or "", r["bronze_loaded_at"]) for r in rows)
    assert [r for r, _ in reasons].count("") == 1 and [r for r, _ in reasons].count("duplicate") == 3
    keeper = [t for r, t in reasons if r == ""][0]
    assert keeper.replace(tzinfo=None) == LOADED.replace(tzinfo=None) or keeper == LOADED


def test_copies_of_an_invalid_trip_keep_its_reason(spark, catalogues):
    rows = classify(spark, catalogues, [{"fare_amount": -5.0}, {"fare_amount": -5.0}])
    assert [r["rejection_reason"] for r in rows] == ["negative_amount", "negative_amount"]


def test_passenger_codes_outside_range_make_copies(spark, catalogues):
    rows = classify(spark, catalogues, [{"passenger_count": 0}, {"passenger_count": 7}])
    assert sorted(r["rejection_reason"] or "" for r in rows) == ["", "duplicate"]


def test_key_tells_null_from_text(spark, catalogues):
    rows = classify(spark, catalogues, [{"request_source": None}, {"request_source": "NOT_REPORTED"},
                                        {"passenger_count": None}, {"passenger_count": 1}])
    keys = {r["trip_key"] for r in rows}
    assert len(keys) == 2  # a blank source and the default label standardise alike; NULL passengers do not


def test_a_trip_moves_once_and_frequent_copies_are_counted_first(spark, catalogues):
    """Rows cross one shuffle; copies that fill a task's share arrive as counts, whatever slot sizes are."""
    codes, zones = catalogues
    schema = DECLARED.simpleString()[7:-1] + ",_source_file string,_source_period date,_loaded_at timestamp,_ingestion_id string"
    row = tuple(BASE[f.name] for f in DECLARED.fields) + ("stage/cab/cab_trips_2025-01.parquet", P, LOADED, "ing-1")
    one = spark.createDataFrame([row], schema)
    number = F.col("id").cast("double")
    copies = one.crossJoin(spark.range(4000)).drop("id")
    others = one.crossJoin(spark.range(500)).withColumn("fare_amount", number).drop("id")
    older = others.withColumn("_loaded_at", F.lit(LOADED - dt.timedelta(days=3))).withColumn("_ingestion_id", F.lit("ing-0"))
    next_month = others.withColumn("_source_period", F.lit(dt.date(2025, 2, 1)))
    bronze = tr.bronze_view(copies.unionByName(others).unionByName(older).unionByName(next_month))
    trips = tr.outcomes(bronze, codes, zones, slot_rows=1000)
    text = trips._jdf.queryExecution().executedPlan().toString()
    assert text.count("REPARTITION_BY_NUM") == 1 and text.count("Exchange hashpartitioning(vendor_id") == 1
    found = {(str(r[0]), r[1]): r[2] for r in trips.groupBy("source_period", "rejection_reason").agg(F.sum("copies")).collect()}
    # The fare of 15 is also the fare of the 4000 copies.
    assert found == {("2025-01-01", None): 500, ("2025-01-01", "duplicate"): 4500, ("2025-02-01", "pickup_outside_file_period"): 500}
    assert trips.where("copies > 100").count() >= 1
