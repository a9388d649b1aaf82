"""Trip analyses against pandas over the same fact."""

import pandas as pd
import pytest

from tidemark.plans import trips as tr
from tidemark.plans.trip_jobs import TripBuild


@pytest.fixture(scope="module")
def build(spark, sf001):
    return TripBuild(spark, sf001)


@pytest.fixture(scope="module")
def fact(build):
    return build.fact.toPandas()


def test_daily_calendar(build, fact):
    got = tr.daily_calendar(build.fact, build.dates).toPandas().set_index("date_key")
    assert len(got) == 1126 and got.loc[20250101, ["month_name", "day_name", "day_of_week", "week_of_year"]].tolist() == ["Enero", "Miércoles", 3, 1]
    for column, key in (("pickups", "pickup_date_key"), ("dropoffs", "dropoff_date_key")):
        assert got[column].equals(fact[key].value_counts().reindex(got.index, fill_value=0).astype("int64").rename(column))
    revenue = fact.dropna(subset="total_amount").groupby("pickup_date_key").total_amount.sum()
    assert all(got.revenue[k] == v for k, v in revenue.items()) and got.revenue.sum() == revenue.sum()


def test_hour_profile(build, fact):
    got = tr.hour_profile(build.fact, build.hours).toPandas().set_index("hour_key").sort_index()
    days = pd.date_range(fact.pickup_datetime.min().normalize(), fact.pickup_datetime.max().normalize())
    weekend = fact.pickup_datetime.dt.dayofweek >= 5
    for name, trips, n in (("weekday", fact[~weekend], (days.dayofweek < 5).sum()), ("weekend", fact[weekend], (days.dayofweek >= 5).sum())):
        counts = trips.pickup_hour_key.value_counts().reindex(range(24), fill_value=0)
        assert got[f"{name}_trips"].tolist() == counts.tolist()
        assert got[f"{name}_mean"].tolist() == pytest.approx((counts / n).tolist(), rel=1e-15)
    assert got.is_rush_hour.sum() == 7 and got.day_part[5] == "Madrugada"


def test_flows_zones_and_tips(build, fact):
    borough = build.locations.toPandas().set_index("location_id").borough
    pairs = fact.groupby([fact.pickup_location_id.map(borough), fact.dropoff_location_id.map(borough)])
    flows = tr.borough_flows(build.fact, build.locations).toPandas().set_index(["pickup_borough", "dropoff_borough"])
    assert flows.trips.to_dict() == pairs.size().to_dict()
    assert flows.revenue.astype(float).to_dict() == pytest.approx(pairs.total_amount.apply(lambda x: float(x.dropna().sum())).to_dict())
    demand = tr.zone_hour_demand(build.fact, build.locations, build.hours).toPandas().set_index(["pickup_location_id", "hour_of_day"])
    assert demand.trips.to_dict() == fact.groupby(["pickup_location_id", "pickup_hour_key"]).size().to_dict()
    tips = tr.tip_share_by_payment(build.fact, build.codes).toPandas().set_index("payment_type_id")
    sums = fact.assign(fare=fact.fare_amount.astype(float), tip=fact.tip_amount.astype(float)).groupby("payment_type_id")[["fare", "tip"]].sum()
    assert tips.tip_share.dropna().to_dict() == pytest.approx((sums.tip / sums.fare)[sums.fare != 0].to_dict())


def test_every_key_of_the_fact_has_a_dimension_row(build):
    assert {r["orphans"] for r in build.fact_relationships().collect()} == {0}
    assert {r["table_name"]: r["failures"] for r in build.gold_tests().where("test_name = 'loaded_once'").collect()} == {"trip_records": 1}
    for name in ("dim_vendor", "dim_payment_type", "dim_rate_code"):
        assert build.store.read(name).count() > 0


def test_wide_table_keeps_every_trip(build, fact):
    wide = build.wide.toPandas().set_index("trip_key").sort_index()
    own = fact.set_index("trip_key").sort_index()
    assert wide.index.equals(own.index) and wide.columns.tolist() == tr.WIDE_COLUMNS[1:]
    assert wide.groupby("source_period").total_amount.sum().equals(own.groupby("source_period").total_amount.sum())
    assert (pd.to_datetime(wide.pickup_date) == own.pickup_datetime.dt.normalize()).all()
    assert (pd.to_datetime(wide.dropoff_date) == own.dropoff_datetime.dt.normalize()).all()
    assert (wide.pickup_is_weekend == (own.pickup_datetime.dt.dayofweek >= 5)).all()
    zones = build.locations.toPandas().set_index("location_id")
    for end in ("pickup", "dropoff"):
        for column in ("borough", "zone_name", "is_airport"):
            expected = own[f"{end}_location_id"].map(zones[column])
            assert wide[f"{end}_{column}"].fillna("none").tolist() == expected.fillna("none").tolist()
    names = build.codes.toPandas().set_index(["code_set", "code"])["name"]
    for code_set, key in (("vendor", "vendor_id"), ("payment_type", "payment_type_id"), ("rate_code", "rate_code_id")):
        assert wide[f"{code_set}_name"].tolist() == own[key].map(names[code_set]).tolist()
    assert (wide.is_paid_trip == own.payment_type_id.isin([1, 2])).all()


def test_attributes_neither_drop_nor_repeat_rows(spark):
    trips = spark.createDataFrame([(1, 7), (2, 8), (3, None)], "trip int, zone int")
    zones = spark.createDataFrame([(7, "b"), (7, "a"), (None, "c")], "id int, name string")
    got = tr.with_attributes(trips, "zone", zones, "id", {"name": "zone_name"})
    assert sorted((r["trip"], r["zone_name"]) for r in got.collect()) == [(1, "a"), (2, None), (3, None)]
