"""Cab-trip tables, built as DataFrame transformations.

Raw trips are exposed as bronze (source columns plus lineage). ``classify``
standardises every row (catalogue codes, rounded money, flags, durations),
gives it a content key and names the first rule it breaks. The last rule,
``duplicate``, keeps the newest-loaded row of each (month, content key).

De-duplication moves each trip once: copies of a trip meet in a slot, a share of
one month of bounded size, where the newest load is chosen. Slots leave the rows
month by month, so the tables built from them are written without moving them
again. A group of identical rows may be a large share of the table: such rows
are first collapsed into counts with a map-side partial aggregate, and they are
expanded back in bounded chunks. No task ever sorts or holds all copies of one key.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import date_key, day_name_es, iso_weekday, month_name_es, month_start, seconds_between
from tidemark.functions.keys import content_key
from tidemark.functions.numbers import flag_to_bool, null_outside, round2, to_money
from tidemark.functions.text import base_name, default_if_blank
from tidemark.operators.copies import expand_copies, split_frequent
from tidemark.operators.grid import day_spine, spine_between
from tidemark.operators.lookup import conform_code
from tidemark.operators.rules import first_failing
from tidemark.operators.slots import SLOT_ROWS, into_slots

SOURCE_COLUMNS = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
    "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount", "extra",
    "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge",
    "airport_fee", "cbd_congestion_fee", "request_source",
]
LINEAGE_COLUMNS = ["_source_file", "_source_period", "_loaded_at", "_ingestion_id"]

# (raw column, standardised amount column, default applied before rounding)
AMOUNTS = [
    ("fare_amount", "fare_amount", None), ("extra", "extra_amount", None), ("mta_tax", "mta_tax_amount", None),
    ("tip_amount", "tip_amount", None), ("tolls_amount", "tolls_amount", None),
    ("improvement_surcharge", "improvement_surcharge_amount", None),
    ("congestion_surcharge", "congestion_surcharge_amount", 0.0), ("airport_fee", "airport_fee_amount", 0.0),
    ("cbd_congestion_fee", "cbd_congestion_fee_amount", 0.0), ("total_amount", "total_amount", None),
]
AMOUNT_COLUMNS = [a for _, a, _ in AMOUNTS]

# The standardised attributes that define a trip's content key.
KEY_ATTRIBUTES = [
    "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance_miles", "rate_code_id",
    "is_store_and_forward", "pickup_location_id", "dropoff_location_id", "payment_type_id", *AMOUNT_COLUMNS,
    "request_source",
]

CLASSIFIED_COLUMNS = [
    "trip_key", "vendor_id", "pickup_datetime", "dropoff_datetime", "trip_duration_minutes", "passenger_count",
    "trip_distance_miles", "rate_code_id", "is_store_and_forward", "pickup_location_id", "dropoff_location_id",
    "payment_type_id", *AMOUNT_COLUMNS, "request_source", "source_file", "source_period", "bronze_loaded_at",
    "rejection_reason",
]
SILVER_COLUMNS = [c for c in CLASSIFIED_COLUMNS if c != "rejection_reason"] + ["silver_processed_at"]
QUARANTINE_COLUMNS = [
    "trip_key", "rejection_reason", "vendor_id", "pickup_datetime", "dropoff_datetime", "trip_distance_miles",
    "fare_amount", "total_amount", "source_file", "source_period", "bronze_loaded_at", "silver_processed_at",
]
FACT_COLUMNS = [
    "trip_key", "pickup_date_key", "dropoff_date_key", "pickup_hour_key", "pickup_location_id",
    "dropoff_location_id", "vendor_id", "payment_type_id", "rate_code_id", "pickup_datetime", "dropoff_datetime",
    "is_store_and_forward", "request_source", "source_period", "passenger_count", "trip_distance_miles",
    "trip_duration_minutes", *AMOUNT_COLUMNS, "silver_processed_at", "gold_processed_at",
]
REJECTION_REASONS = [
    "missing_timestamp", "pickup_outside_file_period", "negative_duration", "duration_too_long",
    "invalid_distance", "negative_amount", "amount_outlier", "duplicate",
]

# Unknown members of the code catalogues.
UNKNOWN_VENDOR, UNKNOWN_RATE, UNKNOWN_PAYMENT, UNKNOWN_ZONE = -1, 99, 5, 264


@dataclass(frozen=True)
class TripLimits:
    max_hours: float = 24
    max_miles: float = 500
    max_total: float = 1000
    max_passengers: int = 6
    calendar_start: dt.date = dt.date(2024, 12, 1)
    calendar_end: dt.date = dt.date(2027, 12, 31)


def bronze_view(raw: DataFrame) -> DataFrame:
    """Raw rows as bronze: source columns unchanged, file path cut to its base name."""
    return raw.select(*SOURCE_COLUMNS, base_name("_source_file").alias("_source_file"), "_source_period",
                      "_loaded_at", "_ingestion_id")


def codes_of(trip_codes: DataFrame, code_set: str) -> DataFrame:
    return trip_codes.where(F.col("code_set") == code_set)


def standardise(bronze: DataFrame, trip_codes: DataFrame, zones: DataFrame, limits: TripLimits = TripLimits()) -> DataFrame:
    """Conformed codes, rounded amounts and flags, the duration and the reason
    from every rule except ``duplicate``."""
    df = bronze
    df = conform_code(df, "VendorID", codes_of(trip_codes, "vendor"), "code", UNKNOWN_VENDOR, "vendor_id")
    df = conform_code(df, "RatecodeID", codes_of(trip_codes, "rate_code"), "code", UNKNOWN_RATE, "rate_code_id")
    df = conform_code(df, "payment_type", codes_of(trip_codes, "payment_type"), "code", UNKNOWN_PAYMENT,
                      "payment_type_id")
    df = conform_code(df, "PULocationID", zones, "LocationID", UNKNOWN_ZONE, "pickup_location_id")
    df = conform_code(df, "DOLocationID", zones, "LocationID", UNKNOWN_ZONE, "dropoff_location_id")
    rounded = [
        round2(F.coalesce(F.col(raw), F.lit(default)) if default is not None else F.col(raw)).alias(f"_r_{out}")
        for raw, out, default in AMOUNTS
    ]
    df = df.select(
        "*",
        F.col("tpep_pickup_datetime").alias("pickup_datetime"),
        F.col("tpep_dropoff_datetime").alias("dropoff_datetime"),
        null_outside("passenger_count", 1, limits.max_passengers).alias("passenger_count_std"),
        round2("trip_distance").alias("_r_distance"),
        flag_to_bool("store_and_fwd_flag").alias("is_store_and_forward"),
        default_if_blank(F.upper(F.trim("request_source")), "NOT_REPORTED").alias("request_source_std"),
        *rounded,
        (seconds_between("tpep_pickup_datetime", "tpep_dropoff_datetime") / 60.0).alias("_minutes"),
    )
    reason = first_failing([
        ("missing_timestamp", F.col("pickup_datetime").isNull() | F.col("dropoff_datetime").isNull()),
        ("pickup_outside_file_period", month_start("pickup_datetime") != F.col("_source_period")),
        ("negative_duration", F.col("dropoff_datetime") < F.col("pickup_datetime")),
        ("duration_too_long", F.col("_minutes") > limits.max_hours * 60),
        ("invalid_distance", (F.col("_r_distance") < 0) | (F.col("_r_distance") > limits.max_miles)),
        ("negative_amount", (F.col("_r_fare_amount") < 0) | (F.col("_r_total_amount") < 0)),
        ("amount_outlier", F.col("_r_total_amount") > limits.max_total),
    ])
    return df.select(
        "vendor_id", "pickup_datetime", "dropoff_datetime",
        to_money(F.round("_minutes", 2)).alias("trip_duration_minutes"),
        F.col("passenger_count_std").alias("passenger_count"),
        to_money("_r_distance").alias("trip_distance_miles"),
        "rate_code_id", "is_store_and_forward", "pickup_location_id", "dropoff_location_id", "payment_type_id",
        *[to_money(f"_r_{a}").alias(a) for a in AMOUNT_COLUMNS],
        F.col("request_source_std").alias("request_source"),
        F.col("_source_file").alias("source_file"),
        F.col("_source_period").alias("source_period"),
        F.col("_loaded_at").alias("bronze_loaded_at"),
        reason.alias("_base_reason"),
    )


def outcomes(bronze: DataFrame, trip_codes: DataFrame, zones: DataFrame, limits: TripLimits = TripLimits(),
             slot_rows: int = SLOT_ROWS) -> DataFrame:
    """Distinct trips with their first failing rule, ``duplicate`` included, and ``copies``, the bronze rows each stands for.

    Rows with the same month and key attributes are equal in every rule input, so
    a group either fails an earlier rule as a whole or is valid; among valid rows
    the newest load keeps one row and every other copy is a ``duplicate``. A valid
    trip therefore stands for one row. The trip key follows from the attributes
    and is left to the tables built from here.
    """
    frequent, rest = split_frequent(bronze, slot_rows // 10)
    std = standardise(frequent, trip_codes, zones, limits)
    counted = std.groupBy(*std.columns).agg(F.count(F.lit(1)).alias("_copies"))
    single = standardise(rest, trip_codes, zones, limits).withColumn("_copies", F.lit(1).cast("long"))
    trips = into_slots(single.unionByName(counted), bronze, "_source_period", "source_period", KEY_ATTRIBUTES, slot_rows)
    newest_first = Window.partitionBy("_hash", "_slot", "source_period", *KEY_ATTRIBUTES).orderBy(
        F.desc("bronze_loaded_at"), F.desc("source_file"), F.asc_nulls_first("_base_reason"))
    ranked = trips.withColumn("_newest", F.row_number().over(newest_first) == 1)
    keeper = F.col("_newest") & F.col("_base_reason").isNull()
    kinds = F.array(
        F.struct(F.when(keeper, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("n"),
                 F.lit(None).cast("string").alias("reason")),
        F.struct((F.col("_copies") - F.when(keeper, 1).otherwise(0)).cast("long").alias("n"),
                 F.coalesce(F.col("_base_reason"), F.lit("duplicate")).alias("reason")),
    )
    return ranked.select("*", F.explode(kinds).alias("_o")).select(
        *[c for c in CLASSIFIED_COLUMNS if c not in ("trip_key", "rejection_reason")],
        F.col("_o.reason").alias("rejection_reason"), F.col("_o.n").alias("copies")).where(F.col("copies") > 0)


def with_key(trips: DataFrame) -> DataFrame:
    return trips.withColumn("trip_key", content_key(KEY_ATTRIBUTES))


def classified(trips: DataFrame) -> DataFrame:
    """One row per bronze row, from :func:`outcomes`."""
    return expand_copies(with_key(trips), "copies").select(*CLASSIFIED_COLUMNS)


def silver(trips: DataFrame, processed_at: dt.datetime) -> DataFrame:
    """The valid trips of :func:`outcomes`."""
    return with_key(trips.where(F.col("rejection_reason").isNull())).withColumn(
        "silver_processed_at", F.lit(processed_at)).select(*SILVER_COLUMNS)


def quarantine(trips: DataFrame, processed_at: dt.datetime) -> DataFrame:
    """Every rejected row of :func:`outcomes`, copies one by one."""
    return classified(trips.where(F.col("rejection_reason").isNotNull())).withColumn(
        "silver_processed_at", F.lit(processed_at)).select(*QUARANTINE_COLUMNS)


def fact(silver_df: DataFrame, processed_at: dt.datetime) -> DataFrame:
    """One row per silver trip: keys are computed, never joined."""
    return silver_df.select(
        "trip_key",
        date_key("pickup_datetime").alias("pickup_date_key"),
        date_key("dropoff_datetime").alias("dropoff_date_key"),
        F.hour("pickup_datetime").cast("int").alias("pickup_hour_key"),
        "pickup_location_id", "dropoff_location_id", "vendor_id", "payment_type_id", "rate_code_id",
        "pickup_datetime", "dropoff_datetime", "is_store_and_forward", "request_source", "source_period",
        "passenger_count", "trip_distance_miles", "trip_duration_minutes", *AMOUNT_COLUMNS,
        "silver_processed_at", F.lit(processed_at).alias("gold_processed_at"),
    )


# --------------------------------------------------------------------------- dimensions

def dim_date(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    days = day_spine(spark, start, end, "full_date")
    dow = iso_weekday("full_date")
    return days.select(
        date_key("full_date").alias("date_key"), "full_date",
        F.year("full_date").alias("year"), F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month"), month_name_es("full_date").alias("month_name"),
        F.date_format("full_date", "yyyy-MM").alias("year_month"), F.dayofmonth("full_date").alias("day_of_month"),
        dow.alias("day_of_week"), day_name_es("full_date").alias("day_name"),
        F.weekofyear("full_date").alias("week_of_year"), dow.isin(6, 7).alias("is_weekend"),
    )


def dim_hour(spark: SparkSession) -> DataFrame:
    h = F.col("id").cast("int")
    part = (F.when(h.between(0, 5), "Madrugada").when(h.between(6, 11), "Mañana")
            .when(h.between(12, 17), "Tarde").otherwise("Noche"))
    return spark.range(24).select(
        h.alias("hour_key"), h.alias("hour_of_day"),
        F.concat(F.lpad(h.cast("string"), 2, "0"), F.lit(":00")).alias("hour_label"),
        part.alias("day_part"), (h.between(7, 9) | h.between(16, 19)).alias("is_rush_hour"))


UNKNOWN_LABEL = "Desconocido"


def dim_location(zones: DataFrame) -> DataFrame:
    def placeholder(c: str, values: list[str]):
        return F.when(F.col(c).isNull() | F.col(c).isin(values), F.lit(UNKNOWN_LABEL)).otherwise(F.col(c))

    return zones.select(
        F.col("LocationID").cast("int").alias("location_id"),
        placeholder("Borough", ["N/A", "Unknown"]).alias("borough"),
        placeholder("Zone", ["N/A"]).alias("zone_name"),
        placeholder("service_zone", ["N/A"]).alias("service_zone"),
        F.lower("Zone").contains("airport").alias("is_airport"),
        F.col("LocationID").isin(264, 265).alias("is_unknown_or_outside_nyc"),
    )


def dim_trip_codes(trip_codes: DataFrame) -> DataFrame:
    code, code_set = F.col("code"), F.col("code_set")
    return trip_codes.select(
        "code_set", code.cast("int").alias("code"), "name",
        F.when(code_set == "payment_type", code.isin(1, 2)).alias("is_paid_trip"),
        F.when(code_set == "rate_code", code.isin(2, 3)).alias("is_airport_rate"),
    )


# --------------------------------------------------------------------------- analyses

def monthly_kpis(fact_df: DataFrame) -> DataFrame:
    agg = fact_df.groupBy("source_period").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"), F.sum("tip_amount").alias("tips"),
        (F.sum("trip_distance_miles").cast("double") / F.count("trip_distance_miles")).alias("avg_distance_miles"),
        (F.sum("trip_duration_minutes").cast("double") / F.count("trip_duration_minutes")).alias("avg_duration_minutes"),
        F.sum("fare_amount").alias("_fares"))
    return agg.select(
        "source_period", "trips", F.col("revenue").cast("decimal(20,2)"), F.col("tips").cast("decimal(20,2)"),
        "avg_distance_miles", "avg_duration_minutes",
        F.when(F.col("_fares") != 0, F.col("tips").cast("double") / F.col("_fares").cast("double")).alias("tip_share"))


def daily_calendar(fact_df: DataFrame, dates: DataFrame) -> DataFrame:
    """Every day of the calendar with its pickups, drop-offs and revenue, 0 on days without trips.

    The calendar serves both dates of a trip; trips are counted before they meet it.
    """
    pickups = fact_df.groupBy(F.col("pickup_date_key").alias("date_key")).agg(
        F.count(F.lit(1)).alias("pickups"), F.sum("total_amount").alias("revenue"))
    dropoffs = fact_df.groupBy(F.col("dropoff_date_key").alias("date_key")).agg(F.count(F.lit(1)).alias("dropoffs"))
    joined = dates.join(pickups, "date_key", "left").join(dropoffs, "date_key", "left").fillna(0, ["pickups", "dropoffs"])
    return joined.select(*dates.columns, "pickups", "dropoffs", F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"))


def hour_profile(fact_df: DataFrame, hours: DataFrame) -> DataFrame:
    """Trips per hour of day on weekdays and weekends, and their means over all such days between the first and last pickup."""
    daily = fact_df.groupBy(F.to_date("pickup_datetime").alias("day"), F.col("pickup_hour_key").alias("hour_key")).agg(
        F.count(F.lit(1)).alias("trips"))
    weekend = iso_weekday("day").isin(6, 7)
    counts = daily.groupBy("hour_key").agg(F.sum(F.when(~weekend, F.col("trips"))).alias("weekday_trips"),
                                           F.sum(F.when(weekend, F.col("trips"))).alias("weekend_trips"))
    bounds = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = spine_between(bounds, "lo", "hi", "day").agg(
        F.count_if(~weekend).alias("weekdays"), F.count_if(weekend).alias("weekend_days"))
    joined = hours.join(counts, "hour_key", "left").fillna(0, ["weekday_trips", "weekend_trips"]).crossJoin(days)
    return joined.select(*hours.columns, "weekday_trips", "weekend_trips",
                         F.try_divide(F.col("weekday_trips").cast("double"), "weekdays").alias("weekday_mean"),
                         F.try_divide(F.col("weekend_trips").cast("double"), "weekend_days").alias("weekend_mean"))


def zone_hour_demand(fact_df: DataFrame, locations: DataFrame, hours: DataFrame) -> DataFrame:
    counts = fact_df.groupBy("pickup_location_id", "pickup_hour_key").agg(F.count(F.lit(1)).alias("trips"))
    zones = locations.select(F.col("location_id").alias("pickup_location_id"), "borough", "zone_name")
    hrs = hours.select(F.col("hour_key").alias("pickup_hour_key"), "hour_of_day")
    return counts.join(zones, "pickup_location_id").join(hrs, "pickup_hour_key").select(
        "pickup_location_id", "hour_of_day", "borough", "zone_name", "trips")


def borough_flows(fact_df: DataFrame, locations: DataFrame) -> DataFrame:
    pairs = fact_df.groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"),
        F.sum("fare_amount").alias("fares"), F.count("fare_amount").alias("n_fares"))
    pu = locations.select(F.col("location_id").alias("pickup_location_id"),
                                      F.col("borough").alias("pickup_borough"))
    do = locations.select(F.col("location_id").alias("dropoff_location_id"),
                                      F.col("borough").alias("dropoff_borough"))
    by_borough = pairs.join(pu, "pickup_location_id").join(do, "dropoff_location_id").groupBy(
        "pickup_borough", "dropoff_borough").agg(
        F.sum("trips").cast("bigint").alias("trips"), F.sum("revenue").alias("revenue"),
        F.sum("fares").alias("fares"), F.sum("n_fares").alias("n_fares"))
    return by_borough.select(
        "pickup_borough", "dropoff_borough", "trips", F.col("revenue").cast("decimal(20,2)").alias("revenue"),
        (F.col("fares").cast("double") / F.col("n_fares")).alias("avg_fare"))


def tip_share_by_payment(fact_df: DataFrame, codes: DataFrame) -> DataFrame:
    agg = fact_df.groupBy("payment_type_id").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").cast("decimal(20,2)").alias("fares"),
        F.sum("tip_amount").cast("decimal(20,2)").alias("tips"))
    names = codes.where(F.col("code_set") == "payment_type").select(
        F.col("code").cast("int").alias("payment_type_id"), F.col("name").alias("payment_type_name"))
    return agg.join(names, "payment_type_id", "left").select(
        "payment_type_id", "payment_type_name", "trips", "fares", "tips",
        F.when(F.col("fares") != 0, F.col("tips").cast("double") / F.col("fares").cast("double")).alias("tip_share"))


WIDE_COLUMNS = [
    "trip_key", "source_period", "pickup_datetime", "dropoff_datetime", "pickup_date", "pickup_day_name", "pickup_is_weekend",
    "dropoff_date", "pickup_day_part", "pickup_is_rush_hour", "pickup_borough", "pickup_zone_name", "pickup_is_airport",
    "dropoff_borough", "dropoff_zone_name", "dropoff_is_airport", "vendor_name", "payment_type_name", "is_paid_trip",
    "rate_code_name", "is_airport_rate", "passenger_count", "trip_distance_miles", "trip_duration_minutes",
    "fare_amount", "tip_amount", "total_amount",
]


def with_attributes(df: DataFrame, key: str, dimension: DataFrame, dimension_key: str, names: dict[str, str]) -> DataFrame:
    """Add columns of ``dimension`` under new names; every row of ``df`` stays and none is repeated.

    A key that the dimension lacks gives NULL. Where the dimension repeats a
    key, its first row in column order counts.
    """
    first = dimension.groupBy(F.col(dimension_key).alias(key)).agg(F.min(F.struct(*names)).alias("_first"))
    return df.join(first.select(key, *[F.col(f"_first.{c}").alias(name) for c, name in names.items()]), key, "left")


def wide_trips(fact_df: DataFrame, dates: DataFrame, hours: DataFrame, locations: DataFrame, vendors: DataFrame,
               payment_types: DataFrame, rate_codes: DataFrame) -> DataFrame:
    """The trip star as one table: each trip with the names and flags of its dimensions."""
    df = with_attributes(fact_df, "pickup_date_key", dates, "date_key", {
        "full_date": "pickup_date", "day_name": "pickup_day_name", "is_weekend": "pickup_is_weekend"})
    df = with_attributes(df, "dropoff_date_key", dates, "date_key", {"full_date": "dropoff_date"})
    df = with_attributes(df, "pickup_hour_key", hours, "hour_key", {
        "day_part": "pickup_day_part", "is_rush_hour": "pickup_is_rush_hour"})
    for end in ("pickup", "dropoff"):
        df = with_attributes(df, f"{end}_location_id", locations, "location_id", {
            "borough": f"{end}_borough", "zone_name": f"{end}_zone_name", "is_airport": f"{end}_is_airport"})
    df = with_attributes(df, "vendor_id", vendors, "code", {"name": "vendor_name"})
    df = with_attributes(df, "payment_type_id", payment_types, "code", {"name": "payment_type_name", "is_paid_trip": "is_paid_trip"})
    df = with_attributes(df, "rate_code_id", rate_codes, "code", {"name": "rate_code_name", "is_airport_rate": "is_airport_rate"})
    return df.select(*WIDE_COLUMNS)
