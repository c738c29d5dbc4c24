"""Per-rental views: trip metrics, categories, the enriched rental view and revenue rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.functions import labels as L
from fleetscope.functions.expressions import (
    SUM_TYPE,
    day_name,
    hour_boundaries,
    joined_name,
    month_name,
    percent,
    ratio,
    rental_total,
    strictly_after,
)
from fleetscope.operators.joins import lookup, site_lookup
from fleetscope.operators.versions import current_rentals
from fleetscope.sources.tables import FleetTables

RENTAL_ANALYTICS_COLUMNS = [
    "rental_id", "customer_id", "customer_name", "customer_tier", "customer_since", "vehicle_id",
    "vehicle_type", "vehicle_subtype", "vehicle_make_model", "vehicle_year", "pickup_location_id",
    "pickup_city", "pickup_state", "pickup_location_type", "dropoff_location_id", "dropoff_city",
    "dropoff_state", "trip_type", "rental_start_date", "rental_end_date", "actual_return_date",
    "actual_rental_hours", "late_hours", "is_late_return", "miles_driven", "base_rate",
    "mileage_charges", "equipment_charges", "fuel_charges", "late_fees", "damage_fees",
    "total_amount", "payment_method", "rental_status", "reservation_channel", "customer_rating",
    "revenue_per_mile", "revenue_per_hour", "distance_category", "duration_category", "rental_year",
    "rental_month", "rental_month_name", "rental_quarter", "rental_day_of_week", "rental_day_type",
    "seasonal_period",
]

TRIP_METRIC_COLUMNS = [
    "rental_id", "trip_type", "actual_rental_hours", "late_hours", "is_late_return",
    "revenue_per_mile", "revenue_per_hour",
]

CATEGORY_COLUMNS = [
    "rental_id", "distance_category", "duration_category", "rental_year", "rental_month",
    "rental_month_name", "rental_quarter", "rental_day_of_week", "rental_day_type", "seasonal_period",
]


def current_with_total(t: FleetTables) -> DataFrame:
    """Current rentals with ``total_amount`` recomputed from the six charges."""
    return current_rentals(t.rentals).withColumn("total_amount", rental_total())


def with_timing(df: DataFrame) -> DataFrame:
    """Hours, lateness and unit revenue of each rental (needs ``total_amount``)."""
    hours = hour_boundaries("rental_start_date", "actual_return_date")
    return (
        df.withColumn("actual_rental_hours", hours)
        .withColumn("late_hours", hour_boundaries("rental_end_date", "actual_return_date"))
        .withColumn("is_late_return", strictly_after("actual_return_date", "rental_end_date"))
        .withColumn("revenue_per_mile", ratio(F.col("total_amount"), F.col("miles_driven").cast(T.DecimalType(10, 0)), 2, 12))
        .withColumn(
            "revenue_per_hour",
            ratio(F.col("total_amount"), F.col("actual_rental_hours").cast(T.DecimalType(20, 0)), 2, 12),
        )
    )


def with_categories(df: DataFrame) -> DataFrame:
    """Distance and duration bands and calendar parts of the start (needs ``actual_rental_hours``)."""
    start = F.col("rental_start_date")
    return (
        df.withColumn("distance_category", L.distance_category(F.col("miles_driven")))
        .withColumn("duration_category", L.duration_category(F.col("actual_rental_hours")))
        .withColumn("rental_year", F.year(start))
        .withColumn("rental_month", F.month(start))
        .withColumn("rental_month_name", month_name(start))
        .withColumn("rental_quarter", F.quarter(start))
        .withColumn("rental_day_of_week", day_name(start))
        .withColumn("rental_day_type", L.day_type(start))
        .withColumn("seasonal_period", L.seasonal_period(F.month(start)))
    )


def with_sites(df: DataFrame, locations: DataFrame, with_type: bool = True) -> DataFrame:
    """Pickup and dropoff site attributes and the trip type."""
    pickup_cols = {"city": "pickup_city", "state": "pickup_state"}
    if with_type:
        pickup_cols["location_type"] = "pickup_location_type"
    df = site_lookup(df, locations, "pickup_location_id", pickup_cols)
    df = site_lookup(df, locations, "dropoff_location_id", {"city": "dropoff_city", "state": "dropoff_state"})
    return df.withColumn(
        "trip_type",
        L.trip_type(
            F.col("pickup_location_id"), F.col("dropoff_location_id"),
            F.col("pickup_city"), F.col("dropoff_city"),
            F.col("pickup_state"), F.col("dropoff_state"),
        ),
    )


def rental_trip_metrics(t: FleetTables) -> DataFrame:
    """Trip type, hours, lateness and revenue per mile and per hour for each current rental."""
    r = current_with_total(t)
    return with_timing(with_sites(r, t.locations, with_type=False)).select(*TRIP_METRIC_COLUMNS)


def rental_categories(t: FleetTables) -> DataFrame:
    """Distance and duration bands, calendar parts, weekend flag and season for each current rental."""
    r = current_rentals(t.rentals).withColumn(
        "actual_rental_hours", hour_boundaries("rental_start_date", "actual_return_date")
    )
    return with_categories(r).select(*CATEGORY_COLUMNS)


def customer_dimension(customers: DataFrame) -> DataFrame:
    return customers.select(
        "customer_id",
        joined_name("first_name", "last_name").alias("customer_name"),
        "customer_tier",
        "customer_since",
    )


def vehicle_dimension(vehicles: DataFrame) -> DataFrame:
    return vehicles.select(
        "vehicle_id",
        "vehicle_type",
        "vehicle_subtype",
        joined_name("make", "model").alias("vehicle_make_model"),
        F.col("year").alias("vehicle_year"),
    )


def enriched_rentals(t: FleetTables, customer_dim: DataFrame | None, vehicle_dim: DataFrame | None) -> DataFrame:
    """Current rentals joined to the given customer and vehicle dimensions (if any) and to both sites."""
    r = current_with_total(t)
    if customer_dim is not None:
        r = lookup(r, customer_dim, "customer_id")
    if vehicle_dim is not None:
        r = lookup(r, vehicle_dim, "vehicle_id")
    r = with_sites(r, t.locations)
    return with_categories(with_timing(r))


def rental_analytics(t: FleetTables) -> DataFrame:
    """One enriched row per current rental (any status): people, vehicle, sites, timing, bands, calendar."""
    r = enriched_rentals(t, customer_dimension(t.customers), vehicle_dimension(t.vehicles))
    return r.select(*RENTAL_ANALYTICS_COLUMNS)


def completed(df: DataFrame) -> DataFrame:
    return df.where(F.col("rental_status") == "Completed")


def mean_of(c) -> F.Column:
    """Mean of the non-NULL values as a double, computed from an exact sum."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_divide(F.sum(c).cast(T.DoubleType()), F.count(c).cast(T.DoubleType()))


REVENUE_KEYS = [
    "rental_year", "rental_month", "rental_month_name", "rental_quarter", "seasonal_period",
    "vehicle_type", "trip_type", "pickup_state",
]


def revenue_analysis(t: FleetTables) -> DataFrame:
    """Completed-rental revenue and activity by month, season, vehicle type, trip type and pickup state."""
    r = enriched_rentals(t, None, t.vehicles.select("vehicle_id", "vehicle_type"))
    g = completed(r).groupBy(*REVENUE_KEYS).agg(
        F.count(F.lit(1)).alias("total_rentals"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("vehicle_id").alias("vehicles_used"),
        F.sum("total_amount").cast(SUM_TYPE).alias("total_revenue"),
        F.sum("base_rate").cast(SUM_TYPE).alias("base_revenue"),
        F.sum("mileage_charges").cast(SUM_TYPE).alias("mileage_revenue"),
        F.sum("equipment_charges").cast(SUM_TYPE).alias("equipment_revenue"),
        F.sum("fuel_charges").cast(SUM_TYPE).alias("fuel_revenue"),
        F.sum("late_fees").cast(SUM_TYPE).alias("late_fee_revenue"),
        F.sum("damage_fees").cast(SUM_TYPE).alias("damage_fee_revenue"),
        mean_of("total_amount").alias("avg_revenue_per_rental"),
        mean_of("miles_driven").alias("avg_miles_per_rental"),
        mean_of("actual_rental_hours").alias("avg_rental_duration_hours"),
        mean_of("customer_rating").alias("avg_customer_rating"),
        F.sum("miles_driven").cast(T.LongType()).alias("total_miles_driven"),
        F.sum("actual_rental_hours").cast(T.LongType()).alias("total_rental_hours"),
        F.count_if(F.col("is_late_return")).alias("late_returns"),
        F.count_if(F.col("damage_fees") > 0).alias("damage_incidents"),
    )
    return g.select(
        *REVENUE_KEYS,
        "total_rentals", "unique_customers", "vehicles_used", "total_revenue", "base_revenue",
        "mileage_revenue", "equipment_revenue", "fuel_revenue", "late_fee_revenue", "damage_fee_revenue",
        "avg_revenue_per_rental", "avg_miles_per_rental", "avg_rental_duration_hours", "avg_customer_rating",
        "total_miles_driven", "total_rental_hours", "late_returns", "damage_incidents",
        percent("late_returns", "total_rentals", 10).alias("late_return_rate_percent"),
        percent("damage_incidents", "total_rentals", 10).alias("damage_incident_rate_percent"),
        ratio(F.col("equipment_revenue") * F.lit(100), F.col("total_revenue"), 1, 10).alias("equipment_revenue_percent"),
    )
