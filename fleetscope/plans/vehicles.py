"""Per-vehicle views: trailing-year rental and service statistics, service status and fleet health."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.functions import labels as L
from fleetscope.functions.expressions import (
    DEFAULT_AS_OF,
    SUM_TYPE,
    as_datetime,
    count_ratio,
    date_lit,
    day_boundaries,
    hour_boundaries,
    joined_name,
    ratio,
    rental_total,
    trailing_year_start,
    ts_lit,
)
from fleetscope.operators.joins import lookup, site_lookup
from fleetscope.operators.versions import current_rentals, distinct_records, latest_version
from fleetscope.sources.tables import FleetTables

RENTAL_STAT_COLUMNS = [
    "vehicle_id", "total_rentals_12mo", "total_revenue_12mo", "total_miles_driven_12mo",
    "avg_rental_duration_hours", "avg_customer_rating", "utilization_rate_percent",
    "revenue_per_day_owned", "activity_level", "customer_satisfaction_level",
]

MAINTENANCE_STAT_COLUMNS = [
    "vehicle_id", "events_12mo", "cost_12mo", "preventive_12mo", "repairs_12mo",
    "downtime_hours_12mo", "warranty_claims_12mo", "reliability_rating", "maintenance_cost_category",
]

STATUS_COLUMNS = [
    "vehicle_id", "miles_to_next_maintenance", "days_since_maintenance", "maintenance_status",
    "vehicle_age_years", "avg_miles_per_year",
]


# --- trailing-year rentals -------------------------------------------------

def rental_aggregates(t: FleetTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per vehicle with completed rentals started in the trailing year: raw sums and means.

    One hash aggregation keyed by vehicle; partial aggregation before the
    shuffle keeps a busy vehicle from overloading one task.
    """
    r = current_rentals(t.rentals).where(
        (F.col("rental_status") == "Completed") & (F.col("rental_start_date") >= ts_lit(trailing_year_start(as_of)))
    )
    hours = hour_boundaries("rental_start_date", "actual_return_date")
    return r.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("_rentals"),
        F.sum(rental_total()).alias("_revenue"),
        F.sum("miles_driven").cast(T.LongType()).alias("_miles"),
        F.sum(hours).alias("_hours_sum"),
        F.count(hours).alias("_hours_n"),
        F.sum("customer_rating").cast(T.LongType()).alias("_rating_sum"),
        F.count("customer_rating").alias("_rating_n"),
        F.sum(day_boundaries("rental_start_date", "actual_return_date")).cast(T.LongType()).alias("_days"),
    )


def rental_stat_columns(as_of=DEFAULT_AS_OF) -> dict:
    """Derived rental statistics over a frame holding ``acquisition_date`` and the aggregates."""
    rentals = F.coalesce(F.col("_rentals"), F.lit(0)).cast(T.LongType())
    revenue = F.coalesce(F.col("_revenue"), F.lit(0)).cast(SUM_TYPE)
    mean_hours = F.coalesce(F.try_divide(F.col("_hours_sum").cast("double"), F.col("_hours_n").cast("double")), F.lit(0.0))
    mean_rating = F.coalesce(F.try_divide(F.col("_rating_sum").cast("double"), F.col("_rating_n").cast("double")), F.lit(0.0))
    days_owned = F.datediff(date_lit(as_of), F.col("acquisition_date"))
    columns = {
        "total_rentals_12mo": rentals,
        "total_revenue_12mo": revenue,
        "total_miles_driven_12mo": F.coalesce(F.col("_miles"), F.lit(0)).cast(T.LongType()),
        "avg_rental_duration_hours": mean_hours,
        "avg_customer_rating": mean_rating,
        "utilization_rate_percent": count_ratio(F.coalesce(F.col("_days"), F.lit(0)), F.lit(365), 1, factor=100),
        "revenue_per_day_owned": ratio(revenue, days_owned.cast(T.DecimalType(10, 0)), 2),
        "activity_level": L.vehicle_activity_level(rentals),
        "customer_satisfaction_level": L.satisfaction_level(mean_rating),
    }
    return {name: c.alias(name) for name, c in columns.items()}


def vehicle_rental_stats_12mo(t: FleetTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per vehicle: trailing-year completed rentals, revenue, miles, means, utilization and labels."""
    v = lookup(t.vehicles.select("vehicle_id", "acquisition_date"), rental_aggregates(t, as_of), "vehicle_id")
    return v.select("vehicle_id", *rental_stat_columns(as_of).values())


# --- trailing-year services ------------------------------------------------

SERVICE_COLUMNS = [
    "maintenance_id", "vehicle_id", "maintenance_type", "maintenance_category", "service_date",
    "parts_cost", "labor_cost", "vehicle_out_of_service_hours", "warranty_claim",
]


def services_since(t: FleetTables, as_of=DEFAULT_AS_OF, columns=SERVICE_COLUMNS) -> DataFrame:
    """Services dated on or after ``as_of`` date minus 12 months (future ones included), each once.

    The date filter is applied before de-duplication (copies share their
    date) so it reaches the Parquet scan.
    """
    start = date_lit(trailing_year_start(as_of))
    return distinct_records(t.maintenance_events.where(F.col("service_date") >= start), list(columns))


def maintenance_aggregates(t: FleetTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    s = services_since(t, as_of)
    return s.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("_events"),
        F.sum(F.col("parts_cost") + F.col("labor_cost")).alias("_cost"),
        F.count_if(F.col("maintenance_type") == "Preventive").alias("_preventive"),
        F.count_if(F.col("maintenance_type") == "Repair").alias("_repairs"),
        F.sum("vehicle_out_of_service_hours").cast(T.LongType()).alias("_downtime"),
        F.count_if(F.col("warranty_claim")).alias("_warranty"),
    )


def maintenance_stat_columns() -> list:
    repairs = F.coalesce(F.col("_repairs"), F.lit(0)).cast(T.LongType())
    cost = F.coalesce(F.col("_cost"), F.lit(0)).cast(SUM_TYPE)
    return [
        F.coalesce(F.col("_events"), F.lit(0)).cast(T.LongType()).alias("events_12mo"),
        cost.alias("cost_12mo"),
        F.coalesce(F.col("_preventive"), F.lit(0)).cast(T.LongType()).alias("preventive_12mo"),
        repairs.alias("repairs_12mo"),
        F.coalesce(F.col("_downtime"), F.lit(0)).cast(T.LongType()).alias("downtime_hours_12mo"),
        F.coalesce(F.col("_warranty"), F.lit(0)).cast(T.LongType()).alias("warranty_claims_12mo"),
        L.reliability_rating(repairs).alias("reliability_rating"),
        L.maintenance_cost_category(cost).alias("maintenance_cost_category"),
    ]


def vehicle_maintenance_stats_12mo(t: FleetTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per vehicle: trailing-year services, cost, preventive and repair counts, downtime, claims, labels."""
    v = lookup(t.vehicles.select("vehicle_id"), maintenance_aggregates(t, as_of), "vehicle_id")
    return v.select("vehicle_id", *maintenance_stat_columns())


# --- service clocks ----------------------------------------------------------

def status_columns(as_of=DEFAULT_AS_OF) -> list:
    as_of = as_datetime(as_of)
    miles_left = F.col("next_maintenance_due_mileage") - F.col("mileage")
    years_owned = F.lit(as_of.year) - F.year("acquisition_date")
    return [
        miles_left.alias("miles_to_next_maintenance"),
        F.datediff(date_lit(as_of), F.col("last_maintenance_date")).alias("days_since_maintenance"),
        L.maintenance_status(miles_left).alias("maintenance_status"),
        (F.lit(as_of.year) - F.col("year")).alias("vehicle_age_years"),
        ratio(F.col("mileage").cast(T.DecimalType(10, 0)), years_owned.cast(T.DecimalType(10, 0)), 0).alias(
            "avg_miles_per_year"
        ),
    ]


def vehicle_maintenance_status(t: FleetTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per vehicle: miles and days to or since service, status, age and miles per year owned."""
    return t.vehicles.select("vehicle_id", *status_columns(as_of))


# --- views -------------------------------------------------------------------

def vehicle_performance(t: FleetTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per vehicle: identity, current site, clocks, trailing-year rentals and service totals."""
    v = site_lookup(t.vehicles, t.locations, "current_location_id", {"city": "current_city", "state": "current_state"})
    v = lookup(v, rental_aggregates(t, as_of), "vehicle_id")
    v = lookup(v, maintenance_aggregates(t, as_of).select("vehicle_id", "_events", "_cost", "_downtime"), "vehicle_id")
    rental = rental_stat_columns(as_of)
    return v.select(
        "vehicle_id",
        "vehicle_type",
        "vehicle_subtype",
        joined_name("make", "model").alias("vehicle_make_model"),
        F.col("year").alias("vehicle_year"),
        "current_location_id",
        "current_city",
        "current_state",
        "vehicle_status",
        F.col("mileage").alias("current_mileage"),
        "daily_rate",
        "mileage_rate",
        "acquisition_date",
        F.datediff(date_lit(as_of), F.col("acquisition_date")).alias("days_in_fleet"),
        "last_maintenance_date",
        F.datediff(date_lit(as_of), F.col("last_maintenance_date")).alias("days_since_maintenance"),
        "next_maintenance_due_mileage",
        (F.col("next_maintenance_due_mileage") - F.col("mileage")).alias("miles_to_maintenance"),
        rental["total_rentals_12mo"],
        rental["total_revenue_12mo"],
        rental["total_miles_driven_12mo"],
        rental["avg_rental_duration_hours"],
        rental["avg_customer_rating"],
        rental["utilization_rate_percent"],
        rental["revenue_per_day_owned"],
        F.coalesce(F.col("_events"), F.lit(0)).cast(T.LongType()).alias("maintenance_events_12mo"),
        F.coalesce(F.col("_cost"), F.lit(0)).cast(SUM_TYPE).alias("maintenance_cost_12mo"),
        F.coalesce(F.col("_downtime"), F.lit(0)).cast(T.LongType()).alias("maintenance_downtime_hours_12mo"),
        rental["activity_level"],
        rental["customer_satisfaction_level"],
    )


def fleet_health(t: FleetTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per vehicle: service clocks and status, trailing-year services, age, wear, labels."""
    v = lookup(t.vehicles, maintenance_aggregates(t, as_of), "vehicle_id")
    status = dict(zip(STATUS_COLUMNS[1:], status_columns(as_of)))
    m = dict(zip(MAINTENANCE_STAT_COLUMNS[1:], maintenance_stat_columns()))
    return v.select(
        "vehicle_id",
        "vehicle_type",
        "vehicle_subtype",
        joined_name("make", "model").alias("vehicle_make_model"),
        F.col("year").alias("vehicle_year"),
        "vehicle_status",
        F.col("mileage").alias("current_mileage"),
        "last_maintenance_date",
        "next_maintenance_due_mileage",
        status["miles_to_next_maintenance"],
        status["days_since_maintenance"],
        status["maintenance_status"],
        m["events_12mo"].alias("maintenance_events_12mo"),
        m["cost_12mo"].alias("maintenance_cost_12mo"),
        m["preventive_12mo"].alias("preventive_maintenance_12mo"),
        m["repairs_12mo"].alias("repair_events_12mo"),
        m["downtime_hours_12mo"].alias("downtime_hours_12mo"),
        m["warranty_claims_12mo"].alias("warranty_claims_12mo"),
        status["vehicle_age_years"],
        status["avg_miles_per_year"],
        m["reliability_rating"],
        m["maintenance_cost_category"],
    )


def latest_service_per_vehicle(t: FleetTables) -> DataFrame:
    """Each vehicle's most recent service (latest date, then largest id), orphans included."""
    s = t.maintenance_events.select(
        "vehicle_id", "maintenance_id", "service_date", "maintenance_type",
        "next_service_due_mileage", "next_service_due_date",
    ).where(F.col("vehicle_id").isNotNull())
    return latest_version(s, "vehicle_id", [F.col("service_date").desc_nulls_last(), F.col("maintenance_id").desc()])


# --- idle days ------------------------------------------------------------------

def vehicle_idle_days(t: FleetTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Days of the trailing year on which a vehicle was in the fleet, out on a rental, and idle.

    A day counts as rented if any rental was open at some moment of it, once
    however many overlap; time in maintenance is idle.
    """
    as_of = as_datetime(as_of)
    today = ts_lit(as_of).cast("date")
    first = F.add_months(today, -12)
    status = F.lower(F.trim("rental_status"))
    rentals = latest_version(
        t.rentals.select("rental_id", "vehicle_id", "rental_start_date", "rental_end_date", "actual_return_date", "rental_status", "updated_date"),
        "rental_id", [F.col("updated_date").desc()],
    ).where(status.isin("active", "completed"))
    end = F.coalesce("actual_return_date", F.when(status == "completed", F.col("rental_end_date")).otherwise(ts_lit(as_of)))
    fleet = t.vehicles.select("vehicle_id", F.greatest(first, F.col("acquisition_date")).alias("since"))
    spans = rentals.select(
        "vehicle_id", F.greatest(F.col("rental_start_date").cast("date"), first).alias("low"),
        # a rental that ends at midnight does not open the day that begins then
        F.least((end - F.expr("INTERVAL 0.000001 SECONDS")).cast("date"), F.date_sub(today, 1)).alias("high"),
        (end > F.col("rental_start_date")).alias("opens"),
    ).where("opens and low <= high")
    days = spans.select("vehicle_id", F.explode(F.sequence("low", "high")).alias("day")).distinct()
    rented = days.join(fleet, "vehicle_id").where("day >= since").groupBy("vehicle_id").agg(F.count("*").alias("rented"))
    fleet_days = F.greatest(F.lit(0), F.date_diff(today, "since")).cast(T.IntegerType())
    rented_days = F.coalesce("rented", F.lit(0)).cast(T.IntegerType())
    return fleet.join(rented, "vehicle_id", "left").select(
        "vehicle_id", fleet_days.alias("fleet_days"), rented_days.alias("rented_days"), (fleet_days - rented_days).alias("idle_days")
    )


# --- profit by model --------------------------------------------------------------

def vehicle_model_profitability(t: FleetTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Trailing-year rental revenue less service cost per vehicle type, make and model, idle vehicles included."""
    revenue = vehicle_rental_stats_12mo(t, as_of).select("vehicle_id", "total_revenue_12mo")
    cost = vehicle_maintenance_stats_12mo(t, as_of).select("vehicle_id", "cost_12mo")
    fleet = t.vehicles.select("vehicle_id", "vehicle_type", "make", "model").join(revenue, "vehicle_id").join(cost, "vehicle_id")
    models = fleet.groupBy("vehicle_type", "make", "model").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.sum("total_revenue_12mo").cast(SUM_TYPE).alias("revenue_12mo"),
        F.sum("cost_12mo").cast(SUM_TYPE).alias("maintenance_cost_12mo"),
    ).withColumn("profit_12mo", (F.col("revenue_12mo") - F.col("maintenance_cost_12mo")).cast(SUM_TYPE))
    per_vehicle = ratio(F.col("profit_12mo"), F.col("vehicles").cast(T.DecimalType(10, 0)), 2)
    return models.withColumn("profit_per_vehicle", per_vehicle)
