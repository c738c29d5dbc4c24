"""Per-customer views: lifetime segments, trailing-year activity, risk flags and insights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.functions import labels as L
from fleetscope.functions.expressions import (
    DEFAULT_AS_OF,
    SUM_TYPE,
    as_datetime,
    joined_name,
    ratio,
    rental_total,
    trailing_year_start,
    ts_lit,
)
from fleetscope.operators.joins import lookup
from fleetscope.operators.versions import current_rentals
from fleetscope.sources.tables import FleetTables


def lifetime_columns(as_of=DEFAULT_AS_OF) -> dict:
    """Tenure and segments from the stored lifetime counters (not recomputed from rentals)."""
    as_of = as_datetime(as_of)
    return {
        "years_as_customer": (F.lit(as_of.year) - F.year("customer_since")).alias("years_as_customer"),
        "avg_revenue_per_rental": ratio(
            F.col("total_spent"), F.col("total_rentals").cast(T.DecimalType(10, 0)), 2
        ).alias("avg_revenue_per_rental"),
        "rental_frequency_segment": L.frequency_segment(F.col("total_rentals")).alias("rental_frequency_segment"),
        "lifetime_value_segment": L.value_segment(F.col("total_spent")).alias("lifetime_value_segment"),
    }


def customer_lifetime_segments(t: FleetTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per customer: years as customer, lifetime revenue per rental, frequency and value segments."""
    return t.customers.select("customer_id", *lifetime_columns(as_of).values())


def trailing_rentals(t: FleetTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Current rentals of any status that started in the trailing twelve months."""
    return current_rentals(t.rentals).where(F.col("rental_start_date") >= ts_lit(trailing_year_start(as_of)))


def recent_aggregates(t: FleetTables, as_of=DEFAULT_AS_OF, with_preferences: bool = True) -> DataFrame:
    """Per customer with trailing-year rentals: counts, sums, rating, preferences and fee counts.

    A single aggregation keyed by customer serves the recent-activity and the
    risk columns.  ``mode`` keeps a small map per group and combines partial
    results map-side, so a corporate account with many rentals stays cheap.
    """
    r = trailing_rentals(t, as_of)
    aggs = [
        F.count(F.lit(1)).alias("_rentals"),
        F.sum(rental_total()).alias("_revenue"),
        F.sum("miles_driven").cast(T.LongType()).alias("_miles"),
        F.sum("customer_rating").cast(T.LongType()).alias("_rating_sum"),
        F.count("customer_rating").alias("_rating_n"),
        F.count_if(F.col("late_fees") > 0).alias("_late"),
        F.count_if(F.col("damage_fees") > 0).alias("_damage"),
    ]
    if with_preferences:
        r = lookup(r, t.vehicles.select("vehicle_id", "vehicle_type"), "vehicle_id")
        aggs += [
            F.mode("vehicle_type", deterministic=True).alias("_pref_type"),
            F.mode("reservation_channel", deterministic=True).alias("_pref_channel"),
        ]
    return r.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(*aggs)


def recent_columns() -> dict:
    rentals = F.coalesce(F.col("_rentals"), F.lit(0)).cast(T.LongType())
    revenue = F.coalesce(F.col("_revenue"), F.lit(0)).cast(SUM_TYPE)
    return {
        "rentals_12mo": rentals.alias("rentals_12mo"),
        "revenue_12mo": revenue.alias("revenue_12mo"),
        "miles_driven_12mo": F.coalesce(F.col("_miles"), F.lit(0)).cast(T.LongType()).alias("miles_driven_12mo"),
        "avg_rating_given": F.coalesce(
            F.try_divide(F.col("_rating_sum").cast("double"), F.col("_rating_n").cast("double")), F.lit(0.0)
        ).alias("avg_rating_given"),
        "preferred_vehicle_type": F.coalesce(F.col("_pref_type"), F.lit("None")).alias("preferred_vehicle_type"),
        "preferred_reservation_channel": F.coalesce(F.col("_pref_channel"), F.lit("None")).alias(
            "preferred_reservation_channel"
        ),
        "avg_revenue_per_rental_12mo": ratio(revenue, rentals.cast(T.DecimalType(20, 0)), 2).alias(
            "avg_revenue_per_rental_12mo"
        ),
        "recent_activity_level": L.customer_activity_level(rentals).alias("recent_activity_level"),
    }


def risk_columns() -> dict:
    late = F.coalesce(F.col("_late"), F.lit(0)).cast(T.LongType())
    damage = F.coalesce(F.col("_damage"), F.lit(0)).cast(T.LongType())
    return {
        "late_returns_12mo": late.alias("late_returns_12mo"),
        "damage_incidents_12mo": damage.alias("damage_incidents_12mo"),
        "has_late_returns": (late > 0).alias("has_late_returns"),
        "has_damage_incidents": (damage > 0).alias("has_damage_incidents"),
    }


def customer_recent_stats(t: FleetTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per customer: trailing-year rentals of any status, revenue, miles, rating, preferences, activity."""
    c = lookup(t.customers.select("customer_id"), recent_aggregates(t, as_of), "customer_id")
    return c.select("customer_id", *recent_columns().values())


def customer_risk_flags(t: FleetTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per customer: trailing-year rentals with a late fee or a damage fee, as counts and flags."""
    c = lookup(
        t.customers.select("customer_id"),
        recent_aggregates(t, as_of, with_preferences=False).select("customer_id", "_late", "_damage"),
        "customer_id",
    )
    return c.select("customer_id", *risk_columns().values())


def customer_insights(t: FleetTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per customer: profile, tenure, lifetime and trailing-year figures, preferences, segments, risk."""
    c = lookup(t.customers, recent_aggregates(t, as_of), "customer_id")
    life, recent, risk = lifetime_columns(as_of), recent_columns(), risk_columns()
    return c.select(
        "customer_id",
        joined_name("first_name", "last_name").alias("customer_name"),
        "email",
        "customer_tier",
        "customer_since",
        life["years_as_customer"],
        F.col("total_rentals").alias("lifetime_rentals"),
        F.col("total_spent").alias("lifetime_spent"),
        "credit_score_range",
        recent["rentals_12mo"],
        recent["revenue_12mo"],
        recent["miles_driven_12mo"],
        recent["avg_rating_given"],
        recent["preferred_vehicle_type"],
        recent["preferred_reservation_channel"],
        life["avg_revenue_per_rental"],
        recent["avg_revenue_per_rental_12mo"],
        life["rental_frequency_segment"],
        life["lifetime_value_segment"],
        recent["recent_activity_level"],
        risk["has_late_returns"],
        risk["has_damage_incidents"],
        risk["late_returns_12mo"],
        risk["damage_incidents_12mo"],
    )
