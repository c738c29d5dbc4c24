"""Business classifiers.

Each rule list is tested in order and the first match wins; a NULL input
fails every comparison and so takes the last label, as the business rules
state.  All are plain ``CASE WHEN`` chains evaluated by Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _chain(rules: list[tuple[Column, str]], otherwise: str) -> Column:
    expr = None
    for cond, label in rules:
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(otherwise)


def trip_type(pickup_id, dropoff_id, pickup_city, dropoff_city, pickup_state, dropoff_state) -> Column:
    """Round trip, same-city, same-state or interstate, compared exactly."""
    return _chain(
        [
            (pickup_id == dropoff_id, "Round Trip"),
            (pickup_city == dropoff_city, "Local One-Way"),
            (pickup_state == dropoff_state, "In-State One-Way"),
        ],
        "Interstate One-Way",
    )


def distance_category(miles: Column) -> Column:
    return _chain(
        [
            (miles == 0, "No Miles"),
            (miles <= 50, "Short Distance (≤50 mi)"),
            (miles <= 200, "Medium Distance (51-200 mi)"),
            (miles <= 500, "Long Distance (201-500 mi)"),
        ],
        "Very Long Distance (>500 mi)",
    )


def duration_category(hours: Column) -> Column:
    return _chain(
        [(hours <= 24, "Same Day"), (hours <= 72, "2-3 Days"), (hours <= 168, "4-7 Days")],
        "Extended (>1 week)",
    )


def day_type(ts: Column) -> Column:
    """Saturday and Sunday are the weekend."""
    return F.when(F.dayofweek(ts).isin(1, 7), "Weekend").otherwise("Weekday")


def seasonal_period(month: Column) -> Column:
    return _chain(
        [
            (month.isin(6, 7, 8), "Summer Peak"),
            (month.isin(5, 9), "Shoulder Season"),
            (month.isin(12, 1), "Winter Holiday"),
        ],
        "Regular Season",
    )


def vehicle_activity_level(rentals: Column) -> Column:
    return _chain(
        [(rentals == 0, "No Activity"), (rentals < 12, "Low Activity"), (rentals < 50, "Moderate Activity")],
        "High Activity",
    )


def satisfaction_level(mean_rating: Column) -> Column:
    return _chain(
        [
            (mean_rating >= 4.5, "Excellent"),
            (mean_rating >= 4, "Good"),
            (mean_rating >= 3, "Fair"),
            (mean_rating > 0, "Poor"),
        ],
        "No Ratings",
    )


def frequency_segment(total_rentals: Column) -> Column:
    return _chain(
        [
            (total_rentals == 0, "Inactive"),
            (total_rentals == 1, "One-Time"),
            (total_rentals <= 5, "Occasional"),
            (total_rentals <= 15, "Regular"),
        ],
        "Frequent",
    )


def value_segment(total_spent: Column) -> Column:
    return _chain(
        [(total_spent < 100, "Low Value"), (total_spent < 500, "Medium Value"), (total_spent < 2000, "High Value")],
        "Premium Value",
    )


def customer_activity_level(rentals: Column) -> Column:
    return _chain(
        [(rentals == 0, "Dormant"), (rentals <= 2, "Low Activity"), (rentals <= 6, "Moderate Activity")],
        "High Activity",
    )


def maintenance_status(miles_left: Column) -> Column:
    return _chain(
        [(miles_left <= 0, "Overdue"), (miles_left <= 500, "Due Soon"), (miles_left <= 1500, "Upcoming")],
        "Current",
    )


def reliability_rating(repairs: Column) -> Column:
    return _chain([(repairs == 0, "Excellent"), (repairs <= 2, "Good"), (repairs <= 5, "Fair")], "Poor")


def maintenance_cost_category(cost: Column) -> Column:
    return _chain(
        [(cost < 500, "Low Cost"), (cost < 1500, "Moderate Cost"), (cost < 3000, "High Cost")],
        "Very High Cost",
    )
