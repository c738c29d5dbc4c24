"""Idle days of vehicles, against hand-computed answers."""

from __future__ import annotations

import datetime as dt

from fleetscope.plans.vehicles import vehicle_idle_days
from fleetscope.sources.tables import FleetTables


def test_days_count_once_and_only_inside_the_year(spark, tiny):
    t, at = FleetTables(spark, tiny), lambda m, d, h=0, y=2025: dt.datetime(y, m, d, h)
    t.vehicles = spark.createDataFrame(
        [("A", dt.date(2020, 1, 1)), ("B", dt.date(2025, 6, 5)), ("C", dt.date(2025, 6, 15))], "vehicle_id string, acquisition_date date"
    )
    rows = [
        ("1", "A", at(3, 1, 9), at(3, 3), at(3, 3), "Completed", at(1, 1)),  # 1 and 2 March
        ("2", "A", at(3, 2, 9), at(3, 4), at(3, 4, 1), " completed", at(1, 1)),  # adds 3 and 4 March
        ("3", "A", at(6, 10, y=2024), at(6, 17, y=2024), None, "Completed", at(1, 1)),  # 15 and 16 June of the year before
        ("4", "A", at(5, 1), at(5, 9), None, "Active", at(1, 1)),  # an older version
        ("4", "A", at(5, 1), at(5, 9), None, "Cancelled", at(1, 2)),
        ("5", "B", at(6, 1), at(6, 9), None, "Active", at(1, 1)),  # open up to the snapshot: every day since the purchase
        ("6", "A", at(4, 1), at(4, 1), at(4, 1), "Completed", at(1, 1)),  # ends where it starts
    ]
    columns = "rental_id string, vehicle_id string, rental_start_date timestamp_ntz, rental_end_date timestamp_ntz, actual_return_date timestamp_ntz, rental_status string, updated_date timestamp_ntz"
    t.rentals = spark.createDataFrame(rows, columns)
    assert sorted(map(tuple, vehicle_idle_days(t).collect())) == [("A", 365, 6, 359), ("B", 10, 10, 0), ("C", 0, 0, 0)]
