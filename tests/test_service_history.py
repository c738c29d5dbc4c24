"""Past vehicle states, repair costs per renter and the pace of bookings, against hand-computed answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from builders import rental, service, ts, vehicle, write_tables
from fleetscope.plans.bookings import booking_pace
from fleetscope.plans.service_history import repair_cost_recovery, vehicle_history_month_ends


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_repairs_go_to_the_last_renter(spark, scratch):
    repair = dict(maintenance_type="Repair", parts_cost=Decimal("100.00"), labor_cost=Decimal("20.00"))
    t = write_tables(spark, scratch, {
        "rentals": [
            rental("R1", "2025-01-01 08:00", damage_fees=Decimal("150.00")),
            rental("R2", "2025-02-01 08:00"),
            rental("R3", "2025-02-01 08:00"),  # same start: the larger id takes the repairs
            rental("R4", "2025-02-10 08:00", rental_status="Cancelled", damage_fees=Decimal("9.00")),
            rental("R5", "2025-01-01 08:00", vehicle_id="V2", damage_fees=Decimal("5.00")),
        ],
        "maintenance_events": [
            service("M0", "V1", "2024-12-31", **repair),  # before any rental
            service("M1", "V1", "2025-01-01", **repair), service("M1", "V1", "2025-01-01", **repair),  # the day of the start, delivered twice
            service("M2", "V1", "2025-06-01", **repair),
            service("M3", "V1", "2025-06-02", **repair | {"labor_cost": None}),
            service("M4", "V1", "2025-06-02"),
        ],
    })
    d = Decimal
    assert rows(repair_cost_recovery(t)) == [
        ("R1", "V1", "C1", d("150.00"), 1, d("120.00"), d("-30.00")),
        ("R3", "V1", "C1", d("0.00"), 2, d("120.00"), d("120.00")),
        ("R5", "V2", "C1", d("5.00"), 0, d("0.00"), d("-5.00")),
    ]


def test_month_ends_take_the_latest_facts_up_to_them(spark, scratch):
    t = write_tables(spark, scratch, {
        "vehicles": [vehicle("V1"), vehicle("V2", acquisition_date=dt.date(2025, 5, 31)), vehicle("V3", acquisition_date=dt.date(2025, 6, 1))],
        "rentals": [
            rental("R1", "2024-01-01", dropoff_location_id="L2", end_mileage=11000),  # long before the first month
            rental("R2", "2025-04-29 23:00", days=1, dropoff_location_id=None, pickup_location_id="L3", end_mileage=None),  # back on the last day
            rental("R3", "2025-05-31 12:00", days=0.5, dropoff_location_id="L4", end_mileage=13000),  # back at midnight, so in June
        ],
        "maintenance_events": [
            service("M1", "V1", "2025-04-01", mileage_at_service=11500, next_service_due_mileage=12000),
            service("M2", "V1", "2025-05-02", mileage_at_service=11800, next_service_due_mileage=11800),
        ],
    })
    d = dt.date
    assert rows(vehicle_history_month_ends(t, months=3)) == [
        ("V1", d(2025, 3, 31), "L2", 11000, None, "Current"),
        ("V1", d(2025, 4, 30), "L3", 11500, 500, "Due Soon"),
        ("V1", d(2025, 5, 31), "L3", 11800, 0, "Overdue"),
        ("V2", d(2025, 5, 31), None, None, None, "Current"),
    ]


def test_bookings_are_counted_as_known_at_each_time(spark, scratch):
    booked = lambda key, start, made, **kw: rental(key, start, created_date=ts(made), **{"updated_date": ts(made), "rental_status": "Reserved"} | kw)
    early = "2024-06-01"
    t = write_tables(spark, scratch, {
        "vehicles": [vehicle("V1"), vehicle("V2", vehicle_type="Truck"), vehicle("V3", vehicle_type=None)],
        "rentals": [
            booked("A", "2025-06-15 12:00", "2025-06-01"),
            booked("B", "2025-06-22 11:59", "2025-06-01"),
            booked("C", "2025-06-22 12:00", "2025-06-01"),  # the second week begins at noon
            booked("D", "2025-06-16", "2025-06-01"), booked("D", "2025-06-16", "2025-06-01", updated_date=ts("2025-06-02"), rental_status=" cancelled"),
            booked("E", "2025-06-16", "2025-06-16"),  # not yet made
            booked("F", "2025-06-15 11:59", "2025-06-01"),  # before the first week
            booked("G", "2025-06-16", "2025-06-01", vehicle_id="V3"),
            booked("H", "2024-06-17", early), booked("H", "2024-06-17", early, updated_date=ts("2024-06-20"), rental_status="Completed"),
            booked("I", "2024-06-17", early), booked("I", "2024-06-17", early, updated_date=ts("2024-06-17"), rental_status="Cancelled"),
            booked("J", "2024-06-18", "2024-06-17", rental_status="Completed"),  # made late, completed all the same
            booked("K", "2024-06-18", early, updated_date=ts("2024-07-01"), rental_status="Cancelled"),  # known only from its last version
        ],
    })
    d = dt.date
    assert rows(booking_pace(t, as_of="2025-06-15 12:00:00", weeks=2)) == [
        (d(2025, 6, 15), "Trailer", 2, 3, 2, Decimal("1.3")),
        (d(2025, 6, 15), "Truck", 0, 0, 0, None),
        (d(2025, 6, 22), "Trailer", 1, 0, 0, None),
        (d(2025, 6, 22), "Truck", 0, 0, 0, None),
    ]
