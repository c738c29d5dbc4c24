"""Hand-computed answers for thresholds, NULLs, zero divisors, windows and grain."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from builders import customer, d, rental, service, site, vehicle, write_tables
from fleetscope.plans import customers as C
from fleetscope.plans import rentals as R
from fleetscope.plans import vehicles as V

AS_OF = dt.datetime(2024, 6, 15)


@pytest.fixture(scope="module")
def fleet(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("edges"))
    sites = [
        site("L1", "Salem", "OR"), site("L2", "Salem", "MA"), site("L3", "Eugene", "OR"), site("L4", "Boise", "ID"),
    ]
    vehicles = [
        vehicle("V1"),
        vehicle("IDLE", acquisition_date=dt.date(2024, 6, 15), mileage=500),
        vehicle("BUSY", vehicle_type="Cargo Van"),
        vehicle("DUE", mileage=1000, next_maintenance_due_mileage=1500),
        vehicle("LONG"),
    ]
    customers = [
        customer("C1"),
        customer("NOLAST", last_name=None),
        customer("TIE", customer_since=dt.date(2023, 12, 31), total_rentals=None, total_spent=None),
    ]
    rentals = [
        # trip types
        rental("R-round", "2024-01-06 10:00", dropoff_location_id="L1"),
        rental("R-local", "2024-01-07 10:00", dropoff_location_id="L2"),
        rental("R-instate", "2024-01-08 10:00", dropoff_location_id="L3"),
        rental("R-nodrop", "2024-02-01 10:00", dropoff_location_id=None),
        # unknown customer and NULL last name
        rental("R-ghost", "2024-05-01 10:00", customer_id="NOBODY"),
        rental("R-nolast", "2024-06-01 10:00", customer_id="NOLAST"),
        # hour boundary, barely late, early, not returned
        rental("R-boundary", "2024-03-01 10:59", actual_return_date=dt.datetime(2024, 3, 1, 11, 1),
               rental_end_date=dt.datetime(2024, 3, 1, 12, 0)),
        rental("R-barely", "2024-03-02 08:00", rental_end_date=dt.datetime(2024, 3, 2, 10, 0),
               actual_return_date=dt.datetime(2024, 3, 2, 10, 30)),
        rental("R-early", "2024-03-03 06:00", rental_end_date=dt.datetime(2024, 3, 3, 10, 0),
               actual_return_date=dt.datetime(2024, 3, 3, 8, 0)),
        rental("R-out", "2024-06-10 10:00", actual_return_date=None, rental_status="Active"),
        # rounding: 2.01 over 2 miles is 1.005 -> 1.01; zero miles -> NULL
        rental("R-round-half", "2024-04-01 10:00", base_rate=d("2.01"), miles_driven=2),
        rental("R-zero-miles", "2024-04-02 10:00", miles_driven=0),
        # NULL charge
        rental("R-null-charge", "2024-04-03 10:00", fuel_charges=None),
        # a rental delivered in two versions plus an exact repeat of the newer one
        rental("R-versions", "2024-04-04 10:00", rental_status="Active", updated_date=dt.datetime(2024, 4, 4, 10)),
        rental("R-versions", "2024-04-04 10:00", rental_status="Completed", customer_rating=2,
               updated_date=dt.datetime(2024, 4, 6, 10)),
        rental("R-versions", "2024-04-04 10:00", rental_status="Completed", customer_rating=2,
               updated_date=dt.datetime(2024, 4, 6, 10)),
        # trailing-year edge for vehicle BUSY
        rental("R-edge-out", "2023-06-14 23:59", vehicle_id="BUSY"),
        rental("R-edge-in", "2023-06-15 00:00", vehicle_id="BUSY"),
        # overlap: two 200-day completed rentals of one vehicle inside the year
        rental("R-long1", "2023-07-01 00:00", days=200, vehicle_id="LONG"),
        rental("R-long2", "2023-08-01 00:00", days=200, vehicle_id="LONG"),
        # status scope for customer TIE: cancelled in the year and a future reservation; tie on vehicle type
        rental("R-cancel", "2024-05-01 00:00", customer_id="TIE", vehicle_id="BUSY", rental_status="Cancelled",
               customer_rating=None),
        rental("R-future", "2024-07-01 00:00", customer_id="TIE", vehicle_id="V1", rental_status="Reserved",
               customer_rating=None),
    ]
    services = [
        service("M1", "BUSY", "2024-01-10", maintenance_type="Repair"),
        service("M2", "BUSY", "2024-02-10"),
        service("M3", "BUSY", "2024-03-10"),
        service("M3", "BUSY", "2024-03-10"),  # repeated delivery
        service("M-old", "BUSY", "2023-06-14"),
        service("M-future", "BUSY", "2024-07-01"),
    ]
    return write_tables(spark, folder, {
        "locations": sites, "vehicles": vehicles, "customers": customers, "rentals": rentals,
        "maintenance_events": services,
    })


def rows_by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_trip_types_and_missing_dimensions(fleet):
    a = rows_by(R.rental_analytics(fleet), "rental_id")
    assert a["R-round"]["trip_type"] == "Round Trip"
    assert a["R-local"]["trip_type"] == "Local One-Way"  # same city name, different states
    assert a["R-instate"]["trip_type"] == "In-State One-Way"
    assert a["R-nodrop"]["trip_type"] == "Interstate One-Way"
    assert a["R-ghost"]["customer_name"] is None
    assert a["R-nolast"]["customer_name"] is None
    assert a["R-round"]["customer_name"] == "Ada Byron"


def test_hours_lateness_and_bands(fleet):
    m = rows_by(R.rental_trip_metrics(fleet), "rental_id")
    c = rows_by(R.rental_categories(fleet), "rental_id")
    assert m["R-boundary"]["actual_rental_hours"] == 1
    assert m["R-barely"]["is_late_return"] is True and m["R-barely"]["late_hours"] == 0
    assert m["R-early"]["is_late_return"] is False and m["R-early"]["late_hours"] == -2
    assert m["R-out"]["actual_rental_hours"] is None and m["R-out"]["is_late_return"] is False
    assert c["R-out"]["duration_category"] == "Extended (>1 week)"
    assert m["R-round-half"]["revenue_per_mile"] == Decimal("1.01")
    assert m["R-zero-miles"]["revenue_per_mile"] is None
    assert m["R-null-charge"]["revenue_per_mile"] is None
    assert c["R-round"]["rental_day_type"] == "Weekend" and c["R-local"]["rental_day_type"] == "Weekend"
    assert c["R-instate"]["rental_day_type"] == "Weekday"
    assert c["R-round"]["seasonal_period"] == "Winter Holiday"
    assert c["R-nodrop"]["seasonal_period"] == "Regular Season"
    assert c["R-round"]["rental_month_name"] == "Jan" and c["R-round"]["rental_day_of_week"] == "Sat"


def test_current_version_only(fleet):
    a = rows_by(R.rental_analytics(fleet), "rental_id")
    assert a["R-versions"]["rental_status"] == "Completed" and a["R-versions"]["customer_rating"] == 2
    assert R.rental_analytics(fleet).where("rental_id = 'R-versions'").count() == 1


def test_distance_and_duration_thresholds(spark, tmp_path):
    miles = [0, 50, 51, 200, 201, 500, 501, None]
    hours = [24, 25, 72, 73, 168, 169]
    rows = [rental(f"M{i}", "2024-01-02 00:00", miles_driven=m) for i, m in enumerate(miles)]
    rows += [rental(f"H{i}", "2024-01-02 00:00", actual_return_date=dt.datetime(2024, 1, 2) + dt.timedelta(hours=h))
             for i, h in enumerate(hours)]
    t = write_tables(spark, str(tmp_path), {"rentals": rows})
    c = rows_by(R.rental_categories(t), "rental_id")
    assert [c[f"M{i}"]["distance_category"] for i in range(len(miles))] == [
        "No Miles", "Short Distance (≤50 mi)", "Medium Distance (51-200 mi)", "Medium Distance (51-200 mi)",
        "Long Distance (201-500 mi)", "Long Distance (201-500 mi)", "Very Long Distance (>500 mi)",
        "Very Long Distance (>500 mi)",
    ]
    assert [c[f"H{i}"]["duration_category"] for i in range(len(hours))] == [
        "Same Day", "2-3 Days", "2-3 Days", "4-7 Days", "4-7 Days", "Extended (>1 week)",
    ]


def test_vehicle_window_scope_and_labels(fleet):
    v = rows_by(V.vehicle_rental_stats_12mo(fleet, AS_OF), "vehicle_id")
    # R-edge-in counts, R-edge-out does not; the cancelled rental never counts.
    assert v["BUSY"]["total_rentals_12mo"] == 1
    assert v["IDLE"]["total_rentals_12mo"] == 0
    assert v["IDLE"]["activity_level"] == "No Activity"
    assert v["IDLE"]["customer_satisfaction_level"] == "No Ratings"
    assert v["IDLE"]["revenue_per_day_owned"] is None  # acquired on the snapshot date
    assert v["LONG"]["utilization_rate_percent"] == Decimal("109.6")  # two overlapping 200-day rentals


def test_services_no_fan_out_and_labels(fleet):
    m = rows_by(V.vehicle_maintenance_stats_12mo(fleet, AS_OF), "vehicle_id")
    # M1, M2, M3 (once) and the scheduled M-future; M-old is before the window.
    assert m["BUSY"]["events_12mo"] == 4
    assert m["BUSY"]["cost_12mo"] == Decimal("40.00")
    assert m["BUSY"]["repairs_12mo"] == 1 and m["BUSY"]["reliability_rating"] == "Good"
    assert m["IDLE"]["events_12mo"] == 0 and m["IDLE"]["reliability_rating"] == "Excellent"
    assert m["IDLE"]["maintenance_cost_category"] == "Low Cost"
    p = rows_by(V.vehicle_performance(fleet, AS_OF), "vehicle_id")
    assert p["BUSY"]["maintenance_events_12mo"] == 4 and p["BUSY"]["total_rentals_12mo"] == 1
    assert p["BUSY"]["total_revenue_12mo"] == Decimal("100.00")


def test_service_status_and_wear(fleet):
    s = rows_by(V.vehicle_maintenance_status(fleet, AS_OF), "vehicle_id")
    assert s["DUE"]["maintenance_status"] == "Due Soon" and s["DUE"]["miles_to_next_maintenance"] == 500
    assert s["IDLE"]["avg_miles_per_year"] is None  # acquired this year
    assert s["V1"]["avg_miles_per_year"] == Decimal("2500")  # 10000 miles over 4 calendar years


def test_customer_scope_tenure_and_mode(fleet):
    c = rows_by(C.customer_insights(fleet, AS_OF), "customer_id")
    assert c["TIE"]["years_as_customer"] == 1  # joined 2023-12-31
    assert c["TIE"]["rentals_12mo"] == 2  # cancelled and future rentals both count
    assert c["TIE"]["preferred_vehicle_type"] == "Cargo Van"  # tie goes to the smaller value
    assert c["TIE"]["rental_frequency_segment"] == "Frequent" and c["TIE"]["lifetime_value_segment"] == "Premium Value"
    assert c["TIE"]["avg_revenue_per_rental"] is None
    assert c["NOLAST"]["recent_activity_level"] == "Low Activity"


def test_revenue_rollup_excludes_unfinished(fleet):
    r = R.revenue_analysis(fleet).collect()
    total = sum(x["total_rentals"] for x in r)
    completed = R.rental_analytics(fleet).where("rental_status = 'Completed'").count()
    assert total == completed


@pytest.mark.parametrize(
    "value,label",
    [(0, "Inactive"), (1, "One-Time"), (5, "Occasional"), (6, "Regular"), (15, "Regular"), (16, "Frequent"), (None, "Frequent")],
)
def test_frequency_segments(spark, tmp_path, value, label):
    t = write_tables(spark, str(tmp_path), {"customers": [customer("X", total_rentals=value)]})
    assert C.customer_lifetime_segments(t, AS_OF).first()["rental_frequency_segment"] == label
