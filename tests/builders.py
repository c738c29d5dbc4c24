"""Small hand-built tables for edge-case tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from fleetscope.schemas import TABLES
from fleetscope.sources.tables import FleetTables

T0 = dt.datetime(2024, 1, 1, 0, 0)


def d(value: str) -> Decimal:
    return Decimal(value)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def site(location_id: str, city: str | None, state: str | None, **kw) -> dict:
    row = dict(location_id=location_id, location_name=f"{city} Depot", address="1 Main St", city=city, state=state,
               zip_code="00000", country="USA", latitude=d("40.00000000"), longitude=d("-100.00000000"),
               location_type="Dealer", phone="555-0100", hours_of_operation="9-5", is_active=True,
               created_date=T0, updated_date=T0)
    row.update(kw)
    return row


def vehicle(vehicle_id: str, **kw) -> dict:
    row = dict(vehicle_id=vehicle_id, vin=f"VIN{vehicle_id}", vehicle_type="Trailer", vehicle_subtype="4x8",
               make="Make", model="Model", year=2020, license_plate="ABC123", current_location_id="L1",
               vehicle_status="Available", mileage=10000, fuel_type="Gasoline", cargo_capacity_cubic_feet=100,
               max_load_weight_lbs=1000, daily_rate=d("19.95"), mileage_rate=d("0.990"),
               acquisition_date=dt.date(2020, 1, 1), last_maintenance_date=dt.date(2024, 5, 1),
               next_maintenance_due_mileage=15000, is_active=True, created_date=T0, updated_date=T0)
    row.update(kw)
    return row


def customer(customer_id: str, **kw) -> dict:
    row = dict(customer_id=customer_id, first_name="Ada", last_name="Byron", email="ada@example.com",
               phone="555-0101", date_of_birth=dt.date(1990, 1, 1), drivers_license_number="X1",
               drivers_license_state="WY", address="2 Main St", city="Riverton", state="WY", zip_code="00001",
               country="USA", customer_since=dt.date(2020, 1, 1), customer_tier="Standard", total_rentals=3,
               total_spent=d("300.00"), credit_score_range="670-739", is_active=True, created_date=T0, updated_date=T0)
    row.update(kw)
    return row


def rental(rental_id: str, start: str, days: float = 1, **kw) -> dict:
    s = ts(start)
    end = s + dt.timedelta(days=days)
    row = dict(rental_id=rental_id, customer_id="C1", vehicle_id="V1", pickup_location_id="L1",
               dropoff_location_id="L1", rental_start_date=s, rental_end_date=end, planned_return_date=end,
               actual_return_date=end, start_mileage=1000, end_mileage=1100, miles_driven=100,
               rental_duration_hours=int(days * 24), base_rate=d("100.00"), mileage_charges=d("0.00"),
               equipment_charges=d("0.00"), fuel_charges=d("0.00"), late_fees=d("0.00"), damage_fees=d("0.00"),
               total_amount=d("100.00"), payment_method="Credit Card", rental_status="Completed",
               reservation_channel="Website", customer_rating=5, created_date=s, updated_date=s)
    row.update(kw)
    return row


def service(maintenance_id: str, vehicle_id: str, date: str, **kw) -> dict:
    row = dict(maintenance_id=maintenance_id, vehicle_id=vehicle_id, maintenance_type="Preventive",
               maintenance_category="Engine", description="Oil change", service_date=dt.date.fromisoformat(date),
               mileage_at_service=9000, labor_hours=d("1.00"), parts_cost=d("5.00"), labor_cost=d("5.00"),
               total_cost=d("10.00"), service_provider="In-House Service", technician_id="T1",
               vehicle_out_of_service_hours=2, next_service_due_mileage=12000,
               next_service_due_date=dt.date.fromisoformat(date) + dt.timedelta(days=90), warranty_claim=False,
               created_date=T0, updated_date=T0)
    row.update(kw)
    return row


def reading(telemetry_id: str, vehicle_id: str, when: str, **kw) -> dict:
    t = ts(when)
    row = dict(telemetry_id=telemetry_id, vehicle_id=vehicle_id, rental_id=None, timestamp=t,
               latitude=d("40.00000000"), longitude=d("-100.00000000"), speed_mph=30, engine_rpm=1500,
               fuel_level_percent=50, engine_temperature_f=190, odometer_reading=1000,
               harsh_braking_event=False, harsh_acceleration_event=False, speeding_event=False,
               idle_time_minutes=0, fuel_consumption_rate=d("15.00"), created_date=t)
    row.update(kw)
    return row


def write_tables(spark: SparkSession, folder: str, tables: dict[str, list[dict]]) -> FleetTables:
    """Write each table (missing ones empty) as ``folder/NAME.parquet`` and return the bundle."""
    for name, table in TABLES.items():
        rows = tables.get(name, [])
        data = [tuple(r.get(c) for c in table.names) for r in rows]
        spark.createDataFrame(data, table.schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return FleetTables(spark, folder)
