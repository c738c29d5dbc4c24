"""Declared model of the eight rental-fleet tables.

Everything a job needs to know about a table lives here: its Spark schema,
the declared maximum length of each text column, the defaults an insert
fills in, its key, its required columns, its foreign keys and the allowed
values of its enumerated columns.  Jobs read tables with these schemas, so
nothing is inferred from the data.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
B = T.BooleanType()
D = T.DateType()
TS = T.TimestampNTZType()


def dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    length: int | None = None  # declared maximum number of characters
    default: object = None  # literal default, or "AS_OF" for load-time stamps
    has_default: bool = False


def col(name, dtype, length=None, **kw) -> Column:
    if "default" in kw:
        return Column(name, dtype, length, kw["default"], True)
    return Column(name, dtype, length)


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    domains: dict = field(default_factory=dict)
    fixed_size: bool = False  # size does not grow with the business

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")


AS_OF_DEFAULT = "AS_OF"

LOCATIONS = Table(
    "locations",
    (
        col("location_id", S, 20),
        col("location_name", S, 200),
        col("address", S, 500),
        col("city", S, 100),
        col("state", S, 50),
        col("zip_code", S, 20),
        col("country", S, 50, default="USA"),
        col("latitude", dec(10, 8)),
        col("longitude", dec(11, 8)),
        col("location_type", S, 50),
        col("phone", S, 20),
        col("hours_of_operation", S, 200),
        col("is_active", B, default=True),
        col("created_date", TS, default=AS_OF_DEFAULT),
        col("updated_date", TS, default=AS_OF_DEFAULT),
    ),
    key=("location_id",),
    required=("location_name",),
    # Allowed site types.
    domains={"location_type": ("Company Store", "Dealer", "Container Site")},
    fixed_size=True,
)

VEHICLES = Table(
    "vehicles",
    (
        col("vehicle_id", S, 20),
        col("vin", S, 17),
        col("vehicle_type", S, 50),
        col("vehicle_subtype", S, 50),
        col("make", S, 50),
        col("model", S, 50),
        col("year", I),
        col("license_plate", S, 20),
        col("current_location_id", S, 20),
        col("vehicle_status", S, 30, default="Available"),
        col("mileage", I, default=0),
        col("fuel_type", S, 20, default="Gasoline"),
        col("cargo_capacity_cubic_feet", I),
        col("max_load_weight_lbs", I),
        col("daily_rate", dec(8, 2)),
        col("mileage_rate", dec(5, 3)),
        col("acquisition_date", D),
        col("last_maintenance_date", D),
        col("next_maintenance_due_mileage", I),
        col("is_active", B, default=True),
        col("created_date", TS, default=AS_OF_DEFAULT),
        col("updated_date", TS, default=AS_OF_DEFAULT),
    ),
    key=("vehicle_id",),
    required=("vehicle_type",),
    # Allowed vehicle types, statuses and fuels.
    domains={
        "vehicle_type": ("Pickup Truck", "Cargo Van", "Moving Truck", "Trailer"),
        "vehicle_status": ("Available", "Rented", "Maintenance", "Out of Service"),
        "fuel_type": ("Gasoline", "Diesel", "Electric"),
    },
)

CUSTOMERS = Table(
    "customers",
    (
        col("customer_id", S, 20),
        col("first_name", S, 100),
        col("last_name", S, 100),
        col("email", S, 200),
        col("phone", S, 20),
        col("date_of_birth", D),
        col("drivers_license_number", S, 50),
        col("drivers_license_state", S, 50),
        col("address", S, 500),
        col("city", S, 100),
        col("state", S, 50),
        col("zip_code", S, 20),
        col("country", S, 50, default="USA"),
        col("customer_since", D),
        col("customer_tier", S, 20, default="Standard"),
        col("total_rentals", I, default=0),
        col("total_spent", dec(10, 2), default="0.00"),
        col("credit_score_range", S, 20),
        col("is_active", B, default=True),
        col("created_date", TS, default=AS_OF_DEFAULT),
        col("updated_date", TS, default=AS_OF_DEFAULT),
    ),
    key=("customer_id",),
    # Allowed tiers and credit bands.
    domains={
        "customer_tier": ("Standard", "Pro", "Business"),
        "credit_score_range": ("300-579", "580-669", "670-739", "740-799", "800-850"),
    },
)

EQUIPMENT_INVENTORY = Table(
    "equipment_inventory",
    (
        col("equipment_id", S, 20),
        col("equipment_type", S, 50),
        col("equipment_name", S, 100),
        col("location_id", S, 20),
        col("quantity_available", I, default=0),
        col("daily_rate", dec(6, 2)),
        col("replacement_cost", dec(8, 2)),
        col("is_active", B, default=True),
        col("created_date", TS, default=AS_OF_DEFAULT),
        col("updated_date", TS, default=AS_OF_DEFAULT),
    ),
    key=("equipment_id",),
    required=("equipment_type",),
    # Allowed equipment types.
    domains={"equipment_type": ("Dolly", "Furniture Pad", "Tie Down", "Box", "Tape")},
    fixed_size=True,
)

RENTALS = Table(
    "rentals",
    (
        col("rental_id", S, 20),
        col("customer_id", S, 20),
        col("vehicle_id", S, 20),
        col("pickup_location_id", S, 20),
        col("dropoff_location_id", S, 20),
        col("rental_start_date", TS),
        col("rental_end_date", TS),
        col("planned_return_date", TS),
        col("actual_return_date", TS),
        col("start_mileage", I),
        col("end_mileage", I),
        col("miles_driven", I),
        col("rental_duration_hours", I),
        col("base_rate", dec(8, 2)),
        col("mileage_charges", dec(8, 2), default="0.00"),
        col("equipment_charges", dec(8, 2), default="0.00"),
        col("fuel_charges", dec(8, 2), default="0.00"),
        col("late_fees", dec(8, 2), default="0.00"),
        col("damage_fees", dec(8, 2), default="0.00"),
        col("total_amount", dec(10, 2)),
        col("payment_method", S, 30),
        col("rental_status", S, 30, default="Active"),
        col("reservation_channel", S, 30),
        col("customer_rating", I),
        col("created_date", TS, default=AS_OF_DEFAULT),
        col("updated_date", TS, default=AS_OF_DEFAULT),
    ),
    key=("rental_id",),
    required=("customer_id", "vehicle_id", "pickup_location_id", "rental_start_date"),
    # Allowed payment methods, statuses and booking channels.
    domains={
        "payment_method": ("Credit Card", "Debit Card", "Cash", "Corporate Account"),
        "rental_status": ("Reserved", "Active", "Completed", "Cancelled"),
        "reservation_channel": ("Website", "Mobile App", "Phone", "In-Store"),
    },
)

VEHICLE_TELEMETRY = Table(
    "vehicle_telemetry",
    (
        col("telemetry_id", S, 30),
        col("vehicle_id", S, 20),
        col("rental_id", S, 20),
        col("timestamp", TS),
        col("latitude", dec(10, 8)),
        col("longitude", dec(11, 8)),
        col("speed_mph", I),
        col("engine_rpm", I),
        col("fuel_level_percent", I),
        col("engine_temperature_f", I),
        col("odometer_reading", I),
        col("harsh_braking_event", B, default=False),
        col("harsh_acceleration_event", B, default=False),
        col("speeding_event", B, default=False),
        col("idle_time_minutes", I, default=0),
        col("fuel_consumption_rate", dec(5, 2)),
        col("created_date", TS, default=AS_OF_DEFAULT),
    ),
    key=("telemetry_id",),
    required=("vehicle_id", "timestamp"),
)

MAINTENANCE_EVENTS = Table(
    "maintenance_events",
    (
        col("maintenance_id", S, 20),
        col("vehicle_id", S, 20),
        col("maintenance_type", S, 50),
        col("maintenance_category", S, 50),
        col("description", S),
        col("service_date", D),
        col("mileage_at_service", I),
        col("labor_hours", dec(5, 2)),
        col("parts_cost", dec(8, 2), default="0.00"),
        col("labor_cost", dec(8, 2), default="0.00"),
        col("total_cost", dec(8, 2)),
        col("service_provider", S, 100),
        col("technician_id", S, 20),
        col("vehicle_out_of_service_hours", I, default=0),
        col("next_service_due_mileage", I),
        col("next_service_due_date", D),
        col("warranty_claim", B, default=False),
        col("created_date", TS, default=AS_OF_DEFAULT),
        col("updated_date", TS, default=AS_OF_DEFAULT),
    ),
    key=("maintenance_id",),
    required=("vehicle_id", "maintenance_type", "service_date"),
    # Allowed service types, categories and providers.
    domains={
        "maintenance_type": ("Preventive", "Repair", "Inspection", "Recall"),
        "maintenance_category": ("Engine", "Transmission", "Brakes", "Tires", "Body", "Electrical"),
        "service_provider": ("In-House Service", "Third Party Shop"),
    },
)

RENTAL_EQUIPMENT = Table(
    "rental_equipment",
    (
        col("rental_id", S, 20),
        col("equipment_id", S, 20),
        col("quantity", I, default=1),
        col("daily_rate", dec(6, 2)),
        col("total_charge", dec(8, 2)),
        col("created_date", TS, default=AS_OF_DEFAULT),
    ),
    key=("rental_id", "equipment_id"),
)

# Readings of the add-on trackers, a feed beside the tables that are loaded.
TRACKER_READINGS = Table(
    "tracker_readings",
    (
        col("reading_id", S),
        col("vehicle_id", S, 20),
        col("rental_id", S, 20),
        col("timestamp", TS),
        col("latitude", dec(10, 8)),
        col("longitude", dec(11, 8)),
        col("battery_percent", I),
        col("created_date", TS),
    ),
    key=("reading_id",),
)

# Tables in load order: parents before children.
TABLES: dict[str, Table] = {
    t.name: t
    for t in (
        LOCATIONS,
        VEHICLES,
        CUSTOMERS,
        EQUIPMENT_INVENTORY,
        RENTALS,
        RENTAL_EQUIPMENT,
        MAINTENANCE_EVENTS,
        VEHICLE_TELEMETRY,
    )
}

# The eleven declared references: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("vehicles", "current_location_id", "locations", "location_id"),
    ("equipment_inventory", "location_id", "locations", "location_id"),
    ("rentals", "customer_id", "customers", "customer_id"),
    ("rentals", "vehicle_id", "vehicles", "vehicle_id"),
    ("rentals", "pickup_location_id", "locations", "location_id"),
    ("rentals", "dropoff_location_id", "locations", "location_id"),
    ("vehicle_telemetry", "vehicle_id", "vehicles", "vehicle_id"),
    ("vehicle_telemetry", "rental_id", "rentals", "rental_id"),
    ("maintenance_events", "vehicle_id", "vehicles", "vehicle_id"),
    ("rental_equipment", "rental_id", "rentals", "rental_id"),
    ("rental_equipment", "equipment_id", "equipment_inventory", "equipment_id"),
)

# Ratings are stars from one to five.
RATING_RANGE = (1, 5)
