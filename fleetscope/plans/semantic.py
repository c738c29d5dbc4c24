"""The labelled rental view and self-service summaries over it.

Every column of ``rental_semantic`` is declared once with its business label,
its source and a description.  The view is assembled from only the sources
the requested columns need, so a summary over three labelled columns does
not pay for the vehicle and service joins it never reads.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.expressions import DEFAULT_AS_OF, SUM_TYPE, joined_name
from fleetscope.operators.joins import lookup, site_lookup
from fleetscope.plans import customers as C
from fleetscope.plans import rentals as R
from fleetscope.plans import vehicles as V
from fleetscope.sources.tables import FleetTables

RENTAL, CUSTOMER, VEHICLE, FLEET = "rental", "customer", "vehicle", "fleet"


@dataclass(frozen=True)
class Field:
    label: str
    source: str  # which view the value comes from
    column: str  # its column there
    description: str = ""

    @property
    def name(self) -> str:
        return self.label.lower().replace(" ", "_")


FIELDS: tuple[Field, ...] = (
    Field("rental_id", RENTAL, "rental_id", "Rental identifier"),
    Field("Rental Start Date", RENTAL, "rental_start_date", "When the vehicle was picked up"),
    Field("Rental End Date", RENTAL, "rental_end_date", "When the rental was due to end"),
    Field("Actual Return Date", RENTAL, "actual_return_date", "When the vehicle came back"),
    Field("Rental Status", RENTAL, "rental_status", "Reserved, Active, Completed or Cancelled"),
    Field("Late Return", RENTAL, "is_late_return", "Returned after the agreed end time"),
    Field("Hours Late", RENTAL, "late_hours", "Hours past the end time; negative when early"),
    Field("customer_id", RENTAL, "customer_id", "Customer identifier"),
    Field("Customer Name", RENTAL, "customer_name", "First and last name"),
    Field("Customer Tier", RENTAL, "customer_tier", "Standard, Pro or Business account"),
    Field("Years as Customer", CUSTOMER, "years_as_customer", "Calendar years since joining"),
    Field("Customer Lifetime Rentals", CUSTOMER, "lifetime_rentals", "Rentals on record for the customer"),
    Field("Customer Lifetime Spent", CUSTOMER, "lifetime_spent", "Spend on record for the customer"),
    Field("Customer Frequency Segment", CUSTOMER, "rental_frequency_segment", "Segment by lifetime rentals"),
    Field("Customer Value Segment", CUSTOMER, "lifetime_value_segment", "Segment by lifetime spend"),
    Field("Customer Activity Level", CUSTOMER, "recent_activity_level", "Activity over the trailing year"),
    Field("vehicle_id", RENTAL, "vehicle_id", "Vehicle identifier"),
    Field("Vehicle Type", RENTAL, "vehicle_type", "Pickup Truck, Cargo Van, Moving Truck or Trailer"),
    Field("Vehicle Size", RENTAL, "vehicle_subtype", "Size or variant of the vehicle"),
    Field("Vehicle Make Model", RENTAL, "vehicle_make_model", "Make and model"),
    Field("Vehicle Year", RENTAL, "vehicle_year", "Model year"),
    Field("Vehicle Current City", VEHICLE, "current_city", "City where the vehicle is based now"),
    Field("Vehicle Current State", VEHICLE, "current_state", "State where the vehicle is based now"),
    Field("Vehicle Status", VEHICLE, "vehicle_status", "Available, Rented, Maintenance or Out of Service"),
    Field("Vehicle Utilization Rate", VEHICLE, "utilization_rate_percent", "Rented days in the trailing year per 365, in percent"),
    Field("Vehicle Activity Level", VEHICLE, "activity_level", "Band of trailing-year completed rentals"),
    Field("Pickup City", RENTAL, "pickup_city", "City of the pickup site"),
    Field("Pickup State", RENTAL, "pickup_state", "State of the pickup site"),
    Field("Dropoff City", RENTAL, "dropoff_city", "City of the dropoff site"),
    Field("Dropoff State", RENTAL, "dropoff_state", "State of the dropoff site"),
    Field("Trip Type", RENTAL, "trip_type", "Round trip, local, in-state or interstate one-way"),
    Field("Miles Driven", RENTAL, "miles_driven", "Miles driven during the rental"),
    Field("Rental Duration Hours", RENTAL, "actual_rental_hours", "Hours from pickup to return"),
    Field("Distance Category", RENTAL, "distance_category", "Band of miles driven"),
    Field("Duration Category", RENTAL, "duration_category", "Band of rental hours"),
    Field("Total Revenue", RENTAL, "total_amount", "Sum of the six charges of the rental"),
    Field("Base Rate", RENTAL, "base_rate", "Base charge"),
    Field("Mileage Charges", RENTAL, "mileage_charges", "Charge for miles driven"),
    Field("Equipment Charges", RENTAL, "equipment_charges", "Charge for hired equipment"),
    Field("Fuel Charges", RENTAL, "fuel_charges", "Charge for fuel"),
    Field("Late Fees", RENTAL, "late_fees", "Fee for returning late"),
    Field("Damage Fees", RENTAL, "damage_fees", "Fee for damage"),
    Field("Revenue per Mile", RENTAL, "revenue_per_mile", "Total revenue per mile driven"),
    Field("Revenue per Hour", RENTAL, "revenue_per_hour", "Total revenue per rental hour"),
    Field("Payment Method", RENTAL, "payment_method", "How the rental was paid"),
    Field("Reservation Channel", RENTAL, "reservation_channel", "Where the rental was booked"),
    Field("Customer Rating", RENTAL, "customer_rating", "Stars given by the customer"),
    Field("Rental Year", RENTAL, "rental_year", "Year of pickup"),
    Field("Rental Month", RENTAL, "rental_month", "Month number of pickup"),
    Field("Rental Month Name", RENTAL, "rental_month_name", "Month name of pickup"),
    Field("Rental Quarter", RENTAL, "rental_quarter", "Quarter of pickup"),
    Field("Rental Day of Week", RENTAL, "rental_day_of_week", "Weekday of pickup"),
    Field("Rental Day Type", RENTAL, "rental_day_type", "Weekend or weekday"),
    Field("Seasonal Period", RENTAL, "seasonal_period", "Summer peak, shoulder, winter holiday or regular"),
    Field("Vehicle Maintenance Status", FLEET, "maintenance_status", "Overdue, due soon, upcoming or current"),
    Field("Days Since Last Maintenance", FLEET, "days_since_maintenance", "Days since the last service"),
    Field("Miles to Next Maintenance", FLEET, "miles_to_next_maintenance", "Miles left before the next service"),
    Field("Vehicle Reliability Rating", FLEET, "reliability_rating", "Band of trailing-year repairs"),
    Field("Vehicle Maintenance Cost Category", FLEET, "maintenance_cost_category", "Band of trailing-year service cost"),
)

FIELD_BY_NAME = {f.name: f for f in FIELDS}
SEMANTIC_COLUMNS = [f.name for f in FIELDS]

# Rental-view columns that come from the customer and vehicle lookups.
_CUSTOMER_BASE = {"customer_name", "customer_tier"}
_VEHICLE_BASE = {"vehicle_type", "vehicle_subtype", "vehicle_make_model", "vehicle_year"}


def _labelled(c: Column, f: Field) -> Column:
    return c.alias(f.name, metadata={"label": f.label, "comment": f.description})


def _customer_dim(t: FleetTables, as_of, needed: set[str]) -> DataFrame | None:
    cols = [c for c in needed if c in _CUSTOMER_BASE or FIELD_BY_NAME_SOURCE.get(c) == CUSTOMER]
    if not cols:
        return None
    base = t.customers
    exprs = {
        "customer_name": joined_name("first_name", "last_name").alias("customer_name"),
        "customer_tier": F.col("customer_tier"),
        "lifetime_rentals": F.col("total_rentals").alias("lifetime_rentals"),
        "lifetime_spent": F.col("total_spent").alias("lifetime_spent"),
    }
    life = C.lifetime_columns(as_of)
    exprs.update({k: life[k] for k in ("years_as_customer", "rental_frequency_segment", "lifetime_value_segment")})
    if "recent_activity_level" in cols:
        recent = C.recent_aggregates(t, as_of, with_preferences=False).select("customer_id", "_rentals")
        base = lookup(base, recent, "customer_id")
        exprs["recent_activity_level"] = C.recent_columns()["recent_activity_level"]
    return base.select("customer_id", *[exprs[c] for c in sorted(set(cols))])


def _vehicle_dim(t: FleetTables, as_of, needed: set[str]) -> DataFrame | None:
    cols = [c for c in needed if c in _VEHICLE_BASE or FIELD_BY_NAME_SOURCE.get(c) in (VEHICLE, FLEET)]
    if not cols:
        return None
    base = t.vehicles
    exprs = {
        "vehicle_type": F.col("vehicle_type"),
        "vehicle_subtype": F.col("vehicle_subtype"),
        "vehicle_make_model": joined_name("make", "model").alias("vehicle_make_model"),
        "vehicle_year": F.col("year").alias("vehicle_year"),
        "vehicle_status": F.col("vehicle_status"),
        "current_city": F.col("current_city"),
        "current_state": F.col("current_state"),
    }
    status = dict(zip(V.STATUS_COLUMNS[1:], V.status_columns(as_of)))
    exprs.update({k: status[k] for k in ("maintenance_status", "days_since_maintenance", "miles_to_next_maintenance")})
    if {"current_city", "current_state"} & set(cols):
        base = site_lookup(base, t.locations, "current_location_id", {"city": "current_city", "state": "current_state"})
    if {"utilization_rate_percent", "activity_level"} & set(cols):
        base = lookup(base, V.rental_aggregates(t, as_of).select("vehicle_id", "_rentals", "_days"), "vehicle_id")
        rental = V.rental_stat_columns(as_of)
        exprs["utilization_rate_percent"] = rental["utilization_rate_percent"]
        exprs["activity_level"] = rental["activity_level"]
    if {"reliability_rating", "maintenance_cost_category"} & set(cols):
        base = lookup(base, V.maintenance_aggregates(t, as_of).select("vehicle_id", "_repairs", "_cost"), "vehicle_id")
        m = dict(zip(V.MAINTENANCE_STAT_COLUMNS[1:], V.maintenance_stat_columns()))
        exprs["reliability_rating"] = m["reliability_rating"]
        exprs["maintenance_cost_category"] = m["maintenance_cost_category"]
    return base.select("vehicle_id", *[exprs[c] for c in sorted(set(cols))])


FIELD_BY_NAME_SOURCE = {f.column: f.source for f in FIELDS}


def rental_semantic(t: FleetTables, as_of=DEFAULT_AS_OF, columns: list[str] | None = None) -> DataFrame:
    """One labelled row per current rental: rental analytics plus customer, vehicle and fleet figures.

    ``columns`` (semantic names) limits the view to those columns and the
    joins they need; by default all 59 columns are produced.
    """
    names = SEMANTIC_COLUMNS if columns is None else list(columns)
    fields = [FIELD_BY_NAME[n] for n in names]
    needed = {f.column for f in fields}
    facts = R.enriched_rentals(t, _customer_dim(t, as_of, needed), _vehicle_dim(t, as_of, needed))
    return facts.select(*[_labelled(F.col(f.column), f) for f in fields])


@dataclass(frozen=True)
class Measure:
    name: str
    label: str
    description: str
    build: object  # function of the semantic frame's columns -> aggregate Column
    inputs: tuple[str, ...]


DEFAULT_MEASURES: tuple[Measure, ...] = (
    Measure("rentals", "Rentals", "Number of rentals", lambda: F.count(F.lit(1)), ()),
    Measure(
        "total_revenue", "Total Revenue", "Sum of rental totals",
        lambda: F.sum("total_revenue").cast(SUM_TYPE), ("total_revenue",),
    ),
    Measure(
        "average_rating", "Average Rating", "Mean customer rating of rated rentals",
        lambda: R.mean_of("customer_rating"), ("customer_rating",),
    ),
)


def semantic_summary(
    t: FleetTables,
    as_of=DEFAULT_AS_OF,
    dimensions: tuple[str, ...] = ("customer_tier", "trip_type"),
    measures: tuple[Measure, ...] = DEFAULT_MEASURES,
    filters: dict[str, object] | None = None,
) -> DataFrame:
    """Chosen measures by chosen labelled dimensions under equality filters.

    The default is completed rentals by customer tier and trip type; output
    columns keep their business labels and descriptions as column metadata.
    """
    filters = {"rental_status": "Completed"} if filters is None else filters
    needed = list(dict.fromkeys([*dimensions, *[i for m in measures for i in m.inputs], *filters]))
    view = rental_semantic(t, as_of, needed)
    for name, value in filters.items():
        view = view.where(F.col(name) == F.lit(value))
    out = view.groupBy(*dimensions).agg(*[m.build().alias(m.name) for m in measures])
    dims = [_labelled(F.col(d), FIELD_BY_NAME[d]) for d in dimensions]
    meas = [F.col(m.name).alias(m.name, metadata={"label": m.label, "comment": m.description}) for m in measures]
    return out.select(*dims, *meas)
