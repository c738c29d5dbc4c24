"""Rental listings and catalogue gaps: repeatable samples, numbering, paging, derived status, stock gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.expressions import DEFAULT_AS_OF, hash_bucket, ts_lit
from fleetscope.operators.ranking import dense_numbering, page
from fleetscope.operators.versions import current_rentals
from fleetscope.schemas import RENTALS
from fleetscope.sources.tables import FleetTables


def hash_sample_rentals(t: FleetTables, salt: str = "7000", pct: int = 60) -> DataFrame:
    """Current rentals whose salted-hash bucket (0-99) is below ``pct``; the same rows on any engine."""
    r = current_rentals(t.rentals).select("rental_id", hash_bucket("rental_id", salt, 100).alias("bucket"))
    return r.where(F.col("bucket") < pct)


def sequential_rental_numbers(t: FleetTables) -> DataFrame:
    """Dense 1..n numbering of current rentals by start time, then id."""
    r = current_rentals(t.rentals).select("rental_id", "rental_start_date")
    return dense_numbering(r, "rental_start_date", "rental_id", "rental_number").select(
        "rental_id", "rental_start_date", "rental_number"
    )


def rental_page(t: FleetTables, n: int = 100, offset: int = 0) -> DataFrame:
    """Positions offset+1..offset+n of current rentals in rental_id order, with all their columns.

    The page is found on the ids alone; only its rentals are then looked up, by
    its ``n`` ids.
    """
    ids = page(t.rentals.select(F.col("rental_id").alias("_id")).distinct(), "_id", n, offset)
    shown = t.rentals.join(F.broadcast(ids), F.col("rental_id").eqNullSafe(F.col("_id")))
    return current_rentals(shown).select("position", *RENTALS.names)


def rental_status_as_of(t: FleetTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each current rental's status derived from its times at ``as_of``, beside the stored status."""
    at = ts_lit(as_of)
    derived = (
        F.when(F.col("rental_start_date") > at, "Reserved")
        .when(F.col("rental_end_date") > at, "Active")
        .when(F.lower(F.trim("rental_status")) == "cancelled", "Cancelled")
        .otherwise("Completed")
    )
    return current_rentals(t.rentals).select(
        "rental_id", F.col("rental_status").alias("stored_status"), derived.alias("derived_status")
    )


def equipment_stock_gaps(t: FleetTables) -> DataFrame:
    """Catalogue items each active site does not stock (no active row with a positive quantity).

    The catalogue (distinct non-NULL type and name pairs of the fixed-size
    inventory table) is small and bounded, so it is gathered once as an
    array by a scalar subquery and expanded per site; what a site holds is
    then removed with an anti-join.
    """
    inv = t.equipment_inventory
    catalogue = (
        inv.where(F.col("equipment_type").isNotNull() & F.col("equipment_name").isNotNull())
        .select("equipment_type", "equipment_name").distinct()
        .agg(F.collect_list(F.struct("equipment_type", "equipment_name"))).scalar()
    )
    wanted = t.locations.where(F.col("is_active")).select(
        "location_id", F.explode(catalogue).alias("item")
    ).select("location_id", "item.equipment_type", "item.equipment_name")
    held = inv.where(F.col("is_active") & (F.col("quantity_available") > 0)).select(
        "location_id", "equipment_type", "equipment_name"
    )
    return wanted.join(held, ["location_id", "equipment_type", "equipment_name"], "left_anti")
