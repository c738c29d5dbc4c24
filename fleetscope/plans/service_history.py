"""What rentals and services together tell about a vehicle: its state in the past, and who bore its repairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions import labels as L
from fleetscope.functions.expressions import DEFAULT_AS_OF, SUM_TYPE, as_datetime, date_lit, shift_months
from fleetscope.operators.versions import current_rentals, distinct_records
from fleetscope.sources.tables import FleetTables


def repair_cost_recovery(t: FleetTables) -> DataFrame:
    """Repairs set against the damage fee of the vehicle's last renter before them, per rental.

    Holds every rental with a repair or a damage fee; a negative unrecovered
    cost means that the fee was higher.  Repairs and rentals meet by date, so
    each vehicle is first reduced to one row a day: a vehicle with very many
    of either still makes a small sorted group.
    """
    rentals = current_rentals(t.rentals.select(
        "rental_id", "vehicle_id", "customer_id", "rental_start_date", "damage_fees", "rental_status", "updated_date"
    )).where(F.lower(F.trim("rental_status")).isin("active", "completed"))
    repairs = distinct_records(
        t.maintenance_events.where("maintenance_type = 'Repair'"), ["maintenance_id", "vehicle_id", "service_date", "parts_cost", "labor_cost"]
    )
    last_of_day = rentals.groupBy("vehicle_id", F.to_date("rental_start_date").alias("day")).agg(
        F.max(F.struct("rental_start_date", "rental_id")).alias("rental")
    )
    repaired = repairs.groupBy("vehicle_id", F.col("service_date").alias("day")).agg(
        F.count("*").alias("repairs"), F.sum(F.col("parts_cost") + F.col("labor_cost")).alias("cost")
    )
    # one row per vehicle and day, whichever of the two happened, so a rental of the day itself counts as well
    days = last_of_day.join(repaired, ["vehicle_id", "day"], "full")
    so_far = Window.partitionBy("vehicle_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_rental = (
        days.withColumn("rental_id", F.last("rental.rental_id", ignorenulls=True).over(so_far))
        .where("repairs is not null and rental_id is not null")
        .groupBy("rental_id").agg(F.sum("repairs").alias("repairs"), F.sum("cost").alias("cost"))
    )
    cost = F.coalesce("cost", F.lit(0)).cast(SUM_TYPE)
    return rentals.join(per_rental, "rental_id", "left").where("repairs is not null or damage_fees > 0").select(
        "rental_id", "vehicle_id", "customer_id", "damage_fees", F.coalesce("repairs", F.lit(0)).cast("long").alias("repairs"),
        cost.alias("repair_cost"), (cost - F.col("damage_fees")).cast(SUM_TYPE).alias("unrecovered_cost"),
    )


def vehicle_history_month_ends(t: FleetTables, as_of=DEFAULT_AS_OF, months: int = 24) -> DataFrame:
    """Site, mileage and maintenance status of each vehicle at the last days of past months.

    Worked out from returns and services, for the time before snapshots were
    kept.  Each month contributes only its latest return, reading and service
    per vehicle; the latest ones up to a month are the latest of those.
    """
    this_month = as_datetime(as_of).replace(day=1)
    month_ends = F.transform(
        F.sequence(date_lit(shift_months(this_month, -months)), date_lit(shift_months(this_month, -1)), F.expr("interval 1 month")), F.last_day
    )
    returns = current_rentals(t.rentals.select(
        "rental_id", "vehicle_id", "pickup_location_id", "dropoff_location_id", "actual_return_date", "end_mileage", "updated_date"
    )).select(
        "vehicle_id", F.to_date("actual_return_date").alias("date"), F.col("end_mileage").alias("mileage"),
        F.struct("actual_return_date", "rental_id", F.coalesce("dropoff_location_id", "pickup_location_id").alias("site")).alias("return"),
    )
    services = t.maintenance_events.select(
        "vehicle_id", F.col("service_date").alias("date"), F.col("mileage_at_service").alias("mileage"),
        F.struct("service_date", "maintenance_id", "next_service_due_mileage").alias("service"),
    )
    latest = (
        returns.unionByName(services, allowMissingColumns=True)
        .where(F.col("date") < date_lit(this_month))
        # what happened before the first month counts from that month on
        .groupBy("vehicle_id", F.greatest(F.last_day("date"), month_ends[0]).alias("month_end"))
        .agg(F.max("return").alias("return"), F.max("service").alias("service"),
             F.max(F.when(F.col("mileage").isNotNull(), F.struct("date", "mileage"))).alias("reading"))
    )
    fleet = t.vehicles.select("vehicle_id", "acquisition_date", F.explode(month_ends).alias("month_end"))
    so_far = Window.partitionBy("vehicle_id").orderBy("month_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = fleet.join(latest, ["vehicle_id", "month_end"], "left").select(
        "vehicle_id", "month_end", "acquisition_date", *[F.max(c).over(so_far).alias(c) for c in ("return", "service", "reading")]
    )
    miles_left = F.col("service.next_service_due_mileage") - F.col("reading.mileage")
    return known.where("acquisition_date <= month_end").select(
        "vehicle_id", "month_end", F.col("return.site").alias("location_id"), F.col("reading.mileage").alias("mileage"),
        miles_left.alias("miles_to_next_maintenance"), L.maintenance_status(miles_left).alias("maintenance_status"),
    )
