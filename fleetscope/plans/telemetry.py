"""Batch jobs over device readings: trip summaries, fault quarantine, tick grids and synthetic readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.functions.expressions import DEFAULT_AS_OF, as_datetime, hour_index, ts_lit
from fleetscope.operators.joins import lookup
from fleetscope.operators.versions import current_rentals, distinct_records
from fleetscope.operators.versions import latest_version
from fleetscope.schemas import VEHICLE_TELEMETRY
from fleetscope.sources.tables import FleetTables


def readings(t: FleetTables, columns: list[str]) -> DataFrame:
    """Device readings, each telemetry_id once (its repeated rows are identical)."""
    cols = list(dict.fromkeys(["telemetry_id", *columns]))
    return distinct_records(t.vehicle_telemetry, cols)


def _returns(t: FleetTables) -> DataFrame:
    return current_rentals(t.rentals).select("rental_id", F.col("actual_return_date").alias("_returned"))


def rental_trip_telemetry_summary(t: FleetTables) -> DataFrame:
    """Per rental with readings: count, time span, odometer distance, events, idling, economy, late readings."""
    r = readings(t, [
        "rental_id", "timestamp", "odometer_reading", "harsh_braking_event", "harsh_acceleration_event",
        "speeding_event", "idle_time_minutes", "fuel_consumption_rate",
    ]).where(F.col("rental_id").isNotNull())
    r = lookup(r, _returns(t), "rental_id")
    return r.groupBy("rental_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("timestamp").alias("first_reading"),
        F.max("timestamp").alias("last_reading"),
        (F.max("odometer_reading") - F.min("odometer_reading")).alias("odometer_miles"),
        F.count_if(F.col("harsh_braking_event") | F.col("harsh_acceleration_event")).alias("harsh_events"),
        F.count_if(F.col("speeding_event")).alias("speeding_readings"),
        F.sum("idle_time_minutes").cast(T.LongType()).alias("idle_minutes"),
        F.try_divide(F.sum("fuel_consumption_rate").cast("double"), F.count("fuel_consumption_rate").cast("double")).alias("avg_mpg"),
        F.count_if(F.col("timestamp") > F.col("_returned")).alias("after_return"),
    )


def previous_max(df: DataFrame, key: str, value: str, order: list[str]) -> DataFrame:
    """Add ``_prev_max``: the largest ``value`` among the key's earlier rows in ``order``.

    A plain window partitioned by ``key`` would put all readings of a busy
    vehicle in one task.  Instead rows are cut into hour buckets of the
    first order column: bucket maxima (one row per key and hour) give the
    maximum of all earlier buckets, and a window partitioned by (key, hour)
    gives the running maximum inside the bucket.
    """
    keyed = df.withColumn("_bucket", hour_index(order[0]))
    per_bucket = keyed.groupBy(key, "_bucket").agg(F.max(value).alias("_bucket_max"))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = per_bucket.select(key, "_bucket", F.max("_bucket_max").over(earlier).alias("_before"))
    inside = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    keyed = keyed.withColumn("_inside", F.max(value).over(inside))
    joined = keyed.join(before, [key, "_bucket"], "left")
    return joined.withColumn("_prev_max", F.greatest("_before", "_inside")).drop("_bucket", "_before", "_inside")


def telemetry_fault_readings(t: FleetTables) -> DataFrame:
    """Suspect readings, one row per (reading, fault): impossible speed, odometer going back, after return, late."""
    r = readings(t, ["vehicle_id", "rental_id", "timestamp", "speed_mph", "odometer_reading", "created_date"])
    r = previous_max(r, "vehicle_id", "odometer_reading", ["timestamp", "telemetry_id"])
    # readings outside a rental match nothing; a key of their own keeps them from meeting in one task
    r = r.withColumn("_key", F.coalesce("rental_id", F.concat(F.lit("no rental "), "telemetry_id")))
    r = lookup(r, _returns(t).withColumnRenamed("rental_id", "_key"), "_key")
    faults = {
        "speed_fault": F.col("speed_mph") >= 200,
        "odometer_backwards": F.col("odometer_reading") < F.col("_prev_max"),
        "after_return": F.col("timestamp") > F.col("_returned"),
        "late_arrival": F.col("created_date") > F.col("timestamp") + F.expr("INTERVAL 1 HOUR"),
    }
    flagged = r.select(
        "telemetry_id", "vehicle_id",
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in faults.items()]).alias("_f"),
    )
    return flagged.select("telemetry_id", F.explode(F.filter("_f", lambda x: x.isNotNull())).alias("fault"), "vehicle_id")


def telemetry_interval_ticks(t: FleetTables, as_of=DEFAULT_AS_OF, minutes: int = 30, n: int = 50) -> DataFrame:
    """Half-hourly ticks of active and recently returned rentals, up to their return (or ``as_of``)."""
    as_of = as_datetime(as_of)
    recent = as_of - dt.timedelta(days=30)
    r = current_rentals(t.rentals).where(
        (F.col("rental_status") == "Active")
        | ((F.col("rental_status") == "Completed") & (F.col("actual_return_date") >= ts_lit(recent)))
    )
    ticks = r.select(
        "rental_id", "vehicle_id", "rental_start_date", "actual_return_date",
        F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("seq"),
    ).withColumn("tick", F.expr(f"timestampadd(MINUTE, seq * {minutes}, rental_start_date)"))
    limit = F.coalesce(F.col("actual_return_date"), ts_lit(as_of))
    return ticks.where(F.col("tick") <= limit).select(
        "rental_id", F.col("seq").cast(T.IntegerType()).alias("seq"), "tick", "vehicle_id"
    )


def generate_trip_telemetry(t: FleetTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Synthetic readings, one for each tick of a rental.

    A trip alternates between driving and standing.  Its miles are spread over
    its ticks, so that the odometer runs on from the rental's start mileage,
    and speed, engine and fuel follow from what the vehicle is doing.  All
    chance comes from a hash of rental and tick, so a rerun gives the same rows.
    """
    trips = latest_version(
        t.rentals.select("rental_id", "updated_date", "start_mileage", "miles_driven", "rental_duration_hours"), "rental_id",
        [F.col("updated_date").desc()],
    ).drop("updated_date")
    chance = lambda salt: F.pmod(F.xxhash64(F.lit(salt), "rental_id", "seq"), F.lit(10_007)) / 10_007.0
    per_tick = F.coalesce("miles_driven", F.lit(60)) / F.greatest(F.col("rental_duration_hours") * 2, F.lit(1))
    driving = chance("driving") < 0.6
    rows = telemetry_interval_ticks(t, as_of).join(trips, "rental_id", "left").withColumns({
        "speed": F.when(driving, F.floor(12 + 58 * chance("speed"))).otherwise(0),
        "odometer": F.coalesce("start_mileage", F.lit(0)) + F.floor(F.col("seq") * per_tick),
    })
    away = F.col("seq") * 0.01  # the route leads north-west, a little further at each tick
    values = {
        "telemetry_id": F.concat_ws(".", F.lit("T"), "rental_id", "seq"), "timestamp": F.col("tick"), "created_date": F.col("tick"),
        "latitude": F.least(F.lit(60.0), 30 + away), "longitude": F.greatest(F.lit(-120.0), -80 - away), "speed_mph": F.col("speed"),
        "engine_rpm": 700 + F.col("speed") * 32, "fuel_level_percent": 100 - (F.col("seq") * 3) % 85,
        "engine_temperature_f": 150 + F.least(F.col("seq"), F.lit(9)) * 5, "odometer_reading": F.col("odometer"),
        "harsh_braking_event": (F.col("speed") > 30) & (chance("brake") < 0.01),
        "harsh_acceleration_event": (F.col("speed") > 20) & (chance("push") < 0.01), "speeding_event": F.col("speed") > 68,
        "idle_time_minutes": F.when(driving, 0).otherwise(F.floor(30 * chance("idle"))), "fuel_consumption_rate": 9 + F.col("speed") / 8,
    }
    return rows.select(*[values.get(c.name, F.col(c.name)).cast(c.dtype).alias(c.name) for c in VEHICLE_TELEMETRY.columns])


def telemetry_rental_mismatch(t: FleetTables) -> DataFrame:
    """Readings that speak against their rental, over both feeds of devices.

    ``wrong_vehicle``: a reading from another vehicle than the rented one.
    ``before_pickup``: a rental whose earliest reading comes before its start;
    the row shows that reading.  Both feeds are first reduced to one row per
    rental and vehicle, which tells which rentals are affected; only readings
    of those are then looked up.
    """
    feed = lambda rows, key, source: rows.where("rental_id is not null").select(
        F.lit(source).alias("source"), F.col(key).alias("reading_id"), "rental_id", F.col("vehicle_id").alias("reading_vehicle_id"), F.col("timestamp").alias("reading_time")
    )
    readings = feed(t.vehicle_telemetry, "telemetry_id", "vehicle_telemetry").unionByName(feed(t.tracker_readings, "reading_id", "tracker_readings"))
    rentals = current_rentals(t.rentals.select("rental_id", "vehicle_id", "rental_start_date", "updated_date")).select(
        "rental_id", F.col("vehicle_id").alias("rental_vehicle_id"), F.col("rental_start_date").alias("pickup_time")
    )
    seen = readings.groupBy("rental_id", "reading_vehicle_id").agg(F.min(F.struct("reading_time", "source", "reading_id")).alias("first")).join(rentals, "rental_id")
    columns = ["source", "reading_id", "rental_id", "reading_vehicle_id", "rental_vehicle_id", "reading_time", "pickup_time"]
    others = seen.where("reading_vehicle_id <> rental_vehicle_id").drop("first")
    wrong = readings.join(others, ["rental_id", "reading_vehicle_id"]).select(F.lit("wrong_vehicle").alias("problem"), *columns).distinct()
    earliest = seen.groupBy("rental_id", "rental_vehicle_id", "pickup_time").agg(F.min(F.struct("first", "reading_vehicle_id")).alias("e"))
    early = earliest.select("rental_id", "rental_vehicle_id", "pickup_time", "e.first.*", "e.reading_vehicle_id").where("reading_time < pickup_time")
    return wrong.unionByName(early.select(F.lit("before_pickup").alias("problem"), *columns))
