"""A synthetic fleet of any size that is shaped like a given one.

Sites and vehicles are drawn from the stored tables: each stored row stands
for ``scale`` synthetic ones, so that types, models, rates and places keep
their frequencies.  Every vehicle then lives through its own timeline.  It
rests and travels in turn, its odometer runs on from trip to trip, one-way
trips leave it at the partner site where the next one starts, and a service
follows whenever it has driven another service interval, if it is not put off.
Rentals and services are read off that timeline, and so is how each vehicle
and customer stands at the snapshot time.

All chance comes from hashes of ids, so the same input gives the same tables,
however the work is divided.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.functions.expressions import DEFAULT_AS_OF, ts_lit
from fleetscope.schemas import CUSTOMERS, EQUIPMENT_INVENTORY, LOCATIONS, MAINTENANCE_EVENTS, RENTALS, VEHICLES, Table
from fleetscope.sources.tables import table_path

HISTORY_DAYS = 730
AHEAD_DAYS = 45
TIMELINE_HOURS = 24 * (HISTORY_DAYS + AHEAD_DAYS)
SHORTEST_REST, SHORTEST_TRIP = 6, 4  # hours
SERVICE_MILES = 4_000
SERVICES_PUT_OFF = 0.1  # share of due services that are left out until the next one is due
CUSTOMERS_PER_VEHICLE = 30  # few of them rent often, most now and then
GIVEN_NAMES = ["Ada", "Bruno", "Chidi", "Dalia", "Emre", "Freya", "Goran", "Hana", "Imani", "Jonas", "Keiko", "Luz"]
FAMILY_NAMES = ["Abara", "Brandt", "Castro", "Demir", "Eriksen", "Fontaine", "Greco", "Horvat", "Ibarra", "Jansen", "Kovac", "Lind"]
# What a site stocks: type, item, price to replace it. A day's hire costs a twelfth of that.
STOCK = [
    ("Dolly", "Stair Climber", 132), ("Dolly", "Piano Board", 96), ("Furniture Pad", "Quilted Blanket", 18),
    ("Furniture Pad", "Mattress Cover", 24), ("Tie Down", "Cargo Net", 36), ("Tie Down", "Cam Buckle Strap", 15),
    ("Box", "Book Box", 3), ("Box", "Picture Box", 6), ("Tape", "Paper Tape", 5),
]


def share(salt: str, *keys: str) -> Column:
    """A number from 0 to below 1, fixed by the keys."""
    return F.pmod(F.xxhash64(F.lit(salt), *keys), F.lit(1_000_003)) / 1_000_003.0


def one_of(salt: str, values: list, *keys: str) -> Column:
    """One of a few values, fixed by the keys; values that are listed twice come twice as often."""
    return F.get(F.array(*map(F.lit, values)), F.floor(share(salt, *keys) * len(values)).cast("int"))


def _copies(key: str, scale: float, least: int = 0) -> Column:
    """How many synthetic rows a stored one stands for; on average ``scale``."""
    whole = int(scale)
    return F.greatest(F.lit(least), F.lit(whole) + (share("copies", key) < scale - whole).cast("int"))


def _filled(df: DataFrame, table: Table, as_of) -> DataFrame:
    """The table's columns; those that ``df`` lacks take their default, and load times are ``as_of``."""
    missing = {
        c.name: ts_lit(as_of) if c.name in ("created_date", "updated_date") else F.lit(c.default if c.has_default else None)
        for c in table.columns if c.name not in df.columns
    }
    return df.withColumns(missing).select(*[F.col(c.name).cast(c.dtype) for c in table.columns])


def synthetic_sites(sites: DataFrame, scale: float, as_of=DEFAULT_AS_OF) -> DataFrame:
    """At least one site for each stored one of a known type, in the same town."""
    kept = sites.where(F.col("location_type").isin(*LOCATIONS.domains["location_type"]))
    rows = kept.withColumn("copy", F.explode(F.sequence(F.lit(1), _copies("location_id", scale, 1))))
    near = lambda c, salt: F.col(c) + (share(salt, "location_id", "copy") - 0.5) / 10
    return _filled(rows.select(
        F.concat_ws("-", "location_id", "copy").alias("location_id"), F.initcap(F.trim("city")).alias("city"), "state", "zip_code",
        F.concat(F.initcap(F.trim(F.coalesce("city", F.lit("Rural")))), F.lit(" Yard "), F.col("copy")).alias("location_name"),
        F.concat((1 + F.floor(share("house", "location_id", "copy") * 900)).cast("string"), F.lit(" Depot Way")).alias("address"),
        near("latitude", "north").alias("latitude"), near("longitude", "east").alias("longitude"), "location_type",
        F.lit("08:00-18:00").alias("hours_of_operation"),
    ), LOCATIONS, as_of)


def synthetic_vehicles(vehicles: DataFrame, sites: DataFrame, scale: float, as_of=DEFAULT_AS_OF) -> DataFrame:
    """On average ``scale`` vehicles for each stored one of a known type, as they enter the fleet at a synthetic site of its place."""
    kept = vehicles.where(F.col("vehicle_type").isin(*VEHICLES.domains["vehicle_type"]))
    places = sites.select(F.regexp_extract("location_id", "^(.*)-", 1).alias("current_location_id")).groupBy("current_location_id").agg(
        F.count("*").alias("places")
    )
    rows = kept.join(places, "current_location_id").withColumn(
        "copy", F.explode(F.when(_copies("vehicle_id", scale) > 0, F.sequence(F.lit(1), _copies("vehicle_id", scale))))
    )
    yard = 1 + F.floor(share("yard", "vehicle_id", "copy") * F.col("places"))
    number = F.concat_ws("-", "vehicle_id", "copy")
    miles = F.floor(share("miles", "vehicle_id", "copy") * 40_000).cast("int")
    return _filled(rows.select(
        number.alias("vehicle_id"), F.upper(F.substring(F.md5(number), 1, 17)).alias("vin"), "vehicle_type", "vehicle_subtype", "make",
        "model", "year", F.concat_ws("-", "current_location_id", yard).alias("current_location_id"), miles.alias("mileage"), "fuel_type",
        "cargo_capacity_cubic_feet", "max_load_weight_lbs", "daily_rate", "mileage_rate",
        F.date_sub(ts_lit(as_of).cast("date"), HISTORY_DAYS).alias("acquisition_date"),
        ((F.floor(miles / SERVICE_MILES) + 1) * SERVICE_MILES).alias("next_maintenance_due_mileage"),
    ), VEHICLES, as_of)


def synthetic_customers(count: int, rentals: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """So many customers, numbered from 0, with what they rented and paid so far."""
    begun = rentals.where(F.col("rental_status") != "Reserved").groupBy("customer_id").agg(
        F.count("*").alias("total_rentals"), F.sum(F.when(F.col("rental_status") == "Completed", F.col("total_amount"))).alias("total_spent")
    )
    rows = rentals.sparkSession.range(count).withColumn("customer_id", customer_id(F.col("id"))).join(begun, "customer_id", "left")
    given, family = one_of("given", GIVEN_NAMES, "id"), one_of("family", FAMILY_NAMES, "id")
    return _filled(rows.select(
        "customer_id", given.alias("first_name"), family.alias("last_name"),
        F.concat(F.lower(given), F.lit("."), F.col("id"), F.lit("@example.org")).alias("email"),
        F.date_sub(ts_lit(as_of).cast("date"), (7_000 + share("age", "id") * 18_000).cast("int")).alias("date_of_birth"),
        F.date_sub(ts_lit(as_of).cast("date"), (HISTORY_DAYS + share("since", "id") * 1_500).cast("int")).alias("customer_since"),
        one_of("tier", [*CUSTOMERS.domains["customer_tier"], "Standard", "Standard"], "id").alias("customer_tier"),
        one_of("credit", list(CUSTOMERS.domains["credit_score_range"]), "id").alias("credit_score_range"),
        F.coalesce("total_rentals", F.lit(0)).alias("total_rentals"), F.coalesce("total_spent", F.lit(0)).alias("total_spent"),
    ), CUSTOMERS, as_of)


def customer_id(number: Column) -> Column:
    return F.concat(F.lit("CUST-"), number.cast("long").cast("string"))


def synthetic_equipment(sites: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every item of STOCK at every site, more of the cheap ones."""
    items = F.array(*[
        F.struct(F.lit(i).alias("item"), F.lit(kind).alias("equipment_type"), F.lit(name).alias("equipment_name"), F.lit(price).alias("replacement_cost"))
        for i, (kind, name, price) in enumerate(STOCK)
    ])
    rows = sites.select("location_id", F.explode(items).alias("e")).select("location_id", "e.*")
    return _filled(rows.select(
        F.concat_ws("/", F.regexp_replace("location_id", "^LOC", "E"), "item").alias("equipment_id"), "equipment_type", "equipment_name",
        "location_id", F.ceil((0.3 + share("stock", "location_id", "item")) * 400 / F.col("replacement_cost")).alias("quantity_available"),
        (F.col("replacement_cost") / 12).alias("daily_rate"), "replacement_cost",
    ), EQUIPMENT_INVENTORY, as_of)


def _rest(*of) -> Column:
    """Hours that a vehicle stands before a trip: mostly short rests, a few long ones."""
    return F.floor(SHORTEST_REST + 220 * F.pow(share("rest", *of), 2))


def _hours(*of) -> Column:
    """Planned hours of a trip."""
    return F.floor(SHORTEST_TRIP + 92 * F.pow(share("hours", *of), 3))


def _late(*of) -> Column:
    """Hours by which a trip ends after its plan."""
    return F.when(share("late", *of) < 0.12, 1 + F.floor(share("delay", *of) * 20)).otherwise(0)


def _trips_made() -> Column:
    """How many trips a vehicle makes until its timeline is full."""
    most = TIMELINE_HOURS // (SHORTEST_REST + SHORTEST_TRIP) + 1
    so_far = lambda hours, trips: F.struct(hours.cast("long").alias("hours"), trips.cast("int").alias("trips"))

    def travel(done: Column, trip: Column) -> Column:
        of = ("vehicle_id", trip)
        return F.when(done["hours"] < TIMELINE_HOURS, so_far(done["hours"] + _rest(*of) + _hours(*of) + _late(*of), trip)).otherwise(done)

    return F.aggregate(F.sequence(F.lit(1), F.lit(most)), so_far(F.lit(0), F.lit(0)), travel, lambda done: done["trips"])


def timelines(vehicles: DataFrame, sites: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Trips of every vehicle in order, with hours since the start of the history, odometer and site at both ends."""
    ring = Window.partitionBy("state").orderBy(F.xxhash64("location_id"))
    partners = sites.select(
        F.col("location_id").alias("current_location_id"), F.coalesce(F.lead("location_id").over(ring), "location_id").alias("partner")
    )
    trips = vehicles.join(partners, "current_location_id").withColumn("trip", F.explode(F.sequence(F.lit(1), _trips_made())))
    of = ("vehicle_id", "trip")
    hours = _hours(*of)
    trips = trips.withColumns({
        "rest": _rest(*of), "hours": hours, "late": _late(*of),
        "miles": F.floor(8 + hours * (2 + 9 * share("pace", *of))), "one_way": (share("way", *of) < 0.3).cast("int"),
    })
    so_far = Window.partitionBy("vehicle_id").orderBy("trip").rowsBetween(Window.unboundedPreceding, 0)
    ended, driven, moved = (F.sum(c).over(so_far) for c in (F.col("rest") + F.col("hours") + F.col("late"), F.col("miles"), F.col("one_way")))
    place = lambda moves: F.when(moves % 2 == 0, F.col("current_location_id")).otherwise(F.col("partner"))
    return trips.withColumns({"end": ended, "odometer": F.col("mileage") + driven, "moves": moved}).withColumns({
        "start": F.col("end") - F.col("hours") - F.col("late"), "from": place(F.col("moves") - F.col("one_way")), "to": place(F.col("moves")),
    }).where(F.col("start") < TIMELINE_HOURS).select(
        "vehicle_id", "trip", "start", "hours", "late", "end", "miles", "odometer", "from", "to", "daily_rate", "mileage_rate"
    )


def vehicles_at_snapshot(vehicles: DataFrame, trips: DataFrame, services: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The vehicles as their trips and services left them: odometer, site, status, last and next service.

    A vehicle is rented while a trip lasts, and in the workshop on the day of a service and the next.
    """
    now = 24 * HISTORY_DAYS
    over = F.col("end") <= now
    travelled = trips.where(F.col("start") <= now).groupBy("vehicle_id").agg(
        F.max(F.when(over, F.struct("trip", "odometer", "to"))).alias("last"), F.bool_or(~over).alias("away")
    )
    serviced = services.groupBy("vehicle_id").agg(
        F.max("service_date").alias("serviced"), F.max("next_service_due_mileage").alias("due")
    )
    in_workshop = F.col("serviced") >= F.date_sub(ts_lit(as_of).cast("date"), 1)
    return vehicles.join(travelled, "vehicle_id", "left").join(serviced, "vehicle_id", "left").withColumns({
        "mileage": F.coalesce("last.odometer", "mileage").cast("int"),
        "current_location_id": F.coalesce("last.to", "current_location_id"),
        "vehicle_status": F.when(F.col("away"), "Rented").when(in_workshop, "Maintenance").otherwise("Available"),
        "last_maintenance_date": F.col("serviced"),
        "next_maintenance_due_mileage": F.coalesce("due", "next_maintenance_due_mileage").cast("int"),
    }).select(*VEHICLES.names)


def synthetic_rentals(trips: DataFrame, customers: int, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One rental for each trip; open ones have no return yet, and only late returns pay for being late."""
    at = lambda hours: F.expr(f"timestampadd(HOUR, CAST({hours} AS INT), _first)")
    now, of = ts_lit(as_of), ("vehicle_id", "trip")
    rows = trips.withColumn("_first", ts_lit(as_of) - F.expr(f"INTERVAL {HISTORY_DAYS} DAYS")).withColumns({
        "rental_start_date": at("start"), "planned_return_date": at("start + hours"), "back": at("end"),
    })
    over, begun = F.col("back") <= now, F.col("rental_start_date") <= now
    closed = lambda value: F.when(over, value)
    rows = rows.withColumns({
        "base_rate": F.round(F.col("daily_rate") * F.ceil(F.col("hours") / 24), 2),
        "mileage_charges": F.coalesce(closed(F.round(F.col("miles") * F.coalesce("mileage_rate", F.lit(0.5)), 2)), F.lit(0)),
        "late_fees": F.coalesce(closed(F.round(F.col("late") * F.col("daily_rate") / 12, 2)), F.lit(0)),
    })
    return _filled(rows.select(
        F.concat_ws("/", F.regexp_replace("vehicle_id", "^VEH", "R"), "trip").alias("rental_id"),
        customer_id(F.floor(F.pow(share("customer", *of), 3) * customers)).alias("customer_id"), "vehicle_id",
        F.col("from").alias("pickup_location_id"), F.col("to").alias("dropoff_location_id"), "rental_start_date",
        F.col("planned_return_date").alias("rental_end_date"), "planned_return_date", closed(F.col("back")).alias("actual_return_date"),
        (F.col("odometer") - F.col("miles")).alias("start_mileage"), closed(F.col("odometer")).alias("end_mileage"),
        closed(F.col("miles")).alias("miles_driven"), F.col("hours").alias("rental_duration_hours"), "base_rate", "mileage_charges", "late_fees",
        (F.col("base_rate") + F.col("mileage_charges") + F.col("late_fees")).alias("total_amount"),
        one_of("pay", list(RENTALS.domains["payment_method"]), *of).alias("payment_method"),
        F.when(over, "Completed").when(begun, "Active").otherwise("Reserved").alias("rental_status"),
        one_of("channel", list(RENTALS.domains["reservation_channel"]), *of).alias("reservation_channel"),
        closed(F.greatest(F.lit(1), 5 - F.floor(share("mood", *of) * 3) - (F.col("late") > 0).cast("int"))).alias("customer_rating"),
    ), RENTALS, as_of)


def synthetic_services(trips: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """A service after a trip on which a vehicle completed another SERVICE_MILES, unless put off; every third one is a repair."""
    number = F.floor(F.col("odometer") / SERVICE_MILES)
    due = trips.withColumn("number", number).where(
        (F.col("number") > F.floor((F.col("odometer") - F.col("miles")) / SERVICE_MILES)) & (F.col("end") <= 24 * HISTORY_DAYS)
    )
    of = ("vehicle_id", "number")
    due = due.where(share("put off", *of) >= SERVICES_PUT_OFF)
    repair = F.col("number") % 3 == 0
    due = due.withColumn("labor_hours", F.round(F.when(repair, 2.0).otherwise(0.75) * (1 + share("effort", *of)), 2))
    due = due.withColumns({"labor_cost": F.round(F.col("labor_hours") * 95, 2), "parts_cost": F.round(F.when(repair, 260).otherwise(30) * share("parts", *of), 2)})
    day = F.date_sub(ts_lit(as_of).cast("date"), (HISTORY_DAYS - F.floor(F.col("end") / 24)).cast("int"))
    categories = list(MAINTENANCE_EVENTS.domains["maintenance_category"]) if "maintenance_category" in MAINTENANCE_EVENTS.domains else ["Engine", "Brakes", "Tires"]
    return _filled(due.select(
        F.concat_ws("/", F.regexp_replace("vehicle_id", "^VEH", "M"), "number").alias("maintenance_id"), "vehicle_id",
        F.when(repair, "Repair").when(F.col("number") % 3 == 1, "Preventive").otherwise("Inspection").alias("maintenance_type"),
        one_of("part", categories, *of).alias("maintenance_category"), F.concat(F.lit("Service at "), F.col("odometer"), F.lit(" miles")).alias("description"),
        day.alias("service_date"), F.col("odometer").alias("mileage_at_service"), "labor_hours", "parts_cost", "labor_cost",
        (F.col("parts_cost") + F.col("labor_cost")).alias("total_cost"), F.ceil(F.col("labor_hours") * 4).alias("vehicle_out_of_service_hours"),
        ((F.col("number") + 1) * SERVICE_MILES).alias("next_service_due_mileage"), F.date_add(day, 120).alias("next_service_due_date"),
    ), MAINTENANCE_EVENTS, as_of)


def generate_fleet_tables(spark: SparkSession, sites: DataFrame, vehicles: DataFrame, scale: float, out: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write six synthetic tables, ``scale`` times as large as the given fleet; returns table_name, row_count.

    ``out`` becomes a data folder like any other, for every job that needs only these tables.
    The timelines that the tables are read off are stored there too.
    """

    def write(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(table_path(out, name))
        return spark.read.parquet(table_path(out, name))

    tables = {"locations": write("locations", synthetic_sites(sites, scale, as_of))}
    entering = synthetic_vehicles(vehicles, tables["locations"], scale, as_of)
    customers = max(1, CUSTOMERS_PER_VEHICLE * entering.count())
    trips = write("timelines", timelines(entering, tables["locations"], as_of))
    tables["rentals"] = write("rentals", synthetic_rentals(trips, customers, as_of))
    tables["maintenance_events"] = write("maintenance_events", synthetic_services(trips, as_of))
    tables["vehicles"] = write("vehicles", vehicles_at_snapshot(entering, trips, tables["maintenance_events"], as_of))
    tables["customers"] = write("customers", synthetic_customers(customers, tables["rentals"], as_of))
    tables["equipment_inventory"] = write("equipment_inventory", synthetic_equipment(tables["locations"], as_of))
    return spark.createDataFrame([(n, t.count()) for n, t in tables.items()], "table_name string, row_count long")
