"""Bookings against vehicles: rentals that claim a vehicle at the same time, vehicles to expect at each site, and the pace of bookings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.expressions import DEFAULT_AS_OF, as_datetime, count_ratio, date_lit, ts_lit
from fleetscope.operators.versions import current_rentals
from fleetscope.sources.tables import FleetTables


def _status(*names: str) -> Column:
    return F.lower(F.trim("rental_status")).isin(*[n.lower() for n in names])


def count_overlaps(periods: DataFrame, group: str, key: str, start: str, end: str) -> DataFrame:
    """For each period the number of others in its group that share a moment with it: key, overlaps.

    Ends are exclusive, and each period must end after it starts.  Others
    overlap a period if they start before it ends, except those that end by
    its start.  So two running counts answer it, of starts at every end and of
    ends at every start, over the sorted times of a group; no two periods are
    ever paired.  The counts run within one day, on top of the sums of the
    days before, so that a group with very many periods spreads over tasks.
    """
    moment = lambda column, starts: F.struct(F.col(column).alias("time"), F.lit(starts).alias("starts"))
    events = periods.select(group, key, F.inline(F.array(moment(start, 1), moment(end, 0)))).withColumn("day", F.to_date("time"))
    earlier = Window.partitionBy(group).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy(group, "day").agg(F.sum("starts").alias("begun"), F.sum(1 - F.col("starts")).alias("ended")).select(
        group, "day", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("begun", "ended")]
    )
    # at equal times ends come first: a period that starts when another ends does not meet it
    so_far = Window.partitionBy(group, "day").orderBy("time", "starts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = events.select(
        "*", F.sum("starts").over(so_far).alias("begun_today"), F.sum(1 - F.col("starts")).over(so_far).alias("ended_today")
    ).join(days, [group, "day"])
    met = F.when(F.col("starts") == 0, F.col("begun") + F.col("begun_today")).otherwise(-F.col("ended") - F.col("ended_today"))
    return counted.groupBy(key).agg((F.sum(met) - 1).alias("overlaps"))


def double_booked_rentals(t: FleetTables) -> DataFrame:
    """Rentals, past and future, whose vehicle is also held by another rental at some moment, and by how many.

    A rental holds its vehicle from its start until it came back, or until its
    planned end while it is out; cancelled ones hold nothing.
    """
    held = current_rentals(t.rentals.select("rental_id", "vehicle_id", "rental_start_date", "actual_return_date", "rental_end_date", "rental_status", "updated_date"))
    held = held.withColumn("until", F.coalesce("actual_return_date", "rental_end_date")).where(~_status("Cancelled") & (F.col("until") > F.col("rental_start_date")))
    overlaps = count_overlaps(held, "vehicle_id", "rental_id", "rental_start_date", "until").where("overlaps > 0")
    return held.select("rental_id", "vehicle_id", "rental_start_date").join(
        overlaps.select("rental_id", F.col("overlaps").alias("overlapping_rentals")), "rental_id"
    )


def site_availability_forecast(t: FleetTables, as_of=DEFAULT_AS_OF, days: int = 60) -> DataFrame:
    """Vehicles of each type to expect at each site on every coming day.

    Starts from available vehicles on hand and books every reservation's
    departure and every open rental's return on its date; what is overdue
    counts on the first day.  A negative number is a shortage.
    """
    today = as_datetime(as_of).date()
    last = today + dt.timedelta(days=days - 1)
    open_rentals = current_rentals(t.rentals.select(
        "rental_id", "vehicle_id", "pickup_location_id", "dropoff_location_id", "rental_start_date", "rental_end_date", "rental_status", "updated_date"
    )).where(_status("Reserved", "Active"))
    types = t.vehicles.select("vehicle_id", "vehicle_type").where("vehicle_type is not null")
    on = lambda column: F.greatest(F.to_date(column), date_lit(today))
    move = lambda site, date, departures, arrivals: F.struct(
        site.alias("location_id"), date.alias("date"), F.lit(departures).alias("departures"), F.lit(arrivals).alias("arrivals")
    )
    back = move(F.coalesce("dropoff_location_id", "pickup_location_id"), on("rental_end_date"), 0, 1)
    leaves = move(F.col("pickup_location_id"), on("rental_start_date"), 1, 0)
    moves = (
        open_rentals.join(types, "vehicle_id")
        .select("vehicle_type", F.inline(F.when(_status("Reserved"), F.array(leaves, back)).otherwise(F.array(back))))
        .where(F.col("location_id").isNotNull() & (F.col("date") <= date_lit(last)))
        .groupBy("location_id", "vehicle_type", "date").agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))
    )
    out = open_rentals.where(_status("Active")).select("vehicle_id")
    on_hand = t.vehicles.where("vehicle_status = 'Available' and current_location_id is not null and vehicle_type is not null").join(
        out, "vehicle_id", "left_anti"
    ).groupBy(F.col("current_location_id").alias("location_id"), "vehicle_type").agg(F.count("*").alias("on_hand"))
    pairs = moves.select("location_id", "vehicle_type", F.lit(0).cast("long").alias("on_hand")).unionByName(on_hand).groupBy("location_id", "vehicle_type").agg(
        F.sum("on_hand").alias("on_hand")
    )
    calendar = pairs.withColumn("date", F.explode(F.sequence(date_lit(today), date_lit(last))))
    so_far = Window.partitionBy("location_id", "vehicle_type").orderBy("date")
    number = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long")
    return calendar.join(moves, ["location_id", "vehicle_type", "date"], "left").select(
        "location_id", "vehicle_type", "date", number("departures").alias("departures"), number("arrivals").alias("arrivals"),
        (F.col("on_hand") + F.sum(number("arrivals") - number("departures")).over(so_far)).alias("expected_vehicles"),
    )


def booking_pace(t: FleetTables, as_of=DEFAULT_AS_OF, weeks: int = 4) -> DataFrame:
    """Rentals booked for each coming week and vehicle type, beside those booked at the same point last year.

    Last year's weeks lie 364 days earlier, on the same weekdays.  The share
    of them that was completed in the end scales this year's bookings to the
    rentals to expect.  A rental counts as booked at a time if it existed and
    the newest version known then was not cancelled.
    """
    now = as_datetime(as_of)
    year_ago = now - dt.timedelta(days=364)
    version = F.struct("updated_date", _status("Cancelled").alias("cancelled"))
    known_at = lambda time: F.max(F.when(F.col("updated_date") <= ts_lit(time), version))
    rentals = t.rentals.groupBy("rental_id").agg(
        F.max(F.struct("updated_date", "vehicle_id", "rental_start_date", "created_date", _status("Completed").alias("completed"))).alias("current"),
        known_at(now).alias("now"), known_at(year_ago).alias("year_ago"),
    )
    booked = lambda time, known: (F.col("current.created_date") <= ts_lit(time)) & ~F.coalesce(F.col(known).cancelled, F.lit(False))
    # weeks begin at the time of day of the snapshot
    time_of_day = F.expr(f"make_dt_interval(0, {now.hour}, {now.minute}, {now.second + now.microsecond / 1e6:.6f})")
    day = F.date_diff(F.to_date(F.col("current.rental_start_date") - time_of_day), date_lit(now))
    no = F.lit(False)
    this_year = F.struct(day.alias("day"), booked(now, "now").alias("booked_now"), no.alias("booked_last_year"), no.alias("completed_last_year"))
    last_year = F.struct((day + 364).alias("day"), no.alias("booked_now"), booked(year_ago, "year_ago").alias("booked_last_year"),
                         F.col("current.completed").alias("completed_last_year"))
    types = t.vehicles.select("vehicle_id", "vehicle_type").where("vehicle_type is not null")
    counts = ["booked_now", "booked_last_year", "completed_last_year"]
    week_start = lambda days: F.date_add(date_lit(now), days).alias("week_start")
    held = (
        rentals.select("current.vehicle_id", F.inline(F.array(this_year, last_year)))
        .where(F.col("day").between(0, 7 * weeks - 1)).join(types, "vehicle_id")
        .groupBy(week_start((F.floor(F.col("day") / 7) * 7).cast("int")), "vehicle_type").agg(*[F.count_if(c).alias(c) for c in counts])
    )
    calendar = types.select("vehicle_type").distinct().select(
        F.explode(F.sequence(F.lit(0), F.lit(7 * (weeks - 1)), F.lit(7))).alias("days"), "vehicle_type"
    ).select(week_start(F.col("days")), "vehicle_type")
    return calendar.join(held, ["week_start", "vehicle_type"], "left").na.fill(0, counts).withColumn(
        "expected_rentals", count_ratio(F.col("booked_now") * F.col("completed_last_year"), "booked_last_year", 1)
    )
