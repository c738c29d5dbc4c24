"""Business questions over rentals, fleet, services and customers.

Rental measures use completed rentals (current version, status exactly
'Completed'); periods go by the start time; revenue sums rental totals
recomputed from the six charges.  Every question is a DataFrame plan; the
few windows without a partition key run over already-aggregated rows
(months, vehicle types, top-k), never over a fact table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.functions import labels as L
from fleetscope.functions.expressions import (
    DEFAULT_AS_OF,
    SUM_TYPE,
    as_datetime,
    count_ratio,
    date_lit,
    hour_boundaries,
    month_name,
    month_start,
    percent,
    ratio,
    rental_total,
    shift_months,
    strictly_after,
    trailing_year_start,
    ts_lit,
)
from fleetscope.operators.joins import bounded_broadcast, lookup, site_lookup
from fleetscope.operators.ranking import top_k
from fleetscope.operators.versions import current_rentals, distinct_records
from fleetscope.plans import customers as C
from fleetscope.plans import rentals as R
from fleetscope.plans import vehicles as V
from fleetscope.sources.tables import FleetTables


def completed_rentals(t: FleetTables) -> DataFrame:
    """Current rentals with status exactly 'Completed', with the recomputed total."""
    return current_rentals(t.rentals).where(F.col("rental_status") == "Completed").withColumn("total", rental_total())


def _revenue() -> F.Column:
    return F.sum("total").cast(SUM_TYPE)


def _count() -> F.Column:
    return F.count(F.lit(1))


def _with_type(df: DataFrame, t: FleetTables) -> DataFrame:
    return lookup(df, t.vehicles.select("vehicle_id", "vehicle_type"), "vehicle_id")


def _quarter_start(as_of: dt.datetime) -> dt.datetime:
    return dt.datetime(as_of.year, 3 * ((as_of.month - 1) // 3) + 1, 1)


# --- revenue and demand ------------------------------------------------------

def monthly_revenue_trend(t: FleetTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Completed rentals and revenue per month, with the change from the previous calendar month."""
    m = completed_rentals(t).groupBy(month_start("rental_start_date").alias("month")).agg(
        _count().alias("rentals"), _revenue().alias("revenue")
    )
    w = Window.orderBy("month")
    prev_month = F.lag("month").over(w)
    adjacent = prev_month == F.add_months(F.col("month"), -1)
    prev_rentals = F.when(adjacent, F.lag("rentals").over(w))
    prev_revenue = F.when(adjacent, F.lag("revenue").over(w))
    return m.select(
        "month",
        "rentals",
        "revenue",
        prev_rentals.alias("prev_month_rentals"),
        prev_revenue.cast(SUM_TYPE).alias("prev_month_revenue"),
        (F.col("rentals") - prev_rentals).alias("rentals_change"),
        (F.col("revenue") - prev_revenue).cast(SUM_TYPE).alias("revenue_change"),
    )


def rentals_last_month(t: FleetTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Completed rentals (and revenue) that started in the calendar month before ``as_of``."""
    as_of = as_datetime(as_of)
    this_month = dt.datetime(as_of.year, as_of.month, 1)
    last_month = shift_months(this_month, -1)
    r = completed_rentals(t).where(
        (F.col("rental_start_date") >= ts_lit(last_month)) & (F.col("rental_start_date") < ts_lit(this_month))
    )
    return r.agg(_count().alias("rentals"), _revenue().alias("revenue")).select(
        date_lit(last_month).alias("month_start"), "rentals", "revenue"
    )


def popular_vehicle_types(t: FleetTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Vehicle types ranked by completed rentals, with each type's share."""
    g = _with_type(completed_rentals(t), t).groupBy("vehicle_type").agg(_count().alias("rentals"), _revenue().alias("revenue"))
    everything = Window.partitionBy(F.lit(0))
    return g.select(
        "vehicle_type",
        "rentals",
        "revenue",
        percent(F.col("rentals"), F.sum("rentals").over(everything)).alias("share_percent"),
        F.rank().over(Window.orderBy(F.col("rentals").desc())).cast(T.IntegerType()).alias("rank"),
    )


def revenue_by_state(t: FleetTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Completed rentals and revenue by the state of the pickup site."""
    r = site_lookup(completed_rentals(t), t.locations, "pickup_location_id", {"state": "pickup_state"})
    return r.groupBy("pickup_state").agg(
        _count().alias("rentals"),
        _revenue().alias("revenue"),
        R.mean_of("total").alias("avg_revenue"),
    )


def _by_pickup(t: FleetTables) -> DataFrame:
    r = completed_rentals(t)
    return r.groupBy(F.col("pickup_location_id").alias("location_id")).agg(
        _count().alias("rentals"),
        _revenue().alias("revenue"),
        R.mean_of("customer_rating").alias("avg_rating"),
        F.count_if(strictly_after("actual_return_date", "rental_end_date")).alias("_late"),
    )


def top_locations_by_revenue(t: FleetTables, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """The k pickup sites with the most completed-rental revenue."""
    top = top_k(_by_pickup(t), k, [F.col("revenue").desc_nulls_last(), F.col("location_id").asc()])
    top = site_lookup(top, t.locations, "location_id", {"location_name": "location_name", "city": "city", "state": "state"})
    return top.select("rank", "location_id", "location_name", "city", "state", "rentals", "revenue")


def busiest_locations(t: FleetTables, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """The k pickup sites with the most completed rentals, with revenue, rating and late rate."""
    top = top_k(_by_pickup(t), k, [F.col("rentals").desc(), F.col("location_id").asc()])
    top = site_lookup(top, t.locations, "location_id", {"city": "city", "state": "state"})
    return top.select(
        "rank", "location_id", "city", "state", "rentals", "revenue", "avg_rating",
        percent("_late", "rentals").alias("late_rate_percent"),
    )


def location_revenue_per_vehicle(t: FleetTables, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """Pickup revenue of each site per vehicle now based there; the top k."""
    revenue = completed_rentals(t).groupBy(F.col("pickup_location_id").alias("location_id")).agg(_revenue().alias("revenue"))
    fleet = t.vehicles.groupBy(F.col("current_location_id").alias("location_id")).agg(_count().alias("vehicles"))
    sites = t.locations.select("location_id")
    joined = lookup(lookup(sites, revenue, "location_id"), fleet, "location_id")
    joined = joined.select(
        "location_id",
        "revenue",
        F.coalesce("vehicles", F.lit(0)).cast(T.LongType()).alias("vehicles"),
    ).withColumn("revenue_per_vehicle", ratio(F.col("revenue"), F.col("vehicles").cast(T.DecimalType(20, 0)), 2))
    ranked = top_k(joined.where(F.col("revenue_per_vehicle").isNotNull()), k,
                   [F.col("revenue_per_vehicle").desc(), F.col("location_id").asc()])
    return ranked.select("rank", "location_id", "revenue", "vehicles", "revenue_per_vehicle")


def _utilization(t: FleetTables, as_of) -> DataFrame:
    """Vehicles with their trailing-year utilization and completed-rental count."""
    v = lookup(
        t.vehicles.select("vehicle_id", "vehicle_type", "current_location_id", "acquisition_date"),
        V.rental_aggregates(t, as_of).select("vehicle_id", "_rentals", "_days"),
        "vehicle_id",
    )
    stats = V.rental_stat_columns(as_of)
    return v.select(
        "vehicle_id", "vehicle_type", "current_location_id",
        stats["utilization_rate_percent"], stats["total_rentals_12mo"],
    )


def location_utilization(t: FleetTables, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """Mean vehicle utilization by current site; the k highest."""
    g = _utilization(t, as_of).where(F.col("current_location_id").isNotNull()).groupBy(
        F.col("current_location_id").alias("location_id")
    ).agg(_count().alias("vehicles"), R.mean_of("utilization_rate_percent").alias("avg_utilization_percent"))
    top = top_k(g, k, [F.col("avg_utilization_percent").desc(), F.col("location_id").asc()])
    top = site_lookup(top, t.locations, "location_id", {"city": "city", "state": "state"})
    return top.select("rank", "location_id", "city", "state", "vehicles", "avg_utilization_percent")


def utilization_by_type(t: FleetTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean trailing-year utilization by vehicle type, idle vehicles included."""
    return _utilization(t, as_of).groupBy("vehicle_type").agg(
        _count().alias("vehicles"),
        R.mean_of("utilization_rate_percent").alias("avg_utilization_percent"),
        F.count_if(F.col("total_rentals_12mo") == 0).alias("idle_vehicles"),
    )


def revenue_per_mile_by_type(t: FleetTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Completed-rental revenue per mile driven, by vehicle type."""
    g = _with_type(completed_rentals(t), t).groupBy("vehicle_type").agg(
        _revenue().alias("revenue"), F.sum("miles_driven").cast(T.LongType()).alias("miles")
    )
    return g.withColumn("revenue_per_mile", ratio(F.col("revenue"), F.col("miles").cast(T.DecimalType(20, 0)), 2))


def quarter_kpis(t: FleetTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Quarter-to-date headline figures of completed rentals."""
    as_of = as_datetime(as_of)
    q = _quarter_start(as_of)
    r = completed_rentals(t).where((F.col("rental_start_date") >= ts_lit(q)) & (F.col("rental_start_date") < ts_lit(as_of)))
    g = r.agg(
        _count().alias("rentals"),
        F.count_distinct("customer_id").alias("customers"),
        _revenue().alias("revenue"),
        R.mean_of("customer_rating").alias("avg_rating"),
        F.count_if(strictly_after("actual_return_date", "rental_end_date")).alias("_late"),
        F.count_if(F.col("damage_fees") > 0).alias("_damage"),
    )
    return g.select(
        date_lit(q).alias("quarter_start"), "rentals", "customers", "revenue", "avg_rating",
        percent("_late", "rentals").alias("late_rate_percent"),
        percent("_damage", "rentals").alias("damage_rate_percent"),
    )


def revenue_growth_drivers(t: FleetTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Quarter-to-date revenue against the same dates a year earlier, by type, pickup state and month."""
    as_of = as_datetime(as_of)
    q = _quarter_start(as_of)
    q_prior, as_of_prior = shift_months(q, -12), shift_months(as_of, -12)
    start = F.col("rental_start_date")
    current = (start >= ts_lit(q)) & (start < ts_lit(as_of))
    prior = (start >= ts_lit(q_prior)) & (start < ts_lit(as_of_prior))
    r = completed_rentals(t).where(current | prior)
    r = site_lookup(_with_type(r, t), t.locations, "pickup_location_id", {"state": "pickup_state"})
    long = r.select(
        "total",
        current.alias("_current"),
        F.explode(
            F.array(
                F.struct(F.lit("vehicle_type").alias("dimension"), F.col("vehicle_type").alias("value")),
                F.struct(F.lit("pickup_state").alias("dimension"), F.col("pickup_state").alias("value")),
                F.struct(F.lit("month").alias("dimension"), F.month(start).cast("string").alias("value")),
            )
        ).alias("d"),
    ).select("total", "_current", "d.dimension", "d.value")
    g = long.groupBy("dimension", "value").agg(
        F.sum(F.when(F.col("_current"), F.col("total"))).cast(SUM_TYPE).alias("current_revenue"),
        F.sum(F.when(~F.col("_current"), F.col("total"))).cast(SUM_TYPE).alias("prior_revenue"),
    )
    change = (F.coalesce("current_revenue", F.lit(0)) - F.coalesce("prior_revenue", F.lit(0))).cast(SUM_TYPE)
    return g.withColumn("change", change).withColumn(
        "change_percent", ratio(F.col("change") * F.lit(100), F.col("prior_revenue"), 1, 10)
    )


def seasonal_patterns(t: FleetTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Completed rentals, revenue, mean miles and mean hours by seasonal period."""
    r = completed_rentals(t).withColumn("seasonal_period", L.seasonal_period(F.month("rental_start_date")))
    return r.groupBy("seasonal_period").agg(
        _count().alias("rentals"),
        _revenue().alias("revenue"),
        R.mean_of("miles_driven").alias("avg_miles"),
        R.mean_of(hour_boundaries("rental_start_date", "actual_return_date")).alias("avg_hours"),
    )


def summer_vs_winter(t: FleetTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Summer Peak against Winter Holiday by vehicle type, as totals and per observed month."""
    month = F.month("rental_start_date")
    r = completed_rentals(t).where(month.isin(6, 7, 8, 12, 1)).withColumn("_month", month_start("rental_start_date"))
    monthly = _with_type(r, t).groupBy("vehicle_type", "_month").agg(_count().alias("_n"), F.sum("total").alias("_revenue"))
    summer = F.month("_month").isin(6, 7, 8)
    g = monthly.groupBy("vehicle_type").agg(
        F.coalesce(F.sum(F.when(summer, F.col("_n"))), F.lit(0)).alias("summer_rentals"),
        F.coalesce(F.sum(F.when(~summer, F.col("_n"))), F.lit(0)).alias("winter_rentals"),
        F.sum(F.when(summer, F.col("_revenue"))).cast(SUM_TYPE).alias("summer_revenue"),
        F.sum(F.when(~summer, F.col("_revenue"))).cast(SUM_TYPE).alias("winter_revenue"),
        F.collect_set(F.when(summer, F.col("_month"))).alias("_summer"),
        F.collect_set(F.when(~summer, F.col("_month"))).alias("_winter"),
    )
    # months that any type was rented in; one row per type is left here
    months = lambda c: F.size(F.array_distinct(F.flatten(F.collect_list(c).over(Window.partitionBy())))).cast(T.LongType())
    out = g.withColumns({"summer_months": months("_summer"), "winter_months": months("_winter")})
    return out.select(
        "vehicle_type", "summer_rentals", "winter_rentals", "summer_revenue", "winter_revenue",
        "summer_months", "winter_months",
        F.try_divide(F.col("summer_rentals").cast("double"), F.col("summer_months").cast("double")).alias("summer_rentals_per_month"),
        F.try_divide(F.col("winter_rentals").cast("double"), F.col("winter_months").cast("double")).alias("winter_rentals_per_month"),
    )


def peak_demand_months(t: FleetTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Months of the year ranked by mean completed rentals relative to the overall monthly mean."""
    as_of = as_datetime(as_of)
    this_month = dt.datetime(as_of.year, as_of.month, 1)
    r = completed_rentals(t).where(F.col("rental_start_date") < ts_lit(this_month))
    ym = r.groupBy(F.year("rental_start_date").alias("y"), F.month("rental_start_date").alias("month")).agg(_count().alias("n"))
    by_month = ym.groupBy("month").agg(_count().alias("observed_months"), F.avg("n").alias("avg_rentals"))
    overall = ym.agg(F.avg("n")).scalar()
    out = by_month.withColumn("demand_index", F.try_divide(F.col("avg_rentals"), overall))
    order = Window.orderBy(F.col("demand_index").desc(), F.col("month").asc())
    return out.select(
        "month",
        month_name(F.make_date(F.lit(2000), F.col("month"), F.lit(1))).alias("month_name"),
        "observed_months", "avg_rentals", "demand_index",
        F.row_number().over(order).cast(T.IntegerType()).alias("rank"),
    )


def fleet_positioning(t: FleetTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Vehicles needed per site and type for summer, by share of summer pickups, minus those based there."""
    r = completed_rentals(t).where(F.month("rental_start_date").isin(6, 7, 8))
    pickups = _with_type(r, t).where(F.col("vehicle_type").isNotNull() & F.col("pickup_location_id").isNotNull()).groupBy(
        F.col("pickup_location_id").alias("location_id"), "vehicle_type"
    ).agg(_count().alias("summer_pickups"))
    v = t.vehicles.where(F.col("vehicle_type").isNotNull())
    fleet = v.groupBy("vehicle_type").agg(_count().alias("fleet_of_type"))
    based = v.where(F.col("current_location_id").isNotNull()).groupBy(
        F.col("current_location_id").alias("location_id"), "vehicle_type"
    ).agg(_count().alias("current_vehicles"))
    both = pickups.join(based, ["location_id", "vehicle_type"], "full")
    both = lookup(both, fleet, "vehicle_type")
    pick = F.coalesce("summer_pickups", F.lit(0)).cast(T.LongType())
    share = F.coalesce(
        F.try_divide(pick.cast("double"), F.sum(pick).over(Window.partitionBy("vehicle_type")).cast("double")), F.lit(0.0)
    )
    target = share * F.coalesce("fleet_of_type", F.lit(0)).cast("double")
    current = F.coalesce("current_vehicles", F.lit(0)).cast(T.LongType())
    return both.select(
        "location_id", "vehicle_type", pick.alias("summer_pickups"), share.alias("summer_share"),
        target.alias("target_vehicles"), current.alias("current_vehicles"), (target - current).alias("gap"),
    )


# --- fleet and service -------------------------------------------------------

def maintenance_due_soon(t: FleetTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Vehicles whose service is overdue or due within 500 miles."""
    miles = F.col("next_maintenance_due_mileage") - F.col("mileage")
    v = t.vehicles.select(
        "vehicle_id", "vehicle_type", "current_location_id",
        miles.alias("miles_to_next_maintenance"), L.maintenance_status(miles).alias("maintenance_status"),
    )
    return v.where(F.col("miles_to_next_maintenance") <= 500)


def maintenance_due_within(t: FleetTables, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Vehicles whose next service falls due within ``days``, by date or by miles at their recent pace."""
    latest = V.latest_service_per_vehicle(t).select("vehicle_id", F.col("next_service_due_date").alias("next_due_date"))
    miles12 = V.rental_aggregates(t, as_of).select("vehicle_id", "_miles")
    v = lookup(lookup(t.vehicles.select("vehicle_id", "mileage", "next_maintenance_due_mileage"), latest, "vehicle_id"), miles12, "vehicle_id")
    daily = F.coalesce(F.col("_miles"), F.lit(0)).cast("double") / F.lit(365.0)
    miles_left = F.col("next_maintenance_due_mileage") - F.col("mileage")
    by_date = F.coalesce(F.col("next_due_date") <= F.date_add(date_lit(as_of), days), F.lit(False))
    by_miles = F.coalesce(miles_left.cast("double") <= daily * F.lit(float(days)), F.lit(False))
    out = v.select(
        "vehicle_id", "next_due_date", miles_left.alias("miles_left"), daily.alias("daily_miles"),
        by_date.alias("due_by_date"), by_miles.alias("due_by_miles"),
    )
    return out.where(F.col("due_by_date") | F.col("due_by_miles"))


def overdue_or_costly_vehicles(t: FleetTables, as_of=DEFAULT_AS_OF, cost: float = 1500) -> DataFrame:
    """Vehicles overdue for service, or whose trailing-year repair cost reaches ``cost``."""
    repairs = V.services_since(t, as_of).where(F.col("maintenance_type") == "Repair").groupBy("vehicle_id").agg(
        F.sum(F.col("parts_cost") + F.col("labor_cost")).alias("_repair_cost")
    )
    v = lookup(t.vehicles.select("vehicle_id", "mileage", "next_maintenance_due_mileage"), repairs, "vehicle_id")
    status = L.maintenance_status(F.col("next_maintenance_due_mileage") - F.col("mileage"))
    repair_cost = F.coalesce("_repair_cost", F.lit(0)).cast(SUM_TYPE)
    out = v.select(
        "vehicle_id", status.alias("maintenance_status"), repair_cost.alias("repair_cost_12mo"),
        (status == "Overdue").alias("is_overdue"),
        (repair_cost >= F.lit(cost).cast(SUM_TYPE)).alias("is_costly"),
    )
    return out.where(F.col("is_overdue") | F.col("is_costly"))


def maintenance_cost_trend(t: FleetTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Service events, cost and downtime per month and service type, all history."""
    s = distinct_records(
        t.maintenance_events,
        ["maintenance_id", "service_date", "maintenance_type", "parts_cost", "labor_cost", "vehicle_out_of_service_hours"],
    )
    return s.groupBy(month_start("service_date").alias("month"), "maintenance_type").agg(
        _count().alias("events"),
        F.sum(F.col("parts_cost") + F.col("labor_cost")).cast(SUM_TYPE).alias("cost"),
        F.sum("vehicle_out_of_service_hours").cast(T.LongType()).alias("downtime_hours"),
    )


def _costliest(t: FleetTables, as_of, k: int) -> DataFrame:
    stats = V.vehicle_maintenance_stats_12mo(t, as_of).select("vehicle_id", "cost_12mo")
    return top_k(stats, k, [F.col("cost_12mo").desc(), F.col("vehicle_id").asc()])


def top_maintenance_costs(t: FleetTables, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """The k vehicles with the highest trailing-year service cost, split by category into parts and labour."""
    top = _costliest(t, as_of, k)
    # At most k rows: a bounded broadcast.
    s = V.services_since(t, as_of).join(F.broadcast(top), "vehicle_id", "inner")
    return s.groupBy("rank", "vehicle_id", F.col("cost_12mo").alias("vehicle_cost_12mo"), "maintenance_category").agg(
        F.sum("parts_cost").cast(SUM_TYPE).alias("parts_cost"),
        F.sum("labor_cost").cast(SUM_TYPE).alias("labor_cost"),
    )


def costly_vehicle_utilization(t: FleetTables, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """Utilization of the k costliest-to-maintain vehicles beside the fleet mean."""
    util = _utilization(t, as_of).select("vehicle_id", "utilization_rate_percent")
    fleet = util.agg(R.mean_of("utilization_rate_percent")).scalar()
    top = _costliest(t, as_of, k).join(util, "vehicle_id", "left").withColumn("fleet_avg_utilization", fleet)
    return top.select("rank", "vehicle_id", "cost_12mo", "utilization_rate_percent", "fleet_avg_utilization")


def busy_location_maintenance(t: FleetTables, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """Vehicles due or overdue for service now based at one of the k busiest pickup sites."""
    busy = busiest_locations(t, as_of, k).select(
        F.col("location_id").alias("current_location_id"), F.col("rank").alias("location_rank")
    )
    due = maintenance_due_soon(t, as_of)
    # ``busy`` has at most k rows.
    return due.join(F.broadcast(busy), "current_location_id", "inner").select(
        "vehicle_id", "current_location_id", "location_rank", "miles_to_next_maintenance", "maintenance_status"
    )


# --- customers ---------------------------------------------------------------

def _customer_segments(t: FleetTables, as_of) -> DataFrame:
    revenue = C.recent_aggregates(t, as_of, with_preferences=False).select("customer_id", "_revenue")
    c = lookup(t.customers, revenue, "customer_id")
    life = C.lifetime_columns(as_of)
    return c.select(
        "customer_id", life["rental_frequency_segment"], life["lifetime_value_segment"],
        F.coalesce("_revenue", F.lit(0)).cast(SUM_TYPE).alias("revenue_12mo"),
    )


def segment_profitability(t: FleetTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers and trailing-year revenue by rental-frequency segment, ranked by revenue."""
    g = _customer_segments(t, as_of).groupBy("rental_frequency_segment").agg(
        _count().alias("customers"), F.sum("revenue_12mo").cast(SUM_TYPE).alias("revenue_12mo")
    )
    return g.select(
        "rental_frequency_segment", "customers", "revenue_12mo",
        ratio(F.col("revenue_12mo"), F.col("customers").cast(T.DecimalType(20, 0)), 2).alias("revenue_per_customer"),
        F.rank().over(Window.orderBy(F.col("revenue_12mo").desc())).cast(T.IntegerType()).alias("rank"),
    )


def segment_matrix(t: FleetTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers and trailing-year revenue by value segment and frequency segment."""
    g = _customer_segments(t, as_of).groupBy("lifetime_value_segment", "rental_frequency_segment").agg(
        _count().alias("customers"), F.sum("revenue_12mo").cast(SUM_TYPE).alias("revenue_12mo")
    )
    return g.withColumn(
        "revenue_per_customer", ratio(F.col("revenue_12mo"), F.col("customers").cast(T.DecimalType(20, 0)), 2)
    )


def segment_retention(t: FleetTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per segment pair, the share of the prior year's active customers who rented again in the trailing year."""
    as_of = as_datetime(as_of)
    t12, t24 = trailing_year_start(as_of), shift_months(as_of, -24)
    start = F.col("rental_start_date")
    active = completed_rentals(t).where(start >= ts_lit(t24)).groupBy("customer_id").agg(
        F.bool_or(start < ts_lit(t12)).alias("_prior"), F.bool_or(start >= ts_lit(t12)).alias("_current")
    )
    c = lookup(t.customers, active, "customer_id")
    life = C.lifetime_columns(as_of)
    g = c.select(life["lifetime_value_segment"], life["rental_frequency_segment"], "_prior", "_current").groupBy(
        "lifetime_value_segment", "rental_frequency_segment"
    ).agg(
        F.count_if(F.col("_prior")).alias("prior_customers"),
        F.count_if(F.col("_prior") & F.col("_current")).alias("retained"),
    )
    return g.withColumn("retention_percent", percent("retained", "prior_customers"))


def churn_risk(t: FleetTables, as_of=DEFAULT_AS_OF, days: int = 180) -> DataFrame:
    """Repeat customers whose latest completed rental started more than ``days`` ago, with risk flags."""
    per = completed_rentals(t).groupBy("customer_id").agg(
        _count().alias("rentals"), F.max("rental_start_date").alias("last_start")
    )
    risk = C.customer_risk_flags(t, as_of).select("customer_id", "has_late_returns", "has_damage_incidents")
    c = t.customers.select("customer_id").join(per, "customer_id", "inner")
    c = c.withColumn("days_since", F.datediff(date_lit(as_of), F.col("last_start").cast(T.DateType())))
    c = c.where((F.col("rentals") >= 2) & (F.col("days_since") > days))
    return lookup(c, risk, "customer_id").select(
        "customer_id", "rentals", "last_start", "days_since", "has_late_returns", "has_damage_incidents"
    )


# --- satisfaction and incidents ----------------------------------------------

def satisfaction_trend(t: FleetTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean rating and rated rentals per month over the trailing year."""
    r = completed_rentals(t).where(F.col("rental_start_date") >= ts_lit(trailing_year_start(as_of)))
    return r.groupBy(month_start("rental_start_date").alias("month")).agg(
        _count().alias("rentals"), F.count("customer_rating").alias("rated"), R.mean_of("customer_rating").alias("avg_rating")
    )


CORRELATION_MEASURES = ("miles_driven", "actual_rental_hours", "late_hours", "total_amount", "late_fees", "damage_fees")


def rating_correlations(t: FleetTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sample Pearson correlation of the rating with trip and charge measures; one row per measure, also without pairs."""
    r = completed_rentals(t).select(
        F.col("customer_rating").cast("double").alias("y"),
        F.col("miles_driven").cast("double").alias("miles_driven"),
        hour_boundaries("rental_start_date", "actual_return_date").cast("double").alias("actual_rental_hours"),
        hour_boundaries("rental_end_date", "actual_return_date").cast("double").alias("late_hours"),
        F.col("total").cast("double").alias("total_amount"),
        F.col("late_fees").cast("double").alias("late_fees"),
        F.col("damage_fees").cast("double").alias("damage_fees"),
    )
    both = lambda m: F.col(m).isNotNull() & F.col("y").isNotNull()
    rows = r.agg(*[
        F.struct(
            F.lit(m).alias("measure"), F.count_if(both(m)).alias("pairs"), F.covar_samp(m, "y").alias("cov"),
            F.stddev_samp(F.when(both(m), F.col(m))).alias("sx"), F.stddev_samp(F.when(both(m), F.col("y"))).alias("sy"),
        ).alias(m)
        for m in CORRELATION_MEASURES
    ]).select(F.explode(F.array(*CORRELATION_MEASURES)).alias("p")).select("p.*")
    corr = F.when(F.col("pairs") >= 2, F.try_divide(F.col("cov"), F.col("sx") * F.col("sy")))
    return rows.select("measure", "pairs", corr.alias("correlation"))


def rating_drivers(t: FleetTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Shares of low and high ratings by vehicle type, trip type, channel, lateness and damage."""
    r = completed_rentals(t).where(F.col("customer_rating").isNotNull())
    r = R.with_sites(_with_type(r, t), t.locations, with_type=False)
    dims = {
        "vehicle_type": F.col("vehicle_type"),
        "trip_type": F.col("trip_type"),
        "reservation_channel": F.col("reservation_channel"),
        "is_late_return": strictly_after("actual_return_date", "rental_end_date").cast("string"),
        "has_damage": (F.col("damage_fees") > 0).cast("string"),
    }
    long = r.select(
        "customer_rating",
        F.explode(F.array(*[F.struct(F.lit(k).alias("dimension"), v.alias("value")) for k, v in dims.items()])).alias("d"),
    ).select("customer_rating", "d.dimension", "d.value")
    g = long.groupBy("dimension", "value").agg(
        _count().alias("rated"),
        F.count_if(F.col("customer_rating") <= 2).alias("_low"),
        F.count_if(F.col("customer_rating") >= 4).alias("_high"),
    )
    return g.select("dimension", "value", "rated", percent("_low", "rated").alias("low_percent"),
                    percent("_high", "rated").alias("high_percent"))


def lateness_vs_satisfaction(t: FleetTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Completed rentals, mean rating and low-rating share for late and on-time returns."""
    r = completed_rentals(t).withColumn("is_late_return", strictly_after("actual_return_date", "rental_end_date"))
    g = r.groupBy("is_late_return").agg(
        _count().alias("rentals"),
        F.count("customer_rating").alias("rated"),
        R.mean_of("customer_rating").alias("avg_rating"),
        F.count_if(F.col("customer_rating") <= 2).alias("_low"),
    )
    return g.select("is_late_return", "rentals", "rated", "avg_rating", percent("_low", "rated").alias("low_rating_percent"))


def incident_trends(t: FleetTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly late returns and damage incidents of completed rentals, as counts and rates."""
    g = completed_rentals(t).groupBy(month_start("rental_start_date").alias("month")).agg(
        _count().alias("rentals"),
        F.count_if(strictly_after("actual_return_date", "rental_end_date")).alias("late_returns"),
        F.count_if(F.col("damage_fees") > 0).alias("damage_incidents"),
    )
    return g.select(
        "month", "rentals", "late_returns", "damage_incidents",
        percent("late_returns", "rentals").alias("late_rate_percent"),
        percent("damage_incidents", "rentals").alias("damage_rate_percent"),
    )


# --- approximate answers -----------------------------------------------------

def approx_monthly_unique_customers(t: FleetTables, as_of=DEFAULT_AS_OF, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per pickup site and month (HyperLogLog++ sketches merged map-side)."""
    return completed_rentals(t).groupBy("pickup_location_id", month_start("rental_start_date").alias("month")).agg(
        _count().alias("rentals"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("est_customers"),
    )


def approx_revenue_quantiles(t: FleetTables, as_of=DEFAULT_AS_OF, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of completed-rental totals by vehicle type."""
    r = _with_type(completed_rentals(t), t).where(F.col("total").isNotNull())
    g = r.groupBy("vehicle_type").agg(
        _count().alias("n"),
        F.percentile_approx(F.col("total").cast("double"), [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return g.select("vehicle_type", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


# --- operations ----------------------------------------------------------------

def location_net_flow(t: FleetTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One-way arrivals minus departures per site and month of completed rentals (rebalancing need).

    Departures and arrivals are counted by separate aggregations keyed by
    (site, month) and combined with a full outer join, so each side is
    combined map-side before any shuffle.
    """
    r = completed_rentals(t).where(
        F.col("dropoff_location_id").isNotNull() & (F.col("dropoff_location_id") != F.col("pickup_location_id"))
    )
    month = month_start("rental_start_date").alias("month")
    out = r.groupBy(F.col("pickup_location_id").alias("location_id"), month).agg(_count().alias("departures"))
    inn = r.groupBy(F.col("dropoff_location_id").alias("location_id"), month).agg(_count().alias("arrivals"))
    both = out.join(inn, ["location_id", "month"], "full")
    dep = F.coalesce("departures", F.lit(0)).cast(T.LongType())
    arr = F.coalesce("arrivals", F.lit(0)).cast(T.LongType())
    return both.select("location_id", "month", dep.alias("departures"), arr.alias("arrivals"), (arr - dep).alias("net_flow"))


def equipment_demand_vs_stock(t: FleetTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per catalogue item: trailing-year hires (lines, units, charges) against active units in stock."""
    recent = current_rentals(t.rentals).where(F.col("rental_start_date") >= ts_lit(trailing_year_start(as_of)))
    lines = distinct_records(t.rental_equipment, ["rental_id", "equipment_id", "quantity", "total_charge"])
    lines = lines.join(recent.select("rental_id"), "rental_id", "left_semi")
    # The inventory is a fixed-size table (sites x catalogue): broadcast after a size check.
    items = t.equipment_inventory.select("equipment_id", "equipment_type", "equipment_name")
    hires = lines.join(bounded_broadcast(items), "equipment_id", "left").groupBy("equipment_type", "equipment_name").agg(
        _count().alias("hire_lines"),
        F.sum("quantity").cast(T.LongType()).alias("hired_quantity"),
        F.sum("total_charge").cast(SUM_TYPE).alias("hire_revenue"),
    )
    stock = t.equipment_inventory.where(F.col("is_active") & (F.col("quantity_available") > 0)).groupBy(
        "equipment_type", "equipment_name"
    ).agg(F.sum("quantity_available").cast(T.LongType()).alias("units_in_stock"))
    stock = stock.select(
        F.col("equipment_type").alias("_type"), F.col("equipment_name").alias("_name"), "units_in_stock"
    )
    # Items with a missing type or name still pair with their own stock: the keys compare NULL-safely.
    same_item = hires["equipment_type"].eqNullSafe(stock["_type"]) & hires["equipment_name"].eqNullSafe(stock["_name"])
    both = hires.join(stock, same_item, "full")
    units = F.coalesce("units_in_stock", F.lit(0)).cast(T.LongType())
    hired = F.coalesce("hired_quantity", F.lit(0)).cast(T.LongType())
    return both.select(
        F.coalesce("equipment_type", "_type").alias("equipment_type"),
        F.coalesce("equipment_name", "_name").alias("equipment_name"),
        F.coalesce("hire_lines", F.lit(0)).cast(T.LongType()).alias("hire_lines"),
        hired.alias("hired_quantity"),
        "hire_revenue",
        units.alias("units_in_stock"),
        count_ratio(hired, units, 2).alias("hires_per_unit"),
    )


def customer_cohort_retention(t: FleetTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers by the month of their first completed rental, and the share that rented in each later quarter.

    Quarters without any rental are listed too, up to the one that holds ``as_of``.
    """
    as_of = as_datetime(as_of)
    quarter = F.trunc(F.col("rental_start_date").cast("date"), "quarter")
    rented = completed_rentals(t).where(F.col("customer_id").isNotNull() & (F.col("rental_start_date") < ts_lit(as_of)))
    # one row per customer and quarter, so that busy accounts stay small in the join
    active = rented.groupBy("customer_id", quarter.alias("quarter_start")).agg(F.min("rental_start_date").alias("first"))
    cohorts = active.groupBy("customer_id").agg(month_start(F.min("first")).alias("cohort_month"))
    later = active.join(cohorts, "customer_id").groupBy("cohort_month", "quarter_start").agg(_count().alias("active"))
    next_quarter, last = F.add_months(F.trunc("cohort_month", "quarter"), 3), date_lit(_quarter_start(as_of))
    grid = cohorts.groupBy("cohort_month").agg(_count().alias("cohort_customers")).where(next_quarter <= last).select(
        "cohort_month", "cohort_customers", F.explode(F.sequence(next_quarter, last, F.expr("INTERVAL 3 MONTHS"))).alias("quarter_start")
    )
    customers = F.coalesce("active", F.lit(0)).cast(T.LongType())
    return grid.join(later, ["cohort_month", "quarter_start"], "left").select(
        "cohort_month", "quarter_start", "cohort_customers", customers.alias("active_customers"),
        percent(customers, F.col("cohort_customers")).alias("retention_percent"),
    )


def site_equipment_reorder(t: FleetTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per site and catalogue item: units in stock, units hired there in the trailing year, and units to reorder."""
    item = ["equipment_type", "equipment_name"]
    catalogue = t.equipment_inventory.where(F.col("equipment_type").isNotNull() & F.col("equipment_name").isNotNull())
    usable = F.col("is_active") & (F.col("quantity_available") > 0)
    stock = catalogue.select(
        "location_id", *item, F.when(usable, F.col("quantity_available")).otherwise(0).cast(T.LongType()).alias("stock"),
        F.lit(0).cast(T.LongType()).alias("hired"),
    )
    rentals = completed_rentals(t).where(F.col("rental_start_date") >= ts_lit(trailing_year_start(as_of))).select(
        "rental_id", F.col("pickup_location_id").alias("location_id")
    )
    lines = distinct_records(t.rental_equipment, ["rental_id", "equipment_id", "quantity"])
    hires = lines.join(rentals, "rental_id").groupBy("location_id", "equipment_id").agg(
        F.sum(F.coalesce("quantity", F.lit(1))).cast(T.LongType()).alias("hired")
    ).join(catalogue.select("equipment_id", *item), "equipment_id")
    both = stock.unionByName(hires.select("location_id", *item, F.lit(0).cast(T.LongType()).alias("stock"), "hired"))
    units = both.groupBy("location_id", *item).agg(F.sum("stock").alias("stock_units"), F.sum("hired").alias("hired_units"))
    return units.join(t.locations.select("location_id"), "location_id", "left_semi").withColumn(
        "reorder_units", F.greatest(F.col("hired_units") - F.col("stock_units"), F.lit(0))
    )
