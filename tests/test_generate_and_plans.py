"""Generated tables pass the data checks and are repeatable; plans stay JVM-side and push filters down."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetscope import entrypoints as E
from fleetscope.functions.expressions import DEFAULT_AS_OF, ts_lit
from fleetscope.plans import checks as K
from fleetscope.plans import customers as C
from fleetscope.plans import generate as G
from fleetscope.plans import vehicles as V
from fleetscope.sources.tables import FleetTables, table_path


def test_generated_tables_pass_checks_and_repeat(spark, tiny, tmp_path):
    given, sizes = FleetTables(spark, tiny), {}
    for scale in (1.0, 2.5):
        out = str(tmp_path / f"gen{scale}")
        sizes[scale] = {r.table_name: r.row_count for r in G.generate_fleet_tables(spark, given.locations, given.vehicles, scale, out).collect()}
        assert all(r.duplicate_values == 0 for r in _run_check(spark, out, K.check_unique_keys))
        assert all(r.violations == 0 for r in _run_check(spark, out, K.check_domains))
        assert all(r.orphan_rows == 0 for r in _run_check(spark, out, K.check_foreign_keys))
        assert all(r.violations == 0 for r in _run_check(spark, out, K.check_required_columns))
    assert sizes[2.5]["vehicles"] > 2 * sizes[1.0]["vehicles"] and sizes[2.5]["rentals"] > 2 * sizes[1.0]["rentals"]
    t = FleetTables(spark, out)
    assert t.rentals.where("(rental_status = 'Completed') <> (actual_return_date is not null)").count() == 0
    assert t.rentals.where("(late_fees > 0) <> coalesce(actual_return_date > planned_return_date, false)").count() == 0
    # timelines reach the snapshot and run on into the reservations
    status = {r.rental_status: r["count"] for r in t.rentals.groupBy("rental_status").count().collect()}
    vehicles = t.vehicles.count()
    assert 0 < status.get("Active", 0) <= vehicles and status.get("Reserved", 0) > vehicles
    assert t.maintenance_events.where(F.col("service_date") > F.date_sub(ts_lit(DEFAULT_AS_OF).cast("date"), 30)).count() > 0
    # the odometer and the site run on from trip to trip
    order = Window.partitionBy("vehicle_id").orderBy("rental_start_date")
    trips = t.rentals.withColumn("left_at", F.lag("end_mileage").over(order)).withColumn("left", F.lag("dropoff_location_id").over(order))
    assert trips.where("left_at <> start_mileage or left <> pickup_location_id").count() == 0
    # vehicles and customers stand where their trips and services left them
    done = t.rentals.where("rental_status = 'Completed'")
    last = done.groupBy("vehicle_id").agg(F.max("end_mileage").alias("miles"), F.max_by("dropoff_location_id", "rental_start_date").alias("site"))
    assert t.vehicles.join(last, "vehicle_id").where("mileage <> miles or current_location_id <> site").count() == 0
    away = t.rentals.where("rental_status = 'Active'").select("vehicle_id").distinct().withColumn("away", F.lit(True))
    assert t.vehicles.join(away, "vehicle_id", "left").where("(vehicle_status = 'Rented') <> (away is not null)").count() == 0
    serviced = t.maintenance_events.groupBy("vehicle_id").agg(F.max("service_date").alias("day"))
    assert t.vehicles.join(serviced, "vehicle_id", "left").where("not last_maintenance_date <=> day").count() == 0
    rented = t.rentals.where("rental_status <> 'Reserved'").groupBy("customer_id").agg(F.count("*").alias("rented"))
    paid = done.groupBy("customer_id").agg(F.sum("total_amount").alias("paid"))
    people = t.customers.join(rented, "customer_id", "left").join(paid, "customer_id", "left")
    assert people.where("total_rentals <> coalesce(rented, 0) or total_spent <> coalesce(paid, 0)").count() == 0
    assert len({r.maintenance_status for r in V.fleet_health(t).collect()}) >= 3
    assert len({r.rental_frequency_segment for r in C.customer_insights(t).collect()}) >= 3
    # the same rows under a different partition count
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        entering = G.synthetic_vehicles(given.vehicles, t.locations, 2.5)
        again = G.synthetic_rentals(G.timelines(entering, t.locations), sizes[2.5]["customers"]).select("rental_id", "total_amount")
        assert again.exceptAll(t.rentals.select("rental_id", "total_amount")).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def _run_check(spark, out, check):
    """Run a check over generated tables, with empty tables for the two the generator does not make."""
    from fleetscope.schemas import TABLES

    for name in ("rental_equipment", "vehicle_telemetry"):
        path = table_path(out, name)
        if not os.path.exists(path):
            spark.createDataFrame([], TABLES[name].schema).write.parquet(path)
    return check(FleetTables(spark, out)).collect()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_query_plans(spark, tiny):
    for name in ("rental_analytics", "vehicle_performance", "customer_insights", "fleet_health", "revenue_analysis",
                 "rental_semantic", "telemetry_fault_readings", "sequential_rental_numbers"):
        plan = _plan(getattr(E, name)(spark, tiny))
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_trailing_year_service_filter_reaches_the_scan(spark, tiny):
    plan = V.vehicle_maintenance_stats_12mo(FleetTables(spark, tiny))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(service_date), GreaterThanOrEqual(service_date," in plan


def test_numbering_has_no_single_partition_window_over_rentals(spark, tiny):
    plan = _plan(E.sequential_rental_numbers(spark, tiny))
    # The only unpartitioned window runs over the row counts of the partitions.
    assert plan.count("SinglePartition") <= 1


def test_generated_readings_follow_the_tick_grid(spark, tiny):
    from fleetscope.plans import telemetry as TM

    t = FleetTables(spark, tiny)
    rows = TM.generate_trip_telemetry(t).collect()
    assert len(rows) == TM.telemetry_interval_ticks(t).count()
    assert len({r.telemetry_id for r in rows}) == len(rows)
    assert all(0 <= r.speed_mph < 200 and r.vehicle_id is not None for r in rows)
    for earlier, later in zip(rows := sorted(rows, key=lambda r: (r.rental_id, r.timestamp)), rows[1:]):
        assert earlier.rental_id != later.rental_id or earlier.odometer_reading <= later.odometer_reading
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = TM.generate_trip_telemetry(t).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))
