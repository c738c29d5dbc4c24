"""Publishing: loaded tables, analytic views and the labelled view in three catalog layers.

``raw`` holds the loaded tables, ``analytics`` the five analytic views and
``semantics`` the labelled rental view.  Views are materialised as tables,
so readers never pay for the joins, and a republish replaces every name in
place.  Dated snapshots of the vehicle
views keep their history for trend questions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.expressions import DEFAULT_AS_OF, date_lit
from fleetscope.plans import customers as C
from fleetscope.plans import rentals as R
from fleetscope.plans import semantic as S
from fleetscope.plans import vehicles as V
from fleetscope.schemas import TABLES
from fleetscope.sources import loads
from fleetscope.sources.store import Store, Write, stored_table
from fleetscope.sources.tables import FleetTables, read_delivered
from fleetscope.streaming import telemetry as ST

LAYERS = ("raw", "analytics", "semantics")


def load_all(spark: SparkSession, raw_root: str, out: str, as_of=DEFAULT_AS_OF) -> FleetTables:
    """Run every load job from ``raw_root`` into ``out`` and return the loaded tables."""
    src = FleetTables(spark, raw_root)
    parents = {}
    for name in ("locations", "vehicles", "customers", "equipment_inventory"):
        res = loads.load_reference_table(spark, read_delivered(spark, raw_root, name), name, f"{out}/{name}", as_of, parents)
        parents[name] = res.table
    loads.load_rentals(spark, src.rentals, f"{out}/rentals", f"{out}/_quarantine/rentals", as_of)
    loads.load_rental_equipment(spark, src.rental_equipment, f"{out}/rental_equipment", as_of)
    loads.load_maintenance_events(spark, src.maintenance_events, f"{out}/maintenance_events",
                                  f"{out}/_quarantine/maintenance_events", as_of)
    ST.ingest_readings(spark, ST.source_glob(raw_root), f"{out}/vehicle_telemetry", f"{out}/_progress/vehicle_telemetry")
    return LoadedTables(spark, out)


class LoadedTables(FleetTables):
    """Loaded tables, each stored under its name in one root."""

    def _read(self, name: str) -> DataFrame:
        if name == "vehicle_telemetry":  # fed by a stream
            return ST.stored_readings(self.spark, f"{self.root}/{name}")
        return stored_table(self.spark, f"{self.root}/{name}", TABLES[name].schema)


def publish_semantic_layer(spark: SparkSession, raw_root: str, warehouse: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Load, publish every table and view under its layer, and report (layer, name, row_count).

    Namespaces are created if absent; each name is written with overwrite
    and registered as a table at a fixed location, so publishing twice
    replaces rather than duplicates.
    """
    loaded = load_all(spark, raw_root, f"{warehouse}/loaded", as_of)
    # The views are defined over the raw tables (they pick current versions and
    # keep statuses as delivered), so they are computed from the same input as
    # the view jobs and agree with them row for row.
    raw = FleetTables(spark, raw_root)
    for layer in LAYERS:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{warehouse}/{layer}'")
    published: list[tuple[str, str, DataFrame]] = [("raw", name, loaded.table(name)) for name in TABLES]
    published += [
        ("analytics", "rental_analytics", R.rental_analytics(raw)),
        ("analytics", "vehicle_performance", V.vehicle_performance(raw, as_of)),
        ("analytics", "customer_insights", C.customer_insights(raw, as_of)),
        ("analytics", "fleet_health", V.fleet_health(raw, as_of)),
        ("analytics", "revenue_analysis", R.revenue_analysis(raw)),
        ("semantics", "rental_semantic", S.rental_semantic(raw, as_of)),
    ]
    for layer, name, df in published:
        path = f"{warehouse}/{layer}/{name}"
        df.write.mode("overwrite").parquet(path)
        spark.sql(f"DROP TABLE IF EXISTS {layer}.{name}")
        spark.catalog.createTable(f"{layer}.{name}", path=path, source="parquet")
    counts = [
        spark.table(f"{layer}.{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("name"), "row_count"
        )
        for layer, name, _ in published
    ]
    return reduce(lambda a, b: a.unionByName(b), counts)


SNAPSHOT = (
    "vehicle_id string, vehicle_status string, current_location_id string, mileage int, utilization_rate_percent decimal(5,1), activity_level string, "
    "total_rentals_12mo long, total_revenue_12mo decimal(20,2), maintenance_status string, miles_to_next_maintenance int, maintenance_events_12mo long, "
    "maintenance_cost_12mo decimal(20,2), reliability_rating string, maintenance_cost_category string, snapshot_date date"
)


def take_vehicle_snapshot(t: FleetTables, store: Store, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Add the vehicles' present state to the stored snapshots and return all of them.

    A snapshot records what the vehicle and fleet-health views show at
    ``as_of``, the time up to which the tables are loaded.  Earlier ones are
    kept as they were taken, so that site, status and mileage have a history
    that the tables themselves do not hold.  Taking a snapshot again replaces
    only that date.
    """
    performance = V.vehicle_performance(t, as_of).select(
        "vehicle_id", "vehicle_status", "current_location_id", "utilization_rate_percent", "activity_level", "total_rentals_12mo", "total_revenue_12mo"
    )
    health = V.fleet_health(t, as_of).select(
        "vehicle_id", "maintenance_status", "miles_to_next_maintenance", "maintenance_events_12mo", "maintenance_cost_12mo", "reliability_rating",
        "maintenance_cost_category",
    )
    present = performance.join(health, "vehicle_id", "left").join(t.vehicles.select("vehicle_id", "mileage"), "vehicle_id").withColumn("snapshot_date", date_lit(as_of))
    present = present.to(t.spark.createDataFrame([], SNAPSHOT).schema)
    store.commit([Write("snapshots", present.withColumn("day", F.col("snapshot_date")), "day", "parts")])
    return store.read("snapshots", SNAPSHOT)
