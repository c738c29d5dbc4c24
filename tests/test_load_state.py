"""Loads through the registered jobs: defaults, reports, and rentals whose newest version could not be stored."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fleetscope import entrypoints as E
from fleetscope.plans import questions as Q
from fleetscope.sources.tables import FleetTables


def test_missing_columns_take_defaults_and_findings_are_stored(spark, tiny, scratch):
    for name in ("locations", "vehicles", "customers", "equipment_inventory"):
        table = spark.read.parquet(f"{tiny}/{name}.parquet")
        table.drop("country", "is_active", "created_date").write.parquet(os.path.join(scratch, f"{name}.parquet"))
    rows = E.load_locations(spark, scratch)
    assert rows.where("country is null or is_active is null or created_date is null").count() == 0
    E.load_vehicles(spark, scratch)
    found = {(r["check"], r["column"]): r.violations for r in E.load_report(spark, scratch, "vehicles").collect()}
    sites = [r.location_id for r in rows.collect()]
    orphans = E.load_vehicles(spark, scratch).where(~F.col("current_location_id").isin(sites)).count()
    assert found["orphan", "current_location_id"] == orphans and ("repeated", "vin") in found


def test_correlations_keep_measures_without_pairs(spark, tiny):
    tables = FleetTables(spark, tiny)
    tables.rentals = tables.rentals.withColumn("miles_driven", F.lit(None).cast("int"))
    rows = {r.measure: r for r in Q.rating_correlations(tables).collect()}
    assert set(rows) == set(Q.CORRELATION_MEASURES) and rows["miles_driven"].pairs == 0
