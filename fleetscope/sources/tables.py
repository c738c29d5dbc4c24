"""Reading the raw tables with their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fleetscope.schemas import TABLES, TRACKER_READINGS


def table_path(root: str, name: str) -> str:
    """Location of a table stored as Parquet under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (no inference)."""
    return spark.read.schema(TABLES[name].schema).parquet(table_path(root, name))


def read_delivered(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with the declared types, but only the columns that its files hold."""
    held = set(spark.read.parquet(table_path(root, name)).columns)
    return read_table(spark, root, name).select(*[c for c in TABLES[name].names if c in held])


class FleetTables:
    """The eight raw tables of one data folder, read lazily on first use.

    Views and questions take this bundle so that every job reads each table
    through the same declared schema; Spark prunes the columns and pushes the
    filters each job needs into the Parquet scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def locations(self) -> DataFrame:
        return self._read("locations")

    @cached_property
    def vehicles(self) -> DataFrame:
        return self._read("vehicles")

    @cached_property
    def customers(self) -> DataFrame:
        return self._read("customers")

    @cached_property
    def equipment_inventory(self) -> DataFrame:
        return self._read("equipment_inventory")

    @cached_property
    def rentals(self) -> DataFrame:
        return self._read("rentals")

    @cached_property
    def rental_equipment(self) -> DataFrame:
        return self._read("rental_equipment")

    @cached_property
    def maintenance_events(self) -> DataFrame:
        return self._read("maintenance_events")

    @cached_property
    def vehicle_telemetry(self) -> DataFrame:
        return self._read("vehicle_telemetry")

    @cached_property
    def tracker_readings(self) -> DataFrame:
        return self.spark.read.schema(TRACKER_READINGS.schema).parquet(table_path(self.root, "tracker_readings"))

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)
