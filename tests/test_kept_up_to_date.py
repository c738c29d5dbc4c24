"""Tables that are kept up to date: revenue from rental changes, trips from readings, dated vehicle snapshots."""

from __future__ import annotations

import datetime as dt
import os
import random

from builders import reading, rental, vehicle
from fleetscope.plans.publish import take_vehicle_snapshot
from fleetscope.schemas import VEHICLE_TELEMETRY
from fleetscope.sources.revenue import refresh_revenue
from fleetscope.streaming.trips import stream_trips, trips_table


def test_late_reading_joins_two_trips(spark, tmp_path):
    source = str(tmp_path / "incoming")
    os.makedirs(source)

    def arrive(name, *rows):
        spark.createDataFrame([tuple(r.get(c) for c in VEHICLE_TELEMETRY.names) for r in rows], VEHICLE_TELEMETRY.schema).coalesce(1).write.parquet(f"{source}/{name}")
        stream_trips(spark, f"{source}/*", str(tmp_path / "trips"), str(tmp_path / "progress"), buckets=2)
        return sorted((r.vehicle_id, r.trip_start.strftime("%H:%M"), r.trip_end.strftime("%H:%M"), r.readings, r.odometer_miles) for r in trips_table(spark, str(tmp_path / "trips")).collect())

    first = reading("T1", "V1", "2024-01-01 10:00", odometer_reading=100)
    assert arrive("1", first, reading("T2", "V1", "2024-01-01 12:00", odometer_reading=150), reading("T3", "V2", "2024-01-01 12:00", odometer_reading=None)) == [
        ("V1", "10:00", "10:00", 1, 0), ("V1", "12:00", "12:00", 1, 0), ("V2", "12:00", "12:00", 1, None)]
    # exactly the gap after one and before the other; a repeat does not count
    assert arrive("2", first, reading("T4", "V1", "2024-01-01 11:00", odometer_reading=90)) == [("V1", "10:00", "12:00", 3, 60), ("V2", "12:00", "12:00", 1, None)]
    assert arrive("3", reading("T5", "V2", "2024-01-01 13:01")) == [("V1", "10:00", "12:00", 3, 60), ("V2", "12:00", "12:00", 1, None), ("V2", "13:01", "13:01", 1, 0)]
