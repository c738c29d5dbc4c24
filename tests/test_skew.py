"""A hot key holding a third of the rows gives the same answers as a brute-force computation."""

from __future__ import annotations

import datetime as dt

from builders import reading, rental, write_tables
from fleetscope.plans import telemetry as TM


def test_hot_vehicle_readings(spark, tmp_path):
    # Made-up readings: vehicle HOT sends a third of them, with odometer steps backwards and repeats.
    rows, expected_back = [], set()
    start = dt.datetime(2024, 3, 1)
    best = {}
    for i in range(900):
        vehicle = "HOT" if i % 3 == 0 else f"V{i % 40}"
        when = start + dt.timedelta(minutes=7 * i)
        odo = 1000 + i - (50 if i % 11 == 0 else 0)
        rid = "R-HOT" if vehicle == "HOT" else None
        r = reading(f"T{i:05d}", vehicle, when.isoformat(sep=" "), odometer_reading=odo, rental_id=rid,
                    harsh_braking_event=i % 5 == 0)
        rows.append(r)
        if i % 9 == 0:
            rows.append(dict(r))  # repeated delivery
        if vehicle in best and odo < best[vehicle]:
            expected_back.add(r["telemetry_id"])
        best[vehicle] = max(best.get(vehicle, odo), odo)
    rentals = [rental("R-HOT", "2024-03-01 00:00", days=2, vehicle_id="HOT")]
    t = write_tables(spark, str(tmp_path), {"vehicle_telemetry": rows, "rentals": rentals})
    faults = TM.telemetry_fault_readings(t).where("fault = 'odometer_backwards'").collect()
    assert {r.telemetry_id for r in faults} == expected_back
    summary = {r.rental_id: r for r in TM.rental_trip_telemetry_summary(t).collect()}
    hot = [r for r in rows if r["vehicle_id"] == "HOT"]
    distinct = {r["telemetry_id"]: r for r in hot}
    assert summary["R-HOT"].readings == len(distinct)
    assert summary["R-HOT"].harsh_events == sum(1 for r in distinct.values() if r["harsh_braking_event"])
    returned = dt.datetime(2024, 3, 3)
    assert summary["R-HOT"].after_return == sum(1 for r in distinct.values() if r["timestamp"] > returned)
