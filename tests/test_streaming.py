"""Streaming jobs: the final result equals the batch answer, also across a stop and restart."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from builders import reading
from compare import diff_rows
from fleetscope.operators.versions import distinct_records
from fleetscope.schemas import VEHICLE_TELEMETRY
from fleetscope.streaming import telemetry as ST


def _readings():
    """Made-up readings: a repeat delivered in a later file, a late arrival, a fault and an out-of-order one."""
    first = [
        reading("T1", "V1", "2024-01-01 10:05", speed_mph=40, harsh_braking_event=True),
        reading("T2", "V1", "2024-01-01 10:35", speed_mph=255),
        reading("T3", "V2", "2024-01-01 11:10", speed_mph=20, speeding_event=True, idle_time_minutes=4),
        reading("T4", "V1", "2024-01-01 09:00", created_date=dt.datetime(2024, 1, 1, 12, 30)),  # 3.5 hours late
    ]
    second = [
        reading("T1", "V1", "2024-01-01 10:05", speed_mph=40, harsh_braking_event=True),  # repeat of T1
        reading("T5", "V2", "2024-01-01 08:00", created_date=dt.datetime(2024, 1, 1, 13, 0), latitude=None),
        reading("T6", "V1", "2024-01-01 11:59", speed_mph=55, harsh_acceleration_event=True),
    ]
    return first, second


def _write_batch(spark, folder, rows, name):
    data = [tuple(r.get(c) for c in VEHICLE_TELEMETRY.names) for r in rows]
    spark.createDataFrame(data, VEHICLE_TELEMETRY.schema).coalesce(1).write.parquet(os.path.join(folder, name))


def _source(spark, tmp_path):
    src = str(tmp_path / "incoming")
    os.makedirs(src)
    first, second = _readings()
    _write_batch(spark, src, first, "part1.parquet")
    return src, second


def test_ingest_once_each_across_restart(spark, tmp_path):
    src, second = _source(spark, tmp_path)
    target, progress = str(tmp_path / "table"), str(tmp_path / "progress")
    ST.ingest_readings(spark, src + "/*", target, progress)
    _write_batch(spark, src, second, "part2.parquet")
    ST.ingest_readings(spark, src + "/*", target, progress)  # restart resumes after part1
    ST.ingest_readings(spark, src + "/*", target, progress)  # nothing new: no change
    stored = ST.stored_readings(spark, target)
    assert sorted(r.telemetry_id for r in stored.collect()) == ["T1", "T2", "T3", "T4", "T5", "T6"]


def _batch_readings(spark, src):
    raw = spark.read.schema(VEHICLE_TELEMETRY.schema).parquet(src + "/*")
    return distinct_records(raw, VEHICLE_TELEMETRY.names)


def test_streams_equal_batch_answers(spark, tmp_path):
    src, second = _source(spark, tmp_path)
    out = str(tmp_path / "out")
    runs = [
        (ST.stream_alerts, lambda p: spark.read.parquet(p), ST.alert_rows),
        (ST.stream_positions, lambda p: ST.positions_table(spark, p),
         lambda df: ST.latest_positions(df.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
                                        .select(*ST.POSITION_COLUMNS))),
        (ST.stream_hourly_driving, lambda p: ST.hourly_driving_table(spark, p),
         lambda df: ST.merge_hourly(ST.hourly_partials(df))),
    ]
    for i, (job, read, batch) in enumerate(runs):
        job(spark, src + "/*", f"{out}/{i}/table", f"{out}/{i}/progress")
    _write_batch(spark, src, second, "part2.parquet")
    everything = _batch_readings(spark, src)
    for i, (job, read, batch) in enumerate(runs):
        job(spark, src + "/*", f"{out}/{i}/table", f"{out}/{i}/progress")
        got = [tuple(r) for r in read(f"{out}/{i}/table").collect()]
        want = [tuple(r) for r in batch(everything).collect()]
        assert diff_rows(got, want) == [], job.__name__


def test_hourly_summary_counts_late_readings_apart(spark, tmp_path):
    src, second = _source(spark, tmp_path)
    _write_batch(spark, src, second, "part2.parquet")
    t = ST.merge_hourly(ST.hourly_partials(_batch_readings(spark, src)))
    rows = {(r.vehicle_id, r.window_start.hour): r for r in t.collect()}
    assert rows[("V1", 9)].readings == 0 and rows[("V1", 9)].late_readings == 1
    assert rows[("V1", 10)].readings == 2 and rows[("V1", 10)].max_speed == 40  # speed 255 is a fault
    assert rows[("V1", 10)].harsh_braking == 1


def test_alerts_and_positions(spark, tmp_path):
    src, second = _source(spark, tmp_path)
    _write_batch(spark, src, second, "part2.parquet")
    readings = _batch_readings(spark, src)
    alerts = {(r.telemetry_id, r.alert_type) for r in ST.alert_rows(readings).collect()}
    assert alerts == {("T1", "harsh_braking"), ("T2", "speed_sensor_fault"), ("T3", "speeding"), ("T6", "harsh_acceleration")}
    positioned = readings.where(F.col("latitude").isNotNull()).select(*ST.POSITION_COLUMNS)
    pos = {r.vehicle_id: r.telemetry_id for r in ST.latest_positions(positioned).collect()}
    assert pos == {"V1": "T6", "V2": "T3"}  # T5 has no position


def test_entry_points_on_real_folder(spark, tiny):
    from fleetscope import entrypoints as E

    loaded = E.load_vehicle_telemetry(spark, tiny)
    raw = spark.read.parquet(f"{tiny}/vehicle_telemetry.parquet")
    assert loaded.count() == raw.select("telemetry_id").distinct().count()


def test_readings_weeks_out_of_order_are_kept(spark, tmp_path):
    src, target, progress = str(tmp_path / "incoming"), str(tmp_path / "table"), str(tmp_path / "progress")
    os.makedirs(src)
    day = lambda n: dt.datetime(2024, 1, n, 12, 0)
    _write_batch(spark, src, [reading("T1", "V1", "2024-01-30 10:00", created_date=day(30))], "part1.parquet")
    ST.ingest_readings(spark, src + "/*", target, progress)
    late = [reading("T2", "V1", "2024-01-02 10:00", created_date=day(2)), reading("T1", "V1", "2024-01-30 10:00", created_date=day(30))]
    _write_batch(spark, src, late, "part2.parquet")
    ST.ingest_readings(spark, src + "/*", target, progress)
    assert sorted(r.telemetry_id for r in ST.stored_readings(spark, target).collect()) == ["T1", "T2"]


def test_hours_become_final_once_and_late_counts_grow(spark, tmp_path):
    src, target, progress = str(tmp_path / "incoming"), str(tmp_path / "table"), str(tmp_path / "progress")
    os.makedirs(src)
    at = lambda hour, minute=0: dt.datetime(2024, 1, 1, hour, minute)
    batches = [
        [reading("T1", "V1", "2024-01-01 10:05", idle_time_minutes=3), reading("T2", "V1", "2024-01-01 12:10")],
        [reading("T3", "V1", "2024-01-01 10:50", created_date=at(12, 50)), reading("T4", "V1", "2024-01-01 13:00")],  # exactly two hours past the end
        [reading("T5", "V1", "2024-01-01 13:01")],  # closes the hour of ten
        [reading("T6", "V1", "2024-01-01 10:20", created_date=at(20)), reading("T1", "V1", "2024-01-01 10:05", idle_time_minutes=3)],
        [reading("T7", "V1", "2024-01-01 10:40", created_date=at(21))],
    ]
    final = []
    for i, rows in enumerate(batches):
        _write_batch(spark, src, rows, f"part{i}.parquet")
        ST.stream_hourly_driving(spark, src + "/*", target, progress)
        final.append({(r.window_start.hour, r.readings, r.idle_minutes) for r in ST.final_hours(spark, target).collect()})
    assert final == [set(), set(), {(10, 2, 3)}, {(10, 2, 3), (12, 1, 0), (13, 2, 0)}, {(10, 2, 3), (12, 1, 0), (13, 2, 0)}]
    assert ST.Store(spark, target).read("final", ST.HOURLY_PARTIAL_SCHEMA).count() == 3
    table = {r.window_start.hour: (r.readings, r.late_readings) for r in ST.hourly_driving_table(spark, target).collect()}
    assert table == {10: (2, 2), 12: (1, 0), 13: (2, 0)}


def test_positions_are_merged_now_and_then(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ST, "MERGE_EVERY", 2)
    src, target, progress = str(tmp_path / "incoming"), str(tmp_path / "table"), str(tmp_path / "progress")
    os.makedirs(src)
    for i, minute in enumerate((30, 10, 40)):  # the second is older than the first
        _write_batch(spark, src, [reading(f"T{i}", "V1", f"2024-01-01 10:{minute}"), reading(f"U{i}", f"W{i}", "2024-01-01 10:00")], f"part{i}.parquet")
        ST.stream_positions(spark, src + "/*", target, progress)
    assert ST.Store(spark, target).read("positions", ST.POSITION_SCHEMA).count() == 3 + 2
    assert {r.vehicle_id: r.telemetry_id for r in ST.positions_table(spark, target).collect()} == {"V1": "T2", "W0": "U0", "W1": "U1", "W2": "U2"}
