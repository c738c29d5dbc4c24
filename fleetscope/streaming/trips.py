"""Trips of each vehicle, built from its device readings as they arrive.

Readings closer than a gap belong to one trip.  A trip's figures add up, so
the stored trips of a vehicle and its new readings are merged as pieces of
time; a late reading that closes a gap joins the trips on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.functions.expressions import hour_index
from fleetscope.sources.store import Store, Write
from fleetscope.streaming.telemetry import _run, once_each, reading_stream

COUNTS = ("readings", "harsh_events", "speeding_readings", "idle_minutes")
TRIP = "vehicle_id string, trip_start timestamp_ntz, trip_end timestamp_ntz, " + ", ".join(f"{c} long" for c in COUNTS) + ", odometer_low int, odometer_high int"


def _combined(pieces: DataFrame, *keys) -> DataFrame:
    totals = [F.sum(c).cast("long").alias(c) for c in COUNTS]
    return pieces.groupBy("vehicle_id", *keys).agg(
        F.min("trip_start").alias("trip_start"), F.max("trip_end").alias("trip_end"), *totals,
        F.min("odometer_low").alias("odometer_low"), F.max("odometer_high").alias("odometer_high"),
    )


def pieces_of(readings: DataFrame, gap_minutes: int) -> DataFrame:
    """Readings added up per vehicle and stretch of ``gap_minutes``, which always belong to one trip."""
    flag = lambda condition: F.when(condition, 1).otherwise(0)
    pieces = readings.select(
        "vehicle_id", F.col("timestamp").alias("trip_start"), F.col("timestamp").alias("trip_end"), F.lit(1).alias("readings"),
        flag(F.col("harsh_braking_event") | F.col("harsh_acceleration_event")).alias("harsh_events"), flag(F.col("speeding_event")).alias("speeding_readings"),
        F.col("idle_time_minutes").alias("idle_minutes"), F.col("odometer_reading").alias("odometer_low"), F.col("odometer_reading").alias("odometer_high"),
    )
    return _combined(pieces, F.floor((hour_index("trip_start") * 60 + F.minute("trip_start")) / gap_minutes))


def joined_trips(pieces: DataFrame, gap_minutes: int) -> DataFrame:
    """Trips from pieces in any order: one that starts more than the gap after all earlier ones ended begins a new trip."""
    by_time = Window.partitionBy("vehicle_id").orderBy("trip_start", "trip_end")
    ended = F.max("trip_end").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("trip_start") <= ended + F.expr(f"INTERVAL {int(gap_minutes)} MINUTES"), 0).otherwise(1)
    numbered = pieces.withColumn("begins", begins).withColumn("trip", F.sum("begins").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    return _combined(numbered, "trip").drop("trip")


def stream_trips(
    spark: SparkSession, source: str, target: str, checkpoint: str, gap_minutes: int = 60, buckets: int = 16, available_now: bool = True, max_files: int | None = None
):
    """Keep the trips table at ``target`` up to date with every reading that arrives, each counted once.

    Vehicles are stored in ``buckets`` parts by a hash of their id; a batch
    rewrites the parts of the vehicles it holds.  The number of the last batch
    changes together with the trips, so that a batch that is run again after a
    failure changes nothing.
    """
    store = Store(spark, target)

    def merge(batch: DataFrame, batch_id: int) -> None:
        done = store.read("batches", "batch_id long").first()
        if done is not None and batch_id <= done.batch_id:
            return
        bucket = F.pmod(F.xxhash64("vehicle_id"), F.lit(buckets)).cast("string")
        new = pieces_of(batch, gap_minutes).select("vehicle_id", "trip_start", "trip_end", *COUNTS, "odometer_low", "odometer_high").checkpoint()
        touched = [r.bucket for r in new.select(bucket.alias("bucket")).distinct().collect()]
        trips = joined_trips(new.unionByName(store.read("trips", TRIP, touched)), gap_minutes)
        store.commit([Write("trips", trips.withColumn("bucket", bucket), "bucket", "parts"), Write("batches", spark.range(batch_id, batch_id + 1).withColumnRenamed("id", "batch_id"))])

    return _run(once_each(reading_stream(spark, source, max_files)).writeStream.foreachBatch(merge), checkpoint, available_now)


def trips_table(spark: SparkSession, target: str) -> DataFrame:
    """All trips so far."""
    miles = (F.col("odometer_high") - F.col("odometer_low")).alias("odometer_miles")
    return Store(spark, target).read("trips", TRIP).select("vehicle_id", "trip_start", "trip_end", *COUNTS, miles)
