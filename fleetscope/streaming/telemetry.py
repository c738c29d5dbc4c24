"""Structured Streaming jobs over device readings.

Readings arrive as Parquet files in arrival (``created_date``) order.  Every
job reads them as a stream with the declared schema.  Jobs that count or keep
readings take each ``telemetry_id`` once.  The ids taken so far are state of the
stream, without an end date: a reading counts however late and in whatever
order its file arrives.  ``session.RECOMMENDED_CONF`` keeps that state in
RocksDB, on the executors' disks instead of in their memory.

Progress lives in a checkpoint folder, so a stopped job resumes where it
left off.  Exactly-once output comes from two mechanisms:

* append-only results (the ingested table, alerts) use the file sink, whose
  commit log ignores files of a batch that did not commit;
* aggregated results (live positions, hourly summaries) are tables of a
  versioned store, which a batch changes in one step.  A batch that is run
  again after a failure leaves them as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.schemas import VEHICLE_TELEMETRY
from fleetscope.sources.store import Store, Write


def source_glob(root: str, name: str = "vehicle_telemetry") -> str:
    """A path the file stream source accepts for a table stored as one file or as a folder."""
    return f"{root.rstrip('/')}/{name}.parquet*"


def reading_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Readings as a stream, as delivered; at most so many files make up one batch."""
    reader = spark.readStream.schema(VEHICLE_TELEMETRY.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def once_each(readings: DataFrame) -> DataFrame:
    """The stream without repeated deliveries of a reading."""
    return readings.dropDuplicates(["telemetry_id"])


def _run(writer, checkpoint: str, available_now: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# --- ingest ------------------------------------------------------------------

def ingest_readings(spark: SparkSession, source: str, target: str, checkpoint: str, available_now: bool = True, max_files: int | None = None):
    """Append readings not stored yet to the telemetry table (Parquet at ``target``)."""
    stream = once_each(reading_stream(spark, source, max_files)).select(*VEHICLE_TELEMETRY.names)
    return _run(stream.writeStream.format("parquet").option("path", target).outputMode("append"), checkpoint, available_now)


def stored_readings(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(VEHICLE_TELEMETRY.schema).parquet(target)


# --- alerts ------------------------------------------------------------------

def alert_conditions() -> dict:
    """Alert types and the reading condition that raises each."""
    return {
        "harsh_braking": F.col("harsh_braking_event"),
        "harsh_acceleration": F.col("harsh_acceleration_event"),
        "speeding": F.col("speeding_event"),
        "speed_sensor_fault": F.col("speed_mph") >= 200,
    }


def alert_rows(readings: DataFrame) -> DataFrame:
    """One row per (reading, alert type) that holds."""
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in alert_conditions().items()])
    return readings.select(
        "telemetry_id", F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("alert_type"),
        "vehicle_id", "rental_id", "timestamp", "speed_mph",
    )


def stream_alerts(spark: SparkSession, source: str, target: str, checkpoint: str, available_now: bool = True, max_files: int | None = None):
    """Emit each driving alert once, also across restarts (file sink with commit log)."""
    alerts = alert_rows(once_each(reading_stream(spark, source, max_files)))
    return _run(alerts.writeStream.format("parquet").option("path", target).outputMode("append"), checkpoint, available_now)


# --- live positions -----------------------------------------------------------

POSITION_COLUMNS = ["vehicle_id", "telemetry_id", "timestamp", "latitude", "longitude", "speed_mph", "fuel_level_percent", "rental_id"]
POSITION_SCHEMA = T.StructType([VEHICLE_TELEMETRY.schema[c] for c in POSITION_COLUMNS])


def latest_positions(df: DataFrame) -> DataFrame:
    """Per vehicle, the reading with the greatest (timestamp, telemetry_id)."""
    w = Window.partitionBy("vehicle_id").orderBy(F.col("timestamp").desc(), F.col("telemetry_id").desc())
    return df.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r").select(*POSITION_COLUMNS)


# Batches whose positions are stored side by side before they are merged into one row per vehicle.
MERGE_EVERY = 16


def stream_positions(spark: SparkSession, source: str, target: str, checkpoint: str, available_now: bool = True, max_files: int | None = None):
    """Keep each vehicle's latest known position; a late reading with an older time never wins, and a repeat changes nothing."""
    positioned = reading_stream(spark, source, max_files).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    store = Store(spark, target)

    def merge(batch: DataFrame, batch_id: int) -> None:
        latest = latest_positions(batch.select(*POSITION_COLUMNS))
        if (batch_id + 1) % MERGE_EVERY:
            store.commit([Write("positions", latest, mode="add")])
        else:
            store.commit([Write("positions", latest_positions(latest.unionByName(store.read("positions", POSITION_SCHEMA))))])

    return _run(positioned.writeStream.foreachBatch(merge), checkpoint, available_now)


def positions_table(spark: SparkSession, target: str) -> DataFrame:
    """The current position table: the latest row per vehicle."""
    return latest_positions(Store(spark, target).read("positions", POSITION_SCHEMA))


# --- hourly driving -------------------------------------------------------------

# Readings more than this long after their event time are counted apart.
LATE_AFTER = "INTERVAL 2 HOURS"

HOURLY_PARTIAL_SCHEMA = T.StructType([
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("readings", T.LongType()),
    T.StructField("harsh_braking", T.LongType()),
    T.StructField("harsh_acceleration", T.LongType()),
    T.StructField("speeding", T.LongType()),
    T.StructField("speed_sum", T.LongType()),
    T.StructField("speed_n", T.LongType()),
    T.StructField("max_speed", T.IntegerType()),
    T.StructField("idle_minutes", T.LongType()),
    T.StructField("late_readings", T.LongType()),
    T.StructField("last_arrival", T.TimestampNTZType()),
])


def hourly_partials(readings: DataFrame) -> DataFrame:
    """Per (vehicle, event hour): additive partial measures of one set of readings."""
    late = F.col("created_date") > F.col("timestamp") + F.expr(LATE_AFTER)
    on_time = ~late
    speed_ok = on_time & F.col("speed_mph").isNotNull() & (F.col("speed_mph") < 200)
    return readings.groupBy(
        "vehicle_id",
        F.make_timestamp_ntz(
            F.year("timestamp"), F.month("timestamp"), F.dayofmonth("timestamp"), F.hour("timestamp"), F.lit(0), F.lit(0)
        ).alias("window_start"),
    ).agg(
        F.count_if(on_time).alias("readings"),
        F.count_if(on_time & F.col("harsh_braking_event")).alias("harsh_braking"),
        F.count_if(on_time & F.col("harsh_acceleration_event")).alias("harsh_acceleration"),
        F.count_if(on_time & F.col("speeding_event")).alias("speeding"),
        F.sum(F.when(speed_ok, F.col("speed_mph"))).cast(T.LongType()).alias("speed_sum"),
        F.count_if(speed_ok).alias("speed_n"),
        F.max(F.when(speed_ok, F.col("speed_mph"))).alias("max_speed"),
        F.sum(F.when(on_time, F.col("idle_time_minutes")).otherwise(0)).cast(T.LongType()).alias("idle_minutes"),
        F.count_if(late).alias("late_readings"),
        F.max("created_date").alias("last_arrival"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in HOURLY_PARTIAL_SCHEMA])


def added_up(partials: DataFrame) -> DataFrame:
    """One partial row per (vehicle, event hour) from any number of them; counts that are missing are 0."""
    greatest = ("max_speed", "last_arrival")
    counts = [c for c in HOURLY_PARTIAL_SCHEMA.names[2:] if c not in greatest]
    return partials.groupBy("vehicle_id", "window_start").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(T.LongType()).alias(c) for c in counts], *[F.max(c).alias(c) for c in greatest]
    ).select(*HOURLY_PARTIAL_SCHEMA.names)


def merge_hourly(partials: DataFrame) -> DataFrame:
    """Combine partial hourly measures into the summary rows."""
    return added_up(partials).select(
        "vehicle_id", "window_start", "readings", "harsh_braking", "harsh_acceleration", "speeding",
        F.try_divide(F.col("speed_sum").cast("double"), F.col("speed_n").cast("double")).alias("avg_speed"),
        "max_speed", "idle_minutes", "late_readings",
    )


LATE_COUNT = "vehicle_id string, window_start timestamp_ntz, late_readings long"


def stream_hourly_driving(spark: SparkSession, source: str, target: str, checkpoint: str, available_now: bool = True, max_files: int | None = None):
    """Per vehicle and event hour: on-time driving measures and the count of late readings.

    An hour stays open until readings arrive that were made known more than two
    hours after its end.  Then no reading of it can be on time any more, and
    its measures are written once, to the table of final hours.  Late readings
    are counted in a small table of their own, however late they come.  Should
    files arrive out of order, an on-time reading of a final hour adds a row
    to it, which readers add up.
    """
    store = Store(spark, target)

    def merge(batch: DataFrame, batch_id: int) -> None:
        progress = "batch_id long, last_arrival timestamp_ntz"
        done = store.read("progress", progress).first()
        if done is not None and batch_id <= done.batch_id:
            return
        new = hourly_partials(batch).checkpoint()
        arrivals = [t for t in (new.agg(F.max("last_arrival")).first()[0], done and done.last_arrival) if t is not None]
        if not arrivals:
            return
        day = F.to_date("window_start")
        on_time = new.where("readings > 0").withColumn("late_readings", F.lit(0).cast("long"))
        hours = added_up(on_time.unionByName(store.read("open", HOURLY_PARTIAL_SCHEMA)))
        closed = F.col("window_start") + F.expr("INTERVAL 1 HOUR") + F.expr(LATE_AFTER) < F.lit(max(arrivals)).cast("timestamp_ntz")
        late = new.where("late_readings > 0").select("vehicle_id", "window_start", "late_readings")
        days = [str(r.day) for r in late.select(day.alias("day")).distinct().collect()]
        late = late.unionByName(store.read("late", LATE_COUNT, days)).groupBy("vehicle_id", "window_start").agg(F.sum("late_readings").alias("late_readings"))
        store.commit([
            Write("final", hours.where(closed).withColumn("day", day), "day", "add"),
            Write("open", hours.where(~closed)),
            Write("late", late.withColumn("day", day), "day", "parts"),
            Write("progress", spark.createDataFrame([(batch_id, max(arrivals))], progress)),
        ])

    return _run(once_each(reading_stream(spark, source, max_files)).writeStream.foreachBatch(merge), checkpoint, available_now)


def final_hours(spark: SparkSession, target: str) -> DataFrame:
    """On-time measures of the hours that no further reading can change."""
    return merge_hourly(Store(spark, target).read("final", HOURLY_PARTIAL_SCHEMA)).drop("late_readings")


def hourly_driving_table(spark: SparkSession, target: str) -> DataFrame:
    """All hours so far, open ones included, with their late readings."""
    store = Store(spark, target)
    hours = store.read("final", HOURLY_PARTIAL_SCHEMA).unionByName(store.read("open", HOURLY_PARTIAL_SCHEMA))
    return merge_hourly(hours.unionByName(store.read("late", LATE_COUNT), allowMissingColumns=True))
