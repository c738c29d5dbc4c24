"""Monthly revenue kept up to date from each day's rental changes, with a log of what each day changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.expressions import SUM_TYPE, month_start, rental_total
from fleetscope.operators.versions import latest_version
from fleetscope.sources.store import Store, Write

GROUP = ["month", "vehicle_type"]
RENTAL = "rental_id string, updated_date timestamp_ntz, counts boolean, month date, vehicle_type string, customer_id string, revenue decimal(20,2)"
CUSTOMER = "month date, vehicle_type string, customer_id string, rentals long"
FIGURES = "month date, vehicle_type string, total_rentals long, unique_customers long, total_revenue decimal(20,2)"
LOG = f"batch_date date, {FIGURES}, revenue_change decimal(20,2)"


def refresh_revenue(store: Store, feed: DataFrame, vehicles: DataFrame, buckets: int = 64) -> DataFrame:
    """Take delivered rental versions into the stored figures and return the whole log of changes.

    A batch holds the versions of one calendar date of ``updated_date``, and
    batches count in that order; after each, a rental's state is its newest
    version so far, which counts while it is ``Completed``.  Each new state
    takes back what the rental's last one added, so that stored rentals the
    feed does not touch are not read again.  For distinct customers, the
    number of rentals that each has in a group is kept.

    The log has a row per batch, month of the rental's start and vehicle type
    for which a figure changed.  Versions older than the stored state, and so
    batches sent again, change nothing.  All tables change together.
    """
    bucket = F.pmod(F.xxhash64("rental_id"), F.lit(buckets)).cast("string")
    dated = feed.withColumn("batch_date", F.to_date("updated_date"))
    last = latest_version(dated, ["rental_id", "batch_date"], [F.col("updated_date").desc()])
    delivered = last.join(vehicles.select("vehicle_id", "vehicle_type"), "vehicle_id", "left").select(
        "rental_id", "updated_date", F.coalesce(F.col("rental_status") == "Completed", F.lit(False)).alias("counts"),
        month_start("rental_start_date").alias("month"), "vehicle_type", "customer_id", F.coalesce(rental_total().cast(SUM_TYPE), F.lit(0).cast(SUM_TYPE)).alias("revenue"), "batch_date",
    )
    touched = [r.bucket for r in feed.select(bucket.alias("bucket")).distinct().collect()]
    known = store.read("rentals", RENTAL, touched).withColumn("batch_date", F.lit(None).cast("date"))
    rental, in_order = Window.partitionBy("rental_id"), Window.partitionBy("rental_id").orderBy("updated_date")
    stored_time = F.max(F.when(F.col("batch_date").isNull(), F.col("updated_date"))).over(rental)
    state = F.struct("counts", *GROUP, "customer_id", "revenue")
    states = (
        known.unionByName(delivered).withColumn("stored_time", stored_time)
        .where("batch_date is null or stored_time is null or updated_date > stored_time")
        .withColumn("before", F.lag(state).over(in_order)).drop("stored_time").checkpoint()
    )
    signed = lambda s, sign: F.struct(F.lit(sign).alias("sign"), *[s[c].alias(c) for c in ("counts", *GROUP, "customer_id", "revenue")])
    changes = states.where("batch_date is not null").select("batch_date", F.inline(F.array(signed(F.col("before"), -1), signed(state, 1)))).where("counts")
    by_customer = changes.groupBy("batch_date", *GROUP, "customer_id").agg(
        F.sum("sign").alias("rentals"), F.sum(F.col("sign") * F.col("revenue")).cast(SUM_TYPE).alias("revenue")
    ).checkpoint()

    # stored sums have no batch and so come first
    months = [str(r.month) for r in by_customer.select("month").distinct().collect()]
    held = store.read("customers", CUSTOMER, months).select(F.lit(None).cast("date").alias("batch_date"), *GROUP, "customer_id", "rentals", F.lit(0).cast(SUM_TYPE).alias("revenue"))
    customers = held.unionByName(by_customer)
    so_far = F.sum("rentals").over(Window.partitionBy(*GROUP, "customer_id").orderBy("batch_date"))
    present = lambda n: F.when((n > 0) & F.col("customer_id").isNotNull(), 1).otherwise(0)
    moved = customers.withColumn("after", so_far).where("batch_date is not null").groupBy("batch_date", *GROUP).agg(
        F.sum("rentals").alias("total_rentals"), F.sum(present(F.col("after")) - present(F.col("after") - F.col("rentals"))).alias("unique_customers"),
        F.sum("revenue").cast(SUM_TYPE).alias("total_revenue"),
    )
    measures = ["total_rentals", "unique_customers", "total_revenue"]
    figures = store.read("figures", FIGURES).withColumn("batch_date", F.lit(None).cast("date")).unionByName(moved).checkpoint()
    total = Window.partitionBy(*GROUP).orderBy("batch_date")
    log = figures.select("*", *[F.sum(m).over(total).alias(f"{m}_after") for m in measures]).where("batch_date is not null").where(
        " or ".join(f"{m} <> 0" for m in measures)
    ).select("batch_date", *GROUP, *[F.col(f"{m}_after").alias(m) for m in measures], F.col("total_revenue").alias("revenue_change"))
    typed = lambda rows, schema: rows.to(store.spark.createDataFrame([], schema).schema)
    newest = latest_version(states, "rental_id", [F.col("updated_date").desc()]).drop("batch_date", "before")
    store.commit([
        Write("rentals", newest.withColumn("bucket", bucket), "bucket", "parts"),
        Write("customers", customers.groupBy(*GROUP, "customer_id").agg(F.sum("rentals").alias("rentals")).withColumn("part", F.col("month")), "part", "parts"),
        Write("figures", typed(figures.groupBy(*GROUP).agg(*[F.sum(m).alias(m) for m in measures]), FIGURES)),
        Write("log", typed(log, LOG), mode="add"),
    ])
    return store.read("log", LOG)
