"""Every delivered version of each rental, with the period in which it was valid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.functions.expressions import ts_lit
from fleetscope.operators.versions import latest_version
from fleetscope.schemas import RENTALS
from fleetscope.sources.store import Store, Write

HISTORY = (
    T.StructType(RENTALS.schema.fields).add("version", T.IntegerType()).add("valid_to", T.TimestampNTZType()).add("is_current", T.BooleanType())
)


def add_versions(store: Store, feed: DataFrame, buckets: int = 64) -> DataFrame:
    """Add delivered rental versions to the stored history and return all of it.

    A version is valid from its ``updated_date`` until the next one's, whatever
    the order of delivery: a late version takes its place among the stored
    ones and ends the period it falls in.  Copies of a version count once.

    Rentals are stored in ``buckets`` parts by a hash of their id (keep the
    number for the life of a store).  Only parts that the feed touches are
    read and written again; they are replaced together.
    """
    bucket = F.pmod(F.xxhash64("rental_id"), F.lit(buckets)).cast("string")
    new = feed.select(*RENTALS.names)
    touched = [r.bucket for r in new.select(bucket.alias("bucket")).distinct().collect()]
    rows = new.unionByName(store.read("history", HISTORY, touched).select(*RENTALS.names))
    versions = latest_version(rows, ["rental_id", "updated_date"], [F.col("created_date")])
    by_time = Window.partitionBy("rental_id").orderBy("updated_date")
    periods = versions.select(
        "*", F.row_number().over(by_time).alias("version"), F.lead("updated_date").over(by_time).alias("valid_to")
    ).withColumn("is_current", F.col("valid_to").isNull())
    store.commit([Write("history", periods.withColumn("bucket", bucket), "bucket", "parts")])
    return rental_history(store)


def rental_history(store: Store, at: dt.datetime | str | None = None) -> DataFrame:
    """The stored history, or only the versions that were valid ``at`` a time."""
    rows = store.read("history", HISTORY)
    if at is None:
        return rows
    return rows.where((F.col("updated_date") <= ts_lit(at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > ts_lit(at))))
