"""Choosing one row per key from feeds that repeat keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str | list[str], order: list) -> DataFrame:
    """Keep, per key, the row that sorts first by ``order`` (e.g. newest ``updated_date``).

    Written as ``row_number() = 1`` over a window partitioned by the key, which
    Spark plans with a partial per-partition group limit before the shuffle:
    each map task forwards at most one row per key, so a key with many
    versions (or a hot key) does not flood one reducer.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop("_version_rank")


def current_rentals(rentals: DataFrame) -> DataFrame:
    """Current version of each rental: the row with the largest ``updated_date``.

    Rows equal in (rental_id, updated_date) are exact copies, so any of them
    represents the version.
    """
    return latest_version(rentals, "rental_id", [F.col("updated_date").desc()])


def distinct_records(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop exact repeats of a record, keeping only ``columns``.

    For tables whose rows with the same key are identical copies, a
    ``distinct`` over the needed columns equals de-duplication by key and is
    planned as a hash aggregate with map-side combining.
    """
    return df.select(*columns).distinct()
