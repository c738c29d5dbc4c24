"""Dimension lookups.

Only tables whose size is fixed by the business model (sites and the
equipment catalogue) are broadcast by hint, and only after a check of the
bytes their input files hold; above the limit the join is left to the
planner.  Tables that grow with the data (customers, vehicles, aggregates
per entity) are never hinted: adaptive execution turns such a join into a
broadcast at run time only when the measured side is below
``spark.sql.adaptive.autoBroadcastJoinThreshold``, and otherwise keeps the
sort-merge join, splitting skewed partitions of the fact side when
skew-join handling is on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest input, in bytes on storage, a fixed-size table may have to be broadcast by hint.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def input_bytes(df: DataFrame) -> int | None:
    """Bytes of the files a DataFrame reads (file metadata only, no Spark job); None if it reads none."""
    files = df.inputFiles()
    if not files:
        return None
    sc = df.sparkSession.sparkContext
    conf = sc._jsc.hadoopConfiguration()
    total = 0
    for name in files:
        path = sc._jvm.org.apache.hadoop.fs.Path(name)
        total += path.getFileSystem(conf).getFileStatus(path).getLen()
    return total


def bounded_broadcast(dim: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """``dim`` with a broadcast hint when its input is at most ``limit`` bytes, else unchanged."""
    size = input_bytes(dim)
    return F.broadcast(dim) if size is not None and size <= limit else dim


def lookup(fact: DataFrame, dim: DataFrame, on, how: str = "left", fixed_size: bool = False) -> DataFrame:
    """Left-join ``dim`` onto ``fact``; a fixed-size ``dim`` is broadcast when its checked size allows."""
    right = bounded_broadcast(dim) if fixed_size else dim
    return fact.join(right, on, how)


def site_lookup(fact: DataFrame, locations: DataFrame, key: Column | str, columns: dict[str, str]) -> DataFrame:
    """Attach site columns (renamed by ``columns``: source -> alias) by a site id column of ``fact``.

    The sites table has a fixed size, so after the size check it is
    broadcast and the fact side is not shuffled for this join.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    alias = "_site_" + "_".join(columns.values())[:40]
    dim = locations.select(F.col("location_id").alias(alias), *[F.col(s).alias(a) for s, a in columns.items()])
    return fact.join(bounded_broadcast(dim), key_col == F.col(alias), "left").drop(alias)
