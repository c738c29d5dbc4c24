"""Ordering operators: top-k, dense numbering and paging."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.session import work_dir


def top_k(df: DataFrame, k: int, order: list[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (which must be total), numbered 1..k.

    ``orderBy().limit()`` is planned as a per-partition top-k followed by a
    merge of at most k rows per partition; numbering then runs on k rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast(T.IntegerType()))


def dense_numbering(df: DataFrame, order_col: str, tie_col: str, number_name: str) -> DataFrame:
    """Number rows 1..n by (``order_col``, ``tie_col``) ascending, without a single-partition sort.

    Rows are dealt to partitions by ranges of both columns, so that even very
    many rows with one value of ``order_col`` spread over all tasks, and sorted
    there.  A row's number is its place in its partition plus the rows of the
    partitions before.  Ranges are found by sampling and may differ when a plan
    runs again, so the sorted rows are checkpointed before they are counted.
    """
    work_dir(df.sparkSession)  # checkpoints need a folder
    order = [F.col(order_col).asc_nulls_first(), F.col(tie_col).asc()]
    # the id that Spark gives holds the partition above bit 33 and the place in it below
    rows = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    rows = rows.withColumn("_part", F.shiftright("_id", 33))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("_part").agg(F.count("*").alias("_n")).select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    place = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    # one row per partition
    return rows.join(F.broadcast(offsets), "_part").withColumn(number_name, F.col("_offset") + place).drop("_id", "_part", "_offset")


def page(df: DataFrame, order_col: str, n: int, offset: int, position_name: str = "position") -> DataFrame:
    """Rows ``offset+1 .. offset+n`` in ``order_col`` order, with their position."""
    head = df.orderBy(F.col(order_col).asc()).offset(offset).limit(n) if offset else df.orderBy(F.col(order_col).asc()).limit(n)
    w = Window.orderBy(F.col(order_col).asc())
    return head.withColumn(position_name, (F.row_number().over(w) + F.lit(offset)).cast(T.LongType()))
