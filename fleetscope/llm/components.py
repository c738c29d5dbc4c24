"""Connected components of links between documents, in rounds of joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each id reaches over links: id, component.

    ``links`` holds the long columns a and b in either order, and is read
    twice; repeats and links of an id to itself do no harm.  Each round links
    every node's larger neighbours, then its smaller ones, to the smallest of
    them, until only stars are left; the number of rounds grows with the
    logarithm of the longest chain.  Each round is kept by ``checkpoint``, and
    nothing but the answer whether it was the last one reaches the driver.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    while True:
        both = _pairs(edges, ("u", "v"), ("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("low"))
        edges = _pairs(large.join(least, "u"), ("v", "low"), ("u", "low")).where("u <> v").distinct().checkpoint()
        if _only_stars(edges):
            return _pairs(edges, ("u", "v"), ("v", "v")).groupBy(F.col("u").alias("id")).agg(F.min("v").alias("component"))


def _pairs(rows: DataFrame, *columns: tuple[str, str]) -> DataFrame:
    """For each row one pair u, v from each of these pairs of columns; unlike a union, this reads the rows once."""
    return rows.select(F.inline(F.array(*[F.struct(F.col(u).alias("u"), F.col(v).alias("v")) for u, v in columns])))


def _only_stars(edges: DataFrame) -> bool:
    """Whether every u has one v, and none of these has a v itself."""
    ends = _pairs(edges.withColumn("none", F.lit(None).cast("long")), ("u", "v"), ("v", "none"))
    # count(v) counts the links down from a node, count(*) those on both sides
    return ends.groupBy("u").agg(F.count("v").alias("down"), F.count("*").alias("all")).where("down > 0 and all > 1").isEmpty()
