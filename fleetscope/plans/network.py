"""Where one-way traffic ends up: the stationary distribution of the pickup-to-dropoff flow."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.functions.expressions import DEFAULT_AS_OF
from fleetscope.operators.iteration import stationary_distribution
from fleetscope.operators.joins import bounded_broadcast
from fleetscope.plans.questions import completed_rentals
from fleetscope.session import work_dir
from fleetscope.sources.tables import FleetTables


def location_flow_edges(t: FleetTables) -> DataFrame:
    """Completed rentals counted per (pickup site, dropoff site), both known sites.

    The count is a hash aggregation with map-side combining; the result has
    at most one row per pair of sites, a number fixed by the site table.
    """
    sites = bounded_broadcast(t.locations.select(F.col("location_id").alias("_site")).distinct())
    r = completed_rentals(t).select(F.col("pickup_location_id").alias("src"), F.col("dropoff_location_id").alias("dst"))
    r = r.join(sites, r["src"] == sites["_site"], "left_semi")
    r = r.join(sites, r["dst"] == sites["_site"], "left_semi")
    return r.groupBy("src", "dst").agg(F.count(F.lit(1)).cast(T.DoubleType()).alias("w"))


def location_flow_steady_state(t: FleetTables, as_of=DEFAULT_AS_OF, damping: float = 0.85) -> DataFrame:
    """Long-run share of rental traffic ending at each site, with damping; ranked."""
    work = f"{work_dir(t.spark)}/location_flow/{uuid.uuid4().hex}"
    nodes = t.locations.select(F.col("location_id").alias("node")).distinct()
    scores = stationary_distribution(nodes, location_flow_edges(t), work, damping)
    order = Window.orderBy(F.col("score").desc(), F.col("node").asc())
    return scores.select(
        F.col("node").alias("location_id"), "score", F.row_number().over(order).cast(T.IntegerType()).alias("rank")
    )
