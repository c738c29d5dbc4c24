"""Which vehicles to move between sites: surplus units go to the closest sites short of the same type."""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.expressions import DEFAULT_AS_OF
from fleetscope.plans.questions import fleet_positioning
from fleetscope.sources.tables import FleetTables

EARTH_RADIUS_MILES = 3959.0
# Pairs are sought within growing distances; the last one spans half the globe.
REACH_MILES = (100.0, 400.0, 1600.0, 12500.0)
PAIR = ["vehicle_type", "from_location_id", "to_location_id"]


def great_circle_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance of two points on a sphere, from degrees, rounded to 0.001 miles."""
    half = lambda a, b: F.pow(F.sin((F.radians(b) - F.radians(a)) / 2), 2)
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return F.round(2 * EARTH_RADIUS_MILES * F.asin(F.least(F.sqrt(h), F.lit(1.0))), 3)


def _within(givers: DataFrame, takers: DataFrame, reach: float) -> DataFrame:
    """Pairs of a giver and a taker of the same type at most ``reach`` miles apart.

    Sites lie in cubes of that edge length around the globe's centre, so that
    a pair in reach is in the same or in adjacent cubes.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    place = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    cube = [F.floor(c * EARTH_RADIUS_MILES / reach) for c in place]
    around = F.array(*[F.struct(*[(c + s).alias(n) for c, s, n in zip(cube, step, "xyz")]) for step in product((-1, 0, 1), repeat=3)])
    a = givers.select("vehicle_type", F.col("location_id").alias("from_location_id"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), F.col("vehicles").alias("give"), F.inline(around))
    b = takers.select("vehicle_type", F.col("location_id").alias("to_location_id"), "latitude", "longitude", F.col("vehicles").alias("need"), *[c.alias(n) for c, n in zip(cube, "xyz")])
    miles = great_circle_miles(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude"))
    return a.join(b, ["vehicle_type", "x", "y", "z"]).select(*PAIR, miles.alias("distance_miles"), "give", "need").where(F.col("distance_miles") <= reach)


def settle_nearest_first(pairs: DataFrame, rounds: int = 3) -> DataFrame:
    """Serve pairs in the order of their distance: PAIR, distance_miles and vehicles of those that move any.

    ``pairs`` also holds what the giver can give and the taker needs.  A pair
    that is the nearest for both of its sites is served before any other of
    them, whatever happens elsewhere, so all such pairs are settled together.
    ``rounds`` of this are planned as one job; its result is kept by
    ``checkpoint``.
    """
    order = F.struct("distance_miles", "from_location_id", "to_location_id")
    by_giver, by_taker = Window.partitionBy("vehicle_type", "from_location_id"), Window.partitionBy("vehicle_type", "to_location_id")
    served = []
    while True:
        step = pairs.withColumn("vehicles", F.lit(None).cast("long"))
        for _ in range(rounds):
            waiting = F.when(F.col("vehicles").isNull() & (F.least("give", "need") > 0), order)
            step = step.withColumn("first", F.min(waiting).over(by_giver))
            # a pair stays in the frame once served, with what its sites have left
            nearest = F.col("vehicles").isNull() & (F.least("give", "need") > 0) & (order == F.col("first")) & (order == F.col("first_there"))
            step = step.withColumn("first_there", F.min(waiting).over(by_taker)).withColumn("now", F.when(nearest, F.least("give", "need")))
            left = lambda stock, side: F.col(stock) - F.coalesce(F.max("now").over(side), F.lit(0))
            step = step.withColumn("need", left("need", by_taker)).withColumn("give", left("give", by_giver))
            step = step.withColumn("vehicles", F.coalesce("vehicles", "now")).drop("first", "first_there", "now")
        step = step.checkpoint()
        served.append(step.where("vehicles is not null").select(*PAIR, "distance_miles", "vehicles"))
        pairs = step.where("vehicles is null and give > 0 and need > 0").drop("vehicles")
        if pairs.isEmpty():
            return reduce(DataFrame.unionByName, served)


def plan_transfers(sites: DataFrame) -> DataFrame:
    """Match surplus with need, closest pair first.

    ``sites`` has location_id, vehicle_type, latitude, longitude and vehicles:
    above 0 what a site lacks, below 0 what it can give.  Of all pairs of a
    site that can still give and one still in need of the type, the one with
    the least distance (then the smaller ids) is served first, as far as both
    allow, and so on until no pair is left.  All pairs within a shorter reach
    come before any beyond it, so that distant pairs are only formed for what
    nearer sites left over.
    """
    sites = sites.checkpoint()
    moves = None
    for reach in REACH_MILES:
        left = sites
        if moves is not None:
            moved = moves.select("vehicle_type", F.inline(F.array(
                F.struct(F.col("from_location_id").alias("location_id"), F.col("vehicles").alias("moved")),
                F.struct(F.col("to_location_id").alias("location_id"), (-F.col("vehicles")).alias("moved")),
            ))).groupBy("vehicle_type", "location_id").agg(F.sum("moved").alias("moved"))
            left = sites.join(moved, ["vehicle_type", "location_id"], "left").withColumn("vehicles", F.col("vehicles") + F.coalesce("moved", F.lit(0))).drop("moved")
        givers = left.where("vehicles < 0").withColumn("vehicles", -F.col("vehicles"))
        pairs = _within(givers, left.where("vehicles > 0"), reach).checkpoint()
        if not pairs.isEmpty():
            served = settle_nearest_first(pairs)
            moves = served if moves is None else moves.unionByName(served)
        elif moves is None and reach == REACH_MILES[-1]:
            return pairs.select(*PAIR, F.col("need").alias("vehicles"), "distance_miles")
    return moves.select(*PAIR, "vehicles", "distance_miles")


def fleet_transfer_plan(t: FleetTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Vehicles to move before summer, from sites with more than their share of demand to the closest ones with less."""
    # a gap a hair below a whole number is one that was rounded
    units = (F.signum("gap") * F.floor(F.abs("gap") + 1e-9)).cast("long")
    coordinates = t.locations.where("latitude is not null and longitude is not null").select(
        "location_id", F.col("latitude").cast("double").alias("latitude"), F.col("longitude").cast("double").alias("longitude")
    )
    gaps = fleet_positioning(t).select("location_id", "vehicle_type", units.alias("vehicles")).where("vehicles <> 0")
    return plan_transfers(gaps.join(coordinates, "location_id"))
