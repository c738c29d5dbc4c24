"""Overlapping periods and transfers between sites against pair-by-pair computation."""

from __future__ import annotations

import datetime as dt
import math
import random

from fleetscope.plans.bookings import count_overlaps
from fleetscope.plans.transfers import plan_transfers


def test_overlaps_equal_all_pairs(spark):
    own, start = random.Random(3), dt.datetime(2024, 1, 1)
    periods = []
    for i in range(1500):  # one vehicle holds two thirds of all periods; many begin or end at the same hour
        begin = start + dt.timedelta(hours=own.randrange(24 * 40))
        periods.append((f"V{max(0, own.randrange(-5, 4))}", f"R{i}", begin, begin + dt.timedelta(hours=own.choice([1, 3, 24, 24 * 9]))))
    df = spark.createDataFrame(periods, "v string, r string, s timestamp_ntz, e timestamp_ntz")
    got = {r.r: r.overlaps for r in count_overlaps(df, "v", "r", "s", "e").collect()}
    assert got == {r: sum(v == w and r != q and s < f and b < e for w, q, b, f in periods) for v, r, s, e in periods}


def one_by_one(sites: list[tuple]) -> list[tuple]:
    """Serve the closest pair, then the next closest, until none is left."""
    def miles(a, b):
        (p, q), (u, v) = [tuple(map(math.radians, x[2:4])) for x in (a, b)]
        h = math.sin((u - p) / 2) ** 2 + math.cos(p) * math.cos(u) * math.sin((v - q) / 2) ** 2
        return round(2 * 3959 * math.asin(min(1, math.sqrt(h))), 3)

    left, moves = {s[:2]: s[4] for s in sites}, []
    pairs = sorted((miles(a, b), a[0], b[0], a[1]) for a in sites for b in sites if a[1] == b[1] and a[4] < 0 < b[4])
    for distance, a, b, kind in pairs:
        units = min(-left[a, kind], left[b, kind])
        if units > 0:
            left[a, kind] += units
            left[b, kind] -= units
            moves.append((kind, a, b, units, distance))
    return sorted(moves)


def test_transfers_equal_the_one_by_one_rule(spark):
    schema = "location_id string, vehicle_type string, latitude double, longitude double, vehicles long"
    own = random.Random(8)
    places = [(f"L{i:03}", *own.choice([(own.uniform(25, 49), own.uniform(-124, -67)), (40.0, -100.0), (own.uniform(-89, 89), own.choice([-180.0, 179.5]))])) for i in range(60)]
    sites = [(i, kind, lat, lon, own.choice([-9, -3, -1, 1, 2, 8])) for i, lat, lon in places for kind in ("Trailer", "Van")]
    assert sorted(map(tuple, plan_transfers(spark.createDataFrame(sites, schema)).collect())) == one_by_one(sites)
    assert plan_transfers(spark.createDataFrame(sites[:1], schema)).collect() == []
