"""Iterative, approximate and learned results checked against exact or brute-force answers."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from builders import rental, service, site, vehicle, write_tables
from fleetscope import entrypoints as E
from fleetscope.operators.iteration import stationary_distribution
from fleetscope.operators.ranking import dense_numbering
from fleetscope.plans import models as MD
from fleetscope.plans import questions as Q


def test_stationary_distribution_matches_dense_solve(spark, tmp_path):
    # A made-up graph with a dangling node (4), a self loop and uneven weights.
    edges = [(0, 1, 3.0), (0, 2, 1.0), (1, 2, 5.0), (2, 0, 2.0), (2, 2, 1.0), (3, 0, 7.0), (1, 4, 1.0)]
    n = 5
    nodes_df = spark.createDataFrame([(f"n{i}",) for i in range(n)], "node string")
    edges_df = spark.createDataFrame([(f"n{a}", f"n{b}", w) for a, b, w in edges], "src string, dst string, w double")
    got = {r.node: r.score for r in stationary_distribution(nodes_df, edges_df, str(tmp_path)).collect()}
    p = np.zeros((n, n))
    for a, b, w in edges:
        p[a, b] += w
    for i in range(n):
        p[i] = p[i] / p[i].sum() if p[i].sum() > 0 else 1.0 / n
    want = np.linalg.solve(np.eye(n) - 0.85 * p.T, np.full(n, 0.15 / n))
    want /= want.sum()
    for i in range(n):
        assert abs(got[f"n{i}"] - want[i]) / want[i] < 1e-6


def test_stationary_distribution_says_when_it_does_not_converge(spark, tmp_path):
    nodes = spark.createDataFrame([("a",), ("b",), ("c",)], "node string")
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 2.0), ("c", "a", 1.0), ("a", "c", 3.0)], "src string, dst string, w double")
    with pytest.raises(RuntimeError):
        stationary_distribution(nodes, edges, str(tmp_path), cycle=1, max_cycles=1)


def test_numbering_spreads_rows_that_share_a_start(spark):
    # a third of the rows has one start, some have none
    rows = [(f"R{i:05d}", None if i % 50 == 0 else 7 if i % 3 == 0 else i * 7919 % 1000) for i in range(6000)]
    df = spark.createDataFrame(rows, "id string, start int").repartition(5)
    got = {r.id: r.number for r in dense_numbering(df, "start", "id", "number").collect()}
    ordered = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[0]))
    assert got == {r[0]: n for n, r in enumerate(ordered, 1)}


def test_location_flow_on_real_folder_sums_to_one(spark, tiny):
    rows = E.location_flow_steady_state(spark, tiny).collect()
    assert abs(sum(r.score for r in rows) - 1.0) < 1e-9
    assert sorted(r.rank for r in rows) == list(range(1, len(rows) + 1))


def test_approx_distinct_customers_within_tolerance(spark, sf001):
    est = E.approx_monthly_unique_customers(spark, sf001)
    t = Q.completed_rentals(E._t(spark, sf001))
    exact = t.groupBy("pickup_location_id", F.trunc(F.col("rental_start_date").cast("date"), "month").alias("month")).agg(
        F.count_distinct("customer_id").alias("exact")
    )
    rows = est.join(exact, ["pickup_location_id", "month"]).collect()
    errors = [abs(r.est_customers - r.exact) / r.exact if r.exact else r.est_customers for r in rows]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_quantiles_rank_within_tolerance(spark, sf001):
    approx = {r.vehicle_type: r for r in E.approx_revenue_quantiles(spark, sf001).collect()}
    t = E._t(spark, sf001)
    totals = Q._with_type(Q.completed_rentals(t), t).where("total IS NOT NULL").select("vehicle_type", "total").collect()
    by_type: dict = {}
    for r in totals:
        by_type.setdefault(r.vehicle_type, []).append(float(r.total))
    for vt, values in by_type.items():
        values.sort()
        n = len(values)
        assert approx[vt].n == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            exact_rank = int(np.ceil(q * n))
            got = approx[vt][col]
            lo = np.searchsorted(values, got, side="left") + 1
            hi = np.searchsorted(values, got, side="right")
            assert lo - 0.01 * n - 1 <= exact_rank <= hi + 0.01 * n + 1


def test_forecast_reproduces_a_seasonal_series(spark):
    # A made-up series: each month's count is 10 plus its month number, for three full years.
    months = [dt.date(2021 + i // 12, i % 12 + 1, 1) for i in range(36)]
    hist = spark.createDataFrame([("WY", "Trailer", m, 10 + m.month) for m in months],
                                 "pickup_state string, vehicle_type string, month date, rentals long")
    out = {r.month: r.forecast_rentals for r in MD.forecast_from_history(hist, months[-1], 3).collect()}
    for m in (dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)):
        assert out[m] == pytest.approx(10 + m.month, rel=1e-9)


def test_low_rating_model_learns_a_planted_signal(spark, tmp_path):
    # Made-up rentals: late returns are rated 1, on-time returns 5.
    rows = []
    for i in range(400):
        late = i % 3 == 0
        start = dt.datetime(2024, 1, 1) + dt.timedelta(hours=7 * i)
        end = start + dt.timedelta(days=1)
        ret = end + dt.timedelta(hours=30) if late else end
        rows.append(rental(f"R{i:04d}", start.isoformat(sep=" "), rental_end_date=end, actual_return_date=ret,
                           customer_rating=1 if late else 5))
    t = write_tables(spark, str(tmp_path), {"rentals": rows, "vehicles": [vehicle("V1")], "locations": [site("L1", "A", "B")]})
    scored = MD.low_rating_model(t, dt.datetime(2024, 6, 15))
    assert MD.area_under_roc(scored, "test") > 0.95


def test_rare_low_ratings_are_predicted(spark):
    # Made-up features: one row in 25 is positive, and half of the rows of its kind are not.
    rows = [(f"R{i:04d}", float(i % 50 == 0), float(i % 25 == 0), "a", "train" if i % 3 else "test") for i in range(3000)]
    features = spark.createDataFrame(rows, "rental_id string, label double, x double, kind string, split string")
    scored = MD.train_and_score(features, ["x"], ["kind"], "rental_id").where("split = 'test'")
    assert scored.where("label = 1 and prediction = 0").count() == 0
    assert scored.where("prediction = 1").count() == 40


def test_risk_model_learns_which_vehicles_break_down(spark, scratch):
    # Made-up services: vehicles with an even number need a repair every month, the others a check.
    services = [
        service(f"M{v:02d}-{m:02d}", f"V{v:02d}", f"{2023 + m // 12}-{m % 12 + 1:02d}-10", maintenance_type="Preventive" if v % 2 else "Repair")
        for v in range(40) for m in range(29)
    ]
    t = write_tables(spark, scratch, {"vehicles": [vehicle(f"V{v:02d}") for v in range(40)], "maintenance_events": services})
    risk = {int(r.vehicle_id[1:]): r.repair_probability for r in MD.maintenance_risk_model(t).collect()}
    assert min(p for v, p in risk.items() if v % 2 == 0) > 0.8 and max(p for v, p in risk.items() if v % 2) < 0.2


def test_risk_model_scores_every_vehicle(spark, tiny):
    out = E.maintenance_risk_model(spark, tiny)
    vehicles = spark.read.parquet(f"{tiny}/vehicles.parquet").count()
    probs = [r.repair_probability for r in out.collect()]
    assert len(probs) == vehicles and all(0.0 <= p <= 1.0 for p in probs)


def test_forecast_on_real_folder(spark, tiny):
    out = E.demand_forecast(spark, tiny).collect()
    assert out and all(r.forecast_rentals >= 0 for r in out)
