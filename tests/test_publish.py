"""Publishing reports, per layer and name, the row counts of the loads and views it publishes."""

from __future__ import annotations

from fleetscope import entrypoints as E
from fleetscope.plans import publish as PB


def test_publish_counts_match_the_jobs(spark, tiny, tmp_path):
    first = {(r.layer, r.name): r.row_count for r in PB.publish_semantic_layer(spark, tiny, str(tmp_path)).collect()}
    assert len(first) == 14
    for name in ("locations", "vehicles", "customers", "equipment_inventory", "rentals", "rental_equipment",
                 "maintenance_events", "vehicle_telemetry"):
        assert first[("raw", name)] == getattr(E, f"load_{name}")(spark, tiny).count(), name
    for name in ("rental_analytics", "vehicle_performance", "customer_insights", "fleet_health", "revenue_analysis"):
        assert first[("analytics", name)] == getattr(E, name)(spark, tiny).count(), name
    assert first[("semantics", "rental_semantic")] == E.rental_semantic(spark, tiny).count()
    again = {(r.layer, r.name): r.row_count for r in PB.publish_semantic_layer(spark, tiny, str(tmp_path)).collect()}
    assert again == first
    assert spark.table("semantics.rental_semantic").count() == first[("semantics", "rental_semantic")]
