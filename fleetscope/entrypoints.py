"""Ready-to-run jobs: each takes a session and the folder holding the raw tables.

These are what a scheduler or a notebook calls.  Parameters keep their
business defaults (snapshot 2025-06-15, top 10, and so on); the functions
in ``fleetscope.plans`` take them explicitly.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from fleetscope.functions.expressions import DEFAULT_AS_OF

from fleetscope.plans import bookings as BK
from fleetscope.plans import checks as K
from fleetscope.plans import customers as C
from fleetscope.plans import generate as GN
from fleetscope.plans import listings as LI
from fleetscope.plans import models as MD
from fleetscope.plans import network as NW
from fleetscope.plans import publish as PB
from fleetscope.plans import questions as Q
from fleetscope.plans import rentals as R
from fleetscope.plans import semantic as S
from fleetscope.plans import service_history as SH
from fleetscope.plans import telemetry as TM
from fleetscope.plans import transfers as TR
from fleetscope.plans import vehicles as V
from fleetscope.schemas import TABLES
from fleetscope.session import work_dir
from fleetscope.sources.tables import read_delivered
from fleetscope.sources import batches as BA
from fleetscope.sources import history as HI
from fleetscope.sources import loads as LD
from fleetscope.sources import revenue as RV
from fleetscope.sources.store import Store, replace_table, stored_table
from fleetscope.sources.tables import FleetTables
from fleetscope.streaming import telemetry as ST
from fleetscope.streaming import trips as TP


def _t(spark: SparkSession, root: str) -> FleetTables:
    return FleetTables(spark, root)


# Views
def rental_analytics(spark: SparkSession, root: str) -> DataFrame:
    return R.rental_analytics(_t(spark, root))


def rental_trip_metrics(spark: SparkSession, root: str) -> DataFrame:
    return R.rental_trip_metrics(_t(spark, root))


def rental_categories(spark: SparkSession, root: str) -> DataFrame:
    return R.rental_categories(_t(spark, root))


def revenue_analysis(spark: SparkSession, root: str) -> DataFrame:
    return R.revenue_analysis(_t(spark, root))


def vehicle_rental_stats_12mo(spark: SparkSession, root: str) -> DataFrame:
    return V.vehicle_rental_stats_12mo(_t(spark, root))


def vehicle_maintenance_stats_12mo(spark: SparkSession, root: str) -> DataFrame:
    return V.vehicle_maintenance_stats_12mo(_t(spark, root))


def vehicle_maintenance_status(spark: SparkSession, root: str) -> DataFrame:
    return V.vehicle_maintenance_status(_t(spark, root))


def vehicle_performance(spark: SparkSession, root: str) -> DataFrame:
    return V.vehicle_performance(_t(spark, root))


def fleet_health(spark: SparkSession, root: str) -> DataFrame:
    return V.fleet_health(_t(spark, root))


def latest_service_per_vehicle(spark: SparkSession, root: str) -> DataFrame:
    return V.latest_service_per_vehicle(_t(spark, root))


def customer_lifetime_segments(spark: SparkSession, root: str) -> DataFrame:
    return C.customer_lifetime_segments(_t(spark, root))


def customer_recent_stats(spark: SparkSession, root: str) -> DataFrame:
    return C.customer_recent_stats(_t(spark, root))


def customer_risk_flags(spark: SparkSession, root: str) -> DataFrame:
    return C.customer_risk_flags(_t(spark, root))


def customer_insights(spark: SparkSession, root: str) -> DataFrame:
    return C.customer_insights(_t(spark, root))


def rental_semantic(spark: SparkSession, root: str) -> DataFrame:
    return S.rental_semantic(_t(spark, root))


def semantic_summary(spark: SparkSession, root: str) -> DataFrame:
    return S.semantic_summary(_t(spark, root))


# Questions
def monthly_revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    return Q.monthly_revenue_trend(_t(spark, root))


def rentals_last_month(spark: SparkSession, root: str) -> DataFrame:
    return Q.rentals_last_month(_t(spark, root))


def popular_vehicle_types(spark: SparkSession, root: str) -> DataFrame:
    return Q.popular_vehicle_types(_t(spark, root))


def revenue_by_state(spark: SparkSession, root: str) -> DataFrame:
    return Q.revenue_by_state(_t(spark, root))


def top_locations_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    return Q.top_locations_by_revenue(_t(spark, root))


def busiest_locations(spark: SparkSession, root: str) -> DataFrame:
    return Q.busiest_locations(_t(spark, root))


def location_revenue_per_vehicle(spark: SparkSession, root: str) -> DataFrame:
    return Q.location_revenue_per_vehicle(_t(spark, root))


def location_utilization(spark: SparkSession, root: str) -> DataFrame:
    return Q.location_utilization(_t(spark, root))


def utilization_by_type(spark: SparkSession, root: str) -> DataFrame:
    return Q.utilization_by_type(_t(spark, root))


def revenue_per_mile_by_type(spark: SparkSession, root: str) -> DataFrame:
    return Q.revenue_per_mile_by_type(_t(spark, root))


def quarter_kpis(spark: SparkSession, root: str) -> DataFrame:
    return Q.quarter_kpis(_t(spark, root))


def revenue_growth_drivers(spark: SparkSession, root: str) -> DataFrame:
    return Q.revenue_growth_drivers(_t(spark, root))


def seasonal_patterns(spark: SparkSession, root: str) -> DataFrame:
    return Q.seasonal_patterns(_t(spark, root))


def summer_vs_winter(spark: SparkSession, root: str) -> DataFrame:
    return Q.summer_vs_winter(_t(spark, root))


def peak_demand_months(spark: SparkSession, root: str) -> DataFrame:
    return Q.peak_demand_months(_t(spark, root))


def fleet_positioning(spark: SparkSession, root: str) -> DataFrame:
    return Q.fleet_positioning(_t(spark, root))


def maintenance_due_soon(spark: SparkSession, root: str) -> DataFrame:
    return Q.maintenance_due_soon(_t(spark, root))


def maintenance_due_within(spark: SparkSession, root: str) -> DataFrame:
    return Q.maintenance_due_within(_t(spark, root))


def overdue_or_costly_vehicles(spark: SparkSession, root: str) -> DataFrame:
    return Q.overdue_or_costly_vehicles(_t(spark, root))


def maintenance_cost_trend(spark: SparkSession, root: str) -> DataFrame:
    return Q.maintenance_cost_trend(_t(spark, root))


def top_maintenance_costs(spark: SparkSession, root: str) -> DataFrame:
    return Q.top_maintenance_costs(_t(spark, root))


def costly_vehicle_utilization(spark: SparkSession, root: str) -> DataFrame:
    return Q.costly_vehicle_utilization(_t(spark, root))


def busy_location_maintenance(spark: SparkSession, root: str) -> DataFrame:
    return Q.busy_location_maintenance(_t(spark, root))


def segment_profitability(spark: SparkSession, root: str) -> DataFrame:
    return Q.segment_profitability(_t(spark, root))


def segment_matrix(spark: SparkSession, root: str) -> DataFrame:
    return Q.segment_matrix(_t(spark, root))


def segment_retention(spark: SparkSession, root: str) -> DataFrame:
    return Q.segment_retention(_t(spark, root))


def churn_risk(spark: SparkSession, root: str) -> DataFrame:
    return Q.churn_risk(_t(spark, root))


def satisfaction_trend(spark: SparkSession, root: str) -> DataFrame:
    return Q.satisfaction_trend(_t(spark, root))


def rating_correlations(spark: SparkSession, root: str) -> DataFrame:
    return Q.rating_correlations(_t(spark, root))


def rating_drivers(spark: SparkSession, root: str) -> DataFrame:
    return Q.rating_drivers(_t(spark, root))


def lateness_vs_satisfaction(spark: SparkSession, root: str) -> DataFrame:
    return Q.lateness_vs_satisfaction(_t(spark, root))


def incident_trends(spark: SparkSession, root: str) -> DataFrame:
    return Q.incident_trends(_t(spark, root))


def approx_monthly_unique_customers(spark: SparkSession, root: str) -> DataFrame:
    return Q.approx_monthly_unique_customers(_t(spark, root))


def approx_revenue_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return Q.approx_revenue_quantiles(_t(spark, root))


# Listings, checks and audits
def hash_sample_rentals(spark: SparkSession, root: str) -> DataFrame:
    return LI.hash_sample_rentals(_t(spark, root))


def sequential_rental_numbers(spark: SparkSession, root: str) -> DataFrame:
    return LI.sequential_rental_numbers(_t(spark, root))


def rental_page(spark: SparkSession, root: str) -> DataFrame:
    return LI.rental_page(_t(spark, root))


def rental_status_as_of(spark: SparkSession, root: str) -> DataFrame:
    return LI.rental_status_as_of(_t(spark, root))


def equipment_stock_gaps(spark: SparkSession, root: str) -> DataFrame:
    return LI.equipment_stock_gaps(_t(spark, root))


def check_required_columns(spark: SparkSession, root: str) -> DataFrame:
    return K.check_required_columns(_t(spark, root))


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    return K.check_unique_keys(_t(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return K.check_foreign_keys(_t(spark, root))


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    return K.check_domains(_t(spark, root))


def row_count_audit(spark: SparkSession, root: str) -> DataFrame:
    return K.row_count_audit(_t(spark, root))


# Telemetry (batch)
def rental_trip_telemetry_summary(spark: SparkSession, root: str) -> DataFrame:
    return TM.rental_trip_telemetry_summary(_t(spark, root))


def telemetry_fault_readings(spark: SparkSession, root: str) -> DataFrame:
    """Write the quarantine list of suspect readings and return it."""
    target = _job_dir(spark, root, "quarantine/telemetry_faults")
    TM.telemetry_fault_readings(_t(spark, root)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def telemetry_interval_ticks(spark: SparkSession, root: str) -> DataFrame:
    return TM.telemetry_interval_ticks(_t(spark, root))


def generate_trip_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """Generate readings for the stored rentals, write them as a table and return it."""
    target = _job_dir(spark, root, "generated/vehicle_telemetry")
    TM.generate_trip_telemetry(_t(spark, root)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# Telemetry (streaming): each runs until the available input is consumed.
def vehicle_trips_stream(spark: SparkSession, root: str) -> DataFrame:
    target, progress = _job_dir(spark, root, "streams/trips"), _job_dir(spark, root, "progress/trips")
    TP.stream_trips(spark, ST.source_glob(root), target, progress)
    return TP.trips_table(spark, target)


def load_vehicle_telemetry(spark: SparkSession, root: str) -> DataFrame:
    target, progress = _job_dir(spark, root, "loaded/vehicle_telemetry"), _job_dir(spark, root, "progress/vehicle_telemetry")
    ST.ingest_readings(spark, ST.source_glob(root), target, progress)
    return ST.stored_readings(spark, target)


def driving_alerts_stream(spark: SparkSession, root: str) -> DataFrame:
    target, progress = _job_dir(spark, root, "streams/driving_alerts"), _job_dir(spark, root, "progress/driving_alerts")
    ST.stream_alerts(spark, ST.source_glob(root), target, progress)
    return spark.read.parquet(target)


def live_vehicle_positions(spark: SparkSession, root: str) -> DataFrame:
    target, progress = _job_dir(spark, root, "streams/live_positions"), _job_dir(spark, root, "progress/live_positions")
    ST.stream_positions(spark, ST.source_glob(root), target, progress)
    return ST.positions_table(spark, target)


def telemetry_hourly_driving_stream(spark: SparkSession, root: str) -> DataFrame:
    target, progress = _job_dir(spark, root, "streams/hourly_driving"), _job_dir(spark, root, "progress/hourly_driving")
    ST.stream_hourly_driving(spark, ST.source_glob(root), target, progress)
    return ST.hourly_driving_table(spark, target)


# Loads: each writes its table and its validation report under the session's work folder, and returns the table.
def _reported(spark: SparkSession, root: str, name: str, result: LD.LoadResult) -> DataFrame:
    replace_table(result.report, _job_dir(spark, root, f"reports/{name}"))
    return result.table


def load_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    """What the latest load of a table found: check, column, violations."""
    return stored_table(spark, _job_dir(spark, root, f"reports/{name}"), "check string, column string, violations long")


def _load_reference(spark: SparkSession, root: str, name: str) -> DataFrame:
    t = _t(spark, root)
    parents = {p: t.table(p) for p in ("locations", "vehicles", "customers", "equipment_inventory") if p != name}
    raw = read_delivered(spark, root, name)
    return _reported(spark, root, name, LD.load_reference_table(spark, raw, name, _job_dir(spark, root, f"loaded/{name}"), parents=parents))


def load_locations(spark: SparkSession, root: str) -> DataFrame:
    return _load_reference(spark, root, "locations")


def load_vehicles(spark: SparkSession, root: str) -> DataFrame:
    return _load_reference(spark, root, "vehicles")


def load_customers(spark: SparkSession, root: str) -> DataFrame:
    return _load_reference(spark, root, "customers")


def load_equipment_inventory(spark: SparkSession, root: str) -> DataFrame:
    return _load_reference(spark, root, "equipment_inventory")


def load_rentals(spark: SparkSession, root: str) -> DataFrame:
    return _reported(spark, root, "rentals", LD.load_rentals(
        spark, _t(spark, root).rentals, _job_dir(spark, root, "loaded/rentals"), _job_dir(spark, root, "quarantine/rentals")
    ))


def load_rental_equipment(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    parents = {"rentals": t.rentals, "equipment_inventory": t.equipment_inventory}
    return _reported(spark, root, "rental_equipment", LD.load_rental_equipment(
        spark, t.rental_equipment, _job_dir(spark, root, "loaded/rental_equipment"), parents=parents
    ))


def load_maintenance_events(spark: SparkSession, root: str) -> DataFrame:
    return _reported(spark, root, "maintenance_events", LD.load_maintenance_events(
        spark, _t(spark, root).maintenance_events, _job_dir(spark, root, "loaded/maintenance_events"),
        _job_dir(spark, root, "quarantine/maintenance_events"),
    ))


def publish_semantic_layer(spark: SparkSession, root: str) -> DataFrame:
    return PB.publish_semantic_layer(spark, root, _job_dir(spark, root, "warehouse"))


def vehicle_status_snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    """Take a snapshot of all vehicles at the snapshot time; return it with those of earlier runs."""
    return PB.take_vehicle_snapshot(_t(spark, root), Store(spark, _job_dir(spark, root, "snapshots/vehicle_status")), DEFAULT_AS_OF)


# Flow, approximations, forecasts, models, generators
def location_flow_steady_state(spark: SparkSession, root: str) -> DataFrame:
    return NW.location_flow_steady_state(_t(spark, root))


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return MD.demand_forecast(_t(spark, root))


def low_rating_model(spark: SparkSession, root: str) -> DataFrame:
    return MD.low_rating_model(_t(spark, root))


def maintenance_risk_model(spark: SparkSession, root: str) -> DataFrame:
    return MD.maintenance_risk_model(_t(spark, root))


def generate_fleet_tables(spark: SparkSession, root: str) -> DataFrame:
    """A synthetic fleet as large as the stored one and shaped like it."""
    t = _t(spark, root)
    return GN.generate_fleet_tables(spark, t.locations, t.vehicles, 1.0, _job_dir(spark, root, "generated/fleet"))


def _job_dir(spark: SparkSession, root: str, name: str) -> str:
    """A job's folder under the session's work folder, separate for each input folder.

    Loads merge with what they stored before and streams resume from their
    progress, so state kept for one data folder must never meet another's.
    """
    key = hashlib.md5(root.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{work_dir(spark).rstrip('/')}/{key}/{name}"


def location_net_flow(spark: SparkSession, root: str) -> DataFrame:
    return Q.location_net_flow(_t(spark, root))


def equipment_demand_vs_stock(spark: SparkSession, root: str) -> DataFrame:
    return Q.equipment_demand_vs_stock(_t(spark, root))


def vehicle_idle_days(spark: SparkSession, root: str) -> DataFrame:
    return V.vehicle_idle_days(_t(spark, root))


def vehicle_model_profitability(spark: SparkSession, root: str) -> DataFrame:
    return V.vehicle_model_profitability(_t(spark, root))


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return Q.customer_cohort_retention(_t(spark, root))


def site_equipment_reorder(spark: SparkSession, root: str) -> DataFrame:
    return Q.site_equipment_reorder(_t(spark, root))


def append_daily_batches(spark: SparkSession, root: str) -> DataFrame:
    """Append all delivered services, equipment lines and readings to their stored tables; one report per table and day."""
    t = _t(spark, root)
    names = ("maintenance_events", "rental_equipment", "vehicle_telemetry")
    stores = {name: Store(spark, _job_dir(spark, root, f"appended/{name}")) for name in names}
    parents = {name: t.table(name) for name in ("vehicles", "rentals", "equipment_inventory")}
    return BA.append_daily_batches(stores, TABLES, {name: t.table(name) for name in names}, parents)


def rental_version_history(spark: SparkSession, root: str) -> DataFrame:
    return HI.add_versions(Store(spark, _job_dir(spark, root, "history/rentals")), _t(spark, root).rentals)


def double_booked_rentals(spark: SparkSession, root: str) -> DataFrame:
    return BK.double_booked_rentals(_t(spark, root))


def site_availability_forecast(spark: SparkSession, root: str) -> DataFrame:
    return BK.site_availability_forecast(_t(spark, root))


def fleet_transfer_plan(spark: SparkSession, root: str) -> DataFrame:
    return TR.fleet_transfer_plan(_t(spark, root))


def telemetry_rental_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return TM.telemetry_rental_mismatch(_t(spark, root))


def revenue_daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return RV.refresh_revenue(Store(spark, _job_dir(spark, root, "refreshed/revenue")), t.rentals, t.vehicles)


def booking_pace(spark: SparkSession, root: str) -> DataFrame:
    return BK.booking_pace(_t(spark, root))


def repair_cost_recovery(spark: SparkSession, root: str) -> DataFrame:
    return SH.repair_cost_recovery(_t(spark, root))


def vehicle_history_month_ends(spark: SparkSession, root: str) -> DataFrame:
    return SH.vehicle_history_month_ends(_t(spark, root))
