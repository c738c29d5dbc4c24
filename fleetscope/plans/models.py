"""Forecasts and predictive models, trained and scored with Spark.

Features are built with DataFrame aggregations; models are Spark ML
estimators, which train with distributed tree-aggregations over the rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.functions.expressions import (
    DEFAULT_AS_OF,
    as_datetime,
    date_lit,
    hash_bucket,
    shift_months,
    ts_lit,
)
from fleetscope.operators.joins import lookup, site_lookup
from fleetscope.operators.versions import distinct_records
from fleetscope.plans import rentals as R
from fleetscope.plans.questions import completed_rentals
from fleetscope.sources.tables import FleetTables


# --- demand forecast -----------------------------------------------------------

def monthly_demand(t: FleetTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Completed rentals per (pickup state, vehicle type, month) before ``as_of``'s month, gaps filled with 0."""
    as_of = as_datetime(as_of)
    this_month = dt.datetime(as_of.year, as_of.month, 1)
    r = completed_rentals(t).where(F.col("rental_start_date") < ts_lit(this_month))
    r = site_lookup(lookup(r, t.vehicles.select("vehicle_id", "vehicle_type"), "vehicle_id"), t.locations,
                    "pickup_location_id", {"state": "pickup_state"})
    counts = r.groupBy("pickup_state", "vehicle_type", F.trunc(F.col("rental_start_date").cast("date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rentals")
    )
    last = date_lit(shift_months(this_month, -1))
    span = counts.groupBy("pickup_state", "vehicle_type").agg(F.min("month").alias("_first"))
    grid = span.select(
        "pickup_state", "vehicle_type",
        F.explode(F.sequence("_first", last, F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    # a sum keeps series without state or type, whose keys would match nothing in a join
    months = counts.unionByName(grid.withColumn("rentals", F.lit(0).cast(T.LongType())))
    return months.groupBy("pickup_state", "vehicle_type", "month").agg(F.sum("rentals").alias("rentals"))


def forecast_from_history(history: DataFrame, last_month: dt.date, horizon: int = 3) -> DataFrame:
    """Seasonal level-and-trend forecast per (pickup_state, vehicle_type) series.

    level  = mean of the last 12 months;  trend = (level - mean of the 12 months before) / 12;
    season = mean for the month of the year / mean of the whole series (1 when unknown);
    forecast(h) = max(0, (level + trend * (5.5 + h)) * season(month + h)).
    Every statistic is an aggregation per series; nothing leaves Spark.
    """
    keys = ["pickup_state", "vehicle_type"]
    last = F.lit(last_month.isoformat()).cast("date")
    age = F.months_between(last, F.col("month")).cast("int")  # 0 for the last month
    series = history.groupBy(*keys).agg(
        F.avg(F.when(age < 12, F.col("rentals"))).alias("_level"),
        F.avg(F.when((age >= 12) & (age < 24), F.col("rentals"))).alias("_before"),
        F.avg("rentals").alias("_mean"),
    )
    seasonal = history.groupBy(*keys, F.month("month").alias("_moy")).agg(F.avg("rentals").alias("_moy_mean"))
    steps = series.select(*keys, "_level", "_before", "_mean", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    steps = steps.withColumn("month", F.add_months(last, F.col("h"))).withColumn("_moy", F.month("month"))
    season_of = seasonal.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_moy").alias("_month"), "_moy_mean")
    same = (F.col("_moy") == F.col("_month")) & F.col(keys[0]).eqNullSafe(F.col(f"_{keys[0]}")) & F.col(keys[1]).eqNullSafe(F.col(f"_{keys[1]}"))
    steps = steps.join(season_of, same, "left")
    season = F.coalesce(F.try_divide(F.col("_moy_mean"), F.col("_mean")), F.lit(1.0))
    trend = F.coalesce((F.col("_level") - F.col("_before")) / F.lit(12.0), F.lit(0.0))
    value = F.greatest(F.lit(0.0), (F.col("_level") + trend * (F.lit(5.5) + F.col("h"))) * season)
    return steps.select(*keys, "month", F.col("h").cast(T.IntegerType()).alias("horizon"), value.alias("forecast_rentals"))


def demand_forecast(t: FleetTables, as_of=DEFAULT_AS_OF, horizon: int = 3) -> DataFrame:
    """Forecast completed rentals for the next ``horizon`` months per pickup state and vehicle type."""
    as_of = as_datetime(as_of)
    last_month = shift_months(dt.datetime(as_of.year, as_of.month, 1), -1).date()
    return forecast_from_history(monthly_demand(t, as_of), last_month, horizon)


# --- low-rating classifier -------------------------------------------------------

RATING_NUMERIC = [
    "miles_driven", "actual_rental_hours", "late_hours", "total_amount", "base_rate", "mileage_charges",
    "equipment_charges", "fuel_charges", "late_fees", "damage_fees", "vehicle_age",
]
RATING_FLAGS = ["is_late_return", "has_damage"]
RATING_CATEGORIES = ["vehicle_type", "trip_type", "reservation_channel", "payment_method", "customer_tier"]


def rating_features(t: FleetTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rated completed rentals with trip, charge, vehicle and customer features and the low-rating label."""
    as_of = as_datetime(as_of)
    r = R.enriched_rentals(
        t,
        t.customers.select("customer_id", "customer_tier"),
        t.vehicles.select("vehicle_id", "vehicle_type", F.col("year").alias("vehicle_year")),
    )
    r = R.completed(r).where(F.col("customer_rating").isNotNull())
    numeric = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in RATING_NUMERIC if c != "vehicle_age"]
    return r.select(
        "rental_id",
        (F.col("customer_rating") <= 2).cast("double").alias("label"),
        *numeric,
        F.coalesce(F.lit(float(as_of.year)) - F.col("vehicle_year").cast("double"), F.lit(0.0)).alias("vehicle_age"),
        F.col("is_late_return").cast("double").alias("is_late_return"),
        F.coalesce((F.col("damage_fees") > 0).cast("double"), F.lit(0.0)).alias("has_damage"),
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in RATING_CATEGORIES],
        F.when(hash_bucket("rental_id", "split", 100) < 80, "train").otherwise("test").alias("split"),
    )


def _classifier_pipeline(numeric: list[str], categories: list[str]) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in categories]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in categories], outputCols=[f"{c}_vec" for c in categories],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=numeric + [f"{c}_vec" for c in categories], outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=False, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, scaler, lr])


def train_and_score(features: DataFrame, numeric: list[str], categories: list[str], key: str) -> DataFrame:
    """Fit on the ``train`` split, score every row: key, split, label, probability, prediction.

    The prediction is 1 for rows that are likelier to be positive than a
    training row is on average, so that a rare class is found as well.
    """
    features = features.checkpoint()  # each step of the fit reads them again
    training = features.where(F.col("split") == "train")
    share = training.agg(F.avg("label")).first()[0]
    scored = _classifier_pipeline(numeric, categories).fit(training).transform(features)
    probability = vector_to_array("probability")[1]
    return scored.select(
        key, "split", "label", probability.alias("probability"), (probability > F.lit(share)).cast("double").alias("prediction")
    )


def low_rating_model(t: FleetTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Train a classifier for ratings of 2 or less and score every rated completed rental."""
    features = rating_features(t, as_of)
    return train_and_score(features, RATING_NUMERIC + RATING_FLAGS, RATING_CATEGORIES, "rental_id")


def area_under_roc(scored: DataFrame, split: str = "test") -> float:
    """Area under the ROC curve of the scored rows of one split (distributed evaluator)."""
    rows = scored.where(F.col("split") == split)
    return BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(rows)


# --- repair risk -------------------------------------------------------------------

RISK_NUMERIC = [
    "repairs_365d", "services_365d", "service_cost_365d", "days_since_service", "vehicle_age", "mileage",
    "harsh_per_100", "speeding_per_100", "speed_faults", "mean_engine_temp", "mean_speed",
]
RISK_CATEGORIES = ["vehicle_type", "fuel_type"]


def _service_history(services: DataFrame, cutoffs: DataFrame, horizon_days: int) -> DataFrame:
    """Per (vehicle, cutoff): service features before the cutoff and the label (a repair within the horizon)."""
    s = services.join(cutoffs, "vehicle_id")
    before = F.col("service_date") <= F.col("cutoff")
    last_year = before & (F.col("service_date") > F.date_sub("cutoff", 365))
    ahead = (F.col("service_date") > F.col("cutoff")) & (F.col("service_date") <= F.date_add("cutoff", horizon_days))
    return s.groupBy("vehicle_id", "cutoff").agg(
        F.count_if(last_year & (F.col("maintenance_type") == "Repair")).alias("repairs_365d"),
        F.count_if(last_year).alias("services_365d"),
        F.sum(F.when(last_year, F.col("parts_cost") + F.col("labor_cost"))).cast("double").alias("service_cost_365d"),
        F.max(F.when(before, F.col("service_date"))).alias("_last_service"),
        F.max(F.when(before, F.col("mileage_at_service"))).alias("mileage"),
        F.max((ahead & (F.col("maintenance_type") == "Repair")).cast("int")).cast("double").alias("label"),
    )


def repair_risk_features(t: FleetTables, as_of=DEFAULT_AS_OF, horizon_days: int = 90, history_months: int = 12) -> DataFrame:
    """Vehicle snapshots at monthly cutoffs (labelled) and at ``as_of`` (to score).

    Training cutoffs are month starts whose horizon has fully passed by
    ``as_of`` and on which the vehicle was owned.  Features use only services
    and readings up to their cutoff.
    """
    as_of = as_datetime(as_of)
    first_cut = shift_months(dt.datetime(as_of.year, as_of.month, 1), -(history_months + 3))
    cut_dates = []
    d = first_cut
    while d + dt.timedelta(days=horizon_days) <= as_of:
        cut_dates.append(d.date())
        d = shift_months(d, 1)
    cut_dates.append(as_of.date())
    vehicles = t.vehicles.select("vehicle_id", "vehicle_type", "fuel_type", "year")
    scoring = F.col("cutoff") == F.lit(as_of.date())
    cutoffs = t.vehicles.select(
        "vehicle_id", "acquisition_date", F.explode(F.array(*[F.lit(c) for c in cut_dates])).alias("cutoff")
    ).where(scoring | (F.col("acquisition_date") <= F.col("cutoff"))).drop("acquisition_date")
    services = distinct_records(
        t.maintenance_events.where(F.col("vehicle_id").isNotNull()),
        ["maintenance_id", "vehicle_id", "maintenance_type", "service_date", "mileage_at_service", "parts_cost", "labor_cost"],
    )
    hist = cutoffs.join(_service_history(services, cutoffs, horizon_days), ["vehicle_id", "cutoff"], "left")
    tele = distinct_records(
        t.vehicle_telemetry,
        ["telemetry_id", "vehicle_id", "timestamp", "harsh_braking_event", "harsh_acceleration_event", "speeding_event",
         "speed_mph", "engine_temperature_f"],
    ).groupBy("vehicle_id", F.col("timestamp").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("harsh_braking_event") | F.col("harsh_acceleration_event")).alias("_harsh"),
        F.count_if(F.col("speeding_event")).alias("_speeding"),
        F.count_if(F.col("speed_mph") >= 200).alias("speed_faults"),
        F.sum("engine_temperature_f").alias("_temp"), F.count("engine_temperature_f").alias("_temps"),
        F.sum(F.when(F.col("speed_mph") < 200, F.col("speed_mph"))).alias("_speed"),
        F.count_if(F.col("speed_mph") < 200).alias("_speeds"),
    )
    # days are few per vehicle, so each cutoff adds up those before it
    tele = tele.join(cutoffs, "vehicle_id").where("day < cutoff").groupBy("vehicle_id", "cutoff").agg(
        *[F.sum(c).alias(c) for c in ("_n", "_harsh", "_speeding", "speed_faults")],
        F.try_divide(F.sum("_temp"), F.sum("_temps")).alias("mean_engine_temp"),
        F.try_divide(F.sum("_speed"), F.sum("_speeds")).alias("mean_speed"),
    )
    f = hist.join(vehicles, "vehicle_id").join(tele, ["vehicle_id", "cutoff"], "left")
    return f.select(
        "vehicle_id", "cutoff",
        F.when(scoring, "score").when(hash_bucket("vehicle_id", "split", 100) < 80, "train").otherwise("test").alias("split"),
        F.coalesce("label", F.lit(0.0)).alias("label"),
        F.coalesce(F.col("repairs_365d").cast("double"), F.lit(0.0)).alias("repairs_365d"),
        F.coalesce(F.col("services_365d").cast("double"), F.lit(0.0)).alias("services_365d"),
        F.coalesce("service_cost_365d", F.lit(0.0)).alias("service_cost_365d"),
        F.coalesce(F.datediff("cutoff", "_last_service").cast("double"), F.lit(3650.0)).alias("days_since_service"),
        F.coalesce((F.year("cutoff") - F.col("year")).cast("double"), F.lit(0.0)).alias("vehicle_age"),
        F.coalesce(F.col("mileage").cast("double"), F.lit(0.0)).alias("mileage"),
        F.coalesce(F.try_divide(F.col("_harsh") * 100.0, F.col("_n").cast("double")), F.lit(0.0)).alias("harsh_per_100"),
        F.coalesce(F.try_divide(F.col("_speeding") * 100.0, F.col("_n").cast("double")), F.lit(0.0)).alias("speeding_per_100"),
        F.coalesce(F.col("speed_faults").cast("double"), F.lit(0.0)).alias("speed_faults"),
        F.coalesce("mean_engine_temp", F.lit(0.0)).alias("mean_engine_temp"),
        F.coalesce("mean_speed", F.lit(0.0)).alias("mean_speed"),
        F.coalesce("vehicle_type", F.lit("unknown")).alias("vehicle_type"),
        F.coalesce("fuel_type", F.lit("unknown")).alias("fuel_type"),
    )


def maintenance_risk_model(t: FleetTables, as_of=DEFAULT_AS_OF, horizon_days: int = 90) -> DataFrame:
    """Probability of a repair within ``horizon_days`` for every vehicle at ``as_of``, ranked."""
    features = repair_risk_features(t, as_of, horizon_days).checkpoint()  # each step of the fit reads them again
    pipeline = _classifier_pipeline(RISK_NUMERIC, RISK_CATEGORIES)
    model = pipeline.fit(features.where(F.col("split") == "train"))
    scored = model.transform(features.where(F.col("split") == "score"))
    p = vector_to_array("probability")[1]
    out = scored.select("vehicle_id", "repairs_365d", "days_since_service", "harsh_per_100", p.alias("repair_probability"))
    return out.withColumn(
        "risk_band",
        F.when(F.col("repair_probability") >= 0.5, "High").when(F.col("repair_probability") >= 0.2, "Medium").otherwise("Low"),
    )
