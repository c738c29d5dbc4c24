"""Appending daily deliveries to stored tables, once each, with a report per batch."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.operators.versions import latest_version
from fleetscope.schemas import FOREIGN_KEYS, Table
from fleetscope.sources.store import Store, Write

# A row without one of these cannot be placed in time or with a vehicle, whatever its table.
NEEDED = ("vehicle_id", "timestamp", "maintenance_type", "service_date")

REPORT = (
    "batch_date date, delivered long, repeated long, rejected long, appended long, orphans long, stored_rows long, delivery int"
)


def _month(prefix: str) -> F.Column:
    return F.concat(F.lit(f"{prefix}-"), F.date_format("batch_date", "yyyy-MM"))


def stored_rows(store: Store, table: Table) -> DataFrame:
    """All rows appended so far."""
    return store.read("rows", table.schema, [p for p in store.parts("rows") if p.startswith("stored-")])


def rejected_rows(store: Store, table: Table) -> DataFrame:
    """Rows put aside, with the reason."""
    schema = table.schema.add("reason", "string")
    return store.read("rows", schema, [p for p in store.parts("rows") if p.startswith("rejected-")])


def batch_reports(store: Store) -> DataFrame:
    """One report per batch and delivery; a batch that was sent again has several."""
    return store.read("reports", REPORT)


def append_batches(store: Store, table: Table, delivered: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Append a delivery to a stored table and return its reports.

    A batch holds the rows of one calendar date of ``created_date``; a
    delivery may hold many.  Rows with the same key are copies, and copies
    share their date, so that new rows are compared only with the stored keys
    of the months they belong to.  Only the first row of a key is appended, or
    put aside if a column that it needs is NULL; rows whose references have no
    parent are kept and counted as orphans.

    Rows, rejected rows and reports count from the same moment: a delivery
    that fails leaves nothing, and one that is sent again adds nothing but its
    report.
    """
    keys = list(table.key)
    rows = delivered.select(*table.names).withColumn("batch_date", F.to_date("created_date"))
    months = [r.month for r in rows.select(F.date_format("batch_date", "yyyy-MM").alias("month")).distinct().collect()]
    known = store.read("rows", table.schema, [f"{kind}-{m}" for kind in ("stored", "rejected") for m in months])
    first = latest_version(rows, keys, [F.col("batch_date").asc(), F.col("created_date").asc()])
    missing = [F.when(F.col(c).isNull(), F.lit(f"{c} is NULL")) for c in NEEDED if c in table.names]
    reason = F.nullif(F.concat_ws("; ", *missing), F.lit("")) if missing else F.lit(None).cast("string")
    new = first.join(known.select(*keys), keys, "left_anti").select(*table.names, "batch_date", reason.alias("reason"))
    part = F.when(F.col("reason").isNull(), _month("stored")).otherwise(_month("rejected"))
    staged = store.stage(Write("rows", new.withColumn("month", part), "month", "add"))

    written = store.read_staged(staged, table.schema.add("batch_date", "date").add("reason", "string"))
    references = [(column, parent, key) for child, column, parent, key in FOREIGN_KEYS if child == table.name and parent in parents]
    # counted per combination first, so that a busy vehicle is one row for the joins
    counted = written.groupBy("batch_date", F.col("reason").isNull().alias("kept"), *[c for c, _, _ in references]).agg(F.count("*").alias("n"))
    orphan = F.lit(False)
    for column, parent, key in references:
        ids = parents[parent].select(F.col(key).alias(column)).distinct().withColumn(f"has_{column}", F.lit(True))
        counted = counted.join(ids, column, "left")
        orphan = orphan | (F.col(column).isNotNull() & F.col(f"has_{column}").isNull())
    total = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    found = counted.groupBy("batch_date").agg(
        total(~F.col("kept")).alias("rejected"), total(F.col("kept")).alias("appended"), total(F.col("kept") & orphan).alias("orphans")
    )
    earlier = batch_reports(store).agg(F.coalesce(F.sum("appended"), F.lit(0)).alias("rows"), F.coalesce(F.max("delivery"), F.lit(0)).alias("last")).first()
    number = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    # one row per date from here on
    reports = rows.groupBy("batch_date").agg(F.count("*").alias("delivered")).join(found, "batch_date", "left").select(
        "batch_date", "delivered", *[number(c) for c in ("rejected", "appended", "orphans")]
    )
    reports = reports.select(
        "batch_date", "delivered", (F.col("delivered") - F.col("rejected") - F.col("appended")).alias("repeated"), "rejected", "appended", "orphans",
        (F.sum("appended").over(Window.orderBy("batch_date")) + earlier.rows).alias("stored_rows"), F.lit(earlier.last + 1).cast("int").alias("delivery"),
    )
    report = store.stage(Write("reports", reports, mode="add"))
    store.commit([staged, report])
    return store.read_staged(report, REPORT)


def append_daily_batches(stores: dict[str, Store], tables: dict[str, Table], delivered: dict[str, DataFrame], parents: dict[str, DataFrame]) -> DataFrame:
    """Append deliveries to several tables; the first report of every batch that each of them ever got."""
    reports = []
    for name, rows in delivered.items():
        append_batches(stores[name], tables[name], rows, parents)
        first = latest_version(batch_reports(stores[name]), "batch_date", [F.col("delivery").asc()])
        reports.append(first.drop("delivery").select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, reports)
