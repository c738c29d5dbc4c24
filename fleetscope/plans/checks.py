"""Data checks over the raw tables, returned as violation counts.

Declared constraints become jobs: one aggregation per table computes every
NULL and length count of that table in a single scan; keys and references
are checked with grouped counts and anti-joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.operators.joins import bounded_broadcast
from fleetscope.schemas import FOREIGN_KEYS, RATING_RANGE, TABLES
from fleetscope.sources.tables import FleetTables


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _long(df_one_row: DataFrame, table: str, entries: list[tuple[str, str, str]], extra: str | None) -> DataFrame:
    """Turn a one-row frame of counts into rows (table, column[, rule], violations)."""
    structs = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            *([F.lit(rule).alias("rule")] if extra else []),
            F.col(alias).cast(T.LongType()).alias("violations"),
        )
        for column, rule, alias in entries
    ]
    return df_one_row.select(F.explode(F.array(*structs)).alias("v")).select("v.*")


def check_required_columns(t: FleetTables) -> DataFrame:
    """NULLs in key and required columns and text over its declared length, per table and column."""
    frames = []
    for name, table in TABLES.items():
        df = t.table(name)
        entries, aggs = [], []
        for i, c in enumerate(table.columns):
            if c.name in table.key or c.name in table.required:
                alias = f"n{i}"
                aggs.append(F.count_if(F.col(c.name).isNull()).alias(alias))
                entries.append((c.name, "null", alias))
        for i, c in enumerate(table.columns):
            if c.length is not None:
                alias = f"l{i}"
                aggs.append(F.count_if(F.char_length(F.col(c.name)) > c.length).alias(alias))
                entries.append((c.name, "too_long", alias))
        frames.append(_long(df.agg(*aggs), name, entries, "rule"))
    return _union(frames)


def check_unique_keys(t: FleetTables) -> DataFrame:
    """Repeated values of each primary key and of ``vin``: distinct repeated values and extra rows."""
    keys = [(name, list(table.key)) for name, table in TABLES.items()]
    keys.insert(2, ("vehicles", ["vin"]))
    frames = []
    for name, cols in keys:
        df = t.table(name).select(*cols)
        for c in cols:
            df = df.where(F.col(c).isNotNull())
        repeated = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        frames.append(
            repeated.agg(
                F.count(F.lit(1)).alias("duplicate_values"),
                F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast(T.LongType()).alias("extra_rows"),
            ).select(
                F.lit(name).alias("table_name"),
                F.lit(",".join(cols)).alias("key_columns"),
                "duplicate_values",
                "extra_rows",
            )
        )
    return _union(frames)


def check_foreign_keys(t: FleetTables) -> DataFrame:
    """Non-NULL references with no parent row, per declared foreign key: rows and distinct values.

    References are first reduced to (value, rows) per child column, so the
    anti-join against the parent keys moves one row per distinct value.
    """
    frames = []
    for child, column, parent, parent_col in FOREIGN_KEYS:
        refs = t.table(child).where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_ref")).agg(
            F.count(F.lit(1)).alias("_rows")
        )
        parents = t.table(parent).select(F.col(parent_col).alias("_ref")).where(F.col("_ref").isNotNull())
        if TABLES[parent].fixed_size:
            parents = bounded_broadcast(parents)
        orphans = refs.join(parents, "_ref", "left_anti")
        frames.append(
            orphans.agg(
                F.coalesce(F.sum("_rows"), F.lit(0)).cast(T.LongType()).alias("orphan_rows"),
                F.count(F.lit(1)).alias("orphan_values"),
            ).select(
                F.lit(child).alias("child_table"),
                F.lit(column).alias("child_column"),
                F.lit(parent).alias("parent_table"),
                "orphan_rows",
                "orphan_values",
            )
        )
    return _union(frames)


def check_domains(t: FleetTables) -> DataFrame:
    """Values outside each enumerated column's allowed list, and ratings outside 1-5."""
    frames = []
    for name, table in TABLES.items():
        checks = list(table.domains.items())
        if name == "rentals":
            checks.append(("customer_rating", None))
        if not checks:
            continue
        entries, aggs = [], []
        for i, (column, allowed) in enumerate(checks):
            c = F.col(column)
            if allowed is None:
                bad = c.isNotNull() & ~c.between(*RATING_RANGE)
            else:
                bad = c.isNotNull() & ~c.isin(*allowed)
            alias = f"d{i}"
            aggs.append(F.count_if(bad).alias(alias))
            entries.append((column, "", alias))
        frames.append(_long(t.table(name).agg(*aggs), name, entries, None))
    return _union(frames)


def row_count_audit(t: FleetTables) -> DataFrame:
    """One row with the stored row count of every raw table and the number of distinct rentals."""
    names = list(TABLES)
    first = t.table(names[0]).agg(F.count(F.lit(1)).alias(names[0]))
    others = [t.table(n).agg(F.count(F.lit(1))).scalar().alias(n) for n in names[1:]]
    current = t.rentals.agg(F.count_distinct("rental_id")).scalar().alias("current_rentals")
    return first.select(names[0], *others, current)
