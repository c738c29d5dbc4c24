"""Exact top-k search by inner product, as a Voronoi join.

Queries and data are grouped by their nearest pivots.  Every query is first
solved within its own group; its k-th best score there is a bound that any
better vector has to beat.  A summary of each other group, the largest distance
to its pivot, tells the highest score that a query can find in it.  Queries are
copied only to the groups that can beat their bound, while the data, which are
many more, stay in theirs; every group is solved locally, in blocks of bounded
size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.common import map_batches, stored

QUERIES_PER_BLOCK = 4_096
VECTORS_PER_BLOCK = 20_000


def matrix(vectors, width: int) -> np.ndarray:
    """Packed 32-bit vectors as rows of doubles; shorter ones are filled with zeros, which change no product."""
    sizes = {len(v) for v in vectors}
    if sizes == {4 * width}:
        return np.frombuffer(b"".join(vectors), "<f4").reshape(-1, width).astype(np.float64)
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[: len(v) // 4] = np.frombuffer(v, "<f4")
    return out


def _whole_products(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Inner products of whole-number vectors, exact; beyond 64 bits they stop at the largest or smallest long."""
    largest = np.abs(queries).max(initial=0) * np.abs(data).max(initial=0) * queries.shape[1]
    if largest < 2**53:
        return (queries @ data.T).astype(np.int64)
    whole = lambda m: np.array([[int(x) for x in row] for row in m.tolist()], dtype=object).reshape(m.shape)
    return np.clip(whole(queries) @ whole(data).T, -(2**63), 2**63 - 1).astype(np.int64)


def best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, data: np.ndarray, k: int) -> pd.DataFrame:
    """The k highest inner products of each query with the data, ties to the smaller id, leaving out its own id."""
    order = np.argsort(ids, kind="stable")
    ids, data = ids[order], data[order]
    found = []
    for i in range(0, len(ids), 2_048):
        products = _whole_products(queries, data[i : i + 2_048])
        for row, (query, scores) in enumerate(zip(query_ids, products)):
            other = np.flatnonzero(ids[i : i + 2_048] != query)
            scores = scores[other]
            if len(scores) > k:
                least = np.partition(scores, -k)[-k]
                above, level = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
                picked = np.r_[above, level[: k - len(above)]]  # in ascending id
            else:
                picked = np.arange(len(scores))
            found.append((np.full(len(picked), query), ids[i + other[picked]], scores[picked]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
    table = pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))
    table = table.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return table.groupby("query_id").head(k)


def promising(queries: np.ndarray, bounds: np.ndarray, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """Whether each group (column) can hold a vector whose product with a query (row) reaches the query's bound."""
    lengths = np.linalg.norm(queries, axis=1)[:, None]
    rounding = lengths * (np.linalg.norm(centres, axis=1) + radii) * 1e-9 + 1e-6
    return ~(queries @ centres.T + lengths * radii + rounding < bounds[:, None])


def nearest_by_product(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, pivots: int = 64) -> DataFrame:
    """The k vectors with the highest inner product for every query, among all rows but its own.

    ``vectors`` holds vec_id and embedding (array of floats); ``is_query`` is
    a condition on its columns.  Components x become floor(scale * x), scale
    being a power of two, and products are whole numbers.  Returns query_id,
    rank (from 1), vec_id and score, ties to the smaller vec_id.

    Rows whose vector is null or holds a null or non-finite component, and
    rows without id, take no part.  Vectors of unequal length are compared
    over the components that both have.  A query id that is repeated is asked
    once; repeated rows of other ids are found as often as they occur.  Up to
    ``pivots`` vectors, chosen by a hash of their id, become pivots; they decide
    only how the work is dealt.
    """
    x = F.col("embedding")
    sound = F.col("vec_id").isNotNull() & x.isNotNull() & F.forall(
        x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    )
    usable = vectors.withColumn("is_query", F.coalesce(is_query, F.lit(False))).where(sound).select(
        F.col("vec_id").cast("long").alias("vec_id"), x.cast("array<float>").alias("embedding"), "is_query"
    )
    chosen = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).select("embedding").collect()
    width = usable.agg(F.max(F.size("embedding"))).first()[0] or 1
    scaled = lambda rows: [np.floor(np.asarray(v, np.float64) * scale).astype("<f4").tobytes() for v in rows]
    centres = np.unique(matrix(scaled([r[0] for r in chosen]), width), axis=0) if chosen else np.zeros((1, width))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = scaled(batch.column("embedding").to_pylist())
            m = matrix(packed, width) if packed else np.zeros((0, width))
            squares = (m**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * m @ centres.T
            cell = squares.argmin(1)
            distance = np.linalg.norm(m - centres[cell], axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("is_query"), pa.array(packed, pa.binary()), pa.array(cell.astype(np.int32)), pa.array(distance)],
                ["vec_id", "is_query", "vector", "cell", "distance"],
            )

    cells = stored(map_batches(usable, placed, "vec_id long, is_query boolean, vector binary, cell int, distance double"), "vector-cells")
    summary = cells.groupBy("cell").agg(F.count("*").alias("size"), F.max("distance").alias("radius")).toPandas()  # one row per pivot
    # cells are cut into blocks by a hash of the id, so that a large cell does not fill one task
    partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_block = int(min(VECTORS_PER_BLOCK, max(500, summary["size"].sum() // (2 * partitions))))
    blocks = {int(c): -(-int(n) // per_block) for c, n in zip(summary["cell"], summary["size"])}

    def solve(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        return best(
            asked["vec_id"].to_numpy(), matrix(asked["vector"].tolist(), width), held["vec_id"].to_numpy(),
            matrix(held["vector"].tolist(), width), k,
        )

    def searched(asked: DataFrame) -> DataFrame:
        """The best k of every block for the queries sent to its cell."""
        sizes = asked.groupBy("cell").count().collect()  # at most one row per pivot
        plan = F.broadcast(vectors.sparkSession.createDataFrame(
            [(r["cell"], -(-r["count"] // QUERIES_PER_BLOCK), blocks[r["cell"]]) for r in sizes], "cell int, query_blocks int, blocks int"
        ))
        own = lambda count: F.pmod(F.xxhash64("vec_id"), F.col(count)).cast("int")
        every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
        key = ["cell", "query_block", "block"]
        named = [F.col(c).alias(c) for c in (*key, "vec_id", "vector")]  # columns of its own for each side of the join
        left = asked.join(plan, "cell").withColumn("query_block", own("query_blocks")).withColumn("block", every("blocks")).select(*named)
        right = cells.join(plan, "cell").withColumn("block", own("blocks")).withColumn("query_block", every("query_blocks")).select(*named)
        return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(solve, "query_id long, vec_id long, score long")

    def top(found: DataFrame) -> DataFrame:
        ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    # a repeated query id is asked once, with the smallest of its vectors
    asked = cells.where("is_query").groupBy("vec_id").agg(F.min(F.struct("vector", "cell")).alias("q")).select("vec_id", "q.*")
    first = stored(top(searched(asked)), "first-neighbours")
    bounds = first.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("bound"))
    numbers, radii = summary["cell"].to_numpy(), summary["radius"].to_numpy()

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                limits = np.array([-np.inf if b is None else b for b in batch.column("bound").to_pylist()])
                open_cells = promising(matrix(batch.column("vector").to_pylist(), width), limits, centres[numbers], radii)
                others = [numbers[row & (numbers != c)].tolist() for row, c in zip(open_cells, batch.column("cell").to_pylist())]
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("vector"), pa.array(others, pa.list_(pa.int32()))], ["vec_id", "vector", "cells"])

    others = stored(map_batches(asked.join(bounds, "vec_id", "left"), sent, "vec_id long, vector binary, cells array<int>"), "query-cells")
    rest = searched(others.select("vec_id", "vector", F.explode("cells").alias("cell")))
    return top(first.drop("rank").unionByName(rest))
