"""Iterative computations expressed as repeated DataFrame joins and aggregations."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _combine(coefs, columns: list[str]) -> Column:
    return sum((F.lit(float(c)) * F.col(name) for c, name in zip(coefs, columns)), F.lit(0.0))


def stationary_distribution(
    nodes: DataFrame,
    edges: DataFrame,
    work: str,
    damping: float = 0.85,
    tol: float = 1e-9,
    cycle: int = 40,
    max_cycles: int = 10,
) -> DataFrame:
    """Damped stationary distribution of a weighted directed graph.

    ``nodes`` has a column ``node``; ``edges`` has ``src``, ``dst`` and a
    positive weight ``w``.  Transition probabilities are the weights
    normalised per source; a node without outgoing weight spreads its mass
    evenly over all nodes.  The score ``s`` sums to 1 and satisfies
    ``s = (1 - d) / N + d * (P^T s)``.

    Teleport and dangling mass are both uniform, so ``s`` is proportional
    to the solution ``y`` of ``(I - d P0^T) y = 1`` where ``P0`` keeps only
    real edges.  The system is solved by restarted GMRES, which needs far
    fewer steps than power iteration when the flow has a second eigenvalue
    close to 1.

    In each step the newest basis vector (one row per node) is joined to the
    edges, by broadcast if Spark finds it small enough, and node rows and edge
    contributions are summed by node in one aggregation; the product is
    written with the basis (columns of one frame keyed by node) under
    ``work``, a folder the cluster shares, which also cuts the lineage; the
    inner products with every basis vector are then one aggregation over
    the stored rows.  Only the small Hessenberg matrix of inner products
    lives on the driver.  A cycle ends when the residual estimate meets the
    target or stops falling; the residual is then computed from scratch and
    a new cycle starts from the current solution if needed.  If the target is
    still not met after ``max_cycles``, a RuntimeError says so.
    """
    spark = nodes.sparkSession
    n = nodes.count()
    out = edges.groupBy("src").agg(F.sum("w").alias("_out"))
    probs = edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("_out")).alias("p")).cache()

    def apply(frame: DataFrame, column: str) -> DataFrame:
        """Add ``_w = frame[column] - d * P0^T frame[column]``.

        The node rows and the edge contributions ``-d * x[src] * p`` are
        unioned and summed by node in a single aggregation, so a step with a
        small vector costs one broadcast and one shuffle.
        """
        keep = [c for c in frame.columns if c != "node"]
        x = frame.select(F.col("node").alias("src"), F.col(column).alias("_x"))
        flow = probs.join(x, "src").select(
            F.col("dst").alias("node"),
            *[F.lit(None).cast("double").alias(c) for c in keep],
            (F.lit(-damping) * F.col("_x") * F.col("p")).alias("_part"),
        )
        own = frame.select("node", *keep, F.col(column).alias("_part"))
        merged = own.unionByName(flow).groupBy("node").agg(
            *[F.max(c).alias(c) for c in keep], F.sum("_part").alias("_w"), F.count_if(F.col(keep[0]).isNotNull()).alias("_own")
        )
        return merged.where(F.col("_own") > 0).drop("_own")

    def write(frame: DataFrame, name: str, metrics: dict[str, Column]) -> tuple[DataFrame, dict]:
        """Write ``frame`` under ``work``, then aggregate ``metrics`` over the stored rows (one row per node)."""
        path = f"{work.rstrip('/')}/{name}"
        frame.write.mode("overwrite").parquet(path)
        stored = spark.read.schema(frame.schema).parquet(path)
        values = stored.agg(*[c.alias(k) for k, c in metrics.items()]).first().asDict()
        return stored, values

    def squares(column: str) -> Column:
        return F.coalesce(F.sum(F.col(column) * F.col(column)), F.lit(0.0))

    # Current solution y and residual r = 1 - A y, starting from y = 0.
    state, seen = write(nodes.select("node", F.lit(0.0).alias("y"), F.lit(1.0).alias("r")), "state0", {"rr": squares("r")})
    target = tol * math.sqrt(n)
    for cycle_no in range(max_cycles):
        beta = math.sqrt(float(seen["rr"]))
        if beta <= target:
            break
        frame = state.select("node", "y", (F.col("r") / F.lit(beta)).alias("v0"))
        hess = np.zeros((cycle + 1, cycle))
        coef = np.zeros(1)
        steps = 0
        history: list[float] = []
        for k in range(cycle):
            cols = [f"v{i}" for i in range(k + 1)]
            metrics = {c: F.coalesce(F.sum(F.col(c) * F.col("_w")), F.lit(0.0)) for c in cols}
            metrics["_ww"] = squares("_w")
            frame, seen = write(apply(frame, f"v{k}"), f"c{cycle_no}_s{k}", metrics)
            h = np.array([float(seen[c]) for c in cols])
            norm = math.sqrt(max(float(seen["_ww"]) - float(h @ h), 0.0))
            hess[: k + 1, k] = h
            hess[k + 1, k] = norm
            rhs = np.zeros(k + 2)
            rhs[0] = beta
            coef, *_ = np.linalg.lstsq(hess[: k + 2, : k + 1], rhs, rcond=None)
            steps = k + 1
            estimate = float(np.linalg.norm(rhs - hess[: k + 2, : k + 1] @ coef))
            history.append(estimate)
            # Rounding in the one-pass orthogonalisation makes the estimate stall near
            # sqrt(machine epsilon); restarting from the true residual gets past it.
            stalled = len(history) >= 3 and history[-1] > 0.5 * history[-3]
            if estimate <= target or norm <= 1e-300 or stalled:
                break
            frame = frame.withColumn(f"v{k + 1}", (F.col("_w") - _combine(h, cols)) / F.lit(norm)).drop("_w")
        solution = frame.select("node", (F.col("y") + _combine(coef, [f"v{i}" for i in range(steps)])).alias("y"))
        residual = apply(solution, "y").select("node", "y", (F.lit(1.0) - F.col("_w")).alias("r"))
        state, seen = write(residual, f"state{cycle_no + 1}", {"rr": squares("r")})
    probs.unpersist()
    if math.sqrt(float(seen["rr"])) > target:
        raise RuntimeError(f"no stationary distribution within {tol} after {max_cycles} cycles")
    total = state.agg(F.sum("y")).scalar()
    return state.select("node", (F.col("y") / total).alias("score"))
