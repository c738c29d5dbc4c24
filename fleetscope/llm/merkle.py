"""A manifest of a dataset as a content-addressed tree of digests, and proofs that single rows belong to it.

Every row is a leaf.  The leaves of a source, in the order of their ids, form
a tree in which each node is the digest of up to 16 consecutive ones; the
sources' roots form a tree of the same kind.  The store holds one record per
node, from its digest to its children's, in one table per height.

A proof is what a reader needs besides the row itself to compute the root: on
each level the other members of its run.  Requests for proofs descend from the
root.  Leaves below one node share their request until it is reached, so that
a step costs one record per node and no digest is looked up by all leaves.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.common import stored

RUN = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<before:string,after:string>>"


def record_digest(values: list[Column]) -> Column:
    """SHA-256 of values, each as its length in bytes, a colon and its text; a null as a hyphen."""
    written = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in written]), 256)


def _numbered(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """Number the rows of each ``tree`` from 0 (rank) in ``order`` and count them (size).

    Rows are dealt out by ranges of tree and order, so that one large tree
    spreads over many tasks; only the number of rows per range and tree is
    summed up over ranges.
    """
    keys = [F.col(c).asc_nulls_first() for c in ("tree", *order)]
    placed = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id()), name)
    part = F.shiftright("place", 33)
    parts = placed.groupBy("tree", part.alias("part")).agg(F.min("place").alias("first"), F.count("*").alias("held"))
    tree = Window.partitionBy("tree")
    offsets = parts.select(
        F.col("tree").alias("of"), F.col("part"), "first", F.sum("held").over(tree).alias("size"),
        (F.sum("held").over(tree.orderBy("part")) - F.col("held")).alias("earlier"),
    )
    met = placed.join(offsets, placed["tree"].eqNullSafe(offsets["of"]) & (part == offsets["part"]))
    return met.withColumn("rank", F.col("place") - F.col("first") + F.col("earlier")).drop("place", "of", "part", "first", "earlier")


@dataclass
class Forest:
    """Trees of digests: records[h] maps digests of height h + 1 to children; roots holds tree, root and height."""

    records: list[DataFrame]
    roots: DataFrame


def _grown(leaves: DataFrame, name: str) -> Forest:
    """Join runs of digests until each tree has one node; ``leaves`` holds tree, rank, size and digest."""
    nodes = leaves.select("tree", "rank", "size", "digest")
    most = nodes.agg(F.max("size")).first()[0] or 0
    root = lambda level, height: level.where("size = 1").select("tree", F.col("digest").alias("root"), F.lit(height).alias("height"))
    records, roots = [], root(nodes, 0)
    while most > 1:
        runs = nodes.where("size > 1").groupBy("tree", F.floor(F.col("rank") / RUN).alias("rank"), F.ceil(F.col("size") / RUN).alias("size"))
        children = F.transform(F.array_sort(F.collect_list(F.struct("rank", "digest"))), lambda c: c["digest"])
        nodes = runs.agg(children.alias("children")).withColumn("digest", F.sha2(F.array_join("children", ""), 256))
        nodes = stored(nodes, f"{name}-{len(records) + 1}")
        records.append(nodes.select("digest", "children"))
        roots = roots.unionByName(root(nodes, len(records)))
        most = -(-most // RUN)
    return Forest(records, roots)


def _siblings(children: str, place: str) -> Column:
    """The digests before and after a place among children, as one step of a path."""
    at = F.col(place)
    before = F.array_join(F.slice(children, F.lit(1), at), "")
    after = F.array_join(F.slice(children, at + 2, F.lit(RUN)), "")
    return F.struct(before.alias("before"), after.alias("after"))


def _descended(requests: DataFrame, records: list[DataFrame], lowest: int) -> DataFrame:
    """Follow requests (tree, height, rank, digest, path) down to height ``lowest``; the path grows at its front."""
    for height in range(len(records), lowest, -1):
        # equal runs have one record, however many trees hold them
        known = records[height - 1].groupBy("digest").agg(F.first("children").alias("children"))
        here = requests.where(F.col("height") == height).join(known, "digest")
        others = [c for c in here.columns if c not in ("digest", "rank", "height", "path", "children")]
        below = here.select("*", F.posexplode("children").alias("place", "child")).select(
            *others, F.lit(height - 1).alias("height"), (F.col("rank") * RUN + F.col("place")).alias("rank"),
            F.col("child").alias("digest"), F.concat(F.array(_siblings("children", "place")), "path").alias("path"),
        )
        requests = requests.where(F.col("height") < height).unionByName(below)
    return requests


def prove_rows(docs: DataFrame, received_text: Column) -> DataFrame:
    """Build the manifest of ``docs`` and check a received copy of each row's text against it.

    ``docs`` needs the columns of FIELDS; others are ignored.  A source's
    leaves ascend by doc_id (null first; equal ids by digest), the sources'
    roots by source (null first).  A lone leaf is its own root.

    Per row: doc_id, leaf, subroot (its source's root), root, proof_sha256
    (digest of all siblings from the leaf upward), folded_root (the root that
    the received copy gives with the stored siblings) and verified (whether
    that is the root).  Repeated rows are leaves of their own; an empty table
    gives an empty result.
    """
    values = [F.col(c) for c in FIELDS]
    leaves = docs.select(
        F.col("source").alias("tree"), "doc_id", record_digest(values).alias("digest"),
        record_digest([*values[:-1], received_text]).alias("received"),
    )
    leaves = stored(_numbered(stored(leaves, "leaves"), ["doc_id", "digest"], "ordered-leaves"), "numbered-leaves")
    sources = _grown(leaves, "source-nodes")

    named = sources.roots.select(F.lit(0).alias("tree"), F.col("tree").alias("source"), F.col("root").alias("digest"), F.col("height").alias("below"))
    tops = _numbered(named, ["source"], "source-roots")
    whole = _grown(tops, "top-nodes")
    top = whole.roots.select("tree", F.col("root").alias("digest"), "height", F.lit(0).cast("long").alias("rank"), F.array().cast(PATH).alias("path"), F.col("root"))
    reached = _descended(top, whole.records, 0).drop("digest", "height", "tree")

    start = tops.join(reached, "rank").select(
        F.col("source").alias("tree"), F.col("below").alias("height"), F.lit(0).cast("long").alias("rank"), "digest", "path", "root",
        F.col("digest").alias("subroot"),
    )
    # the last step needs no request per leaf: a run's leaves take their siblings from its record
    runs = _descended(start, sources.records, 1)
    empty = F.array().cast("array<string>")
    lowest = sources.records[0].groupBy("digest").agg(F.first("children").alias("children")) if sources.records else None
    runs = runs.withColumn("children", empty) if lowest is None else runs.join(lowest, "digest", "left").withColumn(
        "children", F.when(F.col("height") == 1, F.col("children")).otherwise(empty)
    )
    runs = runs.select(F.col("tree").alias("of"), F.col("rank").alias("run"), "children", "path", "root", "subroot")
    asked = leaves.groupBy("tree", F.floor(F.col("rank") / RUN).alias("run")).agg(
        F.collect_list(F.struct((F.col("rank") % RUN).cast("int").alias("place"), "doc_id", F.col("digest").alias("leaf"), "received")).alias("asked")
    )
    met = asked.join(runs, asked["tree"].eqNullSafe(runs["of"]) & (asked["run"] == runs["run"]))
    rows = met.select("children", "path", "root", "subroot", F.inline("asked")).withColumn(
        "path", F.when(F.size("children") > 0, F.concat(F.array(_siblings("children", "place")), "path")).otherwise(F.col("path"))
    )
    proof = F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), "")
    folded = F.aggregate("path", F.col("received"), lambda below, s: F.sha2(F.concat(s["before"], below, s["after"]), 256))
    return rows.select("doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"), folded.alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root")
    )
