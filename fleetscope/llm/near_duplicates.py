"""Groups of near-duplicate texts, found by SetSketch registers and confirmed on full shingle sets.

A SetSketch register is the smallest of many exponentially distributed hash
values of a set's elements, written as a whole power of a base a little above
one and cut to a fixed range.  Registers of parts merge by their maximum, and
two sets agree in a register about as often as they resemble each other.

Texts that agree in all registers of a band are candidates.  The counts of
larger, smaller and equal registers give the likeliest resemblance of a pair,
and pairs that may reach the threshold are compared on their full sets.

Texts with equal sets count as one.  In each bucket, candidates are first
compared with one text only, the one that most others share buckets with, so
that a large group costs as many comparisons as it has members.  Texts that
were compared with the same one but are not in one component after that are
compared pair by pair, except where the shingles that they share with it, and
those that no other text has, rule a link out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.common import bloom_filter, filter_places, map_batches, passes, stored, whole_texts
from fleetscope.llm.components import connected_components
from fleetscope.llm.shingles import mixed, shingle_set

BASE = 1.001
RATE = 20.0
LARGEST = 2**16 - 1
ROWS = 4  # registers in a band
MISSED = 1e-5  # chance that a pair at the threshold shares no band


def bands_for(threshold: float) -> int:
    """Bands that miss a pair at the threshold with a chance of at most MISSED."""
    return math.ceil(math.log(MISSED) / math.log(1 - threshold**ROWS))


def registers(sets: list[np.ndarray], count: int) -> np.ndarray:
    """SetSketch registers of non-empty sets of 64-bit hashes, one row per set."""
    elements = np.concatenate(sets)
    starts = np.r_[0, np.cumsum([len(s) for s in sets])[:-1]]
    out = np.empty((len(sets), count), np.uint16)
    seeds = mixed(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
    for i, seed in enumerate(seeds):
        h = (elements ^ seed) * (seed | np.uint64(1))
        h ^= h >> np.uint64(32)
        h *= np.uint64(0x9FB21C651E98DF25)
        # the smallest uniform value gives the smallest exponential one
        uniform = (np.minimum.reduceat(h, starts) >> np.uint64(11)).astype(float) * 2.0**-53
        exponential = -np.log1p(-uniform) / RATE
        out[:, i] = np.clip(np.floor(1 - np.log(np.maximum(exponential, 1e-300)) / np.log(BASE)), 0, LARGEST)
    return out


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Registers of the union of two sets."""
    return np.maximum(a, b)


def likeliest_resemblance(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity under which the numbers of larger, smaller and equal registers are likeliest; rows are pairs."""
    larger, smaller = (a > b).sum(1), (a < b).sum(1)
    equal = a.shape[1] - larger - smaller
    u, v = size_a / (size_a + size_b), size_b / (size_a + size_b)
    chance = lambda x: -np.log1p(-np.clip(x, 1e-12, 1) * (BASE - 1) / BASE) / np.log(BASE)

    def likelihood(j: np.ndarray) -> np.ndarray:
        above, below = chance(u - v * j), chance(v - u * j)
        return larger * np.log(above) + smaller * np.log(below) + equal * np.log(np.maximum(1 - above - below, 1e-12))

    low, high = np.zeros(len(a)), np.minimum(u / v, v / u)
    for _ in range(40):  # the likelihood has one peak
        left, right = low + (high - low) / 3, high - (high - low) / 3
        up = likelihood(left) < likelihood(right)
        low, high = np.where(up, left, low), np.where(up, high, right)
    return (low + high) / 2


def sketch_documents(docs: DataFrame, words: int, bands: int) -> DataFrame:
    """Per text: row, doc_id, n_shingles, set_key (equal for equal sets), registers (packed) and the hashes of its bands.

    ``docs`` has row (a number of its own for each text), doc_id and text.
    """

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = np.arange(bands, dtype=np.uint64) << np.uint64(48)
        for batch in batches:
            for i in range(0, batch.num_rows, 200):
                part = batch.slice(i, 200)
                sets = [shingle_set(t.as_py(), words) for t in part.column("text")]
                full = [s for s in sets if len(s)]
                own = registers(full, bands * ROWS) if full else np.zeros((0, bands * ROWS), np.uint16)
                key = np.zeros((len(own), bands), np.uint64)
                for r in range(ROWS):
                    key = mixed(key + own[:, r::ROWS].astype(np.uint64) + np.uint64(1))
                key = mixed(key ^ numbers).view(np.int64)
                packed, keys = iter(own), iter(key)
                rows = [
                    (
                        len(s), f"{len(s)}-{int(np.bitwise_xor.reduce(s)):x}-{int(np.add.reduce(mixed(s))):x}",
                        next(packed).tobytes(), next(keys).tolist(),
                    ) if len(s) else (0, None, None, None)
                    for s in sets
                ]
                sizes, set_keys, packs, lists = map(list, zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("row"), part.column("doc_id"), pa.array(sizes, pa.int64()),
                        pa.array(set_keys, pa.string()), pa.array(packs, pa.binary()), pa.array(lists, pa.list_(pa.int64())),
                    ],
                    ["row", "doc_id", "n_shingles", "set_key", "registers", "bands"],
                )

    schema = "row long, doc_id long, n_shingles long, set_key string, registers binary, bands array<long>"
    return map_batches(docs, sketched, schema)


def _compared(pairs: DataFrame, sketches: DataFrame, sets: DataFrame, percent: int, count: int) -> DataFrame:
    """Of candidate pairs (a, b) those that may reach ``percent`` by their registers, compared on their full sets.

    Returns a, b, common (size of the intersection) and linked.
    """
    threshold = percent / 100
    doubt = 5 * math.sqrt(threshold * (1 - threshold) / count)  # five standard errors of the estimate

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, count) for c in ("ra", "rb"))
            sizes = [batch.column(c).to_numpy().astype(float) for c in ("na", "nb")]
            keep = pa.array(likeliest_resemblance(a, b, *sizes) >= threshold - doubt)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(keep)

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            commons, keep = [], []
            for x, y in zip(batch.column("sa"), batch.column("sb")):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                common = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
                commons.append(common)
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            columns = [batch.column("a"), batch.column("b"), pa.array(commons, pa.int64()), pa.array(keep, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "common", "linked"])

    side = lambda s: sketches.select(F.col("row").alias(s), F.col("registers").alias(f"r{s}"), F.col("n_shingles").alias(f"n{s}"))
    in_reach = F.least("na", "nb") * 100 >= F.greatest("na", "nb") * percent
    probable = map_batches(pairs.join(side("a"), "a").join(side("b"), "b").where(in_reach).select("a", "b", "ra", "rb", "na", "nb"), likely, "a long, b long")
    full = lambda s: sets.select(F.col("row").alias(s), F.col("shingles").alias(f"s{s}"))
    return map_batches(probable.join(full("a"), "a").join(full("b"), "b").select("a", "b", "sa", "sb"), linked, "a long, b long, common long, linked boolean")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group texts that are linked by near-duplicates.

    A text's set holds its distinct shingles of ``words`` words (ASCII blanks
    between, A-Z as a-z); with fewer words the whole sequence is one shingle,
    without words the set is empty and linked with nothing.  Two texts are
    linked if 100 * intersection >= ``percent`` * union.

    Per document: doc_id, n_shingles, component_id (the smallest doc_id
    reachable over links, itself included) and kept (whether that is its own).
    Null texts are empty.  Rows that repeat an id are compared each with its
    own text; rows without id count as documents, but lend a group no id, and
    are kept where it has none.  Other columns are ignored.  ``docs`` must be
    read from storage, since it is read twice.
    """
    bands = bands_for(percent / 100)
    texts = whole_texts(docs).withColumn("row", F.monotonically_increasing_id())  # the same whenever the stored rows are read
    sketches = stored(sketch_documents(texts, words, bands), "sketches")
    equal = sketches.where("set_key is not null").groupBy("set_key").agg(
        F.min("row").alias("first"), F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    firsts = sketches.join(equal.select(F.col("first").alias("row")), "row", "left_semi").where("set_key is not null")

    placed = firsts.select("row", F.explode("bands").alias("band"))
    shared = placed.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(placed.join(shared, "band"), "buckets")
    # a text in the middle of a group shares buckets with the most others
    central = members.groupBy("row").agg(F.sum("size").alias("company"))
    ranked = members.join(central, "row").groupBy("band").agg(
        F.max(F.struct("company", (-F.col("row")).alias("id"))).alias("top")
    )
    stars = members.join(ranked, "band").select(F.col("row").alias("a"), (-F.col("top.id")).alias("b")).distinct().checkpoint()

    # a small filter of the candidates goes to the texts, so that no text has to travel to meet them
    candidates = bloom_filter(central, "row")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column("places").flatten().to_numpy().reshape(-1, 3)
            found = batch.select(["row", "text"]).filter(pa.array(passes(candidates, places)))
            for i in range(0, found.num_rows, 500):
                part = found.slice(i, 500)
                sets = [shingle_set(t.as_py(), words).tobytes() for t in part.column("text")]
                sizes = pa.array([len(s) // 8 for s in sets], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("row"), sizes, pa.array(sets, pa.binary())], ["row", "n_shingles", "shingles"])

    placed_texts = texts.select("row", "text", filter_places("row").alias("places"))
    sets = stored(map_batches(placed_texts, packed, "row long, n_shingles long, shingles binary"), "shingle-sets")
    compared = _compared(stars.where("a <> b"), sketches, sets, percent, bands * ROWS).checkpoint()
    first_groups = connected_components(compared.where("linked"))

    # Texts compared with the same one, where they are not yet in one component. Two texts of a bucket always meet here.
    together = (
        stars.select(F.col("a").alias("row"), F.col("b").alias("centre"))
        .join(first_groups.withColumnRenamed("id", "row"), "row", "left")
        .withColumn("component", F.coalesce("component", "row"))
    )
    divided = lambda rows: rows.groupBy("centre").agg(
        F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high")
    ).where("low <> high").select("centre", "size")
    unsettled = together.join(divided(together), "centre").checkpoint()
    # shingles that no other of these texts has bound what a text can share with any other
    alone = _unshared(sets.join(unsettled.select("row").distinct(), "row", "left_semi"))
    with_centre = compared.select(F.col("a").alias("row"), F.col("b").alias("centre"), "common")
    bounded = (
        unsettled.join(alone, "row")
        .join(with_centre, ["row", "centre"], "left")
        .withColumn("sharable", F.col("n_shingles") - F.col("alone"))
        .withColumn("common", F.when(F.col("row") == F.col("centre"), F.col("n_shingles")).otherwise(F.col("common")))
        .where(F.col("sharable") * 100 >= F.col("n_shingles") * percent)
    )
    bounded = bounded.drop("size").join(divided(bounded).select("centre"), "centre").checkpoint()
    x, y = bounded.alias("x"), bounded.alias("y")
    # what two texts share lies either in the centre's set or outside it
    inside = F.least("x.common", "y.common") + F.least(
        F.greatest(F.col("x.sharable") - F.col("x.common"), F.lit(0)), F.greatest(F.col("y.sharable") - F.col("y.common"), F.lit(0))
    )
    known = F.col("x.common").isNotNull() & F.col("y.common").isNotNull()
    most = F.least("x.sharable", "y.sharable", F.when(known, inside))
    possible = most * 100 >= (F.col("x.n_shingles") + F.col("y.n_shingles") - most) * percent
    apart = (F.col("x.centre") == F.col("y.centre")) & (F.col("x.row") < F.col("y.row")) & (F.col("x.component") != F.col("y.component"))
    rest = x.join(y, apart & possible).select(F.col("x.row").alias("a"), F.col("y.row").alias("b")).distinct()
    more = _compared(rest, sketches, sets, percent, bands * ROWS).where("linked").select("a", "b").checkpoint()
    groups = first_groups if more.isEmpty() else connected_components(
        more.unionByName(first_groups.select(F.col("id").alias("a"), F.col("component").alias("b")))
    )

    # copies take the component of the first text with their set, and components the smallest id of a document in them
    classes = equal.join(groups.withColumnRenamed("id", "first"), "first", "left").where("copies > 1 or component is not null").select(
        "set_key", "doc_id", F.coalesce("component", "first").alias("component")
    )
    smallest = classes.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    named = classes.join(smallest, "component").select("set_key", "smallest")
    component = F.coalesce("smallest", "doc_id")
    return sketches.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def _unshared(sets: DataFrame, at_once: int = 2**22) -> DataFrame:
    """How many shingles each text has, and how many of them no other of these texts has: row, n_shingles and alone.

    The sets are cut by ranges of hash values, so that equal shingles meet and
    a task holds about ``at_once`` of them.
    """
    total = sets.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]  # the sets themselves are not read for this
    cuts = (np.arange(1, total // at_once + 1) * (2.0**64 / (total // at_once + 1))).astype(np.uint64)

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, packed in zip(batch.column("row").to_pylist(), batch.column("shingles")):
                hashes = np.frombuffer(packed.as_buffer(), np.uint64)  # in ascending order
                ends = np.r_[0, np.searchsorted(hashes, cuts), len(hashes)]
                rows += [(row, part, hashes[a:b].tobytes()) for part, (a, b) in enumerate(zip(ends, ends[1:])) if b > a]
            columns = list(zip(*rows)) if rows else [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.binary()))], ["row", "part", "shingles"])

    def counted(part: pa.Table) -> pa.Table:
        packed = [np.frombuffer(p.as_buffer(), np.uint64) for p in part.column("shingles")]
        hashes = np.concatenate(packed)
        hashes.sort()
        other = hashes[1:] != hashes[:-1]
        single = hashes[np.r_[True, other] & np.r_[other, True]]
        # a text's hashes are in ascending order, so those that stand alone lie close together here
        own = [int((single[np.minimum(np.searchsorted(single, p), len(single) - 1)] == p).sum()) if len(single) else 0 for p in packed]
        return pa.table({"row": part.column("row"), "n_shingles": pa.array(map(len, packed), pa.int64()), "alone": pa.array(own, pa.int64())})

    parts = map_batches(sets.select("row", "shingles"), ranges, "row long, part int, shingles binary")
    counts = parts.groupBy("part").applyInArrow(counted, "row long, n_shingles long, alone long")
    return counts.groupBy("row").agg(F.sum("n_shingles").alias("n_shingles"), F.sum("alone").alias("alone"))
