"""Document fingerprints: bottom-k sketches of word shingles, in DataFrame functions only.

A sketch holds the k smallest hashes of a text's shingles in ascending order.
Sketches of parts merge into the sketch of the whole, and two sketches
estimate how much their texts resemble or contain each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.common import whole_texts

SIZE = 128
BLANKS = "[\\x20\\x09-\\x0D]+"


def sketch(text: Column, words: int = 5, size: int = SIZE) -> Column:
    """Bottom-k sketch of a text's distinct shingles of ``words`` words; a shorter text is one shingle.

    Words are separated by ASCII blanks.  A text without words has an empty sketch, a null text a null one.
    """
    parts = F.filter(F.split(text, BLANKS), lambda w: w != "")
    hashes = F.transform(parts, lambda w: F.xxhash64(w))

    # the hashes are bound to a name once, so that they are not computed again for every shingle
    bound = F.transform(
        F.array(hashes),
        lambda h: F.when(F.size(h) == 0, F.slice(h, 1, 0))
        .when(F.size(h) < words, F.array(F.xxhash64(h)))
        .otherwise(F.transform(F.sequence(F.lit(0), F.size(h) - words), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(words)]))),
    )
    return F.slice(F.sort_array(F.array_distinct(bound[0])), 1, size)


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """Sketch of two parts together, from the sketches of each."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of shingles that two texts have in common (Jaccard, 0 to 1); 1 for two texts without words."""
    both = merged(a, b, size)
    common = F.size(F.array_intersect(F.array_intersect(both, a), b))
    return F.when(F.size(both) == 0, 1.0).otherwise(common / F.size(both))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below the sketch's size."""
    share = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second also has; 1 if the first has none."""
    common = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, size)))


def printed(a: Column) -> Column:
    """A sketch as text: base64 of its hashes, 8 bytes each."""
    digits = F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0"))
    return F.base64(F.unhex(F.array_join(digits, "")))


def beside_next(rows: DataFrame, key: str, columns: list[str], ranges: int | None = None) -> DataFrame:
    """Add ``next_<column>``: the column's value in the next row by ascending ``key``; the last row's next is the first.

    Rows are dealt into ``ranges`` of the key (by default four for each
    shuffle partition), and the first row of each range is also put at the end
    of the range before, so that one shuffle is enough and no task sees all
    rows.  Rows with equal keys follow each other in no fixed order; rows
    without key come first.
    """
    spark = rows.sparkSession
    ranges = ranges or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.coalesce(F.col(key), F.lit(-(2**63)))
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    found = rows.select(order.alias("k")).agg(F.min("k"), F.percentile_approx("k", shares, 20 * ranges)).first()
    starts = sorted({found[0], *found[1]}) if found[0] is not None else [0]
    # two levels keep the search short: first among the blocks' starts, then inside the block
    width = max(1, int(len(starts) ** 0.5))
    blocks = [starts[i : i + width] for i in range(0, len(starts), width)]
    longs = lambda values: F.array(*[F.lit(v).cast("long") for v in values])
    block = F.size(F.filter(longs([b[0] for b in blocks]), lambda s: s <= F.col("_order")))
    inside = F.size(F.filter(F.element_at(F.array(*map(longs, blocks)), F.col("_block")), lambda s: s <= F.col("_order")))
    placed = (
        rows.withColumn("_order", order).withColumn("_block", block)
        .withColumn("_range", (F.col("_block") - 1) * width + inside - 1)
    )
    is_start = F.element_at(F.array(*map(longs, blocks)), F.col("_block"))[F.col("_range") % width] == F.col("_order")
    before = F.pmod(F.col("_range") - 1, F.lit(len(starts)))
    copies = F.when(is_start, F.array(F.struct(F.col("_range").alias("at"), F.lit(0).alias("copy")), F.struct(before.alias("at"), F.lit(1).alias("copy"))))
    dealt = placed.withColumn("_place", F.explode(copies.otherwise(F.array(F.struct(F.col("_range").alias("at"), F.lit(0).alias("copy"))))))
    following = Window.partitionBy("_place.at").orderBy("_place.copy", "_order")
    return (
        dealt.withColumns({f"next_{c}": F.lead(c).over(following) for c in columns})
        .where("_place.copy = 0").drop("_order", "_block", "_range", "_place")
    )


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited form of it, whose last quarter is the beginning of the next document.

    Per document: doc_id, n_chars, edited_sha256, both fingerprints as text,
    near_edited (resemblance of the text and its edited form) and near_next
    (of the text and the next document, by ascending doc_id).  Lengths count
    code points; null texts are empty.  Other columns are ignored.
    """
    texts = whole_texts(docs).withColumn("sketch", sketch(F.col("text")))
    pairs = beside_next(texts, "doc_id", ["text", "sketch"]).withColumn("n_chars", F.length("text").cast("long"))
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), F.col("n_chars").cast("int") - quarter), F.substring("next_text", F.lit(1), quarter)
    )
    return (
        pairs.withColumn("edited", edited)
        .withColumn("edited_sketch", sketch(F.col("edited")))
        .select(
            "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), printed(F.col("sketch")).alias("fingerprint"),
            printed(F.col("edited_sketch")).alias("edited_fingerprint"),
            resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
            resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
        )
    )
