"""A corpus pipeline: from raw documents to packed training sequences.

Four stages, each on all that the one before it kept: documents of low
quality go, toxic documents go, one document of each group of near-duplicates
stays, and the rest is packed.  Every stage is a function of (session, docs,
data folder); its result is stored as Parquet and read by the next one.  Rows
are decided one by one, by their texts: rows without an id and rows that share
one are treated like any others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.common import fold, keep_rows, stored, table
from fleetscope.llm.near_duplicates import near_duplicates
from fleetscope.llm.packing import pack_documents, piece_digests
from fleetscope.llm.quality import fit_quality
from fleetscope.llm.tokens import tokenizer_path
from fleetscope.llm.toxicity import fit_toxicity


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier takes for good."""
    model = fit_quality(docs, table(spark, sf_dir, "labels"), usable=fold(3) != 1)
    return keep_rows(docs, lambda texts: model.scores(texts) >= 0.5)


def keep_harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not take for toxic."""
    model = fit_toxicity(docs, table(spark, sf_dir, "labels"), usable=fold(4) != 2)
    return keep_rows(docs, lambda texts: model.scores(texts) < 0.3)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by five-word shingle sets that are 80 % alike."""
    row = F.monotonically_increasing_id()  # rows are told apart by their place in the stored table, whatever their ids
    groups = near_duplicates(docs.select(row.alias("doc_id"), "text"), words=5, percent=80)
    # stored, their size is known to the planner, which sends them to the documents while they are few
    others = stored(groups.where(~F.col("kept")).select(F.col("doc_id").alias("row")), "repeats")
    return docs.withColumn("row", row).join(others, "row", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 1,024 tokens."""
    return piece_digests(pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), capacity=1024, end_id=0))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("toxicity", keep_harmless),
    ("near duplicates", keep_distinct),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
