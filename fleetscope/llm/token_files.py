"""Token ids in ORC files.

Each row holds a document's id and its token ids as an integer column, which
ORC run-length encodes.  Files follow each other in ascending document id,
and stripes, row indexes and Bloom filters on the id let readers skip what
they do not need and read stripes in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.llm.common import map_batches, stored, whole_texts
from fleetscope.llm.tokens import encoder, read_definition

SCHEMA = "doc_id long, ids array<int>"
ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": "2000",
    "orc.stripe.size": str(16 * 1024 * 1024),
    "compression": "zstd",
}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode whole texts, end each with ``end_id`` and write them to ORC files below ``path`` in ascending doc_id.

    ``tokenizer`` is the path of a ``tokenizers`` file.  Null and empty texts
    consist of the end id; repeated ids stay next to each other; rows without
    id come first; other columns are ignored.
    """
    definition = read_definition(tokenizer)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(definition).encode, np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                ids = [x + end for x in encode(part.column("text").to_pylist())]
                offsets = np.r_[0, np.cumsum([len(x) // 4 for x in ids])].astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), values)], ["doc_id", "ids"]
                )

    # ranges are sampled and texts sorted before encoding, so that texts are encoded once
    ordered = whole_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    map_batches(ordered, encoded, SCHEMA).write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a folder of token files: doc_id, ids, and file, the file that holds them."""
    return spark.read.schema(SCHEMA).orc(path).select("doc_id", "ids", F.input_file_name().alias("file"))


def token_index(files: DataFrame) -> DataFrame:
    """Where each document's ids lie in the stream of all ids in ascending doc_id.

    ``files`` is what ``read_token_files`` returns.  Per document: doc_id,
    start (ids of all documents before it), n_tokens and ids_crc32 of the ids
    as little-endian unsigned 32-bit integers.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            bounds = ids.offsets.to_numpy()
            # the values as they lie in memory; offsets count from the start of the unsliced column
            values = memoryview(np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False), "<i4")).cast("B")
            crcs = [zlib.crc32(values[4 * a : 4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("file"), pa.array(np.diff(bounds).astype(np.int64)), pa.array(crcs, pa.int64())],
                ["doc_id", "file", "n_tokens", "ids_crc32"],
            )

    # stored, as they are read twice and are small beside the ids
    digests = stored(map_batches(files, digest, "doc_id long, file string, n_tokens long, ids_crc32 long"), "token-digests")
    # one row per file: files cover ranges of ids that do not overlap
    sizes = digests.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy("first", "file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("file").orderBy("doc_id", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    return (
        digests.withColumn("within", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
        .join(offsets, "file")
        .select("doc_id", (F.col("offset") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
    )
