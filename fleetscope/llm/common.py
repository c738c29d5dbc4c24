"""Helpers shared by the training-data operators: whole texts, folds, labelled samples, scratch tables."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.session import work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def whole_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the whole ``text`` of every row; a null text is an empty one, other columns are left out."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))


def fold(parts: int, key: str = "doc_id") -> Column:
    """Fold 0..parts-1 of a row: crc32 of the key written as text, so that it never changes with the data."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path, new on every call, for an intermediate table in the folder that the whole cluster shares."""
    return f"{work_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back: later steps survive lost executors without redoing it."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@lru_cache(maxsize=None)
def _ship_package(application: str) -> None:
    """Send this package's code to the Python workers of the running application, which may not have it installed."""
    package = Path(__file__).resolve().parent.parent
    archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name)
    SparkSession.getActiveSession().sparkContext.addPyFile(archive)


_learned: list[Callable] = []
_step = [""]


def kept_for_step(make: Callable) -> Callable:
    """A function whose last results a worker process keeps, so that the tasks of a step share what these have learned."""
    cached = lru_cache(maxsize=2)(make)
    _learned.append(cached)
    return cached


def begin_step(step: str) -> None:
    """Forget what this process learned for another step: workers live on, and their memory adds up over the steps of a session."""
    if _step[0] != step:
        _step[0] = step
        for cached in _learned:
            cached.cache_clear()
        pa.default_memory_pool().release_unused()


def map_batches(df: DataFrame, function: Callable, schema) -> DataFrame:
    """``df.mapInArrow`` for functions of this package: they take and return Arrow batches, partition by partition."""
    _ship_package(df.sparkSession.sparkContext.applicationId)
    step = uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin_step(step)
        return function(batches)

    return df.mapInArrow(run, schema)


def keep_rows(docs: DataFrame, wanted: Callable[[list[str]], np.ndarray]) -> DataFrame:
    """Rows of ``docs``, with all their columns, for whose texts ``wanted`` is true; a null text counts as empty.

    Each row is decided by its own text alone, so that missing and repeated
    ids do no harm and nothing is shuffled.
    """

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):  # few texts at a time are held twice
                part = batch.slice(i, 500)
                yield part.filter(pa.array(np.asarray(wanted([t or "" for t in part.column("text").to_pylist()]), bool)))

    return map_batches(docs, kept, docs.schema)


class Remembered(dict):
    """Values of short texts, computed when first met; of more than ``most``, those that were not met lately are forgotten."""

    def __init__(self, compute: Callable[[str], bytes | None], most: int, longest: int = 64):
        super().__init__()
        self._compute, self._half, self._longest = compute, most // 2, longest
        self._older: dict[str, bytes] = {}

    def __missing__(self, text: str) -> bytes | None:
        value = self._older.get(text)
        if value is None:
            value = self._compute(text)
        if value is not None:
            self.remember(text, value)
        return value

    def remember(self, text: str, value: bytes) -> None:
        """Keep a value, unless its text is too long."""
        if len(text) <= self._longest:
            if len(self) >= self._half:
                self._older = dict(self)
                self.clear()
            self[text] = value


FILTER_BITS = 2**27  # 16 MB


def filter_places(column: str) -> Column:
    """The three bits that stand for a value in a filter."""
    return F.array(*[F.pmod(F.xxhash64(column, F.lit(seed)), F.lit(FILTER_BITS)) for seed in range(3)])


def bloom_filter(ids: DataFrame, column: str) -> np.ndarray:
    """A filter of fixed size, as 64-bit words, that knows all ids and takes few others for them.

    It is right for up to some 10 million ids; with more it lets more others pass.
    """
    bits = ids.select(F.explode(filter_places(column)).alias("bit"))
    words = bits.groupBy(F.shiftright("bit", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toPandas()
    out = np.zeros(FILTER_BITS // 64, np.int64)
    out[words["word"]] = words["bits"]
    return out


def passes(words: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether all bits of each row of ``places`` are set."""
    return ((words[places >> 6] >> (places & 63)) & 1).all(1)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, usable: Column | None, negatives: int, positives: int, max_chars: int
) -> pd.DataFrame:
    """A bounded sample of labelled documents, for fitting a small model on the driver.

    Takes at most ``negatives`` documents labelled 0 and ``positives``
    labelled 1 among the label rows for which ``usable`` holds, in the order
    of a hash of the id, and of these only texts of at most ``max_chars``
    characters.  Returns columns text and label; the result is at most
    (negatives + positives) * max_chars characters.
    """
    known = labels.where((F.lit(True) if usable is None else usable) & F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label")
    )
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = (
        known.where("label = 0").orderBy(*order).limit(negatives)
        .unionByName(known.where("label = 1").orderBy(*order).limit(positives))
        .dropDuplicates(["doc_id"])
    )
    texts = docs.where(F.length("text") <= max_chars).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # at most negatives + positives ids are broadcast
    rows = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label").toPandas()
    return rows.sort_values(["doc_id", "text"]).reset_index(drop=True)[["text", "label"]]


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, steps: int = 50) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton's method; the last weight belongs to the constant."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    keep = np.r_[np.full(x.shape[1] - 1, ridge * max(len(x), 1)), 1e-6]
    for _ in range(steps):
        p = sigmoid(x @ w)
        gradient = x.T @ (p - y) + keep * w
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag(keep + 1e-9)
        step = np.linalg.solve(hessian, gradient)
        w -= step * min(1.0, 5.0 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return w


def sigmoid(z):
    """The logistic function, safe for large arguments."""
    return 1.0 / (1.0 + np.exp(-np.clip(z, -500, 500)))
