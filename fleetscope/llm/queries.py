"""Training-data jobs over the tables of one data folder: documents, labels, pages and embeddings.

Each takes (session, folder) and returns one row per document, page, piece or
match.  Tokenizer files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm import fingerprints, lattice, near_duplicates, nearest, packing, personal_data, pieces, quality
from fleetscope.llm import token_files, toxicity, warc, whitening
from fleetscope.llm.common import fold, scratch_path, table
from fleetscope.llm.tokens import tokenizer_path


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of them, held_out, teaches the model nothing."""
    docs, held_out = table(spark, folder, "documents"), fold(4) == 2
    model = toxicity.fit_toxicity(docs, table(spark, folder, "labels"), usable=~held_out)
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def page_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives, read them back, and describe the capture of each page."""
    path = scratch_path(spark, "archives")
    warc.write_archives(table(spark, folder, "pages"), path)
    captures = warc.assemble_transactions(warc.read_archives(spark, path))
    page = lambda uri: F.regexp_extract(uri, "^urn:capture:(-?[0-9]+)$", 1).try_cast("long")
    return captures.select(
        page(F.col("capture")).alias("page_id"), "response.payload_bytes", "response.payload_digest", "response.record_type",
        page(F.col("response.refers_to")).alias("refers_to"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a third of them, held_out, teaches the model nothing."""
    docs, held_out = table(spark, folder, "documents"), fold(3) == 1
    model = quality.fit_quality(docs, table(spark, folder, "labels"), usable=~held_out)
    return quality.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by sets of three-word shingles that are 85 % alike."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), words=3, percent=85)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, compared with those of its edited form and of the next document."""
    return fingerprints.compare_edited(table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings with the highest inner product for every fiftieth vector."""
    return nearest.nearest_by_product(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    return pieces.encode_documents(table(spark, folder, "documents"), tokenizer_path("piece_bpe_32k.model"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 1,024 tokens."""
    packed = packing.pack_documents(table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), capacity=1024, end_id=0)
    return packing.piece_digests(packed)


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a tenth of them, held_out, teaches the model nothing."""
    held_out = fold(10) == 0
    scores = lattice.score_likelihood(table(spark, folder, "documents"), tokenizer_path("piece_bpe_32k.model"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to ORC files, and read from them where each document's ids lie."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), path, tokenizer_path("word_bpe_49k.json"), end_id=2)
    return token_files.token_index(token_files.read_token_files(spark, path))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their eight largest principal components, scaled to unit variance; null and non-finite ones are left out."""
    vectors = table(spark, folder, "embeddings").where(whitening.usable("embedding"))
    vectors = vectors.select("vec_id", whitening.whole_numbers("embedding", scale=1024, offset=100_000).alias("x"))
    return whitening.whiten(vectors, components=8).withColumn("deviation", F.col("deviation").try_cast("long"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: how much the fixed patterns find, a digest of it, and all spans with those the model adds."""
    docs = table(spark, folder, "documents")
    found = personal_data.personal_data(docs, personal_data.fit_tagger(docs))
    kinds = F.array(*[F.lit(kind) for kind in personal_data.KINDS])
    ordered = lambda spans: F.array_sort(F.transform(spans, lambda s: F.struct(F.array_position(kinds, s["kind"]).alias("place"), s["start"], s["end"], s["kind"])))
    written = lambda spans: F.array_join(F.transform(ordered(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(kind) for kind in personal_data.KINDS], F.sha2(written(F.col("plain")), 256).alias("base_sha256"),
        written(F.concat("plain", "added")).alias("spans"), F.size("added").cast("long").alias("n_added"),
    )
