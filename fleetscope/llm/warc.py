"""Web archives: writing captures as WARC records, reading them back, and joining the records of each capture.

A capture is three records: the request, the response (or, where another
capture with a smaller id has the same payload, a revisit of that one) and
metadata.  Request and metadata name the response in their WARC-Concurrent-To
field, and the reader joins them by it into one nested row.

Archives are gzip files.  Spark's text source reads them as a stream of
records, from any file system and with one record in memory at a time.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.common import map_batches

END = b"\r\n\r\n"  # closes the header of a record, and again its block
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, "
    "http_head string, payload binary, payload_bytes long, payload_digest string"
)


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1 of a payload, as WARC-Payload-Digest has it after its ``sha1:``."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(kind: str, record_id: str, fields: dict[str, str], block: bytes) -> bytes:
    """One WARC record without the two line ends that close it; the writer adds them."""
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": "1970-01-01T00:00:00Z", **fields}
    lines = [b"WARC/1.1", *(f"{k}: {v}".encode() for k, v in head.items()), b"Content-Length: %d" % len(block)]
    return b"\r\n".join(lines) + END + block


def capture_id(capture: int | None) -> str:
    """The URI that names the response or revisit record of a capture."""
    return f"urn:capture:{'' if capture is None else capture}"


def _transaction(capture: int | None, url: str | None, payload: bytes, digest: str, original: int | None) -> list[bytes]:
    """Request, response or revisit, and metadata of one capture."""
    uri = " ".join((url or "about:blank").split())
    own = capture_id(capture)
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d" % len(payload) + END
    common = {"WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response"}
    if original is None:
        answer = _record("response", own, common, http + payload)
    else:
        link = {"WARC-Refers-To": f"<{capture_id(original)}>", "WARC-Profile": REVISIT_PROFILE}
        answer = _record("revisit", own, common | link, http)
    beside = {"WARC-Target-URI": uri, "WARC-Concurrent-To": f"<{own}>"}
    request = b"GET " + uri.encode() + b" HTTP/1.1\r\nAccept: text/html" + END
    fields = b"capture: %s\r\n" % ("" if capture is None else str(capture)).encode()
    return [
        _record("request", f"{own}:request", beside | {"Content-Type": "application/http; msgtype=request"}, request),
        answer,
        _record("metadata", f"{own}:metadata", beside | {"Content-Type": "application/warc-fields"}, fields),
    ]


def write_archives(pages: DataFrame, path: str, smallest: int = 0) -> None:
    """Write a request, a response or revisit, and a metadata record for every page to gzip archives below ``path``.

    ``pages`` holds page_id, url and html; other columns are ignored.  The
    payload is the html in UTF-8, empty where it is null.  Of pages with equal
    payloads of at least ``smallest`` bytes the one with the smallest page_id
    is the response, and the others revisit it.  A null url is written as
    about:blank.  Page ids are taken to be unique; rows that repeat one, or have
    none, give captures of the same name.
    """
    digests = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("sha1", F.sha1("payload"))
    # copies are counted before they meet, so that a payload of very many pages is one row here
    firsts = (
        digests.where(F.length("payload") >= smallest).groupBy("sha1")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    )

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                values = []
                for row in batch.slice(i, 500).to_pylist():
                    digest = base64.b32encode(bytes.fromhex(row["sha1"])).decode()
                    revisited = row["first"] is not None and row["first"] != row["page_id"] and len(row["payload"]) >= smallest
                    values += _transaction(row["page_id"], row["url"], row["payload"], digest, row["first"] if revisited else None)
                # the text writer puts out the bytes as they are
                yield pa.RecordBatch.from_arrays([pa.array(values, pa.binary())], ["value"])

    written = map_batches(digests.join(firsts, "sha1", "left"), records, "value binary")
    written.select(F.col("value").cast("string")).write.option("lineSep", END.decode()).option("compression", "gzip").text(path)


def _parse(record: bytes) -> dict:
    """Fields of a record whose block is complete."""
    head, _, block = record.partition(END)
    fields = {}
    for line in head.split(b"\r\n")[1:]:
        name, _, value = line.partition(b":")
        fields[name.strip().lower()] = value.strip().decode("utf-8", "replace")
    named = lambda name: fields.get(name, "").strip("<>") or None
    kind = fields.get(b"warc-type")
    http, payload, size, digest = None, block, len(block), None
    if fields.get(b"content-type", "").startswith("application/http"):
        start, _, payload = block.partition(END)
        http, size = start.decode("utf-8", "replace"), len(payload)
    if kind == "revisit":  # carries no payload: its size and digest are those it was captured with
        lengths = [x.partition(":")[2].strip() for x in (http or "").split("\r\n") if x.lower().startswith("content-length:")]
        payload, size = None, int(lengths[0]) if lengths and lengths[0].isdigit() else None
        digest = fields.get(b"warc-payload-digest", "").removeprefix("sha1:") or None
    else:
        digest = payload_digest(payload)
    return {
        "record_id": named(b"warc-record-id"), "record_type": kind, "concurrent_to": named(b"warc-concurrent-to"),
        "refers_to": named(b"warc-refers-to"), "target_uri": named(b"warc-target-uri"), "http_head": http,
        "payload": payload, "payload_bytes": size, "payload_digest": digest,
    }


def _length(start: bytes) -> int | None:
    """Length of the record that ``start`` begins, from its Content-Length; None while its header is incomplete."""
    head, end, _ = start.partition(END)
    if not end:
        return None
    sizes = [v for k, _, v in (line.partition(b":") for line in head.split(b"\r\n")) if k.strip().lower() == b"content-length"]
    return len(head) + len(END) + (int(sizes[0]) if sizes and sizes[0].strip().isdigit() else 0)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the gzip archives below ``path``, with its payload, the payload's size and digest.

    The text source cuts the stream at double line ends.  Records are put
    together again by their Content-Length, whatever their blocks hold, which
    works because a gzip file is read from its start by one task.  Anything
    else between records is skipped.
    """

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            (n, {"payload": pa.binary(), "payload_bytes": pa.int64()}.get(n, pa.string())) for n in
            (column.split()[0] for column in RECORDS.split(", "))
        ])
        parts, held, whole = [], 0, None  # of the record being read: its bytes so far, their number, and its length
        rows, size = [], 0
        for batch in batches:
            for piece in batch.column("value"):
                parts += [piece.as_py(), END]
                held += len(parts[-2]) + len(END)
                while held and (whole is None or held >= whole):
                    stream = b"".join(parts)
                    if whole is None:
                        stream = stream.lstrip(b"\r\n")
                        stream = stream if stream.startswith(b"WARC/") else b""
                        whole = _length(stream)
                    if whole is not None and len(stream) >= whole:
                        rows.append(_parse(stream[:whole]))
                        size, stream, whole = size + whole, stream[whole:], None
                        parts, held = [stream], len(stream)
                        continue
                    parts, held = [stream], len(stream)
                    break
                if len(rows) >= 1_000 or size > 8_000_000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    pieces = spark.read.option("lineSep", END.decode()).text(path).select(F.col("value").cast("binary").alias("value"))
    return map_batches(pieces, parsed, RECORDS)


def assemble_transactions(records: DataFrame) -> DataFrame:
    """One nested row per capture: the response or revisit, with its request and metadata where they exist.

    Requests and metadata are found by their WARC-Concurrent-To; a capture
    takes one of each.  Where several captures have the same name, each is a
    row, and they share their request and metadata.  Returns
    capture (the record id), target_uri, response (the answering record),
    request and metadata (records, null where none is concurrent).
    """
    answers = records.where(F.col("record_type").isin("response", "revisit"))
    beside = {
        kind: records.where((F.col("record_type") == kind) & F.col("concurrent_to").isNotNull()).groupBy(
            F.col("concurrent_to").alias("record_id")
        ).agg(F.first(F.struct("record_id", "http_head", "payload")).alias(kind))
        for kind in ("request", "metadata")
    }
    nested = answers.select(
        "record_id", "target_uri",
        F.struct("record_type", "refers_to", "http_head", "payload", "payload_bytes", "payload_digest").alias("response"),
    )
    return nested.join(beside["request"], "record_id", "left").join(beside["metadata"], "record_id", "left").withColumnRenamed(
        "record_id", "capture"
    )
