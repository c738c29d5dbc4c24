"""Packs documents into training sequences of equal token capacity and balanced attention cost.

Attention within a document costs time linear plus quadratic in its length.
Documents are taken in descending length, and each goes to the sequence with
the lowest cost so far that still has room for it.  Packing runs over windows
of documents inside every partition, so nothing is shuffled or gathered, and
a lost partition is packed again on its own.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.common import map_batches, whole_texts
from fleetscope.llm.tokens import encoder, read_definition

WINDOW_TOKENS = 2_000_000  # documents of about so many tokens are packed together

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, sequence_cost double"


def capacities(total: int, capacity: int) -> list[int]:
    """Sequence lengths that ``total`` tokens fill exactly: full ones, then falling powers of two, which need no padding."""
    full, rest = divmod(total, capacity)
    return [capacity] * full + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(lengths: list[int], capacity: int, linear: float = 1.0, quadratic: float = 1.0 / 1024) -> tuple[list[tuple], list[float]]:
    """Assign documents of the given lengths to sequences.

    Returns the pieces (document, start, length, sequence, offset) and the cost
    of each sequence.  A document longer than ``capacity`` fills whole
    sequences first.  The rest of each, in descending length, goes to the
    cheapest sequence with enough room; where none of the 64 cheapest has it,
    the document is cut and fills the roomiest of these, even if a costlier
    sequence had room for all of it: taking that room cuts more documents later.  Ties go to the earlier document and
    sequence.  All sequences end exactly full.
    """
    rooms = capacities(sum(lengths), capacity)
    used, costs = [0] * len(rooms), [0.0] * len(rooms)
    pieces = []

    def place(document: int, start: int, length: int, sequence: int) -> None:
        pieces.append((document, start, length, sequence, used[sequence]))
        used[sequence] += length
        rooms[sequence] -= length
        costs[sequence] += linear * length + quadratic * length * length

    rest, following = [], 0
    for document, length in enumerate(lengths):
        start = 0
        while length - start >= capacity:
            place(document, start, capacity, following)
            start, following = start + capacity, following + 1
        if length > start:
            rest.append((start - length, document, start))
    cheapest = [(0.0, s) for s in range(following, len(rooms))]
    for negative, document, start in sorted(rest):
        length, passed = -negative, []
        while cheapest and rooms[cheapest[0][1]] < length:
            passed.append(heapq.heappop(cheapest))
            if len(passed) >= 64:  # what is left of the room is scattered: cut the document
                break
        if cheapest and rooms[cheapest[0][1]] >= length:
            sequence = heapq.heappop(cheapest)[1]
            place(document, start, length, sequence)
            passed.append((costs[sequence], sequence))
        else:
            passed.sort(key=lambda x: (-rooms[x[1]], x[1]))
            touched = []
            while length:
                sequence = passed.pop(0)[1] if passed else heapq.heappop(cheapest)[1]
                part = min(length, rooms[sequence])
                place(document, start, part, sequence)
                start, length = start + part, length - part
                touched.append((costs[sequence], sequence))
            passed += touched
        for cost, sequence in passed:
            if rooms[sequence]:
                heapq.heappush(cheapest, (cost, sequence))
    return pieces, costs


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Tokenize whole documents, end each with ``end_id`` and pack them into sequences of ``capacity`` tokens.

    ``tokenizer`` is the path of a ``tokenizers`` file.  Returns one row per
    piece: doc_id, start (its document's ids before it), length, ids (packed
    32-bit), doc_tokens, sequence_id, offset and sequence_cost.  Every id is
    in exactly one piece.  Sequences are full, except at most one of each
    lower power of two per window of documents.  Null and empty texts consist
    of the end id; repeated rows are packed each on their own; other columns
    are ignored.
    """
    definition = read_definition(tokenizer)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(definition).encode, np.array([end_id], "<u4").tobytes()
        base = TaskContext.get().partitionId() << 40
        names, ids, tokens = [], [], 0

        def window() -> Iterator[pa.RecordBatch]:
            nonlocal base, names, ids, tokens
            pieces, costs = pack([len(x) // 4 for x in ids], capacity)
            for i in range(0, len(pieces), 5_000):
                document, start, length, sequence, offset = map(list, zip(*pieces[i : i + 5_000]))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([names[d] for d in document], pa.int64()), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                        pa.array([ids[d][4 * s : 4 * (s + n)] for d, s, n in zip(document, start, length)], pa.binary()),
                        pa.array([len(ids[d]) // 4 for d in document], pa.int64()),
                        pa.array([base + s for s in sequence], pa.int64()), pa.array(offset, pa.int64()),
                        pa.array([costs[s] for s in sequence]),
                    ],
                    ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "sequence_cost"],
                )
            base, names, ids, tokens = base + len(costs), [], [], 0

        for batch in batches:
            texts = batch.column("text")
            for i in range(0, len(texts), 500):
                new = [x + end for x in encode(texts[i : i + 500].to_pylist())]
                names += batch.column("doc_id")[i : i + 500].to_pylist()
                ids += new
                tokens += sum(map(len, new)) // 4
                if tokens >= WINDOW_TOKENS:
                    yield from window()
        if ids:
            yield from window()

    return map_batches(whole_texts(docs), packed, PIECES)


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Packed pieces with a crc32 in place of the ids."""
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "sequence_cost"
    )
