"""SentencePiece encoding of texts of any length, as a streaming Viterbi search.

Characters arrive one by one.  For every position the encoder keeps one
backpointer: the piece that ends there on the best path.  No later piece can
start further back than the longest piece reaches, so only that many
positions are open; as soon as all their paths run through one boundary, the
ids before it are final, are given out, and are forgotten.

Which path is best depends on the vocabulary.  In a unigram vocabulary it has
the highest sum of scores.  In a byte-pair vocabulary it is the one that
merging by score would give: each of its neighbouring pairs, merged on its
own, stays as it is.
"""

from __future__ import annotations

import operator
import re
import struct
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.common import Remembered, map_batches, whole_texts

SPACE = "▁"
LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
UNIGRAM = 1
NORMAL, USER_DEFINED, BYTE = 1, 4, 6  # kinds of pieces in a model file
CACHED_WORDS, CACHED_PAIRS = 400_000, 1_000_000
LONGEST_CACHED = 64
ENDING = 3  # characters by which the pieces that can end at a position are looked up


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protocol-buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at, value, shift = at + 1, value | (byte & 127) << shift, shift + 7
            if byte < 128:
                return value

    while at < len(message):
        tag = number()
        if tag & 7 == 0:
            yield tag >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(tag & 7) or number()
            at += size
            yield tag >> 3, message[at - size : at]


class _Place(dict):
    """A place in a text, known by the longest characters before it that open a piece; leads to the next place by the next character."""

    def __init__(self, text: str, vocabulary: Vocabulary):
        super().__init__()
        self._text, self._vocabulary = text, vocabulary
        # lengths and texts of the pieces that may end here, longest first; a single character always may
        self.ending = [(len(t), t) for t in (text[i:] for i in range(len(text))) if len(t) == 1 or t in vocabulary.pieces]

    def __missing__(self, char: str) -> _Place:
        text, beginnings, places = self._text + char, self._vocabulary.beginnings, self._vocabulary.places
        while text and text not in beginnings:
            text = text[1:]
        if not text:  # characters that open no piece are too many to keep
            return _Place(char, self._vocabulary)
        if text not in places:
            places[text] = _Place(text, self._vocabulary)
        self[char] = places[text]
        return places[text]


class Vocabulary:
    """Pieces of a SentencePiece model file: text to id and score, the ids of single bytes, and the kind of model."""

    def __init__(self, model: bytes):
        self.pieces: dict[str, tuple[int, float]] = {}
        self.bytes: dict[int, int] = {}
        self.unigram, self.unknown, defined, index = True, 0, [], 0
        for field, value in _fields(model):
            if field == 1:
                piece = dict(_fields(value))
                text, kind = piece[1].decode(), piece.get(3, NORMAL)
                score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
                if kind == BYTE:
                    self.bytes[int(text[1:-1], 16)] = index
                elif kind in (NORMAL, USER_DEFINED):
                    self.pieces[text] = (index, score)
                    defined += [text] if kind == USER_DEFINED else []
                elif kind == 2:
                    self.unknown = index
                index += 1
            elif field == 2:
                self.unigram = dict(_fields(value)).get(3, UNIGRAM) == UNIGRAM
        scores = [s for t, (_, s) in self.pieces.items() if t not in defined]
        for text in defined:
            self.pieces[text] = (self.pieces[text][0], len(text.encode()) * max(scores) - 0.1)
        self.unknown_score = min(scores) - 10
        self.longest = max(map(len, self.pieces))
        endings: dict[str, set[int]] = {}
        for text in self.pieces:
            if len(text) >= ENDING:
                endings.setdefault(text[-ENDING:], {2, 1}).add(len(text))
        # lengths of the pieces that may end in these characters, longest first
        self.endings = {ending: sorted(lengths, reverse=True) for ending, lengths in endings.items()}
        self.joined = {a + b for text in self.pieces for a, b in zip(text, text[1:])}  # neighbours within some piece
        # true if no piece reaches from a letter into the blank that opens the next word
        self.words_apart = not any(SPACE in p.lstrip(SPACE) for p in self.pieces)
        # blanks in a row open the next word together; signs that no piece joins to a letter before them are apart from their word
        joined_signs = {pair[1] for pair in self.joined if re.match(LETTER, pair)}
        signs = re.escape("".join(c for c in punctuation if c not in joined_signs) + SPACE)
        self.word = re.compile(f"{SPACE}*+{LETTER}++(?=[{signs}]|$)|{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.order = {text: -score for text, (_, score) in self.pieces.items() if len(text) > 1}  # smaller: merged earlier
        self.halves: dict[str, tuple[str, str] | None] = {}
        self.beginnings = {text[:i] for text in self.pieces for i in range(1, len(text) + 1)}
        self.places: dict[str, _Place] = {}
        self.opening = _Place("", self)

    def ids(self, piece: str) -> list[int]:
        """Id of a piece; of a character that is none, the ids of its bytes."""
        if piece in self.pieces:
            return [self.pieces[piece][0]]
        return [self.bytes.get(b, self.unknown) for b in piece.encode("utf-8", "replace")] if self.bytes else [self.unknown]


class StreamingEncoder:
    """Encodes one stream of characters; ``push`` returns the ids that have become final, ``finish`` the rest."""

    def __init__(self, vocabulary: Vocabulary, pairs: dict[tuple[str, str], bool] | None = None):
        self.vocabulary = vocabulary
        self._pairs = {} if pairs is None else pairs
        self._window = ""  # characters since the last final boundary
        self._back = [0]  # start of the piece that ends at each position of the window
        self._score = [0.0]
        self._last = ""  # the piece before the window

    def _merge(self, text: str, least: int = 1) -> list[str]:
        """Pieces of a short text, ``least`` or more, by merging the neighbours with the highest score, the first of equals."""
        pieces, parts = self.vocabulary.pieces, list(text)
        while True:
            if len(parts) <= least:
                return parts
            merges = [(-pieces[a + b][1], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in pieces]
            if not merges:
                return parts
            i = min(merges)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _stays(self, first: str, second: str) -> bool:
        """Whether merging the two pieces' characters gives the two pieces again."""
        if len(self._pairs) >= CACHED_PAIRS:
            self._pairs.clear()
        apart = first[-1] + second[0] not in self.vocabulary.joined
        stays = self._pairs[first, second] = apart or self._never_meet(first, second)
        return stays

    def _halves(self, piece: str) -> tuple[str, str] | None:
        """The two pieces whose merge makes a piece; none if it is not made by ever later merges."""
        order, known = self.vocabulary.order, self.vocabulary.halves
        if piece not in known:
            parts = self._merge(piece, 2)
            made = len(parts) == 2 and all(order.get(part, -np.inf) < order[piece] for part in parts)
            known[piece] = tuple(parts) if made else None
        return known[piece]

    def _never_meet(self, first: str, second: str) -> bool:
        """Whether no merge joins characters of both pieces.

        Takes the merges that made them back, the latest first, and looks
        whether the parts that then lie next to each other would have been
        merged before; of equal merges the left one comes first.
        """
        order, left, right, limit, strictly = self.vocabulary.order, first, second, np.inf, True
        while True:
            joint = order.get(left + right)
            if joint is not None and (joint < limit or joint == limit and not strictly):
                return False
            a, b = order.get(left, -np.inf), order.get(right, -np.inf)
            if a == b == -np.inf:
                return True
            strictly, limit = a > b, max(a, b)
            halves = self._halves(left if strictly else right)
            if halves is None:
                return self._merge(first + second) == [first, second]
            if strictly:
                left = halves[1]
            else:
                right = halves[0]

    def whole(self, text: str) -> list[int]:
        """Ids of a short text that is the whole stream: the search of ``push`` and ``finish`` with nothing kept for later characters."""
        v = self.vocabulary
        if v.unigram:
            return self.push(text) + self.finish()
        pieces, known = v.pieces, self._pairs.get
        last: list[str | None] = [""]  # the piece that ends at each position on the best path
        place = v.opening
        for char in text:
            place, found = place[char], None
            for length, piece in place.ending:
                before = last[-length]
                if before is None:
                    continue
                stays = not before or known((before, piece))
                if self._stays(before, piece) if stays is None else stays:
                    found = piece
                    break
            last.append(found)
        path, at = [], len(text)
        while at:
            path.append(last[at] or text[at - 1])
            at -= len(path[-1])
        path.reverse()
        try:
            return [pieces[piece][0] for piece in path]
        except KeyError:  # some character is no piece
            return [i for piece in path for i in v.ids(piece)]

    def push(self, text: str) -> list[int]:
        """Take in more characters."""
        step, out = 4 * self.vocabulary.longest, []
        for i in range(0, len(text), step):
            self._extend(text[i : i + step])
            if len(self._window) >= step:
                out += self._settle()
        return out

    def _extend(self, text: str) -> None:
        """Find the last piece of the best path to each new position."""
        v, back, scores = self.vocabulary, self._back, self._score
        pieces, endings, unigram, pairs = v.pieces, v.endings, v.unigram, self._pairs
        window = self._window = self._window + text
        for end in range(len(back), len(window) + 1):
            best, start_of_best = None, end - 1
            for length in endings.get(window[end - ENDING : end] if end > ENDING else window[:end], (2, 1)):
                start = end - length
                if start < 0 or scores[start] is None:
                    continue
                piece = window[start:end]
                if length > 1 and piece not in pieces:
                    continue
                if unigram:
                    score = scores[start] + (pieces[piece][1] if piece in pieces else v.unknown_score)
                    if best is None or score > best:
                        best, start_of_best = score, start
                else:
                    before = window[back[start] : start] if start else self._last
                    stays = not before or pairs.get((before, piece))
                    if self._stays(before, piece) if stays is None else stays:
                        best, start_of_best = 0.0, start
                        break
            back.append(start_of_best)
            scores.append(best)

    def _emit(self, end: int) -> list[int]:
        """Ids of the path that ends at a position, which becomes the start of the window."""
        path, at = [], end
        while at:
            path.append(self._window[self._back[at] : at])
            at = self._back[at]
        if path:
            self._last = path[0]
        base = self._score[end]
        self._window = self._window[end:]
        self._back = [0] + [b - end for b in self._back[end + 1 :]]
        self._score = [0.0] + [None if s is None else s - base for s in self._score[end + 1 :]]
        return [i for piece in reversed(path) for i in self.vocabulary.ids(piece)]

    def _settle(self) -> list[int]:
        """Give out what lies before the boundary that the paths of all open positions share, if there is one."""
        end = len(self._window)
        ends = {e for e in range(max(0, end - self.vocabulary.longest + 1), end + 1) if self._score[e] is not None}
        while len(ends) > 1:
            latest = max(ends)
            ends.remove(latest)
            ends.add(self._back[latest])
        boundary = ends.pop()
        return self._emit(boundary) if boundary else []

    def finish(self) -> list[int]:
        """End the stream."""
        return self._emit(len(self._window))


class TextPieces:
    """Encodes and decodes whole texts with a model file; words met before are looked up where pieces never join words."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.vocabulary = Vocabulary(model)
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._parts = Remembered(self._part, CACHED_WORDS, LONGEST_CACHED)
        self._pairs: dict[tuple[str, str], bool] = {}
        self._short = StreamingEncoder(self.vocabulary, self._pairs)

    def _stream(self, parts: Iterator[str]) -> bytes:
        encoder = StreamingEncoder(self.vocabulary, self._pairs)
        return b"".join(array("I", ids).tobytes() for ids in (*map(encoder.push, parts), encoder.finish()))

    def _stretches(self, word: str) -> Iterator[str]:
        """Parts of a word between neighbouring characters that no piece holds together: every path has a boundary there."""
        joined, start = self.vocabulary.joined, 0
        for end, pair in enumerate(map(operator.add, word, islice(word, 1, None)), 1):
            if pair not in joined:
                yield word[start:end]
                start = end
        yield word[start:]

    def _part(self, part: str) -> bytes:
        """Ids of a part of a text that no piece reaches into or out of."""
        if len(part) <= LONGEST_CACHED:
            return array("I", self._short.whole(part)).tobytes()
        return b"".join(
            self._parts[s] if len(s) <= LONGEST_CACHED else self._stream(iter((s,))) for s in self._stretches(part)
        )

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as packed 32-bit integers; none for a null or empty text."""
        normal = self._processor.normalize(text) if text else ""
        if not normal:
            return b""
        if not self.vocabulary.words_apart:
            return self._stream(normal[i : i + 65_536] for i in range(0, len(normal), 65_536))
        return b"".join(map(self._parts.__getitem__, self.vocabulary.word.findall(normal)))

    def decode(self, ids: bytes) -> str:
        """The text that packed ids stand for."""
        return self._processor.decode(np.frombuffer(ids, "<u4").tolist())


@lru_cache(maxsize=2)
def text_pieces(model: bytes) -> TextPieces:
    """One encoder per worker process and model, so that tasks share the words met before."""
    return TextPieces(model)


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode whole texts with the SentencePiece model file at ``model_path``, and decode them again.

    Per document: doc_id, n_ids, ids_crc32 (of the ids as little-endian
    unsigned 32-bit integers), ids, and restored, whether decoding gives back
    the text.  Null and empty texts have no ids.  A text that holds the model's
    own sign for a blank is restored with blanks in its place.  Other columns
    are ignored.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = text_pieces(model)
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                texts = part.column("text").to_pylist()
                ids = [pieces.encode(t) for t in texts]
                offsets = pa.array(np.r_[0, np.cumsum([len(x) // 4 for x in ids])].astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(map(zlib.crc32, ids), pa.int64()),
                        pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(ids), "<i4"))),
                        pa.array([pieces.decode(x) == t for x, t in zip(ids, texts)]),
                    ],
                    ["doc_id", "n_ids", "ids_crc32", "ids", "restored"],
                )

    return map_batches(whole_texts(docs), encoded, "doc_id long, n_ids long, ids_crc32 long, ids array<int>, restored boolean")
