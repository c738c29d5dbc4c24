"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on ordinary and one on toxic
wording.  Every word of a text, framed by blanks, is one window: it is
compressed once with each dictionary, and the bytes that the toxic
dictionary saves over the ordinary one are its gain.  A toxic document
usually is ordinary prose with a few toxic words, so the toxic dictionary is
trained on the passages that set toxic documents apart, not on their whole
text.  How many words reach each gain is turned into a probability whose
weights are calibrated on documents that neither dictionary has seen.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.common import fit_logistic, kept_for_step, labelled_sample, map_batches, sigmoid, whole_texts

# A word: letters only, where every byte outside ASCII counts as part of a letter.
WORD = re.compile(rb"[a-z\x80-\xff]+")
# A window is opened and closed by bytes that both dictionaries end with. Without them a
# window of a few letters is stored as it is, and its length says nothing.
OPENING, CLOSING = bytes(range(1, 9)), bytes(range(14, 31))
LONGEST_WINDOW = 64
GRAM = 5  # bytes of the shortest part of a word that can tell
REPEATED = 3
GAINS = 9  # gains are counted as 0 (none) to 8 (8 bytes or more)
# Settings for windows of a few dozen bytes: tables just large enough for every place in a dictionary, no header fields.
SETTINGS = dict(
    window_log=13, chain_log=12, hash_log=12, search_log=4, min_match=4, target_length=32, strategy=zstd.STRATEGY_GREEDY,
    write_checksum=False, write_content_size=False, write_dict_id=False, format=zstd.FORMAT_ZSTD1_MAGICLESS,
)
CACHED_WORDS = 400_000


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries and the weights that turn counts of gains into a probability."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic; a null text counts as empty."""
        gains = _gains(self.ordinary, self.toxic)
        return sigmoid(np.column_stack([_features(texts, gains), np.ones(len(texts))]) @ np.array(self.weights))


class _Gains(dict):
    """Gain of a word, computed when first met; forgets all words when it holds too many."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        super().__init__()
        settings = zstd.ZstdCompressionParameters(**SETTINGS)
        self._ordinary, self._toxic = (
            zstd.ZstdCompressor(
                dict_data=zstd.ZstdCompressionDict(content + CLOSING + OPENING, dict_type=zstd.DICT_TYPE_RAWCONTENT),
                compression_params=settings,
            ).compress
            for content in (ordinary, toxic)
        )

    def _gain(self, window: bytes) -> int:
        framed = OPENING + b" " + window + b" " + CLOSING
        return len(self._ordinary(framed)) - len(self._toxic(framed))

    def __missing__(self, word: bytes) -> int:
        step = LONGEST_WINDOW // 2
        windows = [word[i : i + LONGEST_WINDOW] for i in range(0, max(1, len(word) - step), step)]
        gain = min(max(0, *map(self._gain, windows)) if len(windows) > 1 else max(0, self._gain(word)), GAINS - 1)
        if len(word) <= LONGEST_WINDOW:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = gain
        return gain


@kept_for_step
def _gains(ordinary: bytes, toxic: bytes) -> _Gains:
    return _Gains(ordinary, toxic)


def _words(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").lower().encode("utf-8", "replace"))


def _features(texts: list[str | None], gains: _Gains) -> np.ndarray:
    """Per text: logarithms of the number of words that reach each gain from 1 on, and of all words."""
    rows = np.zeros((len(texts), GAINS))
    for i, text in enumerate(texts):
        words = _words(text)
        if words:
            counts = np.bincount(np.fromiter(map(gains.__getitem__, words), np.int64, len(words)), minlength=GAINS)
            rows[i] = counts[::-1].cumsum()[::-1]
    rows = np.log1p(rows)
    return np.column_stack([rows[:, 1:], rows[:, 0]])


def _holders(texts: list[dict[bytes, int]], length: int, wanted: Callable[[bytes], bool]) -> tuple[Counter, Counter]:
    """How many texts hold each wanted part of that length at all, and how many REPEATED times; words without one are dropped."""
    once, often = Counter(), Counter()
    for k, words in enumerate(texts):
        own, kept = Counter(), {}
        for word, n in words.items():
            if parts := [part for part in _parts(word, length) if wanted(part)]:
                kept[word] = n
                for part in parts:
                    own[part] += n
        texts[k] = kept
        once.update(own.keys())
        often.update(part for part, n in own.items() if n >= REPEATED)
    return once, often


def _parts(word: bytes, length: int) -> set[bytes]:
    return {word[i : i + length] for i in range(len(word) - length + 1)}


def _telling_parts(toxic: list[str], ordinary: list[str]) -> dict[bytes, float]:
    """Parts of words, up to whole ones, that set toxic texts apart, with the strength of the evidence for each.

    A part that ordinary texts hold now and then still tells when toxic ones
    repeat it, so texts are counted that hold it once and that hold it
    REPEATED times.  Copies of one text repeat the words before a part too:
    it counts no more often than different words precede it.
    """
    after: dict[bytes, set[bytes]] = defaultdict(set)
    held = []
    for text in toxic:
        words = [b" " + w for w in _words(text)]
        for before, word in zip([b"", *words], words):
            after[word].add(before)
        held.append(Counter(words))
    usual = [Counter(b" " + w for w in _words(text)) for text in ordinary]
    least, share = max(4, 0.01 * len(toxic)), len(toxic) / max(len(toxic) + len(ordinary), 1)
    telling: dict[bytes, float] = {}
    length, common, chance = GRAM, None, None
    while common is None or common:
        # a longer part can only be common if the shorter ones in it are
        shorter = common
        seen = _holders(held, length, lambda part: shorter is None or (part[:-1] in shorter and part[1:] in shorter))
        common = {part for part, n in seen[0].items() if n >= least}
        preceding: dict[bytes, set[bytes]] = defaultdict(set)
        for word in set().union(*held):
            for part in _parts(word, length) & common:
                preceding[part] |= after[word]
        common = {part for part in common if len(preceding[part]) >= least}
        # evidence that one of so many parts reaches by chance does not count
        chance = chance or math.log(max(2, len(common)))
        for times, toxic_holders, usual_holders in zip((1, REPEATED), seen, _holders(usual, length, common.__contains__)):
            for part in common:
                n, k = min(toxic_holders[part], len(preceding[part]) / times), usual_holders[part]
                if n >= least and n / len(toxic) > 10 * (k + 0.3) / max(len(ordinary), 1):
                    evidence = n * math.log(n / (n + k) / share) + (k * math.log(k / (n + k) / (1 - share)) if k else 0)
                    if evidence > chance:
                        telling[part] = max(telling.get(part, 0), evidence)
        length += 1
    return telling


def _passages(texts: list[str], telling: dict[bytes, float]) -> Iterator[tuple[bytes, bytes]]:
    """Each word of each text, and its most telling part with the two bytes after it; an empty part where none tells."""
    lengths = sorted(set(map(len, telling)))

    @lru_cache(maxsize=CACHED_WORDS)
    def passage(word: bytes) -> bytes:
        spans = ((i, i + n) for n in lengths for i in range(len(word) - n + 1) if word[i : i + n] in telling)
        start, end = max(spans, key=lambda span: (telling[word[slice(*span)]], span[1] - span[0]), default=(0, -2))
        return word[start : end + 2]

    return ((word, passage(word)) for text in texts for word in dict.fromkeys(b" " + w for w in _words(text)))


def _dictionary(passages: list[bytes], size: int) -> bytes:
    """Content of a zstandard dictionary trained on the passages; the passages themselves where they are too few."""
    order = np.random.default_rng(0).permutation(len(passages))
    samples = [b"".join(passages[i] for i in order[k : k + 5]) for k in range(0, len(order), 5)]
    if sum(map(len, samples)) <= 2 * size or len(samples) < 20:
        return b"".join(samples)[-size:]
    try:
        return zstd.train_dictionary(size, samples, level=3).as_bytes()[-size * 5 // 6 :]
    except zstd.ZstdError:  # the trainer finds nothing repeated
        return b"".join(samples)[-size:]


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", usable: Column | None = None, positives: int = 1600,
    negatives: int = 3600, max_chars: int = 20_000,
) -> ToxicityModel:
    """Fit the model on a bounded sample of labelled documents.

    ``labels`` holds doc_id and the 0/1 column ``label``; only its rows for
    which ``usable`` holds (all by default) are read.  At most ``positives`` toxic and
    ``negatives`` ordinary documents of up to ``max_chars`` characters are
    used: half of them train the dictionaries, the other half calibrates the
    weights.  Without any toxic document every score is 0.
    """
    sample = labelled_sample(docs, labels, label, usable, negatives, positives, max_chars)
    toxic, ordinary = (sample.text[sample.label == k].tolist() for k in (1, 0))
    telling = _telling_parts(toxic[::2], ordinary[::2])
    passages = [passage for _, passage in _passages(toxic[::2], telling) if passage]
    # what tells must not be in both dictionaries, even if ordinary texts hold it now and then
    usual = list(islice((word for word, passage in _passages(ordinary[::2], telling) if not passage), 150_000))
    model_dictionaries = (_dictionary(usual, 4096), _dictionary(passages, 2048))
    calibration = toxic[1::2] + ordinary[1::2]
    y = np.r_[np.ones(len(toxic[1::2])), np.zeros(len(ordinary[1::2]))]
    if not y.any():
        return ToxicityModel(*model_dictionaries, weights=(0.0,) * GAINS + (-500.0,))
    x = _features(calibration, _gains(*model_dictionaries))
    return ToxicityModel(*model_dictionaries, weights=tuple(fit_logistic(x, y, ridge=1e-4)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document: doc_id, score (0 to 1), predicted (1 if score >= threshold).

    Whole texts are read.  Null and empty texts get the score of a text
    without words; rows with the same id or text are scored one by one; other
    columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    scored = map_batches(whole_texts(docs), score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
