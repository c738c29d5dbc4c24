"""Document quality by a linear-chain conditional random field over lines.

Every line of a text is either good or bad.  Its features are shares of
letters, capitals, digits and signs, repetition and length, of the line
itself and of its neighbours; neighbouring lines also tend to share their
label.  Forward-backward recursion gives each line the probability of being
good, and the mean over lines, weighted by length, is the document's quality.

Labels exist for documents only.  Training starts with all lines of a
document sharing its label and then lets lines of a bad document that look
good change sides.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.common import fit_logistic, labelled_sample, map_batches, sigmoid, whole_texts

SMALL = bytes(range(97, 123)) + bytes(range(128, 256))
CAPITALS = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
BLANKS = b" \t\r\x0b\x0c"
USUAL_SIGNS = b".,;:'\"-()?!"
FEATURES = 11
CHAIN = 60  # longer documents are cut into chains of so many lines, for training only


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features of each line of a text, and the lines' lengths plus one; an empty text is one empty line."""
    lines = (text or "").encode("utf-8", "replace").split(b"\n")
    rows = np.empty((len(lines), FEATURES))
    before: set[bytes] = set()
    for i, line in enumerate(lines):
        n = len(line)
        words = line.split()
        k = len(words)
        small, capitals, digits, blanks, usual = (
            n - len(line.translate(None, kind)) for kind in (SMALL, CAPITALS, DIGITS, BLANKS, USUAL_SIGNS)
        )
        per = 1.0 / max(n, 1)
        rows[i] = (
            small * per, capitals * per, digits * per, usual * per, (n - small - capitals - digits - blanks - usual) * per,
            line.count(b"!") * per, 1.0 - len(set(words)) / max(k, 1), sum(map(operator.eq, words, words[1:])) / max(k, 1),
            np.log1p(n) / 8.0, n * per / max(k, 1), float(line in before),
        )
        before.add(line)
    return rows, np.array([len(line) + 1.0 for line in lines])


@dataclass(frozen=True)
class QualityModel:
    """Weights of the field (own, previous and next line's features, constant), label changes, and the final scale."""

    own: np.ndarray
    previous: np.ndarray
    following: np.ndarray
    constant: float
    together: tuple[float, float, float, float]  # log weight of good-good, good-bad, bad-good, bad-bad
    scale: tuple[float, float] = (1.0, 0.0)

    def line_goodness(self, features: np.ndarray) -> np.ndarray:
        """Probability of each line to be good, by forward-backward recursion over the odds of bad against good."""
        bad = features @ self.own + self.constant
        bad[1:] += features[:-1] @ self.previous
        bad[:-1] += features[1:] @ self.following
        evidence = np.exp(np.clip(bad, -50, 50)).tolist()
        gg, gb, bg, bb = np.exp(self.together).tolist()
        forward, odds = [], evidence[0]
        forward.append(odds)
        for e in evidence[1:]:
            odds = e * (gb + bb * odds) / (gg + bg * odds)
            forward.append(odds)
        backward, odds = [1.0], 1.0
        for e in reversed(evidence[1:]):
            odds = (bg + bb * e * odds) / (gg + gb * e * odds)
            backward.append(odds)
        return 1.0 / (1.0 + np.array(forward) * np.array(backward[::-1]))

    def quality(self, text: str | None) -> float:
        """Length-weighted mean of the lines' probabilities to be good."""
        features, lengths = line_features(text)
        return float(self.line_goodness(features) @ lengths / lengths.sum())

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each document is good."""
        quality = np.array([self.quality(t) for t in texts]) if texts else np.zeros(0)
        return sigmoid(self.scale[0] * quality + self.scale[1])


def _fit_field(chains: list[tuple[np.ndarray, np.ndarray]], start: QualityModel | None, steps: int = 120) -> QualityModel:
    """Maximise the likelihood of line labels (1 = bad) given the features, by gradient steps over all chains at once."""
    width, longest = 3 * FEATURES + 1, max(len(y) for _, y in chains)
    x = np.zeros((longest, len(chains), width))
    y = np.zeros((longest, len(chains)), dtype=int)
    real = np.zeros((longest, len(chains)), dtype=bool)
    for j, (f, label) in enumerate(chains):
        n = len(label)
        x[:n, j, :FEATURES] = f
        x[1:n, j, FEATURES : 2 * FEATURES] = f[:-1]
        x[: n - 1, j, 2 * FEATURES : -1] = f[1:]
        x[:n, j, -1] = 1
        y[:n, j], real[:n, j] = label, True
    w = np.zeros(width) if start is None else np.r_[start.own, start.previous, start.following, start.constant]
    pair = np.zeros((2, 2)) if start is None else np.array(start.together).reshape(2, 2)
    pairs = real[1:]
    seen = np.array([[(pairs & (y[:-1] == a) & (y[1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    parameters = np.r_[w, pair.ravel()]
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    total = real.sum()
    for step in range(1, steps + 1):
        w, pair = parameters[:width], parameters[width:].reshape(2, 2)
        node = np.stack([np.zeros((longest, len(chains))), np.clip(x @ w, -50, 50)], axis=2)
        forward = np.zeros_like(node)
        forward[0] = node[0]
        for t in range(1, longest):
            forward[t] = node[t] + np.logaddexp(forward[t - 1, :, :1] + pair[0], forward[t - 1, :, 1:] + pair[1])
        backward = np.zeros_like(node)
        for t in range(longest - 2, -1, -1):
            ahead = node[t + 1] + backward[t + 1]
            reach = np.logaddexp(pair[:, 0] + ahead[:, :1], pair[:, 1] + ahead[:, 1:])
            backward[t] = np.where(real[t + 1][:, None], reach, 0)
        last = real.sum(0) - 1
        whole = np.logaddexp(*forward[last, np.arange(len(chains))].T)
        bad = np.where(real, np.exp(forward[..., 1] + backward[..., 1] - whole), 0)
        expected = np.array([
            [
                np.where(pairs, np.exp(np.minimum(forward[:-1, :, a] + pair[a, b] + node[1:, :, b] + backward[1:, :, b] - whole, 0)), 0).sum()
                for b in (0, 1)
            ]
            for a in (0, 1)
        ])
        gradient = np.r_[np.tensordot(np.where(real, y - bad, 0), x, 2), (seen - expected).ravel()] / total - 1e-4 * parameters
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        parameters = parameters + 0.15 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    w = parameters[:width]
    return QualityModel(
        w[:FEATURES], w[FEATURES : 2 * FEATURES], w[2 * FEATURES : -1], float(w[-1]), tuple(parameters[width:].tolist())
    )


def fit_quality(
    docs: DataFrame, labels: DataFrame, label: str = "quality", usable: Column | None = None, positives: int = 900,
    negatives: int = 900, max_chars: int = 20_000, relabellings: int = 2,
) -> QualityModel:
    """Fit the field on a bounded sample of labelled documents.

    ``labels`` holds doc_id and the 0/1 column ``label`` (1 = good); only its
    rows for which ``usable`` holds are read, at most ``positives`` good and
    ``negatives`` bad documents of up to ``max_chars`` characters.  With one
    kind of document only, every score tells that kind.
    """
    sample = labelled_sample(docs, labels, label, usable, negatives, positives, max_chars)
    y = sample.label.to_numpy()
    if len(set(y.tolist())) < 2:
        none = np.zeros(FEATURES)
        return QualityModel(none, none, none, 0.0, (0.0,) * 4, (0.0, 5.0 if y.any() or not len(y) else -5.0))
    features = [line_features(t)[0] for t in sample.text]
    model, bad_lines = None, [np.full(len(f), 1 - k) for f, k in zip(features, y)]
    for _ in range(relabellings + 1):
        chains = [
            (f[i : i + CHAIN], b[i : i + CHAIN]) for f, b in zip(features, bad_lines) for i in range(0, len(f), CHAIN)
        ]
        model = _fit_field(chains, model)
        for i, f in enumerate(features):
            if not y[i]:
                goodness = model.line_goodness(f)
                bad_lines[i] = (goodness <= max(0.5, goodness.min())).astype(int)
    quality = np.array([model.quality(t) for t in sample.text])
    # the sample holds as many bad documents as good ones, so that 0.5 divides them
    scale = fit_logistic(quality[:, None], y, ridge=1e-5)
    return QualityModel(model.own, model.previous, model.following, model.constant, model.together, tuple(scale))


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """Quality of every document: doc_id, score (0 to 1), predicted (1 = good, if score >= threshold).

    Whole texts are read.  Null and empty texts count as one empty line; rows
    with the same id or text are scored one by one; other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    scored = map_batches(whole_texts(docs), score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
