"""A bidirectional LSTM over characters with a conditional random field on top, in numpy.

Tag 0 is outside; kind k has tag 2k + 1 for its first character and 2k + 2
for the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

CHARACTERS = 130  # 0 is padding, 128 any other letter, 129 any other character
FORBIDDEN = -1e4


def character_ids(text: str) -> np.ndarray:
    """One id per code point: digits count as 0, A-Z as a-z."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    ids = np.minimum(codes, 128).astype(np.uint8)
    ids[(codes >= 48) & (codes <= 57)] = 48
    upper = (codes >= 65) & (codes <= 90)
    ids[upper] += 32
    ids[codes == 0] = 129
    return ids


def span_tags(length: int, spans: Sequence[tuple[int, int, int]]) -> np.ndarray:
    """Tags of a text from labelled spans (kind, start, end)."""
    tags = np.zeros(length, int)
    for kind, start, end in spans:
        tags[start:end] = 2 * kind + 2
        tags[start] = 2 * kind + 1
    return tags


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * z) + 0.5


@dataclass
class Tagger:
    """Weights: inputs (direction, character, gates), recurrent, outputs, and the transitions between tags."""

    weights: dict[str, np.ndarray]

    def _emissions(self, ids: np.ndarray) -> tuple[np.ndarray, list, np.ndarray, np.ndarray]:
        """Scores of every tag (place, window, tag), and what training needs of the way there."""
        w, (count, length) = self.weights, ids.shape
        size = w["recurrent"].shape[1]
        turned = np.stack([ids, ids[:, ::-1]])
        hidden = np.zeros((length + 1, 2, count, size), np.float32)
        cell, steps = np.zeros((2, count, size), np.float32), []
        for t in range(length):
            z = np.stack([w["inputs"][d][turned[d, :, t]] for d in (0, 1)]) + hidden[t] @ w["recurrent"]
            gates = _sigmoid(z[..., : 3 * size])
            new, old = np.tanh(z[..., 3 * size :]), cell
            cell = gates[..., :size] * new + gates[..., size : 2 * size] * old
            squashed = np.tanh(cell)
            hidden[t + 1] = gates[..., 2 * size :] * squashed
            steps.append((gates, new, old, squashed))
        both = np.concatenate([hidden[1:, 0], hidden[:0:-1, 1]], -1)
        return both @ w["outputs"] + w["bias"], steps, hidden, both

    def _passes(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Sums over tag paths up to each place and from it on, scaled so that their product is a tag's probability.

        Also returns the second ones times the place's own share, for moves
        between tags, and the log sum of all paths.
        """
        step, most = np.exp(self.weights["moves"]), scores.max(2, keepdims=True)
        own = np.exp(scores - most)
        forward, backward, scale = np.empty_like(own), np.ones_like(own), np.empty_like(most)
        for t in range(len(own)):
            ways = own[t] * (forward[t - 1] @ step if t else np.exp(self.weights["start"]))
            scale[t] = ways.sum(1, keepdims=True)
            forward[t] = ways / scale[t]
        own /= scale
        for t in range(len(own) - 1, 0, -1):
            own[t] *= backward[t]
            backward[t - 1] = own[t] @ step.T
        return forward, backward, own, (np.log(scale) + most).sum((0, 2))

    def gradient(self, ids: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log likelihood of the tags of windows (window, place), and its gradient."""
        w, (count, length) = self.weights, ids.shape
        scores, steps, hidden, both = self._emissions(ids)
        forward, backward, onward, total = self._passes(scores)
        tags = tags.T
        place, window = np.indices(tags.shape)
        own = scores[place, window, tags].sum(0) + w["start"][tags[0]] + w["moves"][tags[:-1], tags[1:]].sum(0)
        share = forward * backward
        share[place, window, tags] -= 1
        share /= count
        pairs = lambda a, b: a.reshape(-1, a.shape[-1]).T @ b.reshape(-1, b.shape[-1])  # sums over places and windows
        moves = np.exp(w["moves"]) * pairs(forward[:-1], onward[1:])
        np.subtract.at(moves, (tags[:-1].ravel(), tags[1:].ravel()), 1)
        grads = {"moves": moves / count, "start": share[0].sum(0), "bias": share.sum((0, 1)), "outputs": pairs(both, share)}

        size = w["recurrent"].shape[1]
        above = share @ w["outputs"].T
        above = np.stack([above[..., :size], above[::-1, :, size:]], 1)
        changes = np.empty((length, 2, count, 4 * size), np.float32)
        later, held = np.zeros((2, count, size), np.float32), np.zeros((2, count, size), np.float32)
        for t in range(length - 1, -1, -1):
            gates, new, old, squashed = steps[t]
            out = above[t] + later
            held = held + out * gates[..., 2 * size :] * (1 - squashed**2)
            change = np.concatenate([held * new, held * old, out * squashed], -1) * gates * (1 - gates)
            changes[t] = np.concatenate([change, held * gates[..., :size] * (1 - new**2)], -1)
            held = held * gates[..., size : 2 * size]
            later = changes[t] @ w["recurrent"].transpose(0, 2, 1)
        grads["recurrent"] = np.stack([pairs(hidden[:-1, d], changes[:, d]) for d in (0, 1)])
        turned = np.stack([ids, ids[:, ::-1]])
        is_character = np.arange(CHARACTERS)[:, None] == turned.transpose(0, 2, 1).reshape(2, 1, -1)
        grads["inputs"] = is_character.astype(np.float32) @ changes.transpose(1, 0, 2, 3).reshape(2, length * count, -1)
        return float((total - own).mean()), grads

    def scores(self, ids: np.ndarray) -> np.ndarray:
        """The scores of ``_emissions`` (place, tag, window), with nothing kept for training and each gate in an array of its own."""
        w, (count, length) = self.weights, ids.shape
        size = w["recurrent"].shape[1]
        # sigmoid(z) is half of 1 + tanh(z / 2), so one tanh serves all gates; the state's half goes into the weights after it
        halves = np.repeat(np.float32([0.5, 0.5, 0.5, 1]), size)
        apart = lambda x: np.ascontiguousarray((x * halves).reshape(2, -1, 4, size).transpose(0, 2, 1, 3))
        inputs, recurrent, outputs = apart(w["inputs"]), apart(w["recurrent"] / 2), w["outputs"].reshape(2, size, -1).transpose(0, 2, 1) / 2
        scores, places = np.empty((length, len(w["bias"]), count), np.float32), np.ascontiguousarray(ids.T, np.intp)
        scores[:] = w["bias"][:, None]
        z, read = np.empty((2, 4, count, size), np.float32)
        for d, order in enumerate((range(length), range(length - 1, -1, -1))):
            hidden, cell, squashed = np.zeros((3, count, size), np.float32)
            for t in order:
                np.matmul(hidden, recurrent[d], out=z)
                z += np.take(inputs[d], places[t], axis=1, out=read, mode="clip")
                np.tanh(z, out=z)
                z[:3] += 1
                cell *= z[1]
                z[0] *= z[3]
                cell += z[0]
                cell *= 0.5
                np.tanh(cell, out=squashed)
                np.multiply(squashed, z[2], out=hidden)
                scores[t] += outputs[d] @ hidden.T
        return scores

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest tags of windows (window, place), and each one's own probability; 1 throughout windows without spans."""
        scores, moves = self.scores(ids), self.weights["moves"]
        best, tags, chance = np.empty_like(scores), np.empty(ids.shape[::-1], int), np.ones(ids.shape, np.float32)
        best[0] = scores[0] + self.weights["start"][:, None]
        for t in range(1, len(scores)):
            np.add((best[t - 1][:, None] + moves[:, :, None]).max(0), scores[t], out=best[t])
        tags[-1] = best[-1].argmax(0)
        for t in range(len(scores) - 1, 0, -1):
            tags[t - 1] = (best[t - 1] + moves[:, tags[t]]).argmax(0)
        spans = np.flatnonzero(tags.any(0))
        forward, backward, _, _ = self._passes(np.ascontiguousarray(scores[:, :, spans].transpose(0, 2, 1)))
        chance[spans] = np.take_along_axis(forward * backward, tags[:, spans, None], 2)[..., 0].T
        return tags.T, chance


def untrained(kinds: int, size: int, random: np.random.Generator) -> Tagger:
    """A tagger with random weights, in which only a first or inner character can come before an inner one of its kind."""
    tags = 2 * kinds + 1
    normal = lambda *shape: (random.standard_normal(shape) / np.sqrt(size)).astype(np.float32)
    moves, start = np.zeros((tags, tags), np.float32), np.zeros(tags, np.float32)
    inner = np.arange(2, tags, 2)
    moves[:, inner] = start[inner] = FORBIDDEN
    moves[inner - 1, inner] = moves[inner, inner] = 0
    inputs = normal(2, CHARACTERS, 4 * size)
    inputs[..., size : 2 * size] += 1  # remember by default
    weights = {"inputs": inputs, "recurrent": normal(2, size, 4 * size), "outputs": normal(2 * size, tags), "bias": np.zeros(tags, np.float32)}
    return Tagger(weights | {"moves": moves, "start": start})


def train(examples: Sequence[tuple[str, Sequence[tuple[int, int, int]]]], kinds: int, size: int = 24, steps: int = 350, batch: int = 64, seed: int = 5) -> Tagger:
    """Fit a tagger to texts of similar length with labelled spans (kind, start, end), by Adam."""
    random = np.random.default_rng(seed)
    tagger = untrained(kinds, size, random)
    length = max(len(text) for text, _ in examples)
    ids, tags = np.zeros((len(examples), length), np.uint8), np.zeros((len(examples), length), int)
    for i, (text, spans) in enumerate(examples):
        ids[i, : len(text)], tags[i, : len(text)] = character_ids(text), span_tags(len(text), spans)
    first = {k: np.zeros_like(v) for k, v in tagger.weights.items()}
    second = {k: np.zeros_like(v) for k, v in tagger.weights.items()}
    for step in range(1, steps + 1):
        chosen = random.integers(0, len(examples), batch)
        _, grads = tagger.gradient(ids[chosen], tags[chosen])
        rate = 0.02 * min(1, 2 * (1 - (step - 1) / steps))
        norm = np.sqrt(sum(float((g**2).sum()) for g in grads.values()))
        for name, value in tagger.weights.items():
            g = grads[name] * min(1, 5 / (norm + 1e-9))
            first[name] += 0.1 * (g - first[name])
            second[name] += 0.01 * (g * g - second[name])
            value -= (rate * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return tagger
