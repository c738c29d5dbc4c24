"""Likelihood of texts under a unigram model of subword pieces, summed over all ways to cut them.

The pieces come from an existing vocabulary and start with weights from its
scores.  Expectation-maximisation over the counts of all training words turns
these into probabilities of the corpus.  The lattice of a word holds all its
segmentations; forward recursion in log space sums them.  Words that the
training texts hold have one more path, the whole word with its own count,
discounted in favour of the pieces.

Counts are kept for each group of training texts, such as their language, and
a text's probability is the sum over groups too, so it need not be known which
one a text belongs to.  Pieces never reach across blanks, so within a group it
is the product of the words' probabilities and that of the end, and each
distinct word is computed once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.common import map_batches, stored, whole_texts
from fleetscope.llm.pieces import SPACE, Vocabulary

WORD = re.compile("[^\x20\x09-\x0d]+")
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))  # these bytes stand for letters only, in UTF-8 too
SENT_WORDS = 100_000  # the most frequent words are sent to every worker, all others meet their figures in a join


def words_of(text: str | None) -> list[str]:
    """Words between ASCII blanks, A-Z in lower case."""
    return WORD.findall((text or "").encode("utf-8", "surrogatepass").translate(LOWER).decode("utf-8", "surrogatepass"))


class Lattice:
    """All segmentations of many words at once, over the pieces of a vocabulary."""

    def __init__(self, model: bytes):
        vocabulary = Vocabulary(model)
        self.pieces = [p for p in vocabulary.pieces if SPACE not in p.lstrip(SPACE) and p.count(SPACE) < 2]
        # A vocabulary of merges has ranks for scores; the share of a rank falls as one over it.
        scores = np.array([vocabulary.pieces[p][1] for p in self.pieces])
        start = scores if vocabulary.unigram else -np.log(np.argsort(np.argsort(-scores)) + 2.0)
        # the last place stands for characters outside the vocabulary, each written as its bytes
        self.start = np.append(start, start.min())
        self.start -= np.logaddexp.reduce(self.start)
        letters = sorted(set("".join(self.pieces)))
        self._letter = np.zeros(0x110000, np.int32)
        self._letter[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self._width = len(letters) + 1
        steps, ends = {}, {}
        for index, piece in enumerate(self.pieces):
            node = 0
            for code in self._letter[[ord(c) for c in piece]].tolist():
                node = steps.setdefault(node * self._width + code, len(steps) + 1)
            ends[node] = index
        self._steps = np.array(sorted(steps), np.int64)
        self._nodes = np.array([steps[k] for k in self._steps.tolist()], np.int64)
        self._ends = np.full(len(steps) + 1, -1)
        self._ends[list(ends)] = list(ends.values())

    def edges(self, words: list[str]):
        """Pieces that fit: start, end and index of each, extra log weights, and where each word starts and ends."""
        # the model's own sign for a blank is an unknown character inside a word
        text = "".join([SPACE + w.replace(SPACE, "\x00") + "\n" for w in words])
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        letters = self._letter[np.minimum(codes, 0x10FFFF)]
        stops = np.flatnonzero(codes == 10)
        begins = np.r_[0, stops[:-1] + 1]
        letters[stops] = 0
        at, node, found, length = np.flatnonzero(codes != 10), 0, [], 0
        single = codes == 10
        while len(at):
            key = node * self._width + letters[at + length]
            place = np.minimum(np.searchsorted(self._steps, key), len(self._steps) - 1)
            on = (self._steps[place] == key) & (letters[at + length] > 0)
            at, node, length = at[on], self._nodes[place[on]], length + 1
            piece = self._ends[node]
            whole = piece >= 0
            if length == 1:
                single[at[whole]] = True
            found.append((at[whole], at[whole] + length, piece[whole], np.zeros(whole.sum())))
        other = np.flatnonzero(~single)
        size = 1 + (codes[other] > 0x7F) + (codes[other] > 0x7FF) + (codes[other] > 0xFFFF)
        found.append((other, other + 1, np.full(len(other), len(self.pieces)), -np.log(256.0) * size))
        return *(np.concatenate(x) for x in zip(*found)), begins, stops

    @staticmethod
    def _recursion(source, target, weights, depth, positions, first):
        """Log sums over all paths, from ``first`` on, in the order of ``depth``."""
        total = np.full(positions, -np.inf)
        total[first] = 0.0
        order = np.lexsort((target, depth))
        source, target, weights, depth = source[order], target[order], weights[order], depth[order]
        bounds = np.flatnonzero(np.diff(depth, prepend=-1))
        for a, b in zip(bounds.tolist(), [*bounds[1:].tolist(), len(depth)]):
            ends = np.flatnonzero(np.diff(target[a:b], prepend=-1))
            total[target[a:b][ends]] = np.logaddexp.reduceat(total[source[a:b]] + weights[a:b], ends)
        return total

    def log_probabilities(self, words: list[str], weights: np.ndarray) -> np.ndarray:
        """Log probability of each word, one column for each row of piece weights."""
        if not words:
            return np.zeros((0, len(weights)))
        start, end, piece, extra, begins, stops = self.edges(words)
        depth = end - begins[np.searchsorted(stops, start)]
        sums = [self._recursion(start, end, w[piece] + extra, depth, stops[-1] + 1, begins)[stops] for w in weights]
        return np.column_stack(sums)

    def expected_pieces(self, words: list[str], weights: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each piece is expected in so many words (one column per group), by forward-backward recursion."""
        start, end, piece, extra, begins, stops = self.edges(words)
        value, word = weights[piece] + extra, np.searchsorted(stops, start)
        forward = self._recursion(start, end, value, end - begins[word], stops[-1] + 1, begins)
        backward = self._recursion(end, start, value, stops[word] - start, stops[-1] + 1, stops)
        share = np.exp(forward[start] + value + backward[end] - forward[stops][word])
        return np.column_stack([np.bincount(piece, share * counts[word, g], minlength=len(weights)) for g in range(counts.shape[1])])


@lru_cache(maxsize=1)
def lattice(model: bytes) -> Lattice:
    """One lattice per worker process."""
    return Lattice(model)


def count_words(texts: DataFrame, groups: int) -> DataFrame:
    """Every distinct word with the number of times that the training texts of each group hold it.

    ``texts`` holds text and group, 0 to groups - 1, or null for a text to
    learn nothing from.  Returns word and the array counts.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: list[Counter[str]] = [Counter() for _ in range(groups)]
        unlearned: set[str] = set()

        def tables() -> Iterator[pa.RecordBatch]:
            for group, words in [*enumerate(seen), (0, dict.fromkeys(unlearned, 0))]:
                columns = [pa.array(words.keys(), pa.string()), pa.array([group] * len(words), pa.int32()), pa.array(words.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["word", "group", "count"])
                words.clear()
            unlearned.clear()

        for batch in batches:
            for text, group in zip(batch.column("text"), batch.column("group").to_pylist()):
                (unlearned if group is None else seen[group]).update(words_of(text.as_py()))
                if sum(map(len, seen)) + len(unlearned) > 400_000:
                    yield from tables()
        yield from tables()

    counts = [F.sum(F.when(F.col("group") == g, F.col("count")).otherwise(0)) for g in range(groups)]
    rows = map_batches(texts.select("text", "group"), counted, "word string, group int, count long")
    return rows.groupBy("word").agg(F.array(*counts).alias("counts"))


def _counts(batch: pa.RecordBatch, groups: int) -> np.ndarray:
    return batch.column("counts").flatten().to_numpy().reshape(-1, groups)


def fit_pieces(words: DataFrame, model: bytes, groups: int, rounds: int = 2) -> np.ndarray:
    """Log probabilities of the vocabulary's pieces by expectation-maximisation over training words (word, counts).

    Each distinct word counts once, as the pieces are there for words that
    their own counts do not explain.  All groups share the segmentations; the last round divides their pieces by
    group.  One row per group; the last column stands for characters outside
    the vocabulary.
    """
    weights = lattice(model).start

    def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, total = lattice(model), np.zeros((len(weights), groups))
        for batch in batches:
            if batch.num_rows:
                total += own.expected_pieces(batch.column("word").to_pylist(), weights, (_counts(batch, groups) > 0) * 1.0)
        piece, group = np.nonzero(total)
        columns = [pa.array(piece.astype(np.int32)), pa.array(group.astype(np.int32)), pa.array(total[piece, group])]
        yield pa.RecordBatch.from_arrays(columns, ["piece", "group", "expected"])

    for _ in range(rounds):
        rows = map_batches(words.where("count > 0").select("word", "counts"), expected, "piece int, group int, expected double")
        counts = np.zeros((groups, len(weights)))
        for piece, group, n in rows.groupBy("piece", "group").agg(F.sum("expected")).collect():  # bounded by vocabulary and groups
            counts[group, piece] = n
        shared = (counts.sum(0) + 0.01) / (counts.sum() + 0.01 * len(weights))
        weights = np.log(shared)
    # a group with few texts keeps close to what all groups share
    return np.log((counts + 1_000 * shared) / (counts.sum(1, keepdims=True) + 1_000))


class Smoothing:
    """Probability of words in each group from counts: the group's own, then all groups', then the lattice's."""

    def __init__(self, tokens: np.ndarray, kinds: np.ndarray, all_kinds: int, discount: float, ends: np.ndarray):
        self.tokens, self.total, self.discount = np.maximum(tokens, 1.0), max(float(tokens.sum()), 1.0), discount
        # what discounting takes from the seen words is left for the next level; all of it where nothing was seen
        self.left = np.where(tokens > 0, discount * kinds / self.tokens, 1.0)
        self.all_left = discount * all_kinds / self.total if tokens.sum() else 1.0
        self.end = (ends + 0.5) / (tokens + ends + 1.0)
        self.prior = (ends + 0.5) / (ends + 0.5).sum()

    def log10(self, counts: np.ndarray, lattice_logs: np.ndarray) -> np.ndarray:
        """One row per word, one column per group."""
        everywhere = np.maximum(counts.sum(1) - self.discount, 0) / self.total
        shared = np.logaddexp(np.log(np.maximum(everywhere, 1e-300))[:, None], np.log(self.all_left) + lattice_logs)
        own = np.log(np.maximum(np.maximum(counts - self.discount, 0) / self.tokens, 1e-300))
        return (np.logaddexp(own, np.log(self.left) + shared) + np.log1p(-self.end)) / np.log(10)


def score_likelihood(docs: DataFrame, model_path: str, training: Column, group: str = "lang", most_groups: int = 8) -> DataFrame:
    """Log10 probability of every text under the subword model and under a plain word count.

    ``model_path`` is a SentencePiece model file.  The model learns from all
    texts for which the condition ``training`` on doc_id holds, in the
    ``most_groups`` - 1 most frequent groups by the column ``group`` and one
    for all others; the column is not read for scoring.

    Per document: doc_id, n_tokens (words and the end), n_known (those that
    training texts hold), train_tokens (all tokens of training texts),
    base_score (log10 probability by smoothed word counts) and score (by the
    subword lattice).  Null and empty texts consist of the end alone; repeated
    rows are scored each on their own; other columns are ignored.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    texts = whole_texts(docs)
    labelled = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col(group).cast("string").alias("name"))
    learned = labelled.where(training).groupBy("name").count().orderBy(F.desc("count"), "name")
    names = [r["name"] for r in learned.limit(most_groups - 1).collect()]
    groups = len(names) + 1
    number = F.lit(len(names))
    for i, name in enumerate(names):
        number = F.when(F.col("name").eqNullSafe(F.lit(name)), i).otherwise(number)
    labelled = labelled.withColumn("group", F.when(training, number))
    ends = np.zeros(groups)
    for g, n in labelled.where("group is not null").groupBy("group").count().collect():
        ends[g] = n

    words = stored(count_words(labelled, groups).withColumn("count", F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)), "words")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    per_group = [f(F.col("counts")[g]) for g in range(groups) for f in (total, lambda c: F.count_if(c > 0))]
    n_words, kinds, once, twice, *of_groups = words.agg(
        total("count"), *[F.count_if(c) for c in (F.col("count") > 0, F.col("count") == 1, F.col("count") == 2)], *per_group
    ).first()
    discount = min(0.95, max(0.1, once / max(once + 2 * twice, 1)))
    smoothing = Smoothing(np.array(of_groups[::2], float), np.array(of_groups[1::2], float), kinds, discount, ends)
    weights = fit_pieces(words, model, groups)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = lattice(model)
        for batch in batches:
            logs = own.log_probabilities(batch.column("word").to_pylist(), weights)
            values = pa.array(smoothing.log10(_counts(batch, groups), logs).ravel())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(logs) + 1, dtype=np.int32) * groups), values)
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("count"), lists], ["word", "count", "lm"])

    figures = stored(map_batches(words, scored, "word string, count long, lm array<double>"), "word-scores")
    sent = figures.orderBy(F.desc("count"), "word").limit(SENT_WORDS).toPandas()
    train_tokens, distinct = int(n_words + ends.sum()), kinds + int(ends.any())
    base_of = lambda count: np.log10((count + 0.1) / (train_tokens + 0.1 * (distinct + 1)))
    # the first row is the end of a text; columns: known, base score, and one score per group
    rows = [np.r_[float(ends.any()), base_of(ends.sum()), np.log10(smoothing.end)]]
    rows += [np.r_[c > 0, base_of(c), lm] for c, lm in zip(sent["count"].to_numpy(), sent["lm"])]
    known = docs.sparkSession.sparkContext.broadcast(({w: i for i, w in enumerate(sent["word"], 1)}, np.array(rows)))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (places, table), row = known.value, TaskContext.get().partitionId() << 40
        schema = pa.schema([
            ("row", pa.int64()), ("doc_id", pa.int64()), ("word", pa.string()), ("times", pa.int64()), ("n_tokens", pa.int64()),
            ("sums", pa.list_(pa.float64())),
        ])
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                out = []
                for doc_id, text in zip(batch.column("doc_id")[i : i + 500].to_pylist(), batch.column("text")[i : i + 500]):
                    words, row = words_of(text.as_py()), row + 1
                    found = [*filter(None, map(places.get, words)), 0]  # place 0 is the end
                    # a blank is in no word, so this row meets no other in the join
                    out.append((row, doc_id, f" {row}", 0, len(words) + 1, table[found].sum(0)))
                    if len(found) <= len(words):
                        out += [(row, doc_id, w, n, 0, None) for w, n in Counter(w for w in words if w not in places).items()]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    parts = map_batches(texts, summed, "row long, doc_id long, word string, times long, n_tokens long, sums array<double>")
    rare = figures.select("word", "count", "lm")
    base = F.log10((F.col("count") + 0.1) / F.lit(float(train_tokens + 0.1 * (distinct + 1))))
    both = lambda place, value: F.sum(F.coalesce(F.col("sums")[place], F.col("times") * value, F.lit(0.0)))
    sums = parts.join(rare, "word", "left").groupBy("row", "doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        both(0, F.when(F.col("count") > 0, 1.0).otherwise(0.0)).cast("long").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        both(1, base).alias("base_score"),
        *[(both(2 + g, F.col("lm")[g]) + float(np.log10(smoothing.prior[g]))).alias(f"_{g}") for g in range(groups)],
    )
    likeliest = F.greatest(*[F.col(f"_{g}") for g in range(groups)], F.lit(-float("inf")))
    every = sum(F.pow(F.lit(10.0), F.col(f"_{g}") - likeliest) for g in range(groups))
    return sums.withColumn("score", likeliest + F.log10(every)).drop("row", *[f"_{g}" for g in range(groups)])
