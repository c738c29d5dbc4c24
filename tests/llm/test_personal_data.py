"""Personal data: the fixed patterns against the plain rules, the tagger on labelled spans that it has not seen. All addresses and numbers are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from llm_rows import prose
from fleetscope.llm import personal_data as pd
from fleetscope.llm.tagger import character_ids, span_tags, untrained


def by_the_rules(text: str) -> list[pd.Span]:
    """Matches of the patterns as they are defined; those that fail their check are dropped."""
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.group().split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    ]
    return [(k, m.start(), m.end()) for k, (rule, right) in enumerate(rules) for m in re.finditer(rule, text) if right(m)]


def test_patterns_equal_the_plain_rules():
    own = random.Random(4)
    parts = ["a@b.c", "x.y@mail-1.example.com", "4111 1111 1111 1111", "4111111111111111", "+1 (555) 555-0134", "1.2.3.4", "0255.1.1.1", "256.1.1.1", "@", ".", "-",
             " ", "+", "é", "_", "7", "12", "a", "b@", "@c.d", "(", ")", "%", "\n"]
    for _ in range(4000):
        text = "".join(own.choice(parts) for _ in range(own.randrange(12)))
        assert pd.plain_spans(text) == by_the_rules(text), text
    for long in ("a" * 10**6, "1" * 10**6, "1." * 10**5 + "@", "+1" + " " * 10**6, "a@" * 10**5):
        pd.plain_spans(long)  # in time that grows with the length alone


def test_windows_cover_every_place():
    text = prose(1, 300) + "1" * 500 + prose(2, 300) + " dot " + prose(3, 50) + "@"
    for size in (1, 47, 48, 49, 99, pd.WINDOW, pd.WINDOW + 1, len(text), 10**5):
        starts, length = pd.windows(size)
        inside = np.zeros(size, bool)
        for start in starts:
            inside[start : start + length] = True
        assert inside.all() and length <= pd.WINDOW and starts[0] == 0 and starts[-1] + length == size
        assert all(0 < b - a <= length - pd.OVERLAP for a, b in zip(starts, starts[1:]))
    assert pd.windows(0) == ([], 0)


def test_tagger_reads_every_character():
    texts, read = ["", "x", prose(1, 99), prose(2, 5000), prose(3, 700) + "@" + prose(4, 700)], []

    class Recorder:
        def decode(self, ids):
            read.extend(bytes(row) for row in ids)
            return np.zeros(ids.shape, int), np.ones(ids.shape)

    assert pd.found_in_windows(Recorder(), texts) == [{}] * len(texts)
    for text in texts:
        ids = bytes(character_ids(text))
        for at in range(0, len(ids), 20):  # every stretch of up to 40 characters is whole in some window
            assert any(ids[at : at + 40] in row for row in read)


def test_spans_of_all_windows_are_settled_together():
    found = {(0, 0, 10): 3.0, (1, 5, 20): 5.0, (0, 20, 30): 2.0, (3, 40, 50): 9.0}
    assert sorted(pd.settled(found, [])) == [(0, 20, 30), (1, 5, 20), (3, 40, 50)]
    assert sorted(pd.settled(found, [(2, 49, 60), (2, 19, 20)])) == [(0, 0, 10), (0, 20, 30)]


def test_gradient_equals_small_differences():
    own = np.random.default_rng(0)
    tagger = untrained(2, 4, own)
    tagger.weights = {k: v.astype(float) for k, v in tagger.weights.items()}
    ids, tags = own.integers(0, 130, (2, 6)), np.stack([span_tags(6, [(0, 1, 4)]), span_tags(6, [(1, 0, 2), (0, 5, 6)])])
    grads = tagger.gradient(ids, tags)[1]
    for name, weight in tagger.weights.items():
        at = np.unravel_index(np.abs(grads[name]).argmax(), weight.shape)
        losses = []
        for change in (1e-4, -2e-4):
            weight[at] += change
            losses.append(tagger.gradient(ids, tags)[0])
        weight[at] += 1e-4
        assert abs((losses[0] - losses[1]) / 2e-4 - grads[name][at]) < 1e-3


@pytest.fixture(scope="module")
def tagger(spark):
    docs = spark.createDataFrame([(i, prose(i, 200)) for i in range(40)], "doc_id long, text string")
    return pd.fit_tagger(docs)


def test_tagger_finds_unseen_spans(tagger):
    hits = wanted = given = 0
    for text, spans in pd.labelled_examples([prose(i, 200) for i in range(90, 99)], 300, length=400, seed=2):
        own = {s for s in spans if 0 < s[1] and s[2] < len(text)}  # not cut at an end
        found = set(pd.settled(pd.found_in_windows(tagger, [text])[0], []))
        hits, wanted, given = hits + len(own & found), wanted + len(own), given + len({s for s in found if 0 < s[1] and s[2] < len(text)})
    assert hits / wanted > 0.9 and hits / given > 0.9


def test_whole_texts_and_odd_rows(spark, tagger, odd_documents, no_documents):
    secret = "ana.12 [at] mail2 [dot] example [dot] com"
    text = f"{prose(5, 9000)} {secret} {prose(6, 9000)} 4111 1111 1111 1111"
    docs = odd_documents.unionByName(spark.createDataFrame([(5, text), (5, text)], "doc_id long, text string"), allowMissingColumns=True)
    rows = pd.personal_data(docs, tagger).collect()
    assert len(rows) == docs.count()
    for row in (r for r in rows if r.doc_id == 5):
        assert [(s.kind, s.start, s.end) for s in row.plain] == [("card", len(text) - 19, len(text))]
        assert [(s.kind, text[s.start : s.end]) for s in row.added] == [("email", secret)]
    assert all(not r.plain and not r.added for r in rows if r.doc_id != 5)
    assert pd.personal_data(no_documents, pd.fit_tagger(no_documents, examples=100)).collect() == []
