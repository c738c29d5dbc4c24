"""Near-duplicates, nearest vectors, web archives and the two classifiers against brute force and held-out rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from llm_rows import prose
from fleetscope.llm import near_duplicates as nd
from fleetscope.llm import nearest, quality, toxicity, warc
from fleetscope.llm.common import scratch_path
from fleetscope.llm.components import connected_components
from fleetscope.llm.shingles import shingle_set


def grouped(texts: dict[int, str | None], words: int, percent: int) -> dict[int, int]:
    """Smallest id reachable over links, by comparing all pairs."""
    sets, group = {i: set(shingle_set(t, words).tolist()) for i, t in texts.items()}, {i: i for i in texts}
    for a in texts:
        for b in texts:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_near_duplicates_equal_all_pairs(spark, odd_documents, no_documents):
    own = random.Random(5)
    texts = {r.doc_id: r.text for r in odd_documents.collect()}
    for i in range(90):  # copies of one text with up to twelve words changed, and copies of copies
        words = (texts[1000 + own.randrange(i)] if i > 10 and i % 3 == 0 else prose(9, 150)).split()
        for _ in range(own.randrange(5)):
            words[own.randrange(len(words))] = prose(own.randrange(10**6), 1)
        texts[1000 + i] = " ".join(words)
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, component string")
    for words, percent in ((3, 85), (5, 80)):
        rows = nd.near_duplicates(docs, words, percent).collect()
        assert {r.doc_id: r.component_id for r in rows} == grouped(texts, words, percent)
        assert all(r.kept == (r.doc_id == r.component_id) and r.n_shingles == len(shingle_set(texts[r.doc_id], words)) for r in rows)
    assert nd.near_duplicates(no_documents).collect() == []


def test_near_duplicates_of_repeated_and_missing_ids(spark):
    a, b, c = (prose(i, 200) for i in (1, 2, 3))
    docs = spark.createDataFrame([(5, a), (5, b), (8, b + " end"), (None, a), (None, c), (9, c + " end"), (3, None)], "doc_id long, text string")
    rows = sorted((r.doc_id or -1, r.component_id, r.kept) for r in nd.near_duplicates(docs).collect())
    assert rows == [(-1, 5, False), (-1, 9, False), (3, 3, True), (5, 5, True), (5, 5, True), (8, 5, False), (9, 9, True)]


def test_registers_merge_and_estimate_resemblance():
    h = np.random.default_rng(1).integers(0, 2**63, 3000).astype(np.uint64)
    a, b = nd.registers([h[:2000], h[500:]], 1024)
    assert (nd.merged(a, b) == nd.registers([h], 1024)[0]).all()
    estimate = nd.likeliest_resemblance(a[None], b[None], np.array([2000.0]), np.array([2500.0]))[0]
    assert abs(estimate - 0.5) < 0.06


def test_components_of_a_chain_and_a_ring(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (102, 100), (7, 7)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component for r in rows} == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}


def test_stars_take_one_round(spark, monkeypatch):
    links = spark.createDataFrame([(0, i) for i in range(1, 30)] + [(i, 50) for i in range(51, 60)], "a long, b long")
    rounds, checkpoint = [], type(links).checkpoint
    monkeypatch.setattr(type(links), "checkpoint", lambda self: rounds.append(1) or checkpoint(self))
    rows = connected_components(links).collect()
    assert sorted((r.id, r.component) for r in rows) == [(i, 0) for i in range(30)] + [(i, 50) for i in range(50, 60)]
    assert len(rounds) == 1


def test_nearest_vectors_equal_brute_force(spark):
    own = np.random.default_rng(3)
    vectors = {i: own.normal(size=8).tolist() for i in range(300)} | {i: [0.5] * 8 for i in range(300, 420)}
    odd = {500: None, 501: [1.0, None] * 4, 502: [float("nan")] * 8, 503: [float("inf")] * 8, 504: [0.0] * 8}
    rows = [(i, v, 1) for i, v in (vectors | odd).items()]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int")
    found = nearest.nearest_by_product(table, F.col("vec_id") % 10 == 0, k=5, pivots=8).orderBy("query_id", "rank").collect()
    sound = vectors | {504: odd[504]}
    whole = {i: np.floor(np.array(v, np.float32).astype(float) * 256).astype(int) for i, v in sound.items()}
    expected = []
    for q in sorted(i for i in whole if i % 10 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, r, i, -s) for r, (s, i) in enumerate(best, 1)]
    assert [tuple(r) for r in found] == expected
    assert nearest.nearest_by_product(table.where("false"), F.lit(True)).collect() == []


def test_bounds_skip_far_groups_and_no_other(spark):
    own = np.random.default_rng(4)
    centres = own.normal(size=(20, 16)) * 100
    data = [c + own.normal(size=(50, 16)) for c in centres]
    radii = np.array([np.linalg.norm(d - c, axis=1).max() for c, d in zip(centres, data)])
    queries = np.concatenate([d[:5] for d in data])
    products = np.stack([queries @ d.T for d in data], axis=1)  # query, group, vector
    bounds = np.sort(products.reshape(len(queries), -1), axis=1)[:, -5]
    searched = nearest.promising(queries, bounds, centres, radii)
    assert searched[(products >= bounds[:, None, None]).any(2)].all() and searched.mean() < 0.1
    assert nearest.promising(queries, np.full(len(queries), -np.inf), centres, radii).all()


def test_repeated_query_ids_are_asked_once(spark):
    rows = [(0, [1.0, 1.0])] * 3 + [(i, [float(i), 0.0]) for i in range(1, 5)] + [(4, [4.0, 0.0])]
    found = nearest.nearest_by_product(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") == 0, k=5)
    assert sorted((r.query_id, r.rank, r.vec_id) for r in found.collect()) == [(0, 1, 4), (0, 2, 4), (0, 3, 3), (0, 4, 2), (0, 5, 1)]


def test_archives_give_back_every_page(spark):
    # made up for the test: pages that quote records, hold line ends, or repeat each other
    html = ["x\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc", None, "", "\r\n\r\n\r\n", "\r\n", "é\x00z" * 9, "é\x00z" * 9, "a" * 200_000]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://a/{i}", h, 1) for i, h in enumerate(html)], "page_id long, url string, html string, payload int")
    path = scratch_path(spark, "pages")
    warc.write_archives(pages, path)
    rows = {r.capture: r for r in warc.assemble_transactions(warc.read_archives(spark, path)).collect()}
    first: dict[bytes, int] = {}
    for i, h in enumerate(html):
        payload, row = (h or "").encode(), rows[warc.capture_id(i)]
        original = first.setdefault(payload, i)
        assert row.response.record_type == ("response" if original == i else "revisit")
        assert row.response.refers_to == (None if original == i else warc.capture_id(original))
        assert (row.response.payload_bytes, row.response.payload_digest) == (len(payload), warc.payload_digest(payload))
        assert original != i or bytes(row.response.payload) == payload
        assert row.request.http_head.startswith("GET ") and row.metadata.payload == f"capture: {i}\r\n".encode()
    repeated, same = scratch_path(spark, "pages"), [(7, "u", "x"), (7, "u", "y"), (7, "u", "y"), (None, "u", "z"), (None, "u", "w")]
    warc.write_archives(spark.createDataFrame(same, "page_id long, url string, html string"), repeated)
    captures = warc.assemble_transactions(warc.read_archives(spark, repeated)).collect()
    assert len(captures) == len(same) and all(r.request and r.metadata for r in captures)
    empty = scratch_path(spark, "pages")
    warc.write_archives(pages.where("false"), empty)
    assert warc.assemble_transactions(warc.read_archives(spark, empty)).collect() == []


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up prose: every fourth text holds words of a small insulting vocabulary, every third is broken by signs."""
    own, rows = random.Random(2), []
    for i in range(480):
        words = prose(100 + i, own.randint(40, 200)).split()
        if i % 4 == 0:
            for _ in range(3):
                words.insert(own.randrange(len(words)), own.choice(["grumblefink", "snortwhistle", "blatherskite"]))
        text = "\n".join(" ".join(words[k : k + 12]) for k in range(0, len(words), 12))
        rows.append((i, text.replace(" ", "### ") if i % 3 == 0 else text, int(i % 3 > 0), int(i % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")


def test_classifiers_hold_on_unseen_documents(labelled, odd_documents, no_documents):
    labels, texts = labelled.drop("text"), labelled.select("doc_id", "text")
    seen = F.col("doc_id") % 5 > 0
    for fit, score, label in (
        (toxicity.fit_toxicity, toxicity.score_toxicity, "toxic"), (quality.fit_quality, quality.score_quality, "quality")
    ):
        model = fit(texts, labels, usable=seen)
        right = score(texts, model).join(labels, "doc_id").where(~seen).agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
        assert right > 0.95
        odd = score(odd_documents, model).collect()
        assert len(odd) == odd_documents.count() and all(0 <= r.score <= 1 for r in odd)
        assert score(no_documents, model).collect() == []
        assert all(0 <= r.score <= 1 for r in score(odd_documents, fit(no_documents, labels)).collect())


def test_toxic_stems_that_ordinary_texts_hold_too(spark):
    own, rows = random.Random(11), []
    for i in range(900):  # made-up wording: toxic texts repeat a stem with changing endings, the others hold it once
        words = prose(i, own.randrange(50, 110)).split()
        for _ in range(own.randrange(4, 8) if i % 6 == 0 else 1):
            words.insert(own.randrange(len(words)), "grumblo" + own.choice(["ta", "rin", "s", "keld", "mo", "vash"]))
        rows.append((i, " ".join(words), int(i % 6 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    seen = F.col("doc_id") % 5 > 0
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, docs.drop("text"), usable=seen)).join(docs, "doc_id").where(~seen)
    found = {r.toxic: r.share for r in scored.groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()}
    assert found[1] > 0.9 and found[0] < 0.05


def test_long_lines_count_as_repeated():
    paragraph = prose(3, 400)
    assert len(paragraph) > 1000
    features, _ = quality.line_features("\n".join([paragraph, "between", paragraph]))
    assert features[:, -1].tolist() == [0, 0, 1]
