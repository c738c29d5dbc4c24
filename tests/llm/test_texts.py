"""Tokens, pieces, packing, token files, likelihood and fingerprints of small and odd texts."""

from __future__ import annotations

import hashlib
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from llm_rows import prose
from fleetscope.llm import common, fingerprints, lattice, packing, pieces, token_files
from fleetscope.llm.common import fold, scratch_path
from fleetscope.llm.tokens import TextEncoder, read_definition, tokenizer_path

ODD = ["", "  ", " a  b\t\tc\n\n d!! \x1c x  <|endoftext|> it's don't 123", "é a", "ΑΣ ΣΑΣ", " \x1f ! !\x1c!\x85  q", "a,b.c!? \x01 x"]


def texts_of(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.collect()}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_by_pieces_equals_encoding_the_whole_text(name, odd_documents):
    from tokenizers import Tokenizer

    texts = ODD + list(texts_of(odd_documents).values())
    whole = Tokenizer.from_file(tokenizer_path(name))
    expected = [np.array(e.ids, "<u4").tobytes() for e in whole.encode_batch(texts, add_special_tokens=False)]
    assert TextEncoder(read_definition(tokenizer_path(name))).encode(texts) == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_plain_words_are_encoded_by_the_model_alone(name, monkeypatch):
    own, slow = TextEncoder(read_definition(tokenizer_path(name))), []
    plain, text = own._plain, f"Word {prose(1, 400)} Éclair\nñandú straße"
    monkeypatch.setattr(own, "_plain", lambda pieces: slow.extend(pieces) or plain(pieces))
    assert own.encode([text, None, text]) == [plain([text])[0], b"", plain([text])[0]] and not slow


def test_workers_forget_what_earlier_steps_learned():
    made = []
    make = common.kept_for_step(lambda x: made.append(x) or x)
    for step in ("a", "a", "b", "b"):
        common.begin_step(step)
        make(1)
    assert made == [1, 1]


def test_sentencepiece_ids_equal_the_librarys_and_are_given_out_early(odd_documents):
    import sentencepiece

    model = open(tokenizer_path("piece_bpe_32k.model"), "rb").read()
    library, own = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.TextPieces(model)
    long_words = ["日本語の文章です。" * 40, "unbroken9" * 30, "a" * 500, " " * 90 + "x"]
    for text in ODD + long_words + list(texts_of(odd_documents).values()):
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text)
    stream, given, longest = pieces.StreamingEncoder(own.vocabulary), [], 0
    text = library.normalize(texts_of(odd_documents)[120][:20_000])
    for character in text:
        given += stream.push(character)
        longest = max(longest, len(stream._window))
    assert given + stream.finish() == library.encode(texts_of(odd_documents)[120][:20_000])
    assert longest < 8 * own.vocabulary.longest


def test_words_are_searched_without_the_signs_after_them(monkeypatch):
    own, searched = pieces.TextPieces(open(tokenizer_path("piece_bpe_32k.model"), "rb").read()), []
    whole = own._short.whole
    monkeypatch.setattr(own._short, "whole", lambda text: searched.append(text) or whole(text))
    own.encode("harbour harbour, harbour; harbour!! harbour,")
    assert sorted(searched) == ["!!", ",", ";", "▁harbour"]


def test_pieces_stay_apart_where_merging_keeps_them():
    own = pieces.StreamingEncoder(pieces.Vocabulary(open(tokenizer_path("piece_bpe_32k.model"), "rb").read()))
    random.seed(3)
    known, apart = sorted(own.vocabulary.pieces), Counter()
    for _ in range(20_000):
        first, second = random.choice(known), random.choice(known)
        stays = own._merge(first) == [first] and own._merge(second) == [second] and own._merge(first + second) == [first, second]
        assert own._never_meet(first, second) == stays, (first, second)
        apart[stays] += 1
    assert min(apart.values()) > 500


def test_values_met_lately_are_remembered():
    made = []
    values = common.Remembered(lambda text: made.append(text) or text.encode(), most=8, longest=5)
    for i in range(40):
        assert values["often"] == b"often" and values[str(i)] == str(i).encode() and values["too long"] == b"too long"
        assert len(values) + len(values._older) <= 8
    assert made.count("often") == 1 and made.count("too long") == 40 and made.count("7") == 1


@pytest.mark.parametrize("unigram", [False, True])
def test_short_texts_get_the_ids_of_a_stream(unigram):
    vocabulary = pieces.Vocabulary(open(tokenizer_path("piece_bpe_32k.model"), "rb").read())
    vocabulary.unigram = unigram
    short = pieces.StreamingEncoder(vocabulary)
    for word in ["▁" + w for w in prose(4, 200).split()] + ["", "▁", "▁▁▁x", "ÉCLAIR", "梦\x00梦", "▁helloWorld99", "𝔘𝔫", "-" * 60]:
        stream = pieces.StreamingEncoder(vocabulary)
        assert short.whole(word) == stream.push(word) + stream.finish()


def test_index_reads_token_files_once(spark, odd_documents):
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(odd_documents, path, tokenizer_path("word_bpe_49k.json"), end_id=2)
    index = token_files.token_index(token_files.read_token_files(spark, path))
    assert not [f for f in index.inputFiles() if f.endswith(".orc")]


def test_unigram_search_finds_the_best_sum_of_scores():
    vocabulary = pieces.Vocabulary(open(tokenizer_path("piece_bpe_32k.model"), "rb").read())
    vocabulary.unigram = True
    for word in ("▁nevertheless", "▁unseen", "▁xq"):
        best = [0.0]
        for end in range(1, len(word) + 1):
            best.append(max(best[i] + vocabulary.pieces[word[i:end]][1] for i in range(end) if word[i:end] in vocabulary.pieces))
        stream = pieces.StreamingEncoder(vocabulary)
        ids = stream.push(word) + stream.finish()
        scores = {i: s for i, s in vocabulary.pieces.values()}
        assert sum(scores[i] for i in ids) == best[-1]


def test_pieces_decode_to_the_text(odd_documents, no_documents):
    model = tokenizer_path("piece_bpe_32k.model")
    rows = {r.doc_id: r for r in pieces.encode_documents(odd_documents, model).collect()}
    assert [i for i, r in rows.items() if not r.restored] == [130]  # it holds the sign for a blank
    assert rows[0].n_ids == rows[10].n_ids == 0
    assert pieces.encode_documents(no_documents, model).collect() == []


def test_packing_fills_sequences_and_keeps_every_token(odd_documents, no_documents):
    path = tokenizer_path("byte_bpe_50k.json")
    rows = packing.pack_documents(odd_documents, path, capacity=64).toPandas()
    encode = TextEncoder(read_definition(path)).encode
    for doc_id, text in texts_of(odd_documents).items():
        own = rows[rows.doc_id == doc_id].sort_values("start")
        assert b"".join(map(bytes, own.ids)) == encode([text])[0] + bytes(4)
        assert (own.start == own.length.cumsum() - own.length).all()
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        filled = int(sequence.length.sum())
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
        assert filled <= 64 and filled & (filled - 1) == 0  # full, or a power of two
    assert packing.pack_documents(no_documents, path).collect() == []


def test_packing_balances_cost():
    pieces_, costs = packing.pack([900] * 10 + [100] * 12 + [24] * 100, 1024)
    assert sum(p[2] for p in pieces_) == 900 * 10 + 1200 + 2400
    assert packing.capacities(1024 * 2 + 5, 1024) == [1024, 1024, 4, 1]


def test_token_files_hold_documents_in_order(spark, odd_documents, no_documents):
    path, tokenizer = scratch_path(spark, "tokens"), tokenizer_path("word_bpe_49k.json")
    token_files.write_token_files(odd_documents, path, tokenizer, end_id=2)
    rows = token_files.token_index(token_files.read_token_files(spark, path)).orderBy("doc_id").collect()
    encode, start = TextEncoder(read_definition(tokenizer)).encode, 0
    for row, (doc_id, text) in zip(rows, sorted(texts_of(odd_documents).items()), strict=True):
        ids = encode([text])[0] + np.array([2], "<u4").tobytes()
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        start += row.n_tokens
    empty = scratch_path(spark, "tokens")
    token_files.write_token_files(no_documents, empty, tokenizer, end_id=2)
    assert token_files.token_index(token_files.read_token_files(spark, empty)).collect() == []


def test_lattice_sums_all_segmentations():
    own = lattice.Lattice(open(tokenizer_path("piece_bpe_32k.model"), "rb").read())
    known = dict(zip(own.pieces, own.start))

    def total(text: str) -> float:
        if not text:
            return 1.0
        paths = sum(math.exp(known[text[:i]]) * total(text[i:]) for i in range(1, len(text) + 1) if text[:i] in known)
        other = math.exp(own.start[-1]) / 256.0 ** len(text[0].encode()) * total(text[1:]) if text[0] not in known else 0.0
        return paths + other

    words = ["the", "other", "ß", "\U00012345x", "end."]
    assert np.allclose(own.log_probabilities(words, own.start[None])[:, 0], [math.log(total("▁" + w)) for w in words])
    expected = own.expected_pieces(["other"], own.start, np.array([[3.0]]))[:, 0]
    assert math.isclose(sum(n * len(p) for p, n in zip(own.pieces, expected)), 3 * len("▁other"))


def test_likelihood_counts_tokens_of_odd_texts(odd_documents, no_documents):
    model = tokenizer_path("piece_bpe_32k.model")
    rows = {r.doc_id: r for r in lattice.score_likelihood(odd_documents, model, fold(10) != 0).collect()}
    texts = texts_of(odd_documents)
    learns = {i: zlib.crc32(str(i).encode()) % 10 != 0 for i in texts}
    counts = Counter(w for i, t in texts.items() if learns[i] for w in [*lattice.words_of(t), None])
    total, kinds = sum(counts.values()), len(counts)
    for i, text in texts.items():
        tokens = [*lattice.words_of(text), None]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in tokens)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert math.isclose(rows[i].base_score, base, rel_tol=1e-9) and rows[i].score < 0
    assert lattice.score_likelihood(no_documents, model, fold(10) != 0).collect() == []


def test_likelihood_beats_word_counts_on_unseen_texts(spark):
    own, rows = random.Random(4), []
    vocabularies = [[prose(1000 * g + i, 1) for i in range(400)] for g in (1, 2)]  # two made-up languages
    for i in range(600):
        rows.append((i, " ".join(own.choices(vocabularies[i % 2], [1 / (k + 1) for k in range(400)], k=80)), "ab"[i % 2]))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    scores = lattice.score_likelihood(docs, tokenizer_path("piece_bpe_32k.model"), fold(10) != 0)
    score, base = scores.where(fold(10) == 0).agg(F.sum("score"), F.sum("base_score")).first()
    assert score > base


def test_fingerprints_estimate_resemblance(spark, odd_documents, no_documents):
    rows = fingerprints.compare_edited(odd_documents).orderBy("doc_id").collect()
    texts = [t for _, t in sorted(texts_of(odd_documents).items())]
    for row, text, following in zip(rows, texts, texts[1:] + texts[:1], strict=True):
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + following[:quarter]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and row.n_chars == len(text)
        sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in ([x for x in t.split() if x] for t in (text, edited))]
        true = len(sets[0] & sets[1]) / len(sets[0] | sets[1]) if sets[0] | sets[1] else 1.0
        if "\x1f" not in text:
            assert abs(row.near_edited - true) < 0.2
    assert rows[6].fingerprint == rows[7].fingerprint and rows[6].near_next == 1.0
    assert fingerprints.compare_edited(no_documents).collect() == []
    parts = spark.createDataFrame([("a b c d e f g h", "d e f g h i j k", "a b c d e f g h i j k")], "x string, y string, z string")
    sketch = {c: fingerprints.sketch(F.col(c)) for c in "xyz"}
    together, inside, many = parts.select(
        fingerprints.merged(sketch["x"], sketch["y"]) == sketch["z"], fingerprints.containment(sketch["x"], sketch["z"]),
        fingerprints.distinct_shingles(sketch["z"]),
    ).first()
    assert together and inside == 1.0 and many == 7
