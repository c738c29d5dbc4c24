"""The corpus pipeline from raw documents to packed sequences, with rows that share an id or have none."""

from __future__ import annotations

import random

import corpus_pipeline
from llm_rows import prose


def test_stages_decide_rows_by_their_texts(spark, tmp_path):
    own, rows, labels = random.Random(2), [], []
    lines = lambda words: "\n".join(" ".join(words[k : k + 12]) for k in range(0, len(words), 12))

    def document(seed: int, toxic: bool = False, broken: bool = False) -> str:
        words = prose(seed, 150).split()
        for _ in range(4 * toxic):  # made-up insults
            words.insert(own.randrange(len(words)), own.choice(["grumblefink", "snortwhistle", "blatherskite"]))
        return lines(words).replace(" ", "### ") if broken else lines(words)

    for i in range(360):
        toxic, broken = i % 4 == 0, i % 3 == 0
        rows.append((i, document(i, toxic, broken)))
        labels.append((i, int(not broken), int(toxic)))
    clean, copied = document(9001), document(9002)
    odd = [(None, document(9003, broken=True)), (None, document(9004, toxic=True)), (777, clean), (777, document(9005, broken=True)),
           (888, copied), (888, copied), (None, copied), (None, None)]
    spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows + odd], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES[:3]):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        kept.write.parquet(str(tmp_path / str(n)))
        docs = spark.read.parquet(str(tmp_path / str(n)))
    texts = [r.text for r in docs.collect()]
    assert texts.count(clean) == 1 and texts.count(copied) == 1
    assert not any(t and ("### " in t or "grumblefink" in t) for t in texts)
    good = [t for i, t in rows if i % 3 and i % 4]
    assert sum(t in texts for t in good) >= 0.97 * len(good)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
