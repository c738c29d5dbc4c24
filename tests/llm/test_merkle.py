"""The dataset manifest against a tree computed row by row."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from llm_rows import prose
from fleetscope.llm.merkle import prove_rows

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: dict) -> str:
    written = [None if row[c] is None else str(row[c]) for c in FIELDS]
    return digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in written])


def tree(digests: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf the digests before and after it in its run, level by level."""
    paths, nodes, below = [[] for _ in digests], digests, [[i] for i in range(len(digests))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for node in run:
                for i in below[node]:
                    paths[i].append(("".join(nodes[run[0] : node]), "".join(nodes[node + 1 : run[-1] + 1])))
        below = [[i for node in run for i in below[node]] for run in runs]
        nodes = [digest(*nodes[run[0] : run[-1] + 1]) for run in runs]
    return nodes[0], paths


def expected(rows: list[dict]) -> list[tuple]:
    order = lambda v: (v is not None, v if v is not None else 0)
    sources = sorted({r["source"] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    held = [sorted((r for r in rows if r["source"] == s), key=lambda r: (order(r["doc_id"]), leaf(r))) for s in sources]
    trees = [tree([leaf(r) for r in part]) for part in held]
    root, tops = tree([t[0] for t in trees])
    out = []
    for part, (subroot, paths), top in zip(held, trees, tops):
        for row, path in zip(part, paths):
            folded = leaf(row | {"text": row["received"]})
            for before, after in path + top:
                folded = digest(before, folded, after)
            proof = digest(*[before + after for before, after in path + top])
            out.append((row["doc_id"], leaf(row), subroot, root, proof, folded, folded == root))
    return sorted(out, key=str)


def test_proofs_equal_a_tree_built_row_by_row(spark, no_documents):
    rows = [dict(doc_id=i, source="hot", lang="en", n_chars=i, text=prose(i, 3).title()) for i in range(300, 0, -1)]
    rows += [dict(doc_id=1000 + i, source=f"s{i % 20}é", lang=None, n_chars=None, text=f"T{i}" if i % 3 else None) for i in range(60)]
    rows += [dict(doc_id=None, source=None, lang="x", n_chars=1, text="A")] * 2 + [dict(doc_id=7, source="alone", lang="", n_chars=0, text="")]
    rows += [dict(doc_id=9, source="twice", lang="", n_chars=0, text=t) for t in ("One", "one", "One")]
    rows = [r | {"received": r["text"] if i % 5 or r["text"] is None else r["text"].lower()} for i, r in enumerate(rows)]
    names = [*FIELDS, "received"]
    docs = spark.createDataFrame(
        [tuple(r[c] for c in names) + ("x",) for r in rows], "doc_id long, source string, lang string, n_chars long, text string, received string, root string"
    )
    got = prove_rows(docs, F.col("received")).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows)
    assert not all(r.verified for r in got)
    assert prove_rows(no_documents, F.col("text")).collect() == []
    single = [rows[0] | {"received": rows[0]["text"]}]
    one = prove_rows(docs.where("doc_id = 300").withColumn("received", F.col("text")), F.col("received")).collect()
    assert [tuple(r) for r in one] == expected(single) and one[0].leaf == one[0].root
