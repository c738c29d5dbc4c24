"""Rows that the tests of the training-data operators share."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from llm_rows import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, label int, component string"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null, blank, tiny and long texts, copies, and extra columns named like those that operators add."""
    base = prose(1, 120)
    texts = [None, "", " \n\t ", "one", "One", "two words", base, base, base.replace(" ", "  ", 9), base + " end", prose(2, 120),
             "x" * 3000, prose(3, 9000), "naïve café 梦▁\x00\x1f", "line\r\n\r\nline\n\n", base.upper()]
    rows = [(10 * i, t, None, "s", 7, 0.5, 1, "c") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
