"""Helpers for tests on texts: small frames of documents, and a plain-Python word splitter."""

from __future__ import annotations

import os
import re

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Make a frame of documents from (doc_id, text) or (doc_id, text, source)."""

    def make(rows, parts: int = 3):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "web", None if r[1] is None else len(r[1])) for r in rows]
        return spark.createDataFrame(full, DOCUMENTS).repartition(parts)

    return make


@pytest.fixture(scope="session")
def words():
    return lambda text: re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="session")
def small_documents(spark, data_root):
    """The documents table of the smallest data set."""
    return spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
