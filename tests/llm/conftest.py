"""Helpers for tests of the corpus operators: small frames and whole-text word lists."""

from __future__ import annotations

import re

import pytest

SCHEMA = "doc_id long, text string"
#: Input that operators must survive: null, empty, blank, very long, repeated, not ASCII.
ODD_TEXTS = [None, "", " \n\t ", "word", "word " * 30_000, "x" * 50_000, "same text here now",
             "same text here now", "İ. Él$$ it's|<|endoftext|>, L'ÉTÉ<",
             " ▁ café 漢字 \U0001f600 \x00 end"]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture
def odd_docs(spark):
    """Odd texts with a null id, a repeated row and columns named like results."""
    rows = [(i, t, "n", 1, 2.0, "s") for i, t in enumerate(ODD_TEXTS)]
    rows += [(None, "no id on this row", None, None, None, None), rows[6]]
    return spark.createDataFrame(
        rows, SCHEMA + ", row string, n_words int, score double, source string")


@pytest.fixture
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA + ", source string, lang string")
