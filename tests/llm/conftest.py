"""Helpers for small documents that the tests make up."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, row string, hash string, bucket int"


@pytest.fixture()
def make_documents(spark):
    """Documents from (doc_id, text) or (doc_id, text, lang), with extra columns named like the operators' own."""

    def make(rows):
        return spark.createDataFrame([(r[0], r[1], r[2] if len(r) > 2 else "en", "s", None, "r", None, 1) for r in rows], DOCUMENTS)

    return make


@pytest.fixture()
def prose():
    """Made-up prose of a given number of words, the same for the same seed."""

    def write(seed, words, syllables=("ka", "lo", "mi", "ter", "sun", "ba", "ri", "no")):
        chosen = random.Random(seed)
        return " ".join("".join(chosen.choices(syllables, k=chosen.randint(1, 4))) for _ in range(words))

    return write


ODD_TEXTS = [None, "", " \n\t", "one", "Two words", "a b c d e", "ß 漢字 🙂 é", "x" * 70_000, "same words here " * 3000]


@pytest.fixture()
def odd_documents(make_documents):
    """Null, empty, short, very long and repeated texts, and rows without a doc_id."""
    return make_documents([(i, text) for i, text in enumerate(ODD_TEXTS)] + [(90, "one"), (91, None), (None, "one"), (None, None), (3, "one")])
