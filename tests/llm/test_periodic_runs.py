from __future__ import annotations

import random

import pytest

from changefeed.llm.periodic_runs import periodic_runs, run_digests


def _runs(words, repeats=4, least=6):
    """Brute force: follow every distance through the whole text, and keep the smallest for each stretch."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(least, repeats * period):
                    found.setdefault((start, i - start), period)
                start = i - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def _collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def test_runs_equal_brute_force(make_documents):
    chance = random.Random(3)
    texts = []
    for _ in range(300):
        words = []
        while len(words) < 60:
            piece = chance.choices("abc", k=chance.randint(1, 7))
            words += piece * chance.choice([1, 1, 3, 4, 5, 9])
            words = words[: len(words) - chance.randint(0, 2)]
        texts.append(chance.choice([" ", "\n", " \t "]).join(words))
    rows = {row["doc_id"]: row for row in periodic_runs(make_documents(enumerate(texts))).collect()}
    for i, text in enumerate(texts):
        runs = _runs(text.split())
        assert [tuple(run) for run in rows[i]["runs"]] == runs
        assert rows[i]["collapsed"] == _collapsed(text.split(), runs)


def test_long_and_odd_texts(make_documents, odd_documents):
    block = [f"w{i % 997}" for i in range(5000)]
    documents = make_documents([(1, "same " * 300_000), (2, " ".join(block * 5 + ["end"])), (3, " ".join(block * 3))])
    rows = {row["doc_id"]: row for row in periodic_runs(documents).collect()}
    assert [tuple(run) for run in rows[1]["runs"]] == [(0, 300_000, 1)] and rows[1]["collapsed"] == "same"
    assert (0, 25_000, 5000) in [tuple(run) for run in rows[2]["runs"]] and rows[2]["collapsed"].endswith(" end")
    assert all(run["period"] == 997 for run in rows[3]["runs"])
    odd = run_digests(periodic_runs(odd_documents)).collect()
    assert len(odd) == odd_documents.count()
    assert {row["doc_id"] for row in odd if row["n_runs"]} == {8}
    (row,) = [row for row in odd if row["doc_id"] == 8]
    assert (row["start"], row["length"], row["period"], row["exponent_milli"]) == (0, 9000, 3, 3_000_000)
    assert periodic_runs(odd_documents.limit(0)).count() == 0


def test_fewer_than_three_repeats_are_refused(odd_documents):
    with pytest.raises(ValueError):
        periodic_runs(odd_documents, repeats=2)
