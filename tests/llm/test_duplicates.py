from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from itertools import combinations

import numpy as np

from changefeed.llm.components import connected_components
from changefeed.llm.exact_duplicates import exact_duplicates, keep_last_of_equal_texts
from changefeed.llm.near_duplicates import keep_one_of_each_group, linked_groups, near_duplicates, short_text_keys


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _components(texts):
    """Brute force: compare all pairs and spread the smallest id until nothing changes."""
    sets = {i: _shingles(text) for i, text in texts.items()}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    found = {i: i for i in sets}
    for _ in sets:
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    return {i: (len(sets[i]), found[i]) for i in sets}


def test_near_duplicates_equal_brute_force(make_documents, prose):
    texts = {}
    for group in range(12):
        words = prose(group, 60 + 10 * group).split()
        for copy in range(6):
            changed = list(words)
            for at in range(0, copy * len(words) // 60):
                changed[(7 + 13 * at * (copy + 1)) % len(words)] = f"new{copy}"
            texts[len(texts)] = " ".join(changed)
    texts |= {200: "One two three", 201: "one TWO three", 202: "one two", 203: "", 204: None}
    got = {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in near_duplicates(make_documents(texts.items())).collect()}
    assert got == _components(texts)


def test_no_link_between_short_texts_is_lost():
    """Texts of 8 to 14 words and their copies without the last word always share a candidate key."""
    chance = np.random.default_rng(8)
    for size in range(4, 11):
        for _ in range(500):
            long = np.unique(chance.integers(0, 2**63, size, dtype=np.uint64))
            assert set(short_text_keys(long).tolist()) & set(short_text_keys(np.delete(long, chance.integers(size))).tolist())
    assert not len(short_text_keys(long[:2])) and not len(short_text_keys(np.arange(100, dtype=np.uint64)))


def test_blocks_of_a_large_group_are_compared_with_each_other(make_documents, prose, monkeypatch):
    base = prose(1, 100).split()
    texts = {i: " ".join([*base[: 99 - i % 3], f"end{i}"]) for i in range(40)}
    monkeypatch.setattr("changefeed.llm.near_duplicates.BLOCK_SHINGLES", 500)
    assert {row["component_id"] for row in near_duplicates(make_documents(texts.items())).collect()} == {0}


def test_near_duplicates_of_odd_rows(odd_documents):
    rows = near_duplicates(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert all(row["kept"] and row["component_id"] is None for row in rows if row["doc_id"] is None)
    assert {row["component_id"] for row in rows if row["doc_id"] in (3, 90)} == {3}
    kept = keep_one_of_each_group(odd_documents)
    assert kept.columns == odd_documents.columns
    assert 90 not in {row["doc_id"] for row in kept.collect()}
    assert near_duplicates(odd_documents.limit(0)).count() == 0


def test_linked_groups_follow_chains():
    sets = [np.arange(i, i + 20, dtype=np.uint64) for i in (0, 2, 4, 50)]
    assert linked_groups(sets, np.array([3, 2, 1, 0]), 75).tolist() == [2, 2, 2, 3]


def test_components_of_a_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 5)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 150)}


def test_exact_duplicates_equal_a_plain_grouping(make_documents):
    texts = [None, "", "Abc", "aBC", "abc ", "Äb", "äb", "one"] + ["HOT text"] * 300 + [f"alone {i}" for i in range(500)]
    documents = make_documents(enumerate(texts))
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[re.sub("[A-Z]", lambda m: m[0].lower(), text or "")].append(i)
    want = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids}
    assert {tuple(row) for row in exact_duplicates(documents).collect()} == want
    assert sorted(row["doc_id"] for row in keep_last_of_equal_texts(documents).collect()) == sorted(map(max, groups.values()))


def test_one_row_of_equal_texts_stays_without_ids(odd_documents):
    kept = keep_last_of_equal_texts(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(row["doc_id"] for row in kept.collect()) == [2, 4, 5, 6, 7, 8, 90, 91]
    assert exact_duplicates(odd_documents.limit(0)).count() == 0


def test_copies_of_a_frequent_text_are_matched_by_id_too(make_documents):
    """Whole rows are spread by hash and doc_id, and no Python step takes in columns other than the text."""
    documents = make_documents([(i, "HOT text") for i in range(50)] + [(50, "alone")])
    kept = keep_last_of_equal_texts(documents)
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert "last_id" in plan and "MapInArrow" not in plan
    assert sorted(row["doc_id"] for row in kept.collect()) == [49, 50]
