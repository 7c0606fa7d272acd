from __future__ import annotations

import random
from itertools import combinations

import numpy as np
from xxhash import xxh64_intdigest

from changefeed.llm import fingerprint_covering
from changefeed.llm.fingerprint_covering import BITS, covering_masks, links_within, near_fingerprints


def _fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(BITS) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _components(values):
    found = {i: i for i in values}
    links = [(a, b) for a, b in combinations(values, 2) if (values[a] ^ values[b]).bit_count() <= 4]
    for _ in values:
        before = dict(found)
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
        if found == before:
            return found
    return found


def test_groups_equal_brute_force(make_documents, prose):
    texts = {}
    for group in range(25):
        words = prose(group, 40 + 20 * group).split()
        for copy in range(5):
            changed = list(words)
            changed[(copy * 7) % len(words)] = f"New{copy}"
            texts[len(texts)] = "\n ".join(changed if copy else words)
    texts |= {500: "", 501: None, 502: "One", 503: "ONE", 504: "a b c"}
    rows = near_fingerprints(make_documents(texts.items())).collect()
    values = {i: _fingerprint(text) for i, text in texts.items()}
    assert {row["doc_id"]: row["fingerprint"] for row in rows} == {i: f"{value:016x}" for i, value in values.items()}
    assert {row["doc_id"]: row["component_id"] for row in rows} == _components(values)


def test_every_pair_within_the_radius_shares_a_key():
    chance = random.Random(1)
    masks = covering_masks(4, list(range(BITS)))
    assert len(masks) == 31 and all(mask.bit_count() >= 32 for mask in masks)
    for _ in range(20_000):
        difference = sum(1 << bit for bit in chance.sample(range(BITS), 4))
        assert any(not difference & mask for mask in masks)


def test_crowded_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(fingerprint_covering, "CROWDED", 3)
    chance = random.Random(2)
    centres = [chance.getrandbits(BITS) for _ in range(6)]
    values = {i: chance.choice(centres) ^ sum(1 << bit for bit in chance.sample(range(BITS), chance.randint(0, 5))) for i in range(150)}
    prints = np.unique(np.array(list(values.values()), dtype=np.uint64).view(np.int64)).tolist()
    links = links_within(spark.createDataFrame([(x,) for x in prints], "print long"), 4).collect()
    by_print = dict(enumerate(np.array(prints, dtype=np.int64).view(np.uint64).tolist()))
    place = {value: i for i, value in enumerate(prints)}
    assert all((by_print[place[a]] ^ by_print[place[b]]).bit_count() <= 4 for a, b in links)
    found = {i: i for i in by_print}
    for _ in by_print:
        for a, b in links:
            found[place[a]] = found[place[b]] = min(found[place[a]], found[place[b]])
    assert found == _components(by_print)


def test_odd_rows(odd_documents):
    rows = near_fingerprints(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert {row["component_id"] for row in rows if row["fingerprint"] == "0" * 16} == {0}
    assert near_fingerprints(odd_documents.limit(0)).count() == 0
