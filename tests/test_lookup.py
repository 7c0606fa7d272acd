"""Lookup request batching, response parsing and executor-side lookups."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from changefeed.operators.lookup import batch_lookup_requests, lookup_entities, parse_entity_responses
from changefeed.plans.lookups import lookup_request_batches


def _check_batches(rows, ids, size):
    seen = []
    for r in rows:
        group = r.ids.split("|")
        assert group == sorted(group) and len(group) == r.n_ids and 1 <= r.n_ids <= size
        seen += group
    assert sorted(seen) == sorted(ids) and len(seen) == len(set(seen))


def test_topic_ids_packed_in_fifties(spark, sf_mid):
    from changefeed.plans.entities import distinct_entity_ids

    ids = [r.qid for r in distinct_entity_ids(spark, sf_mid).collect()]
    _check_batches(lookup_request_batches(spark, sf_mid).collect(), ids, 50)


def test_hundred_twenty_ids_in_one_bucket(spark):
    ids = [f"Q{i}" for i in range(120)]
    df = spark.createDataFrame([(i,) for i in ids] + [("",), (None,), ("Q1",)], "qid string")
    rows = batch_lookup_requests(df, 50, bucket_expr=F.lit(0)).collect()
    assert sorted(r.n_ids for r in rows) == [20, 50, 50]
    _check_batches(rows, ids, 50)


def make_fake_service():
    """An in-process stand-in for the entity service, with made-up answers.

    Built inside a factory so that it is shipped to the Python workers by value.
    """

    def call(ids, timeout):
        if "Q13" in ids:
            raise TimeoutError("made-up timeout")
        entities = {}
        for q in ids:
            n = int(q[1:])
            if n % 5 == 0:
                entities[q] = {"id": q, "missing": ""}
            elif n % 5 == 1:
                entities[q] = {"id": q, "labels": {}, "descriptions": {}}
            else:
                entities[q] = {"id": q, "labels": {"en": {"language": "en", "value": f"L{n}"}},
                               "descriptions": {"en": {"language": "en", "value": f"D{n}"}}}
        return 200, json.dumps({"entities": entities, "success": 1})

    return call


def test_lookup_entities_with_failures(spark):
    ids = [f"Q{i}" for i in range(1, 121)]
    df = spark.createDataFrame([(i,) for i in ids] + [(i,) for i in ids[:10]] + [("",)], "qid string")
    got = {r.qid: (r.label, r.desc) for r in lookup_entities(df, make_fake_service(), concurrency=4).collect()}
    assert set(got) == set(ids)
    unresolved = {q for q, v in got.items() if v == (None, None)}
    # Only the request holding Q13 failed: its whole group is unresolved, nothing else.
    assert "Q13" in unresolved and len(unresolved) in (20, 50)
    for q, (label, desc) in got.items():
        if q in unresolved:
            continue
        n = int(q[1:])
        assert (label, desc) == (("", "") if n % 5 in (0, 1) else (f"L{n}", f"D{n}"))


def test_error_text_never_becomes_a_label(spark):
    # Responses made up for the test.
    rows = [
        (1, 200, '{"entities": {"Q1": {"labels": {"en": {"value": "one"}}}}}'),
        (2, 429, "Too many requests"),
        (3, 500, '{"entities": {"Q2": {"labels": {"en": {"value": "boom"}}}}}'),
        (4, None, None),
        (5, 200, '{"entities": {"Q3": {"labels": {"en": {"value": "cut'),
        (6, 200, '{"error": "bad"}'),
        (7, 200, '{"entities": {"Q4": {"id": "Q4", "missing": ""}}}'),
    ]
    df = spark.createDataFrame(rows, "request_id long, status int, body string")
    got = sorted(tuple(r) for r in parse_entity_responses(df, keep=["request_id"]).collect())
    assert got == [(1, "Q1", "one", ""), (7, "Q4", "", "")]
