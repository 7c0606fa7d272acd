"""Laws that hold for any input, checked on generated events."""

from __future__ import annotations

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from changefeed.operators.enrich import enrich_events, with_entity_id
from changefeed.operators.windows import gold_from_events, window_counts
from changefeed.functions.events import parse_events

# Generated change events: small time range, few wikis, optional fields missing.
EVENTS = st.lists(
    st.fixed_dictionaries(
        {
            "timestamp": st.one_of(st.none(), st.integers(0, 3_600)),
            "wiki": st.one_of(st.none(), st.sampled_from(["a", "b", "c"])),
            "bot": st.one_of(st.none(), st.booleans()),
            "type": st.sampled_from(["edit", "new", "log"]),
            "title_url": st.one_of(st.none(), st.sampled_from(["https://x/wiki/Q1", "https://x/wiki/Q22", "P31", "FAQ2"])),
        }
    ),
    min_size=0,
    max_size=40,
)

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, events):
    rows = [(json.dumps(e),) for e in events] + [("not json",)]
    return parse_events(spark.createDataFrame(rows, "json_payload string"))


@SETTINGS
@given(events=EVENTS)
def test_gold_total_is_sum_of_window_memberships(spark, events):
    gold = gold_from_events(_frame(spark, events))
    total = sum(r.event_count for r in gold.collect())
    expected = sum(3 if e["timestamp"] % 120 < 60 else 2 for e in events if e["timestamp"] is not None)
    assert total == expected


@SETTINGS
@given(events=EVENTS, parts=st.integers(1, 7))
def test_gold_does_not_depend_on_partitioning(spark, events, parts):
    df = _frame(spark, events)
    one = sorted(map(tuple, gold_from_events(df.coalesce(1)).collect()), key=repr)
    many = sorted(map(tuple, gold_from_events(df.repartition(parts)).collect()), key=repr)
    assert one == many


@SETTINGS
@given(events=EVENTS)
def test_enrichment_preserves_rows(spark, events):
    df = with_entity_id(_frame(spark, events))
    dim = spark.createDataFrame([("Q1", "one", "d1"), ("Q2", "", "")], "qid string, label string, desc string")
    enriched = enrich_events(df, dim).collect()
    assert len(enriched) == len(events) + 1
    for r in enriched:
        if r.qid in ("Q1", "Q2"):
            assert r.label is not None
        else:
            assert r.label is None and r.desc is None


@SETTINGS
@given(counts=st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.integers(0, 50), st.integers(1, 9)),
                       max_size=120),
       k=st.integers(1, 6))
def test_two_phase_top_k_equals_a_plain_sort(spark, counts, k):
    from changefeed.operators.ranking import top_k_per_group

    rows = {}
    for group, item, n in counts:
        rows[(group, f"t{item}")] = rows.get((group, f"t{item}"), 0) + n
    df = spark.createDataFrame([(g, t, n) for (g, t), n in rows.items()], "g string, t string, n long")
    got = sorted(tuple(r) for r in top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("t").asc()], k,
                                                    spread_by="t", spreads=4).select("g", "rank", "t", "n").collect())
    want = []
    for g in sorted({g for g, _ in rows}):
        ranked = sorted(((t, n) for (gg, t), n in rows.items() if gg == g), key=lambda x: (-x[1], x[0]))[:k]
        want += [(g, i + 1, t, n) for i, (t, n) in enumerate(ranked)]
    assert got == sorted(want)


@SETTINGS
@given(events=st.lists(st.tuples(st.sampled_from(["u", "v"]), st.integers(0, 20_000), st.sampled_from(["a", "b", None])),
                       min_size=1, max_size=60),
       bucket=st.sampled_from([300, 1000, 3600]))
def test_bucketed_sessions_equal_one_ordered_pass(spark, events, bucket):
    from changefeed.operators.sessions import sessionize

    df = spark.createDataFrame(events, "user string, timestamp long, wiki string")
    got = sorted(tuple(r) for r in sessionize(df, bucket_seconds=bucket).collect())
    expected = []
    for user in sorted({u for u, _, _ in events}):
        times = sorted(((t, w) for u, t, w in events if u == user), key=lambda x: x[0])
        session = [times[0]]
        for t, w in times[1:]:
            if t - session[-1][0] > 1800:
                expected.append((user, session[0][0], session[-1][0], len(session), len({x for _, x in session if x})))
                session = []
            session.append((t, w))
        expected.append((user, session[0][0], session[-1][0], len(session), len({x for _, x in session if x})))
    assert got == sorted(expected)


@pytest.mark.parametrize(("size", "slide"), [("5 minutes", "2 minutes"), ("90 seconds", "40 seconds"), ("1 hour", "7 minutes"), ("10 minutes", "10 minutes")])
def test_windows_from_spans_equal_direct_counts(spark, size, slide):
    events = spark.range(-300, 700).selectExpr("timestamp_micros(if(id % 50 = 0, null, id * 7300001)) as event_timestamp", "if(id % 3 = 0, null, id % 2) as wiki")
    direct = events.groupBy(F.window("event_timestamp", size, slide), "wiki").count()
    found = window_counts(events, size, slide, keys=["wiki"])
    assert found.dtypes == direct.dtypes
    assert found.exceptAll(direct).isEmpty() and direct.exceptAll(found).isEmpty()
