"""Approximate jobs within their stated error bounds, checked against exact answers."""

from __future__ import annotations

import math

from changefeed.plans import classifier, sketches
from changefeed.plans.common import PARSED_EVENTS_SQL
from oracle import duck_rows

LAG = "(epoch_us(broker_ts) - \"timestamp\" * 1000000) / 1000000.0"


def _within_rank(value, values, q):
    values = sorted(values)
    n = len(values)
    lo = min(max(math.floor((q - 0.01) * n), 1), n)
    hi = min(max(math.ceil((q + 0.01) * n), 1), n)
    return values[lo - 1] - 1e-9 <= value <= values[hi - 1] + 1e-9


def test_distinct_users_estimates(spark, sf_mid):
    exact = dict(((r[0], r[1]), r[2]) for r in duck_rows(sf_mid, "WITH " + PARSED_EVENTS_SQL + """
        SELECT CAST(event_ts AS DATE), wiki, count(DISTINCT "user") FROM timed GROUP BY ALL"""))
    got = {(r.day, r.wiki): r.users_est for r in sketches.distinct_users_per_wiki_approx(spark, sf_mid).collect()}
    assert set(got) == set(exact)
    close = 0
    for key, n in exact.items():
        est = got[key]
        if n == 0:
            assert est == 0
            close += 1
            continue
        assert abs(est - n) <= 0.10 * n
        close += abs(est - n) <= 0.05 * n
    assert close >= 0.95 * len(exact)


def test_lag_quantiles(spark, sf_mid):
    values = {}
    for wiki, lag in duck_rows(sf_mid, "WITH " + PARSED_EVENTS_SQL + f"\nSELECT wiki, {LAG} FROM timed"):
        values.setdefault(wiki, []).append(lag)
    for r in sketches.ingest_lag_quantiles_approx(spark, sf_mid).collect():
        vals = values[r.wiki]
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _within_rank(v, vals, q)


def test_edit_size_quantiles(spark, sf_mid):
    values = {}
    for typ, change in duck_rows(sf_mid, "WITH " + PARSED_EVENTS_SQL + """
        SELECT "type", struct_extract("length", 'new') - COALESCE(struct_extract("length", 'old'), 0)
        FROM timed WHERE struct_extract("length", 'new') IS NOT NULL"""):
        values.setdefault(typ, []).append(change)
    for r in sketches.edit_size_quantiles_approx(spark, sf_mid).collect():
        vals = values[r.type]
        assert r.n == len(vals)
        for q, v in ((0.01, r.p01), (0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
            assert _within_rank(v, vals, q)


def test_heavy_users(spark, sf_mid):
    exact = dict(duck_rows(sf_mid, "WITH " + PARSED_EVENTS_SQL + """
        SELECT "user", count(*) FROM timed WHERE "user" IS NOT NULL GROUP BY 1"""))
    total = sum(exact.values())
    got = {r.user: r.events_est for r in sketches.top_users_approx(spark, sf_mid).collect()}
    assert len(got) <= 20
    assert {u for u, n in exact.items() if n > 0.05 * total} <= set(got)
    for u, est in got.items():
        assert exact[u] >= 0.005 * total
        assert abs(est - exact[u]) <= 0.001 * total


def _auc(labels, scores):
    pairs = sorted(zip(scores, labels))
    ranks, i = {}, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        for k in range(i, j):
            ranks[k] = (i + j + 1) / 2
        i = j
    pos = sum(1 for _, y in pairs if y)
    neg = len(pairs) - pos
    return (sum(ranks[k] for k, (_, y) in enumerate(pairs) if y) - pos * (pos + 1) / 2) / (pos * neg)


def test_bot_classifier_held_out_auc(spark, sf_mid):
    from pyspark.sql import functions as F

    scored = classifier.bot_account_classifier(spark, sf_mid)
    held = scored.where(classifier.held_out(F.col("user"))).collect()
    assert all(0.0 <= r.p_bot <= 1.0 for r in held)
    labels = [r.label for r in held]
    if any(labels) and not all(labels):
        assert _auc(labels, [r.p_bot for r in held]) >= 0.9
