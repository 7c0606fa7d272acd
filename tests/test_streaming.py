"""Streaming building blocks on small, invented inputs."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from changefeed.operators.windows import GOLD_COLUMNS
from changefeed.streaming import ingest, state, upsert, windows
from changefeed.sources.topic import TOPIC_RECORD_DDL


def _records(spark, seconds, start_offset=0):
    """Topic records made up for the test: one edit per event time."""
    rows = [
        (None, json.dumps({"timestamp": s, "wiki": "w", "type": "edit", "bot": False,
                           "meta": {"id": f"m{s}"}, "title_url": f"https://x/wiki/Q{s % 7}"}).encode(),
         "t", 0, start_offset + i, None, 0)
        for i, s in enumerate(seconds)
    ]
    return spark.createDataFrame(rows, TOPIC_RECORD_DDL)


def _drop(spark, scratch, name, seconds, start_offset=0):
    stage = f"{scratch}/stage/{name}"
    _records(spark, seconds, start_offset).coalesce(1).write.parquet(stage)
    # Move the single data file into the stream folder, as a new arrival.
    part = next(p for p in os.listdir(stage) if p.endswith(".parquet"))
    os.replace(f"{stage}/{part}", f"{scratch}/src/{name}.parquet")


def test_late_data_over_three_runs(spark, scratch):
    src, sink, ck = f"{scratch}/src", f"{scratch}/sink", f"{scratch}/ck"
    os.makedirs(src)

    def run():
        stream = spark.readStream.schema(TOPIC_RECORD_DDL).parquet(src)
        windows.run_watermarked_counts(stream, sink, ck).awaitTermination()
        return sorted((int(r.window_start_timestamp.timestamp()), r.event_count) for r in spark.read.parquet(sink).collect())

    _drop(spark, scratch, "b1", [1200, 3000])
    assert run() == [(960, 1), (1080, 1), (1200, 1)]
    _drop(spark, scratch, "b2", [1210, 2390, 2500], 2)
    assert run() == [(960, 1), (1080, 1), (1200, 1)]
    _drop(spark, scratch, "b3", [9000], 5)
    assert run() == [(960, 1), (1080, 1), (1200, 1), (2160, 1), (2280, 2), (2400, 1), (2760, 1), (2880, 1), (3000, 1)]


def test_replayed_batch_replaces_its_rows(spark, scratch):
    from changefeed.plans.silver import parsed_with_ids

    entities = spark.createDataFrame([("Q1", "one", "")], "qid string, label string, desc string")
    write = ingest.silver_batch_writer(f"{scratch}/silver", ingest.snapshot_resolver(entities), "s1")
    first = parsed_with_ids(_records(spark, [60, 61, 62]))
    second = parsed_with_ids(_records(spark, [120], 3))
    write(first, 0)
    write(second, 1)
    write(first, 0)
    write(parsed_with_ids(_records(spark, [])), 2)
    rows = ingest.read_silver(spark, f"{scratch}/silver").collect()
    assert sorted(r.timestamp for r in rows) == [60, 61, 62, 120]
    assert {r.qid: r.label for r in rows}["Q1"] == "one"


def test_batch_without_ids_gets_null_labels(spark, scratch):
    from changefeed.plans.silver import parsed_with_ids

    entities = spark.createDataFrame([], "qid string, label string, desc string")
    batch = parsed_with_ids(_records(spark, [70])).withColumn("qid", F.lit(""))
    out = ingest.enrich_batch(batch, ingest.snapshot_resolver(entities))
    assert [(r.label, r.desc) for r in out.collect()] == [(None, None)]


def test_stored_dimension_is_worked_out_once(spark):
    entities = spark.range(1).select(F.lit("Q1").alias("qid"), F.current_timestamp().cast("string").alias("label"), F.lit("").alias("desc"))
    resolve = ingest.snapshot_resolver(entities)
    ids = spark.createDataFrame([("Q1",)], "qid string")
    assert resolve(ids).collect() == resolve(ids).collect()


def test_upsert_skips_a_merged_batch(spark, scratch):
    from changefeed.operators.windows import gold_from_events
    from changefeed.plans.common import parse_records

    gold = f"{scratch}/gold"
    a = parse_records(_records(spark, [100, 200, 86400 * 3]), [])
    b = parse_records(_records(spark, [150, 86400 * 3 + 5], 3), [])
    assert upsert.merge_batch(spark, gold, a, 0)
    assert upsert.merge_batch(spark, gold, b, 1)
    assert not upsert.merge_batch(spark, gold, a, 0)
    want = gold_from_events(a.unionByName(b)).select(*GOLD_COLUMNS)
    assert sorted(upsert.read_gold(spark, gold).collect()) == sorted(want.collect())


def test_dedup_and_totals_survive_restart(spark, scratch):
    src = f"{scratch}/src"
    os.makedirs(src)
    _drop(spark, scratch, "b1", [10, 20, 20])
    dedup_sink, dedup_ck = f"{scratch}/d", f"{scratch}/dck"
    totals, totals_ck = f"{scratch}/t", f"{scratch}/tck"

    def run():
        stream = spark.readStream.schema(TOPIC_RECORD_DDL).parquet(src)
        state.run_dedup(stream, dedup_sink, dedup_ck).awaitTermination()
        stream = spark.readStream.schema(TOPIC_RECORD_DDL).parquet(src)
        state.run_wiki_totals(stream, totals, totals_ck).awaitTermination()

    run()
    _drop(spark, scratch, "b2", [20, 30], 3)
    run()
    ids = sorted(r.meta_id for r in spark.read.parquet(dedup_sink).collect())
    assert ids == ["m10", "m20", "m30"]
    assert [tuple(r) for r in spark.read.parquet(totals).collect()] == [("w", 5)]


def test_upsert_replay_after_lost_ledger_entry(spark, scratch):
    """A batch whose partitions were rewritten but whose ledger entry was lost is not merged twice."""
    import shutil

    from changefeed.operators.windows import gold_from_events
    from changefeed.plans.common import parse_records

    gold = f"{scratch}/gold"
    a = parse_records(_records(spark, [100, 86400 * 2]), [])
    b = parse_records(_records(spark, [160, 86400 * 5], 2), [])
    upsert.merge_batch(spark, gold, a, 0)
    upsert.merge_batch(spark, gold, b, 1)
    shutil.rmtree(f"{scratch}/gold/_merged_batches")  # made-up crash: the ledger never got written
    assert upsert.merge_batch(spark, gold, b, 1)
    want = gold_from_events(a.unionByName(b)).select(*GOLD_COLUMNS)
    assert sorted(upsert.read_gold(spark, gold).collect()) == sorted(want.collect())


def test_ingest_with_live_lookups(spark, scratch):
    from changefeed.operators.lookup import lookup_entities
    from test_lookup import make_fake_service

    os.makedirs(f"{scratch}/src")
    _drop(spark, scratch, "b1", [14, 15, 16, 21])
    service = make_fake_service()

    def resolver(ids):
        return lookup_entities(ids, service)

    query = ingest.ingest_stream(
        spark.readStream.schema(TOPIC_RECORD_DDL).parquet(f"{scratch}/src"),
        resolver, f"{scratch}/silver", f"{scratch}/ck", looked_up=True,
    )
    query.awaitTermination()
    got = {(r.timestamp, r.qid, r.label) for r in ingest.read_silver(spark, f"{scratch}/silver").collect()}
    # Ids are Q<t mod 7>: Q0 is "missing" (""), Q1 has no English text (""), Q2 is labelled.
    assert got == {(14, "Q0", ""), (15, "Q1", ""), (16, "Q2", "L2"), (21, "Q0", "")}


def test_upsert_in_any_order_and_from_new_streams(spark, scratch):
    """Batches out of order, an empty first one, and a second stream that starts at 0 all count once."""
    from changefeed.operators.windows import gold_from_events
    from changefeed.plans.common import parse_records

    gold = f"{scratch}/gold"
    empty, a, b, c = (parse_records(_records(spark, seconds), []) for seconds in ([], [100], [130, 86400], [160]))
    assert upsert.merge_batch(spark, gold, empty, 0)
    assert upsert.merge_batch(spark, gold, c, 2)
    assert upsert.merge_batch(spark, gold, a, 1)
    assert upsert.merge_batch(spark, gold, b, 0, stream_id="restarted")
    assert not upsert.merge_batch(spark, gold, b, 0, stream_id="restarted")
    want = gold_from_events(a.unionByName(b).unionByName(c)).select(*GOLD_COLUMNS)
    assert sorted(upsert.read_gold(spark, gold).collect()) == sorted(want.collect())


def test_closed_sessions_of_a_stream(spark, scratch):
    # Accounts, times and wikis are made up for the test; 1800 seconds apart is still one session.
    changes = [("u", 1000, "a"), ("u", 2800, "b"), ("u", 2800, "b"), ("u", 4601, "a"), ("v", 1000, None), (None, 1500, "a"), ("w", 50000, "a")]
    rows = [(None, json.dumps({"user": user, "timestamp": at, "wiki": wiki}).encode(), "t", 0, i, None, 0)
            for i, (user, at, wiki) in enumerate(changes)]
    spark.createDataFrame(rows, TOPIC_RECORD_DDL).repartition(3).write.parquet(f"{scratch}/src")
    stream = spark.readStream.schema(TOPIC_RECORD_DDL).parquet(f"{scratch}/src")
    state.run_user_sessions(stream, f"{scratch}/sink", f"{scratch}/ck")
    closed = spark.read.parquet(f"{scratch}/sink").select("user", F.unix_seconds("session_start"), F.unix_seconds("session_end"), "events", "wikis")
    assert sorted(map(tuple, closed.collect())) == [("u", 1000, 2800, 3, 2), ("u", 4601, 4601, 1, 1), ("v", 1000, 1000, 1, 0)]
