from __future__ import annotations

import hashlib
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from changefeed.llm.hilbert_shards import hilbert_index, hilbert_shards
from changefeed.llm.web_archives import assemble_captures, read_records, write_captures


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 3), (3, 2), (4, 1)])
def test_the_curve_visits_every_cell_in_single_steps(spark, dimensions, bits):
    levels = [F.expr(f"cast((id >> {i * bits}) & {2**bits - 1} as int)") for i in range(dimensions)]
    path = sorted(map(tuple, spark.range(2 ** (dimensions * bits)).select(hilbert_index(levels, bits), *levels).collect()))
    assert [cell[0] for cell in path] == list(range(len(path)))
    assert all(sum(abs(a - b) for a, b in zip(one[1:], two[1:], strict=True)) == 1 for one, two in pairwise(path))


def test_shards_are_even_and_gapless(odd_documents, make_documents):
    documents = odd_documents.union(make_documents((1000 + i, "hot") for i in range(200)))
    slots = {}
    for row in hilbert_shards(documents, shards=7).collect():
        slots.setdefault(row["shard"], []).append(row["slot"])
    sizes = [len(x) for x in slots.values()]
    assert sum(sizes) == documents.count() and max(sizes) - min(sizes) <= 1
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert hilbert_shards(documents.limit(0)).count() == 0


def test_a_filter_on_any_dimension_skips_most_shards(spark):
    """Made-up metadata: one language with most rows, even sources, and sizes of all kinds."""
    documents = spark.range(12_000).selectExpr(
        "id as doc_id", "repeat('x', cast(pmod(hash(id, 3), 5000) as int)) as text",
        "case when pmod(hash(id), 10) < 7 then 'en' when pmod(hash(id), 10) = 7 then 'de' when pmod(hash(id), 10) = 8 then 'es' else 'fr' end as lang",
        "concat('source-', pmod(hash(id, 2), 8)) as source",
    )
    rows = documents.join(hilbert_shards(documents).select("doc_id", "shard", "size"), "doc_id")
    for condition in ("lang = 'es'", "lang = 'fr'", "source = 'source-3'", "size between 1000 and 1300"):
        assert rows.where(condition).select("shard").distinct().count() <= 12, condition
    with pytest.raises(ValueError):
        hilbert_shards(documents, bits=11)


def test_archives_give_back_every_payload(spark, scratch):
    """Pages made up to look like archive records, with gaps, line ends and copies."""
    tricky = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    bodies = [None, "", tricky, "\r\n", "x\r\n\r\n", "ä" * 600, "ä" * 600, "ä" * 600, "small", "small", tricky * 50]
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", body) for i, body in enumerate(bodies)], "page_id long, url string, html string")
    write_captures(pages, f"{scratch}/archive")
    captures = assemble_captures(read_records(spark, f"{scratch}/archive")).collect()
    assert len(captures) == len(bodies)
    for capture in captures:
        key = int(bytes(capture["metadata"]["payload"]).split(b":")[1])
        again = key in (5, 6)
        assert capture["response"]["type"] == ("revisit" if again else "response")
        assert capture["request"]["http_head"].startswith(f"GET /{key} HTTP/1.1")
        if not again:
            payload = (bodies[key] or "").encode()
            assert bytes(capture["response"]["payload"]) == payload and capture["response"]["payload_digest"] == hashlib.sha1(payload).hexdigest()
