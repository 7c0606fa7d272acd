"""SSE frame assembly against a straightforward line-by-line framer."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest

from changefeed.sources.sse import read_sse_frames


def frame_by_hand(lines):
    """Line-by-line framer over (capture_id, line_no, received_at, line) tuples."""
    out = []
    by_capture = {}
    for c, n, t, text in lines:
        by_capture.setdefault(c, []).append((n, t, text))
    for c, rows in by_capture.items():
        run = []
        for n, t, text in sorted(rows):
            if text.endswith("\r"):
                text = text[:-1]
            if text == "":
                content = [(m, x) for m, x in run if not x.startswith(":")]
                if run and content:
                    events = [x[6:].strip() for _, x in content if x.startswith("event:")]
                    datas = [x[5:].strip() for _, x in content if x.startswith("data:")]
                    out.append((c, run[0][0], n, events[0] if events else None,
                                "\n".join(datas) if datas else None, t))
                run = []
            else:
                run.append((n, text))
    return sorted(out, key=lambda r: (r[0], r[1]))


def _invented_capture():
    """A capture made up for the test, with every framing oddity."""
    texts = [
        ":ok", "",
        "event: message", "id: 1", 'data: {"a": 1}', "",
        "event: error", "data: {}", "",
        "data:{\"no\": \"space\"}", "", "",
        "event: message\r", "data: part one\r", "data:  part two  \r", "\r",
        ": heartbeat", "data:", "",
        "event:  canary ", "", "id: 9",
        "event: message", "data: cut",
    ]
    base = dt.datetime(2026, 3, 6, 5, 0, 0)
    return [(7, i + 1, base + dt.timedelta(seconds=i), t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("chunk_lines", [1, 3, 100_000])
def test_invented_capture(spark, chunk_lines):
    lines = _invented_capture()
    df = spark.createDataFrame(lines, "capture_id long, line_no long, received_at timestamp, line string")
    got = sorted(tuple(r) for r in read_sse_frames(df, chunk_lines).collect())
    assert got == frame_by_hand(lines)
    two_lines = [r for r in got if r[3] == "message" and r[4] and "\n" in r[4]]
    assert two_lines and two_lines[0][4] == "part one\npart two"


def test_real_capture_with_small_chunks(spark, sf_small):
    table = pq.read_table(f"{sf_small}/sse_lines.parquet").to_pylist()
    lines = [(r["capture_id"], r["line_no"], r["received_at"].replace(tzinfo=None), r["line"]) for r in table]
    df = spark.read.parquet(f"{sf_small}/sse_lines.parquet")
    got = sorted(tuple(r) for r in read_sse_frames(df, chunk_lines=7).collect())
    assert got == frame_by_hand(lines)


def test_ten_minute_bound_is_inclusive(spark):
    from changefeed.operators.capture import bound_capture

    base = dt.datetime(2026, 3, 6, 5, 0, 0)
    # Lines and frames made up for the test; the capture starts at its first line.
    lines = spark.createDataFrame([(1, 1, base, ":ok")], "capture_id long, line_no long, received_at timestamp, line string")
    frames = spark.createDataFrame(
        [(1, 2, base + dt.timedelta(seconds=600)), (1, 6, base + dt.timedelta(seconds=600, microseconds=1))],
        "capture_id long, frame_start_line long, arrived_at timestamp",
    )
    assert [r.frame_start_line for r in bound_capture(frames, lines).collect()] == [2]


def test_message_filter(spark):
    from changefeed.operators.capture import keep_messages

    frames = spark.createDataFrame(
        [(1, "message", "{}"), (2, None, "{}"), (3, "Message", "{}"), (4, "message", ""), (5, "message", None),
         (6, "error", "{}"), (7, "canary", "{}")],
        "frame_start_line long, event string, data string",
    )
    assert sorted(r.frame_start_line for r in keep_messages(frames).collect()) == [1, 2]
