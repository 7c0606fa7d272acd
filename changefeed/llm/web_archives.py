"""Web archives: writing captures as WARC records, and putting captures together again.

An archive is a stream of records. A capture consists of a response (or a
revisit, if its payload was archived before), the request that fetched it and
metadata about it, and the records name each other as concurrent. Reading joins
them into one nested row per capture.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.llm.tables import stored
from changefeed.sources.tables import read_table, shared_dir

#: Payloads from this size on are archived once; later captures refer to them.
REVISIT_BYTES = 1000
#: Stands between the header and the content of a record, and ends the record.
_GAP = "\r\n\r\n"
_RECORD = "type string, record_id string, concurrent_to array<string>, refers_to string, uri string, fields map<string,string>, http_head string, payload binary, payload_bytes long, payload_digest string"


def write_captures(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html") -> None:
    """Archive every page as a response or revisit with its request and metadata records.

    Of pages with equal payloads of at least 1000 bytes, the one with the largest
    `key` becomes the response and the others refer to it. A null payload counts
    as empty. `key` has to name a page: it is kept in the metadata record, and
    record ids are derived from it. Writes gzip-compressed files to a new folder.
    """
    body = F.coalesce(F.col(payload).cast("string"), F.lit(""))
    rows = pages.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(url), F.lit("")).alias("url"), body.alias("body"))
    rows = rows.withColumn("digest", F.sha1(F.col("body").cast("binary"))).withColumn("size", F.octet_length("body"))
    large = rows.where(F.col("size") >= REVISIT_BYTES).groupBy("digest").agg(F.max("key").alias("first_key"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(large, "digest", "left").withColumn("again", F.coalesce(F.expr(f"size >= {REVISIT_BYTES} and key != first_key"), F.lit(False)))

    own, first = _record_id("response", "key"), _record_id("response", "first_key")
    target = F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", ""))
    digest = F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest")
    head = F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8")
    response = _record("response", own, [target, digest], "application/http; msgtype=response", F.concat(head, F.lit(_GAP), "body"))
    revisit = _record("revisit", own, [target, digest, F.concat(F.lit("WARC-Refers-To: "), first)], "application/http; msgtype=response", F.concat(head, F.lit(_GAP)))
    concurrent = F.concat(F.lit("WARC-Concurrent-To: "), own)
    path = F.coalesce(F.nullif(F.regexp_replace("url", r"^[a-z]+://[^/]*|[\s]", ""), F.lit("")), F.lit("/"))
    host = F.regexp_extract("url", r"^[a-z]+://([^/\s]*)", 1)
    asked = F.concat(F.lit("GET "), path, F.lit(" HTTP/1.1\r\nHost: "), host, F.lit(_GAP))
    request = _record("request", _record_id("request", "key"), [target, concurrent], "application/http; msgtype=request", asked)
    about = F.concat(F.lit("capture-key: "), F.col("key").cast("string"), F.lit("\r\n"))
    metadata = _record("metadata", _record_id("metadata", "key"), [target, concurrent], "application/warc-fields", about)
    records = F.array(request, F.when(F.col("again"), revisit).otherwise(response), metadata)
    rows.select(F.explode(records).alias("value")).write.option("lineSep", _GAP).option("compression", "gzip").text(folder)


def _record_id(kind: str, key: str):
    digits = F.md5(F.concat(F.lit(f"{kind} "), F.col(key).cast("string")).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digits, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _record(kind: str, record_id, fields: list, content_type: str, content):
    lines = [F.lit(f"WARC/1.1\r\nWARC-Type: {kind}"), F.concat(F.lit("WARC-Record-ID: "), record_id), *fields]
    date = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    lines += [F.concat(F.lit("WARC-Date: "), date), F.lit(f"Content-Type: {content_type}"), F.concat(F.lit("Content-Length: "), F.octet_length(content).cast("string"))]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit(_GAP), content)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of gzip-compressed WARC files.

    Files are streamed, so a task holds one record at a time however long the
    file is. HTTP content is split into `http_head` and `payload`; size and SHA-1
    digest (lower-case hex) are those of the payload as read. A record that is
    cut off at the end of its file is left out.
    """
    chunks = spark.read.option("lineSep", _GAP).text(folder).select("value", F.col("_metadata.file_path").alias("file")).select(F.col("value").cast("binary"), "file")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(name, _ARROW[name]) for name in _ARROW])
        stream, current = _RecordStream(), None
        for batch in batches:
            found, size = [], 0
            for chunk, file in zip(*batch.columns, strict=True):
                if (name := file.as_py()) != current:
                    stream, current = _RecordStream(), name
                for record in stream.feed(chunk.as_py() + _GAP.encode()):
                    found.append(record)
                    size += len(record["payload"])
                if size > 1 << 24:
                    yield pa.RecordBatch.from_pylist(found, schema)
                    found, size = [], 0
            yield pa.RecordBatch.from_pylist(found, schema)

    return chunks.mapInArrow(parse, _RECORD)


_ARROW = {
    "type": pa.string(), "record_id": pa.string(), "concurrent_to": pa.list_(pa.string()), "refers_to": pa.string(), "uri": pa.string(),
    "fields": pa.map_(pa.string(), pa.string()), "http_head": pa.string(), "payload": pa.binary(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
}


class _RecordStream:
    """Cuts a stream of bytes into records by their stated lengths."""

    def __init__(self):
        self.parts, self.size, self.head, self.needed = [], 0, None, 0

    def feed(self, data: bytes) -> Iterator[dict]:
        self.parts.append(data)
        self.size += len(data)
        while self.size and self.size >= self.needed:
            data = b"".join(self.parts)
            if self.head is None:
                data = data.lstrip(b"\r\n")
                head, gap, rest = data.partition(_GAP.encode())
                self.parts, self.size = [data], len(data)
                if not gap:
                    return
                self.head = [tuple(part.strip() for part in line.partition(":")[::2]) for line in head.decode("utf-8", "replace").split("\r\n")[1:]]
                self.needed = int(next((value for name, value in self.head if name.lower() == "content-length"), 0))
                self.parts, self.size = [rest], len(rest)
            else:
                yield _parsed(self.head, data[: self.needed])
                self.parts, self.size = [data[self.needed :]], len(data) - self.needed
                self.head, self.needed = None, 0


def _parsed(head: list[tuple[str, str]], content: bytes) -> dict:
    named = {name.lower(): value for name, value in head}
    http, payload = None, content
    if named.get("content-type", "").startswith("application/http"):
        start, _, payload = content.partition(_GAP.encode())
        http = start.decode("utf-8", "replace")
    return {
        "type": named.get("warc-type"), "record_id": named.get("warc-record-id"), "concurrent_to": [value for name, value in head if name.lower() == "warc-concurrent-to"],
        "refers_to": named.get("warc-refers-to"), "uri": named.get("warc-target-uri"), "fields": list(named.items()), "http_head": http, "payload": payload,
        "payload_bytes": len(payload), "payload_digest": hashlib.sha1(payload).hexdigest(),
    }


def assemble_captures(records: DataFrame) -> DataFrame:
    """Join the records of each capture into one row: `capture_id`, `response`, `request` and `metadata`.

    The response (or revisit) gives the capture its id. Other records belong to
    it if either names the other as concurrent. Records without a response form
    rows of their own with a null `response`; of records that occur twice, one is
    used.
    """
    answers = F.col("type").isin("response", "revisit")
    leads = records.where(answers).select(F.explode(F.array_union(F.array("record_id"), "concurrent_to")).alias("name"), F.col("record_id").alias("capture_id"))
    others = records.where(~answers).select("record_id", F.explode(F.array_union(F.array("record_id"), "concurrent_to")).alias("name"))
    owners = others.join(leads, "name").groupBy("record_id").agg(F.min("capture_id").alias("capture_id"))
    rest = records.where(~answers).join(owners, "record_id", "left").withColumn("capture_id", F.coalesce("capture_id", "record_id"))
    parts = records.where(answers).withColumn("capture_id", F.col("record_id")).unionByName(rest)
    record = F.struct(*(name for name in records.columns if name != "type"), "type")
    return parts.groupBy("capture_id").agg(
        F.first(F.when(answers, record), ignorenulls=True).alias("response"),
        F.first(F.when(F.col("type") == "request", record), ignorenulls=True).alias("request"),
        F.first(F.when(F.col("type") == "metadata", record), ignorenulls=True).alias("metadata"),
    )


def archived_page_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and describe each capture's payload.

    A revisit has no payload of its own; size and digest are those of the
    response that it refers to.
    """
    folder = shared_dir(spark, "captures")
    write_captures(read_table(spark, tables_dir, "pages"), folder)
    captures = assemble_captures(read_records(spark, folder)).select(
        F.regexp_extract(F.col("metadata.payload").cast("string"), r"capture-key: (-?\d+)", 1).cast("long").alias("page_id"), "capture_id",
        *(F.col(f"response.{name}") for name in ("type", "refers_to", "payload_bytes", "payload_digest")),
    )
    captures = stored(captures, "capture-index")
    first = captures.where("type = 'response'").select(F.col("capture_id").alias("refers_to"), F.struct(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest").alias("first"))
    again = captures.where("type = 'revisit'").select("page_id", "refers_to").join(first, "refers_to", "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    responses = captures.where("type = 'response'").select("page_id", "payload_bytes", "payload_digest", F.lit("response"), F.lit(None).cast("long"))
    return responses.toDF(*columns).union(again.select("page_id", "first.payload_bytes", "first.payload_digest", F.lit("revisit"), "first.refers_to"))
