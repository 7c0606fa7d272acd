"""Entity lookups: pack ids into requests, call the service, parse the answers.

The live job resolves each distinct id of a micro-batch through an HTTP
entity service, fifty ids per request.  Here that is three relational steps
that can each be checked on their own:

* ``batch_lookup_requests`` packs distinct ids into groups of at most fifty;
* ``fetch_responses`` sends one request per group from the executors;
* ``parse_entity_responses`` turns response bodies into ``qid, label, desc``.

``lookup_entities`` chains them and returns one row per requested id.  A
failed request (timeout, error status, bad body) never fails the job and is
never retried: its ids come back with NULL label and description, which is
distinct from "" (entity found, but without text in the language).
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changefeed.functions.events import is_json_object
from changefeed.sources.tables import checkpoint_root

ENTITIES_DDL = (
    "entities MAP<STRING, STRUCT<labels: MAP<STRING, STRUCT<value: STRING>>, "
    "descriptions: MAP<STRING, STRUCT<value: STRING>>>>"
)
RESPONSE_DDL = "ids STRING, status INT, body STRING, elapsed_ms INT"

# A transport takes the requested ids and a timeout in seconds and returns
# (HTTP status, response text); it raises on timeouts and connection errors.
# Columns of the request that ``fetch_responses`` is told to hand on follow.
# It runs on the executors, so like any UDF it must be importable there or
# defined as a closure (closures are shipped by value).
Transport = Callable[..., tuple[int, str]]


def batch_lookup_requests(ids: DataFrame, size: int = 50, buckets: int | None = None,
                          bucket_expr=None) -> DataFrame:
    """Pack distinct ``qid`` values into requests of at most ``size`` ids.

    Ids are hashed into buckets and numbered within their bucket, so no window
    ever spans all ids.  ``buckets`` defaults to one per 100,000 ids.  Output:
    ``ids`` (sorted, joined by '|') and ``n_ids``.
    """
    distinct = ids.select("qid").where(F.col("qid").isNotNull() & (F.col("qid") != "")).distinct()
    if buckets is None:
        buckets = max(1, -(-distinct.count() // 100_000))
    bucket = bucket_expr if bucket_expr is not None else F.pmod(F.xxhash64("qid"), F.lit(buckets))
    numbered = distinct.withColumn("_bucket", bucket).withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy("qid"))
    )
    grouped = numbered.groupBy("_bucket", F.floor((F.col("_rn") - 1) / size).alias("_group")).agg(
        F.sort_array(F.collect_list("qid")).alias("_ids")
    )
    return grouped.select(F.array_join("_ids", "|").alias("ids"), F.size("_ids").cast("int").alias("n_ids"))


def has_entities_object(body):
    """True when ``body`` is one JSON object whose ``entities`` member is an object."""
    doc = F.when(is_json_object(body), F.try_parse_json(body))
    kind = F.schema_of_variant(F.try_variant_get(doc, "$.entities", "variant"))
    return F.coalesce(kind.startswith("OBJECT"), F.lit(False))


def parse_entity_responses(responses: DataFrame, language: str = "en", keep: list[str] | None = None) -> DataFrame:
    """One ``qid, label, desc`` row per entity in each usable response.

    Usable: status 200 and a body that is a JSON object holding an
    ``entities`` object.  A missing text in ``language`` gives "" (also for
    entities marked missing); unusable responses give no rows, so an error
    text can never become a label.
    """
    keep = keep or []
    usable = responses.where((F.col("status") == 200) & has_entities_object(F.col("body")))
    parsed = usable.select(*keep, F.from_json("body", ENTITIES_DDL).getField("entities").alias("_entities"))
    exploded = parsed.select(*keep, F.explode("_entities").alias("qid", "_entity"))
    def text(part: str):
        found = F.try_element_at(F.col("_entity").getField(part), F.lit(language)).getField("value")
        return F.coalesce(found, F.lit(""))

    return exploded.select(*keep, "qid", text("labels").alias("label"), text("descriptions").alias("desc"))


def _fetch_partition(transport: Transport, timeout: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            statuses, bodies, elapsed = [], [], []
            for ids, *given in batch.itertuples(index=False, name=None):
                start = time.monotonic()
                try:
                    status, body = transport(ids.split("|"), timeout, *given)
                except Exception:
                    status, body = None, None
                statuses.append(status)
                bodies.append(body)
                elapsed.append(int((time.monotonic() - start) * 1000))
            yield pd.DataFrame({
                "ids": batch["ids"],
                "status": pd.array(statuses, dtype="Int32"),
                "body": pd.Series(bodies, dtype="object"),
                "elapsed_ms": pd.array(elapsed, dtype="Int32"),
            })
    return run


def fetch_responses(requests: DataFrame, transport: Transport, timeout: float = 10.0,
                    concurrency: int | None = None, given: Sequence[str] = ()) -> DataFrame:
    """Send one request per row of ``ids`` from the executors, without retries.

    The transport also gets the values of the request's columns named in ``given``.

    ``concurrency`` is how many tasks call the service at once, by default as
    many as the cluster runs in parallel.  The result
    should be stored (or checkpointed) before reuse: a recomputed task would
    call the service again.
    """
    requests = requests.repartition(concurrency or requests.sparkSession.sparkContext.defaultParallelism)
    return requests.select("ids", *given).mapInPandas(_fetch_partition(transport, timeout), RESPONSE_DDL)


def lookup_entities(ids: DataFrame, transport: Transport, batch_size: int = 50, timeout: float = 10.0,
                    language: str = "en", concurrency: int | None = None, materialize: bool = True,
                    recordings: DataFrame | None = None) -> DataFrame:
    """Resolve distinct ids; one ``qid, label, desc`` row per id, NULLs when unresolved.

    With ``recordings`` (``qid, label, desc``), each request carries the answer that
    these give, for a transport such as ``recorded_transport``.

    With ``materialize`` the raw responses are checkpointed to the shared
    checkpoint directory as soon as they arrive, so a lost executor or a
    second action never calls the service again; the distinct ids are stored too.
    """
    distinct = ids.select("qid").where(F.col("qid").isNotNull() & (F.col("qid") != "")).distinct()
    if materialize:
        checkpoint_root(ids.sparkSession)
        distinct = distinct.checkpoint(eager=True)
    requests = batch_lookup_requests(distinct, batch_size)
    given = ["status", "body"] if recordings is not None else []
    if recordings is not None:
        requests = recorded_answers(requests, recordings, language)
    responses = fetch_responses(requests, transport, timeout, concurrency, given)
    if materialize:
        responses = responses.checkpoint(eager=True)
    answers = parse_entity_responses(responses, language)
    resolved = answers.groupBy("qid").agg(F.first("label").alias("label"), F.first("desc").alias("desc"))
    return distinct.join(resolved, "qid", "left")


def recorded_answers(requests: DataFrame, recorded: DataFrame, language: str = "en") -> DataFrame:
    """Lookup requests with the answer that the entity service would give, from recorded entities.

    ``recorded`` has one ``qid, label, desc`` row per known entity.  Each request
    gets status 200 and a JSON body with those of its ids that are known.
    """
    def texts(part: str):
        return F.map_from_entries(F.array(F.struct(F.lit(language), F.struct(F.lit(language).alias("language"), F.col(part).alias("value")))))

    entity = F.struct(F.col("qid").alias("id"), texts("label").alias("labels"), texts("desc").alias("descriptions"))
    asked = requests.select("ids", F.explode(F.split("ids", r"\|")).alias("qid"))
    known = recorded.where(F.col("label").isNotNull()).select("qid", "label", "desc")
    answers = asked.join(known, "qid").groupBy("ids").agg(F.map_from_entries(F.collect_list(F.struct("qid", entity))).alias("entities"))
    body = F.to_json(F.struct(F.coalesce("entities", F.create_map().cast(answers.schema["entities"].dataType)).alias("entities"), F.lit(1).alias("success")))
    return requests.select("ids").join(answers, "ids", "left").select("ids", F.lit(200).alias("status"), body.alias("body"))


def recorded_transport(ids: list[str], timeout: float, status: int | None, body: str | None) -> tuple[int, str]:
    """Answer a request from its recording, in place of the service; one without a status timed out."""
    if pd.isna(status):
        raise TimeoutError(f"no answer within {timeout} s for {len(ids)} ids")
    return int(status), body


def http_transport(endpoint: str, user_agent: str, language: str = "en") -> Transport:
    """A transport for a MediaWiki-style ``wbgetentities`` endpoint.

    The endpoint and User-Agent come from the caller; nothing is assumed.
    """
    import urllib.error
    import urllib.parse
    import urllib.request

    def call(ids: list[str], timeout: float) -> tuple[int, str]:
        query = urllib.parse.urlencode({
            "action": "wbgetentities", "ids": "|".join(ids), "props": "labels|descriptions",
            "languages": language, "format": "json",
        })
        req = urllib.request.Request(f"{endpoint}?{query}", headers={"User-Agent": user_agent})
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")

    return call
