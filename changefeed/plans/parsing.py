"""Jobs that decode and validate topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changefeed.functions.events import (
    EVENT_COLUMNS,
    EVENT_SCHEMA,
    decode_records,
    is_json_object,
    schema_from_example as derive_schema,
    schema_paths,
)
from changefeed.operators.enrich import with_entity_id
from changefeed.plans.common import PARSED_EVENTS_SQL, parse_records, topic_records
from changefeed.sources.tables import shared_dir


def parse_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic record as typed event columns, with its partition and offset."""
    return parse_records(topic_records(spark, tables_dir)).select(
        "partition", "offset", "message_key", *EVENT_COLUMNS
    )


def extract_entity_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The entity id of every record, from its page URL."""
    parsed = parse_records(topic_records(spark, tables_dir)).select("partition", "offset", "title_url")
    return with_entity_id(parsed)


def _expected_kinds(schema: T.StructType) -> F.Column:
    """Literal map from every field path to its declared kind."""
    pairs = []
    for path, kind, _ in schema_paths(schema):
        pairs += [F.lit(path), F.lit(kind)]
    return F.create_map(*pairs)


def _entry_flags(e, expected: F.Column, number_is_text: bool) -> tuple[F.Column, F.Column, F.Column]:
    """(kind, present, mistyped) of one (path, value) entry; kind is NULL for undeclared paths.

    A value is well typed when it is an object (struct), a number without
    fraction or exponent (bigint), true or false (boolean) or a string; with
    ``number_is_text`` a number also passes where text is declared.
    """
    kind = F.try_element_at(expected, e["key"])
    t = F.schema_of_variant(e["value"])
    number = t.isin("BIGINT", "DOUBLE") | t.startswith("DECIMAL")
    text_ok = ((t == "STRING") | number) if number_is_text else (t == "STRING")
    ok = (
        F.when(kind == "struct", t.startswith("OBJECT"))
        .when(kind == "bigint", t == "BIGINT")
        .when(kind == "boolean", t == "BOOLEAN")
        .otherwise(text_ok)
    )
    present = kind.isNotNull() & ~F.is_variant_null(e["value"])
    return kind, present, present & ~ok


def _any_mistyped(schema: T.StructType, number_is_text: bool) -> F.Column:
    """True when some declared member holds a value of the wrong kind (one pass over the members)."""
    expected = _expected_kinds(schema)
    return F.exists(
        F.map_entries(_members(schema)),
        lambda e: F.coalesce(_entry_flags(e, expected, number_is_text)[2], F.lit(False)),
    )


def _with_doc(decoded: DataFrame) -> DataFrame:
    """Parse each payload once as a VARIANT (``_doc``) and list its top level (``_top``).

    ``_doc`` is NULL for text that is not JSON; ``_top`` is NULL unless the
    document is an object.
    """
    return decoded.withColumn("_doc", F.try_parse_json("json_payload")).withColumn(
        "_top", F.expr("try_variant_get(_doc, '$', 'map<string,variant>')")
    )


def _members(schema: T.StructType) -> F.Column:
    """All members of a record one nesting level deep, as one ``path -> value`` map."""
    maps = ["coalesce(map_filter(_top, (k, v) -> NOT contains(k, '.')), map())"]
    for field in schema.fields:
        if isinstance(field.dataType, T.StructType):
            name = field.name
            maps.append(
                f"coalesce(transform_keys(try_variant_get(_doc, '$.{name}', 'map<string,variant>'), "
                f"(k, v) -> concat('{name}.', k)), map())"
            )
    return F.expr("map_concat(" + ", ".join(maps) + ")")


def schema_from_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each field path of the example-derived schema with how many records hold it.

    ``present`` counts records that are a JSON object with a non-null value at
    the path; ``mistyped`` those whose value there has the wrong JSON kind.
    Each record contributes one row per member it holds; the checks are plain
    column expressions on those rows and the counts are summed per path with
    partial aggregation before the shuffle.
    """
    schema = derive_schema(spark)
    records = _with_doc(decode_records(topic_records(spark, tables_dir)))
    members = records.select(F.explode(_members(schema)).alias("key", "value"))
    kind, present, mistyped = _entry_flags(F.struct("key", "value"), _expected_kinds(schema), number_is_text=False)
    checks = members.select(F.col("key").alias("path"), kind.alias("kind"), present.alias("present"),
                            mistyped.alias("mistyped")).where(F.col("kind").isNotNull())
    stats = checks.groupBy("path").agg(
        F.count(F.when(F.col("present"), 1)).alias("present"),
        F.count(F.when(F.col("mistyped"), 1)).alias("mistyped"),
    )
    paths = spark.createDataFrame(schema_paths(schema), "path STRING, type STRING, position INT")
    return paths.join(stats, "path", "left").select(
        "path", "type", "position",
        F.coalesce("present", F.lit(0)).cast("long").alias("present"),
        F.coalesce("mistyped", F.lit(0)).cast("long").alias("mistyped"),
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL when the record parses cleanly) and ``raw`` text.

    Reasons, first that applies: ``null_value``, ``not_json``, ``not_object``,
    ``bad_field`` (a declared field holds a non-null value of the wrong kind;
    a number where text is declared is accepted, unknown fields are ignored).
    """
    checked = _with_doc(decode_records(records))
    any_bad = _any_mistyped(EVENT_SCHEMA, number_is_text=True)
    is_object = is_json_object(F.col("json_payload"))
    is_value = is_object | F.col("_doc").isNotNull() & (F.json_array_length(F.concat(F.lit("["), "json_payload", F.lit("]"))) == 1)
    reason = (
        F.when(F.col("value").isNull(), "null_value")
        .when(~F.coalesce(is_value, F.lit(False)), "not_json")
        .when(~is_object, "not_object")
        .when(any_bad, "bad_field")
    )
    return checked.withColumn("reason", reason).withColumn("raw", F.col("json_payload")).drop("_doc", "_top")


def malformed_record_quarantine(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Set aside records that do not parse cleanly, with their raw text and the first failing reason.

    Failing records are appended to the quarantine table at
    ``quarantine_path`` (by default a new folder under the shared checkpoint
    directory) and the stored rows are returned.  Silver is unaffected and
    still receives every record.
    """
    checked = validate_records(topic_records(spark, tables_dir))
    failed = checked.where(F.col("reason").isNotNull()).select("partition", "offset", "reason", "raw")
    target = quarantine_path or shared_dir(spark, "quarantine")
    failed.write.mode("append").parquet(target)
    return spark.read.schema("partition INT, offset BIGINT, reason STRING, raw STRING").parquet(target)


def _duck_wrong(path: str, kind: str, number_is_text: bool) -> str:
    jpath = "$" + "".join(f'."{p}"' for p in path.split("."))
    jt = f"json_type(j, '{jpath}')"
    if kind == "struct":
        ok = "('OBJECT')"
    elif kind == "boolean":
        ok = "('BOOLEAN')"
    elif kind == "bigint":
        ok = "('BIGINT', 'UBIGINT')"
    else:
        ok = "('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')" if number_is_text else "('VARCHAR')"
    present = f"({jt} IS NOT NULL AND {jt} <> 'NULL')"
    wrong = f"({jt} NOT IN {ok}"
    if kind == "bigint":
        wrong += f" OR TRY_CAST(json_extract_string(j, '{jpath}') AS BIGINT) IS NULL"
    return present, wrong + ")"


def _schema_stats_sql() -> str:
    parts = []
    for path, kind, pos in schema_paths(EVENT_SCHEMA):
        present, wrong = _duck_wrong(path, kind, number_is_text=False)
        parts.append(
            f"SELECT '{path}' AS path, '{kind}' AS type, {pos} AS position, "
            f"count(*) FILTER (WHERE {present})::BIGINT AS present, "
            f"count(*) FILTER (WHERE {present} AND {wrong})::BIGINT AS mistyped FROM docs"
        )
    return "WITH " + PARSED_EVENTS_SQL + "\n" + "\nUNION ALL\n".join(parts)


def _quarantine_sql() -> str:
    bad = " OR ".join(
        "({0} AND {1})".format(*_duck_wrong(path, kind, number_is_text=True))
        for path, kind, _ in schema_paths(EVENT_SCHEMA)
    )
    return "WITH " + PARSED_EVENTS_SQL + f""",
checked AS (
  SELECT "partition", "offset", payload AS raw,
    CASE WHEN payload IS NULL THEN 'null_value'
         WHEN NOT json_valid(payload) THEN 'not_json'
         WHEN json_type(payload) <> 'OBJECT' THEN 'not_object'
         WHEN {bad} THEN 'bad_field' END AS reason
  FROM docs
)
SELECT "partition", "offset", reason, raw FROM checked WHERE reason IS NOT NULL"""


# DuckDB statements of what the parsing jobs return.
PARSE_CHANGE_EVENTS_SQL = "WITH " + PARSED_EVENTS_SQL + "\nSELECT \"partition\", \"offset\", message_key, " + ", ".join(
    f'"{c}"' for c in EVENT_COLUMNS
) + " FROM events"

EXTRACT_ENTITY_IDS_SQL = "WITH " + PARSED_EVENTS_SQL + """
SELECT "partition", "offset", title_url, qid FROM events"""

SCHEMA_FROM_EXAMPLE_SQL = _schema_stats_sql()

MALFORMED_RECORD_QUARANTINE_SQL = _quarantine_sql()
