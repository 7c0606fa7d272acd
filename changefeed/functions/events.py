"""The change-event schema and the column expressions that parse records.

A topic record carries ``key`` (the relay's send time as text) and ``value``
(one change event as JSON).  Parsing is permissive: no record is ever
dropped, a malformed payload gives NULL in every event field, and a single
mistyped field becomes NULL while its siblings survive.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A representative change event.  Only the field names, nesting and JSON
# value kinds matter: the schema is derived from it once.
EXAMPLE_EVENT = """
{
  "$schema": "/feed/change/1.0.0",
  "meta": {"uri": "", "request_id": "", "id": "", "dt": "", "domain": "",
           "stream": "", "topic": "", "partition": 0, "offset": 0},
  "id": 0,
  "type": "edit",
  "namespace": 0,
  "title": "",
  "title_url": "",
  "comment": "",
  "parsedcomment": "",
  "timestamp": 0,
  "user": "",
  "bot": false,
  "minor": false,
  "patrolled": false,
  "length": {"old": 0, "new": 0},
  "revision": {"old": 0, "new": 0},
  "log_id": 0,
  "log_type": "",
  "log_action": "",
  "log_action_comment": "",
  "log_params": {"action": "", "actions": "", "filter": "", "log": 0},
  "notify_url": "",
  "server_url": "",
  "server_name": "",
  "server_script_path": "",
  "wiki": ""
}
"""

def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in fields])


_S, _L, _B = T.StringType(), T.LongType(), T.BooleanType()
_OLD_NEW = _struct(("new", _L), ("old", _L))

# The schema that ``schema_of_json`` derives from EXAMPLE_EVENT (fields sorted
# by name at every level), usable before a session exists;
# ``schema_from_example`` re-derives it.
EVENT_SCHEMA: T.StructType = _struct(
    ("$schema", _S), ("bot", _B), ("comment", _S), ("id", _L), ("length", _OLD_NEW),
    ("log_action", _S), ("log_action_comment", _S), ("log_id", _L),
    ("log_params", _struct(("action", _S), ("actions", _S), ("filter", _S), ("log", _L))),
    ("log_type", _S),
    ("meta", _struct(("domain", _S), ("dt", _S), ("id", _S), ("offset", _L), ("partition", _L),
                     ("request_id", _S), ("stream", _S), ("topic", _S), ("uri", _S))),
    ("minor", _B), ("namespace", _L), ("notify_url", _S), ("parsedcomment", _S), ("patrolled", _B),
    ("revision", _OLD_NEW), ("server_name", _S), ("server_script_path", _S), ("server_url", _S),
    ("timestamp", _L), ("title", _S), ("title_url", _S), ("type", _S), ("user", _S), ("wiki", _S),
)

# Event columns in output order: the JSON field "$schema" is exposed as
# column "schema" so that SQL needs no quoting.
EVENT_COLUMNS = ["schema" if f.name == "$schema" else f.name for f in EVENT_SCHEMA.fields]

CORRUPT_COLUMN = "_corrupt_record"

# Default entity-id pattern: an unanchored Q-number anywhere in the URL.
ENTITY_ID_PATTERN = r"Q[0-9]+"


def schema_from_example(spark: SparkSession, example: str = EXAMPLE_EVENT) -> T.StructType:
    """Derive a nested schema from one example JSON document (resolved once)."""
    ddl = spark.range(1).select(F.schema_of_json(F.lit(example))).first()[0]
    return T._parse_datatype_string(ddl)


def schema_paths(schema: T.StructType, prefix: str = "") -> list[tuple[str, str, int]]:
    """Every field path of ``schema`` as (path, type name, position in parent)."""
    out: list[tuple[str, str, int]] = []
    for pos, field in enumerate(sorted(schema.fields, key=lambda f: f.name), start=1):
        path = f"{prefix}{field.name}"
        if isinstance(field.dataType, T.StructType):
            out.append((path, "struct", pos))
            out.extend(schema_paths(field.dataType, path + "."))
        else:
            out.append((path, field.dataType.simpleString(), pos))
    return out


def decode_records(df: DataFrame, key_col: str = "key", value_col: str = "value") -> DataFrame:
    """Cast topic key and value bytes to ``message_key`` and ``json_payload`` text."""
    return df.withColumn("message_key", F.col(key_col).cast("string")).withColumn(
        "json_payload", F.col(value_col).cast("string")
    )


#: Reader options that accept standard JSON only.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _is_single_value(text: Column) -> Column:
    """True when ``text`` holds one JSON value, with nothing behind it."""
    return F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1


def is_json_object(text: Column) -> Column:
    """True when ``text`` is one well-formed JSON object, false otherwise (never NULL)."""
    members = F.from_json(text, "map<string,string>", STRICT_JSON)
    return F.coalesce(F.json_object_keys(text).isNotNull() & members.isNotNull() & _is_single_value(text), F.lit(False))


def _is_suspect(value: Column) -> Column:
    """True when a text field's value reads like an object, an array or a boolean (never NULL)."""
    return F.coalesce(value.startswith("{") | value.startswith("[") | value.isin("true", "false"), F.lit(False))


def _text_or_null(value: Column, text: Column, name: str) -> Column:
    """A text field's value, NULL where the JSON holds an object, an array or a boolean.

    Only values that read like one are looked up again with their JSON type;
    a missing value is not, since most events lack several fields.
    """
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(text), f"$['{name}']", "variant"))
    return F.when(~_is_suspect(value) | (kind == "STRING"), value)


def _mistyped_texts(event: Column, text: Column, names: list[str]) -> Column:
    """Names of the text fields for which the JSON holds an object, an array or a boolean.

    Records without a suspect value skip the search, which would parse them once more.
    """
    values = {name: event.getField(name) for name in names}
    removed = [F.when(value.isNotNull() & _text_or_null(value, text, name).isNull(), F.lit(name)) for name, value in values.items()]
    some = reduce(or_, map(_is_suspect, values.values()), F.lit(False))
    return F.when(some, F.array_compact(F.array(*removed))).otherwise(F.array().cast("array<string>"))


def _with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(CORRUPT_COLUMN, T.StringType())])


def parsed_event(text: Column, schema: T.StructType = EVENT_SCHEMA) -> Column:
    """Parse JSON text into the event struct, permissively (for single-field use).

    ``from_json`` keeps the fields it could read from a truncated document, so
    rows that the parser flags as corrupt are checked once more as a whole:
    only a well-formed object keeps its partial (per-field) result.  To lift
    many fields, use ``parse_events``, which parses each record only once.
    """
    parsed = F.from_json(text, _with_corrupt(schema), STRICT_JSON | {"columnNameOfCorruptRecord": CORRUPT_COLUMN})
    keep = (parsed.getField(CORRUPT_COLUMN).isNull() & _is_single_value(text)) | is_json_object(text)
    return F.when(keep, parsed.dropFields(CORRUPT_COLUMN))


def event_fields(struct_col: str = "event") -> list[Column]:
    """The 26 event fields lifted out of the parsed struct, ``$schema`` renamed."""
    return [
        F.col(struct_col).getField(f.name).alias(name)
        for f, name in zip(EVENT_SCHEMA.fields, EVENT_COLUMNS)
    ]


def _event_value(field: T.StructField) -> Column:
    keep = F.col("_ok")
    if isinstance(field.dataType, T.StringType):
        keep &= ~F.array_contains("_mistyped", field.name)
    return F.when(keep, F.col("_event").getField(field.name))


def parse_events(df: DataFrame, payload_col: str = "json_payload", keep: list[str] | None = None,
                 corrupt_col: str | None = None, fields: list[str] | None = None) -> DataFrame:
    """Parse a JSON text column into the event columns (or those in ``fields``), never dropping a row.

    ``keep`` lists input columns to carry in front of the event fields.  The
    parse runs in its own projection and the validity gate in the next, so
    each record is tokenized once (plus a whole-document check only for the
    few records the parser flags); lifting the fields never re-parses.  With
    ``corrupt_col`` the raw text of every record that did not parse cleanly
    (bad JSON or a mistyped field) is kept in that column, NULL otherwise.
    """
    keep = keep or []
    text = F.col(payload_col)
    wanted = [(field, name) for field, name in zip(EVENT_SCHEMA.fields, EVENT_COLUMNS) if fields is None or name in fields]
    parsed = F.from_json(text, _with_corrupt(T.StructType([field for field, _ in wanted])), STRICT_JSON | {"columnNameOfCorruptRecord": CORRUPT_COLUMN})
    stage = df.select(*keep, parsed.alias("_event"), text.alias("_text"))
    clean = F.col("_event").getField(CORRUPT_COLUMN).isNull()
    ok = (clean & _is_single_value(F.col("_text"))) | is_json_object(F.col("_text"))
    # The fields' own expressions stay short, since Java does not compile the method of a long projection.
    texts = [field.name for field, _ in wanted if isinstance(field.dataType, T.StringType)]
    mistyped = _mistyped_texts(F.col("_event"), F.col("_text"), texts)
    gated = stage.select(*keep, "_event", "_text", ok.alias("_ok"), mistyped.alias("_mistyped"))
    extra = []
    if corrupt_col:
        bad = ~F.coalesce("_ok", F.lit(False)) | F.col("_event").isNull() | F.col("_event").getField(CORRUPT_COLUMN).isNotNull()
        extra = [F.when(bad & F.col("_text").isNotNull(), F.col("_text")).alias(corrupt_col)]
    return gated.select(
        *keep,
        *[_event_value(field).alias(name) for field, name in wanted],
        *extra,
    )


def flatten_event(df: DataFrame, struct_col: str = "event") -> DataFrame:
    """Lift a parsed event struct one level (inner structs stay), keeping ``message_key``."""
    keep = ["message_key"] if "message_key" in df.columns else []
    return df.select(*keep, *event_fields(struct_col))


def extract_entity_id(url: Column, pattern: str = ENTITY_ID_PATTERN) -> Column:
    """First match of ``pattern`` in ``url``; "" when none, NULL for a NULL url."""
    return F.regexp_extract(url, pattern, 0)


def is_valid_time(epoch_seconds: Column) -> Column:
    """Whether epoch seconds lie within the years 1 to 9999 (times given in microseconds do not)."""
    return epoch_seconds.between(-62135596800, 253402300799)


def valid_seconds(epoch_seconds: Column) -> Column:
    """Epoch seconds within the years 1 to 9999, NULL for others."""
    return F.when(is_valid_time(epoch_seconds), epoch_seconds)


def event_time(epoch_seconds: Column) -> Column:
    """Event time from epoch seconds (independent of the session time zone), NULL outside the years 1 to 9999."""
    return F.timestamp_seconds(valid_seconds(epoch_seconds))


def bot_flag(bot: Column) -> Column:
    """``is_bot``: the bot flag with a missing flag counted as human."""
    return F.coalesce(bot, F.lit(False))


def record_key(ts: Column) -> Column:
    """Record key: a timestamp as ISO-8601 text with six fraction digits."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def strip_escaped_newlines(text: Column) -> Column:
    """Delete every two-character backslash-n sequence (literal, left to right)."""
    return F.replace(text, F.lit("\\n"), F.lit(""))


_H16 = "[0-9A-Fa-f]{1,4}"
_IPV4_PART = r"((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){3}(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


def _ipv6_pattern() -> str:
    """RFC 4291 text forms: full, compressed with '::', and IPv4-suffixed."""
    h = _H16
    ls32 = f"({h}:{h}|{_IPV4_PART})"
    forms = [
        f"({h}:){{6}}{ls32}",
        f"::({h}:){{5}}{ls32}",
        f"({h})?::({h}:){{4}}{ls32}",
        f"(({h}:){{0,1}}{h})?::({h}:){{3}}{ls32}",
        f"(({h}:){{0,2}}{h})?::({h}:){{2}}{ls32}",
        f"(({h}:){{0,3}}{h})?::{h}:{ls32}",
        f"(({h}:){{0,4}}{h})?::{ls32}",
        f"(({h}:){{0,5}}{h})?::{h}",
        f"(({h}:){{0,6}}{h})?::",
    ]
    return "^(" + "|".join(forms) + ")$"


IPV6_PATTERN = _ipv6_pattern()
# IPv4 in dotted-decimal form, each part 0 to 255 without sign.
IPV4_PATTERN = f"^{_IPV4_PART}$"


def is_ip_address(user: Column) -> Column:
    """True when a user name is an IPv4 or IPv6 address (an unregistered editor)."""
    return user.rlike(IPV4_PATTERN) | user.rlike(IPV6_PATTERN)
