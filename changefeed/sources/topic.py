"""Topic records as a batch or a stream.

A topic record has ``key, value`` bytes plus broker metadata (``topic``,
``partition``, ``offset``, ``timestamp``, ``timestampType``).  On a cluster the
stream comes from Kafka; any file format that yields the same columns (for
example Parquet folders of captured records) works the same way offline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TOPIC_RECORD_DDL = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)


def read_event_stream(
    spark: SparkSession,
    fmt: str = "kafka",
    options: dict[str, str] | None = None,
    path: str | None = None,
    schema: str = TOPIC_RECORD_DDL,
) -> DataFrame:
    """Subscribe to the change topic as a stream, from the earliest offset.

    For Kafka pass ``subscribe`` and the broker/security options; the source
    starts at ``earliest`` unless told otherwise.  For a file source, ``path``
    names the folder and the record schema is declared, never inferred.
    """
    opts = dict(options or {})
    reader = spark.readStream.format(fmt)
    if fmt == "kafka":
        opts.setdefault("startingOffsets", "earliest")
    else:
        reader = reader.schema(schema)
    reader = reader.options(**opts)
    return reader.load(path) if path else reader.load()
