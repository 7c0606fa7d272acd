"""Storing intermediate results where every executor can read them."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from changefeed.sources.tables import shared_dir


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to a new Parquet folder below ``spark.checkpoint.dir`` and read them back.

    Later steps then start from the files: a lost executor costs a read, not a
    recomputation, and a table that is used twice is computed once.
    """
    folder = shared_dir(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def rows_with_text(documents: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each document as one struct `row` of the given columns (default: all), with its `text`.

    A task can then hand whole rows on, whatever their columns are called. The
    text comes once only: within the row if it is there, else beside it.
    """
    row = F.struct(*(documents[name] for name in columns or documents.columns)).alias("row")
    if not columns and isinstance(documents.schema["text"].dataType, StringType):
        return documents.select(row)
    return documents.select(row, documents["text"].cast("string").alias("text"))


def text_of(batch: pa.RecordBatch) -> pa.Array:
    """The texts of a batch of `rows_with_text`."""
    return batch.column(1) if batch.num_columns > 1 else batch.column(0).field("text")
