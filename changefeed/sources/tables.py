"""Reading input tables and writing the silver and gold tables.

Tables are Parquet folders, optionally registered in the session catalog
under a namespace.  Appends match columns by name and let a table gain
columns; per-batch writes overwrite only their own partition, so a replayed
micro-batch replaces its rows instead of duplicating them.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from changefeed.settings import with_settings


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def scan_table(spark: SparkSession, table: str, schema: StructType | str | None = None, fmt: str = "parquet") -> DataFrame:
    """Read a whole catalog table by name, or a folder when given a path.

    With ``schema`` a folder's files are not opened to infer one; columns that
    older files lack read as NULL.
    """
    if "/" not in table:
        spark.catalog.refreshTable(table)
        return spark.read.table(table)
    reader = spark.read.format(fmt)
    return (reader.schema(schema) if schema else reader).load(table)


def ensure_namespace(spark: SparkSession, name: str, select: bool = True, location: str | None = None) -> None:
    """Create the tables' namespace if absent, at ``location`` if given, and (by default) make it current."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{name}`" + (f" LOCATION '{location}'" if location else ""))
    if select:
        spark.catalog.setCurrentDatabase(name)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint directory named by the session.

    Streaming checkpoints, written tables and lineage cuts must live on storage
    every executor can reach, so the root comes from ``spark.checkpoint.dir``
    (or the SparkContext's checkpoint directory).  Only a single-machine
    ``local`` session without one gets a fresh temporary folder; on a cluster
    a missing setting is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return sc.getCheckpointDir()


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint directory."""
    root = checkpoint_root(spark)
    name = "-".join(parts + (uuid.uuid4().hex[:12],))
    return f"{root.rstrip('/')}/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists, checked through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def align_to(df: DataFrame, columns: list[str], types: dict[str, str]) -> DataFrame:
    """Select ``columns`` by name, adding missing ones as typed NULLs."""
    have = set(df.columns)
    return df.select(
        *[F.col(c) if c in have else F.lit(None).cast(types[c]).alias(c) for c in columns]
    )


def append_to_catalog_table(spark: SparkSession, df: DataFrame, table: str, path: str) -> None:
    """Append ``df`` to catalog table ``table`` (created at ``path`` if absent).

    Columns match by name.  When ``df`` brings columns the table lacks, the
    table first gains them with ``ALTER TABLE ... ADD COLUMNS``; columns the
    table has but ``df`` lacks are written as NULL.
    """
    try:
        existing = spark.table(table).schema
    except AnalysisException:
        df.write.option("path", path).format("parquet").saveAsTable(table)
        return
    have = {f.name for f in existing.fields}
    extra = [f for f in df.schema.fields if f.name not in have]
    if extra:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in extra)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")
    target = spark.table(table).schema
    aligned = align_to(df, [f.name for f in target.fields], {f.name: f.dataType.simpleString() for f in target.fields})
    aligned.write.mode("append").format("parquet").saveAsTable(table)


def append_silver(spark: SparkSession, df: DataFrame, table: str, path: str) -> None:
    """Append enriched events to the silver table by column name, letting it gain columns."""
    append_to_catalog_table(spark, df, table, path)


PARTITION_OVERWRITE = "spark.sql.sources.partitionOverwriteMode"
#: A task keeps up to this many partitions' files open at once, and sorts only the rows of further partitions.
OPEN_FILES = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def overwrite_partitions(df: DataFrame, target: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Write ``df`` replacing only the partitions it contains (idempotent per key).

    ``target`` is a folder, or the name of a catalog table, which is created in
    format ``fmt`` if absent. A table gets its columns by name. Rows go to their
    partitions' files as they come, so a task need not hold and sort all of its rows.
    """
    spark = df.sparkSession
    if "/" in target:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).format(fmt)
        with_settings(spark, OPEN_FILES, lambda: writer.save(target))
        return
    if not spark.catalog.tableExists(target):
        df.limit(0).write.mode("ignore").partitionBy(*partition_by).format(fmt).saveAsTable(target)
    columns = spark.table(target).columns
    with_settings(spark, OPEN_FILES | {PARTITION_OVERWRITE: "dynamic"}, lambda: df.select(*columns).write.mode("overwrite").insertInto(target))


def write_gold(df: DataFrame, table: str, mode: str = "overwrite", fmt: str = "parquet") -> None:
    """Store window counts as a catalog table, or in a folder when given a path.

    Replaces what is there unless ``mode="append"``.
    """
    writer = df.write.mode(mode).format(fmt)
    if "/" in table:
        writer.save(table)
    else:
        writer.saveAsTable(table)


def publish_records(df: DataFrame, fmt: str = "kafka", options: dict[str, str] | None = None, path: str | None = None) -> None:
    """Write ``key``/``value`` rows as keyed records to a topic (or a folder).

    With ``fmt="kafka"`` the caller supplies every connection option
    (``kafka.bootstrap.servers``, ``topic``, security settings).  Any other
    format writes the records to ``path``.
    """
    records = df.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    writer = records.write.options(**(options or {}))
    if fmt == "kafka":
        writer.format("kafka").save()
    else:
        writer.mode("append").format(fmt).save(path)
