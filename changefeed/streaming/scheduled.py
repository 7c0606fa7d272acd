"""The scheduled job as one unit: ingest what is new, refresh gold, report from gold.

Every run works on the same named tables. The checkpoint says which records are new,
and a small table beside gold says which batches of silver gold already counts. A
run therefore reads the new rows and the days that they touch, not all of history,
and a run that was cut short is mended by the next one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.functions.events import event_time
from changefeed.operators.windows import GOLD_COLUMNS, gold_from_events
from changefeed.plans.gold import bot_vs_human, events_over_time, top_wikis
from changefeed.sources.tables import ensure_namespace, overwrite_partitions, scan_table
from changefeed.streaming.ingest import Resolver, ingest_stream

_BATCH = ["stream_id", "batch_id"]
_DAY = dt.timedelta(days=1)
REPORT_COLUMNS = ["report", "window_start_timestamp", "wiki", "is_bot", "total"]


def refresh_gold(spark: SparkSession, silver: str, gold: str, fmt: str = "parquet") -> list[dt.date]:
    """Bring the gold table up to date with the silver table; returns the days whose windows were counted anew.

    Windows are stored by the day they start on. A day is replaced as a whole, from
    its own events and those of the next day (which its last windows reach into), so
    counting a day twice changes nothing. ``<gold>_batches`` lists the batches done.
    """
    done = f"{gold}_batches"
    batches = scan_table(spark, silver).select(*_BATCH).distinct()
    if spark.catalog.tableExists(done):
        batches = batches.join(scan_table(spark, done), _BATCH, "left_anti")
    new = batches.collect()  # one row per micro-batch since the last run
    if not new:
        return []
    fresh = spark.createDataFrame(new, batches.schema)
    times = scan_table(spark, silver).join(F.broadcast(fresh), _BATCH, "left_semi").select(event_time(F.col("timestamp")).alias("t"))
    starts = times.where("t is not null").select(F.explode(F.array(F.to_date("t"), F.to_date(F.col("t") - F.expr("INTERVAL 5 MINUTES")))).alias("day"))
    days = sorted(row["day"] for row in starts.distinct().collect())
    if days:
        read = sorted({*days, *(day + _DAY for day in days if day < dt.date.max)})
        counts = gold_from_events(scan_table(spark, silver).where(F.col("event_day").isin(read))).withColumn("window_day", F.to_date("window_start_timestamp"))
        overwrite_partitions(counts.where(F.col("window_day").isin(days)), gold, ["window_day"], fmt)
    fresh.write.mode("append").format(fmt).saveAsTable(done)
    return days


def dashboard_reports(gold: DataFrame, k: int = 10) -> DataFrame:
    """The three dashboard reports in one table; columns that a report does not group by are NULL."""
    reports = {
        "events_over_time": events_over_time(gold).withColumnRenamed("total_edits", "total"),
        "top_wikis": top_wikis(gold, k).withColumnRenamed("total_edits", "total"),
        "bot_vs_human": bot_vs_human(gold),
    }
    named = [rows.withColumn("report", F.lit(name)) for name, rows in reports.items()]
    return named[0].unionByName(named[1], True).unionByName(named[2], True).select(*REPORT_COLUMNS)


def refresh_dashboard(records: DataFrame, resolver: Resolver, namespace: str, checkpoint: str, fmt: str = "parquet",
                      location: str | None = None, shuffle_partitions: int | None = None) -> DataFrame:
    """One scheduled run over the topic stream ``records``; returns the reports, read from stored gold.

    Silver and gold are the tables ``silver`` and ``gold`` of ``namespace``, which is
    created if absent (at ``location`` if given), in format ``fmt``.
    """
    spark = records.sparkSession
    ensure_namespace(spark, namespace, select=False, location=location)
    silver, gold = f"{namespace}.silver", f"{namespace}.gold"
    ingest_stream(records, resolver, silver, checkpoint, shuffle_partitions=shuffle_partitions, fmt=fmt)
    refresh_gold(spark, silver, gold, fmt)
    return dashboard_reports(scan_table(spark, gold).select(*GOLD_COLUMNS))
