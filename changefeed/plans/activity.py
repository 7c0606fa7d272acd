"""Activity analytics over parsed change events.

Each job reads and parses the topic by default; pass ``events`` (for example
``plans.common.silver_events(spark, path)``) to run it over stored silver,
which reads only the columns the job needs and parses nothing.

Every job here reads the topic, parses it and aggregates.  The aggregations
are keyed on small domains (wiki, day, type) or pre-aggregate before any
per-key step, so a wiki or account that holds a third of all events never
lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.functions.events import IPV4_PATTERN, IPV6_PATTERN, is_ip_address
from changefeed.operators.ranking import top_k_per_group
from changefeed.operators.sessions import sessionize
from changefeed.plans.common import PARSED_EVENTS_SQL, timed_events, topic_events, with_event_timestamp

def _day():
    return F.to_date("event_timestamp").alias("day")


def _events(spark: SparkSession, tables_dir: str | None, events: DataFrame | None = None, fields: list[str] | None = None) -> DataFrame:
    """Parsed events with an event time: given ones (e.g. from silver) or the topic's, of which only ``fields`` are parsed."""
    if events is not None:
        return with_event_timestamp(events)
    return timed_events(spark, tables_dir, [], fields and ["timestamp", *fields])


def top_pages_per_wiki(spark: SparkSession, tables_dir: str | None, k: int = 5, events: DataFrame | None = None) -> DataFrame:
    """The ``k`` most active titles of each wiki, ranked by events then title."""
    counts = (
        _events(spark, tables_dir, events, ["wiki", "title"]).where(F.col("title").isNotNull())
        .groupBy("wiki", "title").agg(F.count(F.lit(1)).alias("events"))
    )
    ranked = top_k_per_group(counts, ["wiki"], [F.col("events").desc(), F.col("title").asc()], k, spread_by="title")
    return ranked.select("wiki", "rank", "title", "events")


def user_activity_summary(spark: SparkSession, tables_dir: str | None, events: DataFrame | None = None) -> DataFrame:
    """Per account: events, distinct wikis, first and last event, bot-flagged events."""
    return (
        _events(spark, tables_dir, events, ["user", "wiki", "bot"]).where(F.col("user").isNotNull())
        .groupBy("user").agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("wiki").alias("wikis"),
            F.min("event_timestamp").alias("first_event"),
            F.max("event_timestamp").alias("last_event"),
            F.count(F.when(F.col("bot"), 1)).alias("bot_events"),
        )
    )


def cross_wiki_users(spark: SparkSession, tables_dir: str | None, events: DataFrame | None = None) -> DataFrame:
    """Accounts active on two or more wikis, with the sorted wiki list."""
    per_user = (
        _events(spark, tables_dir, events, ["user", "wiki"]).where(F.col("user").isNotNull())
        .groupBy("user").agg(
            F.sort_array(F.collect_set("wiki")).alias("wiki_list"),
            F.count(F.lit(1)).alias("events"),
        )
    )
    return per_user.where(F.size("wiki_list") >= 2).select(
        "user", F.size("wiki_list").cast("long").alias("wikis"), "wiki_list", "events"
    )


def namespace_breakdown(spark: SparkSession, tables_dir: str | None, events: DataFrame | None = None) -> DataFrame:
    """Events, edits and page creations per wiki and namespace."""
    return _events(spark, tables_dir, events, ["wiki", "namespace", "type"]).groupBy("wiki", "namespace").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("type") == "edit", 1)).alias("edits"),
        F.count(F.when(F.col("type") == "new", 1)).alias("new_pages"),
    )


def log_action_counts(spark: SparkSession, tables_dir: str | None, events: DataFrame | None = None) -> DataFrame:
    """Log events per log type and action, and how many accounts made them."""
    return (
        _events(spark, tables_dir, events, ["type", "log_type", "log_action", "user"]).where(F.col("type") == "log")
        .groupBy("log_type", "log_action").agg(
            F.count(F.lit(1)).alias("events"), F.count_distinct("user").alias("users")
        )
    )


def new_pages_per_day(spark: SparkSession, tables_dir: str | None, events: DataFrame | None = None) -> DataFrame:
    """Daily page creations per wiki and distinct titles created."""
    return (
        _events(spark, tables_dir, events, ["type", "wiki", "title"]).where(F.col("type") == "new")
        .groupBy(_day(), "wiki").agg(
            F.count(F.lit(1)).alias("events"), F.count_distinct("title").alias("titles")
        )
    )


def edit_stats_by_wiki(spark: SparkSession, tables_dir: str | None, events: DataFrame | None = None) -> DataFrame:
    """Bytes added and removed by edits and creations, minor and patrolled shares."""
    events = _events(spark, tables_dir, events).where(F.col("type").isin("edit", "new"))
    change = F.when(
        F.col("length.new").isNotNull(), F.col("length.new") - F.coalesce(F.col("length.old"), F.lit(0))
    )
    return events.groupBy("wiki").agg(
        F.count(F.lit(1)).alias("edits"),
        F.coalesce(F.sum(F.when(change > 0, change)), F.lit(0)).cast("long").alias("bytes_added"),
        F.coalesce(F.sum(F.when(change < 0, -change)), F.lit(0)).cast("long").alias("bytes_removed"),
        F.avg(F.col("minor").cast("double")).alias("minor_share"),
        F.avg(F.col("patrolled").cast("double")).alias("patrolled_share"),
    )


def user_sessions(spark: SparkSession, tables_dir: str | None, gap_seconds: int = 1800,
                  events: DataFrame | None = None) -> DataFrame:
    """Split each account's activity into sessions broken by gaps over ``gap_seconds``.

    Sessions are cut inside (account, hour) buckets and then joined across
    bucket edges, so even an account holding most events is spread over many
    tasks (see ``operators.sessions``).
    """
    timed = _events(spark, tables_dir, events, ["user", "wiki"]).where(F.col("user").isNotNull())
    sessions = sessionize(timed, "user", "timestamp", gap_seconds)
    return sessions.select(
        "user",
        F.timestamp_seconds("session_start").alias("session_start"),
        F.timestamp_seconds("session_end").alias("session_end"),
        "events",
        F.col("distinct").alias("wikis"),
    )


def activity_spikes(spark: SparkSession, tables_dir: str | None, window_seconds: int = 300, history: int = 12,
                    threshold: float = 3.0, events: DataFrame | None = None) -> DataFrame:
    """Flag windows where a wiki's count is far above its preceding ``history`` windows.

    Each window's count is sent to itself and to the ``history`` windows that
    follow it, and one aggregation per (wiki, window) gives count and baseline:
    no per-wiki ordering, so a hot wiki is spread over many tasks. Events
    without a wiki form a group of their own.  The variance uses exact integer sums, so a flat
    history gives a standard deviation of exactly zero.
    """
    counts = (
        _events(spark, tables_dir, events, ["wiki"])
        .groupBy("wiki", F.floor(F.col("timestamp") / window_seconds).alias("k"))
        .agg(F.count(F.lit(1)).alias("events"))
    )
    sent = counts.select("wiki", "k", "events", F.explode(F.sequence(F.lit(0), F.lit(history))).alias("step")).where("step = 0 or k is not null")
    own, past = F.col("step") == 0, F.when(F.col("step") > 0, F.col("events"))
    joined = (
        sent.groupBy("wiki", (F.col("k") + F.col("step")).alias("k"))
        .agg(F.max(F.when(own, F.col("events"))).alias("events"), F.coalesce(F.sum(past), F.lit(0)).alias("s"), F.coalesce(F.sum(past * past), F.lit(0)).alias("q"))
        .where("events is not null")
    )
    n = float(history)
    mean = F.col("s") / F.lit(n)
    spread_num = F.lit(history) * F.col("q") - F.col("s") * F.col("s")
    std = F.sqrt(spread_num.cast("double")) / F.lit(n)
    z = F.when(spread_num != 0, (F.col("events") - mean) / std)
    return joined.select(
        "wiki",
        F.timestamp_seconds(F.col("k") * window_seconds).alias("window_start_timestamp"),
        "events",
        mean.alias("baseline_mean"),
        std.alias("baseline_std"),
        z.alias("z"),
        F.coalesce(z > threshold, F.lit(False)).alias("spike"),
    )


def anonymous_edit_share(spark: SparkSession, tables_dir: str | None, events: DataFrame | None = None) -> DataFrame:
    """Per wiki, the share of events by unregistered (IP-address) users."""
    events = _events(spark, tables_dir, events, ["wiki", "user"])
    counted = events.groupBy("wiki").agg(
        F.count("user").alias("events"),
        F.count(F.when(is_ip_address(F.col("user")), 1)).alias("anonymous"),
    )
    return counted.withColumn("anonymous_share", F.try_divide(F.col("anonymous").cast("double"), F.col("events")))


def new_accounts_per_day(spark: SparkSession, tables_dir: str | None, events: DataFrame | None = None) -> DataFrame:
    """Accounts whose first observed event falls on each day, per wiki of that event."""
    first = (
        _events(spark, tables_dir, events).where(F.col("user").isNotNull())
        .groupBy("user").agg(F.min(F.struct("event_timestamp", F.col("wiki").isNull().alias("nw"), "wiki")).alias("f"))
    )
    return first.groupBy(F.to_date("f.event_timestamp").alias("day"), F.col("f.wiki").alias("wiki")).agg(
        F.count(F.lit(1)).alias("accounts")
    )


def activity_rollup_cube(spark: SparkSession, tables_dir: str | None, events: DataFrame | None = None) -> DataFrame:
    """Counts for every subset of (wiki, type, is_bot), with a grouping bit mask."""
    events = _events(spark, tables_dir, events, ["wiki", "type", "bot"]).withColumn("is_bot", F.coalesce(F.col("bot"), F.lit(False)))
    return events.cube("wiki", "type", "is_bot").agg(
        F.grouping_id().cast("int").alias("grouping_level"), F.count(F.lit(1)).alias("events")
    ).select("grouping_level", "wiki", "type", "is_bot", "events")


def daily_activity_by_wiki(spark: SparkSession, tables_dir: str | None, events: DataFrame | None = None) -> DataFrame:
    """Daily events, distinct users and bot events per wiki and type."""
    return _events(spark, tables_dir, events, ["wiki", "type", "user", "bot"]).groupBy(_day(), "wiki", "type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user").alias("users"),
        F.count(F.when(F.col("bot"), 1)).alias("bot_events"),
    )


def top_wikis_per_day(spark: SparkSession, tables_dir: str | None, k: int = 10, events: DataFrame | None = None) -> DataFrame:
    """The ``k`` busiest wikis of each day by true event count."""
    counts = _events(spark, tables_dir, events, ["wiki"]).groupBy(_day(), "wiki").agg(F.count(F.lit(1)).alias("events"))
    ranked = top_k_per_group(counts, ["day"], [F.col("events").desc(), F.col("wiki").asc_nulls_last()], k)
    return ranked.select("day", "rank", "wiki", "events")


def bot_share_by_wiki(spark: SparkSession, tables_dir: str | None, events: DataFrame | None = None) -> DataFrame:
    """Per wiki: events from bots, from humans, and of unknown kind (any event time)."""
    events = (events if events is not None else topic_events(spark, tables_dir, [])).where(F.col("wiki").isNotNull())
    counted = events.groupBy("wiki").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("bot"), 1)).alias("bot_events"),
        F.count(F.when(F.col("bot").isNull(), 1)).alias("unknown_events"),
    )
    return counted.withColumn("bot_share", F.col("bot_events") / F.col("events"))



def contested_pages_daily(spark: SparkSession, tables_dir: str | None, min_edits: int = 2, min_users: int = 2,
                          events: DataFrame | None = None) -> DataFrame:
    """Pages edited by several human accounts on one UTC day (candidates for edit wars).

    Counts events of type ``edit`` whose bot flag is not true, per wiki, title
    and day of event time; keeps pages with at least ``min_edits`` edits by at
    least ``min_users`` distinct accounts.
    """
    edits = _events(spark, tables_dir, events).where(
        (F.col("type") == "edit") & ~F.coalesce(F.col("bot"), F.lit(False)) & F.col("title").isNotNull()
    )
    per_day = edits.groupBy("wiki", "title", _day()).agg(
        F.count(F.lit(1)).alias("edits"), F.count_distinct("user").alias("users")
    )
    return per_day.where((F.col("edits") >= min_edits) & (F.col("users") >= min_users)).select(
        "wiki", "title", "day", "edits", "users"
    )


def net_bytes_by_wiki_daily(spark: SparkSession, tables_dir: str | None, events: DataFrame | None = None) -> DataFrame:
    """Daily content growth per wiki: net size change of edits and page creations."""
    events = _events(spark, tables_dir, events).where(
        F.col("type").isin("edit", "new") & F.col("length.new").isNotNull()
    )
    change = F.col("length.new") - F.coalesce(F.col("length.old"), F.lit(0))
    return events.groupBy(_day(), "wiki").agg(
        F.count(F.lit(1)).alias("changes"),
        F.sum(change).cast("long").alias("net_bytes"),
    )

# DuckDB statements of what the jobs above return.
_W = "WITH " + PARSED_EVENTS_SQL

TOP_PAGES_PER_WIKI_SQL = _W + """,
c AS (SELECT wiki, title, count(*)::BIGINT AS events FROM timed WHERE title IS NOT NULL GROUP BY ALL),
r AS (SELECT wiki, row_number() OVER (PARTITION BY wiki ORDER BY events DESC, title ASC) AS rank, title, events FROM c)
SELECT wiki, rank::INT AS rank, title, events FROM r WHERE rank <= 5"""

USER_ACTIVITY_SUMMARY_SQL = _W + """
SELECT "user", count(*)::BIGINT AS events, count(DISTINCT wiki)::BIGINT AS wikis,
       min(event_ts) AS first_event, max(event_ts) AS last_event,
       count(*) FILTER (WHERE bot)::BIGINT AS bot_events
FROM timed WHERE "user" IS NOT NULL GROUP BY 1"""

CROSS_WIKI_USERS_SQL = _W + """,
u AS (SELECT "user", list_sort(list_distinct(list(wiki) FILTER (WHERE wiki IS NOT NULL))) AS wiki_list,
             count(*)::BIGINT AS events
      FROM timed WHERE "user" IS NOT NULL GROUP BY "user")
SELECT "user", len(wiki_list)::BIGINT AS wikis, wiki_list, events FROM u WHERE len(wiki_list) >= 2"""

NAMESPACE_BREAKDOWN_SQL = _W + """
SELECT wiki, namespace, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE "type" = 'edit')::BIGINT AS edits,
       count(*) FILTER (WHERE "type" = 'new')::BIGINT AS new_pages
FROM timed GROUP BY ALL"""

LOG_ACTION_COUNTS_SQL = _W + """
SELECT log_type, log_action, count(*)::BIGINT AS events, count(DISTINCT "user")::BIGINT AS users
FROM timed WHERE "type" = 'log' GROUP BY ALL"""

NEW_PAGES_PER_DAY_SQL = _W + """
SELECT CAST(event_ts AS DATE) AS day, wiki, count(*)::BIGINT AS events, count(DISTINCT title)::BIGINT AS titles
FROM timed WHERE "type" = 'new' GROUP BY ALL"""

EDIT_STATS_BY_WIKI_SQL = _W + """,
e AS (SELECT wiki, minor, patrolled,
             CASE WHEN struct_extract("length", 'new') IS NOT NULL
                  THEN struct_extract("length", 'new') - COALESCE(struct_extract("length", 'old'), 0) END AS change
      FROM timed WHERE "type" IN ('edit', 'new'))
SELECT wiki, count(*)::BIGINT AS edits,
       COALESCE(sum(change) FILTER (WHERE change > 0), 0)::BIGINT AS bytes_added,
       COALESCE(-sum(change) FILTER (WHERE change < 0), 0)::BIGINT AS bytes_removed,
       avg(CASE WHEN minor THEN 1.0 WHEN NOT minor THEN 0.0 END) AS minor_share,
       avg(CASE WHEN patrolled THEN 1.0 WHEN NOT patrolled THEN 0.0 END) AS patrolled_share
FROM e GROUP BY wiki"""

USER_SESSIONS_SQL = _W + """,
g AS (SELECT "user", wiki, event_ts, "timestamp",
             CASE WHEN "timestamp" - lag("timestamp") OVER (PARTITION BY "user" ORDER BY "timestamp") > 1800
                  THEN 1 ELSE 0 END AS brk
      FROM timed WHERE "user" IS NOT NULL),
s AS (SELECT *, sum(brk) OVER (PARTITION BY "user" ORDER BY "timestamp", brk DESC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT "user", min(event_ts) AS session_start, max(event_ts) AS session_end, count(*)::BIGINT AS events,
       count(DISTINCT wiki)::BIGINT AS wikis
FROM s GROUP BY "user", sid"""

ACTIVITY_SPIKES_SQL = _W + """,
c AS (SELECT wiki, "timestamp" // 300 AS k, count(*)::BIGINT AS events FROM timed GROUP BY ALL),
h AS (SELECT a.wiki, a.k, a.events, COALESCE(sum(b.events), 0) AS s, COALESCE(sum(b.events * b.events), 0) AS q
      FROM c a LEFT JOIN c b ON b.wiki IS NOT DISTINCT FROM a.wiki AND b.k BETWEEN a.k - 12 AND a.k - 1
      GROUP BY a.wiki, a.k, a.events),
z AS (SELECT *, s / 12.0 AS mean, sqrt((12 * q - s * s)::DOUBLE) / 12.0 AS std, 12 * q - s * s AS d FROM h)
SELECT wiki, make_timestamp(k * 300 * 1000000) AS window_start_timestamp, events, mean AS baseline_mean,
       std AS baseline_std, CASE WHEN d <> 0 THEN (events - mean) / std END AS z,
       COALESCE(CASE WHEN d <> 0 THEN (events - mean) / std END > 3, false) AS spike
FROM z"""

ANONYMOUS_EDIT_SHARE_SQL = _W + f""",
a AS (SELECT wiki, "user",
             regexp_matches("user", '{IPV4_PATTERN}') OR regexp_matches("user", '{IPV6_PATTERN}') AS anon FROM timed)
SELECT wiki, count("user")::BIGINT AS events, count(*) FILTER (WHERE anon)::BIGINT AS anonymous,
       CASE WHEN count("user") > 0 THEN (count(*) FILTER (WHERE anon)) / count("user") END AS anonymous_share
FROM a GROUP BY wiki"""

NEW_ACCOUNTS_PER_DAY_SQL = _W + """,
f AS (SELECT "user", wiki, event_ts,
             row_number() OVER (PARTITION BY "user" ORDER BY event_ts, wiki ASC NULLS LAST) AS rn
      FROM timed WHERE "user" IS NOT NULL)
SELECT CAST(event_ts AS DATE) AS day, wiki, count(*)::BIGINT AS accounts FROM f WHERE rn = 1 GROUP BY ALL"""

ACTIVITY_ROLLUP_CUBE_SQL = _W + """,
e AS (SELECT wiki, "type", COALESCE(bot, false) AS is_bot FROM timed)
SELECT GROUPING(wiki, "type", is_bot)::INT AS grouping_level, wiki, "type", is_bot, count(*)::BIGINT AS events
FROM e GROUP BY CUBE (wiki, "type", is_bot)"""

DAILY_ACTIVITY_BY_WIKI_SQL = _W + """
SELECT CAST(event_ts AS DATE) AS day, wiki, "type", count(*)::BIGINT AS events,
       count(DISTINCT "user")::BIGINT AS users, count(*) FILTER (WHERE bot)::BIGINT AS bot_events
FROM timed GROUP BY ALL"""

TOP_WIKIS_PER_DAY_SQL = _W + """,
c AS (SELECT CAST(event_ts AS DATE) AS day, wiki, count(*)::BIGINT AS events FROM timed GROUP BY ALL),
r AS (SELECT day, row_number() OVER (PARTITION BY day ORDER BY events DESC, wiki ASC NULLS LAST) AS rank,
             wiki, events FROM c)
SELECT day, rank::INT AS rank, wiki, events FROM r WHERE rank <= 10"""

BOT_SHARE_BY_WIKI_SQL = _W + """
SELECT wiki, count(*)::BIGINT AS events, count(*) FILTER (WHERE bot)::BIGINT AS bot_events,
       count(*) FILTER (WHERE bot IS NULL)::BIGINT AS unknown_events,
       (count(*) FILTER (WHERE bot)) / count(*) AS bot_share
FROM events WHERE wiki IS NOT NULL GROUP BY wiki"""

CONTESTED_PAGES_DAILY_SQL = _W + """
SELECT wiki, title, CAST(event_ts AS DATE) AS day, count(*)::BIGINT AS edits,
       count(DISTINCT "user")::BIGINT AS users
FROM timed WHERE "type" = 'edit' AND NOT COALESCE(bot, false) AND title IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2 AND count(DISTINCT "user") >= 2"""

NET_BYTES_BY_WIKI_DAILY_SQL = _W + """
SELECT CAST(event_ts AS DATE) AS day, wiki, count(*)::BIGINT AS changes,
       sum(struct_extract("length", 'new') - COALESCE(struct_extract("length", 'old'), 0))::BIGINT AS net_bytes
FROM timed WHERE "type" IN ('edit', 'new') AND struct_extract("length", 'new') IS NOT NULL GROUP BY ALL"""
