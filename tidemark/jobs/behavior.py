"""Jobs over app behaviour logs: page views, visitors, marketing funnel, ad clicks.

Reads ``user_behavior`` (``seq, user_id, item_id, category_id, behavior,
ts``), ``marketing_events`` (``seq, user_id, behavior, channel, ts`` with
``ts`` in milliseconds) and ``ad_click_log`` (``seq, user_id, ad_id,
province, city, ts``) from ``base_dir``.  Values are compared exactly: a
page view is ``behavior = 'pv'`` with no trimming or case folding, and
provinces keep their case and spaces.

Totals use partial aggregation, so a crawler holding a large share of all
rows never funnels through one task.  Running totals in arrival order use
the range-bucketed prefix plan instead of a window over the whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import aggregates as agg
from ..operators import windows
from ..plans.ordered import running
from ..sources.tables import read_table

PAGE_VIEW = "pv"


def _page_views(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "user_behavior").where(F.col("behavior") == PAGE_VIEW)


def page_view_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total number of page-view rows (re-sent rows included)."""
    return _page_views(spark, base_dir).agg(F.count(F.lit(1)).alias("pv_count"))


PAGE_VIEW_COUNT_SQL = "SELECT count(*) AS pv_count FROM user_behavior WHERE behavior = 'pv'"


def page_view_running(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running page-view total after each page-view row, in arrival order."""
    pv = _page_views(spark, base_dir).select("seq")
    return running(pv, [], ["seq"], {"pv_count": ("count", F.lit(1))}).select("seq", "pv_count")


PAGE_VIEW_RUNNING_SQL = """
SELECT seq, count(*) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
  AS pv_count
FROM user_behavior WHERE behavior = 'pv'
"""


def unique_visitor_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact number of distinct users with at least one page view.

    Distinct users are found by a grouping on user (partial aggregation per
    task), then counted; no set of users is gathered in one place.
    """
    users = _page_views(spark, base_dir).select("user_id").distinct()
    return users.agg(F.count(F.lit(1)).alias("uv"))


UNIQUE_VISITOR_COUNT_SQL = """
SELECT count(DISTINCT user_id) AS uv FROM user_behavior WHERE behavior = 'pv'
"""


def unique_visitor_running(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running exact distinct-visitor count after each page-view row.

    A row is a user's first visit when its ``seq`` is that user's smallest
    page-view ``seq``.  The first visits come from a grouped minimum, are
    matched back on the unique pair (user, seq) - a join key that no user
    can skew - and the running count of first visits is a global prefix sum.
    """
    pv = _page_views(spark, base_dir).select("seq", "user_id")
    firsts = (pv.groupBy("user_id").agg(F.min("seq").alias("seq"))
              .withColumn("_first", F.lit(1)))
    flagged = pv.join(firsts, on=["user_id", "seq"], how="left")
    out = running(flagged, [], ["seq"], {"uv": ("count", F.col("_first"))})
    return out.select("seq", "user_id", "uv")


UNIQUE_VISITOR_RUNNING_SQL = """
WITH f AS (
  SELECT seq, user_id,
         CASE WHEN seq = min(seq) OVER (PARTITION BY user_id) THEN 1 END AS first_visit
  FROM user_behavior WHERE behavior = 'pv')
SELECT seq, user_id, count(first_visit) OVER (ORDER BY seq
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS uv
FROM f
"""


def hourly_behavior_uv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events and distinct users per behaviour per hour of event time."""
    ub = read_table(spark, base_dir, "user_behavior").select("behavior", "user_id", "ts")
    return windows.tumble(ub, ["behavior"], "ts", 3600,
                          [F.count(F.lit(1)).alias("events"),
                           F.count_distinct("user_id").alias("users")])


HOURLY_BEHAVIOR_UV_SQL = """
SELECT behavior, ts - (ts % 3600 + 3600) % 3600 AS window_start,
       ts - (ts % 3600 + 3600) % 3600 + 3600 AS window_end,
       count(*) AS events, count(DISTINCT user_id) AS users
FROM user_behavior GROUP BY ALL
"""


def unique_visitors_approx(spark: SparkSession, base_dir: str, rsd: float = 0.01
                           ) -> DataFrame:
    """Approximate distinct page-view users per hour (HyperLogLog++ sketch).

    The sketch is mergeable, so each task keeps a fixed-size sketch per hour
    whatever the number of users; ``rsd`` is the relative standard deviation.
    """
    pv = _page_views(spark, base_dir).select("user_id", "ts")
    return windows.tumble(pv, [], "ts", 3600,
                          [F.approx_count_distinct("user_id", rsd).cast("double")
                           .alias("uv_estimate")])


def channel_behavior_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marketing funnel: events per install channel and behaviour."""
    m = read_table(spark, base_dir, "marketing_events")
    return agg.count_by(m, ["channel", "behavior"])


CHANNEL_BEHAVIOR_COUNTS_SQL = """
SELECT channel, behavior, count(*) AS cnt FROM marketing_events GROUP BY ALL
"""


def channel_behavior_running(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count per (channel, behaviour), one row per event in arrival order."""
    m = read_table(spark, base_dir, "marketing_events").select("seq", "channel", "behavior")
    return agg.running_count(m, ["channel", "behavior"]).select(
        "seq", "channel", "behavior", "cnt")


CHANNEL_BEHAVIOR_RUNNING_SQL = """
SELECT seq, channel, behavior, count(*) OVER (PARTITION BY channel, behavior ORDER BY seq
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt
FROM marketing_events
"""


def behavior_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marketing events per behaviour over all channels."""
    return agg.count_by(read_table(spark, base_dir, "marketing_events"), ["behavior"])


BEHAVIOR_COUNTS_SQL = "SELECT behavior, count(*) AS cnt FROM marketing_events GROUP BY ALL"


def ad_click_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ad clicks per province and advert."""
    return agg.count_by(read_table(spark, base_dir, "ad_click_log"), ["province", "ad_id"])


AD_CLICK_COUNTS_SQL = "SELECT province, ad_id, count(*) AS cnt FROM ad_click_log GROUP BY ALL"


def ad_clicks_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ad clicks and distinct clicking users per province, advert and hour."""
    ads = read_table(spark, base_dir, "ad_click_log").select("province", "ad_id", "user_id", "ts")
    return windows.tumble(ads, ["province", "ad_id"], "ts", 3600,
                          [F.count(F.lit(1)).alias("clicks"),
                           F.count_distinct("user_id").alias("users")])


AD_CLICKS_HOURLY_SQL = """
SELECT province, ad_id, ts - (ts % 3600 + 3600) % 3600 AS window_start,
       ts - (ts % 3600 + 3600) % 3600 + 3600 AS window_end,
       count(*) AS clicks, count(DISTINCT user_id) AS users
FROM ad_click_log GROUP BY ALL
"""


def event_time_derive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event-time instants from epoch milliseconds (marketing) and seconds (sensors)."""
    from ..functions.time import event_time

    m = read_table(spark, base_dir, "marketing_events").select(
        F.lit("marketing").alias("source"), "seq", event_time(F.col("ts"), "ms").alias("event_time"))
    s = read_table(spark, base_dir, "sensor_readings").select(
        F.lit("sensor").alias("source"), "seq", event_time(F.col("ts"), "s").alias("event_time"))
    return m.unionByName(s)


EVENT_TIME_DERIVE_SQL = """
SELECT 'marketing' AS source, seq, make_timestamp(ts * 1000) AS event_time
FROM marketing_events
UNION ALL
SELECT 'sensor', seq, make_timestamp(ts * 1000000) FROM sensor_readings
"""


def hot_items(spark: SparkSession, base_dir: str, top: int = 3) -> DataFrame:
    """The most viewed items of the last hour, refreshed every five minutes.

    Views are first counted per item and five minutes; each hour then adds up
    twelve of these counts, so no page view is copied.  Equal views rank by
    smaller item id.
    """
    step, size = 300, 3600
    counts = (_page_views(spark, base_dir)
              .groupBy((F.col("ts") - F.pmod("ts", F.lit(step))).alias("part"), "item_id")
              .agg(F.count(F.lit(1)).alias("views")))
    starts = F.sequence(F.col("part") - (size - step), F.col("part"), F.lit(step).cast("bigint"))
    hours = (counts.select(F.explode(starts).alias("window_start"), "item_id", "views")
             .groupBy("window_start", "item_id").agg(F.sum("views").alias("views")))
    order = Window.partitionBy("window_start").orderBy(F.desc("views"), "item_id")
    return (hours.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("window_start", (F.col("window_start") + size).alias("window_end"), "rank",
                    "item_id", "views"))


HOT_ITEMS_SQL = """
WITH v AS (
  SELECT ts - (ts % 300 + 300) % 300 - 300 * k AS window_start, item_id, count(*) AS views
  FROM user_behavior, range(12) AS r(k) WHERE behavior = 'pv' GROUP BY ALL),
n AS (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY views DESC, item_id) AS rank
  FROM v)
SELECT window_start, window_start + 3600 AS window_end, rank, item_id, views
FROM n WHERE rank <= 3
"""


def channel_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users per marketing channel who downloaded the app, then installed it,
    then opened it, each step later than the one before."""
    events = read_table(spark, base_dir, "marketing_events")
    users = events.groupBy("channel", "user_id").agg(
        F.min(F.when(F.col("behavior") == "download", F.col("ts"))).alias("download_ts"),
        F.max(F.when(F.col("behavior") == "open", F.col("ts"))).alias("last_open_ts"))
    installs = (events.where("behavior = 'install'")
                .select(F.col("channel").alias("_channel"), F.col("user_id").alias("_user"),
                        F.col("ts").alias("install_ts")))
    installed = (installs.join(users, F.col("channel").eqNullSafe(F.col("_channel"))
                               & (F.col("user_id") == F.col("_user")))
                 .where("install_ts > download_ts")
                 .groupBy("channel", "user_id")
                 .agg(F.min("install_ts").alias("install_ts"),
                      F.max("last_open_ts").alias("last_open_ts")))
    first = users.groupBy("channel").agg(F.count("download_ts").alias("downloaded"))
    later = installed.groupBy("channel").agg(
        F.count(F.lit(1)).alias("installed"),
        F.count_if(F.col("last_open_ts") > F.col("install_ts")).alias("opened"))
    return (first.unionByName(later, allowMissingColumns=True).groupBy("channel")
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c)
                   for c in ("downloaded", "installed", "opened")]))


CHANNEL_CONVERSION_SQL = """
WITH d AS (
  SELECT channel, user_id, min(ts) FILTER (behavior = 'download') AS d
  FROM marketing_events GROUP BY ALL),
i AS (
  SELECT d.channel, d.user_id, d.d, min(e.ts) AS i
  FROM d LEFT JOIN marketing_events e ON e.channel IS NOT DISTINCT FROM d.channel
    AND e.user_id = d.user_id AND e.behavior = 'install' AND e.ts > d.d GROUP BY ALL),
o AS (
  SELECT i.channel, i.user_id, i.d, i.i, min(e.ts) AS o
  FROM i LEFT JOIN marketing_events e ON e.channel IS NOT DISTINCT FROM i.channel
    AND e.user_id = i.user_id AND e.behavior = 'open' AND e.ts > i.i GROUP BY ALL)
SELECT channel, count(d) AS downloaded, count(i) AS installed, count(o) AS opened
FROM o GROUP BY channel
"""
