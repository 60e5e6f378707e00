"""Jobs over advert clicks: what they led to, and which are charged."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.windows import with_session
from ..plans.ordered import running
from ..session import scratch_path
from ..sources.tables import read_table


def ad_attribution(spark: SparkSession, base_dir: str, within_s: int = 86_400) -> DataFrame:
    """Each purchase with the buyer's last ad click in the 24 hours before it.

    Clicks and purchases pass in one order of time per user, so each purchase
    sees the last click so far, however many rows a user has.
    """
    buys = read_table(spark, base_dir, "user_behavior").where("behavior = 'buy'").select(
        "user_id", "ts", F.lit(1).alias("kind"), "seq", "item_id")
    # Of clicks at the same second the first to arrive counts.
    clicks = read_table(spark, base_dir, "ad_click_log").select(
        "user_id", "ts", F.lit(0).alias("kind"), "seq",
        F.struct("ts", (-F.col("seq")).alias("nearer"), "ad_id").alias("click"))
    rows = running(buys.unionByName(clicks, allowMissingColumns=True), ["user_id"], ["ts", "kind", "seq"],
                   {"last_click": ("max", F.col("click"))})
    credited = F.col("last_click.ts") >= F.col("ts") - within_s
    return rows.where("kind = 1").select(
        "seq", "user_id", "item_id", "ts", F.when(credited, F.col("last_click.ad_id")).alias("ad_id"),
        F.when(credited, -F.col("last_click.nearer")).alias("click_seq"))


AD_ATTRIBUTION_SQL = """
WITH clicks AS (
  SELECT user_id, ts, arg_min(ad_id, seq) AS ad_id, min(seq) AS click_seq FROM ad_click_log GROUP BY user_id, ts
)
SELECT b.seq, b.user_id, b.item_id, b.ts, CASE WHEN c.ts >= b.ts - 86400 THEN c.ad_id END AS ad_id,
       CASE WHEN c.ts >= b.ts - 86400 THEN c.click_seq END AS click_seq
FROM (FROM user_behavior WHERE behavior = 'buy') b ASOF LEFT JOIN clicks c ON b.user_id = c.user_id AND b.ts >= c.ts
"""


def _billed(clicks: Column, pause_s: int) -> Column:
    """``clicks`` in order, each with whether it is charged: ``pause_s`` after the last that was."""
    none = F.lit(None).cast("long")

    def step(state, click):
        billed = state.last.isNull() | (click.ts >= state.last + pause_s)
        return F.struct(F.when(billed, click.ts).otherwise(state.last).alias("last"),
                        F.concat(state.billed, F.array(billed)).alias("billed"))

    billed = F.aggregate(clicks, F.struct(none.alias("last"), F.array().cast("array<boolean>").alias("billed")), step,
                         lambda state: state.billed)
    return F.zip_with(clicks, billed, lambda click, charged: F.struct(click.alias("click"), charged.alias("billed")))


def ad_click_billing(spark: SparkSession, base_dir: str, output: str | None = None, pause_s: int = 60) -> DataFrame:
    """Charged and refused clicks per province and advert.

    A user's click on an advert is charged if the last charged one is a minute
    back.  After a pause of a minute that is so whatever came before; so
    each streak of clicks without one is judged by itself, and no
    user's clicks are gathered whole.  Refused clicks go to ``output/refused``.
    """
    output = output or scratch_path(spark, "ad_click_billing")
    clicks = with_session(read_table(spark, base_dir, "ad_click_log"), ["user_id", "ad_id"], "ts", pause_s - 1)
    streaks = clicks.groupBy("user_id", "ad_id", "session_start").agg(
        F.sort_array(F.collect_list(F.struct("ts", "seq", "province", "city"))).alias("clicks"))
    judged = streaks.select("user_id", "ad_id", F.explode(_billed(F.col("clicks"), pause_s)).alias("c")).select(
        "c.click.seq", "user_id", "ad_id", "c.click.province", "c.click.city", "c.click.ts", "c.billed")
    judged.write.mode("errorifexists").partitionBy("billed").parquet(os.path.join(output, "judged"))
    judged = spark.read.schema(judged.schema).parquet(os.path.join(output, "judged"))
    judged.where("NOT billed").drop("billed").write.mode("errorifexists").parquet(os.path.join(output, "refused"))
    return judged.groupBy("province", "ad_id").agg(
        F.count_if("billed").alias("billed"), F.count_if(~F.col("billed")).alias("refused"))


AD_CLICK_BILLING_SQL = """
WITH RECURSIVE clicks AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, ad_id ORDER BY ts, seq) AS nth FROM ad_click_log
), judged AS (
  SELECT user_id, ad_id, nth, province, ts AS last_billed, true AS billed FROM clicks WHERE nth = 1
  UNION ALL
  SELECT c.user_id, c.ad_id, c.nth, c.province, CASE WHEN c.ts >= j.last_billed + 60 THEN c.ts ELSE j.last_billed END,
         c.ts >= j.last_billed + 60
  FROM judged j JOIN clicks c ON c.user_id = j.user_id AND c.ad_id = j.ad_id AND c.nth = j.nth + 1
)
SELECT province, ad_id, count(*) FILTER (WHERE billed) AS billed, count(*) FILTER (WHERE NOT billed) AS refused
FROM judged GROUP BY province, ad_id
"""
