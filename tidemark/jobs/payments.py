"""Jobs over orders, payments and receipts: reconciliation and payment watch.

Reads ``order_log`` (``seq, order_id, event_type, tx_id, ts``) and
``receipt_log`` (``seq, tx_id, pay_channel, ts``) from ``base_dir``.  Only
``pay`` rows of the order log take part in reconciliation; a null or empty
transaction id never matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import joins
from ..session import scratch_path
from ..sources.tables import read_table


def _pays_and_receipts(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    pays = read_table(spark, base_dir, "order_log").where(F.col("event_type") == "pay")
    receipts = read_table(spark, base_dir, "receipt_log")
    return pays, receipts


def order_receipt_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pair each payment with its receipt by transaction id, whichever comes
    first; a pair consumes both rows."""
    pays, receipts = _pays_and_receipts(spark, base_dir)
    pairs = joins.reconcile_once(pays, receipts)
    return pairs.select("tx_id", F.col("o.order_id").alias("order_id"),
                        F.col("o.seq").alias("order_seq"), F.col("r.seq").alias("receipt_seq"),
                        F.col("r.pay_channel").alias("pay_channel"))


_TAGGED_SQL = """
WITH u AS (
  SELECT tx_id, seq, 0 AS side, order_id, NULL::VARCHAR AS pay_channel
  FROM order_log WHERE event_type = 'pay' AND tx_id IS NOT NULL AND tx_id <> ''
  UNION ALL
  SELECT tx_id, seq, 1, NULL::BIGINT, pay_channel
  FROM receipt_log WHERE tx_id IS NOT NULL AND tx_id <> '')
"""

ORDER_RECEIPT_RECONCILE_SQL = _TAGGED_SQL + """,
l AS (
  SELECT *, lag(side) OVER w AS prev_side, lag(seq) OVER w AS prev_seq,
         lag(order_id) OVER w AS prev_order, lag(pay_channel) OVER w AS prev_channel
  FROM u WINDOW w AS (PARTITION BY tx_id ORDER BY seq)),
g AS (
  SELECT *, coalesce(prev_side <> side, false) AS switch,
         sum(CASE WHEN coalesce(prev_side <> side, false) THEN 0 ELSE 1 END)
           OVER (PARTITION BY tx_id ORDER BY seq
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
  FROM l),
p AS (
  SELECT *, row_number() OVER (PARTITION BY tx_id, grp ORDER BY seq) - 1 AS pos FROM g)
SELECT tx_id,
       CASE WHEN side = 0 THEN order_id ELSE prev_order END AS order_id,
       CASE WHEN side = 0 THEN seq ELSE prev_seq END AS order_seq,
       CASE WHEN side = 1 THEN seq ELSE prev_seq END AS receipt_seq,
       CASE WHEN side = 1 THEN pay_channel ELSE prev_channel END AS pay_channel
FROM p WHERE switch AND pos % 2 = 1
"""


def order_receipt_reconcile_retained(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reconciliation where the waiting row is kept and matches every later
    row of the other side."""
    pays, receipts = _pays_and_receipts(spark, base_dir)
    pairs = joins.reconcile_retained(pays, receipts)
    return pairs.select("tx_id", F.col("o.seq").alias("order_seq"),
                        F.col("r.seq").alias("receipt_seq"),
                        F.col("o.order_id").alias("order_id"),
                        F.col("r.pay_channel").alias("pay_channel"))


ORDER_RECEIPT_RECONCILE_RETAINED_SQL = _TAGGED_SQL + """,
f AS (
  SELECT *, first_value(side) OVER (PARTITION BY tx_id ORDER BY seq) AS first_side FROM u),
c AS (
  SELECT *,
    last_value(CASE WHEN side = first_side THEN seq END IGNORE NULLS) OVER w AS c_seq,
    last_value(CASE WHEN side = first_side THEN order_id END IGNORE NULLS) OVER w AS c_order,
    last_value(CASE WHEN side = first_side THEN pay_channel END IGNORE NULLS) OVER w AS c_channel
  FROM f WINDOW w AS (PARTITION BY tx_id ORDER BY seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT tx_id,
       CASE WHEN side = 0 THEN seq ELSE c_seq END AS order_seq,
       CASE WHEN side = 1 THEN seq ELSE c_seq END AS receipt_seq,
       CASE WHEN side = 0 THEN order_id ELSE c_order END AS order_id,
       CASE WHEN side = 1 THEN pay_channel ELSE c_channel END AS pay_channel
FROM c WHERE side <> first_side AND c_seq IS NOT NULL
"""


def payment_exceptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments without a receipt, receipts without a payment, and rows of
    either side that have no transaction id to match by."""
    pays, receipts = _pays_and_receipts(spark, base_dir)
    payments = pays.select(F.lit("payment").alias("source"), "seq", "tx_id", "order_id", "ts")
    received = receipts.select(F.lit("receipt").alias("source"), "seq", "tx_id",
                               F.lit(None).cast("bigint").alias("order_id"), "ts")
    # Rows without an id are many; kept out of the joins, they meet in no task.
    has_id = F.coalesce(F.col("tx_id") != "", F.lit(False))
    alone = _without_partner(payments.where(has_id), received).unionByName(
        _without_partner(received.where(has_id), payments))
    unnamed = payments.unionByName(received).where(~has_id)
    return (alone.withColumn("reason", F.lit("no_counterpart"))
            .unionByName(unnamed.withColumn("reason", F.lit("no_tx_id")))
            .select("source", "seq", "tx_id", "order_id", "ts", "reason"))


def _without_partner(rows: DataFrame, others: DataFrame) -> DataFrame:
    return rows.join(others.where("tx_id <> ''").select("tx_id").distinct(), "tx_id", "left_anti")


PAYMENT_EXCEPTIONS_SQL = """
WITH u AS (
  SELECT 'payment' AS source, seq, tx_id, order_id, ts FROM order_log WHERE event_type = 'pay'
  UNION ALL SELECT 'receipt', seq, tx_id, NULL, ts FROM receipt_log)
SELECT *, CASE WHEN coalesce(tx_id, '') = '' THEN 'no_tx_id' ELSE 'no_counterpart' END AS reason
FROM u WHERE coalesce(tx_id, '') = '' OR NOT EXISTS (
  SELECT 1 FROM u o WHERE o.source <> u.source AND o.tx_id = u.tx_id)
"""


def payment_watch(orders: DataFrame, within_s: int = 900) -> DataFrame:
    """Classify every ``create`` row as ``paid`` or ``timeout`` (or neither).

    Per order in event-time order (``ts``, then ``seq``), the next row after a
    create decides: a ``pay`` less than ``within_s`` later means paid; no next
    row, or one at least ``within_s`` later, means timeout; any other next row
    inside the bound ends the candidate with no output.  An order has few rows,
    so one shuffle by order spreads them evenly.
    """
    in_time = Window.partitionBy("order_id").orderBy("ts", "seq")
    nxt = orders.withColumn("_next", F.lead(F.struct("event_type", "ts")).over(in_time))
    creates = nxt.where(F.col("event_type") == "create")
    gap = F.col("_next.ts") - F.col("ts")
    status = (F.when(F.col("_next").isNull() | (gap >= within_s), F.lit("timeout"))
              .when(F.col("_next.event_type") == "pay", F.lit("paid")))
    return (creates.withColumn("status", status).where(F.col("status").isNotNull())
            .select("order_id", F.col("seq").alias("create_seq"), F.col("ts").alias("create_ts"),
                    F.when(F.col("status") == "paid", F.col("_next.ts")).alias("pay_ts"),
                    "status"))


def order_payment_monitor(spark: SparkSession, base_dir: str, output: str | None = None
                          ) -> DataFrame:
    """Orders paid within 15 minutes of creation, and orders timed out.

    Paid orders and timeouts are delivered as two outputs, ``status=paid``
    and ``status=timeout`` under ``output``, written in one pass; returns
    both.
    """
    output = output or scratch_path(spark, "payment_watch")
    watch = payment_watch(read_table(spark, base_dir, "order_log"))
    watch.write.mode("errorifexists").partitionBy("status").parquet(output)
    stored = spark.read.schema("order_id BIGINT, create_seq BIGINT, create_ts BIGINT, "
                               "pay_ts BIGINT, status STRING").parquet(output)
    return stored.select("order_id", "create_seq", "create_ts", "pay_ts", "status")


ORDER_PAYMENT_MONITOR_SQL = """
WITH n AS (
  SELECT *, lead(event_type) OVER w AS n_type, lead(ts) OVER w AS n_ts
  FROM order_log WINDOW w AS (PARTITION BY order_id ORDER BY ts, seq)),
s AS (
  SELECT order_id, seq AS create_seq, ts AS create_ts, n_ts,
    CASE WHEN n_ts IS NULL OR n_ts - ts >= 900 THEN 'timeout'
         WHEN n_type = 'pay' THEN 'paid' END AS status
  FROM n WHERE event_type = 'create')
SELECT order_id, create_seq, create_ts,
       CASE WHEN status = 'paid' THEN n_ts END AS pay_ts, status
FROM s WHERE status IS NOT NULL
"""
