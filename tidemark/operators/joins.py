"""Reconciliation of two feeds by id, as-of control joins and lateral expansion.

Reconciliation pairs order payments with receipts that share a transaction
id, in either arrival order.  Both sides are tagged and unioned, then ordered
by ``seq`` within each id; the pairing rules become window expressions over
that id's rows.  Transaction ids are nearly unique, so one shuffle by id
spreads the rows evenly and all window expressions share it.

The control join gives every data row the latest control value that arrived
before it.  That is a global "last value so far" in ``seq`` order over the
union of both feeds, computed with the range-bucketed prefix plan, so the
control feed never has to be broadcast however large it grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..plans.ordered import running

ORDER_SIDE, RECEIPT_SIDE = 0, 1


def _tagged(orders: DataFrame, receipts: DataFrame, id_col: str,
            order_fields: list[str], receipt_fields: list[str]) -> DataFrame:
    """Union of both sides with a ``side`` tag and each side's fields in a struct."""
    o = orders.select(F.col(id_col), "seq", F.lit(ORDER_SIDE).alias("side"),
                      F.struct(*order_fields).alias("o"),
                      F.lit(None).cast(receipts.select(F.struct(*receipt_fields)).schema[0]
                                       .dataType).alias("r"))
    r = receipts.select(F.col(id_col), "seq", F.lit(RECEIPT_SIDE).alias("side"),
                        F.lit(None).cast(orders.select(F.struct(*order_fields)).schema[0]
                                         .dataType).alias("o"),
                        F.struct(*receipt_fields).alias("r"))
    u = o.unionByName(r)
    return u.where(F.col(id_col).isNotNull() & (F.col(id_col) != ""))


def reconcile_once(orders: DataFrame, receipts: DataFrame, id_col: str = "tx_id",
                   order_fields: list[str] | None = None,
                   receipt_fields: list[str] | None = None) -> DataFrame:
    """Pair rows of two sides by id, each pair consuming both rows.

    At most one row waits per id: a row of the waiting row's own side
    replaces it; a row of the other side matches it and both are consumed.
    In arrival order, a row whose side differs from the previous row's is a
    "switch"; in each unbroken run of switches the 1st, 3rd, 5th ... switch
    pairs with the row just before it.  Returns ``id_col``, ``o`` and ``r``
    structs of the paired rows.
    """
    order_fields = order_fields or ["seq", "order_id"]
    receipt_fields = receipt_fields or ["seq", "pay_channel"]
    u = _tagged(orders, receipts, id_col, order_fields, receipt_fields)
    arrival = Window.partitionBy(id_col).orderBy("seq")
    prev = F.col("_prev")
    staged = (u.withColumn("_prev", F.lag(F.struct("side", "o", "r")).over(arrival))
              .withColumn("_n", F.row_number().over(arrival))
              .withColumn("_switch", F.coalesce(prev["side"] != F.col("side"), F.lit(False))))
    run_start = F.last(F.when(~F.col("_switch"), F.col("_n")), ignorenulls=True).over(arrival)
    pairs = (staged.withColumn("_pos", F.col("_n") - run_start)
             .where(F.col("_switch") & (F.col("_pos") % 2 == 1)))
    return pairs.select(
        id_col,
        F.when(F.col("side") == ORDER_SIDE, F.col("o")).otherwise(prev["o"]).alias("o"),
        F.when(F.col("side") == RECEIPT_SIDE, F.col("r")).otherwise(prev["r"]).alias("r"))


def reconcile_retained(orders: DataFrame, receipts: DataFrame, id_col: str = "tx_id",
                       order_fields: list[str] | None = None,
                       receipt_fields: list[str] | None = None) -> DataFrame:
    """Pair rows by id where the waiting row is kept and matches again.

    The side of an id's first row is the cached side; each of its rows
    replaces the cached row, and each row of the other side pairs with the
    cached row current at its arrival.  Nothing is consumed.
    """
    order_fields = order_fields or ["seq", "order_id"]
    receipt_fields = receipt_fields or ["seq", "pay_channel"]
    u = _tagged(orders, receipts, id_col, order_fields, receipt_fields)
    arrival = Window.partitionBy(id_col).orderBy("seq")
    cached = F.when(F.col("side") == F.col("_first_side"), F.struct("o", "r"))
    staged = u.withColumn("_first_side", F.first("side").over(arrival)).withColumn(
        "_cached", F.last(cached, ignorenulls=True).over(
            arrival.rowsBetween(Window.unboundedPreceding, -1)))
    other = staged.where((F.col("side") != F.col("_first_side")) & F.col("_cached").isNotNull())
    return other.select(
        id_col,
        F.when(F.col("side") == ORDER_SIDE, F.col("o")).otherwise(F.col("_cached.o")).alias("o"),
        F.when(F.col("side") == RECEIPT_SIDE, F.col("r")).otherwise(F.col("_cached.r"))
        .alias("r"))


def as_of_control(data: DataFrame, control: DataFrame, value: str,
                  name: str = "control", keys: list[str] | None = None) -> DataFrame:
    """Give each data row the control ``value`` of the latest control row with
    a smaller ``seq`` and the same ``keys``, if any (null when there is none)."""
    keys = keys or []
    data_cols = data.columns
    ctl_type = control.schema[value].dataType
    d = data.withColumn("_tag", F.lit(0)).withColumn("_ctl", F.lit(None).cast(ctl_type))
    c = control.select("seq", *keys, F.col(value).alias("_ctl")).withColumn("_tag", F.lit(1))
    for col in data_cols:
        if col not in ("seq", *keys):
            c = c.withColumn(col, F.lit(None).cast(data.schema[col].dataType))
    u = d.unionByName(c)
    # a control row with the same seq as a data row sorts after it, so it
    # does not apply to that row
    marked = u.withColumn("_has", F.when(F.col("_tag") == 1, F.struct(F.col("_ctl").alias("v"))))
    out = running(marked, keys, ["seq", "_tag"], {"_last": ("last", F.col("_has"))})
    return (out.where(F.col("_tag") == 0)
            .withColumn(name, F.col("_last")["v"]).select(*data_cols, name))
