"""Order-dependent computations that stay distributed when one key is hot.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to
one task.  When one sensor or one user holds a large share of all rows, that
task holds the whole job.  The two plan shapes here split every key into
ranges of its ordering column ("buckets"), work inside each (key, bucket)
with ordinary window functions, and repair the bucket edges from a small
per-bucket summary table:

* ``running`` - prefix aggregates (sum, count, max, min, first, last) per key.
  Each bucket is scanned once; the totals of earlier buckets of the same key
  come from a window over the summary table (one row per key and bucket) and
  are joined back on (key, bucket), a join whose large side is already
  partitioned by those columns.
* ``with_neighbors`` - up to ``before`` previous and ``after`` next rows of
  the same key (lag / lead).  Rows near a bucket edge take the missing
  neighbours from the tail or head rows of the adjacent non-empty buckets.

Bucket bounds come from the data: the minimum and maximum of the ordering
column, fetched with one small aggregate, cut into equal ranges.  The large
input is shuffled once, by (key, bucket).  With no keys the same code gives
global running values without an unpartitioned window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import default_parallelism

BUCKET = "_b"


@dataclass(frozen=True)
class Bucketing:
    """A monotone range bucketing of one ordering column.

    Either equal-width ranges (``low`` and ``width``) or ranges cut at sorted
    ``bounds``.  Any monotone bucketing gives the same results; it only
    decides how evenly the work is spread.
    """

    column: str
    low: int = 0
    width: int = 1
    bounds: tuple[float, ...] | None = None

    def assign(self, df: DataFrame, out: str = BUCKET, source: str | None = None
               ) -> DataFrame:
        """Add ``out``, the bucket of column ``source`` (default: the bucketed
        column) under this bucketing."""
        source = source or self.column
        if not self.bounds:
            return df.withColumn(out, F.floor(
                (F.col(source) - F.lit(self.low)) / F.lit(self.width)).cast("long"))
        from pyspark.ml.feature import Bucketizer

        tmp = f"{out}_d"
        splits = [float("-inf"), *self.bounds, float("inf")]
        placed = Bucketizer(splits=splits, inputCol=source, outputCol=tmp).transform(df)
        return placed.withColumn(out, F.col(tmp).cast("long")).drop(tmp)


def plan_buckets(df: DataFrame, column: str, num_buckets: int | None = None) -> Bucketing:
    """Ranges of ``column`` holding about equal numbers of rows.

    The bounds are approximate quantiles of the column, from one aggregate
    over that single column, so the ranges stay balanced however the values
    are spread (gaps, outliers, bursts).  Every input gets a range for each
    shuffle partition, and one more for each ``ROWS_PER_BUCKET`` rows, so a
    range stays small however large the input is.  Setting
    ``tidemark.bucket.<column>.width`` (and optionally ``.low``) in the
    session configuration skips that scan and uses equal-width ranges.
    """
    conf = df.sparkSession.conf
    fixed = conf.get(f"tidemark.bucket.{column}.width", None)
    if fixed:
        return Bucketing(column, int(conf.get(f"tidemark.bucket.{column}.low", "0")),
                         max(1, int(fixed)))
    if num_buckets is not None:
        return _quantile_buckets(df, column, num_buckets)[0]
    num_buckets = default_parallelism(df.sparkSession)
    found, rows = _quantile_buckets(df, column, num_buckets)
    if rows < ROWS_PER_BUCKET:
        return found
    num_buckets += rows // ROWS_PER_BUCKET
    return _quantile_buckets(df.sample(min(1.0, SAMPLE * num_buckets / rows), seed=0), column, num_buckets)[0]


ROWS_PER_BUCKET = 1_000_000
#: Rows sampled for each range once there are more than a few; they only place the bounds.
SAMPLE = 10_000


def _quantile_buckets(df: DataFrame, column: str, num_buckets: int) -> tuple[Bucketing, int]:
    """Ranges of about equal size, and the number of rows, from one pass."""
    probs = [i / num_buckets for i in range(1, num_buckets + 1)]
    accuracy = max(10_000, 20 * num_buckets)
    quantiles, rows = df.agg(F.percentile_approx(
        F.col(column).cast("double"), probs, accuracy), F.count(F.lit(1))).first()
    bounds = tuple(sorted({float(q) for q in (quantiles or [])[:-1]}))
    return (Bucketing(column, bounds=bounds) if bounds else Bucketing(column, 0, 2 ** 62)), rows


def _key_columns(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    """Non-null stand-ins for the key columns, so nulls group and join as one key."""
    names = []
    for i, k in enumerate(keys):
        field = df.schema[k]
        if not field.nullable:
            names.append(k)
            continue
        default = _default_for(field.dataType)
        df = df.withColumn(f"_kn{i}", F.col(k).isNull()).withColumn(
            f"_kv{i}", F.coalesce(F.col(k), default))
        names += [f"_kn{i}", f"_kv{i}"]
    return df, names


def _default_for(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.timestamp_seconds(F.lit(0)).cast(dtype)
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    return F.lit(0).cast(dtype)


def _helper_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("_kn") or c.startswith("_kv") or c == BUCKET]


# --------------------------------------------------------------------------
# running aggregates
# --------------------------------------------------------------------------

_KINDS = ("sum", "count", "max", "min", "first", "last")


def running(df: DataFrame, keys: list[str], order: list[str],
            aggs: dict[str, tuple[str, Column]], inclusive: bool = True,
            bucketing: Bucketing | None = None) -> DataFrame:
    """Add running aggregates per key in ``order``.

    ``aggs`` maps an output name to ``(kind, expression)``:

    * ``sum`` / ``max`` / ``min`` - over non-null values; null while none.
    * ``count`` - number of non-null values (use ``F.lit(1)`` to count rows).
    * ``first`` - the value on the earliest row in ``order`` (nulls included).
    * ``last`` - the value of the latest row whose value is non-null.

    ``inclusive=False`` gives the value over strictly earlier rows only.
    ``order[0]`` must be an integral column; it defines the buckets.
    """
    for kind, _ in aggs.values():
        if kind not in _KINDS:
            raise ValueError(f"unknown running aggregate {kind!r}")
    if bucketing is None:
        bucketing = plan_buckets(df, order[0])
    base, kcols = _key_columns(df, keys)
    base = bucketing.assign(base)
    order_struct = [F.col(o) for o in order]

    local_frame = Window.partitionBy(*kcols, BUCKET).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1)

    staged = base
    totals = []
    for name, (kind, expr) in aggs.items():
        staged = staged.withColumn(f"_v_{name}", expr)
        v = F.col(f"_v_{name}")
        if kind == "sum":
            loc, tot = F.sum(v), F.sum(v)
        elif kind == "count":
            loc, tot = F.count(v), F.count(v)
        elif kind == "max":
            loc, tot = F.max(v), F.max(v)
        elif kind == "min":
            loc, tot = F.min(v), F.min(v)
        elif kind == "first":
            s = F.struct(*order_struct, v.alias("v"))
            loc, tot = F.min(s), F.min(s)
        else:  # last non-null
            s = F.when(v.isNotNull(), F.struct(*order_struct, v.alias("v")))
            loc, tot = F.max(s), F.max(s)
        staged = staged.withColumn(f"_l_{name}", loc.over(local_frame))
        totals.append(tot.alias(f"_t_{name}"))

    summary = staged.groupBy(*kcols, BUCKET).agg(*totals)
    earlier = Window.partitionBy(*kcols).orderBy(BUCKET).rowsBetween(
        Window.unboundedPreceding, -1)
    offs = []
    for name, (kind, _) in aggs.items():
        t = F.col(f"_t_{name}")
        if kind in ("sum", "count"):
            o = F.sum(t)
        elif kind in ("max", "last"):
            o = F.max(t)
        else:  # min, first
            o = F.min(t)
        offs.append(o.over(earlier).alias(f"_o_{name}"))
    offsets = summary.select(*kcols, BUCKET, *offs)

    joined = staged.join(offsets, on=[*kcols, BUCKET], how="left")
    out = joined
    for name, (kind, _) in aggs.items():
        loc, off = F.col(f"_l_{name}"), F.col(f"_o_{name}")
        if kind == "sum":
            val = F.when(off.isNull(), loc).when(loc.isNull(), off).otherwise(off + loc)
        elif kind == "count":
            val = F.coalesce(off, F.lit(0)) + loc
        elif kind == "max":
            val = F.greatest(off, loc)
        elif kind == "min":
            val = F.least(off, loc)
        elif kind == "first":
            val = F.coalesce(off, loc)["v"]
        else:
            val = F.coalesce(loc, off)["v"]
        out = out.withColumn(name, val)
    drop = [c for c in out.columns if c.startswith(("_v_", "_l_", "_o_"))]
    return out.drop(*drop, *_helper_columns(out))


# --------------------------------------------------------------------------
# neighbours (lag / lead)
# --------------------------------------------------------------------------

def with_neighbors(df: DataFrame, keys: list[str], order: list[str], fields: list[str],
                   before: int = 0, after: int = 0, prefix: str = "",
                   bucketing: Bucketing | None = None) -> DataFrame:
    """Add ``{prefix}prev_1..before`` and ``{prefix}next_1..after`` columns.

    Each is a struct of ``fields`` taken from the row that many positions
    earlier / later among the same key's rows in ``order`` (null past the
    ends).  Also adds ``{prefix}rn`` when requested by callers through
    ``running``; positions themselves are not exposed here.
    """
    if bucketing is None:
        bucketing = plan_buckets(df, order[0])
    base, kcols = _key_columns(df, keys)
    base = bucketing.assign(base)
    part = Window.partitionBy(*kcols, BUCKET)
    w = part.orderBy(*order)
    rec = F.struct(*[F.col(f) for f in fields])
    osort = [F.col(o).alias(f"_o{i}") for i, o in enumerate(order)]

    staged = (base.withColumn("_rec", rec)
              .withColumn("_rn", F.row_number().over(w))
              .withColumn("_cnt", F.count(F.lit(1)).over(part)))
    for i in range(1, before + 1):
        staged = staged.withColumn(f"_lag{i}", F.lag("_rec", i).over(w))
    for i in range(1, after + 1):
        staged = staged.withColumn(f"_lead{i}", F.lead("_rec", i).over(w))

    ctx_parts = []
    bw = Window.partitionBy(*kcols).orderBy(BUCKET)
    if before:
        tails = (staged.where(F.col("_cnt") - F.col("_rn") < before)
                 .groupBy(*kcols, BUCKET)
                 .agg(F.collect_list(F.struct(*osort, F.col("_rec"))).alias("_tail")))
        gathered = F.sort_array(F.flatten(F.collect_list("_tail").over(
            bw.rowsBetween(-before, -1))))
        tails = tails.withColumn("_gathered", gathered).withColumn(
            "_prev_ctx",
            F.transform(
                F.slice("_gathered", F.greatest(F.size("_gathered") - before + 1, F.lit(1)),
                        F.lit(before)),
                lambda x: x["_rec"]))
        ctx_parts.append(tails.select(*kcols, BUCKET, "_prev_ctx"))
    if after:
        heads = (staged.where(F.col("_rn") <= after)
                 .groupBy(*kcols, BUCKET)
                 .agg(F.collect_list(F.struct(*osort, F.col("_rec"))).alias("_head")))
        heads = heads.withColumn(
            "_next_ctx",
            F.transform(
                F.slice(F.sort_array(F.flatten(F.collect_list("_head").over(
                    bw.rowsBetween(1, after)))), 1, after),
                lambda x: x["_rec"]))
        ctx_parts.append(heads.select(*kcols, BUCKET, "_next_ctx"))

    out = staged
    for ctx in ctx_parts:
        out = out.join(ctx, on=[*kcols, BUCKET], how="left")
    rn, cnt = F.col("_rn"), F.col("_cnt")
    for i in range(1, before + 1):
        ctx = F.col("_prev_ctx")
        from_ctx = F.get(ctx, F.size(ctx) - (F.lit(i) - rn + 1))
        out = out.withColumn(f"{prefix}prev_{i}",
                             F.when(rn > i, F.col(f"_lag{i}")).otherwise(from_ctx))
    for i in range(1, after + 1):
        rn_end = cnt - rn + 1
        from_ctx = F.get(F.col("_next_ctx"), F.lit(i) - rn_end)
        out = out.withColumn(f"{prefix}next_{i}",
                             F.when(rn_end > i, F.col(f"_lead{i}")).otherwise(from_ctx))
    drop = ["_rec", "_rn", "_cnt", "_prev_ctx", "_next_ctx"]
    drop += [f"_lag{i}" for i in range(1, before + 1)]
    drop += [f"_lead{i}" for i in range(1, after + 1)]
    return out.drop(*[c for c in drop if c in out.columns], *_helper_columns(out))
