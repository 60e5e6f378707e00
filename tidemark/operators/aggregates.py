"""Final and running aggregates per key.

"Running" operators emit one row per input row: the aggregate over the key's
rows up to and including that row in arrival order (``seq``).  They are built
on :func:`tidemark.plans.ordered.running`, so a hot key is split into ranges
of ``seq`` and never lands whole in one task.  Final aggregates are plain
``groupBy`` with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..plans.ordered import _default_for, _key_columns, plan_buckets, running, with_neighbors
from ..session import ship_package


def _vc_long(vc: str = "vc") -> Column:
    return F.col(vc).cast("long")


def count_by(df: DataFrame, keys: list[str], name: str = "cnt") -> DataFrame:
    """Row count per distinct key combination (nulls form their own group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def running_count(df: DataFrame, keys: list[str], order: list[str] | None = None,
                  name: str = "cnt") -> DataFrame:
    """Rows of the same key up to and including each row."""
    return running(df, keys, order or ["seq"], {name: ("count", F.lit(1))})


def running_sum(df: DataFrame, keys: list[str], value: str = "vc",
                name: str = "vc_sum") -> DataFrame:
    """Sum of non-null values so far per key (64-bit; null while none)."""
    return running(df, keys, ["seq"], {name: ("sum", _vc_long(value))})


def running_reduce(df: DataFrame, keys: list[str], value: str = "vc", time: str = "ts"
                   ) -> DataFrame:
    """Fold that sums ``value`` and keeps the first row's ``time``."""
    return running(df, keys, ["seq"], {"first_ts": ("first", F.col(time)),
                                       "vc_sum": ("sum", _vc_long(value))})


def running_max(df: DataFrame, keys: list[str], value: str = "vc", time: str = "ts"
                ) -> DataFrame:
    """Greatest non-null value so far; other fields stay from the first row."""
    return running(df, keys, ["seq"], {"first_ts": ("first", F.col(time)),
                                       "vc_max": ("max", F.col(value))})


def running_max_by(df: DataFrame, keys: list[str], value: str = "vc", time: str = "ts"
                   ) -> DataFrame:
    """The whole row holding the greatest value so far; the earliest wins ties."""
    best = F.when(F.col(value).isNotNull(),
                  F.struct(F.col(value).alias("v"), (-F.col("seq")).alias("neg_seq"),
                           F.col("seq").alias("seq"), F.col(time).alias("ts")))
    out = running(df, keys, ["seq"], {"_best": ("max", best)})
    return (out.withColumn("max_seq", F.col("_best.seq"))
            .withColumn("max_ts", F.col("_best.ts"))
            .withColumn("max_vc", F.col("_best.v")).drop("_best"))


def running_avg(df: DataFrame, keys: list[str], value: str = "vc") -> DataFrame:
    """Mean of non-null values so far, as a double, from a 64-bit sum and a count."""
    out = running(df, keys, ["seq"], {"_s": ("sum", _vc_long(value)),
                                      "_n": ("count", F.col(value))})
    return out.withColumn("vc_avg", F.when(F.col("_n") > 0, F.col("_s") / F.col("_n"))
                          ).drop("_s", "_n")


def changelog(df: DataFrame, keys: list[str], value: str = "vc") -> DataFrame:
    """An updating per-key running sum as insert / retract / update records.

    The key's first row with a non-null sum gives ``+I``; each later row that
    changes the sum gives ``-U`` (old value) and ``+U`` (new value); an
    unchanged sum gives nothing.  ``retract`` is false only for ``-U``.  The
    old value is the new one minus this row's contribution, so one running
    pass gives both.
    """
    sums = running(df, keys, ["seq"], {"cur": ("sum", _vc_long(value)),
                                       "_n": ("count", F.col(value))})
    this = F.coalesce(_vc_long(value), F.lit(0))
    n_before = F.col("_n") - F.when(F.col(value).isNotNull(), 1).otherwise(0)
    prev = F.when(n_before > 0, F.col("cur") - this)
    rec_t = "array<struct<op:string,vc_sum:bigint>>"
    recs = (F.when(F.col("cur").isNull(), F.array().cast(rec_t))
            .when(prev.isNull(), F.array(F.struct(F.lit("+I").alias("op"),
                                                  F.col("cur").alias("vc_sum"))))
            .when(prev == F.col("cur"), F.array().cast(rec_t))
            .otherwise(F.array(F.struct(F.lit("-U").alias("op"), prev.alias("vc_sum")),
                               F.struct(F.lit("+U").alias("op"), F.col("cur").alias("vc_sum")))))
    out = sums.select(*keys, "seq", F.inline(recs))
    return out.withColumn("retract", F.col("op") != "-U")


def top_n_ranked(df: DataFrame, keys: list[str], value: str = "vc", n: int = 2) -> DataFrame:
    """Each key's ``n`` largest non-null values as ``(value, rank)`` rows.

    Ties take separate ranks.  A first pass keeps the top ``n`` per key and
    input split, so no group is larger than one split however many rows a
    key holds; the second pass ranks at most ``n`` candidates per split.
    """
    vals = (df.where(F.col(value).isNotNull()).select(*keys, value, "seq")
            .withColumn("_split", F.spark_partition_id()))
    w1 = Window.partitionBy(*keys, "_split").orderBy(F.col(value).desc(), F.col("seq"))
    cand = vals.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= n)
    w2 = Window.partitionBy(*keys).orderBy(F.col(value).desc(), F.col("seq"))
    return (cand.withColumn("rank", F.row_number().over(w2).cast("int"))
            .where(F.col("rank") <= n).select(*keys, value, "rank"))


def running_top_n(df: DataFrame, keys: list[str], value: str = "vc", n: int = 3,
                  name: str = "top3") -> DataFrame:
    """After each row, the key's ``n`` largest non-null values so far, descending.

    Equal values stay as separate entries.  The key's rows are split into
    ranges of ``seq``.  The top ``n`` of every range comes from a window rank
    (a small table); the top ``n`` of all earlier ranges of the key is folded
    from it and enters each range as a seed row.  Inside a range one sorted
    pass keeps at most ``n`` values per key, so the cost is linear in rows.
    """
    bucketing = plan_buckets(df, "seq")
    base, kcols = _key_columns(df, keys)
    b = bucketing.assign(base, "_b")
    kv = F.col(value)
    # every non-empty range keeps a row, even one whose values are all null
    wr = Window.partitionBy(*kcols, "_b").orderBy(kv.desc_nulls_last(), F.col("seq"))
    tops = (b.select(*kcols, "_b", value, "seq")
            .withColumn("_r", F.row_number().over(wr)).where(F.col("_r") <= n)
            .groupBy(*kcols, "_b").agg(F.collect_list(kv).alias("_tops")))
    # the carry into a range is the top n over the tops of all earlier
    # ranges: one sorted pass per key over the small per-range table
    value_type = b.schema[value].dataType
    seed_schema = T.StructType([b.schema[c] for c in kcols] + [
        T.StructField("_b", T.LongType()), T.StructField("_carry", T.ArrayType(value_type))])

    def carry_fold(batches):
        current, best = None, []
        for pdf in batches:
            carries = []
            for rec in zip(*[pdf[c] for c in kcols], pdf["_tops"]):
                k, tops_here = rec[:-1], rec[-1]
                if k != current:
                    current, best = k, []
                carries.append(list(best))
                best = sorted(best + [x for x in tops_here if x == x], reverse=True)[:n]
            yield pdf[[*kcols, "_b"]].assign(_carry=carries)

    seeds = (tops.repartition(*kcols).sortWithinPartitions(*kcols, "_b")
             .mapInPandas(carry_fold, seed_schema))
    data_cols = [c for c in b.columns]
    rows = b.withColumn("_carry", F.lit(None).cast("array<int>")).withColumn("_seed", F.lit(False))
    # seed rows carry typed placeholder values rather than nulls, so integer
    # columns keep an integer type on their way through pandas
    seed_rows = seeds.select(*[F.col(c) if c in seeds.columns else _default_for(
        b.schema[c].dataType).alias(c) for c in data_cols], "_carry",
        F.lit(True).alias("_seed"))
    both = rows.unionByName(seed_rows)
    group_cols = [*kcols, "_b"]
    ordered = both.repartition(*group_cols).sortWithinPartitions(
        *group_cols, F.col("_seed").desc(), "seq")
    out_schema = T.StructType([f for f in b.schema.fields] + [
        T.StructField(name, T.ArrayType(T.IntegerType()), False)])

    def fold(batches):
        current, top = None, []
        for pdf in batches:
            keys_now = list(zip(*[pdf[c] for c in group_cols])) if len(pdf) else []
            seeds_now = pdf["_seed"].tolist()
            carries = pdf["_carry"].tolist()
            values = pdf[value].tolist()
            keep, tops_out = [], []
            for i, gk in enumerate(keys_now):
                if gk != current:
                    current, top = gk, []
                if seeds_now[i]:
                    top = [int(x) for x in (carries[i] if carries[i] is not None else [])]
                    continue
                v = values[i]
                if v is not None and v == v:
                    top = sorted(top + [int(v)], reverse=True)[:n]
                keep.append(i)
                tops_out.append(list(top))
            part = pdf.iloc[keep].drop(columns=["_carry", "_seed"]).reset_index(drop=True)
            part[name] = tops_out
            yield part

    ship_package(df.sparkSession)
    result = ordered.mapInPandas(fold, out_schema)
    return result.drop("_b", *[c for c in result.columns if c.startswith(("_kn", "_kv"))])


def count_tumble(df: DataFrame, keys: list[str], size: int = 5, value: str = "vc"
                 ) -> DataFrame:
    """Sum of ``value`` over each full group of ``size`` consecutive rows per key.

    Rows are numbered 1, 2, ... per key in ``seq`` order; group ``g`` holds rows
    ``size*g - size + 1`` to ``size*g``; a trailing partial group gives nothing.
    """
    numbered = running(df, keys, ["seq"], {"_rn": ("count", F.lit(1))})
    grouped = numbered.withColumn("group_no", F.floor((F.col("_rn") - 1) / size) + 1)
    return (grouped.groupBy(*keys, "group_no")
            .agg(F.count(F.lit(1)).alias("_n"), F.max("seq").alias("last_seq"),
                 F.sum(_vc_long(value)).alias("vc_sum"))
            .where(F.col("_n") == size).drop("_n")
            .withColumn("group_no", F.col("group_no").cast("long")))


def count_slide(df: DataFrame, keys: list[str], size: int = 5, slide: int = 2,
                value: str = "vc") -> DataFrame:
    """On every ``slide``-th row of a key, the sum of the last ``size`` rows or fewer."""
    bucketing = plan_buckets(df, "seq")
    numbered = running(df, keys, ["seq"], {"row_no": ("count", F.lit(1))}, bucketing=bucketing)
    near = with_neighbors(numbered, keys, ["seq"], [value], before=size - 1, bucketing=bucketing)
    terms = [F.col(value).cast("long")] + [
        F.col(f"prev_{i}")[value].cast("long") for i in range(1, size)]
    any_val = F.coalesce(*terms)
    total = sum((F.coalesce(t, F.lit(0)) for t in terms[1:]), F.coalesce(terms[0], F.lit(0)))
    return (near.where(F.col("row_no") % slide == 0)
            .select(*keys, F.col("row_no").cast("long").alias("row_no"), "seq",
                    F.when(any_val.isNotNull(), total).alias("vc_sum")))


def moving_sum(df: DataFrame, keys: list[str], order: list[str], value: str = "vc",
               preceding: int = 2, name: str = "moving_sum") -> DataFrame:
    """Sum of non-null ``value`` over each row and up to ``preceding`` rows
    before it in ``order`` (null if all are null)."""
    near = with_neighbors(df, keys, order, [value], before=preceding)
    terms = [F.col(value).cast("long")] + [
        F.col(f"prev_{i}")[value].cast("long") for i in range(1, preceding + 1)]
    total = sum((F.coalesce(t, F.lit(0)) for t in terms[1:]), F.coalesce(terms[0], F.lit(0)))
    out = near.withColumn(name, F.when(F.coalesce(*terms).isNotNull(), total))
    return out.drop(*[f"prev_{i}" for i in range(1, preceding + 1)])


def first_per_group(df: DataFrame, keys: list[str], order: str = "seq") -> DataFrame:
    """The earliest row (smallest ``order``) of each key combination.

    A ``min`` over a struct led by ``order`` is a partially aggregated
    reduction, so a hot group costs one row per map task, not a sort.
    """
    cols = [c for c in df.columns if c != order]
    best = F.min(F.struct(F.col(order), *[F.col(c) for c in cols])).alias("_r")
    return df.groupBy(*[F.col(k).alias(f"_g{i}") for i, k in enumerate(keys)]) \
        .agg(best).select("_r.*")


def latest_per_group(df: DataFrame, keys: list[str], order: str = "seq") -> DataFrame:
    """The latest row (greatest ``order``) of each key combination."""
    cols = [c for c in df.columns if c != order]
    best = F.max(F.struct(F.col(order), *[F.col(c) for c in cols])).alias("_r")
    return df.groupBy(*[F.col(k).alias(f"_g{i}") for i, k in enumerate(keys)]) \
        .agg(best).select("_r.*")
