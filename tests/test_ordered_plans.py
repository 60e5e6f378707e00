"""The bucketed prefix and neighbour plans agree with plain window functions.

Buckets are forced to be tiny so that keys span many buckets, many buckets
are empty, and neighbours cross several bucket edges.
"""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.plans.ordered import Bucketing, running, with_neighbors


def _data(spark, n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    seq = 0
    for _ in range(n):
        seq += rnd.choice([1, 1, 2, 5, 40])
        key = rnd.choice(["a", "a", "a", "b", "c", None])  # 'a' is a hot key
        ts = rnd.randint(0, 50)
        vc = rnd.choice([None, rnd.randint(-5, 20)])
        rows.append((seq, key, ts, vc))
    return spark.createDataFrame(rows, "seq BIGINT, k STRING, ts BIGINT, vc INT")


def test_running_matches_windows(spark):
    df = _data(spark)
    for width in (1, 3, 17, 10_000):
        b = Bucketing("seq", 0, width)
        got = running(df, ["k"], ["seq"], {
            "s": ("sum", F.col("vc").cast("long")), "c": ("count", F.lit(1)),
            "mx": ("max", F.col("vc")), "mn": ("min", F.col("vc")),
            "f": ("first", F.col("ts")), "l": ("last", F.col("vc"))}, bucketing=b)
        w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
        want = df.select("seq", F.sum(F.col("vc").cast("long")).over(w).alias("s"),
                         F.count(F.lit(1)).over(w).alias("c"), F.max("vc").over(w).alias("mx"),
                         F.min("vc").over(w).alias("mn"), F.first("ts").over(w).alias("f"),
                         F.last("vc", ignorenulls=True).over(w).alias("l"))
        a = got.select("seq", "s", "c", "mx", "mn", "f", "l")
        assert a.exceptAll(want).count() == 0 and want.exceptAll(a).count() == 0


def test_running_exclusive_global(spark):
    df = _data(spark)
    got = running(df, [], ["seq"], {"m": ("max", F.col("ts"))}, inclusive=False,
                  bucketing=Bucketing("seq", 0, 7))
    w = Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("seq", F.max("ts").over(w).alias("m"))
    assert got.select("seq", "m").exceptAll(want).count() == 0


def test_neighbors_match_lag_lead(spark):
    df = _data(spark)
    rec = F.struct("seq", "vc")
    for width in (1, 2, 9, 10_000):
        got = with_neighbors(df, ["k"], ["ts", "seq"], ["seq", "vc"], before=3, after=2,
                             bucketing=Bucketing("ts", 0, width))
        w = Window.partitionBy("k").orderBy("ts", "seq")
        want = df.select("seq", *[F.lag(rec, i).over(w).alias(f"prev_{i}") for i in (1, 2, 3)],
                         *[F.lead(rec, i).over(w).alias(f"next_{i}") for i in (1, 2)])
        cols = ["seq", "prev_1", "prev_2", "prev_3", "next_1", "next_2"]
        a = got.select(*cols)
        assert a.exceptAll(want).count() == 0 and want.exceptAll(a).count() == 0


def test_quantile_buckets_stay_balanced_with_gaps(spark):
    from tidemark.plans.ordered import plan_buckets

    # most arrival positions are small, a few sit very far away
    rows = [(i if i % 100 else 10**15 + i,) for i in range(20_000)]
    df = spark.createDataFrame(rows, "seq BIGINT")
    b = plan_buckets(df, "seq", num_buckets=16)
    sizes = [r["count"] for r in b.assign(df).groupBy("_b").count().collect()]
    assert len(sizes) >= 12
    assert max(sizes) <= 3 * (sum(sizes) / len(sizes))


def test_running_with_quantile_buckets(spark):
    from tidemark.plans.ordered import plan_buckets

    df = _data(spark)
    b = plan_buckets(df, "seq", num_buckets=11)
    assert b.bounds
    got = running(df, ["k"], ["seq"], {"s": ("sum", F.col("vc").cast("long"))}, bucketing=b)
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("seq", F.sum(F.col("vc").cast("long")).over(w).alias("s"))
    assert got.select("seq", "s").exceptAll(want).count() == 0


def test_default_bucket_count_follows_input_size(spark, monkeypatch):
    from tidemark.plans import ordered

    monkeypatch.setattr(ordered, "ROWS_PER_BUCKET", 1000)
    for rows, buckets in ((100, 4), (2000, 6), (20_000, 24)):
        df = spark.range(rows).withColumnRenamed("id", "seq")
        b = ordered.plan_buckets(df, "seq")
        assert len(b.bounds) == buckets - 1
        sizes = [r["count"] for r in b.assign(df).groupBy("_b").count().collect()]
        assert max(sizes) <= 2 * min(sizes)


def test_bounds_follow_a_table_that_grows(spark, tmp_path):
    from tidemark.plans.ordered import plan_buckets

    path = str(tmp_path / "t")
    read = lambda: plan_buckets(spark.read.schema("seq BIGINT").parquet(path), "seq").bounds
    spark.range(100).withColumnRenamed("id", "seq").write.parquet(path)
    before = read()
    spark.range(100, 10_000).withColumnRenamed("id", "seq").write.mode("append").parquet(path)
    assert max(read()) > 50 * max(before)
