"""The range-partitioned previous-row lookup must equal a plain per-key lag,
including when one key holds most of the rows and spans many partitions."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from meterwise.operators.ordered import previous_in_order


def _rows(seed: int = 7):
    rng = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(3000):
        # About 60% of the rows belong to one hot key; a few keys are NULL.
        r = rng.random()
        key = "hot" if r < 0.6 else (None if r < 0.62 else f"k{rng.randrange(40)}")
        ts = None if rng.random() < 0.01 else base + dt.timedelta(seconds=rng.randrange(5000))
        seq = rng.randrange(5)  # repeated (key, ts, seq) triples are ties
        rows.append((key, ts, seq, i))
    return rows


def _brute(df):
    w = Window.partitionBy("k").orderBy("ts", "seq", "i")
    return df.withColumn("prev", F.lag("ts").over(w))


@pytest.mark.parametrize("partitions", [1, 7, 64])
def test_previous_matches_plain_lag(spark, partitions):
    df = spark.createDataFrame(_rows(), "k string, ts timestamp, seq int, i int")
    got = previous_in_order(df, "k", ["ts", "seq"], "ts", "prev", tie=[F.col("i")], partitions=partitions)
    assert got.columns == ["k", "ts", "seq", "i", "prev"]
    assert _same(got, _brute(df))


def _same(got, want) -> bool:
    g = sorted(got.collect(), key=lambda r: r["i"])
    w = sorted(want.collect(), key=lambda r: r["i"])
    assert len(g) == len(w)
    for a, b in zip(g, w):
        assert a["prev"] == b["prev"], (a, b)
    return True


def test_hot_key_is_split_over_partitions(spark):
    df = spark.createDataFrame(_rows(), "k string, ts timestamp, seq int, i int")
    parts = (
        df.repartitionByRange(16, "k", "ts", "seq")
        .filter(F.col("k") == "hot")
        .select(F.spark_partition_id().alias("p"))
        .distinct()
        .count()
    )
    assert parts > 4


def test_dropping_a_column_keeps_the_values(spark):
    """Later steps may need fewer columns than were given."""
    rows = spark.range(400_000, numPartitions=16).select(
        F.pmod(F.xxhash64("id"), F.lit(50)).cast("string").alias("k"), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(10**12)).alias("ts"), "id",
        F.repeat(F.lit("x"), 20).alias("unused"),
    )
    got = previous_in_order(rows, "k", ["ts", "id"], "ts", "prev", partitions=32).drop("unused")
    want = rows.select("id", F.lag("ts").over(Window.partitionBy("k").orderBy("ts", "id")).alias("want"))
    compared = got.join(want, "id").agg(F.count("*").alias("n"), F.count_if(~F.col("prev").eqNullSafe(F.col("want"))).alias("wrong")).first()
    assert (compared["n"], compared["wrong"]) == (400_000, 0)


def test_value_must_be_an_order_column(spark):
    df = spark.createDataFrame(_rows()[:10], "k string, ts timestamp, seq int, i int")
    with pytest.raises(ValueError):
        previous_in_order(df, "k", ["ts"], "i", "prev")
