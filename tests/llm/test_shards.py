"""Balanced shards: even counts, gapless slots, groups kept together."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from meterwise.llm.shards import balanced_shards, sized


def check(rows, shards):
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert set(slots) <= set(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots[s]) for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1


def test_even_shards_keep_groups_together(spark):
    texts = [f"own {i}" for i in range(3000)] + [f"pair {i // 2}" for i in range(1200)] + [f"ten {i // 10}" for i in range(1000)] + ["hot é"] * 2000 + [None] * 5
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = balanced_shards(sized(docs), 10).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    check(rows, 10)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 16, zlib.crc32(data))
    places = defaultdict(Counter)
    for r in rows:
        places[texts[r.doc_id]][r.shard] += 1
    cut = sum(len(p) > 1 for text, p in places.items() if text != "hot é")
    assert cut <= 0.05 * 700, cut
    assert max(places["hot é"].values()) >= 400  # twice what an even spread would put there


def test_odd_rows(spark):
    schema = "doc_id bigint, text string, shard string"
    assert balanced_shards(sized(spark.createDataFrame([], schema)), 4).collect() == []
    rows = [(None, None, ""), (None, "", ""), (7, "a", ""), (7, "a", ""), (7, "b", ""), (8, "a", "")]
    found = balanced_shards(sized(spark.createDataFrame(rows, schema)), 4).collect()
    assert len(found) == len(rows)
    check(found, 4)


def test_groups_of_ten_stay_whole(spark):
    """Nine tenths of the documents have nine copies each."""
    n = 8000
    rows = spark.range(n).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 9 * n // 10, F.floor(F.col("id") / 10)).alias("link"))
    found = balanced_shards(rows, shards=20).toPandas()
    assert found.groupby("link")["shard"].nunique().max() == 1 and set(found["shard"].value_counts()) == {n // 20}


def test_a_group_of_a_third_fills_shards(spark):
    n = 6000
    rows = spark.range(n).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, F.lit(1).cast("bigint")).when(F.col("id") % 3 == 1, F.floor(F.col("id") / 12) + 5).alias("link"))
    found = balanced_shards(rows, shards=40).toPandas()
    parts = found.groupby("link")["shard"].nunique()
    assert parts[1] <= 15 and (parts.drop(1) > 1).mean() < 0.02 and set(found["shard"].value_counts()) == {n // 40}
