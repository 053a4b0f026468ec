"""Identity clusters must equal the connected components found by a plain
union-find, labelled with the smallest id of each component."""

from __future__ import annotations

import os
import random

import duckdb
import pytest

from meterwise.operators import identity as ops
from meterwise.plans import identity


def _union_find(pairs):
    parent: dict = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        for x in (a, b):
            if x is not None:
                parent.setdefault(x, x)
        if a is not None and b is not None:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members: dict = {}
    for x in parent:
        members.setdefault(find(x), []).append(x)
    return {x: min(group) for group in members.values() for x in group}


def _table_links(data_dir: str):
    con = duckdb.connect()
    parts = [("product_events", "anonymous_id"), ("web_page_views", "anonymous_id"), ("alias_calls", "previous_id")]
    rows = []
    for table, child in parts:
        path = os.path.join(data_dir, f"{table}.parquet")
        rows += con.execute(f"SELECT {child}, user_id FROM read_parquet('{path}')").fetchall()
    return rows


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_clusters_match_union_find_on_tables(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {r["id"]: r["cluster_id"] for r in identity.identity_clusters(spark, data_dir).collect()}
    assert got == _union_find(_table_links(data_dir))


def test_clusters_on_long_chains_hubs_and_loops(spark):
    rng = random.Random(3)
    ids = [f"n{rng.randrange(10**9):09d}" for _ in range(600)]
    chain = ids[:300]
    pairs = list(zip(chain, chain[1:]))  # one long path with shuffled ids
    hub = ids[300]
    pairs += [(hub, x) for x in ids[301:450]]  # a hub linked to many ids
    loop = ids[450:500]
    pairs += list(zip(loop, loop[1:] + loop[:1]))  # a cycle
    pairs += [(x, x) for x in ids[500:520]]  # self links: single-id clusters
    pairs += [(x, None) for x in ids[520:540]] + [(None, x) for x in ids[540:560]] + [(None, None)]
    pairs += [(ids[10], ids[460]), (ids[460], ids[10])]  # joins the path and the cycle, twice
    rng.shuffle(pairs)
    links = spark.createDataFrame(pairs, "a string, b string")
    got = {r["id"]: r["cluster_id"] for r in ops.identity_clusters(links).collect()}
    assert got == _union_find(pairs)
