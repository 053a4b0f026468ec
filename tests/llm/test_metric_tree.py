"""Greatest inner products against a comparison with all vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from meterwise.llm import metric_tree
from meterwise.llm.metric_tree import MetricTree, grown_pages, lifted, top_products

SCHEMA = "vec_id bigint, vector array<bigint>, rank string"


def direct(rows, asked, count):
    found = set()
    for query_id, query in rows:
        if asked(query_id):
            scores = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in rows if i != query_id)[:count]
            found |= {(query_id, n, i, -score) for n, (score, i) in enumerate(scores, 1)}
    return found


def made_up(n, seed=0):
    """Clusters of different lengths, copies, and vectors of zeros."""
    r = np.random.default_rng(seed)
    centres = r.integers(-300, 300, (12, 8))
    vectors = centres[r.integers(0, 12, n)] + r.integers(-20, 20, (n, 8))
    vectors[: n // 3] = vectors[0]
    vectors[n // 3 : n // 3 + 5] = 0
    return [(i, v.tolist()) for i, v in enumerate(vectors)]


def test_search_in_one_tree_skips_pages():
    rows = made_up(3000)
    longest = max(np.linalg.norm(v) for _, v in rows) * (1 + 1e-12)
    points = lifted([v for _, v in rows], 8, longest)
    columns = ["page", "above", "centre", "radius", "to_above", "ids", "to_centre", "points"]
    tree = MetricTree(pd.DataFrame(grown_pages(np.array([i for i, _ in rows]), points), columns=columns), longest)
    assert sum(len(ids) for ids, _, _ in tree.pages.values()) == len(rows)
    for asked in range(5, 3000, 211):
        got = tree.nearest(asked, lifted([rows[asked][1]], 8)[0], 4, -np.inf)
        assert {(asked, n, i, s) for n, (s, i) in enumerate(got, 1)} == direct(rows, lambda i: i == asked, 4)
        assert tree.nearest(asked, lifted([rows[asked][1]], 8)[0], 4, got[1][0]) == [x for x in got if x[0] >= got[1][0]]


def test_search_reads_pages_without_copying(monkeypatch):
    rows = made_up(2000, seed=2)
    ids = np.array([i // 2 for i, _ in rows])  # each id twice: its rows are no results of each other's search
    longest = max(np.linalg.norm(v) for _, v in rows) * (1 + 1e-12)
    columns = ["page", "above", "centre", "radius", "to_above", "ids", "to_centre", "points"]
    tree = MetricTree(pd.DataFrame(grown_pages(ids, lifted([v for _, v in rows], 8, longest)), columns=columns), longest)
    read, products = [], metric_tree._products
    monkeypatch.setattr(metric_tree, "_products", lambda points, *rest: read.append(points) or products(points, *rest))
    for asked in range(3, 1000, 101):
        query = rows[2 * asked][1]
        scores = sorted((-sum(a * b for a, b in zip(query, v)), int(i)) for i, (_, v) in zip(ids, rows) if i != asked)
        assert tree.nearest(asked, lifted([query], 8)[0], 4, -np.inf) == [(-score, i) for score, i in scores[:4]]
    held = [points for _, _, points in tree.pages.values()]
    assert read and all(any(np.shares_memory(points, page) for page in held) for points in read if len(points))


def test_results_equal_a_comparison_with_all(spark, monkeypatch):
    monkeypatch.setattr(metric_tree, "TREE", 150)
    monkeypatch.setattr(metric_tree, "QUERIES", 20)
    rows = made_up(900, seed=4)
    odd = [(5000, None, "clash"), (None, [1] * 8, "clash"), (5050, [1, None], "clash")]
    table = spark.createDataFrame([(*row, "clash") for row in rows] + odd, SCHEMA)
    found = top_products(table, F.col("vec_id") % 50 == 0)
    assert {tuple(r) for r in found.collect()} == direct(rows, lambda i: i % 50 == 0, 5)


def test_small_and_large_numbers(spark):
    rows = [(0, [2**31, 5]), (1, [2**31 - 1, 7]), (2, [2**31 - 1, 8]), (3, [1])]
    table = spark.createDataFrame([(*row, None) for row in rows], SCHEMA)
    assert {tuple(r) for r in top_products(table, F.lit(True)).collect()} == direct(rows, lambda i: True, 5)
    assert top_products(table.limit(1), F.lit(True)).collect() == top_products(table.limit(0), F.lit(True)).collect() == []
