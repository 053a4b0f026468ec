"""Near-duplicate embeddings against a comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np

from meterwise.llm.vectors import near_vectors, usable

SCHEMA = "vec_id bigint, embedding array<float>, label int, copies string"


def cosine(x, y):
    size = max(len(x), len(y))
    x, y = (np.pad(np.array(v, float), (0, size - len(v))) for v in (x, y))
    return x @ y / (np.linalg.norm(x) * np.linalg.norm(y))


def wanted(rows, least=0.98):
    """(n_links, component_id) of each row, by comparing all pairs."""
    ok = [v is not None and len(v) > 0 and all(c is not None and math.isfinite(c) for c in v) and any(v) for _, v, _, _ in rows]
    n, root = [0] * len(rows), list(range(len(rows)))
    for i, (a, x, label, _) in enumerate(rows):
        for j, (b, y, other, _) in enumerate(rows[:i]):
            if ok[i] and ok[j] and None not in (a, b, label, other) and label == other and cosine(x, y) >= least:
                n[i] += 1
                n[j] += 1
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    return [(n[i], min((rows[j][0] for j in range(len(rows)) if root[j] == root[i]), default=None)) for i in range(len(rows))]


def made_up_rows(dims=24, seed=3):
    r = np.random.default_rng(seed)
    rows = []
    for group in range(30):
        seed_vector = r.standard_normal(dims)
        for _ in range(r.integers(1, 12)):
            noise = r.standard_normal(dims) * r.choice([0.05, 0.12, 0.2])
            rows.append((len(rows) * 3 % 1009, [float(np.float32(x)) for x in seed_vector + noise], group % 3, "x"))
    return rows


def test_links_and_groups_equal_a_comparison_of_all_pairs(spark):
    rows = made_up_rows()
    odd = [
        (2000, rows[0][1], rows[0][2], None), (2001, [2 * x for x in rows[0][1]], rows[0][2], ""), (2002, rows[0][1], None, ""),
        (2003, None, 0, ""), (2004, [], 0, ""), (2005, [0.0] * 24, 0, ""), (2006, [0.0] * 24, 0, ""), (2007, [None] + [1.0] * 23, 0, ""),
        (2008, [float("nan")] + [1.0] * 23, 0, ""), (2009, [float("inf")] + [1.0] * 23, 0, ""), (2010, [1.0, 2.0], 0, ""), (2011, [1.0, 2.0], 0, ""),
        (2012, [1.0, 2.0, 0.0], 0, ""), (2013, [1e30] * 24, 1, ""), (2014, [1e-30] * 24, 1, ""), (None, rows[0][1], rows[0][2], ""),
    ]
    rows += odd
    found = near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    want = {row[0]: w for row, w in zip(rows, wanted(rows))}
    assert len(found) == len(rows)
    assert {x.vec_id: (x.n_links, x.component_id) for x in found} == want
    assert all(x.kept == (x.vec_id == x.component_id) for x in found)


def test_a_repeated_row_counts_as_one_more_vector(spark):
    rows = [(1, [1.0, 0.5], 0, ""), (1, [1.0, 0.5], 0, ""), (2, [0.5, -1.0], 0, "")]
    found = near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((x.vec_id, x.n_links, x.component_id) for x in found) == [(1, 1, 1), (1, 1, 1), (2, 0, 2)]


def test_recall_of_the_tables_on_hard_pairs(spark):
    """Pairs just above the limit: at least nine in ten must be found, and nothing below it."""
    r = np.random.default_rng(5)
    rows, near = [], 0
    for i in range(1500):
        x = r.standard_normal(64)
        x /= np.linalg.norm(x)
        side = r.standard_normal(64)
        side -= side @ x * x
        side /= np.linalg.norm(side)
        c = r.choice([0.9805, 0.985, 0.979])
        near += c >= 0.98
        rows += [(2 * i, x.tolist(), 0, ""), (2 * i + 1, (c * x + math.sqrt(1 - c * c) * side).tolist(), 0, "")]
    links = near_vectors(spark.createDataFrame(rows, SCHEMA)).groupBy().sum("n_links").collect()[0][0]
    assert 0.9 * 2 * near <= links <= 2 * near


def test_recall_with_a_strong_common_direction(spark):
    """Unrelated vectors with an average cosine of 0.8, as many text encoders give them."""
    r = np.random.default_rng(8)
    common = np.zeros(64)
    common[0] = 1
    rows = []
    for i in range(1500):
        x = r.standard_normal(64)
        x = math.sqrt(0.8) * common + math.sqrt(0.2) * x / np.linalg.norm(x)
        x /= np.linalg.norm(x)
        side = r.standard_normal(64)
        side -= side @ x * x
        y = 0.981 * x + math.sqrt(1 - 0.981**2) * side / np.linalg.norm(side)
        rows += [(2 * i, x.tolist(), 0, ""), (2 * i + 1, y.tolist(), 0, "")]
    units = np.array([v for _, v, _, _ in rows], np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    wanted_ends = int((units @ units.T >= 0.98).sum()) - len(rows)
    links = near_vectors(spark.createDataFrame(rows, SCHEMA)).groupBy().sum("n_links").collect()[0][0]
    assert 0.9 * wanted_ends <= links <= wanted_ends


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_usable_vectors(spark):
    rows = spark.createDataFrame([(1, [0.0, 1.0], 0, ""), (2, [0.0], 0, ""), (3, [], 0, ""), (4, None, 0, "")], SCHEMA)
    assert [x[0] for x in rows.orderBy("vec_id").select(usable(rows.embedding)).collect()] == [True, False, False, False]
