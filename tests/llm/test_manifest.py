"""The manifest against a tree built level by level."""

from __future__ import annotations

import random
from hashlib import sha256

from pyspark.sql import functions as F

from meterwise.llm.manifest import folded, leaf_digest, manifest, witness_digest

SCHEMA = "doc_id bigint, source string, text string, root string"


def hashed(parts):
    return sha256("".join(parts).encode()).hexdigest()


def paths(leaves):
    """The root, and for each leaf the sibling digests of every level."""
    level, at, proofs = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        runs = [level[i : i + 3] for i in range(0, len(level), 3)]
        for n, place in enumerate(at):
            proofs[n] += [x for i, x in enumerate(runs[place // 3]) if i != place % 3]
        at, level = [place // 3 for place in at], [hashed(run) for run in runs]
    return level[0], proofs


def digest(row):
    return hashed("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)


def test_manifest_equals_a_tree_built_level_by_level(spark):
    r = random.Random(3)
    sizes = {None: 1, "": 3, "b": 4, "a": 100, "é": 29, "z": 9, "aa": 10}
    rows = [(r.randrange(10**6), s, r.choice([None, "", "x\ny", "long " * 900, "é"])) for s, n in sizes.items() for _ in range(n)]
    rows += rows[5:8]  # repeated rows
    want, tops = {}, []
    for source in sorted({s for _, s, _ in rows}, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted(((i, digest((i, source, t))) for i, s, t in rows if s == source))
        top, proofs = paths([d for _, d in own])
        tops.append((top, own, proofs))
    root, above = paths([t for t, _, _ in tops])
    want = sorted((i, d, top, root, hashed(p + up)) for (top, own, proofs), up in zip(tops, above) for (i, d), p in zip(own, proofs))
    docs = spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA)
    leaves = docs.select("source", "doc_id", leaf_digest(F.col("doc_id"), F.col("source"), F.col("text")).alias("leaf"))
    for levels in (2, 7):
        found = manifest(leaves, levels).withColumn("proof", witness_digest(F.col("before"), F.col("after"))).withColumn("again", folded(F.col("leaf"), F.col("before"), F.col("after"))).collect()
        assert sorted((x.doc_id, x.leaf, x.subroot, x.root, x.proof) for x in found) == want
        assert all(x.again == x.root for x in found)


def test_single_document_and_empty_table(spark):
    leaves = spark.createDataFrame([("s", 1, "ab")], "source string, doc_id bigint, leaf string")
    row = manifest(leaves).first()
    assert (row.subroot, row.root, row.before, row.after) == ("ab", "ab", [], [])
    assert manifest(leaves.limit(0)).collect() == []
