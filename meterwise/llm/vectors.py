"""Near-duplicate embeddings by binary codes, Hamming tables and a check of the vectors.

Iterative quantisation (Gong & Lazebnik, 2011) learns a rotation after which the signs of
a vector's components lose as little of it as possible; they are its code of up to 64
bits. Near vectors differ in few bits, so a code is cut into blocks and kept in one table
for each choice of some blocks (multi-index hashing, Norouzi et al., 2012): vectors
that agree in all bits of some choice meet there. Vectors whose codes are near are then
compared themselves, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.llm.groups import block_pairs, checkpointed, whole_groups
from meterwise.operators.identity import identity_clusters

# (blocks, whole blocks that must agree), from the most selective tables to the most tolerant.
CHOICES = ((9, 3), (9, 2), (12, 2), (12, 1))


@dataclass(frozen=True)
class Tables:
    """Hamming tables over codes of 64 bits: one for each choice of ``whole`` out of ``blocks`` blocks.

    Pairs of codes that differ in more than ``most_bits`` bits aren't compared further.
    """

    blocks: int = 9
    whole: int = 3
    most_bits: int = 16

    @cached_property
    def masks(self) -> list[np.uint64]:
        edges = [64 * i // self.blocks for i in range(self.blocks + 1)]
        return [np.uint64((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]

    @cached_property
    def keys(self) -> list[int]:
        """The bits that each table looks at."""
        return [sum(int(self.masks[b]) for b in blocks) for blocks in combinations(range(self.blocks), self.whole)]

    @cached_property
    def _first(self) -> np.ndarray:
        """For each set of blocks in which two codes agree, as bits, the first table where they meet; -1 for none."""
        tables = [sum(1 << b for b in blocks) for blocks in combinations(range(self.blocks), self.whole)]
        first = np.full(1 << self.blocks, -1)
        for t, blocks in reversed(list(enumerate(tables))):
            first[np.arange(len(first)) & blocks == blocks] = t
        return first

    def first_table(self, differing: np.ndarray) -> np.ndarray:
        """The first table where codes meet that differ in these bits; -1 for none."""
        return self._first[sum(((differing & mask) == 0).astype(np.int64) << b for b, mask in enumerate(self.masks))]


def _units(vectors: Sequence[np.ndarray], size: int | None = None) -> np.ndarray:
    """Vectors of length 1 as rows; a shorter one is filled up with zeros."""
    size = size or max(map(len, vectors), default=1)
    rows = np.zeros((len(vectors), size))
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector[:size]
    largest = np.abs(rows).max(axis=1, keepdims=True, initial=0)
    rows /= np.where(largest > 0, largest, 1)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-300)


def learned_rotation(vectors: Sequence[np.ndarray], rounds: int = 50, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """(mean, projection) whose signs are the codes, learned from some of the vectors."""
    if not len(vectors):
        return np.zeros(1), np.eye(1)
    units = _units(vectors)
    mean = units.mean(axis=0)
    centred = units - mean
    _, axes = np.linalg.eigh(centred.T @ centred)
    axes = axes[:, ::-1][:, :64]
    low = centred @ axes
    turn, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((axes.shape[1],) * 2))
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.sign(low @ turn).T @ low)
        turn = (left @ right).T
    return mean, axes @ turn


def codes(vectors: Sequence[np.ndarray], mean: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """The vectors' codes as unsigned 64-bit numbers."""
    bits = (_units(vectors, len(mean)) - mean) @ projection > 0
    filled = np.zeros((len(bits), 64), bool)
    filled[:, : bits.shape[1]] = bits
    return np.packbits(filled, axis=1, bitorder="little").view("<u8").ravel()


def chosen_tables(vectors: Sequence[np.ndarray], mean: np.ndarray, projection: np.ndarray, least_cosine: float, recall: float = 0.95, pairs: int = 4000) -> Tables:
    """The most selective tables in which enough of the hardest pairs meet.

    These pairs are made from the given vectors, each with a partner whose cosine with it is just
    ``least_cosine``. Half of the partners lean towards another vector, the others anywhere.
    Vectors with a strong common direction need more tolerant tables than evenly spread ones.
    """
    if not len(vectors):
        return Tables()
    random, units = np.random.default_rng(0), _units(vectors)
    own = units[random.integers(len(units), size=pairs)]
    side = random.standard_normal(own.shape)
    side[::2] = units[random.integers(len(units), size=len(side[::2]))]
    side -= (side * own).sum(axis=1, keepdims=True) * own
    side /= np.maximum(np.linalg.norm(side, axis=1, keepdims=True), 1e-12)
    partner = least_cosine * own + np.sqrt(max(0.0, 1 - least_cosine**2)) * side
    differing = codes(own, mean, projection) ^ codes(partner, mean, projection)
    most_bits = max(Tables.most_bits, int(np.quantile(np.bitwise_count(differing), 0.99)))
    for blocks, whole in CHOICES:
        tables = Tables(blocks, whole, most_bits)
        if (tables.first_table(differing) >= 0).mean() >= recall:
            break
    return tables


def _near_pairs(frame: pd.DataFrame, starts: np.ndarray, tables: Tables) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of rows in one group whose codes are near and meet in no earlier table, in parts."""
    code, table = frame["code"].to_numpy().view(np.uint64), frame["part"].to_numpy()
    own, cross = frame["block_own"].to_numpy(), (frame["block_a"] != frame["block_b"]).to_numpy()
    ends = np.repeat([*starts[1:], len(frame)], np.diff([*starts, len(frame)]))
    a, apart = np.arange(len(frame)), 0
    while True:
        apart += 1
        a = a[a + apart < ends[a]]
        if not len(a):
            return
        differing = code[a] ^ code[a + apart]
        near = (np.bitwise_count(differing) <= tables.most_bits) & (~cross[a] | (own[a] != own[a + apart]))
        i, differing = a[near], differing[near]
        i = i[tables.first_table(differing) == table[i]]
        yield i, i + apart


def _joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Roots of all places after the links (a, b): the smallest place that each is connected to."""
    while True:
        high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
        if (high == low).all():
            return root
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def vector_links(classes: DataFrame, least_cosine: float, tables: Tables, block: int = 1024) -> DataFrame:
    """Links between distinct vectors: (a, b, links).

    ``classes`` has (node, label, code, copies, embedding). Each row says that ``a`` has
    ``links`` more vectors near it, copies included, and is connected to ``b``; a group of
    near vectors gives a few rows for each of them, not all its pairs.
    """
    signed = [m - (1 << 64) if m >> 63 else m for m in tables.keys]
    keys = F.explode(F.array(*(F.struct(F.lit(t).alias("part"), F.col("code").bitwiseAND(F.lit(m)).alias("bits")) for t, m in enumerate(signed))))
    keyed = classes.select("node", "label", "code", keys.alias("key")).select("node", "label", "code", "key.part", "key.bits")
    key = ["label", "part", "bits"]
    group = [*key, "block_a", "block_b"]
    columns = ["node", "label", "code", "part", "bits", "block_own", "block_a", "block_b"]
    dealt = block_pairs(keyed, key, "node", block).select(*columns)

    def retrieve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, starts in whole_groups(frames, group):
            near = np.zeros(len(frame), bool)
            for a, b in _near_pairs(frame, starts, tables):
                near[a] = near[b] = True
            yield frame[near]

    def verify(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, starts in whole_groups(frames, group):
            units, copies = _units(frame["embedding"].tolist()), frame["copies"].to_numpy()
            links, root = np.zeros(len(frame)), np.arange(len(frame))
            for a, b in _near_pairs(frame, starts, tables):
                linked = np.einsum("ij,ij->i", units[a], units[b]) >= least_cosine
                a, b = a[linked], b[linked]
                links += np.bincount(a, copies[b], len(frame)) + np.bincount(b, copies[a], len(frame))
                root = _joined(root, a, b)
            node, some = frame["node"].to_numpy(), links > 0
            yield pd.DataFrame({"a": node[some], "b": node[root[some]], "links": links[some].astype(np.int64)})

    found = dealt.repartition(*group).sortWithinPartitions(*group).mapInPandas(retrieve, dealt.schema)
    whole = found.join(classes.select("node", "copies", "embedding"), "node")
    return whole.repartition(*group).sortWithinPartitions(*group).mapInPandas(verify, "a bigint, b bigint, links bigint")


def near_vectors(vectors: DataFrame, least_cosine: float = 0.98, learn_from: int = 20_000) -> DataFrame:
    """Links and groups of vectors of one label: (vec_id, n_links, component_id, kept).

    ``vectors`` has (vec_id, embedding, label); other columns are ignored. Vectors link when
    their labels are equal and their cosine is at least ``least_cosine``; equal vectors always
    do. ``n_links`` counts the others that a vector links with, ``component_id`` is the
    smallest id reachable by links, and ``kept`` marks it. The codes' rotation and tables are learned from
    ``learn_from`` vectors, those with the smallest hashes of their ids; all vectors are
    indexed. Rows without an id or a label, and vectors that are null, empty, zero or hold a
    null or non-finite component, link with nothing and are kept. Of vectors of different
    lengths the shorter one counts as filled up with zeros. Rows that repeat an id count one
    by one.
    """
    rows = vectors.select("vec_id", "label", "embedding")
    usual = rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("embedding")))
    sample = usual.orderBy(F.xxhash64("vec_id"), "vec_id").limit(learn_from).select("embedding").collect()
    sampled = [np.array(r["embedding"]) for r in sample]
    mean, projection = learned_rotation(sampled)
    tables = chosen_tables(sampled, mean, projection, least_cosine)

    @F.pandas_udf("bigint")
    def code(column: pd.Series) -> pd.Series:
        return pd.Series(codes(column.tolist(), mean, projection).view(np.int64))

    distinct = usual.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    classes = checkpointed(distinct.withColumn("code", code("embedding")))
    links = checkpointed(vector_links(classes, least_cosine, tables))
    groups = identity_clusters(links.select("a", "b")).select(F.col("id").alias("node"), "cluster_id")
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    named = classes.join(counts, "node", "left").join(groups, "node", "left").select(
        F.col("label").alias("_label"),
        F.col("embedding").alias("_embedding"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("cluster_id", "node").alias("component_id"),
    )
    same = F.col("vec_id").isNotNull() & (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_embedding"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(named, same, "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
