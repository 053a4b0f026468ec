"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint sums up its word shingles in 64 bits, so that documents with
almost the same shingles differ in few bits. Fingerprints at most ``max_bits`` apart,
cut into ``max_bits + 2`` blocks, share at least two blocks (pigeonhole): candidates are
joined on pairs of blocks and kept when their Hamming distance holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.llm.groups import block_pairs, checkpointed, forest, whole_groups
from meterwise.operators.identity import identity_clusters

SEED = 42
# Shingles whose bits are counted at once.
_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The text's SimHash over shingles of ``shingle`` words, as an unsigned 64-bit number.

    ASCII letters count as lower case. A text with fewer words than a shingle has one
    shingle, all its words; a text without words has the fingerprint 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[shingle - 1 :] if len(words) >= shingle else ends[-1:]
    first = np.concatenate(([0], ends[:-1] + 1))[: len(last)]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(last), _AT_ONCE):
        cuts = zip(first[at : at + _AT_ONCE].tolist(), last[at : at + _AT_ONCE].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in cuts], dtype=">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(last)).tobytes(), "big")


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """Fingerprints of a text column, as signed 64-bit numbers with the same bits."""

    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return of(text)


def _blocks(bits: int, count: int) -> list[int]:
    """Masks that cut ``bits`` bits into ``count`` blocks of almost equal width."""
    edges = [bits * i // count for i in range(count + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def fingerprint_links(prints: DataFrame, max_bits: int = 3, block: int = 1024) -> DataFrame:
    """Pairs (a, b) that connect all fingerprints at most ``max_bits`` bits apart.

    ``prints`` has distinct (node, fingerprint). The pairs have the same connected
    components as the links between all near fingerprints, but number at most one for
    each member of a group of candidates: large groups don't return all their pairs.
    """
    masks = [_signed(a | b) for a, b in combinations(_blocks(64, max_bits + 2), 2)]
    keys = F.explode(F.array(*(F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks))))
    keyed = prints.select("node", "fingerprint", keys.alias("key")).select("node", "fingerprint", "key.part", "key.bits")
    group = ["part", "bits", "block_a", "block_b"]
    dealt = block_pairs(keyed, ["part", "bits"], "fingerprint", block)

    def links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, starts in whole_groups(frames, group):
            node, bits = frame["node"].to_numpy(), frame["fingerprint"].to_numpy().view(np.uint64)
            own, cross = frame["block_own"].to_numpy(), (frame["block_a"] != frame["block_b"]).to_numpy()
            a, b = [], []
            for lo, hi in zip(starts, [*starts[1:], len(frame)]):
                near = np.bitwise_count(bits[lo:hi, None] ^ bits[None, lo:hi]) <= max_bits
                if cross[lo]:
                    near &= own[lo:hi, None] != own[None, lo:hi]
                first = forest(near)
                other = np.flatnonzero(first != np.arange(hi - lo))
                a.append(node[lo + other])
                b.append(node[lo + first[other]])
            yield pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})

    return dealt.repartition(*group).sortWithinPartitions(*group).mapInPandas(links, "a bigint, b bigint").distinct()


def near_documents(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Each document's fingerprint and group: (doc_id, fingerprint, component_id).

    Documents belong to one group when a chain of fingerprints at most ``max_bits`` bits
    apart connects them; ``component_id`` is the smallest ``doc_id`` of the group.
    ``fingerprint`` has 16 hexadecimal digits. Null, empty and blank texts have the
    fingerprint zero and link like any other; a repeated ``doc_id`` returns once for
    each of its rows. Rows without a ``doc_id`` return with no group.
    """
    prints = checkpointed(docs.select("doc_id", fingerprints(F.col("text"), shingle).alias("fingerprint")))
    classes = prints.filter("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    classes = checkpointed(classes)
    groups = identity_clusters(fingerprint_links(classes, max_bits)).withColumnRenamed("id", "node")
    named = classes.join(groups, "node", "left").select("fingerprint", F.coalesce("cluster_id", "node").alias("_group"))
    return prints.join(named, "fingerprint", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("_group")).alias("component_id"),
    )


def first_of_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each group of ``near_documents``: the one with the smallest id.

    Rows without an id stay; rows that repeat an id are one document and stay together.
    """
    others = near_documents(docs, shingle, max_bits).filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)
