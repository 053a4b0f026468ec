"""SimHash groups against a direct comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import xxhash

from meterwise.llm import simhash

SCHEMA = "doc_id bigint, text string, fingerprint string"


def direct_fingerprint(text):
    """Bit by bit, from the definition."""
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def direct_groups(prints):
    """Smallest id connected to each id, by trying every pair."""
    group = {i: i for i in prints}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3:
            x, y = sorted((top(a), top(b)))
            group[y] = x
    return {i: top(i) for i in prints}


def made_up_texts():
    """Copies, near copies, short and odd texts, made up for the test."""
    r = random.Random(5)
    word = lambda: "".join(r.choices("abcdeÉöß", k=r.randint(1, 7)))
    texts = [None, "", " \t\n", "One", "one", "two words", " ", "A b C", "a B c", "ünï " * 3000]
    for _ in range(12):
        words = [word() for _ in range(r.choice([40, 300]))]
        for _ in range(r.choice([1, 8])):
            near = list(words)
            for _ in range(r.randint(0, 2)):
                near[r.randrange(len(near))] = word()
            texts.append(" ".join(near))
    return texts


def test_groups_equal_a_direct_comparison(spark):
    rows = list(enumerate(made_up_texts(), 100))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], SCHEMA)
    found = {r.doc_id: r for r in simhash.near_documents(docs).collect()}
    prints = {i: direct_fingerprint(t) for i, t in rows}
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in found.items()} == direct_groups(prints)


def test_large_groups_are_cut_into_blocks(spark):
    r = random.Random(1)
    centre = r.getrandbits(64)
    prints = {i: p for i, p in enumerate(dict.fromkeys(centre ^ sum(1 << b for b in r.sample(range(64), r.randint(0, 5))) for _ in range(400)))}
    rows = spark.createDataFrame([(i, simhash._signed(p)) for i, p in prints.items()], "node bigint, fingerprint bigint")
    links = simhash.fingerprint_links(rows, max_bits=3, block=16).collect()
    nearest = {i: {i} for i in prints}
    for a, b in links:
        joined = nearest[a] | nearest[b]
        for i in joined:
            nearest[i] = joined
    assert {i: min(s) for i, s in nearest.items()} == direct_groups(prints)


def test_empty_table_and_rows_without_id(spark):
    assert simhash.near_documents(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = simhash.near_documents(spark.createDataFrame([(None, "x", ""), (3, "x", ""), (3, "x", "")], SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in rows) == [(0, None), (3, 3), (3, 3)]
