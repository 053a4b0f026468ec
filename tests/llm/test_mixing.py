"""Temperature mixing: fitted weights, and budgets realised on made-up sources."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from meterwise.llm.mixing import entropy, fitted_exponent, mixed_documents, passes, weights


def test_exponent_meets_its_target():
    tokens = {"a": 900.0, "b": 90.0, "c": 10.0}
    assert max(passes(tokens, fitted_exponent(tokens, most_passes=4)).values()) == pytest.approx(4)
    assert entropy(weights(tokens, fitted_exponent(tokens, target_entropy=0.8))) == pytest.approx(0.8)
    assert fitted_exponent(tokens, most_passes=1e9) == 0.0
    assert fitted_exponent({"a": 5.0}, most_passes=1) == 0.0
    assert fitted_exponent({}, most_passes=2) == 0.0
    assert sum(weights(tokens, 0.3).values()) == pytest.approx(1)


def test_budgets_are_met_and_no_document_is_lost(spark):
    # Made-up sources, one of which holds most documents, and one without a name.
    rows = [(i, "w " * (1 + i % 7), "big", 1) for i in range(6000)] + [(i, "x y", None, 1) for i in range(6000, 6900)] + [(i, None, "small", 1) for i in range(6900, 7500)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, tokens int")
    found = mixed_documents(docs, most_passes=2.5, blocks=64).collect()
    times = Counter(r.doc_id for r in found)
    assert set(times) == {r[0] for r in rows}
    assert {r.doc_id: r.mixture_pass for r in found if r.mixture_pass == times[r.doc_id]}.keys() == times.keys()
    size = {r[0]: max(1, len((r[1] or "").split())) for r in rows}
    once, read = defaultdict(int), defaultdict(int)
    for i, _, source, _ in rows:
        once[source] += size[i]
        read[source] += size[i] * times[i]
    want = passes({s: float(n) for s, n in once.items()}, fitted_exponent({s: float(n) for s, n in once.items()}, most_passes=2.5))
    for s in once:
        assert math.isclose(read[s] / once[s], want[s], abs_tol=0.05), s
    # Read in order, each source is half used up in the middle.
    half = defaultdict(int)
    for r in found:
        assert 0 <= r.mixture_position < 1
        half[r.source] += size[r.doc_id] * (r.mixture_position < 0.5)
    for s in once:
        assert math.isclose(half[s] / read[s], 0.5, abs_tol=0.05), s


def test_repeated_rows_and_many_sources(spark, monkeypatch):
    """A repeated row is read for each of its copies, and without a broadcast the result is the same."""
    rows = [(i % 90, "a b c", f"site{i % 30}") for i in range(180)] + [(None, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    few = sorted(map(str, mixed_documents(docs, blocks=8).collect()))
    assert len(few) >= len(rows)
    monkeypatch.setattr("meterwise.llm.mixing._BROADCAST_BLOCKS", 0)
    assert sorted(map(str, mixed_documents(docs, blocks=8).collect())) == few


def test_empty_table(spark):
    assert mixed_documents(spark.createDataFrame([], "doc_id bigint, text string, source string")).collect() == []
