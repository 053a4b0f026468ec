"""Repetition measures against a word-by-word count."""

from __future__ import annotations

import random
import re
from collections import Counter

from meterwise.llm.repetition import judged, kept_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def direct(text):
    """The fixed measures, counted from their definition."""
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeat = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 20 or 100 * len(repeat) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeat), failed


def made_up_texts():
    """Clean, repetitive and odd texts, made up for the test."""
    r = random.Random(3)
    vocabulary = ["".join(r.choices("abcdefgÉß€#|", k=r.randint(2, 9))) for _ in range(500)]
    texts = [None, "", " \n\t", "a", "x y z w\x85v", "same line\n" * 40, "a b c d e f g h " * 3]
    for _ in range(60):
        lines = [" ".join(r.choices(vocabulary, k=r.randint(1, 20))) for _ in range(r.randint(1, 12))]
        texts.append("\n".join(r.choices(lines, k=r.randint(1, 14))))
    return texts


def test_measures_equal_a_direct_count(spark):
    texts = made_up_texts()
    rows = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)], "doc_id bigint, text string, kept boolean")
    found = {r.doc_id: tuple(r)[1:7] for r in judged(rows).collect()}
    assert found == {i: direct(t) for i, t in enumerate(texts)}


def test_verdict(spark):
    r = random.Random(4)
    clean = " ".join("".join(r.choices("abcdefghij", k=6)) for _ in range(200))
    phrase = " ".join(clean.split()[:6])
    rows = [(1, clean), (1, clean), (2, clean + f" {phrase}" * 12), (3, None), (4, "too short"), (5, clean.replace(" ", "## "))]
    docs = spark.createDataFrame([(*r, None) for r in rows], "doc_id bigint, text string, kept string")
    found = judged(docs).collect()
    assert sorted((x.doc_id, x.kept) for x in found) == [(1, True), (1, True), (2, False), (3, False), (4, False), (5, False)]
    assert kept_documents(docs).collect() == [x for x in docs.collect() if x.doc_id == 1]
    assert judged(docs.limit(0)).collect() == kept_documents(docs.limit(0)).collect() == []
