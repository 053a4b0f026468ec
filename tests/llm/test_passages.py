"""Repeated passages against a comparison of all windows."""

from __future__ import annotations

import random

import numpy as np

from meterwise.llm.passages import FMIndex, without_repeats

SCHEMA = "doc_id bigint, text string, tag string"


def kept_words(rows, window=20):
    """(number of words, the words that stay) of each row, by a dictionary of all windows."""
    seen, out = set(), []
    for _, text, _ in sorted(rows, key=lambda r: r[0]):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            sequence = tuple(words[i : i + window])
            if sequence in seen:
                gone.update(range(i, i + window))
            seen.add(sequence)
        out.append((len(words), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return out


def test_index_finds_all_places():
    r = np.random.default_rng(2)
    text = np.append(r.integers(1, 6, 700), 0)
    index = FMIndex(text, 12)
    starts = np.arange(0, 680)
    for length in (1, 3, 12):
        for s, a, b in zip(*index.find(text, starts, length)):
            want = [i for i in range(len(text) - length + 1) if (text[i : i + length] == text[s : s + length]).all()]
            assert sorted(index.order[a:b]) == want


def made_up_texts():
    r = random.Random(4)
    vocabulary = [f"w{i}é" if i % 7 == 0 else f"w{i}" for i in range(300)]
    passages = [r.choices(vocabulary, k=r.randint(15, 90)) for _ in range(12)]
    texts = []
    for _ in range(150):
        parts = []
        for _ in range(r.randint(0, 5)):
            part = list(r.choice(passages)) if r.random() < 0.6 else r.choices(vocabulary, k=r.randint(1, 60))
            if r.random() < 0.3:
                part[r.randrange(len(part))] = "edited"
            parts += part
        texts.append("".join(w + r.choice([" ", "\n", "\t ", "  "]) for w in parts))
    return texts + ["a " * 200, "a b " * 60, "", "\n ", None, texts[3], texts[3] + " end", "x y " * 25]


def test_removed_words_equal_a_comparison_of_all_windows(spark, monkeypatch):
    rows = [(i * 3, t, "clash") for i, t in enumerate(made_up_texts())]
    want = kept_words(rows)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for often in (1000, 3):
        monkeypatch.setattr("meterwise.llm.passages._OFTEN", often)
        found = without_repeats(docs).orderBy("doc_id").collect()
        assert [(x.n_words, x.kept) for x in found] == want
        assert all(x.n_removed == x.n_words - len(x.kept.encode().split()) for x in found)


def test_repeated_rows_and_missing_ids(spark):
    text = " ".join(f"v{i}" for i in range(40))
    rows = [(1, text, ""), (1, text, ""), (None, text, ""), (2, text + " more", "")]
    found = without_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((x.doc_id or 0, x.n_removed) for x in found) == [(0, 0), (1, 0), (1, 0), (2, 40)]


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
