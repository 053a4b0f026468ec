"""Line dedup against a comparison of all pairs of lines."""

from __future__ import annotations

import random

import numpy as np

from meterwise.llm.lines import Comparison, line_words, removed_lines, with_texts, within, without_lines

SCHEMA = "doc_id bigint, text string, line string"


def distance(a, b):
    """Edit distance by the full table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(line, n, r):
    for _ in range(n):
        at = r.randrange(len(line) or 1)
        line = r.choice([line[:at] + line[at + 1 :], line[:at] + r.choice("abé") + line[at + 1 :], line[:at] + r.choice("abé") + line[at:]])
    return line


def with_other_words(words, n, r):
    """``words`` with ``n`` of them replaced, spread over the line."""
    at = set(r.sample(range(len(words)), n))
    return [f"other{r.randrange(10**6)}" if i in at else w for i, w in enumerate(words)]


def test_bounded_distance():
    r = random.Random(1)
    for _ in range(6000):
        a = "".join(r.choices("abé", k=r.randint(1, 14)))
        b = edited(a, r.randint(0, 4), r) if r.random() < 0.8 else "".join(r.choices("abé", k=r.randint(0, 14)))
        for edits in (0, 1, 2, 3):
            assert within(a, b, edits) == (distance(a, b) <= edits), (a, b, edits)


def test_quick_comparisons_lose_and_add_nothing():
    """What is decided without a distance table agrees with the full table, for words put in, left out and replaced."""
    r = random.Random(3)
    lines, pairs = [], []
    for size in (18, 20, 25, 30, 45, 69, 70, 80, 120):
        for edits in range(size // 10 + 2):
            for _ in range(6):
                words = r.choices(["der", "die", "und", *map(str, range(100, 160))], k=size)
                other = list(words)
                for _ in range(edits):
                    at = r.randrange(len(other))
                    other[at : at + r.randint(0, 1)] = r.choice([[], ["new"], ["der"]])
                text = " ".join(other)
                lines += [" ".join(words), edited(text, 2, r) if r.random() < 0.3 else text]
                pairs.append((len(lines) - 1, len(lines) - 2))
    texts = Comparison(lines, 2, 12)
    later, earlier = np.array(pairs).T
    for x, y in ((later, earlier), (earlier, later)):
        alike, same = texts.near(x, y)
        few = np.zeros(len(x), bool)
        few[same] = texts.few_replaced(x[same], y[same])
        for n, (i, j) in enumerate(zip(x.tolist(), y.tolist())):
            a, b = line_words(lines[i]), line_words(lines[j])
            by_words = distance(a, b) <= min(len(a), len(b)) // 10 - 1
            near = by_words or distance(lines[i], lines[j]) <= 2
            assert by_words or not few[n]
            assert near == bool(few[n] or (alike[n] and texts.within_letters(i, j)) or (same[n] and texts.within_words(i, j)))
        assert few.sum() > len(few) // 3


def test_lines_that_repeat_few_words_are_told_apart_by_their_counts():
    """One word of eight differs throughout: far too many edits, though only one different word."""
    phrase = "one two three four five six seven".split()
    texts = Comparison([" ".join([*phrase, last] * 40) for last in ("eight", "nine")], 2, 12)
    alike, same = texts.near(np.array([1]), np.array([0]))
    assert not alike.any() and not same.any()


def test_removed_lines_equal_a_direct_comparison(spark):
    r = random.Random(6)
    seeds = ["".join(r.choices("abcdefgh é", k=r.randint(3, 60))) + "x" for _ in range(40)] + ["a" * 30, "ab" * 15, " ", ""]
    texts = ["\n".join(edited(line, r.choice([0, 0, 1, 2, 3]), r) if len(line) > 4 else line for line in r.choices(seeds, k=r.randint(1, 9))) for _ in range(60)]
    rows = list(enumerate(texts)) + [(90, None), (91, ""), (92, "\n\n"), (93, texts[3])]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], SCHEMA)
    seen, want = [], {}
    for i, text in rows:
        for n, line in enumerate((text or "").split("\n")):
            if line.strip(" \t\r\v\f"):
                if line in seen or any(abs(len(x) - len(line)) < 3 and distance(x, line) <= min(2, len(x) // 12, len(line) // 12) for x in seen):
                    want.setdefault(i, []).append(n)
                seen.append(line)
    removed = removed_lines(docs)
    assert {x.doc_id: x.removed for x in removed.collect()} == want
    kept = {x.doc_id: x.text for x in without_lines(docs, removed).collect()}
    for i, text in rows:
        lines = [line for n, line in enumerate(text.split("\n")) if n not in want.get(i, [])] if text is not None else None
        assert kept[i] == (None if lines is None else "\n".join(lines))


def test_long_lines_with_replaced_words(spark):
    """The limit grows with the line: one word of 20, two of 30, and so on; against all pairs."""
    r = random.Random(8)
    vocabulary = ["".join(r.choices("abcdefghijklmnop", k=r.randint(4, 11))) for _ in range(900)]
    lines = []
    for size in (15, 20, 29, 30, 45, 90, 150):
        for _ in range(4):
            words = r.choices(vocabulary, k=size)
            lines.append(" ".join(words))
            for edits in (1, size // 10 - 1, size // 10):
                lines.append(" ".join(with_other_words(words, edits, r)))
    lines += ["".join(map(chr, range(0x4E00, 0x4E28))), "".join(map(chr, [*range(0x4E00, 0x4E10), 0x5000, 0x5001, 0x5002, *range(0x4E13, 0x4E28)]))]
    want = []
    for n, line in enumerate(lines):
        a = line_words(line)
        if any(len(b) == len(a) and distance(b, a) <= len(a) // 10 - 1 for b in map(line_words, lines[:n])):
            want.append(n)
    assert {4 * i + 1 for i in range(4, 28)} | {len(lines) - 1} <= set(want)  # a copy with one other word
    found = removed_lines(spark.createDataFrame([(n, line, "") for n, line in enumerate(lines)], SCHEMA))
    assert sorted(x.doc_id for x in found.collect()) == want


def test_texts_of_a_large_group_are_sent_once(spark):
    """Two thousand lines with one key are compared in one place, not in several that each need all texts."""
    meeting = spark.range(2000).selectExpr("1L AS key", "2 * id AS line_id", "true AS indexed")
    texts = meeting.selectExpr("line_id", "line_id AS first", "string(line_id) AS line")
    assert with_texts(meeting, texts).count() == 2000


def test_empty_table(spark):
    assert removed_lines(spark.createDataFrame([], SCHEMA)).collect() == []
