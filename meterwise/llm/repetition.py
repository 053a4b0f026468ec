"""Quality rules on repetition: how much of a text lies in repeated lines and n-grams.

Rolling hashes of several n-gram lengths find the n-grams that a text holds more than
once; the characters they cover, as a share of all characters in words, are compared
with a limit for each length. The default limits are those published for the MassiveText
corpus (Rae et al., "Scaling Language Models", 2021, table A1).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterwise.llm.words import window_hashes, word_hashes, words_of

_SYMBOLS = re.compile(r"[#*$%&|<>]")

# Largest share of characters in the most frequent n-gram, and in repeats of earlier n-grams, by n.
TOP_NGRAM_SHARE = {2: 0.20, 3: 0.18, 4: 0.16}
REPEATED_NGRAM_SHARE = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}


@dataclass(frozen=True)
class Limits:
    """What a text may have at most (``min_words``: at least) to be kept."""

    min_words: int = 20
    repeat_window: int = 8
    repeat_words_percent: int = 30
    symbols_per_word: float = 0.1
    top_count: int = 3  # a most frequent n-gram counts from so many occurrences
    line_char_share: float = 0.20
    top_ngram: dict[int, float] = field(default_factory=lambda: dict(TOP_NGRAM_SHARE))
    repeated_ngram: dict[int, float] = field(default_factory=lambda: dict(REPEATED_NGRAM_SHARE))


COLUMNS = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, dup_line_char_share double, top_ngram_excess double, repeated_ngram_excess double"
)


def _code_points(words: list[bytes]) -> np.ndarray:
    """Characters of each word."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    joined = b"".join(words)
    if joined.isascii():
        return sizes
    leads = np.concatenate(([0], np.cumsum((np.frombuffer(joined, np.uint8) & 0xC0) != 0x80)))
    ends = np.cumsum(sizes)
    return leads[ends] - leads[ends - sizes]


def _inside(windows: np.ndarray, n: int, words: int, first: bool) -> np.ndarray | None:
    """Which words lie in a window that occurs more than once; None if no window does.

    ``first``: whether the first occurrence of a repeated window counts too.
    """
    order = np.argsort(windows, kind="stable")
    ranked = windows[order]
    same = ranked[1:] == ranked[:-1]
    if not same.any():
        return None
    repeated = np.zeros(len(windows), bool)
    repeated[order[1:][same]] = True
    if first:
        repeated[order[:-1][same]] = True
    depth = np.zeros(words + 1, np.int64)
    depth[: len(windows)] += repeated
    depth[n : n + len(windows)] -= repeated
    return np.cumsum(depth[:-1]) > 0


def _most_frequent(windows: np.ndarray) -> tuple[int, int]:
    """Where a most frequent window stands, and how often it occurs."""
    ranked = np.sort(windows)
    starts = np.concatenate(([0], np.flatnonzero(ranked[1:] != ranked[:-1]) + 1, [len(ranked)]))
    counts = np.diff(starts)
    return int(np.argmax(windows == ranked[starts[counts.argmax()]])), int(counts.max())


def measures(text: str | None, limits: Limits) -> tuple:
    """The values of ``COLUMNS`` for one text."""
    words = words_of(text)
    n = len(words)
    if not n:
        return 0, 0, len(_SYMBOLS.findall(text or "")), 0, 0, True, False, 0.0, 0.0, 0.0
    chars = _code_points(words)
    total = int(chars.sum())
    codes = word_hashes(words)

    lines = Counter(line for line in text.split("\n") if words_of(line)) if "\n" in text else Counter([text])
    dup_lines = sum(lines.values()) - len(lines)
    dup_chars = sum((k - 1) * int(_code_points(words_of(line)).sum()) for line, k in lines.items() if k > 1)

    size = limits.repeat_window
    repeat = _inside(window_hashes(codes, size), size, n, first=True) if n > size else None
    repeat_words = 0 if repeat is None else int(repeat.sum())

    ends = np.concatenate(([0], np.cumsum(chars)))
    top_excess = repeated_excess = 0.0
    for k, limit in sorted(limits.top_ngram.items()):
        if n <= k:
            break
        at, count = _most_frequent(window_hashes(codes, k))
        if count < limits.top_count:
            break
        top_excess = max(top_excess, int(ends[at + k] - ends[at]) * count / total / limit)
    for k, limit in sorted(limits.repeated_ngram.items()):
        inside = _inside(window_hashes(codes, k), k, n, first=False) if n > k else None
        if inside is None:
            break
        repeated_excess = max(repeated_excess, float(chars[inside].sum()) / total / limit)

    base_failed = n < limits.min_words or 100 * repeat_words > limits.repeat_words_percent * n
    symbols = len(_SYMBOLS.findall(text))
    line_char_share = dup_chars / total
    kept = not base_failed and line_char_share <= limits.line_char_share
    kept = kept and symbols <= limits.symbols_per_word * n and top_excess <= 1 and repeated_excess <= 1
    return n, total, symbols, dup_lines, repeat_words, base_failed, kept, line_char_share, top_excess, repeated_excess


def judged(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Each document's measures and verdict: (doc_id, ``COLUMNS``).

    ``kept`` is false for texts with too few words, or with more repetition or symbols
    than ``limits`` allow. ``top_ngram_excess`` and ``repeated_ngram_excess`` are the
    largest shares as a multiple of their limit. Null, empty and blank texts have no words
    and are not kept. Repeated rows are each judged alone.
    """
    names = [c.split()[0] for c in COLUMNS.split(", ")]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(zip(*(measures(t.as_py(), limits) for t in batch.column("text")))) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(found, kinds))], ["doc_id", *names])

    kinds = [{"bigint": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}[c.split()[1]] for c in COLUMNS.split(", ")]
    return docs.select("doc_id", "text").mapInArrow(judge, "doc_id bigint, " + COLUMNS)


def kept_documents(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ``text`` passes the rules of ``judged``."""
    kept = [c.split()[0] for c in COLUMNS.split(", ")].index("kept")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([measures(t.as_py(), limits)[kept] for t in batch.column("text")], pa.bool_()))

    return docs.mapInArrow(choose, docs.schema)
