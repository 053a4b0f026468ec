"""Near-duplicate lines across all documents, by a segment-partition edit join.

Two lines within k edits: cut the shorter one into k + 1 segments, and at least one of
them appears unchanged in the longer one, shifted by no more than the edits before and
after it allow (Li et al., "Pass-Join", 2011). Lines are therefore indexed by their
segments and probed with the substrings that can meet a segment of a line of their own
or a slightly shorter length; what meets is verified by a banded bit-parallel distance.

The longer a line, the more of it may differ. From 20 words on, edits of whole words count
too: a line has a segment for every ten words, and two lines are near with fewer edits than
that. Ten words in a row are then the same in both, wherever they stand; the smallest hash
of the runs of six words in them is a key that both lines have.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.groups import block_pairs, moved_to_checkpoint, whole_groups
from meterwise.llm.words import mixed, window_hashes, words_of

# A line's place as one number: documents in the order of their ids, then line numbers.
_PLACE = "decimal(38,0)"
# Rows of the bitmap that tells which lines' texts are needed; each has 64 bits.
_SLOTS = 1 << 19
# Words in a segment of a long line, and in the runs whose hashes are its keys.
_SEGMENT, _RUN = 10, 6
# Characters of text for each bucket of keys and for each step of making them, and how many
# lines of one batch need no bucket to meet.
_BUCKET, _CHUNK, _OFTEN = 1 << 25, 1 << 17, 32
# Numbers of words that mark keys without a place, and those of lines that are known to meet.
_ANYWHERE, _KNOWN = -1, -2
# Scripts that put no spaces between words, as first and last characters; each character counts as a word.
_UNSPACED_FROM = np.array([0x0E00, 0x1000, 0x1780, 0x3040, 0x3400, 0xF900, 0x20000])
_UNSPACED_TO = np.array([0x0EFF, 0x109F, 0x17FF, 0x30FF, 0x9FFF, 0xFAFF, 0x3FFFF])
_UNSPACED = re.compile("([" + "".join(f"{chr(a)}-{chr(b)}" for a, b in zip(_UNSPACED_FROM, _UNSPACED_TO)) + "])")
# Columns of the groups in which lines that share a key are compared, and the lines of one key
# that need no cutting. A text is sent once for each such block of its key, so small blocks
# multiply what the shuffle writes; two of these stay below the rows of one Arrow batch.
_GROUP, _BLOCK = ["key", "block_a", "block_b"], 2048
# Bins in which the words of a line are counted.
_BINS = 64
# An odd number and its inverse modulo 2**64, for hashes of substrings.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def within(a: Sequence, b: Sequence, edits: int) -> bool:
    """Whether ``a`` becomes ``b`` by at most ``edits`` insertions, deletions and replacements.

    Both are strings, or both are lists of words.

    After the common ends are cut off, columns of the distance table are computed as bits
    (Myers, 1999; banded by Hyyrö, 2003): ``up`` and ``down`` mark where the distance grows and
    falls from one row to the next, in a band of 2 * edits + 1 rows around the diagonal.
    ``distance`` follows the diagonal that ends in the table's last field, where it never falls.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    head = _common(a, b)
    a, b = a[head:], b[head:]
    tail = _common(a[::-1], b[::-1])
    a, b = a[: len(a) - tail], b[: len(b) - tail]
    if len(a) < len(b):
        a, b = b, a
    if len(a) <= edits:
        return True
    places: dict = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    band = (1 << 2 * edits + 1) - 1
    up, down, distance = band >> edits << edits, 0, len(a) - len(b)
    end = edits + distance
    for j, x in enumerate(b):
        same = places.get(x, 0)
        same = (same >> j - edits if j >= edits else same << edits - j) & band
        diagonal = ((same & up) + up ^ up | same | down) & band
        if not diagonal >> end & 1:
            distance += 1
            if distance > edits:
                return False
        right_up, right_down = (down | ~(diagonal | up)) & band, diagonal & up
        up, down = (right_down | ~(diagonal >> 1 | right_up)) & band, diagonal >> 1 & right_up
    return True


def _common(a: Sequence, b: Sequence) -> int:
    """Characters or words that two lines share at their start."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def line_words(line: str) -> list[bytes]:
    """The words whose edits count in a long line."""
    return words_of(line if line.isascii() else _UNSPACED.sub(r" \1 ", line))


def word_edits(a: Sequence, b: Sequence) -> int:
    """Edits of words with which two lines are still near: one fewer than the shorter one has segments."""
    return max(0, min(len(a), len(b)) // _SEGMENT - 1)


def character_edits(length, edits: int, span: int):
    """Edits of characters with which a line of ``length`` is still near another: one for every ``span``, up to ``edits``."""
    return np.minimum(length // span, edits)


@lru_cache(maxsize=4)
def _powers(base: np.uint64, size: int) -> np.ndarray:
    return np.cumprod(np.full(size, base, np.uint64)) * np.uint64(pow(int(base), -1, 1 << 64))


def _substring_hashes(codes: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that gives the hashes of any parts of ``codes``, from their starts and ends."""
    size = 1 << max(18, int(len(codes) + 1).bit_length())
    power, back = _powers(_BASE, size), _powers(_INVERSE, size)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * power[: len(codes)], out=total[1:])
    return lambda start, end: mixed((total[end] - total[start]) * back[start])


def _chunks(lines: list[str]) -> Iterator[tuple[int, int]]:
    """First and last place of runs of lines whose arrays fit the processor's cache; one run at least."""
    cuts = np.flatnonzero(np.diff(np.cumsum([0, *map(len, lines)]) // _CHUNK))
    return zip([0, *cuts], [*cuts, len(lines)])


def _joined(lines: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Characters of all lines in one array, where each line starts, and its length."""
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    return codes, np.cumsum(lengths) - lengths, lengths


def _words_in(codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and line of every word, as in ``line_words``."""
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    alone = codes >= _UNSPACED_FROM[0]
    alone[alone] = np.searchsorted(_UNSPACED_FROM, codes[alone], "right") > np.searchsorted(_UNSPACED_TO, codes[alone], "left")
    cut = np.zeros(len(codes) + 1, bool)  # where a word can't go on
    cut[1:-1] = space[1:] | space[:-1] | alone[1:] | alone[:-1]
    cut[starts] = cut[-1] = True
    first, last = np.flatnonzero(cut[:-1] & ~space), np.flatnonzero(cut[1:] & ~space) + 1
    return first, last, np.searchsorted(starts, first, "right") - 1


def _bits(hashes: np.ndarray, line: np.ndarray, lines: int, size: int) -> np.ndarray:
    """For each line, a set of hashes as ``size`` numbers of 64 bits; ``size`` is a power of two."""
    bits = np.zeros((lines, size), np.uint64)
    np.bitwise_or.at(bits, (line, (hashes >> np.uint64(6)) & np.uint64(size - 1)), np.uint64(1) << (hashes & np.uint64(63)))
    return bits


def _tallies(hashes: np.ndarray, line: np.ndarray, lines: int) -> np.ndarray:
    """For each line, how many of its hashes fall into each of ``_BINS`` bins."""
    bins = line * _BINS + (hashes >> np.uint64(32)).astype(np.int64) % _BINS
    return np.bincount(bins, minlength=lines * _BINS).astype(np.int32).reshape(lines, _BINS)


class Comparison:
    """Lines with what tells most of them apart at a glance.

    An edited character changes two pairs of neighbouring characters at most, and an edited
    word one word. Lines that differ in more of them need no edit distance. Words are counted
    as often as they occur, since a line that repeats a few words has few different ones. An edited
    character changes three words at most, so from ``wordy`` words on, lines that are near by
    their characters are near by their words too, and only the words are looked at.
    """

    def __init__(self, lines: list[str], edits: int, span: int) -> None:
        self.lines, self.edits, self.span, self.wordy = lines, edits, span, _SEGMENT * (3 * edits + 1)
        parts = []
        for lo, hi in _chunks(lines):
            codes, starts, lengths = _joined(lines[lo:hi])
            first, last, line = _words_in(codes, starts)
            counts = np.bincount(line, minlength=hi - lo)
            followed = np.repeat(counts < self.wordy + 3 * edits, lengths)
            followed[starts + lengths - 1] = False
            at = np.flatnonzero(followed)
            pairs = _bits(mixed(codes[at] * _BASE + codes[at + 1]), np.repeat(np.arange(hi - lo), lengths)[at], hi - lo, 4)
            hashes = _substring_hashes(codes)(first, last)
            parts.append((lengths, counts, pairs, _bits(hashes, line, hi - lo, 8), _tallies(hashes, line, hi - lo), hashes))
        self.lengths, self.counts, self.pairs, self.words, self.tallies, self.hashes = (np.concatenate(x) for x in zip(*parts))
        self.ends = np.cumsum(self.counts)

    def near(self, later: np.ndarray, earlier: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which pairs of places of lines may be near by their characters, and which by their words."""
        letters = character_edits(np.minimum(self.lengths[later], self.lengths[earlier]), self.edits, self.span)
        fewer = np.minimum(self.counts[later], self.counts[earlier])
        alike = (letters > 0) & (fewer < self.wordy) & (np.abs(self.lengths[later] - self.lengths[earlier]) <= letters)
        alike[alike] = np.bitwise_count(self.pairs[later[alike]] & ~self.pairs[earlier[alike]]).sum(axis=1) <= 2 * letters[alike]
        most = fewer // _SEGMENT - 1
        same = (most > 0) & (np.abs(self.counts[later] - self.counts[earlier]) <= most)
        for a, b in ((later, earlier), (earlier, later)):
            same[same] = np.bitwise_count(self.words[a[same]] & ~self.words[b[same]]).sum(axis=1) <= most[same]
        # The words that one line has more often are at most the edits, whichever of the two it is.
        more = self.tallies[later[same]] - self.tallies[earlier[same]]
        same[same] = np.maximum(np.maximum(more, 0).sum(axis=1), np.maximum(-more, 0).sum(axis=1)) <= most[same]
        return alike, same

    def few_replaced(self, later: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """Which pairs are near by replaced words and at most one place where words were put in or left out.

        Most near lines are; it takes no distance table to see that. Up to some word the lines
        are compared from their starts, after it from their ends, and the best such word counts.
        """
        if not len(later):
            return np.zeros(0, bool)
        fewer = self.counts[later] <= self.counts[earlier]
        short, long = np.where(fewer, later, earlier), np.where(fewer, earlier, later)
        size, more = self.counts[short], self.counts[long] - self.counts[short]
        begins = np.cumsum(size) - size
        at = np.arange(size.sum()) - np.repeat(begins - (self.ends - self.counts)[short], size)
        beside = at + np.repeat((self.ends - self.counts)[long] - (self.ends - self.counts)[short], size)
        front = self.hashes[at] != self.hashes[beside]
        back = self.hashes[at] != self.hashes[beside + np.repeat(more, size)]
        # Differences if the words from the start up to here are compared from the start.
        saved = np.cumsum(front.astype(np.int64) - back)
        before = saved[begins] - front[begins] + back[begins]
        best = np.minimum(np.minimum.reduceat(saved, begins) - before, 0)
        return np.add.reduceat(back.astype(np.int64), begins) + best + more <= size // _SEGMENT - 1

    def within_letters(self, later: int, earlier: int) -> bool:
        """Whether two lines are near by the characters that differ."""
        a, b = self.lines[earlier], self.lines[later]
        return within(a, b, min(min(len(a), len(b)) // self.span, self.edits))

    def within_words(self, later: int, earlier: int) -> bool:
        """Whether two lines are near by the words that differ."""
        x, y = (self.hashes[self.ends[n] - self.counts[n] : self.ends[n]].tolist() for n in (earlier, later))
        most = word_edits(x, y)
        if max(len(set(y).difference(x)), len(set(x).difference(y))) > most:
            return False
        # An edited word changes two pairs of neighbouring words at most.
        return len(set(pairwise(y)).difference(pairwise(x))) <= 2 * most and within(x, y, most)


def line_keys(lines: list[str], edits: int, span: int) -> tuple[np.ndarray, ...]:
    """Keys that near lines share: (key, line, words, at, indexed), one entry for each.

    ``line`` is the line's place in ``lines``, ``words`` its number of words and ``at`` the word
    where the key stands. Lines of up to a few dozen words have a key for each of their segments,
    which is indexed, and one for each of their substrings that can meet a segment of a line that
    is as long or slightly shorter. From two segments of words on, a line has keys from the runs
    of words in it; two lines with ten words in a row in common share one there.

    An edited character changes two words at most, so in a line with enough words ten in a row
    are left unchanged by ``edits``; such a line needs no segments of characters.
    """
    codes, starts, lengths = _joined(lines)
    hashed = _substring_hashes(codes)
    first, last, line = _words_in(codes, starts)
    words = np.bincount(line, minlength=len(lines))

    long = (words >= 2 * _SEGMENT)[line]
    runs = window_hashes(hashed(first[long], last[long]), _RUN)
    of, before = line[long], np.cumsum(np.where(words >= 2 * _SEGMENT, words, 0)) - words
    places = max(0, len(of) - _SEGMENT + 1)
    least = np.arange(places) + np.argmin([runs[i : i + places] for i in range(_SEGMENT - _RUN + 1)], axis=0) if places else np.empty(0, np.int64)
    least = np.unique(least[of[:places] == of[len(of) - places :]])
    found = [(runs[least], of[least], least - before[of[least]], np.ones(len(least), bool))]

    short = np.flatnonzero(words < (_SEGMENT - 1) * (edits + 1) + 2 * edits + 1)
    for k in range(1, edits + 1):
        for shorter in range(k + 1):
            rows = short[character_edits(lengths[short] - shorter, edits, span) == k]
            size = lengths[rows] - shorter
            for i in range(k + 1):
                start, end = size * i // (k + 1), size * (i + 1) // (k + 1)
                for shift in range(max(-i, shorter - (k - i)), min(i, shorter + (k - i)) + 1):
                    part = hashed(starts[rows] + start + shift, starts[rows] + end + shift)
                    own = np.full(len(rows), shorter == shift == 0)
                    found.append((mixed(part + (size * 64 + k * 8 + i).astype(np.uint64)), rows, np.zeros(len(rows), np.int64), own))
    key, line, at, indexed = (np.concatenate(x) for x in zip(*found))
    return key, line, np.where(np.arange(len(key)) < len(least), words[line], 0), at, indexed


def lines_of(docs: DataFrame) -> DataFrame:
    """Every line with a word: (doc_id, line_no, line_id, line); none for a null text.

    The ids are even, which leaves room for a mark.
    """
    split = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return split.filter(F.col("line").rlike(r"[^\x20\x09-\x0D]")).select("doc_id", "line_no", F.xxhash64("line").bitwiseAND(F.lit(-2)).alias("line_id"), "line")


def _meeting(lines: DataFrame, edits: int, span: int, characters: int) -> DataFrame:
    """(key, line_id, indexed) of every line whose key another line has too.

    Keys are far more than lines, and few of them meet another, so they travel packed: each
    batch of lines sends one row to each of many buckets, and a bucket's keys are sorted in
    one go. Buckets are as many as keep each of them small. A key that many lines of one
    batch share needs no bucket to know that it meets: these lines are spread over all
    buckets, and two of them stand for the others where the key belongs.
    """
    partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(characters // _BUCKET + 1, partitions)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = np.unique(batch.column("line_id").to_numpy(), return_index=True)
            lines = batch.column("line").take(pa.array(rows)).to_pylist()
            parts = []
            for lo, hi in _chunks(lines):
                key, line, words, at, indexed = line_keys(lines[lo:hi], edits, span)
                parts.append((key, ids[lo + line] + indexed, words, at))
            key, marked, words, at = (np.concatenate(x) for x in zip(*parts))
            bucket, key = (key % np.uint64(buckets)).astype(np.int64), (key // np.uint64(buckets)).astype(np.uint32)
            _, same, sizes = np.unique(key.astype(np.int64) * buckets + bucket, return_inverse=True, return_counts=True)
            often = np.flatnonzero(sizes[same] > _OFTEN)
            stands = often[np.unique(np.stack([same[often], np.arange(len(often)) % 2]), axis=1, return_index=True)[1]]
            # These lines are known to meet: ``words`` says so, and ``at`` where their key belongs.
            spread = (marked[often].view(np.uint64) // np.uint64(2) % np.uint64(buckets)).astype(np.int64)
            rest = np.flatnonzero(sizes[same] <= _OFTEN)
            words = np.where(words > 32_000, _ANYWHERE, words)
            columns = [
                np.concatenate([bucket[rest], bucket[stands], spread]),
                np.concatenate([key[rest], key[stands], key[often]]).view(np.int32),
                np.concatenate([marked[rest], marked[stands], marked[often]]),
                np.concatenate([words[rest], np.full(len(stands), _ANYWHERE), np.full(len(often), _KNOWN)]).astype(np.int16),
                np.concatenate([at[rest], at[stands], bucket[often]]).astype(np.int32),
            ]
            order = np.argsort(columns[0], kind="stable")
            to, starts = np.unique(columns[0][order], return_index=True)
            offsets = pa.array([*starts, len(order)], pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(to), *(pa.ListArray.from_arrays(offsets, pa.array(c[order])) for c in columns[1:])], ["bucket", "key", "marked", "words", "at"])

    def meet(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, bounds in whole_groups(frames, ["bucket"]):
            for lo, hi in zip(bounds, [*bounds[1:], len(frame)]):
                key, marked, words, at = (np.concatenate(frame[c].iloc[lo:hi].tolist()) for c in ("key", "marked", "words", "at"))
                home = np.where(words == _KNOWN, at, frame["bucket"].iloc[lo]).astype(np.int64)
                yield _met(home << 32 | key.view(np.uint32), marked, words.astype(np.int64), at, edits)

    packed = lines.select("line_id", "line").mapInArrow(pack, "bucket bigint, key array<int>, marked array<bigint>, words array<smallint>, at array<int>")
    met = packed.repartitionById(partitions, F.pmod("bucket", F.lit(partitions)).cast("int")).sortWithinPartitions("bucket").mapInPandas(meet, "key bigint, line_id bigint, indexed boolean")
    return met.groupBy("key", "line_id").agg(F.max("indexed").alias("indexed"))


def _met(key: np.ndarray, marked: np.ndarray, words: np.ndarray, at: np.ndarray, edits: int) -> pd.DataFrame:
    """The entries of one bucket whose key another line has at a place that edits can explain."""
    order = np.lexsort((marked, key))
    key, marked, words, at = key[order], marked[order], words[order], at[order]
    line, known = marked & -2, words == _KNOWN
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.empty(0, np.int64)
    sizes = np.diff([*starts, len(key)])
    ends = np.repeat(starts + sizes, sizes)
    meets = known | (ends - np.repeat(starts, sizes) > 2 * _OFTEN)
    a, apart = np.flatnonzero(~meets & (np.repeat(sizes, sizes) > 1)), 0
    while len(a):
        apart += 1
        a = a[a + apart < ends[a]]
        b = a + apart
        # Edits move what they leave unchanged by no more than their number, seen from either end.
        most = np.maximum(np.minimum(words[a], words[b]) // _SEGMENT - 1, 2 * edits)
        moved, longer = at[a] - at[b], words[a] - words[b]
        near = (np.abs(moved) + np.abs(longer - moved) <= most) | (words[a] < 0) | (words[b] < 0)
        near &= (line[a] != line[b]) & ((marked[a] | marked[b]) & 1 == 1)
        meets[a[near]] = meets[b[near]] = True
    return pd.DataFrame({"key": key[meets], "line_id": line[meets], "indexed": marked[meets] & 1 == 1})


def _different(meeting: DataFrame) -> DataFrame:
    """``meeting`` with one key for each set of lines, as near lines share many keys."""
    line = [F.xxhash64("line_id", "indexed", F.lit(n)) for n in range(2)]
    sets = meeting.groupBy("key").agg(F.bit_xor(line[0]).alias("_a"), F.bit_xor(line[1]).alias("_b"))
    return meeting.join(sets.groupBy("_a", "_b").agg(F.min("key").alias("key")).select("key"), "key", "left_semi")


def _texts(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """First place and text of the lines with the given ids, and of some others: (line_id, first, line).

    A bitmap over the ids, of the same size for any number of them, is sent to where the
    lines are read and holds back most of the others before the shuffle.
    """
    slot, bit = F.pmod(F.shiftright("line_id", 1), F.lit(_SLOTS)), F.shiftrightunsigned("line_id", 58).cast("int")
    marks = ids.select(slot.alias("_slot"), bit.alias("_bit")).distinct().groupBy("_slot").agg(F.sum(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    marked = lines.join(F.broadcast(marks), slot == F.col("_slot")).filter(F.getbit("_bits", bit) == 1)  # at most _SLOTS rows
    return marked.groupBy("line_id").agg(F.min("place").alias("first"), F.min("line").alias("line"))


def with_texts(meeting: DataFrame, texts: DataFrame) -> DataFrame:
    """The lines of each key with their texts, once for each block of the key."""
    return block_pairs(meeting, ["key"], "line_id", _BLOCK).join(texts, "line_id")


def _verified(frames: Iterator[pd.DataFrame], edits: int, span: int) -> Iterator[pd.DataFrame]:
    """Ids of the lines that are near an earlier line of one of their groups."""
    found = np.empty(0, np.int64)
    for frame, starts in whole_groups(frames, _GROUP):
        ids, some, line = np.unique(frame["line_id"].to_numpy(), return_index=True, return_inverse=True)
        texts = Comparison(frame["line"].iloc[some].tolist(), edits, span)
        first, indexed, own = frame["first"].to_numpy()[some], frame["indexed"].to_numpy(), frame["block_own"].to_numpy()
        rank = np.empty(len(ids), np.int64)
        rank[np.argsort(first, kind="stable")] = np.arange(len(ids))
        cross = (frame["block_a"] != frame["block_b"]).to_numpy()
        ends = np.repeat([*starts[1:], len(frame)], np.diff([*starts, len(frame)]))
        later, apart_lines = np.isin(ids, found), set()
        a, apart = np.arange(len(frame)), 0
        while len(a):
            apart += 1
            a = a[a + apart < ends[a]]
            b = a + apart
            meet = (indexed[a] | indexed[b]) & (~cross[a] | (own[a] != own[b])) & (line[a] != line[b])
            x, y = line[a[meet]], line[b[meet]]
            x, y = np.where(rank[x] > rank[y], x, y), np.where(rank[x] > rank[y], y, x)
            x, y = x[~later[x]], y[~later[x]]
            alike, same = texts.near(x, y)
            later[x[same][texts.few_replaced(x[same], y[same])]] = True
            left = (alike | same) & ~later[x]
            for *pair, letters, words in set(zip(*(c[left].tolist() for c in (x, y, alike, same)))) - apart_lines:
                if not later[pair[0]]:
                    later[pair[0]] = (letters and texts.within_letters(*pair)) or (words and texts.within_words(*pair))
                    apart_lines.add((*pair, letters, words))
        found = np.union1d(found, ids[later])
        yield pd.DataFrame({"line_id": ids[later]})


def later_lines(lines: DataFrame, edits: int, span: int, characters: int) -> DataFrame:
    """Ids of distinct lines that are near another one that appears earlier.

    ``lines`` has (line_id, place, line), copies included. Lines are near within the
    ``character_edits`` of the shorter one or ``word_edits`` of words. ``characters`` is
    the length of all texts, which the work is dealt by.
    """
    long = lines.filter(F.length("line") >= span)  # no edit is allowed in a shorter one
    meeting = moved_to_checkpoint(_different(moved_to_checkpoint(_meeting(long, edits, span, characters))))
    texts = moved_to_checkpoint(_texts(long, meeting.select("line_id").distinct()))
    return (
        with_texts(meeting, texts)
        .repartition(*_GROUP)
        .sortWithinPartitions(*_GROUP)
        .mapInPandas(lambda frames: _verified(frames, edits, span), "line_id bigint")
        .distinct()
    )


def removed_lines(docs: DataFrame, edits: int = 2, span: int = 12) -> DataFrame:
    """The lines to take out of each document: (doc_id, removed), line numbers from 0 in order.

    Of equal lines the first stays: the one in the document with the smallest id, at the
    smallest line number. A line also goes, with all its copies, when another line that
    appears earlier differs from it in few characters or words. The limit grows with the
    shorter line: one character for every ``span`` up to ``edits``, then one word in a line of
    20 words, and one more for every ten. Lines
    without a word stay and count for nothing; a document without anything to remove, or
    without an id, has no row. Rows that repeat a ``doc_id`` are taken as one document
    whose equal line numbers are copies of each other.
    """
    place = (F.col("doc_id").cast(_PLACE) * F.lit(1 << 32).cast("decimal(12,0)") + F.col("line_no")).cast(_PLACE)
    lines = lines_of(docs.filter("doc_id is not null")).withColumn("place", place)
    characters = docs.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    near = moved_to_checkpoint(later_lines(lines, edits, span, characters)).withColumn("near", F.lit(True))
    firsts = lines.groupBy("line_id").agg(F.min("place").alias("first"), F.count("*").alias("copies"))
    going = firsts.join(near, "line_id", "left").filter("copies > 1 or near").select("line_id", "first", "near")
    return (
        lines.select("doc_id", "line_no", "line_id")
        .join(going, "line_id")
        .filter(F.col("near") | (place != F.col("first")))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("line_no")).alias("removed"))
    )


def without_lines(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """``docs`` with the ``removed`` lines cut out of each ``text``; other columns stay."""
    left = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_removed", i))
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    marked = docs.join(removed.select("doc_id", F.col("removed").alias("_removed")), "doc_id", "left")
    return marked.withColumn("text", text).select(*docs.columns)
