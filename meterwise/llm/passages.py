"""Passages that repeat across all documents, found with compressed full-text indexes.

Every window of ``window`` words has an anchor, the smallest hash of its runs of eight
words, so equal windows have equal anchors wherever they stand. Runs of windows with an
anchor that occurs more than once are sent to the shard of that anchor. A shard keeps the
words it gets in an FM-index (Ferragina & Manzini, 2000) over a wavelet matrix, and
backward search finds all places of each window there; the earliest one stays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.groups import checkpointed, whole_groups
from meterwise.llm.words import window_hashes, word_hashes, words_of

# Words in the runs whose hashes are anchors.
_RUN = 8
# Anchors with more places than this are dealt by windows instead, as many texts may differ around them.
_OFTEN = 1000
# Pieces a task remembers to hold back their copies; the memory is emptied when it is full.
_REMEMBERED = 500_000
# A place within a document: 24 bits of its text's checksum, 31 of the window's number, 8 of the windows that follow.
_START, _TAG = 8, 39


class FMIndex:
    """Backward search for up to ``depth`` symbols in a text of numbers from 1 that ends with a 0.

    More zeros may stand inside; only numbers from 1 can be searched. ``order`` has the places of all suffixes, sorted by their first ``depth`` symbols.
    """

    def __init__(self, text: np.ndarray, depth: int):
        size = len(text)
        rank, known = text.astype(np.int64), 1
        while True:
            after = np.zeros(size, np.int64)
            after[: max(0, size - known)] = rank[known:] + 1
            keys = rank * (size + int(text.max()) + 2) + after
            order = np.argsort(keys, kind="stable")
            ranked = keys[order]
            rank[order] = np.concatenate(([0], np.cumsum(ranked[1:] != ranked[:-1])))
            known *= 2
            if known >= depth:
                break
        self.order = order
        before = text[order - 1]  # the symbol before each suffix; the text's last one before its first
        symbols = int(text.max()) + 1
        self._first = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=symbols))))[:-1]
        self._levels = []
        for bit in range(max(1, (symbols - 1).bit_length()) - 1, -1, -1):
            ones = (before >> bit & 1).astype(bool)
            packed = np.packbits(np.concatenate((ones, np.zeros(64 - size % 64, bool))), bitorder="little").view("<u8")
            counts = np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)))
            self._levels.append((bit, packed, counts, size - int(ones.sum())))
            before = np.concatenate((before[~ones], before[ones]))
        self._start = self._path(np.arange(symbols), np.zeros(symbols, np.int64))

    def _path(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where a place goes when the levels sort the text's symbols."""
        for bit, packed, counts, zeros in self._levels:
            block, rest = at >> 6, (at & 63).astype(np.uint64)
            ones = counts[block] + np.bitwise_count(packed[block] & ((np.uint64(1) << rest) - np.uint64(1)))
            at = np.where(symbol >> bit & 1, zeros + ones, at - ones)
        return at

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that start with a symbol and go on with one of the suffixes from ``low`` to ``high``."""
        shift = self._first[symbol] - self._start[symbol]
        both = self._path(np.concatenate((symbol, symbol)), np.concatenate((low, high)))
        return both[: len(low)] + shift, both[len(low) :] + shift

    def find(self, text: np.ndarray, starts: np.ndarray, length: int, least: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the suffixes that begin like ``text`` at each start begin and end in ``order``.

        Only starts with at least ``least`` such suffixes are returned, by their number, and
        the others are given up as soon as they are known.
        """
        which, low, high = np.arange(len(starts)), np.zeros(len(starts), np.int64), np.full(len(starts), len(self.order))
        for step in range(length - 1, -1, -1):
            low, high = self.extend(text[starts[which] + step], low, high)
            wide = high - low >= least
            which, low, high = which[wide], low[wide], high[wide]
        return which, low, high


def _anchors(codes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchors of a text's windows, and the first window of each.

    Windows with one anchor follow each other. Equal windows that overlap have anchors at
    different places, with the same hash.
    """
    if len(codes) < window:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    runs = window_hashes(codes, _RUN)
    least = np.lib.stride_tricks.sliding_window_view(runs, window - _RUN + 1).argmin(axis=1)
    place = least + np.arange(len(least))
    start = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
    return runs[place[start]], start


def _places(docs: DataFrame, window: int) -> DataFrame:
    """Runs of windows with one anchor: (_anchor, _doc_id, _at)."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [], [], []
            for doc_id, tag, text in zip(*(batch.column(c) for c in ("doc_id", "tag", "text"))):
                codes = word_hashes(words_of(text.as_py()))
                anchors, start = _anchors(codes, window)
                at = (tag.as_py() << _TAG) + (start << _START) + np.diff(start, append=len(codes) - window + 1)
                for column, values in zip(found, (anchors.view(np.int64), np.full(len(start), doc_id.as_py()), at[: len(start)])):
                    column.append(values)
            columns = [pa.array(np.concatenate([np.empty(0, np.int64), *c])) for c in found]
            yield pa.RecordBatch.from_arrays(columns, ["_anchor", "_doc_id", "_at"])

    return docs.filter("doc_id is not null and text is not null").mapInArrow(places, "_anchor bigint, _doc_id bigint, _at bigint")


def _listed(column: pa.ListArray) -> Callable[[str], list[np.ndarray]]:
    """For a field of a column of lists of structs, its values in each row; none for a null list."""
    ends = np.cumsum(pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False))[:-1]
    fields = pc.list_flatten(column)
    return lambda name: np.split(pc.struct_field(fields, name).to_numpy(zero_copy_only=False), ends)


def _single_windows(anchors: np.ndarray, at: np.ndarray, often: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs in which those with frequent anchors are cut into windows, each with its own hash as the anchor."""
    starts, counts = at[often] >> _START & 0x7FFFFFFF, at[often] & 0xFF
    windows = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(int(counts.sum()))
    single = (at[0] >> _TAG << _TAG) + (windows << _START) + 1
    return np.concatenate((anchors[~often], hashes[windows])), np.concatenate((at[~often], single))


def _pieces(texts: DataFrame, window: int) -> DataFrame:
    """The words of the runs that may repeat: (shard, doc_id, at, words).

    A piece that the same task has sent before goes without words: it surely repeats. So a
    passage that very many documents share reaches its shard once from each task.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: dict[bytes, tuple[int, int]] = {}
        for batch in batches:
            shards, docs, places, contents = [], [], [], []
            lists = _listed(batch.column("runs"))
            for doc_id, text, anchors, at, often in zip(batch.column("doc_id").to_pylist(), batch.column("text"), *(lists(c) for c in ("anchor", "at", "often"))):
                if not len(at):
                    continue
                codes = word_hashes(words_of(text.as_py()))
                if often.any():
                    anchors, at = _single_windows(anchors, at, often, window_hashes(codes, window).view(np.int64))
                order = np.argsort(at)
                anchors, at = anchors[order], at[order]
                starts = at >> _START & 0x7FFFFFFF
                ends = starts + (at & 0xFF) + window - 1
                short = (codes >> np.uint64(32)).astype("<u4").tobytes()
                held_to = held = 0  # the end of the windows held back last, and their number
                for shard, place, a, b in zip(anchors.tolist(), at.tolist(), (4 * starts).tolist(), (4 * ends).tolist()):
                    words = short[a:b]
                    before = sent.get(words)
                    if before is not None and before < (doc_id, place):
                        count, held_from = place & 0xFF, place >> _START
                        if held_from == held_to and held + count < 63:
                            places[-1] += count
                            held, held_to = held + count, held_to + count
                            continue
                        held, held_to = count, held_from + count
                        shard, words = place, None  # any shard will do
                    else:
                        if len(sent) >= _REMEMBERED:
                            sent.clear()
                        sent[words] = doc_id, place
                        held_to = 0
                    shards.append(shard)
                    docs.append(doc_id)
                    places.append(place)
                    contents.append(words)
            columns = [*(pa.array(c, pa.int64()) for c in (shards, docs, places)), pa.array(contents, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["shard", "doc_id", "at", "words"])

    return texts.mapInArrow(cut, "shard bigint, doc_id bigint, at bigint, words binary")


def earlier_windows(words: list[bytes], window: int) -> list[int]:
    """For each piece, as bits, its windows that an earlier piece has too, or the same one further left.

    Pieces hold 32-bit codes of words and come in the order of their places.
    """
    kinds, distinct = pd.factorize(np.array(words, object))
    first = np.full(len(distinct), len(words))
    np.minimum.at(first, kinds, np.arange(len(words)))
    sizes = np.array([len(w) // 4 for w in distinct])
    codes, symbols = np.unique(np.frombuffer(b"".join(distinct), "<u4"), return_inverse=True)
    begins = np.cumsum(sizes + 1) - sizes - 1
    text = np.zeros(int(sizes.sum()) + len(sizes), np.int64)  # a 0 ends each piece
    inside = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    text[np.repeat(begins, sizes) + inside] = symbols + 1

    owner = np.full(len(text), np.iinfo(np.int64).max)
    counts = sizes - window + 1
    offset = np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = np.repeat(begins, counts) + offset
    owner[starts] = np.repeat(first, counts) * 256 + offset
    index = FMIndex(text, int(sizes.max()))
    which, low, high = index.find(text, starts, window, least=2)
    repeated = np.zeros(len(starts), np.int64)
    if len(which):
        order = np.argsort(low)
        which, bounds = which[order], np.column_stack((low[order], high[order])).ravel()
        earliest = np.minimum.reduceat(np.append(owner[index.order], 0), bounds)[::2]
        repeated[which] = (earliest < owner[starts[which]]).astype(np.int64) << offset[which]
    own = np.add.reduceat(repeated, np.cumsum(counts) - counts)
    return np.where(np.arange(len(words)) == first[kinds], own[kinds], (1 << counts[kinds]) - 1).tolist()


def _search(pieces: DataFrame, window: int) -> DataFrame:
    """The windows of each piece that occur earlier: (doc_id, at, bits)."""

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, _ in whole_groups(frames, ["shard"]):
            frame = frame.drop_duplicates(["doc_id", "at"])  # rows that repeat a document
            held = frame["words"].isna().to_numpy()
            bits = (1 << (frame["at"].to_numpy() & 0xFF)) - 1
            if not held.all():
                order = np.lexsort((frame["at"], frame["doc_id"], held))[: int((~held).sum())]
                bits[order] = earlier_windows(frame["words"].to_numpy()[order].tolist(), window)
            some = bits != 0
            yield pd.DataFrame({"doc_id": frame["doc_id"][some], "at": frame["at"][some], "bits": bits[some]})

    return pieces.repartition("shard").sortWithinPartitions("shard").mapInPandas(search, "doc_id bigint, at bigint, bits bigint")


def without_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Documents without the passages that occur earlier: (doc_id, n_words, n_removed, kept).

    A word goes when it lies in a window of ``window`` words, 20 or fewer but over 8, that
    also starts earlier: in a document with a smaller id, or further left in the same one.
    All windows are judged on the documents as they come. ``kept`` has the other words,
    joined by one space. A null, empty or blank text has no words; a document shorter than
    the window keeps all of them. Rows that repeat an id and its text are one document; with
    other texts they follow each other in the order of a checksum. Rows without an id keep
    everything. Words are compared by 32 bits of their hashes, so 20 of them by 640.
    """
    if not _RUN < window <= 20:
        raise ValueError("window must be from 9 to 20 words")
    docs = docs.select("doc_id", F.crc32(F.col("text").cast("binary")).bitwiseAND(F.lit(0xFFFFFF)).alias("tag"), "text")
    places = _places(docs, window)
    # Both sides rename the same columns, so the rows are made and shuffled once.
    places, other = (places.select(*(F.col(f"_{c}").alias(name + c) for c in ("anchor", "doc_id", "at"))) for name in ("", "other_"))
    apart = (F.col("doc_id") != F.col("other_doc_id")) | (F.col("at") != F.col("other_at"))
    met = checkpointed(places.join(other, (F.col("anchor") == F.col("other_anchor")) & apart, "left_semi"))
    often = met.groupBy("anchor").count().filter(F.col("count") > _OFTEN).select("anchor", F.lit(True).alias("often"))
    run = F.struct("anchor", "at", F.coalesce("often", F.lit(False)).alias("often"))
    of_text = ["doc_id", F.shiftright("at", _TAG).alias("tag")]
    runs = met.join(often, "anchor", "left").groupBy(*of_text).agg(F.collect_list(run).alias("runs"))
    # The texts are joined twice in one plan, in the same way, so that they are shuffled once.
    repeats = _search(_pieces(docs.join(runs, ["doc_id", "tag"], "left").select("doc_id", "text", "runs"), window), window)
    found = repeats.groupBy(*of_text).agg(F.collect_list(F.struct("at", "bits")).alias("found"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            lists = _listed(batch.column("found"))
            for text, at, bits in zip(batch.column("text"), lists("at"), lists("bits")):
                words = words_of(text.as_py())
                counts.append(len(words))
                if len(at):
                    row, offset = np.nonzero(bits[:, None] >> np.arange(63) & 1)
                    starts = (at[row] >> _START & 0x7FFFFFFF) + offset
                    depth = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + window, minlength=len(words) + 1)
                    words = list(compress(words, (np.cumsum(depth[:-1]) == 0).tolist()))
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept"])

    whole = docs.join(found, ["doc_id", "tag"], "left").select("doc_id", "text", "found")
    return whole.mapInArrow(keep, "doc_id bigint, n_words bigint, n_removed bigint, kept string")
