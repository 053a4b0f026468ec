"""Packing documents into training sequences of a fixed number of tokens.

Documents are tokenized and cut into pieces no longer than a sequence. Sequences are
filled by minimum bin slack: for each one, a subset-sum program over the lengths that are
left finds the fullest combination, which is then taken out. What is left is known from
the number of pieces of each length, so the plan takes a few thousand counts whatever the
number of documents, and a combination is used as often as its lengths last.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.groups import checkpointed, numbered
from meterwise.llm.tokens import word_tokenizer

# Characters of text that are tokenized at once.
_AT_ONCE = 4_000_000

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch that hold about ``_AT_ONCE`` bytes of text, or one long text."""
    sizes = np.cumsum([0, *(len(t.as_buffer()) if t.is_valid else 0 for t in batch.column("text"))])
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(sizes, sizes[at] + _AT_ONCE, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def pieces(docs: DataFrame, tokenizer: str, size: int = 4096, end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """The token pieces of every document: ``PIECES``, and ``ids`` on request.

    A document's ids are those of its text, then ``end_id``; a null or empty text has the
    end alone. Only documents of more than ``size`` ids are cut. ``start`` counts the
    document's ids before the piece; ``ids_crc32`` is taken over little-endian 32-bit ids.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(tokenizer).encode
        for batch in (part for whole in batches for part in _slices(whole)):
            ids, bounds = encode(batch.column("text"))
            rows = []
            for doc, a, b in zip(batch.column("doc_id").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                for start in range(0, len(own), size):
                    part = own[start : start + size]
                    rows.append((doc, start // size, start, len(part), zlib.crc32(part.tobytes()), part if with_ids else None))
            columns = list(zip(*rows))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + with_ids]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k, _ in zip(columns, kinds, names)], names)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES + ", ids array<int>" * with_ids)


def _fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The combination of available lengths with the largest sum up to ``room``.

    Bit s of ``sums`` tells whether some combination adds up to s. Copies of a length are
    added in groups of 1, 2, 4, ... so that a length takes few steps.
    """
    sums, steps, full, within = 1, [], 1 << room, (1 << room + 1) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, group = min(counts[length], room // length), 1
        while left and not sums & full:
            group = min(group, left)
            steps.append((length, group, sums))
            sums |= sums << length * group & within
            left, group = left - group, group * 2
        if sums & full:
            break
    taken: dict[int, int] = {}
    rest = sums.bit_length() - 1
    for length, group, before in reversed(steps):
        if not before >> rest & 1:
            taken[length] = taken.get(length, 0) + group
            rest -= length * group
    return taken


def plan(counts: dict[int, int], size: int) -> list[tuple[dict[int, int], int]]:
    """Combinations of lengths and how many sequences each one fills.

    Each combination holds the longest length left and the fullest choice beside it.
    """
    counts = {length: n for length, n in counts.items() if n}
    found = []
    while counts:
        longest = max(counts)
        rest = counts | {longest: counts[longest] - 1}
        taken = _fullest({x: n for x, n in rest.items() if n}, size - longest)
        taken[longest] = taken.get(longest, 0) + 1
        times = min(counts[x] // n for x, n in taken.items())
        found.append((taken, times))
        for x, n in taken.items():
            counts[x] -= n * times
            if not counts[x]:
                del counts[x]
    return found


def packed(cut: DataFrame, size: int = 4096) -> DataFrame:
    """``cut`` (pieces with a ``length`` up to ``size``) with a ``sequence_id`` and an ``offset`` in it.

    The pieces of a sequence follow each other without gaps from offset 0. Only the number
    of pieces of each length goes through the driver: at most ``size`` counts. An empty
    table gives no sequences.
    """
    spark = cut.sparkSession
    cut = checkpointed(cut)
    counts = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for taken, times in plan(counts, size):
        offset = 0
        for length, n in taken.items():
            first = used.get(length, 0)
            used[length] = first + n * times
            rows.append((length, first, used[length], n, sequence, offset))
            offset += n * length
        sequence += times
    schema = "length bigint, first bigint, last bigint, each bigint, sequence bigint, at bigint"
    layout = F.broadcast(spark.createDataFrame(rows, schema))  # a few rows for each of at most `size` lengths
    nth = F.col("_nth") - F.col("first")
    return (
        numbered(cut, ["length"], ["doc_id", "piece"], "_nth")
        .join(layout, "length")
        .filter((F.col("_nth") >= F.col("first")) & (F.col("_nth") < F.col("last")))
        .select(
            *cut.columns,
            (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
            (F.col("at") + nth % F.col("each") * F.col("length")).alias("offset"),
        )
    )
