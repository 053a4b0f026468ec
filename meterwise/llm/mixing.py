"""Mixing sources to target weights by a temperature.

A source's weight is its share of all tokens to the power of an exponent between 0 and 1:
at 1 sources keep their shares, at 0 all weigh the same. The exponent is found by
bisection, as the smallest that keeps small sources from being repeated too often, or as
the one whose weights have a wanted entropy. The weights are then realised as budgets:
each source is passed through, in blocks of documents dealt in a seeded random order,
until its budget is used up.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.llm.groups import checkpointed

# Blocks of all sources up to which the plan of reads is sent to every executor; each takes some 50 bytes.
_BROADCAST_BLOCKS = 1_000_000


def weights(tokens: dict[str, float], exponent: float) -> dict[str, float]:
    """Normalised weights of sources with the given token counts."""
    total = sum(tokens.values())
    raised = {s: (n / total) ** exponent for s, n in tokens.items()}
    return {s: w / sum(raised.values()) for s, w in raised.items()}


def passes(tokens: dict[str, float], exponent: float) -> dict[str, float]:
    """How often each source is passed through when the least repeated one is read once."""
    each = {s: w / tokens[s] for s, w in weights(tokens, exponent).items()}
    return {s: x / min(each.values()) for s, x in each.items()}


def entropy(shares: dict[str, float]) -> float:
    return -sum(p * math.log(p) for p in shares.values() if p)


def fitted_exponent(tokens: dict[str, float], most_passes: float | None = None, target_entropy: float | None = None) -> float:
    """The smallest exponent in [0, 1] that keeps to ``most_passes``, or the one that meets ``target_entropy``.

    The passes of the most repeated source and the entropy both fall as the exponent
    grows. An entropy that no exponent reaches gives the nearest end of the range.
    """

    def too_even(exponent: float) -> bool:
        if most_passes is not None and max(passes(tokens, exponent).values()) > most_passes:
            return True
        return target_entropy is not None and entropy(weights(tokens, exponent)) > target_entropy

    low, high = 0.0, 1.0
    if not tokens or not too_even(low):
        return low
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if too_even(middle) else (low, middle)
    return high


def mixed_documents(docs: DataFrame, most_passes: float | None = 1.5, target_entropy: float | None = None, blocks: int = 256, seed: int = 0) -> DataFrame:
    """``docs`` with each row as often as the mixture reads it, and columns ``mixture_pass``, ``mixture_block`` and ``mixture_position``.

    Every document is in the first pass. A source whose budget is more than one pass is
    repeated: whole passes first, then as many of its blocks, in a seeded order, as the
    rest of the budget covers, to within half a block. ``mixture_position``, from 0 to 1, is
    the reading order: sorted by it, every source is used up evenly, so any stretch of the
    mixture has the target weights to within a block of each source. A document's tokens are its words,
    or one for a null or blank text. A null source is a source of its own; a repeated
    ``doc_id`` appears for each of its rows. ``docs`` is read twice; nothing but the token
    counts of the sources' blocks is shuffled, unless there are too many sources to send
    these to every executor.
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    block = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(blocks)).cast("int")
    sizes = checkpointed(
        docs.select(F.col("source").alias("_source"), block.alias("_block"), F.greatest(F.lit(1), words).alias("_n"))
        .groupBy("_source", "_block")
        .agg(F.sum("_n").alias("_tokens"))
    )
    reads = _block_passes(sizes, most_passes, target_entropy, seed)
    if sizes.count() <= _BROADCAST_BLOCKS:
        reads = F.broadcast(reads)
    return (
        docs.withColumn("mixture_block", block)
        .join(reads, F.col("source").eqNullSafe(F.col("_source")) & (F.col("mixture_block") == F.col("_block")))
        .withColumn("mixture_pass", F.explode(F.sequence(F.lit(1), F.col("_passes"))))
        .withColumn("mixture_position", F.col("_start") + (F.col("mixture_pass") - 1) / F.col("_each"))
        .drop("_source", "_block", "_passes", "_start", "_each")
    )


def _block_passes(sizes: DataFrame, most_passes: float | None, target_entropy: float | None, seed: int) -> DataFrame:
    """How often each block of each source is read: (_source, _block, _passes, _start, _each).

    ``_start`` is the place of its first reading in the source's budget, as a share of it, and
    ``_each`` how many passes the budget has.
    The sources' totals, one number each, are read by the driver to fit the exponent.
    """
    totals = {r["_source"]: float(r["n"]) for r in sizes.groupBy("_source").agg(F.sum("_tokens").alias("n")).collect()}
    each = passes(totals, fitted_exponent(totals, most_passes, target_entropy)) if totals else {}
    budgets = sizes.sparkSession.createDataFrame(
        [(s, (x - math.floor(x)) * totals[s], math.floor(x), x, x * totals[s]) for s, x in each.items()],
        "_named string, _rest double, _whole int, _each double, _budget double",
    )
    order = Window.partitionBy("_source").orderBy(F.xxhash64("_block", F.lit(seed)), "_block")
    before = F.coalesce(F.sum("_tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    more = F.col("_before") + F.col("_tokens") / 2 < F.col("_rest")
    return (
        sizes.withColumn("_before", before)
        .join(budgets, F.col("_source").eqNullSafe(F.col("_named")))
        .select("_source", "_block", (F.col("_whole") + more.cast("int")).alias("_passes"), (F.col("_before") / F.col("_budget")).alias("_start"), "_each")
    )
