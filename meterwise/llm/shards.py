"""Dealing documents to shards of equal size that keep linked documents together.

Balanced label propagation: every document starts in a shard given by its id. In each
round the documents of a group look at where the others are and move to the shard that
holds most of them, among those with room for the rest. When more want in than a shard's
quota allows, a part of the groups, drawn by a hash, waits for the next round. At the end the
documents over a shard's quota, those without links first, fill the room in the others,
so that shards differ by one document at most.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.llm.groups import checkpointed, numbered


def _drawn(share: Column, *by: Column | str) -> Column:
    """True for about ``share`` of all values of ``by``."""
    return F.pmod(F.xxhash64(*by), F.lit(1_000_003)) < share * 1_000_003


def _moved(rows: DataFrame, quota: int, number: int) -> DataFrame:
    """One round: (doc_id, link, shard) after groups have moved to where most of each is and the rest has room."""
    held = rows.groupBy("link", "shard").agg(F.count("*").alias("n"))
    load = held.groupBy("shard").agg(F.sum("n").alias("load"))  # one row for each shard
    sizes = held.groupBy("link").agg(F.sum("n").alias("size")).filter("size > 0")
    room = F.lit(quota) - F.col("load")
    fits = room >= F.col("size") - F.col("n")
    most = held.join(F.broadcast(load), "shard").join(sizes, "link").groupBy("link").agg(
        F.max(F.struct(fits.alias("fits"), "n", F.xxhash64("link", "shard", F.lit(number)).alias("tie"), "shard", room.alias("room"), "size")).alias("to")
    )
    wish = most.select("link", F.col("to.shard").alias("to"), (F.col("to.size") - F.col("to.n")).alias("coming"), "to.room", "to.fits").filter("coming > 0 and fits")
    wanted = wish.groupBy("to").agg(F.sum("coming").alias("wanted"))  # one row for each shard
    wish = wish.join(F.broadcast(wanted), "to")
    # When more want in than there is room, some groups, drawn anew each time, wait as a whole.
    wish = wish.filter(_drawn(F.least(F.lit(1.0), F.col("room") / F.col("wanted")), "link", F.lit(number))).select("link", "to")
    return rows.join(wish, "link", "left").select("doc_id", "link", F.coalesce("to", "shard").alias("shard"))


def _cut_groups(rows: DataFrame) -> int:
    """Groups that lie in more than one shard."""
    return rows.groupBy("link").agg((F.min("shard") < F.max("shard")).alias("cut")).filter("cut").count()


def _filled(rows: DataFrame, quota: int, shards: int) -> DataFrame:
    """Groups larger than a shard: one shard is filled after another, from the first."""
    large = [(r["link"], r["count"]) for r in rows.groupBy("link").count().orderBy("link").collect()]  # no more than shards
    starts = dict(zip((link for link, _ in large), accumulate((n for _, n in large), initial=0)))
    start = F.create_map(*(F.lit(x) for pair in starts.items() for x in pair))[F.col("link")] if starts else F.lit(0)
    return numbered(rows, ["link"], ["doc_id"], "_nth").select("doc_id", "link", F.least(F.floor((start + F.col("_nth")) / quota), F.lit(shards - 1)).cast("int").alias("shard"))


def balanced_shards(docs: DataFrame, shards: int, patience: int = 3) -> DataFrame:
    """``docs`` (doc_id, link, ...) with a ``shard`` from 0 and a gapless ``slot`` in it.

    Documents with the same ``link`` belong together; a null links with nothing. Shards
    differ by one document at most. Rounds go on until no group is cut, or until ``patience``
    of them in a row have left as many cut as before. A group larger than a shard fills one
    after another. Rows that repeat a ``doc_id`` count one by one.
    """
    docs = checkpointed(docs)
    total = docs.count()
    quota = max(1, total // shards)
    repeated = docs.filter("link is not null").groupBy("link").count().filter("count > 1").select("link", (F.col("count") > quota).alias("_large"))
    start = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("shard")
    grouped = checkpointed(docs.join(repeated, "link").select("doc_id", "link", start, "_large"))
    large = checkpointed(_filled(grouped.filter("_large").drop("_large", "shard"), quota, shards))
    linked = checkpointed(grouped.filter("not _large").drop("_large"))
    taken = {r["shard"]: r["count"] for r in large.groupBy("shard").count().collect()}  # one row for each shard
    free = [s for s in range(shards) if taken.get(s, 0) < quota]
    if taken and free:  # the rest starts where there is room
        linked = linked.withColumn("shard", F.element_at(F.array(*map(F.lit, free)), F.pmod(F.xxhash64("doc_id"), F.lit(len(free))).cast("int") + 1))
    least, waited, number = _cut_groups(linked), 0, 0
    while least and waited < patience:
        linked = checkpointed(_moved(linked, quota, number))
        cut = _cut_groups(linked)
        waited = 0 if cut < least else waited + 1
        least, number = min(cut, least), number + 1
    linked = linked.unionByName(large)
    # Rows of one id and link are equal here, so any of their shards serves all of them.
    settled = linked.groupBy("doc_id", "link").agg(F.min("shard").alias("_settled"))
    placed = docs.join(settled, ["doc_id", "link"], "left").select(
        *docs.columns, F.coalesce("_settled", start).alias("_shard"), F.col("_settled").isNull().alias("_alone")
    )
    return _even(checkpointed(placed), total, shards)


def _even(placed: DataFrame, total: int, shards: int) -> DataFrame:
    """Move what is over a shard's quota to where there is room, and number each shard's documents."""
    sizes = {(r["_shard"], r["_alone"]): r["count"] for r in placed.groupBy("_shard", "_alone").count().collect()}  # two for each shard
    linked = [sizes.get((s, False), 0) for s in range(shards)]
    held = [linked[s] + sizes.get((s, True), 0) for s in range(shards)]
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    over = [0, *accumulate(max(0, h - q) for h, q in zip(held, quota))]
    room = [0, *accumulate(max(0, q - h) for h, q in zip(held, quota))]

    def of(values: list[int], shard: Column) -> Column:
        return F.element_at(F.array(*map(F.lit, values)), shard + 1)

    place = F.col("_nth") + F.when(F.col("_alone"), of(linked, F.col("_shard"))).otherwise(0)
    spare = F.when(F.col("_place") >= of(quota, F.col("_shard")), F.col("_place") - of(quota, F.col("_shard")) + of(over, F.col("_shard")))
    to = sum(((F.col("_spare") >= n).cast("int") for n in room[1:]), F.lit(0))
    kept = [c for c in placed.columns if c not in ("_shard", "_alone")]
    return (
        numbered(placed, ["_shard", "_alone"], ["doc_id"], "_nth")
        .withColumn("_place", place)
        .withColumn("_spare", spare)
        .withColumn("_to", F.when(F.col("_spare").isNotNull(), to))
        .select(
            *kept,
            F.coalesce("_to", "_shard").alias("shard"),
            F.when(F.col("_to").isNull(), F.col("_place")).otherwise(F.col("_spare") - of(room, F.col("_to")) + of(held, F.col("_to"))).alias("slot"),
        )
    )


def sized(docs: DataFrame) -> DataFrame:
    """Documents linked by equal texts: (doc_id, link, size, text_crc32).

    ``size`` is the text's UTF-8 bytes and 16 for the record; a null text has none.
    """
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + 16).cast("bigint")
    return docs.select("doc_id", F.xxhash64(text, size).alias("link"), size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
