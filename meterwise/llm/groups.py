"""Work on groups of any size: blocks of bounded size, whole groups from a stream, gapless numbers."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.session import checkpoint_root

# Spark's setting for deleting what the shuffles of a query wrote as soon as the query has ended.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and go on from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def moved_to_checkpoint(df: DataFrame) -> DataFrame:
    """``checkpointed`` for a frame that is read nowhere else: what its shuffles wrote is deleted afterwards.

    Spark otherwise keeps those files until the frame is garbage collected, so the disk use
    of successive steps adds up.
    """
    conf = df.sparkSession.conf
    before = conf.get(_CLEANUP, "false")
    conf.set(_CLEANUP, "true")
    try:
        return checkpointed(df.select("*"))  # a frame takes the setting when it is made
    finally:
        conf.set(_CLEANUP, before)


def block_pairs(rows: DataFrame, keys: Sequence[str], member: str, block: int = 1024) -> DataFrame:
    """Deal the rows of each key so that every two of them meet in one bounded group.

    A key with more than ``block`` rows is cut into blocks by a hash of ``member``.
    Each row goes to one group (keys, ``block_a``, ``block_b``) per block of its key;
    ``block_own`` is the row's own block. Two rows meet where ``block_a`` and
    ``block_b`` are their own blocks. Keys with one row have no pairs and are left out.
    """
    sizes = rows.groupBy(*keys).agg(F.ceil(F.count("*") / F.lit(block)).alias("_blocks"), F.count("*").alias("_n"))
    own = F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int")
    return (
        rows.join(sizes.filter("_n > 1"), list(keys))
        .withColumn("block_own", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), (F.col("_blocks") - 1).cast("int"))))
        .withColumn("block_a", F.least("block_own", "_other"))
        .withColumn("block_b", F.greatest("block_own", "_other"))
        .drop("_blocks", "_n", "_other")
    )


def whole_groups(frames: Iterator[pd.DataFrame], keys: Sequence[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Frames of whole groups, with the first row of each group, from frames sorted by ``keys``."""
    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        starts = _starts(frame, keys)
        rest = frame.iloc[starts[-1] :].reset_index(drop=True) if len(starts) else frame
        if len(starts) > 1:
            yield frame.iloc[: starts[-1]], starts[:-1]
    if rest is not None and len(rest):
        yield rest, np.zeros(1, np.int64)


def _starts(frame: pd.DataFrame, keys: Sequence[str]) -> np.ndarray:
    if not len(frame):
        return np.empty(0, np.int64)
    new = np.zeros(len(frame), bool)
    new[0] = True
    for key in keys:
        column = frame[key].to_numpy()
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def forest(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it is connected to."""
    label = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        least = np.where(linked, label, len(label)).min(axis=1)
        least = np.minimum(least, least[least])
        if (least == label).all():
            return label
        label = least


def numbered(rows: DataFrame, group: Sequence[str], by: Sequence[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in column ``name``.

    ``by`` names columns that tell the rows apart. A group is cut into as many slices
    as the session has shuffle partitions, by a hash of ``by``; each slice is numbered
    in its own task, after the slices before it. ``rows`` is read twice, so it should
    be a table or a checkpoint.
    """
    slices = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = rows.withColumn("_slice", F.pmod(F.xxhash64(*by), F.lit(slices)).cast("int"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        cut.groupBy(*group, "_slice")
        .agg(F.count("*").alias("_count"))
        .select(*group, "_slice", F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy(*group, "_slice").orderBy(*by)
    return (
        cut.withColumn("_place", F.row_number().over(within))
        .join(starts, [*group, "_slice"])
        .withColumn(name, F.col("_start") + F.col("_place") - 1)
        .drop("_slice", "_place", "_start")
    )
