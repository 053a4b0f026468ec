"""Helpers for groups of any size."""

from __future__ import annotations

import time

from meterwise.llm.groups import moved_to_checkpoint


def shuffled_data(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_") and name.endswith(".data")}


def test_a_moved_frame_leaves_no_shuffled_data(spark):
    before = shuffled_data(spark)
    moved = moved_to_checkpoint(spark.range(1000).repartition(4, "id"))
    end = time.monotonic() + 20
    while (left := shuffled_data(spark) - before) and time.monotonic() < end:  # Spark deletes them in the background
        time.sleep(0.1)
    assert not left
    assert moved.count() == 1000
