"""Intermediate tables on shared storage."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from costlake.llm.tables import stored


def test_shuffle_files_go_when_a_table_is_stored(spark):
    def shuffles() -> set[str]:
        blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks()
        return {name for name in (blocks.apply(i).name() for i in range(blocks.size())) if name.startswith("shuffle_")}

    before = shuffles()
    found = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    for _ in range(50):  # files are removed in the background
        if shuffles() <= before:
            break
        time.sleep(0.2)
    assert shuffles() <= before
    assert found.count() == 7
