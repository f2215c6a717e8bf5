"""Walk parent links to every ancestor, one join per level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlake.session import work_dir


def ancestors(nodes: DataFrame, node: str = "scope_id", parent: str = "parent_scope",
              max_depth: int | None = None) -> DataFrame:
    """(node, ancestor, depth) for every node and each node above it.

    A parent that is not itself a node ends its chain after being listed; a
    cycle stops when a node would repeat on its own path. The loop runs once
    per level of the tree, so the number of joins is the tree's depth.
    """
    links = nodes.select(F.col(node).alias("_child"), F.col(parent).alias("_parent")).where(
        F.col("_parent").isNotNull())
    frontier = links.select(F.col("_child").alias(node), F.col("_parent").alias("ancestor"),
                            F.lit(1).alias("depth"),
                            F.array(F.col("_child"), F.col("_parent")).alias("_path"))
    found = frontier
    cached = []
    limit = max_depth if max_depth is not None else links.count() + 1
    level = 1
    while level < limit:
        step = (frontier.join(links, frontier["ancestor"] == links["_child"])
                .where(~F.array_contains(F.col("_path"), F.col("_parent")))
                .select(node, F.col("_parent").alias("ancestor"), (F.col("depth") + 1).alias("depth"),
                        F.array_append(F.col("_path"), F.col("_parent")).alias("_path")))
        step = step.cache()
        cached.append(step)
        if step.isEmpty():
            break
        found = found.unionByName(step)
        frontier = step
        level += 1
    # Write the result to the shared checkpoint folder so that the cached
    # levels can be released and the plan no longer carries one join per level.
    work_dir(nodes.sparkSession)
    result = found.select(node, "ancestor", F.col("depth").cast("int").alias("depth")).checkpoint(eager=True)
    for step in cached:
        step.unpersist()
    return result
