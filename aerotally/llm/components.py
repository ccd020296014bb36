"""Connected components of a link table, without gathering links anywhere.

Every round links each node to the smallest node it knows of and hands its
other neighbours on to that one (small-star and large-star), so the links
become stars around the smallest node in a few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.session import durable


# Links in one task.  Small tables have a task for each core, however many partitions
# shuffles have, as every round writes some files for each task.
TASK_LINKS = 1_000_000


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Links of each node's (larger or smaller) neighbours to its smallest one."""
    around = links.select(F.col("a").alias("centre"), F.col("b").alias("other"))
    if large:
        around = around.union(around.select("other", "centre"))
    least = around.groupBy("centre").agg(F.min("other").alias("low")) \
        .select("centre", F.least("centre", "low").alias("low"))
    moved = around.where("other > centre") if large else around
    linked = moved.join(least, "centre").select(F.col("other").alias("a"), F.col("low").alias("b"))
    if large:  # at most one for each link
        return linked.where("a <> b")
    return linked.union(least.select("centre", "low")).where("a <> b").distinct()


def roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, for nodes other than roots.

    ``links`` has ``a`` and ``b``; order, repetition and self-links don't matter.
    """
    current = durable(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .where("a <> b").distinct())
    tasks = max(links.sparkSession.sparkContext.defaultParallelism,
                -(-current.count() // TASK_LINKS))
    current = current.coalesce(tasks)
    while True:
        # Stars around smallest nodes: no node has two links, no root has one up.
        state = (current.groupBy("a").agg(F.count("*").alias("ups")).where("ups > 1").limit(1)
                 .select("a").union(current.select(F.col("b").alias("a")).join(
                     current.select("a"), "a", "left_semi").limit(1)))
        if state.isEmpty():
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        current = durable(_star(_star(current, large=True).coalesce(tasks), large=False)
                          .coalesce(tasks))


def merge(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` as :func:`roots` gives them, after more ``links``."""
    return roots(labels.select(F.col("node").alias("a"), F.col("root").alias("b"))
                 .union(links.select("a", "b")))
