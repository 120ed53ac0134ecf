"""Connected components of a large graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import saved


def _hang_on_smallest(links: DataFrame, above: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node around it.

    With ``above`` the larger neighbours move, looking at all neighbours; otherwise the
    node and its smaller neighbours do, looking at those only.
    """
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = links.union(turned) if above else links
    smallest = around.groupBy("a").agg(F.min("b").alias("low"))
    moved = around.join(smallest, "a")
    if above:
        out = moved.where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
    else:
        out = moved.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
    return out.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links``; the component is its smallest node.

    ``links`` has long columns ``a`` and ``b``; direction and repeats do not matter.
    Two steps alternate until nothing changes: every node's larger neighbours are linked
    to its smallest neighbour, then its smaller ones are. The number of links never
    grows, and long chains shrink by a constant factor in each pass.
    """
    now = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"),
                                             F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        new = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct())
        state = new
        now = saved(_hang_on_smallest(_hang_on_smallest(now, above=True), above=False), "links")
