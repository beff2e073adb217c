"""Connected components of a link table, by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiflow.llm.common import stored


def _to_minimum(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node among them and itself.

    The large-star step relinks the neighbours above the node only; the
    small-star step, given the links to smaller nodes, relinks the node too.

    The minima are written before the join, so that Spark can broadcast them
    or split the rows of a node with very many links over several tasks.
    """
    least = stored(links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")),
                   "component_minima")
    linked = links.join(least, "a")
    if larger_only:
        linked = linked.where("b > a")
    relinked = linked.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger_only:
        relinked = relinked.union(least.select("a", F.col("least").alias("b")))
    return relinked.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component_id)`` for each node of the links ``(a, b)``.

    ``component_id`` is the smallest node that can be reached. Links of a node
    to itself and repeated links change nothing; an empty table gives no rows.
    Each pass needs memory for no more than a node's smallest neighbour, and
    the number of passes grows with the logarithm of the longest chain.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            break
        state = now
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = stored(_to_minimum(_to_minimum(both, larger_only=True), larger_only=False), "links")
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
    return stars.union(links.select(F.col("b"), F.col("b")).distinct())
