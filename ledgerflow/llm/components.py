"""Connected components of a graph of links, by alternating star contractions.

Every round hooks each node's neighbours onto the smallest node it knows.  A node's links
are only ever reduced with ``min`` and joined to that minimum, so a node with a third of
all links is combined on every task first and its join partition can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import stored


def _oriented(links: DataFrame) -> DataFrame:
    """Distinct links as (node, root) with root below node."""
    return links.filter("node <> root").select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    ).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("root", "node"))
    lowest = both.groupBy("node").agg(F.min("root").alias("low"))
    return _oriented(
        both.join(lowest, "node")
        .filter("root > node")
        .select(F.col("root").alias("node"), F.least("node", "low").alias("root"))
    )


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("node").agg(F.min("root").alias("low"))
    moved = links.join(lowest, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
    return _oriented(moved.union(lowest))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the smallest of its component, the root.

    ``links`` has two columns of comparable ids, in either order, repeats allowed; a null id
    links nothing.  An empty table gives an empty result.
    """
    links = stored(_oriented(links.toDF("node", "root").dropna()), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return links
        before = state
        links = stored(_small_star(_large_star(links)), "links")
