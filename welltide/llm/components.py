"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from welltide.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has columns a and b of one orderable type, in any direction and
    with repeats.  Returns ``node`` and ``root`` for every node with a link to
    another one.

    Two steps alternate until nothing changes.  The first ties every larger
    neighbour of a node to the node's smallest neighbour, the second does the
    same for the smaller ones.  Both keep the components as they are, and paths
    shorten until each node points at its root.  Smallest neighbours are
    aggregated in each task before the shuffle and joined back, so a node with
    millions of links can be split over tasks.  Each round's links are written
    to the shared folder, which keeps the plan short and survives lost executors.
    """
    links = materialize(_directed(links), "links")
    seen = _digest(links)
    while seen[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _directed(_to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        low = _to_smallest(links)
        links = materialize(_directed(low.select(F.col("b").alias("a"), F.col("low").alias("b"))
                                      .unionByName(low.select("a", F.col("low").alias("b")))), "links")
        if (now := _digest(links)) == seen:
            break
        seen = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _directed(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node."""
    return (links.where("a <> b").select(F.greatest("a", "b").alias("x"), F.least("a", "b").alias("y")).distinct()
            .select(F.col("x").alias("a"), F.col("y").alias("b")))


def _to_smallest(links: DataFrame) -> DataFrame:
    """Links with ``low``, the smallest of a and all its b."""
    return links.join(links.groupBy("a").agg(F.min("b").alias("m")), "a").select("a", "b", F.least("a", "m").alias("low"))


def _digest(links: DataFrame) -> tuple[int, int]:
    """Number of links and an order-blind sum of their hashes."""
    row = links.agg(F.count(F.lit(1)), F.sum(F.shiftright(F.xxhash64("a", "b"), 20))).first()
    return row[0], row[1]
