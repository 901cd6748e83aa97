"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitflow.session import ensure_checkpoint_dir


def _smallest_around(links: DataFrame) -> DataFrame:
    """Each link (from both of its ends) with the smallest node that ``node`` is or touches.

    The minimum is an aggregate joined back, not a window, so a node with very
    many links is never gathered in one task.
    """
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
        links.select(F.col("b").alias("node"), F.col("a").alias("other")))
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return both.join(least, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of all linked nodes.

    ``links`` has columns ``a`` and ``b``; repeated links, links of a node with
    itself and links with a null end are allowed and change nothing.  Every
    round points each node's larger neighbours, then its smaller ones, to the
    smallest node nearby, so long chains shrink by about half; rounds end when
    all components are stars.  Each round's links are written to the reliable
    checkpoint folder, so a lost executor doesn't repeat earlier rounds.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.dropDuplicates().checkpoint()
    while True:
        larger = (_smallest_around(links).where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b")))
        down = larger.dropDuplicates()
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        smaller = down.join(least, "a")
        linked = (smaller.select("a", F.col("least").alias("b"))
                  .unionByName(smaller.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")))
                  .dropDuplicates().checkpoint())
        inner = linked.select(F.col("b").alias("node")).dropDuplicates().join(linked.select(F.col("a").alias("node")), "node", "left_semi")
        again = linked.groupBy("a").count().where("count > 1")
        links = linked
        if inner.isEmpty() and again.isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).dropDuplicates())
