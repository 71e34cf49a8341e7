"""Connected components of a table of links, as a few rounds of joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.frames import checkpointed, joined_evenly

TASK_LINKS = 100_000


def _nodes(links: DataFrame) -> DataFrame:
    """For each node ``a``: the ``least`` of it and its neighbours, and how many neighbours are ``larger`` and ``smaller``."""
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    return links.select(F.inline(ways)).groupBy("a").agg(
        F.least(F.min("b"), F.col("a")).alias("least"), F.count_if(F.col("b") > F.col("a")).alias("larger"),
        F.count_if(F.col("b") < F.col("a")).alias("smaller"))


def _large_star(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    upwards = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    moved = joined_evenly(upwards, nodes.filter("larger > 0").drop("smaller"), ["a"], "larger")
    return moved.select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    both = F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))
    return links.join(least, "a").select(F.inline(both)).filter("a > b")


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` (its smallest node) for every node of the links ``a``, ``b``.

    Alternates two steps that hang neighbours on ever smaller nodes, until every
    node hangs directly on its component's smallest. Each step is written to the
    checkpoint folder; the number of rounds grows with the logarithm of the nodes.
    No step adds links, so each is stored in no more parts than the links before it
    need. Links of a node with itself, repeated links and links with a null are ignored
    except that no node without another one appears in the result.
    """
    links = checkpointed(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    nodes = checkpointed(_nodes(links))
    while True:
        unsettled = F.count_if(F.expr("smaller > 1 or smaller > 0 and larger > 0"))
        count, left = nodes.agg(F.coalesce(F.sum("larger"), F.lit(0)), unsettled).first()
        if not left:
            return nodes.select(F.col("a").alias("node"), F.col("least").alias("component"))
        parts = max(links.sparkSession.sparkContext.defaultParallelism, -(-count // TASK_LINKS))
        links, nodes = links.coalesce(parts), nodes.coalesce(parts)
        links = checkpointed(_large_star(links, nodes).coalesce(parts).distinct().coalesce(parts))
        links = checkpointed(_small_star(links).coalesce(parts).distinct().coalesce(parts))
        nodes = checkpointed(_nodes(links).coalesce(parts))
