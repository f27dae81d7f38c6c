"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


# Tasks that read links few enough to be joined in memory.
FEW_TASKS = 8


def components(links: DataFrame, in_memory: int = 0) -> DataFrame:
    """``node`` and ``root`` for every node of ``links(a, b)``; the root is the component's smallest node.

    Alternates two steps that both turn links into stars around ever smaller
    nodes: every node first hands its larger neighbours to its smallest one,
    then its smaller neighbours.  The number of links never grows, and the number
    of rounds grows with the logarithm of a component's size.  A node with many links is aggregated
    before the join, and its links are spread by adaptive execution.  Up to
    ``in_memory`` links, the smallest neighbours are broadcast instead of shuffled.
    """
    links = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = _state(links)
    turn = _turned_in_memory if state[0] <= in_memory else _turned
    while state[0]:
        links = turn(links)
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(links.select("b", "b").distinct())


def _turned(links: DataFrame) -> DataFrame:
    """Both steps, with shuffles."""
    both = links.union(links.select("b", "a"))
    # Spreading the minima anew lets the join split a node with many links.
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")).hint("rebalance")
    larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a != b").distinct().checkpoint()
    least = larger.groupBy("a").agg(F.min("b").alias("m")).hint("rebalance")
    smaller = larger.join(least, "a")
    smaller = smaller.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
    return smaller.select("l.*").filter("a != b").distinct().checkpoint()


def _turned_in_memory(links: DataFrame) -> DataFrame:
    """Both steps, where only the smallest neighbours are shuffled; links may repeat until the last round."""
    links = links.coalesce(FEW_TASKS)
    least = links.union(links.select("b", "a")).groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("b"), F.least("a", "m").alias("m"))
    larger = links.join(F.broadcast(least), "b").select("a", F.col("m").alias("b")).checkpoint()
    least = larger.groupBy("a").agg(F.min("b").alias("m")).coalesce(FEW_TASKS)
    smaller = larger.join(F.broadcast(least), "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return smaller.union(least).checkpoint()


def _state(links: DataFrame) -> tuple:
    """Number of links and a sum over them that tells two sets of links apart."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
