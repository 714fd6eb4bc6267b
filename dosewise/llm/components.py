"""Connected components of a link table, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewise.llm.texts import stored


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Links each node's partners, and the node, to the smallest of them.

    ``pairs`` has (node, other). The smallest partner is an aggregate joined back, not a
    window, so a node with very many partners is not gathered in one task.
    """
    least = pairs.groupBy("node").agg(F.min("other").alias("least")).withColumnRenamed("node", "hub")
    joined = pairs.join(least, F.col("node") == F.col("hub"))
    return joined.select("node", "other", F.least("node", "least").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("node", "other").union(links.select(F.col("other"), F.col("node")))
    return (_to_smallest(both).filter("other > node")
            .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    joined = _to_smallest(links)
    return (joined.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
            .filter("node <> other").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots; root is the component's smallest node.

    ``links`` has two columns of ids, in any order and with repeats; links of a node to
    itself and links with a null have no effect. Each round is written to the checkpoint
    folder, so a lost executor costs one round at most.
    """
    a, b = links.columns
    links = stored(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
                   .filter(f"`{a}` IS NOT NULL AND `{b}` IS NOT NULL AND node <> other").distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other")),
                          F.sum(F.xxhash64("other", "node").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select("node", F.col("other").alias("root"))
        seen = state
        links = stored(_small_star(_large_star(links)))
