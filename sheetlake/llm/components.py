"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetlake.io import checkpointed


def _dealt(pairs: DataFrame) -> DataFrame:
    """Different pairs of ``node`` and ``near`` with the smallest ``near`` of each node as ``least``.

    Pairs travel once: grouping and joining use the partitions of that one exchange.
    """
    pairs = pairs.repartition("node").groupBy("node", "near").agg(F.max("moved").alias("moved"))
    return pairs.join(pairs.groupBy("node").agg(F.min("near").alias("least")), "node")


def _contract(links: DataFrame) -> DataFrame:
    """One round: larger, then smaller neighbours move to the smallest node around each node.

    Links have ``a`` > ``b``. No step returns more links than it takes. ``moved``
    tells links that changed in this round.
    """
    both_ways = links.select(
        F.inline(F.array(*[F.struct(F.col(x).alias("node"), F.col(y).alias("near")) for x, y in ("ab", "ba")])),
        F.lit(False).alias("moved"),
    )
    larger = _dealt(both_ways).where("near > node").select(
        F.col("near").alias("node"), F.least("node", "least").alias("near"), (F.col("least") < F.col("node")).alias("moved")
    )
    # A node's own link to its smallest neighbour stays; its other neighbours link there themselves.
    return _dealt(larger).select(
        F.when(F.col("near") == F.col("least"), F.col("node")).otherwise(F.col("near")).alias("a"),
        F.col("least").alias("b"),
        (F.col("moved") | (F.col("near") != F.col("least"))).alias("moved"),
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node that it can reach.

    ``links`` holds pairs ``a``, ``b`` of one orderable type; the result has
    ``node`` and ``component``. Pairs with a null or with equal ends link
    nothing. Each round is a few grouped minima and joins over the links, so
    no node's neighbours are gathered anywhere, and the number of rounds grows
    with the logarithm of the longest chain.
    """
    now = checkpointed(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        now = checkpointed(_contract(now))
        if now.where("moved").isEmpty():
            break
    leaves = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = leaves.select(F.col("component").alias("node"), "component").distinct()
    return leaves.union(roots)
