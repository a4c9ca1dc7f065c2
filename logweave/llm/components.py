"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.session import checkpoint_dir


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and an order-free hash, equal for equal sets of links."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, root)`` for every linked node; ``root`` is its smallest reachable node.

    Alternates two steps until nothing changes (the large-star and small-star
    scheme): every node links all its smaller neighbours to the smallest of
    them, then every link to a node that has a smaller neighbour moves to that
    neighbour.  The number of rounds grows with the logarithm of the longest
    chain, and a round holds at most as many links as the one before.  Each
    round is checkpointed, which keeps the plan short and lets a lost executor
    resume from the shared folder.  Nodes may be of any orderable type.  Null
    nodes and links of a node to itself are ignored; without links the result
    is empty.
    """
    checkpoint_dir(links.sparkSession)
    links = (
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct().checkpoint()
    )
    before, now = None, _fingerprint(links)
    while now != before:
        lowest = links.groupBy("node").agg(F.min("root").alias("low")).checkpoint()
        gathered = links.join(lowest, "node").select(
            F.explode(F.array(
                F.struct("node", F.col("low").alias("root")),
                F.struct(F.col("root").alias("node"), F.col("low").alias("root")),
            )).alias("link")
        ).select("link.*").where(F.col("node") != F.col("root")).distinct()
        above = lowest.select(F.col("node").alias("root"), "low")
        links = (
            gathered.join(above, "root", "left")
            .select("node", F.coalesce("low", "root").alias("root"))
            .distinct().checkpoint()
        )
        before, now = now, _fingerprint(links)
    return links
