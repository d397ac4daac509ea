"""Connected components of a link table, found by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the (a, b) links; roots name components.

    In each pass a node joins the neighbour with the smallest hash, unless its
    own is smaller, and links are redrawn between what the nodes joined. Hashes
    give each pass a fixed chance to shrink long chains, so passes grow with the
    logarithm of the largest component. Nothing is collected.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct()
    edges = stored(both, "links")
    rank = lambda c: F.struct(F.xxhash64(c).alias("hash"), F.col(c).alias("node"))
    roots = None
    while not edges.isEmpty():
        joined = stored(edges.groupBy("a").agg(F.min(rank("b")).alias("best")).select(
            F.col("a").alias("node"), F.least(F.col("best"), rank("a"))["node"].alias("root")),
            "joined")
        if roots is None:
            roots = joined
        else:
            later = joined.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = roots.join(later, "root", "left").select(
                "node", F.coalesce("next", "root").alias("root"))
        to = lambda c: joined.select(F.col("node").alias(c), F.col("root").alias(f"{c}_root"))
        edges = stored(edges.join(to("a"), "a").join(to("b"), "b")
                       .select(F.col("a_root").alias("a"), F.col("b_root").alias("b"))
                       .where("a != b").distinct(), "links")
    if roots is None:
        return links.select(F.col("a").alias("node"), F.col("a").alias("root")).limit(0)
    return stored(roots, "roots")
