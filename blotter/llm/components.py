"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import ensure_checkpoint_dir


def local_roots(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The smallest node that each of ``size`` nodes reaches over the links a-b."""
    root = np.arange(size)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root != (up := root[root])).any():
            root = up
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root


def connected_components(links: DataFrame) -> DataFrame:
    """Map each node to the smallest node it is linked to, directly or not.

    ``links`` has columns a and b (long).  Returns node and component; nodes
    without a link to another node are absent.  Alternates the large-star and
    small-star steps of Kiveris et al., whose number of rounds grows with the
    logarithm of the number of nodes; each round starts from a checkpoint."""
    ensure_checkpoint_dir(links.sparkSession)

    def star(pairs: DataFrame, large: bool) -> DataFrame:
        """Link each node's larger (or smaller) neighbours to its least one."""
        around = pairs.union(pairs.select("b", "a")).toDF("a", "b") if large else pairs
        least = around.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        moved = around.join(least, "a")
        if large:
            out = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        else:
            out = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
                moved.select("a", F.col("low").alias("b")))
        return out.where("a != b").distinct()

    # Every pair points from the larger node to the smaller one.
    pairs = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a != b").distinct().checkpoint())
    state = None
    while True:
        pairs = star(star(pairs, large=True), large=False).checkpoint()
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = pairs.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
