"""Connected components of a link table, as Spark joins and aggregations.

Each round links every node's larger neighbours to its smallest neighbour, then
every node and its smaller neighbours to the smallest of them ("large star,
small star"). Rounds grow with the logarithm of the longest chain, each keeps
at most as many links as before, and no node's neighbours are gathered in one
task: minima are partial aggregates, and the joins can be split by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editscope.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every linked node that is not its component's smallest id.

    ``links`` has two id columns; order, repeats and self-links do not matter.
    A node missing from the result is the smallest of its component or has no
    link. No links give an empty table.
    """
    checkpoint_root(links.sparkSession)
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    edges = links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where("hi > lo").distinct().checkpoint()
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if state[0] == 0 or state == seen:
            return edges.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
        seen = state
        edges = _small_star(_large_star(edges)).checkpoint()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("hi").alias("n"), F.col("lo").alias("other")).unionByName(
        edges.select(F.col("lo").alias("n"), F.col("hi").alias("other")))
    least = both.groupBy("n").agg(F.min("other").alias("m")).select("n", F.least("n", "m").alias("m"))
    return (both.where("other > n").join(least, "n")
            .select(F.col("other").alias("hi"), F.col("m").alias("lo")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    joined = edges.join(least, "hi")
    return (joined.select("hi", F.col("m").alias("lo"))
            .unionByName(joined.where("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))).distinct())
