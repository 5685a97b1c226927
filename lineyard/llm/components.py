"""Connected components of a graph given as pairs, by star contraction.

Each turn points every node at the smallest node it knows of, first from the larger
neighbours, then from the smaller ones. The number of turns grows with the logarithm
of the longest path; no node's neighbours are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineyard.llm.tables import stored


def _point(pairs: DataFrame, up: bool) -> DataFrame:
    """Link the neighbours of each node (the larger ones, or the smaller ones and itself) to its smallest."""
    both = pairs.union(pairs.select("b", "a")) if up else pairs.select(F.greatest("a", "b"), F.least("a", "b"))
    both = both.toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    near = both.join(least, "a")
    linked = near.filter("b > a").select("b", "low") if up else near.select("b", "low").union(least.select("a", "low"))
    return linked.toDF("a", "b").filter("a != b").distinct()


def components(pairs: DataFrame) -> DataFrame:
    """(node, root) of every node in ``pairs``; the root is the component's smallest node.

    ``pairs`` has two columns of one ordered type. Pairs may repeat, come in either
    order or link a node to itself; a node linked only to itself isn't listed, nor are
    nulls.
    """
    pairs = stored(pairs.toDF("a", "b").filter("a != b").distinct(), "links")
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        pairs = stored(_point(_point(pairs, True), False), "links")
