"""The grid of query and candidate blocks."""

from collections import Counter

from pyspark.sql import functions as F

from lineyard.llm import vectors


def test_query_copies_are_not_broadcast(spark):
    blocks = lambda n: spark.range(n).select(F.col("id").cast("int").alias("part"), F.col("id").alias("ids"))
    grid = vectors.tiles(blocks(3), blocks(67), 67)
    assert "Broadcast" not in grid._jdf.queryExecution().executedPlan().toString()
    assert Counter((r["q_ids"], r["c_ids"]) for r in grid.collect()) == Counter((i, j) for i in range(3) for j in range(67))
