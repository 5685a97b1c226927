"""A number for every row of a table in a given order, without one task seeing all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineyard.llm.tables import stored

# monotonically_increasing_id() holds the partition above this bit and the row's place in it below.
_PLACE_BITS = 33


def numbered(df: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """Add ``name``, counting from 0 in ``order``; rows that tie in it get any order.

    The rows are dealt by ranges and sorted within them, written once, and each range
    starts where the ones before it end. Pass narrow rows: all their columns are written.
    """
    at = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    at = stored(at, "ordered")
    part = F.shiftright("_at", _PLACE_BITS)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # a row for each range
    starts = at.groupBy(part.alias("_range")).agg(F.count("*").alias("_rows")).select(
        "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    place = F.col("_at").bitwiseAND((1 << _PLACE_BITS) - 1)
    return at.withColumn("_range", part).join(starts, "_range").withColumn(
        name, F.col("_start") + place).drop("_at", "_range", "_start")
