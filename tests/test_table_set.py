"""Changes of several tables are readable as a whole or not at all."""

import pytest
from pyspark.sql import functions as F

from lineyard.plans.table_set import TableSet


def rows(spark, *values):
    return spark.createDataFrame([(s, n) for s, n in values], "source_id string, line_no long")


def read(tables, name):
    found = tables.read(name)
    return None if found is None else sorted(tuple(r) for r in found.collect())


def test_changes_are_whole(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    assert read(tables, "entries") is None and tables.version() == 0
    change = tables.change()
    change.add("entries", rows(spark, ("a", 1), ("7", 1)))
    change.replace("state", rows(spark, ("a", 1)))
    assert read(tables, "entries") is None  # written, but not committed
    assert change.commit() == 1
    tables.change().add("entries", rows(spark, ("a", 99)))  # stopped before its commit

    change = tables.change()
    change.empty(rows(spark, ("a", 0)))
    assert sorted(map(tuple, change.add("entries", rows(spark, ("a", 2))).collect())) == [("a", 2)]
    change.replace("state", rows(spark, ("a", 2)))
    assert read(tables, "entries") == [("7", 1), ("a", 1)]
    change.commit()
    assert read(tables, "entries") == [("7", 1), ("a", 2)] and read(tables, "state") == [("a", 2)]
    change = tables.change()
    change.empty(rows(spark, ("a", 0)), "entries")
    change.commit()
    assert read(tables, "entries") == [("7", 1)] and read(tables, "state") == [("a", 2)]


def test_the_later_of_two_changes_fails(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    first, second = tables.change(), tables.change()
    first.replace("state", rows(spark, ("a", 1)))
    second.replace("state", rows(spark, ("a", 2)))
    first.commit()
    with pytest.raises(FileExistsError):
        second.commit()
    assert read(tables, "state") == [("a", 1)]


def test_other_columns_are_refused(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    change = tables.change()
    change.add("entries", rows(spark, ("a", 1)))
    with pytest.raises(ValueError):
        change.add("entries", rows(spark, ("a", 1)).withColumn("x", F.lit(1)))
