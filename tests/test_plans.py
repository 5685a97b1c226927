"""Physical plans: scans read only the columns a job needs, broadcasts are bounded."""

import contextlib
import io
import re

from paths import data_dir
from lineyard.session import broadcast_if_small
from lineyard.jobs import ingest, state


def physical(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def read_schemas(plan):
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def test_scans_are_pruned(spark):
    folder = data_dir("sf0.001")
    plan = physical(ingest.redelivered_records(spark, folder))
    assert read_schemas(plan) == ["topic:string,partition:int,offset:bigint"]
    plan = physical(state.pending_index_sources(spark, folder))
    (schema,) = read_schemas(plan)
    assert "byte_offset" not in schema and "total_count" not in schema


def test_record_values_are_not_read_for_positions(spark):
    folder = data_dir("sf0.001")
    plan = physical(ingest.kafka_resume_positions(spark, folder))
    schemas = read_schemas(plan)
    assert schemas and all("value" not in s and "key:" not in s for s in schemas)


def test_broadcast_only_within_rows_and_bytes(spark):
    table = spark.createDataFrame([("x" * 500, [1], True), (None, None, None)], "a string, b array<int>, c boolean")
    hinted = lambda df: "broadcast" in df._jdf.queryExecution().analyzed().toString()
    assert hinted(broadcast_if_small(table)) and hinted(broadcast_if_small(table.limit(0)))
    assert not hinted(broadcast_if_small(table, max_rows=1)) and not hinted(broadcast_if_small(table, max_bytes=400))
