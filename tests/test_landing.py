"""Jobs over made-up records that land in a folder while a session is open."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lineyard.jobs import ingest, search, state
from paths import data_dir


@pytest.fixture()
def land(tmp_path):
    """Lands JSON lines as records of one made-up topic, next to the small tables."""
    small = data_dir("sf0.001")
    for name in os.listdir(small):
        if name == "count_requests.parquet":  # a folder, so that tests can add requests
            os.mkdir(tmp_path / name)
            os.symlink(os.path.join(small, name), tmp_path / name / "part-small.parquet")
        elif name != "topic_records.parquet":
            os.symlink(os.path.join(small, name), tmp_path / name)
    schema = pq.read_schema(os.path.join(small, "topic_records.parquet"))
    os.mkdir(tmp_path / "topic_records.parquet")
    count = 0

    def add(*lines):
        nonlocal count
        rows = [{"topic": "made-up", "partition": 0, "offset": count + i, "timestamp_type": 0, "value": line}
                for i, line in enumerate(lines)]
        pq.write_table(pa.Table.from_pylist(rows, schema), tmp_path / "topic_records.parquet" / f"part-{count}.parquet")
        count += len(lines)
        return str(tmp_path)

    return add


def mine(df):
    return df.filter("source_id = 'kafka:made-up'").collect()


def test_later_records_are_seen(spark, land):
    total = lambda folder: [r.total_count for r in mine(state.source_counters(spark, folder))]
    assert total(land(b"1", b"2")) == [2]
    assert total(land(b"3")) == [3]


def test_previews_show_headers_of_deep_documents(spark, land, tmp_path):
    nested = lambda n: b'{"a":' * n + b"1" + b"}" * n
    flat = b'{"b": 1.50, "a": "x"}'
    folder = land(b'{"headers": %s}' % flat, b'{"headers": %s, "body": %s}' % (flat, nested(1100)),
                  b'{"headers": %s}' % nested(1100), b'{"a": 1}', b'{"headers": null}', b"{")
    schema = pq.read_schema(tmp_path / "count_requests.parquet" / "part-small.parquet")
    request = {"request_id": 1, "source_id": "kafka:made-up", "kind": "preview", "sort_dir": "asc", "page_limit": 10}
    pq.write_table(pa.Table.from_pylist([request], schema), tmp_path / "count_requests.parquet" / "part-more.parquet")
    got = {r.line_no: r.headers_json for r in mine(search.answer_preview_requests(spark, folder))}
    assert got == {1: '{"a":"x","b":1.5}', 2: '{"a":"x","b":1.5}', 3: nested(1100).decode(), 4: None, 5: "null", 6: None}


def test_invalid_bytes_are_reported_once_per_record(spark, land):
    folder = land(b"ab\xff", b"fine", "é".encode() + b"\xc3")
    rows = ingest.invalid_utf8_records(spark, folder).collect()
    assert {(r.offset, r.value_bytes, r.first_bad_byte) for r in rows} == {(0, 3, 2), (2, 3, 2)}
