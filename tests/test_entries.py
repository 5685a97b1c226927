"""Topic and file entries against plain-Python recomputation."""

import datetime as dt

import pytest

import brute
from lineyard.sources import files
from lineyard.sources.entries import LogStore, file_entries, topic_entries
from lineyard.sources.tables import FILE_APPENDS, SOURCE_REGISTRY, TOPIC_RECORDS


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_entries_match_recomputation(spark, name):
    from paths import data_dir

    folder = data_dir(name)
    t = brute.load(folder)
    expected = sorted((e["source_id"], e["line_no"], e["raw_line"], e["is_parsed"], e["cleaned_json"])
                      for e in brute.entries(t))
    store = LogStore(spark, folder, materialize=False)
    got = rows(store.entries(), "source_id", "line_no", "raw_line", "is_parsed", "cleaned_json")
    assert got == expected


T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def appends_df(spark, writes):
    rows_ = [(p, seq, T0, kind, data, 0 if kind == "truncate" else None) for p, seq, kind, data in writes]
    return spark.createDataFrame(rows_, FILE_APPENDS)


def test_line_split_across_writes(spark):
    # Writes that end mid-line and mid-character, CRLF, blank and space-only lines,
    # a repeated write, a truncate and an unterminated tail.
    euro = "€".encode()
    writes = [
        ("/f", 1, "append", b'{"a":1}\r\n  \n{"b"'),
        ("/f", 2, "append", b':2}\n' + euro[:1]),
        ("/f", 2, "append", b':2}\n' + euro[:1]),
        ("/f", 3, "append", euro[1:] + b'x\n\t\nlast'),
        ("/g", 1, "append", b'gone\n'),
        ("/g", 2, "truncate", None),
        ("/g", 3, "append", b'\n\nkept\n'),
    ]
    df = appends_df(spark, writes)
    lines = files.physical_lines(df)
    got = rows(lines, "source_path", "line_index", "byte_start", "byte_end", "terminated", "has_cr", "is_blank")
    assert got == [
        ("/f", 0, 0, 8, True, True, False),
        ("/f", 1, 9, 11, True, False, True),
        ("/f", 2, 12, 19, True, False, False),
        ("/f", 3, 20, 24, True, False, False),
        ("/f", 4, 25, 26, True, False, True),
        ("/f", 5, 27, 31, False, False, False),
        ("/g", 0, 0, 0, True, False, True),
        ("/g", 1, 1, 1, True, False, True),
        ("/g", 2, 2, 6, True, False, False),
    ]
    entries = file_entries(df)
    assert rows(entries, "source_id", "line_no", "byte_start", "raw_line", "is_parsed") == [
        ("/f", 1, 0, '{"a":1}', True),
        ("/f", 2, 12, '{"b":2}', True),
        ("/f", 3, 20, "€x", False),
        ("/g", 1, 2, "kept", False),
    ]


def test_topic_numbering_copies_and_blanks(spark):
    registry = spark.createDataFrame([
        ("x", " KAFKA ", "t1", "explicit-x", 500, 500, None, None, None, None, T0),
        ("y", "file", "t2", None, 500, 500, None, None, None, None, T0),
    ], SOURCE_REGISTRY)
    recs = [
        ("t1", 1, 5, T0, 0, None, b'{"n":3}'),
        ("t1", 0, 9, T0, 0, None, b' {"n":2} '),
        ("t1", 0, 9, T0, 0, None, b' {"n":2} '),
        ("t1", 0, 3, T0, 0, None, b'{"n":1}'),
        ("t1", 0, 4, T0, 0, None, b'  \t'),
        ("t1", 0, 6, T0, 0, None, None),
        ("t2", 0, 1, T0, 0, None, b'\xff{'),
    ]
    df = spark.createDataFrame(recs, TOPIC_RECORDS)
    got = rows(topic_entries(df, registry), "source_id", "line_no", "partition", "offset", "raw_line", "is_parsed")
    assert got == [
        ("explicit-x", 1, 0, 3, '{"n":1}', True),
        ("explicit-x", 2, 0, 9, '{"n":2}', True),
        ("explicit-x", 3, 1, 5, '{"n":3}', True),
        ("kafka:t2", 1, 0, 1, "�{", False),
    ]
