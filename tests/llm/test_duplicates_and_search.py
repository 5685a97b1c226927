"""Near duplicates, repeated passages, vector search and archives against plain versions."""

import gzip
import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from lineyard.llm import archives, neighbours, repeats, simhash, topk
from lineyard.llm.components import components
from lineyard.llm.induced_sort import suffix_order
from lineyard.llm.vectors import usable


def _roots(pairs):
    root = {n: n for pair in pairs for n in pair}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            changed |= (root[a], root[b]) != (low, low)
            root[a] = root[b] = low
    return root


def test_components_of_paths_stars_and_loops(make):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 299), (299, 300)]
    got = components(make([*pairs, (None, 3)], "a long, b long")).collect()
    want = {n: r for n, r in _roots(pairs).items() if n != r}
    assert {r["node"]: r["root"] for r in got} == want and len(got) == len(want)


def test_close_pairs_equal_brute_force(make):
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(60)]
    values = {b ^ sum(1 << bit for bit in rng.sample(range(64), k)) for b in base for k in (0, 1, 2, 3, 4)} | {0, 3}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    got = {tuple(r) for r in simhash.close_pairs(make([(v,) for v in signed], "fingerprint long")).collect()}
    assert got == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}


def test_one_near_duplicate_stays(make, odd_texts):
    docs = make([*odd_texts, (20, "HELLO, world. it's 12 o'clock;   we'll go..."), (21, None)])
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert found[20] == 1 and found[21] == found[3] == found[4] == 2
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 2, 5, 6, 7, 8, 9]
    assert simhash.near_duplicates(make([])).count() == 0


def test_suffix_order_equals_sorted_suffixes():
    rng = np.random.default_rng(1)
    for _ in range(150):
        text = np.append(rng.integers(1, rng.integers(2, 6), rng.integers(0, 60)), 0).astype(np.int16)
        assert suffix_order(text, 100).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


def _plainly_kept(docs):
    """By id: the text without bytes that a window seen before covers."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        out[doc_id] = bytes(b for b, g in zip(data, gone) if not g)
    return out


def test_repeated_passages_equal_brute_force(make):
    rng = random.Random(2)
    line = lambda n: "".join(rng.choice("abcdeé ") for _ in range(n))
    shared, other = line(260), line(130)
    docs = [(1, line(50) + shared), (2, shared[20:150] + line(90) + other), (3, None), (4, ""), (5, "He " * 150),
            (6, other + shared + other), (7, "x" * 99), (8, "x" * 99), (9, line(300)), (0, "He " * 60 + line(10)),
            (10, line(3) + shared[:99]), *[(i, shared * 2) for i in range(11, 40)]]
    got = repeats.without_repeats(make(docs))
    assert got.columns == make(docs).columns
    kept = {r["doc_id"]: (r["text"] or "").encode() for r in got.collect()}
    assert kept == {i: k.decode("utf-8", "ignore").encode() for i, k in _plainly_kept(docs).items()}


def test_a_common_phrase_in_changing_text_fits_its_shards(make, monkeypatch):
    """Made-up notices that differ in a name: one phrase with more text around it than a shard may hold."""
    rng = random.Random(6)
    line = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    phrase, ends = line(60), [line(70) for _ in range(12)]
    docs = [(i, line(70) + phrase + rng.choice(ends)) for i in range(120)]
    docs += [(i, docs[i - 120][1][10:180] + line(9)) for i in range(120, 160)] + [docs[3], (0, docs[7][1])]
    sorted_bytes = []
    plain = repeats._windows_again
    monkeypatch.setattr(repeats, "SHARD_BYTES", 2000)
    monkeypatch.setattr(repeats, "_windows_again", lambda rows: sorted_bytes.append(sum(len(r[3]) for r in rows)) or plain(rows))
    rows = [(i, n, t.encode()) for n, (i, t) in enumerate(docs)]
    rows[160] = rows[3]
    batch = lambda part: pa.RecordBatch.from_pydict({
        "_order": [r[0] for r in part], "_text_hash": [r[1] for r in part], "text": pa.array([r[2] for r in part], pa.binary())})
    by = lambda table, *columns: table.sort_by([(c, "ascending") for c in columns]).to_batches(max_chunksize=50)
    found = pa.Table.from_batches(repeats._anchored(batch(rows[n::5]) for n in range(5)))
    found = pa.Table.from_batches(repeats._shared(by(found, "anchor")))
    spans, wanted = {}, {}
    for s in found.to_pylist():
        (spans if s["anchor"] is None else wanted).setdefault((s["_order"], s["_text_hash"]), []).append(s)
    assert any(s["common"] for part in wanted.values() for s in part)
    cut = pa.Table.from_batches(repeats._cut_out(
        batch(part).append_column("_stretches", pa.array([wanted.get(r[:2], []) for r in part], pa.list_(pa.struct([
            ("anchor", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("common", pa.bool_())]))))
        for part in (rows[n::7] for n in range(7))))
    for part in repeats._sorted_repeats(by(cut, "anchor", "_order", "_text_hash", "start")):
        for s in part.to_pylist():
            spans.setdefault((s["_order"], s["_text_hash"]), []).append(s)
    rows = sorted(set(rows))
    want = _plainly_kept([((i, n), t.decode()) for i, n, t in rows])
    assert {r[:2]: repeats.kept(r[2], spans.get(r[:2]))[0] for r in rows} == want
    assert max(sorted_bytes, default=0) <= 2 * repeats.SHARD_BYTES


def test_a_repeated_row_does_not_repeat_itself(make):
    text = "".join(chr(97 + i * i % 23) for i in range(300))
    rows = repeats.without_repeats(make([(1, text), (1, text), (None, text)])).collect()
    assert sorted((r["doc_id"] or 0, len(r["text"])) for r in rows) == sorted(
        [(1, len(k)) for k in [_plainly_kept([(1, text)])[1]] * 2] + [(0, 0)])
    assert repeats.without_repeats(make([])).count() == 0


@pytest.mark.parametrize("search, cosine", [(topk.top_k, False), (neighbours.nearest, True)])
def test_search_equals_brute_force(make, search, cosine):
    rng = np.random.default_rng(4)
    rows = [(i, rng.integers(-9, 10, 12).astype(float).tolist()) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(20)]  # ties
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 12), (None, [1.0] * 12), (5, rows[5][1])]
    table = usable(make([*rows, *odd], "vec_id long, embedding array<double>"))
    got = {}
    for r in search(table.filter("vec_id % 25 = 0"), table, 4).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], round(r["score"], 9))
    ids, data = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    for q in ids[ids % 25 == 0]:
        score = data @ data[q]
        if cosine:
            score = score / np.linalg.norm(data, axis=1) / np.linalg.norm(data[q])
        best = [i for i in np.lexsort((ids, -score.round(9))) if i != q][:4]
        assert got[q] == {n + 1: (ids[i], pytest.approx(score[i], abs=1e-8)) for n, i in enumerate(best)}
    assert search(table.limit(0), table.limit(0), 4).count() == 0
    assert search(table.filter("vec_id = 0"), table.filter("vec_id < 2"), 4).count() == 1


def _arc(version, captures):
    """A made-up ARC file."""
    about = f"{version} 0 made-up\n".encode()
    parts = [b"filedesc://x 0.0.0.0 20000101000000 text/plain %d\n" % len(about), about]
    for url, date, body in captures:
        block = b"HTTP/1.0 200 OK\r\nContent-Length: %d\r\n\r\n" % len(body) + body
        more = " 200 - - 0 x.arc" if version == 2 else ""
        parts.append(f"\n{url} 192.0.2.7 {date} text/html{more} {len(block)}\n".encode() + block)
    return b"".join(parts)


@pytest.mark.parametrize("version", [1, 2])
def test_damaged_archives_are_read_to_the_end(version):
    """Made-up archives with a damaged line, a length too short and one too long."""
    arc = _arc(version, [(f"http://{x}", 20010101000000 + i, x.encode() * 50) for i, x in enumerate("abcd")])
    read = lambda data: [(f["url"], block[-50:]) for f, block in archives.arc_captures(data)]
    whole = [(f"http://{x}", x.encode() * 50) for x in "abcd"]
    assert read(arc) == whole
    nested = _arc(version, [("http://x", 20010101000000, arc), ("http://y", 20010101000000, arc)])
    assert [b[-len(arc):] for _, b in archives.arc_captures(nested)] == [arc, arc]
    length = b" %d\n" % len(next(archives.arc_captures(arc))[1])
    second = arc.index(b"http://b")
    with_length = lambda n: arc[:second] + arc[second:].replace(length, b" %d\n" % n, 1)
    damaged = read(with_length(0).replace(b" 0\n", b" ?\n"))
    assert damaged == [whole[0], (archives.UNREAD, b"b" * 49 + b"\n"), *whole[2:]]
    short = read(with_length(int(length) - 20))
    assert [u for u, _ in short] == ["http://a", "http://b", archives.UNREAD, "http://c", "http://d"]
    assert short[2][1] == b"b" * 20 + b"\n"
    for more in (30, 150, 10_000):
        got = read(with_length(int(length) + more))
        assert [u for u, _ in got] == ["http://a", "http://b", "http://c", "http://d"] and got[2:] == whole[2:]


def test_archives_come_back_whole(spark, make, tmp_path):
    page = b"<p>\r\n\r\nWARC/1.1\r\n" + "é".encode() * 60
    files = [_arc(1, [("http://a", 20010101000000, page), ("http://b", 20010101000001, b"")]),
             gzip.compress(_arc(2, [("http://c", 20000101000000, page), ("http://d", 20010101000002, b"short"),
                                    ("http://e", 20010101000003, b"short")])), b"", None]
    out = str(tmp_path / "warc")
    archives.convert(make([(f,) for f in files], "content binary"), out)
    got = {r["head"]["warc-target-uri"]: r for r in archives.read_warc(spark, out).collect()}
    assert {u: r["head"]["warc-type"] for u, r in got.items()} == {
        "http://a": "revisit", **{f"http://{x}": "response" for x in "bcde"}}
    assert got["http://a"]["head"]["warc-refers-to"] == got["http://c"]["head"]["warc-record-id"]
    assert got["http://a"]["head"]["warc-date"] == "2001-01-01T00:00:00Z"
    for url, body in (("a", page), ("b", b""), ("c", page), ("d", b"short")):
        row = got[f"http://{url}"]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(body), hashlib.sha256(body).hexdigest())
