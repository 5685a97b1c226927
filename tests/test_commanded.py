"""Ingest under commands against a replay of arrivals and commands one by one."""

import datetime as dt
import random
from collections import defaultdict

import pytest

import brute
from paths import data_dir
from lineyard.jobs import ingest


class File:
    """A file, its reader and what the reader has kept."""

    def __init__(self, cap):
        self.cap, self.content, self.at, self.kept, self.paused, self.waiting = cap, b"", 0, [], False, []

    def write(self, data):
        self.content = b"" if data is None else self.content + data
        if data is None:
            self.at, self.kept = 0, []

    def read(self, cap=None):
        begin = self.at
        while (end := self.content.find(b"\n", self.at)) >= 0 and (cap is None or self.at == begin or self.at - begin < cap):
            self.kept.append(self.content[self.at:end].decode("utf-8", "replace"))
            self.at = end + 1

    def arrive(self, data):
        if self.paused:
            self.waiting.append(data)
        else:
            self.write(data)
            self.read()

    def command(self, word):
        if word == "pause":
            self.paused = True
            return
        for data in self.waiting:
            self.write(data)
            if word == "resume":
                self.read()
        self.waiting = []
        if word == "resume":
            self.paused = False
            self.read()
        else:
            self.kept, self.at = [], 0 if word == "reload" else len(self.content)
            if word == "reload" and (not self.paused or self.cap > 0):
                self.read(self.cap if self.paused else None)


class Topic:
    def __init__(self):
        self.all, self.kept, self.waiting, self.paused = [], [], [], False

    def arrive(self, record):
        self.all.append(record)
        (self.waiting if self.paused else self.kept).append(record)

    def command(self, word):
        if word == "pause":
            self.paused = True
        elif word == "resume":
            self.paused = False
            self.kept, self.waiting = self.kept + self.waiting, []
        else:
            self.kept, self.waiting = [], []
            if word == "reload":
                (self.waiting if self.paused else self.kept).extend(self.all)


def replay(t):
    """(source_id, line_no, raw_line) left at the end."""
    source_of, caps = brute.topic_source(t["source_registry"]), brute.caps(t["source_registry"])
    events, readers, latest = defaultdict(list), {}, {}
    for r in sorted({(r["topic"], r["partition"], r["offset"]): r for r in t["topic_records"]}.items()):
        (topic, partition, offset), r = r
        latest[topic, partition] = max(latest.get((topic, partition), r["timestamp"]), r["timestamp"])
        source = source_of.get(topic, f"kafka:{topic}")
        readers[source] = Topic()
        events[source].append((latest[topic, partition], 0, len(events[source]), (partition, offset, topic, r["value"])))
    for (path, seq), r in sorted({(r["source_path"], r["write_seq"]): r for r in t["file_appends"]}.items()):
        latest[path] = max(latest.get(path, r["written_at"]), r["written_at"])
        readers[path] = File(caps.get(path, 3_145_728))
        events[path].append((latest[path], 0, len(events[path]), (r["data"] or b"") if r["kind"] == "append" else None))
    for r in t["admin_actions"]:
        word = brute.trim(r["action"]).lower()
        if word in ("pause", "resume", "reset", "reload", "delete"):
            events[r["source_id"]].append((r["requested_at"], 1, r["action_id"], word))
    for source, reader in readers.items():
        for _, is_command, _, what in sorted(events[source], key=lambda e: e[:3]):
            reader.command(what) if is_command else reader.arrive(what)
        texts = reader.kept if isinstance(reader, File) else [
            (value or b"").decode("utf-8", "replace") for *_, value in sorted(reader.kept, key=lambda r: r[:3])]
        raws = [raw for raw in map(brute.trim, texts) if raw]
        yield from ((source, n, raw) for n, raw in enumerate(raws, 1))


def rows(df):
    return sorted((r.source_id, r.line_no, r.raw_line) for r in df.collect())


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_readable_entries_equal_a_replay(spark, name):
    got = ingest.ingest_under_admin_commands(spark, data_dir(name))
    assert rows(got) == sorted(replay(brute.load(data_dir(name))))
