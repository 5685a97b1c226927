"""Batch ingest from the command line.

    python -m lineyard ingest --tables <landed tables> --out <folder>
    python -m lineyard update --tables <landed tables> --out <folder>

Both write ``entries``, ``field_index`` and ``ingest_state`` below ``--out``, as one
change that readers see whole or not at all. ``ingest`` reads everything that has landed
and replaces the tables, ``quarantine`` and ``postings`` among them. ``update`` takes every
source on from its stored position and adds what is new; give it a folder of its own, since
only there are the positions kept. Jobs read either folder through
``LogStore.attach(spark, tables, out)``.
"""

from __future__ import annotations

import argparse

from lineyard.jobs.documents import parse_error_report
from lineyard.jobs.state import refresh_ingest_state
from lineyard.plans.catch_up import catch_up
from lineyard.plans.table_set import TableSet
from lineyard.session import build_session
from lineyard.sources.entries import LogStore


def ingest(tables_dir: str, out: str) -> None:
    """Replace the engine's tables by what the landed tables hold now."""
    spark = build_session()
    store = LogStore.of(spark, tables_dir)
    change = TableSet(spark, out).change()
    change.replace("entries", store.entries(), sort=("source_id", "line_no"))
    change.replace("quarantine", parse_error_report(spark, tables_dir), sort=("source_id", "line_no"))
    change.replace("field_index", store.field_index(), sort=("source_id", "field_key", "line_no"))
    change.replace("postings", store.postings(), sort=("source_id", "term", "line_no"))
    change.replace("ingest_state", refresh_ingest_state(spark, tables_dir))
    change.commit()


def update(tables_dir: str, out: str) -> None:
    """Add what has landed since the last update; the first one starts from the landed checkpoints."""
    spark = build_session()
    store, tables = LogStore.of(spark, tables_dir), TableSet(spark, out)
    state, positions = tables.read("ingest_state"), tables.read("positions")
    catch_up(tables, store.file_lines(), *map(store.table, ("file_appends", "topic_records", "source_registry")),
             store.table("ingest_checkpoints") if state is None else state,
             store.table("consumer_offsets") if positions is None else positions)


def main() -> None:
    parser = argparse.ArgumentParser(prog="lineyard")
    parser.add_argument("command", choices=["ingest", "update"])
    parser.add_argument("--tables", required=True, help="folder of the landed tables")
    parser.add_argument("--out", required=True, help="folder of the engine's tables")
    args = parser.parse_args()
    {"ingest": ingest, "update": update}[args.command](args.tables, args.out)


if __name__ == "__main__":
    main()
