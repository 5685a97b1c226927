"""Written engine tables read back give the same answers as derived ones."""

from paths import data_dir
from lineyard.__main__ import ingest, update
from lineyard.jobs import search, state
from lineyard.plans.table_set import TableSet
from lineyard.sources.entries import LogStore


def test_ingest_then_attach(spark, tmp_path):
    folder = data_dir("sf0.001")
    derived = LogStore(spark, folder, materialize=False)
    want = sorted(tuple(r) for r in derived.field_index().collect())
    out = str(tmp_path / "engine")
    ingest(folder, out)
    written = TableSet(spark, out).read("ingest_state")
    assert sorted(tuple(r) for r in written.collect()) == \
        sorted(tuple(r) for r in state.refresh_ingest_state(spark, folder).collect())
    before = sorted(tuple(r) for r in search.answer_count_requests(spark, folder).collect())
    store = LogStore.attach(spark, folder, out)
    got = sorted(tuple(r) for r in store.field_index().select(*derived.field_index().columns).collect())
    assert got == want
    after = sorted(tuple(r) for r in search.answer_count_requests(spark, folder).collect())
    assert after == before
    store._cache.clear()
    store.shared.clear()


def test_update_publishes_only_what_is_new(spark, tmp_path):
    folder, tables = data_dir("sf0.001"), TableSet(spark, str(tmp_path))
    update(folder, str(tmp_path))
    first = tables.read("entries").count()
    update(folder, str(tmp_path))
    assert first > 0 and tables.read("entries").count() == first and tables.version() == 2
