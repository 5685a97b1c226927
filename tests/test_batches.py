"""Work on Arrow batches stays bounded by bytes."""

import pyarrow as pa

from lineyard.functions import documents


def test_documents_of_a_large_batch_are_analysed_in_slices():
    texts = ['{"n": %d, "pad": "%s"}' % (i, "x" * 1000) for i in range(5000)] + [None, "{", ""]
    batch = pa.RecordBatch.from_pydict({"raw_line": texts})
    found = list(documents._analyze_batches("raw_line")(iter([batch])))
    assert max(b.column("raw_line").nbytes for b in found) < 1_200_000
    assert [t for b in found for t in b.column("raw_line").to_pylist()] == texts
    assert [p for b in found for p in b.column("is_parsed").to_pylist()] == [True] * 5000 + [None, False, False]
