"""The whole pipeline on a small corpus."""

import numpy as np

import corpus_pipeline
from tests.conftest import data_root


def test_pipeline_writes_whole_sequences(spark):
    rows = corpus_pipeline.run(spark, data_root("sf0.001")).collect()
    sequences, copies = {}, {}
    for r in rows:
        assert r["length"] == len(r["ids"]) // 4
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        copies.setdefault((r["doc_id"], r["copy"]), []).append((r["start"], r["ids"]))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 1024
    for parts in copies.values():  # each text ends with the end mark, and only there
        ids = np.frombuffer(b"".join(ids for _, ids in sorted(parts)), "<u4")
        assert ids[-1] == 2 and (ids == 2).sum() == 1
    assert len({doc for doc, _ in copies}) < len(copies)  # the mix repeats some documents
