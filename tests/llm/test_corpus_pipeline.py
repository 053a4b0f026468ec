"""The corpus pipeline from end to end, on the small tables and on odd rows."""

from __future__ import annotations

import corpus_pipeline
from meterwise.sources.tables import read_table


def test_whole_run(spark, small_dir):
    rows = corpus_pipeline.run(spark, small_dir).collect()
    ids = {r.doc_id for r in read_table(spark, small_dir, "documents", ["doc_id"]).collect()}
    assert 0.5 * len(ids) < len({r.doc_id for r in rows}) <= len(ids)
    assert {r.doc_id for r in rows} <= ids


def test_stages_on_odd_rows(spark):
    clean = " ".join(f"word{i}" for i in range(60))
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, removed string, mixture_pass int"
    rows = [(None, None, None, None, None, None, None), (1, "", "en", "a", 0, "", 1), (2, clean, None, None, 1, "", 1), (2, clean, None, None, 1, "", 1)]
    for docs in (spark.createDataFrame(rows, schema), spark.createDataFrame([], schema)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            found = stage(spark, docs, "")
            assert found.columns[:5] == docs.columns[:5]
            assert all(r.doc_id in (None, 1, 2) for r in found.collect())
