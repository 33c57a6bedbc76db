"""The chained corpus stages on a small table, made up for the test, with columns named like the stages' own."""

from __future__ import annotations

import os

import corpus_pipeline
import pytest
from llm_texts import prose


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of tokenizers")
def test_stages_survive_any_column_and_keep_clean_documents(spark, scratch):
    item = " ".join(prose(900, 30))
    same = " ".join(prose(1, 120))
    texts = [None, "", " \n", same, same, same + " end", f"{' '.join(prose(2, 80))} {item} {' '.join(prose(3, 80))}", *(" ".join(prose(k, 90)) for k in range(10, 30))]
    extra = ["score", "_score", "lang_pred", "_dropped", "_id", "_spans", "_found", "dropped", "found", "spans"]
    rows = [(k, t, "en", "a", len(t or ""), *extra) for k, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in extra)
    given = spark.createDataFrame(rows, schema)
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    given.write.parquet(f"{scratch}/documents.parquet")
    placed = corpus_pipeline.run(spark, scratch).select("doc_id").distinct()
    assert {r.doc_id for r in placed.collect()} == {3, *range(7, 27)}

    docs = given
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == given.columns
    given.limit(0).write.parquet(f"{scratch}/empty/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/empty/benchmark.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/empty").collect() == []
