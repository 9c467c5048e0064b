"""The stages in a row, on made-up documents."""

from __future__ import annotations

import os

import corpus_pipeline
from stratum.llm.texts import released_results, stored
from stratum.session import checkpoint_root

PROSE = "The {} boat left the harbour at noon while {} gulls circled over the {} pier and nobody waved back."


def test_stages_keep_columns_and_clean_documents(spark, tmp_path):
    passage = "copper lanterns swing above seven quiet doors until morning finds them cold again"
    texts = {i: PROSE.format(f"no{i}a", f"no{i}b", f"no{i}c") for i in range(8)}
    texts |= {20: texts[1], 21: None, 22: "12345 !!", 23: f"{texts[2][:50]} {passage} {texts[3][:40]}"}
    texts |= {24: "Please write to ann@example.org before the long winter comes to these old hills."}
    rows = [(i, text, "en", len(text or ""), i) for i, text in texts.items()]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, n_chars int, n_words long"
    )
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.schema.names == docs.schema.names
    found = {r["doc_id"]: r for r in kept.collect()}
    assert set(found) == {*range(8), 23, 24}
    assert all(found[i]["text"] == texts[i] and found[i]["n_words"] == i for i in range(8))
    assert "lanterns" not in found[23]["text"] and "[EMAIL]" in found[24]["text"]
    ids = corpus_pipeline.STAGES[-1][1](spark, kept, str(tmp_path))
    assert ids.where("round_trip and n_ids > 0").count() == len(found)


def test_only_the_last_stored_result_stays(spark):
    folder = checkpoint_root(spark)
    earlier = stored(spark.range(3))
    before = set(os.listdir(folder))
    with released_results(spark) as release:
        rows = spark.range(10)
        for _ in range(3):
            rows = stored(stored(rows).where("id > 0"))
            release()
    assert len(set(os.listdir(folder)) - before) == 1
    assert rows.count() == 9 and earlier.count() == 3
