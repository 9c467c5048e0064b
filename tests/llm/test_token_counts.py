"""Token counts against the tokenizers' own libraries, with and without a filled cache."""

from __future__ import annotations

import os

import pytest
import sentencepiece
import tokenizers

from stratum.llm import token_counts

# Made up for these tests: NULL, empty, repeated and very long texts, and special strings.
TEXTS = [None, "", " ", "a b", "a▁b", "a b", "<s>no end</s>", "é☃ " * 9, "long words here " * 20_000, "A<|endoftext|>b"]
KINDS = "doc_id long, text string, content string, n_tokens string"


def library_counts(name: str) -> list[int]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return [len(model.encode(text or "")) for text in TEXTS]
    model = tokenizers.Tokenizer.from_file(path)
    return [len(model.encode(text or "", add_special_tokens=False).ids) for text in TEXTS]


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_equal_the_library(spark, tmp_path, name):
    tokenizer = token_counts.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))
    rows = [(i, text, "x", "y") for i, text in enumerate(TEXTS)] * 2
    docs = spark.createDataFrame([*rows, (None, "a b", None, None)], KINDS)
    want = library_counts(name)
    expected = sorted([(i, len((t or "").encode()), want[i]) for i, t in enumerate(TEXTS)] * 2 + [(-1, 3, want[3])])
    folder = f"{tmp_path}/{tokenizer.version}"
    stored = []
    for _ in range(2):  # the second time, every count comes from the cache
        found = token_counts.count_tokens(docs, tokenizer, str(tmp_path)).fillna({"doc_id": -1})
        assert sorted(map(tuple, found.collect())) == expected
        stored.append(spark.read.parquet(folder).count())
    folded = 1 if name.endswith(".model") else 0  # a space and its mark are one content there
    assert stored == [len(set(map(lambda t: t or "", TEXTS))) - folded] * 2


def test_only_new_texts_are_encoded(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tokenizer = token_counts.read_tokenizer(path)
    docs = spark.createDataFrame([(1, "one"), (2, "two")], "doc_id long, text string")
    token_counts.count_tokens(docs.where("doc_id = 1"), tokenizer, str(tmp_path))
    # A planted count shows that the first text is looked up and not encoded again.
    folder = f"{tmp_path}/{tokenizer.version}"
    key = token_counts.content_digest("text", tokenizer).alias("content")
    planted = docs.where("doc_id = 1").selectExpr("text", "77L AS n_tokens").select(key, "n_tokens")
    planted.write.mode("append").parquet(folder)
    found = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs, tokenizer, str(tmp_path)).collect()}
    assert found[1] == 77 and 0 < found[2] < 5


def test_no_documents(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.createDataFrame([], KINDS)
    found = token_counts.count_tokens(docs, token_counts.read_tokenizer(path), str(tmp_path))
    assert found.columns == ["doc_id", "n_bytes", "n_tokens"] and found.isEmpty()
