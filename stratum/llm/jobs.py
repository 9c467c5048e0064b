"""The operators applied to stored tables.

A job takes ``(spark, data_dir)``; ``data_dir`` holds the tables as
``<name>.parquet``.  Every job covers its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import (
    attention_lm,
    decontaminate,
    language_id,
    line_rules,
    near_duplicates,
    personal_data,
    piece_codes,
    quality_score,
    secret_scan,
    token_counts,
)
from stratum.llm.texts import stored
from stratum.plans.refresh import source_tag
from stratum.session import artifact_location

PIECES = "piece_bpe_32k.model"
RANKS = "byte_bpe_multi_50k.tiktoken"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A file of a public tokenizer, in ``folder`` or the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def fold(key: str, of: int) -> Column:
    """A fold from 0 to ``of`` - 1 for each key; the same key always falls into the same one."""
    return F.crc32(F.col(key).cast("string")) % of


def content_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are mostly content, by the labels of their lines."""
    docs = table(spark, data_dir, "documents")
    model = line_rules.fit_line_model(docs, table(spark, data_dir, "labels"))
    return line_rules.label_documents(docs, model)


def quality_scores(spark: SparkSession, data_dir: str, least: float = 0.3) -> DataFrame:
    """How likely each document is a good one; a fifth of the labels is held out."""
    labels = table(spark, data_dir, "labels").where("quality in (0, 1)")
    stats = stored(quality_score.with_statistics(table(spark, data_dir, "documents")))
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    marked = stats.join(labels.select("doc_id", F.col("quality").alias("good")), "doc_id")
    model = quality_score.fit_quality(marked.where(~held_out).select("stats", "good"))
    return quality_score.scored(stats, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.when(F.col("score") >= least, 1).otherwise(0).alias("predicted"),
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and other secrets in documents."""
    return secret_scan.find_secrets(table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with like SimHash fingerprints."""
    return near_duplicates.near_duplicate_groups(
        table(spark, data_dir, "documents"), shingle=3, max_bits=2
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, checked by decoding them."""
    model = piece_codes.read_piece_model(tokenizer_file(PIECES))
    return piece_codes.encode_documents(table(spark, data_dir, "documents"), model)


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each text is to a language model; a fifth is held out."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold("doc_id", 5) == 1, F.lit(False))
    return attention_lm.score_texts(
        docs.withColumn("held_out", held_out),
        docs.where(~held_out),
        attention_lm.read_ranks(tokenizer_file(RANKS)),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document; a quarter of the known ones is held out."""
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    model = language_id.fit_languages(docs.where(~held_out))
    found = language_id.predicted_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in documents."""
    return decontaminate.contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mail addresses, numbers and accounts in documents."""
    return personal_data.personal_data(table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str, most: int = 4096) -> DataFrame:
    """The number of tokens of each document, and whether it exceeds a context window.

    Each data folder has a cache of its own, which later runs over it use again.
    """
    counts = token_counts.count_tokens(
        table(spark, data_dir, "documents"),
        token_counts.read_tokenizer(tokenizer_file(PIECES)),
        artifact_location(spark, f"token_counts/{source_tag(data_dir)}"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > most)
