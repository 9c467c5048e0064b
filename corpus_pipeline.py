"""From raw documents to training ids: filter, deduplicate, clean and encode.

Each stage takes the documents the one before it kept, as a stored table, and
returns those it keeps with the same columns; the last returns their ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import decontaminate, jobs, language_id, near_duplicates, personal_data, piece_codes
from stratum.llm.texts import released_results, stored


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those far from every known language."""
    rows = docs.select("text", F.struct(*docs.columns).alias("own"))
    found = language_id.identify_language(rows, language_id.fit_languages(docs))
    return found.where("not language.rejected").select("own.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.without_near_duplicates(docs, shingle=3, max_bits=2)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    cut = decontaminate.remove_benchmark_text(docs, jobs.table(spark, data_dir, "benchmark"))
    return with_length(cut, docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask personal data in the texts."""
    return with_length(personal_data.mask_personal_data(docs), docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The SentencePiece ids of each document."""
    model = piece_codes.read_piece_model(jobs.tokenizer_file(jobs.PIECES))
    return piece_codes.encode_documents(docs, model)


def with_length(docs: DataFrame, source: DataFrame) -> DataFrame:
    """``n_chars`` brought in line with the text, where the source has that column."""
    if "n_chars" not in source.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(source.schema["n_chars"].dataType))


STAGES = [
    ("language", known_language),
    ("near duplicates", distinct_documents),
    ("benchmark passages", without_benchmark),
    ("personal data", without_personal_data),
    ("piece ids", encoded_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table.

    Only the result of the last stage stays in the checkpoint folder.
    """
    docs = jobs.table(spark, data_dir, "documents")
    with released_results(spark) as release:
        for _, stage in STAGES:
            docs = stored(stage(spark, docs, data_dir))
            release()
    return docs
