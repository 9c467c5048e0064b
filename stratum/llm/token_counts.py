"""Count the tokens of texts, encoding every distinct text only once, ever.

Counts are kept in a cache: a folder of rows that map the digest of a text to its
number of tokens, one part for each version of a tokenizer.  A run takes the digests
of its texts, encodes those that the cache lacks, appends them and then looks every
text up.  Texts that a tokenizer cannot tell apart share a digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from typing import NamedTuple

import sentencepiece
import tokenizers
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.texts import per_text, stored

CACHED = "content binary, n_tokens long"
# A text is a common one if it makes up more than this share of all rows.
COMMON_SHARE = 1 / 1000


class Tokenizer(NamedTuple):
    """A tokenizer's file, the library that reads it, and a digest of both."""

    data: bytes
    library: str
    version: str


def read_tokenizer(path: str) -> Tokenizer:
    """Read a tokenizer (a driver's file): ``.json`` for tokenizers, ``.model`` for sentencepiece."""
    with open(path, "rb") as file:
        data = file.read()
    library = tokenizers if path.endswith(".json") else sentencepiece
    name = f"{library.__name__} {library.__version__}"
    return Tokenizer(data, library.__name__, hashlib.sha256(name.encode() + data).hexdigest())


def counter(tokenizer: Tokenizer) -> Callable[[str | None], int]:
    """The number of tokens of a text, without any that mark its beginning or end."""
    if tokenizer.library == "sentencepiece":
        model = sentencepiece.SentencePieceProcessor(model_proto=tokenizer.data)
        return lambda text: len(model.encode(text)) if text else 0
    model = tokenizers.Tokenizer.from_str(tokenizer.data.decode())
    model.no_truncation()
    model.no_padding()
    return lambda text: len(model.encode(text, add_special_tokens=False).ids) if text else 0


def content_digest(text: str | Column, tokenizer: Tokenizer) -> Column:
    """Digest of a text as the tokenizer sees it; NULL is the empty text."""
    text = F.coalesce(text, F.lit(""))
    if tokenizer.library == "sentencepiece":  # writes a space as this mark
        text = F.replace(text, F.lit("▁"), F.lit(" "))
    return F.unhex(F.sha2(text, 256))


def cached_counts(spark: SparkSession, folder: str) -> DataFrame:
    """What earlier runs have stored, each content once, though runs at the same time may repeat it."""
    try:
        rows = spark.read.schema(CACHED).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], CACHED)
    return rows.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def add_missing_counts(docs: DataFrame, keys: DataFrame, tokenizer: Tokenizer, folder: str) -> None:
    """Encode each text whose digest the cache lacks, and append its count.

    Copies are dropped before the shuffle, so a text that fills a third of all rows
    is sent once by each task.  When few texts are missing, Spark drops the others
    before the shuffle too.
    """
    known = cached_counts(docs.sparkSession, folder)
    missing = stored(keys.select("content").distinct().join(known, "content", "left_anti"))
    if missing.isEmpty():
        return
    texts = docs.select(content_digest("text", tokenizer).alias("content"), "text")
    distinct = texts.groupBy("content").agg(F.first("text").alias("text"))
    count = per_text(lambda: counter(tokenizer), "long")
    distinct.join(missing, "content", "left_semi").select(
        "content", count("text").alias("n_tokens")
    ).write.mode("append").parquet(folder)


def looked_up(keys: DataFrame, counts: DataFrame) -> DataFrame:
    """Each row of ``keys`` with its count.

    Rows of common texts take theirs from a broadcast, so no task of the join gets
    all copies of one text; there are at most 1 / COMMON_SHARE such texts.
    """
    least = keys.count() * COMMON_SHARE
    common = stored(
        keys.groupBy("content").count().where(F.col("count") > least).join(counts, "content")
    ).select("content", "n_tokens")
    often = keys.join(F.broadcast(common), "content")
    others = keys.join(F.broadcast(common), "content", "left_anti").join(counts, "content")
    return often.unionByName(others)


def count_tokens(docs: DataFrame, tokenizer: Tokenizer, cache: str) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every row's whole text.

    ``cache`` is a folder in storage that all executors share; it is made if missing
    and may serve any number of tokenizers.  NULL and empty texts have no tokens.
    Repeated rows repeat results, and other columns are ignored.  A run that stops
    half-way leaves only right counts behind.
    """
    folder = f"{cache.rstrip('/')}/{tokenizer.version}"
    keys = stored(
        docs.select(
            "doc_id",
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
            content_digest("text", tokenizer).alias("content"),
        )
    )
    add_missing_counts(docs, keys, tokenizer, folder)
    counts = cached_counts(docs.sparkSession, folder)
    return looked_up(keys, counts).select("doc_id", "n_bytes", "n_tokens")
