"""Shared helpers: per-text column functions, words, spans and stored results."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType, _parse_datatype_string

from stratum.session import checkpoint_root, run_token

# Bytes that separate words: the space and the ASCII controls tab to return.
SPACE_BYTES = b"\x20\x09\x0a\x0b\x0c\x0d"
BATCH_ROWS = 1000


def lower_words(text: str | None) -> list[bytes]:
    """UTF-8 words of the text with A-Z lower-cased; NULL has none."""
    return text.encode().lower().split() if text else []


def small_batches() -> None:
    """Make the session hand texts to Python a few at a time, as they may be long.

    The default of 10,000 rows would take a large share of an executor's memory.
    """
    conf = SparkSession.active().conf
    if int(conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) > BATCH_ROWS:
        conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def per_text(prepare: Callable[[], Callable], result: str) -> Callable[..., Column]:
    """A column function from a text to one value of the type ``result``.

    ``prepare`` runs once per task and returns the function of one text, or of a
    text and the values of further columns; tuples become structs.  The column is
    marked non-deterministic only so that Spark evaluates it once per row, however
    many of its fields are used or filtered.
    """
    spark_type = _parse_datatype_string(result)
    arrow_type = to_arrow_type(spark_type)

    def one(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of = prepare()
        for texts in batches:
            yield pa.array((of(text.as_py()) for text in texts), type=arrow_type)

    def several(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        of = prepare()
        for columns in batches:
            rows = zip(*columns, strict=True)
            yield pa.array((of(*(v.as_py() for v in row)) for row in rows), type=arrow_type)

    def column(*inputs: str | Column) -> Column:
        small_batches()
        run = one if len(inputs) == 1 else several
        kind = pa.Array if len(inputs) == 1 else tuple[pa.Array, ...]
        run.__annotations__ = {"batches": Iterator[kind], "return": Iterator[pa.Array]}
        return F.arrow_udf(run, returnType=spark_type).asNondeterministic()(*inputs)

    return column


def per_group(
    prepare: Callable[[], Callable], result: str, characters: int = 200_000
) -> Callable[..., Column]:
    """Like ``per_text``, for functions that turn a list of texts into their results.

    A list ends with the text that brings it to so many characters.
    """
    spark_type = _parse_datatype_string(result)
    arrow_type = to_arrow_type(spark_type)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of = prepare()
        for texts in batches:
            rows, group, size = [], [], 0
            for text in texts:
                group.append(text.as_py())
                size += len(group[-1] or "")
                if size >= characters:
                    rows += of(group)
                    group, size = [], 0
            rows += of(group) if group else []
            yield pa.array(rows, type=arrow_type)

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, returnType=spark_type).asNondeterministic()


def struct_columns(df: DataFrame, column: str, kind: str | DataType) -> list[Column]:
    """The fields of a struct column as top-level columns."""
    fields = _parse_datatype_string(kind) if isinstance(kind, str) else kind
    assert isinstance(fields, StructType)
    return [df[column][f.name].alias(f.name) for f in fields]


def span_text(spans: list[tuple[str, int, int]]) -> str:
    """Spans as ``kind:start:end``, comma-joined in the given order."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps read the files, so nothing is computed twice and a lost
    executor costs no more than its own tasks.  The files stay, as the result may be
    read at any time; inside ``released_results`` they go once they are not needed.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/stored_{run_token()}"
    df.write.parquet(path)
    folders = _folders.get()
    if folders is not None:
        folders.append(path)
    return spark.read.schema(df.schema).parquet(path)


# Folders that ``stored`` wrote inside the current ``released_results`` block.
_folders: ContextVar[list[str] | None] = ContextVar("stored_folders", default=None)


@contextmanager
def released_results(spark: SparkSession) -> Iterator[Callable[[], None]]:
    """Gives a function that deletes what ``stored`` wrote in this block, but for the last.

    For chains of steps: after each step only its stored result is still needed.
    """
    folders: list[str] = []
    before = _folders.set(folders)

    def release() -> None:
        while len(folders) > 1:
            path = spark._jvm.org.apache.hadoop.fs.Path(folders.pop(0))
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

    try:
        yield release
    finally:
        _folders.reset(before)


def summed_vectors(df: DataFrame, column: str, size: int) -> np.ndarray:
    """The element-wise sum of an array column of ``size`` numbers.

    Spark adds the elements up by position; only ``size`` sums reach the driver.
    """
    sums = (
        df.select(F.posexplode(column).alias("at", "value"))
        .groupBy("at")
        .agg(F.sum("value").alias("value"))
        .collect()
    )
    out = np.zeros(size)
    for row in sums:
        out[row["at"]] = row["value"]
    return out


def sampled(df: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows at the most, picked by a hash of ``key``.

    The same keys are picked whatever the partitioning; all rows are kept when
    there are no more than ``most``.
    """
    rows = df.count()
    if rows <= most:
        return df
    share = int(most / rows * (1 << 30))
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) < share)
