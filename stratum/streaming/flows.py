"""Structured Streaming versions of the ingest, refine and report jobs.

A stream of landed lines (``file_path``, ``line_no``, ``line``,
``landed_at``) flows through the same binding, normalization and Silver
rules as the batch jobs; only the sinks differ:

* row streams (Bronze, Silver, quarantined lines) append to tables, those of
  the batch jobs included; every micro-batch is a part that a rerun replaces,
  so each row lands exactly once, also across restarts;
* aggregate streams keep their groups in the checkpointed state store and
  publish the full, current result each micro-batch, replacing the served
  copy, so a restart neither loses nor double-counts rows.

Every query takes its checkpoint location explicitly; use a folder in the
shared checkpoint directory (``stratum.session.checkpoint_location``).
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratum.operators.marts import mean_by
from stratum.plans.layers import bronze_from_lines, silver
from stratum.presets.students import INGESTION_COLUMN, MEASURE, STUDENTS
from stratum.sources.landed import LINE_SCHEMA, extract_date, parse_errors
from stratum.sources.tables import add_part, open_table, table_folder, write_table

# ----------------------------------------------------------- sources


def read_landed_lines(
    spark: SparkSession, landing_dir: str, files_per_trigger: int | None = 1
) -> DataFrame:
    """Stream landed-line Parquet files from a folder as they appear.

    Files are taken oldest first; ``files_per_trigger`` bounds each
    micro-batch.
    """
    r = spark.readStream.schema(LINE_SCHEMA)
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(files_per_trigger))
    return r.parquet(landing_dir)


# ------------------------------------------------------- transforms


def bronze_stream(lines: DataFrame, spec=STUDENTS, keep: Sequence[str] = ()) -> DataFrame:
    """Bound and normalized rows; ``ingestion_date`` is the micro-batch time."""
    return bronze_from_lines(lines, spec, None, keep=tuple(keep))


def silver_stream(lines: DataFrame, spec=STUDENTS, keep: Sequence[str] = ()) -> DataFrame:
    """Rows passing the Silver rules, with the derived columns.

    ``processing_ts`` is the micro-batch time as well.
    """
    keep = tuple(keep)
    return silver(bronze_from_lines(lines, spec, None, keep=keep), spec, None, keep=keep)


def gender_means(silver_rows: DataFrame) -> DataFrame:
    """Running mean exam score and count per gender."""
    return mean_by(silver_rows, ("Gender",), MEASURE)


def daily_extract_means(silver_rows: DataFrame) -> DataFrame:
    """Running mean and count per extract date (the date in the file name).

    Files may land long after their extract date; no row is dropped for
    lateness (the state holds one small row per date).
    """
    return mean_by(
        silver_rows.withColumn("extract_date", extract_date("file_path")), ("extract_date",), MEASURE
    )


def quarantined_lines(lines: DataFrame, schema=STUDENTS.schema) -> DataFrame:
    """Malformed data lines with their file's landing time."""
    return parse_errors(lines, schema, keep=("file_path", "line_no", "landed_at")).select(
        "file_path", "line_no", "field_count", "bad_int_columns", "landed_at"
    )


def windowed_gender_means(
    silver_rows: DataFrame,
    window: str = "1 hour",
    slide: str = "15 minutes",
    watermark: str = "1 hour",
) -> DataFrame:
    """Mean exam score and count per gender over sliding windows of landing time.

    The watermark bounds the state: a file landing more than ``watermark``
    behind the latest landing time seen is dropped as late.
    """
    w = F.window("landed_at", window, slide)
    out = (
        silver_rows.withWatermark("landed_at", watermark)
        .groupBy(w.alias("window"), "Gender")
        .agg(F.avg(MEASURE).alias("avg_exam"), F.count("*").alias("n"))
    )
    return out.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "Gender",
        "avg_exam",
        "n",
    )


# ------------------------------------------------------------- sinks


def _start(writer, checkpoint: str, available_now: bool, name: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return writer.trigger(**trigger).start()


def start_append(
    df: DataFrame, table: str, checkpoint: str, available_now: bool = True, name: str | None = None
) -> StreamingQuery:
    """Append a row stream to a table, each row once; read it with ``streamed_rows``.

    The table may be one that a batch job has written, such as Bronze; a missing one is
    made.  Each micro-batch is a part of its own, which replaces itself if it runs again
    after a restart.  A batch job that replaces the table drops the streamed rows: run it
    while the stream is stopped, over all lines that the stream has read.
    """
    open_table(df.sparkSession, table, df.schema)
    stream = hashlib.sha1(checkpoint.encode()).hexdigest()[:12]

    def publish(batch: DataFrame, epoch_id: int) -> None:
        add_part(batch, table, f"stream_{stream}_{epoch_id}")

    return _start(df.writeStream.foreachBatch(publish), checkpoint, available_now, name)


def streamed_rows(spark: SparkSession, table: str) -> DataFrame:
    """The rows of a table that a stream appends to, as far as it has come."""
    spark.catalog.refreshTable(table)
    return spark.table(table)


def start_snapshot(
    df: DataFrame, table: str, checkpoint: str, available_now: bool = True, name: str | None = None
) -> StreamingQuery:
    """Keep a table holding the full current result of an aggregate stream.

    Each micro-batch carries the complete result (from the checkpointed
    state) and becomes the table's new version; readers keep the old one until
    then, and replaying a batch after a restart writes the same rows again.
    """

    def publish(batch: DataFrame, epoch_id: int) -> None:
        write_table(batch, table)

    writer = df.writeStream.outputMode("complete").foreachBatch(publish)
    return _start(writer, checkpoint, available_now, name)


def start_upsert(
    df: DataFrame, table: str, checkpoint: str, available_now: bool = True, name: str | None = None
) -> StreamingQuery:
    """Keep a table up to date with the groups that each micro-batch changes.

    Only the changed groups are written, to a folder for each micro-batch in shared
    storage; ``latest_rows`` reads the current ones.  A restarted driver goes on where
    the last one stopped, and a micro-batch that runs again replaces its own rows.
    Open windows are served too, and late rows stay dropped by the watermark.  A new
    checkpoint needs a new table.
    """
    folder = f"{table_folder(df.sparkSession, table)}/changes"

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/{EPOCH}={epoch_id}")

    writer = df.writeStream.outputMode("update").foreachBatch(publish)
    return _start(writer, checkpoint, available_now, name)


EPOCH = "_epoch_"


def latest_rows(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """The current row of each group that ``start_upsert`` has served, in any session."""
    changes = spark.read.parquet(f"{table_folder(spark, table)}/changes")
    columns = [c for c in changes.columns if c != EPOCH]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*columns), EPOCH).alias("row"))
    return latest.select("row.*")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to process what has landed, then stop."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


__all__ = [
    "INGESTION_COLUMN",
    "read_landed_lines",
    "bronze_stream",
    "silver_stream",
    "gender_means",
    "daily_extract_means",
    "quarantined_lines",
    "windowed_gender_means",
    "start_append",
    "start_snapshot",
    "start_upsert",
    "latest_rows",
    "streamed_rows",
    "run_to_end",
]
