"""Persisted runs of the layers: full refresh and incremental loads.

Each stage writes its table before the next starts, and the next stage reads
the stored table, so lineage is cut at every layer and a lost executor only
re-runs tasks of the current stage.  Full-refresh writes are overwrites: a
rerun after a stop in any stage ends in the same tables.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratum.operators.changes import repeated_files
from stratum.plans.layers import bronze, bronze_columns, bronze_from_lines, gold, silver, source_columns
from stratum.presets.students import STUDENTS, Layout
from stratum.sources.csv_files import read_csv
from stratum.sources.landed import data_lines, district
from stratum.sources.tables import (
    append_rows,
    create_layers,
    read_table,
    read_unlisted,
    stored_rows,
    write_table,
    written_once,
)


def _count(df: DataFrame) -> int:
    return df.count()


def write_bronze_from_lines(
    spark: SparkSession, lines: DataFrame, layout: Layout, spec=STUDENTS, at: dt.datetime | None = None
) -> DataFrame:
    """Overwrite the Bronze table from landed lines; return the stored table.

    Its files also hold each row's ``file_path``, see ``withdraw_file``.
    """
    create_layers(spark, layout)
    keep = _origin(layout)
    write_table(bronze_from_lines(lines, spec, at, keep), layout.bronze, layout.table_format, keep)
    return read_table(spark, layout.bronze)


def write_bronze_from_records(
    spark: SparkSession, records: DataFrame, layout: Layout, spec=STUDENTS, at: dt.datetime | None = None
) -> DataFrame:
    """Overwrite the Bronze table from typed records; return the stored table."""
    create_layers(spark, layout)
    write_table(bronze(records, spec, at), layout.bronze, layout.table_format)
    return read_table(spark, layout.bronze)


def write_silver(
    spark: SparkSession, bronze_df: DataFrame, layout: Layout, spec=STUDENTS, at: dt.datetime | None = None
) -> DataFrame:
    """Overwrite the Silver table from Bronze; return the stored table.

    A ``file_path`` of the rows goes to the table's files only.
    """
    create_layers(spark, layout)
    keep = [c for c in _origin(layout) if c in bronze_df.columns]
    write_table(silver(bronze_df, spec, at, keep), layout.silver, layout.table_format, keep)
    return read_table(spark, layout.silver)


def write_gold(
    spark: SparkSession, silver_df: DataFrame, layout: Layout, spec=STUDENTS
) -> dict[str, DataFrame]:
    """Overwrite the seven Gold tables, each computed from Silver.

    The tables are independent jobs over Silver, so they are submitted
    from a few threads at once; Spark runs them side by side and small
    aggregates do not wait behind the fact table.
    """
    create_layers(spark, layout)
    tables = gold(silver_df, spec)

    def one(name: str) -> None:
        write_table(tables[name], layout.gold(name), layout.table_format)

    with ThreadPoolExecutor(max_workers=GOLD_WRITERS) as pool:
        list(pool.map(one, tables))
    return {name: read_table(spark, layout.gold(name)) for name in tables}


# Gold tables written at the same time.
GOLD_WRITERS = 4


def _counts(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")


def full_refresh(
    spark: SparkSession,
    lines: DataFrame,
    layout: Layout = Layout(),
    spec=STUDENTS,
    at: dt.datetime | None = None,
    export=None,
) -> DataFrame:
    """Landed lines to Bronze, Silver and Gold tables, then an optional export.

    ``export`` is a callable taking the dict of stored Gold tables (for
    instance a bound ``stratum.sources.jdbc.export_tables``).  Returns one
    row per table written with its row count after the run.
    """
    b = write_bronze_from_lines(spark, lines, layout, spec, at)
    return _refresh_later_layers(spark, b, layout, spec, at, export)


def _refresh_later_layers(
    spark: SparkSession, b: DataFrame, layout: Layout, spec, at: dt.datetime | None, export=None
) -> DataFrame:
    traced = read_unlisted(spark, layout.bronze, ORIGIN) if _origin(layout) else b
    s = write_silver(spark, traced, layout, spec, at)
    g = write_gold(spark, s, layout, spec)
    if export is not None:
        export(g)
    rows = [("bronze", layout.bronze_table, _count(b)), ("silver", layout.silver_table, _count(s))]
    rows += [("golden", name, _count(df)) for name, df in g.items()]
    return _counts(spark, rows)


def refresh_without_redeliveries(
    spark: SparkSession, lines: DataFrame, layout: Layout = Layout(), spec=STUDENTS, at: dt.datetime | None = None
) -> DataFrame:
    """A full refresh that leaves out files which only deliver an earlier file's rows again.

    Returns these files, each with the file it repeats and its row count, as stored in
    the Bronze schema.  See ``repeated_files`` for what counts as one.  Lines are parsed
    once, for the comparison and for Bronze.
    """
    create_layers(spark, layout)
    rows = written_once(bronze_from_lines(lines, spec, at, keep=("file_path", "landed_at")))
    name = layout.qualified(layout.bronze_schema, REDELIVERIES_TABLE)
    write_table(repeated_files(rows.withColumn("district", district()), source_columns(spec)), name, layout.table_format)
    repeated = read_table(spark, name)
    keep = _origin(layout)
    others = rows.join(repeated, "file_path", "left_anti").select(*keep, *bronze_columns(spec))
    write_table(others, layout.bronze, layout.table_format, keep)
    _refresh_later_layers(spark, read_table(spark, layout.bronze), layout, spec, at)
    return repeated


REDELIVERIES_TABLE = "redelivered_files"


def refresh_from_csv(
    spark: SparkSession,
    path: str,
    layout: Layout = Layout(),
    spec=STUDENTS,
    at: dt.datetime | None = None,
    export: Callable[[str, DataFrame], None] | None = None,
) -> DataFrame:
    """CSV files with a header line to Bronze, Silver and Gold, then an optional export.

    ``layout`` names the catalog, schemas and tables; missing schemas are created.
    ``export`` is called with the name and the stored rows of each Gold table, one
    after the other.  Returns the row and column counts of every table written.
    """
    b = write_bronze_from_records(spark, read_csv(spark, path, spec.schema), layout, spec, at)
    s = write_silver(spark, b, layout, spec, at)
    g = {layout.gold_name(name): df for name, df in write_gold(spark, s, layout, spec).items()}
    if export is not None:
        for name, df in g.items():
            export(name, df)
    written = [(layout.bronze_schema, layout.bronze_table, b), (layout.silver_schema, layout.silver_table, s)]
    written += [(layout.gold_schema, name, df) for name, df in g.items()]
    return spark.createDataFrame(
        [(schema, name, df.count(), len(df.columns)) for schema, name, df in written],
        "schema_name string, table_name string, row_count bigint, column_count int",
    )


# What the files of Bronze and Silver hold, besides the tables' columns, to trace a row.
ORIGIN = StructType().add("file_path", "string")


def _origin(layout: Layout) -> list[str]:
    # Other formats than Parquet admit no columns besides the table's own.
    return ORIGIN.names if layout.table_format == "parquet" else []


def withdraw_file(
    spark: SparkSession, file_path: str, layout: Layout = Layout(), spec=STUDENTS
) -> dict[str, DataFrame]:
    """Take one landed file's rows out of Bronze, Silver and all Gold tables.

    For Parquet tables made from landed lines, by a refresh or a stream that keeps
    ``file_path``.  Every step runs each time, so a rerun after a stop completes the
    withdrawal, and withdrawing a file again or one that never landed leaves the same
    rows.  Rows of unknown origin stay.  Returns the stored Gold tables.
    """
    if layout.table_format != "parquet":
        raise ValueError(f"{layout.table_format} tables don't record the file of a row")
    for name in (layout.bronze, layout.silver):
        others = read_unlisted(spark, name, ORIGIN).where(~F.col("file_path").eqNullSafe(file_path))
        write_table(others, name, layout.table_format, ORIGIN.names)
    return write_gold(spark, read_table(spark, layout.silver), layout, spec)


def consistency_report(spark: SparkSession, silver_df: DataFrame, aggregates: dict[str, DataFrame]) -> DataFrame:
    """For each aggregate, the sum of its ``n`` against Silver's row count."""
    silver_rows = silver_df.count()
    parts = [
        df.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("sum_n")).select(
            F.lit(name).alias("table_name"), "sum_n"
        )
        for name, df in aggregates.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("silver_rows", F.lit(silver_rows).cast("bigint")).withColumn(
        "consistent", F.col("sum_n") == F.col("silver_rows")
    )


class ConsistencyError(RuntimeError):
    pass


def check_consistency(report: DataFrame) -> DataFrame:
    """Fail the run when any aggregate does not account for every Silver row."""
    bad = [r["table_name"] for r in report.where(~F.col("consistent")).select("table_name").collect()]
    if bad:
        raise ConsistencyError(f"aggregates do not sum to the Silver row count: {bad}")
    return report


# ------------------------------------------------------- incremental


def source_tag(source: str) -> str:
    """A short stable tag for a source location, to name its state tables."""
    return hashlib.sha1(source.encode("utf-8")).hexdigest()[:10]


def _line_numbers(lines: DataFrame, stored: bool) -> DataFrame:
    """Which lines there are of each file, as bitmaps; built before the shuffle."""
    return lines.groupBy("landed_on", "file_path", F.bitmap_bucket_number("line_no").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("line_no")).alias("numbers")
    ).withColumn("stored", F.lit(stored))


def lines_not_stored(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """The lines whose landed_on, file_path and line_no aren't among the ``stored`` ones.

    Files are compared first, by the numbers of their lines.  Only the lines of files
    that are stored in part are then compared one by one, so other texts aren't shuffled.
    """
    numbers = _line_numbers(lines, False).unionByName(_line_numbers(stored, True))
    parts = numbers.groupBy("landed_on", "file_path", "part").agg(
        F.bitmap_or_agg("numbers").alias("all"), F.max(F.when(F.col("stored"), F.col("numbers"))).alias("own")
    )
    files = parts.groupBy(F.col("landed_on").alias("day"), F.col("file_path").alias("file")).agg(
        F.bool_or(~F.col("all").eqNullSafe(F.col("own"))).alias("lacking"), (F.count("own") > 0).alias("begun")
    )
    files = written_once(files.where("lacking"))

    def of(some: DataFrame) -> DataFrame:
        # One row per file, so the list is small beside the lines.
        same = F.col("landed_on").eqNullSafe(F.col("day")) & F.col("file_path").eqNullSafe(F.col("file"))
        return lines.join(F.broadcast(some), same, "left_semi")

    new = of(files.where("NOT begun"))
    begun = files.where("begun")
    if begun.isEmpty():
        return new
    keys = ["landed_on", "file_path", "line_no"]
    return new.unionByName(of(begun).join(stored.select(*keys), keys, "left_anti"))


def ingest_new_lines(
    spark: SparkSession, lines: DataFrame, table: str, spec=STUDENTS, at: dt.datetime | None = None
) -> DataFrame:
    """Append the data lines whose (file_path, line_no) Bronze does not hold yet.

    Bronze records where each row came from, which is the load log: a rerun,
    also after a stop or in another session, loads nothing twice.  The table is
    partitioned by landing date, and only the dates of the offered lines are
    compared.  Returns the stored table.
    """
    keys = ["landed_on", "file_path", "line_no"]
    new = data_lines(lines).withColumn("landed_on", F.to_date("landed_at"))
    loaded = stored_rows(spark, table)
    if loaded is not None:
        days = [r[0] for r in new.select("landed_on").distinct().collect()]
        new = lines_not_stored(new, loaded.where(F.col("landed_on").isin(days)))
    # Lines are dealt out by date before they are parsed, when they are smaller.
    rows = bronze_from_lines(new.hint("rebalance", "landed_on"), spec, at, keep=keys)
    append_rows(rows, table, "landed_on")
    return stored_rows(spark, table)


def merge_files(
    spark: SparkSession,
    lines: DataFrame,
    table: str,
    keys: tuple[str, ...],
    spec=STUDENTS,
) -> DataFrame:
    """Merge landed files into stored sums and counts of their Silver rows.

    The state holds one row per file and group, and one with ``n`` 0 for every
    file, which marks it as merged even if none of its rows is valid.  Files
    already merged are left out before their lines are parsed, so offering a file
    again changes nothing, and files that land later on the same day are added.
    Returns the stored state.
    """
    new = lines.where(F.col("line").isNotNull()).withColumn("landed_on", F.to_date("landed_at"))
    merged = stored_rows(spark, table)
    if merged is not None:
        new = new.join(merged.where("n = 0").select("file_path"), "file_path", "left_anti")
    keep = ("landed_on", "file_path")
    rows = silver(bronze_from_lines(new, spec, keep=keep), spec, keep=keep)
    sums = rows.groupBy(*keep, *keys).agg(
        F.sum(spec.measure).cast("bigint").alias("sum_measure"), F.count("*").alias("n")
    )
    marks = new.select(*keep).distinct().withColumn("n", F.lit(0).cast("bigint"))
    state = sums.unionByName(marks, allowMissingColumns=True)
    append_rows(state.hint("rebalance", "landed_on"), table, "landed_on")
    return stored_rows(spark, table)


def merged_means(state: DataFrame, keys: tuple[str, ...], mean_name: str = "avg_exam") -> DataFrame:
    """Current means from the merged sums and counts per file."""
    return state.where("n > 0").groupBy(*keys).agg(
        (F.sum("sum_measure") / F.sum("n")).alias(mean_name), F.sum("n").cast("bigint").alias("n")
    )
