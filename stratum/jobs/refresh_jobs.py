"""Jobs that persist layers: Silver refine, Gold build, full refresh, incremental loads."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.jobs.common import (
    BOUND_LINES_SQL,
    LAYOUT,
    SILVER_LINES_CTE_SQL,
    SILVER_RECORDS_CTE_SQL,
    bronze_records,
    lines,
    normalized_select_sql,
    records,
)
from stratum.operators.marts import preview as take_preview
from stratum.plans.refresh import (
    check_consistency,
    consistency_report,
    full_refresh,
    ingest_new_lines,
    merge_files,
    merged_means,
    source_tag,
    withdraw_file,
    write_bronze_from_records,
    write_gold,
    write_silver,
)
from stratum.presets.students import AGGREGATES, SOURCE_COLUMNS, STUDENTS
from stratum.sources.tables import create_layers, write_table
from stratum.plans.layers import silver


def silver_refine(spark: SparkSession, data_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Validate Bronze, derive the Silver columns, stamp and overwrite the Silver table.

    Bronze is the typed records normalized and stamped; both layers are
    persisted, so a rerun after a stop leaves the same tables.
    """
    b = write_bronze_from_records(spark, records(spark, data_dir), LAYOUT, STUDENTS, at)
    return write_silver(spark, b, LAYOUT, STUDENTS, at)


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seven Gold tables from a persisted Silver; report their row counts."""
    s = silver_refine(spark, data_dir)
    stored = write_gold(spark, s, LAYOUT, STUDENTS)
    rows = [(name, df.count()) for name, df in stored.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def gold_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each Gold aggregate accounts for every Silver row exactly once.

    Fails the run when a check is false.
    """
    s = silver_refine(spark, data_dir)
    stored = write_gold(spark, s, LAYOUT, STUDENTS)
    aggs = {name: stored[name] for name, _ in AGGREGATES}
    return check_consistency(consistency_report(spark, s, aggs))


def full_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines to Bronze, Silver and the seven Gold tables, in order."""
    return full_refresh(spark, lines(spark, data_dir), LAYOUT, STUDENTS)


def table_overwrite(spark: SparkSession, data_dir: str, table: str = "student_records_clean") -> DataFrame:
    """Write the Bronze rows to a named table in overwrite mode twice and read it back."""
    create_layers(spark, LAYOUT)
    name = LAYOUT.qualified(LAYOUT.bronze_schema, table)
    df = bronze_records(spark, data_dir).select(*SOURCE_COLUMNS)
    write_table(df, name, LAYOUT.table_format)
    write_table(df, name, LAYOUT.table_format)
    return spark.table(name)


def preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Up to ten rows of the Silver table for a quick look."""
    s = silver(bronze_records(spark, data_dir), STUDENTS).select(*SOURCE_COLUMNS)
    return take_preview(s, n)


def _landing_cutoffs(src: DataFrame, runs: int) -> list:
    """Landing times that split the lines into ``runs`` successive loads."""
    bounds = src.agg(F.min("landed_at").alias("lo"), F.max("landed_at").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return []
    step = (hi - lo) / runs
    return [lo + step * (i + 1) for i in range(runs - 1)] + [hi]


def incremental_bronze_by_file(spark: SparkSession, data_dir: str, runs: int = 3) -> DataFrame:
    """Load only lines not yet in Bronze, as successive runs over what has landed.

    Each run sees the lines landed up to its time and appends the ones Bronze
    does not hold; the last run is repeated to show it adds nothing.  The
    table is named for its landing source.
    """
    src = lines(spark, data_dir)
    create_layers(spark, LAYOUT)
    table = LAYOUT.qualified(LAYOUT.bronze_schema, f"student_lines_{source_tag(data_dir)}")
    cutoffs = _landing_cutoffs(src, runs)
    for cut in cutoffs + cutoffs[-1:]:
        ingest_new_lines(spark, src.where(F.col("landed_at") <= F.lit(cut)), table)
    return spark.table(table).select("file_path", "line_no", *SOURCE_COLUMNS)


def gold_merge_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the hours-bucket means by merging the Silver rows of newly landed files.

    The files are offered in two batches, then all of them once more, which
    merges nothing new.
    """
    src = lines(spark, data_dir)
    create_layers(spark, LAYOUT)
    table = LAYOUT.qualified(LAYOUT.gold_schema, f"hours_bucket_files_{source_tag(data_dir)}")
    for cut in _landing_cutoffs(src, 2):
        merge_files(spark, src.where(F.col("landed_at") <= F.lit(cut)), table, ("hours_bucket",))
    return merged_means(merge_files(spark, src, table, ("hours_bucket",)), ("hours_bucket",))


WITHDRAWN_FILE = "landing/students/district_central/extract_full_2026-06-30.csv"


def withdraw_landed_file(spark: SparkSession, data_dir: str, file_path: str = WITHDRAWN_FILE) -> DataFrame:
    """Take a wrongly delivered file back out of all layers; show the five means tables after it.

    Equal rows that other files delivered stay.  One row per table and group.
    """
    full_refresh(spark, lines(spark, data_dir), LAYOUT, STUDENTS)
    stored = withdraw_file(spark, file_path, LAYOUT, STUDENTS)
    parts = [
        stored[name].select(
            F.lit(name).alias("table_name"),
            F.col(keys[0]).alias("group_1"),
            (F.col(keys[1]) if len(keys) > 1 else F.lit(None).cast("string")).alias("group_2"),
            "avg_exam",
            "n",
        )
        for name, keys in AGGREGATES
    ]
    return reduce(DataFrame.unionByName, parts)


# ------------------------------------------------------ DuckDB text

NORMALIZED_RECORDS_TABLE_SQL = normalized_select_sql("student_records")

GOLD_COUNTS_FROM_SILVER_SQL = (
    "SELECT 'fact_student_performance' AS table_name, (SELECT count(*) FROM silver) AS row_count "
    "UNION ALL SELECT 'agg_exam_by_gender', (SELECT count(DISTINCT Gender) FROM silver) "
    "UNION ALL SELECT 'agg_exam_by_hours_bucket', (SELECT count(DISTINCT hours_bucket) FROM silver) "
    "UNION ALL SELECT 'agg_exam_by_attendance_bucket', (SELECT count(DISTINCT attendance_bucket) FROM silver) "
    "UNION ALL SELECT 'agg_exam_by_motivation', (SELECT count(DISTINCT Motivation_Level) FROM silver) "
    "UNION ALL SELECT 'agg_exam_school_vs_income', "
    "(SELECT count(*) FROM (SELECT DISTINCT School_Type, Family_Income FROM silver)) "
    "UNION ALL SELECT 'corr_with_exam', 11"
)
GOLD_TABLE_ROW_COUNTS_SQL = SILVER_RECORDS_CTE_SQL + GOLD_COUNTS_FROM_SILVER_SQL
GOLD_CONSISTENCY_SQL = SILVER_RECORDS_CTE_SQL + (
    "SELECT t AS table_name, (SELECT count(*) FROM silver) AS sum_n, "
    "(SELECT count(*) FROM silver) AS silver_rows, true AS consistent FROM (VALUES "
    "('agg_exam_by_gender'), ('agg_exam_by_hours_bucket'), ('agg_exam_by_attendance_bucket'), "
    "('agg_exam_by_motivation'), ('agg_exam_school_vs_income')) v(t)"
)
FULL_REFRESH_COUNTS_SQL = SILVER_LINES_CTE_SQL + (
    "SELECT 'bronze' AS layer, 'student_performance_bronze' AS table_name, "
    "(SELECT count(*) FROM bronze) AS row_count "
    "UNION ALL SELECT 'silver', 'student_performance_silver', (SELECT count(*) FROM silver) "
    "UNION ALL SELECT 'golden', table_name, row_count FROM (" + GOLD_COUNTS_FROM_SILVER_SQL + ")"
)
INCREMENTAL_BRONZE_SQL = (
    "SELECT file_path, line_no, "
    + ", ".join(
        f"trim(array_to_string(list_transform(string_split(lower({c}), ' '), "
        f"lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' '), ' ') AS {c}"
        if c in STUDENTS.string_columns else c
        for c in SOURCE_COLUMNS
    )
    + " FROM (" + BOUND_LINES_SQL + ")"
)
MERGED_MEAN_EXAM_BY_HOURS_BUCKET_SQL = SILVER_LINES_CTE_SQL + (
    "SELECT hours_bucket, avg(Exam_Score)::DOUBLE AS avg_exam, count(*) AS n FROM silver GROUP BY hours_bucket"
)
MEANS_WITHOUT_WITHDRAWN_FILE_SQL = SILVER_LINES_CTE_SQL + " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, {keys[0]} AS group_1, "
    f"{keys[1] if len(keys) > 1 else 'NULL::VARCHAR'} AS group_2, "
    "avg(Exam_Score)::DOUBLE AS avg_exam, count(*) AS n FROM silver "
    f"WHERE file_path IS DISTINCT FROM '{WITHDRAWN_FILE}' GROUP BY {', '.join(keys)}"
    for name, keys in AGGREGATES
)
