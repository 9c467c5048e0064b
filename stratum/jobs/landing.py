"""Jobs over the landed CSV lines: binding, Bronze ingest and landing reports.

Binding is narrow.  The per-file reports aggregate with map-side combining,
so a file holding a large share of all lines adds one partial row per
partition to the shuffle, not its lines.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.jobs.common import (
    BOUND_LINES_SQL,
    LAYOUT,
    SILVER_LINES_CTE_SQL,
    SOURCE_COLUMNS_SQL,
    lines,
    publish,
    silver_lines,
)
from stratum.jobs.quality_reports import REJECT_REASON_SQL
from stratum.operators.cleaning import recode_columns
from stratum.operators.deliveries import missing_deliveries
from stratum.operators.marts import mean_by, shape
from stratum.operators.quality import domain_ok, rejects, required_ok
from stratum.plans.layers import bronze_from_lines
from stratum.presets.students import DOMAINS, MEASURE, REQUIRED, SOURCE_SCHEMA, STUDENTS
from stratum.sources.landed import (
    bind,
    bind_lines,
    district,
    extract_date,
    file_report,
    header_check as check_headers,
    is_data_line,
    late_files,
    parse_errors,
)

log = logging.getLogger(__name__)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every data line with the fixed schema, and where each came from."""
    return bind_lines(lines(spark, data_dir), SOURCE_SCHEMA, keep=("file_path", "line_no"))


def bronze_ingest(spark: SparkSession, data_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Bind, normalize and stamp every data line, then overwrite the Bronze table.

    One row per data line with the 20 columns and ``ingestion_date``.  The
    overwrite is a full refresh, so a rerun after a stop leaves the same
    table.
    """
    df = bronze_from_lines(lines(spark, data_dir), STUDENTS, at)
    stored = publish(spark, df, LAYOUT.bronze_schema, LAYOUT.bronze_table)
    # The shape is read from the stored table (Parquet footers), not recomputed.
    log.info("Bronze %s has %d rows and %d columns", LAYOUT.bronze, stored.count(), len(stored.columns))
    return stored


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the Bronze rows ingested from the landed lines."""
    return shape(bronze_from_lines(lines(spark, data_dir), STUDENTS))


def layer_row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at each stage from landed lines to Silver, from one scan.

    The Silver rules are evaluated on every line and masked by the data-line
    test, so all five counts come from a single global aggregation.
    """
    src = lines(spark, data_dir)
    # Every row counts as a line; only non-NULL lines are bound (a NULL line
    # is never a data line), which keeps the split in its fast loop.
    total = src.agg(F.count("*").alias("rows")).select(
        F.lit("lines").alias("stage"), F.lit(1).alias("step"), "rows"
    )
    present = src.where(F.col("line").isNotNull()).select(is_data_line().alias("_data"), "line")
    bound = bind(present, SOURCE_SCHEMA, keep=("_data",), normalize=STUDENTS.string_columns)
    bound = recode_columns(bound, STUDENTS.recodes)
    data = F.col("_data")
    req = data & required_ok(REQUIRED)
    dom = None
    for d in DOMAINS:
        dom = domain_ok(d) if dom is None else (dom & domain_ok(d))
    counts = bound.agg(
        F.count_if(data).alias("data_lines"),
        F.count_if(data).alias("bronze"),
        F.count_if(req).alias("required"),
        F.count_if(req & dom).alias("silver"),
    )
    stages = ["data_lines", "bronze", "required", "silver"]
    later = counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(s).alias("stage"),
                        F.lit(i + 2).alias("step"),
                        F.col(s).cast("bigint").alias("rows"),
                    )
                    for i, s in enumerate(stages)
                ]
            )
        )
    )
    return total.unionByName(later)


def exam_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean exam score and count per school district (from the landing folder)."""
    s = silver_lines(spark, data_dir, keep=("file_path",))
    return mean_by(s.withColumn("district", district("file_path")), ("district",), MEASURE)


def monthly_extract_exam_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean exam score and count per extract month (YYYY-MM of the file's date)."""
    s = silver_lines(spark, data_dir, keep=("file_path",))
    s = s.withColumn("extract_month", F.date_format(extract_date("file_path"), "yyyy-MM"))
    return mean_by(s, ("extract_month",), MEASURE)


def late_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract files that landed more than two days after their extract date."""
    return late_files(lines(spark, data_dir), max_days=2)


def missing_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracts that a district's own rhythm leads one to expect but that never landed."""
    files = lines(spark, data_dir).select("file_path").distinct()
    files = files.select(district().alias("district"), extract_date().alias("extract_date"))
    return missing_deliveries(files, "district", "extract_date")


def csv_parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines that do not bind cleanly to the 20-column schema."""
    return parse_errors(lines(spark, data_dir), SOURCE_SCHEMA)


def landed_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: landing time, data lines, empty lines and malformed lines."""
    return file_report(lines(spark, data_dir), SOURCE_SCHEMA)


def silver_rejects_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows Silver drops, counted per landed file and first failing rule.

    Traces quality problems back to the extract that carried them; one
    aggregation over the bound lines, combined map-side per file.
    """
    b = bronze_from_lines(lines(spark, data_dir), STUDENTS, keep=("file_path",))
    r = rejects(b, REQUIRED, DOMAINS)
    return r.groupBy("file_path", "reject_reason").agg(F.count("*").alias("rows"))


def header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's header line against the expected column names."""
    return check_headers(lines(spark, data_dir), SOURCE_SCHEMA)


# ------------------------------------------------------ DuckDB text

BOUND_CSV_LINES_SQL = (
    "SELECT file_path, line_no, " + SOURCE_COLUMNS_SQL + " FROM (" + BOUND_LINES_SQL + ")"
)
BRONZE_ROW_AND_COLUMN_COUNT_SQL = (
    "SELECT count(*) AS row_count, 21 AS column_count FROM csv_lines WHERE line_no <> 1 AND line <> ''"
)
LAYER_ROW_FUNNEL_SQL = (
    SILVER_LINES_CTE_SQL
    + "SELECT 'lines' AS stage, 1 AS step, (SELECT count(*) FROM csv_lines) AS rows "
    "UNION ALL SELECT 'data_lines', 2, (SELECT count(*) FROM csv_lines WHERE line_no <> 1 AND line <> '') "
    "UNION ALL SELECT 'bronze', 3, (SELECT count(*) FROM bronze) "
    "UNION ALL SELECT 'required', 4, (SELECT count(*) FROM bronze WHERE Hours_Studied IS NOT NULL "
    "AND Attendance IS NOT NULL AND Exam_Score IS NOT NULL) "
    "UNION ALL SELECT 'silver', 5, (SELECT count(*) FROM silver)"
)
MEAN_EXAM_BY_DISTRICT_SQL = (
    SILVER_LINES_CTE_SQL
    + "SELECT regexp_extract(file_path, '^landing/students/([^/]+)/', 1) AS district, "
    "avg(Exam_Score)::DOUBLE AS avg_exam, count(*) AS n FROM silver GROUP BY 1"
)
MEAN_EXAM_BY_EXTRACT_MONTH_SQL = (
    SILVER_LINES_CTE_SQL
    + "SELECT substr(regexp_extract(file_path, 'extract_(?:[A-Za-z]+_)?([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), 1, 7) "
    "AS extract_month, avg(Exam_Score)::DOUBLE AS avg_exam, count(*) AS n FROM silver GROUP BY 1"
)
LATE_FILES_SQL = (
    "WITH f AS (SELECT file_path, max(landed_at) AS landed_at, "
    "count(*) FILTER (WHERE line_no <> 1 AND line <> '') AS data_lines FROM csv_lines GROUP BY file_path), "
    "d AS (SELECT *, CAST(regexp_extract(file_path, 'extract_(?:[A-Za-z]+_)?([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) "
    "AS extract_date FROM f) "
    "SELECT file_path, extract_date, landed_at, "
    "CAST(floor((epoch_us(landed_at) - epoch_us(CAST(extract_date AS TIMESTAMP))) / 86400000000.0) AS INTEGER) AS days_late, "
    "data_lines FROM d WHERE floor((epoch_us(landed_at) - epoch_us(CAST(extract_date AS TIMESTAMP))) / 86400000000.0) > 2"
)
_INT_POS = (
    ("Hours_Studied", 1), ("Attendance", 2), ("Sleep_Hours", 6), ("Previous_Scores", 7),
    ("Tutoring_Sessions", 10), ("Physical_Activity", 15), ("Exam_Score", 20),
)
_UNQ = "NULLIF(CASE WHEN length(f[{i}]) >= 2 AND f[{i}] LIKE '\"%' AND f[{i}] LIKE '%\"' THEN substr(f[{i}], 2, length(f[{i}]) - 2) ELSE f[{i}] END, '')"


def _bad(c: str, i: int) -> str:
    t = _UNQ.format(i=i)
    return (
        f"CASE WHEN {t} IS NOT NULL AND NOT coalesce(regexp_full_match({t}, '[+-]?[0-9]+') "
        f"AND TRY_CAST({t} AS INTEGER) IS NOT NULL, false) THEN '{c}' END"
    )


_CHECKED_LINES = (
    "SELECT file_path, line_no, line, landed_at, CAST(len(f) AS INTEGER) AS field_count, "
    "list_filter([" + ", ".join(_bad(c, i) for c, i in _INT_POS) + "], lambda x: x IS NOT NULL) AS bad_int_columns "
    "FROM (SELECT *, regexp_extract_all(',' || line, ',([^,\"]*(?:\"[^\"]*\"?[^,\"]*)*)', 1) AS f "
    "FROM csv_lines WHERE line_no <> 1 AND line <> '')"
)
CSV_PARSE_ERRORS_SQL = (
    "SELECT file_path, line_no, field_count, bad_int_columns FROM (" + _CHECKED_LINES + ") "
    "WHERE field_count <> 20 OR len(bad_int_columns) > 0"
)
LANDED_FILE_REPORT_SQL = (
    "WITH e AS (SELECT file_path, line_no FROM (" + _CHECKED_LINES + ") "
    "WHERE field_count <> 20 OR len(bad_int_columns) > 0) "
    "SELECT l.file_path, max(l.landed_at) AS landed_at, "
    "count(*) FILTER (WHERE l.line_no <> 1 AND l.line <> '') AS data_lines, "
    "count(*) FILTER (WHERE l.line_no <> 1 AND l.line = '') AS empty_lines, "
    "count(e.line_no) AS error_lines "
    "FROM csv_lines l LEFT JOIN e ON l.file_path = e.file_path AND l.line_no = e.line_no "
    "GROUP BY l.file_path"
)
HEADER_CHECK_SQL = (
    "SELECT file_path, max(CASE WHEN line_no = 1 THEN line END) AS header, "
    "coalesce(max(CASE WHEN line_no = 1 THEN line END) = '"
    + ",".join(f.name for f in SOURCE_SCHEMA.fields)
    + "', false) AS matches FROM csv_lines GROUP BY file_path"
)

REJECTS_PER_FILE_AND_RULE_SQL = (
    SILVER_LINES_CTE_SQL
    + "SELECT file_path, reject_reason, count(*) AS rows FROM (SELECT file_path, " + REJECT_REASON_SQL
    + " AS reject_reason FROM bronze) WHERE reject_reason IS NOT NULL GROUP BY file_path, reject_reason"
)
