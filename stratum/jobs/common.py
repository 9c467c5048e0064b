"""Shared plumbing for the ready-to-run jobs.

A job takes ``(spark, data_dir)``: ``data_dir`` holds the input tables as
``<name>.parquet``.  Jobs that the pipeline persists write their table into
the layer schemas of the session's catalog and return it read back.

The SQL constants here are DuckDB text for the same rows, used as an
independent statement of what the jobs compute; tests run them over the
same Parquet files and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratum.plans.layers import bronze, bronze_from_lines, silver, silver_from_records
from stratum.presets.students import STUDENTS, Layout
from stratum.sources.tables import create_layers, read_parquet_table, read_table, write_table

LAYOUT = Layout()


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed student records, as bound from the CSV by position."""
    return read_parquet_table(spark, data_dir, "student_records")


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed CSV lines."""
    return read_parquet_table(spark, data_dir, "csv_lines")


def bronze_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return bronze(records(spark, data_dir), STUDENTS)


def silver_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows derived from the typed records, as one lazy plan."""
    return silver_from_records(records(spark, data_dir), STUDENTS)


def silver_lines(spark: SparkSession, data_dir: str, keep=("file_path",)) -> DataFrame:
    """Silver rows derived from the landed lines, keeping line columns."""
    b = bronze_from_lines(lines(spark, data_dir), STUDENTS, keep=keep)
    return silver(b, STUDENTS, keep=keep)


def publish(spark: SparkSession, df: DataFrame, schema: str, table: str) -> DataFrame:
    """Overwrite ``schema.table`` with ``df`` and return the stored table."""
    create_layers(spark, LAYOUT)
    name = LAYOUT.qualified(schema, table)
    write_table(df, name, LAYOUT.table_format)
    return read_table(spark, name)


def publish_gold(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    return publish(spark, df, LAYOUT.gold_schema, table)


# ------------------------------------------------------ DuckDB text

# Title case, then trim ASCII spaces (DuckDB has no initcap).
def _norm(c: str) -> str:
    return (
        f"trim(array_to_string(list_transform(string_split(lower({c}), ' '), "
        f"lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' '), ' ') AS {c}"
    )


_STRINGS = (
    "Parental_Involvement Access_to_Resources Extracurricular_Activities Motivation_Level "
    "Internet_Access Family_Income Teacher_Quality School_Type Peer_Influence "
    "Learning_Disabilities Parental_Education_Level Distance_from_Home Gender"
).split()
_ORDER = (
    "Hours_Studied Attendance Parental_Involvement Access_to_Resources "
    "Extracurricular_Activities Sleep_Hours Previous_Scores Motivation_Level Internet_Access "
    "Tutoring_Sessions Family_Income Teacher_Quality School_Type Peer_Influence "
    "Physical_Activity Learning_Disabilities Parental_Education_Level Distance_from_Home "
    "Gender Exam_Score"
).split()

SOURCE_COLUMNS_SQL = ", ".join(_ORDER)


def normalized_select_sql(source: str) -> str:
    """SELECT of the 20 columns with the 13 string columns normalized."""
    cols = ", ".join(_norm(c) if c in _STRINGS else c for c in _ORDER)
    return f"SELECT {cols} FROM {source}"


# Silver rules and derived features over a relation named bronze.
SILVER_FROM_BRONZE_SQL = """
SELECT *,
  CASE Motivation_Level WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 WHEN 'High' THEN 3 END AS motivation_score,
  CASE Parental_Involvement WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 WHEN 'High' THEN 3 END AS parental_involvement_score,
  CASE Family_Income WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 WHEN 'High' THEN 3 END AS family_income_score,
  CASE Teacher_Quality WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 WHEN 'High' THEN 3 END AS teacher_quality_score,
  CASE Peer_Influence WHEN 'Negative' THEN 1 WHEN 'Neutral' THEN 2 WHEN 'Positive' THEN 3 END AS peer_influence_score,
  CASE WHEN Internet_Access = 'Yes' THEN 1 ELSE 0 END AS internet_access_int,
  CASE WHEN Extracurricular_Activities = 'Yes' THEN 1 ELSE 0 END AS extracurricular_int,
  CASE WHEN Learning_Disabilities = 'Yes' THEN 1 ELSE 0 END AS learning_disabilities_int,
  CASE WHEN Hours_Studied <= 5 THEN '0-5' WHEN Hours_Studied <= 10 THEN '6-10'
       WHEN Hours_Studied <= 15 THEN '11-15' WHEN Hours_Studied <= 20 THEN '16-20' ELSE '21+' END AS hours_bucket,
  CASE WHEN Attendance < 50 THEN '<50' WHEN Attendance <= 75 THEN '50-75'
       WHEN Attendance <= 90 THEN '76-90' ELSE '>90' END AS attendance_bucket,
  CASE WHEN Sleep_Hours < 6 THEN 'Short' WHEN Sleep_Hours <= 8 THEN 'Optimal' ELSE 'Long' END AS sleep_bucket,
  (CASE WHEN Internet_Access = 'Yes' THEN 5 ELSE 0 END)
    + (CASE WHEN Extracurricular_Activities = 'Yes' THEN 2 ELSE 0 END)
    + coalesce(Tutoring_Sessions, 0)
    + (CASE Access_to_Resources WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 WHEN 'High' THEN 3 END) AS resource_index,
  CASE WHEN Hours_Studied > 0 THEN (Exam_Score - Previous_Scores)::DOUBLE / Hours_Studied END AS study_efficiency,
  ((Attendance < 60) OR (Previous_Scores < 50)) AND (CASE WHEN Learning_Disabilities = 'Yes' THEN 1 ELSE 0 END = 1) AS risk_flag
FROM bronze
WHERE Hours_Studied IS NOT NULL AND Attendance IS NOT NULL AND Exam_Score IS NOT NULL
  AND Parental_Involvement IN ('Low', 'Medium', 'High')
  AND Motivation_Level IN ('Low', 'Medium', 'High')
  AND Teacher_Quality IN ('Low', 'Medium', 'High')
  AND Family_Income IN ('Low', 'Medium', 'High')
  AND Peer_Influence IN ('Negative', 'Neutral', 'Positive')
  AND Gender IN ('Male', 'Female')
"""

# Silver rows from the typed records, as a WITH prefix defining bronze and silver.
SILVER_RECORDS_CTE_SQL = (
    "WITH bronze AS (" + normalized_select_sql("student_records") + "), "
    "silver AS (" + SILVER_FROM_BRONZE_SQL + ") "
)

# CSV binding of landed lines: fields split at commas outside quotes,
# enclosing quotes dropped, empty fields NULL, strict integers.
_FIELD = "NULLIF(CASE WHEN length(f[{i}]) >= 2 AND f[{i}] LIKE '\"%' AND f[{i}] LIKE '%\"' THEN substr(f[{i}], 2, length(f[{i}]) - 2) ELSE f[{i}] END, '')"
_INTS = {"Hours_Studied", "Attendance", "Sleep_Hours", "Previous_Scores", "Tutoring_Sessions", "Physical_Activity", "Exam_Score"}


def _bound(i: int, c: str) -> str:
    t = _FIELD.format(i=i + 1)
    if c in _INTS:
        return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END AS {c}"
    return f"{t} AS {c}"


SPLIT_LINES_SQL = (
    "SELECT file_path, line_no, landed_at, "
    "regexp_extract_all(',' || line, ',([^,\"]*(?:\"[^\"]*\"?[^,\"]*)*)', 1) AS f "
    "FROM csv_lines WHERE line_no <> 1 AND line <> ''"
)

BOUND_LINES_SQL = (
    "SELECT file_path, line_no, landed_at, "
    + ", ".join(_bound(i, c) for i, c in enumerate(_ORDER))
    + " FROM (" + SPLIT_LINES_SQL + ")"
)

# Silver rows from the landed lines, keeping file_path and landed_at.
SILVER_LINES_CTE_SQL = (
    "WITH bound AS (" + BOUND_LINES_SQL + "), "
    "bronze AS (SELECT file_path, landed_at, "
    + ", ".join(_norm(c) if c in _STRINGS else c for c in _ORDER)
    + " FROM bound), silver AS (" + SILVER_FROM_BRONZE_SQL + ") "
)
