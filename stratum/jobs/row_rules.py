"""Row-level jobs: each output row is one input row with rules applied.

These are narrow transforms (no shuffle), one projection or filter each.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stratum.jobs.common import (
    LAYOUT,
    SOURCE_COLUMNS_SQL,
    bronze_records,
    normalized_select_sql,
    publish,
    records,
)
from stratum.operators.cleaning import code_map_conflicts, normalize_columns, recode_with_table, stamp
from stratum.operators.features import (
    binary_flags,
    buckets,
    level_scores as derive_level_scores,
    resource_index as derive_resource_index,
    risk_flag as derive_risk_flag,
    study_efficiency as derive_study_efficiency,
)
from stratum.operators.quality import drop_empty, require, restrict
from stratum.presets.students import (
    ATTENDANCE_BUCKET,
    CODE_MAP_COLUMNS,
    HOURS_BUCKET,
    INDICATORS,
    LEVEL_ORDINALS,
    PEER_ORDINAL,
    PROCESSING_COLUMN,
    REQUIRED,
    DOMAINS,
    RISK_ALL_OF,
    RISK_ANY_OF,
    SLEEP_BUCKET,
    SOURCE_COLUMNS,
    STRING_COLUMNS,
    STUDENTS,
)
from stratum.sources.tables import read_parquet_table

RULE_PROBLEMS_TABLE = "code_map_problems"


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 13 string columns normalized in place; integers unchanged."""
    return normalize_columns(records(spark, data_dir), STRING_COLUMNS)


def canonicalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows: normalized and mapped through the fixed dictionaries."""
    return bronze_records(spark, data_dir).select(*SOURCE_COLUMNS)


def recode_with_code_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows recoded through the declarative code_maps rule table."""
    rules = read_parquet_table(spark, data_dir, "code_maps")
    # Entries that are repeated, conflicting, unusable or padded, for whoever keeps
    # the rules; recoding ignores the unusable ones.
    publish(spark, code_map_conflicts(rules), LAYOUT.bronze_schema, RULE_PROBLEMS_TABLE)
    bronze = bronze_records(spark, data_dir).select(*SOURCE_COLUMNS)
    return recode_with_table(bronze, rules, CODE_MAP_COLUMNS)


def level_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal 1..3 scores of the four Low/Medium/High columns of Bronze rows."""
    df = derive_level_scores(bronze_records(spark, data_dir), LEVEL_ORDINALS)
    return df.select(*[o.source for o in LEVEL_ORDINALS], *[o.target for o in LEVEL_ORDINALS])


def peer_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """peer_influence_score (Negative 1, Neutral 2, Positive 3) of Bronze rows."""
    df = derive_level_scores(bronze_records(spark, data_dir), (PEER_ORDINAL,))
    return df.select(PEER_ORDINAL.source, PEER_ORDINAL.target)


def binary_flag_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 flags of the three Yes/No columns of Bronze rows."""
    df = binary_flags(bronze_records(spark, data_dir), INDICATORS)
    return df.select(*[i.source for i in INDICATORS], *[i.target for i in INDICATORS])


def _bucket_job(spark: SparkSession, data_dir: str, b) -> DataFrame:
    return buckets(records(spark, data_dir), (b,)).select(b.source, b.target)


def hours_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Study hours and their bucket, for every input row."""
    return _bucket_job(spark, data_dir, HOURS_BUCKET)


def attendance_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attendance and its bucket, for every input row."""
    return _bucket_job(spark, data_dir, ATTENDANCE_BUCKET)


def sleep_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sleep hours and their bucket (NULL sleep is Long), for every input row."""
    return _bucket_job(spark, data_dir, SLEEP_BUCKET)


def resource_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resource index of each Bronze row, NULL when access is not scored."""
    df = binary_flags(bronze_records(spark, data_dir), INDICATORS)
    df = derive_resource_index(df, STUDENTS)
    return df.select(
        "Internet_Access", "Extracurricular_Activities", "Tutoring_Sessions",
        "Access_to_Resources", "resource_index",
    )


def study_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score gain over the previous exam per study hour, for every input row."""
    df = derive_study_efficiency(records(spark, data_dir))
    return df.select("Exam_Score", "Previous_Scores", "Hours_Studied", "study_efficiency")


def risk_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """At-risk flag of each Bronze row, in SQL three-valued logic."""
    df = binary_flags(bronze_records(spark, data_dir), INDICATORS)
    df = derive_risk_flag(df, RISK_ANY_OF, RISK_ALL_OF)
    return df.select("Attendance", "Previous_Scores", "Learning_Disabilities", "risk_flag")


def audit_timestamp(
    spark: SparkSession, data_dir: str, name: str = PROCESSING_COLUMN, at: dt.datetime | None = None
) -> DataFrame:
    """Every input row plus one run-time instant in a named audit column."""
    return stamp(records(spark, data_dir), name, at)


def drop_empty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input rows with at least one non-NULL column."""
    return drop_empty(records(spark, data_dir))


def require_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input rows whose required fields are all present."""
    return require(records(spark, data_dir), REQUIRED)


def domain_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input rows (not normalized) whose six validated columns are in domain."""
    return restrict(records(spark, data_dir), DOMAINS)


# ------------------------------------------------------ DuckDB text

_BRONZE = "WITH bronze AS (" + normalized_select_sql("student_records") + ") "
_FLAG = "CASE WHEN {c} = 'Yes' THEN 1 ELSE 0 END"
_LEVEL = "CASE {c} WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 WHEN 'High' THEN 3 END"

NORMALIZED_RECORDS_SQL = normalized_select_sql("student_records")
CANONICAL_RECORDS_SQL = NORMALIZED_RECORDS_SQL
LEVEL_SCORES_SQL = _BRONZE + (
    "SELECT Motivation_Level, Parental_Involvement, Family_Income, Teacher_Quality, "
    + ", ".join(
        _LEVEL.format(c=c) + f" AS {t}"
        for c, t in (
            ("Motivation_Level", "motivation_score"),
            ("Parental_Involvement", "parental_involvement_score"),
            ("Family_Income", "family_income_score"),
            ("Teacher_Quality", "teacher_quality_score"),
        )
    )
    + " FROM bronze"
)
PEER_SCORE_SQL = _BRONZE + (
    "SELECT Peer_Influence, CASE Peer_Influence WHEN 'Negative' THEN 1 WHEN 'Neutral' THEN 2 "
    "WHEN 'Positive' THEN 3 END AS peer_influence_score FROM bronze"
)
BINARY_FLAGS_SQL = _BRONZE + (
    "SELECT Internet_Access, Extracurricular_Activities, Learning_Disabilities, "
    + _FLAG.format(c="Internet_Access") + " AS internet_access_int, "
    + _FLAG.format(c="Extracurricular_Activities") + " AS extracurricular_int, "
    + _FLAG.format(c="Learning_Disabilities") + " AS learning_disabilities_int FROM bronze"
)
HOURS_BUCKET_SQL = (
    "SELECT Hours_Studied, CASE WHEN Hours_Studied <= 5 THEN '0-5' WHEN Hours_Studied <= 10 THEN '6-10' "
    "WHEN Hours_Studied <= 15 THEN '11-15' WHEN Hours_Studied <= 20 THEN '16-20' ELSE '21+' END AS hours_bucket "
    "FROM student_records"
)
ATTENDANCE_BUCKET_SQL = (
    "SELECT Attendance, CASE WHEN Attendance < 50 THEN '<50' WHEN Attendance <= 75 THEN '50-75' "
    "WHEN Attendance <= 90 THEN '76-90' ELSE '>90' END AS attendance_bucket FROM student_records"
)
SLEEP_BUCKET_SQL = (
    "SELECT Sleep_Hours, CASE WHEN Sleep_Hours < 6 THEN 'Short' WHEN Sleep_Hours <= 8 THEN 'Optimal' "
    "ELSE 'Long' END AS sleep_bucket FROM student_records"
)
RESOURCE_INDEX_SQL = _BRONZE + (
    "SELECT Internet_Access, Extracurricular_Activities, Tutoring_Sessions, Access_to_Resources, "
    "5 * (" + _FLAG.format(c="Internet_Access") + ") + 2 * (" + _FLAG.format(c="Extracurricular_Activities")
    + ") + coalesce(Tutoring_Sessions, 0) + (" + _LEVEL.format(c="Access_to_Resources")
    + ") AS resource_index FROM bronze"
)
STUDY_EFFICIENCY_SQL = (
    "SELECT Exam_Score, Previous_Scores, Hours_Studied, CASE WHEN Hours_Studied > 0 THEN "
    "(Exam_Score - Previous_Scores)::DOUBLE / Hours_Studied END AS study_efficiency FROM student_records"
)
RISK_FLAG_SQL = _BRONZE + (
    "SELECT Attendance, Previous_Scores, Learning_Disabilities, "
    "((Attendance < 60) OR (Previous_Scores < 50)) AND (" + _FLAG.format(c="Learning_Disabilities")
    + " = 1) AS risk_flag FROM bronze"
)
NON_EMPTY_RECORDS_SQL = (
    f"SELECT {SOURCE_COLUMNS_SQL} FROM student_records WHERE NOT ("
    + " AND ".join(f"{c} IS NULL" for c in SOURCE_COLUMNS)
    + ")"
)
RECORDS_WITH_REQUIRED_SQL = (
    f"SELECT {SOURCE_COLUMNS_SQL} FROM student_records "
    "WHERE Hours_Studied IS NOT NULL AND Attendance IS NOT NULL AND Exam_Score IS NOT NULL"
)
RECORDS_IN_DOMAIN_SQL = (
    f"SELECT {SOURCE_COLUMNS_SQL} FROM student_records WHERE "
    "Parental_Involvement IN ('Low', 'Medium', 'High') AND Motivation_Level IN ('Low', 'Medium', 'High') "
    "AND Teacher_Quality IN ('Low', 'Medium', 'High') AND Family_Income IN ('Low', 'Medium', 'High') "
    "AND Peer_Influence IN ('Negative', 'Neutral', 'Positive') AND Gender IN ('Male', 'Female')"
)

# code_maps recoding: exact match per column map; NULL targets ignored and
# sources with several distinct targets left unchanged.
_RULES = (
    "rules AS (SELECT map_name, source_value, min(target_value) AS target_value FROM code_maps "
    "WHERE target_value IS NOT NULL GROUP BY map_name, source_value "
    "HAVING count(DISTINCT target_value) = 1)"
)
_MAP_OF = dict(
    Internet_Access="yes_no", Extracurricular_Activities="yes_no", Learning_Disabilities="yes_no",
    Parental_Involvement="level", Motivation_Level="level", Family_Income="level",
    Teacher_Quality="level", Access_to_Resources="level", Peer_Influence="peer", Gender="gender",
)


def _recoded(c: str) -> str:
    if c not in _MAP_OF:
        return f"b.{c}"
    return (
        f"coalesce((SELECT r.target_value FROM rules r WHERE r.map_name = '{_MAP_OF[c]}' "
        f"AND r.source_value = b.{c}), b.{c}) AS {c}"
    )


RECODED_WITH_CODE_MAPS_SQL = (
    "WITH bronze AS (" + normalized_select_sql("student_records") + "), " + _RULES + " "
    "SELECT " + ", ".join(_recoded(c) for c in SOURCE_COLUMNS) + " FROM bronze b"
)

