"""Data-quality reports: rejects, domain violations, profiles, duplicates, rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratum.jobs.common import (
    LAYOUT,
    SOURCE_COLUMNS_SQL,
    bronze_records,
    normalized_select_sql,
    publish,
    records,
)
from stratum.operators.cleaning import code_map_conflicts as rule_conflicts
from stratum.operators.marts import column_profile as profile, duplicates
from stratum.operators.quality import domain_violations as violations, rejects
from stratum.presets.students import DOMAINS, REQUIRED, SOURCE_COLUMNS
from stratum.sources.tables import read_parquet_table

REJECTS_TABLE = "student_performance_rejects"


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the Bronze rows Silver drops, with the first rule each fails.

    Written to the Silver schema next to the Silver table; rejects plus
    Silver rows are exactly the Bronze rows.
    """
    bronze = bronze_records(spark, data_dir).select(*SOURCE_COLUMNS)
    df = rejects(bronze, REQUIRED, DOMAINS)
    return publish(spark, df, LAYOUT.silver_schema, REJECTS_TABLE)


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per validated column, each normalized value outside its domain and its count."""
    return violations(bronze_records(spark, data_dir), DOMAINS)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, exact distinct values, minimum and maximum of every input column."""
    return profile(records(spark, data_dir), SOURCE_COLUMNS)


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input rows that occur more than once, with their number of copies."""
    return duplicates(records(spark, data_dir), SOURCE_COLUMNS)


def code_map_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated, conflicting, unusable or padded entries of the recode rules."""
    return rule_conflicts(read_parquet_table(spark, data_dir, "code_maps"))


# ------------------------------------------------------ DuckDB text

# The first Silver rule a normalized row fails, as DuckDB text.
REJECT_REASON_SQL = (
    "CASE WHEN Hours_Studied IS NULL OR Attendance IS NULL OR Exam_Score IS NULL THEN 'missing_required' "
    "WHEN Parental_Involvement IS NULL OR Parental_Involvement NOT IN ('Low', 'Medium', 'High') THEN 'Parental_Involvement' "
    "WHEN Motivation_Level IS NULL OR Motivation_Level NOT IN ('Low', 'Medium', 'High') THEN 'Motivation_Level' "
    "WHEN Teacher_Quality IS NULL OR Teacher_Quality NOT IN ('Low', 'Medium', 'High') THEN 'Teacher_Quality' "
    "WHEN Family_Income IS NULL OR Family_Income NOT IN ('Low', 'Medium', 'High') THEN 'Family_Income' "
    "WHEN Peer_Influence IS NULL OR Peer_Influence NOT IN ('Negative', 'Neutral', 'Positive') THEN 'Peer_Influence' "
    "WHEN Gender IS NULL OR Gender NOT IN ('Male', 'Female') THEN 'Gender' END"
)
SILVER_REJECTS_SQL = (
    "WITH bronze AS (" + normalized_select_sql("student_records") + ") "
    f"SELECT * FROM (SELECT {SOURCE_COLUMNS_SQL}, {REJECT_REASON_SQL} AS reject_reason FROM bronze) "
    "WHERE reject_reason IS NOT NULL"
)
_VIOL = [
    ("Parental_Involvement", "('Low', 'Medium', 'High')"),
    ("Motivation_Level", "('Low', 'Medium', 'High')"),
    ("Teacher_Quality", "('Low', 'Medium', 'High')"),
    ("Family_Income", "('Low', 'Medium', 'High')"),
    ("Peer_Influence", "('Negative', 'Neutral', 'Positive')"),
    ("Gender", "('Male', 'Female')"),
]
DOMAIN_VIOLATION_COUNTS_SQL = (
    "WITH bronze AS (" + normalized_select_sql("student_records") + ") "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS bad_value, count(*) AS n FROM bronze "
        f"WHERE {c} IS NULL OR {c} NOT IN {allowed} GROUP BY {c}"
        for c, allowed in _VIOL
    )
)
COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS null_count, count(DISTINCT {c}) AS distinct_count, "
    f"CAST(min({c}) AS VARCHAR) AS min_value, CAST(max({c}) AS VARCHAR) AS max_value FROM student_records"
    for c in SOURCE_COLUMNS
)
DUPLICATE_RECORDS_SQL = (
    f"SELECT {SOURCE_COLUMNS_SQL}, count(*) AS copies FROM student_records "
    f"GROUP BY ALL HAVING count(*) > 1"
)
CODE_MAP_CONFLICTS_SQL = (
    "SELECT map_name, source_value, count(*) AS entries, count(DISTINCT target_value) AS distinct_targets, "
    "bool_or(target_value IS NULL) AS has_null_target, "
    "coalesce(source_value <> regexp_replace(source_value, '^\\s+|\\s+$', '', 'g'), false) AS padded "
    "FROM code_maps GROUP BY map_name, source_value "
    "HAVING count(*) > 1 OR bool_or(target_value IS NULL) OR "
    "coalesce(source_value <> regexp_replace(source_value, '^\\s+|\\s+$', '', 'g'), false)"
)
