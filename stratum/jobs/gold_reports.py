"""Gold report jobs over Silver rows derived from the student records.

Each Gold table job builds Silver lazily from the typed records (one scan,
no shuffle), aggregates it with partial + final hash aggregation and
overwrites its Gold table.  The aggregates have only a handful of groups, so
the shuffle carries a few rows per partition whatever the input size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratum.jobs.common import SILVER_RECORDS_CTE_SQL, publish_gold, silver_records
from stratum.operators.marts import correlate, mean_by
from stratum.plans.layers import fact
from stratum.presets.students import CORR_FEATURES, FACT_TABLE, MEASURE


def _mean_table(spark: SparkSession, data_dir: str, keys: tuple[str, ...], table: str) -> DataFrame:
    df = mean_by(silver_records(spark, data_dir), keys, MEASURE)
    return publish_gold(spark, df, table)


def agg_exam_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean exam score and student count by gender (Gold table)."""
    return _mean_table(spark, data_dir, ("Gender",), "agg_exam_by_gender")


def agg_exam_by_hours_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean exam score and student count by study-hours bucket (Gold table)."""
    return _mean_table(spark, data_dir, ("hours_bucket",), "agg_exam_by_hours_bucket")


def agg_exam_by_attendance_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean exam score and student count by attendance bucket (Gold table)."""
    return _mean_table(spark, data_dir, ("attendance_bucket",), "agg_exam_by_attendance_bucket")


def agg_exam_by_motivation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean exam score and student count by motivation level (Gold table)."""
    return _mean_table(spark, data_dir, ("Motivation_Level",), "agg_exam_by_motivation")


def agg_exam_school_vs_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean exam score and count per (school type, family income), long form.

    School type is not validated, so its junk values and NULL form groups.
    """
    return _mean_table(
        spark, data_dir, ("School_Type", "Family_Income"), "agg_exam_school_vs_income"
    )


def fact_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Gold fact table: every Silver row in the 32-column fact order.

    Leaves out ingestion_date and the three 0/1 flags; overwrites
    fact_student_performance.
    """
    return publish_gold(spark, fact(silver_records(spark, data_dir)), FACT_TABLE)


def overall_exam_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's headline figure: mean exam score over all Silver rows."""
    return mean_by(silver_records(spark, data_dir), (), MEASURE)


def corr_with_exam(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of eleven Silver features with the exam score (Gold table).

    NULL inputs count as 0, so every Silver row takes part; one scan.
    """
    df = correlate(silver_records(spark, data_dir), CORR_FEATURES, MEASURE, nulls="zero")
    return publish_gold(spark, df, "corr_with_exam")


def pearson_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of study hours with exam score, NULL inputs counted as 0."""
    return correlate(silver_records(spark, data_dir), ("Hours_Studied",), MEASURE, nulls="zero")


def corr_with_exam_pairwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of the eleven features with exam score, skipping NULL features."""
    return correlate(
        silver_records(spark, data_dir), CORR_FEATURES, MEASURE, nulls="pairwise", with_pairs=True
    )


# ------------------------------------------------------ DuckDB text

MEAN_EXAM_BY_GENDER_SQL = (
    SILVER_RECORDS_CTE_SQL
    + "SELECT Gender, avg(Exam_Score)::DOUBLE AS avg_exam, count(*) AS n FROM silver GROUP BY Gender"
)
MEAN_EXAM_BY_HOURS_BUCKET_SQL = (
    SILVER_RECORDS_CTE_SQL
    + "SELECT hours_bucket, avg(Exam_Score)::DOUBLE AS avg_exam, count(*) AS n FROM silver GROUP BY hours_bucket"
)
MEAN_EXAM_BY_ATTENDANCE_BUCKET_SQL = (
    SILVER_RECORDS_CTE_SQL
    + "SELECT attendance_bucket, avg(Exam_Score)::DOUBLE AS avg_exam, count(*) AS n FROM silver GROUP BY attendance_bucket"
)
MEAN_EXAM_BY_MOTIVATION_SQL = (
    SILVER_RECORDS_CTE_SQL
    + "SELECT Motivation_Level, avg(Exam_Score)::DOUBLE AS avg_exam, count(*) AS n FROM silver GROUP BY Motivation_Level"
)
MEAN_EXAM_BY_SCHOOL_AND_INCOME_SQL = (
    SILVER_RECORDS_CTE_SQL
    + "SELECT School_Type, Family_Income, avg(Exam_Score)::DOUBLE AS avg_exam, count(*) AS n "
    "FROM silver GROUP BY School_Type, Family_Income"
)
OVERALL_MEAN_EXAM_SQL = (
    SILVER_RECORDS_CTE_SQL + "SELECT avg(Exam_Score)::DOUBLE AS avg_exam, count(*) AS n FROM silver"
)

def _corr_zero_sql(features) -> str:
    parts = [
        f"SELECT '{f}' AS feature, coalesce(corr(coalesce({f}, 0), coalesce(Exam_Score, 0)), 'NaN'::DOUBLE) AS corr FROM silver"
        for f in features
    ]
    return SILVER_RECORDS_CTE_SQL + " UNION ALL ".join(parts)


CORR_WITH_EXAM_NULL_AS_ZERO_SQL = _corr_zero_sql(CORR_FEATURES)
CORR_HOURS_WITH_EXAM_SQL = _corr_zero_sql(("Hours_Studied",))
CORR_WITH_EXAM_PAIRWISE_SQL = SILVER_RECORDS_CTE_SQL + " UNION ALL ".join(
    f"SELECT '{f}' AS feature, coalesce(corr({f}, Exam_Score), 'NaN'::DOUBLE) AS corr, "
    f"count({f}) AS pairs FROM silver"
    for f in CORR_FEATURES
)
