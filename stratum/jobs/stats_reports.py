"""Statistical reports over Silver rows: cubes, distributions, correlations, sketches."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from stratum.jobs.common import SILVER_RECORDS_CTE_SQL, silver_records
from stratum.operators.intervals import mean_intervals
from stratum.operators.marts import (
    approx_distinct,
    approx_quantiles,
    correlate,
    corr_matrix as pairwise_corr_matrix,
    cube_means,
    defined_mean_by,
    exact_quantiles,
    histogram,
    mean_by,
    risk_rate,
    sample_stratified,
)
from stratum.operators.release import coarsened
from stratum.presets.students import AGGREGATES, CORR_FEATURES, MEASURE, SOURCE_COLUMNS

QUANTILES = (("p10", 0.1), ("median", 0.5), ("p90", 0.9))
CUBE_KEYS = ("Gender", "hours_bucket", "attendance_bucket")


def agg_exam_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and count over every subset of gender, hours and attendance buckets."""
    return cube_means(silver_records(spark, data_dir), CUBE_KEYS, MEASURE)


def exam_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many Silver students got each exam score, by gender."""
    return histogram(silver_records(spark, data_dir), ("Gender", MEASURE))


def exam_quantiles_by_hours_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 10th, 50th and 90th percentile exam score per study-hours bucket."""
    return exact_quantiles(silver_records(spark, data_dir), "hours_bucket", MEASURE, QUANTILES)


def approx_exam_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles per hours bucket from mergeable sketches."""
    return approx_quantiles(silver_records(spark, data_dir), "hours_bucket", MEASURE, QUANTILES)


def risk_rate_by_attendance_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of at-risk students per attendance bucket, undetermined counted apart."""
    return risk_rate(silver_records(spark, data_dir), "attendance_bucket")


def efficiency_by_hours_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean defined study efficiency per hours bucket."""
    return defined_mean_by(
        silver_records(spark, data_dir), "hours_bucket", "study_efficiency", "avg_efficiency"
    )


def exam_by_resource_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean exam score and count per resource index value, NULL included."""
    return mean_by(silver_records(spark, data_dir), ("resource_index",), MEASURE)


def corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete correlations among the eleven features and the exam score."""
    return pairwise_corr_matrix(silver_records(spark, data_dir), CORR_FEATURES + (MEASURE,))


def corr_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of study hours and attendance with exam score, per gender."""
    # With NULLs counted as 0 every row of the group takes part, so the
    # pair count of each feature is the group's row count: one scan, no join.
    corr = correlate(
        silver_records(spark, data_dir), ("Hours_Studied", "Attendance"), MEASURE,
        nulls="zero", keys=("Gender",), with_pairs=True,
    )
    return corr.withColumnRenamed("pairs", "n")


def approx_distinct_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct 20-column profiles among Silver rows."""
    return approx_distinct(silver_records(spark, data_dir), SOURCE_COLUMNS, rsd=0.01)


def sample_by_gender(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A stratified Bernoulli sample of about one in ten Silver rows per gender."""
    s = silver_records(spark, data_dir).select(*SOURCE_COLUMNS)
    return sample_stratified(s, "Gender", fraction, seed)


def exam_mean_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The means of the five Gold aggregates with 95% confidence intervals."""
    return mean_intervals(silver_records(spark, data_dir), AGGREGATES, MEASURE)


# What others may know about a student.
IDENTIFYING = (
    "Gender",
    "School_Type",
    "Family_Income",
    "Parental_Education_Level",
    "Distance_from_Home",
    "Learning_Disabilities",
    "Previous_Scores",
)


def anonymous_release(spark: SparkSession, data_dir: str, least: int = 10) -> DataFrame:
    """Student rows for research, in which every student looks like nine others or more."""
    rows = silver_records(spark, data_dir).select(*IDENTIFYING, "Hours_Studied", "Attendance", "Exam_Score")
    return coarsened(rows, IDENTIFYING, least)


# ------------------------------------------------------ DuckDB text

MEAN_EXAM_CUBE_SQL = (
    SILVER_RECORDS_CTE_SQL
    + "SELECT concat_ws(',', CASE WHEN grouping(Gender) = 0 THEN 'Gender' END, "
    "CASE WHEN grouping(hours_bucket) = 0 THEN 'hours_bucket' END, "
    "CASE WHEN grouping(attendance_bucket) = 0 THEN 'attendance_bucket' END) AS grouped_by, "
    "Gender, hours_bucket, attendance_bucket, avg(Exam_Score)::DOUBLE AS avg_exam, count(*) AS n "
    "FROM silver GROUP BY CUBE (Gender, hours_bucket, attendance_bucket)"
)
EXAM_SCORE_HISTOGRAM_SQL = (
    SILVER_RECORDS_CTE_SQL + "SELECT Gender, Exam_Score, count(*) AS n FROM silver GROUP BY Gender, Exam_Score"
)
EXACT_EXAM_QUANTILES_SQL = (
    SILVER_RECORDS_CTE_SQL
    + ", h AS (SELECT hours_bucket, Exam_Score, count(*) AS c FROM silver GROUP BY 1, 2), "
    "w AS (SELECT *, sum(c) OVER (PARTITION BY hours_bucket ORDER BY Exam_Score) AS cum, "
    "sum(c) OVER (PARTITION BY hours_bucket) AS n FROM h) "
    "SELECT hours_bucket, CAST(min(Exam_Score) FILTER (WHERE cum * 10 >= n) AS INTEGER) AS p10, "
    "CAST(min(Exam_Score) FILTER (WHERE cum * 2 >= n) AS INTEGER) AS median, "
    "CAST(min(Exam_Score) FILTER (WHERE cum * 10 >= n * 9) AS INTEGER) AS p90, "
    "CAST(max(n) AS BIGINT) AS n FROM w GROUP BY hours_bucket"
)
RISK_RATE_BY_ATTENDANCE_SQL = (
    SILVER_RECORDS_CTE_SQL
    + "SELECT attendance_bucket, count(*) AS n, count(*) FILTER (WHERE risk_flag) AS at_risk, "
    "count(*) FILTER (WHERE risk_flag IS NULL) AS unknown, "
    "CASE WHEN count(*) > count(*) FILTER (WHERE risk_flag IS NULL) THEN "
    "(count(*) FILTER (WHERE risk_flag))::DOUBLE / (count(*) - count(*) FILTER (WHERE risk_flag IS NULL)) END "
    "AS risk_rate FROM silver GROUP BY attendance_bucket"
)
EFFICIENCY_BY_HOURS_SQL = (
    SILVER_RECORDS_CTE_SQL
    + "SELECT hours_bucket, avg(study_efficiency) AS avg_efficiency, count(study_efficiency) AS defined, "
    "count(*) AS n FROM silver GROUP BY hours_bucket"
)
MEAN_EXAM_BY_RESOURCE_INDEX_SQL = (
    SILVER_RECORDS_CTE_SQL
    + "SELECT resource_index, avg(Exam_Score)::DOUBLE AS avg_exam, count(*) AS n FROM silver GROUP BY resource_index"
)
CORR_MATRIX_SQL = SILVER_RECORDS_CTE_SQL + " UNION ALL ".join(
    f"SELECT '{a}' AS var_a, '{b}' AS var_b, coalesce(corr({a}, {b}), 'NaN'::DOUBLE) AS corr, "
    f"count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS pairs FROM silver"
    for a, b in combinations(CORR_FEATURES + (MEASURE,), 2)
)
CORR_BY_GENDER_SQL = SILVER_RECORDS_CTE_SQL + " UNION ALL ".join(
    f"SELECT Gender, '{f}' AS feature, coalesce(corr(coalesce({f}, 0), coalesce(Exam_Score, 0)), 'NaN'::DOUBLE) AS corr, "
    f"count(*) AS n FROM silver GROUP BY Gender"
    for f in ("Hours_Studied", "Attendance")
)
