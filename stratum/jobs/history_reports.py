"""Reports over landing time: what Gold showed each day, and drifting values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.jobs.common import SILVER_LINES_CTE_SQL, lines, silver_lines
from stratum.operators.history import means_as_of, utc, value_drift
from stratum.plans.layers import bronze_from_lines
from stratum.presets.students import AGGREGATES, MEASURE, SOURCE_COLUMNS, STUDENTS


def gold_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the five Gold aggregates showed after each landing day.

    Every full refresh overwrites them; this rebuilds their past for trends and audits.
    """
    landed = lines(spark, data_dir).select(F.to_date(utc("landed_at"))).distinct().collect()
    days = sorted(d for (d,) in landed if d is not None)
    rows = silver_lines(spark, data_dir, keep=("landed_at",)).withColumn(
        "landed_on", F.to_date(utc("landed_at"))
    )
    return means_as_of(rows, "landed_on", days, AGGREGATES, MEASURE)


def monthly_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the values of every column shift between landing months.

    A changed or broken delivery stands out by its drift and its new values.
    """
    bronze = bronze_from_lines(lines(spark, data_dir), STUDENTS, keep=("landed_at",))
    rows = bronze.withColumn("landed_month", F.date_format(utc("landed_at"), "yyyy-MM"))
    return value_drift(rows, "landed_month", SOURCE_COLUMNS)


# ------------------------------------------------------ DuckDB text

GOLD_AS_OF_EACH_LANDING_DAY_SQL = SILVER_LINES_CTE_SQL + (
    ", days AS (SELECT DISTINCT landed_at::DATE AS as_of FROM csv_lines), "
    "entries AS ("
    + " UNION ALL ".join(
        f"SELECT landed_at::DATE AS d, '{name}' AS table_name, {keys[0]} AS group_1, "
        f"{keys[1] if len(keys) > 1 else 'NULL'} AS group_2, Exam_Score FROM silver"
        for name, keys in AGGREGATES
    )
    + "), daily AS (SELECT d, table_name, group_1, group_2, sum(Exam_Score) AS s, count(*) AS c "
    "FROM entries GROUP BY ALL) "
    "SELECT as_of, table_name, group_1, group_2, (sum(s) / sum(c))::DOUBLE AS avg_exam, sum(c)::BIGINT AS n "
    "FROM days JOIN daily ON d <= as_of GROUP BY as_of, table_name, group_1, group_2"
)
MONTHLY_VALUE_DRIFT_SQL = SILVER_LINES_CTE_SQL + (
    ", entries AS ("
    + " UNION ALL ".join(
        f"SELECT strftime(landed_at, '%Y-%m') AS m, '{c}' AS column_name, {c}::VARCHAR AS v FROM bronze"
        for c in SOURCE_COLUMNS
    )
    + "), months AS (SELECT m, count(*) // 20 AS rows_m, lag(m) OVER (ORDER BY m) AS before, "
    "lag(count(*) // 20) OVER (ORDER BY m) AS rows_before FROM entries GROUP BY m), "
    "counts AS (SELECT m, column_name, v, count(*) AS c FROM entries GROUP BY ALL), "
    "now_then AS (SELECT t.m, t.before, t.rows_m, t.rows_before, column_name, v, "
    "sum(CASE WHEN c.m = t.m THEN c ELSE 0 END) AS c_now, sum(CASE WHEN c.m = t.m THEN 0 ELSE c END) AS c_then "
    "FROM counts c JOIN months t ON c.m = t.m OR c.m = t.before WHERE t.before IS NOT NULL GROUP BY ALL) "
    "SELECT column_name, m AS landed_month, before AS previous_month, rows_m::BIGINT AS row_count, "
    "sum(abs(c_now / rows_m - c_then / rows_before)) / 2 AS drift, "
    "count(*) FILTER (c_then = 0 AND v IS NOT NULL) AS new_values FROM now_then GROUP BY ALL"
)
