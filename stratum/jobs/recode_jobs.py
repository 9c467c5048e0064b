"""Jobs that correct aliases through the declarative recode rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.jobs.common import (
    LAYOUT,
    SILVER_RECORDS_CTE_SQL,
    bronze_records,
    publish,
    silver_records,
)
from stratum.jobs.quality_reports import REJECTS_TABLE
from stratum.operators.cleaning import recode_with_table
from stratum.operators.marts import mean_by
from stratum.operators.matching import suggest_rules
from stratum.operators.quality import reject_reason, rejects
from stratum.plans.layers import bronze, silver
from stratum.presets.students import (
    CODE_MAP_COLUMNS,
    DOMAINS,
    MEASURE,
    REQUIRED,
    SCHOOL_CODE_MAP_COLUMNS,
    SOURCE_COLUMNS,
    STUDENTS,
)
from stratum.sources.tables import read_parquet_table

RECOVERED_TABLE = "student_performance_recovered"


def all_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The general and the school recode rules together."""
    names = ("map_name", "source_value", "target_value")
    general, school = (read_parquet_table(spark, data_dir, t) for t in ("code_maps", "school_code_maps"))
    return general.select(*names).unionByName(school.select(*names))


def exam_by_recoded_school_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean exam score per school type, aliases counted with the type they stand for."""
    column = SCHOOL_CODE_MAP_COLUMNS[:1]
    rows = recode_with_table(silver_records(spark, data_dir), all_rules(spark, data_dir), column)
    return mean_by(rows, ("School_Type",), MEASURE)


def reprocess_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode the rows Silver rejected and add those that now pass to Silver.

    Silver, the recovered rows and the quarantine are each replaced as a whole, so
    a rerun, also after a stop, recovers nothing twice.  Quarantined rows stay as
    they came.  Returns the recovered rows with the reason they had been rejected for.
    """
    rows = bronze_records(spark, data_dir).select(*SOURCE_COLUMNS)
    rejected = rejects(rows, REQUIRED, DOMAINS).withColumn("_before", F.struct(*SOURCE_COLUMNS))
    recoded = recode_with_table(
        rejected, all_rules(spark, data_dir), CODE_MAP_COLUMNS + SCHOOL_CODE_MAP_COLUMNS
    ).withColumn("_still", reject_reason(REQUIRED, DOMAINS))
    recovered = publish(
        spark,
        recoded.where("_still IS NULL").select(*SOURCE_COLUMNS, "reject_reason"),
        LAYOUT.silver_schema,
        RECOVERED_TABLE,
    )
    valid = bronze_records(spark, data_dir).unionByName(bronze(recovered, STUDENTS))
    publish(spark, silver(valid, STUDENTS), LAYOUT.silver_schema, LAYOUT.silver_table)
    left = recoded.where("_still IS NOT NULL").select("_before.*", "reject_reason")
    publish(spark, left, LAYOUT.silver_schema, REJECTS_TABLE)
    return recovered


def suggested_code_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode rules for the values of all coded columns that have none yet."""
    return suggest_rules(
        bronze_records(spark, data_dir), all_rules(spark, data_dir), CODE_MAP_COLUMNS + SCHOOL_CODE_MAP_COLUMNS
    )


# ------------------------------------------------------ DuckDB text

MEAN_EXAM_BY_RECODED_SCHOOL_TYPE_SQL = SILVER_RECORDS_CTE_SQL + (
    ", entries AS (SELECT map_name, source_value, target_value FROM code_maps "
    "UNION ALL SELECT map_name, source_value, target_value FROM school_code_maps), "
    "rules AS (SELECT source_value, min(target_value) AS target FROM entries "
    "WHERE map_name = 'school_type' AND target_value IS NOT NULL "
    "GROUP BY source_value HAVING count(DISTINCT target_value) = 1) "
    "SELECT coalesce(target, School_Type) AS School_Type, avg(Exam_Score)::DOUBLE AS avg_exam, count(*) AS n "
    "FROM silver LEFT JOIN rules ON School_Type = source_value GROUP BY 1"
)
