"""Each job against DuckDB SQL stating the same rows, on clean and odd tables."""

from __future__ import annotations

import pytest

from stratum.jobs import export_jobs as ex
from stratum.jobs import gold_reports as g
from stratum.jobs import refresh_jobs as rf
from stratum.jobs import history_reports as hr
from stratum.jobs import landing as ld
from stratum.jobs import quality_reports as qr
from stratum.jobs import recode_jobs as rc
from stratum.jobs import row_rules as rr
from stratum.jobs import stats_reports as st
from tests.oracle import assert_same, duck

PAIRS = [
    (g.agg_exam_by_gender, g.MEAN_EXAM_BY_GENDER_SQL),
    (g.agg_exam_by_hours_bucket, g.MEAN_EXAM_BY_HOURS_BUCKET_SQL),
    (g.agg_exam_by_attendance_bucket, g.MEAN_EXAM_BY_ATTENDANCE_BUCKET_SQL),
    (g.agg_exam_by_motivation, g.MEAN_EXAM_BY_MOTIVATION_SQL),
    (g.agg_exam_school_vs_income, g.MEAN_EXAM_BY_SCHOOL_AND_INCOME_SQL),
    (g.overall_exam_mean, g.OVERALL_MEAN_EXAM_SQL),
    (g.pearson_corr, g.CORR_HOURS_WITH_EXAM_SQL),
    (g.corr_with_exam, g.CORR_WITH_EXAM_NULL_AS_ZERO_SQL),
    (g.corr_with_exam_pairwise, g.CORR_WITH_EXAM_PAIRWISE_SQL),
    (st.corr_matrix, st.CORR_MATRIX_SQL),
    (st.agg_exam_cube, st.MEAN_EXAM_CUBE_SQL),
    (st.exam_score_histogram, st.EXAM_SCORE_HISTOGRAM_SQL),
    (st.exam_quantiles_by_hours_bucket, st.EXACT_EXAM_QUANTILES_SQL),
    (st.risk_rate_by_attendance_bucket, st.RISK_RATE_BY_ATTENDANCE_SQL),
    (st.efficiency_by_hours_bucket, st.EFFICIENCY_BY_HOURS_SQL),
    (st.exam_by_resource_index, st.MEAN_EXAM_BY_RESOURCE_INDEX_SQL),
    (st.corr_by_gender, st.CORR_BY_GENDER_SQL),
    (ld.layer_row_funnel, ld.LAYER_ROW_FUNNEL_SQL),
    (ld.exam_by_district, ld.MEAN_EXAM_BY_DISTRICT_SQL),
    (ld.monthly_extract_exam_means, ld.MEAN_EXAM_BY_EXTRACT_MONTH_SQL),
    (ld.late_file_report, ld.LATE_FILES_SQL),
    (ld.csv_parse_errors, ld.CSV_PARSE_ERRORS_SQL),
    (ld.landed_file_report, ld.LANDED_FILE_REPORT_SQL),
    (ld.header_check, ld.HEADER_CHECK_SQL),
    (ld.silver_rejects_by_file, ld.REJECTS_PER_FILE_AND_RULE_SQL),
    (ld.csv_scan, ld.BOUND_CSV_LINES_SQL),
    (ld.table_shape, ld.BRONZE_ROW_AND_COLUMN_COUNT_SQL),
    (hr.gold_daily_history, hr.GOLD_AS_OF_EACH_LANDING_DAY_SQL),
    (hr.monthly_value_drift, hr.MONTHLY_VALUE_DRIFT_SQL),
    (rc.exam_by_recoded_school_type, rc.MEAN_EXAM_BY_RECODED_SCHOOL_TYPE_SQL),
    (rr.normalize_text, rr.NORMALIZED_RECORDS_SQL),
    (rr.canonicalize, rr.CANONICAL_RECORDS_SQL),
    (rr.recode_with_code_maps, rr.RECODED_WITH_CODE_MAPS_SQL),
    (rr.level_scores, rr.LEVEL_SCORES_SQL),
    (rr.peer_score, rr.PEER_SCORE_SQL),
    (rr.binary_flag_columns, rr.BINARY_FLAGS_SQL),
    (rr.hours_bucket, rr.HOURS_BUCKET_SQL),
    (rr.attendance_bucket, rr.ATTENDANCE_BUCKET_SQL),
    (rr.sleep_bucket, rr.SLEEP_BUCKET_SQL),
    (rr.resource_index, rr.RESOURCE_INDEX_SQL),
    (rr.study_efficiency, rr.STUDY_EFFICIENCY_SQL),
    (rr.risk_flag, rr.RISK_FLAG_SQL),
    (rr.drop_empty_rows, rr.NON_EMPTY_RECORDS_SQL),
    (rr.require_not_null, rr.RECORDS_WITH_REQUIRED_SQL),
    (rr.domain_filter, rr.RECORDS_IN_DOMAIN_SQL),
    (qr.silver_rejects, qr.SILVER_REJECTS_SQL),
    (qr.domain_violations, qr.DOMAIN_VIOLATION_COUNTS_SQL),
    (qr.column_profile, qr.COLUMN_PROFILE_SQL),
    (qr.duplicate_records, qr.DUPLICATE_RECORDS_SQL),
    (qr.code_map_conflicts, qr.CODE_MAP_CONFLICTS_SQL),
    (rf.gold_build, rf.GOLD_TABLE_ROW_COUNTS_SQL),
    (rf.gold_consistency_check, rf.GOLD_CONSISTENCY_SQL),
    (rf.full_refresh_run, rf.FULL_REFRESH_COUNTS_SQL),
    (rf.table_overwrite, rf.NORMALIZED_RECORDS_TABLE_SQL),
    (rf.incremental_bronze_by_file, rf.INCREMENTAL_BRONZE_SQL),
    (rf.gold_merge_by_batch, rf.MERGED_MEAN_EXAM_BY_HOURS_BUCKET_SQL),
    (rf.withdraw_landed_file, rf.MEANS_WITHOUT_WITHDRAWN_FILE_SQL),
    (ex.export_plan, ex.EXPORT_PLAN_SQL),
    (ex.export_requests_replay, ex.SERVED_ROWS_AFTER_REPLAY_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, small_dir, odd_dir, job, sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_same(job(spark, data_dir), duck(data_dir), sql)


# Jobs whose output carries run-time stamps: compared without those columns.
STAMPED = [
    (rf.silver_refine, "SILVER", ("ingestion_date", "processing_ts")),
    (g.fact_projection, "FACT", ("processing_ts",)),
    (ld.bronze_ingest, "BRONZE_LINES", ("ingestion_date",)),
    (rr.audit_timestamp, "RECORDS", ("processing_ts",)),
]


def _stamped_sql(kind: str) -> str:
    from stratum.jobs.common import (
        BOUND_LINES_SQL,
        SILVER_RECORDS_CTE_SQL,
        SOURCE_COLUMNS_SQL,
        normalized_select_sql,
    )
    from stratum.presets.students import FACT_COLUMNS, SILVER_COLUMNS

    if kind == "SILVER":
        cols = [c for c in SILVER_COLUMNS if c not in ("ingestion_date", "processing_ts")]
        return SILVER_RECORDS_CTE_SQL + f"SELECT {', '.join(cols)} FROM silver"
    if kind == "FACT":
        cols = [c for c in FACT_COLUMNS if c != "processing_ts"]
        return SILVER_RECORDS_CTE_SQL + f"SELECT {', '.join(cols)} FROM silver"
    if kind == "BRONZE_LINES":
        return normalized_select_sql("(" + BOUND_LINES_SQL + ")")
    return f"SELECT {SOURCE_COLUMNS_SQL} FROM student_records"


@pytest.mark.parametrize("job,kind,stamps", STAMPED, ids=[j.__name__ for j, _, _ in STAMPED])
def test_stamped_job_matches_sql(spark, odd_dir, job, kind, stamps):
    df = job(spark, odd_dir)
    for c in stamps:
        assert df.select(c).distinct().count() == 1
    assert_same(df.drop(*stamps), duck(odd_dir), _stamped_sql(kind))
