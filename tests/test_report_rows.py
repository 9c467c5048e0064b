"""Reports over a few hand-made students, with every expected row written out."""

from __future__ import annotations

import datetime as dt

import pytest

from stratum.jobs import landing, quality_reports, stats_reports
from stratum.presets.students import SOURCE_COLUMNS, SOURCE_SCHEMA

# A made-up student who passes every rule: resource index 10, efficiency 1.0, not at risk.
STUDENT = dict(
    zip(
        SOURCE_COLUMNS,
        [10, 80, "Medium", "Medium", "Yes", 7, 60, "Medium", "Yes", 1]
        + ["Medium", "Medium", "Public", "Neutral", 3, "No", "College", "Near", "Female", 70],
        strict=True,
    )
)
DISABLED = {"Learning_Disabilities": "Yes"}
STUDENTS = [
    {},
    DISABLED | {"Attendance": 59, "Exam_Score": 62},
    # Without earlier scores neither the risk nor the efficiency is known.
    DISABLED | {"Attendance": 70, "Previous_Scores": None, "Exam_Score": 80},
    {"Hours_Studied": 21, "Attendance": 95, "Access_to_Resources": None, "Exam_Score": 81},
    {"Hours_Studied": 0, "Exam_Score": 50},
    # These three fail: two rules, a required field and a domain, and a missing domain value.
    {"Gender": "Xyz", "Motivation_Level": "Bad"},
    {"Gender": None, "Exam_Score": None},
    {"Gender": None},
]

ON_TIME = "landing/students/north/extract_2026-03-31_1.csv"
LATE = "landing/students/north/extract_2026-04-01_1.csv"
SOUTH = "landing/students/south/extract_2026-04-02_1.csv"
FILES = [
    (ON_TIME, dt.datetime(2026, 4, 2, 23), [{}, {"Exam_Score": 60}]),
    (LATE, dt.datetime(2026, 4, 4), [{"Exam_Score": 80}]),
    (SOUTH, dt.datetime(2026, 4, 2, 9), [{"Exam_Score": 90}, {"Gender": "Xyz"}]),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("reports")
    rows = [tuple((STUDENT | changes).values()) for changes in STUDENTS]
    spark.createDataFrame(rows, SOURCE_SCHEMA).write.parquet(f"{folder}/student_records.parquet")
    lines = []
    for path, landed_at, students in FILES:
        texts = [",".join(SOURCE_COLUMNS)]
        texts += [",".join(map(str, (STUDENT | changes).values())) for changes in students]
        lines += [(path, n, text, landed_at) for n, text in enumerate(texts, 1)]
    spark.createDataFrame(
        lines, "file_path string, line_no bigint, line string, landed_at timestamp"
    ).write.parquet(f"{folder}/csv_lines.parquet")
    return str(folder)


def rows(df, *columns) -> set[tuple]:
    got = [tuple(r) for r in df.select(*columns).collect()]
    assert len(set(got)) == len(got)
    return set(got)


def test_risk_rate_leaves_unknown_students_out(spark, data_dir):
    report = stats_reports.risk_rate_by_attendance_bucket(spark, data_dir)
    assert rows(report, "attendance_bucket", "n", "at_risk", "unknown", "risk_rate") == {
        ("50-75", 2, 1, 1, 1.0),
        ("76-90", 2, 0, 0, 0.0),
        (">90", 1, 0, 0, 0.0),
    }


def test_efficiency_averages_defined_values(spark, data_dir):
    report = stats_reports.efficiency_by_hours_bucket(spark, data_dir)
    assert rows(report, "hours_bucket", "avg_efficiency", "defined", "n") == {
        ("0-5", None, 0, 1),
        ("6-10", 0.6, 2, 3),
        ("21+", 1.0, 1, 1),
    }


def test_unknown_resource_index_is_a_group(spark, data_dir):
    report = stats_reports.exam_by_resource_index(spark, data_dir)
    assert rows(report, "resource_index", "avg_exam", "n") == {(10, 65.5, 4), (None, 81.0, 1)}


def test_each_bad_value_is_counted(spark, data_dir):
    report = quality_reports.domain_violations(spark, data_dir)
    assert rows(report, "column_name", "bad_value", "n") == {
        ("Motivation_Level", "Bad", 1),
        ("Gender", "Xyz", 1),
        ("Gender", None, 2),
    }


def test_rejects_name_the_first_rule_that_fails(spark, data_dir):
    report = quality_reports.silver_rejects(spark, data_dir)
    assert rows(report, "Gender", "Exam_Score", "reject_reason") == {
        ("Xyz", 70, "Motivation_Level"),
        (None, None, "missing_required"),
        (None, 70, "Gender"),
    }


def test_means_by_district_and_month(spark, data_dir):
    by_district = landing.exam_by_district(spark, data_dir)
    assert rows(by_district, "district", "avg_exam", "n") == {("north", 70.0, 3), ("south", 90.0, 1)}
    by_month = landing.monthly_extract_exam_means(spark, data_dir)
    assert rows(by_month, "extract_month", "avg_exam", "n") == {("2026-03", 65.0, 2), ("2026-04", 85.0, 2)}


def test_files_are_late_after_two_full_days(spark, data_dir):
    report = landing.late_file_report(spark, data_dir)
    assert rows(report, "file_path", "extract_date", "days_late", "data_lines") == {
        (LATE, dt.date(2026, 4, 1), 3, 1)
    }
