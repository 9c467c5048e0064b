"""Stored tables across sessions: replaced, appended to and rebuilt by several processes."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
from pathlib import Path

from stratum.plans import refresh
from stratum.plans.layers import bronze_from_lines
from stratum.plans.refresh import (
    full_refresh,
    ingest_new_lines,
    merge_files,
    merged_means,
    withdraw_file,
)
from stratum.presets.students import SILVER_COLUMNS, Layout
from stratum.sources.tables import append_rows, table_folder, write_table
from stratum.streaming import flows

ROOT = Path(__file__).resolve().parents[1]
JOB = """
import sys
from stratum.jobs.gold_reports import agg_exam_by_gender
from stratum.jobs.refresh_jobs import incremental_bronze_by_file
from stratum.session import build_session
spark = build_session("local[2]", conf={
    "spark.ui.enabled": "false", "spark.sql.warehouse.dir": sys.argv[1],
    "spark.sql.shuffle.partitions": "2"})
print("ROWS", agg_exam_by_gender(spark, sys.argv[2]).count(),
      incremental_bronze_by_file(spark, sys.argv[2]).count() if sys.argv[3] == "all" else "")
"""


def start(warehouse: Path, data_dir: str, what: str) -> subprocess.Popen:
    return subprocess.Popen(
        [sys.executable, "-c", JOB, str(warehouse), data_dir, what],
        env=os.environ | {"PYTHONPATH": str(ROOT)},
        stdout=subprocess.PIPE,
        text=True,
    )


def rows(run: subprocess.Popen) -> list[str]:
    out = run.communicate(timeout=300)[0]
    assert run.returncode == 0
    return out[out.index("ROWS") :].split()[1:]


def test_sessions_share_a_warehouse(tmp_path, small_dir):
    first = rows(start(tmp_path, small_dir, "all"))
    assert rows(start(tmp_path, small_dir, "all")) == first
    together = [start(tmp_path, small_dir, "one") for _ in range(2)]
    assert [rows(run) for run in together] == [first[:1]] * 2


def test_a_table_can_replace_itself_after_a_broken_write(spark):
    spark.sql("CREATE SCHEMA IF NOT EXISTS versions")
    name = "spark_catalog.versions.numbers"
    # What a stopped run leaves behind: a folder without a finished table.
    spark.range(5).write.parquet(f"{table_folder(spark, name)}/stopped")
    write_table(spark.range(10), name)
    write_table(spark.table(name).where("id < 4"), name)
    assert spark.table(name).count() == 4


# Made-up extract lines: 20 fields with the values that Silver needs.
LINE = "10,80,High,High,No,7,{},Low,Yes,0,Low,Medium,Public,Positive,3,No,College,Near,Male,{}"


def landed(spark, files: dict[str, int]):
    day = dt.datetime(2026, 3, 1, 8)
    lines = [(path, n, LINE.format(60, 60 + n), day) for path, most in files.items() for n in range(2, most)]
    return spark.createDataFrame(lines, "file_path string, line_no bigint, line string, landed_at timestamp")


def test_files_of_one_day_merge_once_each(spark):
    spark.sql("CREATE SCHEMA IF NOT EXISTS merges")
    table = "spark_catalog.merges.by_hours"
    first, second = landed(spark, {"a.csv": 5}), landed(spark, {"b.csv": 4})
    for lines in (first, second, first.union(second)):
        state = merge_files(spark, lines, table, ("hours_bucket",))
    assert [r["n"] for r in merged_means(state, ("hours_bucket",)).collect()] == [5]


def test_lines_that_come_later_are_loaded_alone(spark):
    spark.sql("CREATE SCHEMA IF NOT EXISTS merges")
    table = "spark_catalog.merges.lines"
    ingest_new_lines(spark, landed(spark, {"a.csv": 5}), table)
    stored = ingest_new_lines(spark, landed(spark, {"a.csv": 8}), table)
    assert sorted(r["line_no"] for r in stored.collect()) == [2, 3, 4, 5, 6, 7]


def test_only_files_stored_in_part_are_compared_line_by_line(spark, monkeypatch):
    spark.sql("CREATE SCHEMA IF NOT EXISTS merges")
    table, plans = "spark_catalog.merges.compared", []
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, -1)  # as if the tables were large

    def append(df, *others):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        append_rows(df, *others)

    monkeypatch.setattr(refresh, "append_rows", append)
    try:
        for files in ({"a.csv": 5}, {"a.csv": 5, "b.csv": 4}, {"a.csv": 7, "b.csv": 4, "c.csv": 3}):
            stored = ingest_new_lines(spark, landed(spark, files), table)
    finally:
        spark.conf.set(threshold, before)
    assert ["SortMergeJoin" in plan for plan in plans] == [False, False, True]
    found = sorted((r["file_path"], r["line_no"]) for r in stored.collect())
    assert found == [*(("a.csv", n) for n in range(2, 7)), ("b.csv", 2), ("b.csv", 3), ("c.csv", 2)]


def test_lines_are_parsed_once_to_leave_out_redeliveries(spark, monkeypatch):
    layout = Layout(bronze_schema="once_bronze", silver_schema="once_silver", gold_schema="once_gold")
    parsed = []

    def parse(*args, **options):
        parsed.append(args)
        return bronze_from_lines(*args, **options)

    monkeypatch.setattr(refresh, "bronze_from_lines", parse)
    # b.csv repeats the first rows of a.csv.
    found = refresh.refresh_without_redeliveries(spark, landed(spark, {"a.csv": 7, "b.csv": 5}), layout)
    assert [tuple(r) for r in found.collect()] == [("b.csv", "a.csv", 3)]
    assert len(parsed) == 1
    assert spark.table(layout.bronze).count() == spark.table(layout.silver).count() == 5
    withdraw_file(spark, "a.csv", layout)
    assert spark.table(layout.bronze).isEmpty()


def test_a_withdrawn_file_leaves_equal_rows_of_others(spark):
    layout = Layout(bronze_schema="back_bronze", silver_schema="back_silver", gold_schema="back_gold")
    # Both files hold the same three rows; b.csv has two more.
    full_refresh(spark, landed(spark, {"a.csv": 5, "b.csv": 7}), layout)
    for file, left in (("never.csv", 8), ("a.csv", 5), ("a.csv", 5)):
        gold = withdraw_file(spark, file, layout)
        assert spark.table(layout.bronze).count() == spark.table(layout.silver).count() == left
        assert gold["fact_student_performance"].count() == left
        assert [r["n"] for r in gold["agg_exam_by_gender"].collect()] == [left]
    # Exam scores 62 to 66 remain.
    assert gold["agg_exam_by_gender"].first()["avg_exam"] == 64.0


def test_streams_append_to_the_tables_of_batch_jobs(spark, tmp_path):
    layout = Layout(bronze_schema="mix_bronze", silver_schema="mix_silver", gold_schema="mix_gold")
    full_refresh(spark, landed(spark, {"a.csv": 5}), layout)
    landing = str(tmp_path / "landing")
    sinks = {layout.bronze: flows.bronze_stream, layout.silver: flows.silver_stream}

    def stream():
        for name, build in sinks.items():
            rows = build(flows.read_landed_lines(spark, landing), keep=("file_path",))
            flows.run_to_end(flows.start_append(rows, name, str(tmp_path / name)))
        return [sorted(r["Exam_Score"] for r in flows.streamed_rows(spark, name).collect()) for name in sinks]

    landed(spark, {"b.csv": 7}).coalesce(1).write.parquet(landing)
    both = sorted([62, 63, 64] + [62, 63, 64, 65, 66])
    assert stream() == stream() == [both, both]
    landed(spark, {"c.csv": 3}).coalesce(1).write.mode("append").parquet(landing)
    assert stream() == [sorted([*both, 62])] * 2
    assert spark.table(layout.silver).columns == list(SILVER_COLUMNS)
    withdraw_file(spark, "b.csv", layout)
    left = [sorted(r["Exam_Score"] for r in spark.table(name).collect()) for name in sinks]
    assert left == [[62, 62, 63, 64]] * 2
