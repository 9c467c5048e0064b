"""Physical-plan checks and the laws of the persisted, sampled and learned outputs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratum.jobs import gold_reports, model_jobs, quality_reports, refresh_jobs, stats_reports
from stratum.jobs.common import LAYOUT, bronze_records, silver_records
from stratum.operators.marts import correlate, mean_by
from stratum.plans.layers import silver
from stratum.presets.students import CORR_FEATURES, MEASURE, SOURCE_COLUMNS, STUDENTS


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(df) -> list[dict]:
    """Metadata (pushed filters, read schema) of every file scan in the physical plan."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    out = []
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        md = leaf.metadata()
        if md.contains("ReadSchema"):
            out.append({k: md.get(k).get() for k in ("PushedFilters", "ReadSchema") if md.contains(k)})
    return out


def test_silver_over_stored_bronze_is_narrow_and_pushed_down(spark, small_dir):
    refresh_jobs.silver_refine(spark, small_dir)
    stored_bronze = spark.table(LAYOUT.bronze)
    df = silver(stored_bronze, STUDENTS)
    plan = plan_text(df)
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    [scan] = scans(df)
    assert "IsNotNull(Hours_Studied)" in scan["PushedFilters"]
    assert "In(Gender, [Female,Male])" in scan["PushedFilters"]


def test_gold_aggregate_reads_only_its_columns(spark, small_dir):
    refresh_jobs.silver_refine(spark, small_dir)
    [scan] = scans(mean_by(spark.table(LAYOUT.silver), ("Gender",), MEASURE))
    assert scan["ReadSchema"] in (
        "struct<Gender:string,Exam_Score:int>", "struct<Exam_Score:int,Gender:string>"
    )


def test_correlations_scan_once(spark, small_dir):
    refresh_jobs.silver_refine(spark, small_dir)
    plan = plan_text(correlate(spark.table(LAYOUT.silver), CORR_FEATURES, MEASURE))
    assert plan.count("FileScan parquet") == 1


def test_rejects_and_silver_partition_bronze(spark, odd_dir):
    bronze_rows = bronze_records(spark, odd_dir).count()
    silver_rows = silver_records(spark, odd_dir).count()
    rejected = quality_reports.silver_rejects(spark, odd_dir).count()
    assert silver_rows + rejected == bronze_rows


def test_gold_consistency_holds(spark, odd_dir):
    rows = refresh_jobs.gold_consistency_check(spark, odd_dir).collect()
    assert len(rows) == 5 and all(r["consistent"] for r in rows)


def test_overwrite_twice_equals_once(spark, small_dir):
    first = sorted(map(tuple, refresh_jobs.table_overwrite(spark, small_dir).collect()), key=repr)
    second = sorted(map(tuple, refresh_jobs.table_overwrite(spark, small_dir).collect()), key=repr)
    assert first == second and len(first) == bronze_records(spark, small_dir).count()


def test_incremental_rerun_adds_nothing(spark, odd_dir):
    first = refresh_jobs.incremental_bronze_by_file(spark, odd_dir).count()
    again = refresh_jobs.incremental_bronze_by_file(spark, odd_dir).count()
    lines = spark.read.parquet(f"{odd_dir}/csv_lines.parquet")
    assert first == again == lines.where((F.col("line_no") != 1) & (F.col("line") != "")).count()


def test_batch_merge_rerun_changes_nothing(spark, small_dir):
    a = sorted(map(tuple, refresh_jobs.gold_merge_by_batch(spark, small_dir).collect()))
    b = sorted(map(tuple, refresh_jobs.gold_merge_by_batch(spark, small_dir).collect()))
    assert a == b


def test_preview_rows_come_from_silver(spark, small_dir):
    got = refresh_jobs.preview(spark, small_dir).collect()
    assert len(got) == 10 and list(got[0].asDict()) == list(SOURCE_COLUMNS)


# ------------------------------------------------------------ sketches


def test_approx_quantiles_within_one_percent_of_rank(spark, odd_dir):
    s = silver_records(spark, odd_dir)
    approx = {r["hours_bucket"]: r for r in stats_reports.approx_exam_quantiles(spark, odd_dir).collect()}
    for bucket, r in approx.items():
        scores = sorted(x[0] for x in s.where(F.col("hours_bucket") == bucket).select(MEASURE).collect())
        n = len(scores)
        assert r["n"] == n and r["p10"] <= r["median"] <= r["p90"]
        for name, q in (("p10", 0.1), ("median", 0.5), ("p90", 0.9)):
            v = r[name]
            lo = sum(1 for x in scores if x < v) + 1
            hi = sum(1 for x in scores if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_approx_distinct_within_five_percent(spark, odd_dir):
    r = stats_reports.approx_distinct_profiles(spark, odd_dir).first()
    exact = silver_records(spark, odd_dir).select(*SOURCE_COLUMNS).distinct().count()
    assert abs(r["distinct_profiles"] - exact) <= 0.05 * exact
    assert r["silver_rows"] == silver_records(spark, odd_dir).count()


def test_sample_by_gender_bounds_and_repeatability(spark, odd_dir):
    s = silver_records(spark, odd_dir)
    sizes = {r["Gender"]: r["count"] for r in s.groupBy("Gender").count().collect()}
    a = stats_reports.sample_by_gender(spark, odd_dir)
    got = {r["Gender"]: r["count"] for r in a.groupBy("Gender").count().collect()}
    for g, n in sizes.items():
        f = 0.1
        slack = 4 * math.sqrt(f * (1 - f) * n) + 1
        assert f * n - slack <= got.get(g, 0) <= f * n + slack
    b = stats_reports.sample_by_gender(spark, odd_dir)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


# -------------------------------------------------------------- models


def test_exam_score_model_accuracy(spark, medium_dir):
    r = model_jobs.exam_score_model(spark, medium_dir).first()
    assert r["train_rows"] + r["test_rows"] == silver_records(spark, medium_dir).count()
    assert r["r2"] >= 0.45 and r["rmse"] <= 3.2


def test_low_score_classifier_auc(spark, medium_dir):
    r = model_jobs.low_score_classifier(spark, medium_dir).first()
    assert r["auc"] >= 0.85 and 0 < r["positives"] < r["test_rows"]


def test_segments_are_a_fixed_point(spark, small_dir):
    summary = {r["segment"]: r for r in model_jobs.student_segments(spark, small_dir).collect()}
    names = model_jobs.SEGMENT_NAMES
    centers = np.array([[summary[k][n] for n in names] for k in sorted(summary)])
    assigned = spark.table(LAYOUT.gold("student_segment_assignments")).select(*names, "segment").toPandas()
    x = assigned[list(names)].to_numpy()
    d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), assigned["segment"].to_numpy()]
    assert np.all(own <= d.min(axis=1) + 1e-9)
    for k in summary:
        rows = x[assigned["segment"].to_numpy() == k]
        assert summary[k]["size"] == len(rows) > 0
        assert np.allclose(rows.mean(axis=0), centers[k], atol=1e-6)
    used = silver_records(spark, small_dir).where(
        F.col("Previous_Scores").isNotNull() & F.col("Sleep_Hours").isNotNull()
    ).count()
    assert sum(r["size"] for r in summary.values()) == used


def test_per_school_models_cover_groups(spark, small_dir):
    rows = model_jobs.exam_score_model_by_school(spark, small_dir).collect()
    assert rows and all(r["train_rows"] > 0 for r in rows)
    fitted = [r for r in rows if r["rmse"] is not None and not math.isnan(r["rmse"])]
    assert fitted and all(r["rmse"] >= 0 for r in fitted)


def test_overall_mean_matches_gender_split(spark, small_dir):
    total = gold_reports.overall_exam_mean(spark, small_dir).first()
    parts = gold_reports.agg_exam_by_gender(spark, small_dir).collect()
    assert total["n"] == sum(p["n"] for p in parts)
    assert total["avg_exam"] == pytest.approx(sum(p["avg_exam"] * p["n"] for p in parts) / total["n"])


def test_layer_columns_in_order(spark, small_dir):
    from stratum.jobs import landing
    from stratum.presets.students import BRONZE_COLUMNS, FACT_COLUMNS, SILVER_COLUMNS

    assert tuple(refresh_jobs.silver_refine(spark, small_dir).columns) == SILVER_COLUMNS
    assert tuple(landing.bronze_ingest(spark, small_dir).columns) == BRONZE_COLUMNS
    assert tuple(gold_reports.fact_projection(spark, small_dir).columns) == FACT_COLUMNS
    assert len(SILVER_COLUMNS) == 36 and len(FACT_COLUMNS) == 32
