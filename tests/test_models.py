"""Models and effects against plain numpy over the same rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratum.jobs import model_jobs, recode_jobs
from stratum.jobs.quality_reports import silver_rejects
from stratum.operators.models import grouped_least_squares, kmeans_fixed_point, linear_effects


def test_effects_equal_least_squares_and_skip_dependent_features(spark):
    # Made-up numbers; c is constant and d = a + b.
    rng = np.random.default_rng(3)
    a, b = rng.integers(0, 9, 60), rng.integers(0, 9, 60)
    y = 3 * a - 2 * b + rng.integers(0, 5, 60)
    rows = [(int(p), int(q), 7, int(p + q), int(r)) for p, q, r in zip(a, b, y)]
    df = spark.createDataFrame([*rows, (None, 1, 7, 1, 1)], "a int, b int, c int, d int, y int")
    got = {r["term"]: r for r in linear_effects(df, ("a", "b", "c", "d"), "y").collect()}
    x = np.column_stack([np.ones(60), a, b])
    beta, squares = np.linalg.lstsq(x, y, rcond=None)[:2]
    errors = np.sqrt(squares[0] / 57 * np.diag(np.linalg.inv(x.T @ x)))
    assert [got[t]["coefficient"] for t in ("intercept", "a", "b")] == pytest.approx(list(beta))
    assert [got[t]["std_error"] for t in ("intercept", "a", "b")] == pytest.approx(list(errors))
    assert got["a"]["std_coefficient"] == pytest.approx(beta[1] * a.std() / y.std())
    assert got["c"]["coefficient"] is None and got["d"]["std_error"] is None
    assert {r["rows_used"] for r in got.values()} == {60}


def test_effects_of_no_rows_are_null(spark):
    got = linear_effects(spark.createDataFrame([], "a int, y int"), ("a",), "y").collect()
    assert [tuple(r) for r in got] == [("intercept", None, None, None, 0), ("a", None, None, None, 0)]


def test_group_models_report_their_held_out_error(spark):
    df = spark.range(4000).select(
        (F.col("id") % 2).alias("g"), (F.col("id") % 97).cast("int").alias("x"), F.col("id").alias("noise")
    ).withColumn("y", F.col("x") * (F.col("g") + 1) + F.col("noise") % 5)
    df = df.unionByName(spark.createDataFrame([(9, 1, 1, 1)], "g bigint, x int, noise bigint, y bigint"))
    got = {r["g"]: r for r in grouped_least_squares(df, ("g",), "y", [("f", F.col("x").cast("double"))]).collect()}
    assert sum(r["train_rows"] + r["test_rows"] for r in got.values()) == 4001
    for g in (0, 1):
        assert got[g]["rmse"] == pytest.approx(2**0.5, rel=0.1) and got[g]["r2"] > 0.99
    assert got[9]["rmse"] is None


def test_segments_are_a_fixed_point(spark):
    df = spark.range(900).select((F.col("id") % 31).cast("int").alias("p"), (F.col("id") % 47).cast("int").alias("q"))
    rows = kmeans_fixed_point(df, ("p", "q"), ("zp", "zq")).toPandas()
    centers = rows.groupby("segment")[["zp", "zq"]].mean()
    assert len(centers) == 4
    far = ((rows[["zp", "zq"]].values[:, None] - centers.values[None]) ** 2).sum(-1)
    own = far[np.arange(len(rows)), rows["segment"]]
    assert (own <= far.min(axis=1) + 1e-9).all()


def test_landed_scores_cover_students_without_a_score(spark, medium_dir):
    rows = model_jobs.score_landed_students(spark, medium_dir)
    r = rows.agg(
        F.avg(F.abs(F.col("Exam_Score") - F.col("predicted_exam"))).alias("error"),
        F.count_if(F.col("predicted_exam").isNull() | F.isnan("predicted_exam")).alias("undefined"),
        F.count_if(F.col("Exam_Score").isNull()).alias("unscored"),
    ).first()
    assert r["error"] <= 2.3 and r["undefined"] == 0 and r["unscored"] > 0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_recovered_and_quarantined_rows_are_the_rejects(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rejected = silver_rejects(spark, data_dir).count()
    for _ in range(2):
        recovered = recode_jobs.reprocess_rejects(spark, data_dir)
        assert recovered.where("reject_reason = 'missing_required'").count() == 0
        left = spark.table("spark_catalog.silver.student_performance_rejects").count()
        assert 0 < recovered.count() == rejected - left
        stored = spark.table("spark_catalog.silver.student_performance_silver").count()
        assert stored == recode_jobs.silver_records(spark, data_dir).count() + recovered.count()
