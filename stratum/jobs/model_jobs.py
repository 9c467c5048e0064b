"""Model jobs over Silver rows: score regression, low-score classifier, segments."""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.jobs.common import lines, publish_gold, silver_lines, silver_records
from stratum.operators.models import (
    area_under_roc,
    feature_columns,
    fit_classifier,
    fit_regression,
    grouped_least_squares,
    kmeans_fixed_point,
    linear_effects,
    with_features,
)
from stratum.plans.layers import bronze_from_lines, silver
from stratum.presets.students import CORR_FEATURES, MEASURE, STUDENTS
from stratum.session import artifact_location
from stratum.sources.landed import district

LOW_SCORE = 60
SEGMENT_INPUTS = ("Hours_Studied", "Attendance", "Previous_Scores", "Sleep_Hours")
SEGMENT_NAMES = ("z_hours", "z_attendance", "z_previous", "z_sleep")


def exam_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the exam score from Silver features; report held-out rmse and r2.

    Saves the fitted pipeline and writes the held-out predictions.  Nothing
    computed from the exam score (such as study efficiency) is a feature.
    """
    fit = fit_regression(silver_records(spark, data_dir), MEASURE, feature_columns())
    fit.model.write().overwrite().save(artifact_location(spark, "exam_score_model"))
    predictions = publish_gold(
        spark,
        fit.predictions.select(F.col("label").alias(MEASURE), F.col("prediction").alias("predicted_score")),
        "exam_score_predictions",
    )
    train_rows = fit.model.stages[-1].summary.numInstances
    fit.data.unpersist()
    squares = F.sum((F.col(MEASURE) - F.col("predicted_score")) ** 2)
    return predictions.agg(
        F.lit(train_rows).cast("bigint").alias("train_rows"),
        F.count("*").alias("test_rows"),
        F.sqrt(F.try_divide(squares, F.count("*"))).alias("rmse"),
        (1 - F.try_divide(squares, F.count("*") * F.var_pop(MEASURE))).alias("r2"),
    )


def low_score_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag students scoring below 60 from Silver features; report held-out AUC."""
    fit = fit_classifier(
        silver_records(spark, data_dir), F.col(MEASURE) < LOW_SCORE, feature_columns()
    )
    fit.model.write().overwrite().save(artifact_location(spark, "low_score_classifier"))
    auc = area_under_roc(fit.predictions)
    counts = fit.data.agg(
        F.count_if(~F.col("held_out")),
        F.count_if("held_out"),
        F.count_if(F.col("held_out") & (F.col("label") == 1)),
    ).first()
    fit.data.unpersist()
    return spark.createDataFrame(
        [(*counts, auc)], "train_rows bigint, test_rows bigint, positives bigint, auc double"
    )


def exam_score_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each factor goes with the exam score, the other factors held equal.

    Plain correlations mix the effects of factors that occur together.
    """
    return linear_effects(silver_records(spark, data_dir), CORR_FEATURES, MEASURE)


def score_landed_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the exam score of every landed student, also of those not examined yet.

    Learns from all typed records that pass the Silver rules, saves the model and
    scores with the saved one.  Landed rows need all that Silver requires but a score.
    """
    features = feature_columns()
    saved = artifact_location(spark, "landed_score_model")
    fit = fit_regression(silver_records(spark, data_dir), MEASURE, features, share=0.0)
    fit.model.write().overwrite().save(saved)
    fit.data.unpersist()
    spec = replace(STUDENTS, required=tuple(c for c in STUDENTS.required if c != MEASURE))
    keys = ("file_path", "line_no")
    landed = silver(bronze_from_lines(lines(spark, data_dir), spec, keep=keys), spec, keep=keys)
    scored = PipelineModel.load(saved).transform(with_features(landed, features))
    return scored.select(*keys, MEASURE, F.col("prediction").alias("predicted_exam"))


def student_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four segments of students around standardized centroids.

    Uses rows with previous score and sleep present; z-scores use the
    population standard deviation.  Writes each row's segment, and returns
    per segment its size and centroid (the mean z of its rows).
    """
    rows = silver_records(spark, data_dir).where(
        F.col("Previous_Scores").isNotNull() & F.col("Sleep_Hours").isNotNull()
    )
    assigned = kmeans_fixed_point(rows, SEGMENT_INPUTS, SEGMENT_NAMES)
    stored = publish_gold(spark, assigned, "student_segment_assignments")
    return stored.groupBy("segment").agg(
        F.count("*").alias("size"), *[F.avg(n).alias(n) for n in SEGMENT_NAMES]
    ).select(F.col("segment").cast("int"), "size", *SEGMENT_NAMES)


def exam_score_model_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """One exam-score model per school type and district, with held-out accuracy.

    Rows come from the landed lines (Silver rules applied); the district is
    the landing folder.  School types other than Public and Private are
    grouped as Other.
    """
    s = silver_lines(spark, data_dir, keep=("file_path",))
    s = s.withColumn("district", district("file_path")).withColumn(
        "school_type",
        F.when(F.col("School_Type").isin("Public", "Private"), F.col("School_Type")).otherwise("Other"),
    )
    # A compact feature set keeps each group's normal equations small.
    features = feature_columns(
        nullable=("Previous_Scores", "Tutoring_Sessions"),
        categories=(("Gender", ("Male",)),),
        squares=(),
    )
    return grouped_least_squares(s, ("school_type", "district"), MEASURE, features)

