"""Models over Silver rows: score regression, low-score classifier, segments.

Features are built with Spark expressions (imputation by 0 plus a missing
indicator, one-hot flags for known categories), so the model input stays
JVM-side.  The global models use Spark MLlib, whose linear solvers reduce
the data to sufficient statistics in one distributed pass.  Per-group models
do the same with a grouped aggregation: each group's normal equations are
summed map-side, and only those small sums are solved.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from math import sqrt

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.functions.columns import indicator, ordinal
from stratum.presets.students import LEVEL_SCORES

# Numeric inputs that may be NULL in Silver: imputed by 0 with an indicator.
NULLABLE_NUMERIC = ("Previous_Scores", "Tutoring_Sessions", "Sleep_Hours", "Physical_Activity")
# Numeric inputs that Silver guarantees.
PRESENT_NUMERIC = (
    "Hours_Studied",
    "Attendance",
    "motivation_score",
    "parental_involvement_score",
    "family_income_score",
    "teacher_quality_score",
    "peer_influence_score",
    "internet_access_int",
    "extracurricular_int",
    "learning_disabilities_int",
)
# Inputs that also enter squared (their effect flattens at the extremes).
SQUARED = ("Hours_Studied", "Attendance", "Tutoring_Sessions")
# Known categories turned into 0/1 flags; any other value sets none.
CATEGORY_FLAGS = (
    ("Gender", ("Male",)),
    ("School_Type", ("Public",)),
    ("Parental_Education_Level", ("High School", "College", "Postgraduate")),
    ("Distance_from_Home", ("Near", "Moderate", "Far")),
)


def feature_columns(
    present: Sequence[str] = PRESENT_NUMERIC,
    nullable: Sequence[str] = NULLABLE_NUMERIC,
    categories: Sequence[tuple[str, Sequence[str]]] = CATEGORY_FLAGS,
    access: bool = True,
    squares: Sequence[str] = SQUARED,
) -> list[tuple[str, Column]]:
    """(name, expression) pairs of numeric model features."""
    out: list[tuple[str, Column]] = [(c, F.col(c).cast("double")) for c in present]
    for c in squares:
        v = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        out.append((f"f_{c}_sq", v * v))
    for c in nullable:
        out.append((f"f_{c}", F.coalesce(F.col(c).cast("double"), F.lit(0.0))))
        out.append((f"f_{c}_missing", F.col(c).isNull().cast("double")))
    if access:
        score = ordinal("Access_to_Resources", LEVEL_SCORES)
        out.append(("f_access", F.coalesce(score.cast("double"), F.lit(0.0))))
        out.append(("f_access_missing", score.isNull().cast("double")))
    for c, values in categories:
        for v in values:
            out.append((f"f_{c}_{v}".replace(" ", "_"), indicator(c, v).cast("double")))
    return out


def held_out(columns: Sequence[str], share: float, seed: int) -> Column:
    """Whether a row is kept from training, by a hash of its values.

    Repeated rows fall on the same side, and a recomputed partition splits alike.
    """
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(10_000)) < int(share * 10_000)


@dataclass
class FitResult:
    """A fitted model with the rows it was fitted and tried on.

    ``data`` (features, label, held_out) is kept on disk for the solver's passes;
    call ``data.unpersist()`` when done with ``predictions``, the held-out rows.
    """

    model: PipelineModel
    data: DataFrame
    predictions: DataFrame


def _fit(solver, df: DataFrame, label: Column, features, share: float, seed: int) -> FitResult:
    names = [n for n, _ in features]
    assembler = VectorAssembler(inputCols=names, outputCol="features")
    rows = df.select(*[e.alias(n) for n, e in features], label.cast("double").alias("label"))
    rows = rows.withColumn("held_out", held_out(["label", *names], share, seed))
    data = assembler.transform(rows).select("features", "label", "held_out")
    data = data.persist(StorageLevel.DISK_ONLY)
    fitted = solver.fit(data.where("not held_out"))
    return FitResult(PipelineModel([assembler, fitted]), data, fitted.transform(data.where("held_out")))


def with_features(df: DataFrame, features: list[tuple[str, Column]]) -> DataFrame:
    """Add the feature columns a fitted model reads."""
    return df.withColumns(dict(features))


def fit_regression(
    df: DataFrame, label: str, features: list[tuple[str, Column]], share: float = 0.2, seed: int = 7
) -> FitResult:
    """Least-squares regression with MLlib; ``share`` of the rows is held out."""
    return _fit(LinearRegression(solver="normal", regParam=1e-6), df, F.col(label), features, share, seed)


def fit_classifier(
    df: DataFrame, label: Column, features: list[tuple[str, Column]], share: float = 0.2, seed: int = 7
) -> FitResult:
    """Logistic regression with MLlib; ``share`` of the rows is held out."""
    return _fit(LogisticRegression(maxIter=100, regParam=1e-4), df, label, features, share, seed)


def area_under_roc(predictions: DataFrame) -> float:
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(predictions)


# ------------------------------------------------ per-group least squares


def grouped_least_squares(
    df: DataFrame,
    keys: Sequence[str],
    label: str,
    features: list[tuple[str, Column]],
    ridge: float = 1e-6,
    share: float = 0.2,
    seed: int = 7,
) -> DataFrame:
    """One least-squares model per group, with held-out rmse and r2 per group.

    The products of every two columns are summed per group and side of the
    split in one aggregation.  The training sums give the coefficients, and
    with these the held-out sums give the error, so rows are read once and a
    group with a large share of them costs no more than its partial sums.
    Error figures are NULL for a group without training or held-out rows.
    """
    names = ["_one", *[n for n, _ in features], "_y"]
    size = len(names)
    upper = np.triu_indices(size)
    data = df.select(
        *keys,
        F.lit(1.0).alias("_one"),
        *[expr.alias(n) for n, expr in features],
        F.col(label).cast("double").alias("_y"),
    ).withColumn("_held_out", held_out(names, share, seed))
    sums = [F.sum(F.col(names[i]) * F.col(names[j])) for i, j in zip(*upper)]
    moments = data.groupBy(*keys, "_held_out").agg(F.array(*sums).alias("_sums"))

    schema = T.StructType(
        [moments.schema[k] for k in keys]
        + [T.StructField(n, T.LongType()) for n in ("train_rows", "test_rows")]
        + [T.StructField(n, T.DoubleType()) for n in ("rmse", "r2")]
    )

    def solve(sides: pd.DataFrame) -> pd.DataFrame:
        products = {False: np.zeros((size, size)), True: np.zeros((size, size))}
        for side, sums in zip(sides["_held_out"], sides["_sums"]):
            full = products[bool(side)]
            full[upper] = sums
            full.T[upper] = sums
        train, test = products[False], products[True]
        rmse = r2 = None
        if train[0, 0] and test[0, 0]:
            normal = train[:-1, :-1] + ridge * np.eye(size - 1)
            weights = np.append(np.linalg.lstsq(normal, train[:-1, -1], rcond=None)[0], -1.0)
            squares = max(float(weights @ test @ weights), 0.0)
            spread = test[-1, -1] - test[0, -1] ** 2 / test[0, 0]
            rmse = sqrt(squares / test[0, 0])
            r2 = 1.0 - squares / spread if spread > 0 else None
        found = {k: [sides[k].iloc[0]] for k in keys}
        found |= {"train_rows": [int(train[0, 0])], "test_rows": [int(test[0, 0])], "rmse": [rmse], "r2": [r2]}
        return pd.DataFrame(found)

    return moments.groupBy(*keys).applyInPandas(solve, schema=schema)


# ------------------------------------------------ effects of each factor


def linear_effects(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Least-squares effect of each integer feature with the others held equal.

    Rows with a NULL are left out.  One aggregation sums the products of every
    two columns exactly; the small system is then solved in fractions, so a
    feature that is constant or a combination of earlier ones is recognized
    exactly and left out of the fit.  What is left out or undefined is NULL.
    """
    columns = [*features, label]
    values = [F.lit(1).cast("bigint"), *[F.col(c).cast("bigint") for c in columns]]
    size = len(values)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = (
        df.dropna(subset=columns)
        .agg(*[F.sum((values[i] * values[j]).cast("decimal(20,0)")).alias(f"s{i}_{j}") for i, j in pairs])
        .first()
    )
    m = [[Fraction(0)] * size for _ in range(size)]
    for (i, j), total in zip(pairs, sums):
        m[i][j] = m[j][i] = Fraction(int(total or 0))
    rows = int(m[0][0])
    spread = [rows * m[i][i] - m[0][i] ** 2 for i in range(size)]

    fitted = []
    for k in range(size - 1):
        pivot = m[k][k]
        if pivot == 0:  # nothing left that earlier terms do not explain
            continue
        fitted.append(k)
        m[k] = [v / pivot for v in m[k]]
        for i in range(size):
            if i != k:
                factor = m[i][k]
                m[i] = [v - factor * w for v, w in zip(m[i], m[k])]
                m[i][k] = -factor / pivot
        m[k][k] = 1 / pivot

    spare = rows - len(fitted)
    out = []
    for k, term in enumerate(["intercept", *features]):
        effect = error = scaled = None
        if k in fitted:
            effect = float(m[k][-1])
            error = sqrt(m[-1][-1] / spare * m[k][k]) if spare > 0 else None
            scaled = effect * sqrt(spread[k] / spread[-1]) if k and spread[-1] else None
        out.append((term, effect, error, scaled, rows))
    return df.sparkSession.createDataFrame(
        out, "term string, coefficient double, std_error double, std_coefficient double, rows_used bigint"
    )


# --------------------------------------------------------------- k-means


def _nearest(columns: Sequence[str], centers: np.ndarray) -> Column:
    """Index of the nearest center (squared Euclidean), first one on ties."""
    dists = []
    for k, center in enumerate(centers):
        d = sum(((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(columns, center)), F.lit(0.0))
        dists.append(F.struct(d.alias("d"), F.lit(k).alias("k")))
    return F.least(*dists)["k"] if len(dists) > 1 else F.lit(0)


def kmeans_fixed_point(
    df: DataFrame, columns: Sequence[str], names: Sequence[str], k: int = 4, seed: int = 11
) -> DataFrame:
    """Segments at an exact fixed point of k-means over standardized integers.

    ``names`` are the standardized columns, z = (x - mean) / population sd.
    MLlib gives the first centers.  Rounds then go on until the sizes and integer
    sums of the segments repeat, so rounding cannot keep them going, every row is
    nearest to its own center and each center is the mean of its rows.  Rounds
    read the distinct value combinations with their row counts, not all rows.
    Returns the rows with ``names`` and ``segment``.
    """
    stats = df.agg(*[F.avg(c) for c in columns], *[F.stddev_pop(c) for c in columns]).first()
    if stats[0] is None:
        return df.withColumns({n: F.lit(None).cast("double") for n in names} | {"segment": F.lit(0)})
    means, spreads = np.array(stats[: len(columns)]), np.array([s or 1.0 for s in stats[len(columns) :]])
    scaled = {
        n: (F.col(c) - F.lit(float(m))) / F.lit(float(s)) for n, c, m, s in zip(names, columns, means, spreads)
    }
    points = df.groupBy(*columns).agg(F.count("*").alias("_rows")).withColumns(scaled)
    points = points.persist(StorageLevel.DISK_ONLY)
    try:
        vectors = VectorAssembler(inputCols=list(names), outputCol="_v").transform(points)
        start = KMeans(k=k, seed=seed, featuresCol="_v", weightCol="_rows", maxIter=50).fit(vectors)
        centers = np.array(start.clusterCenters(), dtype=float)
        sums = [F.sum(F.col(c).cast("decimal(20,0)") * F.col("_rows")) for c in columns]
        seen = set()
        while True:
            found = points.groupBy(_nearest(names, centers).alias("segment")).agg(F.sum("_rows"), *sums).collect()
            state = frozenset(map(tuple, found))
            if state in seen:
                break
            seen.add(state)
            for segment, rows, *totals in found:
                centers[segment] = (np.array([float(t / rows) for t in totals]) - means) / spreads
    finally:
        points.unpersist()
    centers = centers[np.lexsort(centers.T[::-1])]
    return df.withColumns(scaled).withColumn("segment", _nearest(names, centers))
