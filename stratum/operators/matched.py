"""Comparing two groups as if their members had the same background."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.sources.tables import written_once


def matched_means(df: DataFrame, treated: str, background: Sequence[str], outcome: str) -> DataFrame:
    """Means of treated and untreated rows, and of the untreated weighted to match.

    ``treated`` is a boolean column; rows with a NULL background, outcome or ``treated``
    are left out.  A logistic model of the background gives each row's chance of
    treatment, and an untreated row weighs as much as the odds, so rows like the
    treated ones count more.  Weights never depend on the outcome.  Returns one row
    for each background column and the outcome: measure, tutored_mean,
    untutored_mean and matched_mean, each NULL where a group is empty.

    Rows with the same background are summed up before the model is fitted.
    """
    cells = written_once(
        df.dropna(subset=[treated, outcome, *background])
        .groupBy(F.col(treated).cast("double").alias("label"), *(F.col(c).cast("double").alias(c) for c in background))
        .agg(F.count("*").cast("double").alias("rows"), F.sum(outcome).alias("total"))
    )
    present = {r["label"] for r in cells.select("label").distinct().collect()}
    weighted = cells.withColumn("odds", F.lit(None).cast("double"))
    if len(present) == 2:
        # Squares let the model follow each column's whole distribution, not only its mean.
        squares = {f"{c}_squared": F.col(c) * F.col(c) for c in background}
        features = VectorAssembler(inputCols=[*background, *squares], outputCol="features")
        rows = features.transform(cells.withColumns(squares))
        model = LogisticRegression(weightCol="rows", regParam=1e-6, maxIter=200).fit(rows)
        chance = vector_to_array("probability")
        weighted = model.transform(rows).withColumn("odds", chance[1] / chance[0])

    is_treated = F.col("label") == 1

    def means(measure: str, total: Column) -> Column:
        def mean(value: Column, weight: Column) -> Column:
            return F.try_divide(F.sum(value * weight), F.sum(F.col("rows") * weight))

        return F.struct(
            F.lit(measure).alias("measure"),
            mean(total, F.when(is_treated, 1.0)).alias("tutored_mean"),
            mean(total, F.when(~is_treated, 1.0)).alias("untutored_mean"),
            mean(total, F.when(~is_treated, F.col("odds"))).alias("matched_mean"),
        )

    measures = [means(c, F.col(c) * F.col("rows")) for c in background] + [means(outcome, F.col("total"))]
    return weighted.agg(F.array(*measures).alias("means")).select(F.inline("means"))
