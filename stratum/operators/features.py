"""Derived-feature operators: scores, flags, buckets, index, ratio, risk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.functions.columns import (
    bucket,
    guarded_ratio,
    indicator,
    ordinal,
    rule_flag,
    weighted_sum,
)


def level_scores(df: DataFrame, ordinals) -> DataFrame:
    """Ordinal scores: each ``Ordinal`` maps its source to a 1..3 score."""
    return df.withColumns({o.target: ordinal(o.source, o.scores) for o in ordinals})


def binary_flags(df: DataFrame, indicators) -> DataFrame:
    """0/1 flags, never NULL: 1 only for the exact ``value``."""
    return df.withColumns({i.target: indicator(i.source, i.value) for i in indicators})


def buckets(df: DataFrame, bucketings) -> DataFrame:
    """First-match bucket labels, never NULL."""
    return df.withColumns({b.target: bucket(b.source, b.rules, b.default) for b in bucketings})


def resource_index(df: DataFrame, spec, name: str = "resource_index") -> DataFrame:
    """Weighted sum of flags, tutoring and the access score.

    NULL exactly when the access score is NULL (its source is not one of the
    scored values); flags are never NULL and tutoring counts NULL as 0.
    Needs the flag columns already present.
    """
    o = spec.resource_ordinal
    terms = [
        (ordinal(o.source, o.scores) if c == o.target else F.col(c), w, z)
        for c, w, z in spec.resource_terms
    ]
    return df.withColumn(name, weighted_sum(terms))


def study_efficiency(
    df: DataFrame,
    gain_to: str = "Exam_Score",
    gain_from: str = "Previous_Scores",
    per: str = "Hours_Studied",
    name: str = "study_efficiency",
) -> DataFrame:
    """``(gain_to - gain_from) / per`` when ``per > 0``, else NULL."""
    gain = F.col(gain_to).cast("double") - F.col(gain_from).cast("double")
    return df.withColumn(name, guarded_ratio(gain, F.col(per)))


def risk_flag(df: DataFrame, any_of, all_of, name: str = "risk_flag") -> DataFrame:
    """Three-valued rule flag: ``(any of) AND (all of)``."""
    return df.withColumn(name, rule_flag(any_of, all_of))


def derive(df: DataFrame, spec) -> DataFrame:
    """All Silver features, in two projections (flags feed the second)."""
    first = {}
    for o in spec.ordinals:
        first[o.target] = ordinal(o.source, o.scores)
    for i in spec.indicators:
        first[i.target] = indicator(i.source, i.value)
    for b in spec.buckets:
        first[b.target] = bucket(b.source, b.rules, b.default)
    out = df.withColumns(first)
    out = resource_index(out, spec)
    out = study_efficiency(out)
    out = risk_flag(out, spec.risk_any_of, spec.risk_all_of)
    return out
