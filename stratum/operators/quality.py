"""Data-quality operators: required fields, domains, rejects, violations."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_empty(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows in which every column (or every listed column) is NULL.

    An empty or blank string is not NULL.
    """
    return df.dropna(how="all", subset=list(columns) if columns else None)


def required_ok(columns: Iterable[str]) -> Column:
    cond = None
    for c in columns:
        e = F.col(c).isNotNull()
        cond = e if cond is None else (cond & e)
    return F.lit(True) if cond is None else cond


def domain_ok(domain) -> Column:
    """True when the column holds an allowed value, compared exactly.

    NULL is never allowed (the comparison is folded to False).
    """
    return F.coalesce(F.col(domain.column).isin(list(domain.allowed)), F.lit(False))


def require(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep rows whose listed columns are all non-NULL."""
    return df.where(required_ok(columns))


def restrict(df: DataFrame, domains: Iterable) -> DataFrame:
    """Keep rows whose columns hold allowed values; NULL fails.

    ``domains`` holds objects with ``column`` and ``allowed``.  The
    conjunction of ``IN`` lists reaches the Parquet scan as pushed filters.
    """
    cond = None
    for d in domains:
        e = F.col(d.column).isin(list(d.allowed))
        cond = e if cond is None else (cond & e)
    return df if cond is None else df.where(cond)


def reject_reason(required: Sequence[str], domains: Sequence) -> Column:
    """The first rule a row fails, or NULL when it passes every rule.

    ``'missing_required'`` for a NULL required field, otherwise the name of
    the first column outside its domain.
    """
    expr = F.when(~required_ok(required), F.lit("missing_required"))
    for d in domains:
        expr = expr.when(~domain_ok(d), F.lit(d.column))
    return expr


def rejects(df: DataFrame, required: Sequence[str], domains: Sequence) -> DataFrame:
    """Rows the Silver rules drop, each with ``reject_reason``."""
    return df.withColumn("reject_reason", reject_reason(required, domains)).where(
        F.col("reject_reason").isNotNull()
    )


def domain_violations(df: DataFrame, domains: Sequence) -> DataFrame:
    """Count each value outside its allowed domain, per validated column.

    Each row contributes one entry per violating column (NULL is a bad value
    of its own).  Only violations are exploded, so rows that pass add
    nothing to the shuffle, and the count is combined map-side.
    """
    entries = F.array(
        *[
            F.struct(F.lit(d.column).alias("column_name"), F.col(d.column).alias("bad_value"))
            for d in domains
        ]
    )
    allowed = {d.column: list(d.allowed) for d in domains}

    def is_bad(e: Column) -> Column:
        cond = None
        for name, values in allowed.items():
            inside = F.coalesce(e["bad_value"].isin(values), F.lit(False))
            c = (e["column_name"] == F.lit(name)) & ~inside
            cond = c if cond is None else (cond | c)
        return cond

    return (
        df.select(F.inline(F.filter(entries, is_bad)))
        .groupBy("column_name", "bad_value")
        .agg(F.count("*").alias("n"))
    )
