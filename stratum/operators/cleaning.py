"""Cleaning operators: text normalization, recoding and audit stamps."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.functions.columns import is_identity, normalize_text, recode


def normalize_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Normalize string columns in place (title case, then trim ASCII spaces).

    One ``withColumns`` keeps the plan to a single projection.  Idempotent:
    applying it twice equals applying it once.
    """
    return df.withColumns({c: normalize_text(c) for c in columns})


def recode_columns(df: DataFrame, recodes: Iterable) -> DataFrame:
    """Map columns through literal dictionaries, keeping values without an entry.

    ``recodes`` holds objects with ``column`` and ``mapping`` (pairs of
    source and target).  Identity dictionaries leave the plan untouched.
    """
    exprs = {r.column: recode(r.column, r.mapping) for r in recodes if not is_identity(r.mapping)}
    return df.withColumns(exprs) if exprs else df


def stamp(df: DataFrame, name: str, at: dt.datetime | None = None) -> DataFrame:
    """Add an audit timestamp column.

    Without ``at`` the column is ``current_timestamp()``, which Spark
    evaluates once per query, so every row of a run carries the same instant.
    """
    value = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn(name, value)


def resolve_code_maps(code_maps: DataFrame) -> DataFrame:
    """Usable recode rules: one target per (map_name, source_value).

    Entries with a NULL target are ignored; a source value whose entries give
    several different targets is left out, so it stays unchanged.
    """
    return (
        code_maps.where(F.col("target_value").isNotNull())
        .groupBy("map_name", "source_value")
        .agg(
            F.count_distinct("target_value").alias("targets"),
            F.min("target_value").alias("target_value"),
        )
        .where(F.col("targets") == 1)
        .select("map_name", "source_value", "target_value")
    )


def recode_with_table(
    df: DataFrame, code_maps: DataFrame, column_maps: Sequence[tuple[str, str]]
) -> DataFrame:
    """Recode columns through a declarative rule table.

    ``code_maps`` has ``map_name``, ``source_value``, ``target_value``;
    ``column_maps`` says which map applies to which column.  Matching is exact
    (case, spaces and accents count).  Values without a usable rule, and
    NULL, stay as they are.

    Each column is recoded with a left join, which Spark broadcasts while the
    rules are small; beyond that, adaptive execution splits frequent values.
    """
    rules = resolve_code_maps(code_maps)
    out = df
    for column, map_name in column_maps:
        side = rules.where(F.col("map_name") == map_name).select(
            F.col("source_value").alias("_source"), F.col("target_value").alias("_target")
        )
        out = (
            out.join(side, F.col(column) == F.col("_source"), "left")
            .withColumn(column, F.coalesce("_target", column))
            .drop("_source", "_target")
        )
    return out


def code_map_conflicts(code_maps: DataFrame) -> DataFrame:
    """Rule groups that need attention before the rules are used.

    Groups by exact (map_name, source_value) and keeps a group with more than
    one entry, a NULL target, or a source value padded with whitespace.
    """
    g = code_maps.groupBy("map_name", "source_value").agg(
        F.count("*").alias("entries"),
        F.count_distinct("target_value").alias("distinct_targets"),
        F.bool_or(F.col("target_value").isNull()).alias("has_null_target"),
    )
    padded = F.col("source_value") != F.regexp_replace(
        F.col("source_value"), r"^\s+|\s+$", ""
    )
    g = g.withColumn("padded", F.coalesce(padded, F.lit(False)))
    return g.where(
        (F.col("entries") > 1) | F.col("has_null_target") | F.col("padded")
    ).select("map_name", "source_value", "entries", "distinct_targets", "has_null_target", "padded")
