"""Layer compositions: Bronze, Silver and Gold.

Bronze and Silver are narrow (no shuffle): projections and filters that
Catalyst collapses into one whole-stage-codegen stage, with the Silver rule
filters pushed down into the scan when Bronze is a stored table.  Gold is a
projection plus small aggregations over Silver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from stratum.operators.cleaning import normalize_columns, recode_columns, stamp
from stratum.operators.features import derive
from stratum.operators.marts import correlate, mean_by
from stratum.operators.quality import drop_empty, require, restrict
from stratum.presets.students import (
    CORR_TABLE,
    FACT_TABLE,
    INGESTION_COLUMN,
    PROCESSING_COLUMN,
    STUDENTS,
)
from stratum.sources.landed import bind_lines


def source_columns(spec=STUDENTS) -> list[str]:
    return [f.name for f in spec.schema.fields]


def bronze_columns(spec=STUDENTS) -> list[str]:
    return source_columns(spec) + [INGESTION_COLUMN]


def clean_records(records: DataFrame, spec=STUDENTS) -> DataFrame:
    """Normalize the string columns, then apply the recode dictionaries."""
    out = normalize_columns(records, spec.string_columns)
    return recode_columns(out, spec.recodes)


def bronze(records: DataFrame, spec=STUDENTS, at: dt.datetime | None = None, keep=()) -> DataFrame:
    """Typed source rows to Bronze: clean and stamp ``ingestion_date``.

    Keeps the row count; repeated rows stay.
    """
    out = stamp(clean_records(records, spec), INGESTION_COLUMN, at)
    return out.select(*keep, *bronze_columns(spec))


def bronze_from_lines(
    lines: DataFrame, spec=STUDENTS, at: dt.datetime | None = None, keep=()
) -> DataFrame:
    """Landed CSV lines to Bronze: bind by position, clean, stamp.

    One row per data line.  ``keep`` carries line columns (such as
    ``file_path``) along.
    """
    keep = tuple(keep)
    bound = bind_lines(lines, spec.schema, keep=keep, normalize=spec.string_columns)
    out = stamp(recode_columns(bound, spec.recodes), INGESTION_COLUMN, at)
    return out.select(*keep, *bronze_columns(spec))


def silver_rows(bronze_df: DataFrame, spec=STUDENTS) -> DataFrame:
    """Bronze rows that pass the Silver rules (nothing is deduplicated).

    The all-NULL drop comes first in the rule order, but a row that has its
    required fields is never all NULL, so with required fields configured the
    drop is implied and left out of the plan (a 21-column null test on top
    of the rule filters only slows the optimizer down).
    """
    out = bronze_df if spec.required else drop_empty(bronze_df)
    out = require(out, spec.required)
    return restrict(out, spec.domains)


def silver(
    bronze_df: DataFrame, spec=STUDENTS, at: dt.datetime | None = None, keep=()
) -> DataFrame:
    """Bronze to Silver: validate, derive the features, stamp ``processing_ts``."""
    out = derive(silver_rows(bronze_df, spec), spec)
    out = stamp(out, PROCESSING_COLUMN, at)
    derived = [
        c for c in out.columns if c not in bronze_df.columns and c != PROCESSING_COLUMN
    ]
    base = [c for c in bronze_df.columns if c not in keep]
    return out.select(*keep, *base, *derived, PROCESSING_COLUMN)


def silver_from_records(
    records: DataFrame, spec=STUDENTS, at: dt.datetime | None = None
) -> DataFrame:
    """Typed source rows straight to Silver, one lazy plan."""
    return silver(bronze(records, spec, at), spec, at)


def fact(silver_df: DataFrame, spec=STUDENTS) -> DataFrame:
    """The Gold fact table: Silver reordered, without ingestion_date and flags."""
    return silver_df.select(*spec.fact_columns)


def gold_aggregates(silver_df: DataFrame, spec=STUDENTS) -> dict[str, DataFrame]:
    return {name: mean_by(silver_df, keys, spec.measure) for name, keys in spec.aggregates}


def gold_correlations(silver_df: DataFrame, spec=STUDENTS) -> DataFrame:
    """One (feature, corr) row per feature; NULL counts as 0, NaN if undefined."""
    return correlate(silver_df, spec.corr_features, spec.measure, nulls="zero")


def gold(silver_df: DataFrame, spec=STUDENTS) -> dict[str, DataFrame]:
    """The seven Gold tables, each computed from Silver (not from the fact)."""
    out = {FACT_TABLE: fact(silver_df, spec)}
    out.update(gold_aggregates(silver_df, spec))
    out[CORR_TABLE] = gold_correlations(silver_df, spec)
    return out
