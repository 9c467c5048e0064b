"""Finding the value that a misspelt one stands for."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def plain(text: str) -> Column:
    """Lower case, without surrounding white space of any kind."""
    return F.regexp_replace(F.lower(text), r"(?U)^\s+|\s+\z", "")


def suggest_rules(df: DataFrame, rules: DataFrame, column_maps: Sequence[tuple[str, str]]) -> DataFrame:
    """Recode rules for values that no rule covers yet.

    ``rules`` has map_name, source_value and target_value; ``column_maps`` says which
    map applies to which column.  A value gets the target of the nearest source values,
    by edits of ``plain`` texts, if these are at most a third of its length and all
    nearest ones have the same target.  ``occurrences`` counts the cells with the value.

    Values are counted before anything else.  A source value can only be near values
    of like length, so the two are joined on that, and long texts meet no rule at all.
    """
    cells = F.array(*(F.struct(F.lit(name).alias("map_name"), F.col(c).alias("source_value")) for c, name in column_maps))
    values = (
        df.select(F.inline(cells))
        .where("source_value IS NOT NULL")
        .groupBy("map_name", "source_value")
        .agg(F.count("*").alias("occurrences"))
        .join(rules.select("map_name", "source_value"), ["map_name", "source_value"], "left_anti")
        .withColumn("text", plain("source_value"))
        .withColumn("length", F.length("text"))
    )
    near = (
        rules.where("target_value IS NOT NULL")
        .select("map_name", plain("source_value").alias("known"), "target_value")
        .distinct()
        .withColumn("size", F.length("known"))
        # All lengths from which a third of the value's length leads to this one.
        .withColumn("length", F.explode(F.expr("sequence(greatest(1, ceil(size * 3 / 4)), greatest(1, floor(size * 3 / 2)))")))
        .withColumn("length", F.col("length").cast("int"))
    )
    distance = F.levenshtein("text", "known")
    return (
        values.join(near, ["map_name", "length"])
        .withColumn("distance", distance)
        .where("distance * 3 <= length")
        .groupBy("map_name", "source_value", "occurrences")
        .agg(
            F.min(F.struct("distance", "target_value")).alias("least"),
            F.max(F.struct(-F.col("distance"), "target_value")).alias("greatest"),
        )
        .where("least.target_value = greatest.target_value")
        .select("map_name", "source_value", "least.target_value", "least.distance", "occurrences")
    )
