"""Coarsening rows until nobody can be told from several others."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stratum.sources.tables import written_once


def coarsened(df: DataFrame, identifying: Sequence[str], least: int) -> DataFrame:
    """``df`` with each identifying column replaced by all its values in the row's group.

    ``identifying`` are text and whole-number columns.  Groups have ``least`` rows or
    more.  All rows begin as one group, and each group is cut in two between neighbouring
    values of one column, as evenly as possible, until no cut leaves ``least`` rows on
    both sides.  NULL comes before all values, and the lists are ascending.  Equal rows
    share a group; none is lost, but with fewer than ``least`` rows none is returned.
    Other columns stay as they are.

    Groups are cut as counted combinations of values, all groups at once in each round.
    """
    place = F.array(*(_comparable(df, c) for c in identifying))
    cells = written_once(df.groupBy(place.alias("place")).agg(F.count("*").alias("n")))
    enough = (cells.agg(F.sum("n")).first()[0] or 0) >= least
    rest, done = cells.where(F.lit(enough)).withColumn("group", F.lit("")), []
    while True:
        cut = written_once(rest.join(_even_cuts(rest, least), "group", "left"))
        done.append(cut.where("at IS NULL").select("group", "place"))
        rest = cut.where("at IS NOT NULL")
        if rest.isEmpty():
            break
        above = F.get("place", F.col("at")) > F.col("value")
        side = F.concat("group", F.when(above, "1").otherwise("0"))
        rest = rest.select("place", "n", side.alias("group"))
    placed = reduce(DataFrame.union, done)
    lists = placed.groupBy("group").agg(
        *(_listed(df, c, F.collect_set(F.get("place", F.lit(i)))).alias(c) for i, c in enumerate(identifying))
    )
    found = placed.join(lists, "group").select("place", F.struct(*identifying).alias("lists"))
    rows = df.select(place.alias("place"), F.struct(*df.columns).alias("own"))
    return rows.join(found, "place").select(
        *(F.col("lists" if c in identifying else "own")[c].alias(c) for c in df.columns)
    )


def _even_cuts(cells: DataFrame, least: int) -> DataFrame:
    """For each group that can be cut: the column's number and the last value below the cut."""
    values = cells.select("group", "n", F.posexplode("place").alias("at", "value"))
    counts = values.groupBy("group", "at", "value").agg(F.sum("n").alias("n"))
    column = Window.partitionBy("group", "at")
    below = F.sum("n").over(column.orderBy("value"))
    sides = counts.select("group", "at", "value", below.alias("below"), F.sum("n").over(column).alias("all"))
    possible = sides.where((F.col("below") >= least) & (F.col("all") - F.col("below") >= least))
    unevenness = F.struct(F.abs(2 * F.col("below") - F.col("all")), "at", "value")
    best = possible.groupBy("group").agg(F.min_by(F.struct("at", "value"), unevenness).alias("cut"))
    return best.select("group", "cut.*")


def _comparable(df: DataFrame, column: str) -> Column:
    # One type for all columns; inside a struct, NULL is equal to NULL and below all values.
    text = isinstance(df.schema[column].dataType, StringType)
    number, string = (F.lit(None), F.col(column)) if text else (F.col(column), F.lit(None))
    return F.struct(number.cast("long").alias("number"), string.cast("string").alias("string"))


def _listed(df: DataFrame, column: str, values: Column) -> Column:
    kind = df.schema[column].dataType
    field = "string" if isinstance(kind, StringType) else "number"
    return F.transform(F.array_sort(values), lambda v: v[field].cast(kind))
