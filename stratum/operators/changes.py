"""Comparing deliveries of records that have no key: as bags of rows.

Rows are equal if all their columns are, NULL equal to NULL, and copies count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.sources.tables import written_once


def changed_rows(old: DataFrame, new: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Which rows ``new`` holds more or fewer times than ``old``, for each of ``keys``.

    ``change`` is ``added`` or ``gone`` and ``copies`` the difference, so the old rows
    less those gone plus those added are the new rows.  One grouping does it, and
    copies are summed before the shuffle.
    """
    both = old.select(*keys, *columns, F.lit(-1).alias("_step")).unionByName(
        new.select(*keys, *columns, F.lit(1).alias("_step"))
    )
    difference = both.groupBy(*keys, *columns).agg(F.sum("_step").alias("_more")).where("_more <> 0")
    return difference.select(
        *keys,
        F.when(F.col("_more") > 0, "added").otherwise("gone").alias("change"),
        F.abs("_more").alias("copies"),
        *columns,
    )


def row_digest(columns: Sequence[str]) -> Column:
    """A digest of 128 bits of a row's values that tells NULL from values and columns from each other."""
    # Hashes pass over NULL, so whether there is a value is hashed too.
    values = [part for c in columns for part in (F.isnull(c), F.col(c))]
    return F.struct(*(F.xxhash64(F.lit(i), *values).alias(f"half{i}") for i in (1, 2)))


def repeated_files(rows: DataFrame, columns: Sequence[str], within: str = "district") -> DataFrame:
    """Files that bring nothing new: one earlier file holds all of their rows, as often.

    ``rows`` has file_path, landed_at and the ``within`` column beside ``columns``;
    only files with the same ``within`` are compared, and earlier means landed first,
    then the smaller path.  Rows that are NULL in all columns don't count, and a file
    without others is never listed.  Returns file_path, ``repeats_file`` (the earliest
    that holds its rows) and ``row_count``.

    Files with the same rows are compared as one.  To find what may hold a file, only
    those with its rarest row are looked at, so work grows with the copies there are
    and not with the pairs of files.
    """
    place = F.struct("landed_at", "file_path")
    held = written_once(
        rows.where(F.coalesce(*(F.col(c).cast("string") for c in columns)).isNotNull())
        .select(F.coalesce(within, F.lit("")).alias("area"), "file_path", "landed_at", row_digest(columns).alias("row"))
        .groupBy("area", "file_path", "row")
        .agg(F.max("landed_at").alias("landed_at"), F.count("*").alias("copies"))
    )
    sums = [F.sum(F.xxhash64(F.lit(i), "row", "copies").cast("decimal(38,0)")).alias(f"sum{i}") for i in (1, 2)]
    files = held.groupBy("area", "file_path").agg(
        F.max("landed_at").alias("landed_at"), F.count("*").alias("kinds"), F.sum("copies").alias("row_count"), *sums
    )
    alike = Window.partitionBy("area", "kinds", "row_count", "sum1", "sum2")
    files = written_once(files.select("*", F.min(place).over(alike).alias("first")))
    leaders = files.where("file_path = first.file_path").select("file_path", "kinds")

    rare = Window.partitionBy("area", "row")
    theirs = held.join(leaders, "file_path").withColumn("files", F.count("*").over(rare))
    marks = theirs.groupBy("area", "file_path", "kinds").agg(
        F.max("landed_at").alias("landed_at"), F.min(F.struct("files", "row", "copies")).alias("mark")
    )
    later = marks.where("mark.files > 1").select(
        "area", "kinds", F.col("mark.row").alias("row"), F.col("mark.copies").alias("least"), place.alias("later")
    )
    earlier = theirs.select("area", "row", "copies", place.alias("earlier"))
    pairs = later.join(earlier, ["area", "row"]).where("earlier < later AND copies >= least")
    pairs = pairs.select("kinds", "earlier", "later", F.col("later.file_path").alias("file_path"))
    wanted = pairs.join(held.select("file_path", "row", F.col("copies").alias("least")), "file_path")
    found = held.select(F.col("file_path").alias("holder"), F.col("row").alias("own"), "copies")
    holders = (
        wanted.join(found, (F.col("earlier.file_path") == F.col("holder")) & (F.col("row") == F.col("own")))
        .where("copies >= least")
        .groupBy("file_path", "earlier", "kinds")
        .count()
        .where("count = kinds")
        .groupBy(F.col("file_path").alias("leader"))
        .agg(F.min("earlier").alias("earliest"))
    )
    return (
        files.join(holders, F.col("first.file_path") == F.col("leader"), "left")
        .select("file_path", F.coalesce("earliest.file_path", "first.file_path").alias("repeats_file"), "row_count")
        .where("repeats_file <> file_path")
    )
