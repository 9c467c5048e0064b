"""How values and means develop over landing time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def utc(moment: str) -> Column:
    """A timestamp whose date and time parts read as UTC in any session time zone."""
    return F.to_utc_timestamp(moment, F.current_timezone())


def means_as_of(
    df: DataFrame,
    day: str,
    days: Sequence,
    aggregates: Sequence[tuple[str, Sequence[str]]],
    measure: str,
) -> DataFrame:
    """Each aggregate's means as they stood at the end of every one of ``days``.

    ``aggregates`` are (table name, one or two keys).  Rows are summed once per day
    and group; running sums then go over these, at most one row per group and day.
    A group's state holds until its next day with rows, so it is repeated in between.
    """
    groups = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.col(keys[0]).alias("group_1"),
            (F.col(keys[1]) if len(keys) > 1 else F.lit(None).cast("string")).alias("group_2"),
        )
        for name, keys in aggregates
    ]
    group = ["table_name", "group_1", "group_2"]
    daily = (
        df.select(day, measure, F.inline(F.array(*groups)))
        .groupBy(*group, day)
        .agg(F.sum(measure).alias("_sum"), F.count("*").alias("_n"))
    )
    in_order = Window.partitionBy(*group).orderBy(day)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    states = daily.select(
        *group,
        F.col(day).alias("_from"),
        F.lead(day).over(in_order).alias("_until"),
        F.sum("_sum").over(so_far).alias("_sum"),
        F.sum("_n").over(so_far).alias("n"),
    )
    calendar = F.array(*[F.lit(d) for d in days]).cast("array<date>")
    held = F.filter(
        calendar, lambda d: (d >= F.col("_from")) & (F.col("_until").isNull() | (d < F.col("_until")))
    )
    return states.select(
        F.explode(held).alias("as_of"), *group, (F.col("_sum") / F.col("n")).alias("avg_exam"), "n"
    )


def value_drift(df: DataFrame, period: str, columns: Sequence[str]) -> DataFrame:
    """How far each column's values moved from one period with rows to the next.

    ``drift`` is half the summed difference of the values' shares: 0 for equal
    shares, 1 for no value in common.  NULL counts as a value.  Values are counted
    once per period; each count then serves its own period and the next one.
    Only the periods and their row counts pass through the driver.
    """
    spark = df.sparkSession
    totals = sorted(df.groupBy(period).count().collect())
    roles = []
    for (before, rows_before), (now, rows_now) in zip(totals, totals[1:]):
        roles.append((now, now, before, rows_now, 1.0 / rows_now, True))
        roles.append((before, now, before, rows_now, -1.0 / rows_before, False))
    sides = spark.createDataFrame(
        roles,
        f"{period} string, _compared string, previous_{period.removeprefix('landed_')} string, "
        "row_count bigint, _weight double, _now boolean",
    )
    previous = sides.columns[2]
    values = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("_value")) for c in columns]
    )
    counts = df.select(period, F.inline(values)).groupBy(period, "column_name", "_value").count()
    shares = (
        counts.join(F.broadcast(sides), period)  # two rows per period
        .groupBy("column_name", "_compared", previous, "row_count", "_value")
        .agg(
            F.abs(F.sum(F.col("count") * F.col("_weight"))).alias("_moved"),
            F.every("_now").alias("_new"),
        )
    )
    return shares.groupBy("column_name", F.col("_compared").alias(period), previous, "row_count").agg(
        (F.sum("_moved") / 2).alias("drift"),
        F.count_if(F.col("_new") & F.col("_value").isNotNull()).alias("new_values"),
    ).select("column_name", period, previous, "row_count", "drift", "new_values")
