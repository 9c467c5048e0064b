"""Dates on which a daily series moved to another level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# What one more period costs, in variances of the measure within a day.
PERIOD_COST = 15


def level_periods(n: np.ndarray, total: np.ndarray, squares: np.ndarray, cost: float = PERIOD_COST) -> list[int]:
    """Where the periods of the cheapest cut of a series start, from counts and sums a day.

    A cut costs the squared distances of all values from their period's mean, plus
    ``cost`` times the variance within days for each period.  Of equally cheap cuts,
    that with the fewest periods wins, then that with the earliest dates.
    """
    # Taking off a whole number keeps sums small and changes no distance.
    level = int(total.sum()) // int(n.sum())
    squares = squares - 2 * level * total + level * level * n
    total = total - level * n
    within = float((squares - total * (total / n)).sum())
    penalty = cost * within / float(n.sum())
    sums = np.concatenate([np.zeros((3, 1)), np.cumsum([n, total, squares], axis=1)], axis=1)
    days = len(n)
    least, count, following = np.zeros(days + 1), np.zeros(days + 1, int), np.zeros(days + 1, int)
    near = 1e-9 * (1 + sums[2, -1])
    for start in range(days - 1, -1, -1):
        many, value, square = sums[:, start + 1 :] - sums[:, start : start + 1]
        costs = square - value * value / many + penalty + least[start + 1 :]
        ends = np.flatnonzero(costs <= costs.min() + near)
        best = ends[np.argmin(count[start + 1 :][ends])]
        least[start], count[start], following[start] = costs[best], 1 + count[start + 1 + best], start + 1 + best
    starts, at = [], 0
    while at < days:
        starts.append(at)
        at = int(following[at])
    return starts


def level_shifts(df: DataFrame, source: str, day: str, measure: str) -> DataFrame:
    """The periods of each source between which its measure moved to another level.

    Returns the source, from_date and to_date, the period's mean and row count, and
    its ``shift`` against the period before.  Rows without a day or a measure are left
    out.  Rows are summed by day first, so a task holds one row for each day of a source.
    """
    value = F.col(measure).cast("long")
    daily = (
        df.where(F.col(day).isNotNull() & value.isNotNull())
        .groupBy(F.col(source).alias("source"), F.col(day).alias("day"))
        .agg(F.count("*").alias("n"), F.sum(value).alias("total"), F.sum(value * value).alias("squares"))
    )

    def periods(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("day", ignore_index=True)
        starts = level_periods(*(series[c].to_numpy(np.int64) for c in ("n", "total", "squares")))
        of = np.searchsorted(starts, np.arange(len(series)), side="right")
        found = series.groupby(of).agg(
            from_date=("day", "first"), to_date=("day", "last"), total=("total", "sum"), n=("n", "sum")
        )
        found["mean"] = found["total"] / found["n"]
        found["shift"] = found["mean"].diff()
        found["source"] = series["source"].iloc[0]
        return found[["source", "from_date", "to_date", "mean", "n", "shift"]]

    kinds = "from_date date, to_date date, mean double, n long, shift double"
    result = StructType([daily.schema["source"], *StructType.fromDDL(kinds)])
    found = daily.groupBy("source").applyInPandas(periods, result)
    return found.withColumn("shift", F.nanvl("shift", F.lit(None))).withColumnRenamed("source", source)
