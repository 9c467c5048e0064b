"""How far a group's mean may be off by chance."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DRAWS = 5000


def resampled_means(values: np.ndarray, counts: np.ndarray, draws: int, seed: int) -> np.ndarray:
    """Means of samples of a group's rows, each as large as the group, with replacement.

    Drawing how often each value comes up is the same as drawing the rows.
    """
    n = counts.sum()
    times = np.random.default_rng(seed).multinomial(n, counts / n, size=draws)
    return times @ values / n


def mean_intervals(
    df: DataFrame,
    aggregates: Sequence[tuple[str, Sequence[str]]],
    measure: str,
    level: float = 0.95,
    draws: int = DRAWS,
    seed: int = 7,
) -> DataFrame:
    """The mean of each group of several aggregates, with a confidence interval.

    ``aggregates`` has names and one or two columns each.  Returns table_name, group_1,
    group_2 (NULL for one column), avg_exam, n, low and high.  The ends are quantiles of
    the means that resampling the group's rows gives; the same rows give the same ends.
    Rows without a measure are left out.

    One pass counts how often each group has each value.  Resampling works on these
    counts, so its cost depends on the number of values, not on that of rows.
    """
    groups = F.array(
        *(
            F.struct(
                F.lit(name).alias("table_name"),
                F.col(keys[0]).alias("group_1"),
                (F.col(keys[1]) if len(keys) > 1 else F.lit(None).cast("string")).alias("group_2"),
            )
            for name, keys in aggregates
        )
    )
    keys = ["table_name", "group_1", "group_2"]
    counts = (
        df.where(F.col(measure).isNotNull())
        .select(F.col(measure).alias("value"), F.inline(groups))
        .groupBy(*keys, "value")
        .agg(F.count("*").alias("rows"))
    )

    def interval(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("value")
        values, rows = group["value"].to_numpy(float), group["rows"].to_numpy(np.int64)
        mean = float(values @ rows / rows.sum())
        ends = [mean, mean]
        if len(values) > 1:
            means = resampled_means(values, rows, draws, seed)
            ends = np.quantile(means, [(1 - level) / 2, (1 + level) / 2], method="inverted_cdf")
        return group[keys].head(1).assign(avg_exam=mean, n=rows.sum(), low=ends[0], high=ends[1])

    return counts.groupBy(*keys).applyInPandas(
        interval,
        "table_name string, group_1 string, group_2 string, avg_exam double, n long, low double, high double",
    )
