"""Deliveries that are missing from a regular series."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A series follows a rhythm if at least so many periods, and so large a share, have a delivery.
LEAST_PERIODS, LEAST_SHARE = 3, 0.8


class Rhythm(NamedTuple):
    """A period's first day, its last day by the first, and the step between periods."""

    name: str
    start: Callable[[Column], Column]
    end: Callable[[Column], Column]
    step: str
    counts: Callable[[Column], Column] = lambda day: F.lit(True)


# Tried in this order.
RHYTHMS = (
    Rhythm("day", lambda d: d, lambda d: d, "INTERVAL 1 DAY"),
    Rhythm("school_day", lambda d: d, lambda d: d, "INTERVAL 1 DAY", lambda d: F.weekday(d) < 5),
    Rhythm("week", lambda d: F.trunc(d, "week"), lambda d: F.date_add(d, 6), "INTERVAL 7 DAYS"),
    Rhythm("month", lambda d: F.trunc(d, "month"), F.last_day, "INTERVAL 1 MONTH"),
)


def periods(rhythm: Rhythm, first: Column, last: Column) -> Column:
    return F.filter(F.sequence(first, last, F.expr(rhythm.step)), rhythm.counts)


def missing_deliveries(deliveries: DataFrame, source: str, day: str) -> DataFrame:
    """Periods in which a source should have delivered by its own rhythm, but did not.

    ``deliveries`` has a row for each delivery; several on one day, and rows without
    a day, change nothing.  A period counts once it has ended before the latest day of
    any source, so a source that stopped is noticed.  Sources without a rhythm have no
    rows.  Returns the source, ``period_start``, ``rhythm`` and the last day before it
    with a delivery.

    Days are reduced to distinct ones first.  What a task then holds for a source is
    no longer than the calendar.
    """
    days = deliveries.select(source, day).where(F.col(day).isNotNull()).distinct()
    latest = F.lit(days.agg(F.max(day)).first()[0])
    series = days.groupBy(source).agg(F.collect_list(day).alias("days"))
    found = []
    for rhythm in RHYTHMS:
        held = F.array_distinct(F.transform(F.filter("days", rhythm.counts), rhythm.start))
        span = F.size(periods(rhythm, F.array_min(held), F.array_max(held)))
        regular = (F.size(held) >= LEAST_PERIODS) & (F.size(held) >= span * F.lit(LEAST_SHARE))
        # The next period may start after the latest day; it has not ended then.
        expected = periods(rhythm, F.array_min(held), F.greatest(latest, F.array_min(held)))
        over = F.filter(expected, lambda start: rhythm.end(start) <= latest)
        found.append(F.when(regular, F.struct(F.lit(rhythm.name).alias("rhythm"), F.array_except(over, held).alias("gaps"))))
    return (
        series.withColumn("found", F.coalesce(*found))
        .select(source, "days", "found.rhythm", F.explode("found.gaps").alias("period_start"))
        .select(
            source,
            "period_start",
            "rhythm",
            F.array_max(F.filter("days", lambda d: d < F.col("period_start"))).alias("last_extract"),
        )
    )
