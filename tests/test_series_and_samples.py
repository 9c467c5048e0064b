"""Missing deliveries, level shifts, intervals and matched means on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations, product

import numpy as np
import pytest

from stratum.operators.deliveries import missing_deliveries
from stratum.operators.intervals import mean_intervals
from stratum.operators.matched import matched_means
from stratum.operators.shifts import level_periods, level_shifts

MONDAY = dt.date(2026, 3, 2)


def days(*numbers: int) -> list[dt.date]:
    return [MONDAY + dt.timedelta(n) for n in numbers]


def test_missing_deliveries_follow_each_rhythm(spark):
    delivered = {
        "daily": days(0, 1, 2, 4, 5, 5, 6),
        "school": days(0, 1, 2, 3, 4, 7, 8, 10, 11),
        "weekly": days(2, 8, 15, 29, 36, 43),
        "monthly": days(0, 35, 70, 92),
        "irregular": days(0, 1, 40),
        "rare": days(3, 4),
    }
    rows = [(source, day) for source, own in delivered.items() for day in own] + [("daily", None), ("none", None)]
    found = missing_deliveries(spark.createDataFrame(rows, "source string, day date"), "source", "day").collect()
    by_source = {name: sorted(r["period_start"] for r in found if r["source"] == name) for name in (*delivered, "none")}
    latest = MONDAY + dt.timedelta(92)
    assert by_source["daily"] == [*days(3), *days(*range(7, 93))]
    assert by_source["school"] == [d for d in days(9, *range(12, 93)) if d.weekday() < 5]
    assert by_source["weekly"] == [d for d in days(21, *range(49, 93, 7)) if d + dt.timedelta(6) <= latest]
    assert by_source["monthly"] == [] and not (by_source["irregular"] or by_source["rare"] or by_source["none"])
    assert {r["last_extract"] for r in found if r["source"] == "weekly"} == set(days(15, 43))
    assert {(r["source"], r["rhythm"]) for r in found} == {("daily", "day"), ("school", "school_day"), ("weekly", "week")}


def all_cuts(series: list[list[int]]) -> list[int]:
    """The cheapest cut of a short series, by trying all of them."""

    def spread(values: list[int]) -> float:
        return sum((v - sum(values) / len(values)) ** 2 for v in values)

    penalty = 15 * sum(map(spread, series)) / sum(map(len, series))
    cuts = [(0, *inner) for k in range(len(series)) for inner in combinations(range(1, len(series)), k)]

    def cost(cut: tuple) -> float:
        ends = [*cut[1:], len(series)]
        return round(sum(penalty + spread(sum(series[a:b], [])) for a, b in zip(cut, ends)), 6)

    return list(min(cuts, key=lambda cut: (cost(cut), len(cut), cut)))


@pytest.mark.parametrize("added", [0, 1000])
def test_level_periods_equal_trying_all_cuts(added):
    dice = random.Random(5)
    for _ in range(60):
        series = [[dice.choice([60, 61, 70]) for _ in range(dice.randint(1, 4))] for _ in range(dice.randint(1, 8))]
        table = np.array([[len(v), sum(v) + added * len(v), sum((x + added) ** 2 for x in v)] for v in series]).T
        assert level_periods(*table) == all_cuts(series)


def test_level_shifts(spark):
    rows = [("x", day, 60 + i % 3 + 5 * (n > 9)) for n, day in enumerate(days(*range(20))) for i in range(9)]
    rows += [("y", MONDAY, 50), ("y", None, 1), ("y", MONDAY, None), (None, MONDAY, 7)]
    found = level_shifts(spark.createDataFrame(rows, "source string, day date, score int"), "source", "day", "score")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [
            ("x", *days(0, 9), 61.0, 90, None),
            ("x", *days(10, 19), 66.0, 90, 5.0),
            ("y", MONDAY, MONDAY, 50.0, 1, None),
            (None, MONDAY, MONDAY, 7.0, 1, None),
        ],
        key=str,
    )


def test_intervals_hold_the_right_share_of_resampled_means(spark):
    small = [3, 5, 9, 9]
    rows = [("a", None, v) for v in small] + [("b", "p", 7)] * 3 + [("c", "q", 1), ("c", "q", None)]
    df = spark.createDataFrame(rows, "g string, h string, score int")
    found = {(r["table_name"], r["group_1"]): r for r in mean_intervals(df, [("one", ["g"]), ("two", ["h", "g"])], "score").collect()}
    means = np.array([sum(draw) / 4 for draw in product(small, repeat=4)])
    for key in (("one", "a"), ("two", None)):
        r = found[key]
        assert r["avg_exam"] == 6.5 and r["n"] == 4
        assert np.mean(means <= r["low"]) >= 0.02 and np.mean(means < r["low"]) <= 0.05
        assert np.mean(means >= r["high"]) >= 0.02 and np.mean(means > r["high"]) <= 0.05
    assert tuple(found["one", "b"])[3:] == (7.0, 3, 7.0, 7.0) and tuple(found["one", "c"])[3:] == (1.0, 1, 1.0, 1.0)


def test_intervals_cover_the_true_mean(spark):
    dice = np.random.default_rng(2)
    rows = [(f"t{t}", int(v)) for t in range(300) for v in dice.integers(0, 101, 80)]
    found = mean_intervals(spark.createDataFrame(rows, "g string, score int"), [("t", ["g"])], "score").collect()
    assert 0.9 < np.mean([r["low"] <= 50 <= r["high"] for r in found]) < 0.99


def test_matched_means_find_a_planted_effect(spark):
    dice = random.Random(4)
    rows = []
    for _ in range(6000):
        drive, money = dice.randint(1, 3), dice.randint(0, 1)
        treated = dice.random() < (0.1, 0.4, 0.8)[drive - 1]
        rows.append((treated, drive, money, 50 + 10 * drive + money + 2 * treated + dice.randint(-3, 3)))
    rows += [(None, 1, 1, 900), (True, None, 1, 900), (False, 1, 1, None)]
    df = spark.createDataFrame(rows, "treated boolean, drive int, money int, score int")
    found = {r["measure"]: r for r in matched_means(df, "treated", ["drive", "money"], "score").collect()}
    score, drive = found["score"], found["drive"]
    assert abs(score["tutored_mean"] - score["matched_mean"] - 2) < 0.3
    assert score["tutored_mean"] - score["untutored_mean"] > 8
    assert abs(drive["tutored_mean"] - drive["matched_mean"]) < 0.01
    one_sided = matched_means(df.where("treated"), "treated", ["drive"], "score").collect()
    assert all(r["tutored_mean"] and r["untutored_mean"] is None and r["matched_mean"] is None for r in one_sided)
    assert matched_means(df.limit(0), "treated", ["drive"], "score").count() == 2
