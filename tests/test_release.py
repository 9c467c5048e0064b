"""Coarsened rows keep the promises made to the people behind them."""

from __future__ import annotations

import random
from collections import Counter

from stratum.operators.release import coarsened


def test_groups_are_large_apart_and_as_small_as_possible(spark):
    dice, least = random.Random(3), 5
    # Made-up people; one combination is held by a third of them.
    people = [
        (dice.choice(["x", "y", "Ü", None]), dice.choice([None, *range(12)]), dice.choice(["a", "b"]), i)
        for i in range(400)
    ] + [("y", 3, "a", 1000 + i % 7) for i in range(200)]
    df = spark.createDataFrame(people, "town string, age int, team string, score int")
    by_score = Counter(p[3] for p in people)
    columns = ["town", "age", "team"]
    rows = coarsened(df, columns, least).collect()
    assert rows[0].__fields__ == df.columns and Counter(r["score"] for r in rows) == by_score

    def order(value):
        return (False,) if value is None else (True, value)

    owners = {}
    for row in rows:
        owners.setdefault(tuple(tuple(row[c]) for c in columns), []).append(row["score"])
    groups = list(owners)
    assert len(groups) > 20
    for i, one in enumerate(groups):
        assert all(list(values) == sorted(set(values), key=order) for values in one)
        assert all(any(not set(a) & set(b) for a, b in zip(one, other)) for other in groups[:i])
        inside = [p for p in people if all(v in values for v, values in zip(p, one))]
        assert len(inside) == len(owners[one]) >= least
        for at, values in enumerate(one):
            for cut in range(1, len(values)):
                below = sum(p[at] in values[:cut] for p in inside)
                assert min(below, len(inside) - below) < least


def test_too_few_rows_are_not_released(spark):
    df = spark.createDataFrame([("x", 1)] * 4, "town string, score int")
    assert coarsened(df, ["town"], 5).count() == coarsened(df.limit(0), ["town"], 5).count() == 0
    assert [r["town"] for r in coarsened(df, ["town"], 4).collect()] == [["x"]] * 4
