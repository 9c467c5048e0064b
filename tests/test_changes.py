"""Changed rows, repeated files and suggested rules against plain versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from stratum.operators.changes import changed_rows, repeated_files
from stratum.operators.matching import suggest_rules

ROW = "district string, a int, b string"


def test_changes_turn_the_old_rows_into_the_new(spark):
    dice = random.Random(1)

    def some(n: int) -> list[tuple]:
        return [(dice.choice("xy"), dice.choice([None, 1, 2]), dice.choice([None, "", "p", "NULL"])) for _ in range(n)]

    old, new = some(200), some(260)
    tables = [spark.createDataFrame(rows, ROW) for rows in (old, new)]
    found = changed_rows(*tables, columns=["a", "b"], keys=["district"]).collect()
    changes = Counter({(r["district"], r["a"], r["b"]): r["copies"] * (1 if r["change"] == "added" else -1) for r in found})
    want = Counter(new)
    want.subtract(Counter(old))
    assert changes == Counter({row: n for row, n in want.items() if n}) and len(found) == len(changes)
    assert changed_rows(tables[0], tables[0], ["a", "b"]).isEmpty()


def plain_repeats(files: dict[tuple, list[tuple]]) -> list[tuple]:
    """Compares every file with all earlier ones; keys are district, landing time and path."""
    bags = {k: Counter(r for r in rows if r != (None, None)) for k, rows in files.items()}
    found = []
    for later in sorted(bags):
        holders = [e for e in sorted(bags) if e[0] == later[0] and e < later and bags[later] <= bags[e]]
        if bags[later] and holders:
            found.append((later[2], holders[0][2], sum(bags[later].values())))
    return sorted(found)


@pytest.mark.parametrize("seed", range(4))
def test_repeated_files(spark, seed):
    dice = random.Random(seed)
    files: dict[tuple, list[tuple]] = {}
    for i in range(40):
        if files and dice.random() < 0.5:  # a part or all of an earlier file
            rows = dice.choice(list(files.values()))
            rows = dice.sample(rows, dice.randint(len(rows) // 2, len(rows)))
        else:
            rows = [(dice.choice([None, 1, 2]), dice.choice([None, "p", "q"])) for _ in range(dice.randint(1, 12))]
        landed = dt.datetime(2026, 1, 1 + dice.randrange(9))
        files[dice.choice("xy"), landed, f"{dice.random()}"] = rows
    table = [(d, landed, path, *row) for (d, landed, path), rows in files.items() for row in rows]
    df = spark.createDataFrame(table, "district string, landed_at timestamp, file_path string, a int, b string")
    found = sorted(map(tuple, repeated_files(df, ["a", "b"]).collect()))
    assert found == plain_repeats(files)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, before[j] + 1, before[j - 1] + (x != y)))
    return row[-1]


def plain_suggestions(values: Counter, rules: list[tuple]) -> list[tuple]:
    found = []
    for (name, value), n in values.items():
        own = [r for r in rules if r[0] == name]
        if value is None or value in {r[1] for r in own}:
            continue
        text = value.lower().strip()
        ranked = [(edits(text, source.lower().strip()), target) for _, source, target in own if target]
        nearest = [r for r in ranked if r[0] == min(ranked)[0]]
        if text and nearest[0][0] * 3 <= len(text) and len(set(nearest)) == 1:
            found.append((name, value, nearest[0][1], nearest[0][0], n))
    return sorted(found)


def test_suggested_rules(spark):
    rules = [("level", v, v) for v in ("Low", "Medium", "High")] + [("level", "Alto", "High"), ("level", "None", None)]
    rules += [("yes_no", "Yes", "Yes"), ("yes_no", "No", "No"), ("yes_no", "Yes", "Yes"), ("level", "Lot", "High")]
    # Made-up spellings: near, ambiguous, blank, covered, padded, accented and very long ones.
    spelt = ["Hihg", "Hgh", "Médium", "Medum", "Lo", "Low ", "\tLow", "Lo", "Los", "", " ", "None", "Nonee", "High", None]
    spelt += ["Ye", "Yess", "N", "Altoo", "x" * 5000, "Low, Approx", "Mediumm", "Mediumm"]
    df = spark.createDataFrame([(v, w) for v, w in zip(spelt, reversed(spelt))], "a string, b string")
    maps = [("a", "level"), ("b", "level"), ("b", "yes_no")]
    values = Counter(("level", v) for v in spelt * 2) + Counter(("yes_no", v) for v in spelt)
    table = spark.createDataFrame(rules, "map_name string, source_value string, target_value string")
    found = suggest_rules(df, table, maps)
    assert sorted(map(tuple, found.collect())) == plain_suggestions(values, rules)
    adopted = table.unionByName(found.select(table.columns))
    again = suggest_rules(df, adopted, maps).select("map_name", "source_value")
    assert again.join(found, ["map_name", "source_value"]).isEmpty()
