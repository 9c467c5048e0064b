"""Conversation repair against trying all edits, and on made-up conversations."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from stratum.llm import chat_repair

KINDS = "conv_id long, turn long, role string, text string, fault int, at string"


def all_edits(symbols: tuple[int, ...], most: int):
    """Cost and letters of every way to repair a conversation, up to a cost."""

    def go(i: int, roles: str, cost: int, letters: str):
        if cost > most:
            return
        if i == len(symbols) and re.fullmatch("(s?(ua)+)?", roles):
            yield cost, letters
        if not letters.endswith("II"):
            for role in "ua":
                yield from go(i, roles + role, cost + 3, letters + "I")
        if i < len(symbols):
            yield from go(i + 1, roles, cost + 4, letters + "D")
            if symbols[i]:
                role, cut_off = divmod(symbols[i] - 1, 2)
                yield from go(i + 1, roles + "suax"[role], cost + 3 * cut_off, letters + "K")
                for new in "ua":
                    yield from go(i + 1, roles + new, cost + 3 + 3 * cut_off, letters + "R")

    return go(0, "", 0, "")


def test_edits_are_the_cheapest_and_least():
    dice = random.Random(3)
    cases = [c for n in range(3) for c in product(range(9), repeat=n)]
    cases += [tuple(dice.choices(range(9), k=dice.randint(3, 5))) for _ in range(60)]
    for symbols in cases:
        assert chat_repair.cheapest_edits(bytes(symbols)) == min(all_edits(symbols, 4 * len(symbols))), symbols


def rows_of(conv_id: int, *turns: tuple) -> list[tuple]:
    return [(conv_id, *turn, 1, "x") for turn in turns]


# Made up for these tests: damaged conversations, and what should be left of them.
DAMAGED = [
    *rows_of(1, (1, "user", "Hi."), (2, "assistant", "Yes?")),
    *rows_of(2, (1, "system", "Be brief."), (4, "user", "Hi."), (4, "user", "Hi."), (5, "assistant", "Cut off")),
    *rows_of(3, (None, "user", " \n"), (None, None, None)),
    *rows_of(4, (1, "user", "First."), (2, "user", "Second.")),
    *rows_of(5, (0, "user", "word " * 200_000 + "."), (1, "tool", "Done.")),
]


def test_report_and_repaired_turns(spark):
    turns = spark.createDataFrame(DAMAGED, KINDS)
    found = {r["conv_id"]: tuple(r)[1:-1] for r in chat_repair.repair_report(turns).collect()}
    assert found == {  # gaps, blank, duplicate, truncated, illegal, cost, edits
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (2, 0, 1, 1, 1, 7, "KKDK"),
        3: (0, 2, 0, 0, 1, 8, "DD"),
        4: (0, 0, 0, 0, 1, 3, "KR"),
        5: (0, 0, 0, 0, 1, 3, "KR"),
    }
    rows = chat_repair.repair_conversations(turns).orderBy("conv_id", "turn").collect()
    assert [(r["conv_id"], r["role"], r["text"], r["edit"]) for r in rows if r["conv_id"] < 5] == [
        (1, "user", "Hi.", "K"),
        (1, "assistant", "Yes?", "K"),
        (2, "system", "Be brief.", "K"),
        (2, "user", "Hi.", "K"),
        (2, "assistant", "Cut off", "K"),
        (4, "user", "First.", "K"),
        (4, "assistant", "Second.", "R"),
    ]
    digests = {r["conv_id"]: r["repaired_sha256"] for r in chat_repair.repair_report(turns).collect()}
    for conv_id in range(1, 6):
        lines = "\n".join(f"{r['role']}:{r['text']}" for r in rows if r["conv_id"] == conv_id)
        assert digests[conv_id] == hashlib.sha256(lines.encode()).hexdigest()


def test_long_conversation_and_no_rows(spark):
    turns = spark.range(50_000).selectExpr(
        "1 AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role", "concat('Turn ', id, '.') AS text"
    )
    assert chat_repair.repair_report(turns).first()["audit"] == "K" * 50_000
    assert chat_repair.repair_report(turns.limit(0)).isEmpty()
    assert chat_repair.repair_conversations(turns.limit(0)).isEmpty()
