"""Repair the structure of conversations at the least cost.

A sound conversation has user and assistant in turn, after at most one system turn.
Turns may be kept, given another role or deleted, and empty ones inserted; the
cheapest edits win, and of equally cheap ones those whose letters come first.

What the rest of a conversation costs from each state is a vector of four numbers.
Less their minimum, only a few such vectors exist, so tables hold how every block of
four turns changes each of them.  Conversations are solved from their end by looking
blocks up; then each block is expanded again, backward from the vector at its end, to
choose the edits from the front.  That way ties are settled by the letters alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import chain, groupby, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# States: nothing yet, after the system's turn, after a user's, after an assistant's.
BEGIN, SYSTEM, ASKED, ANSWERED = range(4)
# Where a turn of each role may lead from each state; no entry: nowhere.
ASK = {BEGIN: ASKED, SYSTEM: ASKED, ANSWERED: ASKED}
ANSWER = {ASKED: ANSWERED}
KEPT = ({BEGIN: SYSTEM}, ASK, ANSWER, {})  # by role: system, user, assistant, another
ADDED = ASK | ANSWER
ROLES = {ASKED: "user", ANSWERED: "assistant"}
RENAME, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
AT_END = (0, 6, 3, 0)  # what completing the conversation costs from each state

# A turn's symbol: 0 if it has to go, else 1 + 2 * role + 1 if it is cut off.
SYMBOLS = 9
TURNS = 4  # in a block
SPACES = r"[\x20\x09-\x0D]"


def options(symbol: int, state: int) -> Iterator[tuple[str, int, int]]:
    """Letter, cost and next state of each way to deal with a turn."""
    yield "D", DELETE, state
    if symbol:
        role, cut_off = divmod(symbol - 1, 2)
        if state in KEPT[role]:
            yield "K", TRUNCATED * cut_off, KEPT[role][state]
        yield "R", RENAME + TRUNCATED * cut_off, ADDED[state]


def costs_before(symbol: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """The costs from each state before a turn, by those after it."""
    costs = [min(cost + after[to] for _, cost, to in options(symbol, state)) for state in range(4)]
    for _ in range(3):  # as many insertions can be of use in a row
        costs = [min(cost, INSERT + costs[ADDED[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


class Tables(NamedTuple):
    """Normalised cost vectors, and what turns and blocks make of them.

    ``before[v, s]`` is the vector before symbol ``s`` if ``v`` comes after it, and
    ``added[v, s]`` what was taken off; the block tables are the same for blocks.
    """

    vectors: list[tuple[int, ...]]
    before: np.ndarray
    added: np.ndarray
    block_before: np.ndarray
    block_added: np.ndarray


@cache
def tables() -> Tables:
    vectors, steps = [AT_END], []
    for vector in vectors:  # grows until no new vector comes up
        for symbol in range(SYMBOLS):
            costs = costs_before(symbol, vector)
            least = min(costs)
            normal = tuple(cost - least for cost in costs)
            if normal not in vectors:
                vectors.append(normal)
            steps.append((vectors.index(normal), least))
    before, added = np.array(steps, np.int32).reshape(-1, SYMBOLS, 2).transpose(2, 0, 1)
    at = np.arange(len(vectors))[:, None]
    symbols = np.array(list(product(range(SYMBOLS), repeat=TURNS)))
    block, total = np.repeat(at, len(symbols), 1), 0
    for i in reversed(range(TURNS)):
        total = total + added[block, symbols[:, i]]
        block = before[block, symbols[:, i]]
    return Tables(vectors, before, added, block, total)


@cache
def first_edits(after: int, symbol: int, state: int) -> tuple[str, int]:
    """The least letters that deal with a turn at the least cost, and the next state."""
    known = tables()
    later = known.vectors[after]
    costs = [c + int(known.added[after, symbol]) for c in known.vectors[known.before[after, symbol]]]
    letters = ""
    while True:
        ways = {letter: to for letter, cost, to in options(symbol, state) if cost + later[to] == costs[state]}
        if "D" not in ways and INSERT + costs[ADDED[state]] == costs[state]:
            letters, state = letters + "I", ADDED[state]
            continue
        letter = min(ways)
        return letters + letter, ways[letter]


def cheapest_edits(symbols: bytes) -> tuple[int, str]:
    """The cost and the letters of a conversation's edits."""
    known = tables()
    whole = len(symbols) // TURNS * TURNS
    vector, cost = 0, 0
    for symbol in reversed(symbols[whole:]):
        cost += int(known.added[vector, symbol])
        vector = int(known.before[vector, symbol])
    codes = np.frombuffer(symbols[:whole], np.uint8).reshape(-1, TURNS) @ SYMBOLS ** np.arange(TURNS)[::-1]
    ends = np.zeros(len(codes) + 1, np.int32)
    for i in reversed(range(len(codes))):
        ends[i + 1] = vector
        cost += int(known.block_added[vector, codes[i]])
        vector = int(known.block_before[vector, codes[i]])
    cost += known.vectors[vector][BEGIN]
    state, letters = BEGIN, []
    for start in range(0, len(symbols), TURNS):
        block = symbols[start : start + TURNS]
        inner = [int(ends[start // TURNS + 1]) if start < whole else 0]
        for symbol in reversed(block[1:]):
            inner.append(int(known.before[inner[-1], symbol]))
        for symbol, after in zip(block, reversed(inner), strict=True):
            edits, state = first_edits(after, symbol, state)
            letters.append(edits)
    letters.append("I" * (AT_END[state] // INSERT))
    return cost, "".join(letters)


def repaired_turns(letters: str, turns: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """The letter, role and text of each turn that is left, from the given roles and texts."""
    given, state = iter(turns), BEGIN
    for letter in letters:
        role, text = ("", "") if letter == "I" else next(given)
        if letter == "K":
            state = SYSTEM if role.startswith("s") else ADDED[state]
        elif letter != "D":
            state = ADDED[state]
            role = ROLES[state]
        if letter != "D":
            yield letter, role, text


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Every turn twice, sorted by conversation: first without texts, then with them.

    So a task can settle a conversation's edits before its texts pass by, and holds
    one byte for each turn, never the texts.
    """
    role, text = (F.coalesce(name, F.lit(" ")) for name in ("role", "text"))
    initial = F.substring("role", 1, 1)
    last = F.substring(F.regexp_replace("text", f"{SPACES}+\\z", ""), -1, 1)
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    fault = (
        F.when(last == "", "blank")
        .when(F.col("seen") > 1, "duplicate")
        .when(~last.isin(*".!?"), "truncated")
        .otherwise("")
    )
    kind = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), 0).otherwise(
        1 + 2 * kind + F.when(F.col("fault") == "truncated", 1).otherwise(0)
    )
    return (
        turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
        .repartition("conv_id")
        .withColumn("seen", F.row_number().over(same))
        .withColumn("fault", fault)
        .withColumn("symbol", symbol)
        .withColumn("at", F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")))
        .select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("whole"))
        .withColumn("text", F.when(F.col("whole"), F.col("text")))
        .sortWithinPartitions("conv_id", "whole", "at")
    )


def diagnosed(rows: Iterable[dict]) -> tuple[dict, str]:
    """What is wrong with a conversation, and the letters of its edits."""
    faults = {"blank": 0, "duplicate": 0, "truncated": 0, "": 0}
    symbols, illegal, before = bytearray(), 0, None
    numbers, first, last = 0, None, None
    for row in rows:
        faults[row["fault"]] += 1
        symbols.append(row["symbol"])
        initial = row["role"][:1]
        illegal += before is not None and before + initial not in ("su", "ua", "au")
        before = initial
        if row["turn"] is not None and row["turn"] != last:
            first = row["turn"] if first is None else first
            last = row["turn"]
            numbers += 1
    cost, letters = cheapest_edits(bytes(symbols))
    found = {name: faults[name] for name in ("blank", "duplicate", "truncated")}
    gaps = last - first + 1 - numbers if numbers else 0
    return {"gaps": gaps, **found, "illegal": illegal, "cost": cost, "audit": letters}, letters


def by_conversation(turns: DataFrame, work: Callable, kinds: str) -> DataFrame:
    """Rows that ``work`` makes of each conversation: its id, findings and repaired turns."""
    result = StructType([turns.schema["conv_id"], *StructType.fromDDL(kinds)])
    schema = to_arrow_schema(result)

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, own in groupby(rows, key=lambda row: row["conv_id"]):
            passes = groupby(own, key=lambda row: row["whole"])
            found, letters = diagnosed(next(passes)[1])
            texts = ((row["role"], row["text"]) for row in next(passes)[1])
            yield from work(conv_id, found, repaired_turns(letters, texts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size = [], 0
        for row in repaired(batches):
            out.append(row)
            size += 100 + len(row.get("text") or row.get("audit") or "")
            if size >= 1_000_000:
                yield pa.RecordBatch.from_pylist(out, schema=schema)
                out, size = [], 0
        yield pa.RecordBatch.from_pylist(out, schema=schema)

    return ordered_turns(turns).mapInArrow(run, result)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, turn (from 0), role, text and ``edit``.

    Takes rows of conv_id, turn, role and text; a NULL role or text is one space.
    Turns follow their numbers, NULL first, then role and text.  A turn without
    words, or with the role and text of an earlier one, is deleted, so of repeated
    rows one stays.  ``edit`` is K (kept), R (given this role) or I (inserted).
    A conversation of which nothing is left has no rows.
    """

    def work(conv_id, found: dict, repaired: Iterable) -> Iterator[dict]:
        for at, (letter, role, text) in enumerate(repaired):
            yield {"conv_id": conv_id, "turn": at, "role": role, "text": text, "edit": letter}

    return by_conversation(turns, work, "turn long, role string, text string, edit string")


def repair_report(turns: DataFrame) -> DataFrame:
    """Per conversation: its faults, the cost and letters of its edits, and a digest.

    ``gaps`` counts missing turn numbers and ``illegal`` neighbours in the wrong order.
    ``audit`` also has D for each deleted turn.  The digest covers the repaired turns
    as lines of ``role:text``.  For input rows see ``repair_conversations``.
    """

    def work(conv_id, found: dict, repaired: Iterable) -> Iterator[dict]:
        digest = hashlib.sha256()
        lines = (f"{role}:{text}".encode() for _, role, text in repaired)
        for part in chain.from_iterable((b"\n", line) if i else (line,) for i, line in enumerate(lines)):
            digest.update(part)
        yield {"conv_id": conv_id, **found, "repaired_sha256": digest.hexdigest()}

    counts = ", ".join(f"{n} long" for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    return by_conversation(turns, work, f"{counts}, audit string, repaired_sha256 string")

