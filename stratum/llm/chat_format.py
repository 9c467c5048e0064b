"""Render conversations as training text that can be read back exactly.

A turn becomes ``<|im_start|>role<|im_sep|>text<|im_end|>``.  Texts may contain
such marks themselves: each turn is rendered, parsed again and compared with its
source, and where they differ its content is escaped and compared again.  All steps are Spark's own
functions, so no row leaves the JVM.

Escaping puts a backslash between ``<`` and ``|``; the reader takes one out of
every ``<\\|``, ``<\\\\|`` and so on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def rendered_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit(SEPARATOR), text, F.lit(END))


def parsed_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of role and text.

    Everything after a start mark, up to the next one, is a turn; it splits at its
    first separator and stops at its first end mark.
    """
    pieces = F.split(formatted, r"<\|im_start\|>", -1)
    turns = F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 1, F.lit(0)))

    def turn(piece: Column) -> Column:
        inside = F.substring_index(piece, END, 1)
        role = F.substring_index(inside, SEPARATOR, 1)
        text = F.substr(inside, F.length(role) + len(SEPARATOR) + 1)
        return F.struct(unescaped(role).alias("role"), unescaped(text).alias("text"))

    return F.transform(turns, turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """conv_id and ``formatted``, from rows of conv_id, turn, role and text.

    Turns follow their numbers; equal numbers follow the rendered turns, and NULL
    numbers come first.  A NULL role or text is empty.  Repeated rows are turns
    of their own.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))

    def same(turn: Column) -> Column:
        back = parsed_turns(turn)
        return (F.size(back) == 1) & (back[0]["role"] == role) & (back[0]["text"] == text)

    plain, safe = rendered_turn(role, text), rendered_turn(escaped(role), escaped(text))
    lost = F.raise_error(F.lit("A turn can't be read back from its formatted text")).cast("string")
    out = F.when(same(plain), plain).when(same(safe), safe).otherwise(lost)
    return (
        turns.select(
            "conv_id",
            F.struct("turn", out.alias("out")).alias("t"),
        )
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("t")).alias("turns"))
        .select("conv_id", F.array_join(F.col("turns.out"), "").alias("formatted"))
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what a reader finds in each formatted conversation.

    The loss covers the texts of assistant turns, without marks.
    """
    turns = F.col("turns")
    learned = F.array_join(
        F.transform(F.filter(turns, lambda t: t["role"] == LEARNED_ROLE), lambda t: t["text"]), ""
    )
    whole = F.array_join(
        F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""
    )
    return formatted.select(
        "conv_id", F.length("formatted").alias("size"), parsed_turns(F.col("formatted")).alias("turns")
    ).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.col("size").cast("long").alias("formatted_chars"),
    )
