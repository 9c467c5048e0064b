"""Encode texts as SentencePiece ids, and decode them.

The best segmentation of a text is a shortest path over piece boundaries.  Two
pieces may follow each other only if merging, by the model's own priorities,
would leave them apart; that makes the path unique and equal to what the model's
merges produce.  The search streams: it looks back no farther than the longest
piece is long, and commits ids as soon as the paths to all boundaries still in
reach run through one boundary.  The start of a word always is one, as no piece
has a space inside, so words are solved once and remembered.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.texts import small_batches

SPACE = "▁"  # how pieces write a space
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# The same, but letters apart from other characters, superscript digits among them.
LETTER_WORD = re.compile(
    rf"{SPACE}*(?:[^\W\d_¹²³]+|(?:(?!{SPACE})[\W\d_¹²³])+)|{SPACE}+"
)
REMEMBERED = 400_000


class Piece(NamedTuple):
    """A piece's id, when its merge takes place (sooner is lower), and its two halves."""

    id: int
    turn: float
    left: str
    right: str


class PieceModel(NamedTuple):
    """All pieces by text, and where the 256 pieces of single bytes begin.

    ``word`` matches the longest stretches between boundaries that no piece crosses.
    """

    pieces: dict[str, Piece]
    first_byte: int
    size: int
    word: re.Pattern


def last_merge(piece: str, turns: dict[str, float]) -> tuple[str, str] | None:
    """The two parts that merge last into the piece; None if merges never form it."""
    parts = list(piece)
    while len(parts) > 2:
        never = (math.inf, 0)
        turn, at = min((turns.get(a + b, math.inf), i) for i, (a, b) in enumerate(pairwise(parts)))
        if (turn, 0) >= never:
            return None
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return (parts[0], parts[1]) if len(parts) == 2 else ("", "")


def read_piece_model(path: str) -> PieceModel:
    """Read a SentencePiece model of merges with byte fallback (a driver's file)."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    ids = {
        model.id_to_piece(i): i
        for i in range(size)
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    }
    turns = {p: -model.get_score(i) for p, i in ids.items() if len(p) > 1}
    pieces = {}
    for piece, i in ids.items():
        halves = last_merge(piece, turns)
        if halves:
            pieces[piece] = Piece(i, turns.get(piece, -1.0), *halves)
    unmixed = all(LETTER_WORD.fullmatch(piece) for piece in pieces)
    word = LETTER_WORD if unmixed else WORD
    return PieceModel(pieces, model.piece_to_id("<0x00>"), size, word)


class Encoder:
    """Encodes and decodes texts; remembers words, so it is made once per task."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.longest = max(map(len, model.pieces), default=1)
        self.reach: dict[str, int] = {}  # the longest piece with the same last two characters
        for piece in model.pieces:
            self.reach[piece[-2:]] = max(self.reach.get(piece[-2:], 1), len(piece))
        self.fitting: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}
        self.shown = [b""] * model.size
        for piece, known in model.pieces.items():
            self.shown[known.id] = piece.replace(SPACE, " ").encode()
        for byte in range(256):
            self.shown[model.first_byte + byte] = bytes([byte])

    def fits(self, left: str, right: str) -> bool:
        """Whether merging keeps the two pieces apart when they are neighbours.

        Goes back through the merges that formed them, latest first.  They stay apart
        unless the parts that met at their border at some time would have merged
        before either of them merged with its other neighbour.
        """
        if len(self.fitting) >= REMEMBERED:
            self.fitting.clear()
        known = self.fitting[left, right] = not left or self.stay_apart(left, right)
        return known

    def stay_apart(self, left: str, right: str) -> bool:
        pieces, single = self.model.pieces, Piece(-1, -1.0, "", "")
        left_ends = right_ends = math.inf  # when each part merges with its other neighbour
        while True:
            both = pieces.get(left + right)
            if both and both.turn < left_ends and both.turn <= right_ends:
                return False
            a, b = pieces.get(left, single), pieces.get(right, single)
            if not (a.left or b.left):
                return True
            if a.turn > b.turn or (a.turn == b.turn and not b.left):
                left, left_ends = a.right, a.turn
            else:
                right, right_ends = b.left, b.turn

    def pieces(self, text: str) -> Iterator[str]:
        """The pieces of the text, committed while it is read."""
        known, longest, reaches, fitting = self.model.pieces, self.longest, self.reach, self.fitting
        base, starts, lasts = 0, [0], [""]  # of the best path to each boundary since base
        for end in range(1, len(text) + 1):
            reach = reaches.get(text[end - 2 : end], 1) if end > 1 else 1
            for start in range(end - 1, max(base, end - reach) - 1, -1):
                piece = text[start:end]
                if piece in known or start == end - 1:
                    pair = lasts[start - base], piece
                    fits = fitting.get(pair)
                    if fits or fits is None and self.fits(*pair):
                        break
            starts.append(start)
            lasts.append(piece)
            if end - base >= 8 * longest:
                alive = set(range(end - longest + 1, end + 1))
                while len(alive) > 1:
                    latest = max(alive)
                    alive.remove(latest)
                    alive.add(starts[latest - base])
                common = alive.pop()
                yield from self.traced(base, common, starts, lasts)
                starts, lasts, base = starts[common - base :], lasts[common - base :], common
        yield from self.traced(base, len(text), starts, lasts)

    @staticmethod
    def traced(base: int, end: int, starts: list[int], lasts: list[str]) -> list[str]:
        path = []
        while end > base:
            path.append(lasts[end - base])
            end = starts[end - base]
        return path[::-1]

    def word_ids(self, word: str) -> bytes:
        """The ids of one word, as 32-bit integers; characters without a piece go by bytes."""
        out = []
        for piece in self.pieces(word):
            known = self.model.pieces.get(piece)
            out += [known.id] if known else self.byte_ids(piece)
        return np.array(out, np.int32).tobytes()

    def byte_ids(self, text: str) -> list[int]:
        return [self.model.first_byte + b for b in text.encode()]

    def encode(self, text: str | None) -> bytes:
        """The ids of the text, as 32-bit integers; NULL and empty texts have none."""
        if not text:
            return b""
        if SPACE in text:
            # The character that stands for a space in pieces is itself spelt in bytes.
            mark = np.array(self.byte_ids(SPACE), np.int32).tobytes()
            first, *rest = text.split(SPACE)
            return mark.join([self.solved(" " + first), *map(self.solved, rest)])
        return self.solved(" " + text)

    def solved(self, text: str) -> bytes:
        known, out = self.words, []
        for word in self.model.word.findall(text.replace(" ", SPACE)):
            ids = known.get(word)
            if ids is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                ids = self.word_ids(word)
                if len(word) <= 64:
                    known[word] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.shown.__getitem__, ids.tolist())).decode()[1:]


def encoded(text: Column | str, model: PieceModel) -> Column:
    """The ids of each text, as an array; empty for NULL and empty texts."""
    small_batches()

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(model)
        for texts in batches:
            rows = [encoder.encode(t.as_py()) for t in texts]
            ends = np.cumsum([0, *(len(r) // 4 for r in rows)])
            yield pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(rows), np.int32))
            )

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, returnType="array<int>").asNondeterministic()(text)


def decoded(ids: Column | str, model: PieceModel) -> Column:
    """The texts that arrays of ids stand for; empty for NULL and no ids."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(model)
        for rows in batches:
            yield pa.array(
                (encoder.decode(r.values.to_numpy()) if r.is_valid else "" for r in rows), pa.string()
            )

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, returnType="string").asNondeterministic()(ids)


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Per document its ids, their number, and whether they decode to the same text.

    NULL and empty texts have no ids and count as the same.  Repeated rows give
    repeated results; columns besides doc_id and text are not read.
    """
    ids = docs.select("doc_id", "text", encoded("text", model).alias("ids"))
    same = decoded("ids", model) == F.coalesce("text", F.lit(""))
    return ids.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_ids"), same.alias("round_trip")
    )
