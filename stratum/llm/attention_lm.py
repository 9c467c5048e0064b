"""Score texts with a small causal self-attention model over subword ids.

The model reads a text in blocks.  Each block sees itself, up to the token before
the one it predicts, and the block before it; so windows overlap, but every token
is scored once.  Attention mixes what came before into a choice among a few
token distributions, whose mixture is the prediction.  Frequent words have ids of
their own, so texts are shorter and the model sees more of them at once.

All training texts teach it, whole.  The weights get their starting values on the
driver from a few texts.  Then every task follows the gradient over all of its own
texts, and the mean of what the tasks learned is kept.  The token distributions are
estimated from every token on the way, and so is how often each word occurs.
"""

from __future__ import annotations

import base64
import math
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from numpy.lib.stride_tricks import as_strided
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.texts import lower_words, per_group, sampled, small_batches, stored

BLOCK = 16
STRETCH = 8  # blocks that are learned from together, as neighbours share their keys and values
MOST_OUTPUT, MOST_FIT = 4.0, 80.0  # bounds of output weights and attention
SQUARINGS = 7
LEAST = np.float32(1e-30)
LN10 = math.log(10)
END = b"\n"  # stands for the end of a text; no word contains it
REMEMBERED = 400_000
NOISE = 1 << 21  # places where a stretch of noise may begin


class Subwords:
    """Subword ids of words, remembered; the end of a text has an id of its own."""

    def __init__(self, ranks: dict[bytes, int]):
        self.coder = tiktoken.Encoding("words", pat_str=r" [^ ]+", mergeable_ranks=ranks, special_tokens={})
        self.end = max(ranks.values(), default=-1) + 1
        self.begins = np.zeros(self.end, bool)  # which ids begin a word, as only these have a space
        self.begins[[i for token, i in ranks.items() if token.startswith(b" ")]] = True
        self.known: dict[bytes, bytes] = {}

    def of(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words, each spelt with a leading space, and the end.

        Also where the ids of each of these begin.
        """
        return self.of_all([*words, END])

    def of_all(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Like ``of``, for words of several texts, each with its own END."""
        known = self.known
        found = list(map(known.get, words))
        try:
            ids = b"".join(found)
        except TypeError:  # some are new
            if len(known) > REMEMBERED:
                known.clear()
            new = self.spelt([word for word, ids in zip(words, found, strict=True) if ids is None])
            known.update((word, ids) for word, ids in new.items() if len(word) <= 64)
            found = [ids or new[word] for word, ids in zip(words, found, strict=True)]
            ids = b"".join(found)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        return np.frombuffer(ids, np.int32), np.cumsum(sizes) - sizes

    def spelt(self, words: list[bytes]) -> dict[bytes, bytes]:
        """The ids of each word; many at once, as a call for each would cost more than the work."""
        words = [word for word in dict.fromkeys(words) if word != END]
        ids = np.array(self.coder.encode_ordinary(b" ".join([b"", *words]).decode()), np.int32)
        starts = (np.flatnonzero(self.begins[ids]) * 4).tolist()
        ids = ids.tobytes()
        spelt = (ids[low:high] for low, high in zip(starts, [*starts, len(ids)][1:], strict=True))
        return {END: array("i", [self.end]).tobytes(), **dict(zip(words, spelt, strict=True))}


def read_ranks(path: str) -> dict[bytes, int]:
    """A tokenizer's subwords and ids, from a file of base64 text and number per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def with_words(ranks: dict[bytes, int], counts: dict[bytes, int], most: int = 20_000) -> dict[bytes, int]:
    """``ranks`` and ids for up to ``most`` whole words, those that shorten the texts most.

    The model then reads more of a text at once, in fewer steps.
    """
    subwords = Subwords(ranks)
    saved = {b" " + word: counts.get(word, 0) * (len(ids) // 4 - 1) for word, ids in subwords.spelt(list(counts)).items()}
    best = sorted((word for word, n in saved.items() if n > 0), key=lambda word: (-saved[word], word))
    return ranks | {word: i for i, word in enumerate(best[:most], subwords.end)}


class AttentionModel(NamedTuple):
    inputs: np.ndarray  # a vector per id; the last one stands before the first token
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    direct: np.ndarray
    output: np.ndarray
    places: np.ndarray  # added to the attention between two places of a window
    choices: np.ndarray  # per id, its chance in each of the token distributions


def in_rows(model: AttentionModel) -> np.ndarray:
    """All weights as rows as wide as an input vector; the input vectors come first."""
    return np.concatenate([w.reshape(-1, model.inputs.shape[1]) for w in model[:-1]])


def from_rows(rows: np.ndarray, like: AttentionModel) -> AttentionModel:
    """A model whose weights are views of ``rows``, with the shapes and choices of another."""
    ends = np.cumsum([w.size // rows.shape[1] for w in like[:-1]])
    parts = np.split(rows, ends[:-1])
    return AttentionModel(*(p.reshape(w.shape) for p, w in zip(parts, like, strict=False)), like.choices)


def windows(texts: list[np.ndarray], start: int) -> tuple[np.ndarray, ...]:
    """Blocks of (previous tokens, tokens, whether there is one), and which begin a text.

    Block 0 is empty, so each has one before it; empty ones fill the last stretch up.
    """
    counts = [-(-len(ids) // BLOCK) for ids in texts]
    total = 1 - (-sum(counts) // STRETCH) * STRETCH
    given, wanted = np.full((2, total * BLOCK), start, np.int32)
    there = np.zeros(total * BLOCK, bool)
    begins = np.zeros(total, bool)
    at = 1
    for ids, blocks in zip(texts, counts, strict=True):
        begins[at] = True
        low = at * BLOCK
        given[low + 1 : low + len(ids)] = ids[:-1]
        wanted[low : low + len(ids)] = ids
        there[low : low + len(ids)] = True
        at += blocks
    shape = (total, BLOCK)
    # Where there is no token, any that has a place in the token distributions will do.
    wanted = np.minimum(wanted, start - 1)
    return given.reshape(shape), wanted.reshape(shape), there.reshape(shape), begins


CAUSAL = np.concatenate([np.ones((BLOCK, BLOCK)), np.tri(BLOCK)], axis=1).astype(np.float32)


def row_sums(x: np.ndarray) -> np.ndarray:
    """Sums over the last axis, which stays; matrix products add up faster than sums do."""
    return (x.reshape(-1, x.shape[-1]) @ np.ones((x.shape[-1], 1), np.float32)).reshape(*x.shape[:-1], 1)


def projections(model: AttentionModel) -> np.ndarray:
    """The matrices that inputs are multiplied with, side by side."""
    return np.concatenate([model.query, model.key, model.value, model.direct], axis=1)


def with_before(x: np.ndarray) -> np.ndarray:
    """Each block of some stretches, but for the first, together with the one before; no copy."""
    stretch, row, column = x.strides
    shape = (len(x), x.shape[1] // BLOCK - 1, 2 * BLOCK, x.shape[2])
    return as_strided(x, shape, (stretch, BLOCK * row, row, column))


def attend(projected: np.ndarray, places: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, ...]:
    """Queries, keys, values, attention and hidden values of stretches of blocks.

    ``projected`` has the inputs of each stretch and of the block before it, times the
    ``projections``.  Blocks that begin a text don't see the one before.
    """
    width = projected.shape[2] // 4
    query, key, value, direct = (projected[..., low : low + width] for low in range(0, 4 * width, width))
    query = query[:, BLOCK:].reshape(*begins.shape, BLOCK, width)
    key, value = with_before(key), with_before(value)
    fits = query @ key.swapaxes(2, 3)
    np.exp(np.clip(fits, -MOST_FIT, MOST_FIT, out=fits), out=fits)
    fits *= places
    fits[begins, :, :BLOCK] = 0
    fits /= row_sums(fits)
    hidden = (fits @ value).reshape(len(projected), -1, width)
    hidden += direct[:, BLOCK:]
    return query, key, value, fits, np.tanh(hidden, out=hidden).reshape(-1, width)


def chosen(hidden: np.ndarray, output: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How much each token distribution is chosen, in any unit, and the root of that.

    This is (1 + x / 128) ** 128, which is close to exp(x), and costs less.
    """
    root = hidden @ (output / (1 << SQUARINGS))
    root += 1
    much = root * root
    for _ in range(SQUARINGS - 1):
        np.multiply(much, much, out=much)
    return much, root


class Reader:
    """Applies a model to texts; made once per task, as its tables are used again.

    Products of the inputs are looked up instead of being computed for each token.
    """

    def __init__(self, model: AttentionModel, at_once: int = 64):
        self.model, self.at_once = model, at_once
        self.projected = model.inputs @ projections(model)
        self.places = np.exp(model.places) * CAUSAL

    def log_chances(self, texts: list[np.ndarray]) -> np.ndarray:
        """The log10 probability of every id of the texts, each given what precedes it."""
        given, wanted, there, begins = windows(texts, len(self.model.inputs) - 1)
        chances = np.ones(there.shape, np.float32)
        for low in range(1, len(given), self.at_once):
            high = min(low + self.at_once, len(given))
            projected = self.projected.take(given[low - 1 : high].ravel(), axis=0)[None]
            hidden = attend(projected, self.places, begins[None, low:high])[-1]
            much, _ = chosen(hidden, self.model.output)
            likely = self.model.choices.take(wanted[low:high].ravel(), axis=0)
            own = np.einsum("nk,nk->n", much, likely) / row_sums(much).ravel()
            chances[low:high] = own.reshape(-1, BLOCK)
        return np.log10(np.maximum(chances[there], LEAST)).astype(np.float64)


class Learner:
    """Improves a model's weights step by step along the gradient (Adam)."""

    def __init__(self, model: AttentionModel, rate: float = 0.02):
        self.rows, self.rate = in_rows(model), rate
        self.model = from_rows(self.rows, model)  # changes with the rows
        self.first, self.second = np.zeros_like(self.rows), np.zeros_like(self.rows)
        self.always = np.arange(len(model.inputs), len(self.rows))
        self.steps = 0
        self.drawn = np.empty(0, np.float32)

    def step(self, table: np.ndarray, blocks: tuple[np.ndarray, ...], at: np.ndarray, slower: float) -> np.ndarray:
        """Follow the gradient of some stretches of blocks, at ``slower`` times the rate.

        ``at`` has the numbers of each stretch's blocks.  Returns, for each of their
        tokens, how likely it came from each of the token distributions in ``table``;
        zeros where there is no token.
        """
        given, wanted, there, begins = blocks
        model, width = self.model, self.rows.shape[1]
        seen = given[np.concatenate([at[:, :1] - 1, at], axis=1)].ravel()
        inputs, matrices = model.inputs.take(seen, axis=0), projections(model)
        projected = (inputs @ matrices).reshape(len(at), -1, 4 * width)
        q, k, v, a, h = attend(projected, np.exp(model.places) * CAUSAL, begins[at])
        g, root = chosen(h, model.output)
        fit = table.take(wanted[at].ravel(), axis=0)
        fit *= g
        real = there[at].reshape(-1, 1)
        g *= real / row_sums(g)
        fit *= real / np.maximum(row_sums(fit), LEAST)

        dz = (fit - g) / root
        dz /= at.size
        du = dz @ model.output.T
        du *= 1 - h * h
        dh = du.reshape(*at.shape, BLOCK, width)
        ds = dh @ v.swapaxes(2, 3)
        ds *= a
        ds -= a * row_sums(ds)
        # Gradients of the products; a block gets some from its own window and the next one.
        gradient = np.zeros((len(at), at.shape[1] + 1, BLOCK, 4 * width), np.float32)
        gradient[:, 1:, :, :width] = ds @ k
        gradient[:, 1:, :, 3 * width :] = dh
        for low, part in ((width, ds.swapaxes(2, 3) @ q), (2 * width, a.swapaxes(2, 3) @ dh)):
            gradient[:, 1:, :, low : low + width] = part[:, :, BLOCK:]
            gradient[:, :-1, :, low : low + width] += part[:, :, :BLOCK]
        gradient = gradient.reshape(-1, 4 * width)
        # Sorted by id, the parts of each input vector's gradient are added up in runs.
        order = np.argsort(seen, kind="stable")
        ids = seen[order]
        runs = np.flatnonzero(np.diff(ids, prepend=-1))
        parts = (
            np.add.reduceat((gradient @ matrices.T).take(order, axis=0), runs, axis=0),
            *np.split(inputs.T @ gradient, 4, axis=1),
            h.T @ dz,
            ds.sum((0, 1)),
        )
        self.move(np.concatenate([p.reshape(-1, width) for p in parts]), np.concatenate([ids[runs], self.always]), slower)
        return fit

    def move(self, gradient: np.ndarray, at: np.ndarray, slower: float) -> None:
        """Take a step with the rows of weights ``at``; the others have no gradient."""
        self.steps += 1
        speed = self.rate * min(1, self.steps / 50) * slower
        first = self.first[at] = 0.9 * self.first.take(at, axis=0) + 0.1 * gradient
        second = self.second[at] = 0.99 * self.second.take(at, axis=0) + 0.01 * gradient**2
        self.rows[at] += speed * first / (np.sqrt(second) + 1e-6)
        # Hidden values lie in -1 to 1, so this keeps the roots of what is chosen above zero.
        most = min(MOST_OUTPUT, 0.95 * (1 << SQUARINGS) / self.rows.shape[1])
        np.clip(self.model.output, -most, most, out=self.model.output)

    def read(
        self, texts: list[np.ndarray], table: np.ndarray, counted: np.ndarray, uses: np.ndarray, batch: int = 64
    ) -> None:
        """Learn from some texts; steps get smaller the more there have been.

        Adds each token to ``counted``, under one distribution.  It is drawn by how
        likely the token came from each, so sums over many tokens are as if every
        token had been split.  Shares times inverse exponential noise are greatest as
        often as the share says.  Adds to ``uses`` how often each row of weights, see
        ``in_rows``, was used.  The same texts in the same order give the same results.
        """
        ids, choices = table.shape
        blocks = windows(texts, ids)
        given, wanted, there, _ = blocks
        dice = np.random.default_rng(self.steps)
        cells = []
        for at in shuffled(len(given), batch, dice):
            fit = self.step(table, blocks, at, 1 / math.sqrt(max(1, self.steps / 100)))
            low = dice.integers(NOISE)
            fit *= self.noise(fit.size)[low : low + fit.size].reshape(fit.shape)
            cells.append((wanted[at].ravel() * choices + fit.argmax(1))[there[at].ravel()])
        np.add.at(counted.reshape(-1), np.concatenate(cells), 1.0)
        uses[: ids + 1] += np.bincount(given[there], minlength=ids + 1)
        uses[ids + 1 :] += there.sum()

    def noise(self, size: int) -> np.ndarray:
        """Inverse exponential noise, in which stretches of ``size`` may begin at NOISE places."""
        if len(self.drawn) < size + NOISE:
            drawn = np.random.default_rng(3).exponential(size=size + NOISE)
            self.drawn = (1 / np.maximum(drawn, 1e-9)).astype(np.float32)
        return self.drawn


def shuffled(blocks: int, batch: int, random: np.random.Generator) -> Iterator[np.ndarray]:
    """The numbers of all blocks but the first, in batches of stretches in random order."""
    order = random.permutation(np.arange(1, blocks).reshape(-1, STRETCH))
    for low in range(0, len(order), batch // STRETCH):
        yield order[low : low + batch // STRETCH]


def train_attention(
    texts: list[np.ndarray],
    usual: np.ndarray,
    width: int = 16,
    choices: int = 64,
    rounds: int = 8,
    batch: int = 128,
    rate: float = 0.02,
    prior: float = 200.0,
    seed: int = 5,
) -> AttentionModel:
    """Fit a model to a few texts; ``usual`` is each id's share of all tokens.

    ``width`` is a power of two.  Weights follow the gradient (Adam).  The token distributions are re-estimated
    from the tokens each was chosen for, on top of ``prior`` tokens spread as usual.
    """
    random = np.random.default_rng(seed)
    ids = len(usual)

    def normal(*shape):
        return (random.normal(0, 0.3, shape)).astype(np.float32)

    model = AttentionModel(
        inputs=normal(ids + 1, width),
        query=normal(width, width),
        key=normal(width, width),
        value=normal(width, width),
        direct=normal(width, width),
        output=normal(width, choices),
        places=np.zeros((BLOCK, 2 * BLOCK), np.float32),
        choices=np.repeat(usual[:, None], choices, 1).astype(np.float32),
    )
    if not texts:
        return model
    table = usual[:, None] * random.gamma(0.5, 2, (ids, choices))
    table = (table / table.sum(0)).astype(np.float32)
    blocks = windows(texts, ids)
    learner = Learner(model, rate)
    last = rounds * -(-(len(blocks[0]) - 1) // batch)
    for _ in range(rounds):
        counted = np.zeros((ids, choices), np.float32)
        for at in shuffled(len(blocks[0]), batch, random):
            fit = learner.step(table, blocks, at, 1 - (learner.steps + 1) / (last + 1))
            np.add.at(counted, blocks[1][at].ravel(), fit)
        table = counted + prior * usual[:, None]
        table = (table / table.sum(0)).astype(np.float32)
    return learner.model._replace(choices=table)


class Knowledge(NamedTuple):
    """What the training texts teach."""

    model: AttentionModel
    ranks: dict[bytes, int]  # subwords and whole words that the model knows
    frequent: dict[bytes, int]  # words with a fixed share of all tokens or more
    tokens: int
    distinct: int


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` over all texts, ends included; added up before the shuffle."""

    def count(batches):
        counts: Counter = Counter()

        def rows():
            return pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                ["word", "n"],
            )

        for batch in batches:
            for text in batch.column(0):
                counts.update(lower_words(text.as_py()))
                counts[END] += 1
                if len(counts) > REMEMBERED:
                    yield rows()
                    counts.clear()
        yield rows()

    return (
        docs.select("text")
        .mapInArrow(count, "word binary, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )


def subword_shares(counts: DataFrame, ranks: dict[bytes, int]) -> np.ndarray:
    """Each subword id's share of all, from the word counts; unseen ones get half a token."""

    def split(batches):
        subwords = Subwords(ranks)
        totals = np.zeros(subwords.end + 1, np.int64)
        for batch in batches:
            # The ids of all words of the batch, each as often as its word.
            ids, starts = subwords.of_all(batch.column(0).to_pylist())
            times = np.repeat(batch.column(1).to_numpy(), np.diff(starts, append=len(ids)))
            totals += np.bincount(ids, times, minlength=len(totals)).astype(np.int64)
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"id": seen, "n": totals[seen]})

    sums = counts.select("word", "n").mapInArrow(split, "id long, n long").groupBy("id").sum("n")
    shares = np.full(max(ranks.values(), default=-1) + 2, 0.5)
    for row in sums.collect():
        shares[row[0]] += row[1]
    return shares / shares.sum()


def chosen_tokens(
    texts: DataFrame, model: AttentionModel, ranks: dict[bytes, int], characters: int = 200_000
) -> np.ndarray:
    """How many tokens of all texts each distribution was likely chosen for, by id.

    The same pass teaches ``model``, whose weights change in place: every task follows
    the gradient over its own texts, and the changes are averaged by how many tokens
    used a weight.  So an id's vector learns wherever the id occurs.

    Every task adds up its own texts; Spark adds up the tasks' sums in two rounds, in
    parts that each hold some of the rows.  A row has an id's tokens by distribution,
    then some weights' changes times their uses, then these uses.
    """
    shared = texts.sparkSession.sparkContext.broadcast((ranks, tuple(model)))
    ids, choices = model.choices.shape
    start = in_rows(model)
    shape, parts = (len(start), choices + start.shape[1] + 1), 64

    def count(batches):
        ranks, arrays = shared.value
        before = AttentionModel(*arrays)
        subwords, learner = Subwords(ranks), Learner(before)
        totals = np.zeros(shape)
        counted, uses = np.zeros(before.choices.shape), totals[:, -1]
        group, size = [], 0
        for batch in batches:
            for text in batch.column(0):
                text = text.as_py()
                group.append(subwords.of(lower_words(text))[0])
                size += len(text or "")
                if size >= characters:
                    learner.read(group, before.choices, counted, uses)
                    group, size = [], 0
        if group:
            learner.read(group, before.choices, counted, uses)
        totals[:ids, :choices] = counted
        totals[:, choices:-1] = (learner.rows - in_rows(before)) * uses[:, None]
        lane = TaskContext.get().partitionId() % parts
        yield from packed(((part, totals[part::parts]) for part in range(parts)), lane)

    def packed(sums, lane=0):
        for part, values in sums:
            seen = np.flatnonzero(values.any(1)).astype(np.int32)
            if len(seen):
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": pa.array([part], pa.int32()),
                        "lane": pa.array([lane], pa.int32()),
                        "ids": [seen.tobytes()],
                        "sums": [values[seen].astype(np.float32).tobytes()],
                    }
                )

    def add(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, _, ids, sums in zip(*batch.columns, strict=True):
                part = part.as_py()
                if part not in totals:
                    totals[part] = np.zeros((len(range(part, shape[0], parts)), shape[1]))
                values = np.frombuffer(sums.as_py(), np.float32).reshape(-1, shape[1])
                totals[part][np.frombuffer(ids.as_py(), np.int32)] += values
        yield from packed(totals.items())

    kind = "part int, lane int, ids binary, sums binary"
    small_batches()
    sums = texts.select("text").mapInArrow(count, kind)
    for keys in (("part", "lane"), ("part",)):
        sums = sums.repartition(*keys).mapInArrow(add, kind)
    totals = np.zeros(shape)
    for row in sums.collect():
        at = np.frombuffer(row["ids"], np.int32) * parts + row["part"]
        totals[at] = np.frombuffer(row["sums"], np.float32).reshape(-1, shape[1])
    shared.unpersist()
    changed = start + totals[:, choices:-1] / np.maximum(totals[:, -1:], 1)
    for weights, learned in zip(model[:-1], from_rows(changed, model), strict=False):
        weights[...] = learned
    return totals[:ids, :choices]


def learn(
    texts: DataFrame,
    counts: DataFrame,
    ranks: dict[bytes, int],
    sample: int = 1000,
    longest: int = 20_000,
    share: float = 1e-6,
    prior: float = 200.0,
) -> Knowledge:
    """Train on all texts; ``counts`` are their word counts.

    The weights start from about ``sample`` texts, of longer ones from ``longest``
    characters that begin anywhere.  Then they learn from all texts, whole, as do the
    token distributions, on top of ``prior`` tokens spread as usual and half a token for
    every id.  Words making up ``share`` of all or more, so at most 1 / share, are kept
    at hand.
    """
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = counts.where(F.col("n") >= max(totals[0] * share, 2)).collect()
    leading = counts.where("n > 1").orderBy(F.desc("n"), "word").limit(100_000).collect()
    spare = F.greatest(F.length("text") - longest, F.lit(0)) + 1
    start = (1 + F.pmod(F.xxhash64("doc_id", "text"), spare)).cast("int")
    some = sampled(texts.where("text IS NOT NULL"), "doc_id", sample).select(
        "doc_id", F.substring("text", start, longest).alias("text")
    )
    ranks = with_words(ranks, {bytes(r["word"]): r["n"] for r in leading})
    subwords = Subwords(ranks)
    rows = sorted(some.select("doc_id", "text").collect(), key=lambda r: (str(r[0]), r[1]))
    usual = subword_shares(counts, ranks)
    model = train_attention([subwords.of(lower_words(r["text"]))[0] for r in rows], usual)
    table = chosen_tokens(texts, model, ranks)
    table += 0.5 * table.sum(0) / max(table.sum(), 1) + prior * usual[:, None]
    model = model._replace(choices=(table / table.sum(0)).astype(np.float32))
    words = {bytes(r["word"]): r["n"] for r in frequent}
    return Knowledge(model, ranks, words, totals[0], totals[1])


PARTS = (
    "n_tokens long, n_known long, base_score double, score double, "
    "rare array<struct<word: binary, logs: array<double>>>"
)


def score_texts(
    docs: DataFrame, training: DataFrame, ranks: dict[bytes, int], share: float = 1e-6
) -> DataFrame:
    """``docs`` without their text, with the log10 probability of each text.

    ``score`` is the model's: every word's chance is the mean of what attention
    gives its subwords and of its smoothed share of the training tokens.
    ``base_score`` rates words by their smoothed counts alone.  ``n_tokens`` counts
    the words and the end, ``n_known`` those seen in ``training``, and
    ``train_tokens`` all of its tokens.  NULL, empty and blank texts are just an
    end.  Repeated rows give repeated results.  Columns of these names are replaced.
    Words of less than ``share`` of the training tokens get their counts by a join,
    with the same results.
    """
    spark = docs.sparkSession
    counts = stored(word_counts(training))
    known = learn(training, counts, ranks, share=share)
    ranks = known.ranks
    total, distinct = known.tokens, known.distinct
    # Broadcasts hold plain values, which executors can read without this module.
    shared = spark.sparkContext.broadcast((ranks, tuple(known.model), known.frequent))
    floor = total + 0.5 * (distinct + 1)
    names = ["row", "n_tokens", "n_known", "base_score", "score", "rare"]
    others = [c for c in docs.columns if c not in (*names, "text", "train_tokens")]

    def prepare():
        ranks, arrays, frequent = shared.value
        subwords, reader = Subwords(ranks), Reader(AttentionModel(*arrays))
        shares = {w: (n + 0.5) / floor for w, n in frequent.items()}

        def of(texts):
            words, firsts = [], []
            for text in texts:
                firsts.append(len(words))
                words += lower_words(text)
                words.append(END)
            ids, starts = subwords.of_all(words)
            logs = np.add.reduceat(reader.log_chances(np.split(ids, starts[firsts[1:]])), starts)
            counted = np.fromiter(map(shares.get, words, repeat(0.0)), float, len(words))
            usual = counted > 0
            rare: list[dict[bytes, list[float]]] = [{} for _ in texts]
            at = np.flatnonzero(~usual)
            owners = np.searchsorted(firsts, at, side="right") - 1
            for owner, i, log in zip(owners.tolist(), at.tolist(), logs[at].tolist(), strict=True):
                rare[owner].setdefault(words[i], []).append(log)
            mixed = np.where(usual, (np.exp(logs * LN10) + counted) / 2, 0.5)
            counted[at] = 1  # adds nothing; so do the words themselves until they are joined
            sums = (np.add.reduceat(x, firsts).tolist() for x in (usual.astype(int), np.log10(counted), np.log10(mixed)))
            sizes = np.diff(firsts, append=len(words)).tolist()
            return list(zip(sizes, *sums, (list(r.items()) for r in rare), strict=True))

        return of

    scored = stored(
        docs.select(F.struct(*others).alias("own"), per_group(prepare, PARTS)("text").alias("found"))
        .select("own", "found.*")
        .withColumn("row", F.monotonically_increasing_id())
    )

    def mixed(log, counted):
        most = F.greatest(log, counted)
        return most + F.log10(F.pow(F.lit(10.0), log - most) + F.pow(F.lit(10.0), counted - most))

    rare = (
        scored.select("row", F.explode("rare").alias("r"))
        .select("row", "r.*")
        .join(counts, "word", "left")
        .select(
            "row",
            "n",
            "logs",
            F.size("logs").alias("times"),
            F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(floor)).alias("counted"),
        )
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("rare_known"),
            F.sum(F.col("times") * F.col("counted")).alias("rare_base"),
            F.sum(
                F.aggregate("logs", F.lit(0.0), lambda added, log: added + mixed(log, F.col("counted")))
            ).alias("rare_score"),
        )
    )
    return scored.join(rare, "row", "left").select(
        "own.*",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"),
    )
