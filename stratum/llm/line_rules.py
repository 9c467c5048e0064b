"""Keep or drop documents by how many of their lines are content.

Every line gets a label, content or boilerplate, by a linear-chain conditional
random field: line features give each label a score, transition weights tie
neighbouring lines together, and Viterbi decoding finds the best labelling of
the whole document.  A document is kept if enough of its words' characters lie
on content lines.  Simple counts (length, symbols, repeats) come along, and two
of them are hard rules.
"""

from __future__ import annotations

import hashlib
import math
import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.texts import SPACE_BYTES, per_text, sampled, struct_columns

SYMBOLS = b"#*$%&|<>"
FEATURES = (
    "bias",
    "log_words",
    "word_length",
    "symbols_per_word",
    "shouts_per_word",
    "upper_share",
    "digit_share",
    "repeated_words",
    "seen_before",
    "stops_per_word",
)
UPPER = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
RESULT = COUNTS + ", base_failed boolean, kept boolean, n_lines long, content_share double"


def repeated_window_words(words: list, window: int = 3) -> int:
    """Words inside any window of ``window`` words that occurs twice or more."""
    n = len(words)
    if n <= window:
        return 0
    number: dict = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, n)
    codes = ids[: n - window + 1]
    for k in range(1, window):
        codes = codes * len(number) + ids[k : n - window + 1 + k]
        if len(number) > 2_000_000 or k < window - 1 and len(number) ** (k + 2) >= 1 << 62:
            codes = np.unique(codes, return_inverse=True)[1].astype(np.int64)
    _, which, times = np.unique(codes, return_inverse=True, return_counts=True)
    twice = times[which] > 1
    covered = np.zeros(n, bool)
    for k in range(window):
        covered[k : n - window + 1 + k] |= twice
    return int(covered.sum())


def line_features(line: bytes, words: list[bytes], seen: bool) -> tuple[float, ...]:
    """The values named in ``FEATURES`` for one line that has words."""
    n, size = len(words), len(line)
    return (
        1.0,
        math.log1p(n) / 4,
        min(size / n, 30) / 10,
        min((size - len(line.translate(None, SYMBOLS))) / n, 3),
        min(line.count(b"!") / n, 3),
        (size - len(line.translate(None, UPPER))) / size,
        (size - len(line.translate(None, DIGITS))) / size,
        1 - len(set(words)) / n if n > 3 else 0.0,
        float(seen),
        min((line.count(b".") + line.count(b",")) / n, 0.2) * 5,
    )


def described_lines(raw: bytes) -> tuple[np.ndarray, np.ndarray, int]:
    """Features and characters of all lines with a word; how many repeat earlier ones."""
    seen: set[bytes] = set()
    rows, sizes, again = [], [], 0
    for line in raw.split(b"\n"):
        words = line.split()
        if words:
            repeated = line in seen
            again += repeated
            seen.add(line)
            rows.append(line_features(line, words, repeated))
            sizes.append(sum(map(len, words)))
    return np.array(rows).reshape(-1, len(FEATURES)), np.array(sizes, float), again


def line_keys(raw: bytes) -> list[int]:
    """A hash of every line with a word, without the spaces around it."""
    return [
        int.from_bytes(hashlib.blake2b(line, digest_size=8).digest(), "little", signed=True)
        for line in map(bytes.strip, raw.split(b"\n"))
        if line
    ]


def viterbi(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The best 0/1 labels for a chain: ``scores[i]`` for 1 over 0, ``moves`` between."""
    (stay0, to1), (to0, stay1) = moves.tolist()
    zero = one = 0.0
    from0, from1 = [], []
    for s in scores.tolist():
        a, b = zero + stay0, one + to0
        c, d = zero + to1, one + stay1
        from0.append(b > a)
        from1.append(d >= c)
        zero, one = (b if b > a else a), (d if d >= c else c) + s
    label = int(one >= zero)
    labels = np.empty(len(scores), np.int8)
    for i in range(len(scores) - 1, -1, -1):
        labels[i] = label
        label = int(from1[i] if label else from0[i])
    return labels


def fit_chain(
    chains: list[tuple[np.ndarray, np.ndarray]], steps: int = 80, rate: float = 0.5
) -> tuple[np.ndarray, np.ndarray]:
    """Feature and transition weights that make the given labellings likeliest.

    Gradient ascent on the conditional log-likelihood; expected counts come from
    the forward-backward recursion, run over all chains of a sample at once.
    With no chains, or one label only, all weights but the bias stay zero and
    every line is content.
    """
    width = len(FEATURES)
    weights, moves = np.zeros(width), np.zeros((2, 2))
    labels = np.concatenate([y for _, y in chains]) if chains else np.zeros(0)
    if not len(labels) or labels.min() == labels.max():
        weights[0] = 1.0
        return weights, moves
    longest = max(len(y) for _, y in chains)
    x = np.zeros((len(chains), longest, width))
    y = np.zeros((len(chains), longest), int)
    there = np.zeros((len(chains), longest), bool)
    for i, (features, marks) in enumerate(chains):
        x[i, : len(marks)], y[i, : len(marks)], there[i, : len(marks)] = features, marks, True
    total = there.sum()
    pair = there[:, 1:] & there[:, :-1]
    seen_moves = np.array(
        [[(pair & (y[:, :-1] == a) & (y[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)]
    )
    seen_features = x[there].T @ y[there]
    speed_w, speed_m = np.zeros(width), np.zeros((2, 2))
    for _ in range(steps):
        score = np.zeros((*y.shape, 2))
        score[..., 1] = x @ weights
        ahead, back = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, longest):
            step = np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, axis=1) + score[:, t]
            ahead[:, t] = np.where(there[:, t, None], step, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            step = np.logaddexp.reduce(moves + (score[:, t + 1] + back[:, t + 1])[:, None], axis=2)
            back[:, t] = np.where(there[:, t + 1, None], step, 0.0)
        norm = np.logaddexp.reduce(ahead[:, -1], axis=1)
        one = np.exp(ahead[..., 1] + back[..., 1] - norm[:, None]) * there
        both = np.exp(
            ahead[:, :-1, :, None] + moves + (score + back)[:, 1:, None] - norm[:, None, None, None]
        )
        grad_w = (seen_features - np.einsum("ntf,nt->f", x, one)) / total - 1e-4 * weights
        grad_m = (seen_moves - (both * pair[..., None, None]).sum((0, 1))) / total
        speed_w, speed_m = 0.9 * speed_w + grad_w, 0.9 * speed_m + grad_m
        weights, moves = weights + rate * speed_w, moves + rate * speed_m
    return weights, moves


def boilerplate_lines(docs: DataFrame, marks: DataFrame, lines: set[int], times: float = 1.5) -> set[int]:
    """Those of the lines that are over ``times`` as common in bad documents as in good ones.

    All marked documents count, copies of a text once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lines)

    def prepare():
        lines = shared.value
        return lambda text: sorted(lines.intersection(line_keys((text or "").encode())))

    counts = (
        docs.select(
            "doc_id",
            F.xxhash64("text").alias("print"),
            per_text(prepare, "array<long>")("text").alias("lines"),
        )
        .join(marks, "doc_id")
        .select("good", "print", "lines")
        .distinct()
        # The NULL added to each document counts the documents.
        .select("good", F.explode(F.concat("lines", F.array(F.lit(None).cast("long")))).alias("line"))
        .groupBy("good", "line")
        .count()
        .collect()
    )
    found = {(row["good"], row["line"]): row["count"] for row in counts}
    good, bad = (max(found.get((mark, None), 0), 1) for mark in (1, 0))
    return {
        line for line in lines if found.get((0, line), 0) / bad > times * found.get((1, line), 0) / good
    }


def fit_line_model(
    docs: DataFrame, labels: DataFrame, sample: int = 1000, longest: int = 50
) -> tuple[np.ndarray, np.ndarray]:
    """Learn the line labeller from documents marked good (1) or bad (0).

    No line carries a mark of its own.  A line is boilerplate if it is clearly more
    common in bad documents than in good ones, so a document can hold both kinds and
    a line found nowhere else takes its document's mark.  The chains come from at most
    about ``sample`` marked documents; of one with more than ``longest`` lines, so many
    that begin anywhere.
    """
    marks = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("good"))
    # Good documents are many times as common; both kinds get half of the sample.
    picked = [
        sampled(marks.where(F.col("good") == good), "doc_id", sample // 2) for good in (0, 1)
    ]

    def describe():
        def of(text):
            raw = (text or "").encode()
            features, _, _ = described_lines(raw)
            start = zlib.crc32(raw) % max(len(features) - longest + 1, 1)
            part = slice(start, start + longest)
            return features[part].ravel().tolist(), line_keys(raw)[part]

        return of

    described = per_text(describe, "features array<double>, lines array<long>")
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
        .select("doc_id", "good", described("text").alias("found"))
        .select("doc_id", "good", "found.*")
        .where(F.size("features") > 0)
        .collect()
    )
    rows.sort(key=lambda r: (r["doc_id"], r["good"], r["features"]))
    if not rows:
        return fit_chain([])
    boilerplate = boilerplate_lines(docs, marks, {line for row in rows for line in row["lines"]})
    chains = []
    for row in rows:
        x = np.array(row["features"]).reshape(-1, len(FEATURES))
        chains.append((x, np.array([line not in boilerplate for line in row["lines"]], int)))
    return fit_chain(chains)


def label_documents(
    docs: DataFrame,
    model: tuple[np.ndarray, np.ndarray],
    least_share: float = 0.5,
    least_words: int = 50,
    most_repeated: int = 50,
) -> DataFrame:
    """One row per document: counts over its whole text and whether to keep it.

    ``base_failed``: under ``least_words`` words, or over ``most_repeated`` percent
    of them in repeated three-word windows.  Otherwise ``kept`` if the share of
    characters on content lines reaches ``least_share``.  NULL, empty and blank
    texts have no words and fail.  Repeated rows give repeated results; columns
    besides doc_id and text are not read.
    """
    weights, moves = model

    def prepare():
        def of(text):
            raw = (text or "").encode()
            words = raw.split()
            features, sizes, again = described_lines(raw)
            n, repeats = len(words), repeated_window_words(words)
            failed = n < least_words or 100 * repeats > most_repeated * n
            share = 0.0
            if n:
                content = viterbi(features @ weights, moves)
                share = float(sizes @ content / sizes.sum())
            spaces = len(raw) - len(raw.translate(None, SPACE_BYTES))
            symbols = len(raw) - len(raw.translate(None, SYMBOLS))
            return (
                n, len(text or "") - spaces, symbols, again, repeats,
                failed, not failed and share >= least_share, len(sizes), share,
            )

        return of

    found = docs.select("doc_id", per_text(prepare, RESULT)("text").alias("found"))
    return found.select("doc_id", *struct_columns(found, "found", RESULT))
