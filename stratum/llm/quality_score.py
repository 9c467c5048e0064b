"""Score how likely a document is a good one, from statistics of its text.

The statistics go through random Fourier features, so that a linear fit acts
like a Gaussian-kernel machine.  Spark sums the normal equations over the
labelled documents, the driver solves one small ridge system, and isotonic
regression turns raw scores into probabilities.
"""

from __future__ import annotations

import math
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.line_rules import DIGITS, SYMBOLS, UPPER, repeated_window_words
from stratum.llm.texts import per_text, summed_vectors

STATISTICS = (
    "log_words",
    "log_words_per_line",
    "word_length",
    "word_length_spread",
    "distinct_words",
    "commonest_word",
    "repeated_windows",
    "repeated_lines",
    "symbols",
    "shouts",
    "upper_case",
    "digits",
    "stops",
    "commas",
    "byte_entropy",
    "non_ascii",
)


def text_statistics(text: str | None) -> list[float]:
    """The values named in ``STATISTICS``; all zero for a text without words."""
    raw = (text or "").encode()
    words = raw.split()
    n, size = len(words), len(raw)
    if not n:
        return [0.0] * len(STATISTICS)
    lengths = np.fromiter(map(len, words), np.float64, n)
    times = Counter(words)
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    shares = counts[counts > 0] / size

    def of(characters: bytes) -> int:
        return int(counts[list(characters)].sum())

    return [
        math.log(n),
        math.log(n / len(lines)),
        min(float(lengths.mean()), 40.0),
        min(float(lengths.std()), 40.0),
        len(times) / n**0.8,
        max(times.values()) / n,
        repeated_window_words(words) / n,
        1 - len(set(lines)) / len(lines),
        min(of(SYMBOLS) / n, 4.0),
        min(of(b"!") / n, 4.0),
        of(UPPER) / size,
        of(DIGITS) / size,
        of(b".") / n,
        of(b",") / n,
        float(-(shares * np.log2(shares)).sum()),
        int(counts[128:].sum()) / size,
    ]


def with_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and ``stats``, the statistics of the whole text."""
    return docs.select(
        "doc_id", per_text(lambda: text_statistics, "array<double>")("text").alias("stats")
    )


class QualityModel(NamedTuple):
    center: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray  # raw scores, rising
    chances: np.ndarray  # the calibrated chance at each, never falling

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Random Fourier features and a constant."""
        z = np.clip((stats - self.center) / self.scale, -6, 6) @ self.waves + self.phases
        return np.hstack([np.cos(z) * math.sqrt(2 / len(self.phases)), np.ones((len(z), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), self.steps, self.chances)


def rising(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The closest never-falling sequence (pool adjacent violators)."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            total = pools[-1][1] + w
            pools[-1] = [(pools[-1][0] * pools[-1][1] + v * w) / total, total, pools[-1][2] + n]
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def fit_quality(
    marked: DataFrame,
    waves: int = 128,
    width: float = 4.0,
    ridge: float = 1e-4,
    bins: int = 1000,
    seed: int = 7,
) -> QualityModel:
    """Fit on rows of ``stats`` and ``good`` (1 or 0), however many there are.

    ``waves`` random Fourier features stand for a Gaussian kernel of the given
    ``width``.  With no marked rows every score is 0.5.
    """
    size = len(STATISTICS)
    moments = summed_vectors(
        marked.select(
            F.concat(
                F.array(F.lit(1.0)), "stats", F.transform("stats", lambda x: x * x)
            ).alias("sums")
        ),
        "sums",
        1 + 2 * size,
    )
    rows = moments[0]
    center = moments[1 : 1 + size] / max(rows, 1)
    scale = np.sqrt(np.maximum(moments[1 + size :] / max(rows, 1) - center**2, 1e-6))
    random = np.random.default_rng(seed)
    model = QualityModel(
        center,
        scale,
        random.normal(0, 1 / width, (size, waves)),
        random.uniform(0, 2 * math.pi, waves),
        np.zeros(waves + 1),
        np.array([0.0, 1.0]),
        np.array([0.5, 0.5]),
    )
    if not rows:
        return model
    upper = np.triu_indices(waves + 1)

    def equations(batches):
        """This partition's share of the normal equations."""
        square, right = np.zeros((waves + 1, waves + 1)), np.zeros(waves + 1)
        for batch in batches:
            stats = batch.column("stats").flatten().to_numpy().reshape(-1, size)
            x = model.features(stats)
            square += x.T @ x
            right += x.T @ batch.column("good").to_numpy()
        yield pa.RecordBatch.from_pydict({"sums": [np.concatenate([square[upper], right])]})

    sums = summed_vectors(
        marked.select("stats", F.col("good").cast("double").alias("good")).mapInArrow(
            equations, "sums array<double>"
        ),
        "sums",
        len(upper[0]) + waves + 1,
    )
    square = np.zeros((waves + 1, waves + 1))
    square[upper] = sums[: len(upper[0])]
    square += np.triu(square, 1).T
    weights = np.linalg.solve(
        square + ridge * rows * np.eye(waves + 1), sums[len(upper[0]) :]
    )
    model = model._replace(weights=weights)

    found = (
        scored(marked, model, "raw")
        .groupBy(F.floor(F.greatest(F.lit(-1.0), F.least(F.lit(2.0), "raw")) * bins).alias("bin"))
        .agg(F.avg("raw").alias("raw"), F.avg("good").alias("good"), F.count("*").alias("n"))
        .orderBy("bin")
        .collect()
    )
    chances = rising(np.array([r["good"] for r in found]), np.array([r["n"] for r in found]))
    return model._replace(steps=np.array([r["raw"] for r in found]), chances=chances)


def scored(stats: DataFrame, model: QualityModel, what: str = "score") -> DataFrame:
    """Add the column ``score`` (0 to 1), or ``raw`` before calibration."""

    def prepare(batches):
        for column in batches:
            x = column.flatten().to_numpy().reshape(-1, len(STATISTICS))
            yield pa.array(np.asarray(getattr(model, what)(x), float))

    from collections.abc import Iterator

    prepare.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return stats.withColumn(what, F.arrow_udf(prepare, returnType="double")("stats"))
