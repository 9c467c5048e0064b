"""Tell a text's language by its nearest centroid.

A text becomes a TF-IDF vector of hashed byte trigrams, of length one.  Each
language has several centroids, from k-means over sample texts, so that
different kinds of text in one language keep centroids of their own.  The
closest centroid by cosine names the language; a text much farther from it than
nearly all sample texts of like size is rejected.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.texts import per_text, small_batches, struct_columns, summed_vectors

WIDTH = 4096
PIECE = 1 << 20
# ASCII other than letters becomes a space; A-Z becomes a-z.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))
UNDETERMINED = "und"
RESULT = "lang_pred string, score double, rejected boolean"


def gram_counts(text: str) -> np.ndarray:
    """How often each hashed trigram of the lower-cased letters occurs."""
    counts = np.zeros(WIDTH)
    raw = b" " + b" ".join(text.encode().translate(LETTERS).split()) + b" "
    for at in range(0, len(raw), PIECE):
        codes = np.frombuffer(raw[at : at + PIECE + 2], np.uint8).astype(np.uint32)
        grams = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * np.uint32(2654435761)
        counts += np.bincount(grams >> 20, minlength=WIDTH)
    return counts


class LanguageModel(NamedTuple):
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    rarity: np.ndarray
    floors: np.ndarray  # the least cosine accepted, by size band

    def vector(self, counts: np.ndarray) -> np.ndarray:
        v = np.sqrt(counts) * self.rarity
        return v / max(np.linalg.norm(v), 1e-12)


def size_band(counts: np.ndarray) -> int:
    return min(int(np.log2(counts.sum() + 1)), 23)


def clustered(vectors: np.ndarray, k: int, seed: int = 3, rounds: int = 25) -> np.ndarray:
    """Up to ``k`` unit-length centroids of unit vectors, by cosine k-means.

    Groups of under 3% of the vectors get none: they may be mislabelled texts.
    """
    random = np.random.default_rng(seed)
    centers = vectors[random.choice(len(vectors), min(k, len(vectors)), replace=False)]
    for _ in range(rounds):
        nearest = (vectors @ centers.T).argmax(1)
        sums = np.stack([vectors[nearest == j].sum(0) for j in range(len(centers))])
        sums = sums[np.linalg.norm(sums, axis=1) > 0]
        moved = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        if moved.shape == centers.shape and np.allclose(moved, centers):
            break
        centers = moved
    members = np.bincount((vectors @ centers.T).argmax(1), minlength=len(centers))
    return centers[members >= 0.03 * len(vectors)]


def sample_texts(docs: DataFrame, sample: int) -> DataFrame:
    """About ``sample`` rows of each language at the most.

    They are picked by a hash of doc_id and text, so copies are not picked together.
    """
    shares = {r["lang"]: sample / r["count"] for r in docs.groupBy("lang").count().collect()}
    if not shares:
        return docs
    share = F.coalesce(
        *(F.when(F.col("lang") == lang, F.lit(float(s))) for lang, s in shares.items())
    )
    spread = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / float(1 << 30)
    return docs.where(spread < share)


def fit_languages(
    docs: DataFrame,
    sample: int = 600,
    clusters: int = 3,
    slack: float = 0.5,
    least: int = 50,
    odd: float = 0.05,
) -> LanguageModel:
    """Learn from the rows of doc_id, text and lang in which the last two are present.

    Document frequencies cover all rows; the centroids come from about
    ``sample`` texts of each language.  ``slack``
    scales the cosine that all but a share ``odd`` of the sample reach down to the
    least accepted.  It is taken from size bands of ``least`` sample texts or more, so
    that a few mislabelled or garbled texts do not lower it.
    """
    small_batches()
    docs = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")

    def frequencies(batches):
        total = np.zeros(WIDTH + 1)
        for batch in batches:
            for text in batch.column("text"):
                total[:WIDTH] += gram_counts(text.as_py()) > 0
                total[WIDTH] += 1
        yield pa.RecordBatch.from_pydict({"sums": [total]})

    sums = summed_vectors(
        docs.select("text").mapInArrow(frequencies, "sums array<double>"), "sums", WIDTH + 1
    )
    rarity = np.log((1 + sums[WIDTH]) / (1 + sums[:WIDTH])) + 0.1
    model = LanguageModel([], np.zeros((0, WIDTH)), rarity, np.zeros(24))

    # Packed: as lists of Python numbers the sample would fill the driver.
    counts = per_text(lambda: lambda t: gram_counts(t).astype(np.float32).tobytes(), "binary")
    rows = sample_texts(docs, sample).select("lang", counts("text").alias("counts")).collect()
    found: dict[str, list[np.ndarray]] = {}
    bands: list[int] = []
    for row in sorted(rows, key=lambda r: (r["lang"], r["counts"])):
        grams = np.frombuffer(row["counts"], np.float32)
        found.setdefault(row["lang"], []).append(model.vector(grams).astype(np.float32))
        bands.append(size_band(grams))
    names, centers = [], []
    for lang, vectors in found.items():
        own = clustered(np.stack(vectors), clusters)
        names += [lang] * len(own)
        centers.append(own)
    if not names:
        return model
    model = model._replace(languages=names, centroids=np.concatenate(centers))
    closest = (np.concatenate([np.stack(v) for v in found.values()]) @ model.centroids.T).max(1)
    floors, sizes = np.zeros(24), np.array(bands)
    # Longer texts lie closer, so a band's floor also holds for longer ones; bands
    # with too few samples to know the odd texts take that of the next shorter one.
    for band in range(24):
        own = closest[sizes == band]
        if len(own) >= least:
            floors[band] = np.quantile(own, odd)
        elif band:
            floors[band] = floors[band - 1]
    return model._replace(floors=floors * slack)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with the struct ``language``: lang_pred, score and rejected.

    ``score`` is the cosine to the nearest centroid, from 0 to 1.  A text that is
    NULL or has no letter is ``und`` with score 0 and rejected; so is every text
    if the model has seen no language.  ``rejected`` also marks texts too far from
    every centroid, which keep the nearest language as their prediction.  Equal
    cosines go to the first language by name.  An existing column named
    ``language`` is replaced; all others pass through.
    """

    def prepare():
        def of(text):
            if not text or not len(model.languages) or not any(map(str.isalpha, text)):
                return UNDETERMINED, 0.0, True
            counts = gram_counts(text)
            cosines = model.centroids @ model.vector(counts)
            best = int(cosines.argmax())
            score = float(min(max(cosines[best], 0.0), 1.0))
            return model.languages[best], score, score < model.floors[size_band(counts)]

        return of

    return docs.withColumn("language", per_text(prepare, RESULT)("text"))


def predicted_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score and rejected for every document."""
    found = identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", *struct_columns(found, "language", RESULT))
