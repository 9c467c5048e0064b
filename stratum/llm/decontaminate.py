"""Find benchmark passages in documents, and cut them out.

Texts are compared by lower-cased words.  Every run of ten benchmark words is a
window; a document word inside any occurrence of a window is hit.  The windows
are broadcast as a hash set in blocks of bounded size, one after the other, so a
benchmark of any size works: each block adds one look at the same words of each
document, and is released before the next is gathered.
"""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.texts import per_text, stored

# ASCII besides digits and letters becomes a space; A-Z becomes a-z.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
    for c in range(256)
)
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_words(text: str | None) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split() if text else []


def benchmark_windows(items: DataFrame, window: int = 10) -> DataFrame:
    """item_id (as text) and every window of its words; short items are one window."""

    def split(batches):
        for batch in batches:
            ids, windows = [], []
            for item, text in zip(*batch.columns, strict=True):
                words = plain_words(text.as_py())
                for i in range(max(len(words) - window, 0) + 1 if words else 0):
                    ids.append(item.as_py())
                    windows.append(b" ".join(words[i : i + window]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.string()), pa.array(windows, pa.binary())], ["item_id", "words"]
            )

    return (
        items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text")
        .mapInArrow(split, "item_id string, words binary")
        .distinct()
    )


def hits_in(words: list[bytes], windows: dict[bytes, list[str]], lengths, known) -> tuple:
    """Positions of hit words, rising, and the ids of the items they come from."""
    n = len(words)
    missing = np.fromiter(map(known.get, words, repeat(1)), np.int8, n)
    before = np.concatenate(([0], np.cumsum(missing, dtype=np.int64)))
    covered, items = np.zeros(n, bool), set()
    for length in lengths:
        if length <= n:
            # Only where all words of a window are benchmark words can it occur.
            for i in np.flatnonzero(before[length:] == before[:-length]).tolist():
                found = windows.get(b" ".join(words[i : i + length]))
                if found:
                    covered[i : i + length] = True
                    items.update(found)
    return np.flatnonzero(covered), items


def find_benchmark_text(
    docs: DataFrame, items: DataFrame, window: int = 10, block: int = 1_000_000
) -> DataFrame:
    """``docs`` with the columns n_words, hit_words and hit_items.

    ``hit_words`` are the positions of the hit words, ``hit_items`` the ids of the
    items with an occurring window, as sorted text.  NULL texts and texts without
    words have none.  Items with NULL ids share the id "".  Repeated items count
    once.  At most about ``block`` windows are broadcast at a time.  Columns of
    these names are replaced; others pass through.
    """
    windows = stored(benchmark_windows(items, window))
    blocks = max(-(-windows.count() // block), 1)
    part = F.pmod(F.xxhash64("words", "item_id"), F.lit(blocks))

    def shared_block(i):
        found: dict[bytes, list[str]] = {}
        for row in windows.where(part == i).toLocalIterator():
            found.setdefault(bytes(row["words"]), []).append(row["item_id"])
        return docs.sparkSession.sparkContext.broadcast(found)

    def matcher(shared):
        def prepare():
            windows = shared.value
            known = {word: 0 for text in windows for word in text.split(b" ")}
            lengths = sorted({text.count(b" ") + 1 for text in windows})

            def of(text):
                words = plain_words(text)
                positions, items = hits_in(words, windows, lengths, known)
                return len(words), positions.tolist(), sorted(items)

            return of

        return per_text(prepare, "n_words long, hit_words array<int>, hit_items array<string>")

    looks = [f"_hits_{i}" for i in range(blocks)]
    for i, name in enumerate(looks):
        shared = shared_block(i)
        docs = docs.withColumn(name, matcher(shared)("text"))
        if i + 1 < blocks:
            docs = stored(docs)
            shared.destroy()

    def merged(field):
        return F.array_sort(F.array_distinct(F.flatten(F.array(*(F.col(f"{n}.{field}") for n in looks)))))

    return docs.withColumns(
        {
            "n_words": F.col(f"{looks[0]}.n_words"),
            "hit_words": merged("hit_words"),
            "hit_items": merged("hit_items"),
        }
    ).drop(*looks)


def without_words(text: str | None, positions: list[int] | None) -> str | None:
    """The text without the words at these positions and what lies between them."""
    if not text or not positions:
        return text
    spans = [m.span() for m in WORD.finditer(text)]
    out, end, last = [], 0, None
    for p in positions:
        if last is None or p != last + 1:
            if last is not None:
                end = spans[last][1]
            out.append(text[end : spans[p][0]])
        last = p
    out.append(text[spans[last][1] :])
    return "".join(out)


def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Per document: its words, hit words, items found and their digest."""
    found = find_benchmark_text(docs.select("doc_id", "text"), items, window)
    hit = F.size("hit_words").cast("long")
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def remove_benchmark_text(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with benchmark passages cut out of ``text``.

    A document with no word left after a cut goes; untouched ones all stay.
    """
    cut = per_text(lambda: without_words, "string")
    rows = docs.select("text", F.struct(*docs.columns).alias("own"))
    found = find_benchmark_text(rows, items, window)
    kept = found.where((F.size("hit_words") == 0) | (F.size("hit_words") < F.col("n_words")))
    text = cut("text", "hit_words").alias("text")
    return kept.select("own", text).select(
        *(F.col("text") if c == "text" else F.col("own")[c].alias(c) for c in docs.columns)
    )
