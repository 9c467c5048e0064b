"""Group documents whose SimHash fingerprints differ in a few bits.

Anchor points find the pairs without comparing all fingerprints.  The anchors
are the words of the perfect Hamming code on 63 bits, so every point lies within
one bit of an anchor.  Two fingerprints at most t bits apart have a point halfway
between them, and the anchor that covers it is within 1 + ceil(t / 2) bits of
both.  Every fingerprint is therefore copied to all anchors in that reach (32 for
t = 2), and fingerprints are compared only with those at the same anchor.

However many documents are alike, an anchor holds few fingerprints: equal ones
are merged first, and only so many different ones lie within its reach.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stratum.llm.texts import lower_words, per_text, stored

SEED = 42
PIECE = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of the word shingles, as a signed 64-bit number; zero without words."""
    words = lower_words(text)
    if not words:
        return 0
    if len(words) < shingle:
        runs, total = iter([b" ".join(words)]), 1
    else:
        runs = map(b" ".join, zip(*(words[k:] for k in range(shingle)), strict=False))
        total = len(words) - shingle + 1
    ones = np.zeros(64, np.int64)
    for at in range(0, total, PIECE):
        n = min(PIECE, total - at)
        hashes = np.fromiter(map(xxh64_intdigest, runs, repeat(SEED, n)), "<u8", n)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def anchor_steps(max_bits: int) -> tuple[np.ndarray, ...]:
    """For each of the 64 syndromes, what leads to the anchors in reach.

    Bit i - 1 has number i; the numbers of a code word's bits have the exclusive
    or 0.  So flipping any set of bits whose numbers combine to a fingerprint's
    syndrome leads to an anchor.
    """
    layer, found = {0: 0}, [[0]] + [[] for _ in range(63)]
    for _ in range(1 + -(-max_bits // 2)):
        layer = {
            mask | 1 << (i - 1): syndrome ^ i
            for mask, syndrome in layer.items()
            for i in range(mask.bit_length() + 1, 64)
        }
        for mask, syndrome in layer.items():
            found[syndrome].append(mask)
    return tuple(np.array(masks, np.int64) for masks in found)


def syndromes(prints: np.ndarray) -> np.ndarray:
    out = np.zeros(len(prints), np.int64)
    for i in range(1, 64):
        out ^= (prints >> (i - 1) & 1) * i
    return out


def at_anchors(prints: np.ndarray, steps: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of anchor and fingerprint, one for each anchor in reach."""
    own = syndromes(prints)
    anchors, members = [], []
    for syndrome in np.unique(own):
        some = prints[own == syndrome]
        masks = steps[syndrome]
        # The code covers 63 bits; the last one is left to the comparison.
        anchors.append(((some & np.int64(2**63 - 1))[:, None] ^ masks).ravel())
        members.append(np.repeat(some, len(masks)))
    return np.concatenate(anchors), np.concatenate(members)


def linked(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all members within ``max_bits`` of each other, one each at most."""
    members = np.unique(members)
    links, rest = [], members
    while len(rest) > 1:
        root, rest, front = rest[0], rest[1:], rest[:1]
        while len(front) and len(rest):
            near = np.zeros(len(rest), bool)
            for at in range(0, len(front), 256):
                apart = np.bitwise_count((front[at : at + 256, None] ^ rest).view(np.uint64))
                near |= (apart <= max_bits).any(0)
            front, rest = rest[near], rest[~near]
            links += [(int(p), int(root)) for p in front]
    return links


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node reachable over links (a, b) of numbers.

    Every round points the neighbours of each node to the least of them, first
    those above it, then those below, until no link changes.  Each round is a
    written table of at most as many links as before.
    """

    def to_least(edges: DataFrame, above: bool) -> DataFrame:
        if above:
            edges = edges.union(edges.select("b", "a"))
        least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        moved = edges.join(least, "a")
        if above:
            pairs = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            pairs = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
                least.select("a", F.col("least").alias("b"))
            )
        return pairs.where("a != b").distinct()

    def state(edges: DataFrame):
        return edges.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()

    edges = stored(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a != b")
        .distinct()
    )
    before, now = None, state(edges)
    while now != before:
        edges = stored(to_least(to_least(edges, above=True), above=False))
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """doc_id, fingerprint and component_id of every document.

    Documents are linked if their fingerprints differ in ``max_bits`` bits or
    fewer; ``component_id`` is the least doc_id that links lead to.  NULL, empty
    and blank texts have the fingerprint zero, linked like any other.  A NULL
    doc_id is never the least unless all of its group are NULL.  Repeated rows
    give repeated results.
    """
    prints = stored(
        docs.select(
            "doc_id", per_text(lambda: lambda t: fingerprint(t, shingle), "long")("text").alias("print")
        )
    )
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first")))

    steps = anchor_steps(max_bits)

    def spread(batches):
        for batch in batches:
            if batch.num_rows:
                pairs = at_anchors(batch.column(0).to_numpy(), steps)
                yield pa.RecordBatch.from_arrays(list(map(pa.array, pairs)), ["anchor", "print"])

    def compare(batches):
        for batch in batches:
            pairs = [p for m in batch.column(0) for p in linked(m.values.to_numpy(), max_bits)]
            a, b = zip(*pairs, strict=True) if pairs else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"]
            )

    links = (
        distinct.select("print")
        .mapInArrow(spread, "anchor long, print long")
        .groupBy("anchor")
        .agg(F.collect_list("print").alias("members"))
        .where(F.size("members") > 1)
        .select("members")
        .mapInArrow(compare, "a long, b long")
    )
    roots = connected(links).withColumnRenamed("node", "print")
    rooted = distinct.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(least, "root").select("print", "component_id")
    return prints.join(groups, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with only the first document, by doc_id, of each group.

    Rows that repeat a doc_id count as one document.  Rows without a doc_id cannot
    be told apart and all stay.
    """
    groups = near_duplicate_groups(docs, shingle, max_bits)
    firsts = groups.where("doc_id = component_id").select("doc_id")
    kept = docs.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.select(docs.columns).unionByName(docs.where("doc_id is null"))
