"""Find secrets in texts: known forms, and strings too random to be writing.

Known forms are assignments to a secret's name, access key ids and long hex
strings.  Any other long run of key characters gets a battery of tests, each
asking whether ordinary writing would look this random: how evenly it uses the
alphabet of its encoding, how often letters, capitals and digits alternate, and
how little neighbours resemble each other.  The combined evidence counts only
if it holds up against all other strings of like length in the whole corpus, by
false-discovery control.
"""

from __future__ import annotations

import math
import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.texts import digest, per_text, span_text, stored

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KEY = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")

# Alphabets an encoding may use, smallest first, with their sizes; separators apart.
ENCODINGS = (
    (re.compile(r"[0-9a-f]+|[0-9A-F]+"), 16),
    (re.compile(r"[a-z]+|[A-Z]+"), 26),
    (re.compile(r"[A-Z2-7]+|[a-z2-7]+"), 32),
    (re.compile(r"[a-z0-9]+|[A-Z0-9]+"), 36),
    (re.compile(r"[A-Za-z0-9]+"), 62),
)
SEPARATORS = re.compile(r"[^A-Za-z0-9]")
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
# Of ordinary names: the chance that two letters are equal, that a new word begins at
# a letter, and how vowels go with the next letter's (they mostly alternate).
EQUAL_LETTERS, NEW_WORDS, VOWEL_TURNS = 0.066, 0.15, -0.3
VOWELS = np.isin(np.arange(128), np.frombuffer(b"aeiouyAEIOUY", np.uint8)).astype(float)
LEAST_LETTERS = 16

RESULT = (
    "n_assign long, n_access long, n_hex long, base_sha256 string, "
    "spans array<struct<start:int, rank:int, kind:string, end:int>>, "
    "others array<struct<start:int, end:int, band:int, strength:int>>"
)


def known_secrets(text: str) -> list[tuple[str, int, int]]:
    """Spans of the known forms, by start, then in the order of the kinds."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return [(("assign", "access", "hex")[kind], a, b) for a, kind, b in sorted(spans)]


def randomness(key: str) -> float:
    """Evidence against an ordinary name, as a standard normal score (high: random).

    The constants leave ordinary names at about -1 on average.
    """
    key = SEPARATORS.sub("", key)
    n = len(key)
    if n < LEAST_LETTERS:
        return -5.0
    codes = np.frombuffer(key.encode(), np.uint8)
    size = next(size for form, size in ENCODINGS if form.fullmatch(key))
    uneven = float((np.bincount(codes).astype(float) ** 2).sum()) * size / n - n
    surplus = max(size * EQUAL_LETTERS - 1, 0.05)
    expected = size - 1 + (n - 1) * surplus
    even = (expected - uneven) / math.sqrt(2 * (size - 1) + 4 * n * surplus)
    usual = (n - 1) * NEW_WORDS
    runs = (len(WORDS.findall(key)) - 1 - usual) / math.sqrt(usual * (1 - NEW_WORDS))
    centered = VOWELS[codes] - VOWELS[codes].mean()
    spread = float((centered**2).sum())
    serial = float((centered[1:] * centered[:-1]).sum()) / spread if spread else 0.0
    return (even + runs + (serial - VOWEL_TURNS) * math.sqrt(n)) / math.sqrt(3)


def scan_text(text: str | None) -> tuple:
    text = text or ""
    known = known_secrets(text)
    ranks = {"assign": 0, "access": 1, "hex": 2}
    others, at = [], 0
    spans = sorted((a, b) for _, a, b in known)
    for m in KEY.finditer(text):
        while at < len(spans) and spans[at][1] <= m.start():
            at += 1
        if at == len(spans) or spans[at][0] >= m.end():
            band = min(int(4 * math.log2(len(m[0]) / 20)), 40)
            strength = max(-50, min(400, math.floor(10 * randomness(m[0]))))
            others.append((m.start(), m.end(), band, strength))
    return (
        *(sum(kind == k for k, _, _ in known) for kind in ranks),
        digest(span_text(known)),
        [(a, ranks[kind], kind, b) for kind, a, b in known],
        others,
    )


def least_strengths(counts: list, rate: float) -> dict[int, int]:
    """Per length band, the least strength at which at most ``rate`` of finds are false.

    Benjamini and Hochberg's rule over (band, strength, strings) counts; bands in
    which nothing stands out are left out.
    """
    bands: dict[int, list[tuple[int, int]]] = {}
    for band, strength, n in counts:
        bands.setdefault(band, []).append((strength, n))
    least = {}
    for band, rows in bands.items():
        total, above = sum(n for _, n in rows), 0
        for strength, n in sorted(rows, reverse=True):
            above += n
            if math.erfc(strength / 10 / math.sqrt(2)) / 2 <= rate * above / total:
                least[band] = strength
    return least


def find_secrets(docs: DataFrame, rate: float = 1e-4) -> DataFrame:
    """Per document: counts of the known forms, their digest and all spans.

    Spans are ``kind:start:end`` in code points, by start; ``random`` marks those
    found by the tests alone, never over a known one.  NULL and empty texts have
    none.  Repeated rows repeat results, and count as often in the error control.
    """
    found = docs.select("doc_id", per_text(lambda: scan_text, RESULT)("text").alias("found"))
    found = stored(found.select("doc_id", "found.*"))
    counts = (
        found.select(F.explode("others").alias("o")).groupBy("o.band", "o.strength").count()
    ).collect()
    least = least_strengths([tuple(r) for r in counts], rate)
    passes = F.create_map(*(F.lit(x) for pair in least.items() for x in pair)) if least else None

    def is_random(o):
        return F.coalesce(o["strength"] >= F.try_element_at(passes, o["band"]), F.lit(False))

    added = (
        F.transform(
            F.filter("others", is_random),
            lambda o: F.struct(
                o["start"].alias("start"),
                F.lit(3).alias("rank"),
                F.lit("random").alias("kind"),
                o["end"].alias("end"),
            ),
        )
        if least
        else F.filter("spans", lambda s: F.lit(False))
    )
    text = F.transform(
        F.array_sort(F.concat("spans", added)),
        lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]),
    )
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", F.array_join(text, ",").alias("spans")
    )
