"""The manifest against a plain tree, built level by level."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from stratum.llm import manifest

COLUMNS = ["doc_id", "source", "text"]
KINDS = "doc_id long, source string, text string, digest string, tree int, at int"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row: tuple) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def plain_tree(leaves: list[str]) -> tuple[str, list[str]]:
    """The root, and for each leaf the digests beside its path."""
    proofs, level = [""] * len(leaves), [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(level) > 1:
        above = []
        for start in range(0, len(level), 16):
            run = level[start : start + 16]
            for digest, below in run:
                for i in below:
                    proofs[i] += "".join(other for other, own in run if own is not below)
            above.append((sha("".join(d for d, _ in run)), [i for _, below in run for i in below]))
        level = above
    return level[0][0], proofs


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    by_source = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, plain_leaf(r))):
        by_source.setdefault(row[1], []).append(row)
    names = sorted(by_source, key=lambda name: (name is not None, (name or "").encode()))
    trees = [plain_tree([plain_leaf(row) for row in by_source[name]]) for name in names]
    root, above = plain_tree([subroot for subroot, _ in trees])
    return [
        (row[0], plain_leaf(row), subroot, root, sha(proof + rest))
        for name, (subroot, proofs), rest in zip(names, trees, above, strict=True)
        for row, proof in zip(by_source[name], proofs, strict=True)
    ]


def key(row: tuple) -> tuple:
    return tuple((v is not None, v or 0) for v in row[:1]) + row[1:]


# One source needs two blocks, others one level or none; 18 sources need two levels.
ROWS = [(i, "big", f"text {i}", "x", 1, 2) for i in range(4100)]
ROWS += [(5000 + i, f"s{i % 16}", "é☃" * i, None, None, None) for i in range(40)]
ROWS += [(None, None, None, "x", 1, 2), (7, None, "", "x", 1, 2), (7, None, "", "x", 1, 2), (7, "big", "A", "", 0, 0)]


@pytest.mark.parametrize("rows", [ROWS, ROWS[:1], ROWS[4100:4120], ROWS[-4:]], ids=["all", "one", "small", "odd"])
def test_manifest_equals_a_plain_tree(spark, rows):
    made = manifest.build_manifest(spark.createDataFrame(rows, KINDS), COLUMNS)
    found = [tuple(r) for r in manifest.proven(made).collect()]
    assert sorted((r[:5] for r in found), key=key) == sorted(plain_manifest(rows), key=key)
    assert all(r[5] == made.root and r[6] for r in found)


def test_changed_rows_do_not_lead_to_the_root(spark):
    docs = spark.createDataFrame(ROWS[4000:], KINDS)
    # Made up for the test: a copy of the table in which some texts were altered.
    text = F.when(F.col("doc_id") % 7 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    copied = manifest.row_digest(["doc_id", "source", text])
    rows = manifest.proven(manifest.build_manifest(docs, COLUMNS, found=copied), whole_proofs=True).collect()
    assert {r["doc_id"] for r in rows if not r["verified"]} == {r[0] for r in ROWS[4000:] if r[0] and r[0] % 7 == 0}
    assert all(manifest.folded(r["leaf"], r["proof"]) == r["root"] for r in rows)


def test_no_rows(spark):
    made = manifest.build_manifest(spark.createDataFrame([], KINDS), COLUMNS)
    assert made.root is None and manifest.proven(made).isEmpty()
