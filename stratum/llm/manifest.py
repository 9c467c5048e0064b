"""A Merkle manifest: one digest that vouches for every row of a data set.

Every source has a tree of its own over its rows, and the roots of these trees are
the leaves of one more tree.  Up to 16 neighbours are hashed together.  A row's proof
is the digests beside its path to the root: with them, anyone who knows the root can
check the row alone.

Trees are worked through by time-forward processing.  Nodes have labels that put
children before parents, and a queue ordered by label hands each digest to the parent
that waits for it; on the way back, every node hands its own part of the proof to its
children.  Spark's sorted shuffle carries what passes between blocks of three levels,
on disk if need be, and a small heap what passes within a block.  So a task holds one
block of 4096 nodes at a time, however large a source is.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Callable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stratum.llm.texts import stored

RUN = 16  # neighbours hashed together
LEVELS = 3  # levels in a block
BLOCK = RUN**LEVELS
BATCH_ROWS = 2000


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(columns: list[str | Column]) -> Column:
    """Digest of a row: each value's length in bytes and text, or ``-`` for NULL."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Adds each node's place in its tree, ``at`` (from 0), and the tree's size ``n``.

    Nodes are sorted over all tasks, so a tree that holds most of them is shared out.
    """
    rows = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = stored(rows.withColumn("place", F.monotonically_increasing_id()))
    rows = rows.withColumn("part", F.shiftright("place", 33))
    stretches = rows.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    stretches = stretches.select(
        F.col("tree").alias("_tree"),
        F.col("part").alias("_part"),
        (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(tree).alias("n"),
    )
    same = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("part") == F.col("_part"))
    return (
        rows.join(stretches, same)
        .withColumn("at", F.col("place") + F.col("shift"))
        .drop("_tree", "_part", "part", "place", "shift")
    )


def sweep_up(digests: list[str], n: int) -> tuple[str, dict[tuple[int, int], list[str]]]:
    """The digest on top of a block, and the children of each of its nodes by label.

    ``n`` is how many nodes the whole tree has at the block's lowest level: a run of
    one node is hashed as long as its tree has others.
    """
    levels = 0
    while levels < LEVELS and n > RUN**levels:
        levels += 1
    queue = [(1, i // RUN, i, digest) for i, digest in enumerate(digests)]
    children: dict[tuple[int, int], list[str]] = {}
    while queue[0][0] <= levels:
        label = queue[0][:2]
        received = []
        while queue and queue[0][:2] == label:
            received.append(heapq.heappop(queue)[3])
        children[label] = received
        level, node = label
        heapq.heappush(queue, (level + 1, node // RUN, node, sha256("".join(received))))
    return queue[0][3], children


def sweep_down(count: int, children: dict[tuple[int, int], list[str]], above: list[str]) -> list[list[str]]:
    """The proof of each of a block's ``count`` lowest nodes, given that of its top.

    A proof lists, level by level, the joined digests before and after the path.
    """
    if not children:
        return [above] * count
    top = max(children)
    waiting = {top: above}
    proofs: list[list[str]] = [above] * count
    for level, node in reversed(children):
        received, rest = children[level, node], waiting.pop((level, node))
        for i in range(len(received)):
            proof = ["".join(received[:i]), "".join(received[i + 1 :]), *rest]
            child = node * RUN + i
            if level == 1:
                proofs[child] = proof
            else:
                waiting[level - 1, child] = proof
    return proofs


def by_block(nodes: DataFrame, work: Callable[[list[dict]], Iterator[dict]], result: StructType) -> DataFrame:
    """Apply ``work`` to the nodes of each block, in order."""
    schema = to_arrow_schema(result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        out: list[dict] = []
        for _, block in groupby(rows, key=lambda row: (row["tree"], row["block"])):
            out += work(list(block))
            if len(out) >= BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(out, schema=schema)
                out = []
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    # A message from above has no place and so comes first.
    sorted_nodes = nodes.repartition("tree", "block").sortWithinPartitions("tree", "block", "at")
    return sorted_nodes.mapInArrow(run, result)


def with_block(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("at") / BLOCK))


def tops(nodes: DataFrame) -> DataFrame:
    """The nodes on top of all blocks, as the next tier of the same trees."""

    def work(block: list[dict]) -> Iterator[dict]:
        first = block[0]
        digest, _ = sweep_up([node["digest"] for node in block], first["n"])
        size = -(-first["n"] // BLOCK)
        yield {"tree": first["tree"], "at": first["block"], "n": size, "digest": digest}

    result = StructType([nodes.schema[name] for name in ("tree", "at", "n", "digest")])
    return by_block(with_block(nodes.select("tree", "at", "n", "digest")), work, result)


def tiers(leaves: DataFrame) -> list[DataFrame]:
    """Leaves, then the tops of their blocks and so on, until each tree has one node."""
    found = [leaves]
    size = leaves.agg(F.max("n")).first()[0] or 0
    while len(found) == 1 or size > 1:
        found.append(stored(tops(found[-1])))
        size = -(-size // BLOCK)
    return found


def proofs_below(nodes: DataFrame, above: DataFrame, work: Callable, result: StructType) -> DataFrame:
    """Hand proofs down to a tier.

    ``above`` has the proof and subroot for each top of a block: tree, at, proof, subroot.
    ``work`` turns a node, its proof and its subroot into a row of the result.
    """

    def each(block: list[dict]) -> Iterator[dict]:
        message, *received = block
        _, children = sweep_up([node["digest"] for node in received], received[0]["n"])
        for node, proof in zip(received, sweep_down(len(received), children, message["proof"]), strict=True):
            yield work(node, proof, message["subroot"])

    messages = above.select("tree", F.col("at").alias("block"), "proof", "subroot")
    both = with_block(nodes).unionByName(messages, allowMissingColumns=True)
    return by_block(both, each, result)


def handed_down(levels: list[DataFrame], above: DataFrame, work: Callable, result: StructType) -> DataFrame:
    """Hand proofs from the roots of trees down to their leaves."""

    def passed_on(node: dict, proof: list[str], subroot: str) -> dict:
        return {"tree": node["tree"], "at": node["at"], "proof": proof, "subroot": subroot}

    for nodes in levels[-2:0:-1]:
        above = proofs_below(nodes, above, passed_on, above.schema)
    return proofs_below(levels[0], above, work, result)


class Manifest(NamedTuple):
    """The digest of a data set, and the trees that it comes from."""

    root: str | None
    rows: list[DataFrame]
    sources: list[DataFrame]


def build_manifest(docs: DataFrame, columns: list[str], found: Column | None = None) -> Manifest:
    """The manifest of a table with doc_id and source, over the given columns.

    ``found`` is the digest of each row as a copy of the table has it, to be checked
    against the manifest; by default the row's own.  Rows follow their doc_id, NULL
    first; those with the same one follow their digests.  NULL is a source of its
    own.  The root of an empty table is None.
    """
    own = row_digest(columns)
    leaves = docs.select(
        F.col("source").cast("string").alias("tree"),
        "doc_id",
        own.alias("digest"),
        (own if found is None else found).alias("found"),
    )
    rows = tiers(numbered(leaves, ["doc_id", "digest"]))
    roots = rows[-1].select(F.lit(None).cast("string").alias("tree"), F.col("tree").alias("name"), "digest")
    sources = tiers(numbered(roots, ["name"]))
    top = sources[-1].first()
    return Manifest(top["digest"] if top else None, rows, sources)


def folded(digest: str, proof: list[str]) -> str:
    """The root that a row's digest and proof lead to."""
    for before, after in zip(proof[::2], proof[1::2], strict=True):
        digest = sha256(before + digest + after)
    return digest


def proven(manifest: Manifest, whole_proofs: bool = False) -> DataFrame:
    """Every row's digests, a digest of its proof, and whether the copy's row is the same.

    ``folded_root`` is where the copy's row leads with the original proof.
    ``whole_proofs`` adds the proof itself, a few kilobytes for each row.
    """
    root, rows, sources = manifest
    spark = rows[0].sparkSession
    message = "tree string, at long, proof array<string>, subroot string"
    start = spark.createDataFrame([(None, 0, [], None)] if root else [], message)
    to_source = handed_down(
        sources,
        start,
        lambda node, proof, _: {"tree": node["name"], "at": 0, "proof": proof, "subroot": node["digest"]},
        start.schema,
    )

    def row(node: dict, proof: list[str], subroot: str) -> dict:
        end = folded(node["found"], proof)
        return {
            "doc_id": node["doc_id"],
            "leaf": node["digest"],
            "subroot": subroot,
            "root": root,
            "proof_sha256": sha256("".join(proof)),
            "folded_root": end,
            "verified": end == root,
            "proof": proof,
        }

    names = "leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    names += ", proof array<string>" if whole_proofs else ""
    result = StructType([rows[0].schema["doc_id"], *StructType.fromDDL(names)])
    return handed_down(rows, to_source, row, result)
