"""A Merkle manifest of a dataset: one root digest, and for each document the proof that it belongs to it.

A document's leaf digests all its fields.  The leaves of a source, by doc_id,
are the lowest nodes of a tree in which every three consecutive nodes have one
parent, and the roots of the sources are the lowest nodes of one more tree.

Trees are processed forward in time: nodes are labelled so that children come
before their parent, and a priority queue ordered by label holds each digest
until its parent's turn.  A reversed sweep then sends proofs from parents to
children.  Tasks do this for blocks of neighbouring nodes; what passes between
blocks travels through Spark's sorted shuffle, the part of the queue that lies
outside memory.  So no task sees more than a block, however large a source is.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricescope.llm.ordering import number_rows
from pricescope.session import ship_package

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Children of a node.
ARITY = 3
#: Levels that a task handles at once: a block has 729 nodes at its lowest level.
BLOCK_LEVELS = 6
#: Stands for a node's own digest in a step of its proof.
OWN = "*"


def leaf_digest(fields: Sequence[Column | str] = FIELDS) -> Column:
    """SHA-256, in hex, of fields written as byte length, colon and value, or as a hyphen if null."""
    def written(field: Column | str) -> Column:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[written(f) for f in fields]).cast("binary"), 256)


def levels_above(nodes: int, most: int) -> int:
    """Levels above ``nodes`` nodes up to their root, ``most`` at the most."""
    levels = 0
    while nodes > 1 and levels < most:
        nodes, levels = -(-nodes // ARITY), levels + 1
    return levels


def label_of(level: int, number: int, last: int) -> tuple[int, int, int]:
    """A node's label: the last lowest node below it, its level and its number there.  Every node follows its children."""
    return min((number + 1) * ARITY ** level - 1, last), level, number


def sweep_up(digests: list[str], levels: int) -> tuple[dict[tuple[int, int, int], list[str]], str]:
    """Each inner node's label and children's digests, in order of labels, and the digest of the top node."""
    queue: list[tuple[tuple[int, int, int], int, str]] = []
    children: dict[tuple[int, int, int], list[str]] = {}
    last, digest = len(digests) - 1, ""
    for at, digest in enumerate(digests):
        level, number = 0, at
        while level < levels:
            heappush(queue, (label_of(level + 1, number // ARITY, last), number, digest))
            label = queue[0][0]
            if label[0] > at:  # it waits for more children
                break
            children[label] = []
            while queue and queue[0][0] == label:
                children[label].append(heappop(queue)[2])
            digest, (_, level, number) = sha256("".join(children[label]).encode()).hexdigest(), label
    return children, digest


def sweep_down(digests: list[str], levels: int, proof: list[str]) -> list[list[str]]:
    """The proofs of the lowest nodes, given that of their top node: a step for each level, lowest first.

    A step holds the digests of a node and its siblings in order, the node's own as OWN."""
    last, proofs = len(digests) - 1, [proof] * len(digests)
    queue = [((-last, -levels, 0), proof)]  # labels below zero, so that parents come first
    for (_, level, number), received in reversed(sweep_up(digests, levels)[0].items()):
        _, above = heappop(queue)
        for place in range(len(received)):
            child, step = number * ARITY + place, "".join([*received[:place], OWN, *received[place + 1:]])
            if level == 1:
                proofs[child] = [step, *above]
            else:
                end, _, _ = label_of(level - 1, child, last)
                heappush(queue, ((-end, 1 - level, -child), [step, *above]))
    return proofs


def _climb(nodes: DataFrame, block_levels: int) -> list[DataFrame]:
    """Nodes (tree, place, size, digest) and, pass by pass, the tops of their blocks, up to one root for each tree."""
    def top(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        size, place = block["size"][0].as_py(), block["place"][0].as_py()
        levels = levels_above(size, block_levels)
        _, digest = sweep_up(block["digest"].to_pylist(), levels)
        width = ARITY ** block_levels
        return pa.table({"tree": block["tree"][:1], "place": [place // width], "size": [-(-size // width)], "digest": [digest]})

    passes = [nodes]
    while len(passes) == 1 or not passes[-1].where("size > 1").isEmpty():
        blocks = passes[-1].select("tree", "place", "size", "digest").groupBy("tree", F.expr(f"place div {ARITY ** block_levels}"))
        passes.append(blocks.applyInArrow(top, f"tree {dict(nodes.dtypes)['tree']}, place long, size long, digest string").checkpoint())
    return passes


def _descend(passes: list[DataFrame], tops: DataFrame, block_levels: int) -> DataFrame:
    """The lowest nodes with their ``proof`` and the ``roots`` above them, from those of all trees' tops (tree, place, proof, roots)."""
    def spread(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("place")
        levels = levels_above(nodes["size"][0].as_py(), block_levels)
        proofs = sweep_down(nodes["digest"].to_pylist(), levels, above["proof"][0].as_py())
        return (nodes.append_column("proof", pa.array(proofs, pa.list_(pa.string())))
                .append_column("roots", pa.array([above["roots"][0].as_py()] * len(nodes), pa.list_(pa.string()))))

    for nodes in reversed(passes[:-1]):
        kinds = ", ".join(f"`{name}` {kind}" for name, kind in nodes.dtypes)
        blocks = nodes.groupBy("tree", F.expr(f"place div {ARITY ** block_levels}").alias("block"))
        above = tops.select("tree", "place", "proof", "roots").groupBy("tree", F.col("place").alias("block"))
        tops = blocks.cogroup(above).applyInArrow(spread, f"{kinds}, proof array<string>, roots array<string>")
    return tops


def build_manifest(documents: DataFrame, carried: Sequence[str] = (), block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """One row for each row of ``documents`` (doc_id, source, lang, n_chars, text): doc_id, leaf, proof, subroot, root.

    ``proof`` has a step for each level from the leaf to the root of all
    sources; see ``fold_proof``.  ``subroot`` is the root of the document's
    source.  Columns named in ``carried`` come along.  Documents without a
    source are a source of their own, the first.  Rows with equal doc_id are
    ordered by leaf.  An empty table gives no rows.
    """
    ship_package(documents.sparkSession)
    leaves = documents.select(F.col("source").alias("tree"), "doc_id", leaf_digest().alias("digest"), *carried).checkpoint()
    by_source = _climb(number_rows(leaves, ["tree"], ["doc_id", "digest"]).checkpoint(), block_levels)
    sources = by_source[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    overall = _climb(number_rows(sources, ["tree"], ["source"]).checkpoint(), block_levels)
    start = overall[-1].select("tree", "place", F.array().cast("array<string>").alias("proof"), F.array("digest").alias("roots"))
    subroots = _descend(overall, start, block_levels).select(
        F.col("source").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.concat(F.array("digest"), "roots").alias("roots"))
    return _descend(by_source, subroots, block_levels).select(
        "doc_id", F.col("digest").alias("leaf"), "proof", F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"), *carried)


def fold_proof(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """The root that follows from a leaf and its proof; equal to the manifest's root only if the leaf is unchanged."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.replace(step, F.lit(OWN), digest).cast("binary"), 256))


def proof_digest(proof: Column | str = "proof") -> Column:
    """SHA-256 of all siblings in a proof, from the lowest level up and from left to right."""
    return F.sha2(F.replace(F.array_join(proof, ""), F.lit(OWN), F.lit("")).cast("binary"), 256)
