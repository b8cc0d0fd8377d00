"""The Merkle manifest against a plain computation over whole levels."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from pricescope.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf string, tree int"


def _digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """The root over ``nodes`` and each node's siblings, lowest level first."""
    siblings, under, level = [[] for _ in nodes], [[i] for i in range(len(nodes))], list(nodes)
    while len(level) > 1:
        runs = [range(i, min(i + 3, len(level))) for i in range(0, len(level), 3)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    siblings[leaf] += [level[j] for j in run if j != i]
        under = [[leaf for i in run for leaf in under[i]] for run in runs]
        level = [_digest(level[i] for i in run) for run in runs]
    return level[0], siblings


def _expected(rows):
    by_source = {}
    for doc_id, text, lang, source, n_chars, *_ in rows:
        fields = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)]
        by_source.setdefault(source, []).append((doc_id is not None, doc_id or 0, _digest(fields)))
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [_tree([leaf for *_, leaf in sorted(by_source[s])]) for s in order]
    root, above = _tree([subroot for subroot, _ in trees])
    found = []
    for source, (subroot, siblings), upper in zip(order, trees, above):
        found += [(leaf, subroot, root, _digest(own + upper)) for (*_, leaf), own in zip(sorted(by_source[source]), siblings)]
    return sorted(found)


@pytest.mark.parametrize("block_levels", [1, 2, 6])
def test_manifest_equals_plain_computation(spark, block_levels):
    sizes = {None: 4, "": 1, "a": 31, "é": 9, "z": 10, "b": 2, "Z": 82}
    rows = [(1000 * k + i * 7 % n, ["text\n", None, "", "日本 " * 500][i % 4], [None, "en"][i % 2], s, [None, i][i % 2], "x", 1)
            for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [(None, None, None, "b", None, None, None), (5000, "same", "en", "b", 4, None, None), (5000, "same", "en", "b", 4, None, None)]
    documents = spark.createDataFrame(rows, SCHEMA).withColumn("changed", merkle.leaf_digest(["doc_id", F.lit("other")]))
    manifest = merkle.build_manifest(documents, carried=["changed"], block_levels=block_levels)
    judged = manifest.select("leaf", "subroot", "root", merkle.proof_digest().alias("siblings"),
                             (merkle.fold_proof("leaf") == F.col("root")).alias("intact"), (merkle.fold_proof("changed") == F.col("root")).alias("forged"))
    found = judged.collect()
    assert sorted(tuple(r)[:4] for r in found) == _expected(rows)
    assert all(r.intact and not r.forged for r in found)


def test_manifest_of_few_rows(spark):
    one = spark.createDataFrame([(3, "text", None, "a", 4, None, None)], SCHEMA)
    row = merkle.build_manifest(one).first()
    assert row.leaf == row.subroot == row.root and row.proof == []
    assert merkle.build_manifest(one.limit(0)).count() == 0
