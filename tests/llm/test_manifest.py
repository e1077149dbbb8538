"""The manifest against one built by recursion over lists."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from kinora.llm.manifest import fold, hex_text, path_digest, prove, row_digest

SCHEMA = "doc_id bigint, source string, text string, address string, digest string, path string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def value(v) -> str:
    return "-" if v is None else f"{len(str(v).encode())}:{v}"


def climb(digests):
    """The root of a list of digests and, for each, the others on its way up."""
    groups, proofs = [[i] for i in range(len(digests))], [[] for _ in digests]
    while len(digests) > 1:
        runs = [range(i, min(i + 3, len(digests))) for i in range(0, len(digests), 3)]
        for run in runs:
            for j in run:
                for leaf in groups[j]:
                    proofs[leaf] += [digests[k] for k in run if k != j]
        groups = [[leaf for j in run for leaf in groups[j]] for run in runs]
        digests = [sha(*(digests[j] for j in run)) for run in runs]
    return digests[0], proofs


def expected(rows):
    def order(v):
        return (v is not None, v.encode() if isinstance(v, str) else v or 0)

    sources = sorted({r[1] for r in rows}, key=order)
    trees = []
    for s in sources:
        own = sorted((r for r in rows if r[1] == s), key=lambda r: order(r[0]))
        leaves = [sha(*map(value, r[:3])) for r in own]
        trees.append((own, leaves, *climb(leaves)))
    root, above = climb([t[2] for t in trees])
    return sorted((str(r[0]), leaf, subroot, root, sha(*proof, *upper))
                  for (own, leaves, subroot, proofs), upper in zip(trees, above)
                  for r, leaf, proof in zip(own, leaves, proofs))


def documents(*sizes):
    names = ["b", None, "a", "é", "Z", "", "src10", "src9"]
    return [(100 * s + i, names[s], None if i == 2 else "ä\n" * i, "x", "y", "z")
            for s, n in enumerate(sizes) for i in range(n)]


@pytest.mark.parametrize("rows", [
    documents(1), documents(0, 4),
    [*documents(10, 1, 3, 4), *documents(10, 1), (None, None, None, None, None, None)]],
    ids=["one document", "one source", "repeated rows"])
def test_proofs_equal_recursion(spark, rows):
    leaves = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", row_digest("doc_id", "source", "text"))
    got = prove(leaves.select("doc_id", "source", "leaf")).select(
        "doc_id", *(hex_text(c) for c in ("leaf", "subroot", "root")), path_digest("path"),
        fold("leaf", "path") == F.col("root")).collect()
    assert all(r[-1] for r in got)
    assert sorted((str(r[0]), *r[1:-1]) for r in got) == expected(rows)


def test_changed_leaf_leads_to_another_root(spark):
    leaves = spark.createDataFrame(documents(7, 5), SCHEMA).withColumn("leaf", row_digest("doc_id", "text"))
    proofs = prove(leaves.select("doc_id", "source", "leaf"), F.col("doc_id").isin(3, 101))
    got = proofs.select("doc_id", fold(row_digest("doc_id", F.lit("other")), "path") == F.col("root"))
    assert sorted(map(tuple, got.collect())) == [(3, False), (101, False)]


def test_no_leaves(spark):
    leaves = spark.createDataFrame([], "doc_id bigint, source string, leaf binary")
    assert prove(leaves).collect() == []
