"""Nearest neighbours against the cosines of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from kinora.llm import neighbours
from kinora.llm.neighbours import nearest

SCHEMA = "vec_id bigint, embedding array<float>, node string, vector string, score int"


def expected(rows, queries, k):
    usable = {i: np.array(v, np.float64) for i, v, *_ in rows
              if i is not None and v and None not in v and np.isfinite(v).all() and any(v) and len(v) == 8}
    out = {}
    for q in queries:
        if q in usable:
            x = usable[q]
            scores = [(-x @ y / (np.linalg.norm(x) * np.linalg.norm(y)), i) for i, y in usable.items() if i != q]
            out[q] = sorted((round(s, 9), i) for s, i in scores)[:k]
    return out


def test_few_odd_vectors_equal_all_pairs(spark):
    r = np.random.default_rng(1)
    rows = [(i, r.standard_normal(8).astype(np.float32).tolist()) for i in range(60)]
    rows += [(100 + i, rows[3][1]) for i in range(20)]   # more copies than a result holds
    rows += [(200, None), (201, [0.0] * 8), (202, [None] * 8), (203, [float("nan")] * 8), (204, []),
             (205, [float("inf")] * 8), (206, [1.0, 2.0]), (None, rows[0][1]), rows[7]]
    docs = spark.createDataFrame([(*row, "n", "v", 1) for row in rows], SCHEMA)
    queries = [0, 3, 7, 101, 119, 200, 201, 206, 999]
    got = nearest(docs, spark.createDataFrame([(q,) for q in [*queries, 0]], "vec_id bigint")).collect()
    found = {}
    for row in sorted(got):
        found.setdefault(row.query_id, []).append((round(-row.score, 9), row.vec_id))
        assert row.rank == len(found[row.query_id])
    assert found == expected(rows, queries, 5)


def test_recall_of_many_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_CELL", 128)   # so that cells alone don't hold all near vectors
    r = np.random.default_rng(2)
    rows = [(i, v.tolist()) for i, v in enumerate(r.standard_normal((3000, 8)).astype(np.float32))]
    docs = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = nearest(docs, docs.where("vec_id % 50 = 0")).collect()
    want = expected(rows, range(0, 3000, 50), 5)
    hits = sum(row.vec_id in {i for _, i in want[row.query_id]} for row in got)
    assert len(got) == 5 * len(want)
    assert hits >= 0.95 * len(got)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0])]])
def test_nothing_to_find(spark, rows):
    docs = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    assert nearest(docs, docs).collect() == []
