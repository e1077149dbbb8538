"""The stages from documents to training shards, on small tables of invented texts."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from kinora.llm.repeats import without_repeated_rows

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.mark.parametrize("empty", [False, True])
def test_each_document_reaches_the_shards_once(spark, tmp_path, empty):
    r = random.Random(2)
    words = ["".join(r.choice("abcdefg") for _ in range(5)) for _ in range(90)]
    texts = [" ".join(r.choices(words, k=80)) for _ in range(30)]
    leak = " ".join(r.choices(words, k=20))
    texts[3] = f"{texts[3]} {leak} {texts[4]}"
    rows = [(i, t, "en", "a", len(t)) for i, t in enumerate(texts)]
    rows += [rows[7], rows[7], (30, texts[8] + " more", "en", "a", 1), (31, None, None, None, None)]
    tables = {"documents": (rows, DOCS), "benchmark": ([("b", leak)], "item_id string, text string"),
              "labels": ([(i, 1, 0) for i in range(30)], "doc_id bigint, quality int, toxic int")}
    for name, (table, schema) in tables.items():
        spark.createDataFrame([] if empty else table, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path))
    assert {"doc_id", "text", "shard", "slot"} <= set(got.columns)
    result = got.collect()
    ids = [row.doc_id for row in result]
    assert len(ids) == len(set(ids)) and set(ids) <= set(range(30))
    assert empty or len(ids) >= 28 and 7 in ids
    assert all(leak not in row.text for row in result)


def test_rows_repeated_as_a_whole_stay_once(spark):
    rows = [(i, f"text {i % 3}", None, "a", 1) for i in range(50)]
    docs = spark.createDataFrame([*rows, *rows[:5], (5, None, None, "a", 1), (None,) * 5, (None,) * 5], DOCS)
    assert sorted(map(tuple, without_repeated_rows(docs).collect()), key=str) == sorted(
        [*rows, (5, None, None, "a", 1), (None,) * 5], key=str)
