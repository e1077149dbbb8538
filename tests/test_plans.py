"""Plan checks over every job, and properties of the column functions and dedup.

Every job must plan as equi-joins (no nested-loop or cartesian join), and Python may run on
executors only for reading the consensus of a page, Arrow-batched; nothing row-at-a-time.
"""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from kinora import functions as K
from kinora.operators.dedup import keep_first
from kinora.plans import jobs
from tests.conftest import data_dir

JOBS = {name: getattr(jobs, name) for name in jobs.__all__}

PYTHON_NODES = re.compile(r"\b(ArrowEvalPython|BatchEvalPython|MapInPandas|MapInArrow|"
                          r"FlatMapGroupsInPandas|FlatMapCoGroupsInPandas|PythonUDF)\b")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_plan_has_equi_joins_and_no_row_python(spark, name):
    df = JOBS[name](spark, data_dir("sf0.001"))
    plan = physical_plan(df)
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan, plan
    assert "BatchEvalPython" not in plan, plan
    for line in plan.splitlines():
        if PYTHON_NODES.search(line):
            assert "ArrowEvalPython" in line and "first_paragraph" in line, line


def _odd_texts(n: int, seed: int) -> list[str | None]:
    rnd = random.Random(seed)
    alphabet = ("abcXYZ019 _-'’`.,:!?&éÉèçñøØßæœŁłđþıİ\t\n 　漢字テスト한국어Ωж"
                "́ ")
    out: list[str | None] = [None, "", "   ", "'''", "___", "Ω", "ß", "İstanbul"]
    for _ in range(n):
        out.append("".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 24))))
    return out


def test_slugs_are_idempotent_and_ascii(spark):
    df = spark.createDataFrame([(t,) for t in _odd_texts(400, 5)], "t string")
    once = df.select(K.slugify("t").alias("s"))
    rows = once.select("s", K.slugify("s").alias("twice"), K.url_slug("s").alias("url")).collect()
    for r in rows:
        if r.s is None:
            continue
        assert re.fullmatch(r"[a-z0-9_]*", r.s), r.s
        assert not r.s.startswith("_") and not r.s.endswith("_"), r.s
        assert r.twice == r.s and r.url == r.s


def test_business_key_is_null_or_slug_and_year(spark):
    rows = [(t, y) for t, y in zip(_odd_texts(200, 9), [None, 0, -5, 1999, 2026] * 200)]
    df = spark.createDataFrame(rows, "t string, y int")
    for r in df.select("t", "y", K.business_key("t", "y").alias("k")).collect():
        blank = r.t is None or r.t.strip() == "" and not r.t.strip("\t\n 　  ")
        if blank or r.y is None or r.y <= 0:
            assert r.k is None, (r.t, r.y, r.k)
        else:
            assert r.k is not None and r.k.endswith(f"_{r.y}"), (r.t, r.y, r.k)


def test_keep_first_is_idempotent(spark):
    rnd = random.Random(4)
    rows = [(i, rnd.choice([None, "a", "b", "c"]), rnd.randint(0, 5)) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, k string, o int").repartition(5)
    once = keep_first(df, ["k"], ["o", "id"])
    twice = keep_first(once.repartition(3), ["k"], ["o", "id"])
    assert sorted(once.collect()) == sorted(twice.collect())


def test_flatten_is_idempotent(spark):
    df = spark.createDataFrame([(t,) for t in _odd_texts(300, 7)], "t string")
    once = df.select(K.flatten_newlines("t").alias("f"))
    rows = once.select("f", K.flatten_newlines("f").alias("g")).collect()
    assert all(r.f == r.g for r in rows)
    assert all(r.f is None or ("\n" not in r.f and "\r" not in r.f) for r in rows)
    assert once.where(F.col("f") == "").count() == 0


def test_keep_first_on_a_hot_key_combines_before_the_shuffle(spark):
    # A third of the rows share key 0.
    df = spark.range(30000).selectExpr("id", "CASE WHEN id % 3 = 0 THEN 0 ELSE id END AS k")
    out = keep_first(df, ["k"], ["id"])
    plan = physical_plan(out)
    assert "partial_min" in plan, plan
    got = {r.k: r.id for r in out.collect()}
    assert len(got) == 20001 and got[0] == 0


def test_anti_join_receives_reduced_parent_keys(spark):
    from kinora.operators.joins import find_orphans
    child = spark.range(1000).selectExpr("id AS k")
    # A third of the parent rows share key 7.
    parent = spark.range(30000).selectExpr("CASE WHEN id % 3 = 0 THEN 7 ELSE id END AS k")
    out = find_orphans(child, parent, "k")
    plan = physical_plan(out)
    assert re.search(r"HashAggregate\(keys=\[_pk", plan), plan
    want = sorted(x for x in range(1000) if x % 3 == 0)
    assert sorted(r.k for r in out.collect()) == want


def test_numbering_does_not_depend_on_partitioning(spark):
    from kinora.operators.sequence import number_rows
    rnd = random.Random(21)
    rows = [(i, rnd.choice([None, 1, 2, 3])) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, k int")
    results = []
    for input_parts, ranges in ((1, 1), (7, 3), (3, 11)):
        out = number_rows(df.repartition(input_parts), ["k", "id"], "n", partitions=ranges)
        results.append(sorted((r.id, r.n) for r in out.collect()))
    assert results[0] == results[1] == results[2]
    assert sorted(n for _, n in results[0]) == list(range(1, 501))


@pytest.mark.parametrize("job", [jobs.business_keys, jobs.resolve_external_ids, jobs.filter_api_catalogue,
                                 jobs.split_date_ranges])
def test_only_the_needed_fields_of_api_pages_are_read(spark, job):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "overview" not in plan
