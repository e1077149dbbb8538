"""Operators against brute-force versions on rows built here, with repeated and NULL keys
and a hot key holding a third of the rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from kinora.operators.dedup import keep_first, keep_first_non_null
from kinora.operators.joins import match_with_fallback, optional_lookup, pending_work
from kinora.operators.ranges import paginate, split_ranges
from kinora.operators.sequence import number_rows, running_total


def sample_rows(n=300, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if i % 3 == 0 else rnd.choice(["a", "b", "c", None])
        rows.append((i, key, rnd.randint(0, 5), rnd.choice([None, "x", "y"])))
    return rows


def test_keep_first_matches_brute_force_and_survives_repartition(spark):
    rows = sample_rows()
    df = spark.createDataFrame(rows, "id int, k string, o int, v string")
    want = {}
    for r in sorted(rows, key=lambda r: (r[2], r[0])):
        want.setdefault(r[1], r)
    for parts in (1, 7):
        got = keep_first(df.repartition(parts), ["k"], ["o", "id"]).collect()
        assert sorted(tuple(r) for r in got) == sorted(want.values())


def test_keep_first_non_null_keeps_every_null_key_row(spark):
    df = spark.createDataFrame([(1, "k"), (2, "k"), (3, None), (4, None)], "id int, k string")
    got = sorted(r.id for r in keep_first_non_null(df, "k", ["id"]).collect())
    assert got == [1, 3, 4]


def test_number_rows_and_running_total(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.randint(0, 9)) for i in rnd.sample(range(10_000), 500)]
    df = spark.createDataFrame(rows, "id int, v int")
    ranked = {r.id: r.n for r in number_rows(df, ["id"], "n", partitions=5).collect()}
    assert ranked == {i: n + 1 for n, (i, _) in enumerate(sorted(rows))}
    totals = {r.id: r.t for r in running_total(df, ["id"], "v", "t", partitions=5).collect()}
    acc, want = 0, {}
    for i, v in sorted(rows):
        acc += v
        want[i] = acc
    assert totals == want


def test_number_rows_over_shuffled_input_with_nulls(spark):
    # The input comes out of a shuffle, so its order inside partitions is not fixed;
    # NULLs sort first, ties on k are broken by id.
    rnd = random.Random(11)
    rows = [(i, None if rnd.random() < 0.2 else rnd.randint(0, 50), rnd.randint(-3, 9))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "id int, k int, v int").repartition(13)
    got = {r.id: r.n for r in number_rows(df, ["k", "id"], "n", partitions=7).collect()}
    order = sorted(rows, key=lambda r: (r[1] is not None, r[1] if r[1] is not None else 0, r[0]))
    assert got == {r[0]: n + 1 for n, r in enumerate(order)}
    sums = {r.id: r.t for r in running_total(df, ["k", "id"], "v", "t", partitions=7).collect()}
    acc, want = 0, {}
    for r in order:
        acc += r[2]
        want[r[0]] = acc
    assert sums == want
    empty = df.where("id < 0")
    assert number_rows(empty, ["id"], "n").count() == 0


def test_two_pass_match(spark):
    # Films and index made up for the test: year matches win, slugs alone serve the rest.
    films = spark.createDataFrame(
        [(1, "salt_ferry", "salt_ferry_1987"), (2, "nine_doors", "nine_doors_2001"),
         (3, "lost", "lost_1950"), (4, "twin", "twin_1970"), (5, "twin", "twin_1999"),
         (6, "two_urls", None), (7, "", "_2010")], "id int, slug string, strict string")
    index = spark.createDataFrame(
        [("salt_ferry_1987", "by_year"), ("salt_ferry", "unused"), ("nine_doors", "by_slug"),
         ("twin", "shared"), ("two_urls", "first"), ("two_urls", "second"), ("", "blank"),
         ("_2010", "only_year")], "index_slug string, url string")
    found = match_with_fallback(films, index, "strict", "slug", "index_slug", ["url"]).collect()
    assert {(r.id, r.url, r.match_pass) for r in found} == {
        (1, "by_year", "strict"), (2, "by_slug", "fallback"), (3, None, None),
        (4, "shared", "fallback"), (5, "shared", "fallback"), (6, "first", "fallback"),
        (6, "second", "fallback"), (7, "only_year", "strict")}
    assert len(found) == 8


def test_match_keeps_repeated_rows(spark):
    films = spark.createDataFrame([(1, "a", "a_1")] * 2 + [(2, None, None)] * 3, "id int, slug string, strict string")
    index = spark.createDataFrame([("a", "u"), ("a", "v"), (None, "w")], "index_slug string, url string")
    found = match_with_fallback(films, index, "strict", "slug", "index_slug", ["url"])
    assert sorted((r.id, r.url or "") for r in found.collect()) == [(1, "u")] * 2 + [(1, "v")] * 2 + [(2, "")] * 3


def test_optional_lookup_spreads_missing_references(spark):
    rows = spark.range(4000).withColumn("k", F.when(F.col("id") % 1000 == 0, F.col("id")))
    dim = spark.createDataFrame([(1000, "x"), (None, "never")], "k bigint, name string")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = optional_lookup(rows, dim.hint("merge"), "k").withColumn("part", F.spark_partition_id())
        sizes = [r["count"] for r in joined.groupBy("part").count().collect()]
        assert max(sizes) < 2000
        assert {(r.id, r.name) for r in joined.where("name IS NOT NULL").collect()} == {(1000, "x")}
        assert joined.count() == 4000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_pending_work_keeps_duplicates(spark):
    todo = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "u string")
    done = spark.createDataFrame([("b",)], "u string")
    assert sorted(r.u for r in pending_work(todo, done, "u").collect()) == ["a", "a"]


def brute_split(counts, lo, hi, limit):
    items = sum(c for d, c in counts.items() if lo <= d <= hi)
    if items > limit and lo < hi:
        mid = lo + (hi - lo) // 2
        return brute_split(counts, lo, mid, limit) + brute_split(counts, mid + 1, hi, limit)
    return [(lo, hi, items)]


def test_split_ranges_matches_recursive_bisection(spark):
    rnd = random.Random(11)
    start = dt.date(2000, 1, 1)
    days = [rnd.randint(0, 99) for _ in range(400)] + [42] * 60
    df = spark.createDataFrame([(start + dt.timedelta(d),) for d in days], "d date")
    page_size, max_pages = 2, 10
    got = sorted(((r.range_start - start).days, (r.range_end - start).days, r.items, r.pages,
                  r.oversized) for r in split_ranges(df, "d", "2000-01-01", "2000-04-09",
                                                     page_size, max_pages).collect())
    counts = {}
    for d in days:
        counts[d] = counts.get(d, 0) + 1
    want = [(lo, hi, n, -(-n // page_size), -(-n // page_size) > max_pages)
            for lo, hi, n in brute_split(counts, 0, 99, page_size * max_pages)]
    assert got == sorted(want)
    assert sum(g[2] for g in got) == len(days)
    assert got[0][0] == 0 and got[-1][1] == 99
    assert all(a[1] + 1 == b[0] for a, b in zip(got, got[1:]))


def test_paginate_numbers_within_leaves(spark):
    start = dt.date(2000, 1, 1)
    rows = [(i, start + dt.timedelta(i % 30)) for i in range(200)]
    items = spark.createDataFrame(rows, "id int, d date")
    leaves = split_ranges(items, "d", "2000-01-01", "2000-01-30", page_size=5, max_pages=4)
    paged = paginate(items, "d", leaves, ["d", "id"], page_size=5).collect()
    leaf_rows = {}
    for r in paged:
        leaf_rows.setdefault(r.range_start, []).append(r)
    for members in leaf_rows.values():
        members.sort(key=lambda r: (r.d, r.id))
        for rn, r in enumerate(members, start=1):
            assert r.page == (rn - 1) // 5 + 1
            assert r.total_pages == -(-len(members) // 5)
    assert len(paged) == 200


def test_ratings_cleaning_audit_matches_brute_force(spark):
    from kinora.plans.ratings import ratings_cleaning_audit
    # Rating records made up for the test, with blank, multi-line and padded values.
    rows = [("tt1", "A", 1, "movie", None, "Drama,Comedy", 7.0, 10),
            ("tt2", None, 2, "movie", "B", "Drama", 6.0, 5),
            ("tt3", " \r\n ", 3, "movie", None, None, None, None),
            ("tt4", "C", 4, None, "", " Drama ,, Comedy", 5.5, 1),
            ("tt5", "D\r\nE", 5, "tvMovie", "\n", "Drama, Comedy", None, 3),
            ("tt6", "F", 6, "movie", "F", ",", 8.0, 0)]
    df = spark.createDataFrame(rows, "tconst string, title string, tmdb_id bigint, "
                               "titleType string, primaryTitle string, genres string, "
                               "averageRating double, numVotes bigint")

    def flat(v):
        if v is None:
            return None
        v = " ".join(p for p in v.replace("\r", "\n").split("\n") if p) if "\n" in v or "\r" in v else v
        v = v.strip()
        return v or None

    def norm(v):
        return ", ".join(x.strip() for x in v.split(",") if x.strip())

    kept = [r for r in rows if flat(r[1]) is not None]
    want = {"missing_title": len(rows) - len(kept),
            "primary_title_filled": sum(flat(r[4]) is None for r in kept),
            "genres_normalised": sum(flat(r[5]) is not None and norm(flat(r[5])) != flat(r[5])
                                     for r in kept)}
    got = {r.rule: r.hits for r in ratings_cleaning_audit(df).collect()}
    assert got == want


def test_missing_pages_across_blocks(spark):
    import datetime as dt
    from kinora.plans.api import missing_pages
    d1, d2 = dt.date(2000, 1, 1), dt.date(2000, 12, 31)
    ok, empty = [{"id": 1}], []
    rows = [(d1, d2, p, 25_003, ok) for p in (1, 2, 10_000, 10_001, 25_003)]
    rows += [(d1, d2, 3, 25_003, None), (d1, d2, 3, 25_003, empty), (d1, d2, 4, 25_003, empty),
             (d1, d2, 4, 25_003, ok)]
    rows += [(None, None, 1, 3, ok), (None, None, 3, 2, None)]
    df = spark.createDataFrame(rows, "range_start date, range_end date, page int, "
                               "total_pages int, results array<struct<id:bigint>>")
    def order(t):
        return (t[0] is not None, t[0] or d1, t[1], t[2])

    got = sorted(((r.range_start, r.page, r.reason) for r in missing_pages(df).collect()),
                 key=order)
    want = []
    for key in {(r[0], r[1]) for r in rows}:
        mine = [r for r in rows if (r[0], r[1]) == key]
        top = max(r[3] for r in mine)
        for p in range(1, top + 1):
            landed = [r for r in mine if r[2] == p]
            if not landed:
                want.append((key[0], p, "absent"))
            elif not any(r[4] for r in landed):
                want.append((key[0], p, "failed"))
    assert got == sorted(want, key=order)


def test_run_concurrently_keeps_order_and_results(spark):
    from kinora.session import run_concurrently
    frames = [spark.range(n * 1000).selectExpr("sum(id) AS s") for n in range(1, 7)]
    got = run_concurrently([lambda f=f: f.first().s for f in frames], max_workers=3)
    assert got == [sum(range(n * 1000)) for n in range(1, 7)]
    assert run_concurrently([]) == []


def test_prefetch_stages_each_shared_table_once(spark):
    from kinora.plans.context import Run
    from tests.conftest import data_dir
    run = Run(spark, data_dir("sf0.001"))
    run.prefetch("clean_api", "page_records")
    first = run.clean_api
    run.prefetch("films_ordered", "genres")
    assert run.clean_api is first
    assert run.films_ordered.count() == Run(spark, data_dir("sf0.001"), staged=False) \
        .films_ordered.count()
