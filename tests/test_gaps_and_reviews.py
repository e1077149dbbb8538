"""Filled gaps, recovered ids, withdrawn films and quoted reviews, on inputs made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import random
import tracemalloc

import pyarrow as pa

from kinora.plans import gaps, ratings, withdrawals
from kinora.sources.tables import SCHEMAS

FILMS = ("tmdb_id bigint, imdb_id string, release_date date, tagline string, overview string, "
         "original_title string, budget bigint, revenue bigint, runtime smallint")
FILE = ("id string, release_date string, tagline string, original_title string, budget bigint, "
        "revenue bigint, runtime double")
DATABASE = ("uid bigint, release_date string, tagline string, original_title string, budget bigint, "
            "revenue bigint, overview string")
CLEAN = "tmdb_id bigint, imdb_id_fetched string, title string, release_date string"
BASICS = "tconst string, titleType string, primaryTitle string, originalTitle string, startYear int, runtimeMinutes int, genres string"


def test_gaps_are_filled_where_sources_agree(spark):
    day = dt.date(2001, 2, 3)
    films = spark.createDataFrame([
        (1, "tt1", None, None, "N/A", "One", None, 0, None), (1, "tt1", None, "Told", None, None, None, None, None),
        (2, None, day, "", None, None, 5, 6, 7)], FILMS)
    file = spark.createDataFrame([
        (" 1 ", "2001-02-03", "other", "x", 10, 20, 90.9), ("1", "2001-13-03", None, None, None, 21, None),
        ("2", None, " Line ", "Zwei", 1, 1, None), ("02", None, "not film 2", None, None, None, None)], FILE)
    database = spark.createDataFrame([(1, None, None, None, 10, None, " Plot "), (2, None, "Line", "Deux", None, None, "")],
                                     DATABASE)
    basics = spark.createDataFrame([("tt1", "movie", "One", "One", 2001, 90, None)] * 2
                                   + [("tt1", "tvSeries", "One", "One", 2001, 45, None)], BASICS)
    filled = gaps.fill_film_gaps(films, file, database, basics)
    assert {tuple(r)[:3]: r.sources for r in filled.collect()} == {
        (1, "release_date", "2001-02-03"): ["file"], (1, "budget", "10"): ["database", "file"],
        (1, "overview", "Plot"): ["database"], (1, "runtime", "90"): ["dump", "file"],
        (2, "tagline", "Line"): ["database", "file"]}
    stored = gaps.with_gaps_filled(films, filled)
    assert stored.schema == films.schema
    assert sorted(map(tuple, stored.collect()), key=str) == sorted([
        (1, "tt1", day, None, "Plot", "One", 10, 0, 90), (1, "tt1", day, "Told", "Plot", None, 10, None, 90),
        (2, None, day, "Line", None, None, 5, 6, 7)], key=str)


def test_recovered_ids_match_a_comparison_of_all_pairs(spark):
    rnd = random.Random(3)
    names = ["Été", "ete", "Sun", "SUN!", "漢字", " 漢字", "漢 字", "?!", "The Sun", "Moon", "Moon's", None]
    clean = [(i // 2 if rnd.random() < 0.5 else i, None, rnd.choice(names[:-1]), rnd.choice(["2000-01-01", "2001-05-05", "2000", None]))
             for i in range(60)]
    ids = {f for f, *_ in clean}
    found = {f: rnd.choice([None, "NOT_FOUND", "NOT_FOUND", f"tt{f}"]) for f in ids}
    clean = [(f, found[f], *rest) for f, _, *rest in clean]
    basics = [(f"tt{rnd.randrange(70)}", rnd.choice(["movie", "tvMovie", "short"]), rnd.choice(names), rnd.choice(names),
               rnd.choice([2000, 2001, None]), None, None) for _ in range(45)]
    same = {"Été": "ete", "ete": "ete", "Sun": "sun", "SUN!": "sun", "Moon": "moon", "Moon's": "moons", "The Sun": "the_sun"}
    key = lambda t: t if t is None else same.get(t, t.strip())
    taken = {v for v in found.values() if v}
    pairs = {(f, b[0]) for f, has, title, day in clean if has in (None, "NOT_FOUND") and day and len(day) == 10
             for b in basics if b[1] != "short" and b[0] not in taken and b[4] == int(day[:4])
             and key(title) in (key(b[2]), key(b[3]))}
    want = {}
    for film in {f for f, _ in pairs}:
        own = {t for f, t in pairs if f == film}
        only = next(iter(own)) if len(own) == 1 and sum(t in own for _, t in pairs) == 1 else None
        want[film] = (only, len(own))
    catalogue = spark.createDataFrame(clean, CLEAN)
    resolved = spark.createDataFrame(list(found.items()), "tmdb_id bigint, imdb_id_fetched string")
    titles = spark.createDataFrame(basics, BASICS)
    recovered = gaps.recover_external_ids(catalogue, resolved, titles)
    got = {r.tmdb_id: (r.tconst, r.candidates) for r in recovered.collect()}
    assert got == want and any(t for t, _ in want.values()) and max(n for _, n in want.values()) > 2

    film, tconst = next((f, t) for f, (t, _) in want.items() if t)
    votes = spark.createDataFrame([(tconst, 7.0, 9)], "tconst string, averageRating double, numVotes bigint")
    rated = ratings.ratings_join(gaps.with_recovered_ids(catalogue, recovered), titles, votes)
    assert {r.tmdb_id for r in rated.where("numVotes = 9").collect()} == {film}


def _response(n, request, crawl, window, page, films, status=200):
    body = json.dumps({"results": [{"id": i, "title": t, "release_date": d} for i, t, d in films]})
    low, high = (w and dt.date.fromisoformat(w) for w in window)
    return n, request, crawl, "films", low, high, page, status, dt.datetime(2025, 1, 1, 0, n), body


def test_films_are_withdrawn_unless_a_failed_request_may_hide_them(spark):
    years, none = ("2000-01-01", "2009-12-31"), (None, None)
    old = [(i, f"old {i}", d) for i, d in enumerate(
        ["2000-05-05", "2003-01-01", "2004-06-01", "2005-01-01", "2007-07-07", "2010-01-01", "", "2000-02-30"])]
    rows = [_response(1, 1, 1, years, 1, [(0, "first", "1999-01-01"), *old]), _response(2, 2, 1, years, 2, []),
            _response(3, 3, 2, years, 1, [(20, "a", "2000-01-01"), (21, "b", "2003-01-01")]),
            _response(4, 4, 2, years, 2, [], status=500), _response(5, 4, 2, years, None, [], status=None),
            _response(6, 5, 2, years, 3, [(22, "c", "2005-01-01"), (23, "d", "2008-01-01")]),
            _response(7, 6, 2, none, 1, [(24, "e", None)])]
    got = {r.tmdb_id: r for r in withdrawals.withdrawn_films(
        spark.createDataFrame(rows, SCHEMAS["api_responses"])).collect()}
    assert {i: r.status for i, r in got.items()} == {
        0: "unclear", 1: "unclear", 2: "unclear", 3: "unclear", 4: "withdrawn", 5: "unclear", 6: "withdrawn",
        7: "withdrawn"}
    assert (got[0].title, got[0].release_date, got[0].last_crawl) == ("first", "1999-01-01", 1)

    failed = _response(8, 7, 2, none, 2, [], status=429)
    got = {r.tmdb_id: r.status for r in withdrawals.withdrawn_films(
        spark.createDataFrame([*rows, failed], SCHEMAS["api_responses"])).collect()}
    assert (got[4], got[6], got[7]) == ("withdrawn", "unclear", "unclear")
    assert withdrawals.withdrawn_films(spark.createDataFrame([], SCHEMAS["api_responses"])).count() == 0
