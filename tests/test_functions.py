"""Column functions on small rows built here, including odd ones (NULL, blank, tabs,
no-break spaces, non-Latin text)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kinora import functions as K
from kinora.functions.html import page_fields


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def apply(spark, fn, values, dtype="string"):
    df = one_col(spark, values, dtype)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_slugify_cases(spark):
    # Titles made up for the test.
    got = apply(spark, K.slugify, ["Quai n°7 – l'Été", "\tTwo  Lanterns?\t", "Öre, Æsir & Łoś",
                                   "...", "The Miller`s “Kite”", "GROẞE Straße"])
    assert got == ["quai_n_7_lete", "two_lanterns", "ore_aesir_los", "", "the_millers_kite",
                   "grosse_strasse"]


def test_slug_ignores_case_and_the_spelling_of_accents(spark):
    pairs = [("\u00e9t\u00e9", "e\u0301te\u0301"), ("STRAẞE", "straße"), ("Ångström", "A\u030angstro\u0308m"),
             ("\u03ac\u03c3\u03c0\u03c1\u03bf\u03c2", "\u0391\u03a3\u03a0\u03a1\u039f\u03a3"), ("\u0439", "\u0418\u0306"),
             ("\u0130zmir", "izmir")]
    got = apply(spark, K.slugify, [t for pair in pairs for t in pair])
    assert got[::2] == got[1::2]


def test_slug_non_latin_titles_get_distinct_keys(spark):
    got = apply(spark, K.slugify, ["川の灯", "川の灯 3", "山の灯", "川の灯"])
    assert got[0] == got[3]
    # A whole hash leads the slug, so cut keys differ as well.
    assert len({g[:65] for g in got[:3]}) == 3 and all(len(g) >= 65 for g in got)


def test_business_key_cases(spark):
    rows = [("Alien", 1979.0), ("  ", 1979.0), ("Alien", 0.0), ("Alien", None), ("!!!", 1996.0),
            (None, 1990.0), ("ALIEN", 1979.0), ("Álién", 1979.0)]
    df = spark.createDataFrame(rows, "t string, y double")
    got = [r[0] for r in df.select(K.business_key("t", "y")).collect()]
    assert got == ["alien_1979", None, None, None, "_1996", None, "alien_1979", "alien_1979"]


def test_iso_dates_are_strict(spark):
    got = apply(spark, K.parse_iso_date, ["2020-01-05", "2020-1-5", "2020-13-01", "01/05/2020",
                                          "", None, " 2020-01-05"])
    assert [str(g) if g else None for g in got] == ["2020-01-05"] + [None] * 6


def test_clean_text_cases(spark):
    got = apply(spark, K.clean_text, ["one<em>two</em>three", "left\rright", "a\r\n\r\n b ", None,
                                      " <em> </em> ", "p\u00a0\u2003q"])
    assert got == ["onetwo three", "left right", "a b", "", "", "p q"]


def test_strip_and_flatten_use_unicode_white_space(spark):
    assert apply(spark, K.strip, ["\t a b　\n", None]) == ["a b", None]
    assert apply(spark, K.flatten_newlines, ["a\r\n\r\nb  c", " \n ", None]) == ["a b  c", None, None]


def test_normalize_list_cases(spark):
    assert apply(spark, K.normalize_list, ["A,, B ,A", ",", None]) == ["A, B, A", "", None]


def test_clip_score_cases(spark):
    got = apply(spark, K.clip_score, [-5.0, 0.0, 87.9, 140.0, None, float("nan")], "double")
    assert got == [0, 0, 87, 100, None, None]


def test_parse_quoted_list_cases(spark):
    got = apply(spark, K.parse_quoted_list, ['["A", "B"]', "['A']", "[A, B]", None])
    assert got == [["A", "B"], ["A"], [], None]


def test_budget_rules(spark):
    df = spark.createDataFrame([(-5,), (0,), (1,), (999,), (1000,), (None,)], "b bigint")
    got = [r[0] for r in df.select(K.zero_to_null(K.implausible_to_null("b", 0, 1000))).collect()]
    assert got == [-5, None, None, None, 1000, None]


def test_date_midpoint(spark):
    df = spark.createDataFrame([("2024-01-01", "2024-01-31"), ("2024-01-01", "2024-01-02")],
                               "lo string, hi string").select(F.to_date("lo").alias("lo"),
                                                              F.to_date("hi").alias("hi"))
    got = [str(r[0]) for r in df.select(K.date_midpoint("lo", "hi")).collect()]
    assert got == ["2024-01-16", "2024-01-01"]


def test_decode_codes_to_json_list(spark):
    lookup = F.create_map(F.lit(4), F.lit("Heist"), F.lit(6), F.lit('So-called "noir"'))
    df = spark.createDataFrame([([6, 4],), ([4, 71, 4],), (None,), ([],)], "g array<int>")
    got = [r[0] for r in df.select(K.to_json_list(K.decode_codes("g", lookup))).collect()]
    assert got == ['["So-called \\"noir\\"", "Heist"]', '["Heist", "71", "Heist"]', "[]", "[]"]


def test_to_long_accepts_whole_decimals(spark):
    assert apply(spark, K.to_long, [" 550 ", "550.0", "7.5", "abc", None, "NaN"]) == \
        [550, 550, 7, None, None, None]


# A review page made up for the test, with the markup that the extraction reads.
SCORES = '{"audienceScore": {"score": 35}, "criticsScore": {"score": 62}}'
PAGE = ('<html><rt-text slot="title">The Salt Ferry</rt-text>'
        f'<script data-json="mediaScorecard">{SCORES}</script>'
        '<rt-text slot="metadata-prop">R</rt-text><rt-text slot="metadata-prop">1987</rt-text>'
        '<div id="critics-consensus"><p>Slow, cold and lovely.</p></div><p>Footer</p></html>')
WHOLE = ("The Salt Ferry", "1987", "62", "35", "Slow, cold and lovely.")


def changed(**fields):
    names = ["title", "year", "critics", "audience", "consensus"]
    return tuple(fields.get(n, v) for n, v in zip(names, WHOLE))


@pytest.mark.parametrize("status,html,expected", [
    (200, PAGE, WHOLE),
    (503, PAGE, ("",) * 5),
    (None, PAGE, ("",) * 5),
    (200, None, ("",) * 5),
    # Scores: quoted and null ones, then JSON that is broken off, followed by text or in single quotes.
    (200, PAGE.replace("62", '"62"').replace('{"score": 35}', "null"), changed(audience="")),
    (200, PAGE.replace("62}}", "62"), changed(critics="", audience="")),
    (200, PAGE.replace(SCORES, SCORES + " etc."), changed(critics="", audience="")),
    (200, PAGE.replace(SCORES, SCORES + ", " + SCORES), changed(critics="", audience="")),
    (200, PAGE.replace(SCORES, SCORES.replace('"', "'")), changed(critics="", audience="")),
    # Years: out of range, and inside another tag.
    (200, PAGE.replace("1987", "1889"), changed(year="")),
    (200, PAGE.replace(">R<", "><b>2004</b>, new cut<"), changed(year="2004")),
    # Consensus: nested and preceding containers, entities, a lone CR, no end, nothing.
    (200, PAGE.replace("<p>Slow", "<div><div>Seal</div><p>Slow"), WHOLE),
    (200, PAGE.replace("Slow,", "<b>Slow</b>, &lt;very&gt;"), changed(consensus="Slow, <very> cold and lovely.")),
    (200, PAGE.replace("cold and", "cold\rand"), WHOLE),
    (200, PAGE.replace("lovely.</p>", "lovely."), WHOLE),
    (200, PAGE.replace("<p>Slow, cold and lovely.</p>", ""), changed(consensus="")),
    (200, PAGE.replace("Salt", "<em>Salt</em>&amp;"), changed(title="The Salt &amp; Ferry")),
])
def test_page_fields(spark, status, html, expected):
    df = spark.createDataFrame([(status, html)], "status int, html string")
    f = page_fields("html", "status")
    row = df.select(*[f[k] for k in ["title", "year", "rt_tomatometer", "rt_audience_score",
                                     "rt_critics_consensus"]]).first()
    assert tuple(row) == expected
