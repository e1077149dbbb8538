"""Page extraction against a DOM walk with the standard library's HTML parser, over every
fetched page of the test tables."""

from __future__ import annotations

import html
import json
import re
from html.parser import HTMLParser

import pytest

from kinora.plans.reviews import extract_review_pages
from kinora.sources.tables import read_table
from tests.conftest import data_dir

WS = re.compile(r"[\s\x1c-\x1f]+")


def clean(text):
    return " ".join(WS.split(re.sub("</em>", " ", re.sub("<em>", "", text or "")))).strip()


class PageWalk(HTMLParser):
    """Collects the scorecard JSON, the consensus paragraph text and the metadata texts."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack = []
        self.scorecard = None
        self.in_scorecard = False
        self.consensus_depth = None
        self.p_depth = None
        self.consensus = None
        self.props = []
        self.prop_depth = None
        self.title = None
        self.title_depth = None

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        self.stack.append(tag)
        depth = len(self.stack)
        if tag == "script" and a.get("data-json") == "mediaScorecard" and self.scorecard is None:
            self.in_scorecard = True
            self.scorecard = ""
        if tag == "div" and a.get("id") == "critics-consensus" and self.consensus is None:
            self.consensus_depth = depth
        if tag == "p" and self.consensus_depth and self.p_depth is None and self.consensus is None:
            self.p_depth = depth
            self.consensus = ""
        if tag == "rt-text" and a.get("slot") == "metadata-prop":
            self.prop_depth = depth
            self.props.append("")
        if tag == "rt-text" and a.get("slot") == "title" and self.title is None:
            self.title_depth = depth
            self.title = ""

    def handle_endtag(self, tag):
        if tag not in self.stack:
            return
        while self.stack:
            top = self.stack.pop()
            depth = len(self.stack) + 1
            if top == "script":
                self.in_scorecard = False
            if self.p_depth == depth:
                self.p_depth = -1
            if self.consensus_depth == depth:
                self.consensus_depth = None
            if self.prop_depth == depth:
                self.prop_depth = None
            if self.title_depth == depth:
                self.title_depth = None
            if top == tag:
                break

    def handle_data(self, data):
        if self.in_scorecard:
            self.scorecard += data
        if self.p_depth and self.p_depth > 0:
            self.consensus += data
        if self.prop_depth:
            self.props[-1] += data.strip()
        if self.title_depth:
            self.title += data


def reference_fields(status, page):
    out = {"title": "", "year": "", "rt_tomatometer": "", "rt_audience_score": "",
           "rt_critics_consensus": ""}
    if status != 200 or page is None:
        return out
    walk = PageWalk()
    walk.feed(page)
    if walk.scorecard is not None:
        try:
            data = json.loads(walk.scorecard)
            for key, field in (("criticsScore", "rt_tomatometer"),
                               ("audienceScore", "rt_audience_score")):
                value = (data.get(key) or {}).get("score")
                out[field] = "" if value is None else str(value)
        except ValueError:
            pass
    out["rt_critics_consensus"] = clean(walk.consensus or "")
    out["title"] = clean(walk.title)
    for prop in walk.props:
        y = re.search(r"(\d{4})", prop)
        if y and 1890 <= int(y.group(1)) <= 2030:
            out["year"] = y.group(1)
            break
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_extraction_matches_dom_walk(spark, scale):
    pages = read_table(spark, data_dir(scale), "review_pages")
    got = {r.fetch_id: r.asDict() for r in extract_review_pages(pages).collect()}
    for row in pages.select("fetch_id", "status", "html").collect():
        want = reference_fields(row.status, row.html)
        have = {k: got[row.fetch_id][k] for k in want}
        have["title"] = html.unescape(have["title"])   # titles keep their entities
        assert have == want, (row.fetch_id, html.escape((row.html or "")[:80]))


@pytest.mark.parametrize("before", [
    '<div data-id="critics-consensus"><p>Other</p></div>', '<!-- <div id="critics-consensus"><p>Other</p></div> -->',
    '<div title=\'x > id="critics-consensus"\'><p>Other</p></div>', ""])
def test_consensus_is_in_the_div_with_that_id(spark, before):
    # Page markup made up for the test.
    page = f'{before}<DIV class="a > b" id="critics-consensus" hidden><span>No</span><p>Right &amp; <em>well</em></p></div>'
    pages = spark.createDataFrame([(1, "u", 200, page)], "fetch_id int, url string, status int, html string")
    assert extract_review_pages(pages).first().rt_critics_consensus == "Right & well"
