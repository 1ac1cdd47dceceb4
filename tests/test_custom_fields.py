"""Fields and main content by the caller's own rules, from the one pass over each page."""

from __future__ import annotations

import re
from html import unescape

import pytest

from harvestry.functions.html import FieldRule, parse_page
from harvestry.operators import pages as P
from harvestry.plans import pages
from harvestry.plans.settings import PAGE_FIELDS
from harvestry.sources.tables import read_table


def fields(html: str, *rules: FieldRule) -> dict[str, list[str]]:
    return {f["field"]: f["values"] for f in parse_page(html, "http://a.test/", rules=rules)["fields"]}


def test_text_and_attributes_in_document_order():
    html = ("<html lang=' de '><head><title>T &amp; U</title></head><body><!-- <h1>no</h1> --><h1>A<br>b  <i>c</i></h1>"
            "<script>'<h1>no</h1>'</script><H1></H1><h1>A<script>x</script>&uuml;</h1>"
            "<a REL=nofollow href='/1'>x</a><a rel='nofollow noopener' href='/2'></a><a rel='nofollow'></a><h1>open")
    got = fields(html, *PAGE_FIELDS, FieldRule("title", "title"))
    assert got == {"heading": ["Ab c", "Aü", "open"], "language": ["de"], "robots": [], "nofollow_link": ["/1"],
                   "title": ["T & U"]}


def test_nested_elements_each_give_their_text():
    assert fields("<div>a<div>b</div>c</div><div class=x>d</div>", FieldRule("all", "div"),
                  FieldRule("x", "div", where=("class", "x"))) == {"all": ["abc", "b", "d"], "x": ["d"]}


def test_selectors_of_the_caller():
    html = "<div id=maincontent>old</div><section class=body>new</section>"
    assert parse_page(html, "http://a.test/")["main_content"] == "old"
    assert parse_page(html, "http://a.test/", selectors=(("section", "class", "body"),))["main_content"] == "new"


def test_rules_need_names_of_their_own(spark, sf0001):
    found = P.html_pages(read_table(spark, sf0001, "responses"))
    with pytest.raises(ValueError):
        P.parse_pages(found, rules=(FieldRule("a", "h1"), FieldRule("a", "h2")))
    assert pages.extract_custom_fields(spark, sf0001, rules=()).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_fields_of_the_tables_match_a_regex_reading(spark, request, which):
    tables = request.getfixturevalue(which)
    want = {}
    for page in P.html_pages(read_table(spark, tables, "responses")).select("capture_id", "html").collect():
        html = re.sub(r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>", "", page.html)
        tags = [(t.lower(), {k.lower(): unescape(v).strip() for k, v in re.findall(r'([\w-]+)\s*=\s*"([^"]*)"', a)})
                for t, a in re.findall(r"<(\w+)((?:\s+[\w-]+(?:\s*=\s*\"[^\"]*\")?)*)", html)]
        found = {
            "heading": [" ".join(unescape(re.sub(r"<[^>]*>", "", h)).split()) for h in re.findall(r"(?is)<h1\b[^>]*>(.*?)</h1", html)],
            "language": [a.get("lang") for t, a in tags if t == "html"],
            "robots": [a.get("content") for t, a in tags if t == "meta" and a.get("name") == "robots"],
            "nofollow_link": [a.get("href") for t, a in tags if t == "a" and a.get("rel") == "nofollow"]}
        want |= {(page.capture_id, field): [v for v in values if v] for field, values in found.items() if any(values)}
    got = {(r.capture_id, r.field): r["values"] for r in pages.extract_custom_fields(spark, tables).collect()}
    assert got == want
    heading = pages.extract_custom_fields(spark, tables, rules=PAGE_FIELDS[:1]).collect()
    assert {(r.capture_id, r.field): r["values"] for r in heading} == {k: v for k, v in want.items() if k[1] == "heading"}
