"""More jobs against plain-Python readings of the same rows."""

from __future__ import annotations

import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest

from harvestry.plans import frontier as frontier_jobs
from harvestry.plans import outputs, pages

from .test_links import py_host, py_rules_ok, py_shape_ok

PERSISTED = {"shopId", "url.path", "depth", "_redirTo", "error.cause", "error.source", "isSitemap", "isFeed"}


def rows(tables, name):
    return pq.read_table(os.path.join(tables, f"{name}.parquet")).to_pylist()


def links(spark, tables):
    return {(r.source_url, r.url) for r in pages.extract_links(spark, tables).collect()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_persist_metadata(spark, request, which):
    tables = request.getfixturevalue(which)
    want = {}
    for e in rows(tables, "status_updates"):
        meta = {k: v for k, v in (e["metadata"] or []) if k in PERSISTED}
        want[e["seq"]] = (e["url"], meta)
    got = {r.seq: (r.url, dict(r.metadata)) for r in frontier_jobs.persist_metadata(spark, tables).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_link_filters_and_parents(spark, request, which):
    tables = request.getfixturevalue(which)
    pairs = links(spark, tables)
    parents = {f["url"]: f for f in rows(tables, "frontier")}

    def meta(url):
        f = parents.get(url)
        return dict(f["metadata"]) if f and f["metadata"] else {}

    assert {(r.source_url, r.url) for r in pages.filter_url_shape(spark, tables).collect()} == \
        {p for p in pairs if py_shape_ok(p[1])}
    assert {(r.source_url, r.url) for r in pages.filter_url_rules(spark, tables).collect()} == \
        {p for p in pairs if py_rules_ok(p[1])}
    assert {(r.source_url, r.url) for r in pages.drop_self_links(spark, tables).collect()} == \
        {p for p in pairs if p[0] != p[1]}
    assert {(r.source_url, r.url) for r in pages.filter_scope(spark, tables).collect()} == \
        {p for p in pairs if py_host(p[1]) and py_host(p[1]) == py_host(p[0])}
    assert {(r.source_url, r.url) for r in pages.filter_link_metadata(spark, tables).collect()} == \
        {p for p in pairs if (meta(p[0]).get("isSitemap") or [None])[0] != "false"}
    depth = {(r.source_url, r.url): r.depth for r in pages.filter_depth(spark, tables).collect()}
    want_depth = {}
    for s, u in pairs:
        d = parents[s]["depth"] + 1 if s in parents and parents[s]["depth"] is not None else None
        if d is None or d <= 3:
            want_depth[(s, u)] = d
    assert depth == want_depth
    inherited = {(r.source_url, r.url): (r.shop_values, r.depth, r.path)
                 for r in pages.inherit_metadata(spark, tables).collect()}
    want_inherited = {}
    for s, u in pairs:
        m = meta(s)
        d = parents[s]["depth"] + 1 if s in parents and parents[s]["depth"] is not None else None
        want_inherited[(s, u)] = (m.get("shopId"), d, (m.get("url.path") or []) + [s])
    assert inherited == want_inherited
    rewritten = {(r.source_url, r.raw_url): r.url for r in pages.rewrite_urls(spark, tables).collect()}
    assert rewritten == {p: re.sub(r"[?&]sid=[0-9a-f]{32}", "", p[1]) for p in pairs}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_plan_fetch_slots(spark, request, which):
    tables = request.getfixturevalue(which)
    now = dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc).replace(tzinfo=None)
    delays = {r.origin: r.delay_s for r in pages.robots_rules(spark, tables).collect()}
    batch = frontier_jobs.fetch_plan(spark, tables).collect()
    got = {r.url: (r.host, r.rank, r.delay_s, r.slot_at) for r in outputs.plan_fetch_slots(spark, tables).collect()}
    want = {}
    for r in batch:
        m = re.match(r"^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)", r.url)
        origin = (m.group(1) + "://" + re.sub(r"^.*@", "", m.group(2))).lower()
        delay = delays.get(origin) if delays.get(origin) is not None else 10.0
        want[r.url] = (r.host, r.rank, delay, now + dt.timedelta(seconds=(r.rank - 1) * delay))
    assert got == want


def _attrs(tag):
    import html as html_lib

    found = {}
    for m in re.finditer(r"""([A-Za-z_:][-A-Za-z0-9_:.]*)\s*=\s*("([^"]*)"|'([^']*)'|([^\s>]+))""", tag):
        value = m.group(3) if m.group(3) is not None else m.group(4) if m.group(4) is not None else m.group(5)
        found.setdefault(m.group(1).lower(), html_lib.unescape(value))
    return found


def _regex_fields(page):
    import html as html_lib

    text = re.sub(r"<!--.*?-->", "", page, flags=re.S)
    text = re.sub(r"<(script|style)\b.*?</\1\s*>", "", text, flags=re.S | re.I)
    title = re.search(r"<title\b[^>]*>(.*?)</title\s*>", text, re.S | re.I)
    metas = [_attrs(m.group(0)) for m in re.finditer(r"<meta\b[^>]*>", text, re.I)]

    def meta(*names):
        for a in metas:
            if a.get("name") in names:
                return a.get("content", "").strip(" \t\n\r\f") if "content" in a else None
        return None

    canonical = None
    for m in re.finditer(r"<[A-Za-z][^>]*\brel\s*=[^>]*>", text):
        a = _attrs(m.group(0))
        if "canonical" in a.get("rel", "").lower().split():
            canonical = a["href"].strip(" \t\n\r\f") if "href" in a else None
            break
    title_text = " ".join(html_lib.unescape(title.group(1)).split()) if title else meta("title")
    return canonical, meta("description", "Description"), title_text, meta("keywords")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_extract_fields_match_a_regex_reading(spark, request, which):
    tables = request.getfixturevalue(which)
    decoded = {r.capture_id: r.html for r in pages.decode_pages(spark, tables).collect() if r.is_html}
    got = {r.capture_id: (r.canonical, r.description, r.title, r.keywords)
           for r in pages.extract_fields(spark, tables).collect()}
    assert got
    assert {cid: _regex_fields(decoded[cid]) for cid in got} == got


def _regex_links(page, page_url):
    import html as html_lib

    from harvestry.functions.uri import resolve

    text = re.sub(r"<!--.*?-->", "", page, flags=re.S)
    text = re.sub(r"<(script|style)\b.*?</\1\s*>", "", text, flags=re.S | re.I)
    base = re.search(r"<base\b[^>]*>", text, re.I)
    base_href = _attrs(base.group(0)).get("href") if base else None
    base_url = resolve(page_url, base_href.strip(" \t\n\r\f")) if base_href is not None else page_url
    page_nofollow = any(a.get("name", "").lower() == "robots" and "nofollow" in a.get("content", "").lower()
                        for a in (_attrs(m.group(0)) for m in re.finditer(r"<meta\b[^>]*>", text, re.I)))
    out = {}
    for m in re.finditer(r"<a\b([^>]*)>(.*?)</a\s*>", text, re.S | re.I):
        a = _attrs(m.group(1))
        if "href" not in a:
            continue
        target = resolve(base_url, a["href"].strip(" \t\n\r\f"))
        label = " ".join(html_lib.unescape(re.sub(r"<[^>]*>", "", m.group(2))).split())
        entry = out.setdefault(target, ([], True))
        if label and label not in entry[0]:
            entry[0].append(label)
        out[target] = (entry[0], entry[1] and "nofollow" in a.get("rel", "").lower().split())
    return {u: (anchors, rel, page_nofollow) for u, (anchors, rel) in out.items()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_extract_links_match_a_regex_reading(spark, request, which):
    tables = request.getfixturevalue(which)
    by_capture = {r.capture_id: r.html for r in pages.decode_pages(spark, tables).collect() if r.is_html}
    newest = {}
    for r in rows(tables, "responses"):
        key = (r["fetched_at"], r["capture_id"])
        if r["url"] not in newest or key > newest[r["url"]]:
            newest[r["url"]] = key
    decoded = {url: by_capture[key[1]] for url, key in newest.items() if key[1] in by_capture}
    got = {}
    for r in pages.extract_links(spark, tables).collect():
        got.setdefault(r.source_url, {})[r.url] = (list(r.anchors), r.rel_nofollow, r.page_nofollow)
    assert got
    for source, found in got.items():
        assert found == _regex_links(decoded[source], source), source


def test_union_status_events_is_the_bag_of_its_producers(spark, sf001):
    from collections import Counter

    want = Counter()
    want.update((r.url, r.status, "fetch") for r in pages.classify_responses(spark, sf001).collect())
    want.update((r.url, "DISCOVERED", "sitemap") for r in pages.expand_sitemaps(spark, sf001).collect())
    want.update((r.url, "DISCOVERED", "sitemap") for r in pages.discover_sitemaps(spark, sf001).collect())
    want.update((r.url, "DISCOVERED", "parse") for r in pages.clean_links(spark, sf001).collect()
                if r.rejected_by is None)
    want.update((r.url, "ERROR", "index") for r in pages.filter_robots(spark, sf001).collect() if not r.allowed)
    got = Counter((r.url, r.status, r.source) for r in outputs.union_status_events(spark, sf001).collect())
    assert got == want
