"""Page, robots and sitemap jobs against plain-Python readings of the same rows."""

from __future__ import annotations

import datetime as dt
import os
import re
import xml.etree.ElementTree as ET

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from harvestry.functions.html import parse_arrow_batches
from harvestry.operators.common import current_captures
from harvestry.plans import dashboards, outputs, pages, shops

UTC = dt.timezone.utc


def rows(tables, name):
    return pq.read_table(os.path.join(tables, f"{name}.parquet")).to_pylist()


def current(resp):
    best = {}
    for r in resp:
        key = (r["fetched_at"], r["capture_id"])
        if r["url"] not in best or key > (best[r["url"]]["fetched_at"], best[r["url"]]["capture_id"]):
            best[r["url"]] = r
    return best


def strip_bom(b):
    return b[3:] if b.startswith(b"\xef\xbb\xbf") else b


def py_charset(body, ctype):
    if body.startswith(b"\xef\xbb\xbf"):
        cs = "utf-8"
    else:
        m = re.search(r"charset\s*=\s*[\"']?\s*([a-z0-9_:.\-]+)", (ctype or "").lower())
        if m:
            cs = m.group(1)
        else:
            m = re.search(r"<meta[^>]*?charset\s*=\s*[\"']?\s*([a-z0-9_:.\-]+)", body[:10000].decode("latin-1").lower())
            cs = m.group(1) if m else "utf-8"
    return "windows-1252" if cs in ("iso-8859-1", "latin1") else cs


def py_mime(body, ctype):
    if ctype is not None:
        return ctype.split(";")[0].strip().lower()
    head = strip_bom(body).lstrip(b" \t\r\n\f")
    low = head[:20].lower()
    if low.startswith(b"<?xml"):
        return "application/xml"
    if low.startswith(b"<!doctype html") or low.startswith(b"<html"):
        return "text/html"
    if head.startswith(b"%PDF"):
        return "application/pdf"
    if head.startswith(b"\xff\xd8\xff"):
        return "image/jpeg"
    if head.startswith(b"{"):
        return "application/json"
    return "application/octet-stream"


def py_decode(body, charset):
    raw = strip_bom(body)
    codec = ("cp1252" if charset in ("windows-1252", "cp1252", "x-cp1252")
             else "latin-1" if charset in ("latin-1", "iso8859-1", "iso_8859-1", "l1") else "utf-8")
    return raw.decode(codec, errors="replace")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_decode_pages(spark, request, which):
    tables = request.getfixturevalue(which)
    want = {}
    for r in rows(tables, "responses"):
        if r["http_status"] is None or not 200 <= r["http_status"] <= 299 or r["content"] is None:
            continue
        mime = py_mime(r["content"], r["content_type"])
        cs = py_charset(r["content"], r["content_type"])
        is_html = mime in ("text/html", "application/xhtml+xml")
        want[r["capture_id"]] = (mime, cs, is_html, py_decode(r["content"], cs) if is_html else None)
    got = {r.capture_id: (r.mime, r.charset, r.is_html, r.html) for r in pages.decode_pages(spark, tables).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_split_sitemaps(spark, request, which):
    tables = request.getfixturevalue(which)
    flags = {}
    for f in rows(tables, "frontier"):
        vals = (f["metadata"] and dict(f["metadata"]).get("isSitemap")) or None
        if vals:
            flags[f["url"]] = vals[0]
    want = {}
    for r in rows(tables, "responses"):
        if r["http_status"] is None or not 200 <= r["http_status"] <= 299 or r["content"] is None:
            continue
        flag = flags.get(r["url"])
        head = strip_bom(r["content"])[:10000]
        want[r["capture_id"]] = True if flag == "true" else False if flag == "false" else (
            b"<urlset" in head or b"<sitemapindex" in head)
    got = {r.capture_id: r.is_sitemap for r in pages.split_sitemaps(spark, tables).collect()}
    assert got == want


def py_robots(body, agent="shopbot"):
    text = strip_bom(body).decode("utf-8", errors="replace")
    groups, current_group, last_was_agent = [], None, False
    for pos, line in enumerate(text.split("\n")):
        line = line.split("#", 1)[0]
        if ":" not in line:
            continue
        name, value = line.split(":", 1)
        name, value = name.strip().lower(), value.strip()
        if name not in ("user-agent", "allow", "disallow", "crawl-delay"):
            continue
        if name == "user-agent":
            if not last_was_agent:
                current_group = {"agents": set(), "rules": [], "delay": None}
                groups.append(current_group)
            current_group["agents"].add(value.lower())
            last_was_agent = True
            continue
        last_was_agent = False
        if current_group is None:
            continue
        if name in ("allow", "disallow") and value:
            current_group["rules"].append((name == "allow", value))
        if name == "crawl-delay" and current_group["delay"] is None:
            current_group["delay"] = value
    chosen = [g for g in groups if agent in g["agents"]] or [g for g in groups if "*" in g["agents"]]
    rules = [r for g in chosen for r in g["rules"]]
    delay = next((g["delay"] for g in chosen if g["delay"] is not None), None)
    try:
        delay = float(delay) if delay is not None else None
    except ValueError:
        delay = None
    return rules, delay


def origin_of(url):
    m = re.match(r"^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)", url)
    return (m.group(1) + "://" + re.sub(r"^.*@", "", m.group(2))).lower()


def robots_rows(tables):
    return [r for u, r in current(rows(tables, "responses")).items()
            if re.search(r"//[^/?#]*(/[^?#]*)", u) and re.search(r"//[^/?#]*(/[^?#]*)", u).group(1) == "/robots.txt"]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_robots_rules(spark, request, which):
    tables = request.getfixturevalue(which)
    want = {}
    for r in robots_rows(tables):
        s = r["http_status"]
        if s is not None and 200 <= s <= 299 and r["content"] is not None:
            want[origin_of(r["url"])] = py_robots(r["content"])
        elif s is None or 500 <= s <= 599:
            want[origin_of(r["url"])] = ([(False, "/")], None)
        else:
            want[origin_of(r["url"])] = ([], None)
    got = {r.origin: ([(x.allow, x.pattern) for x in r.rules], r.delay_s)
           for r in pages.robots_rules(spark, tables).collect()}
    assert got == want


def py_allowed(path, rules):
    best = None
    for allow, pattern in rules:
        anchored = pattern.endswith("$")
        core = pattern[:-1] if anchored else pattern
        rx = "^" + ".*".join(re.escape(p) for p in core.split("*")) + ("$" if anchored else "")
        if re.search(rx, path, re.S):
            key = (len(pattern), allow)
            best = key if best is None or key > best else best
    return True if best is None else best[1]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_filter_robots(spark, request, which):
    tables = request.getfixturevalue(which)
    rules = {r.origin: [(x.allow, x.pattern) for x in r.rules] for r in pages.robots_rules(spark, tables).collect()}
    want = {}
    for f in rows(tables, "frontier"):
        u = f["url"]
        rest = re.match(r"^[^/]*//[^/?#]*([^#]*)", u)
        path = rest.group(1) if rest else ""
        path = "/" if path == "" else path if path.startswith("/") else "/" + path
        want[u] = py_allowed(path, rules.get(origin_of(u), []))
    got = {r.url: r.allowed for r in pages.filter_robots(spark, tables).collect()}
    assert got == want


W3C = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2})(?::(\d{2})(\.\d+)?)?(Z|[+-]\d{2}:\d{2}))?$")


def py_lastmod(text):
    if text is None:
        return None
    m = W3C.match(text.strip())
    if not m:
        return None
    y, mo, d, h, mi, s, frac, tz = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                        int(round(float(frac) * 1e6)) if frac else 0, tzinfo=UTC)
    except ValueError:
        return None
    if tz and tz != "Z":
        sign = 1 if tz[0] == "+" else -1
        t -= sign * dt.timedelta(hours=int(tz[1:3]), minutes=int(tz[4:6]))
    return t.replace(tzinfo=None)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_expand_sitemaps(spark, request, which):
    tables = request.getfixturevalue(which)
    flags = {}
    for f in rows(tables, "frontier"):
        vals = (f["metadata"] and dict(f["metadata"]).get("isSitemap")) or None
        if vals:
            flags[f["url"]] = vals[0]
    want = {}
    for u, r in current(rows(tables, "responses")).items():
        if r["http_status"] is None or not 200 <= r["http_status"] <= 299 or r["content"] is None:
            continue
        head = strip_bom(r["content"])[:10000]
        flag = flags.get(u)
        is_sm = flag == "true" or (flag is None and (b"<urlset" in head or b"<sitemapindex" in head))
        if not is_sm:
            continue
        try:
            root = ET.fromstring(py_decode(r["content"], py_charset(r["content"], r["content_type"])))
        except ET.ParseError:
            continue
        for child in root:
            tag = child.tag.split("}")[-1]
            if tag not in ("url", "sitemap"):
                continue
            loc = next((c.text for c in child if c.tag.split("}")[-1] == "loc"), None)
            lastmod = next((c.text for c in child if c.tag.split("}")[-1] == "lastmod"), None)
            if loc is None or not loc.strip():
                continue
            key = (u, loc.strip())
            lm = py_lastmod(lastmod)
            old = want.get(key)
            if old is None or (lm is not None and (old[0] is None or lm > old[0])):
                want[key] = (lm, tag == "sitemap")
    got = {(r.sitemap_url, r.url): (r.lastmod, r.is_sitemap) for r in pages.expand_sitemaps(spark, tables).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_tag_domain(spark, request, which):
    tables = request.getfixturevalue(which)
    suffixes = {r["suffix"].lower() for r in rows(tables, "public_suffixes")}

    def domain(host):
        if re.match(r"^\d{1,3}(\.\d{1,3}){3}$", host) or host.startswith("["):
            return host
        labels = host.split(".")
        for i in range(len(labels)):
            if ".".join(labels[i:]) in suffixes:
                return host if i == 0 else ".".join(labels[i - 1:])
        return ".".join(labels[-2:]) if len(labels) >= 2 else host

    for r in pages.tag_domain(spark, tables).collect():
        assert r.domain == domain(r.host), r


def test_discover_sitemaps(spark, sf001):
    want = set()
    for r in robots_rows(sf001):
        if r["http_status"] is not None and 200 <= r["http_status"] <= 299 and r["content"] is not None:
            for line in strip_bom(r["content"]).decode("utf-8", errors="replace").split("\n"):
                if ":" in line and line.split(":", 1)[0].strip().lower() == "sitemap":
                    want.add((r["url"], line.split(":", 1)[1].strip()))
    got = {(r.robots_url, r.url) for r in pages.discover_sitemaps(spark, sf001).collect()}
    assert got == want


def test_extract_links_shape(spark, sf001):
    links = pages.extract_links(spark, sf001).collect()
    keys = [(r.source_url, r.url) for r in links]
    assert len(keys) == len(set(keys))
    assert all(re.match(r"^[A-Za-z][A-Za-z0-9+.\-]*:", r.url) for r in links)
    assert all(a.strip() == a and a for r in links for a in r.anchors)


def test_page_records_and_archive(spark, sf001, tmp_path):
    records = outputs.publish_page_records(spark, sf001).collect()
    assert records and all(r.routing_key == "crawledPages" for r in records)
    assert all(r.body.startswith('{"shopId":%d,"fetchedDate":"' % r.shopId) for r in records)
    manifest = outputs.archive_pages(spark, sf001, root=str(tmp_path)).collect()
    assert len(manifest) == len(records) == len({m.path for m in manifest})
    for m in manifest[:20]:
        with open(tmp_path / "files" / m.path, encoding="utf-8") as fh:
            assert fh.read() == m.file_text


def test_announcing_twice_commits_each_notice_once(spark, sf001, tmp_path):
    first = shops.announce_finished_shops(spark, sf001, store_root=str(tmp_path)).collect()
    second = shops.announce_finished_shops(spark, sf001, store_root=str(tmp_path)).collect()
    assert first and sorted(first) == sorted(second)
    outboxes = [r.shop_id for r in spark.read.parquet(f"{tmp_path}/v*/outbox").collect()]
    assert len(outboxes) == len(set(outboxes)) == len(first)  # each notice was committed once


def test_metrics_rerun_does_not_append_twice(spark, sf001, tmp_path):
    once = dashboards.ingest_metrics(spark, sf001, store_root=str(tmp_path)).count()
    twice = dashboards.ingest_metrics(spark, sf001, store_root=str(tmp_path)).count()
    assert once == twice > 0


def test_document_upsert_keeps_one_per_url(spark, sf001, tmp_path):
    docs = outputs.index_documents(spark, sf001, store_root=str(tmp_path)).collect()
    again = outputs.index_documents(spark, sf001, store_root=str(tmp_path)).collect()
    assert len(docs) == len({d.url for d in docs}) == len(again)


def test_broken_sitemaps_get_an_error(spark, odd, tmp_path):
    pages.expand_sitemaps(spark, odd, events_dir=str(tmp_path / "events"))
    broken = {r.url for r in spark.read.parquet(str(tmp_path / "events")).collect()}
    current = current_captures(spark.read.parquet(f"{odd}/responses.parquet"))
    sitemaps = pages.split_sitemaps(spark, odd).where("is_sitemap")
    expected = set()
    for r in current.join(sitemaps.select("capture_id"), "capture_id").collect():
        try:
            ET.fromstring(py_decode(bytes(r.content), py_charset(bytes(r.content), r.content_type)))
        except ET.ParseError:
            expected.add(r.url)
    assert broken == expected


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_classify_responses(spark, request, which):
    tables = request.getfixturevalue(which)
    flags = {}
    for f in rows(tables, "frontier"):
        vals = (f["metadata"] and dict(f["metadata"]).get("isSitemap")) or None
        if vals:
            flags[f["url"]] = vals[0]
    want = {}
    for url, r in current(rows(tables, "responses")).items():
        m = re.search(r"//[^/?#]*(/[^?#]*)", url)
        if m and m.group(1) == "/robots.txt":
            continue
        s = r["http_status"]
        has_location = bool((r["location"] or "").strip(" \t\n\x0b\f\r"))
        if s is not None and (200 <= s <= 299 or s == 304):
            status = "FETCHED"
        elif s is not None and 300 <= s <= 399 and has_location:
            status = "REDIRECTION"
        else:
            status = "FETCH_ERROR"
        if s is not None and 200 <= s <= 299 and r["content"] is not None:
            head = strip_bom(r["content"])[:10000]
            flag = flags.get(url)
            is_sitemap = flag == "true" or (flag is None and (b"<urlset" in head or b"<sitemapindex" in head))
            if is_sitemap:
                try:
                    ET.fromstring(py_decode(r["content"], py_charset(r["content"], r["content_type"])))
                except ET.ParseError:
                    status = "ERROR"
            elif py_mime(r["content"], r["content_type"]) not in ("text/html", "application/xhtml+xml"):
                status = "ERROR"
        want[url] = (r["capture_id"], status, r["fetched_at"].replace(tzinfo=None))
    got = {r.url: (r.capture_id, r.status, r.event_time) for r in pages.classify_responses(spark, tables).collect()}
    assert got == want
    causes = {r.status: r.error_cause for r in pages.classify_responses(spark, tables).collect()}
    assert all(causes.get(s) for s in ("FETCH_ERROR", "ERROR") if s in causes)


def py_domain(host, suffixes):
    if re.match(r"^\d{1,3}(\.\d{1,3}){3}$", host) or host.startswith("["):
        return host
    labels = host.split(".")
    for i in range(len(labels)):
        if ".".join(labels[i:]) in suffixes:
            return host if i == 0 else ".".join(labels[i - 1:])
    return ".".join(labels[-2:]) if len(labels) >= 2 else host


def py_host(url):
    m = re.search(r"//([^/?#]*)", url or "")
    return re.sub(r":[0-9]*$", "", re.sub(r"^.*@", "", m.group(1))).lower() if m else ""


def test_build_documents(spark, sf001):
    from harvestry.functions.html import parse_page

    suffixes = {r["suffix"].lower() for r in rows(sf001, "public_suffixes")}
    shop_ids = {}
    for f in rows(sf001, "frontier"):
        first = ((f["metadata"] and dict(f["metadata"]).get("shopId")) or [None])[0]
        first = first.strip(" \t\n\x0b\f\r") if first is not None else None
        shop_ids[f["url"]] = int(first) if first is not None and re.fullmatch(r"[+-]?[0-9]+", first) else None
    candidates = []
    for url, r in current(rows(sf001, "responses")).items():
        if r["http_status"] is None or not 200 <= r["http_status"] <= 299 or r["content"] is None:
            continue
        if py_mime(r["content"], r["content_type"]) not in ("text/html", "application/xhtml+xml"):
            continue
        page = parse_page(py_decode(r["content"], py_charset(r["content"], r["content_type"])), url)
        canonical = page["canonical_abs"]
        host = py_host(url)
        domain = py_domain(host, suffixes) if host else None
        chost = py_host(canonical) if canonical else ""
        same = bool(chost) and py_domain(chost, suffixes) == domain
        out_url = canonical if same else url
        candidates.append((out_url, r["fetched_at"], url, r["capture_id"], page, domain, host))
    want = {}
    for out_url, fetched, url, cid, page, domain, host in candidates:
        old = want.get(out_url)
        better = old is None or (fetched, ) > (old[0], ) or (fetched == old[0] and (url < old[1] or (
            url == old[1] and cid > old[2])))
        if better:
            want[out_url] = (fetched, url, cid, page, domain, host)
    expected = {u: (v[3]["text"], v[3]["title"], v[3]["keywords"], v[3]["description"], v[4], v[5],
                    shop_ids.get(v[1]), v[0].replace(tzinfo=None)) for u, v in want.items()}
    got = {r.url: (r.content, r.title, r.keywords, r.description, r.domain, r.host, r.shop_id, r.fetched_at)
           for r in pages.build_documents(spark, sf001).collect()}
    assert got == expected


def test_page_records_match_python(spark, sf001, tmp_path):
    import json

    from harvestry.functions.html import parse_page

    suffixes = {r["suffix"].lower() for r in rows(sf001, "public_suffixes")}
    shop = {f["url"]: f["shop_id"] for f in rows(sf001, "frontier")}
    want = {}
    for url, r in current(rows(sf001, "responses")).items():
        ctype = (r["content_type"] or "").lower()
        if (r["http_status"] is None or not 200 <= r["http_status"] <= 299 or not r["content"]
                or not ("text/html" in ctype or "application/xhtml+xml" in ctype) or shop.get(url) is None):
            continue
        html = py_decode(r["content"], py_charset(r["content"], r["content_type"]))
        canonical = parse_page(html, url)["canonical_abs"]
        chost = py_host(canonical) if canonical else ""
        same = bool(chost) and py_domain(chost, suffixes) == py_domain(py_host(url), suffixes)
        out = canonical if same else url
        stamp = r["fetched_at"].astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%S.") + \
            f"{r['fetched_at'].microsecond // 1000:03d}Z"
        body = json.dumps({"shopId": shop[url], "fetchedDate": stamp, "url": out, "content": html},
                          separators=(",", ":"), ensure_ascii=False)
        want[r["capture_id"]] = (shop[url], out, html, body)
    got = {r.capture_id: (r.shopId, r.url, r.content, r.body)
           for r in outputs.publish_page_records(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for cid, (shop_id, url, content, body) in got.items():
        assert (shop_id, url, content) == want[cid][:3]
        assert json.loads(body) == json.loads(want[cid][3])
    manifest = outputs.archive_pages(spark, sf001, root=str(tmp_path)).collect()
    by_path = {}
    for m in sorted(manifest, key=lambda m: (m.url, m.capture_id)):
        name = re.match(r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^@/?#]*@)?(?:www\.)?([^:/?#]*)", m.url)
        domain = name.group(1).replace(".", "_") if name else ""
        ms = int(next(r for r in rows(sf001, "responses") if r["capture_id"] == m.capture_id)["fetched_at"]
                 .timestamp() * 1000)
        stem = f"crawledPages/{domain}/{m.shopId}-{domain}-{ms}"
        by_path.setdefault(stem, []).append(m)
        k = len(by_path[stem])
        assert m.path == (f"{stem}.html" if k == 1 else f"{stem}-{k}.html")
        assert m.file_text == got[m.capture_id][2] + "\n" and m.bytes == len(m.file_text.encode("utf-8"))


def test_rejected_pages_leave_error_events(spark, sf001, tmp_path):
    def errors(job, wrong):
        folder = str(tmp_path / job.__name__)
        expected = sorted(r[0] for r in job(spark, sf001, events_dir=folder).where(wrong).select("url").collect())
        events = spark.read.parquet(folder).collect()
        assert {e.status for e in events} <= {"ERROR"} and all(e.metadata["error.cause"][0] for e in events)
        return expected, sorted(e.url for e in events)

    for job, wrong in ((pages.decode_pages, "NOT is_html"), (pages.filter_robots, "NOT allowed")):
        expected, found = errors(job, wrong)
        assert expected == found and found
    outcomes = {r.url: r.error_cause for r in pages.classify_responses(spark, sf001).where("status = 'ERROR'").collect()}
    listed, broken = errors(pages.expand_sitemaps, "false")
    assert broken == sorted(u for u, cause in outcomes.items() if "sitemap" in cause)


def test_parses_a_large_batch_in_small_pieces():
    pages = ["<p>" + "wort " * 40_000 + f"</p><a href='/{i}'>x</a>" for i in range(20)] + [None, "<p>kurz</p>"]
    urls = [f"https://shop.test/seite/{i}" for i in range(len(pages))]
    whole = pa.RecordBatch.from_pydict({"url": urls, "html": pa.array(pages, pa.string())})
    out = list(parse_arrow_batches([whole, whole.slice(0, 0)]))
    assert max(b.num_rows for b in out) <= 7          # 200 KB each: at most a megabyte of them, and the short ones
    table = pa.Table.from_batches(out)
    assert table["url"].to_pylist() == urls and table["html"].to_pylist() == pages
    assert [links and links[0]["url"] for links in table["links"].to_pylist()] == [
        f"https://shop.test/{i}" for i in range(20)] + [None, []]
