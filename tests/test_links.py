"""The link-cleaning chain against a plain-Python reading of the same rules, on real extracted links."""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from harvestry.functions.urls import normalize
from harvestry.plans import pages

JAVA_SPACE = " \t\n\x0b\f\r"
ASSETS = "apk gif jpg png ico css sit eps wmf rar tar zip gz rpm tgz mov exe jpeg bmp js mpg mp3 mp4 ogv".split()
OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
PRIVATE = re.compile(rf"^https?://(localhost|127\.{OCTET}\.{OCTET}\.{OCTET}|\[::1\]|10\.{OCTET}\.{OCTET}\.{OCTET}"
                     rf"|192\.168\.{OCTET}\.{OCTET}|172\.(1[6-9]|2[0-9]|3[01])\.{OCTET}\.{OCTET})(:[0-9]+)?(/|$)")
ASSET = re.compile(r"\.(" + "|".join(ASSETS) + r")(\?|&|$)", re.I)
UNSAFE = set(' "<>\\^`{|}')


def py_host(url):
    m = re.search(r"//([^/?#]*)", url)
    if not m:
        return ""
    hp = re.sub(r"^.*@", "", m.group(1))
    return re.sub(r":[0-9]*$", "", hp).lower()


def py_normalize(url):
    u = url.strip(JAVA_SPACE)
    u = u.split("#", 1)[0].strip(JAVA_SPACE)
    if "?" not in u:
        u = re.sub(r"^(.*?)&(?=[^&=]+=)", r"\1?", u, count=1, flags=re.S)
    m = re.match(r"^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)(.*)$", u, re.S)
    if not m or not m.group(3):
        return None
    host = re.sub(r"%[0-9A-Fa-f]{2}|[^%]+|%", lambda t: t.group(0) if re.fullmatch(r"%[0-9A-Fa-f]{2}", t.group(0))
                  else t.group(0).lower(), m.group(3))
    u = m.group(1).lower() + "://" + (m.group(2) or "") + host + m.group(4)
    return "".join("".join(f"%{b:02X}" for b in ch.encode("utf-8")) if ord(ch) > 127 or ch in UNSAFE else ch
                   for ch in u)


def py_shape_ok(url):
    if len(url) > 1024:
        return False
    m = re.search(r"//[^/?#]*(/[^?#]*)", url)
    segments = [s for s in (m.group(1) if m else "").split("/") if s]
    return all(segments.count(s) < 3 for s in segments)


def py_rules_ok(url):
    if re.match(r"^(file|ftp|mailto):", url) or ASSET.search(url) or PRIVATE.search(url):
        return False
    return True


def py_clean(source, raw, flags):
    if not py_shape_ok(raw):
        return None, "filter_url_shape"
    url = py_normalize(raw)
    if url is None:
        return None, "normalize_urls"
    target = py_host(url)
    if not target or target != py_host(source):
        return url, "filter_scope"
    if not py_rules_ok(url):
        return url, "filter_url_rules"
    if url == source:
        return url, "drop_self_links"
    if flags.get(source) == "false":
        return url, "filter_link_metadata"
    return url, None


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_clean_links_matches_python(spark, request, which):
    tables = request.getfixturevalue(which)
    flags = {}
    for f in pq.read_table(os.path.join(tables, "frontier.parquet")).to_pylist():
        vals = (f["metadata"] and dict(f["metadata"]).get("isSitemap")) or None
        if vals:
            flags[f["url"]] = vals[0]
    got = {(r.source_url, r.raw_url): (r.url, r.rejected_by) for r in pages.clean_links(spark, tables).collect()}
    assert got
    want = {key: py_clean(key[0], key[1], flags) for key in got}
    bad = {k: (got[k], want[k]) for k in got if got[k] != want[k]}
    assert not bad, list(bad.items())[:5]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_normalize_urls_matches_python(spark, request, which):
    tables = request.getfixturevalue(which)
    out = pages.normalize_urls(spark, tables).collect()
    raw = {(r.source_url, r.url) for r in pages.extract_links(spark, tables).collect()}
    want = {(s, u): py_normalize(u) for s, u in raw}
    got = {(r.source_url, r.raw_url): r.url for r in out}
    assert got == {k: v for k, v in want.items() if v is not None}


PIECES = st.text(alphabet=st.sampled_from(list("aZ09-._~%/?&=#:@ \"<>^`{|}\\äößé😀\t")), max_size=12)
URLS = st.builds(lambda scheme, user, host, rest: f"{scheme}://{user}{host}{rest}",
                 st.sampled_from(["http", "HTTPS", "Ftp", "h2+x"]),
                 st.sampled_from(["", "u@", "a:b@"]),
                 st.sampled_from(["Shop.Example.COM", "xn--bcher-kva.test", "[::1]", "a.test:8080", "", "bücher.test"]),
                 PIECES)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(URLS, PIECES), min_size=1, max_size=60))
@example(["http://Shop.Example.COM&@="])
def test_normalize_is_idempotent_and_matches_python(spark, urls):
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    once = df.select("u", normalize(F.col("u")).alias("n"))
    rows = once.select("u", "n", normalize(F.col("n")).alias("nn")).collect()
    for r in rows:
        assert r.n == py_normalize(r.u), r
        assert r.n is None or r.nn == r.n, r


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_follow_redirects_matches_python(spark, request, which):
    from harvestry.functions.uri import resolve

    tables = request.getfixturevalue(which)
    frontier = pq.read_table(os.path.join(tables, "frontier.parquet")).to_pylist()
    flags = {f["url"]: dict(f["metadata"])["isSitemap"][0] for f in frontier
             if f["metadata"] and dict(f["metadata"]).get("isSitemap")}
    shops = {f["url"]: f["shop_id"] for f in frontier}
    best = {}
    for r in pq.read_table(os.path.join(tables, "responses.parquet"), columns=[
            "capture_id", "url", "http_status", "location", "fetched_at"]).to_pylist():
        key = (r["fetched_at"], r["capture_id"])
        if r["url"] not in best or key > (best[r["url"]]["fetched_at"], best[r["url"]]["capture_id"]):
            best[r["url"]] = r
    want = {}
    for url, r in best.items():
        s, loc = r["http_status"], (r["location"] or "").strip(JAVA_SPACE)
        if s is None or not 300 <= s <= 399 or s == 304 or not loc:
            continue
        target = resolve(url, loc)
        cleaned, rejected = py_clean(url, target, flags)
        want[url] = (target, rejected is None, cleaned if rejected is None else None, "DISCOVERED", shops.get(url))
    got = {r.source_url: (r.redir_to, r.kept, r.url_out, r.status, r.shop_id)
           for r in pages.follow_redirects(spark, tables).collect()}
    assert got == want
