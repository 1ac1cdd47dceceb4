"""Hand-built edge cases for URL cleaning, messages, notices, state rules and robots."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from harvestry.functions import urls as U
from harvestry.functions.html import parse_page
from harvestry.functions.uri import resolve
from harvestry.operators import frontier as FR
from harvestry.operators import links as L
from harvestry.sources.sinks import archive_paths

UTC = dt.timezone.utc
SRC = "https://shop.example.com/a"


def links_df(spark, urls, source=SRC):
    return spark.createDataFrame([(source, u) for u in urls], "source_url string, url string")


# -- URLs ------------------------------------------------------------------------

def test_shape_filter(spark):
    ok_1024 = "https://shop.example.com/" + "a" * (1024 - len("https://shop.example.com/"))
    too_long = ok_1024 + "b"
    df = links_df(spark, ["https://shop.example.com/x/1/x/2/x", ok_1024, too_long, "https://shop.example.com/x/1/x"])
    kept = {r.url for r in L.filter_url_shape(df).collect()}
    assert kept == {ok_1024, "https://shop.example.com/x/1/x"}


@pytest.mark.parametrize("raw,expected", [
    ("HTTPS://Shop.Example.com/B#top", "https://shop.example.com/B"),
    ("https://shop.example.com/für", "https://shop.example.com/f%C3%BCr"),
    ("https://shop.example.com/b&c=1", "https://shop.example.com/b?c=1"),
    ("  https://shop.example.com/a b  ", "https://shop.example.com/a%20b"),
    ("https://shop.example.com/%7Bx%7D{y}", "https://shop.example.com/%7Bx%7D%7By%7D"),
    ("https://shop.example.com/?a=1&b=2", "https://shop.example.com/?a=1&b=2"),
    ("https://shop.example.com/p&x&b=2", "https://shop.example.com/p&x?b=2"),
    ("mailto:someone@example.com", None),
    ("https:///nohost", None),
    ("/relative/path", None),
])
def test_normalize(spark, raw, expected):
    got = spark.range(1).select(U.normalize(F.lit(raw)).alias("u")).first().u
    assert got == expected
    if got is not None:
        again = spark.range(1).select(U.normalize(F.lit(got)).alias("u")).first().u
        assert again == got


def test_scope_rules_and_self_links(spark):
    df = links_df(spark, ["https://www.shop.example.com/b", "https://shop.example.com/b", "ftp://shop.example.com/"])
    # Scope compares hosts only; other filters deal with the scheme.
    assert {r.url for r in L.filter_scope(df).collect()} == {"https://shop.example.com/b", "ftp://shop.example.com/"}
    rules = links_df(spark, ["https://shop.example.com/i.JPG?w=1", "https://shop.example.com/d.json",
                             "https://shop.example.com/d.pdf", "http://172.31.0.1/", "http://172.32.0.1/",
                             "http://127.0.0.1:8080/x", "mailto:x@y.z", "http://10.0.0.256/"])
    kept = {r.url for r in L.filter_url_rules(rules).collect()}
    assert kept == {"https://shop.example.com/d.json", "https://shop.example.com/d.pdf", "http://172.32.0.1/",
                    "http://10.0.0.256/"}
    self_links = links_df(spark, [SRC, SRC + "#x"])
    assert {r.url for r in L.drop_self_links(self_links).collect()} == {SRC + "#x"}


def test_clean_links_audit_names_first_rejecting_step(spark):
    df = links_df(spark, ["https://shop.example.com/a#x", "https://shop.example.com/x/1/x/2/x",
                          "javascript:void(0)", "https://other.example.com/", "https://shop.example.com/c.css",
                          "https://shop.example.com/ok"])
    out = {r.raw_url: (r.url, r.rejected_by) for r in L.clean_links(df, audit=True).collect()}
    assert out["https://shop.example.com/a#x"] == ("https://shop.example.com/a", "drop_self_links")
    assert out["https://shop.example.com/x/1/x/2/x"] == (None, "filter_url_shape")
    assert out["javascript:void(0)"] == (None, "normalize_urls")
    assert out["https://other.example.com/"] == ("https://other.example.com/", "filter_scope")
    assert out["https://shop.example.com/c.css"] == ("https://shop.example.com/c.css", "filter_url_rules")
    assert out["https://shop.example.com/ok"] == ("https://shop.example.com/ok", None)


def test_resolution_follows_rfc3986():
    base = "http://a/b/c/d;p?q"
    cases = {"g": "http://a/b/c/g", "./g": "http://a/b/c/g", "g/": "http://a/b/c/g/", "/g": "http://a/g",
             "//g": "http://g", "?y": "http://a/b/c/d;p?y", "#s": "http://a/b/c/d;p?q#s", "": base,
             "..": "http://a/b/", "../../../g": "http://a/g", "g;x=1/../y": "http://a/b/c/y",
             "HTTPS://X.Y/Z": "HTTPS://X.Y/Z"}
    for ref, expected in cases.items():
        assert resolve(base, ref) == expected, ref


# -- HTML ------------------------------------------------------------------------

def test_html_pass_ignores_scripts_and_comments():
    # Made-up page for the test: a script holding "</p>", a commented-out link, nofollow.
    html = ("<html><head><title> A &amp; B </title><meta name=Description content=' d '>"
            "<link rel='canonical' href='/c'></head><body><div id=maincontent><p>main <b>text</p></div>"
            "<script>var t='</p><a href=z>';</script><!-- <a href=q>x</a> -->"
            "<a href='x.html' rel='nofollow'>one</a><a href=' x.html '> one  two </a><article>a</article></body></html>")
    page = parse_page(html, "https://s.test/p/")
    assert page["title"] == "A & B" and page["description"] == "d"
    assert page["canonical"] == "/c" and page["canonical_abs"] == "https://s.test/c"
    assert page["main_content"] == "main text"
    assert "var t" not in page["text"] and "x" not in page["text"].split()
    links = {l["url"]: l for l in page["links"]}
    assert set(links) == {"https://s.test/p/x.html"}
    assert links["https://s.test/p/x.html"]["anchors"] == ["one", "one two"]
    assert links["https://s.test/p/x.html"]["rel_nofollow"] is False


# -- messages and notices -----------------------------------------------------------


def _frontier(spark, rows):
    return spark.createDataFrame(rows, "url string, shop_id long, status string")


# -- state rules ---------------------------------------------------------------------

EVENT_SCHEMA = "url string, shop_id long, status string, event_time timestamp, seq long, depth int"
FRONTIER_SCHEMA = ("url string, host string, shop_id long, status string, next_fetch_at timestamp, depth int, "
                   "error_count int, updated_at timestamp, metadata map<string,array<string>>")


def _t(minutes):
    return dt.datetime(2026, 3, 1, tzinfo=UTC) + dt.timedelta(minutes=minutes)


def _merge(spark, frontier_rows, events):
    frontier = spark.createDataFrame(frontier_rows, FRONTIER_SCHEMA)
    ev = spark.createDataFrame(events, EVENT_SCHEMA).withColumn("metadata", F.create_map().cast(
        "map<string,array<string>>"))
    return {r.url: r for r in FR.merge_status(frontier, ev).collect()}


def test_discovery_never_overwrites_known_url(spark):
    out = _merge(spark, [("https://a.test/x", "a.test", 1, "FETCHED", None, 1, 0, _t(0), {})],
                 [("https://a.test/x", 1, "DISCOVERED", _t(5), 1, 2)])
    assert out["https://a.test/x"].status == "FETCHED"


def test_error_runs_escalate_and_reset(spark):
    three = _merge(spark, [], [("u", 1, "FETCH_ERROR", _t(i), i, 0) for i in (1, 2, 3)])
    assert (three["u"].status, three["u"].error_count, three["u"].next_fetch_at) == ("ERROR", 3, None)
    mixed = _merge(spark, [], [("u", 1, s, _t(i), i, 0) for i, s in
                               enumerate(["FETCH_ERROR", "FETCH_ERROR", "FETCHED", "FETCH_ERROR"], 1)])
    row = mixed["u"]
    assert (row.status, row.error_count) == ("FETCH_ERROR", 1)
    assert row.next_fetch_at == (_t(4) + dt.timedelta(minutes=120)).replace(tzinfo=None)
    stored = _merge(spark, [("u", "h", 1, "FETCH_ERROR", None, 0, 2, _t(0), {})],
                    [("u", 1, "FETCH_ERROR", _t(1), 7, 0)])
    assert (stored["u"].status, stored["u"].error_count) == ("ERROR", 3)


def test_replayed_and_stale_events_change_nothing(spark):
    first = _merge(spark, [("u", "h", 1, "FETCHED", None, 0, 0, _t(10), {})],
                   [("u", 1, "FETCH_ERROR", _t(5), 1, 0), ("u", 1, "FETCH_ERROR", _t(10), 2, 0)])
    assert first["u"].status == "FETCHED" and first["u"].updated_at == _t(10).replace(tzinfo=None)
    copies = _merge(spark, [], [("u", 1, "FETCH_ERROR", _t(1), 1, 0)] * 3)
    assert copies["u"].error_count == 1


# -- robots ------------------------------------------------------------------------------


# -- seeds and archive ---------------------------------------------------------------------


def test_archive_path(spark):
    rec = spark.createDataFrame(
        [(1, 7, dt.datetime(1970, 1, 1, 0, 0, 0, 5000, tzinfo=UTC), "https://u@www.shop.example.com:8443/x", "c"),
         (2, 7, dt.datetime(1970, 1, 1, 0, 0, 0, 5000, tzinfo=UTC), "https://shop.example.com/y", "d")],
        "capture_id long, shopId long, fetchedDate timestamp, url string, content string")
    got = {r.capture_id: (r.path, r.file_text, r.bytes) for r in archive_paths(rec).collect()}
    # Same path for both: the lower url keeps it, the other gets "-2".
    assert got[2] == ("crawledPages/shop_example_com/7-shop_example_com-5.html", "d\n", 2)
    assert got[1][0] == "crawledPages/shop_example_com/7-shop_example_com-5-2.html"
    alone = archive_paths(rec.where("capture_id = 1")).first()
    assert alone.path == "crawledPages/shop_example_com/7-shop_example_com-5.html"


def test_rewrite_presets_are_opt_in(spark):
    sid = "0123456789abcdef0123456789abcdef"
    df = links_df(spark, [f"https://shop.example.com/p?sid={sid}&a=1", "https://shop.example.com/index.html"])
    unchanged = {r.url for r in L.rewrite_urls(df).collect()}
    assert unchanged == {f"https://shop.example.com/p?sid={sid}&a=1", "https://shop.example.com/index.html"}
    rules = [L.REWRITE_PRESETS[name] for name in ("session_ids", "default_pages", "empty_query_pair")]
    rewritten = {r.url for r in L.rewrite_urls(df, rules).collect()}
    assert rewritten == {"https://shop.example.com/p?a=1", "https://shop.example.com/"}


def test_unclosed_title_ends_at_body():
    page = parse_page("<html><head><title>Shop  Name<body><p>text</p></body></html>", "https://s.test/")
    assert page["title"] == "Shop Name"
    assert page["text"] == "text"


def test_archive_write_errors_raise(spark, tmp_path):
    from harvestry.sources.sinks import write_archive_files

    blocker = tmp_path / "files"
    blocker.write_text("a file where the archive folder should be")
    manifest = spark.createDataFrame([("crawledPages/a_test/1-a_test-0.html", "x\n")], "path string, file_text string")
    with pytest.raises(Exception):
        write_archive_files(manifest, str(blocker))


def _py_allowed(path, rules):
    import re as _re

    best = None
    for allow, pattern in rules:
        anchored = pattern.endswith("$")
        core = pattern[:-1] if anchored else pattern
        rx = "^" + ".*".join(_re.escape(p) for p in core.split("*")) + ("$" if anchored else "")
        if _re.search(rx, path, _re.S):
            key = (len(pattern), allow)
            best = key if best is None or key > best else best
    return True if best is None else best[1]


ROBOT_CHARS = list("/ab*$.?\\EQ()[]+^|{}")


JAVA_SPACE = " \t\n\x0b\f\r"


def _py_seed(value):
    line = value.strip(JAVA_SPACE)
    if not line or line.startswith("#"):
        return None
    fields = line.split("\t")
    pairs = []
    for field in fields[1:]:
        if field.strip(JAVA_SPACE) and "=" in field:
            key, val = field.split("=", 1)
            pairs.append((key.strip(JAVA_SPACE), val.strip(JAVA_SPACE)))
    meta = {}
    for key, val in pairs:
        meta.setdefault(key, []).append(val)
    shop = meta.get("shopId", [None])[0]
    shop_id = None
    if shop is not None and re.fullmatch(r"[+-]?[0-9]+", shop):
        number = int(shop)
        shop_id = number if -2 ** 63 <= number < 2 ** 63 else None
    return fields[0], shop_id, meta


SEED_PIECES = st.text(alphabet=st.sampled_from(list("ab=# \t1-+shopIdäX")), max_size=14)


def _py_lastmod(text):
    if text is None:
        return None
    s = text.strip(JAVA_SPACE)
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2}))?", s)
    if m is None:
        m2 = re.fullmatch(r"(\d{4})(?:-(\d{2}))?", s)
        if m2 is None:
            return None
        try:
            return dt.datetime(int(m2.group(1)), int(m2.group(2) or 1), 1)
        except ValueError:
            return None
    y, mo, d, h, mi, sec, frac, tz = m.groups()
    if h is not None and tz is None:
        return None
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(sec or 0),
                        int((frac or "0").ljust(9, "0")[:6]), tzinfo=UTC)
    except ValueError:
        return None
    if tz and tz != "Z":
        sign = 1 if tz[0] == "+" else -1
        t -= sign * dt.timedelta(hours=int(tz[1:3]), minutes=int(tz[4:6]))
    return t.replace(tzinfo=None)


DATES = st.builds(lambda y, mo, d, rest: f"{y:04d}-{mo:02d}-{d:02d}{rest}",
                  st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32),
                  st.sampled_from(["", "T08:30:00Z", "T08:30Z", "T23:59:59.5+01:00", "T08:30:00", "T25:00:00Z",
                                   "T08:30:00.123456-05:30", " ", "x"]))


TAGS = st.sampled_from(["<a href='x'>", "<a href=\"/y#f\" rel=nofollow>", "</a>", "<p>", "</p>", "<b>", "<div id=maincontent>",
                        "</div>", "<script>", "</script>", "<style>", "</style>", "<!--", "-->", "<title>", "</title>",
                        "<head>", "</head>", "<body>", "<base href='/d/'>", "<meta name=robots content=NOFOLLOW>",
                        "<link rel=canonical href='c'>", "&amp;", "&#252;", "&bogus;", " ", "text", "ü", "<", ">"])


@settings(max_examples=300, deadline=None)
@given(st.lists(TAGS, max_size=40))
def test_html_pass_never_fails_and_keeps_invariants(pieces):
    page = parse_page("".join(pieces), "https://s.test/p/q")
    urls = [link["url"] for link in page["links"]]
    assert len(urls) == len(set(urls))
    for link in page["links"]:
        assert all(a and a == " ".join(a.split()) for a in link["anchors"])
        assert len(link["anchors"]) == len(set(link["anchors"]))
    assert page["main_content"] is not None and page["text"] is not None
    assert all(line == " ".join(line.split()) and line for line in page["text"].split("\n") if page["text"])


# Reference resolution examples of RFC 3986, sections 5.4.1 and 5.4.2, against base "http://a/b/c/d;p?q".
RFC3986_EXAMPLES = {
    "g:h": "g:h", "g": "http://a/b/c/g", "./g": "http://a/b/c/g", "g/": "http://a/b/c/g/", "/g": "http://a/g",
    "//g": "http://g", "?y": "http://a/b/c/d;p?y", "g?y": "http://a/b/c/g?y", "#s": "http://a/b/c/d;p?q#s",
    "g#s": "http://a/b/c/g#s", "g?y#s": "http://a/b/c/g?y#s", ";x": "http://a/b/c/;x", "g;x": "http://a/b/c/g;x",
    "g;x?y#s": "http://a/b/c/g;x?y#s", "": "http://a/b/c/d;p?q", ".": "http://a/b/c/", "./": "http://a/b/c/",
    "..": "http://a/b/", "../": "http://a/b/", "../g": "http://a/b/g", "../..": "http://a/", "../../": "http://a/",
    "../../g": "http://a/g",
    "../../../g": "http://a/g", "../../../../g": "http://a/g", "/./g": "http://a/g", "/../g": "http://a/g",
    "g.": "http://a/b/c/g.", ".g": "http://a/b/c/.g", "g..": "http://a/b/c/g..", "..g": "http://a/b/c/..g",
    "./../g": "http://a/b/g", "./g/.": "http://a/b/c/g/", "g/./h": "http://a/b/c/g/h", "g/../h": "http://a/b/c/h",
    "g;x=1/./y": "http://a/b/c/g;x=1/y", "g;x=1/../y": "http://a/b/c/y", "g?y/./x": "http://a/b/c/g?y/./x",
    "g?y/../x": "http://a/b/c/g?y/../x", "g#s/./x": "http://a/b/c/g#s/./x", "g#s/../x": "http://a/b/c/g#s/../x",
    "http:g": "http:g",
}


def test_resolution_matches_all_rfc3986_examples():
    for ref, expected in RFC3986_EXAMPLES.items():
        assert resolve("http://a/b/c/d;p?q", ref) == expected, ref
