"""The frontier kept current from arriving captures."""

from __future__ import annotations

import datetime as dt
import os
from harvestry.plans import pages
from harvestry.plans.frontier import OUTPUT_COLUMNS
from harvestry.streaming.crawl import capture_events, stream_crawl

AT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
HTML = "text/html"


def small_site(spark):
    captures = [
        (1, "http://a.test/", 200, HTML, None, b'<a href="/p#x">p</a><a rel="nofollow" href="/n">n</a><a href="http://b.test/">b</a>'),
        (2, "http://a.test/old", 301, HTML, " /new ", None),
        (3, "http://a.test/robots.txt", 200, "text/plain", None, b"User-agent: *\nSitemap: http://a.test/map.xml\n"),
        (4, "http://a.test/map.xml", 200, "text/xml", None, b"<urlset><url><loc>http://a.test/deep</loc></url></urlset>"),
        (5, "http://a.test/", 500, None, None, None)]
    responses = spark.createDataFrame([(*c, AT + dt.timedelta(minutes=c[0])) for c in captures],
                                      "capture_id long, url string, http_status int, content_type string, "
                                      "location string, content binary, fetched_at timestamp")
    frontier = spark.createDataFrame([("http://a.test/", "a.test", 7, "DISCOVERED", AT, 0, 0, AT, {})],
                                     "url string, host string, shop_id long, status string, next_fetch_at timestamp, "
                                     "depth int, error_count int, updated_at timestamp, metadata map<string,array<string>>")
    return responses, frontier


def test_every_capture_gives_its_outcome_and_discoveries(spark):
    got = {(r.seq, r.url, r.status, r.shop_id, r.depth) for r in capture_events(*small_site(spark)).collect()}
    assert got == {
        (1, "http://a.test/", "FETCHED", 7, 0), (1, "http://a.test/p", "DISCOVERED", 7, 1),
        (2, "http://a.test/old", "REDIRECTION", None, None), (2, "http://a.test/new", "DISCOVERED", None, None),
        (3, "http://a.test/map.xml", "DISCOVERED", None, None),
        (4, "http://a.test/map.xml", "FETCHED", None, None), (4, "http://a.test/deep", "DISCOVERED", None, None),
        (5, "http://a.test/", "FETCH_ERROR", 7, 0)}


def test_stream_restarts_without_repeating(spark, tmp_path):
    responses, frontier = small_site(spark)
    tables, root = str(tmp_path / "tables"), str(tmp_path / "run")
    frontier.write.parquet(f"{tables}/frontier.parquet")
    responses.where("capture_id < 5").coalesce(1).write.parquet(f"{tables}/responses.parquet")
    first = {r.url: r for r in stream_crawl(spark, tables, root=root).collect()}
    assert {u: r.status for u, r in first.items()} == {
        "http://a.test/": "FETCHED", "http://a.test/p": "DISCOVERED", "http://a.test/old": "REDIRECTION",
        "http://a.test/new": "DISCOVERED", "http://a.test/map.xml": "FETCHED", "http://a.test/deep": "DISCOVERED"}
    assert {r.url: r for r in stream_crawl(spark, tables, root=root).collect()} == first
    responses.where("capture_id = 5").coalesce(1).write.mode("append").parquet(f"{tables}/responses.parquet")
    later = {r.url: r for r in stream_crawl(spark, tables, root=root).collect()}
    assert later.pop("http://a.test/").error_count == 1
    assert later == {u: r for u, r in first.items() if u != "http://a.test/"}
