"""Deliveries, reruns and damaged input: nothing is lost and nothing is told twice."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest

from harvestry.functions.charset import decode_body
from harvestry.functions.html import parse_page
from harvestry.operators import links as L
from harvestry.plans import dashboards, shops
from pyspark.sql import functions as F

NOON = dt.datetime(2026, 3, 9, 12)
METRIC = ("name string, src_component_id string, src_task_id long, src_worker_host string, src_worker_port long, "
          "timestamp timestamp, value double")


def test_later_delivery_from_one_path_is_added(spark, tmp_path):
    path, store = str(tmp_path / "metrics.parquet"), str(tmp_path / "store")

    def deliver(value):
        spark.createDataFrame([("fetcher_x", "fetch", 1, "h", 1, NOON, value)], METRIC).coalesce(1).write.mode(
            "overwrite").parquet(path)
        return [sorted(r.value for r in dashboards.ingest_metrics(spark, str(tmp_path), store_root=store).collect())
                for _ in range(2)]  # the second call is a retry

    assert deliver(1.0) == [[1.0], [1.0]]
    assert deliver(2.0) == [[1.0, 2.0], [1.0, 2.0]]


def test_delivery_without_wanted_metrics(spark, sf0001, tmp_path):
    assert dashboards.ingest_metrics(spark, sf0001, allow=("^nothing$",), store_root=str(tmp_path / "s")).count() == 0


def test_rerun_announces_no_shop_again(spark, sf0001, tmp_path):
    tables = str(tmp_path / "tables")
    shutil.copytree(sf0001, tables)
    first, again = (sorted(shops.announce_finished_shops(spark, tables).collect()) for _ in range(2))
    assert first and first == again


@pytest.mark.parametrize("charset, text", [
    ("windows-1251", "Привет, мир"), ("shift_jis", "日本語"), ("iso-8859-15", "10 €"), ("koi8-r", "Привет"),
    ("utf-8", "naïve €"), ("windows-1252", "10 €"), ("no-such-name", "plain")])
def test_declared_charsets(spark, charset, text):
    body = text.encode("utf-8" if charset == "no-such-name" else charset)
    rows = spark.createDataFrame([(bytearray(body), charset), (None, charset)], "b binary, c string")
    assert [r[0] for r in rows.select(decode_body(F.col("b"), F.col("c"))).collect()] == [text, None]


def test_page_parts_that_markup_used_to_hide():
    url = "https://a.test/"
    page = parse_page("<p>one <![foo[x]]> two <a href='/b'>b</a></p><template><a href='/t'>t</a></template>", url)
    assert "two" in page["text"] and [x["url"] for x in page["links"]] == ["https://a.test/b", "https://a.test/t"]
    assert parse_page("<head><title>T</title><p>Body text", url)["text"] == "Body text"
    assert parse_page("<html><head><title>T</title>Bare text", url)["text"] == "Bare text"
    head = "<meta name=description><meta name=description content=late>"
    assert parse_page(head, url)["description"] is None


def test_metadata_step_reads_its_own_key(spark):
    frontier = spark.createDataFrame([("https://a.test/", 0, {"k": ["v"]})],
                                     "url string, depth int, metadata map<string,array<string>>")
    links = spark.createDataFrame([("https://a.test/", "https://a.test/x")], "source_url string, url string")
    assert L.clean_links(links, frontier, L.default_steps(metadata_pair=("k", "v"))).count() == 0
    assert L.clean_links(links, frontier, L.default_steps(metadata_pair=("k", "w"))).count() == 1


def test_rates_follow_the_bucket(spark, sf0001):
    for bucket, seconds in (("10 seconds", 10), ("1 minute", 60)):
        row = dashboards.fetch_metrics(spark, sf0001, bucket=bucket).first()
        assert row.pages_per_s == row.pages / seconds
