"""Physical-plan checks: the properties that keep the jobs cheap at scale."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from harvestry.operators import frontier as FR
from harvestry.operators import links as L
from harvestry.operators import pages as P
from harvestry.plans import frontier as frontier_jobs
from harvestry.plans import pages as page_jobs
from harvestry.sources.tables import read_table

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buf:
        df.explain("formatted")
    return buf.getvalue()


def test_link_cleaning_has_no_python_stage(spark, sf001):
    links = spark.createDataFrame([("https://a.test/", "HTTPS://A.test/b#c")], "source_url string, url string")
    frontier = read_table(spark, sf001, "frontier")
    for df in (L.filter_url_shape(links), L.normalize_urls(links), L.filter_scope(links), L.filter_url_rules(links),
               L.drop_self_links(links), L.rewrite_urls(links, ((r"a", "b"),)),
               L.filter_depth(links, frontier, 3), L.filter_link_metadata(links, frontier),
               L.clean_links(links, frontier, audit=True),
               L.add_partition_key(links, read_table(spark, sf001, "public_suffixes"),
                                   read_table(spark, sf001, "host_ips"))):
        plan = plan_of(df)
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_one_html_pass_feeds_every_page_output(spark, sf001):
    parsed = P.parse_pages(P.html_pages(read_table(spark, sf001, "responses")))
    combined = parsed.select("capture_id", "text", "main_content", "title", "description", "keywords",
                             "canonical", F.size("links").alias("n_links"))
    assert plan_of(combined).count("MapInArrow (") == 1


def test_merge_shuffles_once_on_url(spark, sf001):
    merged = FR.merge_status(read_table(spark, sf001, "frontier"), read_table(spark, sf001, "status_updates"))
    plan = plan_of(merged)
    exchanges = [line for line in plan.splitlines() if line.startswith("(") and " Exchange" in line
                 and "Broadcast" not in line]
    hashed = [line for line in plan.splitlines() if "Arguments: hashpartitioning(url" in line]
    # One shuffle of frontier and events on url, plus the map-side-combined discoveries.
    assert len(exchanges) <= 2 and hashed, plan


def test_fetch_plan_limits_per_host_before_the_shuffle(spark, sf001):
    plan = plan_of(frontier_jobs.fetch_plan(spark, sf001))
    assert "WindowGroupLimit" in plan
    assert "LessThanOrEqual(next_fetch_at" in plan


def test_due_scan_pushes_the_predicate_and_prunes_columns(spark, sf001):
    plan = plan_of(frontier_jobs.scan_frontier(spark, sf001).select("url"))
    assert "PushedFilters: [IsNotNull(next_fetch_at), LessThanOrEqual(next_fetch_at" in plan
    assert "ReadSchema: struct<url:string,next_fetch_at:timestamp>" in plan


def test_no_plan_sorts_or_shuffles_bodies(spark, sf001):
    for job in (page_jobs.extract_text, page_jobs.split_sitemaps, page_jobs.classify_responses, page_jobs.decode_pages):
        for node in plan_of(job(spark, sf001)).split("\n\n"):
            if "] Sort" in node or ") Sort" in node or ") Exchange" in node:
                assert "content#" not in node and "html#" not in node, node


def test_cleaning_keeps_its_plan_small(spark, sf001):
    links = spark.createDataFrame([("https://a.test/", "HTTPS://A.test/b#c")], "source_url string, url string")
    cleaned = L.clean_links(links, read_table(spark, sf001, "frontier"))
    assert len(plan_of(cleaned.where("url != 'x'"))) < 30_000
