"""Reports on a crawl: shops, site sections, politeness, pauses, duplicate URLs, dead links and what is left to do."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harvestry.operators import pages as P
from harvestry.operators import reports as R
from harvestry.operators.common import current_captures
from harvestry.operators.links import clean_links
from harvestry.operators.robots import filter_robots
from harvestry.operators.schedule import forecast_finish
from harvestry.plans import pages
from harvestry.plans.settings import RUN_TIME
from harvestry.sources.tables import read_table


def shop_crawl_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each shop's crawl went."""
    return R.shop_crawl_report(read_table(spark, tables_dir, "frontier"), read_table(spark, tables_dir, "fetch_log"))


def site_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which sections of each site take the fetches."""
    return R.site_sections(read_table(spark, tables_dir, "frontier"), read_table(spark, tables_dir, "fetch_log"))


def audit_fetch_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts and how often they were fetched faster than their robots file, or the default delay, allows."""
    return R.audit_fetch_delays(read_table(spark, tables_dir, "fetch_log"), pages.robots_rules(spark, tables_dir))


def find_duplicate_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages that several URLs of the frontier or of the cleaned outlinks lead to."""
    links = pages.clean_links(spark, tables_dir).where("rejected_by IS NULL")
    return R.find_duplicate_urls(read_table(spark, tables_dir, "frontier"), links)


def find_fetch_pauses(spark: SparkSession, tables_dir: str, pause_s: float = 300.0) -> DataFrame:
    """Bursts of fetching and the pause before each, over all fetcher tasks."""
    return R.find_fetch_pauses(read_table(spark, tables_dir, "fetch_log"), pause_s)


def find_dead_links(spark: SparkSession, tables_dir: str, captures: str = "site_captures") -> DataFrame:
    """Links between captured pages of a table that lead to a failed page or a redirect loop."""
    responses = read_table(spark, tables_dir, captures)
    links = P.extract_links(P.parse_pages(P.html_pages(responses), keep_html=False)).select("source_url", "url")
    return R.find_dead_links(current_captures(responses.drop("content")), clean_links(links).select("source_url", "url"))


def forecast_shop_finish(spark: SparkSession, tables_dir: str, now=RUN_TIME, delay_s: float = 10.0) -> DataFrame:
    """When each shop's pending URLs will all have been fetched at polite delays."""
    rules = pages.robots_rules(spark, tables_dir)
    pending = read_table(spark, tables_dir, "frontier").where("next_fetch_at IS NOT NULL").select(
        "url", "host", "shop_id", "next_fetch_at")
    polite = filter_robots(pending, rules).where("allowed").join(rules.select("origin", "delay_s"), "origin", "left")
    return forecast_finish(polite, now, delay_s)
