"""Jobs over captured responses: decoding, parsing, links, robots and sitemaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.functions.html import MAIN_SELECTORS
from harvestry.operators import links as L
from harvestry.operators import pages as P
from harvestry.operators import robots as R
from harvestry.operators import sitemaps as S
from harvestry.operators.common import as_timestamp, current_captures
from harvestry.operators.fetch import (capture_outcomes, classify_responses as classify_op,
                                       follow_redirects as follow_op)
from harvestry.operators.frontier import error_events
from harvestry.plans.settings import MAX_LINK_DEPTH, PAGE_FIELDS, RUN_TIME, SESSION_ID_RULES
from harvestry.session import run_dir, staged
from harvestry.sources.tables import read_table


def _t(spark, tables_dir, name):
    return read_table(spark, tables_dir, name)


def write_events(events: DataFrame, folder: str | None, job: str) -> None:
    """Write a job's status events, ready for the merge into the frontier."""
    events.write.parquet(folder or f"{run_dir(events.sparkSession, job)}/events")


# -- decoding and parsing ------------------------------------------------------

def decode_pages(spark: SparkSession, tables_dir: str, events_dir: str | None = None) -> DataFrame:
    """MIME type, charset and decoded HTML of every successful capture.

    Captures that are not HTML get an ``ERROR`` event in ``events_dir``, by
    default a new folder below the shared one.
    """
    decoded = P.decode_pages(_t(spark, tables_dir, "responses"))
    write_events(error_events(decoded.where("NOT is_html"), F.col("fetched_at"),
                              F.concat(F.lit("not HTML: "), F.col("mime")), "parse"), events_dir, "decode_pages")
    return decoded.select("capture_id", "url", "mime", "charset", "is_html", "html")


def split_sitemaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which successful captures are sitemaps."""
    return P.split_sitemaps(_t(spark, tables_dir, "responses"), _t(spark, tables_dir, "frontier")).select(
        "capture_id", "url", "is_sitemap")


def parsed_pages(spark: SparkSession, tables_dir: str, keep_html: bool = False, **wanted) -> DataFrame:
    """Current HTML captures with text, head fields and outlinks.

    ``wanted`` are the ``selectors`` and ``rules`` of :func:`harvestry.operators.pages.parse_pages`.
    """
    return P.parse_pages(P.html_pages(_t(spark, tables_dir, "responses")), keep_html=keep_html, **wanted)


def extract_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed_pages(spark, tables_dir).select("capture_id", "url", "text")


def extract_main_content(spark: SparkSession, tables_dir: str, selectors=MAIN_SELECTORS) -> DataFrame:
    """The text of the first element that a selector names, else all text."""
    return parsed_pages(spark, tables_dir, selectors=selectors).select("capture_id", "url", "main_content")


def extract_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed_pages(spark, tables_dir).select("capture_id", "url", "canonical", "description", "title", "keywords")


def extract_custom_fields(spark: SparkSession, tables_dir: str, rules=PAGE_FIELDS) -> DataFrame:
    """The values of the fields that ``rules`` define, one row per page and field with a value."""
    return P.custom_fields(parsed_pages(spark, tables_dir, rules=tuple(rules)))


def tag_domain(spark: SparkSession, tables_dir: str, by_host: bool = False) -> DataFrame:
    pages = P.html_pages(_t(spark, tables_dir, "responses")).select("capture_id", "url")
    return P.tag_domain(pages, _t(spark, tables_dir, "public_suffixes"), by_host).select(
        "capture_id", "url", "host", "domain")


def resolve_canonical(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = staged(parsed_pages(spark, tables_dir).select("capture_id", "url", "canonical_abs"), "parsed-pages")
    return P.resolve_canonical(parsed, _t(spark, tables_dir, "public_suffixes")).select(
        "capture_id", "url", "canonical_abs", "output_url")


def build_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searchable documents, one per output URL, newest fetch winning."""
    suffixes = _t(spark, tables_dir, "public_suffixes")
    parsed = P.resolve_canonical(staged(parsed_pages(spark, tables_dir).drop("links"), "parsed-pages"), suffixes)
    return P.build_documents(parsed, _t(spark, tables_dir, "frontier"), suffixes)


# -- links -----------------------------------------------------------------------

def links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlinks of the current HTML captures."""
    return P.extract_links(parsed_pages(spark, tables_dir))


def extract_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return links(spark, tables_dir)


def _pairs(spark, tables_dir):
    return links(spark, tables_dir).select("source_url", "url")


def apply_nofollow(spark: SparkSession, tables_dir: str, strict: bool = True) -> DataFrame:
    return P.apply_nofollow(links(spark, tables_dir), strict)


def inherit_metadata(spark: SparkSession, tables_dir: str, transfer=("shopId",)) -> DataFrame:
    out = P.inherit_metadata(_pairs(spark, tables_dir), _t(spark, tables_dir, "frontier"), tuple(transfer))
    return out.select("source_url", "url", F.try_element_at(F.col("metadata"), F.lit("shopId")).alias("shop_values"),
                      "depth", "path")


def filter_url_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.filter_url_shape(_pairs(spark, tables_dir))


def filter_depth(spark: SparkSession, tables_dir: str, max_depth: int = MAX_LINK_DEPTH) -> DataFrame:
    return L.filter_depth(_pairs(spark, tables_dir), _t(spark, tables_dir, "frontier"), max_depth).select(
        "source_url", "url", "depth")


def normalize_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.normalize_urls(_pairs(spark, tables_dir)).select("source_url", "raw_url", "url")


def filter_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.filter_scope(_pairs(spark, tables_dir))


def rewrite_urls(spark: SparkSession, tables_dir: str, rules=SESSION_ID_RULES) -> DataFrame:
    return L.rewrite_urls(_pairs(spark, tables_dir), rules).select("source_url", "raw_url", "url")


def filter_url_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.filter_url_rules(_pairs(spark, tables_dir))


def drop_self_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.drop_self_links(_pairs(spark, tables_dir))


def filter_link_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.filter_link_metadata(_pairs(spark, tables_dir), _t(spark, tables_dir, "frontier"))


def clean_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every outlink with its cleaned URL or the first step that rejected it."""
    out = L.clean_links(_pairs(spark, tables_dir), _t(spark, tables_dir, "frontier"), audit=True)
    return out.select("source_url", "raw_url", "url", "rejected_by")


def add_partition_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    frontier = _t(spark, tables_dir, "frontier").select("url")
    return L.add_partition_key(frontier, _t(spark, tables_dir, "public_suffixes"),
                               _t(spark, tables_dir, "host_ips")).select("url", "by_host", "by_domain", "by_ip")


# -- fetch outcomes ------------------------------------------------------------------

def classify_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = current_captures(_t(spark, tables_dir, "responses"))
    return classify_op(current, _t(spark, tables_dir, "frontier"))


def follow_redirects(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = current_captures(_t(spark, tables_dir, "responses").drop("content"))
    return follow_op(current, _t(spark, tables_dir, "frontier"))


# -- robots and sitemaps ---------------------------------------------------------------

def robots_rules(spark: SparkSession, tables_dir: str, agent: str = "shopbot") -> DataFrame:
    return R.robots_rules(R.robots_files(_t(spark, tables_dir, "responses")), agent)


def discover_sitemaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.discover_sitemaps(R.robots_captures(_t(spark, tables_dir, "responses")))


def filter_robots(spark: SparkSession, tables_dir: str, agent: str = "shopbot", now=RUN_TIME,
                  events_dir: str | None = None) -> DataFrame:
    """Whether each frontier URL may be fetched; denied ones get an ``ERROR`` event in ``events_dir``."""
    rules = robots_rules(spark, tables_dir, agent)
    urls = _t(spark, tables_dir, "frontier").select("url")
    # Written once, as the events and the result both read it.
    checked = staged(R.filter_robots(urls, rules).select("url", "origin", "allowed"), "checked-urls")
    write_events(error_events(checked.where("NOT allowed"), as_timestamp(now), F.lit("robots.txt"), "robots"),
                 events_dir, "filter_robots")
    return checked


def expand_sitemaps(spark: SparkSession, tables_dir: str, events_dir: str | None = None) -> DataFrame:
    """One link per entry of the current sitemaps; broken sitemaps get an ``ERROR`` event in ``events_dir``."""
    current, frontier = current_captures(_t(spark, tables_dir, "responses")), _t(spark, tables_dir, "frontier")
    broken = capture_outcomes(current, frontier).where("is_sitemap AND status = 'ERROR'")
    write_events(error_events(broken, F.col("fetched_at"), F.col("error_cause"), "sitemap"), events_dir, "expand_sitemaps")
    return S.expand_sitemaps(P.sitemap_bodies(current, frontier)).select("sitemap_url", "url", "lastmod", "is_sitemap")
