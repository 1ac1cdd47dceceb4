"""Reports on how a crawl went, from the frontier and the fetch log.

They answer what people ask after a crawl: how each shop did, which sections of
a site take the fetches, whether hosts were treated politely, when fetching
paused, which URLs lead to the same page, and which links are dead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestry.functions import urls as U
from harvestry.operators.fetch import fetch_status, redirect_ends, redirect_targets
from harvestry.operators.links import PAGE_URL_RULES, clean_links, rewrite
from harvestry.session import staged

DEFAULT_DELAY_S = 10.0


def shop_crawl_report(frontier: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """One row per shop: fetches, failures, pages, volume, duration, response time and pending URLs.

    Shops that were never fetched count zero, with no times.
    """
    shops = frontier.where(F.col("shop_id").isNotNull())
    status = F.col("http_status")
    fetched = shops.select("shop_id", "url").join(fetch_log, "url").groupBy("shop_id").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(status.isNull() | (status >= 400)).alias("failed"),
        F.count_distinct(F.when(status.between(200, 299), F.col("url"))).alias("pages"),
        F.sum("bytes").alias("bytes"),
        F.min("ts").alias("first_fetch_at"),
        F.max("ts").alias("last_fetch_at"),
        F.median("response_ms").alias("median_response_ms"))
    pending = shops.groupBy("shop_id").agg(F.count_if(F.col("status") == "DISCOVERED").alias("pending"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("fetches", "failed", "pages", "bytes")]
    return pending.join(fetched, "shop_id", "left").select(
        "shop_id", *counts, "first_fetch_at", "last_fetch_at", "median_response_ms", "pending")


def section(url: Column | str) -> Column:
    """The first path segment as written; empty for a home page."""
    return F.regexp_extract(U.col_(url), r"//[^/?#]*/([^/?#]*)", 1)


def site_sections(frontier: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """URLs, fetches and volume per first path segment, with each section's share of its host's bytes.

    The log is summed per URL before the join, so a URL fetched very often is one row there.
    """
    per_url = fetch_log.groupBy("url").agg(F.count(F.lit(1)).alias("_fetches"), F.sum("bytes").alias("_bytes"))
    sections = frontier.join(per_url, "url", "left").groupBy("host", section("url").alias("section")).agg(
        F.count(F.lit(1)).alias("urls"),
        F.count_if(F.col("status") == "DISCOVERED").alias("pending"),
        F.coalesce(F.sum("_fetches"), F.lit(0)).alias("fetches"),
        F.coalesce(F.sum("_bytes"), F.lit(0)).alias("bytes"))
    of_host = F.sum("bytes").over(Window.partitionBy("host"))
    return sections.withColumn("byte_share", F.when(of_host != 0, F.col("bytes") / of_host))


def audit_fetch_delays(fetch_log: DataFrame, robots: DataFrame, default_delay_s: float = DEFAULT_DELAY_S) -> DataFrame:
    """Per host, how many fetches came sooner after the one before than the polite delay.

    ``robots`` holds ``origin, delay_s``.  Fetches are compared within each
    hour of a host; only the first of an hour needs the last of the hour
    before, so the log of a busy host is spread over many tasks.
    """
    fetches = fetch_log.select("ts", "fetch_id", "task_id", U.host("url").alias("host"), U.origin("url").alias("origin"),
                               F.floor(F.unix_micros("ts") / 3_600_000_000).alias("hour")).where("host != ''")
    delay = F.coalesce("delay_s", F.lit(default_delay_s))
    polite = fetches.join(robots.select("origin", "delay_s"), "origin", "left").withColumn("delay", delay)

    def gap(to: str, earlier: Column) -> Column:
        return (F.unix_micros(to) - F.unix_micros(earlier)) / 1e6

    in_hour = Window.partitionBy("host", "hour").orderBy("ts", "fetch_id")
    hours = polite.withColumn("gap", gap("ts", F.lag("ts").over(in_hour))).groupBy("host", "hour").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.col("gap") < F.col("delay")).alias("early"),
        F.collect_set("task_id").alias("tasks"),
        F.min("gap").alias("min_gap_s"),
        F.min(F.struct("ts", "fetch_id", "delay")).alias("first"),
        F.max("ts").alias("last"))
    across = Window.partitionBy("host").orderBy("hour")
    joined = hours.withColumn("gap", gap("first.ts", F.lag("last").over(across)))
    return joined.groupBy("host").agg(
        F.sum("fetches").alias("fetches"),
        (F.sum("early") + F.count_if(F.col("gap") < F.col("first.delay"))).alias("early"),
        F.size(F.array_distinct(F.flatten(F.collect_set("tasks")))).cast("long").alias("tasks"),
        F.min(F.least("min_gap_s", "gap")).alias("min_gap_s"))


def find_duplicate_urls(frontier: DataFrame, links: DataFrame) -> DataFrame:
    """Page URLs that two or more different URLs of the frontier or the cleaned ``links`` lead to."""
    known = frontier.select("url", F.lit(1).alias("known"), (F.col("status") == "FETCHED").cast("int").alias("fetched"))
    found = links.select("url", F.lit(0).alias("known"), F.lit(0).alias("fetched"))
    urls = known.unionByName(found).groupBy("url").agg(F.max("known").alias("known"), F.max("fetched").alias("fetched"))
    return (urls.groupBy(rewrite(F.col("url"), PAGE_URL_RULES).alias("page_url"))
            .agg(F.count(F.lit(1)).alias("urls"), F.sum("known").alias("known"), F.sum("fetched").alias("fetched"))
            .where("urls > 1"))


def find_fetch_pauses(fetch_log: DataFrame, pause_s: float = 300.0) -> DataFrame:
    """The bursts of the whole crawl: longest runs of fetches without a gap of ``pause_s`` or more.

    Fetches are first summed per stretch of that length, within which no pause
    fits.  Only the stretches are put in order, and their number follows from the
    time that the log covers, not from its rows.
    """
    width = F.lit(round(pause_s * 1_000_000))
    at, status = F.unix_micros("ts"), F.col("http_status")
    stretches = staged(fetch_log.groupBy((at - F.pmod(at, width)).alias("stretch"), "task_id").agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("fetches"),
        F.count_if(status.isNull() | (status >= 400)).alias("failed")), "fetch-stretches")
    in_order = Window.orderBy("stretch")
    gap = F.col("first") - F.lag("last").over(in_order)
    bursts = (stretches.groupBy("stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
              .withColumn("gap", gap).withColumn("pause", F.when(F.col("gap") >= width, F.col("gap")))
              .withColumn("burst", F.count("pause").over(in_order)).select("stretch", "burst", "pause"))
    return (stretches.join(bursts, "stretch").groupBy("burst").agg(
        F.timestamp_micros(F.min("first")).alias("started_at"), F.timestamp_micros(F.max("last")).alias("ended_at"),
        F.sum("fetches").alias("fetches"), F.count_distinct("task_id").alias("tasks"), F.sum("failed").alias("failed"),
        (F.max("pause") / 1e6).alias("pause_s")).drop("burst"))


def find_dead_links(captures: DataFrame, links: DataFrame) -> DataFrame:
    """Linked URLs that end in a failed fetch or a redirect loop, with the number of pages that carry them.

    ``captures`` are current ones and ``links`` the cleaned ``source_url, url``.
    Redirects are followed as far as link cleaning keeps their targets.  A URL
    without a capture is not known to be dead, and robots files are no pages.
    """
    redirects = clean_links(redirect_targets(captures)).select(F.col("source_url").alias("url"), F.col("url").alias("target"))
    ends = redirect_ends(staged(redirects, "redirects"))
    linked = links.distinct().groupBy("url").agg(F.count(F.lit(1)).alias("pages"))
    reached = linked.join(ends, "url", "left").select(
        "url", "pages", F.coalesce("is_loop", F.lit(False)).alias("is_loop"),
        F.coalesce("final_url", "url").alias("final_url"), F.coalesce("hops", F.lit(0)).alias("hops"))
    failed = captures.where((fetch_status() == "FETCH_ERROR") & (U.path("url") != "/robots.txt")).select(
        F.col("url").alias("final_url"), "http_status", F.lit(True).alias("_failed"))
    dead = reached.join(failed, "final_url", "left").where("is_loop OR _failed")
    known = ~F.col("is_loop")
    return dead.select("url", "pages", "is_loop", *[F.when(known, F.col(c)).alias(c) for c in ("final_url", "hops", "http_status")])
