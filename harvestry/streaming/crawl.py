"""Keep the frontier current from arriving captures.

Each capture tells what became of its URL and which URLs it leads to: links,
a redirect target, sitemap entries, and the sitemaps that a robots file
names.  A micro-batch merges all of that into the frontier and commits one
version, so a page's outcome and its discoveries become visible together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.functions import urls as U
from harvestry.operators import pages as P
from harvestry.operators.fetch import classify_responses, redirect_targets
from harvestry.operators.links import clean_links
from harvestry.operators.robots import discover_sitemaps
from harvestry.operators.sitemaps import expand_sitemaps
from harvestry.plans.frontier import OUTPUT_COLUMNS
from harvestry.plans.state import CrawlState
from harvestry.session import run_dir
from harvestry.sources.tables import read_stream_table, read_table
from harvestry.streaming.common import run_available

CAPTURE = ("capture_id", "fetched_at")


def led_to(captures: DataFrame, frontier: DataFrame) -> DataFrame:
    """``source_url, url, capture_id, fetched_at, is_sitemap``: the URLs that each capture leads to, as written."""
    pages = P.decoded_captures(captures).where(F.col("http_status").between(200, 299) & F.col("is_html"))
    parsed = P.parse_pages(pages.select("url", *CAPTURE, "html"), keep_html=False)
    links = (parsed.where(~F.col("page_nofollow"))
             .select(F.col("url").alias("source_url"), *CAPTURE, F.explode("links").alias("l"))
             .where(~F.col("l.rel_nofollow")).select("source_url", "l.url", *CAPTURE))
    entries = expand_sitemaps(P.sitemap_bodies(captures, frontier), by=CAPTURE).withColumnRenamed("sitemap_url", "source_url").drop("lastmod")
    robots = captures.where(U.path("url") == "/robots.txt")
    named = discover_sitemaps(robots, by=CAPTURE).withColumnRenamed("robots_url", "source_url").drop("status")
    found = links.unionByName(redirect_targets(captures, keep=CAPTURE))
    return found.withColumn("is_sitemap", F.lit(None).cast("boolean")).unionByName(entries).unionByName(named)


def capture_events(captures: DataFrame, frontier: DataFrame, stage=None) -> DataFrame:
    """Status events of every capture: its outcome (not of robots files) and its discoveries.

    Shop and depth come from the frontier row of the captured URL.
    ``stage(df, name)`` may write a table and read it back, which keeps each
    plan small.
    """
    stage = stage or (lambda df, name: df)
    outcomes = classify_responses(captures, frontier).select(
        F.col("url").alias("source_url"), "url", "status", "event_time", F.col("capture_id").alias("seq"),
        F.lit(0).alias("hops"), F.lit("error.cause").alias("key"), F.col("error_cause").alias("value"))
    found = clean_links(stage(led_to(captures, frontier), "found"), frontier).select(
        "source_url", "url", F.lit("DISCOVERED").alias("status"), F.col("fetched_at").alias("event_time"),
        F.col("capture_id").alias("seq"), F.lit(1).alias("hops"), F.lit("isSitemap").alias("key"),
        F.col("is_sitemap").cast("string").alias("value"))
    known = frontier.select(F.col("url").alias("source_url"), "shop_id", F.col("depth").alias("_depth"))
    entries = F.array(F.struct(F.lit("shopId").alias("key"), F.col("shop_id").cast("string").alias("value")),
                      F.struct("key", "value"))
    metadata = F.map_from_entries(F.transform(F.filter(entries, lambda e: e["value"].isNotNull()),
                                              lambda e: F.struct(e["key"], F.array(e["value"]))))
    return outcomes.unionByName(found).join(known, "source_url", "left").select(
        "url", "status", "event_time", "seq", "shop_id", (F.col("_depth") + F.col("hops")).cast("int").alias("depth"),
        metadata.alias("metadata"))


def stream_crawl(spark: SparkSession, tables_dir: str, root: str | None = None,
                 max_files_per_trigger: int | None = None, every: str | None = None) -> DataFrame:
    """Merge arriving captures into the frontier; return the frontier after the last of them.

    With ``every="5 seconds"`` the stream goes on, writing status at that interval.
    """
    root = root or run_dir(spark, "stream_crawl")
    state = CrawlState(spark, f"{root}/state")
    state.start(read_table(spark, tables_dir, "frontier"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if state.store.is_committed(version):
            return  # already applied before a restart

        def stage(df: DataFrame, name: str) -> DataFrame:
            path = f"{state.store.root}/work/{name}-{batch_id}"
            df.write.mode("overwrite").parquet(path)
            return spark.read.parquet(path)

        # Facts about captured URLs lie in their buckets.
        base = state.store.before(version)
        frontier = state.frontier.read(base, state.frontier.touched(base, batch))
        # The merge reads its events twice; written once, pages are parsed once.
        state.apply(version, stage(capture_events(batch, frontier, stage), "events"))

    captures = read_stream_table(spark, tables_dir, "responses", max_files_per_trigger)
    run_available(captures, handle, f"{root}/checkpoint", every=every)
    return state.frontier.read().select(*OUTPUT_COLUMNS)
