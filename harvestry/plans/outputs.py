"""Jobs that publish crawl output: page records, the page archive and the document index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.functions import charset as CS
from harvestry.operators import pages as P
from harvestry.operators.common import current_captures
from harvestry.plans.frontier import select_batch
from harvestry.plans.settings import RUN_TIME
from harvestry.session import run_dir, staged
from harvestry.sources.sinks import archive_paths, delivery_id, upsert_documents, write_archive_files, write_messages
from harvestry.sources.store import SnapshotStore
from harvestry.sources.tables import read_table

RECORD_COLUMNS = ("capture_id", "shopId", "fetchedDate", "url", "content", "routing_key", "body")


def publishable_pages(responses: DataFrame) -> DataFrame:
    """Current captures that are published as page records.

    2xx, a non-empty body and a declared HTML content type; the body is
    decoded by the usual charset rules into ``html``.
    """
    current = current_captures(responses)
    ctype = F.lower(F.coalesce(F.col("content_type"), F.lit("")))
    ok = current.where(F.col("http_status").between(200, 299) & (F.length("content") > 0)
                       & (ctype.contains("text/html") | ctype.contains("application/xhtml+xml")))
    charset = CS.detect_charset(F.col("content"), F.col("content_type"))
    return ok.withColumn("html", CS.decode_body(F.col("content"), charset)).drop("content")


def page_records(spark: SparkSession, tables_dir: str, work_dir: str) -> tuple[DataFrame, DataFrame]:
    """(records, pages): page records of known shops, and all publishable pages with output URLs.

    The parsed pages are written once to ``work_dir`` so every output reads
    them instead of parsing again.
    """
    suffixes = read_table(spark, tables_dir, "public_suffixes")
    frontier = read_table(spark, tables_dir, "frontier")
    pages = publishable_pages(read_table(spark, tables_dir, "responses"))
    once = staged(P.parse_pages(pages.select("capture_id", "url", "fetched_at", "html")).select(
        "capture_id", "url", "fetched_at", "html", "canonical_abs"), "parsed-pages")
    parsed = P.resolve_canonical(once, suffixes)
    parsed.select("capture_id", "url", "fetched_at", "html", "output_url").write.mode("overwrite").parquet(
        f"{work_dir}/pages")
    stored = spark.read.parquet(f"{work_dir}/pages")
    return P.build_page_records(stored, frontier), stored


def publish_page_records(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Page records as JSON messages in the outbox, with a count of pages left out for a missing shop id.

    The outbox is partitioned by routing key and delivery batch (derived from
    the input files), so rerunning the job replaces its own messages instead of
    adding them twice.
    """
    root = store_root or run_dir(spark, "publish_page_records")
    records, pages = page_records(spark, tables_dir, f"{root}/work")
    batch = delivery_id(read_table(spark, tables_dir, "responses"))
    write_messages(P.page_messages(records), f"{root}/outbox", batch)
    left_out = (pages.select("capture_id").join(records.select("capture_id"), "capture_id", "left_anti")
                .agg(F.count(F.lit(1)).alias("pages_without_shop_id")))
    left_out.withColumn("batch_id", F.lit(batch)).write.mode("overwrite").parquet(f"{root}/stats/batch_id={batch}")
    return spark.read.parquet(f"{root}/outbox").where(F.col("batch_id") == batch).select(*RECORD_COLUMNS)


def archive_pages(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Store each page record as one file named by domain, shop and fetch time.

    The manifest (path, capture id, url, shop id, text, size) is written first;
    the files are then written from it by the executors.
    """
    base = root or run_dir(spark, "archive_pages")
    records, _ = page_records(spark, tables_dir, f"{base}/work")
    archive_paths(records).write.mode("overwrite").parquet(f"{base}/manifest")
    manifest = spark.read.parquet(f"{base}/manifest")
    write_archive_files(manifest, f"{base}/files")
    return manifest


def index_documents(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Build documents from the crawled pages and upsert them into the document store."""
    from harvestry.plans.pages import build_documents

    store = SnapshotStore(spark, store_root or run_dir(spark, "index_documents"))
    latest = store.latest()
    existing = store.read("documents", latest) if latest is not None else None
    merged = upsert_documents(existing, build_documents(spark, tables_dir))
    version = 0 if latest is None else latest + 1
    store.commit(version, {"documents": merged})
    return store.read("documents", version)


# -- fetching ----------------------------------------------------------------------

def fetch_from_archive(spark: SparkSession, tables_dir: str, now=RUN_TIME) -> DataFrame:
    """Each due URL with its current capture, in place of a live fetch."""
    from harvestry.operators.fetch import fetch_from_archive as fetch_op
    from harvestry.operators.frontier import scan_frontier

    due = scan_frontier(read_table(spark, tables_dir, "frontier"), now).select("url", "host")
    return fetch_op(due, read_table(spark, tables_dir, "responses")).select(
        "url", "host", "capture_id", "http_status", "content_type", "location", "fetched_at")


def plan_fetch_slots(spark: SparkSession, tables_dir: str, now=RUN_TIME, delay_s: float = 10.0,
                     min_delay_s: float = 0.0, lanes: int = 1) -> DataFrame:
    """Polite fetch slots for the planned batch, using robots crawl delays."""
    from harvestry.operators.schedule import plan_fetch_slots as slots_op
    from harvestry.plans.pages import robots_rules

    batch = select_batch(spark, tables_dir, now).drop("rank")
    delays = robots_rules(spark, tables_dir).select("origin", "delay_s")
    return slots_op(batch, now, delay_s, min_delay_s, lanes, delays).select("url", "host", "rank", "delay_s", "slot_at")


def union_status_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status events of the fetcher, sitemap parser, page parser and indexer, as one bag."""
    from harvestry.operators.frontier import union_status_events as union_op
    from harvestry.plans import pages as PJ

    fetch = PJ.classify_responses(spark, tables_dir).select("url", "status", F.lit("fetch").alias("source"))
    sitemap = PJ.expand_sitemaps(spark, tables_dir).select("url", F.lit("DISCOVERED").alias("status"),
                                                           F.lit("sitemap").alias("source"))
    named = PJ.discover_sitemaps(spark, tables_dir).select("url", "status", F.lit("sitemap").alias("source"))
    parse = (PJ.clean_links(spark, tables_dir).where(F.col("rejected_by").isNull())
             .select("url", F.lit("DISCOVERED").alias("status"), F.lit("parse").alias("source")))
    index = (PJ.filter_robots(spark, tables_dir).where(~F.col("allowed"))
             .select("url", F.lit("ERROR").alias("status"), F.lit("index").alias("source")))
    return union_op(fetch, sitemap, named, parse, index)
