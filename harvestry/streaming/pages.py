"""Turn arriving captures into page-record messages and status events.

The current capture of a URL is decided among the captures seen so far: keyed
streaming state holds the newest ``(fetched_at, capture_id)`` per URL, and a
capture yields output when it is newer than that.  Within one micro-batch, of
captures of one URL with equal ``fetched_at`` only the highest id counts.  The
choice reads no bodies; they are taken from the captures' files afterwards.

Per batch the job commits, in one version: the page-record messages and the
status events (the fetch outcome of each page and the cleaned outlinks it
discovered).  Events are partitioned by
page before writing, so all events of one page land in the same file and a
reader never sees a page's outcome without its outlinks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.functions import charset as CS
from harvestry.operators import pages as P
from harvestry.operators.fetch import CAPTURE_COLUMNS, body_file, classify_responses, with_bodies
from harvestry.operators.links import clean_links
from harvestry.plans.outputs import RECORD_COLUMNS
from harvestry.session import run_dir
from harvestry.sources.store import SnapshotStore
from harvestry.sources.tables import read_stream_table, read_table
from harvestry.streaming.common import run_available
from harvestry.streaming.newest import STATE_SCHEMA, keep_newest


def page_output(spark: SparkSession, captures: DataFrame, frontier: DataFrame, suffixes: DataFrame,
                work_dir: str) -> tuple[DataFrame, DataFrame]:
    """(messages, events) for a set of current captures."""
    ctype = F.lower(F.coalesce(F.col("content_type"), F.lit("")))
    publishable = captures.where(F.col("http_status").between(200, 299) & (F.length("content") > 0)
                                 & (ctype.contains("text/html") | ctype.contains("application/xhtml+xml")))
    charset = CS.detect_charset(F.col("content"), F.col("content_type"))
    pages = publishable.select("capture_id", "url", "fetched_at",
                               CS.decode_body(F.col("content"), charset).alias("html"))
    parsed = P.resolve_canonical(P.parse_pages(pages), suffixes)
    parsed.write.mode("overwrite").parquet(f"{work_dir}/parsed")
    parsed = spark.read.parquet(f"{work_dir}/parsed")
    messages = P.page_messages(P.build_page_records(parsed, frontier)).select(*RECORD_COLUMNS)
    known = frontier.select(F.col("url").alias("page_url"), "shop_id", F.col("depth").alias("_depth"), "metadata")
    outcomes = classify_responses(captures, frontier).select(
        F.col("url").alias("page_url"), "url", "status", "event_time", "capture_id", F.lit("fetch").alias("source"))
    fetch_events = outcomes.join(known, "page_url", "left").withColumnRenamed("_depth", "depth")
    # The capture rides along with each link: a URL captured twice gives the links of each capture once.
    links = parsed.where(~F.col("page_nofollow")).select(
        F.col("url").alias("source_url"), F.col("fetched_at").alias("event_time"), "capture_id",
        F.explode("links").alias("l")).where(~F.col("l.rel_nofollow"))
    found = clean_links(links.select("source_url", "event_time", "capture_id", F.col("l.url").alias("url")), frontier)
    discovered = found.select(F.col("source_url").alias("page_url"), "url", F.lit("DISCOVERED").alias("status"),
                              "event_time", "capture_id", F.lit("parse").alias("source")).distinct()
    parse_events = discovered.join(known, "page_url", "left").withColumn(
        "metadata", F.map_filter("metadata", lambda k, v: k == "shopId")).withColumn(
        "depth", (F.col("_depth") + 1).cast("int")).drop("_depth")
    # The sequence number follows from what the event says, so a repeated batch repeats it.
    events = (fetch_events.unionByName(parse_events)
              .withColumn("seq", F.xxhash64("capture_id", "url", "status")).drop("capture_id").repartition("page_url"))
    return messages, events


def stream_pages(spark: SparkSession, tables_dir: str, root: str | None = None,
                 max_files_per_trigger: int | None = None, every: str | None = None) -> DataFrame:
    """Page-record messages for arriving captures; returns all messages committed so far.

    The newest-capture check keeps per-URL state in the streaming state
    store (``applyInPandasWithState``), so each micro-batch reads and writes
    only the state of the URLs it carries.
    """
    root = root or run_dir(spark, "stream_pages")
    store = SnapshotStore(spark, f"{root}/state")
    frontier = read_table(spark, tables_dir, "frontier")
    suffixes = read_table(spark, tables_dir, "public_suffixes")

    def handle(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if store.is_committed(version):
            return
        work = f"{root}/work/batch-{batch_id}"
        batch.drop("_at").write.mode("overwrite").parquet(f"{work}/newest")
        # Listed anew, as files go on arriving.  Written with their bodies, as both outputs read them.
        responses = read_table(spark, tables_dir, "responses")
        with_bodies(spark.read.parquet(f"{work}/newest"), responses).write.mode("overwrite").parquet(f"{work}/batch")
        fresh = spark.read.parquet(f"{work}/batch")
        messages, events = page_output(spark, fresh, frontier, suffixes, work)
        store.commit(version, {"outbox": messages, "events": events})

    stream = read_stream_table(spark, tables_dir, "responses", max_files_per_trigger)
    with_at = stream.select("url", *CAPTURE_COLUMNS, body_file().alias("file"), F.unix_micros("fetched_at").alias("_at"))
    newest = with_at.groupBy("url").applyInPandasWithState(
        keep_newest, with_at.schema, STATE_SCHEMA, "append", "NoTimeout")
    run_available(newest, handle, f"{root}/checkpoint", every=every)
    out = store.read_all("outbox")
    if out is None:
        return spark.createDataFrame([], "capture_id long, shopId long, fetchedDate timestamp, url string, "
                                         "content string, routing_key string, body string")
    return out
