"""Jobs about shop completion: progress, finished shops and their announcements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.operators.completion import (finished_shops as finished_shops_op, newly_finished_shops,
                                            notice_messages, shop_progress as shop_progress_op)
from harvestry.operators.common import as_timestamp
from harvestry.plans.settings import RUN_TIME
from harvestry.session import shared_dir
from harvestry.sources.sinks import delivery_id
from harvestry.sources.store import SnapshotStore
from harvestry.sources.tables import read_table


def finished_shops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shops with at least one URL and none waiting to be fetched."""
    return finished_shops_op(read_table(spark, tables_dir, "frontier"))


def shop_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawl progress per shop: URLs per status, finished, already announced."""
    return shop_progress_op(read_table(spark, tables_dir, "frontier"), read_table(spark, tables_dir, "notified"))


def announce(spark: SparkSession, frontier: DataFrame, store: SnapshotStore, initial_notified: DataFrame,
             now=RUN_TIME) -> DataFrame:
    """Announce newly finished shops once, committing messages and state together.

    The store's latest version holds the announced shops; a new version with
    the outbox messages and the grown ``notified`` table is committed in one
    step, so a retry neither loses nor repeats a notice, and a rerun on the
    same input announces nothing again.
    """
    latest = store.latest()
    notified = store.read("notified", latest) if latest is not None else initial_notified
    version = 0 if latest is None else latest + 1
    # The frontier aggregate runs once: both tables of the version read the staged notices.
    staged = f"{store.root}/work/notices-v{version}"
    newly_finished_shops(finished_shops_op(frontier), notified, now).write.mode("overwrite").parquet(staged)
    notices = spark.read.parquet(staged)
    messages = notice_messages(notices)
    grown = notified.select("shop_id", "notified_at").unionByName(
        notices.select("shop_id", F.col("finishedDate").alias("notified_at")))
    store.commit(version, {"outbox": messages, "notified": grown})
    return store.read("outbox", version)


def announce_finished_shops(spark: SparkSession, tables_dir: str, now=RUN_TIME,
                            store_root: str | None = None) -> DataFrame:
    """Publish one notice message per newly finished shop.

    Returns the messages committed for this input and run time: shop_id and
    the envelope.  The store belongs to the input files, so a rerun finds the
    notices of the first run, commits none again and returns the same rows.
    """
    frontier = read_table(spark, tables_dir, "frontier")
    notified = read_table(spark, tables_dir, "notified")
    root = store_root or f"{shared_dir(spark)}/notices/{delivery_id(frontier)}-{delivery_id(notified)}"
    store = SnapshotStore(spark, root)
    announce(spark, frontier, store, notified, now)
    told = store.read("notified").where(F.col("notified_at") == as_timestamp(now)).join(
        notified.select("shop_id"), "shop_id", "left_anti")
    return notice_messages(told.select(
        "shop_id", F.col("shop_id").alias("shopName"), F.col("notified_at").alias("finishedDate"))).select(
        "shop_id", "exchange", "routing_key", "content_type", "persistent", "body")
