"""Monitoring jobs: frontier status, fetcher throughput and topology metrics."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession

from harvestry.operators import analytics as A
from harvestry.plans.settings import METRICS_ALLOW, METRICS_DENY, RUN_TIME
from harvestry.session import run_dir
from harvestry.sources.sinks import delivery_id, read_metrics_store, write_metrics
from harvestry.sources.tables import read_table


def status_counts(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return A.status_counts(read_table(spark, tables_dir, "frontier"), n)


def top_hosts(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    return A.top_hosts(read_table(spark, tables_dir, "frontier"), n)


def fetch_metrics(spark: SparkSession, tables_dir: str, bucket: str = "10 seconds",
                  store_root: str | None = None) -> DataFrame:
    """Pages and bytes per fetcher task and 10-second bucket; also stored as datapoints."""
    wide = A.fetch_metrics(read_table(spark, tables_dir, "fetch_log"), bucket)
    root = store_root or run_dir(spark, "fetch_metrics")
    wide.write.mode("overwrite").parquet(f"{root}/fetch_metrics")
    stored = spark.read.parquet(f"{root}/fetch_metrics")
    points = A.wide_to_datapoints(stored, "bucket_start", "fetch", "task_id",
                                  ["pages", "bytes", "pages_per_s", "bytes_per_s"], "fetch_log")
    write_metrics(points, f"{root}/metrics", batch_id=delivery_id(read_table(spark, tables_dir, "fetch_log")))
    return stored


def _metrics(spark, tables_dir):
    return read_table(spark, tables_dir, "metrics")


def queued_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.queued_urls(_metrics(spark, tables_dir))


def pages_fetched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.pages_fetched(_metrics(spark, tables_dir))


def queue_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.queue_counts(_metrics(spark, tables_dir))


def active_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.active_threads(_metrics(spark, tables_dir))


def pages_per_second(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.pages_per_second(_metrics(spark, tables_dir))


def bytes_per_second(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.bytes_per_second(_metrics(spark, tables_dir))


def bytes_fetched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.bytes_fetched(_metrics(spark, tables_dir))


def heap_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.heap_usage(_metrics(spark, tables_dir))


def receive_queues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.receive_queues(_metrics(spark, tables_dir))


def error_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed URLs by status and stored cause."""
    return A.error_causes(read_table(spark, tables_dir, "frontier"))


def due_backlog(spark: SparkSession, tables_dir: str, now=RUN_TIME) -> DataFrame:
    """Per host, the URLs due at the run time and how long the oldest has waited."""
    return A.due_backlog(read_table(spark, tables_dir, "frontier"), now)


def ingest_metrics(spark: SparkSession, tables_dir: str, allow=METRICS_ALLOW, deny=METRICS_DENY,
                   store_root: str | None = None, batch_id: str | None = None) -> DataFrame:
    """Append the allowed topology datapoints to the metrics store, partitioned by day.

    The batch id defaults to one derived from the input files: rerunning the
    job on them appends nothing, and a later delivery is added to the store.
    """
    root = store_root or run_dir(spark, "ingest_metrics")
    kept = A.select_metric_names(_metrics(spark, tables_dir), tuple(allow), tuple(deny))
    write_metrics(kept, f"{root}/metrics", batch_id or delivery_id(_metrics(spark, tables_dir)))
    return read_metrics_store(spark, f"{root}/metrics").select(
        "name", "src_component_id", "src_task_id", "src_worker_host", "src_worker_port",
        "timestamp", "value", "day")
