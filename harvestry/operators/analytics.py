"""Crawl status and throughput queries behind the monitoring dashboards.

Every panel is a grouped aggregate over epoch-aligned UTC buckets, followed
where needed by an exact top-n inside each bucket with ties broken by key.
Aggregates combine map-side, and the per-bucket ranking only sees one row per
(bucket, key), so the busiest fetcher task or host never lands in one task
with all its raw rows.  Two-level rankings rank the outer level by the
average of its raw rows (sum and count carried up), never by an average of
averages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestry.operators.common import as_timestamp, bucket_start, first_meta, global_top_n, top_n

DASHBOARD_BUCKET = "1 hour"
QUEUED_URLS = "in_queues"
PAGES_FETCHED = "fetcher_counter.fetched"
QUEUE_COUNT = "num_queues"
ACTIVE_THREADS = "activethreads"
PAGES_PER_SECOND = "fetcher_average_persec.fetched_perSec"
BYTES_PER_SECOND = "fetcher_average_persec.bytes_fetched_perSec"
BYTES_FETCHED = "fetcher_counter.bytes_fetched"
RECEIVE_QUEUE = "__receive.population"
SYSTEM_COMPONENT = "__system"
HEAP_PREFIX = "memory/heap"


# -- frontier status -----------------------------------------------------

def status_counts(frontier: DataFrame, n: int = 5) -> DataFrame:
    """URLs per status, the ``n`` largest first (ties by status)."""
    counts = frontier.groupBy("status").agg(F.count(F.lit(1)).alias("urls"))
    return global_top_n(counts, [F.col("urls").desc(), F.col("status").asc()], n)


def top_hosts(frontier: DataFrame, n: int = 50) -> DataFrame:
    """Hosts with the most frontier URLs, the ``n`` largest first (ties by host)."""
    counts = frontier.groupBy("host").agg(F.count(F.lit(1)).alias("urls"))
    return global_top_n(counts, [F.col("urls").desc(), F.col("host").asc()], n)


# -- fetcher throughput ----------------------------------------------------

def per_second(window: str) -> list[Column]:
    """Pages and bytes per second of a window of any length."""
    seconds = (F.unix_micros(f"{window}.end") - F.unix_micros(f"{window}.start")) / 1e6
    return [(F.col(c) / seconds).alias(f"{c}_per_s") for c in ("pages", "bytes")]


def fetch_metrics(fetch_log: DataFrame, bucket: str = "10 seconds") -> DataFrame:
    """Pages and bytes per fetcher task and bucket, with per-second rates.

    Missing byte counts (failed connections) count as zero.
    """
    per_bucket = (fetch_log
                  .groupBy("task_id", F.window("ts", bucket).alias("w"))
                  .agg(F.count(F.lit(1)).alias("pages"),
                       F.sum(F.coalesce(F.col("bytes"), F.lit(0))).cast("long").alias("bytes")))
    return per_bucket.select("task_id", F.col("w.start").alias("bucket_start"), "pages", "bytes", *per_second("w"))


def metric_rows(metrics: DataFrame, name: str) -> DataFrame:
    """Datapoints of one metric name, without NULL values."""
    return metrics.where((F.col("name") == name) & F.col("value").isNotNull())


def task_panel(metrics: DataFrame, name: str, how: str, bucket: str = DASHBOARD_BUCKET,
               n: int = 5) -> DataFrame:
    """Per bucket and fetcher task, ``avg`` or ``sum`` of one metric; top ``n`` tasks per bucket."""
    agg = F.avg("value") if how == "avg" else F.sum("value")
    per_task = (metric_rows(metrics, name)
                .groupBy(bucket_start("timestamp", bucket).alias("bucket_start"), "src_task_id")
                .agg(agg.alias("value")))
    return top_n(per_task, ["bucket_start"], [F.col("value").desc(), F.col("src_task_id").asc()], n)


def total_panel(metrics: DataFrame, name: str, how: str, bucket: str = DASHBOARD_BUCKET) -> DataFrame:
    """Per bucket, ``avg`` or ``sum`` of one metric over all tasks."""
    agg = F.avg("value") if how == "avg" else F.sum("value")
    return (metric_rows(metrics, name)
            .groupBy(bucket_start("timestamp", bucket).alias("bucket_start"))
            .agg(agg.alias("value")))


def queued_urls(metrics: DataFrame, bucket: str = DASHBOARD_BUCKET, n: int = 5) -> DataFrame:
    """Average URLs waiting in fetch queues; top tasks per bucket."""
    return task_panel(metrics, QUEUED_URLS, "avg", bucket, n)


def pages_fetched(metrics: DataFrame, bucket: str = DASHBOARD_BUCKET, n: int = 5) -> DataFrame:
    """Pages fetched (sum); top tasks per bucket."""
    return task_panel(metrics, PAGES_FETCHED, "sum", bucket, n)


def queue_counts(metrics: DataFrame, bucket: str = DASHBOARD_BUCKET, n: int = 5) -> DataFrame:
    """Average number of fetch queues; top tasks per bucket."""
    return task_panel(metrics, QUEUE_COUNT, "avg", bucket, n)


def active_threads(metrics: DataFrame, bucket: str = DASHBOARD_BUCKET, n: int = 5) -> DataFrame:
    """Average active fetcher threads; top tasks per bucket."""
    return task_panel(metrics, ACTIVE_THREADS, "avg", bucket, n)


def pages_per_second(metrics: DataFrame, bucket: str = DASHBOARD_BUCKET) -> DataFrame:
    """Average pages fetched per second, over all tasks."""
    return total_panel(metrics, PAGES_PER_SECOND, "avg", bucket)


def bytes_per_second(metrics: DataFrame, bucket: str = DASHBOARD_BUCKET) -> DataFrame:
    """Average bytes fetched per second, over all tasks."""
    return total_panel(metrics, BYTES_PER_SECOND, "avg", bucket)


def bytes_fetched(metrics: DataFrame, bucket: str = "1 minute") -> DataFrame:
    """Bytes fetched per bucket: a plain sum per bucket, not a running total."""
    return total_panel(metrics, BYTES_FETCHED, "sum", bucket)


# -- two-level panels --------------------------------------------------------

def _two_level(rows: DataFrame, outer_part: list[str], outer: str, inner: str,
               n_outer: int, n_inner: int, outer_rank: str, inner_rank: str) -> DataFrame:
    """Rank ``outer`` keys by the average of their raw rows, then ``inner`` keys within each."""
    inner_stats = rows.groupBy(*outer_part, outer, inner).agg(
        F.sum("value").alias("_sum"), F.count("value").alias("_n"))
    outer_stats = (inner_stats.groupBy(*outer_part, outer)
                   .agg((F.sum("_sum") / F.sum("_n")).alias("_outer_avg")))
    kept_outer = top_n(outer_stats, outer_part, [F.col("_outer_avg").desc(), F.col(outer).asc()],
                       n_outer, outer_rank).drop("_outer_avg")
    inner_avg = inner_stats.select(*outer_part, outer, inner, (F.col("_sum") / F.col("_n")).alias("value"))
    joined = inner_avg.join(kept_outer, [*outer_part, outer], "inner")
    return top_n(joined, [*outer_part, outer], [F.col("value").desc(), F.col(inner).asc()],
                 n_inner, inner_rank)


def heap_usage(metrics: DataFrame, bucket: str = DASHBOARD_BUCKET, names: int = 10, hosts: int = 5) -> DataFrame:
    """Average JVM heap gauges of the system component.

    Per bucket the top ``names`` metric names, then per kept name the top
    ``hosts`` worker hosts; ``value`` is that host's average.
    """
    rows = (metrics.where((F.col("src_component_id") == SYSTEM_COMPONENT)
                          & F.col("name").startswith(HEAP_PREFIX) & F.col("value").isNotNull())
            .select(bucket_start("timestamp", bucket).alias("bucket_start"), "name", "src_worker_host", "value"))
    out = _two_level(rows, ["bucket_start"], "name", "src_worker_host", names, hosts, "name_rank", "host_rank")
    return out.select("bucket_start", "name", "src_worker_host", "value", "name_rank", "host_rank")


def receive_queues(metrics: DataFrame, tasks: int = 10, components: int = 5) -> DataFrame:
    """Average receive-queue population: top tasks, then top components per task, over all time."""
    rows = metric_rows(metrics, RECEIVE_QUEUE).select("src_task_id", "src_component_id", "value")
    out = _two_level(rows, [], "src_task_id", "src_component_id", tasks, components,
                     "task_rank", "component_rank")
    return out.select("src_task_id", "src_component_id", "value", "task_rank", "component_rank")


# -- metrics store -------------------------------------------------------------

def select_metric_names(metrics: DataFrame, allow: tuple[str, ...] = (), deny: tuple[str, ...] = ()) -> DataFrame:
    """Keep datapoints whose name matches some ``allow`` pattern and no ``deny`` pattern.

    Patterns are Java regular expressions searched anywhere in the name; an
    empty ``allow`` admits every name.
    """
    keep = F.lit(True)
    if allow:
        keep = F.lit(False)
        for pattern in allow:
            keep = keep | F.col("name").rlike(pattern)
    for pattern in deny:
        keep = keep & ~F.col("name").rlike(pattern)
    return metrics.where(keep)


def wide_to_datapoints(wide: DataFrame, ts_col: str, component: str, task_col: str,
                       value_cols: list[str], prefix: str, worker_host: str = "", worker_port: int = -1) -> DataFrame:
    """Turn one row of several measures into one datapoint per dotted metric name."""
    long = wide.unpivot([ts_col, task_col], value_cols, "measure", "value")
    return long.select(
        F.concat(F.lit(prefix + "."), F.col("measure")).alias("name"),
        F.lit(component).alias("src_component_id"),
        F.col(task_col).cast("long").alias("src_task_id"),
        F.lit(worker_host).alias("src_worker_host"),
        F.lit(worker_port).cast("long").alias("src_worker_port"),
        F.col(ts_col).alias("timestamp"),
        F.col("value").cast("double").alias("value"))


# -- crawl health ----------------------------------------------------------------

def error_causes(frontier: DataFrame) -> DataFrame:
    """URLs in ``FETCH_ERROR`` or ``ERROR`` by status and stored cause, with the hosts affected.

    The cause is the first ``error.cause`` metadata value (``unknown`` when
    missing).  Largest groups first.
    """
    failed = frontier.where(F.col("status").isin("FETCH_ERROR", "ERROR"))
    cause = F.coalesce(first_meta("metadata", "error.cause"), F.lit("unknown"))
    grouped = failed.groupBy("status", cause.alias("cause")).agg(
        F.count(F.lit(1)).alias("urls"), F.count_distinct("host").alias("hosts"))
    return grouped.orderBy(F.col("urls").desc(), "status", "cause")


def due_backlog(frontier: DataFrame, now) -> DataFrame:
    """Per host: URLs due at ``now``, the oldest due time and how long it has waited.

    Rows come sorted by the oldest due time, then host, which is the order in
    which the fetch plan serves them; the sort is a distributed range sort,
    so no single task holds every host.
    """
    at = as_timestamp(now)
    due = frontier.where(F.col("next_fetch_at") <= at)
    per_host = due.groupBy("host").agg(F.count(F.lit(1)).alias("due_urls"),
                                       F.min("next_fetch_at").alias("oldest_due_at"))
    waited = (F.unix_micros(at) - F.unix_micros("oldest_due_at")) / F.lit(1_000_000.0)
    return per_host.withColumn("waiting_s", waited).orderBy(F.col("oldest_due_at").asc(), F.col("host").asc())
