"""Sinks: message outbox, metrics store, document store and page archive.

The outbox stands in for the message broker: messages are appended as
Parquet partitioned by routing key, from where a relay can publish them.
Writes that must be replay-safe are keyed by a batch id and use dynamic
partition overwrite, so writing the same batch again replaces it instead of
adding it twice.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestry.operators.common import utc_day
from harvestry.session import local_path


def delivery_id(df: DataFrame) -> str:
    """The batch id of one delivery: names the input files that ``df`` reads.

    A retry over the same files has the same id.  Files that arrive later, or
    replace earlier ones at the same path, make a new delivery.
    """
    files = df.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    digest = files.agg(F.expr("bit_xor(xxhash64(file_path, file_size, file_modification_time))")).first()[0]
    return f"{(digest or 0) & (1 << 64) - 1:016x}"


def write_messages(messages: DataFrame, path: str, batch_id: str = "0") -> None:
    """Append messages to the outbox at ``path``, partitioned by routing key.

    Each delivery batch owns its partition, so a retried batch replaces its
    own messages and never duplicates them.
    """
    (messages.withColumn("batch_id", F.lit(str(batch_id)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("routing_key", "batch_id").parquet(path))


def write_metrics(datapoints: DataFrame, path: str, batch_id: str = "0") -> None:
    """Append metric datapoints to the store at ``path``, partitioned by UTC day.

    Rerunning one batch overwrites its own partitions instead of appending it
    a second time.
    """
    (datapoints.withColumn("day", utc_day("timestamp"))
     .withColumn("batch_id", F.lit(str(batch_id)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "batch_id").parquet(path))


METRICS_STORE_SCHEMA = ("name string, src_component_id string, src_task_id long, src_worker_host string, "
                        "src_worker_port long, timestamp timestamp, value double, day date, batch_id string")


def read_metrics_store(spark, path: str) -> DataFrame:
    """All datapoints of the store, which may still be empty."""
    return spark.read.schema(METRICS_STORE_SCHEMA).parquet(path).drop("batch_id")


def upsert_documents(existing: DataFrame | None, new: DataFrame) -> DataFrame:
    """Documents keyed by ``url``: a newer fetch replaces an older one.

    Ties on ``fetched_at`` keep the incoming document.
    """
    if existing is None:
        return new
    tagged = (existing.select(*new.columns).withColumn("_incoming", F.lit(0))
              .unionByName(new.withColumn("_incoming", F.lit(1))))
    w = Window.partitionBy("url").orderBy(F.col("fetched_at").desc_nulls_last(), F.col("_incoming").desc())
    return tagged.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "_incoming")


def archive_paths(records: DataFrame, base: str = "crawledPages/") -> DataFrame:
    """Give each page record its archive path and file text.

    The path is ``<base><domain>/<shopId>-<domain>-<epoch ms>.html``.  When
    several records share a path, in ascending url then capture_id order the
    first keeps it and the k-th gets ``-k`` before ``.html``.  The file holds
    the content and one newline.
    """
    from harvestry.functions.urls import archive_domain

    domain = archive_domain("url")
    stem = F.concat(F.lit(base), domain, F.lit("/"), F.col("shopId").cast("string"), F.lit("-"), domain,
                    F.lit("-"), F.unix_millis("fetchedDate").cast("string"))
    w = Window.partitionBy("_stem").orderBy("url", "capture_id")
    with_stem = records.withColumn("_stem", stem).withColumn("_k", F.row_number().over(w))
    text = F.concat(F.col("content"), F.lit("\n"))
    return with_stem.select(
        F.when(F.col("_k") == 1, F.concat("_stem", F.lit(".html")))
        .otherwise(F.concat("_stem", F.lit("-"), F.col("_k").cast("string"), F.lit(".html"))).alias("path"),
        "capture_id", "url", "shopId", text.alias("file_text"),
        F.octet_length(text).cast("long").alias("bytes"))


def write_archive_files(archive: DataFrame, root: str) -> None:
    """Write one file per archive row at ``root/<path>``, from the executors.

    Uses the PyArrow filesystem layer, so ``root`` may be a local or mounted
    folder or an object-store URI.  Any write error fails the task (and, after
    Spark's retries, the job) instead of being skipped.
    """
    # Resolved on the driver, so the task closure needs nothing but PyArrow.
    remote = bool(re.match(r"^[A-Za-z][A-Za-z0-9+.-]*://", root)) and not root.startswith("file:")
    local_root = None if remote else os.path.abspath(local_path(root))

    def write_partition(rows):
        from pyarrow import fs as pafs

        if remote:
            filesystem, prefix = pafs.FileSystem.from_uri(root)
        else:
            filesystem, prefix = pafs.LocalFileSystem(), local_root
        for row in rows:
            target = f"{prefix.rstrip('/')}/{row['path']}"
            filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
            with filesystem.open_output_stream(target) as out:
                out.write(row["file_text"].encode("utf-8"))

    archive.select("path", "file_text").foreachPartition(write_partition)
