"""Fetcher throughput as a tumbling-window stream.

Pages and bytes per fetcher task and 10-second window, from the fetch log
read as a stream.  The watermark tolerates ``late`` lateness; a window is
written once, in append mode, after the watermark passes its end, and rows
arriving later than that are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.operators.analytics import per_second
from harvestry.session import run_dir
from harvestry.sources.tables import read_stream_table


def windowed_fetch_metrics(fetch_log: DataFrame, bucket: str = "10 seconds", late: str = "5 minutes") -> DataFrame:
    counts = (fetch_log.withWatermark("ts", late)
              .groupBy(F.window("ts", bucket).alias("w"), "task_id")
              .agg(F.count(F.lit(1)).alias("pages"), F.sum(F.coalesce(F.col("bytes"), F.lit(0))).cast("long").alias("bytes")))
    return counts.select("task_id", F.col("w.start").alias("bucket_start"), "pages", "bytes", *per_second("w"))


def stream_fetch_metrics(spark: SparkSession, tables_dir: str, root: str | None = None, bucket: str = "10 seconds",
                         late: str = "5 minutes", max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the windowed counts over everything available and return the windows written."""
    root = root or run_dir(spark, "stream_fetch_metrics")
    stream = read_stream_table(spark, tables_dir, "fetch_log", max_files_per_trigger)
    query = (windowed_fetch_metrics(stream, bucket, late).writeStream.outputMode("append").format("parquet")
             .option("path", f"{root}/windows").option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.schema("task_id long, bucket_start timestamp, pages long, bytes long, pages_per_s double, "
                             "bytes_per_s double").parquet(f"{root}/windows")
