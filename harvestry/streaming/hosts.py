"""Signal hosts that are no longer fetched.

The fetches of a host form runs, which a longer break ends.  A run is signalled
once, when the watermark has passed the end of the break, so only the shops of
that host need a look at whether their crawl has finished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.functions import urls as U
from harvestry.session import run_dir
from harvestry.sources.tables import read_stream_table


def idle_hosts(fetch_log: DataFrame, idle_minutes: int = 120, late: str = "5 minutes") -> DataFrame:
    """One row per run of a host that is over: ``host, active_since, last_fetch_at, fetches, idle_at``."""
    # Windows that touch would merge; a microsecond less keeps a fetch after exactly the idle time apart.
    gap = f"{idle_minutes * 60_000_000 - 1} microseconds"
    hosts = fetch_log.withWatermark("ts", late).select("ts", U.host("url").alias("host")).where("host != ''")
    runs = hosts.groupBy("host", F.session_window("ts", gap)).agg(
        F.min("ts").alias("active_since"), F.max("ts").alias("last_fetch_at"), F.count(F.lit(1)).alias("fetches"))
    return runs.select("host", "active_since", "last_fetch_at", "fetches",
                       (F.col("last_fetch_at") + F.make_interval(mins=F.lit(idle_minutes))).alias("idle_at"))


def stream_idle_hosts(spark: SparkSession, tables_dir: str, root: str | None = None, idle_minutes: int = 120,
                      late: str = "5 minutes", max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the fetch log as a stream, write a signal per idle host, and return all signals so far."""
    root = root or run_dir(spark, "stream_idle_hosts")
    stream = read_stream_table(spark, tables_dir, "fetch_log", max_files_per_trigger)
    query = (idle_hosts(stream, idle_minutes, late).writeStream.outputMode("append").format("parquet")
             .option("path", f"{root}/signals").option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.schema("host string, active_since timestamp, last_fetch_at timestamp, fetches long, "
                             "idle_at timestamp").parquet(f"{root}/signals")
