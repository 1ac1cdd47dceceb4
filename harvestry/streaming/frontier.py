"""Keep the frontier, and the set of announced shops, current from a status stream.

Version 0 of the state is the starting frontier.  Micro-batch ``b`` merges its
events and commits version ``b + 1``, which rewrites only the buckets that its
URLs and shops lie in.  Events not later than a URL's stored state are ignored,
so a replayed event (same ``seq``) changes nothing, and error runs continue
from the stored ``error_count`` across batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from harvestry.plans.frontier import OUTPUT_COLUMNS
from harvestry.plans.state import CrawlState
from harvestry.session import run_dir
from harvestry.sources.tables import read_stream_table, read_table
from harvestry.streaming.common import run_available


def frontier_updater(state: CrawlState, clock=None):
    """The ``foreachBatch`` handler: merge, announce shops at ``clock()`` if given, commit ``batch_id + 1``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        if not state.store.is_committed(batch_id + 1):  # else applied before a restart
            state.apply(batch_id + 1, batch, notice_at=clock() if clock else None)

    return handle


def stream_frontier(spark: SparkSession, tables_dir: str, root: str | None = None,
                    max_files_per_trigger: int | None = None, every: str | None = None) -> DataFrame:
    """Apply the status change log, read as a stream, to the frontier; return the final frontier."""
    root = root or run_dir(spark, "stream_frontier")
    state = CrawlState(spark, f"{root}/state")
    state.start(read_table(spark, tables_dir, "frontier"))
    events = read_stream_table(spark, tables_dir, "status_updates", max_files_per_trigger)
    run_available(events, frontier_updater(state), f"{root}/checkpoint", every=every)
    return state.frontier.read().select(*OUTPUT_COLUMNS)


def stream_finished_shops(spark: SparkSession, tables_dir: str, root: str | None = None,
                          max_files_per_trigger: int | None = None, clock=None,
                          every: str | None = None) -> DataFrame:
    """Announce each shop once, when a micro-batch leaves it with nothing pending.

    Returns every notice message committed so far, with its shop id.
    """
    root = root or run_dir(spark, "stream_finished_shops")
    state = CrawlState(spark, f"{root}/state")
    state.start(read_table(spark, tables_dir, "frontier"), read_table(spark, tables_dir, "notified"))
    events = read_stream_table(spark, tables_dir, "status_updates", max_files_per_trigger)
    clock = clock or (lambda: dt.datetime.now(dt.timezone.utc))
    run_available(events, frontier_updater(state, clock), f"{root}/checkpoint", every=every)
    notices = state.store.read_all("notices")
    if notices is None:
        return spark.createDataFrame([], "shop_id long, exchange string, routing_key string, content_type string, "
                                         "persistent boolean, body string")
    return notices
