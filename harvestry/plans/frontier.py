"""Frontier jobs: seeding, merging status events, and planning fetches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.operators import frontier as FR
from harvestry.operators.domains import domain_urls, without_domains
from harvestry.operators.schedule import fixed_slots, select_batch as select_batch_op
from harvestry.plans.settings import ABORTED_DOMAINS, REVISIT_OVERRIDES, RUN_TIME
from harvestry.session import run_dir
from harvestry.sources.buckets import BucketedTable
from harvestry.sources.seeds import read_seeds
from harvestry.sources.store import SnapshotStore
from harvestry.sources.tables import read_table

OUTPUT_COLUMNS = list(FR.FRONTIER_COLUMNS)


def aborted_domains(spark: SparkSession, root: str) -> SnapshotStore:
    """The domains whose crawl was aborted in the store at ``root``, in versions of their own."""
    return SnapshotStore(spark, f"{root}/aborted")


def change_frontier(spark: SparkSession, tables_dir: str, root: str, events: DataFrame,
                    how: Callable[[DataFrame, DataFrame], DataFrame], clear: bool = False,
                    tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Commit a new version of the stored frontier, ``how(rows, events)``, and return it whole.

    A new store starts from the frontier table.  In one that has a version, only
    the buckets that the events touch are read and written.  Events of aborted
    domains are ignored; with ``clear`` the stored URLs of these domains go too.
    Further ``tables`` are committed with the version.
    """
    store = SnapshotStore(spark, root)
    frontier = BucketedTable(store, "frontier", "url", zone="next_fetch_at")
    listed = aborted_domains(spark, root).read("domains")
    aborted = [r.domain for r in listed.collect()] if listed is not None else []
    suffixes = read_table(spark, tables_dir, "public_suffixes") if aborted else None
    events = without_domains(events, suffixes, aborted)
    latest = store.latest()
    if latest is None:
        rows = without_domains(read_table(spark, tables_dir, "frontier"), suffixes, aborted)
        manifest = frontier.create(0, how(rows, events), expected=rows.count())
    else:
        changed = events.select("url")
        if clear:
            changed = changed.unionByName(domain_urls(frontier.read(latest).select("url"), suffixes, aborted))
        touched = frontier.touched(latest, changed)
        rows = without_domains(frontier.read(latest, touched), suffixes, aborted)
        manifest = frontier.change(latest + 1, latest, touched, how(rows, events))
    store.commit(0 if latest is None else latest + 1, manifest | (tables or {}))
    return frontier.read().select(*OUTPUT_COLUMNS)


def inject_seeds(spark: SparkSession, tables_dir: str, now=RUN_TIME, store_root: str | None = None) -> DataFrame:
    """Parse the seed file and add unknown URLs to the frontier as a new snapshot."""
    seeds = read_seeds(read_table(spark, tables_dir, "seed_lines"), now)
    return change_frontier(spark, tables_dir, store_root or run_dir(spark, "inject_seeds"), seeds, FR.inject_seeds)


def read_seeds_job(spark: SparkSession, tables_dir: str, now=RUN_TIME) -> DataFrame:
    """Seed lines as DISCOVERED status events: url, shop id, metadata, seq = line id."""
    return read_seeds(read_table(spark, tables_dir, "seed_lines"), now)


def merge_status(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Fold the whole status change log into the frontier, as a new snapshot."""
    events = read_table(spark, tables_dir, "status_updates")
    return change_frontier(spark, tables_dir, store_root or run_dir(spark, "merge_status"), events, FR.merge_status)


def abort_domains(spark: SparkSession, tables_dir: str, domains=ABORTED_DOMAINS, store_root: str | None = None) -> DataFrame:
    """Delete all URLs and leases of ``domains`` and keep them from coming back; returns the new frontier.

    The domains are listed first, so whatever is merged into this store from
    then on leaves them out, even if this job is stopped and run again.  The status
    change log is merged in the same version, whose table ``leases`` holds the
    leases that stay.
    """
    root = store_root or run_dir(spark, "abort_domains")
    listed = aborted_domains(spark, root)
    latest = listed.latest()
    names = spark.createDataFrame([(d.lower(),) for d in domains], "domain string")
    if latest is not None:
        names = names.union(listed.read("domains", latest))
    listed.commit(0 if latest is None else latest + 1, {"domains": names.distinct()})
    every = [r.domain for r in listed.read("domains").collect()]
    leases = without_domains(read_table(spark, tables_dir, "leases"), read_table(spark, tables_dir, "public_suffixes"), every)
    return change_frontier(spark, tables_dir, root, read_table(spark, tables_dir, "status_updates"), FR.merge_status,
                           clear=True, tables={"leases": leases})


def new_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First discoveries among the status events."""
    return FR.new_urls(read_table(spark, tables_dir, "status_updates"), read_table(spark, tables_dir, "frontier"))


def persist_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FR.persist_metadata(read_table(spark, tables_dir, "status_updates"))


def next_fetch_time(spark: SparkSession, tables_dir: str, overrides=REVISIT_OVERRIDES) -> DataFrame:
    return FR.next_fetch_time(read_table(spark, tables_dir, "status_updates"), overrides=overrides)


def select_batch(spark: SparkSession, tables_dir: str, now=RUN_TIME, max_hosts: int | None = 250,
                 per_host: int | None = 4) -> DataFrame:
    """Due URLs not in flight, capped to the longest-waiting hosts and their earliest URLs, ranked per host."""
    due = FR.scan_frontier(read_table(spark, tables_dir, "frontier"), now)
    free = FR.exclude_in_flight(due, read_table(spark, tables_dir, "leases"), now)
    return select_batch_op(free, max_hosts, per_host)


def fetch_plan(spark: SparkSession, tables_dir: str, now=RUN_TIME) -> DataFrame:
    """The next fetches: 250 hosts, 4 URLs each, slots 10 seconds apart."""
    batch = select_batch(spark, tables_dir, now)
    return fixed_slots(batch, now, 10.0).select("url", "host", "shop_id", "next_fetch_at", "rank", "slot_at")


def scan_frontier(spark: SparkSession, tables_dir: str, now=RUN_TIME) -> DataFrame:
    """Frontier rows due at ``now``."""
    return FR.scan_frontier(read_table(spark, tables_dir, "frontier"), now).select(*OUTPUT_COLUMNS)


def escalate_errors(spark: SparkSession, tables_dir: str, max_errors: int = 3) -> DataFrame:
    """Fetch events with runs of successive errors escalated, counting from the stored error count."""
    events = read_table(spark, tables_dir, "status_updates").dropDuplicates(["seq"])
    frontier = read_table(spark, tables_dir, "frontier")
    start = frontier.select("url", F.coalesce("error_count", F.lit(0)).alias("error_count"), "updated_at")
    fresh = (events.join(start.select("url", F.col("updated_at").alias("_since")), "url", "left")
             .where(F.col("_since").isNull() | (F.col("event_time") > F.col("_since"))).drop("_since"))
    return FR.escalate_errors(fresh, max_errors, start).select("seq", "url", "status", "event_time", "error_count")
