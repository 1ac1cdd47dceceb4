"""The URL frontier: one current row per URL, kept up to date from status events.

Frontier columns: ``url`` (key), ``host``, ``shop_id``, ``status``,
``next_fetch_at`` (NULL = never due), ``depth``, ``error_count``,
``updated_at`` and ``metadata`` (``map<string, array<string>>``).

Status events: ``url``, ``shop_id``, ``status``, ``event_time``, ``seq``,
``depth``, ``metadata``.  Events that share ``seq`` are copies of one event.

Merging rules:

* an event not later than the URL's stored ``updated_at`` is ignored;
* ``DISCOVERED`` never changes a known URL; a URL that is only discovered
  takes its earliest discovery by ``(event_time, depth, seq)``;
* otherwise the kept events apply in ``(event_time, seq)`` order, starting
  from the stored ``error_count``: ``FETCH_ERROR`` adds one, anything else
  resets it; the last event gives the status, except that a fetch error that
  brings the count to ``max_errors`` turns into ``ERROR``.

The error walk has a closed form (errors after the last reset, plus the
stored count when nothing reset it), so the merge needs no per-URL loop: the
frontier and the events are shuffled once on ``url`` and folded by windows
and one grouped aggregate over that same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestry.functions.urls import host as url_host
from harvestry.operators.common import as_timestamp, first_meta

FRONTIER_COLUMNS = ("url", "host", "shop_id", "status", "next_fetch_at", "depth", "error_count", "updated_at")

# Metadata keys stored with a URL's status: transferred and tracked keys,
# redirect target, error cause and source, sitemap and feed flags.
PERSISTED_KEYS = ("shopId", "url.path", "depth", "_redirTo", "error.cause", "error.source", "isSitemap", "isFeed")

DISCOVERED, FETCHED, FETCH_ERROR, REDIRECTION, ERROR = (
    "DISCOVERED", "FETCHED", "FETCH_ERROR", "REDIRECTION", "ERROR")


# -- seeds and scans ---------------------------------------------------------

def new_frontier_rows(events: DataFrame) -> DataFrame:
    """Frontier rows for first discoveries (``DISCOVERED``, due at their event time)."""
    return events.select(
        "url", url_host("url").alias("host"), "shop_id", F.lit(DISCOVERED).alias("status"),
        F.col("event_time").alias("next_fetch_at"), F.col("depth").cast("int").alias("depth"),
        F.lit(0).alias("error_count"), F.col("event_time").alias("updated_at"),
        F.coalesce(F.col("metadata"), F.create_map().cast("map<string,array<string>>")).alias("metadata"))


def inject_seeds(frontier: DataFrame, seeds: DataFrame) -> DataFrame:
    """Add seed URLs the frontier does not know; known URLs keep their state.

    ``seeds`` are status events as :func:`harvestry.sources.seeds.read_seeds`
    gives them.  A URL seeded several times takes its lowest ``seq`` (line).
    URLs compare exactly.  No URL filter applies to seeds.
    """
    first = (seeds.groupBy("url")
             .agg(F.min_by(F.struct("shop_id", "event_time", "depth", "metadata"), F.col("seq")).alias("s"))
             .select("url", "s.*"))
    fresh = first.join(frontier.select("url"), "url", "left_anti")
    return frontier.unionByName(new_frontier_rows(fresh), allowMissingColumns=True)


def scan_frontier(frontier: DataFrame, now, where: Column | None = None) -> DataFrame:
    """Rows that are due at ``now`` (``next_fetch_at <= now``), optionally filtered further.

    The predicate reaches the Parquet scan, so row groups that cannot be due
    are skipped.
    """
    due = frontier.where(F.col("next_fetch_at") <= as_timestamp(now))
    return due.where(where) if where is not None else due


def exclude_in_flight(due: DataFrame, leases: DataFrame, now, ttl_s: float = 30.0) -> DataFrame:
    """Drop URLs still being fetched, or released less than ``ttl_s`` seconds ago."""
    cutoff = as_timestamp(now) - F.make_interval(secs=F.lit(ttl_s))
    busy = leases.where(F.col("released_at").isNull() | (F.col("released_at") > cutoff)).select("url")
    return due.join(busy, "url", "left_anti")


# -- events ----------------------------------------------------------------------

def new_urls(events: DataFrame, frontier: DataFrame) -> DataFrame:
    """First discoveries: one event per discovered URL the frontier does not know.

    The earliest by ``(event_time, depth, seq)`` wins, NULL depth last.  The
    minimum combines map-side, so repeated discoveries of a popular URL are
    collapsed before the shuffle.
    """
    order = F.struct("event_time", F.col("depth").isNull(), "depth", "seq")
    first = (events.where(F.col("status") == DISCOVERED)
             .join(frontier.select("url"), "url", "left_anti")
             .groupBy("url")
             .agg(F.min_by(F.struct("seq", "shop_id", "event_time", "depth"), order).alias("e")))
    return first.select("url", "e.seq", "e.shop_id", "e.event_time", "e.depth")


def persisted(metadata: Column | str, keep: tuple[str, ...] = PERSISTED_KEYS) -> Column:
    m = F.col(metadata) if isinstance(metadata, str) else metadata
    return F.map_filter(F.coalesce(m, F.create_map().cast("map<string,array<string>>")),
                        lambda k, v: k.isin(*keep))


def persist_metadata(events: DataFrame, keep: tuple[str, ...] = PERSISTED_KEYS) -> DataFrame:
    """One row per distinct event with its metadata limited to the persisted keys."""
    return events.dropDuplicates(["seq"]).select("seq", "url", persisted("metadata", keep).alias("metadata"))


def revisit_minutes(status: Column, metadata: Column, default: int = -1, fetch_error: int = 120,
                    error: int = -1, overrides=(), fetched: int | None = None) -> Column:
    """Minutes until the next fetch by status; ``-1`` means never.  ``fetched`` is ``default`` if not given.

    ``overrides`` are ``(key, value, status or None, minutes)``; one applies
    when the first metadata value of ``key`` equals ``value``.  Status-specific
    overrides are tried first, then the others, each in list order.
    ``DISCOVERED`` is due at once and never overridden.
    """
    base = (F.when(status == FETCH_ERROR, F.lit(fetch_error))
            .when(status == ERROR, F.lit(error))
            .when(status == FETCHED, F.lit(default if fetched is None else fetched))
            .otherwise(F.lit(default)))
    ordered = [o for o in overrides if o[2] is not None] + [o for o in overrides if o[2] is None]
    chosen = None
    for key, value, only_status, minutes in ordered:
        cond = first_meta(metadata, key) == value
        if only_status is not None:
            cond = cond & (status == only_status)
        chosen = F.when(cond, F.lit(minutes)) if chosen is None else chosen.when(cond, F.lit(minutes))
    minutes = base if chosen is None else chosen.otherwise(base)
    return F.when(status == DISCOVERED, F.lit(0)).otherwise(minutes)


def next_fetch_at(status: Column, event_time: Column, metadata: Column, **schedule) -> Column:
    minutes = revisit_minutes(status, metadata, **schedule)
    return F.when(minutes >= 0, event_time + F.make_interval(mins=minutes.cast("int")))


def next_fetch_time(events: DataFrame, default: int = -1, fetch_error: int = 120, error: int = -1,
                    overrides=()) -> DataFrame:
    """Each distinct event with its next fetch time."""
    schedule = dict(default=default, fetch_error=fetch_error, error=error, overrides=overrides)
    return events.dropDuplicates(["seq"]).select(
        "seq", "url", "status", "event_time",
        next_fetch_at(F.col("status"), F.col("event_time"), F.col("metadata"), **schedule).alias("next_fetch_at"))


def escalate_errors(events: DataFrame, max_errors: int = 3, start_counts: DataFrame | None = None) -> DataFrame:
    """Turn the ``max_errors``-th successive ``FETCH_ERROR`` of a URL into ``ERROR``.

    Any other fetch outcome resets the run; discoveries are ignored.  Counts
    start from ``start_counts`` (``url, error_count``) when given.  Adds
    ``error_count`` (the run length after each event).
    """
    fetches = events.where(F.col("status") != DISCOVERED)
    if start_counts is not None:
        fetches = fetches.join(start_counts.select("url", F.col("error_count").alias("_start")), "url", "left")
    else:
        fetches = fetches.withColumn("_start", F.lit(0))
    w = Window.partitionBy("url").orderBy("event_time", "seq").rowsBetween(Window.unboundedPreceding, 0)
    is_error = F.col("status") == FETCH_ERROR
    island = F.sum(F.when(~is_error, 1).otherwise(0)).over(w)
    with_island = fetches.withColumn("_island", island)
    w2 = Window.partitionBy("url", "_island").orderBy("event_time", "seq").rowsBetween(Window.unboundedPreceding, 0)
    run = F.sum(F.when(is_error, 1).otherwise(0)).over(w2) + F.when(F.col("_island") == 0, F.coalesce("_start", F.lit(0))).otherwise(0)
    out = with_island.withColumn("error_count", run.cast("int"))
    out = out.withColumn("status", F.when(is_error & (F.col("error_count") >= max_errors), F.lit(ERROR))
                         .otherwise(F.col("status")))
    return out.drop("_island", "_start")


def error_events(urls: DataFrame, at: Column, cause: Column, source: str) -> DataFrame:
    """An ``ERROR`` event for each row of ``urls``, with its cause and the step that found it."""
    metadata = F.create_map(F.lit("error.cause"), F.array(cause), F.lit("error.source"), F.array(F.lit(source)))
    return urls.select(
        "url", F.lit(None).cast("long").alias("shop_id"), F.lit(ERROR).alias("status"), at.alias("event_time"),
        F.xxhash64("url", at, F.lit(source)).alias("seq"), F.lit(None).cast("int").alias("depth"),
        metadata.cast("map<string,array<string>>").alias("metadata"), F.lit(source).alias("source"))


def union_status_events(*producers: DataFrame) -> DataFrame:
    """Bag union of status event producers, by column name; missing columns become NULL."""
    out = producers[0]
    for other in producers[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


# -- the merge --------------------------------------------------------------------

_EMPTY_META = "map<string,array<string>>"


def merge_status(frontier: DataFrame, events: DataFrame, max_errors: int = 3, fetch_error: int = 120,
                 default: int = -1, error: int = -1, overrides=(),
                 keep_keys: tuple[str, ...] = PERSISTED_KEYS, now=None, fetched: int | None = None) -> DataFrame:
    """Fold status events into the frontier: one current row per URL.

    Returns the frontier columns plus ``metadata``.  Untouched rows come back
    unchanged.  Replaying events that were already applied changes nothing,
    because none of them is later than the stored ``updated_at``.  Intervals
    until the next fetch count from each URL's last event, or from ``now``.
    """
    schedule = dict(default=default, fetch_error=fetch_error, error=error, overrides=overrides, fetched=fetched)
    meta_type = _EMPTY_META
    f_rows = frontier.select(
        "url", F.lit(True).alias("_is_f"), "host", "shop_id", "status", "next_fetch_at",
        F.col("depth").cast("int").alias("depth"), F.col("error_count").cast("int").alias("error_count"),
        "updated_at", F.col("metadata").cast(meta_type).alias("metadata"),
        F.lit(None).cast("long").alias("seq"), F.lit(None).cast("timestamp").alias("event_time"))
    # Only the earliest discovery of a URL can matter, so discoveries are
    # reduced to one per URL with a map-side combine before any shuffle: a
    # URL linked from millions of pages costs one row, not millions.
    disc_order = F.struct("event_time", F.col("depth").isNull(), "depth", "seq")
    firsts = (events.where(F.col("status") == DISCOVERED)
              .groupBy("url")
              .agg(F.min_by(F.struct("shop_id", "event_time", "depth", "seq",
                                     F.col("metadata").cast(meta_type).alias("metadata")), disc_order).alias("d"))
              .select("url", "d.*", F.lit(DISCOVERED).alias("status")))
    fetch_events = events.where(F.col("status") != DISCOVERED).select(
        "url", "shop_id", "event_time", "depth", "seq", F.col("metadata").cast(meta_type).alias("metadata"), "status")
    e_rows = fetch_events.unionByName(firsts).select(
        "url", F.lit(False).alias("_is_f"), F.lit(None).cast("string").alias("host"), "shop_id", "status",
        F.lit(None).cast("timestamp").alias("next_fetch_at"), F.col("depth").cast("int").alias("depth"),
        F.lit(None).cast("int").alias("error_count"), F.lit(None).cast("timestamp").alias("updated_at"),
        "metadata", "seq", "event_time")
    # One shuffle on url; every window and the aggregate below reuse it.
    rows = f_rows.unionByName(e_rows).repartition("url")

    ordered = Window.partitionBy("url").orderBy("event_time", "seq")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    is_f = F.col("_is_f")
    rows = (rows.withColumn("_f_updated", F.max(F.when(is_f, F.col("updated_at"))).over(whole))
            .withColumn("_copy", F.coalesce(F.lag("seq").over(ordered) == F.col("seq"), F.lit(False))))
    kept = rows.where(is_f | (~F.col("_copy") & (F.col("_f_updated").isNull()
                                                  | (F.col("event_time") > F.col("_f_updated")))))

    status = F.col("status")
    is_event = ~is_f
    fetch_event = is_event & (status != DISCOVERED)
    reset_event = fetch_event & (status != FETCH_ERROR)
    error_event = is_event & (status == FETCH_ERROR)
    key = F.struct("event_time", "seq")
    kept = kept.withColumn("_last_reset", F.max(F.when(reset_event, key)).over(whole))

    folded = kept.groupBy("url").agg(
        F.first(F.when(is_f, F.struct("host", "shop_id", "status", "next_fetch_at", "depth", "error_count",
                                       "updated_at", "metadata")), ignorenulls=True).alias("f"),
        F.max_by(F.struct("status", "event_time", "shop_id", "depth", "metadata"),
                 F.when(fetch_event, key)).alias("last"),
        F.count_if(fetch_event).alias("_fetches"),
        F.count_if(reset_event).alias("_resets"),
        F.count_if(error_event & (F.col("_last_reset").isNull() | (key > F.col("_last_reset")))).alias("_tail"),
        F.min_by(F.struct("event_time", "shop_id", "depth", "metadata"),
                 F.when(is_event & (status == DISCOVERED),
                        F.struct("event_time", F.col("depth").isNull(), "depth", "seq"))).alias("disc"),
    )

    known = F.col("f").isNotNull()
    touched = F.col("_fetches") > 0
    errors = (F.when(F.col("_resets") > 0, F.col("_tail"))
              .otherwise(F.coalesce(F.col("f.error_count"), F.lit(0)) + F.col("_tail"))).cast("int")
    new_status = F.when((F.col("last.status") == FETCH_ERROR) & (errors >= max_errors), F.lit(ERROR)) \
        .otherwise(F.col("last.status"))
    new_meta = persisted(F.col("last.metadata"), keep_keys)
    old_meta = F.coalesce(F.col("f.metadata"), F.create_map().cast(meta_type))
    merged_meta = F.map_concat(F.map_filter(old_meta, lambda k, v: ~F.array_contains(F.map_keys(new_meta), k)),
                               new_meta)

    def pick(touched_val, known_val, discovered_val):
        return F.when(touched, touched_val).when(known, known_val).otherwise(discovered_val)

    upd = F.col("last.event_time")
    return folded.select(
        "url",
        pick(url_host("url"), F.col("f.host"), url_host("url")).alias("host"),
        pick(F.when(known, F.col("f.shop_id")).otherwise(F.col("last.shop_id")), F.col("f.shop_id"),
             F.col("disc.shop_id")).alias("shop_id"),
        pick(new_status, F.col("f.status"), F.lit(DISCOVERED)).alias("status"),
        pick(next_fetch_at(new_status, upd if now is None else as_timestamp(now), F.col("last.metadata"), **schedule), F.col("f.next_fetch_at"),
             F.col("disc.event_time")).alias("next_fetch_at"),
        pick(F.when(known, F.col("f.depth")).otherwise(F.col("last.depth")), F.col("f.depth"),
             F.col("disc.depth")).alias("depth"),
        pick(errors, F.col("f.error_count"), F.lit(0)).alias("error_count"),
        pick(upd, F.col("f.updated_at"), F.col("disc.event_time")).alias("updated_at"),
        pick(merged_meta, F.col("f.metadata"), persisted(F.col("disc.metadata"), keep_keys)).alias("metadata"),
    )
