"""Helpers shared by several operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestry.session import staged

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def latest_per_key(df: DataFrame, key: str | list[str], order: list[Column]) -> DataFrame:
    """Keep the first row per key under ``order`` (a list of sort columns).

    Spark plans the ``row_number() = 1`` filter as a window group limit, so
    each map task already drops the losers before the shuffle.
    """
    keys = [key] if isinstance(key, str) else key
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where("_pick = 1").drop("_pick")


def current_captures(responses: DataFrame) -> DataFrame:
    """The current capture of each URL: latest ``fetched_at``, then highest ``capture_id``.

    The choice reads ids and times only.  Outdated captures are few; their ids
    are written first, so that the planner knows their size and leaves them out
    where the bodies are read instead of sorting bodies by URL.
    """
    newest = Window.partitionBy("url").orderBy(F.col("fetched_at").desc(), F.col("capture_id").desc())
    outdated = (responses.select("url", "fetched_at", "capture_id").withColumn("_rank", F.rank().over(newest))
                .where("_rank > 1").select("capture_id"))
    return responses.join(staged(outdated, "outdated-captures"), "capture_id", "left_anti").select(*responses.columns)


def top_n(df: DataFrame, partition: list[str], order: list[Column], n: int | None,
          rank_col: str = "rank") -> DataFrame:
    """Rank rows within each partition (1 = first) and keep the first ``n``.

    The order must be total (end with a key) so ranks are deterministic.
    """
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= n) if n is not None else ranked


def global_top_n(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Top ``n`` rows of a whole table, ranked from 1.

    ``orderBy().limit()`` runs as a per-partition top-n followed by one small
    merge, so no task ever sorts the whole table.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Number all rows of a table from 1 under ``order``, without one task holding them all.

    Rows are sorted into range partitions and written.  A row's number is its
    place in its partition plus the sizes of the partitions before, of which
    there is one row each.  Rows that tie keep the numbers they were written with.
    """
    spread = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The id holds the partition above bit 33 and the row's place in it below.
    placed = staged(spread.withColumn("_place", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("_place", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    before = sizes.select("_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_before"))
    place = F.col("_place").bitwiseAND((1 << 33) - 1)
    return (placed.withColumn("_part", part).join(before, "_part")
            .withColumn(rank_col, F.col("_before") + place + 1).drop("_place", "_part", "_before"))


def filter_computed(df: DataFrame, condition: Column, column: str) -> DataFrame:
    """The rows where a condition on computed columns holds; ``column`` is any of them.

    A plain filter is pushed down through the steps that computed the columns
    and repeats their expressions, which makes plans and generated code explode.
    Nothing passes a generator, and one without elements drops the row.
    """
    kept = F.explode(F.when(condition, F.array(column))).alias(column)
    return df.select(*[kept if c == column else F.col(f"`{c}`") for c in df.columns])


def first_meta(metadata: Column | str, key: str) -> Column:
    """First value of a multi-valued metadata key, NULL when absent."""
    m = F.col(metadata) if isinstance(metadata, str) else metadata
    return F.try_element_at(F.try_element_at(m, F.lit(key)), F.lit(1))


def bucket_start(ts: Column | str, bucket: str) -> Column:
    """Start of the epoch-aligned (UTC) bucket holding ``ts``."""
    return F.window(ts, bucket).start


def utc_day(ts: Column | str) -> Column:
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("int"))


def as_timestamp(value) -> Column:
    """A literal instant from a datetime or ISO-8601 text; naive values are UTC."""
    return value if isinstance(value, Column) else F.timestamp_micros(F.lit(epoch_micros(value)))


def epoch_micros(value) -> int:
    """Microseconds since 1970 of a datetime or ISO-8601 text; naive values are UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
