"""Results are the same instants whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from harvestry.plans import dashboards, frontier, pages, shops


def canonical(df):
    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
            for f in df.schema.fields]
    return sorted(map(repr, df.select(*cols).collect()))


def test_jobs_do_not_depend_on_session_time_zone(spark, sf001):
    jobs = [shops.announce_finished_shops, dashboards.heap_usage, dashboards.ingest_metrics, frontier.fetch_plan,
            frontier.next_fetch_time, pages.expand_sitemaps]
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        for job in jobs:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
            in_utc = canonical(job(spark, sf001))
            spark.conf.set("spark.sql.session.timeZone", "America/New_York")
            assert canonical(job(spark, sf001)) == in_utc, job.__name__
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
