"""The frontier merge against a step-by-step walk of the same events, on random small cases."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from harvestry.operators import frontier as FR

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 1, tzinfo=UTC)
URLS = [f"https://H{i}.test/p/{i}" for i in range(4)]
STATUSES = ["DISCOVERED", "FETCHED", "FETCH_ERROR", "REDIRECTION", "ERROR"]
FRONTIER_SCHEMA = ("url string, host string, shop_id long, status string, next_fetch_at timestamp, depth int, "
                   "error_count int, updated_at timestamp, metadata map<string,array<string>>")
EVENT_SCHEMA = "url string, shop_id long, status string, event_time timestamp, seq long, depth int"


def at(minute):
    return T0 + dt.timedelta(minutes=minute)


def walk(frontier_rows, events):
    """Apply the rules one event at a time, in (event_time, seq) order."""
    frontier = {r[0]: r for r in frontier_rows}
    unique = {e[4]: e for e in events}.values()
    out = {}
    for url in set(frontier) | {e[0] for e in unique}:
        f = frontier.get(url)
        mine = [e for e in unique if e[0] == url and (f is None or e[3] > f[7])]
        fetches = sorted((e for e in mine if e[2] != "DISCOVERED"), key=lambda e: (e[3], e[4]))
        if fetches:
            count = (f[6] or 0) if f else 0
            for e in fetches:
                count = count + 1 if e[2] == "FETCH_ERROR" else 0
            last = fetches[-1]
            status = "ERROR" if last[2] == "FETCH_ERROR" and count >= 3 else last[2]
            nxt = last[3] + dt.timedelta(minutes=120) if status == "FETCH_ERROR" else None
            out[url] = (url, url.split("/")[2].lower(), f[2] if f else last[1], status, nxt,
                        f[5] if f else last[5], count, last[3])
        elif f:
            out[url] = f[:8]
        else:
            first = min((e for e in mine), key=lambda e: (e[3], e[5] is None, e[5] or 0, e[4]))
            out[url] = (url, url.split("/")[2].lower(), first[1], "DISCOVERED", first[3], first[5], 0, first[3])
    return out


frontier_row = st.builds(
    lambda url, shop, status, minute, depth, errors: (url, url.split("/")[2].lower(), shop, status,
                                                      at(minute + 120) if status == "FETCH_ERROR" else None,
                                                      depth, errors, at(minute), {}),
    st.sampled_from(URLS), st.sampled_from([1, None]), st.sampled_from(STATUSES[1:]), st.integers(0, 6),
    st.sampled_from([0, 1, None]), st.sampled_from([0, 1, 2, None]))
event = st.builds(lambda url, shop, status, minute, depth: (url, shop, status, at(minute), depth),
                  st.sampled_from(URLS), st.sampled_from([2, None]), st.sampled_from(STATUSES),
                  st.integers(0, 8), st.sampled_from([1, 2, None]))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(frontier_row, max_size=4, unique_by=lambda r: r[0]), st.lists(event, min_size=1, max_size=14),
       st.lists(st.integers(0, 13), max_size=4))
def test_merge_matches_a_step_by_step_walk(spark, frontier_rows, raw_events, copies):
    events = [(u, s, st_, t, seq, d) for seq, (u, s, st_, t, d) in enumerate(raw_events, 1)]
    events += [events[i] for i in copies if i < len(events)]  # copies share their seq
    frontier = spark.createDataFrame(frontier_rows, FRONTIER_SCHEMA)
    ev = spark.createDataFrame(events, EVENT_SCHEMA).withColumn(
        "metadata", F.create_map().cast("map<string,array<string>>"))
    got = {r.url: (r.url, r.host, r.shop_id, r.status, r.next_fetch_at, r.depth, r.error_count, r.updated_at)
           for r in FR.merge_status(frontier, ev).collect()}
    naive = {k: tuple(x.replace(tzinfo=None) if isinstance(x, dt.datetime) else x for x in v)
             for k, v in walk(frontier_rows, events).items()}
    assert got == naive


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(frontier_row, max_size=4, unique_by=lambda r: r[0]), st.lists(event, min_size=1, max_size=14))
def test_error_escalation_matches_a_step_by_step_walk(spark, frontier_rows, raw_events):
    events = [(u, s, st_, t, seq, d) for seq, (u, s, st_, t, d) in enumerate(raw_events, 1)]
    start = spark.createDataFrame([(r[0], r[6] or 0) for r in frontier_rows] or [("none", 0)],
                                  "url string, error_count int")
    ev = spark.createDataFrame(events, EVENT_SCHEMA)
    got = {r.seq: (r.status, r.error_count) for r in FR.escalate_errors(ev, 3, start).collect()}
    counts = {r[0]: (r[6] or 0) for r in frontier_rows}
    want = {}
    for e in sorted((e for e in events if e[2] != "DISCOVERED"), key=lambda e: (e[0], e[3], e[4])):
        count = counts.get(e[0], 0)
        count = count + 1 if e[2] == "FETCH_ERROR" else 0
        counts[e[0]] = count
        want[e[4]] = ("ERROR" if e[2] == "FETCH_ERROR" and count >= 3 else e[2], count)
    assert got == want
