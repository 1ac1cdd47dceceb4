"""Streaming jobs: restarts neither lose nor repeat output, and replays count once."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq

from harvestry.plans import dashboards
from harvestry.plans import frontier as frontier_jobs
from harvestry.streaming import frontier as sf
from harvestry.streaming import hosts as sh
from harvestry.streaming import metrics as sm
from harvestry.streaming import pages as sp


def stage_tables(src: str, dst: str, names=("frontier", "notified", "public_suffixes")) -> None:
    os.makedirs(dst, exist_ok=True)
    for name in names:
        shutil.copy(os.path.join(src, f"{name}.parquet"), os.path.join(dst, f"{name}.parquet"))


def as_set(df, cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def test_frontier_stream_restart_and_replay(spark, sf001, tmp_path):
    tables = str(tmp_path / "tables")
    stage_tables(sf001, tables)
    events_dir = os.path.join(tables, "status_updates.parquet")
    os.makedirs(events_dir)
    shutil.copy(os.path.join(sf001, "status_updates.parquet"), os.path.join(events_dir, "part-0.parquet"))
    root = str(tmp_path / "run")
    cols = list(frontier_jobs.OUTPUT_COLUMNS)
    first = as_set(sf.stream_frontier(spark, tables, root=root), cols)
    expected = as_set(frontier_jobs.merge_status(spark, sf001), cols)
    assert first == expected
    # Restart with nothing new: no batch runs, nothing changes.
    assert as_set(sf.stream_frontier(spark, tables, root=root), cols) == expected
    # The same events arrive again in a later file: replays count once.
    shutil.copy(os.path.join(sf001, "status_updates.parquet"), os.path.join(events_dir, "part-1.parquet"))
    assert as_set(sf.stream_frontier(spark, tables, root=root), cols) == expected


def test_finished_shops_stream_announces_once(spark, sf001, tmp_path):
    tables = str(tmp_path / "tables")
    stage_tables(sf001, tables)
    events_dir = os.path.join(tables, "status_updates.parquet")
    os.makedirs(events_dir)
    shutil.copy(os.path.join(sf001, "status_updates.parquet"), os.path.join(events_dir, "part-0.parquet"))
    root = str(tmp_path / "run")
    first = sf.stream_finished_shops(spark, tables, root=root).collect()
    shutil.copy(os.path.join(sf001, "status_updates.parquet"), os.path.join(events_dir, "part-1.parquet"))
    after_restart = sf.stream_finished_shops(spark, tables, root=root).collect()
    ids = [r.shop_id for r in after_restart]
    assert len(ids) == len(set(ids))
    assert {r.shop_id for r in first} <= set(ids)
    announced_before = {r["shop_id"] for r in pq.read_table(os.path.join(sf001, "notified.parquet")).to_pylist()}
    assert not (set(ids) & announced_before)


def test_pages_stream_restart_repeats_nothing(spark, sf001, tmp_path):
    tables = str(tmp_path / "tables")
    stage_tables(sf001, tables)
    resp = pq.read_table(os.path.join(sf001, "responses.parquet"))
    half = resp.num_rows // 2
    folder = os.path.join(tables, "responses.parquet")
    os.makedirs(folder)
    pq.write_table(resp.slice(0, half), os.path.join(folder, "part-0.parquet"))
    root = str(tmp_path / "run")
    first = sp.stream_pages(spark, tables, root=root).collect()
    pq.write_table(resp.slice(half), os.path.join(folder, "part-1.parquet"))
    both = sp.stream_pages(spark, tables, root=root).collect()
    ids = [r.capture_id for r in both]
    assert len(ids) == len(set(ids))
    assert {r.capture_id for r in first} <= set(ids)
    # Every published capture is not older than any capture of its URL that arrived before it.
    rows = resp.to_pylist()
    position = {r["capture_id"]: i for i, r in enumerate(rows)}
    for cid in ids:
        r = rows[position[cid]]
        earlier = [x for x in rows[:position[cid]] if x["url"] == r["url"]]
        assert all((x["fetched_at"], x["capture_id"]) < (r["fetched_at"], r["capture_id"]) for x in earlier)


def test_fetch_metrics_stream_counts_closed_windows(spark, sf001, tmp_path):
    windows = sm.stream_fetch_metrics(spark, sf001, root=str(tmp_path / "run")).collect()
    batch = {(r.task_id, r.bucket_start): (r.pages, r.bytes)
             for r in dashboards.fetch_metrics(spark, sf001).collect()}
    assert windows
    for w in windows:
        # A window written by the stream holds every on-time row of that window.
        assert batch[(w.task_id, w.bucket_start)][0] >= w.pages


def test_fetch_metrics_stream_equals_batch_for_closed_windows(spark, sf001, tmp_path):
    import datetime as dt

    log = pq.read_table(os.path.join(sf001, "fetch_log.parquet"), columns=["ts"]).to_pylist()
    watermark = max(r["ts"] for r in log).replace(tzinfo=None) - dt.timedelta(minutes=5)
    windows = {(r.task_id, r.bucket_start): (r.pages, r.bytes)
               for r in sm.stream_fetch_metrics(spark, sf001, root=str(tmp_path / "run")).collect()}
    batch = {(r.task_id, r.bucket_start): (r.pages, r.bytes) for r in dashboards.fetch_metrics(spark, sf001).collect()
             if r.bucket_start + dt.timedelta(seconds=10) <= watermark}
    assert windows == batch


def test_idle_hosts_are_signalled_once_across_restarts(spark, sf001, tmp_path):
    log = pq.read_table(os.path.join(sf001, "fetch_log.parquet")).sort_by("ts")
    folder = tmp_path / "tables" / "fetch_log.parquet"
    folder.mkdir(parents=True)
    root, half = str(tmp_path / "run"), log.num_rows // 2
    pq.write_table(log.slice(0, half), folder / "part-0.parquet")
    first = sh.stream_idle_hosts(spark, str(tmp_path / "tables"), root).collect()
    assert first and sorted(sh.stream_idle_hosts(spark, str(tmp_path / "tables"), root).collect()) == sorted(first)
    pq.write_table(log.slice(half), folder / "part-1.parquet")
    after = sh.stream_idle_hosts(spark, str(tmp_path / "tables"), root).collect()
    assert set(first) < set(after)
    assert sorted(after) == sorted(sh.stream_idle_hosts(spark, sf001).collect())


def test_pages_stream_keeps_bodies_out_of_its_state(spark, sf001, tmp_path, monkeypatch):
    tables = str(tmp_path / "a table+100% folder")
    stage_tables(sf001, tables)
    folder = os.path.join(tables, "responses.parquet")
    os.makedirs(folder)
    resp = pq.read_table(os.path.join(sf001, "responses.parquet")).slice(0, 150)
    for part, rows in enumerate((resp, resp.slice(50))):   # the second file repeats captures of the first
        pq.write_table(rows, os.path.join(folder, f"part-{part}.parquet"))
    keep_newest = sp.keep_newest

    def checked(key, frames, state):
        def narrow():
            for frame in frames:
                assert "content" not in frame.columns
                yield frame
        return keep_newest(key, narrow(), state)

    monkeypatch.setattr(sp, "keep_newest", checked)
    rows = sp.stream_pages(spark, tables, root=str(tmp_path / "run")).collect()
    ids = [r.capture_id for r in rows]
    assert ids and len(ids) == len(set(ids)) and all(r.content for r in rows)
