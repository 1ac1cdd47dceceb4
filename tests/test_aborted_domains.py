"""Aborted domains leave the frontier and stay out."""

from __future__ import annotations

import datetime as dt

import pytest
from harvestry.plans import frontier as jobs
from harvestry.plans import pages

DOMAIN = "warenhaus-zentrale.de.test"


def test_later_events_and_seeds_do_not_bring_them_back(spark, sf0001, tmp_path):
    root = str(tmp_path / "store")
    before = {tuple(r) for r in jobs.inject_seeds(spark, sf0001, store_root=root).collect()}
    assert any(DOMAIN in r[1] for r in before)
    kept = {tuple(r) for r in jobs.abort_domains(spark, sf0001, store_root=root).collect()}
    assert kept and not any(r[1].endswith(DOMAIN) for r in kept)
    later = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    for again in (jobs.merge_status(spark, sf0001, store_root=root), jobs.inject_seeds(spark, sf0001, later, root)):
        assert {tuple(r) for r in again.collect()} == kept
