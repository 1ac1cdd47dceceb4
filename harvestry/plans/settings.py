"""Default parameters of the batch jobs.

``RUN_TIME`` is the logical time of a job run: the instant against which due
dates, leases and notices are measured.  Jobs take it as ``now=`` so reruns are
reproducible; the default is the snapshot time of the captured crawl.
"""

from __future__ import annotations

import datetime as dt

from harvestry.functions.html import FieldRule

RUN_TIME = dt.datetime(2026, 3, 9, 0, 0, 0, tzinfo=dt.timezone.utc)

# Metric names kept by the metrics ingestion job, and names it drops.
METRICS_ALLOW = ("^fetcher_", "^memory/", "^__receive")
METRICS_DENY = ("perSec$",)

# Revisit overrides: (metadata key, value, status or None for any, minutes).
REVISIT_OVERRIDES = (("isSitemap", "true", None, 1440), ("shopId", "4711", "FETCHED", 720))

# Link rewriting used by the rewrite job: drop 32-hex-digit session ids.
SESSION_ID_RULES = ((r"[?&]sid=[0-9a-f]{32}", ""),)

# Depth limit used by the depth filter job.
MAX_LINK_DEPTH = 3

# Fields read from every page besides its head fields: headings, language, crawler hints and links not to follow.
PAGE_FIELDS = (
    FieldRule("heading", "h1"),
    FieldRule("language", "html", "lang"),
    FieldRule("robots", "meta", "content", ("name", "robots")),
    FieldRule("nofollow_link", "a", "href", ("rel", "nofollow")),
)

# Domains whose crawl is aborted.
ABORTED_DOMAINS = ("warenhaus-zentrale.de.test",)
