"""Link cleaning: filters and rewrites applied to outlinks before they enter the frontier.

A links table has ``source_url`` (the page) and ``url`` (the target).  Each
step exists as a plain filter and as a *step* of the cleaning chain.  The
chain runs the steps in order, each only on links that are still alive, and
in audit mode keeps every link with the name of the first step that rejected
it.  All steps are native expressions or one equi-join with the frontier, so
the chain runs in code-generated stages with no Python and at most one
shuffle (the join on the source page).

Default reject rules: non-web schemes (``file:``, ``ftp:``, ``mailto:``),
asset suffixes followed by ``?``, ``&`` or the end, loop-back addresses, and
the private ranges 10/8, 192.168/16 and 172.16/12.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestry.functions import urls as U
from harvestry.operators.common import filter_computed, first_meta

# Asset suffixes rejected by the default rules (any case).
ASSET_SUFFIXES = ("apk gif jpg png ico css sit eps wmf rar tar zip gz rpm tgz mov exe jpeg bmp js mpg mp3 mp4 "
                  "ogv").split()
_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_PRIVATE_HOST = (rf"(localhost|127\.{_OCTET}\.{_OCTET}\.{_OCTET}|\[::1\]|10\.{_OCTET}\.{_OCTET}\.{_OCTET}"
                 rf"|192\.168\.{_OCTET}\.{_OCTET}|172\.(1[6-9]|2[0-9]|3[01])\.{_OCTET}\.{_OCTET})")

# Ordered (pattern, accept) rules: searched anywhere, first match decides, no match rejects.
DEFAULT_URL_RULES = (
    (r"^(file|ftp|mailto):", False),
    (r"(?i)\.(" + "|".join(ASSET_SUFFIXES) + r")(\?|&|$)", False),
    (rf"^https?://{_PRIVATE_HOST}(:[0-9]+)?(/|$)", False),
    (r"^", True),
)

# Opt-in rewrite presets (pattern, replacement); none is active by default.
REWRITE_PRESETS = {
    "session_ids": (r"(?i)(;?\b_?(l|j|bv_)?(sid|phpsessid|sessionid)=.*?)(\?|&|#|$)", "$4"),
    "default_pages": (r"/((?i)index|default)\.((?i)js[pf]{1}?[afx]?|cgi|cfm|asp[x]?|[psx]?htm[l]?|php[3456]?)"
                      r"(\?|&|#|$)", "/$3"),
    "anchors": (r"#.*?(\?|&|$)", "$1"),
    "empty_query_pair": (r"\?&", "?"),
    "repeated_ampersands": (r"&{2,}", "&"),
    "trailing_punctuation": (r"[\?&\.]$", ""),
    "query_strings": (r"\?.*$", ""),
    "double_slashes": (r"(?<!:)/{2,}", "/"),
}

# The presets that, in this order, give every URL of a page the same form; queries stay.
PAGE_URL_RULES = tuple(rule for name, rule in REWRITE_PRESETS.items() if name != "query_strings")


# -- predicates ---------------------------------------------------------------

def shape_ok(url: Column, max_length: int = 1024, max_repeat: int = 3) -> Column:
    """Not longer than ``max_length`` and no non-empty path segment ``max_repeat`` times or more."""
    segments = F.filter(F.split(U.path(url), "/"), lambda s: s != "")
    repeated = F.exists(segments, lambda s: F.size(F.filter(segments, lambda t: t == s)) >= max_repeat)
    return (F.length(url) <= max_length) & ~repeated


def depth_ok(depth: Column, max_depth: int = -1) -> Column:
    if max_depth < 0:
        return F.lit(True)
    return depth.isNull() | (depth <= max_depth)


def scope_ok(url: Column, source_url: Column, same_host: bool = True, same_domain: bool = True,
             url_domain: Column | None = None, source_domain: Column | None = None) -> Column:
    """The target stays on the source page's host (or, with ``same_host=False``, its domain)."""
    target = U.host(url)
    if same_host:
        return (target != "") & (target == U.host(source_url))
    if same_domain and url_domain is not None and source_domain is not None:
        return url_domain.isNotNull() & (url_domain == source_domain)
    return F.lit(True)


def rules_ok(url: Column, rules=DEFAULT_URL_RULES) -> Column:
    """Ordered accept/reject patterns: the first that matches decides; no match rejects."""
    decision = None
    for pattern, accept in rules:
        cond = url.rlike(pattern)
        decision = F.when(cond, F.lit(accept)) if decision is None else decision.when(cond, F.lit(accept))
    return decision.otherwise(F.lit(False)) if decision is not None else F.lit(True)


def rewrite(url: Column, rules=()) -> Column:
    for pattern, replacement in rules:
        url = F.regexp_replace(url, pattern, replacement)
    return url


def metadata_ok(source_flag: Column, value: str = "false", keep: bool = False) -> Column:
    """Drop links whose source page carries the pair (or keep only those, with ``keep``)."""
    has_pair = F.coalesce(source_flag == value, F.lit(False))
    return has_pair if keep else ~has_pair


# -- plain filters ---------------------------------------------------------------

def filter_url_shape(links: DataFrame, max_length: int = 1024, max_repeat: int = 3) -> DataFrame:
    return links.where(shape_ok(F.col("url"), max_length, max_repeat))


def source_facts(frontier: DataFrame, key: str = "isSitemap") -> DataFrame:
    """``source_url, _src_depth, _src_flag`` for joining facts about the source page."""
    return frontier.select(F.col("url").alias("source_url"), F.col("depth").alias("_src_depth"),
                           first_meta("metadata", key).alias("_src_flag"))


def filter_depth(links: DataFrame, frontier: DataFrame, max_depth: int = -1) -> DataFrame:
    """Links with ``depth`` = source depth + 1, dropping those deeper than ``max_depth``."""
    joined = links.join(source_facts(frontier).select("source_url", "_src_depth"), "source_url", "left")
    with_depth = joined.withColumn("depth", (F.col("_src_depth") + 1).cast("int")).drop("_src_depth")
    return with_depth.where(depth_ok(F.col("depth"), max_depth))


def normalize_urls(links: DataFrame, **options: bool) -> DataFrame:
    """Normalized links; ``raw_url`` keeps the original, invalid URLs are dropped.

    ``options`` are those of :func:`harvestry.functions.urls.normalize`.
    """
    return (links.withColumn("raw_url", F.col("url")).withColumn("url", U.normalize(F.col("url"), **options))
            .where(F.col("url").isNotNull()))


def filter_scope(links: DataFrame, same_host: bool = True, same_domain: bool = True,
                 suffixes: DataFrame | None = None) -> DataFrame:
    if same_host or suffixes is None:
        return links.where(scope_ok(F.col("url"), F.col("source_url"), same_host, same_domain))
    from harvestry.operators.domains import with_domain
    tagged = with_domain(with_domain(links.withColumn("_th", U.host("url")).withColumn("_sh", U.host("source_url")),
                                     suffixes, "_th", "_td"), suffixes, "_sh", "_sd")
    return tagged.where(scope_ok(F.col("url"), F.col("source_url"), False, same_domain, F.col("_td"), F.col("_sd"))
                        ).drop("_th", "_sh", "_td", "_sd")


def rewrite_urls(links: DataFrame, rules=()) -> DataFrame:
    return links.withColumn("raw_url", F.col("url")).withColumn("url", rewrite(F.col("url"), rules))


def filter_url_rules(links: DataFrame, rules=DEFAULT_URL_RULES) -> DataFrame:
    return links.where(rules_ok(F.col("url"), rules))


def drop_self_links(links: DataFrame) -> DataFrame:
    return links.where(F.col("url") != F.col("source_url"))


def filter_link_metadata(links: DataFrame, frontier: DataFrame, key: str = "isSitemap", value: str = "false",
                         keep: bool = False) -> DataFrame:
    joined = links.join(source_facts(frontier, key).select("source_url", "_src_flag"), "source_url", "left")
    return joined.where(metadata_ok(F.col("_src_flag"), value, keep)).drop("_src_flag")


def add_partition_key(urls: DataFrame, suffixes: DataFrame, host_ips: DataFrame | None = None) -> DataFrame:
    """Add ``by_host``, ``by_domain`` and ``by_ip`` keys that group URLs for politeness."""
    from harvestry.operators.domains import with_domain
    keyed = with_domain(urls.withColumn("by_host", U.host("url")), suffixes, "by_host", "by_domain")
    if host_ips is None:
        return keyed.withColumn("by_ip", F.lit(None).cast("string"))
    ips = host_ips.select(F.col("host").alias("_ip_host"), F.col("ip").alias("by_ip"))
    return keyed.join(ips, F.col("by_host") == F.col("_ip_host"), "left").drop("_ip_host")


# -- the cleaning chain -------------------------------------------------------------

@dataclass(frozen=True)
class Step:
    """One step of the chain.

    ``check`` returns a keep-condition over the current row (column ``url``
    holds the URL as cleaned so far); ``transform`` returns a new URL, NULL
    meaning the link is invalid and rejected.
    """
    name: str
    check: Callable[[], Column] | None = None
    transform: Callable[[], Column] | None = None
    metadata_key: str | None = None  # the key of the source page that ``check`` reads as ``_src_flag``


def default_steps(max_length: int = 1024, max_repeat: int = 3, max_depth: int = -1, rewrite_rules=(),
                  url_rules=DEFAULT_URL_RULES, metadata_pair=("isSitemap", "false"),
                  metadata_keep: bool = False) -> list[Step]:
    url, src = F.col("url"), F.col("source_url")
    return [
        Step("filter_url_shape", check=lambda: shape_ok(url, max_length, max_repeat)),
        Step("filter_depth", check=lambda: depth_ok(F.col("depth"), max_depth)),
        Step("normalize_urls", transform=lambda: U.normalize(url)),
        Step("filter_scope", check=lambda: scope_ok(url, src)),
        Step("rewrite_urls", transform=lambda: rewrite(url, rewrite_rules)),
        Step("filter_url_rules", check=lambda: rules_ok(url, url_rules)),
        Step("drop_self_links", check=lambda: url != src),
        Step("filter_link_metadata", check=lambda: metadata_ok(F.col("_src_flag"), metadata_pair[1], metadata_keep),
             metadata_key=metadata_pair[0]),
    ]


def clean_links(links: DataFrame, frontier: DataFrame | None = None, steps: list[Step] | None = None,
                audit: bool = False) -> DataFrame:
    """Run the cleaning chain.

    Output keeps the input columns, with ``raw_url`` (the original target),
    ``url`` (cleaned; in audit mode NULL when rejected at or before
    normalization), ``depth`` (source depth + 1) and, in audit mode,
    ``rejected_by`` (NULL when kept).  Without audit only kept links remain.
    """
    steps = steps if steps is not None else default_steps()
    metadata_key = next((s.metadata_key for s in steps if s.metadata_key), "isSitemap")
    df = links.withColumn("raw_url", F.col("url"))
    if frontier is not None:
        df = df.join(source_facts(frontier, metadata_key), "source_url", "left")
    else:
        df = df.withColumn("_src_depth", F.lit(None).cast("int")).withColumn("_src_flag", F.lit(None).cast("string"))
    df = df.withColumn("depth", (F.col("_src_depth") + 1).cast("int")).withColumn("rejected_by", F.lit(None).cast("string"))
    normalized_at = next((i for i, s in enumerate(steps) if s.name == "normalize_urls"), -1)
    for i, step in enumerate(steps):
        alive = F.col("rejected_by").isNull()
        if step.transform is not None:
            new_url = step.transform()
            # Name the intermediate column so later steps reuse it instead of re-deriving it.
            df = df.withColumn(f"_u{i}", F.when(alive, new_url).otherwise(F.col("url")))
            df = (df.withColumn("rejected_by", F.when(alive & F.col(f"_u{i}").isNull(), F.lit(step.name))
                                .otherwise(F.col("rejected_by")))
                  .withColumn("url", F.coalesce(F.col(f"_u{i}"), F.col("url"))).drop(f"_u{i}"))
        if step.check is not None:
            ok = F.coalesce(step.check(), F.lit(False))
            df = df.withColumn("rejected_by", F.when(alive & ~ok, F.lit(step.name)).otherwise(F.col("rejected_by")))
        if i == normalized_at:
            df = df.withColumn("_after_norm", F.col("rejected_by").isNull())
    if normalized_at >= 0:
        df = df.withColumn("url", F.when(F.col("_after_norm"), F.col("url")))
    df = df.drop("_src_depth", "_src_flag", "_after_norm")
    return df if audit else filter_computed(df, F.col("rejected_by").isNull(), "url").drop("rejected_by")
