"""Captured pages: decoding, sitemap split, one HTML pass and the page outputs.

A *capture* is one row of the responses table.  The current capture of a URL
is its latest (``fetched_at``, then ``capture_id``).  Decoding and MIME/charset
detection are native expressions; only the HTML pass runs in Python, one
Arrow batch at a time, and it runs once per page for all its outputs.  Bodies
are not shuffled before the parse: what needs a join is read from them first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harvestry.functions import charset as CS
from harvestry.functions.html import MAIN_SELECTORS, PARSED_FIELDS, FieldRule, parse_arrow_batches
from harvestry.functions.urls import host as url_host, strip_whitespace
from harvestry.operators.common import current_captures, first_meta, latest_per_key
from harvestry.operators.domains import host_domains, with_domain
from harvestry.operators.messages import EXCHANGE, PAGES_ROUTING_KEY, to_messages

HTML_MIMES = ("text/html", "application/xhtml+xml")


def successful(responses: DataFrame) -> DataFrame:
    """Captures with a 2xx status and a body."""
    return responses.where(F.col("http_status").between(200, 299) & F.col("content").isNotNull())


def decode_pages(fetched: DataFrame, limit: int = -1, sniff_bytes: int = 10000) -> DataFrame:
    """MIME type, charset and decoded HTML of every successful capture.

    ``limit >= 0`` truncates bodies first.  ``html`` is NULL for non-HTML
    bodies (``is_html`` false), which the crawl marks as errors.  Keeps every
    input column except ``content``.
    """
    return decoded_captures(successful(fetched), limit, sniff_bytes)


def decoded_captures(fetched: DataFrame, limit: int = -1, sniff_bytes: int = 10000) -> DataFrame:
    """The columns of :func:`decode_pages` for every capture, failed ones included."""
    body = F.col("content") if limit < 0 else F.substring(F.col("content"), 1, limit)
    mime = CS.detect_mime(body, F.col("content_type"), sniff_bytes)
    charset = CS.detect_charset(body, F.col("content_type"), sniff_bytes)
    out = (fetched.withColumn("mime", mime).withColumn("charset", charset)
           .withColumn("is_html", F.col("content").isNotNull() & F.col("mime").isin(*HTML_MIMES)))
    out = out.withColumn("html", F.when(F.col("is_html"), CS.decode_body(body, F.col("charset"))))
    return out.drop("content")


def sniff_sitemap(body: F.Column, sniff_bytes: int = 10000) -> F.Column:
    head = CS.latin1_head(CS.strip_bom(body), sniff_bytes)
    return head.contains("<urlset") | head.contains("<sitemapindex")


def sitemap_flags(frontier: DataFrame) -> DataFrame:
    """``(url, _flag)``: the first ``isSitemap`` value stored with a URL, where there is one."""
    return (frontier.select("url", first_meta("metadata", "isSitemap").alias("_flag"))
            .where(F.col("_flag").isNotNull()))


def split_sitemaps(fetched: DataFrame, frontier: DataFrame | None = None, sniff: bool = True,
                   sniff_bytes: int = 10000) -> DataFrame:
    """Mark each successful capture as sitemap or page (``is_sitemap``).

    The frontier's ``isSitemap`` flag decides when present; otherwise, with
    ``sniff``, a ``<urlset`` or ``<sitemapindex`` in the first bytes.  Keeps
    every input column except ``content``.
    """
    guess = sniff_sitemap(F.col("content"), sniff_bytes) if sniff else F.lit(False)
    read = successful(fetched).withColumn("is_sitemap", guess).drop("content")
    return read if frontier is None else told_by_flag(read, frontier)


def told_by_flag(read: DataFrame, frontier: DataFrame) -> DataFrame:
    """Captures whose ``is_sitemap`` is the flag stored with the URL, where there is one."""
    return read.join(sitemap_flags(frontier), "url", "left").withColumn(
        "is_sitemap", flag_or(F.col("_flag"), F.col("is_sitemap"))).drop("_flag")


def flag_or(flag: F.Column, guess: F.Column) -> F.Column:
    return F.when(flag == "true", True).when(flag == "false", False).otherwise(guess)


def mentions_sitemap(body: F.Column) -> F.Column:
    """Whether a sitemap element is named anywhere, as in every well-formed sitemap; UTF-16 has zeros between."""
    text = F.replace(F.decode(body, "ISO-8859-1"), F.lit("\0"), F.lit(""))
    return text.contains("urlset") | text.contains("sitemapindex")


def sitemap_bodies(captures: DataFrame, frontier: DataFrame) -> DataFrame:
    """Successful captures of sitemaps that may be well-formed, with their ``content``.

    Other bodies are left out before the stored flags are joined.
    """
    likely = successful(captures).where(mentions_sitemap(F.col("content")))
    return told_by_flag(likely.withColumn("is_sitemap", sniff_sitemap(F.col("content"))), frontier).where("is_sitemap")


def html_pages(responses: DataFrame, limit: int = -1) -> DataFrame:
    """Current captures that decode as HTML, with their ``html``."""
    return decode_pages(current_captures(responses), limit).where("is_html")


_SPARK_TYPES = {
    "text": T.StringType(), "main_content": T.StringType(), "title": T.StringType(),
    "description": T.StringType(), "keywords": T.StringType(), "canonical": T.StringType(),
    "canonical_abs": T.StringType(), "page_nofollow": T.BooleanType(),
    "links": T.ArrayType(T.StructType([
        T.StructField("url", T.StringType()),
        T.StructField("anchors", T.ArrayType(T.StringType())),
        T.StructField("rel_nofollow", T.BooleanType())])),
    "fields": T.ArrayType(T.StructType([
        T.StructField("field", T.StringType()),
        T.StructField("values", T.ArrayType(T.StringType()))])),
}


def parse_pages(pages: DataFrame, keep_html: bool = True, selectors=MAIN_SELECTORS,
                rules: tuple[FieldRule, ...] | None = None) -> DataFrame:
    """Append text, main content, head fields and outlinks (one Python pass per page).

    ``selectors`` say which element holds the main content, as (element,
    attribute or None, value), first match first.  With ``rules`` the same pass
    also fills ``fields``, the values of each rule's field.
    """
    wanted = [(r.field, r.element.lower(), r.attribute and r.attribute.lower(),
               r.where and (r.where[0].lower(), r.where[1])) for r in rules or ()]
    if len({field for field, *_ in wanted}) < len(wanted):
        raise ValueError("each rule needs a field name of its own")
    matcher = None if rules is None else tuple(FieldRule(*rule) for rule in wanted)
    fields = [f for f in pages.schema.fields if keep_html or f.name != "html"]
    schema = T.StructType(fields + [T.StructField(name, _SPARK_TYPES[name]) for name, _, _ in PARSED_FIELDS])
    if matcher is not None:
        schema = schema.add("fields", _SPARK_TYPES["fields"])

    def run(batches):
        return parse_arrow_batches(batches, keep_html=keep_html, selectors=selectors, rules=matcher)

    return pages.mapInArrow(run, schema)


def custom_fields(parsed: DataFrame) -> DataFrame:
    """One row per page and custom field that has a value: ``capture_id, url, field, values``."""
    return parsed.select("capture_id", "url", F.explode("fields").alias("f")).select(
        "capture_id", "url", "f.field", "f.values").where(F.size("values") > 0)


def extract_links(parsed: DataFrame) -> DataFrame:
    """One row per page and target: ``source_url, url, anchors, rel_nofollow, page_nofollow``."""
    return parsed.select(F.col("url").alias("source_url"), "page_nofollow", F.explode("links").alias("l")).select(
        "source_url", F.col("l.url").alias("url"), F.col("l.anchors").alias("anchors"),
        F.col("l.rel_nofollow").alias("rel_nofollow"), "page_nofollow")


def apply_nofollow(links: DataFrame, strict: bool = True) -> DataFrame:
    """Strict mode drops links of nofollow pages and ``rel=nofollow`` anchors; otherwise keeps the flags."""
    if strict:
        return links.where(~F.col("page_nofollow") & ~F.col("rel_nofollow")).select("source_url", "url")
    return links


def tag_domain(pages: DataFrame, suffixes: DataFrame, by_host: bool = False) -> DataFrame:
    """Add ``host`` (lower case, no user info or port) and ``domain`` (or the host when ``by_host``)."""
    with_host = pages.withColumn("host", url_host("url"))
    if by_host:
        return with_host.withColumn("domain", F.col("host"))
    return with_domain(with_host, suffixes, "host", "domain")


def resolve_canonical(parsed: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Add ``output_url``: the absolute canonical link when it stays on the page's domain, else the URL."""
    hosts = parsed.select(url_host("url").alias("h")).unionByName(
        parsed.where(F.col("canonical_abs").isNotNull()).select(url_host("canonical_abs").alias("h")))
    mapping = host_domains(hosts, suffixes, "h")
    page_dom = mapping.select(F.col("host").alias("_ph"), F.col("domain").alias("_page_domain"))
    canon_dom = mapping.select(F.col("host").alias("_ch"), F.col("domain").alias("_canon_domain"))
    out = (parsed.withColumn("_ph", url_host("url"))
           .withColumn("_ch", F.when(F.col("canonical_abs").isNotNull(), url_host("canonical_abs")))
           .join(page_dom, "_ph", "left").join(canon_dom, "_ch", "left"))
    same = F.col("_canon_domain").isNotNull() & (F.col("_canon_domain") == F.col("_page_domain"))
    return (out.withColumn("output_url", F.when(same, F.col("canonical_abs")).otherwise(F.col("url")))
            .drop("_ph", "_ch", "_page_domain", "_canon_domain"))


def shop_ids(frontier: DataFrame) -> DataFrame:
    """``(url, shop_id)`` from the first ``shopId`` metadata value, trimmed; NULL unless numeric."""
    raw = strip_whitespace(first_meta("metadata", "shopId"))
    return frontier.select("url", F.when(raw.rlike(r"^[+-]?[0-9]+$"), raw.try_cast("long")).alias("shop_id"))


DOCUMENT_MAPPING = {"text": "content", "title": "title", "keywords": "keywords", "description": "description"}


def build_documents(parsed: DataFrame, frontier: DataFrame, suffixes: DataFrame, where: tuple[str, str] | None = None,
                    max_text: int = -1, mapping: dict[str, str] | None = None) -> DataFrame:
    """Searchable documents, one per output URL; the newest fetch wins.

    ``parsed`` must carry ``output_url`` (see :func:`resolve_canonical`).
    ``mapping`` renames parsed page fields to document fields (default
    :data:`DOCUMENT_MAPPING`; the text becomes ``content``).
    ``where`` keeps only pages whose frontier metadata has ``key=value``;
    ``max_text >= 0`` caps the content.  Among pages with one output URL the
    latest ``fetched_at`` wins, then the lowest fetched URL, then the highest
    capture id.
    """
    pages = tag_domain(parsed, suffixes)
    pages = pages.join(shop_ids(frontier), "url", "left")
    if where is not None:
        key, value = where
        wanted = frontier.select("url").where(first_meta(frontier["metadata"], key) == value)
        pages = pages.join(wanted, "url", "left_semi")
    mapping = mapping or DOCUMENT_MAPPING
    fields = []
    for source, target in mapping.items():
        value = F.col(source)
        if target == "content" and max_text >= 0:
            value = F.substring(value, 1, max_text)
        fields.append(value.alias(target))
    docs = pages.select(F.col("output_url").alias("_doc_url"), F.col("url").alias("_fetched_url"), "capture_id",
                        *fields, "domain", "host", "shop_id", "fetched_at")
    newest = latest_per_key(docs, "_doc_url", [F.col("fetched_at").desc(), F.col("_fetched_url").asc(),
                                               F.col("capture_id").desc()])
    return newest.select(F.col("_doc_url").alias("url"), *mapping.values(), "domain", "host", "shop_id",
                         "fetched_at")


def build_page_records(pages: DataFrame, frontier: DataFrame) -> DataFrame:
    """Page records for pages of known shops: ``capture_id, shopId, fetchedDate, url, content``.

    ``pages`` carries ``output_url`` and the decoded ``html``; pages whose URL
    has no shop id in the frontier are left out.
    """
    shops = frontier.select("url", F.col("shop_id").alias("shopId")).where(F.col("shopId").isNotNull())
    return pages.join(shops, "url", "inner").select(
        "capture_id", "shopId", F.col("fetched_at").alias("fetchedDate"), F.col("output_url").alias("url"),
        F.col("html").alias("content"))


def page_messages(records: DataFrame) -> DataFrame:
    """Page records as messages on the crawled-pages routing key."""
    msgs = to_messages(records, EXCHANGE, PAGES_ROUTING_KEY, body_cols=["shopId", "fetchedDate", "url", "content"],
                       keep=["capture_id", "shopId", "fetchedDate", "url", "content"])
    return msgs


def inherit_metadata(links: DataFrame, frontier: DataFrame, transfer: tuple[str, ...] = ("shopId",)) -> DataFrame:
    """Copy chosen metadata keys of the parent page to each outlink, with depth and path.

    Adds ``metadata`` (the transferred keys, values as stored), ``depth``
    (parent depth + 1) and ``path`` (the parent's ``url.path`` followed by the
    parent URL).
    """
    parents = frontier.select(F.col("url").alias("source_url"), F.col("metadata").alias("_pm"),
                              F.col("depth").alias("_pd"))
    joined = links.join(parents, "source_url", "left")
    kept = F.map_filter(F.coalesce(F.col("_pm"), F.create_map().cast("map<string,array<string>>")),
                        lambda k, v: k.isin(*transfer))
    parent_path = F.try_element_at(F.col("_pm"), F.lit("url.path"))
    path = F.when(parent_path.isNull(), F.array(F.col("source_url"))).otherwise(
        F.concat(parent_path, F.array(F.col("source_url"))))
    return (joined.withColumn("metadata", kept).withColumn("depth", (F.col("_pd") + 1).cast("int"))
            .withColumn("path", path).drop("_pm", "_pd"))
