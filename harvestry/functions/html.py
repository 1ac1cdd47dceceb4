"""One pass over an HTML page that yields text, head fields and outlinks.

Spark has no HTML parser (``xpath`` needs well-formed XML), so pages are
parsed in Python with the standard library's tolerant ``html.parser``, a few
pages at a time on the executors (``mapInArrow``).  A single pass fills
every output, so text, main content, head fields and links never cost a
second parse.

Rules:

* text leaves out the head, scripts, styles, templates and comments, decodes
  entities, puts block elements on their own lines and collapses white space;
* main content is the text of the first element matching, in priority order,
  ``div#maincontent``, ``div[itemprop=articleBody]`` or ``article``, falling
  back to all text;
* head fields: the first ``rel=canonical`` href, the first meta
  ``description`` (two spellings), the first ``<title>`` (else meta
  ``title``), meta ``keywords``, and whether meta robots says ``nofollow``;
* links: every ``<a href>`` outside comments, scripts and styles, resolved
  against the page URL or its ``<base href>``, grouped by target with the
  distinct anchor texts in document order and whether every anchor to that
  target carries ``rel=nofollow``;
* custom fields: for each :class:`FieldRule`, the values of all matching
  elements outside comments, scripts and styles, in document order.
"""

from __future__ import annotations

from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

from harvestry.functions.uri import resolve

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset(("script", "style", "template"))
BLOCK = frozenset("""address article aside blockquote body br dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary
table tbody td tfoot th thead tr ul""".split())
HTML_SPACE = " \t\n\r\f"
# Any other element ends the head, with or without its end tag.
HEAD_ELEMENTS = frozenset("html head title meta link style script base noscript template".split())

# Main-content selectors in priority order: (tag, attribute, value).
MAIN_SELECTORS = (("div", "id", "maincontent"), ("div", "itemprop", "articleBody"), ("article", None, None))


class FieldRule(NamedTuple):
    """A field that a caller wants from every page.

    The value is an attribute of each ``element``, or its text without
    ``attribute``.  With ``where``, a name and a value, only elements with exactly
    that attribute count.  Element and attribute names are lower case.
    """
    field: str
    element: str
    attribute: str | None = None
    where: tuple[str, str] | None = None


CUSTOM_FIELDS = pa.list_(pa.struct([("field", pa.string()), ("values", pa.list_(pa.string()))]))

PARSED_FIELDS = (
    ("text", pa.string(), "string"),
    ("main_content", pa.string(), "string"),
    ("title", pa.string(), "string"),
    ("description", pa.string(), "string"),
    ("keywords", pa.string(), "string"),
    ("canonical", pa.string(), "string"),
    ("canonical_abs", pa.string(), "string"),
    ("page_nofollow", pa.bool_(), "boolean"),
    ("links", pa.list_(pa.struct([("url", pa.string()),
                                  ("anchors", pa.list_(pa.string())),
                                  ("rel_nofollow", pa.bool_())])),
     "array<struct<url:string,anchors:array<string>,rel_nofollow:boolean>>"),
)


def collapse(text: str) -> str:
    return " ".join(text.split())


def _tidy_text(chunks: list[str]) -> str:
    lines = (collapse(line) for line in "".join(chunks).split("\n"))
    return "\n".join(line for line in lines if line)


class PageParser(HTMLParser):
    """Collects everything the page jobs need in one pass."""

    def __init__(self, selectors=MAIN_SELECTORS, rules: tuple[FieldRule, ...] = ()):
        super().__init__(convert_charrefs=True)
        self.selectors = selectors
        self.rules: dict[str, list[FieldRule]] = {}   # by element
        for rule in rules:
            self.rules.setdefault(rule.element, []).append(rule)
        self.custom: dict[str, list] = {rule.field: [] for rule in rules}   # field -> values, or [start, end] in raw
        self.raw: list[str] = []                      # all text, for the rules that take it
        self.raw_open: dict[int, list[int]] = {}      # stack depth of an element -> its [start, end] in raw
        self.stack: list[str] = []
        self.open_count: dict[str, int] = {}   # open elements per tag name
        self.hidden_open = 0   # open script/style/template elements
        self.head_open = 0     # open head elements
        self.in_head = False
        self.text: list[str] = []
        self.captures: dict[int, list[str]] = {}   # selector -> text, while open
        self.active: dict[int, int] = {}           # selector -> stack depth of its element
        self.finished: dict[int, list[str]] = {}
        self.title: list[str] | None = None
        self.title_done = False
        self.in_title = False
        self.meta_title = None
        self.metas_seen: set[str] = set()
        self.description = None
        self.keywords = None
        self.canonical = None
        self.canonical_seen = False
        self.base_href = None
        self.nofollow = False
        self.anchor: dict | None = None
        self.anchors: list[dict] = []

    # -- helpers -------------------------------------------------------
    def _hidden(self) -> bool:
        return self.hidden_open > 0

    def _push(self, tag: str) -> None:
        self.stack.append(tag)
        self.open_count[tag] = self.open_count.get(tag, 0) + 1
        if tag in HIDDEN:
            self.hidden_open += 1
        elif tag == "head":
            self.head_open += 1

    def _emit(self, data: str) -> None:
        self.text.append(data)
        for chunks in self.captures.values():
            chunks.append(data)

    def _close_anchor(self) -> None:
        if self.anchor is not None:
            self.anchors.append(self.anchor)
            self.anchor = None

    def _pop_to(self, tag: str) -> None:
        while self.stack:
            top = self.stack.pop()
            self.open_count[top] -= 1
            if top in HIDDEN:
                self.hidden_open -= 1
            elif top == "head":
                self.head_open -= 1
            depth = len(self.stack)
            if depth in self.raw_open:
                self.raw_open.pop(depth)[1] = len(self.raw)
            for key in [k for k, d in self.active.items() if d == depth]:
                self.finished[key] = self.captures.pop(key)
                del self.active[key]
            if top == "a":
                self._close_anchor()
            if top == tag:
                return

    def _end_head(self) -> None:
        """The body has started; an unclosed title or head ends here."""
        self.in_head = False
        if self.in_title:
            self.in_title = False
            self.title_done = True
        if self.head_open:
            self._pop_to("head")

    def _custom_fields(self, tag: str, a: dict[str, str], is_open: bool) -> None:
        """Apply the rules for an element that is about to be pushed, or that has no content."""
        for rule in self.rules.get(tag, ()):
            if rule.where is not None:
                name, value = rule.where
                if name not in a or a[name].strip(HTML_SPACE) != value:
                    continue
            if rule.attribute is not None:
                self.custom[rule.field].append(a.get(rule.attribute, "").strip(HTML_SPACE))
            elif is_open:
                span = self.raw_open.setdefault(len(self.stack), [len(self.raw), None])
                self.custom[rule.field].append(span)

    # -- parser callbacks ---------------------------------------------
    def parse_marked_section(self, i, report=1):
        """``<![...`` has no meaning in HTML pages: it is a comment up to the next ``>``."""
        return self.parse_bogus_comment(i, 0)

    def handle_starttag(self, tag, attrs):
        a = {k: (v if v is not None else "") for k, v in attrs}
        self._meta_fields(tag, a)
        if tag == "head":
            self.in_head = True
        elif tag not in HEAD_ELEMENTS and not self._hidden():
            self._end_head()
        if tag == "title" and not self.title_done and self.title is None and not self._hidden():
            self.title = []
            self.in_title = True
        if tag == "a":
            self._close_anchor()
            if "href" in a:
                rel = a.get("rel", "").lower().split()
                self.anchor = {"href": a["href"].strip(HTML_SPACE), "text": [],
                               "nofollow": "nofollow" in rel}
        self._custom_fields(tag, a, tag not in VOID)
        if tag in VOID:
            if tag in BLOCK:
                self._emit("\n")
            return
        for key, (sel_tag, attr, value) in enumerate(self.selectors):
            if key in self.active or key in self.finished or tag != sel_tag:
                continue
            if attr is None or a.get(attr) == value:
                self.active[key] = len(self.stack)
                self.captures[key] = []
        self._push(tag)
        if tag in BLOCK:
            self._emit("\n")

    def handle_startendtag(self, tag, attrs):
        a = {k: (v if v is not None else "") for k, v in attrs}
        self._meta_fields(tag, a)
        if tag == "a" and "href" in a:
            self._close_anchor()
            rel = a.get("rel", "").lower().split()
            self.anchors.append({"href": a["href"].strip(HTML_SPACE), "text": [],
                                 "nofollow": "nofollow" in rel})
        self._custom_fields(tag, a, False)
        if tag in BLOCK:
            self._emit("\n")

    def _meta_fields(self, tag, a):
        if self._hidden():
            return
        rel = a.get("rel")
        if rel is not None and not self.canonical_seen and "canonical" in rel.lower().split():
            self.canonical_seen = True
            href = a.get("href")
            self.canonical = href.strip(HTML_SPACE) if href is not None else None
        if tag == "base" and self.base_href is None and "href" in a:
            self.base_href = a["href"].strip(HTML_SPACE)
        if tag != "meta":
            return
        name = a.get("name")
        content = a.get("content")
        if name is None:
            return
        if content is not None:
            content = content.strip(HTML_SPACE)
        field = {"Description": "description", "title": "meta_title"}.get(name, name)
        if field in ("description", "keywords", "meta_title") and field not in self.metas_seen:
            self.metas_seen.add(field)  # the first element counts, with or without content
            setattr(self, field, content)
        if name.lower() == "robots" and content and "nofollow" in content.lower():
            self.nofollow = True

    def handle_endtag(self, tag):
        if tag == "head":
            self.in_head = False
        if tag == "title" and self.in_title:
            self.in_title = False
            self.title_done = True
        if self.open_count.get(tag, 0) > 0:
            self._pop_to(tag)
        if tag in BLOCK:
            self._emit("\n")

    def handle_data(self, data):
        if self.stack and self.stack[-1] in ("script", "style"):
            return
        if self.raw_open:
            self.raw.append(data)
        if self.anchor is not None:
            self.anchor["text"].append(data)
        if self._hidden():
            return
        if self.in_title and self.title is not None:
            self.title.append(data)
        elif self.head_open and self.stack[-1] == "head" and data.strip(HTML_SPACE):
            self._end_head()
        if self.in_head or self.head_open:
            return
        self._emit(data)

    # -- results -------------------------------------------------------
    def feed_all(self, html: str) -> "PageParser":
        self.feed(html)
        self.close()
        self._close_anchor()
        for key in list(self.captures):
            self.finished[key] = self.captures.pop(key)
        self.active.clear()
        return self

    def results(self, page_url: str | None) -> dict:
        text = _tidy_text(self.text)
        main = None
        for key in range(len(self.selectors)):
            if key in self.finished:
                main = _tidy_text(self.finished[key])
                break
        if main is None:
            main = text
        title = collapse("".join(self.title)) if self.title is not None else None
        if title is None:
            title = self.meta_title
        base = resolve(page_url, self.base_href) if self.base_href is not None else page_url
        targets: dict[str, dict] = {}
        for anchor in self.anchors:
            target = resolve(base, anchor["href"])
            if target is None:
                continue
            entry = targets.setdefault(target, {"url": target, "anchors": [], "rel_nofollow": True})
            label = collapse("".join(anchor["text"]))
            if label and label not in entry["anchors"]:
                entry["anchors"].append(label)
            entry["rel_nofollow"] = entry["rel_nofollow"] and anchor["nofollow"]
        canonical_abs = resolve(page_url, self.canonical) if self.canonical is not None else None
        return {
            "text": text, "main_content": main, "title": title,
            "description": self.description, "keywords": self.keywords,
            "canonical": self.canonical, "canonical_abs": canonical_abs,
            "page_nofollow": self.nofollow, "links": list(targets.values()),
            "fields": self.custom_values(),
        }

    def custom_values(self) -> list[dict]:
        """``field, values`` of each rule's field; empty values are left out."""
        def value(found) -> str:
            return found if isinstance(found, str) else collapse("".join(self.raw[found[0]:found[1]]))

        return [{"field": field, "values": [v for v in map(value, found) if v]} for field, found in self.custom.items()]


def parse_page(html: str | None, page_url: str | None, selectors=MAIN_SELECTORS,
               rules: tuple[FieldRule, ...] = ()) -> dict | None:
    if html is None:
        return None
    return PageParser(selectors, rules).feed_all(html).results(page_url)


def pieces(batch: pa.RecordBatch, column: str, size: int = 1 << 20):
    """The rows of a batch in order, in pieces with at most ``size`` bytes of ``column``; a longer value comes alone."""
    start = held = 0
    for i, length in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
        length = length or 0
        if i > start and held + length > size:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += length
    yield batch.slice(start)


def parse_arrow_batches(batches, html_col: str = "html", url_col: str = "url", keep_html: bool = True,
                        selectors=MAIN_SELECTORS, rules: tuple[FieldRule, ...] | None = None):
    """``mapInArrow`` body: append the parsed fields, and with ``rules`` the custom ``fields``, to every page.

    A parsed page takes many times its size in Python objects, so only a piece of a batch is held at once.
    """
    parsed_fields = [(name, arrow_type) for name, arrow_type, _ in PARSED_FIELDS]
    if rules is not None:
        parsed_fields.append(("fields", CUSTOM_FIELDS))
    for batch in (piece for whole in batches for piece in pieces(whole, html_col)):
        htmls = batch.column(html_col).to_pylist()
        urls = batch.column(url_col).to_pylist()
        parsed = [parse_page(h, u, selectors, rules or ()) for h, u in zip(htmls, urls)]
        arrays = [batch.column(i) for i in range(batch.num_columns)]
        names = list(batch.schema.names)
        if not keep_html:
            idx = names.index(html_col)
            del arrays[idx]
            del names[idx]
        for name, arrow_type in parsed_fields:
            arrays.append(pa.array([p[name] if p is not None else None for p in parsed], type=arrow_type))
            names.append(name)
        yield pa.RecordBatch.from_arrays(arrays, names=names)


# This module runs inside Python workers; ship it with each task by value so
# executors need no installed copy of the package.
def _ship_by_value() -> None:
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
