"""Main text of web pages by minimum-cut labelling.

Each text block of a page is a node.  What its markup and text say about it
becomes the capacity to the content or to the boilerplate terminal; blocks next
to each other, and blocks of one parent element, are tied together.  The
minimum cut gives the labelling that breaks the least of all this.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from dataclasses import dataclass
from html import unescape

from pyspark.sql import DataFrame

from harvestry.llm.common import map_texts

# Comments, then tags; quotes count only after "=".
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>"
    r"|<[!?/][^>]*+>", re.S | re.I)
# Elements without text of the page, and their end tags.  Without one, only a few run to the end of the page.
UNSEEN = {tag: re.compile(rf"</{tag}\s*+>", re.I) for tag in (
    "script style noscript template svg math iframe object canvas audio video textarea select button title".split())}
RUN_ON = frozenset(["script", "style", "textarea"])
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split())
EMPTY = frozenset(["hr"])
CONTENT_TAGS = frozenset(["article", "main"])
BOILERPLATE_TAGS = frozenset(["nav", "footer", "aside", "form", "menu", "dialog"])
ATTRIBUTE = re.compile(r"""([^\s=/"'>]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]++)))?+""")
NAMING = ("class", "id", "role", "itemprop")
NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts adsense sponsor sponsored promo promotion banner sidebar aside "
    "nav navbar navigation menu breadcrumb breadcrumbs footer cookie cookies consent gdpr notice notification alert "
    "popup modal overlay comment comments reply replies respond disqus discussion share sharing social related "
    "recommended recommendations newsletter subscribe subscription signup login search pagination pager widget "
    "copyright disclaimer toolbar skip complementary contentinfo".split())
CONTENT_NAMES = frozenset("article articlebody content maincontent main post entry story text body".split())
COMMENT_NAMES = frozenset("comment comments reply replies respond disqus".split())
# What follows these in a name says what an element has or is about, not what it is.
ABOUT = re.compile(r"(?:^|[-_])(?:has|with|no|is|tag|category|topic)[-_].*")

SURE = 20.0  # half of it outweighs every tie of a block
PARTLY = -SURE / 2 + 0.5  # for parts of names such as site-sidebar; weak where a page has no other content


@dataclass
class Block:
    """A run of text between block-level tags."""

    text: str
    parent: int
    evidence: float  # above zero speaks for content
    link_share: float
    heading: bool


def region(tag: str, attributes: str, outer: float) -> float:
    """Evidence that an element gives all text inside it, from its tag, its names and what it lies in.

    Names alone can mislead, as a page with a sidebar may be named after it: an
    article within such an element is judged afresh.
    """
    values = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)} if attributes else {}
    if ("hidden" in values or values.get("aria-hidden", "").lower() == "true"
            or NOT_SHOWN.search(values.get("style", ""))):
        return -SURE
    names = {ABOUT.sub("", n.lower()) for key in NAMING for n in values.get(key, "").split()}
    words = {w for n in names for w in re.split(r"[^a-z]+", n)}
    if tag in BOILERPLATE_TAGS and tag != "form":
        return -SURE
    # A reader's comment may be an article too; apart from that, the tag outweighs the names of an
    # article, and a whole name outweighs parts of others, as in id="content" class="content-sidebar".
    telling = COMMENT_NAMES if tag in CONTENT_TAGS else BOILERPLATE_NAMES
    told = words & telling and (names & telling or tag in CONTENT_TAGS or not names & CONTENT_NAMES)
    if tag == "form" or told and tag not in ("body", "html", "main"):
        return min(outer, -SURE / 2 if tag == "form" or names & telling else PARTLY)
    if tag == "header" or "header" in words or "masthead" in words:
        return outer if outer > 0 else min(outer, -SURE / 2)  # the header of an article holds its title
    if outer > -SURE and (tag in CONTENT_TAGS or "articlebody" in words):
        return 4.0
    return max(outer, 1.0) if outer >= 0 and words & CONTENT_NAMES else outer


def blocks_of(html: str) -> list[Block]:
    """Cut a page into text blocks, with character references decoded and white space collapsed."""
    found: list[Block] = []
    stack = [("", 0, 0.0)]  # tag, element number, evidence of its region
    open_tags: Counter[str] = Counter()
    parts: list[str] = []
    links, n_elements, heading = 0, 0, False
    in_link = False

    def close_block():
        nonlocal links, parts
        text = " ".join(unescape("".join(parts)).split()) if parts else ""
        if text:
            share = min(1.0, links / len(text))
            _, parent, outer = stack[-1]
            found.append(Block(text, parent, outer, share, heading))
        parts, links = [], 0

    def close(tag: str):
        if open_tags[tag]:
            while True:
                top = stack.pop()[0]
                open_tags[top] -= 1
                if top == tag:
                    break

    # No tag begins after the last ">", so a page full of unclosed ones is not searched again for each.
    at, endless, last = 0, set(), html.rfind(">") + 1
    while m := MARKUP.search(html, at, last):
        if m.start() > at:
            parts.append(html[at:m.start()])
            links += in_link * (m.start() - at)
        at = m.end()
        tag = m[2] and m[2].lower()
        if not tag:
            continue
        if tag in UNSEEN:
            if m[1] or tag in endless or tag in ("svg", "math") and m[3].endswith("/"):
                continue
            if end := UNSEEN[tag].search(html, at):
                at = end.end()
            elif tag in RUN_ON:
                at = len(html)
            else:
                endless.add(tag)
        elif tag == "br":
            parts.append(" ")
        elif tag == "a":
            in_link = not m[1]
        elif tag in BLOCKS:
            close_block()
            in_link = False
            if m[1]:
                close(tag)
            elif tag not in EMPTY:
                if stack[-1][0] == "p" or stack[-1][0] == tag == "li":
                    close(stack[-1][0])
                n_elements += 1
                stack.append((tag, n_elements, region(tag, m[3], stack[-1][2])))
                open_tags[tag] += 1
            heading = not m[1] and tag in ("h1", "h2", "h3")
    parts.append(html[at:].split("<!--")[0])
    close_block()
    return found


def evidence(block: Block) -> float:
    """What the region, the length, the sentences and the links of a block say together."""
    n = len(block.text)
    own = min(n, 300) / 100 - 0.4 + 0.5 * block.heading + 0.5 * (block.text[-1] in ".!?:\"”»")
    return block.evidence + own - 4 * block.link_share


def minimum_cut(evidences: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Label each node true (content side) so that broken evidence and ties cost least.

    Flow is pushed along shortest paths until none is left; the nodes that the
    content terminal still reaches are content.
    """
    left = list(evidences)  # what remains to the content (above zero) or boilerplate terminal
    near: list[dict[int, float]] = [{} for _ in left]
    for a, b, capacity in ties:
        near[a][b] = near[a].get(b, 0.0) + capacity
        near[b][a] = near[b].get(a, 0.0) + capacity
    reached = [False] * len(left)
    for source in range(len(left)):
        while left[source] > 1e-9:
            before, queue, end = {source: source}, deque([source]), -1
            while queue and end < 0:
                a = queue.popleft()
                for b, capacity in near[a].items():
                    if capacity > 1e-9 and b not in before and not reached[b]:
                        before[b] = a
                        if left[b] < -1e-9:
                            end = b
                            break
                        queue.append(b)
            if end < 0:  # nothing more flows from here, now or later
                for a in before:
                    reached[a] = True
                break
            path, b = [], end
            while b != source:
                path.append((before[b], b))
                b = before[b]
            flow = min(left[source], -left[end], *(near[a][b] for a, b in path))
            left[source] -= flow
            left[end] += flow
            for a, b in path:
                near[a][b] -= flow
                near[b][a] += flow
    return reached


def main_text(html: str | None) -> str:
    """The article of a page: its content blocks in page order, with an empty line between them."""
    blocks = blocks_of(html or "")
    ties, last_of = [], {}
    for i, block in enumerate(blocks):
        if i:
            ties.append((i - 1, i, 0.5))
        if block.parent in last_of:
            ties.append((last_of[block.parent], i, 1.0))
        last_of[block.parent] = i
    labels = minimum_cut([evidence(b) for b in blocks], ties)
    if not any(labels):
        # A wrapper around the whole page may be named after a part of it, so such names now count little.
        for block in blocks:
            block.evidence = -1.0 if block.evidence == PARTLY else block.evidence
        labels = minimum_cut([evidence(b) for b in blocks], ties)
    return "\n\n".join(b.text for b, content in zip(blocks, labels) if content)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page.

    The text is empty when a page has no content, or no html.  Repeated rows
    stay repeated; other columns are dropped.
    """

    def of_html(html):
        text = main_text(html)
        return text, len(text)

    return map_texts(pages, lambda: of_html, "text string, n_chars long", column="html", keep=("page_id", "url"))
