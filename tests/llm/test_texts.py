"""Per-text operators against the libraries and plain readings."""

from __future__ import annotations

import hashlib
import os
import random
import time
from collections import Counter
from functools import cache

import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from harvestry.llm import byte_bpe, language, quality_classifier, quality_rules, token_counts
from harvestry.llm.html_content import extract_main_text, main_text, minimum_cut

JSON = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@cache
def counter() -> token_counts.PieceCounter:
    with open(JSON, "rb") as f:
        return token_counts.PieceCounter(f.read())


def test_token_counts_match_the_library(docs, rows):
    library = Tokenizer.from_file(JSON)
    got = {r.doc_id: r for r in token_counts.count_tokens(docs, JSON, budget=50).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (
            len((text or "").encode()), len(ids), len(ids) > 50)
        fitting = (text or "")[:got[i].fitting_chars]
        assert len(library.encode(fitting, add_special_tokens=False).ids) <= 50


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(["a", "the ", "\n", " ", "  ", "é", "中文", "՘", "😀", "1", "'s", "!"]), max_size=12))
def test_every_prefix_count_is_exact(parts):
    text = "".join(parts)
    counts = token_counts.PrefixCounts(counter(), text)
    for n in range(len(text) + 1):
        assert counts.at(n) == len(counter().tokenizer.encode(text[:n], add_special_tokens=False).ids)


def test_encoding_matches_the_library_and_decodes_to_the_text(docs, rows):
    with open(RANKS, "rb") as f:
        library: tiktoken.Encoding = byte_bpe.load_ranks(f.read())
    ids = byte_bpe.encode_texts(docs, RANKS, part_chars=100)
    decoded = {r.doc_id: bytes(r.bytes) for r in byte_bpe.decode_ids(ids, RANKS).collect()}
    digests = {r.doc_id: r for r in byte_bpe.round_trip_digests(docs, RANKS).collect()}
    found = {r.doc_id: r.ids for r in ids.collect()}
    for i, text in rows:
        expected = library.encode_ordinary(text or "")
        assert found[i] == expected and decoded[i] == (text or "").encode()
        assert digests[i].n_tokens == len(expected)
        assert digests[i].ids_sha256 == hashlib.sha256(" ".join(map(str, expected)).encode()).hexdigest()
        assert digests[i].decoded_sha256 == hashlib.sha256(decoded[i]).hexdigest()


def test_quality_measures_match_a_direct_count(docs, rows):
    got = {r.doc_id: r for r in quality_rules.apply_rules(docs, quality_rules.order_rules(docs)).collect()}
    for i, text in rows:
        words = [w for w in "".join(" " if c in " \t\n\v\f\r" else c for c in text or "").split(" ") if w]
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\v\f\r")]
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(repeated))
        assert got[i].base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (got[i].kept and got[i].base_failed)


def test_documents_stay_without_labels(spark, docs, rows):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    judged = quality_classifier.classify(docs, *quality_classifier.learn_weights(docs, labels)).collect()
    assert len(judged) == len(rows) and all(r.kept for r in judged)


def test_language_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("lang IS NOT NULL")
    found = language.identify_language(docs.where("doc_id % 4 = 0"),
                                       language.learn_dictionaries(docs.where("doc_id % 4 != 0")))
    rows = found.join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows) and all(0 <= r.score <= 1 for r in rows)


def test_language_without_letters_or_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "abc")], "doc_id long, text string")
    for dictionaries, last in (({"en": b"abc abc"}, "en"), ({}, "und")):
        got = language.identify_language(docs, dictionaries).orderBy("doc_id").collect()
        assert [r.lang_pred for r in got] == ["und", "und", "und", last]


def test_language_of_a_very_long_text(spark):
    rng = random.Random(5)
    words = {lang: ["".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(2000)]
             for lang, letters in (("aa", "aeiorstnl"), ("bb", "aeioukmpd"))}
    text = lambda lang, n: " ".join(rng.choices(words[lang], k=n))
    dictionaries = {lang: text(lang, 15_000).encode() for lang in words}
    docs = spark.createDataFrame([(1, text("aa", 2_000)), (2, text("aa", 1_500_000))], "doc_id long, text string")
    got = language.identify_language(docs, dictionaries).collect()
    assert [(r.lang_pred, r.accepted) for r in got] == [("aa", True)] * 2


PAGE = """<html><head><title>No</title></head><body class="has-sidebar"><header>Site name</header>
<nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies to serve you better every day.</div>
<article><header><h1>A  title</h1></header><p>First &amp; long enough
paragraph.<br>Same block.</p><p>Short.</p><div class="ad">Buy this great product today, you need it.</div>
<script>var t = "</p>";</script><p>Last one, <b>bo</b>ld.</article>
<section id="comments"><p>I liked this article very much, thank you for it.</p></section><footer>Foot</footer>"""


def test_main_text_of_a_page(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    got = {r.page_id: r for r in extract_main_text(pages).collect()}
    assert got[1].text == ("A title\n\nFirst & long enough paragraph. Same block.\n\nShort.\n\nLast one, bold.")
    assert got[1].n_chars == len(got[1].text) and got[2].text == got[3].text == ""


def test_elements_without_end_tag_keep_the_page():
    text = "A sentence that is long enough to be the text of a page."
    for before in ("<head><title>No</title><meta charset=utf-8><body>", "<head><script>'<p>'</script>", "<svg width=1 />",
                   '<svg viewBox="0 0 1 1"/>', "<math/>", "<video src=a>", "<svg><title>No</title></svg>"):
        assert main_text(f"<html>{before}<p>{text}</p><svg></svg>") == text
    assert main_text(f"<p>{text}</p><script>var a = 1;<p>{text}</p>") == text


def test_articles_in_elements_with_misleading_attributes():
    text = "A sentence that is long enough to be the text of a page."
    for wrapper in ('class="site right-sidebar"', 'class="elementor-widget-container"', 'class="flex hidden md:block"'):
        assert main_text(f"<div {wrapper}><article><p>{text}</p></article></div>") == text
    assert main_text(f'<article data-title="The hidden cost"><p>{text}</p></article>') == text
    for wrapper in ("div hidden", 'div style="display: none"', "div aria-hidden=true", "nav", 'div class="sidebar"'):
        inner = f"<p>{text}</p>" if "sidebar" in wrapper else f"<article><p>{text}</p></article>"
        assert main_text(f"<{wrapper}>{inner}</{wrapper.split()[0]}>") == ""


def test_names_do_not_outweigh_an_article():
    text = "A sentence that is long enough to be the text of a page, and then goes on for a while to say a bit more than that."
    for element in ('article class="post category-news tag-advertising"', 'main class="page-with-sidebar"',
                    'div id="content" class="content-sidebar"', 'div class="layout-sidebar-left"', 'main class="sidebar-page"'):
        assert main_text(f"<{element}><p>{text}</p></{element.split()[0]}>") == text
    comments = f'<div id="comments"><article class="comment"><p>{text}</p></article></div>'
    assert main_text(comments) == "" and main_text(f"<article><p>{text} First.</p></article>{comments}") == f"{text} First."


def test_unclosed_tags_take_no_longer_than_their_length():
    start = time.process_time()
    for page in ("<a " * 200_000, "<!-- " + "<a " * 200_000, "<p>x</p>" + "<b a='" * 100_000):
        main_text(page)
    assert time.process_time() - start < 5


def test_broken_markup_gives_text():
    assert main_text("<p>" * 3000 + "A sentence that is long enough.") == "A sentence that is long enough."
    for html in ("<", "<!--", "<script>x", "<a href='", "</p></p>", "&#xD800;"):
        assert isinstance(main_text(html), str)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(-5, 5), min_size=1, max_size=7), st.data())
def test_cut_is_minimal(evidences, data):
    n = len(evidences)
    node = st.integers(0, n - 1)
    ties = [(a, b, c) for a, b, c in data.draw(st.lists(st.tuples(node, node, st.integers(1, 4)), max_size=9)) if a != b]

    def cost(labels):
        return (sum(abs(e) for e, content in zip(evidences, labels) if (e > 0) != content and e)
                + sum(c for a, b, c in ties if labels[a] != labels[b]))

    best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
    assert abs(cost(minimum_cut([float(e) for e in evidences], ties)) - best) < 1e-6
