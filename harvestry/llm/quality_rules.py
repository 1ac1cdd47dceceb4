"""Rule-based quality filter: measured facts, then a short-circuit cascade."""

from __future__ import annotations

import re
import time
from collections.abc import Callable
from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.llm.common import map_texts

SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123))
REPEAT_WORDS = 5


@dataclass
class TextFacts:
    """What the rules look at: the encoded text, its words and the base measures."""

    data: bytes
    words: list[bytes]
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


def _count(data: bytes, of: bytes) -> int:
    return len(data) - len(data.translate(None, of))


def repeated_window_words(words: list[bytes], size: int = REPEAT_WORDS) -> int:
    """Words covered by a window of ``size`` words that occurs twice or more."""
    if len(words) <= size:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    n = len(codes) - size + 1
    windows = codes[:n].copy()
    for i in range(1, size):
        windows *= np.uint64(0x9E3779B97F4A7C15)
        windows += codes[i:i + n]
    ordered = np.sort(windows)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(repeated):
        return 0
    starts = np.isin(windows, repeated).astype(np.int64)
    edges = np.zeros(len(codes) + 1, np.int64)
    edges[:n] += starts
    edges[size:size + n] -= starts
    return int(np.count_nonzero(np.cumsum(edges)))


def measure(text: str | None) -> TextFacts:
    data = (text or "").encode()
    words = data.split()  # bytes split at space, tab, line feed, vertical tab, form feed and return
    lines = [line for line in data.split(b"\n") if line.strip()]
    blanks = len(data) - sum(map(len, words))
    return TextFacts(data, words, len(text or "") - blanks, _count(data, SYMBOLS),
                     len(lines) - len(set(lines)), repeated_window_words(words))


def base_failed(facts: TextFacts) -> bool:
    """Too short, or more than a fifth of the words in repeated windows."""
    n = len(facts.words)
    return n < 10 or 100 * facts.n_repeat_words > 20 * n


def many_symbols(facts: TextFacts) -> bool:
    return 10 * facts.n_symbols > len(facts.words)


def shouting(facts: TextFacts) -> bool:
    upper = _count(facts.data, UPPER)
    return 2 * upper > upper + _count(facts.data, LOWER)


def odd_word_length(facts: TextFacts) -> bool:
    return not 2 * len(facts.words) <= facts.word_chars <= 20 * len(facts.words)


def repeated_lines(facts: TextFacts) -> bool:
    return 3 * facts.n_dup_lines > facts.data.count(b"\n") + 1


def few_distinct_words(facts: TextFacts) -> bool:
    return 10 * len(set(facts.words)) < min(len(facts.words), 1000)


def stuttering(facts: TextFacts) -> bool:
    """A third of the words repeat the word before them."""
    return 3 * sum(map(eq, facts.words, facts.words[1:])) > len(facts.words)


def exclamations(facts: TextFacts, marks: re.Pattern = re.compile(rb"[!?]{2}")) -> bool:
    return 10 * len(marks.findall(facts.data)) > len(facts.words)


RULES: tuple[Callable[[TextFacts], bool], ...] = (
    many_symbols, shouting, odd_word_length, repeated_lines, few_distinct_words,
    stuttering, exclamations)


def order_rules(df: DataFrame, rules=RULES, sample_rows: int = 2000) -> list:
    """Order the rules by rejections per second of work, measured on a sample.

    The sample is at most ``sample_rows`` rows; it only decides the order, which
    changes the time a text takes and never its verdict.  Ties keep the given order.
    """

    def make():
        def of_text(text):
            facts, found = measure(text), []
            for rule in rules:
                began = time.perf_counter_ns()
                rejected = rule(facts)
                found.append({"rejected": int(rejected), "ns": time.perf_counter_ns() - began})
            return (found,)

        return of_text

    sample = df.select("doc_id", "text").where(F.pmod(F.xxhash64("doc_id"), F.lit(16)) == 0).limit(sample_rows)
    runs = map_texts(sample, make, "runs array<struct<rejected: long, ns: long>>")
    totals = runs.select(F.posexplode("runs").alias("rule", "run")).groupBy("rule").agg(
        F.sum("run.rejected").alias("rejected"), F.sum("run.ns").alias("ns"))
    rate = {r.rule: r.rejected / max(r.ns, 1) for r in totals.collect()}  # one row for each rule
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -rate.get(i, 0.0))]


def apply_rules(df: DataFrame, rules=RULES) -> DataFrame:
    """Measure each whole text and give the verdict of the cascade.

    Columns: ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept``.  The rules run in order until one
    rejects the text, and not at all after a failed base check.  A null text
    has no words and fails the base check.
    """

    def make():
        def of_text(text):
            facts = measure(text)
            failed = base_failed(facts)
            kept = not failed and not any(rule(facts) for rule in rules)
            return (len(facts.words), facts.word_chars, facts.n_symbols, facts.n_dup_lines,
                    facts.n_repeat_words, failed, kept)

        return of_text

    return map_texts(df, make, "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                               "n_repeat_words long, base_failed boolean, kept boolean")
