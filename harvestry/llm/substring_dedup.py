"""Remove long word sequences that occur more than once, by a compacted De Bruijn graph.

Every window of 35 words is an edge between its first and its last 34 words.
Edges that repeat form paths.  Most paths do not branch, and each is one row
with its source coordinates from the start; only where copies part are single
edges compared.
"""

from __future__ import annotations

import hashlib

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.llm.common import map_texts
from harvestry.llm.repeats import covered, marked_runs, with_spans
from harvestry.llm.window_runs import window_hashes

GRAM_WORDS = 4


def word_values(text: str | None) -> np.ndarray:
    words = (text or "").encode().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def repeated_sequences(docs: DataFrame, window: int = 35) -> DataFrame:
    """Windows of ``window`` words that also start elsewhere: ``doc_id, start, windows``.

    Each row is a repeated path: ``windows`` consecutive edges from word ``start``.
    """
    marked = marked_runs(docs, word_values, window, GRAM_WORDS, keep_first=False)

    def edges():
        def of_row(row):
            hashes = window_hashes(word_values(row["text"]), window).view(np.int64)
            return ([{"start": at, "edge": edge} for r in row["spans"] or []
                     for at, edge in enumerate(hashes[r["start"]:r["start"] + r["windows"]].tolist(), r["start"])],)

        return of_row

    branching = with_spans(docs, marked.where("compare")).where("found.spans IS NOT NULL")
    single = map_texts(branching, edges, "edges array<struct<start: int, edge: long>>", column="found").select(
        "doc_id", F.inline("edges"))
    twice = single.groupBy("edge").count().where("count > 1").select("edge")
    return marked.where("repeated").select("doc_id", "start", "windows").union(
        single.join(twice, "edge").select("doc_id", "start", F.lit(1)))


def removal_digests(docs: DataFrame, window: int = 35) -> DataFrame:
    """What removing repeated word sequences leaves of each document.

    Columns: ``doc_id, n_words, n_removed`` and ``kept_sha256`` over the kept
    words joined by one space.  Words are unchanged runs without ASCII white
    space.  A null text has no words, a row without ``doc_id`` keeps its words,
    and a repeated row is a further copy.
    """

    def make():
        def of_row(row):
            words = (row["text"] or "").encode().split()
            gone = covered(len(words), row["spans"], window)
            kept = [word for word, cut in zip(words, gone.tolist()) if not cut]
            return len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()

        return of_row

    return map_texts(with_spans(docs, repeated_sequences(docs, window)), make,
                     "n_words long, n_removed long, kept_sha256 string", column="found")
