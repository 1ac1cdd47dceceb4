"""Remove long byte strings that occurred before, by hashed runs and sorted suffixes.

Runs of text that repeat as a whole are grouped by a hash of their content.
Where runs share only a part, their suffixes are sorted together, from the last
symbol to the first.  Symbols are 25 bytes long, so four rounds order the
suffixes by 100 bytes.  Neighbours that agree on all symbols have a common
prefix of the full length.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.llm.common import map_texts, pair_blocks
from harvestry.llm.repeats import covered, marked_runs, with_spans
from harvestry.llm.window_runs import window_hashes

GRAM_BYTES = 16
ROUNDS = 4


def byte_values(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), np.uint8).astype(np.uint64)


def refine_interleave(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order suffixes by their symbols, and tell which continue the block of the one before.

    ``symbols`` has a row for each suffix.  Rounds go from the last symbol to
    the first, and each is stable.  The second result is true where the common
    prefix with the suffix before has full length.
    """
    order = np.arange(len(symbols))
    for column in symbols.T[::-1]:
        order = order[np.argsort(column[order], kind="stable")]
    ordered = symbols[order]
    same = np.zeros(len(order), bool)
    same[1:] = (ordered[1:] == ordered[:-1]).all(1)
    return order, same


def later_repeats(docs: np.ndarray, starts: np.ndarray, texts: list[bytes], window: int) -> tuple:
    """Windows of the texts that also start earlier: their document and position.

    ``texts[i]`` is the part of document ``docs[i]`` from position ``starts[i]``.
    Texts come in document order, so the first suffix of a block is the earliest.
    """
    size = window // ROUNDS
    first = np.lexsort((starts, docs))
    texts = [texts[i] for i in first]
    counts = np.array([len(t) - window + 1 for t in texts])
    offsets = np.concatenate(([0], np.cumsum([len(t) for t in texts])[:-1]))
    text = np.repeat(np.arange(len(texts)), counts)
    inside = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    grams = window_hashes(np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64), size)
    at = offsets[text] + inside
    doc, position = docs[first][text], starts[first][text] + inside
    order, same = refine_interleave(np.stack([grams[at + size * k] for k in range(ROUNDS)], axis=1))
    # Texts of one document may overlap: an equal window at the same position is no repeat.
    block = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
    earliest = order[block]
    later = (doc[order] != doc[earliest]) | (position[order] != position[earliest])
    return doc[order][later], position[order][later]


def repeated_strings(docs: DataFrame, window: int = 100, block_rows: int = 8192) -> DataFrame:
    """Windows of ``window`` bytes that also start earlier: ``doc_id, start, windows``.

    Earlier means in a document with a smaller ``doc_id``, or before in the same
    one.  Each row stands for ``windows`` consecutive starts.  ``window`` must
    be a multiple of four, 20 or more.
    """
    marked = marked_runs(docs, byte_values, window, GRAM_BYTES, keep_first=True)
    compare = marked.where("compare")
    lists = compare.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "key")).alias("runs"))
    open_texts = docs.select("doc_id", "text").join(lists, "doc_id").select(
        "doc_id", F.struct("text", "runs").alias("found"))

    def cut():
        def of_row(row):
            data = row["text"].encode()
            return ([{"key": r["key"], "start": r["start"],
                      "part": data[r["start"]:r["start"] + r["windows"] + window - 1]} for r in row["runs"]],)

        return of_row

    parts = map_texts(open_texts, cut, "parts array<struct<key: long, start: int, part: binary>>", column="found")
    buckets = max(1, compare.count() * 2 // block_rows)
    shards = pair_blocks(parts.select("doc_id", F.inline("parts")).withColumn(
        "bucket", F.pmod("key", F.lit(buckets))), ["bucket"], "part", block_rows)

    def merge(group: pa.Table) -> pa.Table:
        doc, start = later_repeats(group.column("doc_id").to_numpy(), group.column("start").to_numpy(),
                                   group.column("part").to_pylist(), window)
        return pa.table({"doc_id": doc, "start": start.astype(np.int32)})

    single = shards.groupBy("bucket", "i", "j").applyInArrow(merge, "doc_id long, start int")
    return marked.where("repeated").select("doc_id", "start", "windows").union(
        single.select("doc_id", "start", F.lit(1)))


def remove_repeated_strings(docs: DataFrame, window: int = 100, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Texts without the byte strings that occurred before: the ``keep`` columns, then ``kept_text``.

    A character that lost a part of its bytes goes too.  A null text stays null.
    """

    def make():
        def of_row(row):
            if row["text"] is None:
                return (None,)
            data = np.frombuffer(row["text"].encode(), np.uint8)
            return (data[~covered(len(data), row["spans"], window)].tobytes().decode(errors="ignore"),)

        return of_row

    found = with_spans(docs, repeated_strings(docs, window), keep)
    return map_texts(found, make, "kept_text string", column="found", keep=keep)


def removal_digests(docs: DataFrame, window: int = 100) -> DataFrame:
    """What removing repeated strings leaves of each document.

    Columns: ``doc_id, n_bytes, n_removed, n_spans`` (maximal removed runs) and
    ``kept_sha256`` over the remaining bytes.  A null text counts as empty.  A
    row without ``doc_id`` has no place in the order and keeps its text, and
    rows that repeat a ``doc_id`` with its text count as one document.
    """

    def make():
        def of_row(row):
            data = np.frombuffer((row["text"] or "").encode(), np.uint8)
            gone = covered(len(data), row["spans"], window)
            spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(len(gone) > 0 and gone[0])
            return len(data), int(gone.sum()), spans, hashlib.sha256(data[~gone].tobytes()).hexdigest()

        return of_row

    return map_texts(with_spans(docs, repeated_strings(docs, window)), make,
                     "n_bytes long, n_removed long, n_spans long, kept_sha256 string", column="found")
