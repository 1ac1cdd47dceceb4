"""Importance resampling: draw the documents that look most like a target set.

A document's features are its runs of one to three words, hashed to buckets by
CRC-32.  How much more often the target texts use a bucket than all documents
do gives the bucket's gain; a document's weight is the sum of its features'
gains, and Gumbel noise turns the highest scores into a random draw by weight.

No feature is cut out and hashed on its own.  One scan keeps the running CRC at
every word; the CRC of any run of words follows from the two around it, because
the earlier one, moved on by the length of the run, cancels out.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from harvestry.operators.common import global_rank

# In UTF-8 every byte from 0x80 on belongs to a word character, so words can be found in bytes.
WORD_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
                   for b in range(256))
BLOCK_WORDS = 1 << 18  # so many words are measured together


@cache
def shift_tables(power: int) -> np.ndarray:
    """What ``n * 64**power`` zero bytes make of each byte of a CRC, as ``[n, byte's place, byte]``."""
    crc = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    tables = [crc]
    if power == 0:
        one = np.array([crc32(bytes([255 ^ b])) ^ 0xFF000000 for b in range(256)], np.uint32)
        step = lambda c: one[c & 255] ^ (c >> 8)
    else:
        smaller = shift_tables(power - 1)
        step = lambda c: through(smaller[1], through(smaller[63], c))
    while len(tables) < 64:
        tables.append(step(tables[-1]))
    return np.stack(tables)


def through(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


def shifted(crc: np.ndarray, n_bytes: np.ndarray, power: int = 0) -> np.ndarray:
    """The part that ``crc`` has in the CRC of a text going on for ``n_bytes * 64**power`` more bytes."""
    table, row = shift_tables(power).ravel(), (n_bytes & 63) << 10
    out = table.take(row + (crc & 255))
    for place in (1, 2, 3):
        out ^= table.take(row + (crc >> 8 * place & 255) + 256 * place)
    more = np.flatnonzero(n_bytes >> 6)
    if len(more):
        out[more] = shifted(out[more], n_bytes[more] >> 6, power + 1)
    return out


def word_blocks(texts: Iterable[str | None]) -> Iterator[tuple[list[int], list[bytes]]]:
    """All words, with the number of the text each belongs to; a very long text spreads over blocks."""
    owners, words = [], []
    for i, text in enumerate(texts):
        rest = (text or "").encode().translate(WORD_BYTES)
        while rest:
            found = rest.split(None, BLOCK_WORDS)
            rest = found.pop() if len(found) > BLOCK_WORDS else b""
            owners += [i] * len(found)
            words += found
            if len(words) >= BLOCK_WORDS:
                yield owners, words
                owners, words = [], []
    yield owners, words


def features(texts: Iterable[str | None], longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(n, owner, crc)`` of every run of n words, n up to ``longest``: its text's number and the run's CRC-32."""
    crc, end = 0, 0
    # The last words of a block stay for the runs that end in the next one.
    kept = np.zeros((5, 0), np.int64)
    for owners, words in word_blocks(texts):
        before, after = [], []
        for word in words:
            before.append(crc := crc32(b" ", crc))
            after.append(crc := crc32(word, crc))
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = end + np.cumsum(sizes + 1)
        block = np.array([owners, before, after, ends - sizes, ends], np.int64)
        owner, before, after, starts, ends = known = np.concatenate([kept, block], 1)
        for n in range(1, longest + 1):
            last = np.arange(max(kept.shape[1], n - 1), len(owner))
            last = last[owner[last] == owner[last - n + 1]]
            first = last - n + 1
            yield n, owner[last], after[last] ^ shifted(before[first], ends[last] - starts[first])
        kept = known[:, max(0, len(owner) - longest + 1):]
        end = ends[-1] if len(ends) else end


def count_buckets(df: DataFrame, column: str = "text", longest: int = 3, buckets: int = 10_000) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, crc in features(map(pa.StringScalar.as_py, batch.column(0)), longest):
                total += np.bincount(crc % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    # At most one row per bucket reaches the driver.
    for r in df.select(column).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[r[0]] = r[1]
    return counts


def learn_gains(docs: DataFrame, target: DataFrame, longest: int = 3, buckets: int = 10_000) -> np.ndarray:
    """Each bucket's gain: 1,000 times the log of its share in the target over its share in ``docs``, rounded down.

    Every count is raised by one, so buckets that one side lacks, and tables
    without texts, have a gain too.
    """
    all_docs, wanted = (count_buckets(df, longest=longest, buckets=buckets).tolist() for df in (docs, target))
    n_docs, n_wanted = float(sum(all_docs) + buckets), float(sum(wanted) + buckets)
    return np.array([math.floor(1000 * math.log((t + 1) * n_docs / ((s + 1) * n_wanted)))
                     for s, t in zip(all_docs, wanted)], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int = 3) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every document; a null text has no words and weighs nothing."""
    out = StructType(docs.select("doc_id").schema.fields
                     + _parse_datatype_string("n_words long, n_features long, weight long").fields)
    fields = to_arrow_schema(out)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            n_words, n_features, weight = np.zeros((3, rows), np.int64)
            for n, owner, crc in features(map(pa.StringScalar.as_py, batch.column(1)), longest):
                found = np.bincount(owner, minlength=rows)
                n_features += found
                n_words += found if n == 1 else 0
                # Sums of whole numbers below 2**53, so the doubles are exact.
                weight += np.bincount(owner, gains[crc % len(gains)], rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (n_words, n_features, weight))],
                                             schema=fields)

    return docs.select("doc_id", "text").mapInArrow(run, out)


def resample(docs: DataFrame, gains: np.ndarray, percent: int = 5, seed: int = 42, min_words: int = 20,
             longest: int = 3) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, by weight and without replacement.

    Returns every document: ``doc_id, n_features, weight, score, rank``, where
    ``rank`` counts from 1 for the drawn ones and is null for the others.  The
    score is the weight plus Gumbel noise from a hash of the seed and the id, so
    a draw can be repeated.  Ties go to the smaller id; a null id comes last
    among equals.  Repeated rows are drawn one by one.
    """
    label = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    noise = (F.conv(F.substring(F.sha2(label, 256), 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    scored = (weigh(docs, gains, longest).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(noise))))
              .withColumn("short", F.col("n_words") < min_words))
    ranked = global_rank(scored, [F.col("short"), F.col("score").desc(), F.col("doc_id").asc_nulls_last()])
    drawn = percent * ranked.where("NOT short").count() // 100
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
