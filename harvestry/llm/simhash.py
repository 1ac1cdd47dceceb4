"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints link when they differ in at most ``radius`` bits.  Candidates
come from a grid over per-segment bit counts: each fingerprint becomes the
vector of set bits in its 32 two-bit segments.  The Manhattan distance of two
vectors never exceeds the number of differing bits, so pairs further apart
than the radius in the grid need no look.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestry.llm.common import map_texts, pair_blocks
from harvestry.llm.components import connected_components
from harvestry.session import staged

SEGMENTS = 32
SAME_COUNT = 0.375  # chance that two random two-bit segments have equally many set bits
LOW_BITS = 0x5555555555555555


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of the word shingles, repeats included; 0 for a text without words.

    Only A-Z are lower-cased.  A bit is set when more than half of the 64-bit
    shingle hashes (XXH64, seed 42) have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    size = min(shingle_words, len(words))
    stops = (ends[size - 1:] - 1).tolist()
    starts = [0, *ends[:len(stops) - 1].tolist()]
    digests = b"".join(map(xxhash.xxh64_digest, map(joined.__getitem__, map(slice, starts, stops)), repeat(42)))
    hashes = np.frombuffer(digests, np.uint8).reshape(-1, 8)
    votes = sum(np.unpackbits(hashes[i:i + 65536], axis=1).sum(0, dtype=np.int64)
                for i in range(0, len(hashes), 65536))
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(df: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id, fp``: the fingerprint of each whole text as a signed 64-bit integer."""
    return map_texts(df, lambda: lambda text: (fingerprint(text, shingle_words),), "fp long")


def segment_counts(fp: Column) -> Column:
    """Set bits of each two-bit segment, packed into 64 bits again."""
    low = F.lit(LOW_BITS)
    shifted = F.shiftrightunsigned(fp, 1)
    one = fp.bitwiseXOR(shifted).bitwiseAND(low)
    two = F.shiftleft(fp.bitwiseAND(shifted).bitwiseAND(low), 1)
    return one.bitwiseOR(two)


def band_masks(radius: int, spare: int) -> list[int]:
    """Masks over the segment counts, one of which must agree on any linked pair.

    The segments form ``radius + spare`` bands.  A distance of ``radius`` can
    touch at most ``radius`` bands, so ``spare`` of them have distance zero.
    """
    bands = [0] * (radius + spare)
    for i in range(SEGMENTS):
        bands[i % len(bands)] |= 3 << 2 * i
    masks = [sum(chosen) for chosen in combinations(bands, spare)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def spanning_links(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links within the radius that connect the values as all such links do.

    A group of ``n`` connected values gives ``n - 1`` links, not all its pairs.
    """
    n, found = len(values), []
    rows = max(1, (1 << 20) // max(n, 1))
    near = [np.count_nonzero(np.bitwise_count(values[i:i + rows, None] ^ values) <= radius, axis=1) > 1
            for i in range(0, n, rows)]
    rest = values[np.concatenate(near)] if n else values
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            hit = np.bitwise_count(rest ^ one) <= radius
            if hit.any():
                found += zip(repeat(one), rest[hit])
                reached.extend(rest[hit])
                rest = rest[~hit]
    return found


def link_fingerprints(distinct: DataFrame, radius: int = 4, block_rows: int = 4096) -> DataFrame:
    """Edges ``a, b`` that connect all distinct fingerprints ``fp`` within ``radius`` bits.

    Larger tables get a finer grid, so that a usual cell holds at most
    ``block_rows`` fingerprints.  A fuller cell is cut into blocks, and each
    pair of blocks is compared in a group of its own: nothing is skipped, and
    no task holds more than about two blocks of a cell.
    """
    rows = distinct.count()
    spare = next((s for s in range(1, SEGMENTS - radius)
                  if rows * SAME_COUNT ** (SEGMENTS * s / (radius + s)) <= block_rows or s == 4), 1)
    counts = segment_counts(F.col("fp"))
    cells = distinct.select("fp", F.posexplode(F.array(
        *[counts.bitwiseAND(F.lit(m)) for m in band_masks(radius, spare)])).alias("band", "cell"))
    placed = pair_blocks(cells, ["band", "cell"], "fp", block_rows)

    def link(group: pa.Table) -> pa.Table:
        values = group.column("fp").to_numpy().view(np.uint64)
        edges = np.array(spanning_links(values, radius), np.uint64).reshape(-1, 2).view(np.int64)
        return pa.table({"a": edges[:, 0], "b": edges[:, 1]})

    return placed.groupBy("band", "cell", "i", "j").applyInArrow(link, "a long, b long")


def near_duplicates(df: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """Group documents whose fingerprints link, directly or through others.

    Columns: ``doc_id, fingerprint`` (16 hex digits) and ``component_id``, the
    smallest ``doc_id`` of the group; a document alone has its own.  Texts
    without words, null ones included, share fingerprint zero.  Repeated rows
    stay repeated; other columns are dropped.
    """
    prints = staged(fingerprints(df, shingle_words), "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    found = connected_components(link_fingerprints(distinct.select("fp"), radius))
    rooted = distinct.join(found, distinct.fp == found.node, "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_print = rooted.join(named, "root").select("fp", "component_id")
    return prints.join(of_print, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
