"""Find benchmark items that leaked into documents, with native expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5

# One vote per shingle, repeats included: a bit is set when more than half of the hashes have it.
SIMHASH = """aggregate(sequence(0, 63), 0L, (bits, b) -> bits | if(
    2 * aggregate(grams, 0, (n, g) -> n + cast(shiftright(g, b) & 1L AS int)) > size(grams), shiftleft(1L, b), 0L))"""

# Weighted Jaccard similarity; the weight of a shingle is how often it occurs.
SIMILARITY = """aggregate(array_distinct(item_grams), 0, (n, g) -> n + least(
    size(filter(grams, x -> x = g)), size(filter(item_grams, x -> x = g))))"""


def shingles(text: Column) -> Column:
    """Hashes of the five-word shingles in text order; words are runs of letters and digits.

    Case and punctuation do not count.  Texts of fewer than five words, and
    null texts, give an empty array.
    """
    split = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")

    def of_words(words: Column) -> Column:
        last = F.size(words) - SHINGLE_WORDS
        return F.when(last >= 0, F.transform(
            F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE_WORDS)])
        )).otherwise(F.array().cast("array<bigint>"))

    # The outer transform binds the words once, so that no shingle splits the text again.
    return F.flatten(F.transform(F.array(split), of_words))


def hamming_blocks(fp: Column, radius: int) -> Column:
    """The fingerprint cut into ``radius + 1`` numbered blocks.

    Two fingerprints that differ in at most ``radius`` bits agree on a whole block.
    """
    cuts = [64 * i // (radius + 1) for i in range(radius + 2)]
    return F.array(*[F.shiftrightunsigned(fp, a).bitwiseAND(F.lit((1 << (b - a)) - 1))
                     for a, b in zip(cuts, cuts[1:])])


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_similarity: float = 0.8, radius: int = 19,
               broadcast_shingles: int = 1_000_000) -> DataFrame:
    """Benchmark items that a document holds: ``doc_id, item_id, first_word, similarity``.

    A leak is a window of the item's length whose weighted five-word shingles
    are at least ``min_similarity`` alike.  Such a window shares a shingle with
    the item, so windows are laid where a document shingle meets an item
    shingle, aligned with it; everything else has similarity zero.  Windows
    and items of one length are compared by SimHash: the blocks find every pair
    within ``radius`` bits, and the exact similarity decides.  One row per
    document and item, with its best similarity and the first window that passed.

    Null texts and items under five words never match.  Repeated rows give one
    result.  Other columns are ignored.
    """
    items = (benchmark.select("item_id", shingles(F.col("text")).alias("item_grams")).distinct()
             .withColumn("n", F.size("item_grams")).where("n > 0"))
    seeds = items.select(F.posexplode("item_grams").alias("at", "gram"), "n").distinct()
    if seeds.count() <= broadcast_shingles:
        seeds = F.broadcast(seeds)
    found = docs.select("doc_id", F.posexplode(shingles(F.col("text"))).alias("pos", "gram"))
    windows = found.join(seeds, "gram").select(
        "doc_id", F.greatest(F.col("pos") - F.col("at"), F.lit(0)).alias("start"), "n").distinct()
    laid = (docs.select("doc_id", "text").join(windows.groupBy("doc_id").agg(
                F.collect_set(F.struct("start", "n")).alias("windows")), "doc_id")
            .select("doc_id", shingles(F.col("text")).alias("all"), "windows")
            .select("doc_id", "all", F.explode("windows").alias("w"))
            .select("doc_id", "w.start", "w.n", F.slice("all", F.col("w.start") + 1, F.col("w.n")).alias("grams")))
    prints = laid.withColumn("fp", F.expr(SIMHASH))
    blocked = prints.select("*", F.posexplode(hamming_blocks(F.col("fp"), radius)).alias("block", "bits"))
    item_prints = items.withColumn("grams", F.col("item_grams")).withColumn("item_fp", F.expr(SIMHASH)).drop("grams")
    item_blocks = item_prints.select("*", F.posexplode(hamming_blocks(F.col("item_fp"), radius)).alias("block", "bits"))
    shared = F.expr(SIMILARITY)
    near = (blocked.join(item_blocks, ["n", "block", "bits"])
            .where(F.bit_count(F.col("fp").bitwiseXOR(F.col("item_fp"))) <= radius)
            .select("doc_id", "item_id", "start",
                    (shared / (F.size("grams") + F.size("item_grams") - shared)).alias("similarity")))
    return near.where(F.col("similarity") >= min_similarity).groupBy("doc_id", "item_id").agg(
        F.min("start").cast("long").alias("first_word"), F.max("similarity").alias("similarity"))
