"""Clean a folder of documents for training, stage by stage.

Each stage takes the session, the documents that the stage before kept, and the
folder of tables.  ``run`` writes what each stage returns to the shared folder
and reads it again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.llm import byte_bpe, decontaminate, language, simhash, suffix_dedup
from harvestry.llm.jobs import tokenizer_file
from harvestry.sources.tables import read_table
from harvestry.session import staged


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language no dictionary tells clearly; all stay if no document names its language."""
    dictionaries = language.learn_dictionaries(docs)
    if not dictionaries:
        return docs
    packed = docs.select("text", F.struct("*").alias("row"))
    found = language.identify_language(packed, dictionaries, keep=("row",))
    return found.where("accepted").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, and one of the rows that repeat it."""
    others = simhash.near_duplicates(docs, shingle_words=4, radius=4).where("doc_id != component_id")
    first = docs.join(others.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    # Written first, so that their size is known and texts are not shuffled for a few ids.
    repeated = staged(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    once = first.join(repeated, "doc_id", "left_anti").select(*docs.columns)
    return once.union(first.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"]))


def drop_repeated_strings(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut every 100-byte string that occurred before out of the texts."""
    packed = docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("row"))
    cut = suffix_dedup.remove_repeated_strings(packed, window=100, keep=("doc_id", "row"))
    new = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return cut.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = decontaminate.find_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Turn the texts into token ids."""
    return byte_bpe.encode_texts(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("suffix-array dedup", drop_repeated_strings),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), "corpus")
    return docs
