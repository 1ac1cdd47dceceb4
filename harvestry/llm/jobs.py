"""Training-data jobs: each applies one operator to a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.llm import (byte_bpe, decontaminate, html_content, importance, language, quality_classifier,
                           quality_rules, simhash, substring_dedup, suffix_dedup, token_counts, token_files,
                           vector_codes)
from harvestry.session import run_dir, staged
from harvestry.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def filter_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure every document and judge it by the quality rules."""
    docs = read_table(spark, tables_dir, "documents")
    return quality_rules.apply_rules(docs, quality_rules.order_rules(docs))


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the tokens of every document against a budget of 1,024."""
    docs = read_table(spark, tables_dir, "documents")
    return token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"), budget=1024)


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose four-word SimHash fingerprints differ in at most four bits."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=4, radius=4)


def training_part(docs: DataFrame) -> DataFrame:
    """The documents that language models may learn from: three of four, by a checksum of the id."""
    return docs.where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 != 2)


def predict_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document; a quarter is held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    found = language.identify_language(docs, language.learn_dictionaries(training_part(docs)))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document to token ids, decode them, and return digests of both."""
    docs = read_table(spark, tables_dir, "documents")
    return byte_bpe.round_trip_digests(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


def extract_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return html_content.extract_main_text(read_table(spark, tables_dir, "pages"))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the benchmark items that documents hold."""
    return decontaminate.find_leaks(read_table(spark, tables_dir, "documents"),
                                    read_table(spark, tables_dir, "benchmark"))


def classify_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn from the labelled documents, then judge quality and toxicity of every document."""
    docs = read_table(spark, tables_dir, "documents")
    weights, rates = quality_classifier.learn_weights(docs, read_table(spark, tables_dir, "labels"))
    return quality_classifier.classify(docs, weights, rates)


def remove_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove 100-byte strings that occurred before from every document."""
    return suffix_dedup.removal_digests(read_table(spark, tables_dir, "documents"), window=100)


def remove_repeated_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove 35-word sequences that occur more than once from every document."""
    return substring_dedup.removal_digests(read_table(spark, tables_dir, "documents"), window=35)


def compress_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Give every embedding a code of 16 bytes, with the error of the code and of its label."""
    vectors = read_table(spark, tables_dir, "embeddings")
    books = vector_codes.learn_codebooks(vectors, parts=16, entries=64, rounds=2)
    # Written once, as the sums per label and the rows both need the codes.
    coded = staged(vector_codes.encode_vectors(vectors, books, keep=("vec_id", "label")), "vector-codes")
    labels = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of_label")), "left").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(vector_codes.codebooks_digest(books)).alias("codebooks_sha256"))


def resample_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw the twentieth of all documents that looks most like the benchmark texts."""
    docs = read_table(spark, tables_dir, "documents")
    return importance.resample(docs, importance.learn_gains(docs, read_table(spark, tables_dir, "benchmark")))


def store_token_ids(spark: SparkSession, tables_dir: str, folder: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the token ids of every document to files and return what a reader finds there."""
    docs = read_table(spark, tables_dir, "documents")
    folder = folder or run_dir(spark, "token-ids")
    token_files.write_token_files(docs, tokenizer_file("byte_bpe_50k.json"), folder, end_id)
    return token_files.read_token_ids(docs, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
