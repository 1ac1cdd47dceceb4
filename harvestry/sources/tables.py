"""Readers for the crawl tables stored as Parquet under one folder.

Each table lives in ``<folder>/<name>.parquet``.  Reads are lazy, so Catalyst
prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession

from harvestry.session import local_path

CRAWL_TABLES = (
    "frontier", "status_updates", "responses", "fetch_log", "metrics",
    "seed_lines", "leases", "notified", "host_ips", "public_suffixes",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table as a DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_stream_table(spark: SparkSession, tables_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a file stream.

    Files arriving in the folder that match ``<name>.parquet`` (or
    ``<name>.parquet/part-*`` when the table is a folder) become micro-batches.
    """
    schema = read_table(spark, tables_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(tables_dir, name)
    if _is_folder(path):
        return reader.parquet(path)
    # A single-file table: watch its folder for files of that name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def _is_folder(path: str) -> bool:
    scheme = re.match(r"^([A-Za-z][A-Za-z0-9+.-]*):", path)
    if scheme and scheme.group(1).lower() != "file":
        return True  # tables on cluster storage are folders of part files
    return os.path.isdir(local_path(path))
