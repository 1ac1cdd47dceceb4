"""Find windows of a fixed length that occur more than once, across all documents."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestry.llm.common import map_texts
from harvestry.llm.window_runs import window_runs
from harvestry.session import staged

RUN = "array<struct<start: int, windows: int, key: long, content: long>>"


def marked_runs(docs: DataFrame, values_of: Callable[[str | None], np.ndarray], window: int, gram: int,
                keep_first: bool) -> DataFrame:
    """Runs of windows that may repeat: ``doc_id, start, windows, key, repeated, compare``.

    Equal windows lie in runs with equal keys, so runs with a key of their own
    are done.  Runs with equal content repeat as a whole: all of them, or all
    but the earliest with ``keep_first``.  Where one key has several contents
    the runs may still share some windows; the earliest run of each content is
    marked ``compare``.  With ``keep_first``, rows that repeat a ``doc_id`` with
    its text are one document, and their runs at one place are equally early.

    Rows of one key are streamed in order and never held together in memory.
    """

    def make():
        def of_text(text):
            runs = window_runs(values_of(text), window, gram)
            return ([{"start": s, "windows": n, "key": k, "content": c} for s, n, k, c in zip(
                runs.starts.tolist(), runs.counts.tolist(),
                runs.keys.view(np.int64).tolist(), runs.contents.view(np.int64).tolist())],)

        return of_text

    runs = map_texts(docs, make, f"runs {RUN}").select("doc_id", F.inline("runs"))
    of_key = Window.partitionBy("key")
    in_order = Window.partitionBy("key", "content").orderBy("doc_id", "start")
    ranked = (runs.withColumn("rank", F.row_number().over(in_order))
              .withColumn("place", F.dense_rank().over(in_order))
              .withColumn("last", F.max("rank").over(Window.partitionBy("key", "content")))
              .withColumn("rows", F.count("*").over(of_key)).where("rows > 1"))
    repeated = F.col("place") > 1 if keep_first else F.col("last") > 1
    mixed = F.col("rows") > F.col("last")
    return staged(ranked.select("doc_id", "start", "windows", "key", repeated.alias("repeated"),
                                ((F.col("rank") == 1) & mixed).alias("compare")), "marked-runs")


def with_spans(docs: DataFrame, spans: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Join each document with the list of its ``start, windows``: the ``keep`` columns, ``found`` of text and spans."""
    lists = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    texts = docs.select(*keep, F.col("text").alias("_text"))
    return texts.join(lists, "doc_id", "left").select(
        *keep, F.struct(F.col("_text").alias("text"), "spans").alias("found"))


def covered(n: int, spans: list[dict] | None, window: int) -> np.ndarray:
    """Which of ``n`` positions some listed window covers.

    Windows may lie beyond the end where documents with one id differ; what lies
    beyond covers nothing.
    """
    edges = np.zeros(n + 1, np.int64)
    if spans:
        starts = np.array([s["start"] for s in spans])
        ends = starts + np.array([s["windows"] for s in spans]) + window - 1
        np.add.at(edges, np.minimum(starts, n), 1)
        np.add.at(edges, np.minimum(ends, n), -1)
    return np.cumsum(edges[:n]) > 0
