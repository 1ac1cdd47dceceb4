"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string


def map_texts(df: DataFrame, make: Callable[[], Callable[[str | None], tuple]], schema: str,
              column: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One output row per input row: the ``keep`` columns, then what the text function returns.

    ``make`` runs once per task and returns the function, so models and
    encoders are built once.  Texts pass whole, one at a time.
    """
    kept = df.select(*keep, F.col(column).alias("_input"))
    added = _parse_datatype_string(schema)
    out = StructType(kept.schema.fields[:-1] + added.fields)
    fields = to_arrow_schema(out)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_text = make()
        for batch in batches:
            rows = [of_text(text.as_py()) for text in batch.column(len(keep))]
            columns = zip(*rows) if rows else [[]] * (len(fields) - len(keep))
            arrays = [batch.column(i).cast(fields[i].type) for i in range(len(keep))]
            arrays += [pa.array(values, f.type) for values, f in zip(columns, list(fields)[len(keep):])]
            yield pa.RecordBatch.from_arrays(arrays, schema=fields)

    return kept.mapInArrow(run, out)


def model_file(df: DataFrame, path: str):
    """The bytes of a small vocabulary file, sent to each executor once."""
    return df.sparkSession.sparkContext.broadcast(Path(path).read_bytes())


def pair_blocks(df: DataFrame, group: list[str], by: str, block_rows: int) -> DataFrame:
    """Make every two rows of a group meet in a group of bounded size.

    Adds ``i`` and ``j``.  A group of more than ``block_rows`` rows is cut into
    blocks by the hash of ``by``, and each pair of blocks becomes a group of its
    own.  Groups of one row are left out, having nothing to meet.
    """
    sizes = df.groupBy(*group).count().where("count > 1")
    blocks = F.ceil(F.col("count") / block_rows)
    return (df.join(sizes, group)
            .withColumn("own", F.pmod(F.xxhash64(by), blocks))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
            .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))
            .drop("count", "own", "other"))
