"""Vectors as short codes: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are learned in rounds on an integer grid, so every distance, sum and
tie is exact and results do not depend on how Spark deals the rows.  Nearest
entries are remembered per coarse grid cell: within a cell, an entry whose
least distance exceeds another entry's greatest one can never be nearest, and
only the others are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

GRID_LIMIT = 1 << 27    # grid coordinates end here, which keeps every distance within 64 bits
CACHED_CELLS = 1 << 16  # beyond so many cells per part, what is known about them is forgotten


class NearestEntries:
    """Exact nearest entries of one codebook, with what is known about each grid cell."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.width = max(1, int(np.ptp(entries, axis=0).mean()) // 8)
        self.forget()

    def forget(self) -> None:
        self.cells: dict[bytes, int] = {}
        self.possible = np.zeros((0, len(self.entries)), bool)

    def possible_entries(self, points: np.ndarray) -> np.ndarray:
        """For each point, which entries can be nearest to some point of its cell."""
        size = self.entries.shape[1]
        corners = np.ascontiguousarray(points // self.width, "<i4")
        keys = corners.view(f"V{4 * size}").ravel().tolist()
        places = list(map(self.cells.get, keys))
        if None in places:
            if len(self.cells) > CACHED_CELLS:
                self.forget()
            new = [k for k in dict.fromkeys(keys) if k not in self.cells]
            low = np.frombuffer(b"".join(new), "<i4").reshape(-1, 1, size).astype(np.int64) * self.width
            below, above = low - self.entries, self.entries - (low + self.width - 1)
            least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(2)
            greatest = (np.minimum(below, above) ** 2).sum(2)
            self.cells.update(zip(new, range(len(self.cells), len(self.cells) + len(new))))
            self.possible = np.concatenate([self.possible, least <= greatest.min(1, keepdims=True)])
            places = list(map(self.cells.get, keys))
        return self.possible.take(places, 0)

    def find(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each point's nearest entry, the lowest on ties, and the squared distance."""
        row, entry = np.divmod(np.flatnonzero(self.possible_entries(points)), len(self.entries))
        apart = points.take(row, 0) - self.entries.take(entry, 0)
        distance = np.einsum("ij,ij->i", apart, apart)
        least = np.minimum.reduceat(distance, np.searchsorted(row, np.arange(len(points))))
        ties = np.flatnonzero(distance == least.take(row))[::-1]
        nearest = np.empty(len(points), np.int64)
        nearest[row[ties]] = entry[ties]  # in descending order, so the lowest entry stays
        return nearest, least


def on_grid(vectors: pa.Array, parts: int, scale: int) -> np.ndarray:
    """Grid coordinates as (vector, part, position); every vector has the same length."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    grid = np.clip(np.floor(values * scale), -GRID_LIMIT, GRID_LIMIT).astype(np.int64)
    return grid.reshape(len(vectors), parts, -1)


def complete_vectors(df: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vector is not null or empty and holds finite numbers only."""
    finite = F.forall(column, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return df.where(F.col(column).isNotNull() & (F.size(column) > 0) & finite)


def learn_codebooks(df: DataFrame, id_column: str = "vec_id", column: str = "embedding", parts: int = 16,
                    entries: int = 64, rounds: int = 2, scale: int = 256) -> np.ndarray:
    """Codebooks as integers of shape (part, entry, position), learned from all complete vectors.

    They start as the vectors with the smallest ids.  Each round moves every
    entry to the mean, rounded down, of the parts nearest to it; entries without
    parts stay.  With fewer vectors there are fewer entries, and without any the
    result is empty.  A repeated id gives equal entries, of which the first
    serves.  The vector with the smallest id gives the length, which must be a
    multiple of ``parts``; vectors of another length are not learned from.
    """
    usable = complete_vectors(df, column).select(F.col(id_column).alias("id"), F.col(column).alias("vector"))
    first = usable.where("id IS NOT NULL").orderBy("id", "vector")
    head = first.limit(1).collect()
    if not head:
        return np.zeros((parts, 0, 1), np.int64)
    usable, first = (d.where(F.size("vector") == len(head[0].vector)) for d in (usable, first))
    start = pa.array([r.vector for r in first.limit(entries).collect()])
    books = on_grid(start, parts, scale).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        totals = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        # One row per coordinate of the codebooks, however many vectors there are.
        for r in part_totals(usable.select("vector"), books, scale).groupBy("place").agg(F.sum("total")).collect():
            totals.flat[r[0]] = r[1]
        used = totals[..., -1:] > 0
        books = np.where(used, totals[..., :-1] // np.maximum(totals[..., -1:], 1), books)
    return books


def part_totals(vectors: DataFrame, books: np.ndarray, scale: int) -> DataFrame:
    """``place, total`` of each task: the sum, position by position, and count of the parts nearest to each entry."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders = [NearestEntries(book) for book in books]
        totals = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                points = on_grid(batch.column(0), len(books), scale)
                for part, finder in enumerate(finders):
                    nearest, _ = finder.find(points[:, part])
                    np.add.at(totals[part, :, :-1], nearest, points[:, part])
                    totals[part, :, -1] += np.bincount(nearest, minlength=books.shape[1])
        place = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(totals.flat[place])], names=["place", "total"])

    return vectors.mapInArrow(run, "place long, total long")


def encode_vectors(df: DataFrame, books: np.ndarray, column: str = "embedding", scale: int = 256,
                   keep: tuple[str, ...] = ("vec_id",)) -> DataFrame:
    """The ``keep`` columns of every complete vector, its ``code`` and the ``error`` of the code.

    ``code`` holds one byte per part, the number of the nearest entry; ``error``
    is the sum of the squared distances on the grid.  Rows without a complete
    vector are left out.  Vectors of another length than the codebooks have no
    code and a null error.
    """
    length = books.shape[0] * books.shape[2] if books.shape[1] else 0
    vectors = complete_vectors(df, column).select(
        *keep, F.when(F.size(column) == length, F.col(column)).alias("_vector"))
    out = StructType(vectors.schema.fields[:-1] + _parse_datatype_string("code binary, error long").fields)
    fields = to_arrow_schema(out)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders = [NearestEntries(book) for book in books] if length else []
        for batch in batches:
            given = batch.column(len(keep))
            rows = np.flatnonzero(given.is_valid().to_numpy(zero_copy_only=False))
            codes, errors = [None] * len(given), [None] * len(given)
            if len(rows):
                points = on_grid(given.drop_null(), len(books), scale)
                found = [finder.find(points[:, part]) for part, finder in enumerate(finders)]
                numbers = np.stack([nearest for nearest, _ in found], 1).astype(np.uint8)
                for row, code, error in zip(rows, numbers, sum(d for _, d in found).tolist()):
                    codes[row], errors[row] = code.tobytes(), error
            arrays = [batch.column(i).cast(fields[i].type) for i in range(len(keep))]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(codes, pa.binary()), pa.array(errors, pa.int64())],
                                             schema=fields)

    return vectors.mapInArrow(run, out)


def decode_vectors(df: DataFrame, books: np.ndarray, scale: int = 256) -> DataFrame:
    """Add ``vector``, the approximate vector that each ``code`` stands for; a null code gives null."""
    middle = (books + 0.5) / scale  # floor moved every coordinate to the lower end of its grid step

    @F.pandas_udf("array<double>")
    def of_codes(codes):
        numbers = np.arange(len(middle))
        return codes.map(lambda code: None if code is None else middle[numbers, list(code)].ravel())

    return df.withColumn("vector", of_codes("code"))


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
