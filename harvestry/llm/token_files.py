"""Token ids of documents in raw files, with constant-time access by document id.

A folder of token files holds one pair of files per shard and a ``manifest``
table with one row per shard:

``<name>.ids``
    the token ids of the shard's documents as little-endian unsigned integers of
    two bytes, or four where the vocabulary needs them, one document after the
    other in ascending id order, and nothing else;
``<name>.index``
    a NumPy archive with a minimal perfect hash of the document ids, and for
    each of its numbers a fingerprint, the document's first id and its length.

The hash maps n keys to the numbers 0 to n-1 and stores no key; the fingerprint
tells a key that is not in the file, but for one in four billion.  Tasks write
files under names of their own, and only the manifest makes them part of the
folder, so a repeated or lost task leaves nothing behind that is read.
"""

from __future__ import annotations

import io
import re
import uuid
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string
from tokenizers import Tokenizer

from harvestry.llm.common import model_file
from harvestry.llm.token_counts import CACHED_PIECES, PieceCounter, byte_alphabet
from harvestry.session import local_path

MANIFEST = "shard int, name string, n_docs long, n_ids long, id_bytes int, last_key long"
LEAST = -(1 << 63)      # the key of documents without an id
LONGEST_WORD = 64       # longer words are not remembered
READ_BYTES = 16 << 20   # read and passed on at once, but for longer documents


class PieceIds(dict):
    """Token ids of each split piece as the files store them, asked from the tokenizer once."""

    def __init__(self, tokenizer: Tokenizer, id_bytes: int):
        self.typecode = {2: "H", 4: "I"}[id_bytes]
        self.tokenize, self.alphabet = tokenizer.model.tokenize, byte_alphabet()
        self.special = {t.content: self.stored([i]) for i, t in tokenizer.get_added_tokens_decoder().items()}
        super().__init__(self.special)

    def stored(self, ids: list[int]) -> bytes:
        return array(self.typecode, ids).tobytes()

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
            self.update(self.special)
        if piece.isascii() and piece[1:].isalpha() and piece[0] == " ":
            written = self.alphabet[0x20] + piece[1:]
        else:
            written = piece.encode().decode("latin-1").translate(self.alphabet)
        ids = self[piece] = self.stored([t.id for t in self.tokenize(written)])
        return ids


class WideBlank(Exception):
    """A space lies next to other white space, so it need not start a piece."""


class StoredIds(dict):
    """Encodes texts to token ids as the files store them.

    A single space between two other characters always starts a new piece, so
    most texts are cut there, and the ids of each word with the space before it
    are remembered.
    """

    def __init__(self, tokenizer: bytes, id_bytes: int):
        super().__init__()
        self.counter = PieceCounter(tokenizer)
        self.of_piece = PieceIds(self.counter.tokenizer, id_bytes).__getitem__

    def encode_pieces(self, text: str) -> bytes:
        return b"".join(map(self.of_piece, self.counter.pieces(text)))

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise WideBlank
        ids = self.of_piece(" " + word) if word.isalpha() else self.encode_pieces(" " + word)
        if len(word) <= LONGEST_WORD:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        first, *others = text.split(" ")
        if first[-1:].isspace():
            return self.encode_pieces(text)
        try:
            return self.encode_pieces(first) + b"".join(map(self.__getitem__, others))
        except WideBlank:
            return self.encode_pieces(text)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers one to one over all 64-bit integers (splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hashed(keys: np.ndarray, copies: np.ndarray, seed: int) -> np.ndarray:
    """Hashes of keys; the copy number tells documents that share an id apart."""
    return mixed(mixed(keys.astype("<i8").view("<u8") + np.uint64(seed)) + copies.astype("<u8"))


class PerfectHash:
    """Numbers 0 to n-1 for n distinct hashes, in about three bits each.

    Every hash takes a bit of the first level; those that fall on one bit
    together leave it unset and go on to the next, smaller level.  A hash's
    number is the count of set bits before its own.
    """

    def __init__(self, bits: np.ndarray, sizes: np.ndarray):
        self.bits, self.sizes = bits, sizes
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])

    @classmethod
    def build(cls, hashes: np.ndarray) -> PerfectHash:
        levels = []
        while len(hashes):
            size = 2 * len(hashes) + 63 & ~63
            place = cls.places(hashes, len(levels), size)
            alone = np.bincount(place, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            hashes = hashes[~alone[place]]
        return cls(np.concatenate(levels or [np.zeros(0, "<u8")]), np.array([64 * len(b) for b in levels], np.int64))

    @staticmethod
    def places(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(hashes + np.uint64(level)) % np.uint64(size)).astype(np.int64)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash; -1, or the number of another one, if it was not there at building."""
        found, left, start = np.full(len(hashes), -1), np.arange(len(hashes)), 0
        for level, size in enumerate(self.sizes.tolist()):
            place = start + self.places(hashes[left], level, size)
            word, bit = self.bits[place >> 6], (place & 63).astype("<u8")
            hit = (word >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(word & (np.uint64(1) << bit) - np.uint64(1))
            found[left[hit]] = (self.before[place >> 6] + below)[hit]
            left, start = left[~hit], start + size
        return found


class ShardIndex:
    """Where each document of one shard lies, by key and copy number."""

    def __init__(self, seed: int, table: PerfectHash, prints: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
        self.seed, self.table, self.prints, self.starts, self.sizes = seed, table, prints, starts, sizes

    @staticmethod
    def fingerprints(hashes: np.ndarray) -> np.ndarray:
        return (mixed(~hashes) >> np.uint64(32)).astype("<u4")

    @classmethod
    def build(cls, keys: np.ndarray, copies: np.ndarray, sizes: np.ndarray) -> ShardIndex:
        """An index of documents stored in the given order, with their numbers of ids."""
        for seed in count():
            hashes = hashed(keys, copies, seed)
            if len(np.unique(hashes)) == len(hashes):
                break
        table = PerfectHash.build(hashes)
        order = np.argsort(table.numbers(hashes))
        return cls(seed, table, cls.fingerprints(hashes)[order], (np.cumsum(sizes) - sizes)[order], sizes[order])

    def dump(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, seed=self.seed, bits=self.table.bits, levels=self.table.sizes, prints=self.prints,
                 starts=self.starts, sizes=self.sizes)
        return out.getvalue()

    @classmethod
    def load(cls, data: bytes) -> ShardIndex:
        a = np.load(io.BytesIO(data))
        return cls(int(a["seed"]), PerfectHash(a["bits"], a["levels"]), a["prints"], a["starts"], a["sizes"])

    def find(self, keys: np.ndarray, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First id and number of ids of each document; -1 and 0 for those that are not here."""
        hashes = hashed(keys, copies, self.seed)
        numbers = self.table.numbers(hashes)
        here = numbers >= 0
        here[here] = self.prints[numbers[here]] == self.fingerprints(hashes[here])
        return np.where(here, self.starts[numbers], -1), np.where(here, self.sizes[numbers], 0)


class CopyNumbers:
    """Numbers the rows of equal keys from 0 as sorted keys stream by."""

    def __init__(self):
        self.key, self.seen = None, 0

    def of(self, keys: np.ndarray) -> np.ndarray:
        first = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1 if keys[0] > LEAST else keys[0] + 1))
        lengths = np.diff(first, append=len(keys))
        copies = np.arange(len(keys)) - np.repeat(first, lengths)
        if self.key == keys[0]:
            copies[:lengths[0]] += self.seen
        self.key, self.seen = keys[-1], int(copies[-1]) + 1
        return copies


def folder_of(path: str) -> tuple[fs.FileSystem | None, str]:
    """The file system and path of a folder; None stands for local and mounted folders."""
    if re.match(r"^[A-Za-z][A-Za-z0-9+.-]*:", path) and not path.startswith("file:"):
        return fs.FileSystem.from_uri(path)
    return None, local_path(path)


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int | None = None) -> DataFrame:
    """Write the token ids of every text to ``folder`` in ascending ``doc_id`` order; return the manifest.

    ``end_id`` is added after each document.  Strings of the tokenizer's special
    tokens are read as its default has it, and none are added.  A null text is
    empty.  A null id counts as the least 64-bit integer.  Documents that share
    an id are all stored, in the order of their texts.
    """
    spark = docs.sparkSession
    data = model_file(docs, tokenizer_path)
    system, root = folder_of(folder)
    ids_needed = max(Tokenizer.from_file(tokenizer_path).get_vocab_size(), (end_id or 0) + 1)
    id_bytes = 2 if ids_needed <= 1 << 16 else 4
    end = b"" if end_id is None else end_id.to_bytes(id_bytes, "little")
    fields = to_arrow_schema(_parse_datatype_string(MANIFEST))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = system or fs.LocalFileSystem()
        files.create_dir(root, recursive=True)
        shard = TaskContext.get().partitionId()
        name = f"{shard:06d}-{uuid.uuid4().hex}"
        encode = StoredIds(data.value, id_bytes).encode
        keys, copies, sizes, copy_numbers = array("q"), array("q"), array("q"), CopyNumbers()
        with files.open_output_stream(f"{root}/{name}.ids", buffer_size=1 << 20) as out:
            for batch in batches:
                if batch.num_rows:
                    new = batch.column(0).to_numpy()
                    keys.frombytes(new.tobytes())
                    copies.frombytes(copy_numbers.of(new).tobytes())
                for text in batch.column(1):
                    ids = encode(text.as_py() or "") + end
                    sizes.append(len(ids) // id_bytes)
                    out.write(ids)
        if keys:
            index = ShardIndex.build(*(np.frombuffer(a, np.int64) for a in (keys, copies, sizes)))
            with files.open_output_stream(f"{root}/{name}.index") as out:
                out.write(index.dump())
            row = dict(shard=shard, name=name, n_docs=len(keys), n_ids=sum(sizes), id_bytes=id_bytes, last_key=keys[-1])
            yield pa.RecordBatch.from_pylist([row], fields)

    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LEAST)).alias("key"), "text")
    shards = keyed.repartitionByRange("key").sortWithinPartitions("key", "text").mapInArrow(run, MANIFEST)
    shards.write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_token_ids(wanted: DataFrame, folder: str) -> DataFrame:
    """Look up documents in token files: ``doc_id, start, ids`` for each row of ``wanted``.

    ``ids`` holds little-endian unsigned 32-bit integers, and ``start`` the number of ids
    of all documents before.  Both are null for documents that the files do not
    hold.  An id asked for several times gives its first, second and further
    documents.
    """
    system, root = folder_of(folder)
    # One row per shard, so as many as there were partitions when the files were written.
    shards = read_manifest(wanted.sparkSession, folder).orderBy("shard").collect()
    last_keys = np.array([s.last_key for s in shards], np.int64)
    bases = np.cumsum([0] + [s.n_ids for s in shards])
    names, widths = [s.name for s in shards], [s.id_bytes for s in shards]
    out = StructType(wanted.select("doc_id").schema.fields + _parse_datatype_string("start long, ids binary").fields)
    fields = to_arrow_schema(out)

    def documents(files: fs.FileSystem, shard: int, index: ShardIndex | None, keys, copies):
        """``(start, ids)`` arrays of documents in one shard, a limited number of bytes at a time."""
        if index is None:
            yield len(keys), [None] * len(keys), [None] * len(keys)
            return
        starts, sizes = index.find(keys, copies)
        width = widths[shard]
        with files.open_input_file(f"{root}/{names[shard]}.ids") as ids:
            part = np.cumsum(sizes) * 4 // READ_BYTES
            for rows in np.split(np.arange(len(keys)), np.flatnonzero(np.diff(part)) + 1):
                here = starts[rows] >= 0
                low = int(starts[rows][here].min(initial=1 << 62))
                high = int((starts + sizes)[rows][here].max(initial=0))
                # Neighbours are read together; single documents of a large file one by one.
                together = here.any() and high - low <= 2 * sizes[rows].sum()
                block = ids.read_at(width * (high - low), width * low) if together else b""

                def cut(start: int, n: int) -> bytes:
                    at = width * (start - low)
                    stored = block[at:at + width * n] if together else ids.read_at(width * n, width * start)
                    return stored if width == 4 else np.frombuffer(stored, "<u2").astype("<u4").tobytes()

                found = list(zip(starts[rows].tolist(), sizes[rows].tolist()))
                yield (len(rows), [int(bases[shard]) + a if a >= 0 else None for a, _ in found],
                       [cut(a, n) if a >= 0 else None for a, n in found])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = system or fs.LocalFileSystem()
        copy_numbers, current, index = CopyNumbers(), None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(0).to_numpy()
            copies, place = copy_numbers.of(keys), np.searchsorted(last_keys, keys)
            done = 0
            for shard in np.unique(place).tolist():
                if shard != current:
                    current, index = shard, None
                    if shard < len(names):
                        with files.open_input_file(f"{root}/{names[shard]}.index") as stored:
                            index = ShardIndex.load(stored.read())
                of_shard = place == shard
                for n, starts, ids in documents(files, shard, index, keys[of_shard], copies[of_shard]):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(1).slice(done, n), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())], schema=fields)
                    done += n

    keyed = wanted.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LEAST)).alias("key"), "doc_id")
    # In key order each task reads its shards one after the other, from front to back.
    return keyed.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(run, out)
