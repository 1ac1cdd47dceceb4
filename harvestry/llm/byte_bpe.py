"""Byte-level BPE encoding to token ids and decoding back to bytes."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import tiktoken
from pyspark.sql import DataFrame

from harvestry.llm.common import map_texts, model_file

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A blank after an ASCII letter, digit or stop always starts a new match of the split pattern.
SAFE_BOUNDARY = re.compile(r"(?<=[A-Za-z0-9.,])(?=[ \n])")


def load_ranks(data: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """An encoding from the lines ``base64(token) rank`` of a rank file, without special tokens."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if rank}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def split_long(text: str, size: int) -> Iterator[str]:
    """Cut a text into parts of at least ``size`` characters that encode as they do in the whole text."""
    start = 0
    while len(text) - start > size and (cut := SAFE_BOUNDARY.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode(encoding: tiktoken.Encoding, text: str, part_chars: int = 1 << 16) -> list[int]:
    """Token ids of a whole text; long texts are encoded part by part."""
    if len(text) <= part_chars:
        return encoding.encode_ordinary(text)
    return [i for part in split_long(text, part_chars) for i in encoding.encode_ordinary(part)]


def encode_texts(df: DataFrame, ranks_path: str, part_chars: int = 1 << 16) -> DataFrame:
    """Add the token ids of each text: ``doc_id, n_tokens, ids``.

    A null text counts as empty and has no ids.  Other columns are dropped;
    repeated rows stay repeated.
    """
    ranks = model_file(df, ranks_path)

    def make():
        encoding = load_ranks(ranks.value)

        def of_text(text):
            ids = encode(encoding, text or "", part_chars)
            return len(ids), ids

        return of_text

    return map_texts(df, make, "n_tokens long, ids array<int>")


def decode_ids(df: DataFrame, ranks_path: str) -> DataFrame:
    """The raw bytes of each row of ``ids``: ``doc_id, bytes``.

    Bytes are returned as they are, so ids that end inside a character also
    decode.  Null ids give empty bytes.
    """
    ranks = model_file(df, ranks_path)

    def make():
        encoding = load_ranks(ranks.value)
        return lambda ids: (encoding.decode_bytes(ids or []),)

    return map_texts(df, make, "bytes binary", column="ids")


def round_trip_digests(df: DataFrame, ranks_path: str, part_chars: int = 1 << 16) -> DataFrame:
    """Encode and decode each text and return digests of both directions.

    Columns: ``doc_id, n_tokens, ids_sha256`` (over the decimal ids joined by
    one space) and ``decoded_sha256`` (over the decoded bytes).  Ids never
    leave the task, which keeps the output narrow.  A null text counts as empty.
    """
    ranks = model_file(df, ranks_path)

    def make():
        encoding = load_ranks(ranks.value)
        decimal = [b"%d" % i for i in range(encoding.n_vocab)]

        def of_text(text):
            ids = encode(encoding, text or "", part_chars)
            written = b" ".join(map(decimal.__getitem__, ids))
            decoded = encoding.decode_bytes(ids)
            return len(ids), hashlib.sha256(written).hexdigest(), hashlib.sha256(decoded).hexdigest()

        return of_text

    return map_texts(df, make, "n_tokens long, ids_sha256 string, decoded_sha256 string")
