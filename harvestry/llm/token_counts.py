"""Exact token counts at every prefix of a text."""

from __future__ import annotations

import unicodedata
from bisect import bisect_right
from functools import cached_property
from itertools import accumulate

import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from harvestry.llm.byte_bpe import SPLIT_PATTERN
from harvestry.llm.common import map_texts, model_file

CACHED_PIECES = 400_000


def byte_alphabet() -> dict[int, str]:
    """The characters that stand for bytes in a byte-level vocabulary.

    Printable bytes stand for themselves, the others for the characters from 256 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(256 + i) for i, b in enumerate(others)}


class PieceCounts(dict):
    """Token count of each split piece, asked from the tokenizer's model once."""

    def __init__(self, tokenizer: Tokenizer, added: set[str]):
        super().__init__()
        self.tokenize, self.added, self.alphabet = tokenizer.model.tokenize, added, byte_alphabet()

    def __missing__(self, piece: str) -> int:
        if len(self) >= CACHED_PIECES:
            self.clear()
        written = piece.encode().decode("latin-1").translate(self.alphabet)
        count = self[piece] = 1 if piece in self.added else len(self.tokenize(written))
        return count


class PieceCounter:
    """Splits texts into pieces and counts their tokens.

    Byte-level BPE never merges across pieces, so the count of a text is the
    sum over its pieces.  Strings of added tokens count as one token, as the
    tokenizer's default has it.
    """

    def __init__(self, data: bytes):
        self.tokenizer = Tokenizer.from_buffer(data)
        self.find = regex.compile(SPLIT_PATTERN).findall
        added = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        self.added = regex.compile("(" + "|".join(map(regex.escape, sorted(added))) + ")") if added else None
        self.count = PieceCounts(self.tokenizer, added).__getitem__

    def pieces(self, text: str) -> list[str]:
        if self.added is None or not self.added.search(text):
            return self._split(text)
        parts = self.added.split(text)
        return [p for i, part in enumerate(parts) for p in ([part] if i % 2 else self._split(part))]

    def _split(self, text: str) -> list[str]:
        if text.isascii():
            return self.find(text)
        # Libraries differ in how new their Unicode tables are: what this
        # Python does not know yet is punctuation to the tokenizer.
        new = {ord(c): "!" for c in set(text) if unicodedata.category(c) == "Cn"}
        if not new:
            return self.find(text)
        ends = list(accumulate(map(len, self.find(text.translate(new))), initial=0))
        return [text[a:b] for a, b in zip(ends, ends[1:])]


class PrefixCounts:
    """Counts at every prefix of one text.

    ``totals[j]`` is the count of the first ``j`` pieces: the total before,
    plus the count of one piece.  A prefix that ends inside a piece adds only
    that piece's remainder, so no question encodes the text again.
    """

    def __init__(self, counter: PieceCounter, text: str):
        self.counter, self.text = counter, text
        self.pieces = counter.pieces(text)
        self.totals = list(accumulate(map(counter.count, self.pieces), initial=0))

    @property
    def n_tokens(self) -> int:
        return self.totals[-1]

    @cached_property
    def starts(self) -> list[int]:
        """Code points before each piece; built when a prefix is asked for."""
        return list(accumulate(map(len, self.pieces), initial=0))

    def at(self, n_chars: int) -> int:
        """Exact token count of the first ``n_chars`` code points."""
        j = bisect_right(self.starts, n_chars) - 1
        # What follows white space decides how it is split, so a trailing run is split again.
        while j and self.pieces[j - 1].isspace():
            j -= 1
        rest = self.text[self.starts[j]:n_chars]
        return self.totals[j] + sum(map(self.counter.count, self.counter.pieces(rest)))

    def fitting_chars(self, budget: int) -> int:
        """Code points that the first ``budget`` tokens cover, without a cut character."""
        if self.n_tokens <= budget:
            return len(self.text)
        j = bisect_right(self.totals, budget) - 1
        spans = self.counter.tokenizer.encode(self.pieces[j], add_special_tokens=False).offsets
        left = budget - self.totals[j]
        while left and spans[left - 1][1] > spans[left][0]:
            left -= 1
        return self.starts[j] + (spans[left - 1][1] if left else 0)


def count_tokens(df: DataFrame, tokenizer_path: str, budget: int = 1024) -> DataFrame:
    """Count the tokens of each text and where a token budget would cut it.

    Columns: ``doc_id, n_bytes`` (UTF-8), ``n_tokens, over_limit`` (more than
    ``budget`` tokens) and ``fitting_chars``, the code points that the first
    ``budget`` tokens cover.  A null text counts as empty.  Repeated rows stay
    repeated; other columns are dropped.
    """
    data = model_file(df, tokenizer_path)

    def make():
        counter = PieceCounter(data.value)

        def of_text(text):
            text = text or ""
            counts = PrefixCounts(counter, text)
            total = counts.n_tokens
            return len(text.encode()), total, total > budget, counts.fitting_chars(budget)

        return of_text

    return map_texts(df, make, "n_bytes long, n_tokens long, over_limit boolean, fitting_chars long")
