"""Language identification by compression.

One zstandard raw-content dictionary per language holds sample text.  A text
belongs to the language whose dictionary compresses it best.
"""

from __future__ import annotations

import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.llm.common import map_texts

UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
PIECE_BYTES = 64 * 1024  # what a dictionary saves is bounded, so each piece of a long text gets it anew


def learn_dictionaries(df: DataFrame, texts_per_language: int = 128,
                       dictionary_bytes: int = 110 * 1024) -> dict[str, bytes]:
    """Sample text of each language, from rows with a text and a ``lang``.

    Each language gives one text for each of ``texts_per_language`` slots of
    the hashed ``doc_id``, and an equal share of ``dictionary_bytes`` is taken
    from each.  So the driver receives a bounded sample at any table size.
    """
    share = max(1, 2 * dictionary_bytes // texts_per_language)
    labelled = df.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    hashed = labelled.select("lang", "text", F.xxhash64("doc_id").alias("h"))
    slot = F.pmod("h", F.lit(texts_per_language)).alias("slot")
    chosen = hashed.groupBy("lang", slot).agg(F.min("h").alias("h"))
    sample = (hashed.join(F.broadcast(chosen), ["lang", "h"])  # at most languages x slots rows
              .select("lang", "slot", F.lower(F.substring("text", 1, share)).alias("text")).distinct())
    texts: dict[str, list[str]] = {}
    for row in sample.orderBy("lang", "slot", "text").collect():
        texts.setdefault(row.lang, []).append(row.text)
    return {lang: "\n".join(parts).encode()[:dictionary_bytes] for lang, parts in texts.items()}


def _compressors(dictionaries: dict[str, bytes], level: int) -> list[tuple[str, zstandard.ZstdCompressor]]:
    found = []
    for lang, data in sorted(dictionaries.items()):
        d = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        d.precompute_compress(level=level)
        found.append((lang, zstandard.ZstdCompressor(dict_data=d, level=level, write_checksum=False,
                                                     write_content_size=False, write_dict_id=False)))
    return found


def identify_language(df: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.005,
                      level: int = 6, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Name the language of each whole text: the ``keep`` columns, ``lang_pred, score, accepted``.

    ``score`` is the share of bytes that the best dictionary saves against the
    second best, from 0 to 1, whatever the length of the text.  A text is ``accepted`` when the score reaches
    ``min_margin``.  Null texts and texts without a letter are ``und``, with
    score 0, and never accepted; so are all texts when no language was learned.
    """

    def make():
        compressors = _compressors(dictionaries, level)

        def of_text(text):
            if not text or not dictionaries or not LETTER.search(text):
                return UNKNOWN, 0.0, False
            data = text.lower().encode()
            pieces = [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
            sizes = sorted((sum(len(c.compress(piece)) for piece in pieces), lang) for lang, c in compressors)
            score = 1.0 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
            return sizes[0][1], score, score >= min_margin

        return of_text

    return map_texts(df, make, "lang_pred string, score double, accepted boolean", keep=keep)
