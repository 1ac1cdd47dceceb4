"""Charset and MIME detection for captured bodies, as native expressions.

Detection order for the charset: a UTF-8 byte-order mark, the ``charset``
parameter of the Content-Type header, a ``<meta>`` declaration within the
first ``sniff_bytes`` bytes, then UTF-8.  ISO-8859-1 and latin1 are read as
windows-1252, as browsers do.

Decoding of the usual charsets stays in the JVM: UTF-8 goes through ``make_valid_utf8`` (bad bytes
become U+FFFD), windows-1252 is ISO-8859-1 plus a translation of the
0x80-0x9F block.  Python's codecs decode every other charset, in Arrow batches
that carry only the bodies concerned.  Unknown names are read as UTF-8.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

UTF8_BOM_HEX = "EFBBBF"

# The bytes 0x80 to 0x9F are the only ones where windows-1252 differs from
# ISO-8859-1; the five unassigned ones decode to U+FFFD.
_HIGH_BYTES = bytes(range(0x80, 0xA0))
CP1252_HIGH = _HIGH_BYTES.decode("cp1252", errors="replace")
LATIN1_HIGH = _HIGH_BYTES.decode("latin-1")

# Declared names read as windows-1252 (and reported as such), as browsers do.
WINDOWS_1252_ALIASES = ("iso-8859-1", "latin1")
# Other spellings of the two codecs, decoded accordingly but reported as declared.
CP1252_NAMES = ("windows-1252", "cp1252", "x-cp1252")
LATIN1_NAMES = ("latin-1", "iso8859-1", "iso_8859-1", "l1")


def has_bom(body: Column) -> Column:
    return F.substring(body, 1, 3) == F.unhex(F.lit(UTF8_BOM_HEX))


def strip_bom(body: Column) -> Column:
    return F.when(has_bom(body), F.substring(body, 4, 2147483647)).otherwise(body)


def latin1_head(body: Column, n: int) -> Column:
    """The first ``n`` bytes as text, one character per byte."""
    return F.decode(F.substring(body, 1, n), "ISO-8859-1")


def header_charset(content_type: Column) -> Column:
    value = F.regexp_extract(F.lower(content_type),
                             r"charset\s*=\s*[\"']?\s*([a-z0-9_:.\-]+)", 1)
    return F.when(value != "", value)


def meta_charset(body: Column, sniff_bytes: int) -> Column:
    head = F.lower(latin1_head(body, sniff_bytes))
    value = F.regexp_extract(head, r"<meta[^>]*?charset\s*=\s*[\"']?\s*([a-z0-9_:.\-]+)", 1)
    return F.when(value != "", value)


def canonical_charset(name: Column) -> Column:
    return F.when(name.isin(*WINDOWS_1252_ALIASES), F.lit("windows-1252")).otherwise(name)


def detect_charset(body: Column, content_type: Column, sniff_bytes: int = 10000) -> Column:
    found = F.when(has_bom(body), F.lit("utf-8")).otherwise(
        F.coalesce(header_charset(content_type), meta_charset(body, sniff_bytes), F.lit("utf-8")))
    return canonical_charset(found)


def sniff_mime(body: Column, sniff_bytes: int = 10000) -> Column:
    """MIME type from the first bytes, for bodies without a Content-Type."""
    head = F.regexp_replace(latin1_head(strip_bom(body), sniff_bytes), r"^[ \t\r\n\f]+", "")
    low = F.lower(head)
    return (F.when(low.startswith("<?xml"), F.lit("application/xml"))
            .when(low.startswith("<!doctype html") | low.startswith("<html"), F.lit("text/html"))
            .when(head.startswith("%PDF"), F.lit("application/pdf"))
            .when(head.startswith("ÿØÿ"), F.lit("image/jpeg"))
            .when(head.startswith("{"), F.lit("application/json"))
            .otherwise(F.lit("application/octet-stream")))


def detect_mime(body: Column, content_type: Column, sniff_bytes: int = 10000) -> Column:
    declared = F.lower(F.trim(F.substring_index(content_type, ";", 1)))
    return F.when(content_type.isNull(), sniff_mime(body, sniff_bytes)).otherwise(declared)


UTF8_NAMES = ("utf-8", "utf8", "us-ascii", "ascii")
# Names that web pages use for a larger charset of the same family.
WIDER_CODECS = {"gb2312": "gb18030", "gbk": "gb18030", "shift_jis": "cp932", "shift-jis": "cp932",
                "ks_c_5601-1987": "cp949", "euc-kr": "cp949", "iso-8859-9": "cp1254", "x-sjis": "cp932"}


def decode_arrays(bodies: pa.Array, charsets: pa.Array) -> pa.Array:
    """Decode Arrow binaries by their charset names, bad bytes as U+FFFD."""
    import codecs

    def codec(name: str) -> str:
        try:
            found = codecs.lookup(WIDER_CODECS.get(name, name))
            return found.name if isinstance(found.decode(b"")[0], str) else "utf-8"
        except (LookupError, UnicodeError):
            return "utf-8"

    known = {name: codec(name) for name in charsets.unique().to_pylist() if name is not None}
    return pa.array([None if b is None else b.decode(known.get(c, "utf-8"), "replace")
                     for b, c in zip(bodies.to_pylist(), charsets.to_pylist())], pa.string())


def decode_other(body: Column, charset: Column) -> Column:
    from pyspark.sql.functions import arrow_udf

    return arrow_udf(decode_arrays, "string")(body, charset)


def decode_body(body: Column, charset: Column) -> Column:
    """Decode a body by charset, dropping a byte-order mark."""
    raw = strip_bom(body)
    as_utf8 = F.make_valid_utf8(raw.cast("string"))
    as_latin1 = F.decode(raw, "ISO-8859-1")
    as_1252 = F.translate(as_latin1, LATIN1_HIGH, CP1252_HIGH)
    native = charset.isin(*UTF8_NAMES, *CP1252_NAMES, *LATIN1_NAMES)
    return (F.when(charset.isin(*CP1252_NAMES), as_1252)
            .when(charset.isin(*LATIN1_NAMES), as_latin1)
            .when(native, as_utf8)
            .otherwise(decode_other(F.when(~native, raw), charset)))


def decode_utf8(body: Column) -> Column:
    """Decode as UTF-8 with replacement, dropping a byte-order mark."""
    return F.make_valid_utf8(strip_bom(body).cast("string"))


# This module's decoder runs inside Python workers; ship it with each task by
# value so executors need no installed copy of the package.
def _ship_by_value() -> None:
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
