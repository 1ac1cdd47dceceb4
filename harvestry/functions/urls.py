"""URL column expressions, built from Spark's regex and array functions.

Everything here stays inside the JVM, so URL steps run in whole-stage code
generation instead of a Python worker.  Parsing follows the generic syntax of
RFC 3986: ``scheme://userinfo@host:port/path?query#fragment``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SCHEME = r"[A-Za-z][A-Za-z0-9+.\-]*"

# Characters that normalization percent-encodes besides every non-ASCII one.
UNSAFE_ASCII = ' "<>\\^`{|}'
_ENCODE_CLASS = r'[^\x00-\x7F]|[ "<>\\^`{|}]'


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def authority(url: Column | str) -> Column:
    """Text after the first ``//`` up to the next ``/``, ``?`` or ``#``."""
    return F.regexp_extract(col_(url), r"//([^/?#]*)", 1)


def host_port(url: Column | str) -> Column:
    """The authority without user info."""
    return F.regexp_replace(authority(url), r"^.*@", "")


def host(url: Column | str) -> Column:
    """Lower-cased host: no user info, no port; empty when there is none."""
    return F.lower(F.regexp_replace(host_port(url), r":[0-9]*$", ""))


def scheme(url: Column | str) -> Column:
    return F.lower(F.regexp_extract(col_(url), rf"^({SCHEME}):", 1))


def origin(url: Column | str) -> Column:
    """``scheme://host[:port]`` in lower case, the key of robots rules."""
    return F.lower(F.concat(F.regexp_extract(col_(url), rf"^({SCHEME})://", 1),
                            F.lit("://"), host_port(url)))


def path(url: Column | str) -> Column:
    """Path only: from the first ``/`` after the host up to ``?`` or ``#``."""
    return F.regexp_extract(col_(url), r"//[^/?#]*(/[^?#]*)", 1)


def path_and_query(url: Column | str) -> Column:
    """Path with query, ``/`` when empty; the part robots rules match."""
    rest = F.regexp_extract(col_(url), r"^[^/]*//[^/?#]*([^#]*)", 1)
    return (F.when(rest == "", F.lit("/"))
            .when(rest.startswith("/"), rest)
            .otherwise(F.concat(F.lit("/"), rest)))


def bound(value: Column, of_value: Callable[[Column], Column]) -> Column:
    """``of_value(value)`` with ``value`` computed once, however often it is used.

    Without this, each use repeats the whole expression, and a chain of steps
    grows until planning takes longer than the work.
    """
    return F.get(F.transform(F.array(value), of_value), F.lit(0))


def strip_whitespace(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+\z", "")


def percent_encode_unsafe(c: Column) -> Column:
    """Percent-encode, as UTF-8, every non-ASCII character and ``UNSAFE_ASCII``.

    Existing ``%XX`` escapes and all other characters stay as they are.  The
    per-character pass only runs for values that need it.
    """
    chars = F.split(c, "")
    encoded = F.array_join(F.transform(chars, lambda ch: F.when(
        ch.rlike(_ENCODE_CLASS),
        F.regexp_replace(F.hex(F.encode(ch, "UTF-8")), "(..)", "%$1")).otherwise(ch)), "")
    return F.when(c.rlike(_ENCODE_CLASS), encoded).otherwise(c)


def lower_keeping_escapes(text: Column) -> Column:
    """Lower-case ``text`` but leave ``%XX`` escapes exactly as written."""
    tokens = F.regexp_extract_all(text, F.lit(r"%[0-9A-Fa-f]{2}|[^%]+|%"), 0)
    kept = F.array_join(F.transform(tokens, lambda t: F.when(t.rlike(r"^%[0-9A-Fa-f]{2}$"), t)
                                    .otherwise(F.lower(t))), "")
    return F.when(text.contains("%"), kept).otherwise(F.lower(text))


def drop_hash_values(url: Column) -> Column:
    """``url`` without the query pairs whose value is 32 hexadecimal digits."""
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    kept = F.array_join(F.filter(F.split(query, "&"), lambda pair: ~pair.rlike(r"=[0-9A-Fa-f]{32}\z")), "&")
    before, after = F.regexp_extract(url, r"(?s)^([^?#]*)", 1), F.regexp_extract(url, r"(?s)(#.*)$", 1)
    return F.when(query.rlike(r"=[0-9A-Fa-f]{32}(&|\z)"),
                  F.concat(before, F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise(""), after)).otherwise(url)


def normalize(url: Column | str, remove_anchor: bool = True, repair_query: bool = True, check_valid: bool = True,
              remove_hashes: bool = False) -> Column:
    """Normalize a URL; NULL when the result is not a valid absolute URL.

    Steps, in order: trim white space; cut from the first ``#`` and trim again
    (``remove_anchor``); when there is no ``?``, turn the first ``&`` that is
    followed by ``key=`` into ``?`` (``repair_query``); lower-case scheme and
    host (existing ``%XX`` escapes stay as written); drop query pairs whose
    value is a 32-digit hash (``remove_hashes``); percent-encode unsafe
    characters.  A result without ``scheme://`` and a host is invalid; without
    ``check_valid`` it is kept, trimmed and cut only.  Applying it twice
    changes nothing.
    """
    parts = rf"(?s)^({SCHEME})://([^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)(.*)$"

    def rebuild(u: Column) -> Column:
        sch, user, hst, rest = (F.regexp_extract(u, parts, i) for i in range(1, 5))
        rebuilt = F.concat(F.lower(sch), F.lit("://"), user, bound(hst, lower_keeping_escapes), rest)
        if remove_hashes:
            rebuilt = bound(rebuilt, drop_hash_values)
        return F.when((sch != "") & (hst != ""), bound(rebuilt, percent_encode_unsafe))

    def of_trimmed(u: Column) -> Column:
        # The query comes first: its start may also end the host.
        valid = bound(open_query(u), rebuild) if repair_query else rebuild(u)
        return valid if check_valid else F.coalesce(valid, u)

    def open_query(u: Column) -> Column:
        return F.when(~u.contains("?"), F.regexp_replace(u, r"(?s)^(.*?)&(?=[^&=]+=)", "$1?")).otherwise(u)

    trimmed = strip_whitespace(col_(url))
    if remove_anchor:
        trimmed = strip_whitespace(F.regexp_replace(trimmed, r"(?s)#.*$", ""))
    return bound(trimmed, of_trimmed)


def archive_domain(url: Column | str) -> Column:
    """Domain part of an archive file name.

    The URL without scheme, user info, a leading ``www.``, port and path,
    with dots turned into underscores; empty when nothing matches.
    """
    name = F.regexp_extract(col_(url), rf"^{SCHEME}://(?:[^@/?#]*@)?(?:www\.)?([^:/?#]*)", 1)
    return F.regexp_replace(name, r"\.", "_")


def is_ip_host(h: Column) -> Column:
    return h.rlike(r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$") | h.startswith("[")
