"""Reference resolution by RFC 3986, section 5.2.

Spark has no built-in for resolving a relative reference against a base URL,
so this small helper runs inside Arrow-batched UDFs and the HTML pass.  A
reference that already has a scheme is returned exactly as written.
"""

from __future__ import annotations

import re

import pyarrow as pa

# RFC 3986, appendix B.
_SPLIT = re.compile(r"^(?:([^:/?#]+):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?(?:#(.*))?$", re.S)
_SCHEME = re.compile(r"^[A-Za-z][A-Za-z0-9+.\-]*$")


def split(uri: str):
    m = _SPLIT.match(uri)
    scheme, auth, path, query, frag = m.groups()
    if scheme is not None and not _SCHEME.match(scheme):
        # Not a scheme after all: the whole text is a relative path.
        m = _SPLIT.match("./" + uri)
        scheme, auth, path, query, frag = m.groups()
        path = path[2:]
    return scheme, auth, path, query, frag


def remove_dot_segments(path: str) -> str:
    out: list[str] = []
    inp = path
    while inp:
        if inp.startswith("../"):
            inp = inp[3:]
        elif inp.startswith("./"):
            inp = inp[2:]
        elif inp.startswith("/./"):
            inp = inp[2:]
        elif inp == "/.":
            inp = "/"
        elif inp.startswith("/../"):
            inp = inp[3:]
            if out:
                out.pop()
        elif inp == "/..":
            inp = "/"
            if out:
                out.pop()
        elif inp in (".", ".."):
            inp = ""
        else:
            start = 1 if inp.startswith("/") else 0
            cut = inp.find("/", start)
            if cut < 0:
                cut = len(inp)
            out.append(inp[:cut])
            inp = inp[cut:]
    return "".join(out)


def _merge(base_auth, base_path: str, ref_path: str) -> str:
    if base_auth is not None and base_path == "":
        return "/" + ref_path
    cut = base_path.rfind("/")
    return base_path[:cut + 1] + ref_path if cut >= 0 else ref_path


def _join(scheme, auth, path, query, frag) -> str:
    out = []
    if scheme is not None:
        out.append(scheme + ":")
    if auth is not None:
        out.append("//" + auth)
    out.append(path)
    if query is not None:
        out.append("?" + query)
    if frag is not None:
        out.append("#" + frag)
    return "".join(out)


def resolve(base: str | None, ref: str | None) -> str | None:
    """Resolve ``ref`` against ``base``; references with a scheme stay as written."""
    if ref is None:
        return None
    r_scheme, r_auth, r_path, r_query, r_frag = split(ref)
    if r_scheme is not None:
        return ref
    if base is None:
        return None
    b_scheme, b_auth, b_path, b_query, _ = split(base)
    if r_auth is not None:
        t_auth, t_path, t_query = r_auth, remove_dot_segments(r_path), r_query
    elif r_path == "":
        t_auth, t_path = b_auth, b_path
        t_query = r_query if r_query is not None else b_query
    else:
        t_auth, t_query = b_auth, r_query
        if r_path.startswith("/"):
            t_path = remove_dot_segments(r_path)
        else:
            t_path = remove_dot_segments(_merge(b_auth, b_path, r_path))
    return _join(b_scheme, t_auth, t_path, t_query, r_frag)


def resolve_arrays(base: pa.Array, ref: pa.Array) -> pa.Array:
    """Resolve two Arrow string arrays element by element."""
    return pa.array([resolve(b, r) for b, r in zip(base.to_pylist(), ref.to_pylist())], type=pa.string())


def resolve_column(base, ref):
    """Column of ``ref`` resolved against ``base``, evaluated in Arrow batches."""
    from pyspark.sql.functions import arrow_udf

    return arrow_udf(resolve_arrays, "string")(base, ref)


# This module runs inside Python workers; ship it with each task by value so
# executors need no installed copy of the package.
def _ship_by_value() -> None:
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
