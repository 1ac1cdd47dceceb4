"""Cut a sequence into runs of windows, so that equal windows meet under one key.

Every window names one short gram inside it: the one with the smallest hash,
the leftmost of equals.  Neighbouring windows mostly name the same gram, so a
text gives few runs, and windows with equal content always name equal grams.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

POSITION_BITS = 24
MIX = tuple(np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F))


class Runs(NamedTuple):
    """Runs of consecutive windows that name one gram."""

    starts: np.ndarray  # first window of each run
    counts: np.ndarray  # windows in it
    keys: np.ndarray  # hash of the named gram
    contents: np.ndarray  # hash of all that the run covers


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    joined = left * MIX[0]
    joined += right
    joined ^= joined >> np.uint64(32)
    joined *= MIX[1]
    return joined


def _power(size: int) -> int:
    return 1 << (size.bit_length() - 1)


def gram_hashes(values: np.ndarray, size: int, width: int = 1) -> np.ndarray:
    """Hash of ``size`` values from each position, out of hashes over ``width``; both are powers of two."""
    while width < size:
        values = _join(values[:-width], values[width:]) if len(values) > width else values[:0]
        width *= 2
    return values


def window_hashes(values: np.ndarray, window: int) -> np.ndarray:
    """Hash of the ``window`` values from each position."""
    half = gram_hashes(values, _power(window))
    rest = window - _power(window)
    return _join(half[:len(half) - rest], half[rest:]) if len(values) >= window else values[:0]


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def window_runs(values: np.ndarray, window: int, gram: int) -> Runs:
    """The runs over all windows of a sequence of unsigned 64-bit values, in order.

    ``gram`` is a power of two below ``window``.  A run covers less than two
    windows, so its content hash joins those of its first and last window.
    """
    step = (1 << POSITION_BITS) - 2 * window
    parts = []
    for base in range(0, max(0, len(values) - window + 1), step):
        part = values[base:base + step + window - 1]
        grams = gram_hashes(part, gram)
        ranked = grams >> np.uint64(POSITION_BITS) << np.uint64(POSITION_BITS)
        ranked |= np.arange(len(grams), dtype=np.uint64)
        named = sliding_minimum(ranked, window - gram + 1)
        starts = np.concatenate(([0], np.flatnonzero(named[1:] != named[:-1]) + 1))
        counts = np.diff(starts, append=len(named))
        keys = grams[(named[starts] & np.uint64((1 << POSITION_BITS) - 1)).astype(np.int64)]
        half = _power(window)
        wide = gram_hashes(grams, half, gram)
        rest, last = window - half, starts + counts - 1
        contents = _join(_join(wide[starts], wide[starts + rest]), _join(wide[last], wide[last + rest]))
        parts.append((starts + base, counts, keys, contents + counts.astype(np.uint64)))
    if not parts:
        none = np.zeros(0, np.int64)
        return Runs(none, none, none.view(np.uint64), none.view(np.uint64))
    return Runs(*map(np.concatenate, zip(*parts)))
