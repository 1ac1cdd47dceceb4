"""Keyed streaming state: pass on only captures that are the newest of their URL so far.

Used with ``groupBy("url").applyInPandasWithState``: the state of a URL holds
the newest ``(fetched_at, capture_id)`` seen in earlier micro-batches, so a
batch only touches the state of the URLs it carries.  Within a batch,
captures arrive in fetch order; of captures with the same ``fetched_at`` only
the highest id is kept.
"""

from __future__ import annotations

STATE_SCHEMA = "at long, capture_id long"


def keep_newest(key, frames, state):
    import pandas as pd

    batch = pd.concat(list(frames), ignore_index=True)
    if batch.empty:
        return
    ordered = batch.sort_values(["_at", "capture_id"], kind="stable")
    top = ordered.groupby("_at", as_index=False, sort=False).tail(1)
    if state.exists:
        best_at, best_id = state.get
        newer = (top["_at"] > best_at) | ((top["_at"] == best_at) & (top["capture_id"] > best_id))
        top = top[newer]
    last = ordered.iloc[-1]
    candidate = (int(last["_at"]), int(last["capture_id"]))
    if not state.exists or candidate > tuple(state.get):
        state.update(candidate)
    if not top.empty:
        yield top


def _ship_by_value() -> None:
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
