"""Join helpers that keep the broadcast decision behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is shipped whole to every task.
MAX_BROADCAST_ROWS = 2_000_000

# Outcome of each size check, per session and plan: a dimension's plan is
# checked once per session.  A stale answer only changes the join strategy,
# never the result.
_checked: dict[tuple[int, int, int], bool] = {}


def is_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Whether ``df`` provably holds at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so it stops early on a
    big input; its outcome is remembered for the same plan in the session.
    """
    key = (id(df.sparkSession), df.semanticHash(), max_rows)
    small = _checked.get(key)
    if small is None:
        small = df.limit(max_rows + 1).count() <= max_rows
        _checked[key] = small
    return small


def sized_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, bound_by: DataFrame | None = None) -> DataFrame:
    """``broadcast(df)`` when it provably holds at most ``max_rows`` rows.

    ``bound_by`` names a frame with at least as many rows as ``df`` (for
    instance the catalog a one-row-per-key dimension is derived from); the
    check then runs on that simpler plan.  Beyond the bound the frame is
    returned as is and the planner keeps a shuffle join (AQE may still
    switch at run time).
    """
    return F.broadcast(df) if is_small(df if bound_by is None else bound_by, max_rows) else df
