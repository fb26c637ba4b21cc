"""Joins against small lookup sides.

A side is broadcast only after its size is checked: ``broadcast_if_small``
counts at most ``max_rows + 1`` of its rows (or of a table known to have at
least as many) and broadcasts it only under that bound.  Beyond it the join stays a shuffle join, which AQE can still turn into a
broadcast at run time if the side turns out small after all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(small: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS, bound: DataFrame | None = None) -> DataFrame:
    """``small`` marked for broadcast if it has at most ``max_rows`` rows.

    ``bound``, when given, is a DataFrame with at least as many rows as
    ``small``, such as the table ``small`` aggregates.  It is counted instead
    of ``small``; a plain Parquet scan counts from its file footers, without
    running ``small``'s plan.
    """
    probe = small if bound is None else bound
    if probe.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(small)
    return small
