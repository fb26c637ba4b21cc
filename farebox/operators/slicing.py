"""Cutoffs, newest-N caps and ordered slices.

``newest_rows`` keeps the N rows with the latest timestamp without funnelling
rows through one task: a histogram of rows per distinct timestamp (one row per
hour for hourly feeds, so bounded by the time span, never by the row count)
gives every timestamp the number of rows newer than it; a timestamp whose
newer-count is already N holds no kept rows.  The histogram counts rows per
timestamp and block of consecutive sequence numbers, so a running sum over it
gives every block the number of rows ranked before it, and exact ranks come
from a window over one block at a time: even a timestamp holding a third of
all rows is ranked by many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Largest cap for which the kept newest-N histogram rows (one per block) are
# broadcast.
MAX_BROADCAST_N = 1_000_000

# Rows of one timestamp are ranked in blocks of this many consecutive
# sequence numbers; a block holds at most this many rows.
SEQ_BLOCK = 1 << 20


def cutoff_literal(cutoff: str | dt.datetime) -> Column:
    """A wall-clock cutoff as a TIMESTAMP_NTZ literal."""
    if isinstance(cutoff, dt.datetime):
        cutoff = cutoff.isoformat()
    return F.lit(cutoff).cast("timestamp_ntz")


def filter_since(df: DataFrame, ts_col: str, cutoff: str | dt.datetime) -> DataFrame:
    """Rows whose timestamp is at or after ``cutoff`` (inclusive)."""
    return df.where(F.col(ts_col) >= cutoff_literal(cutoff))


def newest_rows(
    df: DataFrame, n: int, ts_col: str, seq_col: str = "src_seq", rank_col: str = "rank", seq_block: int = SEQ_BLOCK
) -> DataFrame:
    """The ``n`` rows with the latest ``ts_col``, ties by smaller ``seq_col``, ranked 1..n.

    ``seq_col`` is a unique integer arrival position.  Rows with a NULL
    timestamp take no part.
    """
    rows = df.where(F.col(ts_col).isNotNull()).withColumn("_blk", F.floor(F.col(seq_col) / F.lit(seq_block)))
    blocks = rows.groupBy(ts_col, "_blk").agg(F.count(F.lit(1)).alias("_rows"))
    # Blocks in rank order (newest timestamp first, then by sequence), each
    # with the number of rows ranked before it.
    before = Window.orderBy(F.col(ts_col).desc(), F.col("_blk").asc()).rowsBetween(Window.unboundedPreceding, -1)
    kept_blocks = (
        blocks.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        .where(F.col("_before") < n)
        .select(ts_col, "_blk", "_before")
    )
    # Every kept block holds a row with fewer than n rows ranked before it, so
    # at most n blocks survive: the side is bounded by n and broadcast without
    # counting it first; a very large n keeps a shuffle join.
    side = F.broadcast(kept_blocks) if n <= MAX_BROADCAST_N else kept_blocks
    within = Window.partitionBy(ts_col, "_blk").orderBy(F.col(seq_col).asc())
    ranked = rows.join(side, [ts_col, "_blk"])
    ranked = ranked.withColumn(rank_col, F.col("_before") + F.row_number().over(within))
    return ranked.where(F.col(rank_col) <= n).drop("_before", "_blk")


def ordered_slice(df: DataFrame, offset: int, limit: int, order: list[str] | tuple[str, ...] = ("src_seq",)) -> DataFrame:
    """Rows at sorted positions ``offset`` .. ``offset + limit - 1`` (0-based).

    Planned as a bounded top-(offset + limit) per partition followed by a
    merge, so no full sort of the table takes place.
    """
    if offset < 0 or limit < 0:
        raise ValueError("offset and limit must not be negative")
    ordered = df.orderBy(*[F.col(c).asc() for c in order])
    return ordered.offset(offset).limit(limit) if offset else ordered.limit(limit)
