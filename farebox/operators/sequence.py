"""Running aggregates along an arrival sequence, without a single-task window.

A window ordered by ``src_seq`` with no partition would move the whole table
into one task.  Instead rows are cut into fixed-width blocks of the sequence
number.  Because sequence numbers are unique, a block never holds more than
``block`` rows.  Each block's maximum goes into a small table (one row per
non-empty block) whose prefix maximum is taken there; rows then combine the
maximum of all earlier blocks with a running maximum inside their own block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.joins import broadcast_if_small
from farebox.session import cut_lineage

DEFAULT_BLOCK = 1 << 20


def running_max_before(df: DataFrame, seq: str, value: str, out: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows with a smaller ``seq`` (NULL for none)."""
    blocked = df.withColumn("_block", F.floor(F.col(seq) / F.lit(block)))
    per_block = blocked.groupBy("_block").agg(F.max(value).alias("_block_max"))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per non-empty block: materialised once, then size-checked and
    # broadcast without scanning the input again.
    prior = cut_lineage(per_block.select("_block", F.max("_block_max").over(earlier).alias("_prior_max")))
    inside = Window.partitionBy("_block").orderBy(seq).rowsBetween(Window.unboundedPreceding, -1)
    joined = blocked.join(broadcast_if_small(prior), "_block")
    return joined.withColumn(
        out, F.greatest(F.col("_prior_max"), F.max(value).over(inside))
    ).drop("_block", "_prior_max")
