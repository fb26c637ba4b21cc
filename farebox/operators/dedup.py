"""Keeping one row per key: the earliest arrival wins.

Loading pages in arrival order and skipping conflicting keys keeps, for every
key, the first row that arrived.  ``dropDuplicates`` keeps an arbitrary row, so
the survivor is chosen explicitly by the smallest ordering value.

Rows are dealt by key before they are ranked.  Left to itself, Spark sorts each
input split as a whole to drop repeats before the shuffle; splits of well
compressed files hold many millions of rows, so that takes gigabytes in one
task and saves little where most keys are new.  After the shuffle a task sorts
its share of the keys only, and more partitions make that share smaller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str] | tuple[str, ...], order: list[str] | tuple[str, ...] = ("src_seq",)) -> DataFrame:
    """One row per ``keys`` value, the one with the smallest ``order``; NULL keys group together."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in order])
    return df.repartition(*keys).withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
