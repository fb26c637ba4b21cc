"""Helpers the text operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.session import fresh_dir
from farebox.sources.tables import read_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of ``data_dir``."""
    return read_table(spark, data_dir, "documents")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Later steps then start from files that every executor can read, so nothing
    upstream is computed again when an executor is lost.
    """
    path = f"{fresh_dir(df.sparkSession, purpose)}/data"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts_of(batch: pa.RecordBatch, column: str) -> list[str]:
    """The text column of a batch as Python strings; null counts as empty."""
    return [t or "" for t in batch.column(batch.schema.get_field_index(column)).to_pylist()]


def in_chunks(sizes: list[int], limit: int) -> Iterator[tuple[int, int]]:
    """Cuts a run of items into ``(start, end)`` ranges whose sizes sum to about ``limit``.

    An item larger than the limit makes a range of its own.
    """
    start = total = 0
    for i, n in enumerate(sizes):
        if i > start and total + n > limit:
            yield start, i
            start, total = i, 0
        total += n
    if start < len(sizes):
        yield start, len(sizes)


def id_remainder(column: str, modulus: int) -> Column:
    """The CRC-32 of an id written as text, modulo ``modulus``: a stable split into folds."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % modulus, F.lit(0))
